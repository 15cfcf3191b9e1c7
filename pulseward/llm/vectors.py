"""Shared vector search utilities: input preparation, task partitioning and top-k selection.

Candidates are partitioned into shards of similar norm, and queries into blocks. Each task processes one shard and
one block, so neither side is broadcast or collected, and it emits only the top results for each query.

Both tables have the columns ``vec_id`` and ``embedding``. Rows with a null id, a null vector, or a null or
non-finite component are dropped. Duplicate ids keep the lexicographically greatest vector. Vectors with fewer
dimensions are treated as zero-padded. A query never matches its own id, and ties go to the smaller id.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseward.llm.frames import with_row_number, materialize
from pulseward.llm.texts import expand_run_indices

NO_ID = np.iinfo(np.int64).max
# Maximum number of components gathered per batch when computing inner products of selected vector pairs.
MAX_GATHERED_COMPONENTS = 2**16


@dataclass(frozen=True)
class BlockSizes:
    """Approximate number of candidate and query vector components per task."""

    shard_components: int = 2**20
    block_components: int = 2**20


class Vectors(NamedTuple):
    """A task's in-memory vectors, sorted by descending norm."""

    ids: np.ndarray
    matrix: np.ndarray
    lengths: np.ndarray

    def part(self, start: int, end: int) -> "Vectors":
        return Vectors(
            self.ids[start:end], self.matrix[start:end], self.lengths[start:end]
        )


class TopK:
    """The running top ``k`` scores and candidate ids for each query, in descending score order."""

    def __init__(self, queries: Vectors, k: int) -> None:
        self.queries = queries
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.full((len(queries.ids), k), NO_ID)

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored candidates into the top k. Each (query, id) pair must be offered only once."""
        is_eligible = (scores >= self.scores[query_rows, -1]) & (
            ids != self.queries.ids[query_rows]
        )
        affected_rows = np.unique(query_rows[is_eligible])
        k = self.scores.shape[1]
        query_rows = np.concatenate(
            (query_rows[is_eligible], np.repeat(affected_rows, k))
        )
        ids = np.concatenate((ids[is_eligible], self.ids[affected_rows].ravel()))
        scores = np.concatenate(
            (scores[is_eligible], self.scores[affected_rows].ravel())
        )
        order = np.lexsort((ids, -scores, query_rows))
        top_idx = order[
            np.searchsorted(query_rows[order], affected_rows)[:, None] + np.arange(k)
        ]
        self.scores[affected_rows], self.ids[affected_rows] = (
            scores[top_idx],
            ids[top_idx],
        )

    def verify(
        self, query_rows: np.ndarray, candidates: Vectors, candidate_rows: np.ndarray
    ) -> None:
        """Compute the inner products of the given pairs and merge them into the top k."""
        batch_size = max(1, MAX_GATHERED_COMPONENTS // candidates.matrix.shape[1])
        scores = np.empty(len(candidate_rows))
        for start in range(0, len(candidate_rows), batch_size):
            pairs = slice(start, start + batch_size)
            left = self.queries.matrix.take(query_rows[pairs], 0)
            right = candidates.matrix.take(candidate_rows[pairs], 0)
            scores[pairs] = np.einsum("ij,ij->i", left, right)
        self.offer(query_rows, candidates.ids[candidate_rows], scores)

    def table(self) -> pa.Table:
        rows, ranks = np.nonzero(self.scores > -np.inf)
        matches = {"vec_id": self.ids[rows, ranks], "score": self.scores[rows, ranks]}
        return pa.table({"query_id": self.queries.ids[rows], **matches})


def prepare_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate and materialize valid vectors: ``vec_id``, ``embedding`` as doubles, and ``length`` (L2 norm)."""
    typed = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    by_id = typed.filter(F.col("vec_id").isNotNull() & is_finite).groupBy("vec_id")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x))
    return materialize(
        by_id.agg(F.max("embedding").alias("embedding")).withColumn("length", norm),
        "vectors",
    )


def get_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension (at least 1)."""
    return tuple(
        vectors.agg(
            F.count("*"), F.greatest(F.max(F.size("embedding")), F.lit(1))
        ).first()
    )


def to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert embeddings to matrix rows, each zero-padded or truncated to ``dim`` columns."""
    rows, columns = expand_run_indices(pc.list_value_length(embeddings).to_numpy())
    matrix = np.zeros((len(embeddings), dim))
    in_bounds = columns < dim
    matrix[rows[in_bounds], columns[in_bounds]] = pc.list_flatten(
        embeddings
    ).to_numpy()[in_bounds]
    return matrix


def to_vector_arrays(table: pa.Table, dim: int) -> Vectors:
    """Convert rows from ``prepare_vectors`` to NumPy arrays."""
    return Vectors(
        table["vec_id"].to_numpy(),
        to_matrix(table["embedding"], dim),
        table["length"].to_numpy(),
    )


def shard_by_norm(
    vectors: DataFrame, n_vectors: int, dim: int, block_sizes: BlockSizes
) -> DataFrame:
    """Materialize the vectors and assign ``shard`` numbers by descending norm, breaking ties by id.

    Shards are assigned by rank, so they are evenly sized and independent of how Spark partitions the rows.
    """
    n_shards = math.ceil(n_vectors * dim / block_sizes.shard_components)
    shard_size = math.ceil(n_vectors / n_shards) if n_shards else 1
    ranked = with_row_number(vectors.orderBy(F.desc("length"), "vec_id"))
    return ranked.withColumn("shard", (F.col("row_no") / shard_size).cast("int")).drop(
        "row_no"
    )


def search_grid(
    routed_queries: DataFrame,
    n_blocks: int,
    shards: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    k: int,
) -> DataFrame:
    """Search each (shard, query block) pair and return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``routed_queries`` has one row per query and ``shard`` to search. ``search_fn`` receives a task's queries and
    candidates, with the candidates sorted by descending norm.
    """

    def search_cogroup(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        return search_fn(
            queries,
            candidates.sort_by([("length", "descending"), ("vec_id", "ascending")]),
        )

    query_blocks = routed_queries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    )
    replicated_shards = shards.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    cogrouped = query_blocks.groupBy("shard", "block").cogroup(
        replicated_shards.groupBy("shard", "block")
    )
    matches = cogrouped.applyInArrow(
        search_cogroup, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def count_query_blocks(queries: DataFrame, dim: int, block_sizes: BlockSizes) -> int:
    """Return the number of blocks to partition the queries into."""
    return max(1, math.ceil(queries.count() * dim / block_sizes.block_components))


def compute_recall(matches: DataFrame, exact_matches: DataFrame) -> float:
    """Return the fraction of ``exact_matches`` pairs present in ``matches``, or 1 if ``exact_matches`` is empty."""
    hits = matches.select("query_id", "vec_id", F.lit(1).alias("hit"))
    recall = (
        exact_matches.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.zeroifnull("hit")))
        .first()[0]
    )
    return 1.0 if recall is None else recall
