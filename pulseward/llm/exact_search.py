"""Exact maximum inner product search by norm-bucketed retrieval (LEMP: Teflioudi, Gemulla and Mykytiuk, 2015).

The highest-norm vectors give each query an initial score threshold, which determines the shards it is routed to.
Each shard is scanned in buckets of similar norm, in descending order. Dividing the threshold by the query norm and
the bucket's maximum norm gives the minimum cosine similarity a candidate needs. If that exceeds 1, the bucket is
skipped. A high cosine threshold limits individual coordinates to narrow ranges, which are looked up in sorted lists;
a low one only allows pruning by norm. The remaining candidates are scored, raising the threshold. See ``vectors``
for the input schema and edge case handling.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.llm.texts import nondeterministic_udf, expand_run_indices
from pulseward.llm.vectors import (
    TopK,
    BlockSizes,
    Vectors,
    to_matrix,
    count_query_blocks,
    to_vector_arrays,
    shard_by_norm,
    search_grid,
    get_shape,
    prepare_vectors,
)

# Number of highest-norm vectors, in addition to ``k``, used to compute the initial thresholds.
SEED_VECTORS = 256
MIN_BUCKET, MAX_BUCKET = 64, 2048
# A bucket ends where norms fall below this fraction of its maximum norm.
BUCKET_NORM_RATIO = 0.9
# Minimum cosine threshold at which coordinate pruning saves more than it costs.
COORDINATE_COSINE = 0.95
FOCUS_COORDINATES = 4
QUERY_BATCH_SIZE = 256
# Slack applied to every bound, in cosine units, so that rounding errors never prune a valid result.
TOLERANCE = 1e-9


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, grid: BlockSizes = BlockSizes()
) -> DataFrame:
    """Return up to ``k`` top candidates per query, with columns ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Scores are doubles, so they are exact up to 2**53 for integer vectors. Zero vectors are included and score 0.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = prepare_vectors(queries)
    candidates = prepare_vectors(candidates)
    n_candidates, dim = get_shape(candidates)
    shards = shard_by_norm(candidates, n_candidates, dim, grid)

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(
            to_vector_arrays(block, dim),
            block["floor"].to_numpy(),
            to_vector_arrays(shard, dim),
            k,
        ).table()

    routed = _route_queries(
        _with_score_lower_bound(queries, candidates, dim, k), shards
    )
    return search_grid(
        routed, count_query_blocks(queries, dim, grid), shards, search, k
    )


def _with_score_lower_bound(
    queries: DataFrame, candidates: DataFrame, dim: int, k: int
) -> DataFrame:
    """Add ``floor``, a lower bound on each query's ``k``-th best score, excluding self-matches."""
    seed_df = (
        candidates.orderBy(F.desc("length"), "vec_id")
        .limit(SEED_VECTORS + k)
        .select("embedding")
    )
    seeds = to_matrix(seed_df.toArrow()["embedding"], dim)
    if len(seeds) <= k:
        return queries.withColumn("floor", F.lit(-np.inf))
    margin = TOLERANCE * np.linalg.norm(seeds[0])

    def compute_lower_bound(embeddings: pa.Array) -> pa.Array:
        matrix = to_matrix(embeddings, dim)
        lower_bounds = np.partition(matrix @ seeds.T, -k - 1, axis=1)[:, -k - 1]
        return pa.array(lower_bounds - margin * np.linalg.norm(matrix, axis=1))

    return queries.withColumn(
        "floor",
        nondeterministic_udf(queries.sparkSession, compute_lower_bound, "double")(
            "embedding"
        ),
    )


def _route_queries(queries: DataFrame, shards: DataFrame) -> DataFrame:
    """Replicate each query to every shard whose maximum norm is large enough to reach its score lower bound."""
    shard_stats = (
        shards.groupBy("shard")
        .agg(F.max("length").alias("top"))
        .orderBy("shard")
        .toArrow()
    )
    shard_ids = np.append(-1, shard_stats["shard"].to_numpy())
    max_norms = shard_stats["top"].to_numpy()

    def find_last_shard(required_norms: pa.Array) -> pa.Array:
        return pa.array(
            shard_ids[
                np.searchsorted(-max_norms, -required_norms.to_numpy(), side="right")
            ],
            pa.int32(),
        )

    required_norm = F.zeroifnull(F.nanvl(F.try_divide("floor", "length"), F.lit(0.0)))
    routed = queries.withColumn(
        "shard",
        nondeterministic_udf(queries.sparkSession, find_last_shard, "int")(
            required_norm
        ),
    )
    return routed.filter(F.col("shard") >= 0).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), "shard"))
    )


def _search_shard(
    queries: Vectors, lower_bounds: np.ndarray, shard: Vectors, k: int
) -> TopK:
    top_k = TopK(queries, k)
    for bucket in _iter_norm_buckets(shard):
        thresholds = np.maximum(lower_bounds, top_k.scores[:, -1])
        upper_bounds = queries.lengths * bucket.lengths[0]
        zero_norm_fallback = np.where(thresholds > 0, np.inf, -np.inf)
        min_cosines = (
            np.divide(
                thresholds, upper_bounds, out=zero_norm_fallback, where=upper_bounds > 0
            )
            - TOLERANCE
        )
        for rows in _batch_by_cosine(
            np.flatnonzero(min_cosines < COORDINATE_COSINE), min_cosines
        ):
            _prune_by_length(top_k, rows, min_cosines[rows], bucket)
        high_cosine_rows = np.flatnonzero(
            (min_cosines >= COORDINATE_COSINE) & (min_cosines <= 1)
        )
        if high_cosine_rows.size:
            coordinate_lists = _CoordinateLists(bucket)
            for rows in _batch_by_cosine(high_cosine_rows, min_cosines):
                coordinate_lists.prune(top_k, rows, min_cosines[rows])
    return top_k


def _iter_norm_buckets(shard: Vectors) -> Iterator[Vectors]:
    start = 0
    while start < len(shard.ids):
        norms = shard.lengths[start : start + MAX_BUCKET]
        size = max(MIN_BUCKET, np.count_nonzero(norms >= BUCKET_NORM_RATIO * norms[0]))
        yield shard.part(start, start + size)
        start += size


def _batch_by_cosine(rows: np.ndarray, min_cosines: np.ndarray) -> list[np.ndarray]:
    """Batch query indices by cosine threshold, so that queries in a batch scan similar parts of a bucket."""
    rows = rows[np.argsort(min_cosines[rows])]
    return [
        rows[start : start + QUERY_BATCH_SIZE]
        for start in range(0, len(rows), QUERY_BATCH_SIZE)
    ]


def _prune_by_length(
    top_k: TopK, rows: np.ndarray, min_cosines: np.ndarray, bucket: Vectors
) -> None:
    """Score the candidates with a large enough norm, and verify those that could enter the top k."""
    candidates = bucket.part(
        0,
        np.count_nonzero(
            bucket.lengths >= max(min_cosines.min(), 0) * bucket.lengths[0]
        ),
    )
    scores = top_k.queries.matrix[rows] @ candidates.matrix.T
    k = top_k.scores.shape[1]
    upper_bounds = top_k.queries.lengths[rows] * bucket.lengths[0]
    thresholds = np.maximum(min_cosines, -1 - TOLERANCE) * upper_bounds
    if scores.shape[1] > k:
        thresholds = np.maximum(
            thresholds,
            np.partition(scores, -k - 1, axis=1)[:, -k - 1] - TOLERANCE * upper_bounds,
        )
    query_idx, candidate_idx = np.nonzero(scores >= thresholds[:, None])
    top_k.verify(rows[query_idx], candidates, candidate_idx)


class _CoordinateLists:
    """Per-coordinate sorted index of a bucket's unit vectors."""

    def __init__(self, bucket: Vectors) -> None:
        self.bucket = bucket
        self.directions = (
            bucket.matrix / np.maximum(bucket.lengths, np.finfo(float).tiny)[:, None]
        )
        order = np.argsort(self.directions.T, axis=1)
        coordinates = np.arange(len(order))[:, None]
        self.members = order.ravel()
        self.values = self._apart(
            coordinates, self.directions[order, coordinates]
        ).ravel()

    def prune(self, top_k: TopK, rows: np.ndarray, min_cosines: np.ndarray) -> None:
        """Verify the candidates within the feasible ranges of each query's largest-magnitude coordinates."""
        directions = top_k.queries.matrix[rows] / top_k.queries.lengths[rows, None]
        focus_coords = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS_COORDINATES]
        # Triangle inequality: a candidate's and a query's angles to an axis differ by at most the angle between them.
        axis_angles = np.arccos(
            np.clip(np.take_along_axis(directions, focus_coords, axis=1), -1, 1)
        )
        max_angles = np.arccos(min_cosines)[:, None]
        low = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - TOLERANCE
        high = np.cos(np.maximum(axis_angles - max_angles, 0)) + TOLERANCE
        starts = np.searchsorted(
            self.values, self._apart(focus_coords[:, 0], low[:, 0])
        )
        ends = np.searchsorted(
            self.values, self._apart(focus_coords[:, 0], high[:, 0]), side="right"
        )
        query_idx, offsets = expand_run_indices(ends - starts)
        candidate_idx = self.members[starts[query_idx] + offsets]
        for column in range(1, focus_coords.shape[1]):
            values = self.directions[candidate_idx, focus_coords[query_idx, column]]
            feasible = (values >= low[query_idx, column]) & (
                values <= high[query_idx, column]
            )
            query_idx = query_idx[feasible]
            candidate_idx = candidate_idx[feasible]
        top_k.verify(rows[query_idx], self.bucket, candidate_idx)

    @staticmethod
    def _apart(coordinates: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Offset values in [-1, 1] by coordinate so that all per-coordinate lists form one sorted array."""
        return 4 * coordinates + values
