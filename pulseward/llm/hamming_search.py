"""Approximate maximum inner product search by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Rotations learned by iterative quantisation (ITQ: Gong and Lazebnik, 2011) map each vector's direction to a binary
code. Codes are split into substrings, and every shard builds one hash table per substring. If two codes are within
Hamming distance ``r``, at least one of their ``m`` substrings is within ``r // m``, so probing the tables up to that
distance retrieves every code within the radius. The candidates are then reranked by exact inner product.

The search radius adapts to each query. Its current ``k``-th best score gives the maximum angle at which a vector in
the shard could still enter the top k, and the radius is the Hamming distance that achieves the target recall at that
angle. It shrinks as better candidates are found. See ``vectors`` for the input schema and edge case handling; this
module also excludes zero vectors.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.llm.texts import (
    lengths_to_offsets,
    to_binary_array,
    nondeterministic_udf,
    flatten_bytes,
)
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

ROTATION_STEPS = 20
CALIBRATION_QUERIES = 256
CALIBRATION_NEIGHBOURS = 10
# Maximum number of query-candidate pairs per batch when probing a shard.
PAIR_BATCH_SIZE = 2**21


@dataclass(frozen=True)
class CodeSettings:
    """Encoder settings. Codes have ``64 * words`` bits and are fitted on at most ``sample_size`` hash-sampled vectors."""

    words: int = 2
    wanted_recall: float = 0.95
    sample_size: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class BinaryEncoder:
    """Projects vectors to binary codes. The search radius is ``margin`` standard deviations above the mean distance."""

    projection: np.ndarray
    margin: float

    def codes(self, matrix: np.ndarray) -> np.ndarray:
        return np.packbits(matrix @ self.projection > 0, axis=1).view(np.uint64)

    def column(self, spark: SparkSession) -> Column:
        """Return a column expression that encodes ``embedding`` as a binary code."""

        def encode(embeddings: pa.Array) -> pa.Array:
            codes = self.codes(to_matrix(embeddings, len(self.projection)))
            return to_binary_array(
                codes, np.arange(len(codes) + 1) * codes.shape[1] * codes.itemsize
            )

        return nondeterministic_udf(spark, encode, "binary")("embedding")

    def distance_at(self, cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and standard deviation of the Hamming distance at each cosine similarity."""
        n_bits = self.projection.shape[1]
        mismatch_prob = np.arccos(np.clip(cosines, -1, 1)) / np.pi
        return n_bits * mismatch_prob, np.sqrt(
            n_bits * mismatch_prob * (1 - mismatch_prob) + 1
        )

    def radius(self, cosines: np.ndarray) -> np.ndarray:
        mean, std = self.distance_at(cosines)
        return np.ceil(mean + self.margin * std).astype(np.int32)


@dataclass(frozen=True)
class HammingIndex:
    """Reusable, sharded index of all valid vectors and their binary codes."""

    coder: BinaryEncoder
    shards: DataFrame
    grid: BlockSizes

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return up to ``k`` approximate top matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``."""
        if k < 1:
            raise ValueError("k must be at least 1")
        encoder = self.coder
        dim = len(self.coder.projection)

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            tables = SubstringTables(_extract_codes(shard))
            candidates = to_vector_arrays(shard, dim)
            batch_size = max(1, PAIR_BATCH_SIZE // shard.num_rows)
            batches = (
                block.slice(start, batch_size)
                for start in range(0, block.num_rows, batch_size)
            )
            return pa.concat_tables(
                _search_nearest(batch, tables, candidates, encoder, k)
                for batch in batches
            )

        queries = _nonzero_vectors(queries)
        last_shard = self.shards.agg(F.zeroifnull(F.max("shard"))).first()[0]
        encoded = queries.withColumn("code", encoder.column(queries.sparkSession))
        routed = encoded.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard)))
        )
        return search_grid(
            routed,
            count_query_blocks(queries, dim, self.grid),
            self.shards,
            search_shard,
            k,
        )


def build_index(
    candidates: DataFrame,
    settings: CodeSettings = CodeSettings(),
    grid: BlockSizes = BlockSizes(),
) -> HammingIndex:
    """Fit the encoder on a sample, then encode and store all valid nonzero vectors."""
    vectors = _nonzero_vectors(candidates)
    n_vectors, dim = get_shape(vectors)
    sample_key = F.pmod(
        F.xxhash64(F.lit(settings.seed), "vec_id"), F.lit(max(n_vectors, 1))
    )
    sample = (
        vectors.filter(sample_key < 2 * settings.sample_size)
        .orderBy(sample_key, "vec_id")
        .limit(settings.sample_size)
    )
    encoder = fit_encoder(to_matrix(sample.toArrow()["embedding"], dim), settings)
    encoded = vectors.withColumn("code", encoder.column(vectors.sparkSession))
    return HammingIndex(encoder, shard_by_norm(encoded, n_vectors, dim, grid), grid)


def fit_encoder(sample: np.ndarray, settings: CodeSettings) -> BinaryEncoder:
    """Fit enough ITQ rotations of the principal axes to fill the code, then calibrate the margin on nearest neighbours."""
    directions = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    n_bits = 64 * settings.words
    rng = np.random.default_rng(settings.seed)
    axes = np.linalg.eigh(directions.T @ directions)[1][:, -n_bits:]
    rotations = [
        axes @ _fit_itq_rotation(directions @ axes, rng)
        for _ in range(math.ceil(n_bits / axes.shape[1]))
    ]
    encoder = BinaryEncoder(
        np.hstack(rotations)[:, :n_bits],
        max(0.0, NormalDist().inv_cdf(settings.wanted_recall)),
    )
    if len(sample) <= CALIBRATION_NEIGHBOURS:
        return encoder
    cosines = directions[:CALIBRATION_QUERIES] @ directions.T
    codes = encoder.codes(directions)
    neighbour_idx = np.argsort(-cosines, axis=1)[:, 1 : CALIBRATION_NEIGHBOURS + 1]
    distances = np.bitwise_count(
        codes[neighbour_idx] ^ codes[: len(neighbour_idx), None]
    ).sum(axis=2)
    mean, std = encoder.distance_at(np.take_along_axis(cosines, neighbour_idx, axis=1))
    empirical_margin = np.quantile((distances - mean) / std, settings.wanted_recall)
    return BinaryEncoder(
        encoder.projection, max(encoder.margin, float(empirical_margin))
    )


def _fit_itq_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Minimise quantisation error by alternating sign assignment and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))[0]
    for _ in range(ROTATION_STEPS if len(points) > len(rotation) else 0):
        u, _, vt = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vt
    return rotation


class SubstringTables:
    """One hash table per substring of a shard's codes, sized to hold a few codes per bucket.

    With ``m`` tables, search step ``s`` probes table ``s % m`` at Hamming distance ``s // m``. Any code not retrieved
    by steps 0 to ``r`` differs from the query in more than ``r`` bits.
    """

    def __init__(self, codes: np.ndarray) -> None:
        n_bits = 64 * codes.shape[1]
        substring_bits = max(4, len(codes).bit_length() - 3)
        self._substrings = np.array_split(
            np.arange(n_bits), math.ceil(n_bits / substring_bits)
        )
        self._tables = []
        for substring, keys in zip(self._substrings, self.keys(codes)):
            members = np.argsort(keys)
            sizes = np.bincount(keys, minlength=2 ** len(substring))
            self._tables.append(
                (
                    lengths_to_offsets(sizes),
                    sizes,
                    members,
                    np.ascontiguousarray(codes[members].T),
                )
            )

    def __len__(self) -> int:
        return len(self._substrings)

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Return the code substrings as integer bucket keys, with one row per table."""
        bits = np.unpackbits(codes.view(np.uint8), axis=1)
        return np.array(
            [
                bits[:, substring] @ (1 << np.arange(len(substring)))
                for substring in self._substrings
            ]
        )

    def probe(
        self, step: int, keys: np.ndarray, codes: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one probe step and return the query and candidate indices of the pairs within each query's radius."""
        distance, table_idx = divmod(step, len(self))
        bucket_starts, bucket_sizes, members, member_words = self._tables[table_idx]
        active = np.flatnonzero(radii >= step)
        probe_keys = keys[table_idx, active, None] ^ np.flatnonzero(
            np.bitwise_count(np.arange(len(bucket_sizes))) == distance
        )
        sizes = bucket_sizes.take(probe_keys)
        hit_counts = sizes.sum(axis=1)
        sizes = sizes.ravel()
        positions = np.repeat(
            bucket_starts.take(probe_keys.ravel()) - lengths_to_offsets(sizes)[:-1],
            sizes,
        )
        positions += np.arange(len(positions))
        remaining_radii = np.repeat(radii[active], hit_counts)
        for query_words, candidate_words in zip(codes[active].T, member_words):
            remaining_radii -= np.bitwise_count(
                np.repeat(query_words, hit_counts) ^ candidate_words.take(positions)
            )
        matches = np.flatnonzero(remaining_radii >= 0)
        return np.repeat(
            active, np.diff(np.searchsorted(matches, lengths_to_offsets(hit_counts)))
        ), members.take(positions[matches])


def _search_nearest(
    block: pa.Table,
    tables: SubstringTables,
    candidates: Vectors,
    encoder: BinaryEncoder,
    k: int,
) -> pa.Table:
    """Probe all tables in rounds, reranking new candidates and tightening the search radii after each round."""
    queries = to_vector_arrays(block, len(encoder.projection))
    codes = _extract_codes(block)
    top_k = TopK(queries, k)
    keys = tables.keys(codes)
    n_candidates = len(candidates.ids)
    seen = np.zeros(len(codes) * n_candidates, bool)
    for first_step in range(0, encoder.projection.shape[1] + 1, len(tables)):
        radii = encoder.radius(
            top_k.scores[:, -1] / queries.lengths / candidates.lengths[0]
        )
        if first_step > radii.max():
            break
        previously_seen = seen.copy()
        for step in range(first_step, first_step + len(tables)):
            query_idx, candidate_idx = tables.probe(step, keys, codes, radii)
            seen[query_idx * n_candidates + candidate_idx] = True
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(seen != previously_seen), n_candidates
        )
        top_k.verify(query_idx, candidates, candidate_idx)
    return top_k.table()


def _nonzero_vectors(df: DataFrame) -> DataFrame:
    return prepare_vectors(df).filter(F.col("length") > 0)


def _extract_codes(table: pa.Table) -> np.ndarray:
    return (
        flatten_bytes(table["code"].combine_chunks())[0]
        .copy()
        .view(np.uint64)
        .reshape(table.num_rows, -1)
    )
