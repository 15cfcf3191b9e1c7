"""Byte-level BPE encoding and decoding with a given vocabulary, in one pass without a shuffle.

``pretokenize`` splits each batch of texts into pieces. Each distinct piece is merged once and stored in a
bounded cache per worker process. Null text is encoded as an empty string, and null ids decode to empty
bytes. There are no special tokens. Duplicate rows get identical encodings, and texts are never truncated.
"""

import base64
import heapq
from collections.abc import Mapping, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.llm.pretokenize import PieceScanner
from pulseward.llm.texts import (
    batch_udf,
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sanitized_text,
)

MAX_CACHED_PIECES = 2**19
MAX_CACHED_PIECE_BYTES = 64
ID_TYPE = np.dtype("<i4")
FIELD_TYPES = {
    "ids": "array<int>",
    "offsets": "array<int>",
    "packed": "binary",
    "decoded": "binary",
}

Ranks = Mapping[bytes, int]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Load a vocabulary from a local file. Each line has a Base64 token and its rank, which is also its id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: some single bytes have no rank"
        )
    return ranks


def with_tokens(
    docs: DataFrame, ranks: Ranks, fields: Sequence[str] = ("ids", "offsets")
) -> DataFrame:
    """Add a ``tokens`` struct column with any of these fields:

    ``ids``: the text's token ids.
    ``offsets``: each token's starting byte offset. Any slice of ids decodes to the bytes between its offsets.
    ``packed``: the ids as little-endian 32-bit integers, the format that training jobs memory-map.
    ``decoded``: the decoded bytes, for a round-trip check without a second pass.
    """
    spark, scanner = docs.sparkSession, PieceScanner()
    # Workers reuse broadcast values, so the initially empty cache persists across tasks.
    broadcast_state = spark.sparkContext.broadcast(
        (dict(ranks), _tokens_by_id(ranks), {})
    )

    def encode(texts: pa.Array) -> pa.Array:
        (data, text_bounds), (vocab, tokens, cache) = (
            flatten_bytes(texts),
            broadcast_state.value,
        )
        piece_bounds = np.append(scanner.piece_starts(data, text_bounds), len(data))
        ids = _encode_pieces(to_binary_array(data, piece_bounds), vocab, cache)
        starts = lengths_to_offsets(
            pc.binary_length(tokens).fill_null(0).to_numpy()[ids]
        )
        bounds = np.searchsorted(starts, text_bounds)
        field_builders = {
            "ids": lambda: to_list_array(ids, bounds),
            "offsets": lambda: to_list_array(
                np.int32(starts[:-1] - np.repeat(text_bounds[:-1], np.diff(bounds))),
                bounds,
            ),
            "packed": lambda: to_binary_array(ids, bounds * ID_TYPE.itemsize),
            "decoded": lambda: _decode(tokens, to_list_array(ids, bounds)),
        }
        return pa.StructArray.from_arrays(
            [field_builders[name]() for name in fields], fields
        )

    return_type = ", ".join(f"{name} {FIELD_TYPES[name]}" for name in fields)
    return docs.withColumn(
        "tokens", batch_udf(spark, encode, return_type)(sanitized_text())
    )


def decoded(spark: SparkSession, ids: Column, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes. An out-of-vocabulary id raises an error."""
    decode_udf = batch_udf(spark, partial(_decode, _tokens_by_id(ranks)), "binary")
    return decode_udf(F.coalesce(ids, F.array()).cast(FIELD_TYPES["ids"]))


def merge_pairs(piece: bytes, ranks: Ranks) -> list[int]:
    """Encode a piece to token ids by repeatedly merging the lowest-ranked adjacent pair (leftmost on ties).

    Candidate pairs are kept in a heap, so a million-byte piece takes seconds rather than hours.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    # ``end_of[i]`` is the end offset of the token starting at byte ``i``, or 0 if no token starts there.
    end_of = [*range(1, size + 1), 0]
    start_of = list(range(-1, size))
    merge_heap = [
        (ranks[pair], i, i + 2)
        for i in range(size - 1)
        if (pair := piece[i : i + 2]) in ranks
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = end_of[start]
        if not middle or end_of[middle] != end:
            continue
        end_of[start], end_of[middle], start_of[end] = end, 0, start
        if start and (pair := piece[start_of[start] : end]) in ranks:
            heapq.heappush(merge_heap, (ranks[pair], start_of[start], end))
        if end < size and (pair := piece[start : end_of[end]]) in ranks:
            heapq.heappush(merge_heap, (ranks[pair], start, end_of[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(end_of) if end]


def _encode_pieces(
    pieces: pa.Array, ranks: Ranks, cache: dict[bytes, bytes]
) -> np.ndarray:
    """Return the token ids of all pieces, concatenated in input order."""

    def encode_and_cache(piece: bytes) -> bytes:
        ids = np.array(merge_pairs(piece, ranks), ID_TYPE).tobytes()
        if len(cache) >= MAX_CACHED_PIECES:
            cache.clear()
        if len(piece) <= MAX_CACHED_PIECE_BYTES:
            cache[piece] = ids
        return ids

    distinct = pieces.dictionary_encode()
    ids = pa.array(
        [
            cache.get(piece) or encode_and_cache(piece)
            for piece in distinct.dictionary.to_numpy(False)
        ],
        pa.binary(),
    )
    return flatten_bytes(ids.take(distinct.indices))[0].view(ID_TYPE)


def _tokens_by_id(ranks: Ranks) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def _decode(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    token_bytes = tokens.take(id_lists.flatten())
    if token_bytes.null_count:
        raise ValueError("an id is null or not in the vocabulary")
    data, token_bounds = flatten_bytes(token_bytes)
    return to_binary_array(
        data,
        token_bounds[lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())],
    )
