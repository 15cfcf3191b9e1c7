"""Helpers for processing text in size-bounded Arrow batches and working with the resulting ragged arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pulseward.session import apply_default_settings

# A task's working memory is a small multiple of this or of the longest text, whichever is larger.
BATCH_BYTES = 2**21


def sanitized_text() -> Column:
    """Return the ``text`` column, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_digest() -> Column:
    """Return the 16-byte MD5 digest of ``text`` for use as a join key. Null is hashed as the empty string."""
    return F.unhex(F.md5(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to non-null strings or lists in batches of a few MB."""

    def apply_in_batches(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in _bounded_slices(values)])

    return nondeterministic_udf(spark, apply_in_batches, return_type)


def nondeterministic_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF for wide rows, marked nondeterministic so that filters do not re-evaluate it."""
    apply_default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * BATCH_BYTES)}
    )
    return F.arrow_udf(func, return_type).asNondeterministic()


def _bounded_slices(values: pa.Array) -> Iterator[pa.Array]:
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    batch_ids = lengths_to_offsets(sizes.to_numpy())[:-1] // BATCH_BYTES
    batch_offsets = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(values)]
    return (values[start:end] for start, end in pairwise(batch_offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets: the start of each run, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and the position within that run for each element of the concatenated runs."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array over ``data``, split at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at the given offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word. Hashes are stable across batches."""
        data, offsets = flatten_bytes(self.vocabulary)
        _, positions = expand_run_indices(np.diff(offsets))
        byte_hashes = mix64(((positions + 1) << 8 | data).astype(np.uint64))
        return np.add.reduceat(byte_hashes, offsets[:-1])


def split_words(texts: pa.Array, separators: bytes = b"") -> Words:
    """Lowercase the texts and tokenize them on whitespace and the given ASCII separators."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    normalized = data.tobytes().translate(
        bytes.maketrans(separators, b" " * len(separators))
    )
    tokens = pc.utf8_split_whitespace(
        to_binary_array(np.frombuffer(normalized, np.uint8), offsets).view(pa.string())
    )
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    return Words(
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        encoded.dictionary,
    )
