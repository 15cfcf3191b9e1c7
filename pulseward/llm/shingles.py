"""Word shingling, Order MinHash sketches and edit distance between shingle sequences."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from pulseward.llm.texts import to_binary_array, mix64, split_words

WORD_TYPE = np.dtype("<u4")
# An odd multiplier: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Near-duplicates usually align within this distance of the diagonal, so try this band before the full one.
NARROW_BAND = 64
COLUMNS_AT_ONCE = 256


def hashed_words(texts: pa.Array) -> pa.Array:
    """Encode each text as packed 32-bit word hashes, ignoring case and ASCII punctuation."""
    words = split_words(texts, string.punctuation.encode())
    return to_binary_array(
        words.vocabulary_hashes().astype(WORD_TYPE)[words.codes],
        words.bounds * WORD_TYPE.itemsize,
    )


def hash_shingles(words: bytes, size: int) -> np.ndarray:
    """Hash each shingle of ``size`` words, in order. Shorter input yields one shingle, and empty input yields none."""
    word_hashes = np.frombuffer(words, WORD_TYPE)
    size = max(1, min(size, len(word_hashes)))
    shingle_hashes = np.full(len(word_hashes) - size + 1, size, np.uint64)
    for offset in range(size):
        shingle_hashes = (
            shingle_hashes * GOLDEN_RATIO_64
            + word_hashes[offset : offset + len(shingle_hashes)]
        )
    return shingle_hashes


def labelled(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index so that repeated shingles in a text are distinct."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    occurrence = np.empty(len(shingles), np.uint64)
    occurrence[order] = np.arange(len(shingles)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    return mix64(mix64(shingles) + occurrence)


class OrderMinHash:
    """MinHash variant whose sketches match only if the sampled shingles have the same order (Marcais et al., 2019)."""

    def __init__(self, n_hashes: int, n_minima: int) -> None:
        self._n_minima = n_minima
        self._seeds = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64))
        self._masks = (self._seeds >> 32).astype(np.uint32)[:, None]
        self._multipliers = self._seeds.astype(np.uint32)[:, None] | 1

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return one value per hash function, combining its lowest-hashing labelled shingles in text order."""
        if not len(shingles):
            return np.empty(0, np.int64)
        labels = labelled(shingles)
        hashes = ((labels.astype(np.uint32) ^ self._masks) * self._multipliers) >> 1
        min_positions = []
        for _ in range(min(self._n_minima, len(labels))):
            min_positions.append(hashes.argmin(axis=1))
            hashes[np.arange(len(hashes)), min_positions[-1]] = np.iinfo(np.uint32).max
        signature = self._seeds
        for sampled in labels[np.sort(min_positions, axis=0)]:
            signature = signature * GOLDEN_RATIO_64 + sampled
        return signature.view(np.int64)


def within_edits(first: np.ndarray, second: np.ndarray, limit: int) -> bool:
    """Return whether the Levenshtein distance between the two sequences is at most ``limit``."""
    shorter, longer = sorted((first.tolist(), second.tolist()), key=len)
    band = (limit - len(longer) + len(shorter)) // 2
    if band < 0 or len(set(longer).difference(shorter)) > limit:
        return False
    return any(
        _banded_distance(longer, shorter, width) <= limit
        for width in sorted({min(band, NARROW_BAND), band})
    )


def _banded_distance(rows: Sequence[int], columns: Sequence[int], band: int) -> int:
    """Compute the banded edit distance with the bit-parallel algorithm of Myers (1999).

    The result is exact if an optimal alignment stays within ``band`` of the start and end diagonals, and is an
    upper bound otherwise. Each column of the DP matrix is stored as two bit vectors marking its +1 (``vp``) and
    -1 (``vn``) vertical deltas. They cover only the rows in the band and slide down after each block of columns.
    """
    top = bottom = top_distance = vp = vn = 0
    for start in range(0, len(columns), COLUMNS_AT_ONCE):
        block = columns[start : start + COLUMNS_AT_ONCE]
        n_leaving = max(0, start - band) - top
        n_entering = (
            min(len(rows), start + len(block) + len(rows) - len(columns) + band)
            - bottom
        )
        top_distance += (
            (vp & _low_bits_mask(n_leaving)).bit_count()
            - (vn & _low_bits_mask(n_leaving)).bit_count()
            + len(block)
        )
        vp = (vp | (_low_bits_mask(n_entering) << (bottom - top))) >> n_leaving
        vn = vn >> n_leaving
        top, bottom = top + n_leaving, bottom + n_entering
        match_masks = dict.fromkeys(block, 0)
        band_mask = _low_bits_mask(bottom - top)
        for position, symbol in enumerate(rows[top:bottom]):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << position
        for symbol in block:
            match_or_vn = match_masks[symbol] | vn
            diagonal_zero = (((match_or_vn & vp) + vp) ^ vp) | match_or_vn
            hp = ((vn | ((diagonal_zero | vp) ^ band_mask)) << 1) | 1
            hn = (vp & diagonal_zero) << 1
            vp = (hn | ((diagonal_zero | hp) ^ band_mask)) & band_mask
            vn = hp & diagonal_zero & band_mask
    return top_distance + vp.bit_count() - vn.bit_count()


def _low_bits_mask(n_bits: int) -> int:
    return (1 << n_bits) - 1
