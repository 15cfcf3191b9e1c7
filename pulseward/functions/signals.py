"""Decoding and beat detection for a single signal chunk. These functions run on executors.

A *detector* takes amplitudes (NaN where missing) and their sampling rate and returns beat positions in
ascending order. It may only use the ``CONTEXT_SECONDS`` around each position, because long segments are
decoded in chunks.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from pulseward.domain import BEAT_RADIUS, BEAT_THRESHOLD

Detector = Callable[[np.ndarray, float], np.ndarray]

CONTEXT_SECONDS = 30

# Signal format -> (storage dtype, offset to subtract, missing-value sentinel after subtracting the offset).
SIGNAL_FORMATS = {16: ("<i2", 0, -32768), 80: ("u1", 128, -128)}


def read_frames(
    signal_file: pa.NativeFile, channels: list[dict], start: int, stop: int
) -> np.ndarray:
    """Read the raw samples of frames ``[start, stop)``, with one row per channel."""
    dtype = np.dtype(SIGNAL_FORMATS[channels[0]["signal_format"]][0])
    frame_bytes = len(channels) * dtype.itemsize
    content = signal_file.read_at((stop - start) * frame_bytes, start * frame_bytes)
    return np.frombuffer(content, dtype).reshape(stop - start, len(channels)).T


def to_amplitudes(raw_samples: np.ndarray, channel: dict) -> np.ndarray:
    """Convert a channel's raw samples to physical units, with NaN for missing samples."""
    _, offset, missing_value = SIGNAL_FORMATS[channel["signal_format"]]
    amplitudes = (raw_samples - float(offset + channel["baseline"])) / channel["gain"]
    amplitudes[raw_samples == offset + missing_value] = np.nan
    return amplitudes


def local_peaks(values: np.ndarray, threshold: float, radius: int) -> np.ndarray:
    """Return positions whose value exceeds the threshold and is the maximum within ``radius`` (earliest on ties)."""
    padding = np.full(radius + 1, -np.inf)
    padded = np.concatenate((padding[1:], values, padding))
    prev_values = padded[radius - 1 : -radius - 2]
    next_values = padded[radius + 1 : -radius]
    (candidates,) = (
        (values > threshold) & (values > prev_values) & (values >= next_values)
    ).nonzero()
    # Three values per candidate: the left window's maximum, the maximum from the candidate through its right
    # window, and an unused value for the gap to the next candidate.
    maxima = np.maximum.reduceat(
        padded, (candidates[:, None] + (0, radius, 2 * radius + 1)).ravel()
    )
    heights = values[candidates]
    return candidates[(heights > maxima[0::3]) & (heights == maxima[1::3])]


def threshold_beats(amplitudes: np.ndarray, fs: float) -> np.ndarray:
    """Detect beats as local peaks above a fixed threshold, ignoring unit and sampling rate (the default detector)."""
    return local_peaks(np.fmax(amplitudes, 0.0), BEAT_THRESHOLD, BEAT_RADIUS)


def count_unmatched_beats(
    beats: np.ndarray, reference: np.ndarray, tolerance: float
) -> int:
    """Count beats with no reference beat within ``tolerance``. ``reference`` must be sorted in ascending order."""
    n_matches = np.searchsorted(
        reference, beats + tolerance, "right"
    ) - np.searchsorted(reference, beats - tolerance, "left")
    return np.count_nonzero(n_matches == 0)
