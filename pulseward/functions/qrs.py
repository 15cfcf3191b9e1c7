"""Adaptive beat detector for weak, noisy and inverted leads. Runs on executors.

Based on Pan and Tompkins, "A Real-Time QRS Detection Algorithm" (1985): band-pass filter, differentiate, square and
average, then compare the peaks with thresholds between a noise level and a signal level, and search back
through long RR intervals at half the threshold. The paper's levels are running averages, so each decision depends on
all earlier ones. This version uses rolling medians, so a single spike cannot suppress later detections.

Every window has a bounded duration, and the detector resets after a long gap. The total context needed is
27 seconds, within ``signals.CONTEXT_SECONDS``, so chunked and whole-recording processing give the same beats.
"""

import numpy as np

from pulseward.functions.signals import local_peaks

# Durations in seconds.
SMOOTHING = 0.03
BASELINE = 0.16
QRS_WIDTH = 0.15
REFRACTORY = 0.2
T_WAVE_REACH = 0.36
LONGEST_INTERVAL = 2.0
LONGEST_BRIDGE = 2.0
MEDIAN_REACH = 5.0
LONGEST_SEARCHED_PAUSE = 4.0
# Maximum number of peaks and intervals on each side of a local median window.
LEVEL_NEIGHBOURS, INTERVAL_NEIGHBOURS = 8, 4
# Relative position of the threshold between the noise level (0) and the signal level (1).
THRESHOLD_RATIO = 0.25
# An RR interval over this multiple of the local median likely has a missed beat. Both parts are then searched again.
MISSED_BEAT_PAUSE, N_SEARCHES = 1.66, 2
# Minimum signal-to-noise ratio, below which a lead is treated as pure noise.
MIN_CONTRAST = 5.0
# Slopes below this fraction of the amplitude are treated as rounding errors.
ROUNDING_TOLERANCE = 1e-9


def adaptive_beats(amplitudes: np.ndarray, fs: float) -> np.ndarray:
    """Return the positions of the QRS complexes. Detection is invariant to amplitude scale, offset and sign."""
    valid_indices = np.flatnonzero(~np.isnan(amplitudes))
    beats = [np.empty(0, np.int64)]
    for span in np.split(
        valid_indices,
        np.flatnonzero(np.diff(valid_indices) > max(LONGEST_BRIDGE * fs, 1)) + 1,
    ):
        if len(span) > 1:
            # Interpolate across short gaps, because a jump to zero would look like a beat.
            interpolated = np.interp(
                np.arange(span[0], span[-1] + 1), span, amplitudes[span]
            )
            beats.append(span[0] + _detect_contiguous_beats(interpolated, fs))
    return np.concatenate(beats)


def _detect_contiguous_beats(amplitudes: np.ndarray, fs: float) -> np.ndarray:
    def to_samples(duration: float) -> int:
        return min(max(round(duration * fs), 1), len(amplitudes))

    smoothed = _moving_average(amplitudes, to_samples(SMOOTHING))
    bandpassed = smoothed - _moving_average(smoothed, to_samples(BASELINE))
    energy = _moving_average(np.gradient(bandpassed) ** 2, to_samples(QRS_WIDTH))
    energy[
        energy
        <= _moving_average((ROUNDING_TOLERANCE * smoothed) ** 2, to_samples(QRS_WIDTH))
    ] = 0
    peaks = local_peaks(energy, 0, to_samples(REFRACTORY))
    if len(peaks) == 0:
        return peaks

    strength = _peak_strength(
        energy, peaks, to_samples(LONGEST_INTERVAL / 2), to_samples(MEDIAN_REACH)
    )
    strength[_is_t_wave(peaks, energy[peaks], to_samples(T_WAVE_REACH))] = 0
    complexes = peaks[
        _search_back(
            peaks,
            strength,
            to_samples(LONGEST_SEARCHED_PAUSE),
            to_samples(MEDIAN_REACH),
        )
    ]
    windows = _window_indices(complexes, to_samples(QRS_WIDTH / 2), len(bandpassed))
    return np.unique(
        windows[np.arange(len(complexes)), np.abs(bandpassed[windows]).argmax(axis=1)]
    )


def _window_indices(centres: np.ndarray, radius: int, length: int) -> np.ndarray:
    """Return the indices within ``radius`` of each centre, reflected at the array boundaries."""
    period = max(2 * length - 2, 1)
    positions = (centres[:, None] + np.arange(-radius, radius + 1)) % period
    return np.minimum(positions, period - positions)


def _local_median(
    values: np.ndarray, positions: np.ndarray, n_neighbours: int, radius: int
) -> np.ndarray:
    """Return the lower median of each value and its neighbours positioned within ``radius``."""
    indices = np.arange(len(values))[:, None] + np.arange(
        -n_neighbours, n_neighbours + 1
    )
    clipped = indices.clip(0, len(values) - 1)
    in_window = (indices == clipped) & (
        np.abs(positions[clipped] - positions[:, None]) <= radius
    )
    sorted_values = np.sort(np.where(in_window, values[clipped], np.inf))
    return sorted_values[np.arange(len(values)), (in_window.sum(axis=1) - 1) // 2]


def _moving_average(values: np.ndarray, width: int) -> np.ndarray:
    radius = width // 2
    padded = np.concatenate(
        (values[:1].repeat(radius), values, values[-1:].repeat(radius))
    )
    return np.convolve(padded, np.full(2 * radius + 1, 1 / (2 * radius + 1)), "valid")


def _peak_strength(
    energy: np.ndarray, peaks: np.ndarray, radius: int, median_radius: int
) -> np.ndarray:
    """Return each peak's height divided by its local threshold, or 0 where the signal-to-noise ratio is too low.

    In the window around a peak, the maximum energy estimates the signal level and the lower quartile the noise level.
    """
    sorted_energy = np.sort(energy[_window_indices(peaks, radius, len(energy))])
    signal, noise = (
        _local_median(sorted_energy[:, rank], peaks, LEVEL_NEIGHBOURS, median_radius)
        for rank in (-1, radius // 2)
    )
    return (
        energy[peaks]
        / (noise + THRESHOLD_RATIO * (signal - noise))
        * (signal >= MIN_CONTRAST * noise)
    )


def _is_t_wave(peaks: np.ndarray, heights: np.ndarray, max_distance: int) -> np.ndarray:
    """Flag peaks that closely follow a peak more than twice their height."""
    return np.append(
        False, (np.diff(peaks) < max_distance) & (heights[1:] < heights[:-1] / 2)
    )


def _search_back(
    peaks: np.ndarray, strength: np.ndarray, max_interval: int, median_radius: int
) -> np.ndarray:
    """Return a beat mask: peaks above the threshold, plus the strongest above half of it in each long RR interval."""
    is_beat = strength > 1
    for _ in range(N_SEARCHES):
        beats = np.flatnonzero(is_beat)
        candidates = np.flatnonzero(~is_beat & (strength > 0.5))
        if len(beats) < 2 or len(candidates) == 0:
            break
        intervals = np.minimum(np.diff(peaks[beats], append=np.inf), max_interval)
        median_intervals = _local_median(
            intervals, peaks[beats], INTERVAL_NEIGHBOURS, median_radius
        )
        needs_search = (intervals > MISSED_BEAT_PAUSE * median_intervals) & (
            intervals < max_interval
        )
        candidates = candidates[np.argsort(-strength[candidates], kind="stable")]
        interval_indices, strongest = np.unique(
            np.searchsorted(beats, candidates), return_index=True
        )
        is_beat[
            candidates[strongest][np.append(False, needs_search)[interval_indices]]
        ] = True
    return is_beat
