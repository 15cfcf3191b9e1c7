"""Tests for the beat detectors, using synthetic ECG leads with known beat positions."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulseward.functions.qrs import adaptive_beats
from pulseward.functions.signals import (
    CONTEXT_SECONDS,
    count_unmatched_beats,
    local_peaks,
    threshold_beats,
)
from tests.building import make_ecg

DURATION = 60


def make_beat_times(bpm: float, seed: int = 0) -> np.ndarray:
    times = np.cumsum(np.random.default_rng(seed).uniform(0.9, 1.1, 300) * 60 / bpm)
    return times[times < DURATION - 0.5]


def assert_detects_beats(
    amplitudes: np.ndarray, times: np.ndarray, fs: float = 125
) -> None:
    detected = adaptive_beats(amplitudes, fs)
    tolerance = 0.05 * fs
    assert (
        count_unmatched_beats(times * fs, detected, tolerance),
        count_unmatched_beats(detected, times * fs, tolerance),
    ) == (0, 0)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0.0, 0.5, 0.6, 0.6, 1.0]), min_size=1, max_size=60),
    st.integers(1, 6),
)
def test_local_peaks_match_brute_force(values, radius):
    expected = [
        i
        for i, value in enumerate(values)
        if value > max([0.5, *values[max(i - radius, 0) : i]])
        and value == max(values[i : i + radius + 1])
    ]
    assert local_peaks(np.array(values), 0.5, radius).tolist() == expected


def test_threshold_detector_picks_first_sample_of_plateau():
    amplitudes = np.full(200, np.nan)
    amplitudes[[40, 41, 42, 68, 120, 145]] = 1.0
    assert threshold_beats(amplitudes, 125).tolist() == [40, 68, 120]


@pytest.mark.parametrize("fs", [62.5, 125, 250])
@pytest.mark.parametrize("per_minute", [40, 75, 150])
def test_detects_beats_at_typical_heart_and_sampling_rates(per_minute, fs):
    times = make_beat_times(per_minute)
    assert_detects_beats(make_ecg(times, DURATION, fs), times, fs)


@pytest.mark.parametrize("scale", [0.02, -1, 300])
def test_weak_and_inverted_leads_with_noise_and_drift(scale):
    times = make_beat_times(80)
    seconds = np.arange(DURATION * 125) / 125
    noise_and_drift = np.random.default_rng(1).normal(
        0, 0.04, len(seconds)
    ) + 0.8 * np.sin(2 * np.pi * 0.25 * seconds)
    assert_detects_beats(
        scale * (make_ecg(times, DURATION) + noise_and_drift + 5), times
    )


def test_threshold_adapts_to_decaying_amplitude():
    times = make_beat_times(70)
    assert_detects_beats(
        make_ecg(times, DURATION) * np.geomspace(1, 0.02, DURATION * 125), times
    )


def test_searchback_detects_low_amplitude_beat():
    times = make_beat_times(70)
    assert_detects_beats(
        make_ecg(np.delete(times, 30), DURATION)
        + 0.42 * make_ecg(times[30:31], DURATION),
        times,
    )


def test_signal_gap_causes_no_false_positives():
    times = make_beat_times(70)
    amplitudes = make_ecg(times, DURATION) + 3
    start, stop = times[20] + 0.45, times[25] + 0.45
    amplitudes[int(start * 125) : int(stop * 125)] = np.nan
    assert_detects_beats(amplitudes, times[(times < start) | (times > stop)])


@pytest.mark.parametrize("fs", [62.5, 125])
@pytest.mark.parametrize("seed", range(10))
def test_detection_on_overlapping_chunks_matches_full_signal(seed, fs):
    rng, parts = np.random.default_rng(seed), []
    for _ in range(30):
        times = make_beat_times(rng.uniform(30, 140), seed)[:20]
        lead = sum(
            rng.choice([1, 1, 1, 0.42, 0]) * make_ecg([time], 15, fs) for time in times
        )
        noisy_lead = rng.choice([0.03, 1]) * lead + rng.normal(
            0, rng.choice([0, 0.005]), len(lead)
        )
        gap = np.full(
            int(rng.choice([0, 1, 3, 47]) * fs), rng.choice([np.nan, np.nan, 0.2])
        )
        parts += [noisy_lead[: rng.integers(100, len(lead))], gap]
    amplitudes = np.concatenate(parts)
    overlap = int(CONTEXT_SECONDS * fs)

    expected = adaptive_beats(amplitudes, fs).tolist()
    for chunk_size in (700, 5000, 20_000):
        actual = []
        for start in range(0, len(amplitudes), chunk_size):
            offset = max(start - overlap, 0)
            detected = offset + adaptive_beats(
                amplitudes[offset : start + chunk_size + overlap], fs
            )
            actual += detected[
                (detected >= start) & (detected < start + chunk_size)
            ].tolist()
        assert actual == expected and len(expected) > 50


@pytest.mark.parametrize(
    "amplitudes",
    [
        np.zeros(500),
        np.full(500, np.nan),
        np.ones(1),
        np.random.default_rng(2).normal(0, 1, 5000),
    ],
    ids=["flat", "missing", "one sample", "noise"],
)
def test_non_cardiac_signal_yields_no_beats(amplitudes):
    assert len(adaptive_beats(amplitudes, 125)) == 0
