"""Frequency-domain heart rate variability: low-frequency (blood pressure) and high-frequency (respiratory) power.

The seven features ignore beat order and cannot capture these oscillations, which weaken as patients deteriorate.
Bands and window length follow "Heart Rate Variability: Standards of Measurement" (Task Force, 1996).
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.domain import PATIENT_KEY, SEGMENT_KEY
from pulseward.operators.beats import plausible_interval

WINDOW_SECONDS = 300
# In hertz. The first two edges bound the low band and the last two bound the high band.
BAND_EDGES = (0.04, 0.15, 0.4)
# Minimum fraction of a window that plausible intervals must cover for it to be included.
MIN_COVERAGE = 0.8
# Beats are snapped to a uniform grid of this many points per window, 37 ms apart, so that an FFT can be used.
GRID_POINTS = 8192


def compute_band_powers(linked_beats: DataFrame) -> DataFrame:
    """Compute each patient's mean ``low_power`` and ``high_power`` over five-minute windows, and their ratio.

    A window holds at most 1,000 plausible intervals, so group size stays bounded even for long stays.
    """
    beat_time_s = F.col("beat_i") / F.col("fs")
    intervals = linked_beats.withColumn(
        "ms", plausible_interval("previous_i", "beat_i")
    ).dropna(subset="ms")
    windows = (
        intervals.groupBy(*SEGMENT_KEY, F.floor(beat_time_s / WINDOW_SECONDS))
        .agg(
            # A single aggregation keeps both arrays aligned, at a quarter of the size of an array of structs.
            F.collect_list((beat_time_s % WINDOW_SECONDS).cast("float")).alias(
                "seconds"
            ),
            F.collect_list(F.col("ms").cast("float")).alias("intervals_ms"),
            F.sum("ms").alias("covered_ms"),
        )
        .where(F.col("covered_ms") >= MIN_COVERAGE * WINDOW_SECONDS * 1000)
    )

    @F.pandas_udf("low DOUBLE, high DOUBLE")
    def band_powers_udf(seconds: pd.Series, intervals_ms: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(window_powers, seconds, intervals_ms), columns=["low", "high"]
        )

    band_powers = windows.select(
        *PATIENT_KEY, band_powers_udf("seconds", "intervals_ms").alias("power")
    )
    return band_powers.groupBy(*PATIENT_KEY).agg(
        F.count("*").alias("n_windows"),
        F.avg("power.low").alias("low_power"),
        F.avg("power.high").alias("high_power"),
        F.try_divide(F.sum("power.low"), F.sum("power.high")).alias("low_to_high"),
    )


def window_powers(seconds: np.ndarray, intervals_ms: np.ndarray) -> tuple[float, float]:
    """Return the power (variance) of the intervals in the low and high bands, in squared milliseconds.

    Uses a Hann-tapered periodogram of unevenly spaced samples. Intervals are weighted by duration and gaps
    have zero weight, so no interpolation is needed.
    """
    phases = seconds / WINDOW_SECONDS
    durations = intervals_ms / 1000
    taper = np.sin(np.pi * phases) ** 2
    shifted_ms = intervals_ms - intervals_ms.min()
    weighted_deviations = (
        (shifted_ms - np.average(shifted_ms, weights=durations * taper))
        * durations
        * taper
    )
    grid = np.bincount(
        np.rint(phases * GRID_POINTS).astype(np.int64) % GRID_POINTS,
        weighted_deviations,
        GRID_POINTS,
    )
    low_start, high_start, high_end = (
        round(edge * WINDOW_SECONDS) for edge in BAND_EDGES
    )
    power = (
        2
        * np.abs(np.fft.rfft(grid)[:high_end]) ** 2
        / (WINDOW_SECONDS * np.dot(durations, taper**2))
    )
    return power[low_start:high_start].sum(), power[high_start:].sum()
