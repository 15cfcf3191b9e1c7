"""Baseline heart rate per patient, computed by iterative outlier removal (sigma clipping)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.domain import PATIENT_KEY
from pulseward.operators.statistics import build_rate_histogram
from pulseward.session import broadcast_if_small
from pulseward.sources.storage import materialize

BASELINE_SCHEMA = (
    "patient_id BIGINT, n_samples BIGINT, n_kept BIGINT, n_rounds INT, "
    "baseline_hr DOUBLE, low_hr DOUBLE, high_hr DOUBLE"
)
# A monitor reports a few hundred distinct rates. Histograms with up to this many bins are clipped in one task.
MAX_CELLS_IN_TASK = 2**16
# The threshold is inclusive. This tolerance prevents floating-point error from clipping a rate exactly on it.
_TOLERANCE_FACTOR = 1 + 1e-12


def compute_clipped_baseline(runs: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Compute the mean and range of each patient's measured samples after iterative sigma clipping.

    Each iteration drops samples more than ``deviations`` standard deviations from the mean. Clipping runs on
    the patient's histogram, which has one bin per distinct rate regardless of the length of stay. Typical
    histograms need no additional shuffle per iteration; for larger ones, each is a distributed aggregation.
    """
    if deviations < 1:
        raise ValueError(
            "clipping closer than one deviation could discard every sample"
        )
    bins = materialize(build_rate_histogram(runs.filter(F.col("hr") > 0), PATIENT_KEY))
    skewed_keys = (
        bins.groupBy(*PATIENT_KEY)
        .count()
        .filter(F.col("count") > MAX_CELLS_IN_TASK)
        .select(*PATIENT_KEY)
    )
    if skewed_keys.isEmpty():
        return _clip_with_arrow(bins, deviations)
    skewed_keys = broadcast_if_small(materialize(skewed_keys))
    regular_bins, skewed_bins = (
        bins.join(skewed_keys, list(PATIENT_KEY), how)
        for how in ("left_anti", "left_semi")
    )
    return _clip_with_arrow(regular_bins, deviations).unionByName(
        _clip_distributed(materialize(skewed_bins), deviations)
    )


def _clip_distributed(bins: DataFrame, deviations: float) -> DataFrame:
    """Clip histograms without collecting their bins. Each iteration's per-patient stats filter the next one's input."""
    rate = F.col("hr").cast("double")
    weight = F.col("run_len")
    n_kept = F.sum("run_len")

    def squared_diff(value: Column) -> Column:
        return (value - F.col("baseline_hr")) ** 2

    inliers = bins.withColumns(
        {"n_samples": F.lit(0), "n_kept": F.lit(0), "n_rounds": F.lit(0)}
    )
    while True:
        stats = inliers.groupBy(*PATIENT_KEY).agg(
            F.greatest(F.max("n_samples"), n_kept).alias("n_samples"),
            n_kept.alias("n_kept"),
            (F.max("n_rounds") + (n_kept < F.max("n_kept")).cast("int")).alias(
                "n_rounds"
            ),
            (F.sum(weight * rate) / n_kept).alias("baseline_hr"),
            F.min(rate).alias("low_hr"),
            F.max(rate).alias("high_hr"),
        )
        stats = materialize(stats)
        low, high = F.col("low_hr"), F.col("high_hr")
        in_range = bins.join(broadcast_if_small(stats), list(PATIENT_KEY)).filter(
            rate.between(low, high)
        )
        threshold = (
            deviations**2
            * _TOLERANCE_FACTOR
            * F.sum(weight * squared_diff(rate))
            / n_kept
        )
        thresholds = materialize(
            in_range.groupBy(*stats.columns).agg(threshold.alias("limit"))
        )
        if thresholds.filter(
            F.greatest(squared_diff(low), squared_diff(high)) > F.col("limit")
        ).isEmpty():
            return stats
        is_inlier = rate.between(low, high) & (squared_diff(rate) <= F.col("limit"))
        inliers = bins.join(broadcast_if_small(thresholds), list(PATIENT_KEY)).filter(
            is_inlier
        )


def _clip_with_arrow(bins: DataFrame, deviations: float) -> DataFrame:
    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _clip_histograms(batch, deviations)

    histograms = bins.groupBy(*PATIENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("hr", "run_len"))).alias("cells")
    )
    return histograms.mapInArrow(clip_batches, BASELINE_SCHEMA)


def _clip_histograms(batch: pa.RecordBatch, deviations: float) -> pa.RecordBatch:
    """Clip all histograms in the batch, vectorized over their flattened bins."""
    bins = batch["cells"].flatten()
    sizes = batch["cells"].value_lengths().to_numpy()
    offsets = np.cumsum(sizes) - sizes
    rates, weights = (
        bins.field("hr").to_numpy().astype(np.float64),
        bins.field("run_len").to_numpy(),
    )

    def patient_mean(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights * values, offsets) / np.add.reduceat(
            weights, offsets
        )

    n_samples = np.add.reduceat(weights, offsets)
    n_rounds = np.zeros(len(sizes), np.int32)
    while True:
        sq_diffs = (rates - patient_mean(rates).repeat(sizes)) ** 2
        is_outlier = (weights > 0) & (
            sq_diffs
            > deviations**2 * _TOLERANCE_FACTOR * patient_mean(sq_diffs).repeat(sizes)
        )
        if not is_outlier.any():
            break
        n_rounds += np.logical_or.reduceat(is_outlier, offsets)
        weights = np.where(is_outlier, 0, weights)

    inlier_rates = np.where(weights > 0, rates, np.nan)
    return pa.record_batch(
        {
            "patient_id": batch["patient_id"],
            "n_samples": n_samples,
            "n_kept": np.add.reduceat(weights, offsets),
            "n_rounds": n_rounds,
            "baseline_hr": patient_mean(rates),
            "low_hr": np.fmin.reduceat(inlier_rates, offsets),
            "high_hr": np.fmax.reduceat(inlier_rates, offsets),
        }
    )
