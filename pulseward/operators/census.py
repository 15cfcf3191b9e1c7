"""Approximate distinct counts of monitored patients, from mergeable daily HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 buckets give a standard error below one percent, in at most 16 KB per sketch.
SKETCH_BITS = 14


def build_daily_sketches(feed: DataFrame) -> DataFrame:
    """Return a sketch of patient ids and the latest measurement time for each calendar day."""
    daily_patients = feed.groupBy(
        F.col("measured_at").cast("date").alias("day"), "patient_id"
    ).agg(F.max("measured_at").alias("last_measured_at"))
    return daily_patients.groupBy("day").agg(
        F.hll_sketch_agg("patient_id", SKETCH_BITS).alias("patients"),
        F.max("last_measured_at").alias("last_measured_at"),
    )


def estimate_patients_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per day, per month and overall (``all``). A day may have several sketches."""
    day = F.col("day").cast("string")
    periods = F.array(day, F.substring_index(day, "-", 2), F.lit("all"))
    return (
        sketches.withColumn("period_name", F.explode(periods))
        .groupBy("period_name")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("n_patients"),
            F.max("last_measured_at").alias("last_measured_at"),
        )
    )
