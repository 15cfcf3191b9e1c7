"""Deduplication of heart-rate runs against the full history of the feed.

Lateness is unbounded, so Spark's streaming deduplication could never evict a key and its state would grow
indefinitely. Keys are instead stored in a ledger table on shared storage, with their first receipt time.
Duplicates have the same receipt time, so each micro-batch is compared only with the keys in its own time
ranges, and Parquet statistics let the scan skip the rest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseward.functions.clock import epoch_seconds
from pulseward.functions.numeric import integer_divide
from pulseward.operators.rates import RUN_KEY
from pulseward.sources.key_ranges import in_ranges
from pulseward.sources.versioned import AppendTable

# Stored as epoch seconds because Spark does not push TIMESTAMP_NTZ predicates down to Parquet.
RECEIPT_FIELD = "receipt_second BIGINT"
LEDGER_SCHEMA = f"patient_id BIGINT, start_i BIGINT, {RECEIPT_FIELD}"
PERIOD_SECONDS = 7 * 24 * 3600


def deduplicate_runs(runs: DataFrame, ledger: AppendTable, batch_id: int) -> DataFrame:
    """Add ``receipt_second`` and deduplicate runs, both within this micro-batch and against earlier ones."""
    receipt_col = F.col("receipt_second")
    runs = runs.withColumn("receipt_second", epoch_seconds("received_at"))
    unique_runs = runs.dropDuplicates(list(RUN_KEY))
    if batch_id == 0:
        return unique_runs
    # Collects only one row per calendar week.
    ranges = (
        runs.groupBy(integer_divide(receipt_col, PERIOD_SECONDS))
        .agg(F.min(receipt_col), F.max(receipt_col))
        .collect()
    )
    range_filter = in_ranges("receipt_second", [row[1:] for row in ranges])
    return unique_runs.join(
        ledger.read(before=batch_id).filter(range_filter), list(RUN_KEY), "left_anti"
    )
