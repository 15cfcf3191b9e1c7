"""Replay historical data through a streaming job to backfill its tables and verify checkpoint recovery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.sources.storage import create_folder, exists, move
from pulseward.streaming.job import StreamJob


def replay(
    job: StreamJob, history: DataFrame, arrival: Column, n_batches: int = 3
) -> DataFrame:
    """Replay ``history`` through a new job in batches of roughly equal size and return the job's result.

    ``arrival`` is a numeric column that orders the rows. The job is stopped after half of the batches and
    restarted from its checkpoint. Afterwards it can be started on ``<folder>/inbox`` to process live files.
    """
    spark = job.spark
    staging_dir = f"{job.folder}/history"
    inbox_dir = f"{job.folder}/inbox"
    probabilities = [i / n_batches for i in range(1, n_batches)]
    boundaries = history.select(arrival.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    batch_index = sum(
        ((arrival > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    history.withColumn("delivery", batch_index).write.parquet(
        staging_dir, partitionBy="delivery"
    )

    partitions = [
        f"delivery={i}"
        for i in range(n_batches)
        if exists(spark, f"{staging_dir}/delivery={i}")
    ]
    midpoint = (len(partitions) + 1) // 2
    create_folder(spark, inbox_dir)
    for partition_group in (partitions[:midpoint], partitions[midpoint:]):
        query = job.start(inbox_dir)
        try:
            for partition in partition_group:
                move(spark, f"{staging_dir}/{partition}", f"{inbox_dir}/{partition}")
                query.processAllAvailable()
        finally:
            query.stop()
    return job.result()
