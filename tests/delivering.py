"""Helpers for running a streaming job one input batch at a time."""

import os
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pulseward.streaming.job import StreamJob

_file_numbers = count()


def run_with_input(
    job: StreamJob, batch: pa.Table | None = None, written_at: float | None = None
) -> None:
    """Write the batch, if any, to the job's input directory and run the job until all available input is processed."""
    input_dir = Path(job.folder, "inbox")
    input_dir.mkdir(exist_ok=True)
    if batch is not None:
        input_file = input_dir / f"{next(_file_numbers)}.parquet"
        pq.write_table(batch, input_file)
        if written_at is not None:
            os.utime(input_file, (written_at, written_at))
    job.start(str(input_dir), availableNow=True).awaitTermination()


def simulate_crash_before_commit(job: StreamJob) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing output and committing the batch."""
    commits_dir = Path(job.folder, "progress/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").partition(".")[0] == str(last_batch_id):
            path.unlink()
