"""Base class for streaming jobs, covering the Parquet file source, checkpointing and the persisted result."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pulseward.sources.storage import literal_path
from pulseward.sources.tables import TABLE_SCHEMAS

INBOX_OPTIONS = {
    "recursiveFileLookup": "true",
    # Limit the micro-batch size when processing a backlog.
    "maxBytesPerTrigger": str(2**36),
    # By default, Spark skips late-arriving files that are over a week older than the newest file.
    "maxFileAge": "36500d",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder`` and resumes from them on restart.

    Each micro-batch writes with its batch ID as the table version and reads the preceding snapshot, so
    retrying a micro-batch after a failure is idempotent. No job uses Spark's state store.
    """

    input_table: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(self, source: DataFrame | str, **trigger_kwargs) -> StreamingQuery:
        """Start the query on a streaming DataFrame, or on a folder of incoming Parquet files for the input table.

        ``trigger_kwargs`` are passed to ``DataStreamWriter.trigger``.
        """
        if isinstance(source, str):
            reader = self.spark.readStream.schema(TABLE_SCHEMAS[self.input_table])
            source = reader.options(**INBOX_OPTIONS).parquet(literal_path(source))
        writer = self.writer(source).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return (writer.trigger(**trigger_kwargs) if trigger_kwargs else writer).start()

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the persisted result as of the last completed micro-batch."""
