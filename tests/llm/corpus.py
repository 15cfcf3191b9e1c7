"""Builders for small test DataFrames. All texts, names, numbers and credentials in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "sta",
    "vu",
    "pe",
    "dor",
    "fi",
    "nal",
    "bo",
    "tis",
)
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "entry",
    "key",
    "size",
    "hash",
    "bucket",
    "row",
    "label",
    "node",
    "digest",
    "kind",
    "found",
    "place",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \n\t",
    "1234 !?",
    "\x00",
    "é😀 ",
    "word " * 60_000,
    "x" * 100_000,
)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not need a Python worker."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields),
        schema,
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with edge-case texts, a null ID, a duplicate row and conflicting column names."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id here"),
        (99, "twice the same"),
        (99, "twice the same"),
    ]
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each internal column name, with that name as its value."""
    return df.withColumns({name: F.lit(name) for name in INTERNAL_COLUMN_NAMES})


def has_clashing_columns(row) -> bool:
    """Return whether the columns added by `with_conflicting_columns` are unchanged."""
    return all(row[name] == name for name in INTERNAL_COLUMN_NAMES)


def generate_words(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    """Generate random words of one to three syllables."""
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
