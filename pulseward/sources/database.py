"""Read and write the result table over JDBC."""

import configparser
import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType, StringType

from pulseward.domain import HOUR_COLUMNS, RESULT_COLUMNS, RESULT_SCHEMA
from pulseward.functions.numeric import finite_or_null
from pulseward.session import is_local, create_literal_df

RESULT_TABLE = "patient_records"
DATABASE_SETTING = "spark.pulseward.database"
LOAD_ATTEMPTS = 3
_COLUMN_TYPES = {
    "id": IntegralType,
    **dict.fromkeys(HOUR_COLUMNS, DoubleType),
    "services": StringType,
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """Result database configuration. ``properties`` are JDBC connection properties, such as user and password."""

    url: str
    table: str = RESULT_TABLE
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_ini(cls, path: str, section: str = "postgresql") -> "Database":
        """Load ``url``, an optional ``table`` and any connection properties from an INI file section."""
        parser = configparser.ConfigParser(interpolation=None)
        parser.optionxform = str
        with open(path, encoding="utf-8") as file:
            parser.read_file(file)
        settings = dict(parser[section])
        return cls(settings.pop("url"), settings.pop("table", RESULT_TABLE), settings)

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Load the INI file set in ``spark.pulseward.database``, or use an in-process database if it is unset."""
        path = spark.conf.get(DATABASE_SETTING, None)
        return cls.from_ini(path) if path else cls.in_process(spark)

    @classmethod
    def in_process(cls, spark: SparkSession) -> "Database":
        """Configure a new in-memory Derby database on the driver, for experimenting in local mode."""
        if not is_local(spark):
            raise ValueError(
                f"executors cannot reach an in-process database; name a shared one in {DATABASE_SETTING}"
            )
        return cls(f"jdbc:derby:memory:results_{uuid4().hex};create=true")


def validate_result_schema(rows: DataFrame) -> None:
    """Raise ValueError if any of the 14 result columns is missing or has the wrong type."""
    actual_types = {column.name: column.dataType for column in rows.schema}
    errors = [
        (
            f"{name} is {actual_types[name].simpleString()}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, expected_type in _COLUMN_TYPES.items()
        if not isinstance(actual_types.get(name), expected_type)
    ]
    if errors:
        raise ValueError(
            f"result rows must have the columns {RESULT_SCHEMA}, but {', '.join(errors)}"
        )


def prepare_table(spark: SparkSession, database: Database) -> list[str]:
    """Create the result table if it does not exist, and return its 14 column names as stored in the database.

    Raises if the database is unreachable or the table is missing result columns.
    """
    create_literal_df(spark, [], RESULT_SCHEMA).write.jdbc(
        database.url, database.table, "ignore", dict(database.properties)
    )
    return _get_stored_column_names(spark, database)


def append_results(rows: DataFrame, database: Database) -> None:
    """Append result rows atomically and exactly once, creating the table if it does not exist.

    Non-finite scores are stored as null, and extra columns are dropped. A task retried after executor
    loss may insert duplicates, so tasks write to a staging table, and a single statement
    copies it to the result table once its row count is verified.
    """
    validate_result_schema(rows)
    spark = rows.sparkSession
    properties = dict(database.properties)
    score_cols = [finite_or_null(name).alias(name) for name in HOUR_COLUMNS]
    results_df = rows.select(F.col("id").cast("bigint"), *score_cols, "services")
    target_columns = prepare_table(spark, database)
    expected_count = results_df.count()

    with _connect(spark, database) as connection:
        statement = connection.createStatement()
        quote = connection.getMetaData().getIdentifierQuoteString()
        column_list = ", ".join(f"{quote}{name}{quote}" for name in target_columns)
        for _ in range(LOAD_ATTEMPTS):
            staging_table = f"{database.table}_{uuid4().hex[:12]}"
            results_df.limit(0).write.jdbc(
                database.url, staging_table, "error", properties
            )
            try:
                writer = results_df.write.option(
                    "numPartitions", database.max_connections
                )
                writer.jdbc(database.url, staging_table, "append", properties)
                count_result = statement.executeQuery(
                    f"SELECT COUNT(*) FROM {staging_table}"
                )
                if count_result.next() and count_result.getLong(1) == expected_count:
                    statement.executeUpdate(
                        f"INSERT INTO {database.table} ({column_list}) SELECT * FROM {staging_table}"
                    )
                    return
                log.warning(
                    "%s does not hold exactly %d rows; loading again",
                    staging_table,
                    expected_count,
                )
            finally:
                statement.executeUpdate(f"DROP TABLE {staging_table}")
    raise RuntimeError(
        f"could not load each row exactly once in {LOAD_ATTEMPTS} attempts"
    )


def open_results(spark: SparkSession, database: Database) -> DataFrame:
    """Read the result table over a single connection, for lookups. Filters are pushed down to the database."""
    return _select_result_columns(
        spark.read.jdbc(
            database.url, database.table, properties=dict(database.properties)
        )
    )


def read_results(spark: SparkSession, database: Database) -> DataFrame:
    """Read the full result table over parallel connections, partitioned by ID range."""
    id_column = _get_stored_column_names(spark, database)[0]
    with _connect(spark, database) as connection:
        quote = connection.getMetaData().getIdentifierQuoteString()
        quoted_id = f"{quote}{id_column}{quote}"
        bounds = connection.createStatement().executeQuery(
            f"SELECT MIN({quoted_id}), MAX({quoted_id}) FROM {database.table}"
        )
        bounds.next()
        min_id = bounds.getLong(1)
        max_id = bounds.getLong(2)
    df = spark.read.jdbc(
        database.url,
        database.table,
        column=id_column,
        lowerBound=min_id,
        upperBound=max_id,
        numPartitions=database.max_connections,
        properties=dict(database.properties),
    )
    return _select_result_columns(df)


def _select_result_columns(df: DataFrame) -> DataFrame:
    return df.select(*RESULT_COLUMNS).toDF(*RESULT_COLUMNS)


def _get_stored_column_names(spark: SparkSession, database: Database) -> list[str]:
    """Return the result column names as stored in the table; identifier case folding varies by database."""
    df = spark.read.jdbc(
        database.url, database.table, properties=dict(database.properties)
    )
    stored_names = {name.lower(): name for name in df.columns}
    if missing := [name for name in RESULT_COLUMNS if name not in stored_names]:
        raise ValueError(
            f"the table {database.table} lacks the columns {', '.join(missing)}"
        )
    return [stored_names[name] for name in RESULT_COLUMNS]


@contextmanager
def _connect(spark: SparkSession, database: Database) -> Iterator:
    """Yield a ``java.sql.Connection`` for statements that Spark's JDBC source cannot execute."""
    properties = getattr(spark._jvm, "java.util.Properties")()
    for key, value in database.properties.items():
        properties.setProperty(key, value)
    connection = getattr(spark._jvm, "java.sql.DriverManager").getConnection(
        database.url, properties
    )
    try:
        yield connection
    finally:
        connection.close()
