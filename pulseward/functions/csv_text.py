"""Parsing of CSV file contents stored in a string column, which Spark's CSV reader cannot read."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching iterative, so a long field cannot overflow the stack.
_FIELD = r'(?: *+"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"\uFEFF?({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def csv_records(text: Column) -> Column:
    """Split CSV text into records, preserving quoted line breaks and skipping empty lines."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD), 1), "")


def csv_fields(record: Column) -> Column:
    """Split a record into raw fields, including their quotes."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1)


def csv_value(field: Column) -> Column:
    """Strip surrounding spaces and enclosing quotes from a field."""
    return F.trim(F.regexp_replace(field, r'(?s)\A *"(.*)" *\z', "$1"))


def parse_id(value: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint; return null for any other text."""
    return F.when(value.rlike(r"\A[0-9]{1,18}\z"), value.try_cast("bigint"))


def parse_flag(value: Column) -> Column:
    """Parse an outcome flag of exactly ``0`` or ``1``; return null for any other text."""
    return F.when(value == "0", 0).when(value == "1", 1)
