"""Tests for the JDBC result table, using a database embedded in the Spark process."""

from math import inf, nan

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from pulseward.domain import RESULT_COLUMNS, RESULT_SCHEMA
from pulseward.operators.results import get_patient_hours
from pulseward.sources import database as jdbc
from pulseward.sources.database import (
    Database,
    append_results,
    open_results,
    read_results,
)
from tests.building import make_df


@pytest.fixture
def database(spark) -> Database:
    return Database.in_process(spark)


def results(spark, patient_ids):
    return make_df(
        spark,
        [
            (patient_id, *[hour / 100 for hour in range(1, 13)], "Test")
            for patient_id in patient_ids
        ],
        RESULT_SCHEMA,
    )


def test_append_keeps_duplicates_and_matches_columns_by_name(spark, database):
    append_results(results(spark, [1, 1, 2]), database)
    append_results(
        results(spark, [2]).select(*reversed(RESULT_COLUMNS), F.lit(0).alias("other")),
        database,
    )

    assert (
        sorted(read_results(spark, database).collect())
        == results(spark, [1, 1, 2, 2]).collect()
    )


def test_non_finite_scores_are_stored_as_null(spark, database):
    append_results(
        make_df(spark, [(1, nan, inf, -inf, *[-1.0] * 9, " a ")], RESULT_SCHEMA),
        database,
    )
    assert tuple(read_results(spark, database).first()) == (
        1,
        None,
        None,
        None,
        *[-1.0] * 9,
        " a ",
    )


def test_append_rejects_invalid_input_schema_before_writing(spark, database):
    invalid_df = results(spark, [1]).drop("h7").withColumn("id", F.lit("1"))
    with pytest.raises(ValueError, match="id is string, h7 is missing"):
        append_results(invalid_df, database)


def test_append_rejects_target_table_with_missing_columns(spark, database):
    results(spark, [1]).drop("services").write.jdbc(database.url, database.table)
    with pytest.raises(ValueError, match="lacks the columns services"):
        append_results(results(spark, [2]), database)


def test_task_retry_does_not_duplicate_rows(spark, database):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    append_results(
        results(spark, range(3000))
        .coalesce(2)
        .mapInArrow(fail_first_attempt, RESULT_SCHEMA),
        database,
    )
    assert sorted(row.id for row in read_results(spark, database).collect()) == list(
        range(3000)
    )


def test_persistent_row_count_mismatch_leaves_table_unchanged(
    spark, database, monkeypatch
):
    append_results(results(spark, [1]), database)
    df = results(spark, [2, 3])
    monkeypatch.setattr(jdbc, "LOAD_ATTEMPTS", 1)
    monkeypatch.setattr(type(df), "count", lambda _: 1)

    with pytest.raises(RuntimeError, match="exactly once"):
        append_results(df, database)
    assert [row.id for row in read_results(spark, database).collect()] == [1]


def test_patient_filter_is_pushed_down_to_database(spark, database, capsys):
    append_results(results(spark, [1, 2]), database)
    timeline_df = get_patient_hours(open_results(spark, database), 2)

    timeline_df.explain("formatted")
    assert "EqualTo(id,2)" in capsys.readouterr().out
    assert [(row.hour_no, row.survival) for row in timeline_df.collect()] == [
        (h, h / 100) for h in range(1, 13)
    ]
    assert get_patient_hours(open_results(spark, database), 3).isEmpty()


def test_loads_ini_settings_and_hides_password_in_repr(tmp_path):
    # The URL and credentials are dummy values.
    url = "jdbc:postgresql://db.invalid/icu"
    (tmp_path / "db.ini").write_text(
        f"[postgresql]\nurl = {url}\nuser = u\npassword = 50%x\n"
    )
    database = Database.from_ini(f"{tmp_path}/db.ini")

    assert database == Database(
        url, "patient_records", {"user": "u", "password": "50%x"}
    )
    assert "50%x" not in repr(database)


def test_session_config_selects_query_database(spark, database, tmp_path, set_option):
    (tmp_path / "db.ini").write_text(f"[postgresql]\nurl = {database.url}\n")
    assert Database.of_session(spark) != database
    set_option(jdbc.DATABASE_SETTING, f"{tmp_path}/db.ini")
    assert Database.of_session(spark) == database
