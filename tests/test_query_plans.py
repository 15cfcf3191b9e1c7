"""Tests that query plans keep the properties needed to scale to large tables."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulseward.domain import HOUR_SAMPLES
from pulseward.operators import beats, samples
from pulseward.queries import archive, features, rates, signals
from pulseward.sources.storage import materialize
from pulseward.sources.tables import read_table
from tests.building import write_tables


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [archive.list_patient_folders, archive.pair_segment_files, archive.label_audit],
)
def test_listings_do_not_read_file_content(spark, sample_tables, plan, query):
    assert "body" not in plan(query(spark, sample_tables))


@pytest.mark.parametrize(
    ("query", "position"),
    [
        (signals.beat_energy, "strip_i"),
        (signals.samples_to_heart_rate, "at_i"),
        (rates.recording_coverage, "start_i"),
    ],
)
def test_position_windows_are_partitioned_by_block(
    spark, sample_tables, plan, query, position
):
    windows = re.findall(
        rf"windowspecdefinition\(([^()]*){position}#\d+L ASC",
        plan(query(spark, sample_tables)),
    )
    assert windows and all("_block" in partitioning for partitioning in windows)


@pytest.fixture
def executed(capsys, set_option):
    """Disable automatic broadcast joins and return a function that runs a DataFrame and returns its final plan."""
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(df) -> str:
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize(
    "query",
    [signals.clean_samples, signals.detect_beats, signals.samples_to_heart_rate],
)
def test_samples_are_scanned_once_and_joined_by_block(
    spark, sample_tables, executed, monkeypatch, query
):
    intermediate_plans = []
    monkeypatch.setattr(
        samples,
        "materialize",
        lambda df: intermediate_plans.append(executed(df)) or materialize(df),
    )
    combined_plan = executed(query(spark, sample_tables)) + "".join(intermediate_plans)
    join_keys = re.findall(r"Join(?:\(skew=true\))? \[([^]]*)]", combined_plan)
    assert (
        combined_plan.count("FileScan") == 1 and combined_plan.count("- Exchange") <= 8
    )
    assert join_keys and all(
        "_block" in keys or "strip_i" in keys for keys in join_keys
    )


@pytest.mark.parametrize(
    "query", [signals.beats_to_rate_runs, signals.stay_features_from_beats]
)
def test_beats_table_is_scanned_once(spark, sample_tables, executed, query):
    assert (
        len(re.findall(r"FileScan.*beat_i", executed(query(spark, sample_tables)))) == 1
    )


@pytest.fixture(scope="module")
def large_split(spark, tmp_path_factory) -> str:
    """Write 2.5 million synthetic beats across 500 segments to a single row group, so one task reads them all."""
    folder = tmp_path_factory.mktemp("large_split")
    segment_rows = [(str(key), key, 1, 125.0, 13 * HOUR_SAMPLES) for key in range(500)]
    tables = write_tables(
        folder, segments=segment_rows, patients=[(1, 1, None, None, 0)]
    )
    keys, indices = np.divmod(np.arange(2_500_000), 5000)
    beats_table = pa.table(
        {
            "patient_id": keys,
            "record_name": pa.array(keys).cast("string"),
            "beat_i": indices * 100,
        }
    )
    pq.write_table(
        beats_table, folder / "beats.parquet", row_group_size=len(beats_table)
    )
    return tables


def scans_collect_before_shuffle(executed_plan: str) -> list[bool]:
    """Return, for each scan of the beats table, whether beats are collected into arrays before the first shuffle."""
    plan_fragments = re.split(r"FileScan.*beat_i", executed_plan)[:-1]
    return [
        "collect_" in re.split(r"- Exchange", fragment)[-1]
        for fragment in plan_fragments
    ]


def test_large_beat_split_is_shuffled_before_sorting(spark, large_split, executed):
    assert scans_collect_before_shuffle(
        executed(signals.beats_to_rate_runs(spark, large_split))
    ) == [False]


def test_small_beat_splits_are_aggregated_before_shuffle(
    spark, sample_tables, executed
):
    assert scans_collect_before_shuffle(
        executed(signals.beats_to_rate_runs(spark, sample_tables))
    ) == [True]


@pytest.mark.parametrize(
    "positions",
    [range(0, 2**22, 2**12), [7] * 1000],
    ids=["long segment", "repeated row"],
)
def test_oversized_segment_forces_shuffle_before_sorting(
    spark, tmp_path, executed, set_marks_per_task, positions
):
    set_marks_per_task(500)
    segment_beats = {key: range(0, 9000, 70 + key) for key in range(1, 40)} | {
        0: positions
    }
    tables = write_tables(
        tmp_path,
        segments=[(f"r{key}", key % 2, 1, 125.0, 2**22) for key in segment_beats],
        beats=[
            (key % 2, f"r{key}", beat)
            for key in segment_beats
            for beat in segment_beats[key]
        ],
        patients=[(key, key, None, None, key) for key in (0, 1)],
    )

    executed_plan = executed(signals.stay_features_from_beats(spark, tables))
    assert (
        scans_collect_before_shuffle(executed_plan) == [False, False]
        and "SPARK_PARTITION_ID" in executed_plan
    )


def test_scoring_beats_are_repartitioned_without_filtering_twice(
    spark, large_split, executed, monkeypatch
):
    count_plans = []
    monkeypatch.setattr(
        beats,
        "materialize",
        lambda df: count_plans.append(executed(df)) or materialize(df),
    )

    assert scans_collect_before_shuffle(
        executed(signals.hourly_features_from_beats(spark, large_split))
    ) == [False]
    assert count_plans and not re.search("Join|beat_i", "".join(count_plans))
