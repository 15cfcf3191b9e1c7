"""Verify that stored tables tolerate failed and retried writes, and that merges are idempotent."""

import pytest
from pyspark.sql import functions as F

from pulseward.plans import merges
from pulseward.queries import files_sql
from pulseward.sources import key_ranges, manifests, storage, versioned
from pulseward.sources.tables import read_table
from pulseward.sources.versioned import AppendTable, UpsertTable, AggregateTable
from tests.building import make_df
from tests.comparing import assert_same_rows, run_sql

SCHEMA = "key BIGINT, value BIGINT"


@pytest.fixture
def keyed(spark, tmp_path) -> UpsertTable:
    return UpsertTable(spark, f"{tmp_path}/table", SCHEMA, ["key"])


def pairs(spark, values_by_key: dict):
    return make_df(spark, values_by_key.items(), SCHEMA)


def test_upsert_replaces_entire_row(spark, keyed):
    assert keyed.read().isEmpty()
    keyed.upsert(pairs(spark, {1: 10, 2: 20, 3: 30, 4: 40}))
    keyed.upsert(pairs(spark, {1: None, 3: 31}), deleted=pairs(spark, {2: 0, 3: 0}))

    assert dict(keyed.read().collect()) == {1: None, 3: 31, 4: 40}
    assert dict(
        keyed.read(before=1, among=pairs(spark, {2: 0, 9: 0}).select("key")).collect()
    ) == {2: 20}


def test_failed_write_leaves_table_unchanged(spark, keyed):
    keyed.upsert(pairs(spark, {1: 10}))
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "id AS key", "if(id = 7, raise_error('lost'), id) AS value"
    )

    with pytest.raises(Exception, match="lost"):
        keyed.upsert(failing_df)
    assert dict(keyed.read().collect()) == {1: 10}
    keyed.upsert(pairs(spark, {2: 20}))
    assert dict(keyed.read().collect()) == {1: 10, 2: 20}


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for version in (0, 1, 1):
        table.append(pairs(spark, {version: 5}), version)
    assert sorted(table.read().collect()) == [(0, 5), (1, 5)]


def test_compaction_preserves_rows(spark, keyed, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "FOLDERS_PER_MERGE", 2)
    totals = AggregateTable(spark, f"{tmp_path}/totals", SCHEMA, {"value": F.sum})
    for version in range(6):
        keyed.upsert(
            pairs(spark, {version: version, -1: version}),
            deleted=pairs(spark, {version - 3: 0}),
        )
        totals.add(pairs(spark, {version % 2: version}))

    assert dict(keyed.read().collect()) == {-1: 5, 3: 3, 4: 4, 5: 5}
    assert dict(totals.read().collect()) == {0: 6, 1: 9}
    assert dict(totals.read(before=3).collect()) == {0: 2, 1: 1}
    scanned_dirs = {
        file.rpartition("/")[0].rpartition("/")[2]
        for file in totals.read().inputFiles()
    }
    superseded_dirs = {
        folder.rpartition("/")[2] for folder in totals.superseded_folders()
    }
    assert (
        len(scanned_dirs),
        len(superseded_dirs),
        scanned_dirs & superseded_dirs,
    ) == (2, 5, set())


def test_patient_filter_is_pushed_down_to_scan(spark, tmp_path, capsys):
    table = AppendTable(spark, str(tmp_path), "patient_id BIGINT")
    table.append(spark.range(1000).toDF("patient_id"))

    filtered_df = table.read(
        among=make_df(spark, [(7,), (8,), (900,)], "patient_id BIGINT")
    )
    filtered_df.explain("formatted")
    assert (
        "And(GreaterThanOrEqual(patient_id,7),LessThanOrEqual(patient_id,8))"
        in capsys.readouterr().out
    )
    assert sorted(filtered_df.collect()) == [(7,), (8,), (900,)]


@pytest.mark.parametrize(
    "keys", [[], [None, 5], [-(2**63), 0, 2**63 - 1], [n**3 for n in range(-300, 300)]]
)
def test_ranges_cover_all_non_null_keys_within_max_ranges(spark, keys):
    keys_df = make_df(spark, [(key,) for key in keys], "key BIGINT")
    ranges = key_ranges.compute_covering_ranges(keys_df, F.col("key"))

    assert len(ranges) == min(len(set(keys) - {None}), key_ranges.MAX_RANGES)
    assert {
        row.key for row in keys_df.filter(key_ranges.in_ranges("key", ranges)).collect()
    } == set(keys) - {None}


def test_latest_manifest_lookup_cost_does_not_grow_with_version_count(
    spark, tmp_path, monkeypatch
):
    listings, costs = [], []

    def spy_child_names(*args) -> list[str]:
        listings.append(storage.child_names(*args))
        return listings[-1]

    monkeypatch.setattr(manifests, "child_names", spy_child_names)
    for version in range(1000):
        path = tmp_path.joinpath(*manifests._version_to_path_parts(version))
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(str(version))
        if version in (99, 999):
            listings.clear()
            assert manifests.read_latest_manifest(spark, str(tmp_path)) == [
                str(version)
            ]
            costs.append((len(listings), max(map(len, listings))))

    assert costs[0] == costs[1]
    tmp_path.joinpath(
        *manifests._version_to_path_parts(1000)[:-1], "_unfinished"
    ).mkdir(parents=True)
    latest_manifests = [
        manifests.read_latest_manifest(spark, str(tmp_path), before)
        for before in (0, 500, 1005)
    ]
    assert latest_manifests == [[], ["499"], ["999"]]


def test_label_merge_is_idempotent_and_order_independent(
    spark, awkward_tables, tmp_path
):
    table = merges.label_table(spark, f"{tmp_path}/labels")
    files_df = read_table(spark, awkward_tables, "patient_files")
    merges.init_labels(table, read_table(spark, awkward_tables, "patients"))
    for batch_df in (files_df.filter("file_name IN ('0.csv', 'b.csv')"), files_df):
        merges.merge_labels(table, batch_df, str(tmp_path))

    assert_same_rows(
        merges.get_current_labels(table),
        run_sql(files_sql.MERGED_LABELS, awkward_tables),
    )
    n_invalid = run_sql(
        f"FROM ({files_sql.DELIVERED_RECORDS}) WHERE NOT is_valid", awkward_tables
    ).num_rows
    assert (
        spark.read.parquet(f"{tmp_path}/reports/invalid_records").count() == n_invalid
    )


def test_reports_files_with_missing_columns(spark, awkward_tables, tmp_path):
    merges.read_deliveries(
        read_table(spark, awkward_tables, "patient_files"), str(tmp_path)
    )

    assert sorted(
        spark.read.parquet(f"{tmp_path}/reports/files_lacking_columns").collect()
    ) == [
        ("empty.csv", "EXPIRE_FLAG"),
        ("empty.csv", "SUBJECT_ID"),
        ("no_flag.csv", "EXPIRE_FLAG"),
    ]


def test_overwrite_archives_previous_output_and_is_noop_on_failure(spark, tmp_path):
    for value in (1, 2):
        storage.write_report(pairs(spark, {0: value}), str(tmp_path), "findings")
    with pytest.raises(ConnectionError), storage.replacing(
        spark, str(tmp_path), ["reports"]
    ):
        raise ConnectionError

    assert spark.read.parquet(f"{tmp_path}/reports/findings").collect() == [(0, 2)]
    (superseded_path,) = tmp_path.glob("_superseded/*/reports/findings")
    assert spark.read.parquet(str(superseded_path)).collect() == [(0, 1)]


def test_scratch_path_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(storage, "is_local", lambda _: False)
    monkeypatch.setattr(storage, "SHARED_FOLDER_SETTING", "spark.unset.folder")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)

    with pytest.raises(ValueError, match="all executors can reach"):
        storage.new_scratch_path(spark, "test")
