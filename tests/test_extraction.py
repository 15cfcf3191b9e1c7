"""Tests for the extraction job: inputs, output files, reports and failure recovery."""

import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pulseward.domain import FEATURES, LABEL_COLUMN
from pulseward.operators.catalog import build_segment_catalog, get_segment_statuses
from pulseward.operators.waveforms import get_usable_signals
from pulseward.plans import archive_tables, extraction, incremental
from pulseward.sources.archive import read_archive
from tests.building import (
    AUTUMN,
    make_arrow_table,
    make_df,
    make_header_bytes,
    make_pulse_signal,
    make_segment_uploads,
    make_segment_key,
    make_patient_rows,
    make_upload_row,
)
from tests.comparing import assert_same_rows

SETTINGS = extraction.ExtractionSettings(hour_samples=300)
# 200 samples with no heart rate, followed by 800 samples at 75 bpm.
STEADY_SIGNAL = make_pulse_signal(1000, range(100, 1000, 100))
UPLOADS = [
    *make_segment_uploads(make_segment_key(0, 1, 1), STEADY_SIGNAL),
    *make_segment_uploads(make_segment_key(0, 2, 1), STEADY_SIGNAL),
    *make_segment_uploads(make_segment_key(3, 3, 1), STEADY_SIGNAL),
    *make_segment_uploads(make_segment_key(3, 3, 2), STEADY_SIGNAL[:199]),
    *make_segment_uploads(make_segment_key(6, 4, 1), STEADY_SIGNAL),
    *make_segment_uploads(make_segment_key(7, 4, 1), STEADY_SIGNAL[:500]),
    *make_segment_uploads(make_segment_key(7, 5, 1), STEADY_SIGNAL),
    make_upload_row(f"{make_segment_key(0, 1, 0)}.hea", make_header_bytes(1, 1000)),
    make_upload_row(f"{make_segment_key(0, 1, 2)}.dat", b""),
    make_upload_row("1.0/p00/p000001/3000000_layout.hea", b"not a segment"),
]
LABELS = make_patient_rows([(1, 1), (3, 0), (4, 0), (5, 0), (5, 1)])


@pytest.fixture(scope="module")
def objects(spark):
    return make_df(spark, UPLOADS, "wave_files")


@pytest.fixture(scope="module")
def patients(spark):
    return make_df(spark, LABELS, "patients")


@pytest.fixture(scope="module")
def tree(tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("archive") / "an [odd] name+%20"
    for key, _, _, body in UPLOADS:
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(body)
    return str(root)


@pytest.fixture(scope="module")
def finished(
    spark, objects, patients, tmp_path_factory
) -> tuple[Path, extraction.ExtractionResult]:
    output_dir = tmp_path_factory.mktemp("features")
    return output_dir, extraction.extract_batches(
        spark, objects, patients, str(output_dir), settings=SETTINGS
    )


def read_lines_by_folder(output_dir: Path) -> dict[str, list[str]]:
    folders = sorted(output_dir.glob("*Features/*"))
    return {
        str(folder.relative_to(output_dir)): [
            line
            for file in sorted(folder.glob("*.csv"))
            for line in file.read_text().splitlines()
        ]
        for folder in folders
    }


def test_training_batch_has_one_line_per_stay_and_no_header(finished):
    lines = read_lines_by_folder(finished[0])

    assert lines["TrainFeatures/0"] == ["0.0,75.0,60.0,75.0,75.0,30.02,0.25,1,1"]
    assert [len(lines[f"TrainFeatures/{batch}"]) for batch in range(6)] == [
        1,
        0,
        0,
        1,
        0,
        0,
    ]


def test_prediction_folder_has_twelve_lines_per_batch_in_hour_order(finished):
    lines = read_lines_by_folder(finished[0])

    means = [float(line.split(",")[2]) for line in lines["PredictFeatures/4"]]
    assert means == [25, 50, 58.33, *[-1] * 9, 25, *[-1] * 11]
    assert "PredictFeatures/5" not in lines


def test_reports_unusable_segments_and_label_problems(spark, finished):
    def read_report(name: str) -> list[tuple]:
        df = spark.read.parquet(f"{finished[0]}/reports/{name}").select(
            "patient_id", "status"
        )
        return sorted(map(tuple, df.collect()))

    assert read_report("unusable_segments") == [
        (1, "no_header"),
        (1, "no_signal"),
        (3, "short"),
    ]
    assert read_report("label_problems") == [(2, "absent"), (5, "conflict")]


def test_directory_and_csv_inputs_match_table_inputs(spark, tree, finished, tmp_path):
    records = [
        f'{row_id},"a, ""note""\nin two lines",{flag}, {subject}'
        for row_id, subject, _, _, flag in LABELS
    ]
    (tmp_path / "sheet.csv").write_text(
        "\n".join(['"ROW_ID",NOTE,EXPIRE_FLAG,SUBJECT_ID', *records, "9,,1,x"])
    )

    result = extraction.extract_batches(
        spark, tree, f"{tmp_path}/sheet.csv", f"{tmp_path}/out", settings=SETTINGS
    )

    assert_same_rows(result.stays, finished[1].stays)
    assert_same_rows(result.hours, finished[1].hours)


def test_packed_table_contains_segment_files_and_is_readable_as_archive(
    spark, tree, objects, tmp_path
):
    packed_df = archive_tables.pack_archive(spark, tree, f"{tmp_path}/table")

    digests = {
        key: hashlib.sha256(body).hexdigest()
        for key, _, _, body in UPLOADS
        if "layout" not in key
    }
    assert dict(packed_df.select("object_key", "sha256").collect()) == digests
    packed_beats_df = archive_tables.store_beats(
        read_archive(spark, f"{tmp_path}/table"), f"{tmp_path}/a"
    )
    assert_same_rows(
        packed_beats_df, archive_tables.store_beats(objects, f"{tmp_path}/b")
    )


def test_packed_table_listing_prunes_body_column_and_decoding_avoids_shuffle(
    spark, objects, patients, finished, tmp_path, capsys
):
    archive_tables.pack_archive(spark, objects, f"{tmp_path}/table")
    packed_df = read_archive(spark, f"{tmp_path}/table")

    build_segment_catalog(packed_df).explain("formatted")
    assert ",body:" not in capsys.readouterr().out
    get_usable_signals(packed_df).explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_same_rows(
        get_segment_statuses(build_segment_catalog(packed_df)),
        get_segment_statuses(build_segment_catalog(objects)),
    )
    result = extraction.extract_batches(
        spark, packed_df, patients, f"{tmp_path}/out", settings=SETTINGS
    )
    assert_same_rows(result.stays, finished[1].stays)
    assert_same_rows(result.hours, finished[1].hours)


def test_restart_resumes_without_reprocessing_completed_batches(
    spark, objects, patients, finished, tmp_path
):
    def inject_failure(batch: int) -> None:
        if batch == 2:
            raise ConnectionError

    def get_mtimes(pattern: str) -> dict[Path, int]:
        return {path: path.stat().st_mtime_ns for path in tmp_path.glob(pattern)}

    job_args = (spark, objects, patients, str(tmp_path))
    with pytest.raises(ConnectionError):
        extraction.extract_features(
            *job_args, settings=SETTINGS, batches_per_pass=8, on_complete=inject_failure
        )
    (tmp_path / "TrainFeatures/3/half-written.csv").write_text("0.0,75")
    completed_mtimes = get_mtimes("TrainFeatures/0/*")

    assert extraction.extract_features(
        *job_args, settings=SETTINGS, batches_per_pass=8
    ) == [3, 4, 5, 6, 7]
    assert get_mtimes("TrainFeatures/0/*") == completed_mtimes
    assert read_lines_by_folder(tmp_path) == read_lines_by_folder(finished[0])
    all_mtimes = get_mtimes("**/*")
    assert extraction.extract_features(*job_args, settings=SETTINGS) == []
    with pytest.raises(ValueError, match="made with hour-300.* not hour-450000"):
        extraction.extract_features(*job_args)
    assert get_mtimes("**/*") == all_mtimes


def test_control_totals_cover_every_batch(spark, finished):
    totals = sorted(
        map(tuple, extraction.summarize_output(spark, str(finished[0])).collect())
    )

    assert totals[:2] == [(0, "train", 1, 1, 1, 0, 60), (1, "train", 0, 0, 0, 0, 0)]
    assert totals[6:] == [
        (6, "predict", 1, 12, 0, 9, pytest.approx(133.33)),
        (7, "predict", 1, 12, 0, 11, 25),
    ]


def test_rejects_unknown_batches(spark, objects, patients, tmp_path):
    with pytest.raises(ValueError, match="batches"):
        extraction.extract_features(spark, objects, patients, str(tmp_path), [7, 8])


def test_update_reprocesses_only_folders_with_new_files(
    spark, objects, patients, finished, tmp_path
):
    def run_update(uploads: list[tuple]) -> int:
        return incremental.update_training_features(
            spark, make_df(spark, uploads, "wave_files"), patients, str(tmp_path)
        )

    late_upload = make_upload_row(
        f"{make_segment_key(0, 1, 0)}.dat", bytes(2000), AUTUMN
    )
    assert [
        run_update(UPLOADS),
        run_update([*UPLOADS, late_upload]),
        run_update([*UPLOADS, late_upload]),
    ] == [3, 1, 0]

    stored_df = incremental.training_feature_table(spark, str(tmp_path)).read()
    assert sorted(
        map(tuple, stored_df.select("patient_id", "f_mean", "last_run").collect())
    ) == [(1, 30, 2), (3, 60, 1)]
    columns = ["patient_id", *FEATURES, LABEL_COLUMN]
    assert_same_rows(
        *(
            df.filter("patient_id = 3").select(*columns)
            for df in (stored_df, finished[1].stays)
        )
    )


def test_update_from_sorted_table_skips_signals_in_unaffected_row_groups(
    spark, patients, tmp_path
):
    files = [
        file
        for patient_id in range(1, 41)
        for file in make_segment_uploads(
            make_segment_key(0, patient_id, 1), STEADY_SIGNAL
        )
    ]
    table_path = tmp_path / "archive.parquet"
    late_files = make_segment_uploads(
        make_segment_key(0, 3, 2), make_pulse_signal(1000, [])
    )
    job_args = (spark, str(table_path), patients, f"{tmp_path}/out")
    pq.write_table(make_arrow_table(files, "wave_files"), table_path)
    incremental.update_training_features(*job_args)

    # Deliberately corrupt the body column for all other folders, so that reading any of them fails.
    pq.write_table(
        make_arrow_table(sorted(files + late_files), "wave_files"),
        table_path,
        row_group_size=2,
        use_dictionary=False,
    )
    metadata = pq.read_metadata(table_path)
    with table_path.open("r+b") as parquet_file:
        for row_group in set(range(metadata.num_row_groups)) - {2, 3}:
            parquet_file.seek(metadata.row_group(row_group).column(3).data_page_offset)
            parquet_file.write(b"\xff" * 16)

    assert incremental.update_training_features(*job_args) == 1
    stored_df = incremental.training_feature_table(spark, f"{tmp_path}/out").read()
    assert stored_df.filter("last_run = 2").select(
        "patient_id", "f_mean"
    ).collect() == [(3, 30)]


def test_update_detects_late_arriving_upload_with_older_timestamp(
    spark, patients, tmp_path
):
    newer_uploads = make_segment_uploads(
        make_segment_key(0, 1, 5), STEADY_SIGNAL, at=AUTUMN
    )
    late_uploads = make_segment_uploads(
        make_segment_key(0, 1, 6), make_pulse_signal(1000, [])
    )
    for uploads in (newer_uploads, newer_uploads + late_uploads):
        assert incremental.update_training_features(
            spark, make_df(spark, uploads, "wave_files"), patients, str(tmp_path)
        )

    stored_df = incremental.training_feature_table(spark, str(tmp_path)).read()
    assert stored_df.select("f_mean", "last_run").collect() == [(30, 2)]


def test_update_applies_added_and_retracted_labels(spark, objects, tmp_path):
    def run_update(labels: list[tuple]) -> int:
        patients_df = make_df(spark, make_patient_rows(labels), "patients")
        return incremental.update_training_features(
            spark, objects, patients_df, str(tmp_path)
        )

    assert [
        run_update([(1, 1), (2, None), (3, 0)]),
        run_update([(1, 1), (2, 1), (3, 9)]),
    ] == [3, 2]
    stored_df = incremental.training_feature_table(spark, str(tmp_path)).read()
    assert sorted(
        stored_df.select("patient_id", LABEL_COLUMN, "last_run").collect()
    ) == [(1, 1, 1), (2, 1, 2)]


def test_require_labels_rejects_invalid_labels_before_writing(
    spark, objects, patients, tmp_path
):
    strict_settings = extraction.ExtractionSettings(require_labels=True)
    with pytest.raises(ValueError, match="1 prediction folders .* patient 5"):
        extraction.extract_batches(
            spark, objects, patients, str(tmp_path), settings=strict_settings
        )
    assert not any(tmp_path.iterdir())
