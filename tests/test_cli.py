"""End-to-end CLI tests on synthetic patient data, from input files to the result table."""

from pathlib import Path

import pandas as pd
import pytest

from pulseward import cli
from pulseward.domain import HOUR_COLUMNS
from pulseward.sources.database import Database, read_results
from tests.building import make_pulse_signal, make_segment_uploads, make_segment_key


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture(scope="module")
def ward(tmp_path_factory) -> Path:
    """Write an archive where patients with odd IDs have a high heart rate and die. The last two are for prediction."""
    root = tmp_path_factory.mktemp("ward")
    csv_lines = ["ROW_ID,SUBJECT_ID,EXPIRE_FLAG"]
    for patient_id in range(1, 33):
        interval = (45 if patient_id % 2 else 100) + patient_id % 5
        batch = patient_id % 6 if patient_id < 31 else 6
        for key, _, _, body in make_segment_uploads(
            make_segment_key(batch, patient_id, 1),
            make_pulse_signal(5000, range(9, 5000, interval)),
        ):
            (root / key).parent.mkdir(parents=True, exist_ok=True)
            (root / key).write_bytes(body)
        csv_lines.append(f"{patient_id},{patient_id},{patient_id % 2}")
    (root / "PATIENTS.csv").write_text("\n".join(csv_lines))
    return root


def command(command_line: str) -> None:
    cli.main(command_line.split())


def test_extract_predict_and_timeline_end_to_end(spark, ward, tmp_path, capsys):
    database = Database.in_process(spark)
    (tmp_path / "db.ini").write_text(f"[postgresql]\nurl = {database.url}\n")

    command(
        f"extract --archive {ward} --patients {ward}/PATIENTS.csv --output {tmp_path} --hour-samples 2000"
    )
    command(
        f"predict --training {tmp_path}/TrainFeatures --prediction {tmp_path}/PredictFeatures "
        f"--database {tmp_path}/db.ini --output {tmp_path}"
    )

    high_risk, low_risk = read_results(spark, database).orderBy("id").collect()
    assert (high_risk.id, low_risk.id, high_risk.services) == (31, 32, "Test")
    assert high_risk.h2 < 0.3 and low_risk.h2 > 0.7
    assert (
        len({row[name] for row in (high_risk, low_risk) for name in HOUR_COLUMNS[2:]})
        == 1
    )
    capsys.readouterr()
    command(f"timeline 31 --database {tmp_path}/db.ini")
    assert capsys.readouterr().out.count("|31 |Test") == 12


def test_stream_once_processes_available_files(awkward_tables, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/0.parquet").write_bytes(
        Path(awkward_tables, "hr_runs.parquet").read_bytes()
    )

    command(
        f"stream stay-statistics --inbox {tmp_path}/inbox --output {tmp_path}/job --once"
    )
    assert "|201 " in capsys.readouterr().out


def test_runs_query_by_name(awkward_tables, tmp_path):
    command(
        f"query stored_score_thresholds --tables {awkward_tables} --output {tmp_path}/rows"
    )
    assert len(pd.read_parquet(tmp_path / "rows")) == 228
