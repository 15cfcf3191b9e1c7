"""A full set of small synthetic input tables with edge cases and deliberately malformed data.

The rows cover the jobs' boundary conditions (200 samples, whole hours, and word, strip and block boundaries),
include duplicates, and contain null, NaN and infinite values wherever the tables allow them.
"""

from datetime import date, datetime, timedelta
from itertools import cycle
from math import inf, nan
from pathlib import Path
from random import Random

import numpy as np

from pulseward.domain import HOUR_SAMPLES
from tests.building import (
    AUTUMN,
    SPRING,
    make_feature_rows,
    make_header_bytes,
    make_pulse_signal,
    make_run_row,
    make_segment_uploads,
    make_segment_key,
    make_patient_rows,
    signal_bytes,
    make_upload_row,
    write_tables,
)


def write_edge_case_tables(folder: Path) -> str:
    """Write the tables with their rows in random order and return the folder path."""
    rng = Random(7)
    tables = {
        "wave_files": _wave_files(),
        "patients": _patients(),
        "patient_files": _patient_files(),
        "patient_services": _patient_services(),
        "wave_samples": _add_duplicates(rng, _wave_samples(rng)),
        "segments": _segments(),
        "beats": _add_duplicates(rng, _beats(rng)),
        "hr_runs": _add_duplicates(rng, _hr_runs(rng)),
        "feature_lines": _feature_lines(),
        "feature_store": _add_duplicates(rng, _feature_store()),
        "patient_records": _add_duplicates(rng, _patient_records(rng)),
    }
    return write_tables(
        folder, **{name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _patients() -> list[tuple]:
    edge_case_labels = [
        (2, 1),
        (2, 1),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 9),
        (6, 1),
        (6, None),
        (0, 1),
    ]
    rows = make_patient_rows(
        [
            (1, 0),
            *edge_case_labels,
            *((subject_id, subject_id % 2) for subject_id in range(8, 40)),
        ]
    )
    genders = cycle(["F", " m", "", "M", None, "F", "F"])
    birth_dates = cycle(
        [
            date(1959, 11, 3),
            date(1959, 11, 4),
            None,
            date(1940, 2, 29),
            date(2030, 1, 1),
        ]
    )
    return [
        (row_id, subject_id, next(genders), next(birth_dates), flag)
        for row_id, subject_id, _, _, flag in rows
    ]


def _wave_files() -> list[tuple]:
    regular = make_pulse_signal(1000, range(50, 1000, 100))
    irregular = make_pulse_signal(900, [0, 25, 51, 200, 201, 420, 899])
    with_gaps = np.where(np.arange(1000) % 400 < 130, nan, regular)
    files = []
    for batch in (0, 6):
        for patient_id in range(8):
            files += make_segment_uploads(
                make_segment_key(batch, patient_id, 1), regular, with_gaps
            )
            files += make_segment_uploads(
                make_segment_key(batch, patient_id, 2),
                irregular,
                fs=62.5,
                signal_format=80,
            )
        for patient_id, length in enumerate((199, 200, 201, 450, 451, 5400, 5401), 10):
            files += make_segment_uploads(
                make_segment_key(batch + 1, patient_id, 1),
                make_pulse_signal(length, range(7, length, 83)),
            )
    files += make_segment_uploads(
        make_segment_key(3, 20, 1),
        with_gaps,
        np.full(1000, nan),
        np.ones(1000),
        fs=250,
        at=AUTUMN,
    )
    files += make_segment_uploads(
        make_segment_key(3, 21, 1), make_pulse_signal(300, [100, 200], 0.5)
    ) + make_segment_uploads(make_segment_key(9, 21, 1), -regular)
    files += [
        make_upload_row(f"{make_segment_key(0, 1, 3)}.dat", signal_bytes([irregular]))
    ]
    files += [
        make_upload_row(
            f"{make_segment_key(0, 1, 3)}.hea",
            make_header_bytes(1, 900),
            AUTUMN + timedelta(microseconds=900_000),
        )
    ]

    headers = [
        b"# note\r\n\r\n  r  1 125.0  300  12:00:00 \r\n# more\r\nr.dat  16  2.5(-40)/mm/s 12 7 x y z  two  words \r\n",
        b"r 1 125 300\nr.dat 80 50/mV 8 -3 0 0 0 II",
        b"r 3 125 300\nr 16 1/NU 8 0 0 0 0 PLETH\nr 16 1/mV 8 0 0 0 0 II\nr 16 900/mV 8 0 0 0 0 V\n",
        b"r 1 125 0\nr.dat 16 1/mV 8 0 0 0 0 II\n",
        b"r 1 125 999999999\nr.dat 16 1/mV 8 0 0 0 0 II\n",
        b"r 2 125 300\nr.dat 16 1/mV 8 0 0 0 0 II\nr.dat 80 1/mV 8 0 0 0 0 V\n",
        b"r 2 125 300\nr.dat 16 1/mV 8 0 0 0 0 II\n",
        b"r 1 0 300\nr.dat 16 1/mV 8 0 0 0 0 II\n",
        b"r 1 125 300\nr.dat 16 0.0/mV 8 0 0 0 0 II\n",
        b"r 1 125 300\nr.dat 212 1/mV 8 0 0 0 0 II\n",
        b"r 1 125 300\nr.dat 16 1/mV 8 0 0 0 0\n",
        b"r 1 125 1234567890\nr.dat 16 1/mV 8 0 0 0 0 II\n",
        b"r 0 125 300\n",
        b"\xff\xfe\x00garbled",
        b"",
    ]
    for segment_no, header in enumerate(headers):
        key = make_segment_key(2, 22, segment_no)
        files += [
            make_upload_row(f"{key}.hea", header),
            make_upload_row(f"{key}.dat", signal_bytes([regular])),
        ]
    for segment_no, body in enumerate((b"", signal_bytes([regular])[:-1])):
        key = make_segment_key(4, 23, segment_no)
        files += [
            make_upload_row(f"{key}.hea", make_header_bytes(1, 1000)),
            make_upload_row(f"{key}.dat", body),
        ]

    key = make_segment_key(5, 24, 1)
    unmatched_keys = [
        f"{key}.hea",
        f"{key}.DAT",
        f"{key}.dat.tmp",
        f"{key}.dat\n",
        f"{make_segment_key(5, 25, 1)}.dat",
    ]
    unmatched_keys += [
        "1.0/p05/p000026/3000000_layout.hea",
        "1.0/p05/p000026/",
        "1.0/p5/p000027/3000000_0001.dat",
        "RECORDS",
    ]
    return files + [
        make_upload_row(object_key, make_header_bytes(1, 1000))
        for object_key in unmatched_keys
    ]


def _patient_files() -> list[tuple]:
    csv_files = {
        "a.csv": "ROW_ID,SUBJECT_ID,EXPIRE_FLAG\n1,1,1\n\n2, 008 , 0 \n3,x,1\n4,9,2\n5,50\n6,50,1\n7,50,0",
        "b.csv": '"NOTE","EXPIRE_FLAG","SUBJECT_ID"\r\n"a, ""b""\r\n\r\nc",1,"9"\r\n"",0,50\r\n"größer",1,51\r\n',
        "B.csv": "SUBJECT_ID,EXPIRE_FLAG\n51,0\n1234567890123456789,1\n-4,1\n,\n",
        "long.csv": f'SUBJECT_ID,NOTE,EXPIRE_FLAG\n52,"{"word, " * 20_000}",1\n',
        "no_flag.csv": "SUBJECT_ID,expire_flag\n10,1\n",
        "no_records.csv": "SUBJECT_ID,EXPIRE_FLAG\n",
        "empty.csv": "",
    }
    latest_file = ("0.csv", AUTUMN, "SUBJECT_ID,EXPIRE_FLAG\n1,0\n")
    return [latest_file, *((name, SPRING, text) for name, text in csv_files.items())]


def _patient_services() -> list[tuple]:
    transfers = [
        (patient_id, SPRING - timedelta(days=9), " med ") for patient_id in range(8, 30)
    ]
    transfers += [
        (8, SPRING, "Surg"),
        (8, SPRING, "CARD"),
        (8, SPRING, "CARD"),
        (9, SPRING, "  "),
        (9, SPRING, None),
    ]
    return transfers + [
        (10, None, "NEURO"),
        (11, SPRING + timedelta(microseconds=1), "NEURO"),
        (12, AUTUMN, "neuro"),
    ]


def _wave_samples(rng: Random) -> list[tuple]:
    def random_amplitude() -> float | None:
        return rng.choice(
            [0.0, 0.1, -0.3, 0.25] * 15 + [0.5, 0.9, 0.9, 1.2, None, nan, inf, -inf]
        )

    sample_indices = {
        (1, "3000000_0001"): range(199),
        (1, "3000000_0002"): range(200),
        (1, "3000000_0003"): [
            i for i in range(-100, 700) if rng.random() < 0.9 and not 250 < i < 400
        ],
        (1, "3100000_0001"): [
            *range(2**16 - 300, 2**16 + 300),
            *range(2**40 - 40, 2**40 + 40),
        ],
        (2, "3000000_0002"): range(0, 9000, 25),
        (2, ""): [5],
    }
    rows = [
        (*key, i, random_amplitude())
        for key, indices in sample_indices.items()
        for i in indices
    ]
    plateau_rows = [
        (3, "top", i, 1.0 if abs(i - 2**16) < 40 else 0.0)
        for i in range(2**16 - 150, 2**16 + 150)
    ]
    return rows + plateau_rows + [(4, "lost", i, None) for i in range(60, 300)]


def _segments() -> list[tuple]:
    lengths = {
        1: [199, 200, 3000],
        2: [200],
        3: [HOUR_SAMPLES],
        6: [15 * HOUR_SAMPLES, 200, 200],
        8: [3 * 2**20, 900],
    }
    rows = [
        (f"{patient_id}{record_no}00000_0001", patient_id, 1, 125.0, sig_len)
        for patient_id, sig_lens in lengths.items()
        for record_no, sig_len in enumerate(sig_lens)
    ]
    sampling_rates = [None, 0.0, -1.0, nan, inf, 62.5, 250.0]
    return (
        rows
        + [(f"r{n}", 9, None, fs, 5000) for n, fs in enumerate(sampling_rates)]
        + [("R", 9, 1, 125.0, None)]
    )


def _beats(rng: Random) -> list[tuple]:
    rows = [(77, "unlisted", 5), (2, "1200000_0001", 100)]
    for record_name, patient_id, _, _, sig_len in _segments():
        end = sig_len or 1000
        beat_indices = [-3, 0, end - 1, end, end + 2**20]
        for midpoint in (end // 2, 2**20):
            beat_indices += np.cumsum(
                [midpoint - 900, *rng.choices([30, 75, 100, 100, 250, 251], k=15)]
            ).tolist()
        rows += [
            (patient_id, record_name, i)
            for i in beat_indices
            if record_name != "6100000_0001"
        ]
    return rows


def _hr_runs(rng: Random) -> list[tuple]:
    runs_by_patient = {
        1: [(200, 70.0)],
        2: [(200, 70.0), (1, 70.0)],
        3: [(HOUR_SAMPLES // 2, 60.125), (HOUR_SAMPLES // 2, 90.375)],
        4: [(HOUR_SAMPLES, None), (1, 130.0)],
        6: [(12 * HOUR_SAMPLES, 80.0), (0, 10.0), (-5, 10.0), (1, 40.0), (7, 50.0)],
        9: [(30 * HOUR_SAMPLES, 45.0)],
        10: [
            (100, 0.0),
            (7500, 70.0),
            (100, nan),
            (7501, 70.0),
            (100, inf),
            (100, -8.0),
        ],
    }
    for patient_id in (8, 11):
        rates = [*range(70, 80)] * 5 + [37.5, 150.0, 150.0, 300.0, 0.0, None, nan]
        runs_by_patient[patient_id] = [
            (rng.choice([1, 900, 9000, 70_000]), rng.choice(rates)) for _ in range(400)
        ]
    rows = []
    for patient_id, runs in runs_by_patient.items():
        start_i = -1000
        for run_len, hr in runs:
            measured_at = (SPRING if patient_id % 2 else AUTUMN) + timedelta(
                milliseconds=8 * start_i
            )
            delay = timedelta(
                milliseconds=8 * run_len, seconds=rng.choice([1, 600, 601, 10**7])
            )
            rows.append(
                make_run_row(
                    patient_id, start_i, run_len, hr, measured_at, measured_at + delay
                )
            )
            start_i += max(
                1, run_len + (rng.choice([0, 0, 0, -20, 3000]) if len(runs) > 9 else 0)
            )
    return rows


def _feature_lines() -> list[tuple]:
    def make_line(
        patient_id: int | str, mean: float | str = 70.5, flag: int | str = 0
    ) -> str:
        return f"0,1.5e2,{mean},70,70,-2.5E-1,3,{flag},{patient_id}"

    def make_hourly_lines(patient_id: int, hours: range) -> list[str]:
        return [make_line(patient_id, 60 + hour) for hour in hours]

    invalid_lines = [
        "",
        "min,max,mean,median,mode,std,kurtosis,flag,id",
        make_line(0),
        make_line(1) + ",",
        make_line(" 1"),
        make_line("1" * 19),
    ]
    invalid_lines += [
        make_line(1, value) for value in ("NaN", "", "1e999", ".5", "5.", "+5", '"5"')
    ] + [make_line(1, flag="1.0")]
    files = {
        "TrainFeatures/0/a.csv": [
            make_line(1),
            make_line(1),
            make_line("002", 99, 1),
            *invalid_lines,
            "x," * 30_000,
        ],
        "TrainFeatures/10/a.csv": [make_line(2, 98, 1), make_line(900)],
        "TrainFeatures/x/a.csv": [make_line(3)],
        "trainfeatures/0/a.csv": [make_line(3)],
        "TrainFeatures/0/b/a.csv": [make_line(3)],
        "loose.csv": [",,,,,,,,"],
        "PredictFeatures/101/a.csv": [
            make_line(0),
            *make_hourly_lines(101, range(12)),
            make_line(102),
        ],
        "PredictFeatures/102/a.csv": [
            line for line in make_hourly_lines(102, range(12)) for _ in range(9)
        ],
        "PredictFeatures/903/a.csv": make_hourly_lines(903, range(5, 12)),
        "PredictFeatures/0903/B.csv": make_hourly_lines(903, range(5)),
        "PredictFeatures/104/a.csv": make_hourly_lines(104, range(11)),
    }
    return [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _feature_store() -> list[tuple]:
    rows = (
        make_feature_rows(30, [0])
        + make_feature_rows(12, range(1, 13), first_id=101)
        + make_feature_rows(2, range(14), -1)
    )
    placeholder = [-1.0] * 7
    valid = [50.0, 90.0, 70.0, 70.0, 70.0, 5.0, -1.0]
    rows += [
        (120, hour, *(valid if hour < 5 else placeholder), 1) for hour in range(1, 13)
    ]
    rows += [
        (121, 1, *valid, 0),
        (121, 2, nan, *valid[1:], 0),
        (121, 3, 55.0, *valid[1:], None),
    ]
    rows += [
        (121, 5, *placeholder, 0),
        (121, 6, *valid, 9),
        (121, 7, *valid[:6], None, 0),
    ]
    return rows + [
        (40, 0, *valid[:6], inf, 1),
        (41, 0, *valid, None),
        (42, 0, *placeholder, 0),
    ]


def _patient_records(rng: Random) -> list[tuple]:
    scores = [
        0.0,
        0.05,
        0.1,
        0.3,
        0.3,
        0.5,
        0.7,
        0.7,
        0.95,
        1.0,
        1.01,
        -1.0,
        None,
        nan,
        inf,
    ]
    load_times = [SPRING, SPRING + timedelta(minutes=20), datetime(2024, 7, 1), AUTUMN]
    rows = [
        (
            patient_id,
            *rng.choices(scores, k=12),
            rng.choice(["Test", " test ", "", None]),
            loaded_at,
        )
        for patient_id in range(1, 40)
        for loaded_at in rng.sample(load_times, rng.randint(1, 4))
    ]
    return rows + [(-(2**62), *[None] * 12, None, SPRING)]
