"""DuckDB SQL for the expected results of the sample, beat and segment queries."""

from pulseward.queries.shared_sql import (
    LABEL_ROWS,
    FEATURE_COLUMNS,
    features_sql,
    rate_runs_sql,
    hourly_features_sql,
)

_SEGMENT_KEYS = "patient_id, record_name"
_SAMPLE_WINDOW = f"WINDOW along AS (PARTITION BY {_SEGMENT_KEYS} ORDER BY sample_i)"

_SAMPLES = f"""
SELECT DISTINCT {_SEGMENT_KEYS}, sample_i, if(isfinite(given.amplitude), given.amplitude, 0) AS amplitude,
       isfinite(given.amplitude) IS NOT TRUE AS was_missing
FROM wave_samples given
"""

CLEAN_SAMPLES = (
    f"FROM ({_SAMPLES}) QUALIFY count(*) OVER (PARTITION BY {_SEGMENT_KEYS}) >= 200"
)

SIGNAL_GAPS = f"""
WITH samples AS ({_SAMPLES}),
fences AS (
    SELECT {_SEGMENT_KEYS}, sample_i FROM samples WHERE NOT was_missing
    UNION ALL SELECT {_SEGMENT_KEYS}, unnest([min(sample_i) - 1, max(sample_i) + 1]) FROM samples GROUP BY {_SEGMENT_KEYS}
),
gaps AS (
    SELECT {_SEGMENT_KEYS}, sample_i + 1 AS start_i, lead(sample_i) OVER along - start_i AS gap_len
    FROM fences {_SAMPLE_WINDOW} QUALIFY gap_len > 0
)
SELECT *, gap_len - (
    SELECT count(*) FROM samples
    WHERE was_missing AND patient_id = gaps.patient_id AND record_name = gaps.record_name
      AND sample_i BETWEEN start_i AND start_i + gap_len - 1
) AS n_absent
FROM gaps
"""

SLOPE_ENERGY = f"""
WITH samples AS ({_SAMPLES}),
slopes AS (
    SELECT {_SEGMENT_KEYS}, sample_i, coalesce(amplitude - earlier, 0) AS slope
    FROM samples LEFT JOIN (SELECT {_SEGMENT_KEYS}, sample_i + 1 AS sample_i, amplitude AS earlier FROM samples)
    USING ({_SEGMENT_KEYS}, sample_i)
)
SELECT *, sum(slope * slope) OVER (along RANGE 18 PRECEDING) / 19 AS energy FROM slopes {_SAMPLE_WINDOW}
"""

DETECTED_BEATS = f"""
WITH peaks AS (
    FROM ({CLEAN_SAMPLES}) {_SAMPLE_WINDOW}
    QUALIFY amplitude > greatest(0.5, max(amplitude) OVER (along RANGE BETWEEN 25 PRECEDING AND 1 PRECEDING))
        AND amplitude = max(amplitude) OVER (along RANGE BETWEEN CURRENT ROW AND 25 FOLLOWING)
)
SELECT {_SEGMENT_KEYS}, sample_i AS beat_i, amplitude, row_number() OVER along AS beat_no FROM peaks {_SAMPLE_WINDOW}
"""

HEART_RATE_SERIES = f"""
WITH rates AS (
    SELECT {_SEGMENT_KEYS}, beat_i AS sample_i,
           7500 / (beat_i - lag(beat_i) OVER (PARTITION BY {_SEGMENT_KEYS} ORDER BY beat_i)) AS rate
    FROM ({DETECTED_BEATS})
)
SELECT {_SEGMENT_KEYS}, sample_i,
       row_number() OVER (PARTITION BY patient_id ORDER BY record_name, sample_i) - 1 AS series_i,
       coalesce(rate, 0)::FLOAT AS hr
FROM ({CLEAN_SAMPLES}) ASOF LEFT JOIN rates USING ({_SEGMENT_KEYS}, sample_i)
"""

_VALID_SEGMENTS = "FROM segments WHERE sig_len >= 200 AND isfinite(fs) AND fs > 0"

SEGMENT_SPANS = f"""
SELECT {_SEGMENT_KEYS}, row_number() OVER stay AS segment_no, (sum(sig_len) OVER stay - sig_len)::BIGINT AS start_i,
       start_i + sig_len AS end_i, start_i // 450000 + 1 AS first_hour, (end_i - 1) // 450000 + 1 AS last_hour
{_VALID_SEGMENTS} WINDOW stay AS (PARTITION BY patient_id ORDER BY record_name)
"""

READING_PLAN = f"""
SELECT patient_id, count(*) FILTER (start_i <= 6750000) AS n_read, count(*) - n_read AS n_skipped,
       max(end_i) FILTER (start_i <= 6750000) AS samples_read, max(end_i) - samples_read AS samples_skipped,
       max(record_name) FILTER (start_i <= 6750000) AS last_record
FROM ({SEGMENT_SPANS}) GROUP BY patient_id
"""

_BEATS = f"""
SELECT DISTINCT {_SEGMENT_KEYS}, fs, beat_i FROM beats JOIN ({_VALID_SEGMENTS}) USING ({_SEGMENT_KEYS})
WHERE beat_i BETWEEN 0 AND sig_len - 1
"""

_RUNS = rate_runs_sql(_BEATS, _VALID_SEGMENTS, "patient_id")

RATE_RUNS = f"SELECT {_SEGMENT_KEYS}, series_i AS start_i, run_len, hr FROM ({_RUNS})"

BEAT_VARIABILITY = f"""
WITH intervals AS (
    SELECT *, lag(beat_i) OVER (PARTITION BY {_SEGMENT_KEYS} ORDER BY beat_i) AS from_i,
           1000 * (beat_i - from_i) / fs AS ms
    FROM ({_BEATS}) QUALIFY ms BETWEEN 300 AND 2000
)
SELECT patient_id, count(*) AS n_intervals, avg(ms) AS mean_ms, stddev_samp(ms) AS sdnn_ms,
       count(earlier_ms) AS n_pairs, sqrt(avg((ms - earlier_ms) ^ 2)) AS rmssd_ms
FROM intervals
LEFT JOIN (SELECT {_SEGMENT_KEYS}, beat_i AS from_i, ms AS earlier_ms FROM intervals) USING ({_SEGMENT_KEYS}, from_i)
GROUP BY patient_id
"""

STAY_FEATURES = f"""
SELECT patient_id, row_id, {FEATURE_COLUMNS}, mortality_flag
FROM ({features_sql(_RUNS, "patient_id")}) JOIN ({LABEL_ROWS}) USING (patient_id) WHERE n_samples > 200
"""

HOURLY_FEATURES = hourly_features_sql(_RUNS, "patient_id", 450000)
