"""DuckDB reference SQL for the waveform archive queries."""

from pulseward.queries.shared_sql import (
    LABEL_ROWS,
    FEATURE_COLUMNS,
    features_sql,
    rate_runs_sql,
    hourly_features_sql,
)

_FOLDER_KEY = "batch, patient_id"
_SEGMENT_KEY = "batch, patient_id, record_name"

_FOLDER_OBJECTS = r"""
SELECT *, object_key[6:7]::INT AS batch, object_key[10:15]::BIGINT AS patient_id,
       regexp_full_match(object_key[17:], '[0-9]{7}_[0-9]{4}\.(hea|dat)') AS is_segment_file
FROM wave_files WHERE regexp_matches(object_key, '^1\.0/p[0-9]{2}/p[0-9]{6}/')
"""

SEGMENT_FILES = f"""
SELECT *, object_key[17:28] AS record_name, object_key[30:] AS kind FROM ({_FOLDER_OBJECTS}) WHERE is_segment_file
"""

PATIENT_FOLDERS = f"""
SELECT {_FOLDER_KEY}, CASE WHEN batch < 6 THEN 'train' WHEN batch < 8 THEN 'predict' ELSE 'unused' END AS role,
       count(*) AS n_objects, count(*) FILTER (is_segment_file) AS n_segment_files,
       sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS last_modified
FROM ({_FOLDER_OBJECTS}) GROUP BY ALL
"""

_HEADER_SIGNAL_JOIN = f"""
(FROM ({SEGMENT_FILES}) WHERE kind = 'hea') hea FULL JOIN (FROM ({SEGMENT_FILES}) WHERE kind = 'dat') dat
USING ({_SEGMENT_KEY})
"""

SEGMENT_PAIRS = f"""
SELECT {_SEGMENT_KEY}, hea.object_key AS header_key, dat.object_key AS signal_key,
       CASE WHEN header_key IS NULL THEN 'no_header' WHEN signal_key IS NULL THEN 'no_signal'
            ELSE 'paired' END AS status
FROM {_HEADER_SIGNAL_JOIN}
"""

READY_SEGMENTS = f"""
SELECT {_SEGMENT_KEY}, greatest(hea.modified_at, dat.modified_at) AS ready_at,
       abs(epoch_us(hea.modified_at) - epoch_us(dat.modified_at)) // 1000000 AS wait_seconds,
       dat.size_bytes AS signal_bytes
FROM {_HEADER_SIGNAL_JOIN} WHERE hea.kind IS NOT NULL AND dat.kind IS NOT NULL
"""

HEADER_CHANNELS = rf"""
WITH texts AS (
    SELECT {_SEGMENT_KEY},
           [trim(line, ' ') FOR line IN regexp_split_to_array(try(decode(body)), '\r?\n')
            IF NOT regexp_matches(line, '^ *(#|$)')] AS lines
    FROM ({SEGMENT_FILES}) WHERE kind = 'hea'
),
lines AS (
    SELECT {_SEGMENT_KEY}, regexp_split_to_array(lines[1], ' +') AS head,
           generate_subscripts(lines[2:], 1) AS place, unnest(lines[2:]) AS line
    FROM texts
),
channels AS (
    SELECT *, regexp_split_to_array(line, ' +') AS words,
           regexp_extract(words[3], '^([0-9]+(?:\.[0-9]+)?)(?:\((-?[0-9]{{1,9}})\))?/(.+)$',
                          ['gain', 'baseline', 'unit']) AS scale
    FROM lines
)
SELECT {_SEGMENT_KEY}, (place - 1)::INT AS channel_no, try_cast(head[2] AS INT) AS n_channels,
       try_cast(head[3] AS DOUBLE) AS fs, try_cast(head[4] AS BIGINT) AS sig_len,
       try_cast(words[2] AS INT) AS signal_format, try_cast(scale.gain AS DOUBLE) AS gain,
       coalesce(try_cast(scale.baseline AS INT), try_cast(words[5] AS INT)) AS baseline,
       scale.unit AS unit, regexp_replace(line, '^([^ ]+ +){{8}}', '') AS signal_name
FROM channels
WINDOW header AS (PARTITION BY {_SEGMENT_KEY})
QUALIFY len(head) IN (4, 5) AND fs > 0 AND count(*) OVER header = n_channels
    AND regexp_full_match(array_to_string(head[2:4], ' '), '[0-9]{{1,9}} [0-9]+(\.[0-9]+)? [0-9]{{1,9}}')
    AND min(words[2]) OVER header = max(words[2]) OVER header
    AND bool_and(coalesce(len(words) >= 9 AND words[2] IN ('16', '80') AND gain > 0
                          AND regexp_full_match(words[5], '-?[0-9]{{1,9}}'), false)) OVER header
"""

_CATALOG = f"""
SELECT {_SEGMENT_KEY}, fs, sig_len, dat.body AS signal,
       sig_len * n_channels * if(signal_format = 16, 2, 1) AS expected_bytes,
       octet_length(dat.body) AS signal_bytes,
       CASE WHEN hea.kind IS NULL THEN 'no_header' WHEN dat.kind IS NULL THEN 'no_signal'
            WHEN sig_len IS NULL THEN 'bad_header' WHEN signal_bytes < expected_bytes THEN 'cut_signal'
            WHEN sig_len < 200 THEN 'short' ELSE 'ok' END AS status
FROM {_HEADER_SIGNAL_JOIN} LEFT JOIN (FROM ({HEADER_CHANNELS}) WHERE channel_no = 0) USING ({_SEGMENT_KEY})
"""

_USABLE_SEGMENTS = f"FROM ({_CATALOG}) WHERE status = 'ok'"

SEGMENT_STATUSES = f"SELECT {_SEGMENT_KEY}, status, sig_len, expected_bytes, signal_bytes FROM ({_CATALOG})"

_AMPLITUDES = f"""
WITH channels AS MATERIALIZED ({HEADER_CHANNELS}),
signals AS (
    SELECT {_SEGMENT_KEY}, n_channels, signal_format,
           regexp_extract_all(hex(signal), if(signal_format = 16, '....', '..')) AS words
    FROM ({_USABLE_SEGMENTS}) JOIN (FROM channels WHERE channel_no = 0) USING ({_SEGMENT_KEY})
),
words AS (SELECT * EXCLUDE (words), generate_subscripts(words, 1) - 1 AS k, unnest(words) AS word FROM signals),
numbers AS (
    SELECT {_SEGMENT_KEY}, k // n_channels AS sample_i, k % n_channels AS channel_no,
           if(signal_format = 16, nullif((('0x' || word[3:4] || word[1:2])::INT + 32768) % 65536, 0) - 32768,
              nullif(('0x' || word)::INT, 0) - 128) AS number
    FROM words
)
SELECT {_SEGMENT_KEY}, channels.channel_no, signal_name, fs, sample_i, (number - baseline) / gain AS amplitude
FROM numbers JOIN channels USING ({_SEGMENT_KEY}, channel_no) WHERE sample_i < sig_len
"""

FIRST_CHANNEL = f"""
SELECT {_SEGMENT_KEY}, sample_i, coalesce(decoded.amplitude, 0) AS amplitude, decoded.amplitude IS NULL AS was_missing
FROM ({_AMPLITUDES}) decoded WHERE channel_no = 0
"""

CHANNEL_QUALITY = f"""
WITH gaps AS (
    SELECT *, sample_i - coalesce(max(sample_i) FILTER (amplitude IS NOT NULL)
                                  OVER (PARTITION BY {_SEGMENT_KEY}, channel_no ORDER BY sample_i), -1) AS gap
    FROM ({_AMPLITUDES})
)
SELECT {_SEGMENT_KEY}, channel_no, signal_name, count(*) AS n_samples, count(*) - count(amplitude) AS n_missing,
       max(gap) AS longest_gap, min(amplitude) AS min_amplitude, max(amplitude) AS max_amplitude,
       avg(amplitude) AS mean_amplitude, count(DISTINCT amplitude) < 2 AS is_flat
FROM gaps GROUP BY ALL
"""


def _beats_sql(leads: str) -> str:
    """Build SQL that detects beats on the single ``channel_no`` that ``leads`` selects per segment."""
    return f"""
    WITH leads AS ({leads}),
    peaks AS (
        SELECT {_SEGMENT_KEY}, fs, sample_i AS beat_i
        FROM (SELECT *, coalesce(amplitude, 0) AS height FROM ({_AMPLITUDES}))
        SEMI JOIN leads USING ({_SEGMENT_KEY}, channel_no)
        WINDOW along AS (PARTITION BY {_SEGMENT_KEY} ORDER BY sample_i)
        QUALIFY height > greatest(0.5, max(height) OVER (along ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING))
            AND height = max(height) OVER (along ROWS BETWEEN CURRENT ROW AND 25 FOLLOWING)
    )
    SELECT {_SEGMENT_KEY}, beat_i,
           (60 * fs / (beat_i - lag(beat_i) OVER (PARTITION BY {_SEGMENT_KEY} ORDER BY beat_i)))::FLOAT AS hr
    FROM peaks
    """


def _training_features_sql(beats: str) -> str:
    return f"""
    SELECT {_FOLDER_KEY}, row_id, {FEATURE_COLUMNS}, mortality_flag
    FROM ({features_sql(rate_runs_sql(beats, _USABLE_SEGMENTS, _FOLDER_KEY), _FOLDER_KEY)}) JOIN ({LABEL_ROWS}) USING (patient_id)
    WHERE batch <= 5 AND patient_id > 0 AND n_samples > 200
    """


BEATS = _beats_sql(f"FROM ({HEADER_CHANNELS}) WHERE channel_no = 0")

LABEL_AUDIT = f"""
WITH counted AS (
    SELECT {_FOLDER_KEY}, count(row_id) AS n_rows, count(*) FILTER (expire_flag IN (0, 1)) AS n_labels,
           count(*) FILTER (expire_flag = 1) AS n_died
    FROM ({PATIENT_FOLDERS}) LEFT JOIN patients ON subject_id = patient_id GROUP BY ALL
)
SELECT {_FOLDER_KEY}, n_rows, n_labels,
       CASE WHEN n_rows = 0 THEN 'absent' WHEN n_labels = 0 THEN 'no_flag' WHEN n_labels = 1 THEN 'ok'
            WHEN n_died IN (0, n_labels) THEN 'repeated' ELSE 'conflict' END AS status,
       if(status IN ('ok', 'repeated'), (n_died > 0)::INT, NULL) AS mortality_flag
FROM counted
"""

COHORT_FUNNEL = f"""
WITH folders AS (
    SELECT *, total > 200 AND patient_id IN (SELECT patient_id FROM ({LABEL_ROWS})) AS is_labelled
    FROM ({PATIENT_FOLDERS})
    LEFT JOIN (SELECT {_FOLDER_KEY}, sum(sig_len) AS total {_USABLE_SEGMENTS} GROUP BY ALL) USING ({_FOLDER_KEY})
)
SELECT batch, count(*) AS n_listed, count(*) FILTER (n_segment_files > 0) AS n_with_segments,
       count(total) AS n_usable, count(*) FILTER (total > 200) AS n_long_enough,
       count(*) FILTER (is_labelled) AS n_labelled,
       count(*) FILTER (is_labelled AND patient_id IN (SELECT subject_id FROM patients WHERE expire_flag = 1))
           AS n_died,
       coalesce(sum(total) FILTER (is_labelled), 0)::BIGINT AS n_samples
FROM folders GROUP BY batch
"""

_RUNS = rate_runs_sql(BEATS, _USABLE_SEGMENTS, _FOLDER_KEY)

TRAINING_FEATURES = _training_features_sql(BEATS)

_ECG_LEADS = f"""
SELECT {_SEGMENT_KEY}, coalesce(min(channel_no) FILTER (unit = 'mV'), 0) AS channel_no FROM ({HEADER_CHANNELS}) GROUP BY ALL
"""

ECG_LEAD_FEATURES = _training_features_sql(_beats_sql(_ECG_LEADS))

PREDICTION_FEATURES = f"""
SELECT {_FOLDER_KEY}, hour_no, {FEATURE_COLUMNS}, mortality_flag
FROM ({hourly_features_sql(_RUNS, _FOLDER_KEY, 450)})
JOIN (FROM ({LABEL_ROWS}) QUALIFY count(*) OVER (PARTITION BY patient_id) = 1) USING (patient_id)
WHERE batch IN (6, 7) AND patient_id > 0
"""

UPDATED_TRAINING_FEATURES = f"""
FROM ({TRAINING_FEATURES})
JOIN (
    SELECT {_FOLDER_KEY}, if(max(modified_at) < TIMESTAMP '2024-07-01', 1, 2) AS last_run
    FROM ({SEGMENT_FILES}) GROUP BY ALL
) USING ({_FOLDER_KEY})
"""

OUTPUT_TOTALS = f"""
WITH lines AS (
    SELECT *, list_unique([f_min, f_max, f_mean, f_median, f_mode, f_std, f_kurtosis, -1]) = 1 AS is_short
    FROM (({TRAINING_FEATURES}) UNION ALL BY NAME ({PREDICTION_FEATURES}))
)
SELECT batch::INT AS batch, if(batch < 6, 'train', 'predict') AS role,
       count(DISTINCT patient_id) AS n_patients, count(patient_id) AS n_lines,
       count(*) FILTER (mortality_flag = 1) AS n_died_lines, count(*) FILTER (is_short) AS n_short_lines,
       coalesce(sum(f_mean) FILTER (NOT is_short), 0) AS sum_mean
FROM range(8) batches(batch) LEFT JOIN lines USING (batch)
GROUP BY batch
"""
