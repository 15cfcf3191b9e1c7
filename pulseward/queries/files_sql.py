"""DuckDB reference SQL for the queries on patient files and feature files."""

from pulseward.queries.features_sql import CLASSIFIED_ROWS
from pulseward.queries.shared_sql import OUTCOMES, FEATURE_COLUMNS

# After splitting on double quotes, every second element is quoted text. Mask its delimiters before parsing the CSV.
_PARSED_DELIVERIES = r"""
WITH masked AS (
    SELECT file_name, received_at, array_to_string(list_transform(
        string_split(csv_text, '"'),
        lambda piece, place: if(place % 2 = 0, regexp_replace(piece, '[,\r\n]', '_', 'g'), piece)
    ), '"') AS csv
    FROM patient_files
),
tables AS (
    SELECT file_name, received_at,
           [[trim(regexp_replace(trim(field, ' '), '^"(.*)"$', '\1'), ' ') FOR field IN string_split(line, ',')]
            FOR line IN regexp_split_to_array(csv, '\r?\n') IF line != ''] AS records
    FROM masked
),
records AS (
    SELECT file_name, received_at, records[1] AS names,
           generate_subscripts(records[2:], 1) AS record_no, unnest(records[2:]) AS fields
    FROM tables
)
SELECT file_name, received_at, record_no,
       try_cast(regexp_extract(fields[list_position(names, 'SUBJECT_ID')], '^[0-9]{1,18}$') AS BIGINT)
           AS subject_id,
       try_cast(regexp_extract(fields[list_position(names, 'EXPIRE_FLAG')], '^[01]$') AS INT) AS expire_flag,
       subject_id IS NOT NULL AND expire_flag IS NOT NULL AS is_valid
FROM records
"""

DELIVERED_RECORDS = f"SELECT * EXCLUDE (received_at) FROM ({_PARSED_DELIVERIES})"

MERGED_LABELS = f"""
WITH winners AS (
    FROM ({_PARSED_DELIVERIES}) WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY received_at DESC, file_name DESC, record_no DESC) = 1
)
SELECT coalesce(subject_id, patient_id) AS subject_id, coalesce(winners.expire_flag, mortality_flag) AS expire_flag,
       file_name AS source_file,
       CASE WHEN file_name IS NULL THEN 'kept' WHEN patient_id IS NULL THEN 'inserted'
            WHEN winners.expire_flag = mortality_flag THEN 'confirmed' ELSE 'changed' END AS action
FROM ({OUTCOMES}) FULL JOIN winners ON subject_id = patient_id
"""

_NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"

_VALIDATED_LINES = rf"""
SELECT *, string_split(line_text, ',') AS fields, try_cast(fields[9] AS BIGINT) AS patient_id,
       CASE WHEN NOT regexp_full_match(file_path, '(Train|Predict)Features/[0-9]{{1,18}}/[^/]+\.csv') THEN 'path'
            WHEN len(fields) != 9 THEN 'field_count'
            WHEN len([x FOR x IN fields[:7]
                      IF regexp_full_match(x, '{_NUMBER_PATTERN}') AND isfinite(try_cast(x AS DOUBLE))]) < 7 THEN 'feature'
            WHEN fields[8] NOT IN ('0', '1') THEN 'flag'
            WHEN NOT regexp_full_match(fields[9], '[0-9]{{1,18}}') THEN 'id'
            WHEN patient_id = 0 THEN 'placeholder'
            WHEN file_path LIKE 'Predict%' AND patient_id != split_part(file_path, '/', 2)::BIGINT THEN 'foreign'
       END AS reason
FROM feature_lines
"""

_TYPED_FIELDS = ", ".join(
    f"fields[{n}]::DOUBLE AS {name}"
    for n, name in enumerate(FEATURE_COLUMNS.split(", "), 1)
)

_ACCEPTED_LINES = f"""
SELECT file_path, line_no, {_TYPED_FIELDS}, fields[8]::INT AS mortality_flag, patient_id
FROM ({_VALIDATED_LINES}) WHERE reason IS NULL
"""

REJECTED_LINES = f"SELECT file_path, line_no, reason, line_text FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL"

TRAINING_LINES = f"{_ACCEPTED_LINES} AND file_path LIKE 'Train%'"

PREDICTION_HOURS = f"""
WITH own AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY file_path, line_no) AS place,
           count(*) OVER (PARTITION BY patient_id) AS n
    FROM ({_ACCEPTED_LINES} AND file_path LIKE 'Predict%')
)
SELECT patient_id, hour_no::INT AS hour_no, {FEATURE_COLUMNS}, mortality_flag
FROM own, range(1, 13) hours(hour_no) WHERE n % 12 = 0 AND place = (hour_no - 1) * n // 12 + 1
"""

FIELD_TYPES = f"""
WITH fields AS (
    SELECT split_part(file_path, '/', 1) AS dataset, unnest(range(1, 10))::INT AS field_no,
           unnest(string_split(line_text, ',')) AS x
    FROM feature_lines WHERE len(string_split(line_text, ',')) = 9
)
SELECT dataset, field_no, count(*) FILTER (x = '') AS n_empty,
       count(*) FILTER (regexp_full_match(x, '-?[0-9]{{1,18}}')) AS n_integer,
       count(*) FILTER (regexp_full_match(x, '{_NUMBER_PATTERN}|NaN')) - n_integer AS n_decimal,
       count(*) - n_empty - n_integer - n_decimal AS n_text,
       CASE WHEN n_text > 0 OR n_empty = count(*) THEN 'string' WHEN n_decimal > 0 THEN 'double'
            ELSE 'integer' END AS inferred_type
FROM fields GROUP BY dataset, field_no
"""

EXPORTED_FEATURES = f"""
SELECT patient_id, hour_no, {FEATURE_COLUMNS}, mortality_flag FROM ({CLASSIFIED_ROWS})
WHERE patient_id > 0 AND is_finite AND mortality_flag IN (0, 1) AND hour_no BETWEEN 0 AND 12
QUALIFY hour_no = 0 OR count(*) FILTER (hour_no > 0) OVER (PARTITION BY patient_id) = 12
"""

MERGED_FEATURES = f"""
WITH incoming AS (
    ({PREDICTION_HOURS})
    UNION ALL
    SELECT patient_id, 0, {FEATURE_COLUMNS}, mortality_flag FROM ({TRAINING_LINES})
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY file_path DESC, line_no DESC) = 1
)
SELECT *, 'replaced' AS action FROM incoming SEMI JOIN feature_store USING (patient_id, hour_no)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN feature_store USING (patient_id, hour_no)
UNION ALL SELECT DISTINCT *, 'kept' FROM feature_store ANTI JOIN incoming USING (patient_id, hour_no)
"""
