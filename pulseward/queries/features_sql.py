"""DuckDB reference SQL for the queries on the typed feature table."""

from pulseward.queries.shared_sql import FEATURE_COLUMNS

CLASSIFIED_ROWS = f"""
SELECT *, len([x FOR x IN [{FEATURE_COLUMNS}] IF isfinite(x)]) = 7 AS is_finite,
       len([x FOR x IN [{FEATURE_COLUMNS}] IF x = -1]) = 7 AS is_short
FROM (SELECT DISTINCT * FROM feature_store)
"""

_UNPIVOTED_FEATURES = f"FROM ({CLASSIFIED_ROWS}) UNPIVOT INCLUDE NULLS (x FOR feature IN ({FEATURE_COLUMNS}))"

HOUR_AUDIT = f"""
WITH hours AS (FROM ({CLASSIFIED_ROWS}) WHERE hour_no BETWEEN 1 AND 12)
SELECT own.patient_id, count(*) AS n_hours, count(*) FILTER (NOT own.is_finite) AS n_broken,
       count(*) FILTER (own.is_short) AS n_short,
       count(*) FILTER (own.is_finite AND NOT own.is_short
                        AND (earlier.is_short OR earlier.f_min < own.f_min OR earlier.f_max > own.f_max))
           AS n_out_of_order,
       n_hours = 12 AND n_broken = 0 AND n_out_of_order = 0 AS is_ok
FROM hours own ASOF LEFT JOIN (FROM hours WHERE is_finite) earlier
ON own.patient_id = earlier.patient_id AND own.hour_no > earlier.hour_no
GROUP BY own.patient_id
"""

OUTCOME_PROFILE = f"""
SELECT hour_no, mortality_flag, feature, count(*) AS n_rows, min(x) AS min_value, max(x) AS max_value,
       avg(x) AS mean_value, quantile_disc(x, 0.5) AS median_value, stddev_samp(x) AS std_value
{_UNPIVOTED_FEATURES} WHERE is_finite AND NOT is_short AND mortality_flag IN (0, 1) GROUP BY ALL
"""

FEATURE_DRIFT = f"""
WITH compared AS (
    SELECT feature, x, hour_no = 0 AS is_train, unnest(if(hour_no = 0, range(1, 13), [hour_no]))::INT AS against
    {_UNPIVOTED_FEATURES} WHERE is_finite AND NOT is_short AND hour_no BETWEEN 0 AND 12
),
shares AS (
    SELECT feature, against AS hour_no,
           count(*) FILTER (is_train) OVER everyone AS n_train,
           count(*) FILTER (NOT is_train) OVER everyone AS n_hour,
           count(*) FILTER (is_train) OVER up_to / n_train
               - count(*) FILTER (NOT is_train) OVER up_to / n_hour AS difference
    FROM compared
    WINDOW everyone AS (PARTITION BY feature, against), up_to AS (PARTITION BY feature, against ORDER BY x)
)
SELECT feature, hour_no, n_train, n_hour, max(abs(difference)) AS ks_distance
FROM shares WHERE n_train > 0 AND n_hour > 0 GROUP BY ALL
"""

CORRELATIONS = f"""
WITH variables AS (
    SELECT unnest(string_split('{FEATURE_COLUMNS}, mortality_flag', ', ')) AS name, unnest(range(1, 9)) AS place
),
training AS (
    SELECT [{FEATURE_COLUMNS}, mortality_flag] AS x FROM ({CLASSIFIED_ROWS})
    WHERE hour_no = 0 AND is_finite AND mortality_flag IN (0, 1)
)
SELECT a.name AS column_a, b.name AS column_b, count(x) AS n_rows,
       if(count(DISTINCT x[a.place]) > 1 AND count(DISTINCT x[b.place]) > 1, corr(x[a.place], x[b.place]), NULL)
           AS correlation
FROM variables a JOIN variables b ON a.place < b.place LEFT JOIN training ON true GROUP BY ALL
"""

_HOUR_PIVOT_COLUMNS = ", ".join(
    f"any_value(x) FILTER (hour_no = {h} AND isfinite(x)) AS h{h}" for h in range(1, 13)
)

WIDE_FEATURES = f"""
SELECT patient_id AS id, feature, {_HOUR_PIVOT_COLUMNS}
{_UNPIVOTED_FEATURES} WHERE hour_no BETWEEN 1 AND 12 AND patient_id > 0 GROUP BY ALL
"""
