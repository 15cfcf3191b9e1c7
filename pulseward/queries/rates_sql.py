"""DuckDB reference SQL for the queries on the heart-rate feed."""

from pulseward.queries.shared_sql import (
    OUTCOMES,
    FEATURE_COLUMNS,
    episodes_sql,
    features_sql,
    filled_hourly_features_sql,
    hourly_features_sql,
)

DISTINCT_RUNS = "SELECT DISTINCT * REPLACE (if(isfinite(hr), hr, 0) AS hr) FROM hr_runs WHERE run_len > 0"

POSITIONED_RUNS = f"""
SELECT *, (sum(run_len) OVER (PARTITION BY patient_id ORDER BY start_i) - run_len)::BIGINT AS series_i
FROM ({DISTINCT_RUNS})
"""

SIGNAL_AGGREGATES = """
sum(run_len)::BIGINT AS n_samples, sum(if(hr = 0, run_len, 0))::BIGINT AS n_missing,
min(hr::DOUBLE) FILTER (hr != 0) AS min_hr, max(hr::DOUBLE) FILTER (hr != 0) AS max_hr,
sum(hr::DOUBLE * run_len) FILTER (hr != 0) / sum(run_len) FILTER (hr != 0) AS mean_hr
"""

_STAYS = f"FROM ({features_sql(DISTINCT_RUNS, 'patient_id')}) WHERE n_samples > 200"

STAY_STATISTICS = f"SELECT patient_id, n_samples, {FEATURE_COLUMNS} {_STAYS}"

STAY_MEDIANS = f"SELECT patient_id, n_samples, median_hr {_STAYS}"

PREFIX_STATISTICS = hourly_features_sql(POSITIONED_RUNS, "patient_id", 450000)

PREFIX_MEDIANS = f"SELECT patient_id, hour_no, median_hr FROM ({filled_hourly_features_sql(POSITIONED_RUNS, 'patient_id', 450000)})"

RATE_FREQUENCIES = f"""
SELECT patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY n_samples DESC, hr) AS rate_rank,
       hr, n_samples, n_samples / sum(n_samples) OVER (PARTITION BY patient_id) AS share
FROM (SELECT patient_id, hr, sum(run_len)::BIGINT AS n_samples FROM ({DISTINCT_RUNS}) GROUP BY ALL)
"""

HOURLY_SUMMARY = f"""
WITH spanned AS (
    SELECT *, unnest(generate_series(series_i // 450000 + 1, (series_i + run_len - 1) // 450000 + 1)) AS hour_no
    FROM ({POSITIONED_RUNS})
),
pieces AS (
    SELECT patient_id, hour_no, hr,
           least(series_i + run_len, hour_no * 450000) - greatest(series_i, (hour_no - 1) * 450000) AS run_len
    FROM spanned
)
SELECT *, lag(mean_hr) OVER (PARTITION BY patient_id ORDER BY hour_no) AS previous_mean_hr
FROM (SELECT patient_id, hour_no, {SIGNAL_AGGREGATES} FROM pieces GROUP BY ALL)
"""

COVERAGE = f"""
SELECT patient_id, count(*) AS n_runs, sum(run_len)::BIGINT AS n_samples,
       sum(if(hr = 0, run_len, 0))::BIGINT AS n_missing, sum(greatest(jump, 0))::BIGINT AS n_lost,
       least(12, ceil(n_samples / 450000) - 1)::INT AS hours_available, n_samples > 200 AS long_enough
FROM (
    SELECT *, start_i - lag(start_i + run_len) OVER (PARTITION BY patient_id ORDER BY start_i) AS jump
    FROM ({DISTINCT_RUNS})
)
GROUP BY patient_id
"""

RATE_PERCENTILES = f"""
WITH pooled AS (
    SELECT mortality_flag, hr, sum(sum(run_len)) OVER (PARTITION BY mortality_flag ORDER BY hr) AS reached,
           sum(sum(run_len)) OVER (PARTITION BY mortality_flag) AS total
    FROM ({DISTINCT_RUNS}) JOIN ({OUTCOMES}) USING (patient_id) WHERE hr > 0 GROUP BY mortality_flag, hr
)
SELECT mortality_flag, pct, total::BIGINT AS n_samples, min(hr)::DOUBLE AS hr
FROM pooled, unnest([1, 5, 25, 50, 75, 95, 99]) percents(pct) WHERE reached * 100 >= total * pct GROUP BY ALL
"""

CLIPPED_BASELINE = f"""
WITH RECURSIVE passes AS (
    SELECT patient_id, 0 AS pass, hr::DOUBLE AS hr, sum(run_len) AS w
    FROM ({DISTINCT_RUNS}) WHERE hr > 0 GROUP BY ALL
    UNION ALL
    SELECT patient_id, pass + 1, hr, w
    FROM (
        SELECT *, square > 9.000000000009 * sum(w * square) OVER stay / sum(w) OVER stay AS is_out
        FROM (
            SELECT *, (hr - sum(w * hr) OVER own / sum(w) OVER own) ^ 2 AS square
            FROM passes WINDOW own AS (PARTITION BY patient_id)
        )
        WINDOW stay AS (PARTITION BY patient_id)
    )
    QUALIFY NOT is_out AND bool_or(is_out) OVER (PARTITION BY patient_id)
)
SELECT patient_id, (max(sum(w)) OVER (PARTITION BY patient_id))::BIGINT AS n_samples, sum(w)::BIGINT AS n_kept,
       pass AS n_rounds, sum(w * hr) / sum(w) AS baseline_hr, min(hr) AS low_hr, max(hr) AS high_hr
FROM passes GROUP BY patient_id, pass QUALIFY pass = max(pass) OVER (PARTITION BY patient_id)
"""

_ALARMING_RUNS = f"""
SELECT *, if(hr < 50, 'bradycardia', 'tachycardia') AS alarm
FROM ({DISTINCT_RUNS}) WHERE hr > 0 AND hr NOT BETWEEN 50 AND 120
"""

ALARM_EPISODES = f"FROM ({episodes_sql(_ALARMING_RUNS, 'patient_id, alarm')}) WHERE n_samples >= 5 * 60 * 125"
