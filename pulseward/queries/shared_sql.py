"""DuckDB SQL fragments shared by the reference queries."""

FEATURE_COLUMNS = "f_min, f_max, f_mean, f_median, f_mode, f_std, f_kurtosis"
HOUR_COLUMNS = "h1, h2, h3, h4, h5, h6, h7, h8, h9, h10, h11, h12"

LABEL_ROWS = """
SELECT subject_id AS patient_id, row_id, expire_flag AS mortality_flag FROM patients WHERE expire_flag IN (0, 1)
"""

OUTCOMES = f"SELECT patient_id, max(mortality_flag) AS mortality_flag FROM ({LABEL_ROWS}) GROUP BY ALL"


def _round_hundredths_sql(expr: str) -> str:
    return f"round_even(round(({expr})::DOUBLE * 100, 9), 0) / 100"


def features_sql(runs: str, keys: str) -> str:
    """Build SQL that aggregates runs by key into ``n_samples``, the seven features and the unrounded ``median_hr``."""
    return f"""
    WITH cells AS (SELECT {keys}, hr::DOUBLE AS hr, sum(run_len) AS w FROM ({runs}) GROUP BY ALL),
    totals AS (SELECT {keys}, sum(w) AS n, sum(w * hr) / sum(w) AS mean FROM cells GROUP BY ALL),
    ranked AS (SELECT *, sum(w) OVER (PARTITION BY {keys} ORDER BY hr) AS reached FROM cells)
    SELECT {keys}, n::BIGINT AS n_samples,
           min(hr) FILTER (reached >= (n + 1) // 2) AS median_hr,
           {_round_hundredths_sql("min(hr)")} AS f_min,
           {_round_hundredths_sql("max(hr)")} AS f_max,
           {_round_hundredths_sql("mean")} AS f_mean,
           {_round_hundredths_sql("median_hr")} AS f_median,
           {_round_hundredths_sql("first(hr ORDER BY w DESC, hr)")} AS f_mode,
           {_round_hundredths_sql("sqrt(sum(w * (hr - mean) ^ 2) / (n - 1))")} AS f_std,
           if(count(*) = 1, 0, n * sum(w * (hr - mean) ^ 4) / sum(w * (hr - mean) ^ 2) ^ 2 - 3) AS f_kurtosis
    FROM ranked JOIN totals USING ({keys})
    GROUP BY {keys}, n, mean
    """


def filled_hourly_features_sql(
    positioned_runs: str, keys: str, samples_per_hour: int
) -> str:
    """Apply ``features_sql`` cumulatively, per key and ``hour_no``.

    Only hours that the series extends past are included. ``series_i`` is each run's start offset.
    """
    prefix_runs = f"""
    SELECT {keys}, hour_no::INT AS hour_no, hr, least(run_len, hour_no * {samples_per_hour} - series_i) AS run_len
    FROM (SELECT *, sum(run_len) OVER (PARTITION BY {keys}) AS series_len FROM ({positioned_runs})),
         range(1, 13) hours(hour_no)
    WHERE series_i < hour_no * {samples_per_hour} AND series_len > hour_no * {samples_per_hour}
    """
    return features_sql(prefix_runs, f"{keys}, hour_no")


def hourly_features_sql(positioned_runs: str, keys: str, samples_per_hour: int) -> str:
    """Build SQL that returns twelve hourly feature rows per series of more than 200 samples.

    Features are -1 for hours that the series does not extend past.
    """
    feature_exprs = ", ".join(
        f"coalesce({name}, -1) AS {name}" for name in FEATURE_COLUMNS.split(", ")
    )
    return f"""
    WITH placed AS MATERIALIZED ({positioned_runs}),
    series AS (SELECT {keys} FROM placed GROUP BY ALL HAVING sum(run_len) > 200)
    SELECT {keys}, hour_no::INT AS hour_no, {feature_exprs}
    FROM (FROM series, range(1, 13) hours(hour_no))
    LEFT JOIN ({filled_hourly_features_sql("FROM placed", keys, samples_per_hour)}) USING ({keys}, hour_no)
    """


def rate_runs_sql(beats: str, segments: str, keys: str) -> str:
    """Build SQL that derives each key's heart-rate runs from its segments and their deduplicated beats.

    ``series_i`` is each run's start offset within the series.
    """
    segment_key = f"{keys}, record_name"
    return f"""
    WITH lined_up AS (
        SELECT {segment_key}, fs, sig_len,
               sum(sig_len) OVER (PARTITION BY {keys} ORDER BY record_name) - sig_len AS segment_start
        FROM ({segments})
    ),
    starts AS (
        SELECT {segment_key}, beat_i AS i, beat_i - lag(beat_i) OVER (PARTITION BY {segment_key} ORDER BY beat_i) AS step
        FROM ({beats}) QUALIFY step IS NOT NULL
        UNION ALL SELECT {segment_key}, 0, NULL FROM lined_up
    )
    SELECT {segment_key}, (segment_start + i)::BIGINT AS series_i,
           lead(i, 1, sig_len) OVER (PARTITION BY {segment_key} ORDER BY i) - i AS run_len,
           coalesce(60 * fs / step, 0)::FLOAT AS hr
    FROM starts JOIN lined_up USING ({segment_key})
    """


def episodes_sql(runs: str, keys: str) -> str:
    """Build SQL that sessionizes each key's runs into episodes, with a maximum gap of one minute."""
    return f"""
    WITH timed AS (SELECT *, measured_at + to_milliseconds(run_len * 8) AS until FROM ({runs})),
    marked AS (
        SELECT *, measured_at - INTERVAL 60 SECOND > max(until) OVER (
            PARTITION BY {keys} ORDER BY measured_at, start_i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS opens
        FROM timed
    )
    SELECT {keys}, min(measured_at) AS started_at, max(until) AS ended_at, count(*) AS n_runs,
           sum(run_len)::BIGINT AS n_samples
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY {keys} ORDER BY measured_at) AS episode FROM marked)
    GROUP BY {keys}, episode
    """
