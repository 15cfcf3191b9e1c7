"""DuckDB SQL for the expected final output of the heart-rate streaming jobs."""

from pulseward.queries.rates_sql import (
    DISTINCT_RUNS,
    POSITIONED_RUNS,
    SIGNAL_AGGREGATES,
)
from pulseward.queries.shared_sql import (
    FEATURE_COLUMNS,
    episodes_sql,
    filled_hourly_features_sql,
)

LANDED_RUNS = f"""
SELECT *, received_at > measured_at + to_milliseconds(run_len * 8) + INTERVAL 10 MINUTE AS is_late
FROM ({DISTINCT_RUNS})
"""

COMPLETED_HOURS = f"""
SELECT patient_id, hour_no, {FEATURE_COLUMNS} FROM ({filled_hourly_features_sql(POSITIONED_RUNS, "patient_id", 450000)})
"""

RATE_WINDOWS = f"""
SELECT patient_id, time_bucket(INTERVAL 30 MINUTE, measured_at) - to_minutes(back) AS window_start,
       count(*) AS n_runs, {SIGNAL_AGGREGATES}
FROM ({DISTINCT_RUNS}), unnest([0, 30]) steps(back) GROUP BY ALL
"""

LOSS_EPISODES = episodes_sql(f"FROM ({DISTINCT_RUNS}) WHERE hr = 0", "patient_id")
