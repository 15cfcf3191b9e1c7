"""DuckDB reference SQL for the queries on stored predictions."""

from pulseward.queries.shared_sql import OUTCOMES, HOUR_COLUMNS

_DISTINCT = "SELECT DISTINCT * FROM patient_records"
_IS_LATEST = "loaded_at = max(loaded_at) OVER (PARTITION BY id)"
_OUTCOME_JOIN = f"JOIN ({OUTCOMES}) ON patient_id = id"


def _scores_sql(records: str) -> str:
    return f"""
    SELECT id, loaded_at, services, unnest(range(1, 13))::INT AS hour_no,
           unnest([if(x BETWEEN 0 AND 1, x, NULL) FOR x IN [{HOUR_COLUMNS}]]) AS survival
    FROM ({records})
    """


APPENDED_RECORDS = f"""
SELECT id, {", ".join(f"if(isfinite(h{h}), h{h}, NULL) AS h{h}" for h in range(1, 13))}, services
FROM patient_records
"""

CURRENT_RECORDS = f"FROM ({_DISTINCT}) QUALIFY {_IS_LATEST}"

_CURRENT_SCORES = f"FROM ({_scores_sql(CURRENT_RECORDS)}) WHERE survival IS NOT NULL"

PATIENT_TIMELINE = f"""
SELECT id, loaded_at, hour_no, survival, 1 - survival AS mortality, {_IS_LATEST} AS is_latest
FROM ({_scores_sql(_DISTINCT)})
WHERE id = (SELECT id FROM patient_records GROUP BY id ORDER BY count(DISTINCT loaded_at) DESC, id LIMIT 1)
"""

RISK_TIMELINES = f"""
WITH compared AS (
    SELECT id, hour_no, survival, lag(survival) OVER hours AS previous_survival,
           max(survival) OVER (hours ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
    FROM ({_CURRENT_SCORES}) WINDOW hours AS (PARTITION BY id ORDER BY hour_no)
),
slopes AS (
    SELECT *, sum(if(survival < previous_survival, 0, 1)) OVER (PARTITION BY id ORDER BY hour_no) AS slope
    FROM compared
)
SELECT * EXCLUDE (slope), (row_number() OVER (PARTITION BY id, slope ORDER BY hour_no) - 1)::INT AS falling_streak
FROM slopes
"""

SCORE_REVISIONS = f"""
SELECT date_trunc('month', loaded_at)::DATE AS load_month, hour_no, count(*) AS n_scores,
       avg(survival - earlier) AS mean_change, avg(abs(survival - earlier)) AS mean_distance,
       count(*) FILTER (least(survival, earlier) < 0.5 AND greatest(survival, earlier) >= 0.5) AS n_reversed
FROM (
    SELECT *, lag(survival) OVER (PARTITION BY id, hour_no ORDER BY loaded_at) AS earlier
    FROM ({_scores_sql(_DISTINCT)})
)
WHERE survival - earlier IS NOT NULL GROUP BY ALL
"""

RECORDS_WITH_SERVICES = f"""
SELECT id, loaded_at, {HOUR_COLUMNS}, coalesce((
    SELECT upper(trim(service_name, ' ')) AS name FROM patient_services
    WHERE patient_id = id AND changed_at <= loaded_at AND name != '' ORDER BY changed_at DESC, name LIMIT 1
), 'UNKNOWN') AS services
FROM ({_DISTINCT})
"""

_SERVICE_SCORES = f"""
FROM ({_scores_sql(f"FROM ({RECORDS_WITH_SERVICES}) QUALIFY {_IS_LATEST}")}) WHERE survival IS NOT NULL
"""

SERVICE_RISKS = f"""
SELECT services AS service_name, hour_no, count(*) AS n_patients, avg(survival) AS mean_survival,
       sum(1 - survival) AS expected_deaths, sum(mortality_flag)::BIGINT AS observed_deaths
FROM ({_SERVICE_SCORES}) {_OUTCOME_JOIN} GROUP BY ALL
"""

HIGHEST_RISK_PATIENTS = f"""
SELECT services AS service_name, (row_number() OVER (PARTITION BY services ORDER BY survival, id))::INT AS risk_rank,
       id, hour_no, survival
FROM ({_SERVICE_SCORES} QUALIFY hour_no = max(hour_no) OVER (PARTITION BY id)) QUALIFY risk_rank <= 10
"""

SCORE_METRICS = f"""
WITH scores AS (FROM ({_CURRENT_SCORES}) {_OUTCOME_JOIN}),
pairs AS (
    SELECT hour_no, avg((sign(lived.survival - died.survival) + 1) / 2) AS auc
    FROM (FROM scores WHERE mortality_flag = 1) died JOIN (FROM scores WHERE mortality_flag = 0) lived
    USING (hour_no) GROUP BY hour_no
)
SELECT hour_no, count(*) AS n_patients, sum(mortality_flag)::BIGINT AS n_died, auc,
       avg((1 - survival - mortality_flag) ^ 2) AS brier
FROM scores LEFT JOIN pairs USING (hour_no) GROUP BY hour_no, auc
"""

SUBGROUP_METRICS = f"""
WITH traits AS (
    SELECT subject_id AS id, arg_min(nullif(upper(trim(gender, ' ')), ''), row_id) AS gender,
           arg_min(dob, row_id) AS dob
    FROM patients GROUP BY ALL
),
aged AS (
    SELECT *, year(loaded_at) - year(dob) - (strftime(loaded_at, '%m%d') < strftime(dob, '%m%d'))::INT AS age
    FROM ({_CURRENT_SCORES}) {_OUTCOME_JOIN} JOIN traits USING (id)
),
scores AS (
    SELECT id, hour_no, survival, mortality_flag, unnest(['gender', 'age']) AS trait,
           unnest([coalesce(gender, 'unknown'),
                   CASE WHEN age >= 80 THEN '80 and over' WHEN age >= 65 THEN '65 to 79' WHEN age >= 45 THEN '45 to 64'
                        WHEN age >= 0 THEN 'under 45' ELSE 'unknown' END]) AS subgroup
    FROM aged
),
placed AS (
    SELECT *, (
        SELECT avg((sign(other.survival - own.survival) * (own.mortality_flag - other.mortality_flag) + 1) / 2)
        FROM scores other
        WHERE other.trait = own.trait AND other.subgroup = own.subgroup AND other.hour_no = own.hour_no
          AND other.mortality_flag != own.mortality_flag
    ) AS share
    FROM scores own
)
SELECT trait, subgroup, hour_no, count(*) AS n_patients, sum(mortality_flag)::BIGINT AS n_died, avg(share) AS auc,
       sqrt(var_samp(share) FILTER (mortality_flag = 1) / n_died
            + var_samp(share) FILTER (mortality_flag = 0) / (n_patients - n_died)) AS auc_error,
       avg((1 - survival - mortality_flag) ^ 2) AS brier
FROM placed GROUP BY trait, subgroup, hour_no
"""

CALIBRATION = f"""
SELECT hour_no, least(floor(10 * survival), 9)::INT AS band, count(*) AS n_patients,
       avg(survival) AS mean_survival, avg(1 - mortality_flag) AS observed_survival
FROM ({_CURRENT_SCORES}) {_OUTCOME_JOIN} GROUP BY ALL
"""

ALARM_COUNTS = f"""
WITH assessed AS (
    SELECT cutoff_pct::INT AS cutoff_pct, hour_no::INT AS hour_no, mortality_flag,
           len([x FOR x IN scores[:hour_no] IF x BETWEEN 0 AND cutoff_pct / 100]) > 0 AS is_flagged
    FROM (FROM range(5, 100, 5) cutoffs(cutoff_pct), range(1, 13) hours(hour_no))
    LEFT JOIN (SELECT [{HOUR_COLUMNS}] AS scores, mortality_flag FROM ({CURRENT_RECORDS}) {_OUTCOME_JOIN}) ON true
)
SELECT cutoff_pct, hour_no,
       count(*) FILTER (mortality_flag = 1 AND is_flagged) AS died_flagged,
       count(*) FILTER (mortality_flag = 1 AND NOT is_flagged) AS died_unflagged,
       count(*) FILTER (mortality_flag = 0 AND is_flagged) AS lived_flagged,
       count(*) FILTER (mortality_flag = 0 AND NOT is_flagged) AS lived_unflagged
FROM assessed GROUP BY ALL
"""
