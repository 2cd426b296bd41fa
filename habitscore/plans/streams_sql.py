"""DuckDB SQL for the final results of the ``streams`` queries that use no model."""

from habitscore.plans.common_sql import (
    MEAN_AND_SCALE,
    STEP_COLUMNS,
    STEP_VALUES,
    VALID_SCORES,
    labelled_scores_sql,
    latest,
)
from habitscore.plans.door_log_sql import HABIT_COLUMNS, habits_sql

INGESTED_CHECKINS = """
    SELECT DISTINCT checkin_id,
        CASE WHEN client_id IS NULL THEN 'no_client' WHEN entered_at IS NULL THEN 'no_time' ELSE 'ok' END AS status,
        client_id, gym_id, entered_at, left_at
    FROM checkins"""

HOURLY_DENSITY = """
    SELECT gym_id, date_trunc('hour', entered_at) AS hour_start, count(DISTINCT checkin_id) AS gym_density
    FROM checkins WHERE gym_id IS NOT NULL AND entered_at IS NOT NULL GROUP BY ALL"""

CURRENT_HABITS = f"""
    SELECT client_id, count(*) OVER (PARTITION BY client_id) AS checkins, checkin_id, entered_at,
        {", ".join(HABIT_COLUMNS)}
    FROM ({habits_sql()})
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY entered_at DESC, checkin_id DESC) = 1"""

RECENT_VISITS = f"""
    SELECT client_id, row_number, visit_id, visit_date
    FROM ({latest("FROM visits WHERE client_id IS NOT NULL AND visit_date IS NOT NULL", 8)})"""

STEP_STATISTICS = f"""
    SELECT feature, {MEAN_AND_SCALE}
    FROM (SELECT unnest({list(STEP_COLUMNS)}) AS feature) LEFT JOIN ({STEP_VALUES}) USING (feature) GROUP BY feature"""

RUN_CONFUSION = f"""
    SELECT inference_date, label, prediction, count(*) AS clients FROM ({labelled_scores_sql(VALID_SCORES)}) GROUP BY ALL"""
