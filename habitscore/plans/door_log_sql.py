"""DuckDB reference SQL for the ``door_log`` queries."""

from habitscore.plans.common_sql import STEP_COLUMNS, expand_template

_CALENDAR = expand_template(
    "{0}(entered_at)::INTEGER AS {0}", ("hour", "year", "quarter", "month")
)
HABIT_COLUMNS = (*STEP_COLUMNS[1:5], "attendance_ratio")
_FEATURES = (*HABIT_COLUMNS, "gym_density")


def habits_sql(checkins: str = "checkins") -> str:
    """Build SQL that computes all habit features for deduplicated check-ins with a non-null client and entry time."""
    return f"""
        WITH stays AS (
            SELECT DISTINCT checkin_id, client_id, gym_id, entered_at, left_at,
                entered_at::DATE AS entry_date, date_trunc('week', entered_at)::DATE AS week_start
            FROM {checkins} WHERE client_id IS NOT NULL AND entered_at IS NOT NULL
        ), measured AS (
            SELECT *,
                entry_date - lag(entry_date) OVER (PARTITION BY client_id ORDER BY entered_at, checkin_id) AS gap,
                (CASE WHEN gap = 0 THEN 0 ELSE gap - 1 END)::INTEGER AS skipped_days,
                CASE WHEN left_at >= entered_at THEN (epoch_us(left_at) - epoch_us(entered_at)) / 6e7 END AS minutes,
                row_number() OVER (PARTITION BY client_id, week_start ORDER BY entered_at, checkin_id) AS week_visits,
                dense_rank() OVER (PARTITION BY client_id, week_start ORDER BY entry_date)::INTEGER AS week_days,
                dense_rank() OVER (PARTITION BY client_id ORDER BY entry_date)::INTEGER AS active_days,
                (entry_date - min(entry_date) OVER (PARTITION BY client_id) + 1)::INTEGER AS elapsed_days
            FROM stays
        )
        SELECT *,
            avg(skipped_days) OVER moving AS mov_avg_skipped_days,
            avg(minutes) OVER moving AS mov_avg_training_period_minute,
            avg(week_visits) OVER moving AS mov_avg_training_times_per_week,
            avg(week_days) OVER moving / 7 AS mov_avg_client_week_discipline,
            active_days / elapsed_days AS attendance_ratio
        FROM measured
        WINDOW moving AS (PARTITION BY client_id ORDER BY entered_at, checkin_id ROWS 3 PRECEDING)"""


def _per_checkin_sql(columns: str) -> str:
    return f"SELECT checkin_id, client_id, {columns} FROM ({habits_sql()})"


def _gym_density_sql(checkins: str) -> str:
    return f"""
        SELECT *, CASE WHEN gym_id IS NOT NULL AND hour_start IS NOT NULL
            THEN count(*) OVER (PARTITION BY gym_id, hour_start) END AS gym_density
        FROM (SELECT DISTINCT checkin_id, gym_id, date_trunc('hour', entered_at) AS hour_start FROM {checkins})"""


def _visit_features_sql(checkins: str, members: str = "members") -> str:
    return f"""
        SELECT checkin_id AS visit_id, client_id, entered_at AS visit_date, age_at_enrollment, gender, {_CALENDAR},
            h.gym_id, {", ".join(HABIT_COLUMNS)}, gym_density::DOUBLE AS gym_density, category_id
        FROM ({habits_sql(checkins)}) h JOIN {members} USING (client_id) JOIN ({_gym_density_sql(checkins)}) d USING (checkin_id)"""


ENRICHED_CHECKINS = f"""
    SELECT DISTINCT checkin_id, client_id, gym_id, entered_at, age_at_enrollment, gender, home_gym_id, category_id,
        {_CALENDAR}
    FROM checkins JOIN members USING (client_id)"""

SKIPPED_DAYS = _per_checkin_sql("skipped_days, mov_avg_skipped_days")
TRAINING_MINUTES = _per_checkin_sql("minutes, mov_avg_training_period_minute")
TIMES_PER_WEEK = _per_checkin_sql(
    "week_start, week_visits, mov_avg_training_times_per_week"
)
WEEK_DISCIPLINE = _per_checkin_sql("week_days, mov_avg_client_week_discipline")
ATTENDANCE_RATIO = _per_checkin_sql("active_days, elapsed_days, attendance_ratio")
CHECKIN_DENSITY = _gym_density_sql("checkins")
VISIT_FEATURES = _visit_features_sql("checkins")

_FIRST_BUILD = _visit_features_sql(
    "(SELECT * FROM checkins WHERE received_at < TIMESTAMP '2025-01-01')"
)
REFRESHED_FEATURES = f"""
    SELECT visit_id, now.client_id, now.visit_date, {expand_template("now.{0}", _FEATURES)}, CASE
        WHEN was.visit_date IS NULL THEN 'inserted'
        WHEN {expand_template("abs(now.{0} - was.{0}) > 1e-9 OR (now.{0} IS NULL) != (was.{0} IS NULL)", _FEATURES, " OR ")}
            THEN 'updated'
        ELSE 'unchanged' END AS change_kind
    FROM ({VISIT_FEATURES}) now LEFT JOIN ({_FIRST_BUILD}) was USING (visit_id)"""

_KNOWN_AGE = "if(isnan({0}.age_at_enrollment), NULL, {0}.age_at_enrollment)"
CURRENT_MEMBER_FEATURES = f"""
    SELECT now.*, CASE
        WHEN was.visit_date IS NULL THEN 'inserted'
        WHEN {expand_template(_KNOWN_AGE, ("now", "was"), " IS DISTINCT FROM ")}
            OR now.gender IS DISTINCT FROM was.gender OR now.category_id IS DISTINCT FROM was.category_id THEN 'updated'
        ELSE 'unchanged' END AS change_kind
    FROM ({VISIT_FEATURES}) now
    LEFT JOIN ({_visit_features_sql("checkins", "earlier_members")}) was ON was.visit_id = now.visit_id"""
