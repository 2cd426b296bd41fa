"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from collections.abc import Iterable

STEP_COLUMNS = (
    "hour",
    "mov_avg_skipped_days",
    "mov_avg_training_period_minute",
    "mov_avg_training_times_per_week",
    "mov_avg_client_week_discipline",
    "gym_density",
    "attendance_ratio",
)
STATIC_COLUMNS = ("age_at_enrollment", "gym_id", "gender", "year", "quarter", "month")
DOUBLE_COLUMNS = ("age_at_enrollment", *STEP_COLUMNS[1:])


def expand_template(
    template: str, names: Iterable[object], separator: str = ", "
) -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


GENDER_CODE = "CASE gender WHEN '男性' THEN 0 WHEN '女性' THEN 1 ELSE -1 END"
FINITE = "CASE WHEN isfinite({0}::DOUBLE) THEN {0}::DOUBLE END"
NOT_NAN = "CASE WHEN NOT isnan({0}::DOUBLE) THEN {0} END"
HISTORY_ORDER = "PARTITION BY client_id ORDER BY visit_date NULLS LAST, visit_id"

TRAINING_VISITS = """
    SELECT * FROM visits
    WHERE client_id IS NOT NULL AND category_id IN (0, 1, 2) AND visit_date <= TIMESTAMP '2024-01-24'"""

LONG_HISTORIES = f"""
    SELECT *, count(*) OVER (PARTITION BY client_id) AS client_visits FROM ({TRAINING_VISITS})
    QUALIFY client_visits >= 10"""

SELECTED_GYM_VISITS = """
    SELECT * FROM visits
    WHERE client_id IS NOT NULL AND visit_date IS NOT NULL
      AND gym_id IN (SELECT gym_id FROM gyms WHERE gym_label IN ('central', 'coast'))"""

TUNING_VISITS = f"{SELECTED_GYM_VISITS} AND visit_date <= TIMESTAMP '2024-01-28'"

VALID_SCORES = """
    SELECT DISTINCT *,
        CASE WHEN proba_0 >= proba_1 AND proba_0 >= proba_2 THEN 0
            WHEN proba_1 >= proba_2 THEN 1 ELSE 2 END AS prediction
    FROM client_scores
    WHERE proba_0 BETWEEN 0 AND 1 AND proba_1 BETWEEN 0 AND 1 AND proba_2 BETWEEN 0 AND 1
      AND NOT isnan(proba_0 + proba_1 + proba_2)"""

STEP_VALUES = expand_template(
    f"SELECT visit_date, category_id, '{{0}}' AS feature, {FINITE} AS value FROM visits",
    STEP_COLUMNS,
    " UNION ALL ",
)

MEAN_AND_SCALE = """
    count(value) AS observed, coalesce(avg(value), 0) AS mean,
    CASE WHEN min(value) < max(value) THEN stddev_pop(value) ELSE 1 END AS scale"""


def latest(visits_sql: str, count: int) -> str:
    """Build SQL that selects each client's latest ``count`` rows from ``visits_sql``."""
    return f"""
        SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY visit_date DESC, visit_id DESC) AS row_number
        FROM ({visits_sql}) QUALIFY row_number <= {count}"""


def labelled_scores_sql(scores_sql: str) -> str:
    """Build SQL that joins ``scores_sql`` to members with a valid class label."""
    return f"""
        SELECT scores.*, category_id AS label, home_gym_id
        FROM ({scores_sql}) scores JOIN members USING (client_id) WHERE category_id IN (0, 1, 2)"""
