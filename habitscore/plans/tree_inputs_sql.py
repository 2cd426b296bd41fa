"""DuckDB SQL equivalents of the ``tree_inputs`` queries."""

from habitscore.plans.common_sql import (
    SELECTED_GYM_VISITS,
    GENDER_CODE,
    HISTORY_ORDER,
    NOT_NAN,
    STEP_COLUMNS,
    expand_template,
    latest,
)

_LAGS = {
    f"{prefix}_lag{lag}": f"lag({NOT_NAN.format(source_column)}, {lag}) OVER history"
    for prefix, source_column in (
        ("training_period_minute", "mov_avg_training_period_minute"),
        ("mov_avg_client_week_discipline", "mov_avg_client_week_discipline"),
        ("skipped_days", "mov_avg_skipped_days"),
    )
    for lag in (1, 2, 3)
}
_UNLAGGED_COLUMNS = (
    "age_at_enrollment",
    "gender",
    "hour",
    "year",
    "quarter",
    "month",
    "gym_id",
    *STEP_COLUMNS[1:5],
)
_FEATURES = expand_template(
    "CASE WHEN isfinite({0}::DOUBLE) OR {0} < 0 THEN {0}::DOUBLE ELSE 0 END AS {0}",
    (*_UNLAGGED_COLUMNS, "attendance_ratio", "gym_density", *_LAGS),
)


def _lagged_visits_sql(visits_table: str) -> str:
    return f"""
        SELECT * REPLACE ({GENDER_CODE} AS gender), row_number() OVER history AS visit_number,
            {", ".join(f"{expr} AS {name}" for name, expr in _LAGS.items())}
        FROM {visits_table} WHERE client_id IS NOT NULL WINDOW history AS ({HISTORY_ORDER})"""


LAG_FEATURES = f"SELECT visit_id, client_id, visit_number, {', '.join(_LAGS)} FROM ({_lagged_visits_sql('visits')})"
FEATURE_MATRIX = f"SELECT visit_id, client_id, category_id, {_FEATURES} FROM ({_lagged_visits_sql('visits')})"

CLIENT_SNAPSHOTS = f"""
    WITH recent AS ({latest(SELECTED_GYM_VISITS, 8)}), lagged AS ({_lagged_visits_sql("recent")})
    SELECT client_id, 'first' AS anchor, visit_id, {_FEATURES} FROM lagged WHERE visit_number = 1
    UNION ALL
    SELECT client_id, 'latest', visit_id, {_FEATURES} FROM lagged WHERE row_number = 1"""

LABEL_TARGETS = f"""
    SELECT visit_id, category_id, (dense_rank() OVER (ORDER BY category_id) - 1)::INTEGER AS label_code,
        {expand_template("(category_id = {0})::INTEGER AS is_class_{0}", range(3))},
        (CASE category_id WHEN 1 THEN 5 WHEN 2 THEN 20 ELSE 1 END)::DOUBLE AS class_weight
    FROM visits WHERE category_id IS NOT NULL"""
