"""DuckDB reference SQL for the ``sequence_inputs`` queries."""

from habitscore.plans.common_sql import (
    SELECTED_GYM_VISITS,
    FINITE,
    GENDER_CODE,
    HISTORY_ORDER,
    LONG_HISTORIES,
    MEAN_AND_SCALE,
    NOT_NAN,
    STATIC_COLUMNS,
    STEP_COLUMNS,
    TUNING_VISITS,
    expand_template,
    latest,
)


def _encode_gender_sql(visits_sql: str) -> str:
    return f"SELECT * REPLACE ({GENDER_CODE} AS gender) FROM ({visits_sql})"


def scaled_features_sql(scalers_table: str = "saved_scalers") -> str:
    """Build SQL expressions that standardize the 13 feature columns using ``scalers_table``."""
    mean, scale = (
        f"(SELECT {column} FROM {scalers_table} WHERE feature = '{{0}}')"
        for column in ("mean", "scale")
    )
    return expand_template(
        f"({{0}} - {mean}) / {scale} AS {{0}}", (*STEP_COLUMNS, *STATIC_COLUMNS)
    )


def visit_steps_sql(visits_sql: str) -> str:
    """Build SQL that returns four padded, unscaled step rows per visit in ``visits_sql``."""
    return f"""
        WITH numbered AS (
            SELECT *, row_number() OVER ({HISTORY_ORDER}) AS place FROM ({_encode_gender_sql(visits_sql)}) WHERE client_id IS NOT NULL
        )
        SELECT own.visit_id, own.step, own.client_id, later.visit_id AS source_visit_id, own.category_id,
            {expand_template(f"coalesce({FINITE.format('later.{0}')}, 9999) AS {{0}}", STEP_COLUMNS)},
            {expand_template(f"coalesce({FINITE.format('own.{0}')}, 9999) AS {{0}}", STATIC_COLUMNS)}
        FROM (SELECT *, unnest([0, 1, 2, 3]) AS step FROM numbered) own
        LEFT JOIN numbered later ON later.client_id = own.client_id AND later.place = own.place + own.step"""


def client_steps_sql(visits_sql: str) -> str:
    """Build SQL that returns four padded, unscaled step rows per client from their latest five visits."""
    first_finite = f"arg_min({FINITE}, place) FILTER (isfinite({{0}}::DOUBLE)"
    return f"""
        WITH placed AS (
            SELECT *, row_number() OVER ({HISTORY_ORDER}) - 1 AS place FROM ({_encode_gender_sql(latest(visits_sql, 5))})
        )
        SELECT client_id, step, max(visit_date) AS last_visit,
            arg_min(category_id, place) FILTER (category_id IS NOT NULL) AS category_id,
            {expand_template(f"coalesce({first_finite} AND place > step), 2352) AS {{0}}", STEP_COLUMNS)},
            {expand_template(f"coalesce({first_finite}), 9999) AS {{0}}", STATIC_COLUMNS)}
        FROM (SELECT *, unnest([0, 1, 2, 3]) AS step FROM placed) GROUP BY client_id, step"""


FITTED_SCALERS = f"WITH taken AS ({_encode_gender_sql(LONG_HISTORIES)}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, '{scaler}' AS scaler, {index} AS slot, {MEAN_AND_SCALE}
        FROM (SELECT coalesce({FINITE.format(name)}, {fill_value}) AS value FROM taken)"""
    for scaler, names, fill_value in (
        ("step", STEP_COLUMNS, "NULL"),
        ("static", STATIC_COLUMNS, 2352),
    )
    for index, name in enumerate(names)
)

STANDARDIZED_VISITS = f"""
    SELECT visit_id, {scaled_features_sql()} FROM (
        SELECT visit_id, {expand_template(f"coalesce({FINITE}, 9999) AS {{0}}", (*STEP_COLUMNS, *STATIC_COLUMNS))} FROM ({_encode_gender_sql("FROM visits")})
    )"""

TRAINING_SEQUENCES = f"""
    SELECT visit_id, step, client_id, source_visit_id, category_id, {", ".join(STEP_COLUMNS)}
    FROM ({visit_steps_sql("FROM visits")})"""

TRAINING_EXAMPLES = f"""
    WITH fitted AS ({FITTED_SCALERS})
    SELECT visit_id, step, client_id, {scaled_features_sql("fitted")},
        {expand_template("(category_id = {0})::INTEGER AS is_class_{0}", range(3))}
    FROM ({visit_steps_sql(LONG_HISTORIES)})"""

NEXT_VISITS = f"""
    SELECT visit_id, client_id, lead(visit_id) OVER history AS next_visit_id,
        {expand_template(f"lead({FINITE}) OVER history AS {{0}}", STEP_COLUMNS)}
    FROM visits WHERE client_id IS NOT NULL WINDOW history AS ({HISTORY_ORDER})"""

_FIRST_KNOWN = f"first({{0}} ORDER BY visit_date NULLS LAST, visit_id) FILTER ({NOT_NAN} IS NOT NULL) AS {{0}}"
FIRST_KNOWN_ATTRIBUTES = f"""
    SELECT client_id, {expand_template(_FIRST_KNOWN, (*STATIC_COLUMNS, "category_id"))}
    FROM ({_encode_gender_sql("FROM visits")}) WHERE client_id IS NOT NULL GROUP BY client_id"""

SERVING_SEQUENCES = f"SELECT client_id, step, {', '.join(STEP_COLUMNS)} FROM ({client_steps_sql(SELECTED_GYM_VISITS)})"

TUNING_EXAMPLES = f"""
    SELECT client_id, step, category_id, [1, 5, 20][category_id + 1]::DOUBLE AS class_weight, {scaled_features_sql()}
    FROM ({client_steps_sql(TUNING_VISITS)}) WHERE category_id IN (0, 1, 2)"""
