"""DuckDB reference SQL for the ``intake`` queries."""

from habitscore.plans.common_sql import (
    SELECTED_GYM_VISITS,
    DOUBLE_COLUMNS,
    NOT_NAN,
    TRAINING_VISITS,
    TUNING_VISITS,
    expand_template,
    latest,
)

_REPLACE_NAN = f"REPLACE ({expand_template(NOT_NAN + ' AS {0}', DOUBLE_COLUMNS)})"
_NUMBERED_COLUMNS = (
    f"visit_id, row_number, * EXCLUDE (visit_id, row_number) {_REPLACE_NAN}"
)

TRAINING_EXTRACT = f"SELECT * {_REPLACE_NAN} FROM ({TRAINING_VISITS})"
SCORING_EXTRACT = f"SELECT {_NUMBERED_COLUMNS} FROM ({latest(SELECTED_GYM_VISITS, 8)})"
TUNING_EXTRACT = f"SELECT {_NUMBERED_COLUMNS} FROM ({latest(TUNING_VISITS, 5)})"

_NUMERIC_COLUMNS = (*DOUBLE_COLUMNS, "hour", "year", "quarter", "month", "gym_id")
_RULES = {
    "no_client": "client_id IS NULL",
    "no_date": "visit_date IS NULL",
    "no_label": "category_id IS NULL",
    "bad_label": "category_id NOT IN (0, 1, 2)",
    "unknown_gym": "gym_id IS NULL OR gym_id NOT IN (SELECT gym_id FROM gyms)",
    "unknown_gender": "gender IS NULL OR gender NOT IN ('男性', '女性')",
    "missing_feature": expand_template(
        "{0} IS NULL OR isnan({0}::DOUBLE)", _NUMERIC_COLUMNS, " OR "
    ),
    "infinite_feature": expand_template("isinf({0}::DOUBLE)", _NUMERIC_COLUMNS, " OR "),
    "repeated_visit": """EXISTS (
        SELECT 1 FROM visits earlier
        WHERE earlier.client_id = v.client_id AND earlier.visit_date = v.visit_date
          AND earlier.visit_id < v.visit_id)""",
}
RULE_FAILURES = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, count(*) AS failed, (SELECT count(*) FROM visits) AS checked
        FROM visits v WHERE {condition}"""
    for rule, condition in _RULES.items()
)

_COLUMN_TYPES = {
    "client_id": "BIGINT",
    "visit_date": "TIMESTAMP",
    "age_at_enrollment": "DOUBLE",
    "gender": "VARCHAR",
    **dict.fromkeys(("hour", "year", "quarter", "month"), "INTEGER"),
    "gym_id": "BIGINT",
    **dict.fromkeys(
        (*DOUBLE_COLUMNS[1:5], "attendance_ratio", "gym_density"), "DOUBLE"
    ),
    "category_id": "INTEGER",
}
_TYPE_PATTERNS = {
    "BIGINT": r"-?\d+",
    "INTEGER": r"-?\d+",
    "DOUBLE": r"-?\d+(\.\d+)?([eE][-+]?\d+)?|NaN|Infinity|-Infinity",
    "TIMESTAMP": r"(\d{3}[1-9]|\d\d[1-9]\d|\d[1-9]\d\d|[1-9]\d{3})-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?",
    "VARCHAR": "(?s).*",
}
_CAST_EXPRS = ", ".join(
    f"CASE WHEN regexp_full_match(raw_{name}, '{_TYPE_PATTERNS[dtype]}') THEN try_cast(raw_{name} AS {dtype}) END AS {name}"
    for name, dtype in _COLUMN_TYPES.items()
)
PARSED_EXPORTS = f"""
    WITH split AS (
        SELECT line_id, string_split(header_text, ',') AS names, string_split(line_text, ',') AS fields
        FROM visit_exports
    ), raw AS (
        SELECT *, {expand_template("nullif(fields[list_position(names, '{0}')], '') AS raw_{0}", _COLUMN_TYPES)} FROM split
    ), typed AS (
        SELECT *, {_CAST_EXPRS} FROM raw
    ), checked AS (
        SELECT * {_REPLACE_NAN}, CASE
            WHEN {expand_template("len([name FOR name IN names IF name = '{0}']) != 1", _COLUMN_TYPES, " OR ")} THEN 'bad_header'
            WHEN fields IS NULL OR len(fields) != len(names) THEN 'bad_width'
            WHEN {expand_template("(raw_{0} IS NOT NULL AND {0} IS NULL)", _COLUMN_TYPES, " OR ")} THEN 'bad_value'
            WHEN client_id IS NULL THEN 'no_client'
            ELSE 'ok' END AS status
        FROM typed
    )
    SELECT line_id, status, {expand_template("CASE WHEN status = 'ok' THEN {0} END AS {0}", _COLUMN_TYPES)} FROM checked"""
