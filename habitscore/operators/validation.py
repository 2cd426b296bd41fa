"""Data quality rules to detect visits that would break or silently distort training and scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitscore.functions.encoding import GENDER_CODES
from habitscore.operators.joins import lookup_join
from habitscore.schema import BASE_FEATURES, CLASSES

_NUMERIC_EXPRS = [f"double(`{name}`)" for name in BASE_FEATURES if name != "gender"]

# Row-level rules. Each SQL predicate is true when a visit fails the rule.
ROW_RULES = {
    "no_client": "client_id IS NULL",
    "no_date": "visit_date IS NULL",
    "no_label": "category_id IS NULL",
    "bad_label": f"category_id IS NOT NULL AND category_id NOT IN {CLASSES}",
    "unknown_gender": f"gender IS NULL OR gender NOT IN {tuple(GENDER_CODES)}",
    "missing_feature": " OR ".join(
        f"{expr} IS NULL OR isnan({expr})" for expr in _NUMERIC_EXPRS
    ),
    "infinite_feature": " OR ".join(
        f"abs({expr}) <=> double('inf')" for expr in _NUMERIC_EXPRS
    ),
}
QUARANTINE_RULES = ("no_client", "no_date", "bad_label")


def _count_failures(df: DataFrame, agg_exprs: dict[str, str]) -> DataFrame:
    structs = (
        f"struct('{rule}' AS rule, {expr} AS failed, count(*) AS checked)"
        for rule, expr in agg_exprs.items()
    )
    return df.agg(F.expr(f"array({', '.join(structs)}) AS rules")).select(
        F.inline("rules")
    )


def count_rule_failures(visits: DataFrame, gyms: DataFrame) -> DataFrame:
    """Return one row per rule with counts of ``failed`` and ``checked`` visits."""
    with_gyms = lookup_join(
        visits,
        gyms.selectExpr("gym_id", "true AS gym_is_known"),
        ["gym_id"],
        "visit_id",
        "left",
    )
    conditions = {**ROW_RULES, "unknown_gym": "gym_is_known IS NULL"}
    failures = _count_failures(
        with_gyms,
        {rule: f"count_if({condition})" for rule, condition in conditions.items()},
    )

    # Count duplicates as total minus distinct (client_id, visit_date) keys, which avoids a window function.
    duplicate_count_expr = (
        "count(client_id, visit_date) - count(DISTINCT client_id, visit_date)"
    )
    return failures.unionByName(
        _count_failures(visits, {"repeated_visit": duplicate_count_expr})
    )


def with_failed_rules(visits: DataFrame) -> DataFrame:
    """Add ``broken_rules``: a comma-separated list of failed quarantine rules, or null if none failed."""
    rule_exprs = ", ".join(
        f"if({ROW_RULES[rule]}, '{rule}', null)" for rule in QUARANTINE_RULES
    )
    return visits.withColumn(
        "broken_rules", F.expr(f"nullif(concat_ws(',', {rule_exprs}), '')")
    )
