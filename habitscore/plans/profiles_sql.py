"""DuckDB reference SQL for monthly drift, the only ``profiles`` query with exact results."""

from habitscore.plans.common_sql import STEP_VALUES

MONTHLY_DRIFT = f"""
    SELECT date_trunc('month', visit_date)::DATE AS month_start, feature,
        count(value) AS observed, count(*) - count(value) AS missing,
        (avg(value) - any_value(mean)) / any_value(scale) AS mean_shift,
        CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_pop(value) / any_value(scale) END AS spread_ratio
    FROM ({STEP_VALUES}) JOIN saved_scalers USING (feature)
    WHERE visit_date IS NOT NULL GROUP BY month_start, feature"""
