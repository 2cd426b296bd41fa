"""Digests: one summary row per client with the state needed to compute habit features for their latest check-in.

A digest stores the client's last ``span + 1`` check-ins, latest first, in ``recent``, and their daily check-in counts
in ``days``. Its size grows with the number of active days, regardless of check-in volume. Digests of disjoint sets of
check-ins can be merged in any order, so late-arriving check-ins are handled correctly.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitscore.functions.clock import week_start
from habitscore.operators.habits import CHECKIN_ORDER, dated_stays, with_habits
from habitscore.operators.ordered import OrderedGroups
from habitscore.schema import HABIT_FEATURES


def build_digests(stays: DataFrame, span: int) -> DataFrame:
    """Build digests from deduplicated ``dated_stays``. Both aggregations reduce hot keys before the shuffle."""
    recency_window = Window.partitionBy("client_id").orderBy(
        F.desc("entered_at"), F.desc("checkin_id")
    )
    recent_checkins = (
        stays.withColumn("place", F.row_number().over(recency_window))
        .filter(f"place <= {span + 1:d}")
        .groupBy("client_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("entered_at", "checkin_id", "left_at")),
                asc=False,
            ).alias("recent")
        )
    )
    daily_counts = (
        stays.groupBy("client_id", "day")
        .count()
        .groupBy("client_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("day", "count"))).alias("days"))
    )
    return recent_checkins.join(daily_counts, "client_id")


def merge(incoming_df: DataFrame, existing_df: DataFrame, span: int) -> DataFrame:
    """Merge each incoming digest with the same client's existing digest, if there is one."""
    renamed_df = existing_df.selectExpr(
        "client_id", "recent AS known_recent", "days AS known_days"
    )
    merged_recent = F.slice(
        F.sort_array(F.concat("recent", "known_recent"), asc=False), 1, span + 1
    )
    merged_days = F.map_zip_with(
        "days", "known_days", lambda _, new, old: F.zeroifnull(new) + F.zeroifnull(old)
    )
    return incoming_df.join(renamed_df, "client_id", "left").select(
        "client_id",
        F.coalesce(merged_recent, "recent").alias("recent"),
        F.coalesce(merged_days, "days").alias("days"),
    )


def _sum_map_values_sql(map_column: str) -> str:
    return f"aggregate(map_values({map_column}), 0L, (sum, count) -> sum + count)"


def with_current_habits(digests: DataFrame, span: int) -> DataFrame:
    """Add each client's total ``checkins`` and their latest check-in with its habit features.

    Features use the same window functions as the batch jobs, applied to ``recent`` with initial state from ``days``.
    """
    initial_state = (
        digests.withColumn(
            "oldest_day", F.expr("date(element_at(recent, -1).entered_at)")
        )
        .withColumn("carried_week_start", week_start("oldest_day"))
        .selectExpr(
            "*",
            "map_filter(days, (date, count) -> date >= carried_week_start) AS since_monday",
        )
        .selectExpr(
            "client_id",
            "recent",
            "days",
            f"{_sum_map_values_sql('days')} AS checkins",
            "null AS carried_day",
            "carried_week_start",
            f"{_sum_map_values_sql('since_monday')} - size(recent) AS carried_week_visits",
            "size(map_filter(since_monday, (date, count) -> date < oldest_day)) AS carried_week_days",
            "size(days) - size(map_filter(since_monday, (date, count) -> date >= oldest_day)) AS carried_active_days",
            "array_min(map_keys(days)) AS carried_first_day",
        )
    )
    stays = dated_stays(initial_state.select("*", F.inline("recent")))
    histories = OrderedGroups.bounded(stays, ["client_id"], CHECKIN_ORDER)
    latest_df = (
        with_habits(histories, span).rows().filter("checkin_id = recent[0].checkin_id")
    )
    return latest_df.select(
        "client_id",
        "checkins",
        "checkin_id",
        "entered_at",
        *HABIT_FEATURES,
        "recent",
        "days",
    )
