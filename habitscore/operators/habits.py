"""Compute habit features from the check-in log: the regularity, frequency and duration of each client's visits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitscore.functions.clock import day, minutes_between, week_start
from habitscore.operators.ordered import CHUNK_COLUMN, OrderedGroups, cumulative_frame

# Moving average window size in check-ins, including the current one.
MOVING_AVG_SPAN = 4

STAY_COLUMNS = ("checkin_id", "client_id", "entered_at", "left_at")

# Sort by week first so the weekly windows need no extra sort.
CHECKIN_ORDER = ("week_start", "entered_at", "checkin_id")

# When a window starts partway through a history, the carried columns hold the counter values before its first row.
_COUNTERS = (
    "day",
    "week_start",
    "week_visits",
    "week_days",
    "active_days",
    "first_day",
)
_CARRIED_COLUMNS = tuple(f"carried_{name}" for name in _COUNTERS)


def dated_stays(checkins: DataFrame) -> DataFrame:
    """Keep check-ins with a non-null client and entry time, and add ``day`` and ``week_start``."""
    return checkins.filter(
        "client_id IS NOT NULL AND entered_at IS NOT NULL"
    ).withColumns({"day": day("entered_at"), "week_start": week_start("entered_at")})


def checkin_histories(
    raw_checkins: DataFrame,
    span: int = MOVING_AVG_SPAN,
    checkins: DataFrame | None = None,
    size: int | None = None,
) -> OrderedGroups:
    """Group distinct check-ins by client in time order. ``checkins`` can supply those rows with extra columns."""
    checkins = dated_stays(
        raw_checkins.select(*STAY_COLUMNS).distinct() if checkins is None else checkins
    )
    groups = OrderedGroups.of(
        checkins,
        ["client_id"],
        CHECKIN_ORDER,
        before=span,
        planned_on=dated_stays(raw_checkins),
        size=size,
    )
    return groups.shuffled()


def _moving_mean(histories: OrderedGroups, col_name: str, span: int) -> Column:
    return F.avg(col_name).over(
        histories.window.rowsBetween(1 - span, Window.currentRow)
    )


def with_skipped_days(
    histories: OrderedGroups, span: int = MOVING_AVG_SPAN
) -> OrderedGroups:
    """Add the number of days strictly between the previous and current check-in, and its moving average."""
    gap = F.datediff("day", F.lag("day").over(histories.window))
    return histories.with_columns(
        {"skipped_days": F.when(gap == 0, 0).otherwise(gap - 1)}
    ).with_columns(
        {"mov_avg_skipped_days": _moving_mean(histories, "skipped_days", span)}
    )


def with_training_minutes(
    histories: OrderedGroups, span: int = MOVING_AVG_SPAN
) -> OrderedGroups:
    """Add the visit duration in minutes and its moving average."""
    return histories.with_columns(
        {"minutes": minutes_between("entered_at", "left_at")}
    ).with_columns(
        {"mov_avg_training_period_minute": _moving_mean(histories, "minutes", span)}
    )


def _with_counters(histories: OrderedGroups, checkins_per_row: Column) -> OrderedGroups:
    """Add running counts of weekly check-ins, weekly active days and total active days, plus the first active day."""
    history_window = cumulative_frame(histories.window)
    week_window = cumulative_frame(
        Window.partitionBy(*histories.partition, "week_start").orderBy(
            *histories.order[1:]
        )
    )
    previous_day = F.coalesce(F.lag("day").over(histories.window), "carried_day")

    def get_week_offset(name: str) -> Column:
        return F.expr(f"if(carried_week_start = week_start, carried_{name}, 0)")

    counters = {
        "week_visits": F.sum(checkins_per_row).over(week_window)
        + get_week_offset("week_visits"),
        "week_days": (
            F.count_if("is_new_day").over(week_window) + get_week_offset("week_days")
        ).cast("int"),
        "active_days": (
            F.count_if("is_new_day").over(history_window)
            + F.zeroifnull("carried_active_days")
        ).cast("int"),
        "first_day": F.coalesce("carried_first_day", F.min("day").over(history_window)),
    }
    flagged = histories.with_columns(
        {"is_new_day": ~previous_day.eqNullSafe(F.col("day"))}
    )
    return flagged.with_columns(counters).without("is_new_day", *_CARRIED_COLUMNS)


def _chunk_counter_offsets(cut_rows: DataFrame) -> DataFrame:
    """Compute the counter values at the start of each chunk, pre-aggregating to one row per chunk and calendar day."""
    daily_counts = cut_rows.groupBy(
        "client_id", CHUNK_COLUMN, "week_start", "day"
    ).count()
    daily_groups = OrderedGroups.bounded(
        daily_counts, ["client_id"], ["week_start", "day", CHUNK_COLUMN]
    ).shuffled()
    return (
        _with_counters(
            daily_groups.with_columns(dict.fromkeys(_CARRIED_COLUMNS, F.lit(None))),
            F.col("count"),
        )
        .with_columns({"next_piece": F.lead(CHUNK_COLUMN).over(daily_groups.window)})
        .rows()
        .filter(f"next_piece > {CHUNK_COLUMN}")
        .select("client_id", "next_piece", *_COUNTERS)
        .toDF("client_id", CHUNK_COLUMN, *_CARRIED_COLUMNS)
    )


def with_carried_counters(histories: OrderedGroups) -> OrderedGroups:
    """Add the counter values carried over from earlier chunks to each chunk of a skewed client's history."""
    return histories.with_summaries(_CARRIED_COLUMNS, _chunk_counter_offsets)


def with_attendance(
    histories: OrderedGroups, span: int = MOVING_AVG_SPAN
) -> OrderedGroups:
    """Add week-to-date check-in and active day counts, their moving averages, and the ratio of active to elapsed days.

    ``histories`` must include the ``carried_`` columns added by ``with_carried_counters``.
    """
    elapsed_days = F.expr("datediff(day, first_day) + 1")
    return _with_counters(histories, F.lit(1)).with_columns(
        {
            "mov_avg_training_times_per_week": _moving_mean(
                histories, "week_visits", span
            ),
            "mov_avg_client_week_discipline": _moving_mean(histories, "week_days", span)
            / 7,
            "elapsed_days": elapsed_days,
            "attendance_ratio": F.col("active_days") / elapsed_days,
        }
    )


def with_habits(histories: OrderedGroups, span: int = MOVING_AVG_SPAN) -> OrderedGroups:
    """Add all five habit features using a single shuffle and sort."""
    return with_attendance(
        with_training_minutes(with_skipped_days(histories, span), span), span
    )
