"""Date and time arithmetic on local timestamps.

All timestamps are wall-clock times without a time zone. Spark's ``date_trunc`` and ``timestamp_diff`` are avoided
because they convert through the session time zone and shift timestamps that fall in a daylight-saving gap.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal from a naive datetime."""
    if not isinstance(moment, datetime) or moment.tzinfo is not None:
        raise TypeError(f"expected a datetime without a time zone, not {moment!r}")
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(' ')}'")


def calendar_parts(col_name: str) -> dict[str, Column]:
    """Extract the hour, year, quarter and month from a timestamp."""
    return {
        "hour": F.hour(col_name),
        "year": F.year(col_name),
        "quarter": F.quarter(col_name),
        "month": F.month(col_name),
    }


def day(col_name: str) -> Column:
    """Extract the date from a timestamp."""
    return F.expr(f"date(`{col_name}`)")


def hour_start(col_name: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.expr(
        f"cast(date(`{col_name}`) AS timestamp_ntz) + make_dt_interval(0, hour(`{col_name}`))"
    )


def week_start(col_name: str) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(day(col_name), "week")


def month_start(col_name: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day(col_name), "month")


def minutes_between(start: str, end: str) -> Column:
    """Return fractional minutes from ``start`` to ``end``, or null if either is null or ``end`` is earlier."""
    return F.expr(
        f"if(`{end}` >= `{start}`, double(cast(`{end}` - `{start}` AS decimal(18, 6))) / 60, null)"
    )
