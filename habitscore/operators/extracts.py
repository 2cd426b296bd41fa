"""Select the visits used for training, scoring and tuning."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from habitscore.functions.clock import timestamp_ntz_literal
from habitscore.functions.encoding import is_valid_class
from habitscore.operators.joins import lookup_join
from habitscore.operators.ordered import OrderedGroups
from habitscore.sources.workspace import materialize

# A client's visits are ordered by time; the row key breaks ties.
VISIT_ORDER = ("visit_date", "visit_id")

MAX_LISTED_GYMS = 1000


def filter_to_cutoff(visits: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Keep visits with a non-null client and date, up to and including ``cutoff`` if given."""
    valid_df = visits.filter("client_id IS NOT NULL AND visit_date IS NOT NULL")
    return (
        valid_df
        if cutoff is None
        else valid_df.filter(F.col("visit_date") <= timestamp_ntz_literal(cutoff))
    )


def labelled_visits(visits: DataFrame, cutoff: datetime | None = None) -> DataFrame:
    """Return the visits usable for training: those up to ``cutoff`` with a valid class label."""
    return filter_to_cutoff(visits, cutoff).filter(is_valid_class())


def _select_gyms(gyms: DataFrame, gym_labels: Sequence[str]) -> DataFrame:
    return gyms.filter(F.col("gym_label").isin(list(gym_labels))).select("gym_id")


def collect_gym_ids(gyms: DataFrame, gym_labels: Sequence[str]) -> list[int] | None:
    """Collect the ids of gyms with an exact match in ``gym_labels``. Return None if they exceed ``MAX_LISTED_GYMS``."""
    gym_ids = [
        gym.gym_id for gym in _select_gyms(gyms, gym_labels).take(MAX_LISTED_GYMS + 1)
    ]
    return gym_ids if len(gym_ids) <= MAX_LISTED_GYMS else None


def filter_by_gyms(
    visits: DataFrame, gyms: DataFrame, gym_labels: Sequence[str]
) -> DataFrame:
    """Keep visits to gyms whose label exactly matches one of ``gym_labels``.

    A short list of gym ids is pushed down as a filter to the Parquet scan or database. A long list uses a semi join.
    """
    gym_ids = collect_gym_ids(gyms, gym_labels)
    if gym_ids is not None:
        return visits.filter(F.col("gym_id").isin(gym_ids))
    return visits.join(_select_gyms(gyms, gym_labels), "gym_id", "left_semi").select(
        visits.columns
    )


def latest_first_window(by: Sequence[str] = ("client_id",)) -> WindowSpec:
    """Return the window used by ``latest_visits``. Reusing it on that result needs no extra shuffle or sort."""
    return Window.partitionBy(*by).orderBy(*map(F.desc, VISIT_ORDER))


def latest_visits(
    visits: DataFrame, count: int, by: Sequence[str] = ("client_id",)
) -> DataFrame:
    """Return each client's latest ``count`` dated visits, with ``row_number`` starting at 1 for the most recent.

    Spark also applies the limit before the shuffle, so a skewed client shuffles at most ``count`` rows per input task.
    """
    if count < 1:
        raise ValueError(f"the visit count must be positive, not {count}")
    ranked_df = filter_to_cutoff(visits, None).withColumn(
        "row_number", F.row_number().over(latest_first_window(by))
    )
    return ranked_df.filter(f"row_number <= {count:d}").withColumn(
        "row_number", F.expr("bigint(row_number)")
    )


def client_histories(
    visits: DataFrame, *, before: int = 0, after: int = 0, size: int | None = None
) -> OrderedGroups:
    """Group visits by client in date order, nulls last. Pass an approximate row count as ``size`` to avoid a count."""
    valid_df = visits.filter("client_id IS NOT NULL")
    return OrderedGroups.of(
        valid_df,
        ["client_id"],
        VISIT_ORDER,
        before=before,
        after=after,
        nulls_last=True,
        size=size,
    )


def filter_histories_by_length(
    histories: OrderedGroups, min_visits: int
) -> OrderedGroups:
    """Keep the full history of clients with at least ``min_visits`` visits and add the count as ``client_visits``."""
    return histories.with_counts(size="client_visits").keep_groups(
        F.col("client_visits") >= min_visits
    )


def drop_short_histories(visits: DataFrame, min_visits: int) -> DataFrame:
    """Keep the same visits as ``filter_histories_by_length``, for callers that do not need them ordered.

    Only counts are shuffled, unless the set of clients below ``min_visits`` is too large to broadcast.
    """
    valid_df = visits.filter("client_id IS NOT NULL")
    excluded_ids = (
        valid_df.groupBy("client_id")
        .count()
        .filter(F.col("count") < min_visits)
        .select("client_id")
    )
    return lookup_join(
        valid_df,
        materialize(excluded_ids, "short-histories"),
        ["client_id"],
        "visit_id",
        "left_anti",
    )
