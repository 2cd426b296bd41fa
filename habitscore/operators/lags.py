"""Input features for tree models: each visit's values plus lagged values from previous visits."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitscore.functions.encoding import with_gender_code
from habitscore.functions.missing import nan_as_null, fill_with_zero
from habitscore.operators.extracts import client_histories, latest_first_window
from habitscore.operators.ordered import OrderedGroups
from habitscore.schema import BASE_FEATURES

# Maps each lag column prefix to its source column.
LAG_SOURCES = {
    "training_period_minute": "mov_avg_training_period_minute",
    "mov_avg_client_week_discipline": "mov_avg_client_week_discipline",
    "skipped_days": "mov_avg_skipped_days",
}
ANCHORS = ("first", "latest")


@dataclass(frozen=True)
class Lags:
    """``count`` consecutive lags, starting at ``first``. Lag 0 is the current visit; a negative lag is a lead."""

    first: int = 1
    count: int = 3

    @property
    def offsets(self) -> range:
        return range(self.first, self.first + self.count)

    @property
    def columns(self) -> dict[str, tuple[str, int]]:
        """Mapping of each lag column name to its source column and offset."""
        return {
            f"{prefix}_lag{lag}": (source, lag)
            for prefix, source in LAG_SOURCES.items()
            for lag in self.offsets
        }

    @property
    def features(self) -> list[str]:
        """Names of all tree model features, in feature vector order."""
        return [*BASE_FEATURES, *self.columns]


def lagged_histories(
    visits: DataFrame, lags: Lags, size: int | None = None
) -> OrderedGroups:
    """Add lag columns to every visit that has a client ID. Lags are row offsets within each client's history."""
    cleaned_visits = visits.withColumns(
        {source: nan_as_null(source) for source in LAG_SOURCES.values()}
    )
    histories = client_histories(
        cleaned_visits,
        before=max([0, *lags.offsets]),
        after=-min([0, *lags.offsets]),
        size=size,
    )
    return histories.with_columns(
        {
            name: F.lag(source, lag).over(histories.window)
            for name, (source, lag) in lags.columns.items()
        }
    )


def encode_features(
    lagged_visits: DataFrame, lags: Lags, *, keep_negative_infinity: bool = False
) -> DataFrame:
    """Encode gender, cast every feature to double and fill missing values with 0."""
    return with_gender_code(lagged_visits).withColumns(
        {
            name: fill_with_zero(name, keep_negative_infinity=keep_negative_infinity)
            for name in lags.features
        }
    )


def build_snapshots(
    recent_visits: DataFrame, lags: Lags, anchors: Sequence[str] = ("latest",)
) -> DataFrame:
    """Reduce the output of ``latest_visits`` to one row with lag features per client and anchor.

    The ``latest`` anchor is the most recent visit. ``first`` is the oldest retained visit, which has no preceding rows.
    """
    if not anchors or not set(anchors) <= set(ANCHORS):
        raise ValueError(f"anchors must be among {ANCHORS}, not {anchors}")
    window = latest_first_window()
    is_anchor = {
        "first": F.lead("visit_id").over(window).isNull(),
        "latest": F.lag("visit_id").over(window).isNull(),
    }
    lagged_visits = recent_visits.withColumns(
        {
            **{
                name: F.lead(source, lag).over(window)
                for name, (source, lag) in lags.columns.items()
            },
            "anchor": F.array(
                *(F.when(is_anchor[anchor], anchor) for anchor in anchors)
            ),
        }
    )
    return lagged_visits.withColumn("anchor", F.explode("anchor")).filter(
        "anchor IS NOT NULL"
    )
