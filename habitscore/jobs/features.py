"""The visit feature table, built from the check-in log and refreshed incrementally."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitscore.concurrency import run_concurrently
from habitscore.errors import SavedStateError
from habitscore.functions.digests import content_digest
from habitscore.operators.checkins import (
    CHECKIN_COLUMNS,
    invalid_checkins,
    visit_features,
)
from habitscore.operators.habits import MOVING_AVG_SPAN
from habitscore.operators.imports import find_new_visits
from habitscore.operators.joins import lookup_join
from habitscore.operators.refresh import feature_changes, with_current_attributes
from habitscore.sources.keyed import KeyedTable


def _received_date() -> Column:
    return F.coalesce(
        F.col("received_at").cast("date").cast("string"), F.lit("unknown")
    )


@dataclass(frozen=True)
class _LogState:
    """The log's row count and a digest of the check-in IDs for each received date."""

    size: int
    days: dict[str, str]

    @classmethod
    def of(cls, checkins: DataFrame) -> Self:
        daily_stats = (
            checkins.groupBy(_received_date())
            .agg(F.count("*"), content_digest("checkin_id"))
            .collect()
        )
        return cls(
            sum(count for _, count, _ in daily_stats),
            {day: digest for day, _, digest in sorted(daily_stats)},
        )

    def unmerged(self, checkins: DataFrame, table: KeyedTable) -> DataFrame:
        """Return check-ins for all dates whose digest changed since the last merge, however old or future-dated."""
        merged_digests = table.notes()["merged"]
        changed_days = [
            day
            for day, digest in self.days.items()
            if merged_digests.get(day) != digest
        ]
        return checkins.filter(_received_date().isin(changed_days)).select(
            *CHECKIN_COLUMNS
        )


class VisitFeatures:
    """Two tables in one directory: ``visits`` in the training schema, and ``set_aside`` for quarantined check-ins.

    Each table commits its rows and merge metadata atomically, so an interrupted write has no effect and the next
    refresh reprocesses the data.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self.visits = KeyedTable(spark, f"{base_dir}/visits", ["visit_id"])
        self.set_aside = KeyedTable(spark, f"{base_dir}/set_aside", ["checkin_id"])

    def build(
        self, checkins: DataFrame, members: DataFrame, span: int = MOVING_AVG_SPAN
    ) -> None:
        """Rebuild both tables from the full check-in log."""
        state = _LogState.of(checkins)
        writes = [
            lambda: self.visits.replace(
                visit_features(checkins, members, span, state.size),
                merged=state.days,
                span=span,
            ),
            lambda: self.set_aside.replace(
                invalid_checkins(checkins, members), merged=state.days
            ),
        ]
        run_concurrently(self._spark, writes)

    def refresh(self, checkins: DataFrame, members: DataFrame) -> DataFrame:
        """Merge new check-ins and reprocess quarantined ones whose clients have since become members.

        Returns the inserted or updated visit rows. Use ``follow_members`` to apply other member changes.
        """
        quarantined = self.set_aside.read()
        state = _LogState.of(checkins)
        span = self.visits.notes()["span"]
        unmatched = quarantined.filter("reason = 'unknown_member'").drop("reason")
        newly_matched = lookup_join(
            unmatched,
            members.select("client_id"),
            ["client_id"],
            "checkin_id",
            "left_semi",
        )
        incoming = state.unmerged(checkins, self.visits).unionByName(newly_matched)
        self.visits.upsert(
            feature_changes(self.visits, checkins, incoming, members, span),
            merged=state.days,
            span=span,
        )

        candidates = state.unmerged(checkins, self.set_aside).unionByName(
            quarantined.drop("reason")
        )
        self.set_aside.replace(invalid_checkins(candidates, members), merged=state.days)
        return self.visits.last_written()

    def follow_members(self, checkins: DataFrame, members: DataFrame) -> DataFrame:
        """Refresh the tables, update changed member attributes, and quarantine the check-ins of removed members.

        Returns the ``visit_id`` and ``change_kind`` of the inserted or updated rows.
        """
        upserted = self.refresh(checkins, members).select("visit_id", "change_kind")
        metadata = self.visits.notes()
        synced_visits = with_current_attributes(self.visits.read(), members)
        # Write the quarantine first: a failure between the writes then leaves a check-in in both tables, not lost.
        self.set_aside.replace(
            invalid_checkins(checkins, members), merged=metadata["merged"]
        )
        self.visits.replace(
            synced_visits.drop("corrected"),
            merged=metadata["merged"],
            span=metadata["span"],
        )
        changes = upserted.union(
            synced_visits.filter("corrected").select("visit_id", F.lit("updated"))
        )
        return changes.groupBy("visit_id").agg(
            F.min("change_kind").alias("change_kind")
        )

    def import_visits(self, source: DataFrame) -> None:
        """Insert new visits from a source with no primary key, assigning each a stable surrogate ``visit_id``."""
        metadata = self.visits.notes()
        if metadata and "import_run" not in metadata:
            raise SavedStateError(
                "a table that was built from the door log cannot take imported visits"
            )
        run_id = metadata.get("import_run", 0) + 1
        new_visits = find_new_visits(source, self.visits.read() if metadata else None)
        self.visits.insert(
            new_visits.withColumn("import_run", F.lit(run_id)), import_run=run_id
        )
