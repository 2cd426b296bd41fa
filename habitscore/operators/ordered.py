"""Skew-tolerant window functions.

``Window.partitionBy("client_id")`` sends all of a client's rows to one task, and the shared walk-in pass can account
for a third of the table. ``OrderedGroups`` splits skewed groups into contiguous chunks and partitions by chunk instead:

* For lags, leads and sliding frames, each chunk includes overlap rows copied from neighbouring chunks.
* For row numbers, group sizes and running totals, each chunk is joined to a one-row summary of the preceding chunks.

Non-skewed groups are not split and go through the same single shuffle. The results match those of a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from habitscore.operators.cuts import (
    BOUNDS_PER_SPLIT,
    SkewSplits,
    group_key,
    plan_skew_splits,
    row_key,
)

CHUNK_COLUMN = "_piece"
_BOUNDS_PASSED_COLUMN = "_bounds_passed"
_IS_OWN_COLUMN = "_is_own"


def _piece(bounds_passed_col: str, offset: int = 0) -> str:
    # Without the coalesce, Spark would infer a not-null filter from joins and inline the whole boundary search into it.
    return f"coalesce(({bounds_passed_col} + {offset}) div {BOUNDS_PER_SPLIT}, 0)"


_FIRST_PIECE, _OWN_PIECE, _LAST_PIECE = (
    _piece(_BOUNDS_PASSED_COLUMN, offset) for offset in range(BOUNDS_PER_SPLIT)
)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with an unbounded frame, keeping its ordering so that it shares a sort with other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame grouped and ordered for window functions. Add columns, then call ``rows()`` to get the result."""

    frame: DataFrame
    by: tuple[str, ...]
    order: tuple[Column, ...]
    cuts: SkewSplits | None = None
    cut_rows: DataFrame | None = None

    @classmethod
    def bounded(cls, rows: DataFrame, by: Sequence[str], order: Sequence[str]) -> Self:
        """Group and order ``rows`` without skew handling, for groups that are known to be small."""
        return cls(rows, tuple(by), tuple(map(F.asc, order)))

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        *,
        before: int = 0,
        after: int = 0,
        nulls_last: bool = False,
        planned_on: DataFrame | None = None,
        size: int | None = None,
    ) -> Self:
        """Group ``rows`` and sort them ascending by ``order``, which must be unique within each group.

        ``before`` and ``after`` are the number of preceding and following rows the window functions need. Split
        planning scans the key columns twice. Pass ``planned_on`` to plan on a cheaper DataFrame with the same keys,
        such as the input before deduplication, and pass that DataFrame's ``size``, if known, to skip one scan.
        """
        by = tuple(by)
        sort_cols = tuple(map(F.asc_nulls_last if nulls_last else F.asc, order))
        sort_key_parts = [
            part
            for name in order
            for part in ([F.isnull(name)] if nulls_last else []) + [F.col(name)]
        ]
        sort_key = row_key(by, sort_key_parts)
        splits = plan_skew_splits(
            rows if planned_on is None else planned_on, sort_key, before, after, size
        )
        if splits is None:
            return cls(rows, by, sort_cols)

        group = group_key(by)
        tagged_rows = splits.with_bounds_passed(
            rows,
            _BOUNDS_PASSED_COLUMN,
            group,
            sort_key,
            lambda key, bound: key >= bound,
        )
        skewed_rows = tagged_rows.filter(splits.affect(group)).withColumn(
            CHUNK_COLUMN, F.expr(_LAST_PIECE)
        )
        if before or after:
            replicated_rows = tagged_rows.selectExpr(
                "*",
                f"explode(sequence({_FIRST_PIECE}, {_LAST_PIECE})) AS {CHUNK_COLUMN}",
            )
            chunked_rows = replicated_rows.selectExpr(
                "*", f"{CHUNK_COLUMN} = {_OWN_PIECE} AS {_IS_OWN_COLUMN}"
            )
        else:
            chunked_rows = tagged_rows.selectExpr(
                "*", f"{_OWN_PIECE} AS {CHUNK_COLUMN}", f"true AS {_IS_OWN_COLUMN}"
            )
        return cls(
            chunked_rows.drop(_BOUNDS_PASSED_COLUMN), by, sort_cols, splits, skewed_rows
        )

    @property
    def partition(self) -> tuple[str, ...]:
        """The partition columns that identify a chunk."""
        return (*self.by, CHUNK_COLUMN) if self.cuts else self.by

    @property
    def window(self) -> WindowSpec:
        """The window spec for functions that need at most ``before`` preceding and ``after`` following rows."""
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    def shuffled(self) -> Self:
        """Repartition by chunk up front, so that windows over finer partitions do not trigger their own shuffles."""
        return replace(self, frame=self.frame.repartition(*self.partition))

    def with_columns(self, columns: Mapping[str, Column]) -> Self:
        return replace(self, frame=self.frame.withColumns(dict(columns)))

    def keep_groups(self, condition: Column) -> Self:
        """Filter groups by ``condition``, which must be constant within each group."""
        return replace(self, frame=self.frame.filter(condition))

    def join(self, group_lookup: DataFrame, how: str = "inner") -> Self:
        """Join a table with one row per group, replicating the row of a split group to each of its chunks."""
        if self.cuts:
            group = group_key(self.by)
            with_bounds_passed = self.cuts.with_bounds_passed
            group_lookup = with_bounds_passed(
                group_lookup,
                "_first",
                group,
                group,
                lambda key, bound: key > bound["group"],
            )
            group_lookup = with_bounds_passed(
                group_lookup,
                "_last",
                group,
                group,
                lambda key, bound: key >= bound["group"],
            )
            chunks_expr = f"explode(sequence({_piece('_first')}, {_piece('_last')})) AS {CHUNK_COLUMN}"
            group_lookup = group_lookup.selectExpr("*", chunks_expr).drop(
                "_first", "_last"
            )
        return replace(
            self, frame=self.frame.join(group_lookup, list(self.partition), how)
        )

    def with_summaries(
        self, names: Sequence[str], summarize: Callable[[DataFrame], DataFrame]
    ) -> Self:
        """Join the summary columns ``names`` to each chunk of a split group; other rows get nulls.

        ``summarize`` receives each row of the split groups once, tagged with the last chunk that contains it, so the
        rows preceding a chunk are those with a lower chunk index. It must return at most one row per chunk, which
        bounds the broadcast size by the number of splits. Call this after the first window function, so that the
        summaries are computed concurrently with the shuffle and do not add to the shuffled data.
        """
        if not self.cuts:
            return self.with_columns(dict.fromkeys(names, F.lit(None)))
        join_keys = {name: f"_summary_{name}" for name in self.partition}
        summaries = summarize(self.cut_rows).select(
            *(F.col(name).alias(key) for name, key in join_keys.items()), *names
        )
        join_condition = F.expr(
            " AND ".join(f"`{name}` <=> `{key}`" for name, key in join_keys.items())
        )
        return replace(
            self,
            frame=self.frame.join(F.broadcast(summaries), join_condition, "left").drop(
                *join_keys.values()
            ),
        )

    @property
    def _earlier_pieces(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.by)
            .orderBy(CHUNK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def with_counts(
        self, *, position: str | None = None, size: str | None = None
    ) -> Self:
        """Add the one-based row number within the group as ``position`` and the group's row count as ``size``."""

        def summarize_chunks(skewed_rows: DataFrame) -> DataFrame:
            return (
                skewed_rows.groupBy(*self.partition)
                .count()
                .withColumn("_rows_before", F.sum("count").over(self._earlier_pieces))
                .withColumn(
                    "_rows_in_all", F.sum("count").over(Window.partitionBy(*self.by))
                )
            )

        chunk_exprs, group_exprs = {}, {}
        if position:
            chunk_exprs[position] = F.count("*").over(cumulative_frame(self.window))
            group_exprs[position] = F.col(position) + F.zeroifnull("_rows_before")
        if size:
            chunk_exprs[size] = F.count("*").over(unbounded_frame(self.window))
            group_exprs[size] = F.coalesce("_rows_in_all", size)
        summary_cols = ["_rows_before", "_rows_in_all"]
        return (
            self.with_columns(chunk_exprs)
            .with_summaries(summary_cols, summarize_chunks)
            .with_columns(group_exprs)
            .without(*summary_cols)
        )

    def with_running(
        self, *, sums: Mapping[str, Column], minima: Mapping[str, Column]
    ) -> Self:
        """Add running sums and minima within each group, including the current row."""
        agg_exprs = {name: F.sum(value) for name, value in sums.items()}
        agg_exprs |= {name: F.min(value) for name, value in minima.items()}
        carry_cols = {name: f"_carried_{name}" for name in agg_exprs}

        def summarize_chunks(skewed_rows: DataFrame) -> DataFrame:
            chunk_stats = skewed_rows.groupBy(*self.partition).agg(
                *(expr.alias(name) for name, expr in agg_exprs.items())
            )
            return chunk_stats.select(
                *self.partition,
                *(
                    F.sum(name).over(self._earlier_pieces).alias(carry_cols[name])
                    for name in sums
                ),
                *(
                    F.min(name).over(self._earlier_pieces).alias(carry_cols[name])
                    for name in minima
                ),
            )

        chunk_results = self.with_columns(
            {
                name: expr.over(cumulative_frame(self.window))
                for name, expr in agg_exprs.items()
            }
        )
        group_exprs = {
            name: F.zeroifnull(name) + F.zeroifnull(carry_cols[name]) for name in sums
        }
        group_exprs |= {name: F.least(name, carry_cols[name]) for name in minima}
        summary_cols = list(carry_cols.values())
        return (
            chunk_results.with_summaries(summary_cols, summarize_chunks)
            .with_columns(group_exprs)
            .without(*summary_cols)
        )

    def without(self, *names: str) -> Self:
        return replace(self, frame=self.frame.drop(*names))

    def rows(self) -> DataFrame:
        """Return the resulting DataFrame, without overlap rows or internal chunk columns."""
        if not self.cuts:
            return self.frame
        return self.frame.filter(_IS_OWN_COLUMN).drop(CHUNK_COLUMN, _IS_OWN_COLUMN)
