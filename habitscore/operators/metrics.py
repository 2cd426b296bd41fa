"""Classification metrics.

``confusion_counts`` scans the predictions once, with partial aggregation. All metrics derive from its small output.
"""

from collections.abc import Sequence
from itertools import product
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitscore.frames import create_small_dataframe
from habitscore.schema import CLASSES

_METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")
_CONFUSION_SCHEMA = "label int, prediction int, rows long"


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 for a zero denominator or a null operand."""
    return F.zeroifnull(F.try_divide(numerator, denominator))


def confusion_counts(
    predictions: DataFrame, group_cols: Sequence[str] = (), label: str = "label"
) -> DataFrame:
    """Count the ``rows`` for each observed pair of ``label`` and ``prediction``."""
    counts = predictions.groupBy(
        *group_cols, F.col(label).alias("label"), "prediction"
    ).agg(F.count("*").alias("rows"))
    # A single confusion matrix has only nine cells, so coalesce to one partition to avoid downstream shuffles.
    return counts if group_cols else counts.coalesce(1)


def with_empty_cells(counts: DataFrame) -> DataFrame:
    """Return the full confusion matrix, filling unobserved class pairs with 0."""
    zero_counts = create_small_dataframe(
        counts.sparkSession,
        [(*cell, 0) for cell in product(CLASSES, CLASSES)],
        _CONFUSION_SCHEMA,
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("label", "prediction")
        .agg(F.sum("rows").alias("rows"))
    )


def class_scores(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute true positives (``hits``), support, precision, recall and F1 for each actual or predicted ``class``."""
    true_positives, support, predicted_positives = (
        F.expr(f"sum(if({condition}, rows, 0))")
        for condition in ("label = prediction", "label = class", "prediction = class")
    )
    return (
        counts.filter("rows > 0")
        .withColumn(
            "class", F.explode(F.array_distinct(F.array("label", "prediction")))
        )
        .groupBy(*group_cols, "class")
        .agg(
            true_positives.alias("hits"),
            support.alias("support"),
            _safe_divide(true_positives, predicted_positives).alias("precision_score"),
            _safe_divide(true_positives, support).alias("recall_score"),
            _safe_divide(2 * true_positives, support + predicted_positives).alias(
                "f1_score"
            ),
        )
    )


def _accuracy() -> Column:
    return _safe_divide(F.sum("hits"), F.sum("support"))


def overall_scores(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``rows``, ``accuracy`` and ``macro_f1`` for each group."""
    agg_exprs = (
        F.sum("support").alias("rows"),
        _accuracy().alias("accuracy"),
        F.avg("f1_score").alias("macro_f1"),
    )
    return class_scores(counts, group_cols).groupBy(*group_cols).agg(*agg_exprs)


def _report_row(name: Column, scores: Sequence[Column], support: Column) -> Column:
    metric_cols = (
        score.alias(column)
        for score, column in zip(scores, _METRIC_COLUMNS, strict=True)
    )
    return F.struct(name.alias("row_name"), *metric_cols, support.alias("support"))


def report_rows(counts: DataFrame) -> DataFrame:
    """Build a classification report: one row per class, then accuracy, macro average and support-weighted average."""
    support = F.col("support")
    total_support = F.zeroifnull(F.sum("support"))
    class_row = _report_row(
        F.concat(F.lit("class "), "class"), list(map(F.col, _METRIC_COLUMNS)), support
    )
    summaries = {
        "accuracy": [_accuracy() for _ in _METRIC_COLUMNS],
        "macro avg": [F.zeroifnull(F.avg(score)) for score in _METRIC_COLUMNS],
        "weighted avg": [
            _safe_divide(F.sum(support * F.col(score)), total_support)
            for score in _METRIC_COLUMNS
        ],
    }
    summary_rows = F.array(
        *(
            _report_row(F.lit(name), scores, total_support)
            for name, scores in summaries.items()
        )
    )
    report = F.concat(F.sort_array(F.collect_list(class_row)), summary_rows)
    return (
        class_scores(counts)
        .agg(report.alias("report"))
        .select(F.inline_outer("report"))
    )


def summarize_metrics(counts: DataFrame) -> dict[str, Any]:
    """Collect all metrics as plain Python values, for logging or saved model metadata."""
    cells = sorted(with_empty_cells(counts).collect())
    report = {
        row.row_name: row
        for row in report_rows(
            create_small_dataframe(counts.sparkSession, cells, _CONFUSION_SCHEMA)
        ).collect()
    }
    return {
        "rows": report["accuracy"].support,
        "accuracy": report["accuracy"].f1_score,
        "macro_f1": report["macro avg"].f1_score,
        "confusion": [cell.asDict() for cell in cells],
        "report": [row.asDict() for row in report.values()],
    }
