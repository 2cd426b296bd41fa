"""Label encoding for training targets, and per-client label stability."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitscore.functions.encoding import one_hot_encode_class, class_weight
from habitscore.operators.extracts import VISIT_ORDER
from habitscore.operators.joins import lookup_join
from habitscore.operators.ordered import OrderedGroups
from habitscore.sources.workspace import materialize

MAX_LISTED_LABELS = 256


def with_label_codes(visits: DataFrame) -> DataFrame:
    """Filter to labelled visits and add ``label_code``, the zero-based index into the sorted distinct labels.

    Low-cardinality labels are looked up in an array literal to avoid shuffling the visits. Above
    ``MAX_LISTED_LABELS``, the labels are ranked and joined instead.
    """
    labelled_visits = visits.filter("category_id IS NOT NULL")
    labels = labelled_visits.select("category_id").distinct()
    label_values = [
        row.category_id
        for row in labels.orderBy("category_id").take(MAX_LISTED_LABELS + 1)
    ]
    if len(label_values) <= MAX_LISTED_LABELS:
        encoded_visits = labelled_visits.withColumn(
            "label_code", F.array_position(F.lit(label_values), F.col("category_id"))
        )
    else:
        ranked_labels = OrderedGroups.of(
            materialize(labels, "labels"), [], ["category_id"]
        ).with_counts(position="label_code")
        encoded_visits = lookup_join(
            labelled_visits, ranked_labels.rows(), ["category_id"], "visit_id"
        )
    return encoded_visits.withColumn("label_code", F.expr("int(label_code - 1)"))


def with_targets(visits: DataFrame, class_weights: Mapping[int, float]) -> DataFrame:
    """Filter to labelled visits and add the label code, one-hot class columns and class weight."""
    return with_label_codes(visits).withColumns(
        {**one_hot_encode_class(), "class_weight": class_weight(class_weights)}
    )


def label_pairs(labelled_visits: DataFrame) -> DataFrame:
    """Return the visit count and date range per client and label, flagging each client's latest label."""
    label_stats = labelled_visits.groupBy("client_id", "category_id").agg(
        F.count("*").alias("visits"),
        F.min("visit_date").alias("first_visit"),
        F.max(F.struct(*VISIT_ORDER)).alias("latest"),
    )
    client_window = Window.partitionBy("client_id")
    return label_stats.select(
        "client_id",
        "category_id",
        "visits",
        "first_visit",
        F.col("latest.visit_date").alias("last_visit"),
        F.count("*").over(client_window).cast("int").alias("client_labels"),
        (F.col("latest") == F.max("latest").over(client_window)).alias("is_latest"),
    )
