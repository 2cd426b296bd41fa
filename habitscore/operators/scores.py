"""Queries over the score history: current scores, rankings, class transitions and observed outcomes."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitscore.functions.clock import timestamp_ntz_literal
from habitscore.functions.encoding import is_valid_class
from habitscore.functions.probabilities import (
    has_valid_probabilities,
    most_probable_class,
)
from habitscore.operators.extracts import filter_to_cutoff
from habitscore.operators.metrics import confusion_counts, overall_scores
from habitscore.operators.ordered import OrderedGroups
from habitscore.schema import PROBABILITIES
from habitscore.sources.workspace import materialize


def with_inference_date(
    scores: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Set ``inference_date`` on all rows to ``run_time``, which defaults to the current local time."""
    return scores.withColumn(
        "inference_date", timestamp_ntz_literal(run_time or datetime.now())
    )


def usable_scores(history: DataFrame) -> DataFrame:
    """Filter to rows whose probabilities are all in [0, 1] and add their ``prediction``."""
    return history.filter(has_valid_probabilities()).withColumn(
        "prediction", most_probable_class()
    )


def deduplicate_scores(history: DataFrame) -> DataFrame:
    """Return the ``usable_scores`` without the duplicates caused by retried writes."""
    return usable_scores(history.distinct())


def current_scores(history: DataFrame) -> DataFrame:
    """Return the latest valid score and its ``prediction`` for each client."""
    # Rows for the same client and run are exact duplicates, so a per-column max_by cannot mix different scores.
    latest_probabilities = (
        F.max_by(name, "inference_date").alias(name) for name in PROBABILITIES
    )
    return (
        history.filter(has_valid_probabilities())
        .groupBy("client_id")
        .agg(*latest_probabilities, F.max("inference_date").alias("inference_date"))
        .withColumn("prediction", most_probable_class())
    )


def newer_scores(existing_scores: DataFrame, incoming_scores: DataFrame) -> DataFrame:
    """Return the ``incoming_scores`` whose client is missing from ``existing_scores`` or has an older score there."""
    existing_dates = existing_scores.select(
        "client_id", F.col("inference_date").alias("known_since")
    )
    upserts = incoming_scores.join(existing_dates, "client_id", "left").filter(
        "known_since IS NULL OR inference_date > known_since"
    )
    return upserts.drop("known_since")


def with_member_labels(scores: DataFrame, members: DataFrame) -> DataFrame:
    """Filter to the scores of members with a valid class label, adding their ``label`` and home gym."""
    labels = members.filter(is_valid_class()).select(
        "client_id", F.col("category_id").alias("label"), "home_gym_id"
    )
    return scores.join(labels, "client_id")


def rank_runs(labelled_scores: DataFrame) -> DataFrame:
    """Compute each run's ``overall_scores`` and ``run_rank``, ranking by macro F1 (nine decimals), then earliest run."""
    run_metrics = materialize(
        overall_scores(
            confusion_counts(labelled_scores, ["inference_date"]), ["inference_date"]
        ),
        "runs",
    )
    run_metrics = run_metrics.withColumn("shortfall", 1 - F.round("macro_f1", 9))
    ordered_runs = OrderedGroups.of(run_metrics, [], ["shortfall", "inference_date"])
    return ordered_runs.with_counts(position="run_rank").rows().drop("shortfall")


def ranking_quality(labelled_scores: DataFrame) -> DataFrame:
    """Compute one-vs-rest ``auc`` and ``ndcg`` per run and class, ranking clients by that class's probability.

    Both metrics are derived from ranks to avoid pairwise comparisons. Tied scores get their average rank and gain.
    """
    group_cols = ["inference_date", "category_id"]
    scores = materialize(
        labelled_scores.select("inference_date", "client_id", "label", *PROBABILITIES),
        "labelled-scores",
    )
    negated_probabilities = F.posexplode(
        F.array(*(0 - F.col(name) for name in PROBABILITIES))
    ).alias("category_id", "order")
    scores_by_class = scores.select(
        "inference_date", "client_id", "label", negated_probabilities
    )
    positive_counts = scores_by_class.groupBy(group_cols).agg(
        F.expr("count_if(label = category_id) AS positives")
    )
    return (
        OrderedGroups.of(scores_by_class, group_cols, ["order", "client_id"])
        .with_counts(position="place")
        .join(positive_counts)
        .rows()
        .withColumn("gain", F.expr("1 / log2(place + 1)"))
        .groupBy(*group_cols, "positives", "order")
        .agg(
            F.expr("count_if(label != category_id) AS negatives"),
            F.expr("count_if(label = category_id) * avg(place) AS places"),
            F.expr("count_if(label = category_id) * avg(gain) AS gain"),
            F.expr("sum(if(place <= positives, gain, 0)) AS best_gain"),
        )
        .groupBy(*group_cols, "positives")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("negatives", "places", "gain", "best_gain")
            )
        )
        .selectExpr(
            *group_cols,
            "positives",
            "negatives",
            "1 - try_divide(try_divide(places, positives) - (positives + 1) / 2, negatives) AS auc",
            "zeroifnull(try_divide(gain, best_gain)) AS ndcg",
        )
    )


def top_clients(
    scores: DataFrame, members: DataFrame, probability_col: str, count: int
) -> DataFrame:
    """Return the top ``count`` clients per home gym by ``probability_col``, with their ``gym_rank``."""
    home_gyms = members.filter("home_gym_id IS NOT NULL").select(
        "client_id", "home_gym_id"
    )
    rank_window = Window.partitionBy("home_gym_id").orderBy(
        F.desc(probability_col), "client_id"
    )
    ranked_scores = scores.join(home_gyms, "client_id").withColumn(
        "gym_rank", F.row_number().over(rank_window)
    )
    return ranked_scores.filter(f"gym_rank <= {count:d}")


def class_transitions(history: DataFrame) -> DataFrame:
    """Compute the client count and mean probability shift per run and pair of previous and current predicted class."""
    scores = deduplicate_scores(history)
    scores_with_duplicates = usable_scores(history)
    histories = OrderedGroups.of(
        scores,
        ["client_id"],
        ["inference_date"],
        before=1,
        planned_on=scores_with_duplicates,
    )
    window = histories.window
    l1_distance = sum(
        F.abs(F.col(name) - F.lag(name).over(window)) for name in PROBABILITIES
    )
    transitions = histories.with_columns(
        {"from_class": F.lag("prediction").over(window), "shift": l1_distance / 2}
    ).rows()
    return (
        transitions.filter("from_class IS NOT NULL")
        .groupBy("inference_date", "from_class", F.col("prediction").alias("to_class"))
        .agg(F.count("*").alias("clients"), F.avg("shift").alias("mean_shift"))
    )


def with_outcomes(history: DataFrame, visits: DataFrame, days: int) -> DataFrame:
    """Return each score with the client's visit count over the next ``days`` days and their next labelled visit.

    Joining scores to visits would produce a Cartesian product per client. Instead, each score is exploded into two
    boundary markers, at its run time and ``days`` later, which are unioned with the client's visits in reverse
    chronological order. Running aggregates give each marker the count of later visits and the earliest labelled one.
    """

    def build_timeline(scores: DataFrame) -> DataFrame:
        markers = scores.selectExpr(
            "client_id", "inference_date", "prediction", "explode(array(1, -1)) AS sign"
        )
        markers = markers.withColumn(
            "moment",
            F.expr(f"inference_date + make_dt_interval(if(sign = 1, 0, {days:d}))"),
        )
        visit_events = filter_to_cutoff(visits, None).selectExpr(
            "client_id", "visit_date AS moment", "visit_id", "category_id"
        )
        all_events = markers.unionByName(visit_events, allowMissingColumns=True)
        return all_events.withColumn(
            "backwards", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - moment")
        )

    # Markers have a null visit_id and sort first, so a visit with the same timestamp is not counted as later.
    timelines = OrderedGroups.of(
        build_timeline(deduplicate_scores(history)),
        ["client_id"],
        ["backwards", "visit_id", "sign"],
        planned_on=build_timeline(usable_scores(history)),
    )
    labelled_visit = F.when(
        is_valid_class(), F.struct("moment", "visit_id", "category_id")
    )
    running_stats = timelines.with_running(
        sums={"later": F.expr("int(sign IS NULL)")}, minima={"next": labelled_visit}
    )
    return (
        running_stats.rows()
        .filter("sign IS NOT NULL")
        .groupBy("client_id", "inference_date", "prediction")
        .agg(
            F.expr(f"sum(sign * later) AS visits_next_{days:d}_days"),
            F.expr("max(if(sign = 1, next.category_id, null)) AS next_label"),
            F.expr("max(if(sign = 1, next.moment, null)) AS next_label_date"),
        )
    )


def run_summaries(history: DataFrame) -> DataFrame:
    """Summarize the stored scores per run, including duplicates, for reconciliation against what was written."""
    has_null_probability = " OR ".join(f"{name} IS NULL" for name in PROBABILITIES)
    return history.groupBy("inference_date").agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("client_id").alias("clients"),
        F.count_if(F.expr(has_null_probability)).alias("incomplete_rows"),
        *(F.avg(name).alias(f"mean_{name}") for name in PROBABILITIES),
    )
