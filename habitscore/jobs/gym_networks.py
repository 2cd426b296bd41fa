"""Fine-tune one sequence model per gym label in parallel, and score clients with those models."""

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitscore.frames import create_small_dataframe
from habitscore.jobs.scores import publish_scores
from habitscore.jobs.sequence import load_model
from habitscore.jobs.settings import Settings
from habitscore.jobs.tuning import run_epochs, build_tuning_set
from habitscore.models.inference import with_group_probabilities
from habitscore.models.network import Network
from habitscore.models.shards import shard_examples
from habitscore.operators.extracts import latest_visits, latest_first_window
from habitscore.operators.joins import lookup_join
from habitscore.operators.sequences import client_examples

# Maximum number of networks whose weights are sent to a single task.
_NETWORKS_PER_TASK = 32

_CLIENT_GYM_LABEL_KEY = ("client_id", "gym_label")


def _read_labelled_gyms(spark: SparkSession, settings: Settings) -> DataFrame:
    return (
        settings.table(spark, "gyms")
        .filter("gym_label IS NOT NULL")
        .select("gym_id", "gym_label")
    )


def _read_visits_with_gym_labels(spark: SparkSession, settings: Settings) -> DataFrame:
    return lookup_join(
        settings.visits(spark),
        _read_labelled_gyms(spark, settings),
        ["gym_id"],
        "visit_id",
    )


def tune(spark: SparkSession, settings: Settings) -> DataFrame:
    """Mode ``tune_per_label``: fine-tune and save a model per gym label. Returns each label's initial and final loss.

    The models train in parallel within the same Spark jobs. Labels with more clients get more shards.
    """
    model = load_model(spark, settings)
    examples = build_tuning_set(
        _read_visits_with_gym_labels(spark, settings),
        model,
        settings,
        _CLIENT_GYM_LABEL_KEY,
    )
    counts = dict(examples.groupBy("gym_label").count().collect())
    losses = []

    def tune_labels(labels: tuple[str, ...]) -> dict[str, Network]:
        model_index = (
            F.array_position(F.lit(list(labels)), F.col("gym_label")) - 1
        ).cast("int")
        indexed = examples.withColumn("model", model_index).filter("model >= 0")
        with shard_examples(
            indexed,
            "client_id",
            settings.dealing,
            dict(enumerate(map(counts.get, labels))),
        ) as shards:
            initial, *_, final = run_epochs(shards, model.network, settings)
        losses.extend(
            (label, counts[label], initial[i].fit.loss, final[i].fit.loss)
            for i, label in enumerate(labels)
        )
        return {label: final[i].network for i, label in enumerate(labels)}

    settings.models(spark).save_gym_networks(
        model, map(tune_labels, batched(sorted(counts), _NETWORKS_PER_TASK))
    )
    return create_small_dataframe(
        spark,
        losses,
        "gym_label string, examples long, start_loss double, end_loss double",
    )


def score(spark: SparkSession, settings: Settings) -> DataFrame:
    """Mode ``inference_per_label``: score each client with the model for their most recently visited gym label.

    As in fine-tuning, only visits to gyms with that label are used. Labels that had no tuning examples fall back to
    the base model. Returns the appended rows with their ``gym_label``.
    """
    history = settings.score_history(spark)
    base_model = load_model(spark, settings)
    visit_count = settings.visit_count or base_model.visits_needed
    recent_visits = (
        latest_visits(
            _read_visits_with_gym_labels(spark, settings),
            visit_count,
            _CLIENT_GYM_LABEL_KEY,
        )
        .withColumn("last_label", F.first("gym_label").over(latest_first_window()))
        .filter("gym_label = last_label")
    )
    examples = client_examples(
        recent_visits, base_model.scalers, base_model.length, by=_CLIENT_GYM_LABEL_KEY
    )

    def score_labels(labels: tuple[str, ...]) -> DataFrame:
        networks = settings.models(spark).load_gym_networks(base_model, labels)
        return with_group_probabilities(examples, networks, "gym_label", ["client_id"])

    labels = [
        gym.gym_label
        for gym in _read_labelled_gyms(spark, settings)
        .select("gym_label")
        .distinct()
        .collect()
    ]
    label_batches = list(batched(labels, _NETWORKS_PER_TASK)) or [()]
    scores = reduce(DataFrame.unionByName, map(score_labels, label_batches))
    return publish_scores(scores, history, settings.run_time, unstored=["gym_label"])
