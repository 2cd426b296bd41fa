"""Sequence model training and client scoring jobs."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitscore.concurrency import run_concurrently
from habitscore.errors import NoExamplesError, SavedStateError
from habitscore.frames import create_small_dataframe
from habitscore.functions.clock import timestamp_ntz_literal
from habitscore.jobs.scores import publish_scores
from habitscore.jobs.settings import Settings
from habitscore.models.checkpoints import HISTORY_SCHEMA, Checkpoint, Epoch
from habitscore.models.inference import SequenceModel
from habitscore.models.network import Layout, Network
from habitscore.models.shards import shard_examples
from habitscore.models.tensors import read_network
from habitscore.models.training import TrainingConfig, start, train_epoch
from habitscore.operators.checkins import visit_features
from habitscore.operators.extracts import (
    client_histories,
    latest_visits,
    drop_short_histories,
)
from habitscore.operators.scaling import Scale, Scalers, fit_scales
from habitscore.operators.sequences import latest_visits_as_of, visit_examples
from habitscore.schema import CLIENT_SCORES_SCHEMA, PROBABILITIES
from habitscore.sources.tables import read_table
from habitscore.sources.versions import VersionedFolder
from habitscore.sources.workspace import materialize, make_scratch_path

log = logging.getLogger(__name__)


def load_pretrained_network(spark: SparkSession, pretrained_dir: str) -> Network:
    return read_network(read_table(spark, pretrained_dir, "saved_network"), Layout())


def load_pretrained_scalers(spark: SparkSession, pretrained_dir: str) -> Scalers:
    return Scalers.from_table(read_table(spark, pretrained_dir, "saved_scalers"))


def load_model(spark: SparkSession, settings: Settings) -> SequenceModel:
    """Load the pretrained model if one is configured, otherwise load from the model store."""
    pretrained_dir = settings.pretrained
    if pretrained_dir is None:
        return settings.models(spark).load_sequence_model()
    loaders = [
        lambda: load_pretrained_network(spark, pretrained_dir),
        lambda: load_pretrained_scalers(spark, pretrained_dir),
    ]
    return SequenceModel(*run_concurrently(spark, loaders))


def build_training_config(settings: Settings) -> TrainingConfig:
    return TrainingConfig(settings.batch_size, settings.learning_rate, settings.seed)


def _load_initial_network(spark: SparkSession, settings: Settings) -> Network:
    if settings.new_network is not None:
        network = Network.random(Layout(**settings.new_network), settings.seed)
    elif settings.pretrained:
        network = load_pretrained_network(spark, settings.pretrained)
    else:
        network = settings.models(spark).load_starting_network()
    layout = replace(
        network.layout, length=settings.sequence_length or network.layout.length
    )
    return Network(layout, network.weights)


def fit_scalers(visits: DataFrame) -> tuple[Scalers, int]:
    """Fit scalers on ``visits`` and return them with the visit count."""
    scale_rows = fit_scales(visits).select(*Scale._fields, "observed").collect()
    num_visits = max(row.observed for row in scale_rows)
    if not num_visits:
        raise NoExamplesError("no client has enough labelled visits to train on")
    return Scalers(Scale._make(row[:-1]) for row in scale_rows), num_visits


def train_sequence_model(
    labelled_df: DataFrame, settings: Settings, max_epochs: int | None = None
) -> Checkpoint:
    """Fit scalers, train on every visit's sequence, and save the model after the final epoch.

    A checkpoint is written to the progress directory after each epoch, and a run on the same directory resumes from it.
    ``max_epochs`` limits the epochs in this attempt, so that long training can be split across several runs.
    """
    spark = labelled_df.sparkSession
    checkpoint_folder = VersionedFolder(
        spark,
        f"{settings.progress_dir or make_scratch_path(spark, 'sequence-training')}/epochs",
    )
    fingerprint = settings.fingerprint(
        *("pretrained", "new_network", "cutoff", "min_history", "sequence_length"),
        *("batch_size", "learning_rate", "seed", "shard_rows", "averaging_rows"),
    )
    checkpoint = Checkpoint.load(checkpoint_folder, fingerprint)
    network = (
        checkpoint.state.network
        if checkpoint
        else _load_initial_network(spark, settings)
    )
    train_df = drop_short_histories(labelled_df, settings.min_history)
    scalers, num_visits = (
        (checkpoint.scalers, train_df.count()) if checkpoint else fit_scalers(train_df)
    )
    if checkpoint and num_visits != checkpoint.history[-1].examples:
        raise SavedStateError(
            f"the visits have changed since the checkpoint in {checkpoint_folder.path} was made"
        )

    sequence_length = network.layout.length
    histories = client_histories(train_df, after=sequence_length - 1, size=num_visits)
    with shard_examples(
        visit_examples(histories, scalers, sequence_length),
        "visit_id",
        settings.dealing,
        {0: num_visits},
    ) as shards:
        checkpoint = checkpoint or Checkpoint(start(shards, network)[0], scalers, [])
        completed_epochs = checkpoint.history
        attempt, start_loss = (
            (completed_epochs[-1].attempt + 1, completed_epochs[-1].start_loss)
            if completed_epochs
            else (1, checkpoint.state.fit.loss)
        )
        for epoch in range(len(completed_epochs) + 1, settings.epochs + 1)[:max_epochs]:
            state = train_epoch(
                shards, {0: checkpoint.state}, epoch, build_training_config(settings)
            )[0]
            epoch_metrics = Epoch(
                epoch, attempt, num_visits, start_loss, *state.fit, state.kept_share
            )
            checkpoint = Checkpoint(
                state, scalers, [*checkpoint.history, epoch_metrics]
            )
            checkpoint.save(checkpoint_folder, fingerprint)
            log.info("finished %s", epoch_metrics)

    if len(checkpoint.history) >= settings.epochs:
        model_store = settings.models(spark)
        model_store.save_scalers(scalers.to_table(spark))
        model_store.save_sequence_model(checkpoint.model)
    return checkpoint


def train(
    spark: SparkSession, settings: Settings, max_epochs: int | None = None
) -> DataFrame:
    """Mode ``train``: train on the labelled visits up to the cutoff and return the training history."""
    return create_small_dataframe(
        spark,
        train_sequence_model(
            settings.labelled_visits(spark), settings, max_epochs
        ).history,
        HISTORY_SCHEMA,
    )


def score(spark: SparkSession, settings: Settings) -> DataFrame:
    """Mode ``inference``: score the selected gyms' clients and return the appended rows."""
    history = settings.score_history(spark)
    model = load_model(spark, settings)
    scores = model.score_clients(
        settings.latest_chosen_visits(spark, model.visits_needed)
    )
    return publish_scores(scores.drop("last_visit"), history, settings.run_time)


def score_and_count(spark: SparkSession, settings: Settings) -> DataFrame:
    """Mode ``inference_counted``: like ``score``, plus ``fetched_visits``, the source row count per client."""
    history = settings.score_history(spark)
    model = load_model(spark, settings)
    count = settings.visit_count or model.visits_needed
    fetched_visits = materialize(
        settings.fetch_for_scoring(spark, count), "fetched-visits"
    )
    visit_counts = fetched_visits.groupBy("client_id").agg(
        F.count("*").alias("fetched_visits")
    )
    scores = model.score_clients(latest_visits(fetched_visits, count)).drop(
        "last_visit"
    )
    return publish_scores(
        scores.join(visit_counts, "client_id"),
        history,
        settings.run_time,
        unstored=["fetched_visits"],
    )


def score_checkins(spark: SparkSession, settings: Settings) -> DataFrame:
    """Score every member who has checked in, directly from raw check-ins. Return the scores with ``last_visit``."""
    history = settings.score_history(spark)
    model = load_model(spark, settings)
    visits = visit_features(
        settings.table(spark, "checkins"), settings.table(spark, "members")
    )
    scores = model.score_clients(
        latest_visits(visits, settings.visit_count or model.visits_needed)
    )
    return publish_scores(scores, history, settings.run_time, unstored=["last_visit"])


def scores_as_of(
    model: SequenceModel, visits: DataFrame, run_times: Sequence[datetime], count: int
) -> DataFrame:
    """Compute point-in-time scores for the ascending ``run_times``. Clients with unchanged visits are scored once."""
    group_keys = ["client_id", "first_run", "last_run"]
    scores = model.score_clients(
        latest_visits_as_of(visits, run_times, count), by=group_keys
    )
    inference_dates = F.slice(
        F.array(*map(timestamp_ntz_literal, run_times)),
        F.expr("first_run + 1"),
        F.expr("last_run - first_run + 1"),
    )
    return scores.select(
        "client_id",
        F.explode(inference_dates).alias("inference_date"),
        "last_visit",
        *PROBABILITIES,
    )


def backfill(
    spark: SparkSession,
    settings: Settings,
    run_times: Sequence[datetime],
    runs_per_pass: int = 24,
) -> list[DataFrame]:
    """Backfill the score history for past ``run_times`` in batches and return each batch's scores.

    Each batch reads the visits once and is then recorded in the progress directory, so an interruption loses at most
    one batch. Retries are idempotent: only (client, run time) pairs missing from the history are appended.
    """
    history = settings.score_history(spark)
    model = load_model(spark, settings)
    checkpoint_folder = VersionedFolder(
        spark,
        f"{settings.progress_dir or make_scratch_path(spark, 'backfill')}/backfill",
    )
    fingerprint = settings.fingerprint("scores", "gym_labels")
    checkpoint = checkpoint_folder.resume(fingerprint)
    completed_times = checkpoint.notes["run_times"] if checkpoint else []
    pending_times = sorted(
        {
            run_time
            for run_time in run_times
            if run_time.isoformat() not in completed_times
        }
    )
    if not checkpoint:
        # An empty append creates the history if it does not exist, so that it can be read.
        history.append(create_small_dataframe(spark, [], CLIENT_SCORES_SCHEMA))
    visits = settings.chosen_visits(spark)
    score_batches = []
    for batch_times in batched(pending_times, runs_per_pass):
        scores = scores_as_of(
            model, visits, batch_times, settings.visit_count or model.visits_needed
        )
        score_batches.append(materialize(scores, "backfill"))
        existing_scores = history.read().filter(
            F.col("inference_date").between(
                timestamp_ntz_literal(batch_times[0]),
                timestamp_ntz_literal(batch_times[-1]),
            )
        )
        history.append(
            score_batches[-1]
            .join(existing_scores, ["client_id", "inference_date"], "left_anti")
            .drop("last_visit")
        )
        completed_times += [run_time.isoformat() for run_time in batch_times]
        checkpoint_folder.commit(settings=fingerprint, run_times=completed_times)
    return score_batches
