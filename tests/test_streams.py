"""Tests that streaming results match batch results regardless of micro-batch boundaries or failures between writes."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from habitscore.errors import SavedStateError, SchemaError
from habitscore.jobs.sequence import load_model
from habitscore.operators.habits import MOVING_AVG_SPAN, dated_stays
from habitscore.plans import streams, streams_sql, tree_models
from habitscore.plans.common_sql import SELECTED_GYM_VISITS, latest
from habitscore.plans.defaults import GYM_LABELS, isolated_settings
from habitscore.sources.tables import read_table
from habitscore.streaming.checkins import CheckinIngest, ClientHabits, GymDensity
from habitscore.streaming.digests import build_digests
from habitscore.streaming.job import read_stream
from habitscore.streaming.scores import RunConfusionMatrix
from habitscore.streaming.visits import LiveScores, RecentVisits, StepStatistics
from tests.support import plain_network as plain
from tests.support.compare import assert_same_rows, sql
from tests.support.odd_tables import (
    WALK_IN_CLIENT_ID,
    to_arrow_table,
    generate_edge_case_tables,
)
from tests.support.stops import inject_commit_failure

RECENT_VISITS_ALL_COLUMNS_SQL = latest(
    "FROM visits WHERE client_id IS NOT NULL AND visit_date IS NOT NULL", 8
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write one input file per named micro-batch, then run a new job to completion in the same job directory."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_batches_and_run(make_job, *batch_names):
        job = make_job(spark, str(tmp_path / "job"))
        rows = generate_edge_case_tables()[job.source]
        random.Random(1).shuffle(rows)
        batches = {"first": rows[10::2], "second": rows[11::2], "third": rows[:10]}
        for name in batch_names:
            pq.write_table(
                to_arrow_table(job.source, batches[name]), input_dir / f"{name}.parquet"
            )
        job.start(
            read_stream(spark, str(input_dir), job.source, files_per_delivery=1)
        ).awaitTermination()
        return job

    return write_batches_and_run


@pytest.fixture
def interrupted(deliver):
    """Run a job on randomly ordered rows, fail the second micro-batch's commit, and restart after adding a third."""

    def run_with_failure(make_job, failing_table):
        with inject_commit_failure(failing_table, after=1), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            deliver(make_job, "first", "second")
        return deliver(make_job, "third").result()

    return run_with_failure


@pytest.fixture
def redelivered(deliver, tmp_path):
    """Replay a job's second micro-batch by simulating a crash between the sink write and Spark's checkpoint commit."""

    def run_with_replay(make_job):
        deliver(make_job, "first", "second")
        for name in ("1", ".1.crc"):
            (tmp_path / "job" / "progress" / "commits" / name).unlink()
        return deliver(make_job, "third")

    return run_with_replay


def test_each_checkin_is_written_exactly_once_to_valid_or_quarantine_table(
    odd_dir, redelivered
):
    job = redelivered(CheckinIngest)
    expected = sql(odd_dir, streams_sql.INGESTED_CHECKINS)
    assert_same_rows(job.result().select(expected.column_names), expected)
    valid_sql = "SELECT DISTINCT * FROM checkins WHERE client_id IS NOT NULL AND entered_at IS NOT NULL"
    assert_same_rows(job.checkins(), sql(odd_dir, valid_sql))
    invalid_sql = f"FROM ({streams_sql.INGESTED_CHECKINS}) WHERE status != 'ok'"
    assert_same_rows(
        job.quarantine().select(expected.column_names), sql(odd_dir, invalid_sql)
    )


def test_micro_batch_replay_is_idempotent(odd_dir, redelivered):
    assert_same_rows(
        redelivered(ClientHabits).result(), sql(odd_dir, streams_sql.CURRENT_HABITS)
    )


@pytest.mark.parametrize(
    ("make_job", "stopping_at", "statement"),
    [
        (GymDensity, "counts", streams_sql.HOURLY_DENSITY),
        (ClientHabits, "features", streams_sql.CURRENT_HABITS),
        (partial(RecentVisits, count=8), "recent", RECENT_VISITS_ALL_COLUMNS_SQL),
        (StepStatistics, "statistics", streams_sql.STEP_STATISTICS),
    ],
    ids=["density", "habits", "recent", "statistics"],
)
def test_restart_preserves_exactly_once_semantics(
    odd_dir, interrupted, make_job, stopping_at, statement
):
    expected = sql(odd_dir, statement)
    assert_same_rows(
        interrupted(make_job, stopping_at).select(expected.column_names), expected
    )


def test_run_confusion_matrix_recovers_from_commit_failure(spark, odd_dir, interrupted):
    members = read_table(spark, odd_dir, "members")
    counts = interrupted(partial(RunConfusionMatrix, members=members), "counts")
    assert_same_rows(counts, sql(odd_dir, streams_sql.RUN_CONFUSION))


def assert_sequence_scores(data_dir, scores):
    plain.assert_scores(
        scores.toPandas(),
        plain.build_client_examples(data_dir),
        plain.load_tensors(data_dir),
    )
    visit_counts_sql = f"SELECT client_id, count(*) AS visits FROM ({SELECTED_GYM_VISITS}) GROUP BY client_id"
    assert_same_rows(
        scores.select("client_id", "visits"), sql(data_dir, visit_counts_sql)
    )


def test_live_scores_recover_from_commit_failure(spark, odd_dir, interrupted):
    model = load_model(spark, isolated_settings(spark, odd_dir, pretrained=odd_dir))
    make_job = partial(
        LiveScores,
        model=model,
        gyms=read_table(spark, odd_dir, "gyms"),
        gym_labels=GYM_LABELS,
    )
    assert_sequence_scores(odd_dir, interrupted(make_job, "scores"))


def test_streaming_sequence_scores_match_reference(spark, odd_dir):
    assert_sequence_scores(odd_dir, streams.stream_sequence_scores(spark, odd_dir))


def test_streaming_tree_scores_match_batch_scores(spark, odd_dir):
    stream_scores = streams.stream_tree_scores(spark, odd_dir)
    assert_same_rows(
        stream_scores.drop("visit_id"),
        tree_models.score_clients_tree(spark, odd_dir).drop("inference_date"),
    )
    key_columns = ["client_id", "visit_id"]
    assert_same_rows(
        stream_scores.select(key_columns),
        sql(odd_dir, latest(SELECTED_GYM_VISITS, 1)).select(key_columns),
    )


def test_high_volume_client_state_grows_with_days_not_checkins(spark, odd_dir):
    stays = (
        dated_stays(read_table(spark, odd_dir, "checkins"))
        .where(f"client_id = {WALK_IN_CLIENT_ID}")
        .distinct()
    )
    (state,) = build_digests(stays, MOVING_AVG_SPAN).collect()
    assert (len(state.recent), len(state.days)) == (
        MOVING_AVG_SPAN + 1,
        stays.select("day").distinct().count(),
    )
    assert sum(state.days.values()) == stays.count()


def test_duplicates_are_dropped_before_reaching_state_store(spark, tmp_path):
    rows = generate_edge_case_tables()["checkins"]
    (tmp_path / "inbox").mkdir()
    pq.write_table(to_arrow_table("checkins", rows), tmp_path / "inbox" / "all.parquet")
    query = CheckinIngest(spark, str(tmp_path / "job")).start(
        read_stream(spark, str(tmp_path / "inbox"), "checkins")
    )
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numRowsTotal
        == len({row["checkin_id"] for row in rows})
        < len(rows)
    )
    assert state_operator.customMetrics["numDroppedDuplicateRows"] == 0


def test_rejects_checkpoint_behind_last_committed_batch(spark, tmp_path):
    job = StepStatistics(spark, str(tmp_path))
    batch_df = spark.sql("SELECT 'hour' AS feature")
    job.deliver(batch_df, 2)
    with pytest.raises(SavedStateError, match="back at 0"):
        job.deliver(batch_df, 0)


def test_read_stream_rejects_missing_column(spark, tmp_path):
    pq.write_table(
        to_arrow_table("checkins", []).drop_columns("left_at"),
        tmp_path / "first.parquet",
    )
    with pytest.raises(SchemaError, match="left_at"):
        read_stream(spark, str(tmp_path), "checkins")
