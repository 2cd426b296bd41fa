"""Tests for the tables written by the ingestion, feature and scoring jobs."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from habitscore.errors import SchemaError
from habitscore.functions.clock import timestamp_ntz_literal
from habitscore.functions.missing import nans_to_null
from habitscore.jobs.features import VisitFeatures
from habitscore.jobs.intake import load_exports, quarantine_visits
from habitscore.jobs.modes import run
from habitscore.jobs.scores import CurrentScores
from habitscore.jobs.settings import Settings
from habitscore.operators.imports import find_new_visits
from habitscore.plans.door_log_sql import VISIT_FEATURES
from habitscore.plans.intake_sql import PARSED_EXPORTS
from habitscore.plans.score_history_sql import CURRENT_SCORES
from habitscore.sources.keyed import BUCKET_BYTES_KEY, KeyedTable
from habitscore.sources.tables import read_table
from habitscore.sources.versions import VersionedFolder
from tests.support.compare import assert_same_rows, get_executed_plan, sql
from tests.support.odd_tables import RUN_TIMESTAMPS
from tests.support.stops import Stopped, inject_commit_failure

QUARANTINE_SQL = """
    SELECT DISTINCT checkin_id, client_id, gym_id, entered_at, left_at,
        CASE WHEN client_id IS NULL THEN 'no_client' WHEN entered_at IS NULL THEN 'no_time'
            ELSE 'unknown_member' END AS reason
    FROM checkins WHERE client_id IS NULL OR entered_at IS NULL OR client_id NOT IN (SELECT client_id FROM members)"""


def test_rejected_lines_keep_raw_text_and_rerun_overwrites_both_tables(
    spark, odd_dir, tmp_path
):
    exports = read_table(spark, odd_dir, "visit_exports")
    _, quarantine_df = load_exports(exports, str(tmp_path))
    rejected_sql = f"SELECT e.*, status FROM visit_exports e JOIN ({PARSED_EXPORTS}) USING (line_id) WHERE status != 'ok'"
    assert_same_rows(quarantine_df, sql(odd_dir, rejected_sql))

    load_exports(exports.filter("line_id < 2"), str(tmp_path))
    stored_df = VersionedFolder(spark, str(tmp_path)).read().select("line_id", "table")
    assert sorted(map(tuple, stored_df.collect())) == [(0, "quarantine"), (1, "visits")]


def test_only_invalid_visits_are_quarantined(spark, odd_dir, tmp_path):
    valid_df, quarantine_df = quarantine_visits(
        read_table(spark, odd_dir, "visits"), str(tmp_path)
    )
    validation_sql = """
        SELECT *, concat_ws(',', CASE WHEN client_id IS NULL THEN 'no_client' END,
            CASE WHEN visit_date IS NULL THEN 'no_date' END,
            CASE WHEN category_id NOT IN (0, 1, 2) THEN 'bad_label' END) AS broken_rules
        FROM visits"""
    assert_same_rows(
        valid_df,
        sql(
            odd_dir,
            f"SELECT * EXCLUDE (broken_rules) FROM ({validation_sql}) WHERE broken_rules = ''",
        ),
    )
    assert_same_rows(
        quarantine_df, sql(odd_dir, f"FROM ({validation_sql}) WHERE broken_rules != ''")
    )


def test_incremental_refresh_matches_full_build_after_failures(
    spark, odd_dir, tmp_path
):
    checkins = read_table(spark, odd_dir, "checkins")
    members = read_table(spark, odd_dir, "members")
    features = VisitFeatures(spark, str(tmp_path))
    # The initial build omits some members and some of the records whose received_at equals the cutoff.
    cutoff = timestamp_ntz_literal(datetime(2025, 1, 1))
    received_at = F.col("received_at")
    in_initial_build = (received_at < cutoff) | (
        (received_at == cutoff) & (F.col("checkin_id") < 600)
    )
    features.build(
        checkins.filter(in_initial_build),
        members.filter("client_id NOT BETWEEN 0 AND 20"),
    )
    initial_build = features.visits.read().toArrow()

    with inject_commit_failure("visits"), pytest.raises(Stopped):
        features.refresh(checkins, members)
    assert_same_rows(features.visits.read(), initial_build)

    with inject_commit_failure("set_aside"), pytest.raises(Stopped):
        features.refresh(checkins, members)
    assert VisitFeatures(spark, str(tmp_path)).refresh(checkins, members).isEmpty()
    assert_same_rows(features.visits.read(), sql(odd_dir, VISIT_FEATURES))
    assert_same_rows(features.set_aside.read(), sql(odd_dir, QUARANTINE_SQL))


def test_refresh_detects_new_records_regardless_of_received_at(
    spark, odd_dir, tmp_path
):
    members = read_table(spark, odd_dir, "members")
    features = VisitFeatures(spark, str(tmp_path))
    received_at_with_outlier = F.expr(
        "if(checkin_id = 1, TIMESTAMP_NTZ '2099-01-01', received_at)"
    )
    checkins = read_table(spark, odd_dir, "checkins").withColumn(
        "received_at", received_at_with_outlier
    )
    features.build(checkins.filter("checkin_id % 10 != 0"), members)
    features.refresh(checkins, members)
    assert_same_rows(features.visits.read(), sql(odd_dir, VISIT_FEATURES))
    assert_same_rows(features.set_aside.read(), sql(odd_dir, QUARANTINE_SQL))


def test_member_sync_recovers_from_commit_failure(spark, odd_dir, tmp_path):
    settings = Settings(
        data=odd_dir, feature_dir=str(tmp_path), model_dir=str(tmp_path)
    )
    run(
        spark,
        "features",
        "build",
        replace(settings, tables={"members": "earlier_members"}),
    )
    with inject_commit_failure("visits", after=1), pytest.raises(Stopped):
        run(spark, "features", "members", settings)
    run(spark, "features", "members", settings)
    assert_same_rows(settings.visits(spark), sql(odd_dir, VISIT_FEATURES))
    assert_same_rows(
        settings.feature_table(spark).set_aside.read(), sql(odd_dir, QUARANTINE_SQL)
    )


def test_import_assigns_stable_ids_and_preserves_duplicates(
    spark, odd_dir, tmp_path, small_pieces
):
    visits = read_table(spark, odd_dir, "visits").drop("visit_id")
    initial_df = visits.filter("month < 7")
    full_df = visits.union(visits.filter("gym_id = 1"))
    features, reordered_features = (
        VisitFeatures(spark, f"{tmp_path}/{name}") for name in ("one", "other")
    )
    features.import_visits(initial_df)
    reordered_features.import_visits(
        initial_df.repartition(3).select(initial_df.columns[::-1])
    )
    for _ in range(2):
        features.import_visits(full_df)

    stored_df = features.visits.read()
    assert_same_rows(
        stored_df.filter("import_run = 1"), reordered_features.visits.read()
    )
    assert_same_rows(stored_df.drop("visit_id", "import_run"), nans_to_null(full_df))
    rows = stored_df.collect()
    assert sorted(row.visit_id for row in rows) == list(range(1, len(rows) + 1))
    assert {row.import_run for row in rows} == {1, 2}
    with pytest.raises(SchemaError, match="gender"):
        features.import_visits(full_df.drop("gender"))


def test_import_does_not_rewrite_or_shuffle_existing_data(
    spark, odd_dir, tmp_path, configure
):
    configure({BUCKET_BYTES_KEY: "20000", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    visits = read_table(spark, odd_dir, "visits").drop("visit_id")
    features = VisitFeatures(spark, str(tmp_path))
    features.import_visits(visits.filter("month < 7"))
    features.import_visits(visits)
    assert features.visits.superseded() == []
    assert "Exchange" not in get_executed_plan(features.visits.read())


def test_assigns_sequential_ids_in_hash_order_despite_skew(
    spark, odd_dir, small_pieces
):
    visits = nans_to_null(read_table(spark, odd_dir, "visits"))
    duplicates_df = (
        visits.orderBy("visit_id").limit(1).crossJoin(spark.range(12_000)).drop("id")
    )
    source_df = visits.union(duplicates_df).drop("visit_id")
    row_hash = F.sha2(
        F.to_json(F.array(*(F.col(name).cast("string") for name in source_df.columns))),
        256,
    )
    actual = sorted(
        find_new_visits(source_df, None).select("visit_id", row_hash).collect()
    )
    assert actual == list(
        enumerate(sorted(row[0] for row in source_df.select(row_hash).collect()), 1)
    )


def test_mixed_inserts_and_upserts_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_changes=2)
    expected = dict.fromkeys(range(5000), 0)
    table.insert(spark.range(5000).withColumn("value", F.lit(0)))
    for value, key in enumerate([5000, 5001, 3, 5002, 5003], 1):
        write = table.upsert if key in expected else table.insert
        write(
            spark.range(key, key + 1, numPartitions=1).withColumn("value", F.lit(value))
        )
        expected[key] = value
        assert sorted(table.read().collect()) == sorted(expected.items())


def test_current_scores_are_independent_of_merge_order(spark, odd_dir, tmp_path):
    history = read_table(spark, odd_dir, "client_scores")
    current_scores = CurrentScores(spark, str(tmp_path))
    for run_time in (
        RUN_TIMESTAMPS[2],
        RUN_TIMESTAMPS[3],
        RUN_TIMESTAMPS[0],
        RUN_TIMESTAMPS[2],
        RUN_TIMESTAMPS[1],
    ):
        current_scores.merge(
            history.filter(F.col("inference_date") == timestamp_ntz_literal(run_time))
        )
    assert_same_rows(current_scores.read(), sql(odd_dir, CURRENT_SCORES))
