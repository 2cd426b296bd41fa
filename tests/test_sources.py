"""Tests for reads, overwrites, upserts and appends, including partially failed writes."""

import math
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from habitscore.errors import SavedStateError, SchemaError
from habitscore.frames import create_small_dataframe
from habitscore.functions.missing import non_finite_to_null
from habitscore.jobs.scores import publish_scores
from habitscore.plans.defaults import RUN_TIME, TRAINING_CUTOFF, recent_visits
from habitscore.schema import VISITS_SCHEMA, conform_to_schema
from habitscore.sources.database import (
    DatabaseScoreHistory,
    build_latest_visits_query,
    create_scratch_database,
)
from habitscore.sources.files import Folder
from habitscore.sources.history import ScoreHistory
from habitscore.sources.keyed import BUCKET_BYTES_KEY, KeyedTable
from habitscore.sources.tables import read_table
from habitscore.sources.versions import VersionedFolder
from habitscore.sources.workspace import materialize, get_shared_folder
from tests.support.compare import assert_same_rows, get_executed_plan, sql

SCORES_SCHEMA = "client_id long, proba_0 double, proba_1 double, proba_2 double"


def make_key_value_df(spark, *rows):
    return create_small_dataframe(spark, rows, "key long, value string")


def make_failing_df(spark):
    return spark.range(3).selectExpr(
        "id AS key", "if(id = 2, raise_error('stopped'), 'new') AS value"
    )


def test_columns_conform_to_schema_by_name_and_type(spark, odd_dir):
    visits = read_table(spark, odd_dir, "visits")
    assert visits.schema == VISITS_SCHEMA
    nonconforming_df = visits.withColumns(
        {"hour": F.col("hour").cast("decimal(5, 0)"), "row_number": F.lit(1)}
    )
    assert_same_rows(
        conform_to_schema(nonconforming_df, VISITS_SCHEMA, "visits"), visits
    )


def test_missing_column_raises_schema_error(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "visits").drop("gym_density").write.parquet(
        str(tmp_path / "visits.parquet")
    )
    with pytest.raises(SchemaError, match="gym_density"):
        read_table(spark, str(tmp_path), "visits")


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_only_local_session_falls_back_to_temp_dir():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "local[2]"
    assert Path(get_shared_folder(session)).is_dir()
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    with pytest.raises(ValueError, match="scratchJdbcUrl"):
        create_scratch_database(session)


def test_failed_save_preserves_previous_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "table"))
    with pytest.raises(SavedStateError):
        folder.read()
    old_version = folder.save(make_key_value_df(spark, (1, "old")))
    with pytest.raises(PySparkException, match="stopped"):
        folder.save(make_failing_df(spark))
    assert_same_rows(folder.read(), make_key_value_df(spark, (1, "old")))
    folder.save(make_key_value_df(spark, (2, "new")))
    assert_same_rows(folder.read(), make_key_value_df(spark, (2, "new")))
    assert folder.superseded() == [old_version.path]


def test_resume_rejects_checkpoint_with_different_settings(spark, tmp_path):
    checkpoint = VersionedFolder(spark, str(tmp_path))
    assert checkpoint.resume({"depths": (4, 8), "seed": 1}) is None
    checkpoint.commit(settings={"depths": (4, 8), "seed": 1}, done=3)
    assert checkpoint.resume({"depths": (4, 8), "seed": 1}).notes["done"] == 3
    with pytest.raises(SavedStateError, match="other settings: seed"):
        checkpoint.resume({"depths": (4, 8), "seed": 2})


def test_upserts_replace_all_rows_per_key_across_snapshots(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2), {}
    batches = [
        {1: "ab", 2: "c"},
        {1: "d", 3: "ef"},
        {3: "g"},
        {},
        {2: "hh", 4: "i"},
        {1: "j"},
    ]
    for batch_id, batch in enumerate(batches):
        updates_df = make_key_value_df(
            spark, *((key, value) for key, values in batch.items() for value in values)
        )
        table.upsert(updates_df, number=batch_id)
        expected |= batch
        assert table.notes()["number"] == batch_id
        assert_same_rows(table.last_written(), updates_df)
        assert_same_rows(
            table.read(),
            make_key_value_df(
                spark, *((key, value) for key in expected for value in expected[key])
            ),
        )
    assert_same_rows(
        table.look_up(make_key_value_df(spark, (2, ""), (9, ""))),
        make_key_value_df(spark, (2, "h"), (2, "h")),
    )
    active_versions = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(active_versions) <= 3
    assert {Path(path).name for path in table.superseded()} == {
        path.name for path in tmp_path.glob("v*")
    } - active_versions


def test_small_upserts_do_not_rewrite_large_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    table.replace(
        spark.range(20_000).selectExpr("id AS key", "md5(string(id)) AS value")
    )
    snapshot_files = set(table.read().inputFiles())
    for batch_id in range(5):
        table.upsert(
            make_key_value_df(spark, (batch_id, "changed"), (-1, f"write {batch_id}")),
            number=batch_id,
        )

    value_expr = "CASE WHEN id < 0 THEN 'write 4' WHEN id < 5 THEN 'changed' ELSE md5(string(id)) END AS value"
    assert_same_rows(
        table.read(), spark.range(-1, 20_000).selectExpr("id AS key", value_expr)
    )
    assert_same_rows(
        table.look_up(make_key_value_df(spark, (-1, ""), (0, ""))),
        make_key_value_df(spark, (-1, "write 4"), (0, "changed")),
    )
    active_versions = {Path(file).parent.name for file in table.read().inputFiles()}
    assert snapshot_files < set(table.read().inputFiles()) and len(active_versions) == 3
    assert {Path(path).name for path in table.superseded()} == {
        path.name for path in tmp_path.glob("v*")
    } - active_versions


def test_lookup_prunes_buckets_by_key(spark, tmp_path, configure):
    configure({BUCKET_BYTES_KEY: "100000"})
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    table.replace(
        spark.range(40_000).selectExpr("id AS key", "md5(string(id)) AS value")
    )
    for offset in range(2):
        table.upsert(
            spark.range(offset, 6000, 2).selectExpr(
                "id AS key", "md5(string(-id)) AS value"
            )
        )
    table.upsert(make_key_value_df(spark, (1, "last")), number=3)

    value_expr = "CASE WHEN id = 1 THEN 'last' ELSE md5(string(if(id < 6000, -id, id))) END AS value"
    expected = spark.range(40_000).selectExpr("id AS key", value_expr)
    assert_same_rows(table.read(), expected)
    assert table.notes()["number"] == 3

    # Corrupt the files of all other buckets so the lookup fails if it reads any of them.
    files = list(tmp_path.glob("v*/key_bucket=*/*.parquet"))
    assert len({file.parent.parent for file in files}) == 2 and len(files) > 10
    for file in files:
        if 7 not in pq.read_table(file)["key"].to_pylist():
            file.write_bytes(b"?" * file.stat().st_size)
    lookup_keys = create_small_dataframe(spark, [(7,)], "key int")
    assert_same_rows(table.look_up(lookup_keys), expected.where("key = 7"))


def test_finds_latest_version_with_few_existence_checks(spark, tmp_path, monkeypatch):
    folder = VersionedFolder(spark, str(tmp_path))
    for commit_number in range(40):
        assert folder.commit(number=commit_number) == folder.latest()
    exists_calls, original_exists = [], Folder.exists
    monkeypatch.delattr(Folder, "names")
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda self, name: exists_calls.append(name) or original_exists(self, name),
    )
    assert folder.notes() == {"number": 39} and len(exists_calls) <= 12


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=1)
    table.upsert(make_key_value_df(spark, (1, "a")), number=1)
    table.upsert(make_key_value_df(spark, (2, "b")), number=2)
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(make_failing_df(spark), number=3)
    assert table.notes()["number"] == 2
    assert_same_rows(table.read(), make_key_value_df(spark, (1, "a"), (2, "b")))


@pytest.fixture(params=["parquet", "database"])
def history(request, spark, tmp_path):
    if request.param == "parquet":
        return ScoreHistory(spark, str(tmp_path / "scores"))
    return DatabaseScoreHistory(create_scratch_database(spark))


def test_rerun_appends_duplicate_rows(spark, history):
    batch = create_small_dataframe(
        spark, [(1, 0.5, 0.25, 0.25), (2**62, None, 0.0, 1.0)], SCORES_SCHEMA
    )
    first_run_df = publish_scores(batch, history, RUN_TIME)
    second_run_df = publish_scores(batch, history, RUN_TIME)
    assert_same_rows(history.read(), first_run_df.unionByName(second_run_df))
    assert {row.inference_date for row in first_run_df.collect()} == {RUN_TIME}


def test_run_uses_single_inference_timestamp(spark, history):
    start_time = datetime.now()
    publish_scores(
        create_small_dataframe(
            spark, [(client_id, 1, 0, 0) for client_id in range(50)], SCORES_SCHEMA
        ),
        history,
        None,
    )
    ((inference_date,),) = history.read().select("inference_date").distinct().collect()
    assert start_time <= inference_date <= datetime.now()


def test_append_rejects_schema_mismatch(spark, history):
    scores = create_small_dataframe(
        spark,
        [(1, math.nan, 0.5, 0.5, RUN_TIME)],
        f"{SCORES_SCHEMA}, inference_date timestamp_ntz",
    )
    string_col = F.lit("1")
    for invalid_df in (
        scores.drop("proba_2"),
        scores.withColumn("model", string_col),
        scores.withColumn("proba_0", string_col),
    ):
        with pytest.raises(SchemaError):
            history.append(invalid_df)


def test_append_preserves_existing_files_and_validates_target_schema(
    spark, odd_dir, tmp_path
):
    scores = read_table(spark, odd_dir, "client_scores")
    history = ScoreHistory(spark, str(tmp_path / "scores"))
    history.append(scores)
    original_files = {
        path: path.read_bytes() for path in (tmp_path / "scores").glob("*.parquet")
    }
    history.append(scores.select(scores.columns[::-1]))
    assert all(path.read_bytes() == content for path, content in original_files.items())
    assert_same_rows(history.read(), scores.unionByName(scores))

    spark.range(1).write.parquet(str(tmp_path / "other"))
    with pytest.raises(SchemaError):
        ScoreHistory(spark, str(tmp_path / "other")).append(scores)


@pytest.fixture(params=["UTC", "Asia/Tokyo"])
def jvm_zone(request, spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone(request.param))
    yield
    timezone_cls.setDefault(original_timezone)


def test_visits_round_trip_through_database(spark, odd_dir, jvm_zone):
    database = create_scratch_database(spark)
    visits = read_table(spark, odd_dir, "visits")
    database.append(
        "visits",
        visits.select(visits.columns[::-1]).withColumnRenamed("visit_id", "VISIT_ID"),
    )
    assert_same_rows(database.read("visits"), non_finite_to_null(visits))

    jdbc_df = database.read_visits(TRAINING_CUTOFF)
    assert_same_rows(
        jdbc_df,
        non_finite_to_null(visits).where("visit_date <= TIMESTAMP_NTZ '2024-01-24'"),
    )
    assert jdbc_df.rdd.getNumPartitions() == 8
    assert "*LessThanOrEqual(visit_date" in get_executed_plan(jdbc_df)


def test_score_read_partitions_are_balanced_despite_outlier_id(spark, odd_dir):
    history = DatabaseScoreHistory(create_scratch_database(spark))
    scores = read_table(spark, odd_dir, "client_scores")
    history.append(scores)
    assert_same_rows(history.read(), non_finite_to_null(scores))
    partition_sizes = (
        history.read().groupBy(F.spark_partition_id()).count().toPandas()["count"]
    )
    assert (
        len(partition_sizes) == 8 and partition_sizes.max() < partition_sizes.sum() / 3
    )


def test_database_read_rejects_missing_column(spark, odd_dir):
    database = create_scratch_database(spark)
    database.append(
        "visits", read_table(spark, odd_dir, "visits").drop("gender").limit(0)
    )
    with pytest.raises(SchemaError, match="gender"):
        database.read("visits")


@pytest.mark.parametrize("cutoff", [None, TRAINING_CUTOFF])
def test_pushdown_query_selects_latest_visits(spark, odd_dir, cutoff):
    query = build_latest_visits_query(
        "visits", {name: name for name in VISITS_SCHEMA.names}, [1, 2, 3], 5, cutoff
    )
    expected = recent_visits(spark, odd_dir, 5, cutoff).select(VISITS_SCHEMA.names)
    assert_same_rows(sql(odd_dir, query).select(VISITS_SCHEMA.names), expected)


@pytest.mark.parametrize("count, cutoff", [(5, None), (5, TRAINING_CUTOFF), (1, None)])
def test_database_without_window_functions_returns_only_latest_visits(
    spark, odd_dir, count, cutoff
):
    database = create_scratch_database(spark)
    database.append("visits", read_table(spark, odd_dir, "visits"))
    expected = non_finite_to_null(
        recent_visits(spark, odd_dir, count, cutoff).select(VISITS_SCHEMA.names)
    )
    assert_same_rows(database.read_latest_visits([1, 2, 3], count, cutoff), expected)
    assert database.read_latest_visits([], count, cutoff).isEmpty()
