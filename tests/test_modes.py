"""Tests for the CLI entry point, job settings and runs that combine several modes."""

import math
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from habitscore.__main__ import main
from habitscore.functions.missing import non_finite_to_null
from habitscore.jobs.modes import MODES, run
from habitscore.jobs.settings import JOB_KINDS, Settings
from habitscore.plans import streams_sql
from habitscore.plans.common_sql import SELECTED_GYM_VISITS, TUNING_VISITS
from habitscore.plans.defaults import GYM_LABELS, TUNING_CUTOFF
from habitscore.plans.door_log_sql import VISIT_FEATURES
from habitscore.sources.database import Database, create_scratch_database
from habitscore.sources.tables import read_table
from tests.support import plain_network as plain
from tests.support.compare import assert_same_rows, sql
from tests.support.odd_tables import to_arrow_table, generate_edge_case_tables

EXAMPLE_SETTINGS = Path(__file__).parent.parent / "examples" / "settings.toml"


@pytest.mark.parametrize(
    ("kind", "mode"), [("tree", "tune"), ("sequence", "predict"), ("forest", "train")]
)
def test_unknown_mode_fails_without_writing_output(
    spark, odd_dir, tmp_path, kind, mode
):
    with pytest.raises(ValueError, match="unknown mode"):
        run(
            spark,
            kind,
            mode,
            Settings(
                data=odd_dir,
                model_dir=f"{tmp_path}/models",
                scores=f"{tmp_path}/scores",
            ),
        )
    with pytest.raises(SystemExit):
        main([kind, mode, "--settings", str(EXAMPLE_SETTINGS)])
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "wrong",
    [
        {"epochs": 0},
        {"batch_size": "32"},
        {"folds": 1},
        {"cutoff": "2024-01-24"},
        {"cutoff": date(2024, 1, 24)},
        {"run_time": datetime(2024, 1, 1, tzinfo=UTC)},
        {"gym_labels": "central"},
        {"families": []},
        {"families": ["forest"]},
        {"anchor": "middle"},
        {"test_share": 1},
        {"search_rows": 0},
        {"tables": {"attendance": "visits"}},
        {"new_network": {}, "pretrained": "tables"},
        {"class_weights": "{0: 1}"},
    ],
    ids=str,
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong)).replace("_", ".")):
        Settings(data="tables", model_dir="models", **wrong)


def test_mode_settings_override_shared_settings():
    assert set(JOB_KINDS) == set(MODES)
    settings_by_mode = {
        (kind, mode): Settings.from_file(EXAMPLE_SETTINGS, kind, mode)
        for kind in MODES
        for mode in MODES[kind]
    }
    assert len({settings.model_dir for settings in settings_by_mode.values()}) == 1
    assert settings_by_mode["sequence", "tune"].cutoff == datetime(2024, 1, 28)
    assert settings_by_mode["sequence", "inference"].cutoff is None


def test_cli_builds_and_scores_feature_table(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("habitscore.__main__.build_session", lambda: spark)
    paths = {"data": odd_dir, "pretrained": odd_dir}
    paths |= {name: tmp_path / name for name in ("feature_dir", "model_dir", "scores")}
    lines = [f"{name} = '{path}'" for name, path in paths.items()] + [
        "gym_labels = ['central', 'coast']"
    ]
    (tmp_path / "run.toml").write_text("\n".join(lines))
    for command in (["features", "build"], ["sequence", "inference"]):
        main([*command, "--settings", str(tmp_path / "run.toml")])

    features_sql = SELECTED_GYM_VISITS.replace(
        "FROM visits", f"FROM ({VISIT_FEATURES})"
    )
    scores = spark.read.parquet(str(tmp_path / "scores")).toPandas()
    plain.assert_scores(
        scores,
        plain.build_client_examples(odd_dir, features_sql),
        plain.load_tensors(odd_dir),
    )


def test_stream_processes_new_files_incrementally(spark, odd_dir, tmp_path):
    settings = Settings(
        data=odd_dir,
        model_dir=str(tmp_path),
        inbox=f"{tmp_path}/inbox",
        stream_dir=str(tmp_path),
    )
    with pytest.raises(ValueError, match="needs the setting inbox"):
        run(spark, "stream", "statistics", replace(settings, inbox=None))

    input_dir = tmp_path / "inbox" / "visits"
    visits = generate_edge_case_tables()["visits"]
    input_dir.mkdir(parents=True)
    run(spark, "stream", "statistics", settings)
    for batch_index in range(2):
        pq.write_table(
            to_arrow_table("visits", visits[batch_index::2]),
            input_dir / f"{batch_index}.parquet",
        )
        job = run(spark, "stream", "statistics", settings)
    assert_same_rows(job.result(), sql(odd_dir, streams_sql.STEP_STATISTICS))


def test_scoring_with_jdbc_source_and_sink(spark, odd_dir, tmp_path):
    create_scratch_database(spark)
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    database = Database(spark, url)
    database.append(
        "attendance",
        read_table(spark, odd_dir, "visits").withColumnRenamed("gym_id", "site"),
    )
    database.append("sites", read_table(spark, odd_dir, "gyms"))
    tables = {
        "visits": 'SELECT a.*, "site" AS gym_id FROM attendance a',
        "gyms": "sites",
        "client_scores": "results",
    }
    locations = {
        "data": url,
        "scores": url,
        "tables": tables,
        "model_dir": str(tmp_path),
        "pretrained": odd_dir,
    }
    settings = Settings(**locations, gym_labels=GYM_LABELS, cutoff=TUNING_CUTOFF)
    run(spark, "sequence", "inference", settings)
    stored_scores = settings.score_history(spark).read().toPandas()
    plain.assert_scores(
        stored_scores,
        plain.build_client_examples(odd_dir, TUNING_VISITS),
        plain.load_tensors(odd_dir),
    )

    training_df = settings.labelled_visits(spark)
    assert training_df.inputFiles()
    file_source_settings = replace(settings, data=odd_dir, tables={})
    assert_same_rows(
        training_df, non_finite_to_null(file_source_settings.labelled_visits(spark))
    )
