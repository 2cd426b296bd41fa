"""Typed settings shared by all modes, with accessors for the configured sources and sinks."""

import hashlib
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from pathlib import Path
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from habitscore.functions.encoding import CLASS_WEIGHTS, parse_class_weights
from habitscore.functions.shuffling import SEED
from habitscore.jobs.features import VisitFeatures
from habitscore.models.shards import ShardingConfig
from habitscore.models.store import ModelStore
from habitscore.models.trees import MODEL_FAMILIES, PARTITION_ROWS, Grid
from habitscore.operators.extracts import (
    filter_by_gyms,
    labelled_visits,
    latest_visits,
    collect_gym_ids,
    filter_to_cutoff,
)
from habitscore.operators.lags import ANCHORS, Lags
from habitscore.operators.splits import NUM_FOLDS, TEST_FRACTION
from habitscore.schema import TABLE_SCHEMAS
from habitscore.sources.database import Database, DatabaseScoreHistory
from habitscore.sources.history import ScoreHistory
from habitscore.sources.tables import read_table
from habitscore.sources.workspace import materialize

JOB_KINDS = ("features", "tree", "sequence", "stream")
FOLD_UNITS = ("visit", "client")
LAYOUT_GRID = {
    "cell": ("gru", "lstm", "rnn"),
    "units": (32, 128),
    "dropout": (0.1, 0.3),
    "length": (4, 8),
}

_MIN_VALUES = {
    "visit_count": 1,
    "seed": 0,
    "lag_count": 0,
    "folds": 2,
    "search_rows": 1,
    "tree_partition_rows": 1,
    "parallel_fits": 1,
    "shard_rows": 1,
    "averaging_rows": 1,
    "min_history": 0,
    "sequence_length": 1,
    "epochs": 1,
    "batch_size": 1,
    "files_per_delivery": 1,
}


def _is_jdbc_url(location: str) -> bool:
    return location.startswith("jdbc:")


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Settings for one run.

    Attributes:
        data: Directory of Parquet tables, or the JDBC URL of the source database.
        tables: Table name overrides, such as ``{visits = "attendance"}``. For a database source, a value can also be
            a ``SELECT`` statement.
        feature_dir: Directory of the feature table built from raw check-ins. If set, the models read their visits
            from this table.
        model_dir, model_label: Directory and label under which models are saved.
        scores: Location of the score history: a Parquet directory or a JDBC URL.
        jdbc_options: Additional JDBC options, such as ``user``.
        progress_dir: Checkpoint directory for resuming interrupted training. Use a new directory for each new
            training job; checkpoints built from different visits are rejected. If unset, every run starts from scratch.
        cutoff: Latest visit time to include. If unset, all visits are used.
        gym_labels: Gyms whose clients are scored or used for fine-tuning.
        visit_count: Number of latest visits to fetch per client. Defaults to the number the model needs.
        run_time: The ``inference_date`` of new scores. Defaults to the current local time.
        class_weights: JSON string with the weight of each class, for weighted boosting and fine-tuning.
        families, grids: Tree model families to train, and overrides for their default parameter grids.
        cross_validate: Disable to fit a single candidate without cross-validation.
        search_rows: Approximate number of training visits to randomly sample for cross-validation. Defaults to all.
            The best candidate is always refitted on the full training set.
        tree_partition_rows: Maximum rows per partition when fitting trees. Smaller partitions increase parallelism.
            Trees sample per partition, so reproducing a model requires the same value.
        fold_unit: ``visit`` preserves class proportions exactly; ``client`` keeps each client in one fold.
        parallel_fits: Maximum number of concurrent model fits. Spark ML caches a binned copy of the rows for each, so
            fewer tree fits run concurrently if executor memory is insufficient.
        anchor: Which of a client's fetched visits a tree model scores.
        pretrained: Directory containing the ``saved_network`` and ``saved_scalers`` tables. If set, the sequence
            modes load these instead of reading from the model store.
        new_network: Network layout, such as ``{cell = "lstm", units = 64}``, or ``{}`` for the default. If set,
            training starts from seeded random weights instead of loading a saved network.
        layout_grid: Values of each layout hyperparameter to combine in the grid search.
        shard_rows: Approximate number of training examples per task. By default the shard count grows with the cube
            root of the example count, with up to two million examples per shard. Affects the trained weights.
        averaging_rows: Examples processed per shard between weight averaging steps. Also affects the trained weights.
        sequence_length: Time steps per training example. Defaults to the initial network's sequence length.
        learning_rate: Adam's step size. Higher than the usual 0.001 because averaging across shards reduces noise.
        inbox: Streaming input directory. New Parquet files arrive in a subdirectory named after their table.
        stream_dir: Directory for streaming output and checkpoints.
        every: Trigger interval, such as ``5 minutes``. If unset, a stream processes the available files and stops.
        files_per_delivery: Maximum files per micro-batch. Defaults to all available files.
    """

    data: str
    tables: Mapping[str, str] = field(default_factory=dict)
    feature_dir: str | None = None
    model_dir: str
    model_label: str = "current"
    scores: str | None = None
    jdbc_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    progress_dir: str | None = None

    cutoff: datetime | None = None
    gym_labels: Sequence[str] = ()
    visit_count: int | None = None
    run_time: datetime | None = None
    class_weights: str = CLASS_WEIGHTS
    test_share: float = TEST_FRACTION
    seed: int = SEED

    first_lag: int = Lags.first
    lag_count: int = Lags.count
    families: Sequence[str] = tuple(MODEL_FAMILIES)
    grids: Mapping[str, Grid] = field(default_factory=dict)
    cross_validate: bool = True
    search_rows: int | None = None
    tree_partition_rows: int = PARTITION_ROWS
    folds: int = NUM_FOLDS
    fold_unit: str = "visit"
    parallel_fits: int = 5
    anchor: str = "latest"

    pretrained: str | None = None
    new_network: Mapping[str, Any] | None = None
    layout_grid: Grid = field(default_factory=LAYOUT_GRID.copy)
    shard_rows: int | None = ShardingConfig.shard_rows
    averaging_rows: int = ShardingConfig.leg_rows
    min_history: int = 10
    sequence_length: int | None = None
    epochs: int = 3
    batch_size: int = 32
    learning_rate: float = 0.003

    inbox: str | None = None
    stream_dir: str | None = None
    every: str | None = None
    files_per_delivery: int | None = None

    def __post_init__(self):
        for name, min_value in _MIN_VALUES.items():
            value = getattr(self, name)
            if value is not None and (not isinstance(value, int) or value < min_value):
                raise ValueError(
                    f"{name} must be a whole number of at least {min_value}, not {value!r}"
                )
        for name in ("cutoff", "run_time"):
            value = getattr(self, name)
            if value is not None and (
                not isinstance(value, datetime) or value.tzinfo is not None
            ):
                raise ValueError(
                    f"{name} must be a date and time without a zone, not {value!r}"
                )
        if isinstance(self.gym_labels, str):
            raise ValueError("gym_labels must be a list of labels")
        choices = (
            ("families", self.families or [None], MODEL_FAMILIES),
            ("tables", self.tables, TABLE_SCHEMAS),
            ("grids", self.grids, MODEL_FAMILIES),
            ("fold_unit", [self.fold_unit], FOLD_UNITS),
            ("anchor", [self.anchor], ANCHORS),
        )
        for name, selected, allowed in choices:
            if not set(selected) <= set(allowed):
                raise ValueError(
                    f"{name} must be chosen from {', '.join(allowed)}, not {getattr(self, name)!r}"
                )
        if not (self.learning_rate > 0 and 0 <= self.test_share < 1):
            raise ValueError(
                "learning_rate must be positive, and test_share at least 0 and below 1"
            )
        if self.pretrained and self.new_network is not None:
            raise ValueError("new_network and pretrained exclude each other")
        parse_class_weights(self.class_weights)

    @classmethod
    def from_file(cls, path: str, kind: str, mode: str) -> Self:
        """Load settings from TOML. Top-level values apply to all modes; a ``[<kind>.<mode>]`` table overrides them."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        sections = {name: config.pop(name, {}) for name in JOB_KINDS}
        return cls(**{**config, **sections.get(kind, {}).get(mode, {})})

    def required(self, name: str) -> Any:
        """Return a setting that the current mode requires, raising ``ValueError`` if it is unset or empty."""
        if not getattr(self, name):
            raise ValueError(f"this mode needs the setting {name}")
        return getattr(self, name)

    def fingerprint(self, *names: str) -> dict[str, Any]:
        """Return the named settings and the visit source, used to check that a checkpoint matches this run."""
        values = {name: getattr(self, name) for name in names}
        # A JDBC URL may contain a password, so only its hash is saved.
        values["data"] = self.feature_dir or self.data
        for key in values.keys() & {"data", "scores"}:
            values[key] = hashlib.sha256(values[key].encode()).hexdigest()
        return {
            name: value.isoformat() if isinstance(value, datetime) else value
            for name, value in values.items()
        }

    @property
    def lags(self) -> Lags:
        return Lags(self.first_lag, self.lag_count)

    @property
    def weights_by_class(self) -> dict[int, float]:
        return parse_class_weights(self.class_weights)

    @property
    def dealing(self) -> ShardingConfig:
        return ShardingConfig(self.seed, self.shard_rows, self.averaging_rows)

    def _database(self, spark: SparkSession, url: str) -> Database:
        return Database(spark, url, self.jdbc_options, tables=self.tables)

    def table(
        self, spark: SparkSession, name: str, schema: StructType | None = None
    ) -> DataFrame:
        if _is_jdbc_url(self.data):
            return self._database(spark, self.data).read(name, schema)
        return read_table(
            spark, self.data, self.tables.get(name, name), schema or TABLE_SCHEMAS[name]
        )

    def visits(self, spark: SparkSession) -> DataFrame:
        """Read visits up to the cutoff, excluding those without a date or client."""
        if self.feature_dir:
            return filter_to_cutoff(
                self.feature_table(spark).visits.read(), self.cutoff
            )
        if _is_jdbc_url(self.data) and self.cutoff:
            return filter_to_cutoff(
                self._database(spark, self.data).read_visits(self.cutoff), None
            )
        return filter_to_cutoff(self.table(spark, "visits"), self.cutoff)

    def labelled_visits(self, spark: SparkSession) -> DataFrame:
        """Return the labelled subset of ``visits`` for training.

        Training scans the data several times and a database may change between scans, so JDBC reads are materialized.
        """
        labelled_df = labelled_visits(self.visits(spark))
        return (
            materialize(labelled_df, "fetched-visits")
            if _is_jdbc_url(self.feature_dir or self.data)
            else labelled_df
        )

    def chosen_visits(self, spark: SparkSession) -> DataFrame:
        """Return ``visits`` filtered to the selected gyms."""
        return filter_by_gyms(
            self.visits(spark), self.table(spark, "gyms"), self.required("gym_labels")
        )

    def fetch_for_scoring(self, spark: SparkSession, count: int) -> DataFrame:
        """Fetch at least each client's latest ``count`` visits to the selected gyms. JDBC reads push the limit down."""
        if _is_jdbc_url(self.feature_dir or self.data):
            gym_ids = collect_gym_ids(
                self.table(spark, "gyms"), self.required("gym_labels")
            )
            if gym_ids is not None:
                return self._database(spark, self.data).read_latest_visits(
                    gym_ids, count, self.cutoff
                )
        return self.chosen_visits(spark)

    def latest_chosen_visits(
        self, spark: SparkSession, default_count: int
    ) -> DataFrame:
        """Return each client's latest ``visit_count`` (or ``default_count`` if unset) visits to the selected gyms."""
        count = self.visit_count or default_count
        return latest_visits(self.fetch_for_scoring(spark, count), count)

    def feature_table(self, spark: SparkSession) -> VisitFeatures:
        return VisitFeatures(spark, self.required("feature_dir"))

    def models(self, spark: SparkSession) -> ModelStore:
        return ModelStore(spark, self.model_dir, self.model_label)

    def score_history(self, spark: SparkSession) -> ScoreHistory | DatabaseScoreHistory:
        if _is_jdbc_url(self.required("scores")):
            return DatabaseScoreHistory(self._database(spark, self.scores))
        return ScoreHistory(spark, self.scores)
