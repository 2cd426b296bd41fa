"""NumPy reference implementation of the saved network, evaluated on examples built with DuckDB."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from habitscore.plans.common_sql import SELECTED_GYM_VISITS, TUNING_VISITS, latest
from habitscore.plans.sequence_inputs_sql import (
    client_steps_sql,
    scaled_features_sql,
    visit_steps_sql,
)
from habitscore.schema import PROBABILITIES
from tests.support.compare import mean_recall, sql

CLASS_WEIGHTS = np.array([1.0, 5.0, 20.0])


def load_tensors(data_dir):
    rows = sql(data_dir, "FROM saved_network").to_pylist()
    return {row["tensor"]: np.reshape(row["weights"], row["shape"]) for row in rows}


def _sigmoid(x):
    is_negative = x.real < 0
    exp_neg_abs = np.exp(np.where(is_negative, x, -x))
    return np.where(is_negative, exp_neg_abs, 1) / (1 + exp_neg_abs)


def compute_hidden_activations(tensors, static, steps):
    """Compute the input to the output layer. Supports complex weights for exact complex-step derivatives."""
    h = np.zeros((len(steps), len(tensors["gru_recurrent_kernel"])))
    for x in steps.swapaxes(0, 1):
        x_z, x_r, x_h = np.hsplit(x @ tensors["gru_kernel"] + tensors["gru_bias"][0], 3)
        recurrent_z, recurrent_r, recurrent_h = np.hsplit(
            h @ tensors["gru_recurrent_kernel"] + tensors["gru_bias"][1], 3
        )
        z = _sigmoid(x_z + recurrent_z)
        r = _sigmoid(x_r + recurrent_r)
        h = z * h + (1 - z) * np.tanh(x_h + r * recurrent_h)
    dense = static @ tensors["static_kernel"] + tensors["static_bias"]
    return np.hstack([h, np.where(dense.real < 0, 0.05 * dense, dense)])


@dataclass
class Examples:
    rows: pd.DataFrame
    static: np.ndarray
    steps: np.ndarray

    @property
    def labels(self):
        return self.rows["category_id"].to_numpy(int)

    def log_probabilities(self, tensors):
        logits = (
            compute_hidden_activations(tensors, self.static, self.steps)
            @ tensors["output_kernel"]
            + tensors["output_bias"]
        )
        logits = logits - logits.real.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def probabilities(self, tensors):
        return np.exp(self.log_probabilities(tensors))

    def loss(self, tensors, class_weights=CLASS_WEIGHTS):
        label_log_probs = self.log_probabilities(tensors)[
            np.arange(len(self.labels)), self.labels
        ]
        return -(class_weights[self.labels] * label_log_probs).mean()

    def accuracy(self, tensors):
        return (self.log_probabilities(tensors).argmax(axis=1) == self.labels).mean()


def _build_examples(data_dir, steps_sql, key_col, scalers_sql="FROM saved_scalers"):
    scalers = sql(data_dir, f"FROM ({scalers_sql}) ORDER BY slot").to_pandas()
    step_cols, static_cols = (
        list(scalers.feature[scalers.scaler == scaler]) for scaler in ("step", "static")
    )
    query = f"WITH scalers AS ({scalers_sql}) SELECT * REPLACE ({scaled_features_sql('scalers')}) FROM ({steps_sql})"
    rows = sql(data_dir, f"{query} ORDER BY {key_col}, step").to_pandas()
    first_steps = rows[rows.step == 0].reset_index(drop=True)
    return Examples(
        first_steps,
        first_steps[static_cols].to_numpy(),
        rows[step_cols].to_numpy().reshape(len(first_steps), 4, len(step_cols)),
    )


def build_visit_examples(
    data_dir, visits_sql="FROM visits", scalers_sql="FROM saved_scalers"
):
    return _build_examples(
        data_dir, visit_steps_sql(visits_sql), "visit_id", scalers_sql
    )


def build_client_examples(data_dir, visits_sql=SELECTED_GYM_VISITS):
    return _build_examples(data_dir, client_steps_sql(visits_sql), "client_id")


def build_fine_tuning_examples(data_dir, visits_sql=TUNING_VISITS):
    return _build_examples(
        data_dir,
        f"FROM ({client_steps_sql(visits_sql)}) WHERE category_id IN (0, 1, 2)",
        "client_id",
    )


def assert_scores(scores, examples, tensors, key_col="client_id"):
    """Assert that a pandas DataFrame of scores has one row per example and matches the reference probabilities."""
    scores = scores.sort_values(key_col)
    assert list(scores[key_col]) == list(examples.rows[key_col])
    np.testing.assert_allclose(
        scores[list(PROBABILITIES)], examples.probabilities(tensors), atol=1e-9
    )
    if "last_visit" in scores:
        assert list(scores.last_visit) == list(examples.rows.last_visit)


def compute_recall_from_scores(data_dir, scores):
    """Compute mean recall of the argmax predictions against the label of each client's latest visit to the selected gyms."""
    labels = sql(
        data_dir,
        f"SELECT client_id, category_id FROM ({latest(SELECTED_GYM_VISITS, 1)})",
    ).to_pandas()
    assert sorted(scores.client_id) == sorted(labels.client_id)
    labelled_scores = scores.merge(labels)
    probabilities = labelled_scores[list(PROBABILITIES)].to_numpy()
    assert probabilities.min() >= 0
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    return mean_recall(labelled_scores.category_id, probabilities.argmax(axis=1))
