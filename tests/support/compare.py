"""Helpers for comparing results with each other and with DuckDB."""

import duckdb
import numpy as np
import pyarrow as pa

from habitscore.schema import TABLE_SCHEMAS


def sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name, schema in TABLE_SCHEMAS.items():
            conn.execute(
                f"CREATE VIEW {name} AS SELECT {', '.join(schema.names)} FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(conn.sql(query))


def _is_float(field):
    return pa.types.is_floating(field.type)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that column names, types and rows match, ignoring row order. Null and NaN are treated as distinct."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending") for field in sorted(actual.schema, key=_is_float)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if _is_float(field):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=tolerance,
                atol=tolerance,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), field.name


def mean_recall(labels, predictions):
    """Return the macro-averaged recall over the three classes."""
    labels, predictions = np.asarray(labels), np.asarray(predictions)
    return np.mean(
        [(predictions[labels == label] == label).mean() for label in range(3)]
    )


def macro_f1(labels, predictions):
    labels, predictions = np.asarray(labels), np.asarray(predictions)
    class_masks = [
        (labels == label, predictions == label) for label in {*labels, *predictions}
    ]
    return np.mean(
        [
            2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum())
            for y_true, y_pred in class_masks
        ]
    )


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
