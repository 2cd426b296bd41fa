"""Tests that approximate distinct counts and quantiles stay within their error bounds."""

import numpy as np
import pytest

from habitscore.operators.profiles import active_clients
from habitscore.plans import profiles
from habitscore.plans.common_sql import STEP_VALUES
from tests.support.compare import sql

EXACT_CLIENT_COUNTS_SQL = """
    WITH taken AS (
        SELECT gym_id, date_trunc('month', visit_date)::DATE AS month_start, client_id FROM visits
        WHERE gym_id IS NOT NULL AND visit_date IS NOT NULL AND client_id IS NOT NULL
    )
    SELECT gym_id, month_start, count(*) AS visits, count(DISTINCT client_id) AS clients, (
        SELECT count(DISTINCT client_id) FROM taken earlier
        WHERE earlier.gym_id = taken.gym_id AND earlier.month_start <= taken.month_start
    ) AS clients_so_far
    FROM taken GROUP BY gym_id, month_start ORDER BY gym_id, month_start"""


@pytest.fixture(params=["odd_dir", "sample_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_client_counts_are_within_tolerance(spark, folder):
    exact = sql(folder, EXACT_CLIENT_COUNTS_SQL).to_pandas()
    actual = (
        profiles.approx_active_clients(spark, folder)
        .orderBy("gym_id", "month_start")
        .toArrow()
        .to_pandas()
    )
    assert actual[["gym_id", "month_start", "visits"]].equals(
        exact[["gym_id", "month_start", "visits"]]
    )
    for name in ("clients", "clients_so_far"):
        assert (
            abs(actual[name] - exact[name]) <= np.maximum(0.05 * exact[name], 2)
        ).all()


def test_approx_client_counts_are_within_tolerance_at_high_cardinality(spark):
    visits = spark.range(300_000).selectExpr(
        "id % 200000 AS client_id",
        "1L AS gym_id",
        "make_timestamp_ntz(2023, 1 + id div 150000, 1, 0, 0, 0) AS visit_date",
    )
    monthly_counts = active_clients(visits).orderBy("month_start").toArrow().to_pydict()
    assert monthly_counts["clients"] == pytest.approx([150_000, 150_000], rel=0.05)
    assert monthly_counts["clients_so_far"] == pytest.approx(
        [150_000, 200_000], rel=0.05
    )


def test_approx_quantiles_are_within_rank_error_bounds(spark, folder):
    observed = sql(
        folder,
        f"FROM ({STEP_VALUES}) WHERE value IS NOT NULL AND category_id IN (0, 1, 2)",
    ).to_pandas()
    groups = dict(list(observed.groupby(["category_id", "feature"]).value))
    actual = (
        profiles.approx_feature_quantiles(spark, folder)
        .orderBy("percentile")
        .toArrow()
        .to_pandas()
    )
    assert len(actual) == 5 * len(groups)
    for key, estimates in actual.groupby(["category_id", "feature"]):
        values = groups[key]
        assert estimates.estimate.is_monotonic_increasing
        for row in estimates.itertuples():
            assert row.observed == len(values) and (values == row.estimate).any()
            assert (values < row.estimate).sum() <= (
                row.percentile / 100 + 0.001
            ) * len(values) + 1
            assert (values <= row.estimate).sum() >= (
                row.percentile / 100 - 0.001
            ) * len(values) - 1
