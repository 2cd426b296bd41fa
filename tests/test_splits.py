"""Tests for the invariants of randomized split, fold and batch assignment."""

import math
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st

from habitscore.jobs.intake import write_split
from habitscore.operators.splits import (
    client_folds,
    holdout_quotas,
    stable_split,
    stratified_split,
    visit_fold,
    with_batches,
    with_visit_folds,
)
from habitscore.plans import splits
from habitscore.plans.common_sql import LONG_HISTORIES, TRAINING_VISITS
from habitscore.plans.defaults import training_visits
from tests.support.compare import assert_same_rows, get_executed_plan, sql

pytestmark = pytest.mark.usefixtures("small_pieces")

STRATA_SQL = f"""
    SELECT client_id, last(category_id ORDER BY visit_date, visit_id) AS stratum, count(*) AS visits
    FROM ({TRAINING_VISITS}) GROUP BY client_id"""


def make_single_visit_clients(spark, count):
    return spark.range(count).selectExpr(
        "id AS visit_id",
        "id AS client_id",
        "TIMESTAMP_NTZ '2023-01-01' AS visit_date",
        "int(least(id % 5, 2)) AS category_id",
    )


def test_quotas_sum_to_holdout_size_and_are_within_one_of_proportional_share():
    @given(st.dictionaries(st.integers(0, 2), st.integers(1, 10**12)))
    def check_quotas(sizes):
        quotas = holdout_quotas(sizes, 0.2)
        holdout_size = -(-sum(sizes.values()) // 5)
        assert sum(quotas.values()) == holdout_size
        assert all(
            0 <= quotas[stratum] - size * holdout_size // sum(sizes.values()) <= 1
            for stratum, size in sizes.items()
        )

    check_quotas()


def test_quotas_round_by_largest_remainder_then_lowest_stratum():
    assert holdout_quotas({0: 8, 1: 3, 2: 4}, 0.2) == {0: 2, 1: 0, 2: 1}
    assert holdout_quotas({2: 2, 1: 2}, 0.2) == {1: 1, 2: 0}


def test_each_stratum_gets_exactly_its_quota(spark, odd_dir):
    split = splits.stratified_client_split(spark, odd_dir)
    assert_same_rows(
        split.select("client_id", "stratum", "visits"), sql(odd_dir, STRATA_SQL)
    )
    clients = split.toPandas()
    quotas = holdout_quotas(clients.stratum.value_counts().to_dict(), 0.2)
    assert clients[clients.side == "test"].stratum.value_counts().to_dict() == quotas
    assert (clients.stratum_test_clients == clients.stratum.map(quotas)).all()


def test_train_and_test_sets_have_disjoint_clients_and_cover_all_visits(
    spark, odd_dir, tmp_path
):
    visits = training_visits(spark, odd_dir)
    clients = stratified_split(visits)
    train_df, test_df = write_split(visits, clients, str(tmp_path))
    assert_same_rows(train_df.unionByName(test_df), visits)
    assert_same_rows(
        test_df.select("client_id").distinct(),
        clients.where("side = 'test'").select("client_id"),
    )
    assert train_df.join(test_df, "client_id", "left_semi").isEmpty()


def test_holdout_clients_span_id_range_and_depend_on_seed(spark):
    test_ids, reseeded_test_ids = (
        set(
            stratified_split(make_single_visit_clients(spark, 3000), seed=seed)
            .where("side = 'test'")
            .toPandas()
            .client_id
        )
        for seed in (2022, 1)
    )
    assert len(test_ids) == 600
    assert 240 < sum(client_id < 1500 for client_id in test_ids) < 360
    assert len(test_ids & reseeded_test_ids) < 200


def test_client_folds_differ_by_at_most_one_client(spark, odd_dir):
    folds = splits.stratified_client_folds(spark, odd_dir)
    assert_same_rows(
        folds.select("client_id", "stratum", "visits"), sql(odd_dir, STRATA_SQL)
    )
    for _, stratum in folds.toPandas().groupby("stratum"):
        fold_sizes = [(stratum.fold == fold).sum() for fold in range(5)]
        assert max(fold_sizes) - min(fold_sizes) <= 1
        assert set(stratum.stratum_clients) == {sum(fold_sizes)}


@pytest.mark.parametrize("taken", ["true", "visit_id < -20", "false"])
def test_assigns_visit_folds_without_shuffle(spark, odd_dir, taken):
    visits = training_visits(spark, odd_dir).where(taken)
    visits_with_folds = visits.withColumn("fold", visit_fold(visits))
    assert_same_rows(visits_with_folds, with_visit_folds(visits).drop("class_rank"))
    assert "Exchange" not in get_executed_plan(visits_with_folds)


def test_fold_boundaries_support_extreme_dates(spark):
    visits = spark.range(10).selectExpr(
        "id AS visit_id",
        "1L AS client_id",
        "make_timestamp_ntz(int(id * 5000 - 15000), 1, 1, 0, 0, 0.000001) AS visit_date",
        "0 AS category_id",
    )
    assert [row[0] for row in visits.select(visit_fold(visits)).collect()] == [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
    ]


@pytest.mark.parametrize(
    "assign",
    [
        stratified_split,
        client_folds,
        stable_split,
        partial(with_batches, batch_size=32),
    ],
)
def test_assignment_is_independent_of_row_order_and_partitioning(
    spark, configure, assign
):
    visits = make_single_visit_clients(spark, 1000)
    expected = assign(visits).toArrow()
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(
        assign(visits.repartition(5).sortWithinPartitions("visit_id", ascending=False)),
        expected,
    )


def test_stable_split_preserves_assignments_when_data_changes(spark, odd_dir):
    assert_same_rows(
        splits.approx_stable_split(spark, odd_dir).drop("side"),
        sql(odd_dir, STRATA_SQL),
    )
    original_split = stable_split(make_single_visit_clients(spark, 1000))
    updated_split = stable_split(
        make_single_visit_clients(spark, 5000).replace(
            {0: 2, 2: 1}, subset="category_id"
        )
    )
    assert_same_rows(
        updated_split.where("client_id < 1000").select("client_id", "side"),
        original_split.select("client_id", "side"),
    )
    for _, stratum in updated_split.toPandas().groupby("stratum"):
        assert abs(
            (stratum.side == "test").sum() - len(stratum) / 5
        ) <= 1 + 1.6 * math.sqrt(len(stratum))


def test_batches_are_filled_in_visit_order_then_permuted(spark, odd_dir):
    batched_visits = splits.assign_batches(spark, odd_dir).toArrow()
    expected_sql = f"""
        SELECT visit_id, client_id, n // 32 AS batch, (n % 32)::INTEGER AS slot FROM (
            SELECT *, row_number() OVER (ORDER BY client_id, visit_date, visit_id) - 1 AS n FROM ({LONG_HISTORIES})
        )"""
    assert_same_rows(batched_visits.drop_columns("turn"), sql(odd_dir, expected_sql))
    batch_order = (
        batched_visits.to_pandas()[["batch", "turn"]]
        .drop_duplicates()
        .sort_values("batch")
    )
    assert sorted(batch_order.turn) == list(batch_order.batch) != list(batch_order.turn)
