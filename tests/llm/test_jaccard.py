import random

import pytest

from habitscore.llm import queries
from habitscore.llm.components import connected_components
from habitscore.llm.frames import salted_join
from habitscore.llm.jaccard import (
    PART_NGRAMS,
    LshBanding,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm.brute_force import classes, cluster_by_jaccard
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_rows_preserved,
    frame,
    make_edge_case_documents,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)


def collect_clusters(result):
    rows = result.collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: (row.n_links, row.class_id) for row in rows}


@pytest.fixture(scope="module")
def odd_texts(odd_docs):
    """Map each non-null document id to its text, resolving duplicate ids by the smallest text hash."""
    rows = (
        odd_docs.filter("doc_id IS NOT NULL")
        .selectExpr("xxhash64(binary(text)) AS hash", "doc_id", "text")
        .collect()
    )
    return {row.doc_id: row.text for row in sorted(rows, key=lambda row: -row.hash)}


@pytest.mark.parametrize("threshold, recall", [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9)])
def test_lsh_banding_meets_target_recall_with_max_rows_per_band(threshold, recall):
    banding = LshBanding.for_recall(threshold, recall, 128)
    assert banding.bands * banding.rows <= 128
    assert (
        banding.recall(threshold)
        >= recall
        > LshBanding(banding.bands - 1, banding.rows).recall(threshold)
    )
    assert (
        LshBanding(128 // (banding.rows + 1), banding.rows + 1).recall(threshold)
        < recall
    )


@pytest.mark.parametrize(
    "part_ngrams", [PART_NGRAMS, 1000], ids=["whole cells", "tiled"]
)
def test_jaccard_join_matches_brute_force_on_edge_cases(
    odd_docs, odd_texts, part_ngrams
):
    result = jaccard_join(
        with_conflicting_columns(odd_docs, "node", "digest", "text_hash"),
        part_ngrams=part_ngrams,
    )
    assert collect_clusters(result) == cluster_by_jaccard(odd_texts)


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (3 * n + offset, make_text(n, size), None)
        for n in range(40)
        for offset, size in enumerate([104, 84 - n % 2])
    ]
    actual = collect_clusters(jaccard_join(frame(spark, rows, DOCUMENTS_SCHEMA)))
    assert [actual[3 * n][0] for n in range(40)] == [1, 0] * 20


def test_drop_near_duplicates_keeps_one_row_per_cluster(odd_docs, odd_texts):
    result = drop_near_duplicates(
        with_conflicting_columns(odd_docs, "_id", "_place", "kept")
    ).collect()
    representative_ids = {
        class_id for _, class_id in cluster_by_jaccard(odd_texts).values()
    }
    assert sorted(row.doc_id for row in result if row.doc_id is not None) == sorted(
        representative_ids
    )
    assert {tuple(row[:3]) for row in result} <= set(make_edge_case_documents())
    null_id_rows = [row for row in make_edge_case_documents() if row[0] is None]
    assert_rows_preserved(
        [row for row in result if row.doc_id is None],
        null_id_rows,
        "_id",
        "_place",
        "kept",
    )


def test_handles_empty_input_and_null_text(no_docs, odd_docs):
    assert jaccard_join(no_docs).collect() == []
    assert collect_clusters(jaccard_join(odd_docs.filter("text IS NULL"))) == {
        400: (0, 400),
        401: (0, 401),
    }


def test_connected_components_handles_long_paths_and_stars_with_max_id_hub(spark):
    shuffled_nodes = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(range(63), range(1, 64)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((999, leaf) for leaf in range(200, 300)),
    ]
    edges_df = frame(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    expected = classes({node for edge in edges for node in edge}, edges)
    assert sorted(connected_components(edges_df).collect()) == sorted(
        (node, root) for node, (_, root) in expected.items() if node != root
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(8000).selectExpr("id", "id div 9000 AS key")
    joined_df = salted_join(skewed_df, spark.range(3).toDF("key"), "key", "id")
    partition_sizes = [
        row[1]
        for row in joined_df.selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2500


def test_query_matches_brute_force(spark, sample_dir):
    expected = cluster_by_jaccard(
        dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    )
    assert collect_clusters(queries.ngram_jaccard_join(spark, sample_dir)) == expected
