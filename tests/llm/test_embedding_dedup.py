import math

import numpy as np

from habitscore.llm import queries
from habitscore.llm.embedding_dedup import IndexOptions, find_near_duplicate_vectors
from habitscore.llm.hnsw import HnswGraph
from tests.llm.brute_force import classes
from tests.llm.corpus import frame, read_sample_rows, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_expected_clusters(ids, vectors):
    left, right = np.nonzero(np.triu(units(vectors) @ units(vectors).T >= 0.9, 1))
    return classes(ids, [(ids[i], ids[j]) for i, j in zip(left, right, strict=True)])


def collect_clusters(result):
    rows = result.collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    assert len(rows) == len({row.vec_id for row in rows})
    return {row.vec_id: (row.n_links, row.component_id) for row in rows}


def test_wider_beam_improves_hnsw_recall():
    rng = np.random.default_rng(0)
    vectors = units(rng.normal(size=(3000, 48))).astype(np.float32)
    query_vectors = units(vectors[:500] + 0.03 * rng.normal(size=(500, 48))).astype(
        np.float32
    )
    graph = HnswGraph.build(vectors, degree=12, beam=40)
    assert [len(layer) for layer in graph.layers] == [3000, 250, 20, 1]
    narrow_hits, wide_hits = (
        np.equal(*graph.search(query_vectors, beam, 0.9)).sum() for beam in (2, 64)
    )
    assert narrow_hits < wide_hits and wide_hits >= 490


def test_tuned_beams_meet_target_recall_and_dense_clusters_keep_all_edges(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(2000, 32))
    noisy_copies = base_vectors[:600] + rng.uniform(0.1, 0.7, (600, 1)) * rng.normal(
        size=(600, 32)
    )
    dense_cluster = base_vectors[-1] + 0.05 * rng.normal(size=(1300, 32))
    vectors = np.vstack(
        [base_vectors, noisy_copies, dense_cluster, base_vectors[700:720]]
    )
    expected = compute_expected_clusters(range(len(vectors)), vectors)

    result = find_near_duplicate_vectors(
        frame(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA),
        options=IndexOptions(beam=1),
    )
    actual = collect_clusters(result.classes)
    for vec_id, (n_links, component_id) in expected.items():
        assert (
            actual[vec_id][0] <= n_links
            and expected[actual[vec_id][1]][1] == component_id
        )
    assert all(
        actual[vec_id] == expected[vec_id] for vec_id in range(2600, len(vectors))
    )
    assert (
        sum(actual[vec_id][0] for vec_id in range(600))
        >= 0.97 * sum(expected[vec_id][0] for vec_id in range(600))
        > 200
    )

    audits = result.audits.collect()
    assert sorted((audit.shard, audit.queried_by) for audit in audits) == [
        (a, b) for a in range(3) for b in range(3)
    ]
    assert all(
        audit.beam > 1 and audit.found_links >= 0.95 * audit.true_links
        for audit in audits
    )
    assert any(audit.beam < 512 for audit in audits)


def test_handles_edge_case_embeddings(spark):
    rows = [
        (1, [1.0, 0, 0, 0]),
        (2, [9.0, 3, 3, 1]),
        (3, [9.0, 3, 3, 1.001]),
        (4, [1e300, 0, 0, 0]),
        (5, [1.0, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [0.0] * 4,
        [1.0, None, 0, 0],
        [math.nan, 1, 0, 0],
        [math.inf, 0, 0, 0],
    ]
    rows += [
        *enumerate(invalid_vectors, 10),
        (5, [1.0, 0]),
        (5, None),
        (6, [1.0, 0]),
        (None, [1.0, 0]),
        (7, [-1.0, 0, 0, 0]),
    ]
    embeddings = with_conflicting_columns(
        frame(spark, rows, EMBEDDINGS_SCHEMA), "id", "vector", "shard", "kept"
    )
    clustered = {1: (2, 1), 2: (3, 1), 3: (1, 1), 4: (2, 1), 5: (1, 5), 6: (1, 5)}
    singletons = {vec_id: (0, vec_id) for vec_id in [7, *range(10, 17)]}
    assert (
        collect_clusters(find_near_duplicate_vectors(embeddings).classes)
        == clustered | singletons
    )


def test_handles_empty_input(spark):
    result = find_near_duplicate_vectors(frame(spark, [], EMBEDDINGS_SCHEMA))
    assert result.classes.collect() == result.audits.collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    ids, vectors = zip(
        *read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding"), strict=True
    )
    assert collect_clusters(
        queries.embedding_near_dedup(spark, sample_dir)
    ) == compute_expected_clusters(ids, np.array(vectors))
