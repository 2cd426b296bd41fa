"""The insults and their misspellings in this module are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from habitscore.llm import queries
from habitscore.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    train_toxicity,
    sample_training_data,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_rows_preserved,
    frame,
    make_edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
    make_words,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grumblewort", "snivelpox", "dratfiend"]
MISSPELLINGS = ["grumbl3wort", "SNIVELPOXX", "dratfiendish", "grumblewrot"]


def make_text_with_terms(seed, terms):
    words = make_words(seed, 20 + seed % 60)
    rng = random.Random(seed)
    for _ in range(len(words) // 20 if terms else 0):
        words.insert(rng.randrange(len(words)), rng.choice(terms))
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    docs = [
        (doc_id, make_text_with_terms(doc_id, INSULTS if doc_id % 7 == 0 else []), None)
        for doc_id in range(700)
    ]
    labels = [(doc_id, int(doc_id % 7 == 0)) for doc_id in range(700)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 5),
        (7, 0),
        (3, 0),
        (700, 0),
        (9999, 1),
    ]
    return frame(spark, [*docs, docs[0], (700, None, None)], DOCUMENTS_SCHEMA), frame(
        spark, labels + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(*examples)


@pytest.mark.parametrize(
    "planted, least, most", [([], 0, 2), (INSULTS, 98, 100), (MISSPELLINGS, 85, 100)]
)
def test_drops_unseen_documents_with_insults_or_misspelled_insults(
    spark, model, planted, least, most
):
    docs_df = frame(
        spark,
        [
            (doc_id, make_text_with_terms(doc_id, planted), None)
            for doc_id in range(1000, 1100)
        ],
        DOCUMENTS_SCHEMA,
    )
    assert least <= 100 - drop_toxic(docs_df, model).count() <= most


def test_edge_case_scores_depend_only_on_text(odd_docs, model):
    result = score_toxicity(
        with_conflicting_columns(odd_docs, "toxic", "toxicity"), model
    ).collect()
    assert_rows_preserved(result, make_edge_case_documents(), "toxic")
    scores = {row.text or "": row.toxicity for row in result}
    assert all(0 <= row.toxicity == scores[row.text or ""] <= 1 for row in result)
    assert scores[""] < 0.1


def test_training_sample_respects_limits_and_ignores_row_order(examples):
    docs_df, labels_df = examples
    full_sample = {
        row.doc_id: row.toxic
        for row in sample_training_data(docs_df, labels_df, 10**4, 10**7, 0).collect()
    }
    assert full_sample == {doc_id: int(doc_id % 7 == 0) for doc_id in range(700)} | {
        700: 0
    }
    capped_sample = sorted(
        sample_training_data(docs_df, labels_df, 40, 10**7, 0).collect()
    )
    assert sorted(row.toxic for row in capped_sample) == [0] * 20 + [1] * 20
    assert (
        sorted(
            sample_training_data(
                docs_df.repartition(5), labels_df.orderBy("toxic"), 40, 10**7, 0
            ).collect()
        )
        == capped_sample
    )
    assert (
        3000
        < sum(
            len(row.text)
            for row in sample_training_data(
                docs_df, labels_df, 10**4, 5000, 0
            ).collect()
        )
        <= 5000
    )


def test_handles_empty_training_and_scoring_input(odd_docs, no_docs, examples):
    untrained_model = train_toxicity(no_docs, examples[1])
    assert score_toxicity(no_docs, untrained_model).collect() == []
    assert drop_toxic(odd_docs, untrained_model).count() == len(
        make_edge_case_documents()
    )
    assert drop_toxic(odd_docs.filter("text IS NULL"), untrained_model).count() == 2


def test_query_ranks_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "toxic"))
    result = sorted(queries.toxicity_scores(spark, sample_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in result
    )
    assert all(row.predicted == (row.score >= 0.5) for row in result)
    held_out_scores = {row.doc_id: row.score for row in result if row.held_out}
    clean_scores, toxic_scores = (
        [
            score
            for doc_id, score in held_out_scores.items()
            if labels.get(doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.greater.outer(toxic_scores, clean_scores).mean() > 0.85

    flipped_labels = [
        label ^ (doc_id in held_out_scores) for doc_id, label in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == result
