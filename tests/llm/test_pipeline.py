"""The insult and the credential in this module are synthetic test data."""

import pytest

import corpus_pipeline
from habitscore.llm.byte_pairs import read_ranks
from habitscore.llm.queries import RANK_FILE, vocabulary_file
from tests.llm.corpus import (
    make_edited_text,
    frame,
    make_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOCS = {doc_id: make_text(doc_id, 40) for doc_id in range(300)} | {
    600: None,
    601: "",
    602: make_text("long", 20_000),
}
TOXIC_DOCS = {
    doc_id: f"{make_text(doc_id, 20)} snivelpox {make_text(-doc_id - 1000, 10)}"
    for doc_id in range(300, 360)
}
DUPLICATE_DOCS = {
    400: make_edited_text("near", 200),
    401: make_edited_text("near", 200),
    402: make_edited_text("near", 200, 9),
}
CONTAMINATED_DOCS = {500: f"{make_text(500, 30)} {make_text('exam', 12)}"}
DOCS_WITH_SECRETS = {501: f"{make_text(501, 30)} password=m4deUp9rTests"}


def write_tables(spark, data_dir, texts):
    docs = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in texts
    ]
    with_conflicting_columns(
        frame(spark, docs, SCHEMA), "_id", "secrets"
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(50, 350)]
    frame(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    frame(
        spark, [(1, make_text("exam", 30))], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture
def stage_results(monkeypatch):
    """Capture the materialized output of each stage in the next pipeline run."""
    results = {}
    original_stored = corpus_pipeline.stored
    monkeypatch.setattr(
        corpus_pipeline,
        "stored",
        lambda df, name: results.setdefault(name, original_stored(df, name)),
    )
    return results


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(
    spark, tmp_path, stage_results
):
    texts = (
        CLEAN_DOCS
        | TOXIC_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | DOCS_WITH_SECRETS
        | {None: make_text("nameless", 30)}
    )
    data_dir = write_tables(spark, tmp_path, [*texts.items(), (1, texts[1])])
    result = corpus_pipeline.run(spark, data_dir).collect()

    remaining_ids = set(texts)
    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    dropped_by_stage = {
        "toxicity": TOXIC_DOCS,
        "near_duplicates": [401, 402],
        "decontamination": CONTAMINATED_DOCS,
        "secrets": [],
    }
    for stage, dropped_ids in dropped_by_stage.items():
        remaining_ids -= set(dropped_ids)
        assert {
            row.doc_id for row in stage_results[stage].collect()
        } == remaining_ids, stage
        assert stage_results[stage].dtypes == input_dtypes, stage

    texts[501] = texts[501].replace("m4deUp9rTests", "<SECRET>")
    tokens_by_rank = {
        rank: token for token, rank in read_ranks(vocabulary_file(RANK_FILE)).items()
    }
    assert len(result) == len(remaining_ids)
    for row in result:
        decoded = b"".join(tokens_by_rank[rank] for rank in row.token_ids).decode()
        assert (decoded, row.n_chars, row.n_tokens) == (
            texts[row.doc_id] or "",
            len(decoded),
            len(row.token_ids),
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
