import numpy as np
import pyarrow as pa
import pytest

from habitscore.llm import decontamination, queries, queries_sql
from habitscore.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    drop_contaminated,
    find_contamination,
)
from habitscore.llm.words import WordBatch
from tests.llm.brute_force import find_benchmark_matches, positions_to_intervals
from tests.llm.corpus import (
    assert_rows_preserved,
    frame,
    make_edge_case_documents,
    make_text,
    with_conflicting_columns,
    make_words,
)
from tests.llm.duck import query_corpus
from tests.support.compare import assert_same_rows, get_executed_plan

BENCHMARK_ITEMS = [
    (9, make_text("common", 14).replace(" ", ", ").replace("k", "K")),
    (10, make_text("common", 10)),
    (10, " ".join(make_words("long", 12_000)[-12:])),
    (11, "TWO-words!"),
    (12, make_text("echo", 9) + " differs"),
    (None, make_text("other", 11)),
    (13, None),
    (14, "?!"),
]


@pytest.fixture(scope="module")
def items(spark):
    return frame(
        spark, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1], "item_id long, text string"
    )


@pytest.mark.parametrize(
    "max_bytes", [MAX_BROADCAST_BYTES, 500], ids=["one broadcast", "sliced"]
)
def test_find_contamination_matches_brute_force_on_edge_cases(
    odd_docs, items, max_bytes
):
    docs = with_conflicting_columns(odd_docs, "_known", "_scan", "item_id", "hits")
    result = find_contamination(docs, items, max_broadcast_bytes=max_bytes).collect()
    assert_rows_preserved(
        result, make_edge_case_documents(), "_known", "_scan", "item_id"
    )
    for row in result:
        n_words, positions, item_ids = find_benchmark_matches(row.text, BENCHMARK_ITEMS)
        assert (row.n_words, row.n_hit, row.hits, row.item_ids) == (
            n_words,
            len(positions),
            positions_to_intervals(positions),
            item_ids,
        )
        assert find_benchmark_matches(row.clean_text, BENCHMARK_ITEMS)[:2] == (
            n_words - len(positions),
            set(),
        )
        assert positions or row.clean_text == (row.text or "")


def test_drop_contaminated_preserves_clean_rows_without_shuffle(odd_docs, items):
    clean_df = drop_contaminated(with_conflicting_columns(odd_docs, "n_hit"), items)
    expected = [
        row
        for row in make_edge_case_documents()
        if not find_benchmark_matches(row[1], BENCHMARK_ITEMS)[1]
    ]
    assert_rows_preserved(clean_df.collect(), expected, "n_hit")
    assert get_executed_plan(clean_df).count("Exchange") == get_executed_plan(
        odd_docs
    ).count("Exchange")


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        WordBatch, "hashes", lambda self: np.ones(len(self.codes), np.uint64)
    )
    entries = pa.table(
        decontamination._extract_item_ngrams(
            pa.record_batch({"item_id": ["1"], "text": [b"red fox"]}), 10
        )
    )
    ngrams = decontamination._NgramSet(
        entries.append_column("item_ids", pa.array([["1"]]))
    )
    no_hits = pa.nulls(2, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))
    assert ngrams.scan(pa.array([b"a red fox", b"a red hen"]), no_hits).field(
        "n_hit"
    ).to_pylist() == [2, 0]


def test_handles_empty_input(odd_docs, no_docs, items):
    assert find_contamination(no_docs, items).collect() == []
    assert drop_contaminated(odd_docs, items.limit(0)).count() == len(
        make_edge_case_documents()
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = query_corpus(sample_dir, queries_sql.BENCHMARK_DECONTAMINATION_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_decontamination(spark, sample_dir), expected)
