import pytest

from habitscore.llm import queries, queries_sql
from habitscore.llm.substrings import remove_repeated_words, find_repeated_windows
from tests.llm.brute_force import (
    WORD_PATTERN,
    positions_to_intervals,
    find_duplicate_positions,
)
from tests.llm.corpus import (
    assert_rows_preserved,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.llm.duck import query_corpus
from tests.support.compare import assert_same_rows, get_executed_plan


@pytest.mark.parametrize("width", [13, 2])
def test_removes_only_words_in_duplicate_windows_from_edge_case_rows(odd_docs, width):
    docs_df = with_conflicting_columns(
        odd_docs, "_id", "_hashes", "_fields", "hash", "N_WORDS"
    )
    result = remove_repeated_words(docs_df, width).collect()
    expected = find_duplicate_positions(
        make_edge_case_documents(),
        lambda text: tuple(WORD_PATTERN.findall(text)),
        width,
    )
    assert_rows_preserved(
        result, make_edge_case_documents(), "_id", "_hashes", "_fields", "hash"
    )
    for row in result:
        words, removed = (
            WORD_PATTERN.findall(row.text or ""),
            expected[row.doc_id, row.text],
        )
        assert (row.n_words, row.n_removed, row.removed) == (
            len(words),
            len(removed),
            positions_to_intervals(removed),
        )
        assert WORD_PATTERN.findall(row.kept_text) == [
            word for position, word in enumerate(words) if position not in removed
        ]
        assert removed or row.kept_text == (row.text or "")


def test_handles_empty_input_and_null_text(no_docs, odd_docs):
    assert remove_repeated_words(no_docs).collect() == []
    assert [
        row.kept_text
        for row in remove_repeated_words(odd_docs.filter("text IS NULL")).collect()
    ] == ["", ""]


def test_find_repeated_windows_adds_exactly_two_shuffles(odd_docs):
    assert (
        get_executed_plan(find_repeated_windows(odd_docs, 13)).count("Exchange")
        == get_executed_plan(odd_docs).count("Exchange") + 2
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = query_corpus(sample_dir, queries_sql.SUBSTRING_DEDUP_SQL)
    assert_same_rows(queries.substring_dedup(spark, sample_dir), expected)
