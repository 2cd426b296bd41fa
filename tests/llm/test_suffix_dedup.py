import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from habitscore.llm import queries, suffix_dedup
from habitscore.llm.packets import build_packets
from habitscore.llm.suffix_array import permuted_lcp_array, suffix_array
from habitscore.llm.suffix_dedup import _resolve_partition_keys, remove_repeated_bytes
from tests.llm.brute_force import (
    positions_to_intervals,
    find_duplicate_positions,
    sha256,
)
from tests.llm.corpus import (
    assert_rows_preserved,
    make_edge_case_documents,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)


def assert_suffix_and_lcp_arrays(data):
    symbols = np.frombuffer(data, np.uint8)
    suffix_offsets = suffix_array(symbols)
    assert suffix_offsets.tolist() == sorted(
        range(len(data)), key=lambda offset: data[offset:]
    )
    adjacent_pairs = zip([len(data), *suffix_offsets], suffix_offsets, strict=False)
    expected_lcp = [
        len(os.path.commonprefix([data[prev_offset:], data[offset:]]))
        for prev_offset, offset in adjacent_pairs
    ]
    assert (
        permuted_lcp_array(symbols, suffix_offsets)[suffix_offsets].tolist()
        == expected_lcp
    )


def without(data, removed_offsets):
    return bytes(
        byte for offset, byte in enumerate(data) if offset not in removed_offsets
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=150).map(bytes),
    st.integers(1, 4),
)
def test_suffix_and_lcp_arrays_match_brute_force_on_short_strings(data, repeats):
    assert_suffix_and_lcp_arrays(data * repeats)


@pytest.mark.parametrize(
    "data",
    [
        b"z" * 1500,
        b"ab" * 700,
        make_text(1, 3000).encode(),
        bytes(random.Random(1).choices(b"ab", k=20_000)),
    ],
    ids=["run", "period", "prose", "binary"],
)
def test_suffix_and_lcp_arrays_match_brute_force_on_long_strings(data):
    assert_suffix_and_lcp_arrays(data)


@pytest.mark.parametrize(
    "options",
    [{}, {"length": 20, "anchor_length": 6, "shard_bytes": 2000}],
    ids=["whole", "split"],
)
def test_removes_only_duplicate_substring_bytes_from_edge_case_rows(odd_docs, options):
    docs_df = with_conflicting_columns(
        odd_docs, "_spans", "_row_key", "text_hash", "n_bytes"
    )
    result = remove_repeated_bytes(docs_df, **options).collect()
    expected = find_duplicate_positions(
        make_edge_case_documents(), str.encode, options.get("length", 50)
    )
    assert_rows_preserved(
        result, make_edge_case_documents(), "_spans", "_row_key", "text_hash"
    )
    for row in result:
        data = (row.text or "").encode()
        removed = expected[row.doc_id, row.text]
        assert (row.n_bytes, row.n_removed, row.removed) == (
            len(data),
            len(removed),
            positions_to_intervals(removed),
        )
        assert row.kept_bytes == without(data, removed)


def test_anchor_partition_key_is_consistent_across_batches():
    anchors = np.random.default_rng(0).integers(600, size=(30, 20))
    doc_ids = np.arange(600).reshape(30, 20)
    packets = (
        build_packets(hashes, hashes, batch_doc_ids, 1, home=-batch_doc_ids)
        for hashes, batch_doc_ids in zip(anchors, doc_ids, strict=True)
    )
    entries = pa.concat_batches(list(_resolve_partition_keys(packets))).to_pandas()
    assert sorted(entries.doc_id) == sorted(
        doc_ids[np.bincount(anchors.ravel())[anchors] > 1]
    )
    assert set(entries.groupby("hash").home.nunique()) == {1}


def test_shard_search_sorts_only_candidate_duplicate_bytes(monkeypatch):
    rng, input_sizes = random.Random(3), []
    common = rng.randbytes(90)
    passages = [
        rng.randbytes(400) + overlap + rng.randbytes(400)
        for overlap in (common, common[:60], common[10:], b"")
    ]
    metadata = {
        "offset": [7] * 4,
        "size": list(map(len, passages)),
        "is_split": [False] * 4,
    }
    shard = pa.record_batch(
        {"doc_id": [1, 2, 3, 4], "text_hash": [0] * 4, "passage": passages, **metadata}
    )
    monkeypatch.setattr(
        suffix_dedup,
        "suffix_array",
        lambda data: input_sizes.append(len(data)) or suffix_array(data),
    )
    rows = [
        row
        for batch in suffix_dedup._search_shard(shard, 50)
        for row in batch.to_pylist()
    ]
    spans = [
        (row["doc_id"], span["start"], span["end"])
        for row in rows
        for span in row["spans"]
    ]
    assert (spans, input_sizes) == ([(2, 407, 467), (3, 407, 487)], [90 + 60 + 80])


def test_shared_anchors_are_stored_in_packets_instead_of_individual_rows(
    spark, monkeypatch
):
    tables = {}
    original_stored = suffix_dedup.stored
    text = random.Random(4).randbytes(50_000).hex()
    monkeypatch.setattr(
        suffix_dedup,
        "stored",
        lambda df, name: tables.setdefault(name, original_stored(df, name)),
    )
    docs_df = spark.range(2, numPartitions=2).selectExpr(
        "id AS doc_id", f"'{text}' AS text"
    )
    assert dict(
        remove_repeated_bytes(docs_df).select("doc_id", "n_removed").collect()
    ) == {0: 0, 1: len(text)}
    assert tables["anchor-homes"].count() < 200


def test_handles_empty_input_and_null_text(no_docs, odd_docs):
    assert remove_repeated_bytes(no_docs).collect() == []
    assert [
        row.kept_bytes
        for row in remove_repeated_bytes(odd_docs.where("text IS NULL")).collect()
    ] == [b"", b""]


def test_query_matches_brute_force(spark, sample_dir):
    duplicate_positions = find_duplicate_positions(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), str.encode, 50
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(removed),
            len(positions_to_intervals(removed)),
            sha256(without(text.encode(), removed)),
        )
        for (doc_id, text), removed in duplicate_positions.items()
    ]
    assert sorted(queries.suffix_array_dedup(spark, sample_dir).collect()) == sorted(
        expected
    )
