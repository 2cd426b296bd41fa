import zlib
from collections import Counter

import pytest

from habitscore.llm import queries
from habitscore.llm.sharding import interleave_into_shards, write_shards
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_rows_preserved,
    frame,
    make_edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import get_executed_plan


def assert_balanced_shards(rows, num_shards):
    shard_sizes = Counter(row.shard for row in rows)
    assert {shard_sizes[shard] for shard in range(num_shards)} <= {
        len(rows) // num_shards,
        -(-len(rows) // num_shards),
    }
    contiguous_slots = [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == contiguous_slots
    source_counts = Counter(row.source for row in rows)
    shard_source_counts = Counter((row.shard, row.source) for row in rows)
    for source, count in source_counts.items():
        fraction = count / len(rows)
        assert all(
            abs(shard_source_counts[shard, source] - fraction * shard_sizes[shard])
            <= 1 + fraction * len(source_counts)
            for shard in range(num_shards)
        )


def places(sharded_df):
    return Counter(
        (row.doc_id, row.text, row.source, row.shard, row.slot)
        for row in sharded_df.collect()
    )


@pytest.mark.parametrize("shards", [7, 500])
def test_assigns_slot_to_every_edge_case_row(odd_docs, shards):
    docs_df = with_conflicting_columns(odd_docs, "row", "rank", "slice", "shard")
    result = interleave_into_shards(docs_df, shards).collect()
    assert_rows_preserved(result, make_edge_case_documents(), "row", "rank", "slice")
    assert_balanced_shards(result, shards)


def test_distributes_skewed_and_singleton_sources_evenly(spark):
    rows = [
        (doc_id, None, ["hot", "hot", "warm", f"single{doc_id}"][doc_id % 4])
        for doc_id in range(4800)
    ]
    sharded_df = interleave_into_shards(frame(spark, rows, DOCUMENTS_SCHEMA), 6)
    result = sharded_df.collect()
    assert_balanced_shards(result, 6)
    assert all(
        370 < count < 430
        for count in Counter(
            row.shard for row in result if row.source == "hot"
        ).values()
    )
    assert not any(
        name in get_executed_plan(sharded_df)
        for name in ("Python", "Arrow", "SinglePartition")
    )


def test_shard_assignment_depends_only_on_rows_and_seed(odd_docs, configure):
    baseline = places(interleave_into_shards(odd_docs, 5))
    assert places(interleave_into_shards(odd_docs, 5, seed=1)) != baseline
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        places(interleave_into_shards(odd_docs.orderBy("text", ascending=False), 5))
        == baseline
    )


def test_write_shards_partitions_by_shard_and_preserves_rows(spark, odd_docs, tmp_path):
    sharded_df = interleave_into_shards(odd_docs, 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert places(spark.read.parquet(str(tmp_path / "shards"))) == places(sharded_df)


def test_empty_input_returns_no_rows(no_docs):
    assert interleave_into_shards(no_docs, 4).collect() == []


def test_query_assigns_every_document_to_a_shard(spark, sample_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    result = queries.stratified_shards(spark, sample_dir).collect()
    assert_balanced_shards(result, 24)
    assert sorted(
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
        for row in result
    ) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    )
