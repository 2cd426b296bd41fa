"""Exact substring deduplication against earlier documents, using suffix arrays over bounded shards.

A suffix array covers only its own shard, so data is partitioned by content to co-locate equal substrings:

1. A substring's *anchor* is its minimizer: the minimum hash over its windows of a fixed, shorter length. Equal
   substrings share an anchor, and adjacent ones usually do. An anchor unique to one document rules out a duplicate.
2. Each shared anchor is assigned one *home*, a text section that contains it, as its partition key. Adjacent
   substrings with the same home are shuffled together as a *passage*.
3. Each shard holds the passages of several homes, trimmed to the substrings whose hash repeats within the shard.
   All occurrences of a substring are adjacent in the shard's suffix array.
4. A home that is too large for one shard is split by salting. Its shards emit the first occurrence of each
   substring, and Spark merges the results.

Hashes determine only where bytes are compared, never whether they are equal.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitscore.llm.blocks import (
    SPANS_TYPE,
    Intervals,
    TextBatch,
    run_boundaries,
    interval_mask,
    span_mask,
    lengths,
    to_list_array,
    segment_ids,
    concat_ranges,
    slices_by_size,
    to_struct_array,
    segment_sums,
    window_starts,
)
from habitscore.llm.frames import (
    ROW_KEY,
    block_udf,
    doc_id,
    map_blocks,
    shuffle_partitions,
    stored,
    text_bytes,
    text_hash,
    unique_column_name,
    with_struct_fields,
    join_on_row_key,
)
from habitscore.llm.packets import (
    ONLY,
    PACKETS_SCHEMA,
    first_occurrence_indices,
    possible_duplicate_mask,
    build_packets,
    explode_packets,
)
from habitscore.llm.suffix_array import permuted_lcp_array, suffix_array
from habitscore.llm.words import BASE, find_hashes_per_text, splitmix64
from habitscore.operators.joins import lookup_join

_SECTION_BYTES = 4096
# Small enough for a chunk's hashes to fit in the CPU cache.
_HASH_CHUNK_SIZE = 12_000
_ANCHORS_PER_PARTITION = 1_500_000
_DOCUMENTS_PER_BATCH = 1000
_TRIM_PASSES = 2
_REPLIES_SCHEMA = "bucket int, role int, block array<long>, hash array<long>, doc_id array<long>, home array<long>"
_SHARED_ANCHORS_SCHEMA = "doc_id long, anchors array<long>, homes array<long>"
_PASSAGES_SCHEMA = (
    "doc_id long, text_hash long, offset long, home long, size long, passage binary"
)
_MATCHES_SCHEMA = f"doc_id long, text_hash long, spans {SPANS_TYPE}, undecided binary"
_RESULT_TYPE = (
    f"struct<n_bytes: long, n_removed: long, removed: {SPANS_TYPE}, kept_bytes: binary>"
)


def _minimizer_hashes(data: np.ndarray, length: int, anchor_length: int) -> np.ndarray:
    """Return the minimizer hash of every ``length``-byte window."""
    # Hash each substring by combining the mixed eight-byte words that cover it.
    width = min(anchor_length, 8)
    count = len(data) - anchor_length + 1
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    mixed = (
        np.ndarray(len(data), "<u8", padded, strides=(1,)) << 64 - 8 * width
    ) + np.uint64(BASE)
    mixed ^= mixed >> 29
    mixed *= np.uint64(BASE)
    hashes = mixed[anchor_length - width :][:count].astype(np.int64)
    for offset in range(0, anchor_length - width, 8):
        hashes *= 33
        hashes += mixed[offset : offset + count].view(np.int64)
    window_size = 1
    target_size = length - anchor_length + 1
    while window_size < target_size:
        step = min(window_size, target_size - window_size)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        window_size = window_size + step
    return hashes


def _anchor_by_position(
    data: np.ndarray, length: int, anchor_length: int
) -> np.ndarray:
    """Compute ``_minimizer_hashes`` in chunks, with 0 at positions where fewer than ``length`` bytes remain."""
    anchors = np.zeros(len(data), np.int64)
    for start in range(0, len(anchors) - length + 1, _HASH_CHUNK_SIZE):
        chunk = _minimizer_hashes(
            data[start : start + _HASH_CHUNK_SIZE + length - 1], length, anchor_length
        )
        anchors[start : start + len(chunk)] = chunk
    return anchors


def _find_anchor_runs(
    texts: TextBatch, length: int, anchor_length: int
) -> tuple[Intervals, np.ndarray]:
    """Return the runs of substring start positions that share an anchor and a section, and each run's anchor."""
    anchors = _anchor_by_position(texts.data, length, anchor_length)
    text_starts = texts.bounds[:-1]
    counts = np.maximum(np.diff(texts.bounds) - length + 1, 0)
    n_sections = -(-counts // _SECTION_BYTES)
    is_boundary = np.zeros(len(anchors) + 1, bool)
    is_boundary[run_boundaries(anchors)] = is_boundary[text_starts + counts] = True
    is_boundary[
        np.repeat(text_starts, n_sections)
        + _SECTION_BYTES * concat_ranges(np.zeros_like(n_sections), n_sections)
    ] = True
    bounds = np.flatnonzero(is_boundary)
    first_runs = np.searchsorted(bounds, text_starts)
    run_ids = concat_ranges(
        first_runs, np.searchsorted(bounds, text_starts + counts) - first_runs
    )
    return (
        Intervals(
            bounds[run_ids],
            bounds[run_ids + 1],
            np.searchsorted(bounds[run_ids], texts.bounds),
        ),
        anchors[bounds[run_ids]],
    )


def _build_anchor_packets(
    block: pa.RecordBatch, length: int, anchor_length: int, buckets: int
) -> pa.RecordBatch:
    block = block.sort_by("doc_id")
    texts = TextBatch.of(block["text"])
    runs, anchors = _find_anchor_runs(texts, length, anchor_length)
    rows = segment_ids(runs.bounds)
    ids = block["doc_id"].to_numpy()[rows]
    section_ids = (
        splitmix64(ids).view(np.int64)
        + (runs.starts - texts.bounds[rows]) // _SECTION_BYTES
    )
    return build_packets(anchors, anchors, ids, buckets, home=section_ids)


def _resolve_partition_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's shared-anchor entries, assigning the same ``home`` to all entries of an anchor.

    The home is the minimum candidate when the anchor first appears, so adjacent anchors usually get the same one.
    Only one entry per anchor is buffered, so memory use does not depend on an anchor's frequency.
    """
    buffered = []
    assigned_homes = np.zeros(0, np.int64)
    was_shared = np.zeros(0, bool)
    for packets in batched(batches, 8):
        entries = pa.concat_batches([*buffered, *map(explode_packets, packets)])
        first_indices = first_occurrence_indices(entries["hash"].to_numpy())
        is_first = first_indices == np.arange(len(first_indices))
        # Assign anchor ids in order of first appearance.
        anchor_ids = is_first.cumsum().take(first_indices) - 1
        is_shared = np.bincount(anchor_ids) > 1
        homes = entries["home"].to_numpy()[is_first]
        np.minimum.at(homes, anchor_ids, entries["home"].to_numpy())
        homes[: len(assigned_homes)] = assigned_homes
        is_shared[: len(was_shared)] |= was_shared
        entries = entries.drop_columns("home").append_column(
            "home", pa.array(homes.take(anchor_ids))
        )
        buffered = [entries.filter(is_first)]
        assigned_homes = homes
        was_shared = is_shared
        yield entries.filter(~is_first)
    for first_entries in buffered:
        yield first_entries.filter(
            was_shared | (first_entries["role"].to_numpy() != ONLY)
        )


def _build_reply_packets(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Resolve a partition's homes and emit them in one reply packet per role and document bucket."""
    for entries in filter(len, _resolve_partition_keys(batches)):
        bucket_ids = (splitmix64(entries["doc_id"].to_numpy()) % buckets).astype(
            np.int32
        )
        packet_keys = (3 * bucket_ids + entries["role"].to_numpy()).astype(
            np.min_scalar_type(3 * buckets)
        )
        order = np.argsort(packet_keys, kind="stable")
        bounds = run_boundaries(packet_keys[order])
        first_rows = order[bounds[:-1]]
        arrays = {
            name: to_list_array(entries[name].take(order), bounds)
            for name in ("block", "hash", "doc_id", "home")
        }
        yield pa.record_batch(
            {
                "bucket": bucket_ids[first_rows],
                "role": entries["role"].take(first_rows),
                **arrays,
            }
        )


def _group_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group a bucket's reply packets into one row per document."""
    flattened = [
        pa.record_batch({name: batch[name].flatten() for name in batch.schema.names})
        for batch in batches
    ]
    if not flattened:
        return
    entries = pa.concat_batches(flattened)
    entries = entries.take(np.argsort(entries["doc_id"].to_numpy()))
    bounds = run_boundaries(entries["doc_id"].to_numpy())
    arrays = {
        "anchors": to_list_array(entries["hash"], bounds),
        "homes": to_list_array(entries["home"], bounds),
    }
    yield from pa.table(
        {"doc_id": entries["doc_id"].take(bounds[:-1]), **arrays}
    ).to_batches(_DOCUMENTS_PER_BATCH)


def _find_shared_anchors(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return, for each ``doc_id``, the ``anchors`` it shares with another document and their ``homes``."""
    expected_anchors = (
        2
        * (texts.agg(F.sum(F.length("text"))).first()[0] or 0)
        // (length - anchor_length + 2)
    )
    buckets = max(
        shuffle_partitions(texts), expected_anchors // _ANCHORS_PER_PARTITION + 1
    )
    make_packets = partial(
        _build_anchor_packets,
        length=length,
        anchor_length=anchor_length,
        buckets=buckets,
    )
    packets = map_blocks(
        texts, make_packets, f"{PACKETS_SCHEMA}, home array<long>"
    ).repartitionById(buckets, "bucket")
    replies = stored(
        packets.mapInArrow(
            partial(_build_reply_packets, buckets=buckets), _REPLIES_SCHEMA
        ),
        "anchor-homes",
    )
    # Later occurrences are spread across partitions, so they take the home of the first occurrence in their block.
    resolved_home = F.min_by("home", "role").over(Window.partitionBy("hash", "block"))
    is_only = F.col("role") == ONLY
    entries = F.inline(F.arrays_zip("block", "hash", "doc_id", "home"))
    exploded = replies.filter(~is_only).select("bucket", "role", entries)
    return (
        replies.filter(is_only)
        .select("bucket", "hash", "doc_id", "home")
        .union(
            exploded.select(
                "bucket", F.array("hash"), F.array("doc_id"), F.array(resolved_home)
            )
        )
        .repartitionById(buckets, "bucket")
        .drop("bucket")
        .mapInArrow(_group_by_document, _SHARED_ANCHORS_SCHEMA)
    )


def _extract_passages(
    block: pa.RecordBatch, length: int, anchor_length: int
) -> pa.RecordBatch:
    texts = TextBatch.of(block["text"])
    runs, anchors = _find_anchor_runs(texts, length, anchor_length)
    shared_anchors, shared_homes = (
        block[name].flatten().to_numpy() for name in ("anchors", "homes")
    )
    match_indices = find_hashes_per_text(
        anchors, runs.bounds, shared_anchors, lengths(block["anchors"])
    )
    shared_runs = np.flatnonzero(match_indices >= 0)
    rows = segment_ids(runs.bounds)[shared_runs]
    homes = shared_homes[match_indices[shared_runs]]
    offsets = runs.starts[shared_runs] - texts.bounds[rows]
    bounds = run_boundaries(
        rows,
        homes,
        offsets // _SECTION_BYTES,
        shared_runs - np.arange(len(shared_runs)),
    )
    first_runs = bounds[:-1]
    last_runs = bounds[1:] - 1
    starts = runs.starts[shared_runs[first_runs]]
    ends = runs.ends[shared_runs[last_runs]] + length - 1
    keys = {name: block[name].take(rows[first_runs]) for name in ROW_KEY}
    location_columns = {
        "offset": offsets[first_runs],
        "home": homes[first_runs],
        "size": ends - starts,
    }
    return pa.record_batch(
        {**keys, **location_columns, "passage": texts.excerpts(starts, ends)}
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group passages into shards without splitting a ``part``. The input must be sorted by ``part``."""
    pending = []
    for batch in batches:
        passages = pa.concat_batches([*pending, batch])
        part_bounds = run_boundaries(passages["part"].to_numpy())
        shards = slices_by_size(
            segment_sums(passages["size"].to_numpy(), part_bounds), shard_bytes
        )
        pending = [
            passages[part_bounds[shard.start] : part_bounds[shard.stop]]
            for shard in shards
        ]
        while len(pending) > 1:
            yield pending.pop(0)
    yield from pending


def _later_occurrence_mask(ids: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask of the ids that exceed their group's minimum."""
    min_ids = np.full(groups.max() + 1, ids.max())
    np.minimum.at(min_ids, groups, ids)
    return ids > min_ids[groups]


def _trim_passages(shard: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Trim passages to the substrings whose hash repeats in the shard. Passages of a split home are left intact."""
    texts = TextBatch.of(shard["passage"])
    starts, bounds = window_starts(texts.bounds, length)
    is_split = np.repeat(
        shard["is_split"].to_numpy(zero_copy_only=False), np.diff(bounds)
    )
    runs = Intervals.of(
        is_split
        | possible_duplicate_mask(
            _anchor_by_position(texts.data, length, length)[starts]
        ),
        bounds,
    )
    rows, starts, ends = (
        segment_ids(runs.bounds),
        starts[runs.starts],
        starts[runs.ends - 1] + length,
    )
    passthrough_columns = {
        name: shard[name].take(rows) for name in (*ROW_KEY, "is_split")
    }
    location_columns = {
        "offset": shard["offset"].to_numpy()[rows] + starts - texts.bounds[rows],
        "size": ends - starts,
    }
    return pa.record_batch(
        {
            **passthrough_columns,
            **location_columns,
            "passage": texts.excerpts(starts, ends),
        }
    )


def _split_duplicate_passages(
    shard: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split passages into first occurrences and exact duplicates of an earlier document's passage."""
    is_duplicate = _later_occurrence_mask(
        shard["doc_id"].to_numpy(),
        shard["passage"].dictionary_encode().indices.to_numpy(),
    )
    return shard.filter(~is_duplicate), shard.filter(is_duplicate)


def _search_shard(shard: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Yield spans that duplicate an earlier document in the shard, then substrings that need a cross-shard check."""

    def build_matches(
        passages: pa.RecordBatch,
        runs: Intervals,
        passage_starts: np.ndarray,
        undecided: pa.Array | None = None,
    ):
        spans = runs.as_spans(passage_starts - passages["offset"].to_numpy())
        columns = {
            "spans": spans,
            "undecided": (
                pa.nulls(len(passages), pa.binary()) if undecided is None else undecided
            ),
        }
        return pa.record_batch(
            {name: passages[name] for name in ROW_KEY} | columns
        ).filter(np.diff(runs.bounds) > 0)

    def build_full_matches(duplicates: pa.RecordBatch) -> pa.RecordBatch:
        zeros = np.zeros(len(duplicates), np.int64)
        return build_matches(
            duplicates,
            Intervals(
                zeros, duplicates["size"].to_numpy(), np.arange(len(duplicates) + 1)
            ),
            zeros,
        )

    # Equal passages have equal suffixes, so sort only the earliest document's copy. Trimming exposes more duplicates.
    for _ in range(_TRIM_PASSES):
        shard, duplicates = _split_duplicate_passages(shard)
        yield build_full_matches(duplicates)
        shard = _trim_passages(shard, length)
        if not len(shard):
            return

    texts = TextBatch.of(shard["passage"])
    starts = suffix_array(texts.data)
    substring_ids = np.cumsum(
        (permuted_lcp_array(texts.data, starts) < length).take(starts)
    )
    in_bounds = np.flatnonzero(
        interval_mask(
            texts.bounds[:-1], texts.bounds[1:] - length + 1, len(starts)
        ).take(starts)
    )
    starts = starts[in_bounds]
    substring_ids = substring_ids[in_bounds]
    rows = segment_ids(texts.bounds)[starts]
    is_duplicate = _later_occurrence_mask(
        shard["doc_id"].to_numpy()[rows], substring_ids
    )
    removal_mask = interval_mask(
        starts[is_duplicate], starts[is_duplicate] + length, len(texts.data)
    )
    yield build_matches(
        shard, Intervals.of(removal_mask, texts.bounds), texts.bounds[:-1]
    )

    candidates = np.flatnonzero(
        ~is_duplicate & shard["is_split"].to_numpy(zero_copy_only=False)[rows]
    )
    candidates = candidates[np.argsort(rows[candidates], kind="stable")]
    starts = starts[candidates]
    bounds = run_boundaries(rows[candidates], substring_ids[candidates])
    rows = rows[candidates[bounds[:-1]]]
    first_starts = starts[bounds[:-1]]
    source_rows = shard.drop_columns("passage").take(rows)
    undecided = texts.excerpts(first_starts, first_starts + length)
    yield build_matches(
        source_rows,
        Intervals(starts, starts + length, bounds),
        texts.bounds[rows],
        undecided,
    )


def _search_passages(passages: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, shard_bytes):
            yield from _search_shard(shard, length)

    part_counts = passages.groupBy("home").agg(
        F.ceil(F.sum("size") / shard_bytes).alias("parts")
    )
    oversized = stored(part_counts.filter("parts > 1"), "oversized-homes")
    salted = passages.withColumn("draw", F.xxhash64("doc_id", "offset"))
    return (
        lookup_join(salted, oversized, ["home"], "draw", "left")
        .withColumns(
            {
                "part": F.xxhash64("home", F.pmod("draw", "parts")),
                "is_split": F.isnotnull("parts"),
            }
        )
        .drop("home", "draw", "parts")
        .repartition(shuffle_partitions(passages), "part")
        .sortWithinPartitions("part")
        .mapInArrow(search_partition, _MATCHES_SCHEMA)
    )


def _remove_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    texts = TextBatch.of(column)
    removed = Intervals.of(span_mask(spans, texts.bounds), texts.bounds)
    return to_struct_array(
        n_bytes=np.diff(texts.bounds),
        n_removed=segment_sums(removed.ends - removed.starts, removed.bounds),
        removed=removed.as_spans(texts.bounds),
        kept_bytes=texts.without(removed),
    )


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    anchor_length: int | None = None,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs in a document with a smaller ``doc_id``.

    Substrings are matched against the original input and never span documents. Adds ``n_bytes``, ``n_removed``,
    the maximal ``removed`` intervals (byte offsets, end exclusive) and ``kept_bytes``, which is binary because a
    removal can split a multibyte character.

    Null, empty and too-short texts are unchanged, with null treated as empty. Duplicates within a text are kept.
    Rows with the same id are not deduplicated against each other, and rows with a null id are excluded from matching.
    Other columns are preserved unless an output column overwrites them. Empty input produces empty output.

    ``anchor_length`` and ``shard_bytes`` affect only performance. Anchors longer than the default, five eighths of
    ``length``, increase shuffle volume. Shorter ones match by chance, more often as the corpus grows. Sorting a shard
    takes about 100 times ``shard_bytes`` of memory, and even a single very long text is split across such shards.
    """
    anchor_length = (
        math.ceil(5 * length / 8) if anchor_length is None else anchor_length
    )
    if not 1 <= anchor_length <= length:
        raise ValueError(
            "an anchor needs at least one byte, and no more than a string has"
        )
    texts = docs.select(doc_id(), text_bytes()).filter("doc_id IS NOT NULL")
    with_anchors = texts.join(
        _find_shared_anchors(texts, length, anchor_length), "doc_id"
    ).select("*", text_hash())
    passages = map_blocks(
        with_anchors,
        partial(_extract_passages, length=length, anchor_length=anchor_length),
        _PASSAGES_SCHEMA,
    )
    matches = stored(
        _search_passages(stored(passages, "passages"), length, shard_bytes),
        "shard-findings",
    )

    first_doc_id = F.min("doc_id").over(Window.partitionBy("undecided"))
    cross_shard_matches = (
        matches.filter("undecided IS NOT NULL")
        .withColumn("first", first_doc_id)
        .filter("doc_id > first")
    )
    duplicates = matches.filter("undecided IS NULL").unionByName(
        cross_shard_matches.drop("first")
    )
    spans_col = unique_column_name(docs, "spans")
    doc_spans = duplicates.groupBy(*ROW_KEY).agg(
        F.flatten(F.collect_set("spans")).alias(spans_col)
    )
    return with_struct_fields(
        join_on_row_key(docs, doc_spans, spans_col),
        block_udf(_remove_spans, _RESULT_TYPE)(text_bytes(), spans_col),
    ).drop(spans_col)
