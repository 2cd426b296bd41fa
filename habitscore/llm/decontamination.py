"""Detect and remove benchmark contamination in training documents using a broadcast set of n-gram hashes."""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitscore.llm.blocks import (
    SPANS_TYPE,
    Intervals,
    interval_mask,
    span_mask,
    lengths,
    to_list_array,
    segment_ids,
    concat_ranges,
    to_struct_array,
    segment_sums,
)
from habitscore.llm.frames import (
    ROW_KEY,
    WorkerCache,
    block_udf,
    doc_id,
    map_blocks,
    stored,
    text_bytes,
    text_hash,
    unique_column_name,
    with_struct_fields,
    join_on_row_key,
)
from habitscore.llm.words import RabinKarp, WordRule, WordBatch

WORDS = WordRule(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]", ignore_case=True)
MAX_BROADCAST_BYTES = 1 << 27
_ENTRY_BYTES = 40
_NGRAMS_SCHEMA = "hash long, width long, ngram binary, item_id string"
_HITS_TYPE = f"struct<hits: {SPANS_TYPE}, item_ids: array<string>>"
_RESULT_TYPE = f"struct<n_words: long, n_hit: long, hits: {SPANS_TYPE}, item_ids: array<string>, clean_text: binary>"


def _extract_item_ngrams(items: pa.RecordBatch, width: int) -> pa.RecordBatch:
    words = WordBatch.of(items["text"], WORDS)
    ngrams = words.ngrams(width)
    return pa.record_batch(
        {
            "hash": RabinKarp(words.hashes()).between(ngrams.starts, ngrams.ends),
            "width": ngrams.ends - ngrams.starts,
            "ngram": words.phrases(ngrams.starts, ngrams.ends),
            "item_id": items["item_id"].take(segment_ids(ngrams.bounds)),
        }
    )


class _NgramSet:
    """Distinct benchmark n-grams sorted by hash, with a hash-prefix filter that rejects most non-matching hashes."""

    def __init__(self, entries: pa.Table):
        self._hashes = entries["hash"].to_numpy()
        self._widths = np.unique(entries["width"]).tolist()
        self._ngrams = entries["ngram"].combine_chunks()
        self._item_ids = entries["item_ids"].combine_chunks()
        prefix_bits = max(len(entries).bit_length() + 3, 19)
        self._shift = 64 - prefix_bits
        self._may_hold = np.zeros(1 << prefix_bits, bool)
        self._may_hold[self._hashes >> self._shift] = True

    def _occurrences(
        self, words: WordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and entry index of each n-gram match, comparing words to rule out hash collisions."""
        hasher = RabinKarp(words.hashes())
        matches = [np.empty((3, 0), np.int64)]
        for width in self._widths:
            hashes = hasher.sliding(width)
            starts = np.flatnonzero(self._may_hold[hashes >> self._shift])
            starts = starts[
                starts + width
                <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
            ]
            lower, upper = (
                np.searchsorted(self._hashes, hashes[starts], side)
                for side in ("left", "right")
            )
            starts, entries = np.repeat(starts, upper - lower), concat_ranges(
                lower, upper - lower
            )
            verified = pc.equal(
                words.phrases(starts, starts + width), self._ngrams.take(entries)
            )
            matches.append(
                np.stack([starts, starts + width, entries])[
                    :, verified.to_numpy(zero_copy_only=False)
                ]
            )
        return tuple(np.hstack(matches))

    def scan(self, texts: pa.Array, prior_hits: pa.Array) -> pa.Array:
        words = WordBatch.of(texts, WORDS)
        starts, ends, entries = self._occurrences(words)
        is_hit = interval_mask(starts, ends, len(words.codes)) | span_mask(
            prior_hits, words.bounds
        )
        hits = Intervals.of(is_hit, words.bounds)
        rows, entries = np.unique(
            [np.searchsorted(words.bounds, starts, "right") - 1, entries], axis=1
        )
        item_ids = self._item_ids.take(entries)
        return to_struct_array(
            n_words=np.diff(words.bounds),
            n_hit=segment_sums(is_hit, words.bounds),
            hits=hits.as_spans(words.bounds),
            item_ids=to_list_array(
                item_ids.flatten(),
                np.searchsorted(rows.repeat(lengths(item_ids)), range(len(texts) + 1)),
            ),
            clean_text=words.texts_without(hits),
        )


def _partition_benchmark_ngrams(
    benchmark: DataFrame, width: int, max_bytes: int
) -> list[DataFrame]:
    """Hash-partition the benchmark n-grams and their item ids, using their measured size to fit the broadcast limit."""
    items = benchmark.select(F.col("item_id").cast("string"), text_bytes())
    ngrams = map_blocks(
        items, partial(_extract_item_ngrams, width=width), _NGRAMS_SCHEMA
    )
    ngrams = stored(ngrams.distinct(), "benchmark-ngrams")
    total_bytes = F.sum(
        _ENTRY_BYTES + F.length("ngram") + F.zeroifnull(F.octet_length("item_id"))
    )
    n_partitions = max(
        math.ceil((ngrams.agg(total_bytes).first()[0] or 0) / max_bytes), 1
    )
    entries = ngrams.groupBy("hash", "width", "ngram").agg(
        F.collect_list("item_id").alias("item_ids")
    )
    return [
        entries.filter(F.pmod("hash", F.lit(n_partitions)) == partition_id)
        for partition_id in range(n_partitions)
    ]


def _broadcast(entries: DataFrame) -> WorkerCache:
    return WorkerCache(
        entries.sparkSession, _NgramSet, entries.toArrow().sort_by("hash")
    )


def _scan(ngrams: WorkerCache, prior_hits: Column) -> Column:
    return block_udf(lambda texts, hits: ngrams.value.scan(texts, hits), _RESULT_TYPE)(
        text_bytes(), prior_hits
    )


def _materialize_hits(docs: DataFrame, entries: DataFrame) -> DataFrame:
    ngrams = _broadcast(entries)
    scanned = docs.select(
        doc_id(), text_hash(), _scan(ngrams, F.lit(None).cast(SPANS_TYPE)).alias("scan")
    )
    hits = stored(
        scanned.filter("scan.n_hit > 0").select(*ROW_KEY, "scan.hits", "scan.item_ids"),
        "benchmark-hits",
    )
    ngrams.release()
    return hits


def _with_contamination_scan(
    docs: DataFrame, benchmark: DataFrame, width: int, max_broadcast_bytes: int
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a struct column of scan results, and that column's name. The last pass merges prior hits."""
    if width < 1:
        raise ValueError("a window needs at least one word")
    *prior_partitions, last_partition = _partition_benchmark_ngrams(
        benchmark, width, max_broadcast_bytes
    )
    prior_col = unique_column_name(docs, "known")
    scan_col = unique_column_name(docs, "scan")
    if prior_partitions:
        hits = reduce(
            DataFrame.union,
            (_materialize_hits(docs, entries) for entries in prior_partitions),
        )
        merged = F.struct(
            *(
                F.flatten(F.collect_set(field)).alias(field)
                for field in ("hits", "item_ids")
            )
        )
        docs = join_on_row_key(
            docs, hits.groupBy(*ROW_KEY).agg(merged.alias(prior_col)), prior_col
        )
    else:
        docs = docs.withColumn(prior_col, F.lit(None).cast(_HITS_TYPE))
    scanned = docs.withColumn(
        scan_col, _scan(_broadcast(last_partition), F.col(prior_col).hits)
    )
    item_ids = F.sort_array(
        F.array_union(
            F.col(scan_col).item_ids, F.coalesce(F.col(prior_col).item_ids, F.array())
        )
    )
    clean_text = F.col(scan_col).clean_text.cast("string")
    scan = (
        F.col(scan_col)
        .withField("item_ids", item_ids)
        .withField("clean_text", clean_text)
    )
    return scanned.withColumn(scan_col, scan).drop(prior_col), scan_col


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find the words in each document that are covered by an n-gram of a ``benchmark`` item (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lowercased. An n-gram is
    ``width`` consecutive words of an item, or the whole item if it is shorter. Adds ``n_words``, ``n_hit``, ``hits``
    (maximal intervals of zero-based word indices, end exclusive), the distinct ``item_ids`` as sorted strings, and
    ``clean_text``, which is the text with those intervals removed.

    The corpus is read once and not shuffled. If the n-grams (about 18 times the size of the benchmark text) exceed
    ``max_broadcast_bytes``, they are broadcast one partition at a time, with one pass each and the same result.

    Null and empty texts have no words, in both documents and items. Items without an id produce hits but are not
    listed, and items that share an id count as one. Document rows are scanned independently, regardless of id. Other
    columns are preserved unless an output column overwrites them. An empty benchmark produces no hits, and an empty
    corpus produces an empty result.
    """
    scanned, scan_col = _with_contamination_scan(
        docs, benchmark, width, max_broadcast_bytes
    )
    return with_struct_fields(scanned, F.col(scan_col)).drop(scan_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the unmodified rows for which ``find_contamination`` finds no hits."""
    scanned, scan_col = _with_contamination_scan(
        docs, benchmark, width, max_broadcast_bytes
    )
    return scanned.filter(F.col(scan_col).n_hit == 0).drop(scan_col)
