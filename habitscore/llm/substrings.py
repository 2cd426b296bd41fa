"""Remove word sequences that occur in an earlier document, using Rabin-Karp hashes of sliding windows."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitscore.llm.blocks import (
    SPANS_TYPE,
    Intervals,
    interval_mask,
    lengths,
    segment_ids,
    to_struct_array,
    segment_sums,
    window_starts,
)
from habitscore.llm.frames import (
    block_udf,
    doc_id,
    map_blocks,
    shuffle_partitions,
    stored,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)
from habitscore.llm.packets import (
    LATER,
    PACKETS_SCHEMA,
    deliver,
    build_packets,
    hash_window,
)
from habitscore.llm.words import (
    SECOND_BASE,
    RabinKarp,
    WordRule,
    WordBatch,
    find_hashes_per_text,
)

WORDS = WordRule(rb"[^\x20\x09-\x0D]")
_RESULT_TYPE = (
    f"struct<n_words: long, n_removed: long, removed: {SPANS_TYPE}, kept_text: binary>"
)


def _build_window_packets(
    block: pa.RecordBatch, width: int, buckets: int
) -> pa.RecordBatch:
    block = block.sort_by("doc_id")
    words = WordBatch.of(block["text"], WORDS)
    starts, bounds = window_starts(words.bounds, width)
    word_hashes = words.hashes()
    hashes = RabinKarp(word_hashes).sliding(width)[starts]
    routing_keys = RabinKarp(word_hashes, SECOND_BASE).sliding(width)[starts]
    return build_packets(
        hashes, routing_keys, block["doc_id"].to_numpy()[segment_ids(bounds)], buckets
    )


def _remove_windows(texts: pa.Array, repeated: pa.Array, width: int) -> pa.Array:
    words = WordBatch.of(texts, WORDS)
    starts, bounds = window_starts(words.bounds, width)
    hashes = RabinKarp(words.hashes()).sliding(width)[starts]
    starts = starts[
        find_hashes_per_text(
            hashes, bounds, repeated.flatten().to_numpy(), lengths(repeated)
        )
        >= 0
    ]
    is_removed = interval_mask(starts, starts + width, len(words.codes))
    intervals = Intervals.of(is_removed, words.bounds)
    return to_struct_array(
        n_words=np.diff(words.bounds),
        n_removed=segment_sums(is_removed, words.bounds),
        removed=intervals.as_spans(words.bounds),
        kept_text=words.texts_without(intervals),
    )


def find_repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """Return each document's window ``hashes`` that also occur under a smaller id, omitting documents with none."""
    buckets = shuffle_partitions(docs)
    texts = docs.select(doc_id(), text_bytes()).filter("doc_id IS NOT NULL")
    windows = deliver(
        map_blocks(
            texts,
            partial(_build_window_packets, width=width, buckets=buckets),
            PACKETS_SCHEMA,
        ),
        buckets,
    )
    ranked = windows.withColumn(
        "earlier_holders", F.rank().over(hash_window().orderBy("doc_id")) - 1
    )
    repeated = ranked.filter((F.col("earlier_holders") > 0) | (F.col("role") == LATER))
    return repeated.groupBy("doc_id").agg(F.collect_list("hash").alias("hashes"))


def remove_repeated_words(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove every word in a window of ``width`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input, before
    any removal. Adds ``n_words``, ``n_removed``, the maximal ``removed`` intervals (zero-based word offsets, end
    exclusive) and ``kept_text``, which preserves all whitespace outside those intervals.

    Null, empty and too-short texts have no windows and are unchanged, except that null becomes empty. Repeats within
    a text are kept. Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching. Other columns are preserved unless an output column replaces them. Empty input produces
    an empty result.

    Windows are considered equal if one 64-bit hash routes them to the same partition and a second hash matches. With
    ten million windows per partition, the false positive rate is one in 10**12 windows, regardless of corpus size.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    key = unique_column_name(docs, "id")
    hashes_col = unique_column_name(docs, "hashes")
    repeated = stored(find_repeated_windows(docs, width), "repeated-windows").toDF(
        key, hashes_col
    )
    dedup_udf = block_udf(partial(_remove_windows, width=width), _RESULT_TYPE)
    result = with_struct_fields(
        docs.join(repeated, doc_id() == F.col(key), "left"),
        dedup_udf(text_bytes(), hashes_col),
    )
    return result.withColumn("kept_text", F.col("kept_text").cast("string")).drop(
        key, hashes_col
    )
