"""Text operator queries. Each takes a session and a data directory and returns one summary row per document."""

import hashlib
import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitscore.llm.blocks import counts_to_offsets, lengths
from habitscore.llm.byte_pairs import BytePairCodec
from habitscore.llm.credentials import (
    BASE_SECRET_KINDS,
    SECRET_PATTERNS,
    OwnershipConfig,
    scan_secrets,
)
from habitscore.llm.decontamination import find_contamination
from habitscore.llm.embedding_dedup import find_near_duplicate_vectors
from habitscore.llm.frames import block_udf, stored, text_bytes
from habitscore.llm.jaccard import jaccard_join
from habitscore.llm.sharding import interleave_into_shards
from habitscore.llm.substrings import remove_repeated_words
from habitscore.llm.subwords import SubwordClassifier
from habitscore.llm.suffix_dedup import remove_repeated_bytes
from habitscore.llm.token_counts import count_tokens
from habitscore.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SHARDS = 24
_ROW_OVERHEAD_BYTES = 8

# The documents have no repository column, so treat each one as a repository owned by its source.
DOCUMENT_OWNERSHIP = OwnershipConfig(owner="source", repository="doc_id")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> SubwordClassifier:
    """Train a toxicity classifier on ``docs`` using the labels in ``data_dir``, holding out 20% of the ids."""
    return train_toxicity(docs, read(spark, data_dir, "labels").filter(~_is_holdout()))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents and return word counts and a digest of the remaining words."""
    normalized_text = F.trim(F.regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    deduplicated = remove_repeated_words(read(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in 10-word benchmark matches and a digest of the matched item ids."""
    return find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return counts and a digest of the remaining bytes."""
    return remove_repeated_bytes(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""

    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        ids = token_ids.flatten().to_numpy().astype("<u4")
        bounds = counts_to_offsets(lengths(token_ids))
        return pa.array(
            [
                hashlib.sha256(ids[start:end]).hexdigest()
                for start, end in pairwise(bounds)
            ]
        )

    codec = BytePairCodec(spark, vocabulary_file(RANK_FILE, tokenizer_dir))
    return codec.encode(read(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        block_udf(hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2(codec.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count at cosine similarity 0.9, its cluster, and whether it is kept."""
    return find_near_duplicate_vectors(read(spark, data_dir, "embeddings")).classes


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the 512-token context limit."""
    counts = count_tokens(
        read(spark, data_dir, "documents"),
        vocabulary_file(COUNTING_VOCABULARY, tokenizer_dir),
    )
    n_bytes = F.length(text_bytes()).cast("long").alias("n_bytes")
    return counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's link count at 5-gram Jaccard similarity 0.8, its cluster, and whether it is kept."""
    return jaccard_join(read(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as full-match ``kind:start:end`` spans, with counts by base kind and verdict."""

    def count_secrets(field: str, value: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    def to_sortable_span(secret: Column) -> Column:
        order = F.array_position(F.lit(list(SECRET_PATTERNS)), secret.kind).alias(
            "order"
        )
        text = F.concat_ws(":", secret.kind, secret.match_start, secret.end).alias(
            "text"
        )
        return F.struct(secret.match_start.alias("start"), order, text)

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["text"], ","
        )

    return scan_secrets(
        read(spark, data_dir, "documents"), DOCUMENT_OWNERSHIP
    ).documents.select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in BASE_SECRET_KINDS),
        F.sha2(
            format_spans(
                F.filter("secrets", lambda secret: secret.kind.isin(*BASE_SECRET_KINDS))
            ),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("verdict", "live"),
        count_secrets("verdict", "example"),
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards, balanced by row count and stratified by source."""
    size = (F.length(text_bytes()).cast("long") + _ROW_OVERHEAD_BYTES).alias("size")
    checksum = F.crc32(text_bytes()).alias("text_crc32")
    summaries = read(spark, data_dir, "documents").select(
        "doc_id", "source", size, checksum
    )
    return interleave_into_shards(
        stored(summaries, "document-sizes"), SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(null) AS grown_shard",
        "source",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, and whether it was held out from training."""
    docs = read(spark, data_dir, "documents")
    return score_toxicity(docs, fit_toxicity_model(spark, docs, data_dir)).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
