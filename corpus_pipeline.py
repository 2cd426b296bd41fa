"""Prepare documents for training: filter toxic content, deduplicate, decontaminate, redact secrets and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input columns. Null and empty texts pass through every stage and produce no tokens, duplicate rows
are reduced to one, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitscore.llm.byte_pairs import BytePairCodec
from habitscore.llm.credentials import redact_secrets
from habitscore.llm.decontamination import drop_contaminated
from habitscore.llm.frames import stored, text_hash, unique_column_name
from habitscore.llm.jaccard import drop_near_duplicates
from habitscore.llm.queries import (
    DOCUMENT_OWNERSHIP,
    RANK_FILE,
    read,
    fit_toxicity_model,
    vocabulary_file,
)
from habitscore.llm.toxicity import drop_toxic


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact_document_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` where the text changed."""
    original_hash_col = unique_column_name(docs, "hash_before")
    redacted = redact_secrets(
        docs.withColumn(original_hash_col, text_hash()), DOCUMENT_OWNERSHIP
    )
    n_chars = F.when(
        text_hash() == F.col(original_hash_col), F.col("n_chars")
    ).otherwise(F.length("text"))
    return redacted.withColumn("n_chars", n_chars).drop(original_hash_col)


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, using lossless byte-pair encoding."""
    encoded = BytePairCodec(spark, vocabulary_file(RANK_FILE)).encode(docs)
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated_documents),
    ("secrets", redact_document_secrets),
    ("byte_pair_encoding", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared directory for the next to read."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
