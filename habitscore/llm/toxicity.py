"""Toxicity scoring with a subword classifier trained on a bounded sample of labelled texts."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitscore.functions.shuffling import seeded_hash
from habitscore.llm.frames import (
    WorkerCache,
    block_udf,
    doc_id,
    limit_arrow_batches,
    text_bytes,
)
from habitscore.llm.subwords import SubwordBags, SubwordClassifier, TrainingOptions

THRESHOLD = 0.5
_EXAMPLES_SCHEMA = pa.schema(
    {"order": pa.int64(), "text": pa.binary(), "toxic": pa.int32()}
)


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Randomly sample full texts with their ``toxic`` label. Each class is capped at half of both limits."""
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy(doc_id())
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    )
    candidates = valid_labels.join(
        docs.select(doc_id()), "doc_id", "left_semi"
    ).withColumn("draw", seeded_hash("doc_id", seed))
    non_toxic, toxic = (
        candidates.filter(F.col("toxic") == label).orderBy("draw").limit(max_rows // 2)
        for label in (0, 1)
    )
    texts = docs.select(doc_id(), text_bytes()).join(
        F.broadcast(non_toxic.union(toxic)), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "toxic", "draw").agg(
        F.max("text").alias("text")
    )
    cumulative_bytes = F.sum(F.length("text")).over(
        Window.partitionBy("toxic").orderBy("draw")
    )
    eligible = deduplicated.filter(F.length("text") <= max_bytes // 2).withColumn(
        "bytes_so_far", cumulative_bytes
    )
    return eligible.filter(F.col("bytes_so_far") <= max_bytes // 2).select(
        "doc_id", "text", "toxic"
    )


def _fit(
    batches: Iterable[pa.RecordBatch], options: TrainingOptions
) -> SubwordClassifier:
    examples = pa.Table.from_batches(
        [batch.cast(_EXAMPLES_SCHEMA) for batch in batches], _EXAMPLES_SCHEMA
    ).sort_by("order")
    return SubwordClassifier.fit(
        examples["text"].combine_chunks(), examples["toxic"].to_numpy(), options
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 24 << 20,
    options: TrainingOptions = TrainingOptions(),
) -> SubwordClassifier:
    """Train on ``labels`` (``doc_id``, ``toxic``) using at most ``max_rows`` texts totalling at most ``max_bytes``.

    Training runs in a single task and uses about six times ``max_bytes`` of memory. The model depends on the
    rows and the seed, not on row order or the cluster.

    Labels other than 0 and 1, including null, are ignored, as are labels for null or unknown ids. An id with both
    labels is treated as toxic, and an id with several texts uses the lexicographically greatest. Null texts are
    treated as empty. If there are no toxic examples, nothing is scored as toxic.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"model": [_fit(batches, options).to_bytes()]})

    limit_arrow_batches(docs.sparkSession)
    sample = sample_training_data(docs, labels, max_rows, max_bytes, options.seed)
    examples = sample.select(
        seeded_hash("doc_id", options.seed + 1).alias("order"), "text", "toxic"
    )
    model_rows = (
        examples.repartition(1).mapInArrow(fit_partition, "model binary").collect()
    )
    return (
        SubwordClassifier.from_bytes(model_rows[0].model)
        if model_rows
        else _fit([], options)
    )


def _score(docs: DataFrame, model: SubwordClassifier) -> Column:
    model_params = WorkerCache(docs.sparkSession, tuple, model.folded())
    return block_udf(
        lambda texts: pa.array(
            SubwordBags.of(texts).probabilities(*model_params.value)
        ),
        "double",
    )(text_bytes())


def score_toxicity(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Add ``toxicity``, a score from 0 to 1 that depends only on the row's full text.

    Null and empty texts get the model's low baseline score, and duplicate rows get equal scores. Other columns
    are preserved unless ``toxicity`` overwrites one. Empty input produces empty output.
    """
    return docs.withColumn("toxicity", _score(docs, model))


def drop_toxic(
    docs: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``score_toxicity`` score is below ``threshold``, unchanged."""
    return docs.filter(_score(docs, model) < threshold)
