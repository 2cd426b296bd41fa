"""A linear softmax classifier over the mean embedding of a text's subwords (Joulin et al., 2017).

A word's subwords are the word itself and its character n-grams, with boundary markers, hashed into a fixed number
of buckets. A misspelling unseen during training still shares many subwords with the original word.
"""

import io
import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from habitscore.llm.blocks import (
    counts_to_offsets,
    run_boundaries,
    lengths,
    segment_ids,
    slices_by_size,
    window_starts,
)
from habitscore.llm.words import RabinKarp, WordRule, WordBatch, splitmix64

# Treat digits and symbols as word characters, because obfuscated spellings substitute them for letters.
WORDS = WordRule(rb"""[^\x00-\x20.,;:!?"()\[\]{}<>]""")
_NGRAM_SIZES = (3, 4, 5)
_BUCKET_BITS = 20
# Pad every bag with this many zero vectors to reduce noise in the mean embedding of very short texts.
_PADDING = 400

_BATCH_BYTES, _BATCH_TEXTS = 1 << 17, 64
_WEIGHT_RATE = 0.05
_BIAS_RATE = 0.02
_DAMPING = 1e-3
# Start class 1 with a low prior so that training learns evidence for it rather than against it.
_INITIAL_BIASES = (0.0, -5.0)
_LOGIT_SIGNS = np.array([-1, 1], np.float32)


@dataclass(frozen=True)
class SubwordBags:
    """Subword features for a batch of texts, stored once per distinct word. Consecutive repeats of a word count once."""

    text_of_use: np.ndarray
    word_of_use: np.ndarray
    subword_bounds: np.ndarray
    buckets: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        words = WordBatch.of(texts, WORDS)
        marked_words = [
            f"<{word.decode(errors='replace').lower()}>"
            for word in words.vocabulary.to_pylist()
        ]
        bounds = counts_to_offsets([len(word) for word in marked_words])
        hasher = RabinKarp(
            splitmix64(
                np.frombuffer("".join(marked_words).encode("utf-32-le"), np.uint32)
            )
        )
        hashes = [hasher.between(bounds[:-1], bounds[1:])]
        word_ids = [np.arange(len(marked_words))]
        for size in _NGRAM_SIZES:
            starts, ngram_bounds = window_starts(bounds, size)
            hashes.append(hasher.sliding(size)[starts])
            word_ids.append(segment_ids(ngram_bounds))
        word_ids = np.concatenate(word_ids)
        buckets = (
            np.concatenate(hashes).view(np.uint64) >> (64 - _BUCKET_BITS)
        ).astype(np.int32)
        counts = np.bincount(word_ids, minlength=len(marked_words))

        text_ids = segment_ids(words.bounds).astype(np.int32)
        run_starts = run_boundaries(text_ids, words.codes)[:-1]
        sizes = (
            np.bincount(
                text_ids[run_starts], counts[words.codes[run_starts]], len(texts)
            )
            + _PADDING
        )
        buckets_by_word = buckets[np.argsort(word_ids, kind="stable")]
        return cls(
            text_ids[run_starts],
            words.codes[run_starts],
            counts_to_offsets(counts),
            buckets_by_word,
            sizes,
        )

    def compacted(self) -> tuple[np.ndarray, Self]:
        """Return the active buckets and a copy of the bags reindexed against them."""
        active_buckets, inverse = np.unique(self.buckets, return_inverse=True)
        indices = {
            "buckets": inverse,
            "text_of_use": self.text_of_use,
            "word_of_use": self.word_of_use,
        }
        downcast = {
            name: values.astype(np.min_scalar_type(values.max(initial=0)))
            for name, values in indices.items()
        }
        return active_buckets, type(self)(**vars(self) | downcast)

    def probabilities(self, margins: np.ndarray, bias: float) -> np.ndarray:
        """Return the softmax probability of class 1 from the bucket and bias terms of its logit margin over class 0."""
        word_margins = np.add.reduceat(
            margins.take(self.buckets).astype(np.float64), self.subword_bounds[:-1]
        )
        means = (
            np.bincount(
                self.text_of_use, word_margins[self.word_of_use], len(self.sizes)
            )
            / self.sizes
        )
        return np.exp(-np.logaddexp(0, -(means + bias)))

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Backpropagate the loss gradient from each text's logit margin to each bucket's margin."""
        word_grads = np.bincount(
            self.word_of_use, (errors / self.sizes)[self.text_of_use]
        )
        return np.bincount(
            self.buckets, np.repeat(word_grads, np.diff(self.subword_bounds))
        ).astype(np.float32)


@dataclass(frozen=True)
class TrainingOptions:
    """Hyperparameters. Small samples run extra epochs to reach ``min_steps``; ``shrinkage`` zeroes uninformative subwords."""

    dimensions: int = 8
    epochs: int = 3
    min_steps: int = 600
    rate: float = 30.0
    shrinkage: float = 3e-5
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """A binary text classifier whose logits are ``mean(embeddings[subwords]) @ weights + biases``.

    ``embeddings`` has one row per entry in ``buckets``. All other buckets have zero vectors.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        options: TrainingOptions = TrainingOptions(),
    ) -> Self:
        """Jointly train the embeddings and softmax layer with AdaGrad on cross-entropy. ``texts`` must be shuffled."""
        rng = np.random.default_rng(options.seed)
        embeddings = np.zeros((1 << _BUCKET_BITS, options.dimensions), np.float32)
        weights = rng.normal(size=(options.dimensions, 2)).astype(np.float32)
        biases = np.array(_INITIAL_BIASES)
        sample_weights = np.sqrt(len(labels) / (2 * np.bincount(labels)[labels]))
        batch_slices = slices_by_size(
            np.maximum(lengths(texts), _BATCH_BYTES // _BATCH_TEXTS), _BATCH_BYTES
        )
        batches = [
            (rows, *SubwordBags.of(texts[rows]).compacted()) for rows in batch_slices
        ]
        bucket_sum_sq = np.zeros(len(embeddings), np.float32)
        weight_sum_sq = 0.0
        bias_sum_sq = 0.0

        epochs = max(
            options.epochs, math.ceil(options.min_steps / max(len(batches), 1))
        )
        schedule = [
            batches[index]
            for _ in range(epochs)
            for index in rng.permutation(len(batches))
        ]
        for step, (rows, active_buckets, bags) in enumerate(schedule):
            vectors = embeddings.take(active_buckets, axis=0)
            margin_weights = weights @ _LOGIT_SIGNS
            errors = (
                bags.probabilities(vectors @ margin_weights, biases @ _LOGIT_SIGNS)
                - labels[rows]
            ) * sample_weights[rows]
            margin_grad = bags.gradient(errors)
            weight_grad = margin_grad @ vectors
            bias_grad = errors.sum()

            bucket_sum_sq[active_buckets] += margin_grad**2
            rates = (
                options.rate
                * (1 - step / len(schedule))
                / (np.sqrt(bucket_sum_sq[active_buckets]) + _DAMPING)
            )
            vectors -= np.outer(
                rates * margin_grad,
                margin_weights / np.sqrt(np.mean(margin_weights**2)),
            )
            norms = np.sqrt(
                np.einsum("ij,ij->i", vectors, vectors) / options.dimensions
            )
            embeddings[active_buckets] = (
                vectors
                * np.maximum(1 - rates * options.shrinkage / (norms + 1e-9), 0)[:, None]
            )

            weight_sum_sq = weight_sum_sq + np.mean(weight_grad**2)
            bias_sum_sq = bias_sum_sq + bias_grad**2
            weights -= (
                _WEIGHT_RATE
                / (np.sqrt(weight_sum_sq) + _DAMPING)
                * np.outer(weight_grad, _LOGIT_SIGNS)
            )
            biases -= (
                _BIAS_RATE
                / (np.sqrt(bias_sum_sq) + _DAMPING)
                * bias_grad
                * _LOGIT_SIGNS
            )
        buckets = np.flatnonzero(embeddings.any(axis=1))
        return cls(buckets, embeddings[buckets], weights, biases)

    def to_bytes(self) -> bytes:
        """Serialize the model in ``.npz`` format."""
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        return cls(**np.load(io.BytesIO(content)))

    def folded(self) -> tuple[np.ndarray, float]:
        """Collapse the model into the arguments of ``SubwordBags.probabilities``; all steps before the softmax are linear."""
        margins = np.zeros(1 << _BUCKET_BITS, np.float32)
        margins[self.buckets] = self.embeddings @ (self.weights @ _LOGIT_SIGNS)
        return margins, float(self.biases @ _LOGIT_SIGNS)
