"""Word tokenization and rolling hashes for batches of texts."""

import re
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from habitscore.llm.blocks import (
    Intervals,
    TextBatch,
    counts_to_offsets,
    to_list_array,
    segment_ids,
    concat_ranges,
)

# Bases for two independent polynomial hashes. Both are odd so that they are invertible modulo 2**64.
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a one-to-one mapping from integers to pseudorandom 64-bit values."""
    bits = values.astype(np.uint64) + np.uint64(BASE)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


class RabinKarp:
    """A polynomial rolling hash modulo 2**64 that hashes any window of well-mixed values in constant time."""

    def __init__(self, values: np.ndarray, base: int = BASE):
        self._prefixes = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.full(len(values), base, np.uint64).cumprod(),
            out=self._prefixes[1:],
        )
        self._unshift = np.full(
            len(values) + 1, pow(base, -1, 1 << 64), np.uint64
        ).cumprod()

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (
            (self._prefixes[ends] - self._prefixes[starts]) * self._unshift[starts]
        ).view(np.int64)

    def sliding(self, width: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``width`` values."""
        return self.between(
            slice(max(len(self._prefixes) - width, 0)), slice(width, None)
        )


def find_hashes_per_text(
    hashes: np.ndarray,
    bounds: np.ndarray,
    lookup_hashes: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Return each hash's index in ``lookup_hashes``, searching only its own text's ``counts`` entries, or -1 if absent."""

    def salt_by_text(values: np.ndarray, value_bounds: np.ndarray) -> pa.Array:
        return pa.array(
            values
            ^ splitmix64(np.arange(len(counts))).view(np.int64)[
                segment_ids(value_bounds)
            ]
        )

    return (
        pc.index_in(
            salt_by_text(hashes, bounds),
            salt_by_text(lookup_hashes, counts_to_offsets(counts)),
        )
        .fill_null(-1)
        .to_numpy()
    )


@dataclass(frozen=True)
class WordRule:
    """Defines a word as a maximal run of bytes matching the regex class ``letters``. Case folding is ASCII-only."""

    letters: bytes
    ignore_case: bool = False

    def marks(self, data: bytes) -> np.ndarray:
        matches = re.compile(self.letters).match
        return np.frombuffer(
            data.translate(bytes(bool(matches(bytes([byte]))) for byte in range(256))),
            bool,
        )


@dataclass(frozen=True)
class WordBatch:
    """A tokenized batch of texts, with each word's byte range and its index in the batch-local vocabulary."""

    texts: TextBatch
    places: Intervals
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, column: pa.Array, rule: WordRule) -> Self:
        texts = TextBatch.of(column)
        data = (
            texts.data.tobytes().lower() if rule.ignore_case else texts.data.tobytes()
        )
        in_word = rule.marks(data)
        spans = Intervals.of(in_word, texts.bounds)
        words = TextBatch(
            np.frombuffer(data, np.uint8)[in_word],
            counts_to_offsets(spans.ends - spans.starts),
        )
        encoded = words.as_column().dictionary_encode()
        return cls(texts, spans, encoded.indices.to_numpy(), encoded.dictionary)

    @property
    def bounds(self) -> np.ndarray:
        return self.places.bounds

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist()), np.uint64
        )[self.codes]

    def ngrams(self, width: int) -> Intervals:
        """Return each text's n-grams of ``width`` words. A shorter text with at least one word yields a single n-gram."""
        sizes = np.diff(self.bounds)
        counts = np.maximum(sizes - width + 1, sizes > 0)
        starts = concat_ranges(self.bounds[:-1], counts)
        return Intervals(
            starts,
            starts + np.repeat(np.minimum(sizes, width), counts),
            counts_to_offsets(counts),
        )

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Join the words of each interval with single spaces."""
        words = self.vocabulary.take(self.codes[concat_ranges(starts, ends - starts)])
        return pc.binary_join(
            to_list_array(words, counts_to_offsets(ends - starts)), pa.scalar(b" ")
        )

    def texts_without(self, runs: Intervals) -> pa.Array:
        """Return the original texts with the bytes from the first through the last word of each run removed."""
        return self.texts.without(
            Intervals(
                self.places.starts[runs.starts],
                self.places.ends[runs.ends - 1],
                runs.bounds,
            )
        )
