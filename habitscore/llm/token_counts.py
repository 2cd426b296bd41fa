"""Counting tokens with a ``tokenizers`` or ``sentencepiece`` vocabulary. Only lengths leave Python.

Texts are cut at safe boundaries, which no token can span, so that a text's count is the sum of its pieces' counts.
A very long text therefore never reaches the library whole, and a piece that comes again is encoded once.
"""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from habitscore.llm.blocks import TextBatch, slices_by_size, segment_sums
from habitscore.llm.frames import WorkerCache, block_udf, text_bytes
from habitscore.llm.memo import MEMO_ENTRIES, MAX_CACHED_PIECE_LENGTH

BATCH_BYTES = 1 << 16


def _safe_boundaries(texts: TextBatch, separators: bytes) -> np.ndarray:
    """Mark the ``separators`` that follow a character of the same text which is surely not white space."""
    padded = np.append(np.zeros(3, np.uint8), texts.data)
    found = np.flatnonzero(
        np.isin(texts.data, np.frombuffer(separators, np.uint8), kind="sort")
    )
    third = padded[found]
    second = padded[found + 1]
    last = padded[found + 2]
    # How the UTF-8 of all white space beyond ASCII begins, and that of SentencePiece's own mark for a space.
    doubtful = (second == 0xC2) | (third == 0xE2)
    doubtful |= (third == 0xE1) & (second == 0x9A) | (third == 0xE3) & (second == 0x80)
    safe = np.zeros(len(texts.data) + 1, bool)
    safe[found[(last > 0x20) & ~doubtful]] = True
    safe[texts.bounds] = False
    return safe


@dataclass
class _TokenCounter:
    """``lead`` stands in for the text before a piece, for libraries that treat the start of a text specially."""

    lengths: Callable[[list[str]], list[int]]
    separators: bytes
    lead: bytes = b""
    known: dict[bytes, int] = field(default_factory=dict)

    def _encode(self, pieces: list[bytes]) -> list[int]:
        batches = slices_by_size(np.fromiter(map(len, pieces), np.int64), BATCH_BYTES)
        texts = [piece.decode(errors="replace") for piece in pieces]
        return [length for batch in batches for length in self.lengths(texts[batch])]

    def _count_pieces(self, pieces: pa.Array, lead: bytes) -> np.ndarray:
        encoded = pieces.dictionary_encode()
        distinct = [lead + piece for piece in [*encoded.dictionary.to_pylist(), b""]]
        counts = np.array([self.known.get(piece, -1) for piece in distinct], np.int64)
        new = [distinct[number] for number in np.flatnonzero(counts < 0).tolist()]
        counts[counts < 0] = found = self._encode(new)
        if len(self.known) >= MEMO_ENTRIES:
            self.known.clear()
        self.known.update(
            entry
            for entry in zip(new, found, strict=True)
            if len(entry[0]) <= MAX_CACHED_PIECE_LENGTH
        )
        return counts[encoded.indices.to_numpy()] - counts[-1]

    def count(self, column: pa.Array) -> pa.Array:
        texts = TextBatch.of(column)
        is_cut = _safe_boundaries(texts, self.separators)
        is_edge = is_cut.copy()
        is_edge[texts.bounds] = True
        edges = np.flatnonzero(is_edge)
        pieces = TextBatch(texts.data, edges).as_column()
        goes_on = is_cut[edges[:-1]]
        counts = np.empty(len(pieces), np.int64)
        counts[~goes_on] = self._count_pieces(pieces.filter(~goes_on), b"")
        counts[goes_on] = self._count_pieces(pieces.filter(goes_on), self.lead)
        return pa.array(segment_sums(counts, np.searchsorted(edges, texts.bounds)))


def _splits_before_white_space(description: dict) -> bool:
    """Whether a ``tokenizers`` file only applies the byte-level pattern, none of whose matches spans a boundary."""
    splitter = description["pre_tokenizer"] or {}
    reaches_out = (
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"\s", token["content"])
        for token in description["added_tokens"]
    )
    by_pattern = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
    return by_pattern and not (
        splitter["add_prefix_space"] or description["normalizer"] or any(reaches_out)
    )


def _tokenizers_counter(content: bytes, separators: bytes) -> _TokenCounter:
    # A task has one core, whatever the machine has.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _TokenCounter(
        lambda texts: [
            *map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        ],
        separators,
    )


def _begins_pieces_at_spaces(model: SentencePieceProcessor) -> bool:
    """Whether no piece has the mark for a space after another character."""
    return not any(
        re.search("[^▁]▁", piece)
        for piece in model.id_to_piece(list(range(len(model))))
    )


def _sentencepiece_counter(content: bytes, separators: bytes) -> _TokenCounter:
    model = SentencePieceProcessor(model_proto=content)
    return _TokenCounter(
        lambda texts: [*map(len, model.encode(texts, num_threads=1))],
        separators,
        lead=b"a",
    )


def count_tokens(
    docs: DataFrame, vocabulary: str | Path, separators: bytes | None = None
) -> DataFrame:
    """Add ``n_tokens``, the length of the whole text's encoding by a ``.json`` or ``.model`` file.

    No begin, end or other special tokens are added, and nothing is truncated or padded. Special strings inside a
    text are treated as the library does by default. The file is read on the submitting machine.

    ``separators`` are the ASCII white-space bytes before which a text may be cut. By default they are worked out
    from the file; where it gives no such guarantee, there are none and texts are encoded whole.

    A null or empty text has 0 tokens, and invalid UTF-8 counts as U+FFFD. Each row is counted alone, repeated ones
    too. Other columns are kept unless ``n_tokens`` replaces one, and an empty table gives an empty result.
    """
    content = Path(vocabulary).read_bytes()
    kind = Path(vocabulary).suffix
    if kind == ".json":
        build = _tokenizers_counter
        safe = b" \n" if _splits_before_white_space(json.loads(content)) else b""
    elif kind == ".model":
        model = SentencePieceProcessor(model_proto=content)
        build = _sentencepiece_counter
        safe = b" " if _begins_pieces_at_spaces(model) else b""
    else:
        raise ValueError(f"{vocabulary} is neither a .json nor a .model file")
    counter = WorkerCache(
        docs.sparkSession, build, content, safe if separators is None else separators
    )
    return docs.withColumn(
        "n_tokens",
        block_udf(lambda texts: counter.value.count(texts), "long")(text_bytes()),
    )
