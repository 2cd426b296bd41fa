"""Byte-level BPE encoding and decoding using a ``.tiktoken`` rank file."""

import base64
import functools
import sys
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession

from habitscore.llm.backtracking import PieceEncoder, build_merge_tables
from habitscore.llm.blocks import counts_to_offsets, lengths, to_list_array
from habitscore.llm.frames import WorkerCache, block_udf, text_bytes
from habitscore.llm.memo import MAX_CACHED_PIECE_LENGTH, BoundedCache

# The published pre-tokenization pattern. It splits a text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LETTER_OR_NUMBER = r"[\p{L}\p{N}]+"
_PRIVATE_USE_START = 0xE000


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a file of ``<token in Base64> <rank>`` lines."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@functools.cache
def _newer_unicode_characters() -> str:
    """Return the letters and numbers added to Unicode after tiktoken was built, which tiktoken splits as symbols."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )
    alphanumerics = "".join(regex.findall(_LETTER_OR_NUMBER, all_chars))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve",
        pat_str=_LETTER_OR_NUMBER,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    return "".join(
        sorted(
            set(alphanumerics)
            - set(bytes(encoding.encode_ordinary(alphanumerics)).decode())
        )
    )


class _TextEncoder:
    def __init__(self, tables: tuple, pattern: str, recent_chars: str):
        encode = PieceEncoder(*tables).encode
        self._packed_ids = BoundedCache(
            lambda piece: array("i", encode(piece.encode())).tobytes(),
            lambda piece: len(piece) <= MAX_CACHED_PIECE_LENGTH,
        )
        self._pattern = regex.compile(pattern)
        self._any_recent = f"[{chr(_PRIVATE_USE_START)}{recent_chars}]"
        self._as_symbols = dict.fromkeys(map(ord, recent_chars), _PRIVATE_USE_START)

    def _pieces(self, text: str, has_recent_chars: bool) -> list[str]:
        if has_recent_chars or self._pattern.groups:
            return [
                text[slice(*match.span())]
                for match in self._pattern.finditer(text.translate(self._as_symbols))
            ]
        return self._pattern.findall(text, concurrent=False)

    def encode(self, column: pa.Array) -> pa.Array:
        texts = [text.decode(errors="replace") for text in column.to_pylist()]
        has_recent_chars = pc.match_substring_regex(
            column.view(pa.string()), self._any_recent
        ).to_pylist()
        pieces_per_text = map(self._pieces, texts, has_recent_chars)
        packed = [
            b"".join(map(self._packed_ids.__getitem__, pieces))
            for pieces in pieces_per_text
        ]
        return to_list_array(
            np.frombuffer(b"".join(packed), np.int32),
            counts_to_offsets([len(ids) // 4 for ids in packed]),
        )


def _build_decode_table(ranks: dict[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def _decode(id_lists: pa.Array, decode_table: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = decode_table.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(decode_table)))
    )
    decoded = pc.binary_join(
        to_list_array(tokens, counts_to_offsets(lengths(id_lists))), pa.scalar(b"")
    )
    return pc.if_else(id_lists.is_valid(), decoded, pa.scalar(None, pa.binary()))


class BytePairCodec:
    """BPE encoder and decoder matching tiktoken's ``encode_ordinary``. Executors do not need the rank file."""

    def __init__(
        self, spark: SparkSession, rank_file: str | Path, pattern: str = SPLIT_PATTERN
    ):
        ranks = read_ranks(rank_file)
        encoder = WorkerCache(
            spark,
            _TextEncoder,
            build_merge_tables(ranks),
            pattern,
            _newer_unicode_characters(),
        )
        decode_table = WorkerCache(spark, _build_decode_table, ranks)
        self._encode = block_udf(
            lambda texts: encoder.value.encode(texts.cast(pa.binary())), "array<int>"
        )
        self._decode = block_udf(lambda ids: _decode(ids, decode_table.value), "binary")

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each full text into a ``token_ids`` column. Special-token strings are encoded as ordinary text.

        Null and empty texts produce no ids, and invalid UTF-8 is encoded as U+FFFD. Runtime is linear even for very
        long words. Rows are encoded independently, including duplicates. Other columns are preserved, but an existing
        ``token_ids`` column is overwritten. Empty input produces an empty result.
        """
        return docs.withColumn("token_ids", self._encode(text_bytes()))

    def decode(self, ids: Column | str) -> Column:
        """Decode a list of token ids to bytes. Return null if the list is null or contains a null or unknown id."""
        return self._decode(ids)
