import functools
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from habitscore.llm import memo, queries
from habitscore.llm.backtracking import PieceEncoder, build_merge_tables
from habitscore.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, read_ranks
from habitscore.llm.queries import COUNTING_VOCABULARY, RANK_FILE, vocabulary_file
from habitscore.llm.token_counts import count_tokens
from tests.llm.brute_force import sha256
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_rows_preserved,
    frame,
    make_edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
# U+0558 and U+11DE0 are a letter and a digit only in recent versions of Unicode.
FRAGMENTS = [*"   \n\n\t\r\x1c\x85\xa0  　▁aZ9.'=é水😀՘\U00011de0"]
FRAGMENTS += ["'s", "'ll", "the", "<|endoftext|>", "<s>"]


def make_tokenizer_edge_cases():
    rng = random.Random(4)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(800)]
    texts += [
        "=" * 30_000,
        " " * 5000 + "x",
        "many words make a text longer than a block " * 50_000,
    ]
    return make_edge_case_documents() + [
        (1000 + i, text, "c") for i, text in enumerate(texts)
    ]


def build_reference_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "expected", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@functools.cache
def build_reference_token_counter(name):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=str(vocabulary_file(name)))
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(str(vocabulary_file(name)))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, vocabulary_file(RANK_FILE))


@settings(deadline=None)
@given(
    st.randoms(use_true_random=True),
    st.lists(st.text("ab", min_size=1, max_size=60), min_size=10, max_size=10),
)
def test_backtracking_encoder_matches_tiktoken_on_random_vocabularies(rng, texts):
    ranks, tokens = dict(BYTE_RANKS), [b"a", b"b"]
    for _ in range(25):
        token = rng.choice(tokens) + rng.choice(tokens)
        if (
            len(build_reference_encoding(ranks, ".+").encode_ordinary(token.decode()))
            == 2
        ):
            ranks[token] = len(ranks)
            tokens.append(token)
    encoder = PieceEncoder(*build_merge_tables(ranks))
    reference = build_reference_encoding(ranks, ".+")
    assert [encoder.encode(text.encode()) for text in texts] == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_token_unreachable_by_merges_only_matches_whole_piece():
    encoder = PieceEncoder(*build_merge_tables(BYTE_RANKS | {b"abc": 256}))
    assert (encoder.encode(b"abc"), encoder.encode(b"abcd")) == ([256], list(b"abcd"))


@pytest.mark.parametrize(
    "ranks",
    [{b"a": 0}, BYTE_RANKS | {b"abc": 256, b"ab": 257}],
    ids=["lacks bytes", "out of order"],
)
def test_rejects_invalid_vocabularies(ranks):
    with pytest.raises(ValueError):
        build_merge_tables(ranks)


def test_bounded_cache_evicts_entries_when_full(monkeypatch):
    monkeypatch.setattr(memo, "MEMO_ENTRIES", 3)
    squares = memo.BoundedCache(lambda x: x**2)
    assert [squares[x] for x in range(8)] == [x**2 for x in range(8)]
    assert len(squares) <= 3


def test_edge_case_encoding_matches_tiktoken_and_round_trips(spark, codec):
    rows = make_tokenizer_edge_cases()
    reference = build_reference_encoding(read_ranks(vocabulary_file(RANK_FILE)))
    docs_df = with_conflicting_columns(
        frame(spark, rows, DOCUMENTS_SCHEMA), "token_ids"
    )
    result = (
        codec.encode(docs_df).withColumn("decoded", codec.decode("token_ids")).collect()
    )
    assert_rows_preserved(result, rows)
    for row in result:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_invalid_token_ids_decode_to_null(spark, codec):
    token_ids_df = frame(
        spark,
        enumerate([[0, 1], [], None, [0, None], [-1], [10**6]]),
        "n int, ids array<int>",
    )
    assert [
        row[1]
        for row in sorted(token_ids_df.select("n", codec.decode("ids")).collect())
    ] == [b'!"', b"", *[None] * 4]


def test_invalid_utf8_is_tokenized_as_replacement_character(spark, codec):
    # Synthetic text with deliberately invalid UTF-8.
    docs_df = spark.sql(
        "SELECT 1 AS doc_id, explode(array(string(X'61FF20E2'), 'a� �')) AS text"
    )
    counts_df = count_tokens(
        codec.encode(docs_df), vocabulary_file(COUNTING_VOCABULARY)
    )
    invalid_row, replacement_row = counts_df.select("token_ids", "n_tokens").collect()
    assert invalid_row == replacement_row


@pytest.mark.parametrize(
    "name", [COUNTING_VOCABULARY, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_token_counts_match_reference_tokenizer(spark, name):
    rows = make_tokenizer_edge_cases()
    docs_df = with_conflicting_columns(frame(spark, rows, DOCUMENTS_SCHEMA), "n_tokens")
    result = count_tokens(docs_df, vocabulary_file(name)).collect()
    assert_rows_preserved(result, rows)
    assert [
        row.text[:80]
        for row in result
        if row.n_tokens != build_reference_token_counter(name)(row.text or "")
    ] == []


def test_empty_input_returns_no_rows(no_docs, codec):
    assert codec.encode(no_docs).collect() == []
    assert count_tokens(no_docs, vocabulary_file(COUNTING_VOCABULARY)).collect() == []


def test_queries_match_reference_tokenizers(spark, sample_dir):
    texts = dict(sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text")))
    ranks = read_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    encoded = map(build_reference_encoding(ranks).encode_ordinary, texts.values())
    assert sorted(queries.byte_pair_round_trip(spark, sample_dir).collect()) == [
        (
            doc_id,
            len(token_ids),
            sha256(np.array(token_ids, "<u4").tobytes()),
            sha256(texts[doc_id]),
        )
        for doc_id, token_ids in zip(texts, encoded, strict=True)
    ]
    counts = map(build_reference_token_counter("byte_bpe_50k.json"), texts.values())
    assert sorted(queries.token_counts(spark, sample_dir).collect()) == [
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in zip(texts, counts, strict=True)
    ]
