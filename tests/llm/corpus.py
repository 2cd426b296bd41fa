"""Synthetic test documents covering every edge case the operators are expected to handle."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from habitscore.frames import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "ös", "ña", "the", "水", "Zo", "ex", "b7"]


def frame(spark, rows, schema):
    return create_small_dataframe(spark, rows, schema).repartition(3)


def read_sample_rows(data_dir, table, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def make_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(seed, count):
    return " ".join(make_words(seed, count))


def make_edited_text(seed, count, *edit_positions):
    return " ".join(
        f"edit{i}" if i in edit_positions else word
        for i, word in enumerate(make_words(seed, count))
    )


def make_edge_case_documents():
    common_text = make_text("common", 30)
    rows = [
        (10 + n, f"{make_text(n, n % 17)} {common_text}\n{make_text(-n - 100, n % 5)}")
        for n in range(60)
    ]
    rows += [(100 + n, make_text("copy", 40)) for n in range(20)]
    rows += [(200 + n, make_edited_text("near", 150, 3 * n)) for n in range(25)]
    rows += [
        (300 + n, " ".join(make_words("chain", 400)[8 * (7 * n % 20) :][:100]))
        for n in range(20)
    ]
    rows += [
        (400, None),
        (401, None),
        (402, ""),
        (403, " \t\r\n"),
        (404, "two words"),
        (405, "Two  WORDS"),
    ]
    rows += [
        (500, make_text("long", 12_000)),
        (501, make_edited_text("long", 12_000, 5, 7000)),
        (-7, make_text("long", 20)),
    ]
    rows += [
        (600, "a" * 9000),
        (601, "a" * 70),
        (602, "no " * 400),
        (603, "yes " + "no " * 20),
        (604, "\x00" * 120),
    ]
    rows += [
        (605, "\x00" * 50 + "x"),
        (606, common_text.replace(" ", "\x0b\t")),
        (607, common_text.replace(" ", " ")),
    ]
    rows += [
        (700, make_text("twice", 30)),
        (700, make_text("twice", 30)),
        (701, make_text("twice", 25)),
        (701, make_text("other", 25)),
    ]
    rows += [
        (None, make_text("nameless", 30)),
        (800, make_text("nameless", 30)),
        (None, make_text("copy", 40)),
    ]
    rows += [
        (2**63 - 1, make_text("copy", 40)),
        (900, f"{make_text('echo', 20)} {make_text('echo', 20)}"),
    ]
    return [
        (doc_id, text, [None, "a", "b", "b"][i % 4])
        for i, (doc_id, text) in enumerate(rows)
    ]


def with_conflicting_columns(docs_df, *column_names):
    """Add the given columns plus a dotted one that requires quoting, each with its own name as the value."""
    return docs_df.withColumns(
        {name: F.lit(name) for name in (*column_names, "odd.name")}
    )


def assert_rows_preserved(actual_rows, expected_rows, *column_names):
    assert Counter(
        (row.doc_id, row.text, row.source) for row in actual_rows
    ) == Counter(expected_rows)
    assert all(
        row[name] == name for row in actual_rows for name in (*column_names, "odd.name")
    )
