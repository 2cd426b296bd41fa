"""Brute-force reference implementations of the operators. Input rows start with an id and a text."""

import hashlib
import re
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}


def sha256(data):
    return hashlib.sha256(
        data if isinstance(data, bytes) else data.encode()
    ).hexdigest()


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def sliding_windows(items, width):
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def positions_to_intervals(positions):
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(pos + 1 for pos in positions if pos + 1 not in positions),
            strict=True,
        )
    )


def find_duplicate_positions(rows, tokenize, width):
    """Map each (id, text) to the token positions covered by an n-gram that also occurs under a smaller id."""
    ngrams_by_doc = {
        (doc_id, text): sliding_windows(tokenize(text or ""), width)
        for doc_id, text, *_ in rows
    }
    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in ngrams_by_doc if row[0] is not None), key=lambda row: -row[0]
    ):
        min_id_by_ngram.update(dict.fromkeys(ngrams_by_doc[doc_id, text], doc_id))
    return {
        (doc_id, text): {
            pos
            for start, ngram in enumerate(ngrams)
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
            for pos in range(start, start + width)
        }
        for (doc_id, text), ngrams in ngrams_by_doc.items()
    }


def find_benchmark_matches(text, items, width=10):
    """Return the word count, the contaminated word positions and the ids of the matching benchmark items."""

    def tokenize(raw_text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(raw_text))
        )

    words = tokenize(text)
    positions = set()
    item_ids = set()
    for item_id, item_text in items:
        size = min(len(tokenize(item_text)), width)
        item_ngrams = set(sliding_windows(tokenize(item_text), size)) - {()}
        for start, ngram in enumerate(sliding_windows(words, size)):
            if ngram in item_ngrams:
                positions.update(range(start, start + size))
                item_ids.add(item_id)
    return len(words), positions, sorted(map(str, item_ids - {None}))


def classes(ids, edges):
    """Map each id to its degree and the smallest id in its connected component."""
    neighbours = {node: set() for node in ids}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {node: (len(neighbours[node]), component_ids[node]) for node in ids}


def cluster_by_jaccard(texts, width=5, threshold=0.8):
    words_by_doc = {
        doc_id: tuple(WORD_PATTERN.findall(lower_ascii(text)))
        for doc_id, text in texts.items()
    }
    ngrams = {
        doc_id: set(sliding_windows(words, min(width, len(words))))
        for doc_id, words in words_by_doc.items()
        if words
    }

    def is_similar(left, right):
        intersection_size = len(left & right)
        return (
            intersection_size / (len(left) + len(right) - intersection_size)
            >= threshold
        )

    return classes(
        texts,
        [
            (left, right)
            for left, right in combinations(ngrams, 2)
            if is_similar(ngrams[left], ngrams[right])
        ],
    )


def find_secret_spans(text, group=1):
    """Return (kind, start, end) for each secret value, or for each full match if ``group`` is 0."""
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
