"""Detect secrets in texts and use ownership to tell live credentials from copied examples. No Python runs in tasks.

A value shared by many owners across many repositories comes from documentation or a template. A random-looking value
with few owners is probably a working credential. Only hashes of values are shuffled or stored.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitscore.llm.frames import (
    ROW_KEY,
    doc_id,
    salted_join,
    stored,
    text_bytes,
    text_hash,
    unique_column_name,
    join_on_row_key,
)

# Maps each secret kind to (pattern, minimum value length). Each pattern ends with the value as its only capture group.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
    "bare": (
        r"(?<![\w+-])(?=[\w+-]{16})(?=[A-Za-z_+-]*+\d)(?=[\d_+-]*+[A-Za-z])([\w+-]+)",
        16,
    ),
}
# Matches of these kinds are always reported. Bare values also require corpus-level evidence.
BASE_SECRET_KINDS = ("assign", "access", "hex")

# Common placeholders for real credentials.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|changeme|your[_-]|xxxx|12345678"
)
_MIN_DISTINCT_CHARACTERS = 6
# Generated keys switch often between digits, uppercase and lowercase; identifiers that contain a number do not.
_CHAR_CLASS_TRANSITION_PATTERN = r"\d(?=[A-Za-z])|[A-Za-z](?=\d)|[a-z](?=[A-Z])"
_TRANSITION_RATE_THRESHOLD = 0.25
REDACTION_MARKERS = {
    "live": "<SECRET>",
    "example": "<EXAMPLE>",
    "placeholder": "<EXAMPLE>",
}


@dataclass(frozen=True)
class OwnershipConfig:
    """Owner and repository column names, and the minimum count of each for a value to be classified as an example."""

    owner: str = "owner"
    repository: str = "repository"
    example_owners: int = 3
    example_repositories: int = 5


@dataclass(frozen=True)
class SecretScan:
    """``documents`` has the input rows with their ``secrets``; ``values`` has the counts and verdict for each hash."""

    documents: DataFrame
    values: DataFrame


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an integer array, doubling the stride on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        combined = F.transform(
            acc,
            lambda value, index: combine(
                value, F.zeroifnull(F.get(acc, index - stride))
            ),
        )
        return F.when(stride < F.size(acc), combined).otherwise(acc)

    return F.aggregate(
        F.lit([1 << power for power in range(31)]), values.cast("array<int>"), scan_step
    )


def _match_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
    gaps = F.slice("gaps", 1, F.size("match"))
    return _prefix_scan(
        F.zip_with(gaps, "match", lambda gap, match: length_fn(gap) + length_fn(match)),
        add,
    )


def _extract_candidates(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return one row per match whose value meets the minimum length. Offsets are cumulative match and gap lengths."""
    rules = (
        F.struct(
            F.lit(kind).alias("kind"),
            F.lit(pattern).alias("pattern"),
            F.lit(min_length).alias("least"),
        ).withField("match", F.regexp_extract_all("text", F.lit(pattern), 0))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
    )
    exploded_matches = F.inline(F.arrays_zip("match", "end", "byte_end"))
    value, length = F.col("value"), F.length("value")
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    has_many_transitions = (
        F.regexp_count(value, F.lit(_CHAR_CLASS_TRANSITION_PATTERN))
        >= _TRANSITION_RATE_THRESHOLD * length
    )
    return (
        docs.select(
            doc_id(),
            text_bytes().cast("string").alias("text"),
            F.xxhash64(ownership.owner).alias("owner"),
            F.xxhash64(ownership.repository).alias("repository"),
        )
        .select(
            "*",
            F.inline(F.filter(F.array(*rules), lambda rule: F.size(rule.match) > 0)),
        )
        .withColumns(
            {"text_hash": text_hash(), "gaps": F.split("text", F.col("pattern"))}
        )
        .withColumns(
            {
                "end": _match_end_offsets(F.length),
                "byte_end": _match_end_offsets(F.octet_length),
            }
        )
        .select(
            *ROW_KEY,
            "owner",
            "repository",
            "kind",
            "pattern",
            "least",
            exploded_matches
        )
        .withColumn("value", F.expr("regexp_extract(match, pattern, 1)"))
        .filter(length >= F.col("least"))
        .withColumns(
            {
                "start": F.col("end") - length,
                "match_start": F.col("end") - F.length("match"),
                "value_hash": F.sha2(value, 256),
                "plausible": has_enough_distinct_chars
                & ~value.rlike(_PLACEHOLDER_PATTERN),
                "telling": F.col("kind").isin(*BASE_SECRET_KINDS)
                | has_many_transitions & value.rlike("[A-Z]") & value.rlike("[a-z]"),
            }
        )
        .drop("pattern", "least", "match", "value")
    )


def _aggregate_value_stats(
    candidates: DataFrame, ownership: OwnershipConfig
) -> DataFrame:
    """Count each value's repositories and owners and assign a verdict. Every step pre-aggregates before its shuffle."""
    flag_aggs = F.bool_or("plausible").alias("plausible"), F.bool_or("telling").alias(
        "telling"
    )
    per_repository = candidates.groupBy("value_hash", "owner", "repository").agg(
        *flag_aggs
    )
    per_owner = per_repository.groupBy("value_hash", "owner").agg(
        *flag_aggs, F.count("*").alias("n_repositories")
    )
    count_aggs = F.sum("n_repositories").alias("n_repositories"), F.count("*").alias(
        "n_owners"
    )
    is_example = F.col("n_owners") >= ownership.example_owners
    is_example &= F.col("n_repositories") >= ownership.example_repositories
    verdict = (
        F.when(is_example, "example")
        .when(F.col("plausible"), "live")
        .otherwise("placeholder")
    )
    return (
        per_owner.groupBy("value_hash")
        .agg(*flag_aggs, *count_aggs)
        .withColumn("verdict", verdict)
        .drop("plausible")
    )


def _with_previous_max_end(spans: Column, end_field: str) -> Column:
    """Add a ``reach`` field to each of the sorted spans: the maximum ``end_field`` of all preceding spans."""
    previous_max_ends = F.slice(
        F.array_prepend(_prefix_scan(spans[end_field], F.greatest), 0), 1, F.size(spans)
    )
    return F.zip_with(
        spans, previous_max_ends, lambda span, max_end: span.withField("reach", max_end)
    )


def _with_secrets(
    docs: DataFrame, secrets_col: str, ownership: OwnershipConfig
) -> SecretScan:
    candidates = stored(_extract_candidates(docs, ownership), "secret-candidates")
    value_stats = stored(_aggregate_value_stats(candidates, ownership), "secret-values")
    locations = candidates.select(
        *ROW_KEY, "kind", "start", "end", "byte_end", "value_hash", "match_start"
    )
    kind_order = F.array_position(F.lit(list(SECRET_PATTERNS)), F.col("kind")).alias(
        "order"
    )
    value_fields = ("verdict", "n_repositories", "n_owners", "value_hash")
    span_struct = F.struct(
        "start", kind_order, "end", "byte_end", "kind", *value_fields, "match_start"
    )
    reported_spans = F.filter(
        _with_previous_max_end(F.col("spans"), "end"),
        lambda span: span.kind.isin(*BASE_SECRET_KINDS) | (span.end > span.reach),
    )
    secrets_per_doc = (
        salted_join(locations, value_stats, "value_hash", spread_by="doc_id")
        .filter(
            F.col("kind").isin(*BASE_SECRET_KINDS)
            | F.expr("telling AND verdict = 'live'")
        )
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_set(span_struct)).alias("spans"))
        .select(
            *ROW_KEY,
            F.transform(
                reported_spans, lambda span: span.dropFields("order", "reach")
            ).alias(secrets_col)
        )
    )
    annotated = join_on_row_key(docs, secrets_per_doc, secrets_col).withColumn(
        secrets_col, F.coalesce(secrets_col, F.array())
    )
    return SecretScan(annotated, value_stats.drop("telling"))


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> SecretScan:
    """Add a ``secrets`` array to each document, sorted by start offset and then by kind in ``SECRET_PATTERNS`` order.

    Each secret has a ``kind``, the ``start`` and ``end`` of its value (zero-based code points, end exclusive), the end
    offset in bytes, the value's hash, its corpus-wide repository and owner counts, and a ``verdict``:
    ``example`` if it is widely copied, ``placeholder`` if it does not look real, and ``live`` otherwise.
    ``match_start`` is the offset of the full match: the keyword for an assignment, and the value for other kinds.

    All matches of the base kinds are reported, even if they overlap. A ``bare`` value (no keyword or known format) is
    reported only if it is live, is not contained in another secret, and either looks generated or matches a base kind
    anywhere in the corpus.

    Null and empty texts have no secrets. Null owners count as a single owner, and an owner's null repositories as a
    single repository. Duplicate rows and rows without an id get the secrets of their own text and do not inflate the
    counts. Other columns are preserved, but an existing ``secrets`` column is overwritten. Empty input produces empty
    results.
    """
    secrets_col = unique_column_name(docs, "secrets")
    scan = _with_secrets(docs, secrets_col, ownership)
    return SecretScan(
        scan.documents.withColumn("secrets", F.col(secrets_col)).drop(secrets_col),
        scan.values,
    )


def redact_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Replace each secret found by ``scan_secrets`` with the marker for its verdict, preserving all rows and columns.

    Overlapping secrets collapse into the first secret's marker. Texts without secrets, including nulls, are unchanged.
    """
    secrets_col = unique_column_name(docs, "secrets")
    bytes_col = unique_column_name(docs, "bytes")
    spans = F.col(secrets_col)
    markers = F.create_map(
        *(F.lit(part) for entry in REDACTION_MARKERS.items() for part in entry)
    )

    def concat_gap_and_marker(span: Column) -> Column:
        # Values are ASCII, and slicing by byte avoids the scan from the start that slicing by character requires.
        gap_length = span.byte_end - (span.end - span.start) - span.reach
        return F.when(
            gap_length >= 0,
            F.concat(
                F.substring(bytes_col, span.reach + 1, gap_length).cast("string"),
                markers[span.verdict],
            ),
        )

    suffix = F.substring(
        bytes_col, F.array_max(spans.byte_end) + 1, F.length(bytes_col)
    ).cast("string")
    redacted = F.concat(
        F.array_join(
            F.transform(
                _with_previous_max_end(spans, "byte_end"), concat_gap_and_marker
            ),
            "",
        ),
        suffix,
    )
    annotated = _with_secrets(docs, secrets_col, ownership).documents.withColumn(
        bytes_col, text_bytes()
    )
    return annotated.withColumn(
        "text", F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))
    ).drop(secrets_col, bytes_col)
