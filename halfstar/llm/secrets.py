"""Find and redact credentials using only built-in Spark functions.

Each rule's regex is compiled to a trigram index query and is evaluated only on the candidate
documents that the query returns. A rule with no required trigrams is evaluated on all documents.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from halfstar.llm.columns import let, packed, prefix_scan, unpack_row, sanitise_text
from halfstar.llm.trigrams import (
    MATCH_ALL,
    posting_bit,
    posting_block,
    search_index,
    build_trigram_index,
    build_trigram_query,
)
from halfstar.operators.joins import lookup_join
from halfstar.runtime import materialize


class Rule(NamedTuple):
    """A detection rule that captures `group` from leftmost, non-overlapping `pattern` matches.

    Matches must be non-empty, and the group must end where the match ends. A match whose group is
    shorter than `min_length` is dropped. With `whole_match`, the span also covers the text before
    the group, such as the variable name in an assignment.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The published formats of other common credentials.
FORMAT_RULES = (
    Rule("github", r"\bgh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@\[\]]+)(?=@)", group=1),
)

RULES = BASE_RULES + FORMAT_RULES

# Reported spans cover the whole assignment, whereas redaction replaces only the value.
REPORT_RULES = (
    tuple(rule._replace(whole_match=True) for rule in BASE_RULES) + FORMAT_RULES
)

REDACTION_MARKER = "[REDACTED]"
UTF32_BOM = b"\x00\x00\xfe\xff"


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a `secrets` column to `docs`, replacing any existing column with that name.

    It is an array of `(start, rule, end, kind)`, sorted by start and then by position in `rules`.
    Offsets are in code points, with the end exclusive. Secrets of different kinds may overlap.
    Null or empty text has no secrets, rows with null or duplicate ids are scanned independently,
    and an empty input returns no rows. `index` is an optional precomputed `build_trigram_index`
    result for these documents.
    """
    return unpack_row(_scan_documents(docs, rules, index), secrets=col("secrets"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Replace each secret, or each run of overlapping secrets, with `REDACTION_MARKER`.

    If present, `n_chars` is updated to match the redacted text. Rows without secrets are unchanged.
    """
    has_secrets = size("secrets") > 0
    redacted = when(has_secrets, _redact_text(col("text"), col("secrets")))
    rows = _scan_documents(docs, rules, index).select("row", redacted.alias("text"))
    updates = {"text": coalesce("text", "row.text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(length("text"), "row.n_chars")
    return unpack_row(rows, **updates)


def _scan_documents(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    """Apply `rules` to `docs` and return `[row, text, secrets]`."""
    rows = packed(docs, block=posting_block(col("doc_id")))
    queries = {
        f"rule_{i}": build_trigram_query(rule.pattern) for i, rule in enumerate(rules)
    }
    queries = {name: query for name, query in queries.items() if query != MATCH_ALL}
    if queries:
        candidates = search_index(
            build_trigram_index(docs) if index is None else index, queries
        )
        rows = lookup_join(rows, materialize(candidates), "block")
    rows = rows.withColumn("text", sanitise_text("row.text"))

    rule_spans = []
    for i, rule in enumerate(rules):
        is_match = col("text").rlike(rule.pattern)
        if f"rule_{i}" in queries:
            candidate_bit = coalesce(f"rule_{i}", lit(0)).bitwiseAND(
                posting_bit(col("row.doc_id"))
            )
            is_match = (candidate_bit != 0) & is_match
        rule_spans.append(
            when(is_match, _find_match_spans(col("text"), rule, i)).otherwise(array())
        )
    return rows.select("row", "text", sort_array(concat(*rule_spans)).alias("secrets"))


def _find_match_spans(text: Column, rule: Rule, rule_idx: int) -> Column:
    """Compute spans from cumulative gap and match lengths, as Spark exposes no match offsets."""

    def to_span(end: Column, secret: Column) -> Column:
        start = (end - length(secret)).alias("start")
        kind = lit(rule.kind).alias("kind")
        return struct(start, lit(rule_idx).alias("rule"), end.alias("end"), kind)

    matches, secrets = (
        regexp_extract_all(text, lit(rule.pattern), i) for i in (0, rule.group)
    )
    lengths = zip_with(
        split(text, rule.pattern),
        matches,
        lambda gap, match: length(gap) + length(match),
    )
    spans = zip_with(
        prefix_scan(lengths, operator.add),
        matches if rule.whole_match else secrets,
        to_span,
    )
    nullable_spans = zip_with(
        spans,
        secrets,
        lambda span, secret: when(length(secret) >= rule.min_length, span),
    )
    return F.filter(nullable_spans, lambda span: span.isNotNull())


def _redact_text(text: Column, secrets: Column) -> Column:
    """Redact `secrets` by slicing in UTF-32, so that each offset lookup takes constant time."""

    def build_redacted_text(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(inputs["wide"], 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(UTF32_BOM), segment), "UTF-32")

        def redact_segment(secret: Column, i: Column) -> Column:
            prev_end = coalesce(get(inputs["reach"], i - 1), lit(0))
            segment = concat(
                slice_text(prev_end, secret["start"]), lit(REDACTION_MARKER)
            )
            return when(secret["start"] >= prev_end, segment)

        suffix = slice_text(element_at(inputs["reach"], -1), length(text))
        return concat(array_join(transform(secrets, redact_segment), ""), suffix)

    running_max_end = prefix_scan(secrets["end"], greatest).alias("reach")
    return let(
        struct(encode(text, "UTF-32").alias("wide"), running_max_end),
        build_redacted_text,
    )
