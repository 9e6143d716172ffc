"""Tests for the trigram index and secret scanning against Python's regular expressions."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size

from halfstar.llm.secrets import (
    FORMAT_RULES,
    REDACTION_MARKER,
    RULES,
    find_secrets,
    redact_secrets,
)
from halfstar.llm.trigrams import (
    MATCH_ALL,
    Query,
    search_index,
    build_trigram_index,
    build_trigram_query,
)
from halfstar.runtime import materialize
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan

# These are all fake credentials for testing.
FRAGMENTS = [
    'token = "' + "0123456789abcdef" * 2 + '"',
    "PassWord':  'hunter2hunter2",
    "api_key=short",
    "APIKEY:abcdefgh",
    "token: secret: swallowed-by-a-failing-match",
    "AKIA" + "X" * 12,
    "AKIA" + "X" * 11,
    "f" * 31,
    "ghp_" + "x" * 36,
    "xoxb-" + "0" * 12,
    "sk_live_" + "x" * 16,
    "AIza" + "x" * 35,
    "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "-----BEGIN RSA PRIVATE KEY-----\nxxxx\n-----END RSA PRIVATE KEY-----",
    "https://user:made-up@example.com",
    "🙂 İß é",
    "plain words",
]

PATTERNS = [rule.pattern for rule in RULES] + [
    r"a(bc|de)+f?ghi",
    r"(abc|x)(def)*[gh]{2,3}ij",
    r"[ab][cd][ef][gh][ij]k.lmn",
    r"(?i)caf[eé] [^x]bar(?=baz)\w+",
]


# Reference specification of the base rules: `(kind, pattern, capture group, minimum length)`.
SECRET_NAME_PATTERN = "(?ai:(password|passwd|secret|token|api_?key))"
BASIC_KINDS = [
    (
        "assign",
        SECRET_NAME_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def spans(text, whole_kinds=()):
    rules = [*BASIC_KINDS, *(rule[:4] for rule in FORMAT_RULES)]
    return sorted(
        (
            match.start(0 if kind in whole_kinds else group),
            rule_index,
            match.end(),
            kind,
        )
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )


def redacted(text):
    parts, last_end = [], 0
    for start, _, end, _ in spans(text):
        if start >= last_end:
            parts += [text[last_end:start], REDACTION_MARKER]
        last_end = max(last_end, end)
    return "".join(parts) + text[last_end:]


def satisfies(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return {"and": all, "or": any}[query.operator](
        satisfies(text, term) for term in query.terms
    )


def test_builds_trigram_queries_for_simple_patterns():
    assert build_trigram_query("AKIA[A-Z0-9]+") == Query("and", ("aki", "kia"))
    assert build_trigram_query("abcd|xyz") == Query(
        "or", (Query("and", ("abc", "bcd")), "xyz")
    )
    assert build_trigram_query("abcd|x") == build_trigram_query("(abc)*") == MATCH_ALL
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@settings(deadline=None, max_examples=200)
@given(st.data())
def test_trigram_queries_have_no_false_negatives(data):
    pattern = data.draw(st.sampled_from(PATTERNS))
    text = data.draw(st.from_regex(pattern, alphabet=st.characters(max_codepoint=255)))
    assert satisfies(text, build_trigram_query(pattern))


def test_search_index_intersects_posting_lists(spark):
    docs = documents(
        spark, [(0, "ABCD"), (1, "abc"), (2, "bcd é abc"), (65, "xyz"), (200, "bcd")]
    )
    result = search_index(
        build_trigram_index(docs), {"hits": build_trigram_query("abcd|xyz")}
    )
    assert_same_rows(result, [(0, 0b101), (1, 0b10)])


def test_spans_and_redaction_match_brute_force(spark):
    rng = random.Random(1)
    separators = [" ", "\n", "f "]
    texts = [
        rng.choice(separators).join(rng.choices(FRAGMENTS, k=i % 6)) for i in range(150)
    ]
    docs = documents(spark, enumerate(texts))
    result = find_secrets(docs)
    assert [row.secrets for row in sorted(result.collect())] == list(map(spans, texts))
    assert {span[3] for text in texts for span in spans(text)} == {
        rule.kind for rule in RULES
    }
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))

    redacted_df = redact_secrets(docs, index=materialize(build_trigram_index(docs)))
    assert_same_rows(redacted_df, enumerate(map(redacted, texts)))
    assert not any(spans(redacted(text)) for text in texts)


def test_handles_edge_case_rows(spark, no_broadcast):
    many_secrets_text = "﻿é token=abcdefgh " * 20_000
    rows = [
        *edge_case_rows(),
        (None, FRAGMENTS[0]),
        (-9007, FRAGMENTS[1]),
        (2**63 - 1, many_secrets_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", lit(-1).cast("bigint")
    )
    counts = find_secrets(docs).select("doc_id", size("secrets"))
    assert_same_rows(counts, [(doc_id, len(spans(text))) for doc_id, text in rows])

    redacted_df = redact_secrets(docs)
    assert redacted_df.dtypes == docs.dtypes
    expected = [
        (redacted(t), len(redacted(t))) if spans(t) else (t, -1) for _, t in rows
    ]
    assert_same_rows(redacted_df.select("text", "n_chars"), expected)
