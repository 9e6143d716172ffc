"""Find text passages that are similar to licence templates, using only built-in Spark functions.

Text is split into segments at line and sentence ends, at comment delimiters and before "and" and
"or". A passage is any run of segments that is at most slightly longer than the template. Its terms
are its word unigrams and bigrams, and it is scored by TF-IDF cosine similarity.

A term's weight is `(1 + ln count) * ln((1 + F) / df)`, where `df` of the `F` template families use
it. `COMMON_PHRASES` count as used by every family, and out-of-vocabulary terms have an IDF of 1.
The weights thus emphasise what distinguishes licences, and a text's result is independent of the
other texts in the scan.

Passages are never enumerated. The norm of a template's vector restricted to a passage's terms is an
upper bound on their cosine similarity, which prunes nearly all candidates with no false negatives:

1. A template's keys are a set of terms without which the bound falls below the threshold. Only
   texts and tiles (overlapping chunks) that contain a key are kept, and a start position is paired
   with a template only if one of its keys is within `reach`, the maximum passage length in words.
2. The bound is computed for the window of `reach` words from each such start position.
3. Running sums over the window give the similarity of every passage with that start in one pass.
"""

from __future__ import annotations

import collections
import itertools
import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_position,
    array_prepend,
    array_remove,
    array_repeat,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from halfstar.llm.columns import (
    with_materialised_column,
    nested_literal,
    build_literal_lookup,
    let,
)
from halfstar.llm.licence_texts import COMMON_PHRASES, RESTRICTION_TERMS, Template
from halfstar.runtime import literal_table

WORD_PATTERN = r"\p{L}+|\d+(?:\.[1-9]\d*)?"
SEGMENT_BREAK_PATTERN = r"[.!?:;]\s|\n|/\*|\*/|<!--|-->|\"{3}|'{3}|\s(?=(?:and|or)\s)"

# (pattern, replacement) pairs that normalise spelling variants in lowercased text.
NORMALISATION_RULES = (
    (r"\.(?<=\d\.)0\b|v(?<=\bv|gplv)(?:ersion|\.)?\W{0,9}(?=\d)", " "),
    (r"[ -](?:(?=commercial)(?<=non.)|(?=alike)(?<=share.)|(?=deriv)(?<=no.))", ""),
    ("licenc", "licens"),
    ("noderivs", "noderivatives"),
)

# A passage may exceed its template's word count by 25% or by this many words, whichever is greater.
SLACK_WORDS = 16

UNKNOWN_TERM_IDF = 1.0
RARE_TERM_CHARACTERS = 11
TOLERANCE = 1e-9

# Score multiplier for a vague or conflicting match, relative to an unambiguous one.
LOW_CONFIDENCE_THRESHOLD = 0.7

# Terms are encoded as ids: their index in the template vocabulary, or a negative hash if unknown.
TEMPLATE_SCHEMA = (
    "template INT, licence STRING, family STRING, is_name BOOLEAN, cites ARRAY<STRING>, "
    "is_open BOOLEAN, reach INT, norm DOUBLE, expected ARRAY<BIGINT>, fewest INT, "
    "required ARRAY<BIGINT>, forbidden ARRAY<BIGINT>"
)
MATCH_KEY = ["digest", "template", "start"]


class TemplateIndex:
    """Index of template unit vectors and the key terms needed to reach `min_similarity`."""

    def __init__(
        self, spark: SparkSession, templates: Iterable[tuple], min_similarity: float
    ):
        if not 0 < min_similarity <= 1:
            raise ValueError("min_similarity must lie between 0 and 1")
        self.floor = min_similarity - TOLERANCE
        self.templates = [Template(*template) for template in templates]
        texts = [*(template.text for template in self.templates), *COMMON_PHRASES]
        texts = literal_table(spark, zip(texts), "text STRING")
        term_rows = texts.select(
            _unigrams_and_bigrams(_extract_words(_normalise_text(col("text"))))
        ).collect()
        counts = [collections.Counter(terms) for (terms,) in term_rows]
        counts, common_counts = (
            counts[: len(self.templates)],
            counts[len(self.templates) :],
        )

        self.idf = self._inverse_frequencies(counts, common_counts)
        self._numbers = {term: term_id for term_id, term in enumerate(self.idf)}
        rows = list(self._rows(counts))
        self._table = literal_table(
            spark, map(self._with_numbers, rows), TEMPLATE_SCHEMA
        )
        self._longest_reach = max((row["reach"] for row in rows), default=1)
        self._keyed, postings = collections.defaultdict(list), {
            term: {} for term in self.idf
        }
        for row in rows:
            for term, weight in row["expected"].items():
                postings[term][row["template"]] = weight
            for key in self._keys(row["expected"]):
                self._keyed[key].append(
                    {name: row[name] for name in ("template", "reach")}
                )
        postings = [
            {"in": list(weights), "weights": [0.0, *weights.values()]}
            for weights in postings.values()
        ]
        self._postings = nested_literal(
            postings, "ARRAY<STRUCT<in ARRAY<INT>, weights ARRAY<DOUBLE>>>"
        )

    def licences(self) -> set[str]:
        """Return the licences that have a template, excluding families with no version specified."""
        families = {template.family for template in self.templates if template.version}
        return {template.licence for template in self.templates} - families

    def may_match(self, text: Column) -> Column:
        """Return a prefilter condition that is false only if no passage of the text can match."""
        return self._has_key(_extract_words(_normalise_text(text)))

    def match(self, texts: DataFrame) -> DataFrame:
        """Return the best passage that meets the threshold per `[digest, text]` row, start and template.

        The result has the `MATCH_KEY` columns, the `end` word position, the `similarity` and the
        template metadata. `is_vague` flags a passage that omits a version or restriction needed to
        identify the licence, and `conflicts` one that adds a restriction. Ties go to the shortest
        passage.
        """
        windows = self._starts(self._tiles(texts)).join(
            broadcast(self._table), "template"
        )
        windows = with_materialised_column(
            windows, "terms", F.slice("terms", 1, 2 * col("reach") - 1)
        )
        windows = with_materialised_column(
            windows, "shared", array_intersect("terms", "expected")
        )
        squared_bound = aggregate(
            "shared", lit(0.0), lambda acc, t: acc + self._expected(t) ** 2
        )
        candidates = windows.filter(
            (size("shared") >= col("fewest")) & (squared_bound >= self.floor**2)
        )
        idf = nested_literal(list(self.idf.values()), "ARRAY<DOUBLE>")
        scored = with_materialised_column(
            candidates, "best", _find_best_passage(idf, self._expected)
        )

        start, last = col("start"), col("best.last")
        passage = F.slice("terms", 1, 2 * last + 1)
        segment_offsets = transform(
            F.slice("closes", 1, last), lambda is_end, i: when(is_end, i + 1)
        )
        segments = transform(
            array_prepend(array_compact(segment_offsets), 0),
            lambda offset: start + offset,
        )
        missing_terms = array_except("required", passage)
        return scored.filter(col("best.cosine") >= self.floor).select(
            *MATCH_KEY,
            (start + last).alias("end"),
            F.round("best.cosine", 9).alias("similarity"),
            *("licence", "family", "is_name", "cites", "norm"),
            (col("is_open") | (size(missing_terms) > 0)).alias("is_vague"),
            arrays_overlap("forbidden", passage).alias("conflicts"),
            segments.alias("segments"),
        )

    def _inverse_frequencies(
        self, counts: list[dict], common_counts: list[dict]
    ) -> dict[str, float]:
        families = {template.family for template in self.templates}
        families_by_term = collections.defaultdict(set)
        for template, terms in zip(self.templates, counts):
            for term in terms:
                families_by_term[term].add(template.family)
        families_by_term |= dict.fromkeys(itertools.chain(*common_counts), families)
        idf = {
            t: math.log((1 + len(families)) / len(used_by))
            for t, used_by in families_by_term.items()
            if used_by
        }
        return dict.fromkeys(RESTRICTION_TERMS, UNKNOWN_TERM_IDF) | idf

    def _rows(self, counts: list[dict]) -> Iterable[dict]:
        """Yield `TEMPLATE_SCHEMA` rows. Restrictions in a licence's names apply to all its templates."""
        specific_licences = self.licences()
        restrictions = collections.defaultdict(set)
        for template, terms in zip(self.templates, counts):
            restrictions[template.licence] |= (
                terms.keys() & RESTRICTION_TERMS if template.is_name else set()
            )
        for template_id, (template, terms) in enumerate(zip(self.templates, counts)):
            weights = {
                term: (1 + math.log(n)) * self.idf[term] for term, n in terms.items()
            }
            norm, n_words = (
                math.hypot(*weights.values()),
                (sum(terms.values()) + 1) // 2,
            )
            squared_weights = sorted(
                (weight**2 / norm**2 for weight in weights.values()), reverse=True
            )
            yield {
                "template": template_id,
                **{
                    name: getattr(template, name)
                    for name in ("licence", "family", "is_name")
                },
                "cites": list(template.cites),
                "is_open": template.licence not in specific_licences,
                "reach": n_words + max(n_words // 4, SLACK_WORDS),
                "norm": norm,
                "expected": {term: weight / norm for term, weight in weights.items()},
                "fewest": sum(
                    total < self.floor**2
                    for total in itertools.accumulate(squared_weights)
                ),
                "required": sorted(
                    terms.keys() & {template.version, *restrictions[template.licence]}
                ),
                "forbidden": sorted(
                    set(RESTRICTION_TERMS)
                    - terms.keys()
                    - restrictions[template.licence]
                ),
            }

    def _with_numbers(self, row: dict) -> Iterable:
        term_fields = "expected", "required", "forbidden"
        return (
            row | {name: [self._numbers[t] for t in row[name]] for name in term_fields}
        ).values()

    def _expected(self, term: Column) -> Column:
        """Return a term's weight in the unit vector of the row's `template`."""
        postings = _lookup_term(self._postings, term)
        position = array_position(postings["in"], col("template")).cast("int")
        return coalesce(postings["weights"][position], lit(0.0))

    def _keys(self, weights: dict[str, float]) -> Iterable[str]:
        """Yield key terms until the remaining terms cannot reach the similarity threshold.

        Any such set is valid, so prefer terms that are rare in ordinary text.
        """

        def rarity_sort_key(term: str) -> tuple:
            is_common = self.idf[term] < UNKNOWN_TERM_IDF
            return (
                is_common,
                len(term) < RARE_TERM_CHARACTERS,
                " " not in term,
                -weights[term],
            )

        remaining_squared_norm = 1.0
        for term in sorted(weights, key=rarity_sort_key):
            if remaining_squared_norm < self.floor**2 - TOLERANCE:
                return
            remaining_squared_norm -= weights[term] ** 2
            yield term

    def _has_key(self, words: Column) -> Column:
        return exists(
            _unigrams_and_bigrams(words), lambda term: term.isin(*self._keyed)
        )

    def _tiles(self, texts: DataFrame) -> DataFrame:
        """Split texts into `[digest, origin, words]` tiles, overlapping so every window fits in one."""

        def mark_boundaries(words: Column) -> Column:
            last = size(words) - 1
            return transform(
                words,
                lambda w, i: _named_struct(word=w, opens=i == 0, closes=i == last),
            )

        def split_into_tiles(words: Column) -> Column:
            last = greatest(size(words) - 1, lit(0))
            stride = self._longest_reach
            return transform(
                sequence(lit(0), last, lit(stride)),
                lambda origin: _named_struct(
                    origin=origin, words=F.slice(words, origin + 1, 2 * stride)
                ),
            )

        segments = transform(
            split(_normalise_text(col("text")), SEGMENT_BREAK_PATTERN), _extract_words
        )
        tiles = texts.select(
            "digest",
            inline(
                let(flatten(transform(segments, mark_boundaries)), split_into_tiles)
            ),
        )
        return tiles.filter(self._has_key(col("words.word")))

    def _starts(self, tiles: DataFrame) -> DataFrame:
        """Return a `[*MATCH_KEY, terms, closes]` window per start and template with a key in reach."""
        lookup_term_id = build_literal_lookup(self._numbers, "BIGINT")
        templates_by_key = [self._keyed.get(term) for term in self._numbers]
        templates_by_key = nested_literal(
            templates_by_key, "ARRAY<ARRAY<STRUCT<template INT, reach INT>>>"
        )

        def encode_term(term: Column) -> Column:
            return coalesce(lookup_term_id(term), xxhash64(term).bitwiseOR(-(2**63)))

        def to_anchor(term: Column, position: Column) -> Column:
            is_key = _lookup_term(templates_by_key, term).isNotNull()
            return when(is_key, _named_struct(at=shiftright(position, 1), key=term))

        def find_candidate_window(start: Column) -> Column:
            def templates_in_reach(anchor: Column) -> Column:
                distance = anchor["at"] - start
                return F.filter(
                    _lookup_term(templates_by_key, anchor["key"]),
                    lambda entry: distance < entry["reach"],
                )

            reachable = transform(
                F.filter("anchors", lambda anchor: anchor["at"] >= start),
                templates_in_reach,
            )
            return let(
                flatten(reachable), lambda candidates: build_window(start, candidates)
            )

        def build_window(start: Column, candidates: Column) -> Column:
            reach = array_max(candidates["reach"])
            return _named_struct(
                start=col("origin") + start,
                templates=array_distinct(candidates["template"]),
                terms=F.slice("terms", 2 * start + 1, 2 * reach - 1),
                closes=F.slice("words.closes", start + 1, reach),
            )

        tiles = with_materialised_column(
            tiles,
            "terms",
            transform(_unigrams_and_bigrams(col("words.word")), encode_term),
        )
        tiles = with_materialised_column(
            tiles, "anchors", array_compact(transform("terms", to_anchor))
        )
        start_flags = F.slice("words.opens", 1, self._longest_reach)
        starts = array_compact(
            transform(start_flags, lambda is_start, i: when(is_start, i))
        )
        windows = tiles.select(
            "digest", inline(transform(starts, find_candidate_window))
        )
        return windows.withColumn("template", explode("templates")).drop("templates")


def select_best_matches(matches: DataFrame) -> DataFrame:
    """Resolve overlapping matches, keeping those that score highest on every segment they cover.

    Overlaps are resolved first within each template by similarity, then across templates. A long
    licence text outranks a name that it contains, and an unambiguous match is preferred to a vague
    or conflicting one. Ties go to the earlier template, and then to the earlier start.
    """
    confidence = when(
        col("is_vague") | col("conflicts"), LOW_CONFIDENCE_THRESHOLD
    ).otherwise(1.0)
    weighted_score = F.round(confidence * col("norm") * col("similarity") ** 3, 9)
    matches = matches.repartition("digest")
    for partition_cols, score in (
        (["digest", "template"], "similarity"),
        (["digest"], weighted_score),
    ):
        scored = matches.withColumn(
            "merit", struct(score, -col("template"), -col("start"))
        )
        scored = scored.withColumn("segment", explode("segments"))
        is_best = col("merit") == F.max("merit").over(
            Window.partitionBy(*partition_cols, "segment")
        )
        scored = scored.withColumn("wins", is_best)
        scored = scored.withColumn(
            "wins", F.min("wins").over(Window.partitionBy(MATCH_KEY))
        )
        matches = scored.filter("wins AND segment = start").drop("segment", "wins")
    return matches.drop("merit", "segments", "norm")


def _find_best_passage(
    idf: Column, template_weight: Callable[[Column], Column]
) -> Column:
    """Return the `last` word index and `cosine` of the best passage at the start of `terms`."""
    terms = col("terms")

    def running_count(term: Column, position: Column) -> Column:
        n_other_terms = size(array_remove(F.slice(terms, 1, position), term))
        return when(array_position(terms, term) > position, 1).otherwise(
            position + 1 - n_other_terms
        )

    def compute_delta(n: Column, position: Column) -> Column:
        """Return what a term's `n`th occurrence adds to the dot product and the squared norm."""
        term = terms[position]
        word_idx = shiftright(position, 1)
        tf, prev_tf = 1 + log(n), 1 + log(n - 1)
        weight = coalesce(_lookup_term(idf, term), lit(UNKNOWN_TERM_IDF))
        return _named_struct(
            dot=weight
            * template_weight(term)
            * when(n == 1, 1.0).otherwise(tf - prev_tf),
            square=weight**2 * when(n == 1, 1.0).otherwise(tf**2 - prev_tf**2),
            last=when((position % 2 == 0) & col("closes")[word_idx], word_idx),
        )

    def accumulate(acc: Column, delta: Column) -> Column:
        dot = acc["dot"] + delta["dot"]
        squared_norm = acc["square"] + delta["square"]
        cosine = dot / sqrt(squared_norm)
        is_better = delta["last"].isNotNull() & (
            cosine > acc["best"]["cosine"] + TOLERANCE
        )
        best = when(
            is_better, _named_struct(last=delta["last"], cosine=cosine)
        ).otherwise(acc["best"])
        return _named_struct(dot=dot, square=squared_norm, best=best)

    zero = lit(0.0)
    initial = _named_struct(
        dot=zero, square=zero, best=_named_struct(last=lit(0), cosine=zero)
    )
    deltas = transform(transform(terms, running_count), compute_delta)
    return aggregate(deltas, initial, accumulate)["best"]


def _lookup_term(values_by_term: Column, term: Column) -> Column:
    return when(term >= 0, values_by_term[term.cast("int")])


def _normalise_text(text: Column) -> Column:
    text = lower(text)
    for pattern, replacement in NORMALISATION_RULES:
        text = regexp_replace(text, pattern, replacement)
    return text


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _unigrams_and_bigrams(words: Column) -> Column:
    """Interleave unigrams and bigrams, so that `[a, b, c]` becomes `[a, a b, b, b c, c]`."""

    def interleave(words: Column) -> Column:
        def term_at(_: Column, position: Column) -> Column:
            word_idx = shiftright(position, 1)
            bigram = concat(words[word_idx], lit(" "), words[word_idx + 1])
            return when(position % 2 == 0, words[word_idx]).otherwise(bigram)

        return transform(array_repeat(lit(0), 2 * size(words) - 1), term_at)

    return let(words, interleave)


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
