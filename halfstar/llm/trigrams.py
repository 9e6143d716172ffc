"""Build a trigram inverted index of documents and compile regexes into Boolean queries on it.

Every match of `secret|token` contains `sec AND ecr AND cre AND ret`, or `tok AND oke AND ken` (Cox,
"Regular expression matching with a trigram index", 2012). Postings are bitmaps over blocks of 64
ids, so a query is evaluated as a bitwise expression per block. There are no false negatives.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    length,
    lit,
    lower,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    substring,
    try_element_at,
    when,
)

# A subexpression that can match more strings than this is treated as matching anything.
MAX_EXACT_STRINGS = 8

REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


class Query(NamedTuple):
    """A Boolean `"and"` or `"or"` over trigrams and subqueries."""

    operator: str
    terms: tuple[Query | str, ...]


MATCH_ALL = Query("and", ())


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Return `[trigram, block, postings]` for every byte trigram in the lower-cased texts.

    Persist the index to reuse it across rule sets. If it is queried directly, Spark pushes the
    trigram filter below the aggregation and builds only the postings the query needs.
    """
    texts = docs.select(
        posting_block(col("doc_id")).alias("block"),
        posting_bit(col("doc_id")).alias("bit"),
        lower("text").cast("binary").alias("bytes"),
    )
    n_trigrams = length("bytes") - 2
    position = explode(when(n_trigrams > 0, sequence(lit(1), n_trigrams)))
    trigram = substring("bytes", col("at"), 3).cast("string").alias("trigram")
    occurrences = texts.withColumn("at", position).select(trigram, "block", "bit")
    return occurrences.groupBy("trigram", "block").agg(bit_or("bit").alias("postings"))


def posting_block(doc_id: Column) -> Column:
    """Return the block number of an integer id. A null id is treated as 0."""
    return shiftright(coalesce(doc_id.cast("bigint"), lit(0)), 6)


def posting_bit(doc_id: Column) -> Column:
    """Return the bitmask of an id within its block's postings bitmap."""
    bit_offset = coalesce(doc_id.cast("bigint"), lit(0)).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_offset)


def search_index(index: DataFrame, queries: Mapping[str, Query | str]) -> DataFrame:
    """Return `block` and a candidate bitmap per named query, omitting blocks with no candidates."""
    query_trigrams = sorted(
        {trigram for query in queries.values() for trigram in _collect_trigrams(query)}
    )
    entries = map_from_entries(collect_list(struct("trigram", "postings"))).alias(
        "entries"
    )
    blocks = (
        index.filter(col("trigram").isin(query_trigrams)).groupBy("block").agg(entries)
    )
    candidates = blocks.select(
        "block",
        *(_query_to_bitmap(query).alias(name) for name, query in queries.items()),
    )
    return candidates.filter(exists(array(*queries), lambda bitmap: bitmap != 0))


def build_trigram_query(pattern: str) -> Query | str:
    """Return a query that all matches of `pattern` satisfy; `MATCH_ALL` if no trigram is required.

    The pattern must have the same semantics in Python and Java. Only ASCII characters form trigrams.
    """
    return _sequence_to_query(syntax.parse(pattern))


def _query_to_bitmap(query: Query | str) -> Column:
    if isinstance(query, str):
        return coalesce(try_element_at("entries", lit(query)), lit(0))
    bitwise_op = "bitwiseAND" if query.operator == "and" else "bitwiseOR"
    return functools.reduce(
        lambda a, b: getattr(a, bitwise_op)(b), map(_query_to_bitmap, query.terms)
    )


def _collect_trigrams(query: Query | str) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(_collect_trigrams, query.terms))
    )


def _sequence_to_query(nodes: Iterable[tuple]) -> Query | str:
    """Build a query by enumerating runs of nodes with few matches and recursing into the rest."""
    conjuncts, run_strings = [], {""}
    for node in nodes:
        node_strings = _enumerate_strings([node])
        if node_strings is None:
            conjuncts += [_strings_to_query(run_strings), _node_to_query(*node)]
            run_strings = {""}
        elif extended := _cross_concat(run_strings, node_strings):
            run_strings = extended
        else:
            conjuncts.append(_strings_to_query(run_strings))
            run_strings = (
                _cross_concat({string[-2:] for string in run_strings}, node_strings)
                or node_strings
            )
    return _combine_queries("and", [*conjuncts, _strings_to_query(run_strings)])


def _node_to_query(opcode: int, value: tuple) -> Query | str:
    if opcode is syntax.SUBPATTERN:
        return _sequence_to_query(value[-1])
    if opcode is syntax.BRANCH:
        return _combine_queries("or", map(_sequence_to_query, value[1]))
    if opcode in REPEAT_OPCODES:
        return _sequence_to_query(list(value[2]) * min(value[0], 3))
    return MATCH_ALL


def _enumerate_strings(nodes: Iterable[tuple]) -> set[str] | None:
    """Return all lower-cased strings `nodes` can match, or None if too many or not enumerable."""
    strings = {""}
    for opcode, value in nodes:
        if opcode is syntax.LITERAL:
            alternatives = [{chr(value).lower()} if value < 128 else None]
        elif opcode is syntax.RANGE and value[1] < 128:
            alternatives = [
                {
                    chr(code_point).lower()
                    for code_point in range(value[0], value[1] + 1)
                }
            ]
        elif opcode is syntax.IN:
            alternatives = [_enumerate_strings([member]) for member in value]
        elif opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
            alternatives = [{""}]
        elif opcode is syntax.SUBPATTERN:
            alternatives = [_enumerate_strings(value[-1])]
        elif opcode is syntax.BRANCH:
            alternatives = [_enumerate_strings(branch) for branch in value[1]]
        elif opcode in REPEAT_OPCODES and value[1] <= MAX_EXACT_STRINGS:
            alternatives = [
                _enumerate_strings(list(value[2]) * n)
                for n in range(value[0], value[1] + 1)
            ]
        else:
            return None
        if None in alternatives or not (
            strings := _cross_concat(strings, set().union(*alternatives))
        ):
            return None
    return strings


def _cross_concat(prefixes: set[str], suffixes: set[str]) -> set[str] | None:
    strings = {prefix + suffix for prefix in prefixes for suffix in suffixes}
    return strings if len(strings) <= MAX_EXACT_STRINGS else None


def _strings_to_query(strings: set[str]) -> Query | str:
    trigram_lists = (
        [text[i : i + 3] for i in range(len(text) - 2)] for text in sorted(strings)
    )
    return _combine_queries(
        "or", (_combine_queries("and", trigrams) for trigrams in trigram_lists)
    )


def _combine_queries(operator: str, terms: Iterable[Query | str]) -> Query | str:
    flattened = []
    for term in terms:
        flattened += (
            term.terms
            if isinstance(term, Query) and term.operator == operator
            else [term]
        )
    flattened = tuple(dict.fromkeys(flattened))
    if MATCH_ALL in flattened:
        return MATCH_ALL
    return flattened[0] if len(flattened) == 1 else Query(operator, flattened)
