"""SPDX tags, such as `SPDX-License-Identifier: MIT OR Apache-2.0`, as column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    transform,
    when,
)

from halfstar.llm.columns import build_literal_lookup
from halfstar.llm.licence_texts import UNRECOGNISED

_OPERAND_PATTERN = r"[( \t]*+[a-z0-9](?:[\w.:-]*\w)?\+?(?:[ \t]*\))*+"
TAG_PATTERN = rf"(?i)SPDX-Licen[sc]e-Identifier:({_OPERAND_PATTERN}(?:[ \t]+(?:and|or|with)\b{_OPERAND_PATTERN})*+)"
TOKEN_PATTERN = r"(?i)\bwith\s+[^\s()]+|[^\s()]+|[()]"
VERSION_QUALIFIER_PATTERN = r"(-only|-or-later|\+)$"


def extract_spdx_expressions(text: Column, licences: Iterable[str]) -> Column:
    """Extract a text's distinct SPDX expressions, normalising operands to the ids in `licences`.

    Operands keep their `-only` or `-or-later` suffix. Unknown licences become `NOASSERTION`.
    """
    canonical_tokens = {
        token.lower(): token for token in (*licences, "AND", "OR", "(", ")")
    }
    lookup_canonical = build_literal_lookup(canonical_tokens, "STRING")

    def normalise_token(token: Column) -> Column:
        suffix = regexp_extract(lower(token), VERSION_QUALIFIER_PATTERN, 1)
        suffix = replace(suffix, lit("+"), lit("-or-later"))
        canonical = concat(lookup_canonical(without_suffix(lower(token))), suffix)
        exception = when(token.rlike(r"\s"), regexp_replace(token, r"^\S+\s+", "WITH "))
        return coalesce(canonical, exception, lit(UNRECOGNISED))

    def normalise_expression(tag: Column) -> Column:
        tokens = transform(
            regexp_extract_all(tag, lit(TOKEN_PATTERN), 0), normalise_token
        )
        joined = regexp_replace(array_join(tokens, " "), r"(?<=\() | (?=\))", "")
        return regexp_replace(joined, r"^\(([^()]*)\)$|^([^(]*?)\)+$", "$1$2")

    tags = array_distinct(regexp_extract_all(text, lit(TAG_PATTERN), 1))
    return array_distinct(transform(tags, normalise_expression))


def without_suffix(licence: Column) -> Column:
    """Strip the `-only`, `-or-later` or `+` suffix from a licence identifier."""
    return regexp_replace(licence, VERSION_QUALIFIER_PATTERN, "")


def join_with_and(expressions: Column) -> Column:
    """Sort the expressions and join them with `AND`, parenthesising `OR` expressions as needed."""

    def parenthesise(expression: Column) -> Column:
        needs_parens = expression.contains(" OR ") & (size(expressions) > 1)
        return when(needs_parens, concat(lit("("), expression, lit(")"))).otherwise(
            expression
        )

    return array_join(transform(sort_array(expressions), parenthesise), " AND ")


def extract_licences(expression: Column) -> Column:
    """Return the sorted, distinct licences in an expression, dropping `WITH` exceptions."""
    operands = regexp_replace(expression, r" WITH [^\s()]+| AND | OR ", " ")
    return sort_array(array_distinct(regexp_extract_all(operands, lit(r"[^\s()]+"), 0)))
