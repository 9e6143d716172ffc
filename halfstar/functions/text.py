"""Expressions for parsing delimited lines, titles and genre lists."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_repeat,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    when,
)

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
PARENTHESISED_DIGITS_PATTERN = r"\(([0-9]+)\)"


def replace_delimiter(line: Column | str, old: str, new: str) -> Column:
    """Replace every occurrence of a literal delimiter."""
    return replace(line, lit(old), lit(new))


def split_fields(line: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, left to right, with no quote handling."""
    return split(line, re.escape(delimiter))


def split_fixed(line: Column | str, delimiter: str, n_fields: int) -> Column:
    """Split into exactly `n_fields`, padding with empty strings. The last keeps any remainder."""
    fields = split(line, re.escape(delimiter), n_fields)
    return F.slice(concat(fields, array_repeat(lit(""), n_fields - 1)), 1, n_fields)


def parse_integer(field: Column | str) -> Column:
    """Trim and parse a signed 64-bit integer; return null for anything else, such as `12.0`."""
    text = trim(field)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(field: Column | str) -> Column:
    """Trim and parse a plain decimal number; return null for `NA`, `4,5`, `1e3` and the like."""
    text = trim(field)
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def extract_year_candidates(title: Column | str) -> Column:
    """Extract every digit sequence that is directly enclosed in parentheses."""
    return regexp_extract_all(title, lit(PARENTHESISED_DIGITS_PATTERN), 1)


def release_year(title: Column | str) -> Column:
    """The first year candidate, as text, or null. `Gate (7) (1999)` therefore gives `7`."""
    return nullif(regexp_extract(title, PARENTHESISED_DIGITS_PATTERN, 1), lit(""))


def parse_release_year(movie_year: Column | str) -> Column:
    """Parse a release year as an integer; return null unless it has exactly four digits."""
    return when(length(movie_year) == 4, trim(movie_year).try_cast("int"))


def genre_list(genres: Column | str) -> Column:
    """Split pipe-delimited genres into distinct, trimmed, non-empty names. Case-sensitive."""
    names = transform(split_fields(genres, "|"), lambda name: trim(name))
    return array_remove(array_distinct(names), "")
