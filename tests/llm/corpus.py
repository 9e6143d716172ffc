"""Synthetic text and document DataFrames for the corpus tests."""

from __future__ import annotations

import itertools
import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.runtime import literal_table

SYLLABLES = "ka lo mi ne ru sa ti vo ze bé".split()
VOCABULARY = [
    "".join(word) for n in (1, 2, 3) for word in itertools.product(SYLLABLES, repeat=n)
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key digest node parent label score predicted passages scan secrets block bit bytes ids "
    "seed item_id n host day payload copy is_query licence folder rule_0"
).split()


def words(seed: int, n: int) -> list[str]:
    """Return `n` random words, deterministic for a given seed."""
    return random.Random(seed).choices(VOCABULARY, k=n)


def make_prose(seed: int, n: int = 120) -> str:
    """Return `n` random words formatted as ten-word sentences."""
    tokens = words(seed, n)
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, n, 10)
    )


def words_of(text: str | None) -> list[str]:
    """Tokenize Latin-script text into lowercase words."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` rows."""
    return literal_table(spark, rows, "doc_id BIGINT, text STRING")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with operators' internal columns or need escaping."""
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank and very long text, null/negative IDs and duplicates."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t"),
        (9004, "?!"),
        (9005, make_prose(9005, 150_000)),
        (None, make_prose(9006)),
        (-9007, make_prose(9007)),
        (-9007, make_prose(9007)),
        (9008, "日本語 🙂 \x00 " + make_prose(9008)),
    ]
