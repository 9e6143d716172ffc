"""Tokenise a batch of texts into flat arrays of words, for use inside Spark tasks.

A word is a case-insensitive run of letters, marks and digits; each Chinese or Japanese character
is a separate word. Words are identified by 64-bit hashes. Null texts are treated as empty.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, mix64

CHUNK_CHARACTERS = 1 << 16

FIRST_KANA, LAST_IDEOGRAPH = 0x3040, 0x9FFF
WHITESPACE_PATTERN = re.compile(r"\s")


class Words(NamedTuple):
    """Parallel arrays of each word's hash, text index, and code point span within that text."""

    hashes: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    n_texts: int

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-word `values` for each text, or count its words if `values` is omitted."""
        return np.bincount(self.text, values, self.n_texts)

    def grams(self, offsets: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return `(first word index, hash)` for the n-grams formed by the words at `offsets`.

        N-grams that cross a text boundary are excluded.
        """
        n = max(len(self.hashes) - offsets[-1], 0)
        hashes = np.zeros(n, np.uint64)
        for offset in offsets:
            hashes += self.hashes[offset : offset + n] * np.uint64(
                pow(GOLDEN_RATIO_64, offset + 1, 1 << 64)
            )
        start_indices = np.flatnonzero(self.text[:n] == self.text[offsets[-1] :])
        return start_indices, hashes[start_indices]


def split_words(texts: pa.Array) -> Words:
    """Split `texts` into words and hash each word."""
    chunk_words = [
        _hash_words(code_points, offset)
        for offset, code_points in iter_text_chunks(texts)
    ]
    hashes, starts, ends = map(np.concatenate, zip(*chunk_words))
    text_offsets = compute_text_offsets(texts)
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
    )
    return Words(
        hashes,
        text_idx,
        starts - text_offsets[text_idx],
        ends - text_offsets[text_idx],
        len(texts),
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(offset, code points)` chunks of the newline-terminated texts, split at whitespace."""
    joined = "\n".join(texts.fill_null("").to_pylist()) + "\n"
    start = 0
    while start < len(joined):
        stop = WHITESPACE_PATTERN.search(
            joined, min(start + CHUNK_CHARACTERS, len(joined) - 1)
        ).end()
        yield start, to_code_points(joined[start:stop]).astype(np.intp)
        start = stop


def compute_text_offsets(texts: pa.Array) -> np.ndarray:
    """Return each text's offset in the `iter_text_chunks` output, followed by the total length."""
    return sizes_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy() + 1)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def map_characters(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply `func` to all code points, calling it once per distinct character."""
    lookup_table = np.zeros(code_points.max() + 1, dtype)
    lookup_table[code_points] = 1
    distinct_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_points] = [
        func(chr(point)) for point in distinct_points.tolist()
    ]
    return lookup_table[code_points]


def _casefold_code_point(character: str) -> int:
    return (
        ord(character.casefold()[0])
        if unicodedata.category(character)[0] in "LMN"
        else 0
    )


def _hash_words(
    code_points: np.ndarray, offset: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's polynomial hash, start and end. Hashes are independent of position."""
    casefolded = map_characters(code_points, _casefold_code_point, np.uint64)
    is_word_char = casefolded != 0
    is_joinable = is_word_char & (
        (code_points < FIRST_KANA) | (code_points > LAST_IDEOGRAPH)
    )
    continues_word = is_joinable[1:] & is_joinable[:-1]
    starts = np.flatnonzero(is_word_char & ~np.append(False, continues_word))
    ends = np.flatnonzero(is_word_char & ~np.append(continues_word, False)) + 1
    powers, inverse_powers = (
        np.cumprod(
            np.full(len(code_points), pow(GOLDEN_RATIO_64, sign, 1 << 64), np.uint64)
        )
        for sign in (1, -1)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(casefolded * powers))
    return (
        mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]),
        starts + offset,
        ends + offset,
    )
