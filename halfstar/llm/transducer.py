"""A SentencePiece model as a weighted finite-state transducer from characters to piece ids.

The transducer is a cascade. The normaliser rewrites characters and whitespace. The lexicon, a trie
that loops back to its root, maps characters to pieces and falls back to bytes where none matches.
Composing a text with it gives a lattice with one state per position. The encoding is the shortest
path through that lattice in the tropical (min-plus) semiring.

A unigram model weights each piece by its negated score. A BPE model's scores only define the merge
order, so its weights come from a third automaton whose state is the previous piece: a sequence is
a valid BPE encoding if and only if every adjacent pair is (Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import functools
import re
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd

from halfstar.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    ranges,
    runs,
    segment_sums,
)
from halfstar.llm.words import to_code_points

SPACE = "▁"
POINT_BITS = 21
NO_CHARACTER = (1 << POINT_BITS) - 1
NO_PIECE = -1
MEMO_BITS = 21

# Length threshold for windowed search and window size (both in characters), and LRU cache size.
LONG_TEXT = 1 << 14
WINDOW = 1 << 9
WINDOWS_REMEMBERED = 1 << 8


class Trie:
    """A trie of labelled strings, with matching vectorised over all positions of a text."""

    def __init__(self, labels: Mapping[str, int]):
        arcs, final_labels = {}, {}
        for string, label in labels.items():
            state = 0
            for character in string:
                state = arcs.setdefault(
                    state << POINT_BITS | ord(character), len(arcs) + 1
                )
            final_labels[state] = label
        self.arcs = pd.Index(np.fromiter(arcs, np.int64))
        self.labels = np.full(len(arcs) + 1, -1)
        self.labels[list(final_labels)] = list(final_labels.values())

    def matches(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return `(start, end, label)` arrays for all matches, shortest first."""
        code_points = np.append(code_points, NO_CHARACTER).astype(np.int64)
        end = np.arange(len(code_points))
        state = np.zeros(len(code_points), np.int64)
        matches_by_length = []
        while len(end):
            state = self.arcs.get_indexer(state << POINT_BITS | code_points[end]) + 1
            active = np.flatnonzero(state > 0)
            end, state = end[active] + 1, state[active]
            label = self.labels[state]
            accepted = np.flatnonzero(label >= 0)
            matches_by_length.append(
                (
                    end[accepted] - len(matches_by_length) - 1,
                    end[accepted],
                    label[accepted],
                )
            )
        return tuple(map(np.concatenate, zip(*matches_by_length)))


class Normaliser:
    """Applies a model's character rules by longest match, then normalises spaces."""

    def __init__(
        self,
        rules: Mapping[str, str],
        remove_extra_whitespaces: bool,
        add_dummy_prefix: bool,
    ):
        self.rules = Trie({source: rule_id for rule_id, source in enumerate(rules)})
        self.targets = list(rules.values())
        self.squeezes = remove_extra_whitespaces
        self.adds_prefix = add_dummy_prefix

    def apply(self, text: str) -> str:
        """Return the normalised text, ready for matching against the lexicon."""
        if self.targets:
            start, end, rule_ids = self.rules.matches(to_code_points(text))
            parts, pos = [], 0
            for match in np.lexsort((-end, start)):
                if start[match] >= pos:
                    parts += [text[pos : start[match]], self.targets[rule_ids[match]]]
                    pos = end[match]
            text = "".join(parts) + text[pos:]
        if self.squeezes:
            text = re.sub(" {2,}", " ", text).lstrip(" ").rstrip(" " + SPACE)
        return (SPACE if text and self.adds_prefix else "") + text.replace(" ", SPACE)


class Junctions:
    """A lazily evaluated acceptor of the adjacent piece pairs that BPE leaves unmerged.

    It records each piece's merge history: the cost of every step, and the first and last symbol
    before that step. Replaying the histories of two pieces together shows whether a merge across
    their boundary would have taken priority.
    """

    def __init__(self, ids: Mapping[str, int], costs: np.ndarray):
        self.size = len(costs)
        max_piece_length = max(map(len, ids), default=1)
        self.steps = np.full((self.size, max_piece_length), np.inf, np.float32)
        self.firsts = np.repeat(
            np.arange(self.size, dtype=np.int32)[:, None], max_piece_length, axis=1
        )
        self.lasts = self.firsts.copy()
        piece_costs = {piece: float(costs[piece_id]) for piece, piece_id in ids.items()}
        self.reachable = {
            piece for piece in ids if self._trace(piece, ids, piece_costs)
        }
        merges = {
            ids[piece[:split]] * self.size + ids[piece[split:]]: piece_costs[piece]
            for piece in ids
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self.merges = pd.Index(np.fromiter(merges, np.int64))
        self.merge_costs = np.array([*merges.values(), np.inf], np.float32)
        self.memo = None

    def weights(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return 0 where `right` may follow `left`, and infinity elsewhere."""
        if self.memo is None:
            self.memo = np.full(1 << MEMO_BITS, -1)
        pair_key = left * self.size + right
        slot = (
            pair_key.view(np.uint64) * np.uint64(GOLDEN_RATIO_64) >> (64 - MEMO_BITS)
        ).view(np.int64)
        entry = self.memo[slot]
        if len(misses := np.flatnonzero(entry >> 1 != pair_key)):
            entry[misses] = pair_key[misses] << 1 | self._would_merge(
                left[misses], right[misses]
            )
            self.memo[slot[misses]] = entry[misses]
        return np.array([0, np.inf])[entry & 1]

    def _trace(
        self, piece: str, ids: Mapping[str, int], piece_costs: Mapping[str, float]
    ) -> bool:
        symbols, piece_id = list(piece), ids[piece]
        if not all(symbol in ids for symbol in symbols):
            raise ValueError(f"the piece {piece!r} holds a character that is no piece")
        for step in range(len(piece) - 1):
            pair_costs = [
                piece_costs.get(a + b, np.inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (cost := min(pair_costs)) == np.inf:
                return False
            self.steps[piece_id, step] = cost
            self.firsts[piece_id, step], self.lasts[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            pos = pair_costs.index(cost)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return True

    def _would_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        merged = np.zeros(len(left), bool)
        pending = np.arange(len(left))
        left = left * self.steps.shape[1]
        right = right * self.steps.shape[1]
        while len(pending):
            boundary_key = self.lasts.take(left).astype(
                np.int64
            ) * self.size + self.firsts.take(right)
            boundary_cost = self.merge_costs[self.merges.get_indexer(boundary_key)]
            left_cost = self.steps.take(left)
            right_cost = self.steps.take(right)
            merged[pending] = merges_across = (boundary_cost < left_cost) & (
                boundary_cost <= right_cost
            )
            active = np.flatnonzero(
                ~merges_across & (np.minimum(left_cost, right_cost) < np.inf)
            )
            advance_left = (left_cost <= right_cost)[active]
            pending = pending[active]
            left = left[active] + advance_left
            right = right[active] + ~advance_left
        return merged


class Lexicon(NamedTuple):
    """The pieces and their weights. `byte_ids` is None for a model without byte fallback."""

    trie: Trie
    weights: np.ndarray
    junctions: Junctions | None
    unknown: int
    byte_ids: np.ndarray | None

    def shortest_paths(
        self, code_points: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Encode concatenated non-empty texts, returning the piece ids and the count per text."""
        offsets = sizes_to_offsets(lengths)
        path = np.empty(len(code_points), np.int64)
        is_long = (lengths > LONG_TEXT) & (self.junctions is not None)
        if (short_mask := np.repeat(~is_long, lengths)).any():
            path[short_mask] = self._search(code_points[short_mask], lengths[~is_long])
        for text_slice in map(slice, offsets[:-1][is_long], offsets[1:][is_long]):
            path[text_slice] = self._search_in_windows(code_points[text_slice], WINDOW)

        piece_ends = np.flatnonzero(path != NO_PIECE)
        ids, id_counts = self._fall_back(path[piece_ends], code_points[piece_ends])
        return ids, segment_sums(id_counts, np.searchsorted(piece_ends, offsets))

    def _search_in_windows(self, code_points: np.ndarray, width: int) -> np.ndarray:
        """Run `_search` on one long text of a BPE model in windows, to bound the lattice size.

        Each window's path is truncated at about seven eighths, where the next window starts. Only
        one path has all its adjacent pairs accepted, so the concatenated path is correct if the
        pairs at the window boundaries are accepted. Otherwise the search restarts with wider
        windows. Results are cached, so repeated windows (such as in a line of dashes) are searched
        only once.
        """

        @functools.lru_cache(WINDOWS_REMEMBERED)
        def search_window(window: bytes) -> np.ndarray:
            return self._search(
                np.frombuffer(window, np.uint32), np.array([len(window) // 4])
            )

        parts, pos = [], 0
        while pos < len(code_points):
            path = search_window(code_points[pos : pos + width].tobytes())
            piece_ends = np.flatnonzero(path != NO_PIECE)
            if (
                parts
                and self.junctions.weights(parts[-1][-1:], path[piece_ends[:1]]).any()
            ):
                return self._search_in_windows(code_points, 4 * width)
            if pos + width < len(code_points):
                path = path[
                    : piece_ends[np.searchsorted(piece_ends, 7 * width // 8)] + 1
                ]
            parts.append(path)
            pos += len(path)
        return np.concatenate(parts)

    def _search(self, code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run Viterbi search and return the piece ending at each character, or `NO_PIECE`."""
        code_points = np.insert(code_points, np.cumsum(lengths), NO_CHARACTER)
        final_states = sizes_to_offsets(lengths + 1)[1:] - 1
        depth = ranges(0, lengths + 1).astype(np.min_scalar_type(lengths.max()))
        start, end, piece = self._compose(code_points)
        order = np.argsort(depth[end], kind="stable")
        start, end, piece = start[order], end[order], piece[order]

        distance = np.where(depth == 0, 0, np.inf)
        last_piece = np.full(len(code_points), self.unknown)
        back_pointer = np.zeros(len(code_points), np.int64)
        for arcs in (slice(*bounds) for bounds in runs(depth[end])):
            source = start[arcs]
            target = end[arcs]
            label = piece[arcs]
            path_cost = distance[source] + self.weights[label]
            if self.junctions:
                path_cost += self.junctions.weights(last_piece[source], label)
            np.minimum.at(distance, target, path_cost)
            best = np.flatnonzero(path_cost == distance[target])
            last_piece[target[best]], back_pointer[target[best]] = (
                label[best],
                source[best],
            )

        on_path = np.zeros(len(code_points), bool)
        states = final_states
        while len(states):
            on_path[states] = True
            states = back_pointer[states]
            states = states[depth[states] > 0]
        return np.where(on_path, last_piece, NO_PIECE)[depth > 0]

    def _compose(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the lattice arcs: piece matches, plus `unknown` for out-of-vocabulary characters."""
        start, end, piece = self.trie.matches(code_points)
        is_oov = code_points != NO_CHARACTER
        is_oov[start[end - start == 1]] = False
        oov_idx = np.flatnonzero(is_oov)
        unknown_ids = np.full(len(oov_idx), self.unknown)
        return (
            np.append(oov_idx, start),
            np.append(oov_idx + 1, end),
            np.append(unknown_ids, piece),
        )

    def _fall_back(
        self, ids: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply UTF-8 byte fallback to unknown characters; return the ids and the count per arc."""
        id_counts = np.ones(len(ids), np.int64)
        if self.byte_ids is None:
            return ids, id_counts
        is_unknown = ids == self.unknown
        id_counts[is_unknown] += np.searchsorted(
            [0x7F, 0x7FF, 0xFFFF], code_points[is_unknown]
        )
        utf8_bytes = (
            code_points[is_unknown].astype("<u4").tobytes().decode("utf-32-le").encode()
        )
        ids = np.repeat(ids, id_counts)
        ids[np.repeat(is_unknown, id_counts)] = self.byte_ids[
            np.frombuffer(utf8_bytes, np.uint8)
        ]
        return ids, id_counts
