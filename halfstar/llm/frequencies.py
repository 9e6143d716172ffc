"""Compute exact counts of 64-bit keys when there are too many to shuffle one row per key.

Each input block pre-aggregates its keys and sends them as a few long arrays, one to each node that
owns a key range. Those nodes sum the partial counts and reply with the totals. A key is therefore
sent once per block regardless of its frequency, and the source rows are not sent with it.

No node receives messages from more than `fan_out` senders. With more blocks than that, partial
counts pass through additional levels of nodes and the replies return along the same route. At any
scale the arrays stay long, each node handles about one block's worth of keys, and even a hot key
present in every block does not overload a node.
"""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from halfstar.llm.arrays import find_run_starts, runs

MESSAGE_SCHEMA = "node INT, sender INT, keys BINARY, counts BINARY"

MAX_FAN_OUT = 1 << 14
NODES_PER_TASK = 4


class ButterflyNetwork(NamedTuple):
    """A network with `n_nodes` per level. Each hop changes one base-`fan_out` digit of the node id."""

    fan_out: int
    n_levels: int

    @classmethod
    def spanning(
        cls, n_blocks: int, max_fan_out: int = MAX_FAN_OUT
    ) -> ButterflyNetwork:
        """Return the shallowest network with at least `n_blocks` nodes per level."""
        n_levels = next(n for n in itertools.count(1) if max_fan_out**n >= n_blocks)
        return cls(math.ceil(n_blocks ** (1 / n_levels)), n_levels)

    @property
    def n_nodes(self) -> int:
        """The number of nodes per level. Block ids range from 0 to `n_nodes - 1`."""
        return self.fan_out**self.n_levels

    def at_nodes(self, df: DataFrame) -> GroupedData:
        """Group rows by `node`, distributing the nodes evenly across partitions."""
        n_partitions = math.ceil(self.n_nodes / NODES_PER_TASK)
        return df.repartitionById(n_partitions, "node").groupBy("node")

    def send(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, level: int = 0
    ) -> pa.Table:
        """Build the messages that route a node's sorted, uniformly distributed keys to `level`."""
        stride = self.fan_out**level
        digits = ((keys >> 32) + 2**31) * stride % 2**32 * self.fan_out >> 32
        nodes = sender + (digits - sender // stride % self.fan_out) * stride
        order = np.argsort(nodes, kind="stable")
        return _pack_messages(nodes[order], sender, keys[order], counts[order])

    def answers(self, messages: DataFrame, level: int = 0) -> DataFrame:
        """Return `MESSAGE_SCHEMA` replies with the totals of each sender's keys, where above 1."""
        inboxes = self.at_nodes(messages)

        def reply_with_totals(inbox: pa.Table) -> pa.Table:
            keys, totals = summed(inbox)
            return _build_replies(inbox, keys[totals > 1], totals[totals > 1])

        def forward_counts(inbox: pa.Table) -> pa.Table:
            return self.send(inbox["node"][0].as_py(), *summed(inbox), level + 1)

        def relay_replies(inbox: pa.Table, replies: pa.Table) -> pa.Table:
            return _build_replies(inbox, *summed(replies))

        if level == self.n_levels - 1:
            return inboxes.applyInArrow(reply_with_totals, MESSAGE_SCHEMA)
        next_level_replies = self.answers(
            inboxes.applyInArrow(forward_counts, MESSAGE_SCHEMA), level + 1
        )
        return inboxes.cogroup(self.at_nodes(next_level_replies)).applyInArrow(
            relay_replies, MESSAGE_SCHEMA
        )


def summed(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys in a `MESSAGE_SCHEMA` table and the total count of each."""
    _, keys, counts = _unpack_messages(messages)
    order = np.argsort(keys)
    run_starts = find_run_starts(keys[order])
    return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def lookup_totals(
    keys: np.ndarray, frequent_keys: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Look up each key's total in the sorted `frequent_keys`, defaulting to 1."""
    idx = np.searchsorted(frequent_keys, keys)
    return np.where(
        np.append(frequent_keys, 0)[idx] == keys, np.append(totals, 1)[idx], 1
    )


def _build_replies(
    inbox: pa.Table, frequent_keys: np.ndarray, totals: np.ndarray
) -> pa.Table:
    senders, keys, _ = _unpack_messages(inbox)
    totals = lookup_totals(keys, frequent_keys, totals)
    is_frequent = totals > 1
    return _pack_messages(
        senders[is_frequent],
        inbox["node"][0].as_py(),
        keys[is_frequent],
        totals[is_frequent],
    )


def _pack_messages(
    nodes: np.ndarray, sender: int, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build one message per run of equal `nodes`, with its keys delta-encoded."""
    run_starts = find_run_starts(nodes)
    deltas = np.diff(keys, prepend=0)
    deltas[run_starts] = keys[run_starts]

    def encode_byte_planes(values: np.ndarray) -> pa.Array:
        # Group bytes by significance so that the high-order bytes compress well in the shuffle.
        byte_planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
        return pa.array(
            [byte_planes[:, a:b].tobytes() for a, b in runs(nodes)], pa.binary()
        )

    node = nodes[run_starts].astype(np.int32)
    sender = np.full(len(run_starts), sender, np.int32)
    payload = {"keys": encode_byte_planes(deltas), "counts": encode_byte_planes(counts)}
    return pa.table({"node": node, "sender": sender} | payload)


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode messages into parallel `(senders, keys, counts)` arrays."""

    def decode_byte_planes(encoded: bytes) -> np.ndarray:
        return np.frombuffer(encoded, np.uint8).reshape(8, -1).T.ravel().view("<i8")

    keys = [
        decode_byte_planes(deltas).cumsum()
        for deltas in [b"", *messages["keys"].to_pylist()]
    ]
    counts = [
        decode_byte_planes(encoded)
        for encoded in [b"", *messages["counts"].to_pylist()]
    ]
    senders = np.repeat(
        messages["sender"].to_numpy(), [len(message_keys) for message_keys in keys[1:]]
    )
    return senders, np.concatenate(keys), np.concatenate(counts)
