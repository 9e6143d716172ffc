"""Test single- and multi-level butterfly aggregation of key counts against a local count."""

import collections

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from halfstar.llm.frequencies import MESSAGE_SCHEMA, ButterflyNetwork, summed


def make_block_keys(n_blocks):
    """Generate each block's keys: unique keys, keys shared by a few blocks, and four hot keys."""
    rng = np.random.default_rng(1)
    hot_keys = [-(2**63), -1, 0, 2**63 - 1]
    shared_keys = rng.integers(-(2**63), 2**63, 100 * n_blocks)
    return [
        np.concatenate(
            [
                rng.integers(-(2**63), 2**63, 2000),
                rng.choice(shared_keys, 200),
                hot_keys * 999,
            ]
        )
        for _ in range(n_blocks)
    ]


@pytest.mark.parametrize("max_fan_out, n_levels", [(100, 1), (6, 2), (3, 3)])
def test_each_block_receives_global_counts_of_its_duplicate_keys(
    spark, max_fan_out, n_levels
):
    network = ButterflyNetwork.spanning(25, max_fan_out)
    blocks = make_block_keys(20)
    assert network.n_levels == n_levels and network.n_nodes >= 25
    messages = [
        network.send(i, *np.unique(keys, return_counts=True))
        for i, keys in enumerate(blocks)
    ]
    responses = network.answers(
        spark.createDataFrame(pa.concat_tables(messages), MESSAGE_SCHEMA)
    ).toArrow()

    totals = collections.Counter(np.concatenate(blocks).tolist())
    for block_id, keys in enumerate(blocks):
        actual = dict(zip(*summed(responses.filter(pc.field("node") == block_id))))
        assert actual == {key: totals[key] for key in keys.tolist() if totals[key] > 1}


def test_node_load_stays_near_block_size_at_every_level():
    network = ButterflyNetwork.spanning(64, max_fan_out=4)
    node_counts = [
        np.unique(keys, return_counts=True) for keys in make_block_keys(network.n_nodes)
    ]
    for level in range(network.n_levels):
        messages = pa.concat_tables(
            network.send(i, *key_counts, level)
            for i, key_counts in enumerate(node_counts)
        )
        inboxes = [
            messages.filter(pc.field("node") == node) for node in range(network.n_nodes)
        ]
        node_counts = list(map(summed, inboxes))
        assert {len(inbox) for inbox in inboxes} == {network.fan_out}
        assert max(len(keys) for keys, _ in node_counts) < 1.15 * 2204


def test_messages_batch_many_keys_even_for_very_large_corpus():
    network = ButterflyNetwork.spanning(100 * 10**12 // 2**22)
    keys = np.unique(np.random.default_rng(1).integers(-(2**63), 2**63, 500_000))
    messages = network.send(network.n_nodes - 1, keys, np.ones_like(keys))
    assert (
        len(keys) / len(messages) > 100
        and summed(messages)[0].tolist() == keys.tolist()
    )
