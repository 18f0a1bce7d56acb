from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tallyshelf.llm.batches import splitmix64
from tallyshelf.llm.frequencies import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    Routes,
    decode_frequency_levels,
)


def make_sender_cells(sender, routes):
    """Return a sender's sorted cells: one hot cell shared by all senders, plus low-frequency random cells."""
    hashes = np.append(0, np.random.default_rng(sender).integers(1, 9000, 300)).astype(
        np.uint64
    )
    return np.unique(routes.cells(splitmix64(hashes)))


@pytest.mark.parametrize("routes", [Routes(27, 1), Routes(3, 3)])
def test_each_sender_receives_global_frequencies(spark, routes):
    cells_by_sender = [make_sender_cells(sender, routes) for sender in range(60)]
    totals = Counter(np.concatenate(cells_by_sender))
    messages = [
        routes.messages(sender, cells, np.ones(len(cells)))
        for sender, cells in enumerate(cells_by_sender)
    ]
    assert max(map(len, messages)) == routes.radix

    responses = routes.answers(
        spark.createDataFrame(pa.concat_tables(messages), MESSAGE_SCHEMA)
    ).toArrow()
    for sender, cells in enumerate(cells_by_sender):
        levels = decode_frequency_levels(responses.filter(pc.field("sender") == sender))
        assert levels.tolist() == [int(6 * np.log2(totals[cell])) for cell in cells]


def test_hot_key_is_spread_evenly_across_relays():
    routes = Routes(10, 2)
    hot_cell = np.array([57 << 32])
    receiver_counts = Counter(
        routes.messages(sender, hot_cell, np.ones(1))["receiver"][0].as_py()
        for sender in range(300)
    )
    assert receiver_counts == dict.fromkeys(range(50, 60), 30)


@pytest.mark.parametrize(
    ("buckets", "hops"),
    [(1, 1), (FAN_OUT, 1), (FAN_OUT + 1, 2), (FAN_OUT**2, 2), (10**8, 3)],
)
def test_routes_cover_requested_buckets_with_bounded_fan_out(buckets, hops):
    routes = Routes.to_at_least(buckets)
    assert routes.hops == hops and routes.radix <= FAN_OUT
    assert buckets <= routes.radix**routes.hops < 1.1 * buckets
