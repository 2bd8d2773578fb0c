"""Test that exchange messages arrive intact and in order over any number of shuffle hops."""

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm import arrays, exchange
from meterhouse.llm.tasks import map_batches


@pytest.mark.parametrize("max_fan_out, hops", [(100, 1), (8, 2), (4, 3)])
def test_each_target_receives_values_in_source_order(
    spark, monkeypatch, max_fan_out, hops
):
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", max_fan_out)
    n_sources, n_targets = 70, 50
    route = exchange.Route.to(n_targets)

    def pack_messages(batch):
        for source in batch["id"].to_pylist():
            yield route.pack(
                source,
                np.arange(2 * n_targets) // 2,
                [2 * source + np.arange(2 * n_targets) % 2],
            )

    received = route.relay(
        map_batches(spark.range(n_sources), pack_messages, exchange.MESSAGE_SCHEMA),
        n_sources,
    ).toArrow()
    assert route.hops == hops
    assert len(received) <= n_sources * max_fan_out
    for target in range(n_targets):
        addresses, values = exchange.unpack(
            received.filter(pc.field("target") == target)
        )
        assert set(addresses) == {target} and values.tolist() == list(
            range(2 * n_sources)
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300)))
def test_integer_compression_round_trips(values):
    assert (
        arrays.decompress(
            arrays.compress(np.array(values, np.uint64)), np.uint64
        ).tolist()
        == values
    )
