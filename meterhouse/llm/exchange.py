"""Shuffle large numeric arrays as compressed messages instead of rows.

Batching only helps when messages are large. With a million sources each sending to a million
targets, every message would hold a single value. Each source therefore has a bounded fan-out. When
there are more targets than that, intermediate relay stages merge messages from adjacent sources and
repartition them more finely. Two hops reach a million targets and three reach a billion, and no
relay holds much more data than a single source.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm import arrays
from meterhouse.llm.tasks import Columns, map_each_group

MESSAGE_SCHEMA = "source long, target long, columns array<binary>"
MAX_FAN_OUT = 1024


@dataclass(frozen=True)
class Route:
    """A shuffle plan for targets numbered from 0. ``target_of`` maps addresses to targets, preserving sort order."""

    target_of: Callable[[np.ndarray], np.ndarray]
    hops: int
    fan_out: int

    @classmethod
    def to(
        cls, n_targets: int, target_of: Callable[[np.ndarray], np.ndarray] = np.asarray
    ) -> "Route":
        """Build the route with the fewest hops. By default, each address is its target id."""
        hops = max(1, math.ceil(math.log(max(n_targets, 1), MAX_FAN_OUT)))
        return cls(target_of, hops, math.ceil(n_targets ** (1 / hops)))

    def pack(
        self,
        source: int,
        addresses: np.ndarray,
        payload: Sequence[np.ndarray],
        hop: int = 1,
    ) -> Columns:
        """Encode one source's sorted addresses and payload columns as :data:`MESSAGE_SCHEMA` rows."""
        targets = self.target_of(addresses).astype(np.int64) // self.fan_out ** (
            self.hops - hop
        )
        starts = arrays.run_starts(targets)
        columns = [
            [
                arrays.compress(column)
                for column in (
                    np.diff(address_chunk, prepend=address_chunk.dtype.type(0)),
                    *payload_chunks,
                )
            ]
            for address_chunk, *payload_chunks in zip(
                *(np.split(column, starts)[1:] for column in (addresses, *payload))
            )
        ]
        return {
            "source": np.full(len(starts), source),
            "target": targets[starts],
            "columns": columns,
        }

    def relay(self, messages: DataFrame, n_sources: int) -> DataFrame:
        """Shuffle messages through the intermediate hops so that each is addressed to one final ``target``."""
        for hop in range(2, self.hops + 1):
            keyed = messages.withColumn(
                "relay", F.expr(f"target * {n_sources}L + source div {self.fan_out}")
            )
            messages = map_each_group(
                keyed, "relay", n_sources, partial(self._deal_out, hop), MESSAGE_SCHEMA
            )
        return messages

    def _deal_out(self, hop: int, messages: pa.Table) -> Iterator[Columns]:
        yield self.pack(
            messages["source"][0].as_py() // self.fan_out,
            *sort_by_address(*unpack(messages)),
            hop,
        )


def unpack(messages: pa.Table) -> list[np.ndarray]:
    """Decode messages into their address and payload columns, ordered by source."""
    address_deltas, *payload = zip(*messages.sort_by("source")["columns"].to_pylist())
    addresses = np.concatenate(
        [arrays.decompress(part, np.uint64).cumsum() for part in address_deltas]
    )
    return [
        addresses,
        *(
            np.concatenate([arrays.decompress(part) for part in column])
            for column in payload
        ),
    ]


def sort_by_address(
    addresses: np.ndarray, *payload: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Stable-sort the address and payload columns by address."""
    order = np.argsort(addresses, kind="stable")
    return addresses[order], [column[order] for column in payload]
