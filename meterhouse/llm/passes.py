"""Run a large step in hash-partitioned passes so that its shuffles fit in scratch space."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.sources.layouts import union_all
from meterhouse.sources.scratch import Stored


@dataclass(frozen=True)
class _MultiPassResult(Stored):
    parts: tuple[Stored, ...] = ()

    def release(self) -> None:
        for part in self.parts:
            part.release()


def run_in_passes(
    step: Callable[[Column], Stored], key: Column | str, n_bytes: int, pass_bytes: int
) -> Stored:
    """Split a step that needs ``n_bytes`` into passes of up to roughly ``pass_bytes`` and union the results.

    ``step`` receives a filter predicate on ``key``, and each key value matches exactly one pass.
    Metrics are summed across passes.
    """
    n_passes = n_bytes // pass_bytes + 1
    predicates = [
        F.pmod(F.xxhash64(key), F.lit(n_passes)) == pass_idx
        for pass_idx in range(n_passes)
    ]
    parts = tuple(map(step, predicates if n_passes > 1 else [F.lit(True)]))
    metrics = {
        name: sum(part.metrics[name] or 0 for part in parts)
        for name in parts[0].metrics
    }
    combined_df = union_all(part.rows for part in parts)
    return _MultiPassResult(
        combined_df, sum(part.size for part in parts), metrics, parts=parts
    )
