"""Resample sources to target mixture weights using Poisson sampling."""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm import arrays
from meterhouse.llm.expressions import unpack_input_columns, pack_input_columns
from meterhouse.llm.tasks import checkpoint, ship_library
from meterhouse.operators.joins import join_lookup
from meterhouse.sources.scratch import Stored

# Beyond this many standard deviations, the Poisson tail mass is below the resolution of a uniform draw.
_TAIL = 10
_DRAW_BITS = 53


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target proportion and shuffle the documents.

    The expected output size is ``epochs`` times the corpus size, measured by ``size`` (text bytes by
    default). Proportions follow ``weights``, and unlisted sources are dropped. Without weights, each
    source is weighted by its size raised to the power of ``1 / temperature``.

    Each document's copy count is Poisson distributed, with its source's sampling rate as the mean.
    The draw is a hash of ``seed``, ``doc_id`` and ``text``, so it is independent of partitioning and
    task retries, and increasing the rate never reduces the copy count.

    Returns the input columns plus ``copy`` (zero-based) and ``shuffle_key``, sorted by the latter.
    Existing columns with those names are replaced. A null source is treated as a regular source. Null
    or negative sizes count as 0, and a source with a total size of 0 is sampled at rate ``epochs`` if
    its weight is nonzero. Rows with the same id and text get the same draw. Empty input returns an
    empty DataFrame.
    """
    sized_df = docs.select(
        pack_input_columns(),
        "source",
        F.greatest(F.octet_length("text") if size is None else size, F.lit(0))
        .cast("double")
        .alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("identity"),
    )
    with_rates_df = join_lookup(
        sized_df,
        compute_sampling_rates(sized_df, weights, temperature, epochs),
        ["source"],
    )
    ship_library(docs.sparkSession)
    uniform_draw = F.shiftrightunsigned("identity", 64 - _DRAW_BITS) / float(
        1 << _DRAW_BITS
    )
    n_copies = F.arrow_udf(_count_copies, "int")(uniform_draw, "rate")
    copies_df = with_rates_df.select(
        "document",
        F.posexplode(F.array_repeat("identity", n_copies)).alias("copy", "identity"),
    )
    passthrough_cols = unpack_input_columns(docs, but=["copy", "shuffle_key"])
    mixture_df = copies_df.select(
        *passthrough_cols, "copy", F.xxhash64("identity", "copy").alias("shuffle_key")
    )
    # Duplicate rows share a key. Adding the input partition id lets a hot key span several range partitions.
    return mixture_df.orderBy("shuffle_key", F.spark_partition_id())


def compute_sampling_rates(
    sized_df: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> Stored:
    """Compute the sampling ``rate`` (expected copies per document) for each ``source`` from the ``size`` column."""
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and epochs and weights finite and not negative"
        )
    if weights is None:
        weight = F.when(F.col("size") > 0, F.pow("size", 1 / temperature)).otherwise(
            1.0
        )
    else:
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        weight = F.coalesce(*weight_exprs, F.lit(0.0))
    source_stats = checkpoint(
        sized_df.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .withColumn("weight", weight),
        all_sizes=F.sum("size"),
        all_weights=F.sum(F.when(F.col("size") > 0, F.col("weight"))),
    )
    size_per_weight = (
        epochs
        * (source_stats.metrics["all_sizes"] or 0)
        / (source_stats.metrics["all_weights"] or 1)
    )
    rate = (
        F.when(F.col("weight") == 0, 0.0)
        .when(F.col("size") == 0, float(epochs))
        .otherwise(F.col("weight") * size_per_weight / F.col("size"))
    )
    return source_stats.derive(source_stats.rows.select("source", rate.alias("rate")))


def poisson_quantiles(draws: np.ndarray, mean: float) -> np.ndarray:
    """Return the smallest count whose Poisson CDF exceeds each uniform draw in [0, 1).

    Probabilities are computed from successive ratios in log space to stay numerically stable for large means.
    """
    if mean <= 0:
        return np.zeros(len(draws), np.int64)
    half_width = _TAIL * (math.sqrt(mean) + 2)
    counts = np.arange(max(0, int(mean - half_width)), int(mean + half_width))
    log_weights = np.concatenate(
        [[0.0], np.cumsum(math.log(mean) - np.log(counts[1:]))]
    )
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return counts[np.searchsorted(cumulative / cumulative[-1], draws, "right")]


def _count_copies(draws: pa.Array, rates: pa.Array) -> pa.Array:
    uniform_draws = draws.to_numpy()
    means = rates.to_numpy()
    order = np.argsort(means)
    counts = np.empty(len(means), np.int32)
    for indices in np.split(order, arrays.run_starts(means[order]))[1:]:
        counts[indices] = poisson_quantiles(uniform_draws[indices], means[indices[0]])
    return pa.array(counts)
