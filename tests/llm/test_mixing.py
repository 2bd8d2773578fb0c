"""Test that Poisson resampling matches the target weights and is deterministic."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterhouse.llm.mixing import mix_sources, poisson_quantiles
from tests.llm.corpus import with_conflicting_columns
from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    source = F.when(F.col("id") % 10 < 7, "web").when(F.col("id") % 10 < 9, "books")
    text = F.repeat(F.lit("x"), F.when(source == "books", 30).otherwise(10))
    return spark.range(20_000).select(
        F.col("id").alias("doc_id"), text.alias("text"), source.alias("source")
    )


@pytest.mark.parametrize("mean", [0.001, 0.7, 3.0, 40.0, 2_000.0])
def test_poisson_quantiles_invert_cdf(mean):
    draws = np.linspace(1e-6, 1 - 1e-6, 997)
    pmf = [
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(3_000)
    ]
    assert (
        poisson_quantiles(draws, mean).tolist()
        == np.searchsorted(np.cumsum(pmf), draws, "right").tolist()
    )


def test_source_proportions_match_weights(docs):
    mixed_df = mix_sources(docs, {"web": 2, "books": 3, None: 5}, epochs=2)
    sizes = dict(mixed_df.groupBy("source").agg(F.sum(F.length("text"))).collect())
    assert sizes == pytest.approx(
        {"web": 112_000, "books": 168_000, None: 280_000}, rel=0.04
    )


def test_copy_counts_are_poisson_and_unlisted_sources_are_excluded(docs):
    rows = mix_sources(docs, {"web": 1}, size=F.lit(1), epochs=1.4).collect()
    assert {row.source for row in rows} == {"web"}
    histogram = Counter(Counter(row.doc_id for row in rows).values())
    for copies in (1, 2, 3, 4):
        assert histogram[copies] / 14_000 == pytest.approx(
            2**copies / math.e**2 / math.factorial(copies), abs=0.015
        )


def test_order_is_shuffled_and_depends_only_on_seed(docs):
    rows = mix_sources(docs).collect()
    assert (
        rows
        == mix_sources(docs.repartition(5)).collect()
        != mix_sources(docs, seed=1).collect()
    )
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert abs(np.corrcoef([row.doc_id for row in rows], range(len(rows)))[0, 1]) < 0.03


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None, "void"),
        (2, "", "void"),
        (None, "a", None),
        (3, "b" * 1_000_000, None),
        *[(4, "c", None)] * 2,
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    mixed_df = mix_sources(docs, epochs=20)
    assert mixed_df.columns == [name for name in docs.columns if name != "copy"] + [
        "copy",
        "shuffle_key",
    ]
    copy_counts = (
        mixed_df.groupBy("doc_id", "text", "source", "rate", "`a.b`").count().collect()
    )
    assert {tuple(row[:5]) for row in copy_counts} == {
        (*row, "rate", "a.b") for row in rows
    }
    assert all(row["count"] % 2 == 0 for row in copy_counts if row.doc_id == 4)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(table(spark, [], DOCUMENTS_SCHEMA)).collect() == []


def test_rejects_negative_weight(docs):
    with pytest.raises(ValueError):
        mix_sources(docs, {"web": -1})
