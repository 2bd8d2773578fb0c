"""Test histogram-based top-k selection against a full sort of the scores."""

import math
import random

import pytest

from meterhouse.llm.topk import MAX_SCORE, top_k
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, table


def brute_force_top_k(rows, k):
    valid_vectors = {
        (vec_id, tuple(math.floor(1024 * x) for x in vector))
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for query_id, query in valid_vectors:
        dot_products = (
            (sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in valid_vectors
            if i != query_id
        )
        ranked = sorted(
            (-max(-MAX_SCORE, min(dot_product, MAX_SCORE)), i)
            for dot_product, i in dot_products
        )
        if query_id % 10 == 0:
            yield from (
                (query_id, rank, i, -neg_score)
                for rank, (neg_score, i) in enumerate(ranked[:k], 1)
            )


def assert_equals_brute_force(spark, rows, k, **kwargs):
    vectors = with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<double>")
    )
    assert_rows_equal(
        top_k(vectors.filter("vec_id % 10 = 0"), vectors, k, **kwargs),
        list(brute_force_top_k(rows, k)),
    )


@pytest.mark.parametrize("tile", [(1024, 4096), (7, 40)])
def test_handles_many_duplicate_vectors(spark, tile):
    rng = random.Random(8)
    vectors = [
        [0.5] * 6 if n % 3 == 0 else [rng.gauss(0, 0.3) for _ in range(6)]
        for n in range(300)
    ]
    rows = [(n * 7_001 - 900_000, vector) for n, vector in enumerate(vectors)]
    assert_equals_brute_force(spark, [*rows, (10, [0.0] * 6)], 10, tile=tile)


def test_handles_edge_case_vectors(spark):
    rows = [
        *[(0, [1.0, -0.0001])] * 2,
        (1, None),
        (2, [None, 1.0]),
        (30, [math.nan, 1.0]),
        (4, [-math.inf]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        (10, []),
        (5, [2.0]),
        (5, [3.0]),
        (6, [1.0, 2.0, 3.0]),
        (20, [1e6 + 0.37, 3e5]),
    ]
    rows += [
        (7, [2e6 + 0.11, 1.0]),
        (8, [3e38, 0.0]),
        (40, [-3e38, 1.0]),
        (2**63 - 1, [2.0]),
        (-(2**63), [2.0]),
    ]
    assert_equals_brute_force(spark, rows, 5)


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])], [(0, [1.0]), (1, [2.0]), (2, [-1.0])]],
)
def test_handles_fewer_than_k_candidates(spark, rows):
    assert_equals_brute_force(spark, rows, 10)
