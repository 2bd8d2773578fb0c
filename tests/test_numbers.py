"""Test that the optimized rounding and sum functions match their slower, exact equivalents."""

import math
import random

from pyspark.sql import functions as F

from meterhouse.functions.numbers import money_sum, round_to_hundredths
from tests.support import INF, NAN, assert_rows_equal, table


def test_round_to_hundredths_matches_spark_round(spark):
    rng = random.Random(1)
    ties = [
        (rng.randrange(10**digits) + 0.5) / 100
        for digits in range(1, 17)
        for _ in range(200)
    ]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (0, INF)
    ] + [tie + 1.1e-5 for tie in ties]
    other_values = [rng.lognormvariate(0, 12) for _ in range(20_000)] + [
        0.0,
        5e-324,
        1.7e308,
        INF,
        NAN,
    ]
    rows = [
        (sign * value,) for value in ties + near_ties + other_values for sign in (1, -1)
    ]
    df = table(spark, [*rows, (None,)], "x double")
    assert_rows_equal(
        df.filter(~round_to_hundredths("x").eqNullSafe(F.round("x", 2))), []
    )


def test_money_sum_preserves_cent_precision_over_many_rows(spark):
    amounts_df = spark.range(20_000_000, numPartitions=1).select(
        F.lit(1_234.56).alias("amount")
    )
    builtin_sum, exact_sum = amounts_df.agg(
        F.sum("amount"), money_sum("amount")
    ).first()
    assert exact_sum == 24_691_200_000.0
    assert abs(builtin_sum - exact_sum) > 0.01


def test_money_sum_matches_spark_sum_on_edge_cases(spark):
    groups = [
        [None],
        [None, 1.5],
        [1.0, NAN],
        [1.0, INF],
        [INF, -INF],
        [1e307, 1e307],
        [0.004, 0.004, -0.001],
    ]
    df = table(
        spark,
        [(key, value) for key, values in enumerate(groups) for value in values],
        "key int, x double",
    )
    assert_rows_equal(
        df.groupBy("key").agg(money_sum("x")), df.groupBy("key").agg(F.sum("x"))
    )
