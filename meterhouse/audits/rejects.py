"""Audits for records rejected by the cleaning rules. All audits take raw trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.numbers import revenue
from meterhouse.operators import cleaning
from meterhouse.operators.features import with_pickup_month
from meterhouse.schema import PICKUP_MONTH, SOURCE_MONTH


def cleaning_funnel(raw_trips: DataFrame) -> DataFrame:
    """Count the rows remaining after each successive cleaning rule, per source month."""
    rules = list(cleaning.RULES)
    column_names = [f"after_{rule}" for rule in rules[:-1]] + ["kept_rows"]
    stage_counts = (
        F.count_if(cleaning.passes_rules(*rules[:rule_count])).alias(name)
        for rule_count, name in enumerate(column_names, 1)
    )
    return raw_trips.groupBy(*SOURCE_MONTH).agg(
        F.count("*").alias("raw_rows"), *stage_counts
    )


def faults_by_vendor(raw_trips: DataFrame) -> DataFrame:
    """Count rejected rows by source month, vendor and reason. A row counts toward every reason that applies."""
    conditions = cleaning.rejection_conditions()
    group_keys = [*SOURCE_MONTH, "VendorID"]
    counts = raw_trips.groupBy(*group_keys).agg(
        F.count("*").alias("sent"),
        *(
            F.count_if(condition).alias(reason)
            for reason, condition in conditions.items()
        ),
    )
    return (
        counts.unpivot([*group_keys, "sent"], list(conditions), "reason", "n_rows")
        .filter(F.col("n_rows") > 0)
        .select(
            *group_keys,
            "reason",
            "n_rows",
            (F.col("n_rows") / F.col("sent")).alias("row_share"),
        )
    )


def misfiled_trips(raw_trips: DataFrame) -> DataFrame:
    """Count records outside their source month and sum the revenue of those that are otherwise valid."""
    is_valid = cleaning.is_valid_trip()
    return (
        with_pickup_month(raw_trips.filter(~cleaning.is_in_source_month()))
        .groupBy(
            *SOURCE_MONTH, *PICKUP_MONTH, cleaning.months_late().alias("months_late")
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_valid).alias("n_sound"),
            revenue(F.when(is_valid, F.col("total_amount"))),
        )
    )
