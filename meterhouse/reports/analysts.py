"""Run the analysts' queries for the published database against the stored warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.plans.warehouse import Warehouse
from meterhouse.sources.layouts import union_all

# The four standard analyst queries, verbatim in the PostgreSQL dialect.
ANALYST_STATEMENTS = (
    """SELECT
    pickup_month,
    ROUND(SUM(total_amount)::numeric, 2) AS revenue
FROM fact_trip
GROUP BY pickup_month
ORDER BY pickup_month;""",
    """SELECT
    v.vendor_name,
    COUNT(*) AS trip_count
FROM fact_trip f
JOIN dim_vendor v ON f."VendorID" = v.vendor_id
GROUP BY v.vendor_name
ORDER BY trip_count DESC;""",
    """SELECT
    pickup_hour,
    COUNT(*) AS trip_count
FROM fact_trip
GROUP BY pickup_hour
ORDER BY trip_count DESC
LIMIT 5;""",
    """SELECT
    pickup_weekday,
    ROUND(AVG(fare_amount)::numeric, 2) AS avg_fare
FROM fact_trip
GROUP BY pickup_weekday
ORDER BY pickup_weekday;""",
)


def combine_statement_results(
    warehouse: Warehouse, statements: Sequence[str] = ANALYST_STATEMENTS
) -> DataFrame:
    """Union the results of the statements, indexed by 1-based ``statement_no`` and ``row_no``.

    Each result is coalesced to one partition for row numbering, so use this only for small result sets.
    """
    row_no = (F.monotonically_increasing_id() + 1).cast("int").alias("row_no")
    return union_all(
        result.coalesce(1).select(
            F.lit(statement_no).alias("statement_no"), row_no, "*"
        )
        for statement_no, result in enumerate(map(warehouse.sql, statements), 1)
    )
