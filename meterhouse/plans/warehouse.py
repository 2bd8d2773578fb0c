"""Read and write the star schema tables."""

import re
from collections.abc import Collection, Mapping
from contextlib import AbstractContextManager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse import schema
from meterhouse.errors import MissingTablesError
from meterhouse.functions.numbers import trip_count
from meterhouse.months import (
    Month,
    in_months,
    in_time_ranges,
    get_distinct_months,
    get_time_ranges,
)
from meterhouse.operators import star
from meterhouse.operators.features import with_pickup_month
from meterhouse.operators.joins import (
    prefilter_by_keys,
    find_new_keys,
    find_new_keys_high_cardinality,
)
from meterhouse.session import run_concurrently, with_settings
from meterhouse.sources import files
from meterhouse.sources.layouts import empty_dataframe, union_all
from meterhouse.sources.month_table import MonthTable
from meterhouse.sources.scratch import Stored, stored_briefly

TABLE_NAMES = (*(dimension.name for dimension in star.DIMENSIONS), star.FACT_TABLE)

_DATE_KEY = "pickup_datetime"
# Pseudo-dimension that lets a single scan both find new codes and count trips. It is never stored.
_MONTH_DIMENSION = star.Dimension(
    "source_month",
    schema.layout(src_year=schema.INT, src_month=schema.INT),
    {name: name for name in schema.SOURCE_MONTH},
)
_IS_MONTH = f"dimension = '{_MONTH_DIMENSION.name}'"
# Marker file that distinguishes a table loaded with zero rows from a missing table.
_LOADED_EMPTY = "_LOADED_EMPTY"

_ANSI_QUOTING_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}
# The first group consumes string literals, quoted identifiers and comments, so nothing in them matches as a cast.
_BARE_NUMERIC = re.compile(
    r"""('(?:[^'\\]|\\.)*'|"[^"]*"|`[^`]*`|--[^\n]*|/\*.*?\*/)"""
    r"|(::\s*|\bAS\s+(?=\w+\s*\)))(?:numeric|decimal)\b(?!\s*\()",
    re.IGNORECASE | re.DOTALL,
)


class Warehouse:
    """The stored star schema. The fact table is overwritten by month; dimensions are append-only.

    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.fact = MonthTable(spark, f"{root}/{star.FACT_TABLE}", schema.FACT_TRIP)
        # dim_date grows with trip volume. Partitioning by month lets a load read only the months it affects.
        partitioned_date_schema = schema.layout(
            *schema.DIM_DATE, pickup_year=schema.INT
        )
        self.dates = MonthTable(
            spark, f"{root}/{star.DATE.name}", partitioned_date_schema
        )

    def dimension(self, dimension: star.Dimension) -> DataFrame:
        """Read a dimension table."""
        if dimension is star.DATE:
            return self.dates.read().select(*dimension.schema.names)
        path = f"{self.root}/{dimension.name}"
        if not files.exists(self.spark, path):
            return empty_dataframe(self.spark, dimension.schema)
        return self.spark.read.schema(dimension.schema).parquet(path)

    def missing_tables(self) -> list[str]:
        """List the tables that were never loaded or have lost all their files. This check is read-only."""
        return [name for name in TABLE_NAMES if not self._is_stored(name)]

    def require_ready(self) -> None:
        """Raise :class:`MissingTablesError` unless all five tables exist. Empty tables are allowed."""
        if missing := self.missing_tables():
            raise MissingTablesError(
                f"{self.root} is not a loaded warehouse; it lacks {', '.join(missing)}"
            )

    def inventory(self) -> DataFrame:
        """Return each table's ``n_rows`` (null if missing) and an ``accepted`` flag for warehouse readiness."""
        missing = self.missing_tables()
        return union_all(
            df.agg(
                F.lit(name).alias("table_name"),
                F.when(F.lit(name not in missing), F.count("*")).alias("n_rows"),
                F.lit(not missing).alias("accepted"),
            )
            for name, df in self._read_tables().items()
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all five tables by name, dimensions first. Raise if any table is missing."""
        self.require_ready()
        return self._read_tables()

    def dimension_keys(
        self, dimensions: Collection[star.Dimension] = star.DIMENSIONS
    ) -> DataFrame:
        """Union the keys of the given dimensions without deduplicating."""
        return union_all(
            self.dimension(dimension).select(
                F.lit(dimension.name).alias("dimension"), *dimension.keys
            )
            for dimension in dimensions
        )

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Register the five tables as temporary views under their table names and run a Spark SQL statement.

        ``parameters`` binds named markers such as ``:year``. Two PostgreSQL behaviours are emulated so
        that queries written for the published database return the same results. Double quotes delimit
        identifiers, not string literals. A cast to ``numeric`` without a scale becomes a cast to double,
        which preserves fractions, NaN and infinity; Spark would otherwise round to an integer.
        """
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)
        rewritten_sql = _BARE_NUMERIC.sub(
            lambda match: match[1] or f"{match[2]}double", statement
        )
        with with_settings(self.spark, _ANSI_QUOTING_SETTINGS):
            return self.spark.sql(rewritten_sql, args=dict(parameters or {}))

    def unfinished(self, months: Collection[Month]) -> list[Month]:
        """Return the ``months`` that were never loaded or whose load did not complete."""
        return sorted(set(months) - self.fact.finished_months())

    def load(
        self,
        curated: DataFrame,
        months: Collection[Month],
        superseded: DataFrame | None = None,
    ) -> None:
        """Overwrite the fact partitions for ``months`` with curated trips and add their dimension keys.

        Tables are written concurrently, each reading only the columns it needs. A month is marked
        finished only after all five tables are written, so an interrupted load is retried on the next run.
        ``superseded`` holds valid trips from earlier versions of these months; they only add dimension keys.
        """
        self.fact.refuse_if_streamed()
        trips = curated.filter(in_months(months))
        all_versions = trips if superseded is None else union_all([trips, superseded])
        write_fact = partial(self.fact.overwrite, star.fact_trip(trips), months)
        run_concurrently(
            self.spark,
            [write_fact, partial(self.add_dimension_keys, all_versions, months)],
        )
        self._mark_empty_tables()
        self.fact.mark_finished(months)

    def append_batch(self, curated: DataFrame, batch_id: int) -> None:
        """Append a streaming micro-batch of curated trips. Replaying a batch is idempotent."""
        jobs = [
            partial(self.fact.append_batch, star.fact_trip(curated), batch_id),
            partial(self._add_dates_of_batch, curated),
            partial(self._add_codes_of_batch, curated),
        ]
        run_concurrently(self.spark, jobs)
        self._mark_empty_tables()

    def add_dimension_keys(
        self, trips: DataFrame, months: Collection[Month] | None = None
    ) -> None:
        """Append new keys to the dimensions. ``months`` must cover all pickups in ``trips``.

        ``months`` defaults to the trips' source months, which contain all pickups of valid trips.
        """
        self.dates.complete_rewrite()
        with self._new_codes(trips) as new_codes:
            months = (
                get_distinct_months(new_codes.right_sized().filter(_IS_MONTH))
                if months is None
                else months
            )
            date_keys = star.DATE.keys_in(trips)
            n_trips = new_codes.metrics["n_trips"]
            add_dates = partial(
                self._add_dates,
                date_keys,
                self.dates.read(months),
                len(months),
                n_trips,
            )
            run_concurrently(
                self.spark, [add_dates, partial(self._add_codes, new_codes)]
            )

    def _read_tables(self) -> dict[str, DataFrame]:
        dimensions = {
            dimension.name: self.dimension(dimension) for dimension in star.DIMENSIONS
        }
        return {**dimensions, star.FACT_TABLE: self.fact.read()}

    def _is_stored(self, name: str) -> bool:
        path = f"{self.root}/{name}"
        if not files.exists(self.spark, path):
            return False
        return files.has_data_files(self.spark, path) or files.exists(
            self.spark, f"{path}/{_LOADED_EMPTY}"
        )

    def _mark_empty_tables(self) -> None:
        """Mark missing tables as empty, but only if every dimension is missing.

        Any valid trip populates every dimension, so a partially missing set indicates data loss.
        """
        missing = self.missing_tables()
        if all(dimension.name in missing for dimension in star.DIMENSIONS):
            for name in missing:
                files.write_text(self.spark, f"{self.root}/{name}/{_LOADED_EMPTY}")

    def _add_dates_of_batch(self, trips: DataFrame) -> None:
        """Append a batch's new date keys, shuffling only the existing dates that also occur in the batch."""
        self.dates.complete_rewrite()
        with stored_briefly(star.DATE.keys_in(trips)) as keys:
            ranges = get_time_ranges(keys.rows, _DATE_KEY)
            existing = self.dates.read(
                [time_range.month for time_range in ranges]
            ).filter(in_time_ranges(ranges, _DATE_KEY))
            self._add_dates(
                keys.rows, prefilter_by_keys(existing, keys, [_DATE_KEY]), len(ranges)
            )

    def _add_dates(
        self,
        keys: DataFrame,
        existing: DataFrame,
        n_months: int,
        n_keys: int | None = None,
    ) -> None:
        new_dates = with_pickup_month(
            star.DATE.describe(
                find_new_keys_high_cardinality(keys, existing, _DATE_KEY, n_keys)
            ),
            _DATE_KEY,
        )
        self.dates.append(
            self.dates.in_few_files(new_dates) if n_months > 1 else new_dates
        )

    def _add_codes_of_batch(self, trips: DataFrame) -> None:
        with self._new_codes(trips) as new_codes:
            self._add_codes(new_codes)

    def _new_codes(self, trips: DataFrame) -> AbstractContextManager[Stored]:
        """Find new keys for all three code dimensions in a single scan of the trips.

        If the source month columns are present, also count trips: one row per month, with the total in ``n_trips``.
        """
        has_months = set(_MONTH_DIMENSION.keys) <= set(trips.columns)
        dimensions = (
            (*star.CODE_DIMENSIONS, _MONTH_DIMENSION)
            if has_months
            else star.CODE_DIMENSIONS
        )
        codes = trips.select(
            *(column for dimension in dimensions for column in dimension.keys.values())
        )
        incoming = star.aggregate_by_dimension_keys(
            codes, trip_count(), dimensions=dimensions
        )
        existing = self.dimension_keys(dimensions)
        new_keys = find_new_keys(
            incoming,
            existing,
            existing.columns,
            F.sum("trip_count").alias("trip_count"),
        )
        n_trips = F.sum(F.when(F.expr(_IS_MONTH), F.col("trip_count")))
        return stored_briefly(
            new_keys, growing=F.collect_set("dimension"), n_trips=n_trips
        )

    def _add_codes(self, new_codes: Stored) -> None:
        to_update = (
            dimension
            for dimension in star.CODE_DIMENSIONS
            if dimension.name in new_codes.metrics["growing"]
        )
        run_concurrently(
            self.spark,
            (
                partial(self._append_codes, dimension, new_codes.rows)
                for dimension in to_update
            ),
        )

    def _append_codes(self, dimension: star.Dimension, keys: DataFrame) -> None:
        new_rows = dimension.describe(keys.filter(F.col("dimension") == dimension.name))
        new_rows.write.parquet(f"{self.root}/{dimension.name}", "append")
