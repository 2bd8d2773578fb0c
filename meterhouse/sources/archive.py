"""Readers for archives with one folder per month, such as ``2024/01/``."""

import re
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterhouse.months import Month, with_source_month
from meterhouse.schema import RAW
from meterhouse.session import run_concurrently
from meterhouse.sources import files
from meterhouse.sources.layouts import conform, empty_dataframe, union_all

_MONTH_FOLDER = re.compile(r"(-?\d+)/(-?\d+)")


def list_month_folders(spark: SparkSession, root: str) -> dict[str, Month]:
    """Return a path-to-month mapping of the month folders under ``root`` that contain data."""
    matches = filter(None, map(_MONTH_FOLDER.fullmatch, files.find(spark, root, "*/*")))
    month_by_folder = {
        f"{root}/{match[0]}": Month(int(match[1]), int(match[2])) for match in matches
    }
    return {
        folder: month
        for folder, month in month_by_folder.items()
        if files.has_data_files(spark, folder)
    }


def read_archive(
    spark: SparkSession, root: str, months: Collection[Month] | None = None
) -> DataFrame:
    """Read raw trips from the archive at ``root``, optionally limited to ``months``.

    Each folder is read with its own schema and then conformed, which allows schema drift between
    months. ``src_year`` and ``src_month`` are derived from the path and added as literals to each
    folder's scan, so a downstream filter on them prunes the other scans from the plan.
    """
    readers = [
        partial(_read_folder, spark, folder, month)
        for folder, month in list_month_folders(spark, root).items()
        if months is None or month in months
    ]
    return union_all([empty_dataframe(spark, RAW), *run_concurrently(spark, readers)])


def _read_folder(spark: SparkSession, folder: str, month: Month) -> DataFrame:
    return with_source_month(
        conform(spark.read.parquet(folder, recursiveFileLookup=True, mergeSchema=True)),
        month,
    )
