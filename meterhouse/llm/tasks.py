"""Run this package's Python code in Spark tasks and checkpoint intermediate results."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.llm.arrays import run_starts
from meterhouse.llm.memory import release_memory_if_due
from meterhouse.session import with_settings
from meterhouse.sources import files
from meterhouse.sources.scratch import Stored, create_scratch_folder, materialize

# One output batch of a task function, as a mapping of column name to values.
Columns = dict[str, object]

_PACKAGE_DIR = Path(__file__).parents[1]
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_GROUPS_PER_TASK = 2
_MAX_TASKS = 100_000
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library source to the executors once per application, so it need not be installed on them."""
    if spark.sparkContext in _contexts_with_library or not _PACKAGE_DIR.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in _PACKAGE_DIR.rglob("*.py"):
            zip_file.writestr(
                str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
            )
    path = f"{create_scratch_folder(spark, 'code')}/meterhouse-source.zip"
    spark.sparkContext.addPyFile(files.write_bytes(spark, path, archive.getvalue()))
    _contexts_with_library.add(spark.sparkContext)


def checkpoint(rows: DataFrame, **metrics: Column) -> Stored:
    """Materialize a DataFrame to shared storage, then release the shuffle files and memory used to compute it."""
    with with_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        materialized = materialize(rows, **metrics)
    release_memory_if_due(rows.sparkSession)
    return materialized


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    ship_library(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    return rows.mapInArrow(
        lambda batches: (pa.record_batch(cols, arrow_schema) for cols in func(batches)),
        spark_schema,
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch independently."""
    return map_partitions(
        rows,
        lambda batches: (cols for batch in batches for cols in func(batch)),
        schema,
    )


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    n_tasks: int | None = None,
) -> DataFrame:
    """Group by the bigint column ``key`` and apply ``func`` to Arrow tables of complete, contiguous groups.

    Groups are batched because per-call overhead would dominate with millions of tiny groups. The
    caller is responsible for bounding the group size.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for table in _iter_complete_groups(batches, key):
            yield from func(table)

    partitioned = (
        rows.repartition(key) if n_tasks is None else rows.repartition(n_tasks, key)
    )
    return map_partitions(
        partitioned.sortWithinPartitions(key), process_partition, schema
    )


def map_each_group(
    rows: DataFrame,
    key: str,
    n_groups: int,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but call ``func`` once per group, for about ``n_groups`` large groups, a few per task."""
    n_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism, n_groups // _GROUPS_PER_TASK
    )

    def apply_per_group(table: pa.Table) -> Iterator[Columns]:
        for start, end in pairwise([*run_starts(table[key].to_numpy()), len(table)]):
            yield from func(table[start:end])

    return map_groups(rows, key, apply_per_group, schema, min(n_tasks, _MAX_TASKS))


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    buffered, current_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(run_starts(keys)[-1])
        if keys[-1] != current_key and (buffered or last_group_start):
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
        current_key = keys[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)
