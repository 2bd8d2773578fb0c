"""Read corpus tables and locate the tokenizer."""

import os

from pyspark.sql import DataFrame, SparkSession

from meterhouse.sources import files

# Spark's minimum split size for a Parquet table, which is a lot of text for one task to process.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name``, repartitioning it if it is too small for Spark to split across the cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    size = files.size(spark, path)
    cores = spark.sparkContext.defaultParallelism
    n_tasks = min(size // _MIN_BYTES_PER_TASK, cores)
    return (
        df.repartition(n_tasks)
        if size < cores * _MIN_SPLIT_BYTES and len(df.inputFiles()) < n_tasks
        else df
    )


def get_tokenizer_path(
    name: str = "word_bpe_49k.json", tokenizer_dir: str | None = None
) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
