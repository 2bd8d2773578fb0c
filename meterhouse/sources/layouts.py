"""Conform monthly files to one schema, handling drift in column order, name casing and types."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructField, StructType

from meterhouse.errors import SchemaMappingError
from meterhouse.schema import RAW, REQUIRED_COLUMNS


def quoted(name: str) -> str:
    """Quote a column name for Spark so that it can safely contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty and can prune from unions and joins."""
    return spark.createDataFrame([], schema).filter(F.lit(False))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform(df: DataFrame) -> DataFrame:
    """Rename and cast source columns to the raw schema without dropping rows.

    Names are matched case-insensitively. Missing optional columns and values that the target type
    cannot represent exactly become null. Unknown columns are kept after the declared ones.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    if len(source_fields) < len(df.columns):
        raise SchemaMappingError(
            f"Some column names differ only in case: {sorted(df.columns)}"
        )
    missing = sorted(
        name for name in REQUIRED_COLUMNS if name.lower() not in source_fields
    )
    if missing:
        raise SchemaMappingError(
            f"The layout lacks required columns: {', '.join(missing)}"
        )
    if df.schema.fields[: len(RAW)] == RAW.fields:
        return df
    cast_exprs = [
        f"{_cast_expression(source_fields.pop(field.name.lower(), None), field.dataType)} AS {field.name}"
        for field in RAW
    ]
    return df.selectExpr(
        *cast_exprs, *(quoted(field.name) for field in source_fields.values())
    )


def _cast_expression(source_field: StructField | None, target_type: DataType) -> str:
    """Build the SQL expression that casts a source column to the target type."""
    if source_field is None:
        return f"CAST(NULL AS {target_type.simpleString()})"
    column = quoted(source_field.name)
    if source_field.dataType == target_type:
        return column
    cast_expr = f"try_cast({column} AS {target_type.simpleString()})"
    return (
        f"if({cast_expr} = {column}, {cast_expr}, NULL)"
        if isinstance(target_type, IntegralType)
        else cast_expr
    )
