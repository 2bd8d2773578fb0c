"""Read and write SQL databases over JDBC."""

import logging
import re
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterhouse.errors import LoadError, SettingError
from meterhouse.functions.logic import any_of
from meterhouse.functions.numbers import is_finite
from meterhouse.schema import DOUBLE

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.meterhouse.jdbc."
NON_FINITE_COLUMN = "non_finite_values"

# Databases whose floating-point columns reject NaN and infinity.
_FINITE_ONLY_URL_PREFIXES = (
    "jdbc:derby:",
    "jdbc:mysql:",
    "jdbc:mariadb:",
    "jdbc:sqlserver:",
    "jdbc:db2:",
)
_ALL_ROWS_PREDICATE = "1 = 1"
_MAX_LOAD_ATTEMPTS = 3
_INSERT_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """A target database and its JDBC connection settings.

    ``options`` are passed to Spark's JDBC source: ``user``, ``password``, ``truncate`` and so on.
    ``connections`` limits the number of tasks that access the database concurrently. ``namespace``
    is the database schema containing the tables; if unset, the user's default schema is used.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    namespace: str | None = None

    def __post_init__(self) -> None:
        if "numpartitions" in map(str.lower, self.options):
            raise SettingError(
                "Limit the parallelism with connections, not with the option numPartitions"
            )

    def replace(
        self,
        table: str,
        rows: DataFrame,
        predicates: Sequence[str] = (_ALL_ROWS_PREDICATE,),
    ) -> int:
        """Overwrite a table with ``rows`` and return the row count.

        ``predicates`` split the data into chunks that are loaded sequentially to limit transaction
        size. Each row must match exactly one predicate. Predicates must be valid SQL in both Spark
        and the database, with identifiers in backticks. Each task commits independently, so a task
        retried after executor loss may insert duplicates. Each chunk's row count is therefore
        validated, and only that chunk is reloaded on a mismatch.
        """
        encoded_df = (
            _encode_non_finite(rows)
            if self.url.startswith(_FINITE_ONLY_URL_PREFIXES)
            else rows
        )
        return sum(
            self._load_part(table, encoded_df.filter(pred), pred, i == 0)
            for i, pred in enumerate(predicates)
        )

    def count(
        self, spark: SparkSession, table: str, predicate: str = _ALL_ROWS_PREDICATE
    ) -> int:
        """Count the rows matching ``predicate``, pushing the count down to the database."""
        statement = (
            f"SELECT COUNT(*) AS n_rows {self._rows_of(spark, table, predicate)}"
        )
        return int(self._reader(spark).load(query=statement).first()[0])

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read a published table and cast it to ``schema``. Tables with ``pickup_hour`` are read in parallel."""
        reader = self._reader(spark)
        if "pickup_hour" in schema.names:
            reader = reader.options(
                partitionColumn="pickup_hour",
                lowerBound=0,
                upperBound=24,
                numPartitions=self.connections,
            )
        df = reader.load(dbtable=self._qualified(table))
        if NON_FINITE_COLUMN in df.columns:
            df = _decode_non_finite(df)
        return df.select(
            *(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema)
        )

    def _load_part(
        self, table: str, rows: DataFrame, predicate: str, is_first: bool
    ) -> int:
        spark = rows.sparkSession
        for attempt in range(_MAX_LOAD_ATTEMPTS):
            if attempt and not is_first:
                self._execute(spark, f"DELETE {self._rows_of(spark, table, predicate)}")
            observation = Observation()
            # The shuffle limits write tasks to the connection count without reducing upstream parallelism.
            output_df = rows.repartition(self.connections).observe(
                observation, F.count("*").alias("n_rows")
            )
            self._write(table, output_df, "overwrite" if is_first else "append")
            expected = observation.get["n_rows"]
            actual = self.count(spark, table, predicate)
            if actual == expected:
                return expected
            log.warning(
                "%s holds %d rows where %s, but %d were sent",
                table,
                actual,
                predicate,
                expected,
            )
        raise LoadError(
            f"{table} holds {actual} rows instead of {expected} where {predicate}, after {_MAX_LOAD_ATTEMPTS} loads"
        )

    def _write(self, table: str, rows: DataFrame, mode: str) -> None:
        options = {"batchsize": _INSERT_BATCH_SIZE, **self.options}
        rows.write.format("jdbc").options(url=self.url, **options).save(
            mode=mode, dbtable=self._qualified(table)
        )

    def _execute(self, spark: SparkSession, statement: str) -> None:
        properties = spark._jvm.java.util.Properties()
        properties.update({key: str(value) for key, value in self.options.items()})
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)

    def _rows_of(self, spark: SparkSession, table: str, predicate: str) -> str:
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        condition = re.sub(
            "`(.*?)`", lambda match: dialect.quoteIdentifier(match[1]), predicate
        )
        return f"FROM {self._qualified(table)} WHERE {condition}"

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {
            "fetchsize": _INSERT_BATCH_SIZE,
            "preferTimestampNTZ": True,
            **self.options,
        }
        return spark.read.format("jdbc").options(url=self.url, **options)

    def _qualified(self, table: str) -> str:
        return f"{self.namespace}.{table}" if self.namespace else table


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured by the session's ``spark.meterhouse.jdbc.*`` settings, if any."""
    settings = {
        key.removeprefix(SETTING_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTING_PREFIX)
    }
    if "url" not in settings:
        return None
    url = settings.pop("url")
    namespace = settings.pop("namespace", None)
    connections = int(settings.pop("connections", Database.connections))
    return Database(url, settings, connections, namespace)


def _double_fields(rows: DataFrame) -> StructType:
    return StructType([f for f in rows.schema if f.dataType == DOUBLE])


def _encode_non_finite(rows: DataFrame) -> DataFrame:
    """Move NaN and infinite values into a JSON string column, which is null for rows that have none."""
    columns = _double_fields(rows).names
    if not columns:
        return rows
    non_finite_values = F.struct(
        *(F.when(~is_finite(name), F.col(name)).alias(name) for name in columns)
    )
    non_finite_json = F.when(
        any_of(~is_finite(name) for name in columns), F.to_json(non_finite_values)
    )
    finite_values = {name: F.when(is_finite(name), F.col(name)) for name in columns}
    return rows.withColumns({**finite_values, NON_FINITE_COLUMN: non_finite_json})


def _decode_non_finite(rows: DataFrame) -> DataFrame:
    json_schema = _double_fields(rows)
    non_finite_values = F.from_json(NON_FINITE_COLUMN, json_schema)
    return rows.withColumns(
        {
            name: F.coalesce(F.col(name), non_finite_values[name])
            for name in json_schema.names
        }
    )
