"""A keyed table backed by Cassandra, accessed through the Spark Cassandra connector's catalog."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.latest import latest_per_key
from rosterflow.schema import USER_COLUMNS, USER_TABLE_NAME
from rosterflow.sinks.keyed import VERSION, align_to_schema, sql_name

_CATALOG_CLASS = "com.datastax.spark.connector.datasource.CassandraCatalog"
_CONNECTOR_CLASS = "com.datastax.spark.connector.cql.CassandraConnector"
_HOST_SETTING = "spark.cassandra.connection.host"
# Not a table column: the connector uses it as each row's write timestamp.
WRITE_TIME = "write_time"
_EARLIEST_WRITE_TIME = 1
# Spark-to-CQL mapping for the types whose names differ.
_CQL_TYPES = {"string": "text", "binary": "blob"}


def build_setup_statements(
    name: str = USER_TABLE_NAME,
    columns: Mapping[str, str] = USER_COLUMNS,
    key: str = "id",
    replication_factor: int = 1,
) -> list[str]:
    """Build the CQL that creates the keyspace and the table, with a UUID primary key, if they do not exist."""
    keyspace, table = map(_quote_cql_identifier, name.split("."))
    cql_types = {
        column: _CQL_TYPES.get(dtype, dtype) for column, dtype in columns.items()
    } | {key: "uuid PRIMARY KEY"}
    column_defs = ", ".join(
        f"{_quote_cql_identifier(column)} {dtype}"
        for column, dtype in cql_types.items()
    )
    replication = (
        f"{{'class': 'SimpleStrategy', 'replication_factor': {replication_factor:d}}}"
    )
    return [
        f"CREATE KEYSPACE IF NOT EXISTS {keyspace} WITH replication = {replication}",
        f"CREATE TABLE IF NOT EXISTS {keyspace}.{table} ({column_defs})",
    ]


def _quote_cql_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


@dataclass(frozen=True)
class CassandraTable:
    """A Cassandra table named ``<keyspace>.<table>``. Requires the connector on the classpath.

    The first element of a version must be a timestamp in microseconds. It becomes the row's write timestamp, so a late
    message cannot overwrite a newer one from an earlier batch. Cassandra breaks timestamp ties across batches. The
    key is stored as a UUID, which the connector converts to and from a string.
    """

    spark: SparkSession
    host: str
    name: str = USER_TABLE_NAME
    columns: Mapping[str, str] = field(default_factory=USER_COLUMNS.copy)
    key: str = "id"
    replication_factor: int = 1
    catalog: str = "cassandra"

    def ensure(self) -> Self:
        for setting, value in self.catalog_settings().items():
            self.spark.conf.set(setting, value)
        # Use CQL directly: Spark has no UUID type, so the catalog could only create a text key.
        spark_conf = self.spark._jsc.getConf().set(_HOST_SETTING, self.host)
        session = (
            getattr(self.spark._jvm, _CONNECTOR_CLASS).apply(spark_conf).openSession()
        )
        try:
            for statement in build_setup_statements(
                self.name, self.columns, self.key, self.replication_factor
            ):
                session.execute(statement)
        finally:
            session.close()
        return self

    def upsert(self, df: DataFrame, version: Column | None = None) -> None:
        self.rows_to_write(df, version).writeTo(self._table).option(
            "writetime", WRITE_TIME
        ).append()

    def read(self) -> DataFrame:
        return self.spark.table(self._table).select(*self.columns)

    def catalog_settings(self) -> dict[str, str]:
        """Return the session settings that register the cluster as a Spark catalog."""
        prefix = f"spark.sql.catalog.{self.catalog}"
        return {prefix: _CATALOG_CLASS, f"{prefix}.{_HOST_SETTING}": self.host}

    def rows_to_write(self, df: DataFrame, version: Column | None = None) -> DataFrame:
        """Add ``WRITE_TIME`` and, if versioned, keep the latest row per key so a hot key is written once per batch."""
        if version is None:
            return df.select(
                *align_to_schema(df, self.columns),
                F.lit(_EARLIEST_WRITE_TIME).cast("bigint").alias(WRITE_TIME),
            )
        versioned_df = df.select(
            *align_to_schema(df, self.columns), version.alias(VERSION)
        )
        latest_df = latest_per_key(versioned_df, [self.key], F.col(VERSION))
        return latest_df.select(*self.columns, F.col(VERSION)[0].alias(WRITE_TIME))

    @property
    def _table(self) -> str:
        return sql_name(f"{self.catalog}.{self.name}")
