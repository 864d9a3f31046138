"""A keyed table with one visible row per key, backed by a plain Parquet table and a view.

Writers append versioned rows to ``<name>_versions``, so an upsert writes only its own rows and is safe to retry.
The view ``<name>`` exposes the latest version of each key, so plain SQL sees a keyed table. The Parquet table is
bucketed by key, so neither the view nor a join on the key shuffles it, and a key filter reads a single bucket. Like
any Parquet table, it does not support concurrent writers.

A version is an array of integers, compared lexicographically. The empty array sorts before every other version.
"""

import json
import logging
import math
import threading
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.latest import latest_per_key
from rosterflow.schema import USER_COLUMNS, to_ddl
from rosterflow.session import get_shuffle_partitions
from rosterflow.storage import SharedPath, generate_unique_token

_log = logging.getLogger(__name__)

VERSION = "_version"
DELETED = "_deleted"
# Number of older versions of this key removed by compaction.
DROPPED = "_dropped"
_METADATA_COLUMNS = {VERSION: "array<bigint>", DELETED: "boolean", DROPPED: "bigint"}
_MIN_BIGINT = -(2**63)
# View property that holds the table's storage location.
_LOCATION_PROPERTY = "stored_under"
# View property that marks a view as an alias, which can be repointed to another table.
_ALIAS_OF_PROPERTY = "alias_of"
_rename_lock = threading.Lock()
# Target bucket size. Compaction adds buckets until the average size is within this limit.
BUCKET_BYTES = 256 * 1024 * 1024


class UpsertTable(Protocol):
    """Target table interface used by the consumer and the batch loader."""

    @property
    def columns(self) -> Mapping[str, str]:
        """The names and SQL types of the visible columns."""

    def ensure(self) -> Self:
        """Create the namespace and table if they do not exist. Never modifies an existing table."""

    def upsert(self, df: DataFrame, version: Column | None = None) -> None:
        """Upsert whole rows, matching columns by name. The highest version of each key takes precedence."""

    def read(self) -> DataFrame:
        """Return one row per key, reflecting all committed writes."""


def align_to_schema(df: DataFrame, columns: Mapping[str, str]) -> list[Column]:
    """Return expressions that cast ``df`` to a schema by name. Missing columns are null and extra ones are dropped."""
    source_columns = set(df.columns)
    return [
        (F.col(name) if name in source_columns else F.lit(None))
        .cast(sql_type)
        .alias(name)
        for name, sql_type in columns.items()
    ]


def batch_version(batch_id: int) -> Column:
    """Return the version for rows recomputed by each micro-batch of a single stream."""
    return F.array(F.lit(batch_id).cast("bigint"))


def version_after(version: Column) -> Column:
    """Return the immediate successor of ``version``, so a correction supersedes it without masking later writes."""
    return F.array_append(version, F.lit(_MIN_BIGINT))


def sql_name(dotted: str) -> str:
    """Quote each part of a qualified identifier for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in dotted.split("."))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class _TableDefinition:
    """A table's catalog metadata. A copy is stored with the data for sessions that start with an empty catalog."""

    columns: dict[str, str]
    key: list[str]
    buckets: int
    folder: str
    bucket_by: list[str] | None = None

    @property
    def clustering(self) -> list[str]:
        return self.bucket_by or self.key


class KeyedTable:
    """The keyed table ``<namespace>.<table>``, stored under ``location``. Call ``ensure`` before any other method.

    The layout arguments apply only to new tables. ``bucket_by`` is a prefix of the key, for tables that are looked up
    by those columns alone. With ``keep_history``, the table retains every version until it is compacted. Such a table
    is not bucketed, because a hot key would skew its bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        columns: Mapping[str, str] = USER_COLUMNS,
        key: Sequence[str] = ("id",),
        *,
        buckets: int | None = None,
        bucket_by: Sequence[str] = (),
        keep_history: bool = False,
        replication_factor: int = 1,
    ):
        if "." not in name:
            raise ValueError(f"Expected <namespace>.<table>, got {name!r}.")
        self.spark = spark
        self.name = name
        self.location = location.rstrip("/")
        self.replication_factor = replication_factor
        self._versions = sql_name(f"{name}_versions")
        buckets = 0 if keep_history else buckets or get_shuffle_partitions(spark)
        self._definition = _TableDefinition(
            dict(columns), list(key), buckets, "versions", list(bucket_by) or None
        )

    @property
    def columns(self) -> Mapping[str, str]:
        return self._definition.columns

    @property
    def key(self) -> list[str]:
        return self._definition.key

    def ensure(self) -> Self:
        """Create the namespace and table if they do not exist. Never modifies an existing table."""
        if self._catalog_property(self.name, _LOCATION_PROPERTY) not in (
            None,
            self._path(".").uri(),
        ):
            raise ValueError(
                f"{self.name} exists, but is not stored under {self.location}."
            )
        if definition_files := self._saved_definitions():
            self._definition = self._latest_definition()
        else:
            self._save_definition(self._definition)
        self._create_namespace_of(self.name)
        self._create_parquet_table(self._versions, self._definition)
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {sql_name(self.name)} "
            f"TBLPROPERTIES ({_LOCATION_PROPERTY} = {_quote_sql_string(self._path('.').uri())}) AS {self._view_query()}"
        )
        if len(definition_files) > 1:
            self._update_catalog()
        return self

    def show_as(self, name: str) -> Self:
        """Register ``<namespace>.<table>`` as an alias of this table, replacing any existing alias with that name."""
        with _rename_lock:
            if self._catalog_property(name, _ALIAS_OF_PROPERTY) == "":
                raise ValueError(
                    f"{name} is a table in its own right; choose another name."
                )
            self._create_namespace_of(name)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {sql_name(name)} TBLPROPERTIES ({_ALIAS_OF_PROPERTY} = {_quote_sql_string(self.name)}) "
                f"WITH SCHEMA EVOLUTION AS SELECT * FROM {sql_name(self.name)}"
            )
        return self

    def upsert(
        self,
        df: DataFrame,
        version: Column | None = None,
        deleted: Column | None = None,
        *,
        unique: bool = False,
    ) -> None:
        """Upsert whole rows, matching columns by name. Where ``deleted`` is true, write a tombstone instead.

        Without ``version`` the rows are an initial load, which any versioned write supersedes. Rows are deduplicated
        to the latest per key before the shuffle; set ``unique`` to skip this when the keys are already unique.
        """
        if self._latest_definition() != self._definition:
            # Another application compacted the table or added columns; a write to its old directory would be lost.
            self.ensure()
        versions_df = df.select(
            *align_to_schema(df, self.columns),
            (F.array() if version is None else version)
            .cast(_METADATA_COLUMNS[VERSION])
            .alias(VERSION),
            (F.lit(False) if deleted is None else deleted.eqNullSafe(True)).alias(
                DELETED
            ),
        )
        if self._definition.buckets and not unique:
            versions_df = latest_per_key(versions_df, self.key, F.col(VERSION))
        _insert(
            versions_df.withColumn(DROPPED, F.lit(0)), self._versions, self._definition
        )

    def read(self) -> DataFrame:
        """Return one row per key, reflecting all committed writes."""
        self.spark.catalog.refreshTable(self._versions)
        return self.spark.table(sql_name(self.name))

    def versions(self) -> DataFrame:
        """Return all stored rows with their metadata columns, including superseded versions and tombstones."""
        self.spark.catalog.refreshTable(self._versions)
        return self.spark.table(self._versions)

    def current(self, before: Column | None = None) -> DataFrame:
        """Return the visible rows with their ``VERSION``, optionally as a snapshot ``before`` a given version."""
        versions_df = self.versions()
        if before is not None:
            versions_df = versions_df.where(F.col(VERSION) < before)
        return (
            latest_per_key(versions_df, self.key, F.col(VERSION))
            .where(~F.col(DELETED))
            .select(*self.columns, VERSION)
        )

    def add_columns(self, columns: Mapping[str, str]) -> None:
        """Add any missing ``columns`` to the schema without rewriting data. They are null in existing rows."""
        new_columns = {
            name: sql_type
            for name, sql_type in columns.items()
            if name not in self.columns
        }
        if new_columns:
            self._save_definition(
                replace(self._definition, columns={**self.columns, **new_columns})
            )
        self._update_catalog()

    def compact(self, bucket_bytes: int = BUCKET_BYTES) -> None:
        """Keep only the latest version of each key, adding buckets if the table has grown. Stop writers first.

        The table switches to the new directory in a single final step, so an interrupted compaction has no effect.
        Tombstones are retained so a stale message cannot restore a deleted key. The old directory is left in place
        for active readers.
        """
        old_dir = self._path(self._definition.folder)
        old_file_count = old_dir.file_count()
        value_struct = F.struct(
            *(
                name
                for name in (*self.columns, VERSION, DELETED)
                if name not in self.key
            )
        )
        agg_exprs = F.max_by(value_struct, VERSION).alias("_latest"), (
            F.sum(F.col(DROPPED) + 1) - 1
        ).alias(DROPPED)
        latest_df = (
            self.versions()
            .groupBy(*self.key)
            .agg(*agg_exprs)
            .select(*self.key, "_latest.*", DROPPED)
        )
        token = generate_unique_token()
        required_buckets = math.ceil(old_dir.size() / bucket_bytes)
        buckets = (
            max(self._definition.buckets, required_buckets)
            if self._definition.buckets
            else 0
        )
        new_definition = replace(
            self._definition, folder=f"versions-{token}", buckets=buckets
        )
        staging_table = sql_name(f"{self.name}_compacting_{token}")
        self._create_parquet_table(staging_table, new_definition)
        try:
            _insert(latest_df, staging_table, new_definition)
        finally:
            # The table is external, so this removes the catalog entry and keeps the files.
            self.spark.sql(f"DROP TABLE {staging_table}")
        if old_dir.file_count() != old_file_count:
            raise RuntimeError(
                f"{self.name} was written to during its compaction, and stays as it is."
            )
        self._save_definition(new_definition)
        self._update_catalog()
        _log.info(
            "Compacted %s. Delete when no reader needs them: %s",
            self.name,
            " ".join(self.unused_folders()),
        )

    def unused_folders(self) -> list[str]:
        """List the directories orphaned by compaction. The table's owner is responsible for deleting them."""
        dir_names = (
            name
            for name in self._path(".").child_names()
            if name.startswith("versions")
        )
        return [
            f"{self.location}/{name}"
            for name in dir_names
            if name != self._definition.folder
        ]

    def _update_catalog(self) -> None:
        """Sync the catalog with the saved definition, completing any interrupted change."""
        details = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self._versions}").collect()
        }
        if int(details.get("Num Buckets", 0)) != self._definition.buckets:
            # The bucket count cannot be altered, so recreate the table. It is external, so its files are kept.
            self.spark.sql(f"DROP TABLE {self._versions}")
            self._create_parquet_table(self._versions, self._definition)
        data_uri = self._path(self._definition.folder).uri()
        self.spark.sql(
            f"ALTER TABLE {self._versions} SET LOCATION {_quote_sql_string(data_uri)}"
        )
        catalog_columns = self.versions().columns
        if new_columns := {
            name: sql_type
            for name, sql_type in self.columns.items()
            if name not in catalog_columns
        }:
            self.spark.sql(
                f"ALTER TABLE {self._versions} ADD COLUMNS ({to_ddl(new_columns)})"
            )
        self.spark.sql(f"ALTER VIEW {sql_name(self.name)} AS {self._view_query()}")

    def _catalog_property(self, name: str, property_key: str) -> str | None:
        """Return a table property, an empty string if it is unset, or None if the table does not exist."""
        if not self.spark.catalog.tableExists(sql_name(name)):
            return None
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {sql_name(name)}").collect()
        ).get(property_key, "")

    def _create_namespace_of(self, name: str) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {sql_name(name.rpartition('.')[0])} "
            f"LOCATION {_quote_sql_string(self._path('..').uri())} "
            f"WITH PROPERTIES (replication_factor = '{self.replication_factor:d}')"
        )

    def _create_parquet_table(self, table: str, definition: _TableDefinition) -> None:
        data_dir = self._path(definition.folder)
        data_dir.make_folder()
        key_sql, bucket_sql = (
            ", ".join(map(sql_name, names))
            for names in (definition.key, definition.clustering)
        )
        bucket_clause = f"CLUSTERED BY ({bucket_sql}) SORTED BY ({key_sql}) INTO {definition.buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({to_ddl(definition.columns | _METADATA_COLUMNS)}) USING parquet "
            f"{bucket_clause if definition.buckets else ''} LOCATION {_quote_sql_string(data_dir.uri())}"
        )

    def _view_query(self) -> str:
        key_sql, columns_sql = (
            ", ".join(map(sql_name, names)) for names in (self.key, self.columns)
        )
        rank_expr = (
            f"row_number() OVER (PARTITION BY {key_sql} ORDER BY {VERSION} DESC)"
        )
        ranked_query = f"SELECT *, {rank_expr} AS _rank FROM {self._versions}"
        return f"SELECT {columns_sql} FROM ({ranked_query}) WHERE _rank = 1 AND NOT {DELETED}"

    def _path(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{name}")

    def _saved_definitions(self) -> list[str]:
        return [
            name
            for name in self._path(".").child_names()
            if name.startswith("definition-")
        ]

    def _latest_definition(self) -> _TableDefinition:
        return _TableDefinition(
            **json.loads(self._path(self._saved_definitions()[-1]).read_text())
        )

    def _save_definition(self, definition: _TableDefinition) -> None:
        self._path(f"definition-{len(self._saved_definitions()):06d}.json").create_text(
            json.dumps(asdict(definition))
        )
        self._definition = definition


def _insert(versions_df: DataFrame, table: str, definition: _TableDefinition) -> None:
    if definition.buckets:
        # Write one file per bucket. Spark skips this shuffle if the rows were just grouped into as many partitions.
        versions_df = versions_df.repartition(
            definition.buckets, *definition.clustering
        )
    # Micro-batches run in their own session, which may have cached the table's pre-compaction location.
    spark = versions_df.sparkSession
    spark.catalog.refreshTable(table)
    versions_df.select(spark.table(table).columns).write.insertInto(table)
