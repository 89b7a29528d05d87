"""The output warehouse: raw, staging and marts layers, run logs and the export directory."""

import weakref
from queue import Empty, SimpleQueue
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelkit.functions.text import literal_sql
from panelkit.sources.filesystem import FileSystem, escape_glob
from panelkit.sources.folders import RECURSIVE_READ_OPTIONS, get_partition_column_exprs
from panelkit.sources.schema import read_delivery
from panelkit.sources.scratch import new_scratch_path
from panelkit.sources.store import StoredTable, VersionedFolder

RAW = "raw"
STAGING = "staging"
MARTS = "marts"

# Reusable prefixes of garbage-collected scratch warehouses, with their leftover catalog entries.
_released: SimpleQueue[tuple[str, dict[str, str]]] = SimpleQueue()


class Warehouse:
    """All job output stored under ``root``.

    Each layer is also a database in the session's catalog, named ``<prefix><layer>``, so that
    ``SELECT * FROM marts.yearly_diversity`` works. The files are the source of truth; the catalog
    only references them, and :meth:`register` restores a catalog entry in a new session.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.prefix = prefix
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        if escape_glob(self.root) != self.root:
            raise ValueError(
                f"The catalog would take {root} for a pattern; choose a plainer path"
            )
        self.export = VersionedFolder(spark, f"{self.root}/export")
        self._logs = f"{self.root}/logs"
        self._names: dict[str, str] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse under the scratch root, with its own database prefix.

        Reuses the databases of a released warehouse so the catalog does not grow with each call.
        That warehouse's files are retained, so DataFrames read from it remain valid.
        """
        try:
            prefix, stale_entries = _released.get_nowait()
        except Empty:
            prefix, stale_entries = f"scratch_{uuid4().hex[:12]}_", {}
        for name, object_type in reversed(stale_entries.items()):
            spark.sql(f"DROP {object_type} IF EXISTS {name}")
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"), prefix)
        weakref.finalize(warehouse, _released.put, (prefix, warehouse._names))
        return warehouse

    def table(self, layer: str, name: str) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.root}/{layer}/{name}")

    def replace(
        self, layer: str, name: str, rows: DataFrame, **metadata: object
    ) -> DataFrame:
        """Overwrite a table, update its catalog entry and return the stored result."""
        stored_df = self.table(layer, name).replace(rows, **metadata)
        self.register(layer, name)
        return stored_df

    def register(self, layer: str, name: str) -> str:
        """Register a table's current location in the catalog and return its qualified name."""
        table = self.table(layer, name)
        schema = table.read().schema
        location = table.location()
        qualified_name = self._qualified(layer, name)
        catalog = self.spark.catalog
        if catalog.tableExists(qualified_name):
            if catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} belongs to something else; choose another prefix"
                )
            if self.spark.table(qualified_name).schema == schema:
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} SET LOCATION {literal_sql(location)}"
                )
                return qualified_name
            # Dropping an external table removes its catalog entry but not its files.
            self.spark.sql(f"DROP TABLE {qualified_name}")
        self._create_table(qualified_name, location, schema)
        return qualified_name

    def link(self, layer: str, name: str, path: str) -> str:
        """Expose external Parquet files as a view in a layer, without copying them."""
        location = FileSystem(self.spark, path).qualified(path)
        schema = read_delivery(self.spark, path).schema
        external_table = self._qualified(layer, f"{name}_files")
        external_df = self._create_table(external_table, location, schema)
        column_exprs = {
            column: f"`{column}`" for column in schema.names
        } | get_partition_column_exprs(external_df, path)
        select_list = ", ".join(
            f"{sql} AS `{column}`" for column, sql in column_exprs.items()
        )
        self.publish_view(layer, name, f"SELECT {select_list} FROM {external_table}")
        return self._qualified(layer, name)

    def publish_view(self, layer: str, name: str, query: str) -> DataFrame:
        """Create or replace a view in a layer, without materializing any rows."""
        qualified_name = self._qualified(layer, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS {query}")
        self._names[qualified_name] = "VIEW"
        return self.spark.table(qualified_name)

    def add_run_log(self, log_json: str) -> None:
        """Write a run's JSON log under the next sequential log ID."""
        log_ids = (
            int(name.removesuffix(".json")) for name in self._files.children(self._logs)
        )
        self._files.create_text(
            f"{self._logs}/{max(log_ids, default=0) + 1:08d}.json", log_json
        )

    def run_logs(self) -> DataFrame:
        """Return all run logs, with the schema of the ``run_logs`` table."""
        paths = [self._logs] if self._files.exists(self._logs) else []
        return self.spark.read.text(paths, wholetext=True).selectExpr(
            "CAST(substring_index(_metadata.file_name, '.', 1) AS BIGINT) AS log_id",
            "timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time),"
            " TIMESTAMP_NTZ '1970-01-01') AS collected_at",
            "value AS log_json",
        )

    def _create_table(
        self, qualified_name: str, location: str, schema: StructType
    ) -> DataFrame:
        self.spark.catalog.createTable(
            qualified_name, location, "parquet", schema, **RECURSIVE_READ_OPTIONS
        )
        self._names[qualified_name] = "TABLE"
        # This session may have cached metadata for a same-named table that another session dropped.
        self.spark.catalog.refreshTable(qualified_name)
        return self.spark.table(qualified_name)

    def _qualified(self, layer: str, name: str) -> str:
        database = f"`{self.prefix}{layer}`"
        location = literal_sql(f"{self.root}/{layer}")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
        return f"{database}.`{name}`"
