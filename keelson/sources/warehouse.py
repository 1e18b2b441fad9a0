"""Warehouse storage layout (``<root>/<layer>/<table>``) and catalog registration."""

import copy
import re
import uuid
from collections.abc import Iterable, Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keelson.session import allow_unsorted_writes, run_concurrently
from keelson.sources.files import Folder
from keelson.sources.scratch import Scratch
from keelson.sources.tables import NULL_PARTITION, StoredTable

# Layers written by the daily refresh.
RAW = "raw"
WAREHOUSE = "warehouse"
BI = "bi"
# Layers owned by other jobs.
LANDED = "landed"
DEDUPLICATED = "deduplicated"
NORMALIZED = "normalized"
INCREMENTAL = "incremental"
FACT_EVENTS = "fact_events"
INDEXES = "indexes"
RETAINED = "retained"
RESTATED = "restated"
EXPORT = "export"
MARTS = "marts"
MODELS = "models"
STREAMS = "streams"


class Warehouse:
    """The output tables of a run, organized into layers under a root directory.

    ``name`` prefixes the layers' catalog namespaces and defaults to the root directory's name.
    ``run_id`` identifies the run; pass the same ID again to resume an interrupted run.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | PathLike,
        name: str | None = None,
        run_id: str | None = None,
    ):
        allow_unsorted_writes(spark)
        self.spark = spark
        self.root = Folder(spark, root)
        self.name = re.sub(r"\W", "_", name or self.root.name, flags=re.ASCII).lower()
        self.run_id = run_id or uuid.uuid4().hex[:12]
        if not re.fullmatch(r"\w+", self.run_id, flags=re.ASCII):
            raise ValueError(
                f"A run id holds only letters, digits and underscores: {run_id!r}"
            )

    def as_run(self, run_id: str) -> "Warehouse":
        """Return a copy of this warehouse handle that writes under ``run_id``."""
        warehouse = copy.copy(self)
        warehouse.run_id = run_id
        return warehouse

    def table(
        self, layer: str, name: str, partition_by: str | None = None
    ) -> StoredTable:
        """Return a handle to table ``name`` in ``layer``, whether or not it exists yet."""
        folder = self.root / layer / name
        return StoredTable(
            folder, self.run_id, partition_by, lambda: self._follow(layer, name)
        )

    def tables(self, layer: str) -> dict[str, StoredTable]:
        """Return the existing tables in ``layer``, keyed by name."""
        tables = {name: self.table(layer, name) for name in (self.root / layer).names()}
        return {name: table for name, table in tables.items() if table.exists()}

    def layer(
        self, layer: str, names: Iterable[str] | None = None
    ) -> dict[str, DataFrame]:
        """Read a layer's tables, or only ``names``, into a mapping usable as a job source."""
        return {
            name: self.table(layer, name).read() for name in names or self.tables(layer)
        }

    def store(
        self, layer: str, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        return self.table(layer, name, partition_by).replace(df).read()

    def store_all(
        self, layer: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Overwrite ``tables`` concurrently and read them back."""
        dfs = run_concurrently(
            self.spark, lambda name: self.store(layer, name, tables[name]), tables
        )
        return dict(zip(tables, dfs))

    def run_records(self) -> Folder:
        """Return the directory for this run's progress records."""
        return self.root / "_runs" / self.run_id

    def namespace(self, layer: str) -> str:
        """Return the catalog database name for ``layer``."""
        return f"{self.name}_{layer}"

    def database(self, layer: str) -> str:
        """Create the catalog database for ``layer`` if it does not exist, and return its name."""
        namespace = self.namespace(layer)
        location = quote_sql_string((self.root / layer).qualified_path())
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {location}")
        if not self._owns_namespace(layer):
            raise ValueError(
                f"The database {namespace} is not this warehouse's; use another name"
            )
        return namespace

    def register(self, layer: str, name: str) -> str:
        """Register a table as a catalog view that tracks later commits, and return the view name.

        The view selects from an external table pinned to one commit. Repointing the view switches
        all partitions atomically, and dependent views pick up the change.
        """
        table = self.table(layer, name)
        if not table.exists():
            raise FileNotFoundError(f"No table has been stored in {table.folder.path}")
        namespace = self.database(layer)
        snapshot_name = f"{name}__{table.current().write_id}"
        existing_snapshots = self.spark.sql(
            f"SHOW TABLES IN {namespace} LIKE '{name}__*'"
        ).collect()
        self._create_external_table(f"{namespace}.{snapshot_name}", table)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {namespace}.{name} "
            f"AS SELECT * EXCEPT (write) FROM {namespace}.{snapshot_name}"
        )
        for snapshot in existing_snapshots:
            if snapshot.tableName != snapshot_name and not snapshot.isTemporary:
                self.spark.sql(f"DROP TABLE IF EXISTS {namespace}.{snapshot.tableName}")
        return f"{namespace}.{name}"

    def _follow(self, layer: str, name: str) -> None:
        """Repoint a table's catalog view to the latest commit, if the table is registered."""
        view = f"{self.namespace(layer)}.{name}"
        if self._owns_namespace(layer) and self.spark.catalog.tableExists(view):
            self.register(layer, name)

    def _owns_namespace(self, layer: str) -> bool:
        catalog = self.spark.catalog
        namespace = self.namespace(layer)
        if not catalog.databaseExists(namespace):
            return False
        return (self.root / layer).is_at(catalog.getDatabase(namespace).locationUri)

    def _create_external_table(self, name: str, table: StoredTable) -> None:
        commit = table.current()
        base = table.data.qualified_path()
        schema = StructType.fromJson(commit.schema)
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        partition_columns = ", ".join(filter(None, ["write", commit.partition_by]))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}, write string) USING parquet "
            f"PARTITIONED BY ({partition_columns}) LOCATION {quote_sql_string(base)}"
        )
        partitions = " ".join(
            f"PARTITION ({_partition_spec(folder)}) LOCATION {quote_sql_string(f'{base}/{folder}')}"
            for folder in commit.folders
        )
        if partitions:
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")


# A job's output: a warehouse, its root path, or None for a temporary warehouse.
Output = Warehouse | str | PathLike | None


def open_warehouse(spark: SparkSession, output: Output) -> Warehouse:
    """Resolve ``output`` to a warehouse. A temporary warehouse is deleted on application exit."""
    if isinstance(output, Warehouse):
        return output
    return Warehouse(spark, output or Scratch(spark).folder.path)


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_spec(folder: str) -> str:
    pairs = (segment.split("=") for segment in folder.split("/"))
    return ", ".join(
        f"{column} = {'NULL' if value == NULL_PARTITION else quote_sql_string(value)}"
        for column, value in pairs
    )
