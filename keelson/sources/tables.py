"""Versioned Parquet tables with atomic commits.

An in-place Parquet overwrite deletes the old rows before the new ones exist, and cannot read from
the table it replaces. Instead, each change is written to a new directory, and a small commit record
then lists the directories that make up the table::

    <table>/_data/write=<run>-<id>/[<partition column>=<value>/]part-*.parquet
    <table>/_commits/0000000007.json

Readers always see a consistent snapshot, and a failed write leaves the table unchanged. Only one
writer per table is supported at a time. A plain Parquet read of the table directory would combine
all versions, so the data is hidden from it and the read fails on the only visible file, a notice.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Collection
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from keelson.session import small_splits
from keelson.sources.files import Folder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

NOTICE_FILENAME = "read-this-table-through-keelson.txt"
NOTICE_TEXT = (
    b"The latest record in _commits names the folders of _data that hold the rows.\n"
)

# Partition values as they appear in directory names. None selects all partitions.
Partitions = Collection[str] | None


@dataclass(frozen=True)
class Commit:
    """A table snapshot. ``batch`` is the last micro-batch ID and ``batch_folders`` its output."""

    version: int = 0
    write_id: str = ""
    schema: dict = field(default_factory=dict)
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    batch: str | None = None
    batch_folders: list[str] = field(default_factory=list)


class StoredTable:
    """A table stored in ``folder``, optionally partitioned by a date or integer column.

    Writes accept an optional ``batch`` ID for idempotency. A restarted stream replays its last
    micro-batch, and a table that has already committed that batch skips it.
    """

    def __init__(
        self,
        folder: Folder,
        run_id: str,
        partition_by: str | None = None,
        on_change: Callable[[], object] = lambda: None,
    ):
        self.folder = folder
        self.data = folder / "_data"
        self._own_prefix = f"write={run_id}-"
        self._on_change = on_change
        self._commits = folder / "_commits"
        self._commit = Commit()
        self.partition_by = partition_by or self.current().partition_by

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def current(self) -> Commit:
        """Return the latest commit, or version 0 if the table has never been written."""
        if self._commits.has(_commit_filename(self._commit.version + 1)):
            self._commit = Commit(
                **self._commits.read_record(self._commits.names()[-1])
            )
        return self._commit

    def exists(self) -> bool:
        return self.current().version > 0

    def holds(self, batch: str | None) -> bool:
        """Return whether ``batch`` is the last micro-batch committed to the table."""
        return batch is not None and self.current().batch == batch

    def has_rows_of_this_run(self) -> bool:
        """Return whether the table includes a write from any attempt of this run."""
        return any(name.startswith(self._own_prefix) for name in self.current().folders)

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the current snapshot, optionally only ``partitions``. Later commits are not seen."""
        return self._read(
            [
                name
                for name in self.current().folders
                if _is_in_partitions(name, partitions)
            ]
        )

    def read_last_batch(self) -> DataFrame:
        """Read the rows written by the last micro-batch."""
        return self._read(self.current().batch_folders)

    def last_write(self) -> str:
        """Return the directory name of the latest write to an unpartitioned table."""
        return self.current().folders[-1]

    def read_after(self, write_dir: str | None) -> DataFrame | None:
        """Read the rows appended after ``write_dir``, or return None if it is not in the table."""
        folders = self.current().folders
        return (
            self._read(folders[folders.index(write_dir) + 1 :])
            if write_dir in folders
            else None
        )

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read files of an unpartitioned table, given their paths from ``source_file_column``."""
        return self._read(sorted(files))

    def partitions(self) -> set[str]:
        """Return the values of all non-empty partitions."""
        return {_partition_value(name) for name in self.current().folders}

    def last_batch_partitions(self) -> set[str]:
        """Return the partitions written by the last micro-batch."""
        return {_partition_value(name) for name in self.current().batch_folders}

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Return the distinct partition values in ``df``, or None if the table is unpartitioned."""
        if not self.partition_by:
            return None
        values_df = df.select(self.partition_by).distinct()
        rows = values_df.select(values_df[0].cast("string")).collect()
        return {value or NULL_PARTITION for (value,) in rows}

    def replace(
        self,
        df: DataFrame,
        partitions: Partitions = None,
        batch: str | None = None,
        unmoved: DataFrame | None = None,
    ) -> "StoredTable":
        """Atomically drop ``partitions`` and add ``df``, without rewriting other partitions.

        ``df`` may be derived from the table itself. ``unmoved`` contains additional rows read
        directly from the table's files, which are therefore written back without a shuffle.
        """
        if self.holds(batch):
            return self
        base = self.current()
        retained_dirs = [
            name for name in base.folders if not _is_in_partitions(name, partitions)
        ]
        if retained_dirs and base.partition_by != self.partition_by:
            raise ValueError(
                f"{self.folder.path} is not laid out by {self.partition_by}"
            )
        if retained_dirs and _column_types(df.schema) != _column_types(
            StructType.fromJson(base.schema)
        ):
            raise ValueError(f"The rows do not have the columns of {self.folder.path}")
        write_id = uuid.uuid4().hex[:12]
        new_dirs = self._write(df, unmoved, self._own_prefix + write_id)
        if not base.version and not self.folder.has(NOTICE_FILENAME):
            self.folder.add_file(NOTICE_FILENAME, NOTICE_TEXT)
        commit = Commit(
            version=base.version + 1,
            write_id=write_id,
            schema=df.schema.toNullable().jsonValue(),
            partition_by=self.partition_by,
            folders=retained_dirs + new_dirs,
            batch=batch or base.batch,
            batch_folders=new_dirs if batch else base.batch_folders,
        )
        self._commits.add_record(_commit_filename(commit.version), asdict(commit))
        self._commit = commit
        self._on_change()
        return self

    def append(self, df: DataFrame, batch: str | None = None) -> "StoredTable":
        """Append ``df`` without rewriting existing files."""
        return self.replace(df, (), batch)

    def compact(self, max_writes: int = 1) -> "StoredTable":
        """Compact each partition that is spread over more than ``max_writes`` appends."""
        write_counts = Counter(map(_partition_value, self.current().folders))
        fragmented = [
            value for value, count in write_counts.items() if count > max_writes
        ]
        return self.replace(self.read(fragmented), fragmented) if fragmented else self

    def superseded(self, retained_versions: int = 1) -> list[str]:
        """List replaced or uncommitted directories that no retained version references."""
        latest_version = self.current().version
        live_dirs = {
            name
            for version in range(
                max(latest_version - retained_versions, 0) + 1, latest_version + 1
            )
            for name in self._commits.read_record(_commit_filename(version))["folders"]
        }
        live_write_dirs = {name.split("/")[0] for name in live_dirs}
        stale_dirs = []
        for write_dir in self.data.names():
            if write_dir not in live_write_dirs:
                stale_dirs.append(write_dir)
            elif write_dir not in live_dirs:
                partition_dirs = (
                    f"{write_dir}/{name}" for name in (self.data / write_dir).names()
                )
                stale_dirs.extend(
                    name for name in partition_dirs if name not in live_dirs
                )
        return [f"{self.data.path}/{name}" for name in stale_dirs]

    def remove_superseded(self, retained_versions: int = 1) -> list[str]:
        """Delete superseded directories written by this run and return those from other runs."""
        run_prefix = (self.data / self._own_prefix).path
        other_run_paths = []
        for path in self.superseded(retained_versions):
            if path.startswith(run_prefix):
                Folder(self.spark, path).remove()
            else:
                other_run_paths.append(path)
        return other_run_paths

    def _write(self, df: DataFrame, unmoved: DataFrame | None, name: str) -> list[str]:
        target = self.data / name
        if self.partition_by:
            # Rebalance to coalesce small partitions into few files and split large ones over tasks.
            df = df.hint("rebalance", self.partition_by)
        if unmoved is not None:
            df = df.unionByName(unmoved)
        # A task spanning many partitions would sort its rows, using many times their on-disk size.
        with nullcontext() if unmoved is None else small_splits(unmoved.sparkSession):
            df.write.parquet(target.path, partitionBy=self.partition_by)
        return (
            [f"{name}/{subdir}" for subdir in target.names()]
            if self.partition_by
            else [name]
        )

    def _read(self, folders: list[str]) -> DataFrame:
        commit = self._commit
        if not commit.version:
            raise FileNotFoundError(f"No table has been stored in {self.folder.path}")
        schema = StructType.fromJson(commit.schema)
        paths = [f"{self.data.path}/{name}" for name in folders]
        reader = self.spark.read.schema(schema)
        if not (commit.partition_by and paths):
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self.data.path)
            .parquet(*paths)
            .selectExpr(*schema.names)
        )


def source_file_column() -> Column:
    """Return each row's source file path relative to ``_data``, for an unpartitioned table."""
    return substring_index("_metadata.file_path", "/", -2)


def _partition_value(folder: str) -> str:
    """Parse the partition value from a directory name; empty for an unpartitioned table."""
    return folder.partition("/")[2].partition("=")[2]


def _is_in_partitions(folder: str, partitions: Partitions) -> bool:
    return partitions is None or _partition_value(folder) in partitions


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


def _commit_filename(version: int) -> str:
    return f"{version:010d}.json"
