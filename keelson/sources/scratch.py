"""Staging of intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from keelson.session import is_local
from keelson.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Local sessions fall back to a temporary directory. On a cluster the setting is required,
    because a node-local directory would be lost with its node.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="keelson-")
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


class Scratch:
    """A temporary directory under the shared checkpoint directory.

    It is deleted when its ``with`` block exits, or otherwise on application exit.
    """

    def __init__(
        self, spark: SparkSession, parquet_options: Mapping[str, str] | None = None
    ):
        self._parquet_options = parquet_options or {}
        self.folder = (
            Folder(spark, get_checkpoint_dir(spark)) / f"scratch_{uuid.uuid4().hex}"
        )
        self.folder.create_until_exit()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.folder.remove()

    def stage(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` to Parquet and read it back, truncating its lineage.

        Parquet provides size statistics and column pruning, so Spark can optimize downstream
        queries better than it could after a checkpoint.
        """
        path = (self.folder / uuid.uuid4().hex).path
        df.write.options(**self._parquet_options).partitionBy(*partition_by).parquet(
            path
        )
        return self.folder.spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in scratch storage for the lifetime of the application."""
    return Scratch(df.sparkSession).stage(df)
