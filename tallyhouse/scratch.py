"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import is_local

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Unlike the default codec, zstd also compresses non-repeating strings such as IDs.
_PARQUET_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    Only a local session may leave it unconfigured, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def generate_unique_name(prefix: str) -> str:
    """Generate a unique name suitable for a directory, table or namespace."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{generate_unique_name(prefix)}"


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the path or glob pattern."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage, for results that outlive the calling job."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class ManagedDirectory:
    """A uniquely named directory created by the library, which deletes no other directories."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = generate_temp_path(spark, prefix)
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._files.mkdirs(self._location)

    def remove(self) -> None:
        self._files.delete(self._location, True)


class ScratchSpace:
    """Context manager that materializes intermediate results as temporary Parquet files.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer accurate size
    statistics. A unique directory is created on entry, and only that directory is deleted on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def __enter__(self) -> ScratchSpace:
        self._folder = ManagedDirectory(self._spark, "scratch")
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def new_path(self, prefix: str) -> str:
        """Generate a unique path under the scratch directory."""
        return f"{self._folder.path}/{generate_unique_name(prefix)}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame backed by the written files."""
        path = self.new_path("rows")
        df.write.options(**_PARQUET_COMPRESSION_OPTIONS).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_and_measure(
        self, df: DataFrame, /, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`keep`, but also collect small aggregate metrics during the write."""
        observation = Observation()
        metric_columns = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        return self.keep(df.observe(observation, *metric_columns)), observation.get

    def keep_and_count(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`keep`, but also count the rows as they are written."""
        materialized_df, metrics = self.keep_and_measure(df, size=F.count("*"))
        return materialized_df, metrics["size"]
