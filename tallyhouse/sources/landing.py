"""Landing directory where upstream systems write a table's CSV files."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.functions.records import is_skipped, parse_lines
from tallyhouse.operators.skew import repartition_by_sort_order
from tallyhouse.schemas import TableSpec
from tallyhouse.scratch import ManagedDirectory, path_exists
from tallyhouse.session import create_small_df
from tallyhouse.sources.feeds import UNLIMITED_FILE_AGE_OPTIONS

logger = logging.getLogger(__name__)

_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class LandingFolder:
    """A landing directory of CSV files with one record per line.

    Attributes:
        in_parts: whether each file is stored as a ``file_name=<name>`` partition directory of
            part files, as produced by a distributed writer, instead of a plain file.
    """

    spark: SparkSession
    spec: TableSpec
    path: str
    in_parts: bool = False

    def lines(self, day: date | None = None) -> DataFrame:
        """Return ``file_name`` and ``line_text`` for all files, or those with ``day`` in the name.

        A missing directory is treated as empty.
        """
        if not path_exists(self.spark, self.path):
            logger.warning("nothing has landed: %s does not exist", self.path)
            return create_small_df(self.spark, [], "file_name string, line_text string")
        lines_df = self._lines(self.spark.read)
        return (
            lines_df
            if day is None
            else lines_df.where(F.col("file_name").contains(day.isoformat()))
        )

    def file_names(self) -> set[str]:
        """Return the file names reported by :meth:`lines`, using only the directory listing."""
        split_paths = [uri.split("/") for uri in self.lines().inputFiles()]
        if self.in_parts:
            return {
                unquote(unquote(segments[-2]).rpartition("=")[2])
                for segments in split_paths
            }
        return {unquote(segments[-1]) for segments in split_paths}

    def read(self, day: date | None = None) -> DataFrame:
        """Parse :meth:`lines` into rows, skipping empty lines and headers.

        The result has ``file_name``, the table's columns, and ``bad_line`` for malformed lines.
        """
        return self._parse(self.lines(day))

    def stream(self) -> DataFrame:
        """Stream the same rows as :meth:`read` as files arrive."""
        return self._parse(
            self._lines(self.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS))
        )

    def deliver(self, lines_df: DataFrame) -> None:
        """Write rows of ``file_name``, ``line_no`` and ``line_text`` as files, in parallel."""
        if not self.in_parts:
            raise ValueError(
                "Spark writes files in parts; open the folder with in_parts=True"
            )
        # Readers strip a BOM at the start of a part file. Prepend an empty line to preserve it.
        line = F.col("line_text")
        bom_safe_line = F.when(
            line.startswith(_BYTE_ORDER_MARK), F.concat(F.lit("\n"), line)
        )
        (
            repartition_by_sort_order(lines_df, "file_name", "line_no")
            .sortWithinPartitions("file_name", "line_no")
            .select("file_name", bom_safe_line.otherwise(line).alias("line_text"))
            .write.partitionBy("file_name")
            .mode("append")
            .text(self.path)
        )

    def _lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        if self.in_parts:
            # Spark escapes the name twice: once for the partition directory and once for the URI.
            partition_dir = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
            file_name = _percent_decode(
                F.substring_index(_percent_decode(partition_dir), "=", -1)
            )
        else:
            file_name = _percent_decode(F.col("_metadata.file_name"))
        raw_df = reader.text(self.path, recursiveFileLookup=self.in_parts)
        return raw_df.select(
            file_name.alias("file_name"), F.col("value").alias("line_text")
        )

    def _parse(self, lines_df: DataFrame) -> DataFrame:
        return parse_lines(lines_df.where(~is_skipped(self.spec)), self.spec)


@dataclass(frozen=True)
class PendingBatches:
    """A point-in-time snapshot of the batches pending in an inbox."""

    deliveries: tuple[LandingFolder, ...]

    def file_names(self) -> list[str]:
        """Return the sorted, distinct names of the files found in storage."""
        return sorted(
            {name for batch in self.deliveries for name in batch.file_names()}
        )

    def read(self) -> DataFrame:
        """Union :meth:`LandingFolder.read` across all batches. Requires at least one batch."""
        return reduce(
            DataFrame.unionByName, (batch.read() for batch in self.deliveries)
        )


class Inbox:
    """A landing area owned by the running job, so files can be safely deleted once loaded.

    Each batch gets a new directory, and only those directories are ever deleted. Upstream systems
    are responsible for cleaning up their own files; read those through a :class:`LandingFolder`.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec):
        self._spark, self._spec = spark, spec
        self._folders: dict[str, ManagedDirectory] = {}

    def deliver(self, lines_df: DataFrame) -> None:
        """Write complete files with :meth:`LandingFolder.deliver`, then mark them as pending."""
        batch_dir = ManagedDirectory(self._spark, f"landed_{self._spec.name}")
        self._open(batch_dir.path).deliver(lines_df)
        self._folders[batch_dir.path] = batch_dir

    def waiting(self) -> PendingBatches:
        return PendingBatches(tuple(self._open(path) for path in list(self._folders)))

    def remove(self, loaded_batches: PendingBatches) -> None:
        for batch in loaded_batches.deliveries:
            self._folders[batch.path].remove()
            if not path_exists(self._spark, batch.path):
                del self._folders[batch.path]

    def _open(self, path: str) -> LandingFolder:
        return LandingFolder(self._spark, self._spec, path, in_parts=True)


def _percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    decoded = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)
