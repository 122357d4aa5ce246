"""Daily CSV extracts with lossless round-tripping."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import day_of
from tallyhouse.schemas import TableSpec
from tallyhouse.session import create_small_df

# By default Spark escapes quotes with a backslash, trims whitespace, drops a NUL next to a quote,
# truncates timestamps to milliseconds and rewrites line breaks inside fields.
_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Limit file size because multiline CSV is not splittable: each file is read by a single task.
_ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class ExtractStore:
    """A directory with one extract per table and day, at ``<root>/<table>/day=<day>``.

    If ``compressed`` is set, extracts are written with gzip. Both compressed and uncompressed
    extracts can be read regardless of this setting.
    """

    spark: SparkSession
    root: str
    compressed: bool = False

    def write(self, spec: TableSpec, df: DataFrame) -> list[date]:
        """Overwrite the partition for each day present in ``df`` and return those days.

        Rows with a null timestamp are dropped. Each task writes separate files for every day it
        holds, so multi-day input should be clustered by day, as it is when read from a source.
        """
        observation = Observation()
        (
            df.select(*spec.columns, day_of(spec.time_column).alias("day"))
            .where(F.col(spec.time_column).isNotNull())
            .observe(observation, F.collect_set("day").alias("days"))
            .write.partitionBy("day")
            .options(**_LOSSLESS_CSV_OPTIONS)
            .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=_ROWS_PER_FILE)
            .option("compression", "gzip" if self.compressed else "none")
            .csv(self._folder(spec), mode="overwrite")
        )
        return sorted(observation.get["days"])

    def read(self, spec: TableSpec, days: Collection[date]) -> DataFrame:
        """Read the extracts for ``days``, including the ``day`` column. Empty strings become null.

        An extract that doesn't match the declared schema is considered corrupt and fails the read.
        """
        schema_ddl = f"{spec.source_schema.toDDL()}, day date"
        if not days:
            return create_small_df(self.spark, [], schema_ddl)
        return (
            self.spark.read.schema(schema_ddl)
            .options(
                **_LOSSLESS_CSV_OPTIONS, mode="FAILFAST", basePath=self._folder(spec)
            )
            .csv([f"{self._folder(spec)}/day={day.isoformat()}" for day in days])
        )

    def _folder(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}"
