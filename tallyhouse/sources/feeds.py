"""A streaming source backed by a directory of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default a file stream ignores files modified more than a week before the newest one.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class ParquetFeed:
    spark: SparkSession
    schema: StructType
    path: str

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads incoming files with the declared schema."""
        return (
            self.spark.readStream.schema(self.schema)
            .options(**UNLIMITED_FILE_AGE_OPTIONS)
            .parquet(self.path)
        )

    def deliver(self, df: DataFrame) -> None:
        df.select(*self.schema.fieldNames()).write.mode("append").parquet(self.path)
