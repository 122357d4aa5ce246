"""Integer metadata stored in table properties, which can be read and written without a Spark job."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class TableMetadata:
    """Integer table properties namespaced by topic. Keys are names or dates, stored as strings."""

    spark: SparkSession
    table: str
    topic: str

    def read(self) -> dict[str, int]:
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.table}").collect()
        entries = [
            (key, value) for key, value in properties if key.startswith(self._prefix)
        ]
        return {key.removeprefix(self._prefix): int(value) for key, value in entries}

    def put(self, entries: Mapping[object, int]) -> None:
        if entries:
            assignments = ", ".join(
                f"'{self._prefix}{key}' = '{value:d}'" for key, value in entries.items()
            )
            self.spark.sql(
                f"ALTER TABLE {self.table} SET TBLPROPERTIES ({assignments})"
            )

    def forget(self, keys: Collection[object]) -> None:
        if keys:
            names = ", ".join(f"'{self._prefix}{key}'" for key in keys)
            self.spark.sql(
                f"ALTER TABLE {self.table} UNSET TBLPROPERTIES IF EXISTS ({names})"
            )

    @property
    def _prefix(self) -> str:
        return f"tallyhouse.{self.topic}."
