"""An isolated sandbox warehouse for safely running jobs against snapshots."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.calendar import DayRange
from tallyhouse.jobs.mart import MART_LAG
from tallyhouse.schemas import TableSpec
from tallyhouse.scratch import generate_temp_path, generate_unique_name
from tallyhouse.session import run_concurrently
from tallyhouse.sources.extracts import ExtractStore
from tallyhouse.sources.feeds import ParquetFeed
from tallyhouse.sources.landing import LandingFolder
from tallyhouse.sources.snapshots import Snapshots
from tallyhouse.streaming.job import StreamJob
from tallyhouse.streaming.replay import replay
from tallyhouse.warehouse.catalog import VERSION_COLUMNS, Warehouse

logger = logging.getLogger(__name__)

# The warehouse's first logical date, and the default logical date for plans.
START_DATE = date(2022, 10, 1)
LOGICAL_DATE = date(2022, 12, 31)
MART_DAY = LOGICAL_DATE - MART_LAG
SINCE_START = DayRange(START_DATE)


class Sandbox:
    """An initially empty warehouse with its own namespaces and directory, plus input snapshots."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        lineage: Collection[str] = VERSION_COLUMNS,
    ):
        self.spark = spark
        self.snapshots = Snapshots(spark, data_dir)
        self.folder = generate_temp_path(spark, "trial")
        self.extracts = ExtractStore(spark, f"{self.folder}/extracts", compressed=True)
        self.warehouse = Warehouse(
            spark, generate_unique_name("stg"), generate_unique_name("cdm")
        )
        self.warehouse.initialise(self.folder, lineage=lineage)
        logger.info(
            "the trial's tables, quarantines and logs are kept in %s", self.folder
        )

    def with_staged(self, *specs: TableSpec) -> Sandbox:
        """Load the given staging tables from their snapshots."""
        tables = [self.warehouse.staging(spec) for spec in specs]
        load_tasks = [
            partial(table.append, self.snapshots.staged(table.spec)) for table in tables
        ]
        run_concurrently(self.spark, *load_tasks)
        return self

    def staged(self, spec: TableSpec, *lineage: str) -> DataFrame:
        """Read a staging table's data columns and the requested lineage columns."""
        return self.warehouse.staging(spec).read().select(*spec.columns, *lineage)

    def mart(self) -> DataFrame:
        """Read the current contents of the mart."""
        return self.warehouse.mart.read().drop("day")

    def landing(self, spec: TableSpec) -> LandingFolder:
        return LandingFolder(
            self.spark, spec, f"{self.folder}/landing/{spec.name}", in_parts=True
        )

    def land_files(self, spec: TableSpec) -> LandingFolder:
        """Recreate the original files in the landing folder from the snapshot's lines."""
        landing = self.landing(spec)
        landing.deliver(self.snapshots.landed_lines(spec))
        return landing

    def stream(
        self, df: DataFrame, build_job: Callable[[DataFrame], StreamJob]
    ) -> None:
        """Replay ``df`` through a streaming job with out-of-order delivery and restarts."""
        feed = ParquetFeed(self.spark, df.schema, f"{self.folder}/feed")
        replay(df, feed, build_job, f"{self.folder}/progress")
