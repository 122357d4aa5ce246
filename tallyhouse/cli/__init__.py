"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli import commands
from tallyhouse.cli.arguments import build_parser
from tallyhouse.session import build_session, build_local_session
from tallyhouse.warehouse.catalog import Warehouse

# Exit code for a run that completed but rejected at least one mart day, leaving it unchanged.
EXIT_DAYS_REJECTED = 3


def _start_session(options: Namespace) -> SparkSession:
    # Warehouse tables must persist across runs, while plan tables must stay out of the metastore.
    catalog = "in-memory" if options.command is commands.plan else "hive"
    spark_conf = {"spark.sql.catalogImplementation": catalog, **dict(options.conf)}
    return (
        build_local_session(options.cores, spark_conf)
        if options.cores
        else build_session(spark_conf)
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
