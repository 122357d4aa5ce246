"""Argument parsing for the CLI and its subcommands."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Collection
from datetime import date
from pathlib import Path

from tallyhouse import registry
from tallyhouse.cli import commands
from tallyhouse.schemas import GLOBAL_METRICS, STAGED_TABLES
from tallyhouse.warehouse.catalog import LINEAGE_TYPES, VERSION_COLUMNS

ArgumentAdder = Callable[[ArgumentParser], object]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallyhouse", description="A payments warehouse on Spark."
    )
    parser.add_argument("--staging", default="stg", help="the staging namespace")
    parser.add_argument("--mart", default="cdm", help="the mart namespace")
    parser.add_argument(
        "--cores", type=int, help="run on so many cores of this machine"
    )
    parser.add_argument(
        "--conf",
        type=spark_setting,
        action="append",
        default=[],
        help="Spark setting, NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *argument_adders: ArgumentAdder
    ) -> ArgumentParser:
        help_text = commands.summary(command)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for add_arguments in argument_adders:
            add_arguments(subparser)
        return subparser

    init = add_command("init", commands.init)
    init.add_argument("--location", help="folder for new namespaces")
    init.add_argument(
        "--reset", action="store_true", help="drop the tables and their rows first"
    )
    init.add_argument(
        "--lineage", nargs="*", default=VERSION_COLUMNS, choices=LINEAGE_TYPES
    )

    add_command(
        "run-day",
        commands.run_day,
        _add_date_argument,
        _add_source_arguments,
        _add_extracts_argument,
    )
    add_command(
        "import",
        commands.import_days,
        _add_day_range_arguments,
        _add_source_arguments,
        _add_extracts_argument,
    )
    add_command(
        "catch-up",
        commands.catch_up,
        _add_day_range_arguments,
        _add_source_arguments,
        _add_extracts_argument,
    )
    add_command(
        "backfill",
        commands.backfill,
        _add_day_range_arguments,
        _add_source_arguments,
        _add_extracts_argument,
    )
    load_files = add_command(
        "load-files",
        commands.load_files,
        _add_table_argument,
        _add_load_arguments,
        _add_refresh_argument,
    )
    load_files.add_argument(
        "--day", type=date.fromisoformat, help="only files named after it"
    )
    add_command(
        "upsert",
        commands.upsert,
        _add_table_argument,
        _add_load_arguments,
        _add_refresh_argument,
    )
    add_command(
        "merge",
        commands.merge,
        _add_table_argument,
        _add_load_arguments,
        _add_refresh_argument,
    )
    add_command(
        "append",
        commands.append,
        _add_table_argument,
        _add_load_arguments,
        _add_output_argument,
    )
    add_command(
        "repair-keys", commands.repair_keys, _add_table_argument, _add_output_argument
    )
    add_command(
        "replay-quarantine",
        commands.replay_quarantine,
        _add_table_argument,
        _add_output_argument,
    )
    add_command("refresh", commands.refresh, _add_date_argument)
    add_command("rebuild", commands.rebuild, _add_day_range_arguments)
    add_command("delete-day", commands.delete_day, _add_date_argument)

    publish = add_command(
        "publish",
        commands.publish,
        _add_day_range_arguments,
        _add_jdbc_properties_argument,
    )
    publish.add_argument("--jdbc-url", required=True)
    publish.add_argument(
        "--target", default=GLOBAL_METRICS.name, help="the table in that database"
    )
    publish.add_argument(
        "--create", action="store_true", help="create that table first"
    )

    add_command("sketch", commands.sketch, _add_day_range_arguments)
    add_command("compact", commands.compact, _add_date_argument)
    add_command("cluster", commands.cluster).add_argument("--buckets", type=int)

    stream = add_command(
        "stream", commands.stream, _make_name_argument(registry.STREAMS)
    )
    stream.add_argument("path", help="the folder in which files arrive")
    stream.add_argument(
        "--checkpoint", required=True, help="shared folder for the job's progress"
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; default: stop when all is handled"
    )

    add_command(
        "coverage",
        commands.coverage,
        _add_date_argument,
        _add_source_arguments,
        _add_output_argument,
    )
    profile = add_command("profile", commands.profile, _add_output_argument)
    profile.add_argument("schema", help="the source's schema in the session's catalog")
    profile.add_argument(
        "tables", nargs=2, help="its tables of transactions and of currencies"
    )
    add_command(
        "audit-files", commands.audit_files, _add_table_argument, _add_output_argument
    ).add_argument("path")
    add_source_audit_name = _make_name_argument(registry.SOURCE_AUDITS)
    add_command(
        "audit-source",
        commands.audit_source,
        add_source_audit_name,
        _add_table_argument,
        _add_day_range_arguments,
        _add_source_arguments,
        _add_output_argument,
    )
    audit_batch = add_command(
        "audit-batch",
        commands.audit_batch,
        _make_name_argument(registry.BATCH_AUDITS),
        _add_output_argument,
    )
    audit_batch.add_argument("path")
    add_command(
        "audit-mart",
        commands.audit_mart,
        _add_day_range_arguments,
        _add_output_argument,
    )
    add_command(
        "report",
        commands.report,
        _make_name_argument(registry.REPORTS),
        _add_output_argument,
    )

    add_command(
        "train",
        commands.train,
        _make_name_argument(registry.MODELS),
        _add_date_argument,
        _add_model_argument,
    )
    add_command(
        "score",
        commands.score,
        _make_name_argument(registry.MODELS),
        _add_date_argument,
        _add_model_argument,
        _add_output_argument,
    )
    segment = add_command(
        "segment", commands.segment, _add_model_argument, _add_output_argument
    )
    segment.add_argument(
        "--reuse", action="store_true", help="keep the stored segments"
    )
    add_command("forecast", commands.forecast, _add_date_argument, _add_output_argument)

    add_command(
        "plan",
        commands.plan,
        _make_name_argument(registry.discover_plans()),
        _add_output_argument,
    ).add_argument("snapshots")
    add_command("list", commands.list_names)
    return parser


def spark_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _make_name_argument(names: Collection[str]) -> ArgumentAdder:
    help_text = f"one of: {', '.join(names)}"
    return lambda parser: parser.add_argument(
        "name", choices=names, metavar="name", help=help_text
    )


def _add_date_argument(parser: ArgumentParser) -> None:
    parser.add_argument("date", type=date.fromisoformat)


def _add_day_range_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("first", type=date.fromisoformat)
    parser.add_argument(
        "last", type=date.fromisoformat, nargs="?", help="default: no end"
    )


def _add_jdbc_properties_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--jdbc-properties", type=Path, help="JSON file with user, password, ..."
    )


def _add_source_arguments(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--jdbc-url", help="database with the tables transactions and currencies"
    )
    source_group.add_argument("--snapshots", help="folder with src_<table>.parquet")
    parser.add_argument(
        "--jdbc-tables",
        nargs=2,
        default=list(STAGED_TABLES),
        metavar=tuple(STAGED_TABLES),
        help="the database's own names for the two tables, with their schema if they need one",
    )
    _add_jdbc_properties_argument(parser)


def _add_extracts_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--extracts",
        help="shared folder that keeps the CSV extracts; default: they aren't kept",
    )


def _add_table_argument(parser: ArgumentParser) -> None:
    parser.add_argument("table", choices=STAGED_TABLES)


def _add_load_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("path")
    parser.add_argument(
        "--name", required=True, help="names the load in quarantine and log"
    )


def _add_refresh_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--refresh", action="store_true", help="then rebuild the touched mart days"
    )


def _add_model_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--model", required=True, help="shared folder; for training, a new one"
    )


def _add_output_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new Parquet folder; default: show the first rows"
    )
