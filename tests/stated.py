"""Helpers for comparing a plan's result with its reference SQL query."""

import math
import sys
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyhouse.registry import discover_plans

PLANS = discover_plans()

# A plan's reference query is the <PLAN_NAME>_SQL constant in the same module.
REFERENCE_QUERIES = {
    name: sql
    for name, plan in PLANS.items()
    if (sql := getattr(sys.modules[plan.__module__], f"{name.upper()}_SQL", None))
}


def connect_duckdb(snapshot_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each snapshot registered as a view."""
    connection = duckdb.connect()
    for path in Path(snapshot_dir).glob("*_*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_reference(
    result_df: DataFrame, sql: str, snapshot_dir: str | Path
) -> int:
    """Assert columns, types and rows match (floats to nine digits) and return the row count."""
    connection = connect_duckdb(snapshot_dir)
    connection.register("found", result_df.toArrow())
    connection.execute(f"CREATE TABLE stated AS {sql}")

    def get_schema(table: str) -> list[tuple]:
        return [column[:2] for column in connection.sql(f"DESCRIBE {table}").fetchall()]

    assert get_schema("found") == get_schema("stated")
    order_by = ", ".join(
        f'"{name}"' for name, data_type in get_schema("found") if data_type != "DOUBLE"
    )
    actual, expected = (
        connection.sql(f"SELECT * FROM {table} ORDER BY {order_by}").fetchall()
        for table in ("found", "stated")
    )
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(_values_match, *pair))
    ]
    assert not mismatches, f"first difference (found, stated): {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, stated {len(expected)}"
    return len(actual)


def _values_match(found: object, stated: object) -> bool:
    if isinstance(found, float) and isinstance(stated, float):
        return math.isclose(found, stated, rel_tol=1e-9, abs_tol=1e-12)
    return found == stated
