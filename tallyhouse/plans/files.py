"""Plans that parse, load and audit CSV files from the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import cycles, files
from tallyhouse.operators.ordered import OrderedGroups, running_sum
from tallyhouse.operators.skew import broadcast_or_salted_join
from tallyhouse.plans.imports import accepted_sql, upserted_sql
from tallyhouse.plans.trial import Sandbox
from tallyhouse.reports import audits
from tallyhouse.schemas import CURRENCIES, TRANSACTIONS, TableSpec
from tallyhouse.sources.landing import Inbox
from tallyhouse.sources.snapshots import Snapshots
from tallyhouse.warehouse.catalog import StagingTable

CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

# Maps each column type to its validation regex and DuckDB cast template.
FIELD_TYPES_SQL = {
    "string": ("(?s).*", "{}"),
    "int": (r"[+-]?\d+", "TRY_CAST({} AS INTEGER)"),
    "bigint": (r"[+-]?\d+", "TRY_CAST({} AS BIGINT)"),
    "decimal(5,3)": (
        r"[+-]?\d+(\.\d+)?",
        "TRY_CAST(TRY_CAST({} AS DECIMAL(38, 3)) AS DECIMAL(5, 3))",
    ),
    "timestamp_ntz": (
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
        "TRY_CAST({} AS TIMESTAMP)",
    ),
}


def validated_lines_sql(
    spec: TableSpec, lines: str | None = None, point_zero: bool = False
) -> str:
    """Build SQL that parses lines into typed fields with ``skipped`` and ``well_formed`` flags."""
    projections, checks = [], []
    for position, column in enumerate(spec.schema, start=1):
        pattern, cast = FIELD_TYPES_SQL[column.dataType.simpleString()]
        if point_zero and column.dataType.simpleString() in ("int", "bigint"):
            pattern = rf"{pattern}(\.0)?"
            cast = cast.format("split_part({}, '.', 1)")
        raw_value = f"nullif(fields[{position}], '')"
        value = f"if(regexp_full_match({raw_value}, '{pattern}'), {cast.format(raw_value)}, NULL)"
        projections.append(f"{value} AS {column.name}")
        checks.append(f"({raw_value} IS NULL OR {value} IS NOT NULL)")
    return f"""(
    SELECT file_name, line_text, {", ".join(projections)},
           line_text IN ('', '{",".join(spec.columns)}') AS skipped,
           regexp_full_match(line_text || ',', '({CSV_FIELD_PATTERN},){{{len(spec.columns)}}}')
               AND {" AND ".join(checks)} AS well_formed
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(line_text || ',', '{CSV_FIELD_PATTERN},', 1),
            lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) AS fields
        FROM {lines or f"landing_{spec.name}"}))"""


def parsed_sql(spec: TableSpec) -> str:
    projections = ", ".join(
        f"if(well_formed, {name}, NULL) AS {name}" for name in spec.columns
    )
    return f"""
    SELECT file_name, {projections}, if(well_formed, NULL, line_text) AS bad_line
    FROM {validated_lines_sql(spec)} WHERE NOT skipped"""


def loaded_sql(spec: TableSpec) -> str:
    """Build a subquery for the staging table after all landing files are loaded."""
    well_formed = f"(SELECT * FROM ({parsed_sql(spec)}) WHERE bad_line IS NULL)"
    return upserted_sql(spec, accepted_sql(spec, well_formed, "file_name"), "file_name")


def _parse_files(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    sandbox = Sandbox(spark, data_dir)
    parsed = sandbox.land_files(spec).read()
    sandbox.warehouse.staging(spec).set_aside(
        "files", files.get_malformed_lines(parsed)
    )
    return parsed


def parse_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse transaction landing files into typed rows and quarantine malformed lines."""
    return _parse_files(spark, data_dir, TRANSACTIONS)


PARSE_TRANSACTION_FILES_SQL = parsed_sql(TRANSACTIONS)


def parse_currency_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exchange-rate landing files into typed rows and quarantine malformed lines."""
    return _parse_files(spark, data_dir, CURRENCIES)


PARSE_CURRENCY_FILES_SQL = parsed_sql(CURRENCIES)


def _load_files(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    sandbox = Sandbox(spark, data_dir).with_staged(spec)
    files.load_files(sandbox.warehouse.staging(spec), sandbox.land_files(spec))
    return sandbox.staged(spec, "file_name")


def load_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all transaction files and return the staging table. Later files take precedence."""
    return _load_files(spark, data_dir, TRANSACTIONS)


LOAD_TRANSACTION_FILES_SQL = f"SELECT * FROM {loaded_sql(TRANSACTIONS)}"


def load_currency_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all exchange-rate files and return the staging table. Later files take precedence."""
    return _load_files(spark, data_dir, CURRENCIES)


LOAD_CURRENCY_FILES_SQL = f"SELECT * FROM {loaded_sql(CURRENCIES)}"


def drain_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log of four ingestion runs that each load and delete the landing files.

    Run 1 finds no files, run 2 loads the even-numbered files, and runs 3 and 4 both load the
    odd-numbered files.
    """
    sandbox = Sandbox(spark, data_dir).with_staged(TRANSACTIONS, CURRENCIES)

    def run_ingestions(staging: StagingTable) -> DataFrame:
        lines = sandbox.snapshots.landed_lines(staging.spec)
        inbox = Inbox(spark, staging.spec)
        file_names = OrderedGroups.all_hot(
            lines.select("file_name").distinct(), [], ["file_name"]
        )
        file_numbers = file_names.measure(number=running_sum(F.lit(1))).rows()
        numbered = broadcast_or_salted_join(lines, file_numbers, ["file_name"], "inner")
        is_even = F.col("number") % 2 == 0
        files.ingest_inbox(staging, inbox)
        for file_filter in (is_even, ~is_even, ~is_even):
            inbox.deliver(numbered.where(file_filter))
            files.ingest_inbox(staging, inbox)
        return staging.drains.read().drop("recorded_at")

    transactions, rates = cycles.run_on_both_tables(sandbox.warehouse, run_ingestions)
    return transactions.unionByName(rates)


def drained_sql(spec: TableSpec) -> str:
    key = ", ".join(spec.key)
    well_formed = "(SELECT * FROM parsed WHERE bad_line IS NULL)"
    return f"""(
    WITH parsed AS ({parsed_sql(spec)}
    ), accepted AS (SELECT * FROM {accepted_sql(spec, well_formed, "file_name")}
    ), landings AS (
        SELECT file_name, unnest(if(number % 2 = 0, [2], [3, 4])) AS run
        FROM (SELECT file_name, row_number() OVER (ORDER BY file_name) AS number
              FROM landing_{spec.name} GROUP BY file_name)
    ), offers AS (
        SELECT {key}, run, max(file_name) AS file, arg_max_null({spec.measure}, file_name) AS value
        FROM accepted JOIN landings USING (file_name) GROUP BY ALL
        UNION ALL SELECT {key}, 0, NULL, {spec.measure} FROM stg_{spec.name}
    ), fates AS (
        SELECT *, CASE WHEN count(*) OVER earlier = 0 THEN 'inserted'
            WHEN max(file) OVER earlier > file THEN 'outdated' ELSE 'replaced' END AS fate
        FROM offers WINDOW earlier AS (
            PARTITION BY {key} ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ), stored AS (
        SELECT value, unnest(range(run, next_run)) AS run
        FROM (SELECT *, lead(run, 1, 5) OVER (PARTITION BY {key} ORDER BY run) AS next_run
              FROM fates WHERE fate <> 'outdated')
    )
    SELECT run_no, '{spec.name}' AS table_name,
        (SELECT count(*) FROM landings WHERE run = run_no) AS files_loaded,
        (SELECT count(*) FROM fates WHERE run = run_no AND fate = 'inserted') AS keys_inserted,
        (SELECT count(*) FROM fates WHERE run = run_no AND fate = 'replaced') AS keys_replaced,
        (SELECT count(*) FROM fates WHERE run = run_no AND fate = 'outdated') AS keys_outdated,
        CAST(0 AS BIGINT) AS files_left,
        (SELECT count(*) FROM stored WHERE run = run_no) AS rows_after,
        (SELECT CAST(coalesce(sum(value), 0) AS DECIMAL(38, 3)) FROM stored WHERE run = run_no)
            AS value_sum,
        (SELECT CAST(coalesce(sum(n), 0) AS BIGINT)
         FROM (SELECT file_name, 1 AS n FROM parsed
               UNION ALL SELECT file_name, -copies FROM accepted)
         JOIN landings USING (file_name) WHERE run <= least(run_no, 3)) AS quarantined
    FROM (VALUES (1), (2), (3), (4)) runs(run_no))"""


DRAIN_LANDING_FOLDER_SQL = f"""
SELECT * FROM {drained_sql(TRANSACTIONS)} UNION ALL SELECT * FROM {drained_sql(CURRENCIES)}
"""


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each landing file's lines by parse outcome, plus rows outside the file's date."""
    data = Snapshots(spark, data_dir)
    transactions = audits.landing_file_audit(
        data.landed_lines(TRANSACTIONS), TRANSACTIONS
    )
    rates = audits.landing_file_audit(data.landed_lines(CURRENCIES), CURRENCIES)
    return transactions.unionByName(rates)


def file_audit_sql(spec: TableSpec) -> str:
    day = f"strftime({spec.time_column}, '%Y-%m-%d')"
    return f"""
    SELECT '{spec.name}' AS table_name, file_name, count(*) AS line_count,
           count(*) FILTER (l.skipped) AS skipped,
           count(*) FILTER (NOT l.skipped AND NOT well_formed) AS malformed,
           count(*) FILTER (well_formed) AS parsed,
           parsed - count(DISTINCT line_text) FILTER (well_formed) AS repeated,
           count(*) FILTER (well_formed AND contains(file_name, {day}) IS NOT TRUE) AS off_day
    FROM {validated_lines_sql(spec)} l GROUP BY file_name"""


LANDING_FILE_AUDIT_SQL = (
    f"{file_audit_sql(TRANSACTIONS)} UNION ALL {file_audit_sql(CURRENCIES)}"
)
