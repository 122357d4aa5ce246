"""Plans that repair key violations and reprocess quarantined lines from earlier loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import DayRange
from tallyhouse.jobs import batches, cycles, files, imports, repairs
from tallyhouse.plans.batches import MERGE_TRANSACTIONS_SQL
from tallyhouse.plans.files import validated_lines_sql, loaded_sql, parsed_sql
from tallyhouse.plans.imports import accepted_sql, checked_sql, extracted_sql
from tallyhouse.plans.trial import Sandbox
from tallyhouse.schemas import CURRENCIES, TRANSACTIONS, TableSpec
from tallyhouse.warehouse.catalog import StagingTable

DAY_AFTER_REPAIR = date(2023, 1, 2)


def repair_staging_keys(
    spark: SparkSession, data_dir: str, day: date = DAY_AFTER_REPAIR
) -> DataFrame:
    """Repair key violations caused by a merge, resume imports and return each row's outcome."""
    sandbox = Sandbox(spark, data_dir).with_staged(TRANSACTIONS)
    staging = sandbox.warehouse.transactions
    batches.merge_corrections(staging, sandbox.snapshots.batch(TRANSACTIONS), "merge")
    removed_df = repairs.repair_keys(staging)
    imports.import_days(
        staging, sandbox.snapshots, sandbox.extracts, DayRange(day, day)
    )
    return (
        sandbox.staged(TRANSACTIONS)
        .withColumn("outcome", F.lit("staged"))
        .unionByName(removed_df)
    )


_EXTRACTED_SQL = extracted_sql(TRANSACTIONS, DAY_AFTER_REPAIR, DAY_AFTER_REPAIR)
REPAIR_STAGING_KEYS_SQL = f"""
WITH judged AS (
    SELECT * EXCLUDE (action), CASE
        WHEN operation_id IS NULL OR transaction_dt IS NULL OR status IS NULL THEN 'null_key'
        WHEN count(DISTINCT ({", ".join(TRANSACTIONS.value_columns)})) OVER same > 1 THEN 'conflict'
        WHEN row_number() OVER same > 1 THEN 'copy' ELSE 'staged' END AS outcome
    FROM ({MERGE_TRANSACTIONS_SQL})
    WINDOW same AS (PARTITION BY operation_id, transaction_dt, status)
), imported AS (
    SELECT * EXCLUDE (logical_date, copies), 'staged' AS outcome
    FROM {accepted_sql(TRANSACTIONS, _EXTRACTED_SQL, "logical_date")}
)
SELECT * FROM judged ANTI JOIN imported USING (operation_id, transaction_dt, status, outcome)
UNION ALL SELECT * FROM imported
"""


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess malformed lines, accepting integers like 12.0, and return each line's outcome."""
    sandbox = Sandbox(spark, data_dir).with_staged(TRANSACTIONS, CURRENCIES)

    def load_and_replay(staging: StagingTable) -> DataFrame:
        files.load_files(staging, sandbox.land_files(staging.spec))
        replayed_df = repairs.replay_quarantine(staging)
        rows_after = F.lit(staging.row_count()).cast("long").alias("rows_after")
        return replayed_df.select(
            F.lit(staging.spec.name).alias("table_name"), "*", rows_after
        )

    transactions, rates = cycles.run_on_both_tables(sandbox.warehouse, load_and_replay)
    return transactions.unionByName(rates)


def replayed_sql(spec: TableSpec) -> str:
    key_columns = ", ".join(spec.key)
    return f"""(
    WITH lines AS (
        SELECT file_name, bad_line AS line_text FROM ({parsed_sql(spec)}) WHERE bad_line IS NOT NULL
    ), retried AS (SELECT * FROM {validated_lines_sql(spec, "lines", point_zero=True)}
    ), loaded AS (SELECT {key_columns}, file_name AS staged_file, true AS staged FROM {loaded_sql(spec)}
    ), accepted AS (
        SELECT file_name, {key_columns}, CASE
            WHEN staged_file >= file_name OR max(file_name) OVER (PARTITION BY {key_columns}) > file_name
            THEN 'superseded' WHEN staged THEN 'replaced' ELSE 'inserted' END AS fate
        FROM {accepted_sql(spec, "(SELECT * FROM retried WHERE well_formed)", "file_name")}
        LEFT JOIN loaded USING ({key_columns})
    )
    SELECT '{spec.name}' AS table_name, file_name, line_text AS bad_line,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN reason IS NOT NULL OR fate IS NULL THEN 'rejected' ELSE fate END AS outcome,
           (SELECT count(*) FROM loaded)
               + (SELECT count(*) FROM accepted WHERE fate = 'inserted') AS rows_after
    FROM {checked_sql(spec, "retried")} LEFT JOIN accepted USING (file_name, {key_columns}))"""


REPLAY_QUARANTINE_SQL = f"""
SELECT * FROM {replayed_sql(TRANSACTIONS)} UNION ALL SELECT * FROM {replayed_sql(CURRENCIES)}
"""
