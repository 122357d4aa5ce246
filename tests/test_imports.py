import gzip
from dataclasses import replace
from datetime import date
from itertools import islice
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import DayRange
from tallyhouse.jobs.imports import catch_up, import_days, stage_source
from tallyhouse.jobs.screening import validate_rows
from tallyhouse.operators.constraints import collapse_in_ranges
from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.scratch import ScratchSpace
from tallyhouse.session import default_settings
from tallyhouse.sources.snapshots import Snapshots
from tests.awkward import write_snapshots
from tests.rows import (
    timestamp_after_noon,
    parse_timestamp,
    list_partition_files,
    listed,
    get_query_plan,
    transactions,
    make_transaction,
)

FIRST, SECOND, EMPTY, LAST = (date(2022, 10, day) for day in (1, 2, 3, 4))
ROW_COUNT_COLUMNS = (
    "rows_extracted",
    "rows_rejected",
    "rows_repeated",
    "rows_inserted",
    "rows_matched",
)

EXPECTED_STAGED_ROWS = [
    ("carried", parse_timestamp("2022-10-02"), 2),
    ("copied", parse_timestamp("2022-10-01 09:00:00"), 100),
    ("known", parse_timestamp("2022-10-01 08:00:00"), None),
    ("last", parse_timestamp("2022-10-05"), 100),
    ("old", parse_timestamp("2022-09-01"), 100),
]
EXPECTED_QUARANTINED_ROWS = [
    ("2022-10-01", "key_conflict"),
    ("2022-10-01", "key_conflict"),
    ("2022-10-01", "null_operation_id"),
    ("2022-10-04", "long_country"),
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> Snapshots:
    rows = [
        make_transaction("known", "2022-10-01 08:00:00.200", amount=None),
        make_transaction("copied", "2022-10-01 09:00:00.100"),
        make_transaction("copied", "2022-10-01 09:00:00.400"),
        make_transaction("disputed", "2022-10-01 10:00:00", amount=1),
        make_transaction("disputed", "2022-10-01 10:00:00", amount=2),
        make_transaction("", "2022-10-01 11:00:00"),
        make_transaction("carried", "2022-10-01 23:59:59.500", amount=1),
        make_transaction("carried", "2022-10-02 00:00:00.100", amount=2),
        make_transaction("last", "2022-10-04 23:59:59.999"),
        make_transaction("wordy", "2022-10-04 12:00:00", country="x" * 31),
        make_transaction("too early", "2022-09-30 23:59:59.999"),
        make_transaction("timeless", None),
    ]
    snapshot_dir = write_snapshots(
        tmp_path_factory.mktemp("source"), {"src_transactions": rows}
    )
    return Snapshots(spark, snapshot_dir)


@pytest.fixture
def staging(warehouse):
    existing_df = transactions(
        make_transaction("old", "2022-09-01"),
        make_transaction("known", "2022-10-01 08:00:00"),
    )
    warehouse.transactions.append(existing_df)
    return warehouse.transactions


def assert_fully_imported(staging) -> None:
    assert (
        listed(staging.read(), "operation_id", "transaction_dt", "amount")
        == EXPECTED_STAGED_ROWS
    )
    assert (
        listed(staging.quarantine.read(), "load", "reason") == EXPECTED_QUARANTINED_ROWS
    )
    assert staging.batches.days() == []


def assert_import_log_correct(staging) -> None:
    assert listed(
        staging.imports.read(),
        "logical_date",
        *ROW_COUNT_COLUMNS,
        "rows_before",
        "rows_after"
    ) == [
        (FIRST, 7, 3, 1, 2, 1, 2, 4),
        (SECOND, 1, 0, 0, 0, 1, 4, 4),
        (LAST, 2, 1, 0, 1, 0, 4, 5),
    ]


@pytest.mark.parametrize(
    "runs",
    [[DayRange(FIRST)], [DayRange(day, day) for day in (FIRST, SECOND, EMPTY, LAST)]],
    ids=["in one pass", "day by day"],
)
def test_import_reconciles_all_extracted_rows(staging, source, extracts, runs):
    partition_files_before = list_partition_files(staging, "2022-09-01")
    for day_range in runs:
        import_days(staging, source, extracts, day_range)

    assert_fully_imported(staging)
    assert_import_log_correct(staging)
    assert list_partition_files(staging, "2022-09-01") == partition_files_before


def test_reimport_inserts_no_rows(staging, source, extracts):
    import_days(staging, source, extracts, DayRange(FIRST))
    audits = import_days(staging, source, extracts, DayRange(FIRST))
    assert_fully_imported(staging)
    assert [(audit.rows_inserted, audit.rows_after) for audit in audits] == [(0, 5)] * 3


def test_daily_import_does_not_read_unaffected_partitions(staging, source, extracts):
    import_days(staging, source, extracts, DayRange(FIRST, SECOND))
    # Corrupt the existing partitions so that any attempt to read them fails.
    for path in staging.read().inputFiles():
        Path(urlparse(path).path).write_text("not Parquet")
    (audit,) = import_days(staging, source, extracts, DayRange(LAST, LAST))
    assert (audit.rows_before, audit.rows_after) == (4, 5)


def test_empty_day_writes_no_extract(staging, source, extracts, tmp_path):
    assert import_days(staging, source, extracts, DayRange(EMPTY, EMPTY)) == []
    assert not list(tmp_path.rglob("*.csv"))


@pytest.mark.parametrize("steps_done", [1, 2, 3, 5])
def test_catch_up_resumes_after_interruption_at_any_step(
    staging, source, extracts, steps_done
):
    def start_catch_up():
        return catch_up(staging, source, extracts, DayRange(FIRST), days_per_step=2)

    list(islice(start_catch_up(), steps_done))
    resumed_days = [
        progress.days for progress in start_catch_up() if progress.step == "extracted"
    ]

    assert resumed_days == ([[LAST]] if steps_done >= 3 else [[FIRST, SECOND], [LAST]])
    assert_fully_imported(staging)
    assert_import_log_correct(staging)
    assert list(start_catch_up()) == []


def test_read_days_shuffles_only_for_long_date_ranges(source):
    two_week_range, year_range = (
        DayRange(FIRST, end_date)
        for end_date in (date(2022, 10, 14), date(2023, 9, 30))
    )
    assert "Exchange" not in get_query_plan(
        source.read_days(TRANSACTIONS, two_week_range)
    )
    assert "Exchange" in get_query_plan(source.read_days(TRANSACTIONS, year_range))


def test_compressed_extracts_overwrite_uncompressed_extracts_from_interrupted_run(
    staging, source, extracts
):
    next(catch_up(staging, source, extracts, DayRange(FIRST)))
    list(catch_up(staging, source, replace(extracts, compressed=True), DayRange(FIRST)))

    assert_fully_imported(staging)
    assert_import_log_correct(staging)
    file_contents = [
        gzip.decompress(part_file.read_bytes())
        for part_file in Path(extracts.root).rglob("part-*")
    ]
    assert {content.decode().splitlines()[0] for content in file_contents} == {
        ",".join(TRANSACTIONS.columns)
    }


def test_range_partitioned_validation_handles_hot_and_regular_keys_consistently(
    spark, as_if_large
):
    rows = [
        make_transaction("hot", str(FIRST)),
        make_transaction("hot, disputed", str(FIRST)),
    ] * 20
    rows += [
        make_transaction("copied", str(FIRST)),
        make_transaction("disputed", str(FIRST)),
    ] * 2
    rows += [
        make_transaction(operation_id, str(FIRST), amount=None)
        for operation_id in ("hot, disputed", "disputed")
    ]
    input_df = transactions(*rows).selectExpr("*", "1 AS delivery")
    with ScratchSpace(spark) as scratch:
        accepted_df, rejected_df, _ = validate_rows(
            input_df, TRANSACTIONS, "delivery", scratch, in_ranges=True
        )
        assert listed(accepted_df, "operation_id", "copies") == [
            ("copied", 2),
            ("hot", 20),
        ]
        assert (
            listed(rejected_df, "operation_id")
            == ["disputed"] * 3 + ["hot, disputed"] * 21
        )


def test_import_range_partitions_only_for_write_and_counts_rows_in_two_scans(
    staging, source, extracts, plans_run
):
    import_days(staging, source, extracts, DayRange(FIRST, LAST))
    (row_count_plan,) = [plan for plan in plans_run if "new_keys" in plan]
    (validation_plan,) = [plan for plan in plans_run if "AS copies" in plan]
    assert row_count_plan.count("/scratch_") == 2
    assert "_batches" not in row_count_plan
    assert validation_plan.count("hashpartitioning") == 1
    assert sum("rangepartitioning" in plan for plan in plans_run) == 1


def test_import_log_includes_fully_rejected_day_and_excludes_rejects_from_other_loads(
    spark, staging, extracts, tmp_path
):
    rows = [
        make_transaction(None, str(FIRST)),
        make_transaction("a", str(FIRST), ""),
        make_transaction("b", str(SECOND), country=None),
    ] * 2
    source = Snapshots(spark, write_snapshots(tmp_path, {"src_transactions": rows}))
    for load_id in ("by hand", str(SECOND), str(LAST)):
        staging.set_aside(
            load_id,
            transactions(make_transaction(None, None)).selectExpr(
                "*", "'old' AS reason"
            ),
        )
    import_days(staging, source, extracts, DayRange(FIRST))
    assert listed(staging.imports.read(), "logical_date", *ROW_COUNT_COLUMNS) == [
        (FIRST, 4, 4, 0, 0, 0),
        (SECOND, 2, 0, 1, 1, 0),
    ]


def test_collapse_in_ranges_spreads_skewed_operation_across_partitions(
    spark, as_if_large
):
    skewed_df = transactions(
        *[
            make_transaction("busy", timestamp_after_noon(second))
            for second in range(400)
        ]
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        deduplicated_df = collapse_in_ranges(skewed_df, TRANSACTIONS)
        partition_sizes = listed(
            deduplicated_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 200


def test_daily_batches_are_overwritten_and_deleted_independently(staging):
    stage_source(
        staging,
        transactions(
            make_transaction("a", "2022-10-01"), make_transaction("b", "2022-10-02")
        ),
        "first",
    )
    stage_source(
        staging,
        transactions(
            make_transaction("c", "2022-10-02"), make_transaction(None, "2022-10-02")
        ),
        "second",
    )
    assert listed(staging.batches.read(), "operation_id") == ["a", "c"]
    assert listed(staging.quarantine.read(), "reason") == ["null_operation_id"]

    staging.batches.delete([FIRST])
    assert listed(staging.batches.read(), "operation_id") == ["c"]
