from datetime import date
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException

from tallyhouse.jobs.batches import append_checked_days, merge_corrections, upsert_batch
from tallyhouse.schemas import CURRENCIES
from tallyhouse.warehouse.catalog import LINEAGE_TYPES
from tests.rows import (
    batch,
    list_partition_files,
    listed,
    rate,
    rates,
    transactions,
    make_transaction,
)

NOON = "2022-10-01 12:00:00"


@pytest.fixture
def with_actions(warehouse) -> None:
    warehouse.initialise(reset=True, lineage=LINEAGE_TYPES)


@pytest.fixture
def staging(warehouse):
    df = transactions(
        make_transaction("old", "2022-09-01"),
        make_transaction("a", NOON),
        make_transaction("b", NOON, sender=None),
    )
    warehouse.transactions.append(df)
    return warehouse.transactions


def test_upsert_keeps_latest_row_per_key_and_is_idempotent(staging):
    files_before = list_partition_files(staging, "2022-09-01")
    batch_df = batch(
        make_transaction("a", NOON, amount=None, load_id=9),
        make_transaction("a", NOON, amount=1),
        make_transaction("a", NOON, "blocked"),
        make_transaction("b", NOON, sender=None, amount=2),
        make_transaction("c", NOON, None),
    )
    for _ in range(2):
        upsert_batch(staging, batch_df, "upsert")
        assert listed(
            staging.read(), "operation_id", "status", "amount", "load_id"
        ) == [
            ("a", "blocked", 100, 3),
            ("a", "done", None, 9),
            ("b", "done", 2, 4),
            ("old", "done", 100, None),
        ]
        assert listed(staging.quarantine.read(), "load_id", "reason") == [
            (5, "null_status")
        ]
    assert listed(staging.loads.read(), "rows_before", "rows_after") == [(3, 4), (4, 4)]
    assert list_partition_files(staging, "2022-09-01") == files_before


def test_older_batch_does_not_overwrite_newer_batch(staging):
    upsert_batch(
        staging, batch(make_transaction("a", NOON, amount=2, load_id=20)), "newer"
    )
    upsert_batch(
        staging, batch(make_transaction("a", NOON, amount=1, load_id=10)), "older"
    )
    assert listed(staging.read().where("operation_id = 'a'"), "amount") == [2]


@pytest.mark.parametrize("job", [upsert_batch, merge_corrections, append_checked_days])
def test_empty_batch_leaves_files_unchanged(staging, job):
    files_before = sorted(staging.read().inputFiles())
    job(staging, batch(), "empty")
    assert sorted(staging.read().inputFiles()) == files_before


def test_upsert_fails_on_duplicate_primary_key_in_target(staging):
    staging.append(transactions(make_transaction("a", NOON, amount=5)))
    rows_before = listed(staging.read())
    with pytest.raises(SparkRuntimeException, match="primary key stored twice"):
        upsert_batch(staging, batch(make_transaction("c", NOON)), "upsert")
    assert listed(staging.read()) == rows_before


def test_upsert_is_correct_after_task_retries(staging):
    def fail_first_attempt(record_batches):
        yield from record_batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this task's executor is lost")

    batch_df = batch(
        make_transaction("a", NOON, amount=1),
        make_transaction("c", NOON),
        make_transaction("d", None),
    ).coalesce(2)
    write_result = upsert_batch(
        staging, batch_df.mapInArrow(fail_first_attempt, batch_df.schema), "upsert"
    )

    assert write_result == ([date(2022, 10, 1)], 3)
    assert listed(staging.read(), "amount") == [1, 100, 100, 100]
    assert listed(staging.quarantine.read(), "operation_id") == ["d"]


def test_upsert_matches_rates_on_full_timestamp(with_actions, warehouse):
    staging = warehouse.currencies
    staging.append(
        rates(rate("2022-10-01", 430, "0.015"), rate("2022-10-01", 440, "2"))
    )
    changes = (
        rate("2022-10-01", 430, None),
        rate(NOON, 430, "0.017"),
        rate(NOON, None, "1"),
    )
    upsert_batch(staging, batch(*changes, spec=CURRENCIES), "rates")
    assert listed(staging.read(), "currency_code", "currency_code_div", "action") == [
        (430, None, "updated"),
        (430, Decimal("0.017"), "inserted"),
        (440, 2, "kept"),
    ]
    assert listed(staging.quarantine.read(), "reason") == ["null_currency_code"]


def test_merge_corrects_statuses_and_reports_resulting_duplicate_keys(
    with_actions, staging
):
    staging.append(
        transactions(make_transaction("a", NOON, "queued"), make_transaction("c", NOON))
    )
    files_before = list_partition_files(staging, "2022-09-01")
    corrections = batch(
        make_transaction("a", NOON, "blocked"),
        make_transaction("b", NOON, sender=None),
        make_transaction("c", NOON, "blocked"),
        make_transaction("c", NOON, "blocked"),
        make_transaction("d", NOON, None),
    )

    merge_corrections(staging, corrections, "merge")

    assert listed(staging.read(), "operation_id", "status", "action") == [
        ("a", "blocked", "updated"),
        ("a", "blocked", "updated"),
        ("b", "done", "inserted"),
        ("b", "done", "kept"),
        ("c", "done", "conflict"),
        ("old", "done", None),
    ]
    assert listed(staging.quarantine.read(), "load", "operation_id", "reason") == [
        ("merge", "c", "contested_match"),
        ("merge", "c", "contested_match"),
        ("merge", "d", "null_status"),
        ("merge_keys", "a", "repeated_key"),
        ("merge_keys", "b", "repeated_key"),
    ]
    assert listed(staging.loads.read(), "rows_before", "rows_after") == [(5, 6)]
    assert list_partition_files(staging, "2022-09-01") == files_before


def test_append_is_all_or_nothing_per_day_and_idempotent(staging):
    batch_df = batch(
        make_transaction("a", NOON),
        make_transaction("innocent", NOON),
        *[make_transaction("twin", "2022-10-02")] * 2,
        make_transaction("clean", "2022-10-03"),
        make_transaction("timeless", None),
    )
    assert listed(append_checked_days(staging, batch_df, "append")) == [
        (None, 1, 1, 0, 0, False, 0),
        (date(2022, 10, 1), 2, 0, 0, 1, False, 2),
        (date(2022, 10, 2), 2, 0, 1, 0, False, 0),
        (date(2022, 10, 3), 1, 0, 0, 0, True, 1),
    ]
    assert listed(staging.quarantine.read(), "operation_id", "reason") == [
        ("a", "staged_key"),
        ("timeless", "null_transaction_dt"),
        ("twin", "repeated_key"),
    ]
    assert not any(listed(append_checked_days(staging, batch_df, "append"), "appended"))
    assert listed(staging.read(), "operation_id") == ["a", "b", "clean", "old"]
