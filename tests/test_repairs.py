from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from tallyhouse.jobs.batches import merge_corrections, upsert_batch
from tallyhouse.jobs.files import load_files
from tallyhouse.jobs.repairs import repair_keys, replay_quarantine
from tallyhouse.schemas import TRANSACTIONS
from tallyhouse.sources.landing import LandingFolder
from tests.rows import (
    batch,
    list_partition_files,
    write_landing_files,
    line,
    listed,
    transactions,
    make_transaction,
)

NOON = "2022-10-01 12:00:00"
ROW_COUNT_COLUMNS = "rows_before", "rows_dropped", "rows_quarantined", "rows_after"


def test_repair_reconciles_row_counts_and_unblocks_upserts(warehouse):
    staging = warehouse.transactions
    existing_rows = [
        make_transaction(operation_id, NOON, sender=None)
        for operation_id in ("copied", "disputed")
    ]
    staging.append(
        transactions(
            *existing_rows,
            make_transaction("blanked", NOON),
            make_transaction("old", "2022-09-01")
        )
    )
    conflicting_row = make_transaction("disputed", NOON, sender=None, amount=None)
    corrections_df = batch(
        *existing_rows,
        existing_rows[0],
        conflicting_row,
        make_transaction("blanked", NOON, None)
    )
    merge_corrections(staging, corrections_df, "merge")
    files_before = list_partition_files(staging, "2022-09-01")
    with pytest.raises(SparkRuntimeException, match="primary key stored twice"):
        upsert_batch(staging, batch(make_transaction("new", NOON)), "blocked")

    removed_df = repair_keys(staging)

    assert listed(removed_df, "operation_id", "amount", "outcome") == [
        ("blanked", 100, "null_key"),
        *[("copied", 100, "copy")] * 2,
        ("disputed", None, "conflict"),
        *[("disputed", 100, "conflict")] * 2,
    ]
    assert listed(staging.read(), "operation_id", "load_id") == [
        ("copied", 3),
        ("old", None),
    ]
    quarantined_df = staging.quarantine.read().where("load LIKE 'repair%'")
    assert listed(quarantined_df, "reason") == [*["key_conflict"] * 3, "null_status"]
    assert listed(staging.repairs.read(), *ROW_COUNT_COLUMNS) == [(8, 2, 4, 2)]
    assert list_partition_files(staging, "2022-09-01") == files_before
    assert (
        upsert_batch(staging, batch(make_transaction("new", NOON)), "unblocked").rows
        == 2
    )


def test_repair_can_empty_a_partition_and_is_idempotent(warehouse):
    staging = warehouse.transactions
    staging.append(
        transactions(
            make_transaction("a", NOON),
            make_transaction("a", NOON, amount=1),
            make_transaction("b", "2022-10-02"),
        )
    )
    assert repair_keys(staging, [date(2022, 10, 2)]).isEmpty()
    assert repair_keys(staging).count() == 2
    files_before = staging.read().inputFiles()

    assert repair_keys(staging).isEmpty()

    assert (
        staging.days() == [date(2022, 10, 2)]
        and staging.read().inputFiles() == files_before
    )
    assert listed(staging.quarantine.read(), "amount") == [1, 100]


def test_quarantine_replay_recovers_lines_without_overwriting_newer_rows(
    warehouse, tmp_path
):
    staging = warehouse.transactions
    staging.append(
        transactions(
            make_transaction("old", "2022-09-01"),
            make_transaction("staged", "2022-10-01 10:00:00"),
        )
    )
    # The amounts in these lines are intentionally malformed.
    expected_outcomes = {
        line("new", "-7.0"): "inserted",
        line("staged", '"7.0"'): "replaced",
        line("earlier", "7.0"): "replaced",
        line("same", "7.0"): "superseded",
        line("later", "7.0"): "superseded",
        line("retried later", "7.0"): "superseded",
        line("disputed", "7.0"): "rejected",
        line("disputed", "8.0"): "rejected",
        line("", "7.0"): "rejected",
        line("fraction", "7.5"): "malformed",
        line("two zeros", "7.00"): "malformed",
    }
    landing_files = {
        "1.csv": [line("earlier", "1")],
        "2.csv": [*expected_outcomes, line("new", "-7.0"), line("same", "2"), line("")],
        "3.csv": [line("later", "3"), line("retried later", "3.0")],
    }
    load_files(
        staging,
        LandingFolder(
            staging.spark,
            TRANSACTIONS,
            write_landing_files(tmp_path / "in", landing_files),
        ),
    )
    files_before = list_partition_files(staging, "2022-09-01")

    first_replay_df = replay_quarantine(staging)
    second_replay_df = replay_quarantine(staging)

    extra_outcomes = (line("new", "-7.0"), "inserted"), (
        line("retried later", "3.0"),
        "inserted",
    )
    assert listed(first_replay_df, "bad_line", "outcome") == sorted(
        [*expected_outcomes.items(), *extra_outcomes]
    )
    assert dict(listed(staging.read(), "operation_id", "amount")) == {
        "old": 100,
        "new": -7,
        "staged": 7,
        "earlier": 7,
        "same": 2,
        "later": 3,
        "retried later": 3,
    }
    still_quarantined = sorted(
        pair
        for pair in expected_outcomes.items()
        if pair[1] in ("rejected", "malformed")
    )
    assert listed(second_replay_df, "bad_line", "outcome") == still_quarantined
    assert listed(staging.quarantine.read(), "bad_line") == [
        None,
        *dict(still_quarantined),
    ]
    assert list_partition_files(staging, "2022-09-01") == files_before
