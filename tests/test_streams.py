"""Test streaming jobs one micro-batch at a time, with a post-write failure and a retry for each."""

import os
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tallyhouse.operators.skew import HOT_KEY_ROWS_SETTING
from tallyhouse.registry import build_stream_job
from tallyhouse.schemas import CURRENCIES
from tallyhouse.scratch import generate_unique_name
from tallyhouse.session import default_settings
from tallyhouse.streaming import figures, overdue, refunds, sessions, staging
from tallyhouse.warehouse.catalog import Warehouse
from tallyhouse.warehouse.journals import MERGED_FOLDERS_SETTING
from tests.rows import (
    timestamp_after_noon,
    parse_timestamp,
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
def deliver(warehouse, tmp_path) -> Callable[..., None]:
    """Return a function that appends source rows and runs a job, failing once before the commit.

    Journals are compacted as early as possible.
    """
    source_dir = str(tmp_path / "feed")
    checkpoint_dir = str(tmp_path / "progress")

    def run_job(job_name: str, df: DataFrame | None = None) -> None:
        if df is not None:
            df.write.mode("append").parquet(source_dir)
        job = build_stream_job(job_name, source_dir, warehouse)

        def apply_then_fail(batch_df: DataFrame, batch_id: str) -> None:
            job.apply(batch_df, batch_id)
            raise OSError("power cut")

        with default_settings(warehouse.spark, {MERGED_FOLDERS_SETTING: "2"}):
            with pytest.raises(StreamingQueryException, match="power cut"):
                replace(job, apply=apply_then_fail).start(
                    checkpoint_dir
                ).awaitTermination()
            build_stream_job(job_name, source_dir, warehouse).start(
                checkpoint_dir
            ).awaitTermination()

    return run_job


def test_late_older_file_is_loaded_without_overwriting_newer_rows(
    warehouse, deliver, tmp_path
):
    (tmp_path / "feed").mkdir()
    for file_number in (2, 1):
        # The second line of each file is intentionally malformed.
        content = f"a,1,2,420,xx,done,sbp_incoming,{file_number},{NOON}\na,1,2\n"
        path = tmp_path / "feed" / f"{file_number}.csv"
        path.write_text(content)
        mtime = datetime(2020 + file_number, 1, 1).timestamp()
        os.utime(path, (mtime, mtime))
        deliver("files")
    table = warehouse.transactions
    assert listed(table.read(), "amount", "file_name") == [(2, "2.csv")]
    assert listed(table.quarantine.read(), "file_name") == ["1.csv", "2.csv"]


def test_upsert_keeps_highest_load_id_when_batches_arrive_out_of_order(
    warehouse, deliver
):
    deliver(
        "batches",
        batch(
            make_transaction("a", NOON, amount=2, load_id=20),
            make_transaction("b", None),
        ),
    )
    deliver(
        "batches",
        batch(
            make_transaction("a", NOON, amount=1, load_id=10),
            make_transaction("c", NOON),
        ),
    )
    table = warehouse.transactions
    assert listed(table.read(), "operation_id", "amount") == [("a", 2), ("c", 100)]
    assert listed(table.quarantine.read(), "operation_id") == ["b"]


def test_upsert_stream_requires_load_id_column(spark, tmp_path):
    warehouse = Warehouse(
        spark, generate_unique_name("stg"), generate_unique_name("cdm")
    )
    warehouse.initialise(str(tmp_path), lineage=())
    with pytest.raises(ValueError, match="load_id"):
        build_stream_job("batches", str(tmp_path), warehouse)


def test_dedup_drops_arbitrarily_late_duplicates(warehouse, deliver):
    original_row = make_transaction("a", f"{NOON}.100", country=None)
    deliver(
        "dedup",
        transactions(
            original_row,
            original_row,
            make_transaction("", NOON),
            make_transaction("new", "2030-01-01"),
        ),
    )
    deliver(
        "dedup",
        transactions(
            make_transaction("a", f"{NOON}.400", country=None),
            make_transaction("a", NOON, country=""),
        ),
    )
    deduplicated_df = staging.get_deduplicated_table(warehouse.transactions).read()
    assert listed(deduplicated_df, "operation_id", "country") == [
        ("a", None),
        ("a", ""),
        ("new", "xx"),
    ]
    assert listed(warehouse.transactions.quarantine.read(), "reason") == [
        "null_operation_id"
    ]


def test_late_payments_update_only_their_own_partition(warehouse, deliver):
    warehouse.currencies.append(rates(rate("2022-10-01", 420, "2")))
    table = figures.live_metrics_table(warehouse)
    columns = "amount_total", "cnt_transactions", "cnt_accounts_make_transactions"
    deliver(
        "metrics",
        transactions(make_transaction("a", NOON), make_transaction("z", "2022-12-31")),
    )
    assert listed(table.read(), *columns) == [(100, 1, 1), (200, 1, 1)]
    files_before = list_partition_files(table, "2022-12-31")

    deliver(
        "metrics",
        transactions(
            make_transaction("a", "2022-10-01 13:00:00"), make_transaction("1", NOON)
        ),
    )
    assert listed(table.read(), *columns) == [(100, 1, 1), (600, 2, 1)]
    assert list_partition_files(table, "2022-12-31") == files_before


@pytest.mark.parametrize("reset", [True, False])
def test_replay_from_new_checkpoint_does_not_double_count(
    spark, warehouse, tmp_path, reset
):
    transactions(make_transaction("a", NOON)).write.parquet(
        source_dir := str(tmp_path / "feed")
    )
    for checkpoint in ("first", "second"):
        warehouse.initialise(reset=reset)
        if reset:
            namespaces = warehouse.staging_namespace, warehouse.mart_namespace
            assert [
                len(spark.catalog.listTables(namespace)) for namespace in namespaces
            ] == [2, 1]
        build_stream_job("metrics", source_dir, warehouse).start(
            str(tmp_path / checkpoint)
        ).awaitTermination()
        metrics_df = figures.live_metrics_table(warehouse).read()
        assert listed(metrics_df.drop("date_update", "day")) == [(420, 100, 1, 1, 1)]


def test_running_stream_picks_up_rates_overwritten_by_another_session(
    warehouse, tmp_path
):
    other_warehouse = Warehouse(
        warehouse.spark.newSession(), warehouse.staging_namespace
    )
    source_dir = tmp_path / "feed"
    source_dir.mkdir()
    job = build_stream_job("metrics", str(source_dir), warehouse)
    query = job.start(str(tmp_path / "progress"), every="100 milliseconds")
    try:
        for rate_value, expected_total in (("2", 200), ("3", 600)):
            updated_rates = rates(rate("2022-10-01", 420, rate_value)).toArrow()
            other_warehouse.currencies.overwrite(
                other_warehouse.spark.createDataFrame(updated_rates, rates().schema)
            )
            transactions(make_transaction(rate_value, NOON)).coalesce(1).write.mode(
                "append"
            ).parquet(str(source_dir))
            query.processAllAvailable()
            assert listed(
                figures.live_metrics_table(warehouse).read(), "amount_total"
            ) == [expected_total]
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("metrics", figures.live_metrics_table),
        ("overdue", overdue.watchlist_table),
        ("refunds", refunds.refunds_table),
        ("sessions", sessions.sessions_table),
    ],
)
def test_rows_with_null_keys_do_not_block_stream(warehouse, tmp_path, name, table):
    day_by_status = {
        "queued": "2022-10-01",
        "done": "2022-10-02",
        "chargeback": "2022-10-03",
    }
    rows = [
        make_transaction("sound", day, status) for status, day in day_by_status.items()
    ]
    rows += [
        make_transaction(*key, status)
        for key in (("a", None), (None, "2022-11-01"))
        for status in day_by_status
    ]
    transactions(*rows).write.parquet(str(tmp_path / "feed"))
    job = build_stream_job(name, str(tmp_path / "feed"), warehouse)
    job.start(str(tmp_path / "progress")).awaitTermination()
    assert table(warehouse).read().count() == 1


def test_row_is_counted_in_four_sliding_windows(warehouse, deliver):
    deliver(
        "windows",
        transactions(make_transaction("a", NOON), make_transaction("b", None)),
    )
    deliver(
        "windows",
        transactions(make_transaction("c", "2022-10-01 11:59:59.999", "blocked")),
    )
    windows_df = figures.get_status_windows_table(warehouse).read()
    actual = listed(windows_df, "window_start", "status_rows", "blocked_share")
    assert [(f"{start:%H:%M}", *rest) for start, *rest in actual] == [
        ("11:00", 1, 1.0),
        ("11:15", 2, 0.5),
        ("11:30", 2, 0.5),
        ("11:45", 2, 0.5),
        ("12:00", 1, 0.0),
    ]


def test_revaluation_uses_latest_rate_and_preserves_original_total(warehouse, deliver):
    warehouse.transactions.append(
        transactions(
            make_transaction("a", NOON, currency=430), make_transaction("b", NOON)
        )
    )
    warehouse.currencies.append(rates(rate("2022-10-01", 430, "2")))
    for rate_value, load_id in (("3", 20), ("9", 10)):
        deliver(
            "rates",
            batch(
                rate("2022-10-01", 430, rate_value, load_id=load_id), spec=CURRENCIES
            ),
        )
        revaluations_df = figures.get_revaluations_table(warehouse).read()
        assert listed(revaluations_df, "total_before", "total_after", "load_id") == [
            (200, 300, 20)
        ]


def test_days_staged_after_first_run_are_revalued(warehouse, deliver):
    deliver("rates", batch(rate("2022-10-01", 430, "2"), spec=CURRENCIES))
    payments = [
        make_transaction(day, day, currency=430) for day in ("2022-10-01", "2022-10-02")
    ]
    warehouse.transactions.append(transactions(*payments))
    deliver("rates", batch(rate("2022-10-02", 430, "3", load_id=2), spec=CURRENCIES))
    revaluations_df = figures.get_revaluations_table(warehouse).read()
    assert listed(revaluations_df, "total_before", "total_after") == [
        (100, 200),
        (100, 300),
    ]


def test_revaluation_recomputes_only_days_with_changed_payments(warehouse):
    days = ["2022-10-01", "2022-10-02"]
    table = figures.get_revaluations_table(warehouse)
    warehouse.transactions.append(
        transactions(*[make_transaction(day, day, currency=430) for day in days])
    )
    first_batch_df = batch(*[rate(day, 430, "2") for day in days], spec=CURRENCIES)
    job = figures.revalue_totals(
        first_batch_df, warehouse.transactions.read_latest, warehouse
    )
    job.apply(first_batch_df, "first")
    files_before = list_partition_files(table, days[1])

    warehouse.transactions.overwrite(
        transactions(make_transaction(days[0], days[0], currency=430, amount=7))
    )
    job.apply(batch(rate("2022-10-03", 430, "3", load_id=3), spec=CURRENCIES), "second")

    assert listed(table.read(), "total_before", "total_after") == [(7, 14), (100, 200)]
    assert list_partition_files(table, days[1]) == files_before


def test_overdue_operations_reflect_event_time_and_late_events(warehouse, deliver):
    def collect_overdue() -> list[tuple]:
        return listed(
            overdue.read_overdue_operations(warehouse), "operation_id", "queued_dt"
        )

    queued_at = "2022-10-01 23:30:00"
    deadline = "2022-10-02 00:30:00"
    queued_rows = [
        make_transaction(operation_id, queued_at, "queued") for operation_id in "ab"
    ]
    deliver(
        "overdue",
        transactions(*queued_rows, make_transaction("tick", deadline, "in_progress")),
    )
    assert collect_overdue() == []

    deliver(
        "overdue",
        transactions(make_transaction("tick", "2022-10-02 00:30:01", "in_progress")),
    )
    assert collect_overdue() == [
        ("a", parse_timestamp(queued_at)),
        ("b", parse_timestamp(queued_at)),
    ]

    deliver(
        "overdue",
        transactions(
            make_transaction("a", deadline),
            make_transaction("b", "2022-09-01", "queued"),
        ),
    )
    assert collect_overdue() == [("b", parse_timestamp("2022-09-01"))]


def test_very_late_request_rewrites_only_affected_partitions(
    warehouse, deliver, tmp_path
):
    table = overdue.watchlist_table(warehouse)
    days = ["2022-09-01", "2022-10-01", "2022-11-01"]
    deliver(
        "overdue", transactions(*[make_transaction(day, day, "queued") for day in days])
    )
    files_before = list_partition_files(table, days[0]), list_partition_files(
        table, days[2]
    )

    deliver("overdue", transactions(make_transaction(days[1], "1970-01-01", "queued")))

    assert list(map(str, table.days())) == ["1970-01-01", days[0], days[2]]
    assert (
        list_partition_files(table, days[0]),
        list_partition_files(table, days[2]),
    ) == files_before
    assert not (tmp_path / "progress" / "state").exists()


def test_chargeback_reads_only_matching_transfer_bucket(spark, warehouse, deliver):
    deliver(
        "refunds", transactions(*[make_transaction(str(i), NOON) for i in range(50)])
    )
    journal_df = spark.table(f"{warehouse.staging_namespace}.refunds_transfers")
    (bucket,) = listed(journal_df.where("operation_id = '7'"), "bucket")
    # Corrupt all other buckets so that reading any of them fails.
    other_bucket_files = [
        path for path in journal_df.inputFiles() if f"bucket={bucket}/" not in path
    ]
    for path in other_bucket_files:
        Path(urlparse(path).path).write_text("not Parquet")

    deliver(
        "refunds",
        transactions(make_transaction("7", "2022-10-02 12:00:00", "chargeback")),
    )

    assert other_bucket_files and listed(
        refunds.refunds_table(warehouse).read(), "delay_seconds"
    ) == [86400]


def test_chargeback_matches_transfers_regardless_of_arrival_order(warehouse, deliver):
    def collect_refunds() -> list[tuple]:
        return listed(
            refunds.refunds_table(warehouse).read(), "operation_id", "delay_seconds"
        )

    deliver(
        "refunds",
        transactions(
            make_transaction("a", "2022-10-31 12:00:00", "chargeback"),
            make_transaction("b", NOON),
        ),
    )
    assert collect_refunds() == [("a", None)]

    times = [NOON, "2022-10-01 11:59:59", "2022-10-31 12:00:00", "2022-10-31 12:00:01"]
    chargeback = make_transaction("b", "2022-10-01 12:00:07", "chargeback")
    deliver(
        "refunds",
        transactions(*[make_transaction("a", time) for time in times], chargeback),
    )
    assert collect_refunds() == [("a", 0), ("a", 30 * 86400), ("b", 7)]

    deliver(
        "refunds",
        transactions(
            make_transaction("c", NOON, "queued"), make_transaction("d", NOON)
        ),
    )
    assert collect_refunds() == [("a", 0), ("a", 30 * 86400), ("b", 7)]


def test_late_request_merges_two_sessions_across_midnight(warehouse, deliver):
    table = sessions.sessions_table(warehouse)
    times = ["2022-09-01", NOON, "2022-10-01 23:40:00", "2022-10-02 00:40:00"]
    deliver(
        "sessions",
        transactions(*[make_transaction(time, time, "queued") for time in times]),
    )
    assert listed(table.read(), "requests") == [1] * 4
    files_before = list_partition_files(table, "2022-09-01")

    deliver(
        "sessions",
        transactions(
            make_transaction("late", "2022-10-02 00:10:00", "queued", receiver=None)
        ),
    )
    assert listed(
        table.read(), "session_start", "session_end", "requests", "receivers"
    )[1:] == [
        (parse_timestamp(NOON), parse_timestamp(NOON), 1, 1),
        (parse_timestamp(times[2]), parse_timestamp(times[3]), 3, 1),
    ]
    assert list_partition_files(table, "2022-09-01") == files_before


def test_extending_long_session_does_not_rewrite_intermediate_partitions(
    warehouse, deliver
):
    table = sessions.sessions_table(warehouse)
    start = datetime(2022, 10, 1)
    times = [str(start + timedelta(minutes=30 * n)) for n in range(30 * 48 + 2)]
    initial_rows = [
        make_transaction(time, time, "queued", receiver=n // 100)
        for n, time in enumerate(times[:-2])
    ]
    deliver(
        "sessions",
        transactions(
            *initial_rows, make_transaction("other", "2022-10-15", "queued", sender=2)
        ),
    )
    files_before = list_partition_files(table, "2022-10-15")

    for time, receiver, expected_counts in (
        (times[-2], 0, (1441, 15)),
        (times[-1], 99, (1442, 16)),
    ):
        deliver(
            "sessions",
            transactions(make_transaction(time, time, "queued", receiver=receiver)),
        )
        long_session, _ = listed(sessions.read_sessions(warehouse))
        assert long_session == (1, start, parse_timestamp(time), *expected_counts)
    assert list_partition_files(table, "2022-10-15") == files_before


def test_multi_day_sessions_match_batch_result_when_days_arrive_out_of_order(
    warehouse, deliver
):
    rng, start = Random(0), datetime(2022, 10, 1)
    minutes_by_sender = {1: range(0, 7200, 30), 2: rng.sample(range(7200), 500)}
    rows = [
        make_transaction(
            str(minute), str(time), "queued", sender=sender, receiver=rng.randrange(40)
        )
        for sender in minutes_by_sender
        for minute in minutes_by_sender[sender]
        for time in [start + timedelta(minutes=minute)]
    ]
    for days in ({1, 5}, {4}, {2}, {3}):
        deliver(
            "sessions",
            transactions(*[row for row in rows if row["transaction_dt"].day in days]),
        )
    actual = listed(sessions.read_sessions(warehouse))
    assert actual[0][:4] == (1, start, parse_timestamp("2022-10-05 23:30:00"), 240)
    assert actual == listed(sessions.sessionize(transactions(*rows), 1800))


def test_hot_sender_key_does_not_trigger_extra_session_scan(
    spark, warehouse, plans_run
):
    requests = [
        make_transaction(str(n), timestamp_after_noon(10 * n), "queued", receiver=n % 7)
        for n in range(1000)
    ]
    first_batch_df = transactions(*requests[::2])
    second_batch_df = transactions(*requests[1::2])
    job = sessions.track_sessions(first_batch_df, warehouse)
    with default_settings(spark, {HOT_KEY_ROWS_SETTING: "100"}):
        job.apply(first_batch_df, "first")
        plans_run.clear()
        job.apply(second_batch_df, "second")
    (window_plan,) = [plan for plan in plans_run if "Window" in plan]
    assert "Scan ExistingRDD" not in window_plan
    assert sum("wanted" in plan for plan in plans_run) == 1
    assert listed(sessions.read_sessions(warehouse), "requests", "receivers") == [
        (1000, 7)
    ]


@pytest.mark.parametrize("large", [False, True])
@pytest.mark.parametrize("gap", [0, 1800])
def test_sessionization_handles_gap_boundaries_duplicates_and_nulls(
    warehouse, request, gap, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rng, time, rows = Random(gap), datetime(1969, 12, 31, 23, 59), []
    for _ in range(300):
        time += timedelta(
            seconds=rng.choice([0, 0.25, gap / 2, gap, gap + 0.75, gap + 1])
        )
        sender, receiver = rng.choice([1] * 9 + [2, None]), rng.choice([1, 2, 3, None])
        rows.append(
            make_transaction(
                "same", str(time), "queued", sender=sender, receiver=receiver
            )
        )
    rows = rng.sample(rows + rows[:40], 340)
    for batch_index in range(3):
        job = sessions.track_sessions(
            transactions(*rows[batch_index::3]), warehouse, gap
        )
        job.apply(job.changes, f"part_{batch_index}")

    expected_sessions = []
    for sender in (1, 2):
        sender_rows = [row for row in rows if row["account_number_from"] == sender]
        last_event_time = datetime.min
        for row in sorted(sender_rows, key=lambda row: row["transaction_dt"]):
            if row["transaction_dt"] - last_event_time >= timedelta(seconds=gap + 1):
                expected_sessions.append((sender, [], set()))
            last_event_time = row["transaction_dt"]
            expected_sessions[-1][1].append(last_event_time)
            expected_sessions[-1][2].add(row["account_number_to"])
    assert listed(sessions.read_sessions(warehouse)) == [
        (sender, times[0], times[-1], len(times), len(receivers - {None}))
        for sender, times, receivers in expected_sessions
    ]
