"""Test estimates against exact results on snapshots and data large enough to make sketches lossy."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.payments import RECEIVER_COLUMN, SENDER_COLUMN, payments
from tallyhouse.plans.estimates import account_sketch_rollup
from tallyhouse.reports import estimates
from tallyhouse.sources.snapshots import Snapshots
from tests.rows import listed


@pytest.fixture(params=["awkward", "snapshot", "many"])
def staged(request, spark, data_dir, awkward_dir):
    snapshot_dirs = {"awkward": awkward_dir, "snapshot": str(data_dir / "sf0.01")}
    if request.param in snapshot_dirs:
        return Snapshots(spark, snapshot_dirs[request.param]).transactions
    return spark.range(400_000).selectExpr(
        "CAST(id DIV 2 AS string) AS operation_id",
        f"if(id % 3 = 0, 1, if(id % 600 IN (1, 2, 4), 2, id % 90001 + 3)) AS {SENDER_COLUMN}",
        f"if(id % 260 = 0, 5, id + 10) AS {RECEIVER_COLUMN}",
        "if(id % 7 = 0, NULL, 420) AS currency_code",
        "'done' AS status",
        "'sbp_incoming' AS transaction_type",
        "xxhash64(id) AS amount",
        "CAST(DATE '2022-10-30' + CAST(id DIV 100000 AS int) AS timestamp_ntz) AS transaction_dt",
    )


def assert_counts_are_close(
    actual: list[tuple], expected: list[tuple], estimated: int
) -> None:
    """Assert the last ``estimated`` columns are within 5% or 2, and the rest match exactly."""
    assert [row[:-estimated] for row in actual] == [
        row[:-estimated] for row in expected
    ]
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[-estimated:] == pytest.approx(
            expected_row[-estimated:], rel=0.05, abs=2
        )
        assert min(row[-estimated:]) >= 1


def test_daily_counts_are_within_tolerance(staged):
    exact_counts = payments(staged).groupBy("day", "currency_code")
    exact_counts = exact_counts.agg(
        F.count("*"), F.count_distinct("operation_id"), F.count_distinct(SENDER_COLUMN)
    )
    actual = listed(estimates.approximate_metrics(staged))
    assert_counts_are_close(
        [row[:-1] for row in actual], listed(exact_counts), estimated=2
    )
    for *_, operations, accounts, ratio in actual:
        assert ratio * 100 == (200 * operations + accounts) // (2 * accounts)


def test_rollup_counts_are_within_tolerance_with_duplicate_sketches(staged):
    periods = F.expr(
        "stack(3, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'), 'all', NULL)"
    )
    exact_counts = (
        payments(staged)
        .select("*", periods.alias("grain", "start"))
        .groupBy("grain", "start", "currency_code")
        .agg(F.count_distinct("day"), F.count_distinct(SENDER_COLUMN))
    )
    sketches = estimates.daily_account_sketches(staged)
    rollup_df = estimates.roll_up_account_sketches(sketches.union(sketches))
    assert_counts_are_close(listed(rollup_df), listed(exact_counts), estimated=1)
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 20_000


def test_duplicate_stored_sketches_do_not_change_estimates(staged, tmp_path):
    estimates.daily_account_sketches(staged).write.parquet(str(tmp_path / "sketches"))
    stored_sketches = staged.sparkSession.read.parquet(str(tmp_path / "sketches"))
    expected = listed(estimates.roll_up_account_sketches(stored_sketches))
    assert (
        listed(
            estimates.roll_up_account_sketches(stored_sketches.union(stored_sketches))
        )
        == expected
    )


def test_stored_and_recomputed_sketches_give_same_estimates(spark, awkward_dir):
    recomputed_sketches = estimates.daily_account_sketches(
        Snapshots(spark, awkward_dir).transactions
    )
    expected = listed(estimates.roll_up_account_sketches(recomputed_sketches))
    assert listed(account_sketch_rollup(spark, awkward_dir)) == expected


def test_quantiles_are_observed_amounts_within_rank_tolerance(staged):
    groups = (
        payments(staged)
        .dropna(subset="amount")
        .groupBy("currency_code", "transaction_type")
    )
    grouped_amounts = listed(
        groups.agg(F.sort_array(F.collect_list("amount")).alias("amounts"))
    )
    actual = listed(estimates.amount_quantiles(staged))
    for (currency, transaction_type, amounts), row in zip(
        grouped_amounts, actual, strict=True
    ):
        count = len(amounts)
        assert (*row[:4], row[-1]) == (
            currency,
            transaction_type,
            count,
            amounts[0],
            amounts[-1],
        )
        assert list(row[3:]) == sorted(row[3:])
        for probability, value in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), row[4:-1], strict=True
        ):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_reports_all_heavy_hitters_and_no_infrequent_accounts(staged):
    heavy_hitters = estimates.heavy_accounts(staged).collect()
    for side, column in (("sender", SENDER_COLUMN), ("receiver", RECEIVER_COLUMN)):
        counts = staged.dropna(subset=column).groupBy(column).count()
        total = counts.agg(F.sum("count")).first()[0]
        allowed = dict(counts.where(F.col("count") >= 0.004 * total).collect())
        reported = {
            row.account_number: row for row in heavy_hitters if row.side == side
        }
        required = {
            account
            for account, row_count in allowed.items()
            if row_count >= 0.005 * total
        }
        assert required <= set(reported) <= set(allowed)
        for account, row in reported.items():
            assert row.side_rows == total
            assert abs(row.est_rows - allowed[account]) <= total / 1000
