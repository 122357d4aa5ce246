"""Check physical plans for the optimizations that keep reports efficient at scale."""

from datetime import date

import pytest

from tallyhouse.functions.payments import SENDER_COLUMN
from tallyhouse.registry import REPORTS
from tallyhouse.reports.accounts import rank_senders
from tallyhouse.reports.metrics import global_metrics
from tests.rows import get_query_plan
from tests.stated import PLANS


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_python_udfs(spark, awkward_dir, name):
    plan = get_query_plan(PLANS[name](spark, awkward_dir))
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas"):
        assert operator not in plan


def test_mart_filters_are_pushed_down_to_scan(spark, awkward_dir):
    plan = get_query_plan(PLANS["global_metrics_day"](spark, awkward_dir))
    (pushed_filters,) = [
        line
        for line in plan.splitlines()
        if "PushedFilters" in line and "status" in line
    ]
    assert "EqualTo(status,done)" in pushed_filters
    assert "GreaterThan(account_number_from,0)" in pushed_filters
    assert "In(transaction_type" in pushed_filters
    assert "LessThan(transaction_dt,2022-12-31" in pushed_filters
    assert "country" not in plan


def test_mart_scans_transactions_once(spark, awkward_dir):
    assert (
        get_query_plan(PLANS["global_metrics"](spark, awkward_dir)).count(
            "stg_transactions"
        )
        == 1
    )


def test_single_day_read_uses_partition_pruning(warehouse):
    daily_dfs = (
        table.read_days([date(2022, 10, 1)]) for table in warehouse.staging_tables
    )
    plan_lines = get_query_plan(global_metrics(*daily_dfs)).splitlines()
    assert (
        sum("PartitionFilters" in line and "2022-10-01" in line for line in plan_lines)
        == 2
    )


def test_sender_ranking_applies_partial_limit_before_shuffle(spark):
    volumes_df = spark.range(99).selectExpr(
        "id % 2 AS month", f"id AS {SENDER_COLUMN}", "id AS gross_amount"
    )
    assert "10, Partial" in get_query_plan(rank_senders(volumes_df, ["month"], 10))


def test_payments_are_converted_without_a_shuffle(spark, awkward_dir):
    assert "hashpartitioning" not in get_query_plan(
        PLANS["convert_to_dollars"](spark, awkward_dir)
    )
