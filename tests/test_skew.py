"""Test that skew handling spreads hot keys across partitions without changing results."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators import ordered, skew
from tallyhouse.operators.skew import (
    HotKeys,
    broadcast_or_salted_join,
    salted_join,
    repartition_by_sort_order,
)
from tallyhouse.session import default_settings
from tests.rows import listed, get_query_plan


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = listed(
        df.groupBy(F.spark_partition_id()).agg(F.count(F.hash("*")).alias("n")), "n"
    )
    return sizes[-1] / sum(sizes)


@pytest.fixture
def lopsided(spark) -> DataFrame:
    """Return skewed data: keys 0 and null each have a third of the rows; other keys are unique."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(600).select(
        "id", key.alias("key"), (F.hash("id") % 50).alias("value")
    )


def test_only_frequent_keys_are_hot(spark):
    df = spark.range(300_000).select(
        F.expr("if(id % 3 = 0, -1, id % 1000)").alias("key")
    )
    hot_keys = HotKeys.find(df, ["key"])
    assert listed(df.where(hot_keys.matches()).distinct(), "key") == [-1]
    assert not HotKeys.find(df.where("key >= 0"), ["key"])


def test_frequent_key_is_not_hot_when_small_relative_to_partition_size(spark):
    df = spark.range(3_000_000).select(
        F.expr("if(id % 5 = 0, -1, id % 49)").alias("key")
    )
    hot_keys = HotKeys.find(df, ["key"])
    assert listed(df.where(hot_keys.matches()).distinct(), "key") == [-1]


def test_finds_all_hot_keys_with_many_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "shuffle_width", lambda session: 1000)
    df = spark.range(30_000).select(
        F.expr("if(id < 24000, id % 1200, id)").alias("key")
    )
    with default_settings(spark, {skew.HOT_KEY_ROWS_SETTING: "10"}):
        assert len(HotKeys.find(df, ["key"]).hashes) == 1200


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, lopsided, how):
    right_df = spark.sql(
        "VALUES (0L, 'a'), (0L, 'b'), (4L, 'c'), (NULL, 'd') AS other(key, label)"
    )
    joined_df = salted_join(lopsided, right_df, ["key"], how)
    assert listed(joined_df) == listed(lopsided.join(right_df, "key", how))


def test_salted_join_rejects_full_outer_join(as_if_large, lopsided):
    with pytest.raises(ValueError, match="full"):
        salted_join(lopsided, lopsided, ["key"], "full")


def test_salting_splits_hot_keys(as_if_large, lopsided):
    hot_keys = HotKeys.find(lopsided, ["key"])
    assert (
        max(
            listed(
                hot_keys.salt(lopsided).groupBy(*hot_keys.join_columns).count(), "count"
            )
        )
        < 30
    )


def test_join_broadcasts_only_below_size_threshold(spark, lopsided, request):
    small_df = spark.range(10).toDF("key")
    assert "BroadcastHashJoin" in get_query_plan(
        broadcast_or_salted_join(lopsided, small_df, ["key"], "left")
    )
    request.getfixturevalue("as_if_large")
    assert "Broadcast" not in get_query_plan(
        broadcast_or_salted_join(lopsided, small_df, ["key"], "left")
    )


def test_exact_duplicates_are_spread_across_write_partitions(spark):
    duplicates_df = spark.range(0, 4000, numPartitions=8).select(
        F.lit("same").alias("text")
    )
    assert (
        get_max_partition_fraction(repartition_by_sort_order(duplicates_df, "text"))
        < 0.4
    )


def test_sliced_measures_match_native_window_functions(as_if_large, lopsided):
    groups = ordered.OrderedGroups.of(lopsided, ["key"], ["id"]).where(
        F.col("value") > 20
    )
    measured_groups = groups.measure(
        total=ordered.running_sum("value"),
        record=ordered.running_max("value", include_current=False),
        before=ordered.previous_row("id"),
        after=ordered.next_row("id"),
        size=ordered.group_size(),
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = lopsided.where(F.col("value") > 20).select(
        "*",
        F.sum("value").over(window).alias("total"),
        F.max("value")
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("record"),
        F.lag(F.struct("id")).over(window).alias("before"),
        F.lead(F.struct("id")).over(window).alias("after"),
        F.count("*").over(Window.partitionBy("key")).alias("size"),
    )
    assert groups.sliced is not None
    assert listed(measured_groups.rows()) == listed(expected_df)


def test_window_over_hot_key_is_spread_across_partitions(spark):
    single_key_df = spark.range(100_000).withColumn("key", F.lit(1))
    groups = ordered.OrderedGroups.of(single_key_df, ["key"], ["id"])
    assert (
        get_max_partition_fraction(
            groups.measure(total=ordered.running_sum("id")).rows()
        )
        < 0.3
    )
