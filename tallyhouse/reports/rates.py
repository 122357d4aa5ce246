"""Exchange rate reports: daily closing rates, forward filling and consistency checks.

The rate table grows with days and currency pairs, not with transaction volume, so plain windows
partitioned by currency pair are safe here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import day_of
from tallyhouse.functions.money import USD_CURRENCY_CODE
from tallyhouse.scratch import ScratchSpace, checkpoint

CURRENCY_PAIR_COLUMNS = ("currency_code", "currency_code_with")


def filter_by_quote_currency(
    rates: DataFrame, quote: int = USD_CURRENCY_CODE
) -> DataFrame:
    """Return the rates into the ``quote`` currency, with a ``day`` column added."""
    quote_rates_df = rates.where(F.col("currency_code_with") == quote)
    return quote_rates_df.withColumn("day", day_of("date_update"))


def filter_valid_rates(rates: DataFrame) -> DataFrame:
    """Drop null, zero and negative rates."""
    return rates.where(F.col("currency_code_div") > 0)


def get_closing_rates(rates: DataFrame) -> DataFrame:
    """Return the last ``rate`` per pair and ``day``, even if null, with its time as ``rate_dt``."""
    return rates.groupBy(
        *CURRENCY_PAIR_COLUMNS, day_of("date_update").alias("day")
    ).agg(
        F.max_by("currency_code_div", "date_update").alias("rate"),
        F.max("date_update").alias("rate_dt"),
    )


def get_latest_rate_day(rates: DataFrame) -> Column:
    """Return the latest day in the rate table as a scalar subquery."""
    return rates.select(day_of(F.max("date_update"))).scalar()


def daily_rate_calendar(rates: DataFrame) -> DataFrame:
    """Forward-fill valid closing rates to one row per pair and day, up to the table's last day."""
    next_day = F.lead("day").over(
        Window.partitionBy(*CURRENCY_PAIR_COLUMNS).orderBy("day")
    )
    return (
        get_closing_rates(filter_valid_rates(rates))
        .withColumn("next_day", next_day)
        .withColumn(
            "last_day",
            F.coalesce(F.date_sub("next_day", 1), get_latest_rate_day(rates)),
        )
        .select(
            *CURRENCY_PAIR_COLUMNS,
            F.explode(F.sequence("day", "last_day")).alias("day"),
            "rate",
            "rate_dt",
        )
        .withColumn("days_stale", F.datediff("day", day_of("rate_dt")))
    )


def rate_consistency(rates: DataFrame) -> DataFrame:
    """Compare each valid rate with the previous one and the reverse pair's same-day closing rate.

    A data entry error shows up as a large ``relative_change`` or a ``round_trip`` far from 1.
    """
    valid_rates_df = filter_valid_rates(rates).withColumn("day", day_of("date_update"))
    reverse_rates_df = get_closing_rates(valid_rates_df).select(
        F.col("currency_code_with").alias("currency_code"),
        F.col("currency_code").alias("currency_code_with"),
        "day",
        F.col("rate").alias("reverse_rate"),
    )
    rate = F.col("currency_code_div")
    pair_window = Window.partitionBy(*CURRENCY_PAIR_COLUMNS).orderBy("date_update")
    return (
        valid_rates_df.withColumn("previous_rate", F.lag(rate).over(pair_window))
        .join(reverse_rates_df, [*CURRENCY_PAIR_COLUMNS, "day"], "left")
        .select(
            "date_update",
            *CURRENCY_PAIR_COLUMNS,
            rate,
            "previous_rate",
            (rate.cast("double") / F.col("previous_rate") - 1).alias("relative_change"),
            "reverse_rate",
            (rate * F.col("reverse_rate")).alias("round_trip"),
        )
    )


def cross_rates(rates: DataFrame, quote: int = USD_CURRENCY_CODE) -> DataFrame:
    """Compute each currency's rate into ``quote`` via the shortest path of that day's valid rates.

    Runs a breadth-first search backwards from the quote currency for all days at once. Ties are
    broken by the lowest next-hop currency code; the rest of the path is already optimal.
    """
    with ScratchSpace(rates.sparkSession) as scratch:
        edges_df = scratch.keep(
            get_closing_rates(filter_valid_rates(rates))
            .where(F.col("currency_code") != quote)
            .select(
                "day", "currency_code", F.col("currency_code_with").alias("via"), "rate"
            )
            .withColumn("rate", F.col("rate").cast("double"))
        )
        visited_df = frontier_df = edges_df.where(F.col("via") == quote).withColumn(
            "hops", F.lit(1)
        )
        while not frontier_df.isEmpty():
            next_hops_df = frontier_df.selectExpr(
                "day", "currency_code AS via", "rate AS rest", "hops"
            )
            candidate_path = F.expr(
                "struct(via, rate * rest AS rate, hops + 1 AS hops)"
            )
            frontier_df = scratch.keep(
                edges_df.join(visited_df, ["day", "currency_code"], "left_anti")
                .join(next_hops_df, ["day", "via"])
                .groupBy("day", "currency_code")
                .agg(F.min(candidate_path).alias("chain"))
                .select("day", "currency_code", "chain.*")
            )
            visited_df = visited_df.unionByName(frontier_df)
        return checkpoint(
            visited_df.select("day", "currency_code", "hops", "via", "rate")
        )
