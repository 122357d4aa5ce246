"""Apply filters and copy counts computed on narrow projections back to the full documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import ROW_KEY_COLUMN
from tallyhouse.operators.ordered import OrderedGroups, running_sum
from tallyhouse.operators.skew import broadcast_or_salted_join
from tallyhouse.scratch import checkpoint


def number_rows(
    df: DataFrame, group_col: str, order_by: list[str], output_col: str
) -> DataFrame:
    """Number each group's rows consecutively from 0, regardless of group size or ties."""
    with_partition_id = df.withColumn("_part", F.spark_partition_id())
    groups = OrderedGroups.of(with_partition_id, [group_col], [*order_by, "_part"])
    numbered = groups.measure(**{output_col: running_sum(F.lit(1))}).rows()
    return numbered.withColumn(output_col, F.col(output_col) - 1).drop("_part")


def apply_copy_counts(
    documents: DataFrame, row_key: Column, copy_counts: DataFrame
) -> DataFrame:
    """Drop or replicate rows so that each row key occurs the requested number of times.

    Args:
        row_key: the documents' key column, from ``build_row_key``.
        copy_counts: at most one row per key, with the number of input ``rows`` that have it and the
            total number of ``copies`` to return. Rows whose key is absent are kept.
    """
    changes = checkpoint(copy_counts.where(F.col("copies") != F.col("rows")))
    remainder = F.coalesce(F.col("copies") % F.col("rows"), F.lit(0))
    num_changes, num_with_remainder = changes.select(
        F.count("*"), F.count_if(remainder > 0)
    ).first()
    keyed = documents.select(row_key, F.struct("*").alias("document"))
    with_counts = broadcast_or_salted_join(
        keyed, changes, [ROW_KEY_COLUMN], "left", num_changes
    ).select(
        ROW_KEY_COLUMN,
        "document",
        F.coalesce(F.expr("copies div rows"), F.lit(1)).alias("times"),
        remainder.alias("remainder"),
    )
    if num_with_remainder:
        numbered = number_rows(
            with_counts.where(F.col("remainder") > 0), ROW_KEY_COLUMN, [], "place"
        )
        extra_copy = (F.col("place") < F.col("remainder")).cast("int")
        adjusted = numbered.withColumn("times", F.col("times") + extra_copy).drop(
            "place"
        )
        with_counts = with_counts.where(F.col("remainder") == 0).unionByName(adjusted)
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int")))
    return with_counts.select("document", exploded_copies).select("document.*")


def drop_rejected_rows(
    documents: DataFrame, row_key: Column, rejected: DataFrame
) -> DataFrame:
    """Return the documents, unchanged, whose row key does not appear in ``rejected``."""
    copy_counts = rejected.groupBy(ROW_KEY_COLUMN).agg(
        F.count("*").alias("rows"), F.lit(0).alias("copies")
    )
    return apply_copy_counts(documents, row_key, copy_counts)
