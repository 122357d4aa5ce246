"""Mix sources to target weights using balanced sampling.

A source's target divided by its size is the expected number of copies of each of its documents. The
integer part is always taken and the fractional part is an inclusion probability. The cube method
samples with these probabilities so that the source's token and document counts match expectations.

Each source is hash-partitioned into blocks that run the flight phase independently. The few units
that each block leaves undecided are merged into new blocks, until a single block remains for the
landing phase. No task processes more than one block at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import cube
from tallyhouse.llm.columns import ROW_KEY_COLUMN, build_row_key, word_count
from tallyhouse.llm.rows import number_rows, apply_copy_counts
from tallyhouse.operators.skew import broadcast_or_salted_join
from tallyhouse.scratch import ScratchSpace, checkpoint


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling parameters for a source mix.

    Attributes:
        volume: size of the mix as a multiple of the corpus size.
        max_copies: maximum copies per document, which also caps each target at this multiple of
            its source's size. Any shortfall is redistributed among the other sources by weight.
        block_rows: number of documents that one task balances together.
    """

    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0
    block_rows: int = 2048

    def __post_init__(self):
        if (
            min(self.volume, self.max_copies) < 0
            or self.block_rows < 2 * cube.LANDING_UNITS
        ):
            raise ValueError(
                f"amounts can't be negative, and a block holds two landings: {self}"
            )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` per row.

    The result depends on the rows and the seed, not on partitioning. Null is treated as a regular
    source. Sources with zero size or no positive weight are not sampled. Duplicate rows and rows
    with a null id are treated as regular documents. Extra columns are ignored.

    Args:
        documents: rows with ``doc_id``, ``source`` and ``text``.
        weights: rows of ``source`` and ``weight``. Weights for the same source are summed.
        size: token count per document; null and negative values count as 0. Defaults to word count.
    """
    return _sample_documents(documents, weights, config, size).select(
        F.col(ROW_KEY_COLUMN)["doc_id"].alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Return each document, unchanged, as many times as :func:`plan_mix` samples it."""
    samples_by_key = _sample_documents(documents, weights, config, size).groupBy(
        ROW_KEY_COLUMN
    )
    copy_counts = samples_by_key.agg(
        F.count("*").alias("rows"), F.sum("copies").alias("copies")
    )
    return apply_copy_counts(documents, build_row_key("text", "source"), copy_counts)


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to sources in code point order, nulls last."""
    sources = documents.select("source").distinct()
    with_sort_keys = sources.select(
        "source", F.lit(0).alias("all"), F.isnull("source").alias("unnamed")
    )
    weight_index = F.col("place") % len(pattern)
    return number_rows(with_sort_keys, "all", ["unnamed", "source"], "place").select(
        "source",
        F.lit([float(weight) for weight in pattern])[weight_index].alias("weight"),
    )


def _sample_documents(
    documents: DataFrame, weights: DataFrame, config: MixConfig, size: Column | None
) -> DataFrame:
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    units = documents.select(
        build_row_key("text", "source"), _stratum(), size.alias("size")
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        units = scratch.keep(units)
        sources, num_sources = scratch.keep_and_count(
            _aggregate_sources(units, weights)
        )
        targets = _compute_targets(sources, config)
        units = _assign_initial_blocks(
            broadcast_or_salted_join(units, targets, ["stratum"], "inner", num_sources)
        )
        is_undecided = ~F.col("chance").isin(0, 1)
        decided: list[DataFrame] = []
        while True:
            balanced, metrics = scratch.keep_and_measure(
                _balance_blocks(units, config.seed, level=len(decided)),
                open=F.count_if(is_undecided),
            )
            decided.append(balanced.where(~is_undecided))
            if not metrics["open"]:
                break
            units = _merge_blocks(
                balanced.where(is_undecided), config.block_rows // cube.LANDING_UNITS
            )
        copies = (F.col("certain") + F.col("chance").cast("long")).alias("copies")
        all_units = reduce(DataFrame.unionByName, decided)
        return checkpoint(
            all_units.select(ROW_KEY_COLUMN, "size", "source_size", "target", copies)
        )


def _stratum() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct("source").alias("stratum")


def _aggregate_sources(units: DataFrame, weights: DataFrame) -> DataFrame:
    source_sizes = units.groupBy("stratum").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    source_weights = weights.groupBy(_stratum()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return source_sizes.join(source_weights, "stratum", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0))
    )


def _compute_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's ``target`` and its number of ``blocks``.

    Uses water-filling: the size per unit of weight is raised until uncapped sources cover the
    shortfall of capped ones. Every iteration but the last caps more sources.
    """
    cap = (F.col("source_size") * config.max_copies).cast("double")
    weight = F.col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = cap <= weight * size_per_weight
        remaining_size = F.sum("source_size") * config.volume - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_size_per_weight,) = sources.select(
            F.try_divide(remaining_size, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    target = F.least(cap, weight * size_per_weight)
    return sources.withColumns(
        {"target": target, "blocks": F.ceil(F.col("rows") / config.block_rows)}
    )


def _assign_initial_blocks(units: DataFrame) -> DataFrame:
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    new_columns = {
        "certain": F.floor(expected_copies),
        "chance": expected_copies - F.floor(expected_copies),
        "lot": F.xxhash64(ROW_KEY_COLUMN),
        "block": F.pmod(F.xxhash64(ROW_KEY_COLUMN), "blocks"),
    }
    return units.withColumns(new_columns).drop("rows", "weight")


def _merge_blocks(units: DataFrame, fan_in: int) -> DataFrame:
    block_id = F.floor(F.col("block") / fan_in)
    num_blocks = F.ceil(F.col("blocks") / fan_in)
    return units.withColumns({"block": block_id, "blocks": num_blocks})


def _balance_blocks(units: DataFrame, seed: int, level: int) -> DataFrame:
    """Run the flight phase on each block, then the landing phase if its source has one block."""

    def balance(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("lot", "ascending")])
        sizes = block["size"].to_numpy()
        rng = np.random.default_rng([seed, level, abs(block["lot"][0].as_py())])
        probabilities = cube.run_flight_phase(block["chance"].to_numpy(), sizes, rng)
        if block["blocks"][0].as_py() == 1:
            probabilities = cube.run_landing_phase(probabilities, sizes, rng)
        return block.set_column(
            block.column_names.index("chance"), "chance", pa.array(probabilities)
        )

    return units.groupBy("stratum", "block").applyInArrow(balance, units.schema)
