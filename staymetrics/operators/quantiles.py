"""Exact order statistics without sorting or holding an entire group in one task.

Values must be integers, such as cents. Value counts are bucketed into a hierarchical histogram
of increasingly wide blocks. Cumulative counts over the coarsest blocks identify which ones contain
the target ranks, and only those are expanded. The block width bounds the size of every window
partition, regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymetrics.sources.scratch import materialize

FINEST_BLOCK_BITS = 14
BITS_PER_LEVEL = 25

QUARTILES = {"p25": 1, "p50": 2, "p75": 3}


def count_distinct_rows(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their ``count``, materialized for reuse in later passes."""
    return materialize(df.groupBy(*df.columns).count())


def order_statistics(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks_fn: Callable[[Column], Mapping[str, Column]],
    bits: int = 64,
    fixed_groups: bool = False,
) -> DataFrame:
    """Return one row per group with its non-null values at the given ranks.

    ``counts`` is the output of :func:`count_distinct_rows`. ``ranks_fn`` maps a group's size to
    named, 0-based ranks. ``bits`` is the maximum bit width of the values; narrower values need fewer
    levels of blocks. Keys must not be null. Set ``fixed_groups`` only if the number of groups does
    not grow with the data. The blocks to expand, at most one per group and rank, are then broadcast.
    """
    count_below = F.col("_below")
    count = F.col("count")
    contains_rank = {
        name: (count_below <= rank) & (rank < count_below + count)
        for name, rank in ranks_fn(F.col("_size")).items()
    }
    non_null_counts = counts.filter(F.col(value_col).isNotNull())

    def count_by_block(shift: int) -> DataFrame:
        bucketed = non_null_counts.select(
            *keys, F.shiftright(value_col, shift).alias("_block"), count
        )
        if shift == 0:
            return bucketed
        return bucketed.groupBy(*keys, "_block").agg(F.sum(count).alias("count"))

    def find_target_blocks(
        candidates: DataFrame, partition_cols: Sequence[str], offset: Column
    ) -> DataFrame:
        running_count = F.sum(count).over(
            Window.partitionBy(*partition_cols).orderBy("_block")
        )
        ranked = candidates.withColumn("_below", offset + running_count - count)
        return ranked.filter(reduce(or_, contains_rank.values()))

    shifts = [*reversed(range(FINEST_BLOCK_BITS, bits, BITS_PER_LEVEL)), 0]
    top_blocks = count_by_block(shifts[0]).withColumn(
        "_size", F.sum(count).over(Window.partitionBy(*keys))
    )
    target_blocks = find_target_blocks(top_blocks, keys, F.lit(0))
    for coarse, fine in pairwise(shifts):
        parents = target_blocks.select(
            *keys, F.col("_block").alias("_parent"), count_below, "_size"
        )
        children = count_by_block(fine).withColumn(
            "_parent", F.shiftright("_block", coarse - fine)
        )
        join_keys = [*keys, "_parent"]
        expanded = children.join(
            F.broadcast(parents) if fixed_groups else parents, join_keys
        )
        target_blocks = find_target_blocks(expanded, join_keys, count_below)
    return target_blocks.groupBy(*keys).agg(
        *(
            F.max(F.when(cond, F.col("_block"))).alias(name)
            for name, cond in contains_rank.items()
        )
    )


def exact_quartiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bits: int = 64,
    fixed_groups: bool = False,
) -> DataFrame:
    """Compute ``p25``, ``p50`` and ``p75`` per group as exact decimals, interpolated at p * (n - 1).

    See :func:`order_statistics` for the arguments.
    """

    # The interpolated value at position k / 4 is the mean of the values at ranks k // 4,
    # (k + 1) // 4, (k + 2) // 4 and (k + 3) // 4.
    def get_quartile_ranks(size: Column) -> dict[str, Column]:
        return {
            f"{name}_{step}": F.shiftright((size - 1) * quartile + step, 2)
            for name, quartile in QUARTILES.items()
            for step in range(4)
        }

    def build_interpolation_sql(name: str) -> str:
        terms = (f"CAST({name}_{step} AS decimal(19,0))" for step in range(4))
        return f"({' + '.join(terms)}) / 4 AS {name}"

    rank_values = order_statistics(
        counts, keys, value_col, get_quartile_ranks, bits, fixed_groups
    )
    return rank_values.selectExpr(*keys, *map(build_interpolation_sql, QUARTILES))
