"""Deterministically shuffle rows into shards, computing each row's position from its index.

A Feistel network permutes ``[0, side * side)``, the smallest square range covering all row indices.
An out-of-range result is permuted again until it is a valid index (cycle walking).
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymetrics.operators.numbering import number_rows

FEISTEL_STEPS = 8


def assign_shards(
    df: DataFrame,
    num_shards: int,
    order_by: Sequence[Column | str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's consecutive 0-based position in its shard.

    Rows are numbered by ``order_by``, nulls first, so the result depends on the data and seed but
    not on partitioning. Tied and duplicate rows get distinct positions in unspecified order. Shard
    row counts differ by at most one, regardless of the data.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    # Temporarily use ``slot`` as a salt to spread large groups of tied rows across tasks.
    salted = df.drop("shard", "slot").withColumn("slot", F.spark_partition_id())
    numbered = number_rows(salted, [*order_by, "slot"], "slot")
    permuted = numbered.withColumn(
        "slot", permute_index(F.col("slot") - 1, numbered.count(), seed)
    )
    return permuted.selectExpr(
        "* EXCEPT (slot)",
        f"int(slot % {num_shards}) AS shard",
        f"slot div {num_shards} AS slot",
    )


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write a new Parquet directory partitioned by shard, where file name order follows slot order."""
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def permute_index(
    index: Column, count: int, seed: int = 0, inverse: bool = False
) -> Column:
    """Map a row index in ``[0, count)`` to its shuffled position, ``slot * num_shards + shard``.

    With ``inverse``, map a shuffled position back to its row index.
    """
    side = isqrt(max(count, 1) - 1) + 1
    rounds = list(range(FEISTEL_STEPS))

    def apply_feistel_round(value: Column, round_index: Column) -> Column:
        high = F.call_function("div", value, F.lit(side))
        low = value % side
        mask = F.pmod(
            F.xxhash64(F.lit(seed), round_index, high if inverse else low), F.lit(side)
        )
        if inverse:
            return F.pmod(low - mask, F.lit(side)) * side + high
        return low * side + (high + mask) % side

    def permute_if_out_of_range(value: Column, _: Column) -> Column:
        return F.when(value < count, value).otherwise(permute(value))

    def permute(value: Column) -> Column:
        return F.aggregate(
            F.lit(rounds[::-1] if inverse else rounds), value, apply_feistel_round
        )

    def cycle_walk(value: Column) -> Column:
        # Each of the few out-of-range values is visited at most once, which bounds the iterations.
        iterations = F.array_repeat(value, side * side - count)
        return F.when(value < count, value).otherwise(
            F.aggregate(iterations, value, permute_if_out_of_range)
        )

    return F.transform(F.array(permute(index.cast("bigint"))), cycle_walk)[0]
