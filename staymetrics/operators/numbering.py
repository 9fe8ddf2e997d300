"""Consecutive numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymetrics.sources.scratch import materialize

# monotonically_increasing_id uses this many low bits for the row index, below the partition id.
_ROW_BITS = 33

_RUN_LENGTH = 10_000


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive 1-based row numbers in the given sort order.

    Each sorted partition numbers its own rows; only partition sizes are collected to the driver.
    """
    sorted_df = materialize(
        rows.orderBy(*order_by).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    local_index = F.col(name).bitwiseAND(2**_ROW_BITS - 1)
    return sorted_df.withColumn(name, F.lit(list(offsets))[partition_id] + local_index)


def count_up_to(rows: DataFrame, last: Column, name: str) -> DataFrame:
    """Explode each row into the numbers 1 to ``last`` (positive), in chunks spread across tasks."""
    chunk_starts = F.explode(F.sequence(F.lit(1), last, F.lit(_RUN_LENGTH)))
    chunks = rows.withColumn(name, chunk_starts).repartition(*rows.columns, name)
    chunk_values = F.sequence(F.col(name), F.least(F.col(name) + _RUN_LENGTH - 1, last))
    return chunks.withColumn(name, F.explode(chunk_values))
