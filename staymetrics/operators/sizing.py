"""Partition sizing that keeps per-task memory independent of table size.

Spark sizes tasks by compressed bytes. Rows of a few ids and dates take about thirty times as much
space in a hash table or a sort, so a default-sized task can need gigabytes of memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from staymetrics.session import temporary_settings
from staymetrics.sources.scratch import materialize

# Target file or shuffle input per task. A Parquet row group is never split.
TASK_BYTES = 8 * 2**20

# Approximate ratio of shuffle size to Parquet size for the same rows.
SHUFFLE_EXPANSION_FACTOR = 2

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@contextmanager
def small_tasks(rows: DataFrame, *other_inputs: DataFrame) -> Iterator[None]:
    """Scale the task count with the input file size for queries run inside this context.

    Session settings that already specify smaller tasks or more partitions are preserved.
    """
    spark = rows.sparkSession
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    limits = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        # Scale the open cost with the task size so small files are still packed together.
        "spark.sql.files.openCostInBytes": TASK_BYTES // 32,
    }
    settings = {
        key: min(parse_bytes(spark.conf.get(key)), limit)
        for key, limit in limits.items()
    }
    shuffle_bytes = SHUFFLE_EXPANSION_FACTOR * sum(
        map(_input_bytes, (rows, *other_inputs))
    )
    settings[_SHUFFLE_PARTITIONS_SETTING] = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)), shuffle_bytes // TASK_BYTES
    )
    with temporary_settings(
        spark, {key: str(value) for key, value in settings.items()}
    ):
        yield


def materialize_in_small_tasks(rows: DataFrame) -> DataFrame:
    """Eagerly materialize the DataFrame to scratch storage under :func:`small_tasks`."""
    with small_tasks(rows):
        return materialize(rows)


def _input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the DataFrame's sources, ignoring those of unknown size."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
    return sum(size for size in sizes if size < default_size)
