"""Backfill a streaming job's table and state by replaying historical data."""

from __future__ import annotations

from collections.abc import Iterable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymetrics.operators.parallel import run_in_parallel
from staymetrics.operators.sizing import small_tasks
from staymetrics.schemas import Table
from staymetrics.sources.files import FileSystem
from staymetrics.sources.tables import read_delivered_tables
from staymetrics.streaming.jobs import StreamSpec
from staymetrics.streaming.runtime import StreamJob

# Sized in rows: a task aggregates its partition of a batch in memory, regardless of compression.
HISTORY_ROWS_PER_PARTITION = 1_000_000

# State size grows with row width, so this many columns count as one row when sizing partitions.
COLUMNS_PER_ROW = 3


def replay(
    spark: SparkSession,
    stream: StreamSpec,
    data_dir: str,
    folder: str,
    deliveries: int = 3,
) -> StreamJob:
    """Publish all rows of the job's input tables to ``<folder>/inbox/<table>`` in random splits.

    After each delivery, the job processes all available data and stops. The returned job can be
    resumed to process files that land in the inboxes later.
    """
    fs = FileSystem(spark, folder)
    history = read_delivered_tables(spark, data_dir, stream.arriving)

    def stage_deliveries(table: Table) -> None:
        split_df = history[table].withColumn(
            "delivery", F.floor(F.rand(seed=0) * deliveries)
        )
        writer = split_df.write.option("maxRecordsPerFile", HISTORY_ROWS_PER_PARTITION)
        writer.partitionBy("delivery").parquet(f"{folder}/pending/{table.name}")

    num_partitions = _state_partitions(spark, history.values())
    with small_tasks(*history.values()):
        run_in_parallel(spark, stage_deliveries, history)
        job = stream.in_folder(spark, folder, data_dir)
        for delivery in range(deliveries):
            for table in history:
                staged_path = f"{folder}/pending/{table.name}/delivery={delivery}"
                if fs.exists(staged_path):
                    fs.publish(
                        staged_path, f"{folder}/inbox/{table.name}/history-{delivery}"
                    )
            job.catch_up(num_partitions)
    return job


def _state_partitions(spark: SparkSession, history: Iterable[DataFrame]) -> int:
    """Choose the number of state partitions from the size of the historical data.

    Each partition adds a commit per batch, so small inputs get at most one partition per core.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    cell_count = sum(df.count() * len(df.columns) for df in history)
    return max(
        min_partitions,
        ceil(cell_count / (COLUMNS_PER_ROW * HISTORY_ROWS_PER_PARTITION)),
    )
