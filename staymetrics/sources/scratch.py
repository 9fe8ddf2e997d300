"""Scratch storage under ``spark.checkpoint.dir`` that survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from staymetrics.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Writes a DataFrame to scratch storage and reads it back.
Store = Callable[[DataFrame], DataFrame]


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a shared scratch directory that is deleted when the application exits."""
    root = _shared_root(spark)
    return FileSystem(spark, root).new_temporary_folder(root, prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates lineage in iterative jobs and avoids recomputing a reused DataFrame.
    Storing it as Parquet also gives the optimizer its actual size and enables column pruning.
    """
    return _round_trip_parquet(df, create_scratch_folder(df.sparkSession, "table"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a scoped ``materialize`` for large intermediate tables, which are deleted on exit.

    Within the context, shuffle files are also deleted as soon as their query finishes. Any result
    needed afterwards must be collected or materialized before the context exits.
    """
    root = _shared_root(spark)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with FileSystem(spark, root).folder_for_block(root, "work") as work_dir:
            yield lambda df: _round_trip_parquet(df, f"{work_dir}/{uuid4().hex}")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_cleanup)


def _round_trip_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="staymetrics-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
