"""Tests for CSV, database and versioned storage. The database is embedded and needs no server."""

from itertools import product
from pathlib import Path

import pytest
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from staymetrics.schemas import APARTMENTS, BOOKING_FILE_LINES, RAW, USER_VIEWING
from staymetrics.sources import booking_files, versioned
from staymetrics.sources.scratch import CHECKPOINT_SETTING, materialize, workspace
from staymetrics.sources.tables import read_delivered
from staymetrics.sources.versioned import VersionedTable, VersionExpired
from staymetrics.sources.warehouse import FolderWarehouse
from tests.compare import bag
from tests.made_up import listing

BLANKS = "".join(map(chr, range(0x21)))
TRICKY_TEXT = st.none() | st.text('a,"\\\n\r\t \x00#﻿\x85 é🏠', max_size=8)


def test_every_data_line_is_either_parsed_or_quarantined(spark, folder_of, tmp_path):
    lines_df = read_delivered(spark, folder_of("awkward"), BOOKING_FILE_LINES)
    parsed_df = booking_files.read_bookings(lines_df, str(tmp_path))
    quarantined_df = booking_files.read_quarantined_lines(spark, str(tmp_path))
    data_lines_df = lines_df.filter(r"line_no != 1 AND line_text RLIKE r'\S'")
    key_cols = ["file_id", "line_no"]
    assert bag(parsed_df[key_cols]) + bag(quarantined_df[key_cols]) == bag(
        data_lines_df[key_cols]
    )
    problems = {row.problem for row in quarantined_df.collect()}
    assert problems == {"no_header", "stray_quote", "field_count"}


def test_read_returns_only_base_table_and_completed_loads(spark, tmp_path):
    for load_id in (None, "monday", "tuesday"):
        FolderWarehouse(spark, str(tmp_path), load_id).write(
            spark.range(1), RAW, "numbers"
        )
    (tmp_path / RAW / "numbers" / "load_id=tuesday" / "_SUCCESS").unlink()
    assert bag(FolderWarehouse(spark, str(tmp_path)).read(RAW, "numbers")) == {(0,): 2}


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files
    assert all(shared_dir.removeprefix("file:") in file for file in files)


def test_workspace_deletes_its_temp_tables_and_restores_session_config(spark):
    with workspace(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(3).repartition(2))
        result_df = materialize(temp_df)
        files = [Path(file.removeprefix("file:")) for file in temp_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert result_df.count() == 3
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


@pytest.fixture
def totals(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    return VersionedTable(
        spark, str(tmp_path), "key bigint, total bigint", sum_by_key, "key % 4"
    )


def ones(spark, num_keys):
    return spark.range(num_keys).selectExpr("id AS key", "1 AS total")


def test_single_key_batch_merges_and_rewrites_only_its_bucket(
    spark, totals, monkeypatch
):
    def get_buckets(files):
        return [Path(file).parent.name for file in files]

    monkeypatch.setattr(versioned, "PARTS_PER_TIER", 2)
    assert totals.read().count() == 0
    totals.add(ones(spark, 8), "2023-01-08")
    totals.add(ones(spark, 1), "2023-01-15")
    pruned_df = totals.read(keys=ones(spark, 1).select("key"))
    assert [name for name in get_buckets(pruned_df.inputFiles()) if "=" in name] == [
        "_bucket=0"
    ] * 2
    assert bag(pruned_df) == {(0, 2): 1}

    files_before = set(totals.read().inputFiles())
    totals.compact()
    totals.compact()
    assert (
        get_buckets(files_before ^ set(totals.read().inputFiles())) == ["_bucket=0"] * 3
    )
    assert totals.latest()[:2] == (3, "2023-01-15")
    v1_totals = dict.fromkeys(range(8), 1)
    assert (
        dict(totals.read().collect())
        == dict(totals.read(2).collect())
        == v1_totals | {0: 2}
    )
    assert dict(totals.read(1).collect()) == v1_totals


def test_directory_and_commit_counts_stay_bounded_over_100_batches(
    spark, totals, tmp_path
):
    for batch_id in range(100):
        totals.add(ones(spark, 1), str(batch_id))
        totals.compact()
    assert bag(totals.read()) == {(0, 100): 1}
    assert len(list(tmp_path.glob("_commits/0*"))) == versioned.KEPT_VERSIONS
    assert (
        len(list(tmp_path.glob("0*")))
        <= versioned.KEPT_VERSIONS + 2 * versioned.PARTS_PER_TIER
    )
    with pytest.raises(VersionExpired):
        totals.read(1)


def test_new_writer_preserves_existing_files_and_tolerates_invalid_latest_pointer(
    spark, totals, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "PARTS_PER_TIER", 2)
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 1)
    totals.add(ones(spark, 1), "first")
    existing_paths = set(tmp_path.rglob("*"))
    reopened = VersionedTable(
        spark, str(tmp_path), "key bigint, total bigint", bucket_by="key % 4"
    )
    reopened.add(ones(spark, 1), "second")
    reopened.compact()
    assert existing_paths < set(tmp_path.rglob("*"))
    (tmp_path / "_latest").write_text("")
    assert bag(reopened.read()) == {(0, 1): 2}
    with pytest.raises(ValueError, match="cannot be changed"):
        VersionedTable(spark, str(tmp_path), "key bigint").add(
            ones(spark, 1), "other buckets"
        )


def test_failed_write_is_not_committed_and_can_be_retried(spark, totals):
    failing_df = ones(spark, 4).filter("assert_true(key < 3) IS NULL")
    with pytest.raises(PySparkException):
        totals.add(failing_df, "first")
    assert totals.version() == 0
    assert totals.read().count() == 0
    totals.add(ones(spark, 2), "first")
    assert dict(totals.read().collect()) == {0: 1, 1: 1}
