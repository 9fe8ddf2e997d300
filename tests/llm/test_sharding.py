"""Tests for the Feistel permutation and for balanced, contiguous, deterministic sharding."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staymetrics.llm.sharding import assign_shards, permute_index, write_shards
from tests.compare import bag
from tests.llm.corpora import documents, edge_case_rows
from tests.plans import get_physical_plan


@pytest.mark.parametrize("count", [1, 2, 5, 16, 17, 10_001])
def test_permute_index_is_an_invertible_permutation(spark, count):
    permuted_df = spark.range(count).withColumn(
        "place", permute_index(F.col("id"), count, 7)
    )
    rows = permuted_df.withColumn(
        "back", permute_index(F.col("place"), count, 7, inverse=True)
    ).collect()
    assert sorted(row.place for row in rows) == list(range(count))
    assert all(row.back == row.id for row in rows)


def test_permute_index_supports_very_large_row_counts(spark):
    count = 10**11 + 3
    permuted_df = spark.range(count - 500, count).withColumn(
        "place", permute_index(F.col("id"), count)
    )
    restored_index = permute_index(F.col("place"), count, inverse=True)
    assert (
        permuted_df.filter(
            (restored_index == F.col("id")) & F.col("place").between(0, count - 1)
        ).count()
        == 500
    )


def test_permutations_are_uncorrelated_with_input_order_and_across_seeds(spark):
    permuted_cols = (permute_index(F.col("id"), 5_000, seed) for seed in (0, 1))
    columns = np.array(spark.range(5_000).select("id", *permuted_cols).collect()).T
    assert np.abs(np.corrcoef(columns) - np.eye(3)).max() < 0.05


def test_assigns_unique_shard_slots_to_edge_case_rows(spark):
    docs = documents(spark, edge_case_rows() + [(7, "again")] * 30)
    sharded_df = assign_shards(
        docs.withColumns({"shard": F.lit("old"), "slot": F.lit(0.5)}), 4
    )
    assert bag(sharded_df.drop("shard", "slot")) == bag(docs)
    assert bag(sharded_df.select("slot", "shard")) == Counter(
        divmod(n, 4) for n in range(45)
    )
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "Arrow" not in get_physical_plan(sharded_df)


def test_written_order_is_independent_of_input_order_and_partitioning(spark, tmp_path):
    rows = [(3 * n, str(n)) for n in range(200)]
    write_shards(assign_shards(documents(spark, rows), 3), f"{tmp_path}/shards")
    resharded_df = assign_shards(
        documents(spark, rows[::-1]).repartition(7), 3
    ).orderBy("shard", "slot")
    files = sorted(tmp_path.glob("shards/*/*.parquet"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert written_ids == [row.doc_id for row in resharded_df.collect()]


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
