"""Tests comparing the shared operators with simple single-machine reference implementations."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from staymetrics.operators import skew
from staymetrics.operators.components import connected_components
from staymetrics.operators.frames import create_small_dataframe
from staymetrics.operators.numbering import count_up_to, number_rows
from staymetrics.operators.quantiles import (
    exact_quartiles,
    order_statistics,
    count_distinct_rows,
)
from staymetrics.operators.skew import (
    SALT_COLUMN,
    SaltPlan,
    add_window_measures,
    skew_join,
)
from staymetrics.sources.scratch import materialize
from tests.compare import bag
from tests.plans import get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows are identical and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END"
    return spark.range(30_000, numPartitions=16).selectExpr(
        f"{key_expr} AS key", "id % 3 AS value"
    )


def test_salting_splits_only_hot_keys_and_limits_bucket_size(skewed):
    bucket_sizes = (
        SaltPlan.of(skewed, "key")
        .deal(skewed)
        .groupBy("key", SALT_COLUMN)
        .count()
        .collect()
    )
    assert max(row["count"] for row in bucket_sizes) < 5_000
    assert {row.key for row in bucket_sizes if row[SALT_COLUMN] > 0} == {7, None}


def test_hot_key_count_is_capped(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 4)
    hot_keys = SaltPlan.of(
        spark.range(100_000).selectExpr("id % 10 AS key"), "key"
    ).hot.collect()
    assert len(hot_keys) == 4
    assert sum(num_buckets for _, num_buckets in hot_keys) <= 2 * 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_limit", [-1, 10**6])
def test_skew_join_matches_regular_join(spark, settings, skewed, how, broadcast_limit):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows = [(7, "a"), (7, "b"), (4, "c"), (None, "d"), (-1, "e")]
    lookup_df = create_small_dataframe(spark, rows, "key bigint, name string")
    assert bag(skew_join(skewed, lookup_df, "key", how)) == bag(
        skewed.join(lookup_df, "key", how)
    )


def test_skew_join_broadcasts_lookup_only_within_threshold(spark, skewed):
    def get_join_plan(num_rows):
        return get_physical_plan(
            skew_join(skewed, spark.range(num_rows).toDF("key"), "key", "left")
        )

    assert "hashpartitioning" not in get_join_plan(1_000)
    assert SALT_COLUMN in get_join_plan(10**9)


def test_skew_join_does_not_force_broadcast_of_highly_compressed_lookup(spark, skewed):
    compressed_df = materialize(spark.range(2_000_000).selectExpr("1L AS key"))
    assert SALT_COLUMN in get_physical_plan(
        skew_join(skewed, compressed_df, "key", "left")
    )


def test_skew_join_rejects_full_join_and_mismatched_key_types(spark, skewed):
    with pytest.raises(ValueError, match="unmatched rows"):
        skew_join(skewed, skewed, "key", "full")
    with pytest.raises(TypeError, match="bigint"):
        skew_join(skewed, create_small_dataframe(spark, [(7,)], "key int"), "key")


@pytest.mark.parametrize("days_back", [None, 0, 3])
def test_window_measures_are_consistent_across_salt_buckets(spark, days_back):
    def make_date(offset):
        return date(2021, 1, 1) + timedelta(days=offset)

    rows = [(n % 50 == 0, make_date(n % 20)) for n in range(9_000)] + [(True, None)]
    amounts = [
        (key, make_date(n), 2**n) for key in (True, False) for n in (2, 3, 9, 15)
    ]
    df = create_small_dataframe(spark, rows, "key boolean, day date").withColumn(
        "row", F.rand(0)
    )
    daily_df = create_small_dataframe(
        spark, amounts, "key boolean, day date, amount bigint"
    )

    def build_measures(window):
        return {"total": F.sum("amount").over(window)}

    def compute_total(key, as_of):
        ages = [
            ((as_of - day).days, amount)
            for k, day, amount in amounts
            if as_of and k == key
        ]
        lookback_days = 99 if days_back is None else days_back
        return sum(amount for age, amount in ages if 0 <= age <= lookback_days) or None

    actual_df = add_window_measures(
        df, daily_df, SaltPlan.of(df, "key"), "day", build_measures, days_back
    )
    assert bag(actual_df.drop("row")) == Counter(
        (*row, compute_total(*row)) for row in rows
    )


@pytest.mark.parametrize("fixed_groups", [False, True])
def test_quartiles_are_exact_across_group_sizes_and_value_ranges(spark, fixed_groups):
    rng = random.Random(0)
    groups = {
        "one": [5],
        "two": [-3, 8],
        "equal": [4] * 50,
        "dense": [rng.randint(-20, 20) for _ in range(502)],
        "across blocks": [rng.randint(-(10**6), 10**6) for _ in range(503)],
        "across levels": [rng.randint(-(2**45), 2**45) for _ in range(504)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    counts_df = count_distinct_rows(
        create_small_dataframe(spark, rows, "name string, value bigint")
    )
    actual_df = exact_quartiles(counts_df, ["name"], "value", fixed_groups=fixed_groups)
    assert {
        name: list(map(float, quartiles)) for name, *quartiles in actual_df.collect()
    } == {
        name: list(np.quantile(values, [0.25, 0.5, 0.75]))
        for name, values in groups.items()
    }


def test_order_statistics_handle_bigint_min_and_max(spark):
    values = [-(2**63), -1, 0, 2**63 - 1]
    df = create_small_dataframe(
        spark, [(1, value) for value in values], "key int, value bigint"
    )
    actual_df = order_statistics(
        count_distinct_rows(df),
        ["key"],
        "value",
        lambda n: {"low": n * 0, "high": n - 1},
    )
    assert bag(actual_df) == {(1, values[0], values[-1]): 1}


def test_connected_components_span_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    chain = [(n, n + 1) for n in range(-100, 100)]
    star = [(2**40, n) for n in range(1_000, 1_300)]
    degenerate = [(5_000, 5_001), (5_001, 5_000), (5_000, 5_001), (9_000, 9_000)]
    edges_df = create_small_dataframe(
        spark, chain + star + degenerate, "node bigint, other bigint"
    )
    expected = [(n, -100, 201) for n in range(-100, 101)]
    expected += [(n, 1_000, 301) for n in [*range(1_000, 1_300), 2**40]]
    expected += [(5_000, 5_000, 2), (5_001, 5_000, 2)]
    assert bag(connected_components(edges_df)) == Counter(expected)


def test_rows_are_numbered_consecutively_across_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = number_rows(spark.range(500), [F.desc("id")], "number")
    assert dict(numbered_df.collect()) == {n: 500 - n for n in range(500)}


def test_count_up_to_generates_each_number_once(spark):
    upper_bounds = [1, 10_000, 20_001]
    df = create_small_dataframe(
        spark, [(bound,) for bound in upper_bounds], "last bigint"
    )
    expected = Counter((bound, n + 1) for bound in upper_bounds for n in range(bound))
    assert bag(count_up_to(df, F.col("last"), "number")) == expected
