"""Tests for collision-counting nearest neighbour search against brute-force search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from staymetrics.llm import neighbours
from staymetrics.llm.neighbours import find_nearest_neighbours
from staymetrics.operators.frames import create_small_dataframe


def embeddings(spark, rows):
    df = create_small_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    return df.withColumns(
        {name: F.lit(name) for name in ("shard", "width", "score", "rank")}
    )


@pytest.mark.parametrize("spread", [0.05, 0.5, 100])
def test_recall_on_clustered_and_unclustered_vectors(spark, monkeypatch, spread):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 1_500)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 100)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(30, 48)).repeat(100, 0) + rng.normal(
        0, spread, (3_000, 48)
    )
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    results = sorted(
        find_nearest_neighbours(
            embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, 5
        ).collect()
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = {
        query_id: unit_vectors @ unit_vectors[query_id]
        for query_id in range(0, 3_000, 20)
    }
    true_neighbours = {
        query_id: np.argsort(-scores)[1:6] for query_id, scores in similarities.items()
    }
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in similarities for rank in range(1, 6)
    ]
    assert (
        np.mean([row.vec_id in true_neighbours[row.query_id] for row in results])
        >= 0.95
    )
    expected_scores = [similarities[row.query_id][row.vec_id] for row in results]
    assert [row.score for row in results] == pytest.approx(expected_scores, abs=1e-12)


def test_breaks_ties_by_smallest_id_across_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 50)
    embeddings_df = embeddings(spark, [(n, [0.1, 0.2, 0.7]) for n in range(200)])
    result_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id = 1"), embeddings_df, 3
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 2, 3]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [3e200, 4e200]),
        (1, [3e200, 4e200]),
        (2, [-1e-200, 0.0]),
    ]
    rows += [(3, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, 4)]
    embeddings_df = embeddings(spark, rows)
    results = sorted(
        find_nearest_neighbours(
            embeddings_df.filter("vec_id NOT IN (1, 2)"), embeddings_df, 5
        ).collect()
    )
    assert results == [(0, 1, 1, pytest.approx(0.6)), (0, 2, 2, -1.0)]


def test_handles_empty_input(spark):
    empty_df = embeddings(spark, [])
    assert (
        find_nearest_neighbours(embeddings(spark, [(0, [1.0])]), empty_df, 5).count()
        == 0
    )
    assert find_nearest_neighbours(empty_df, empty_df, 5).count() == 0
