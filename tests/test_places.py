"""Tests comparing neighbour searches with brute-force results on spatially skewed listings."""

from collections import Counter

import numpy as np
import pytest

from staymetrics.analytics import places
from staymetrics.operators import spatial
from staymetrics.operators.frames import create_small_dataframe
from staymetrics.schemas import APARTMENT_ATTRIBUTES, APARTMENTS
from tests.made_up import attributes, curated

# Latitude, longitude, standard deviation of each in degrees, and number of listings.
CLUSTERS = [
    (48.0, 11.0, 0.012, 0.018, 500),
    (48.0, 11.0, 0.0008, 0.0012, 900),
    (48.0022, 11.0, 0.00004, 0.00004, 400),
    (48.001, 11.001, 0.000001, 0.000001, 150),
    (48.01, 11.01, 0, 0, 300),
    (-17.0, 180.0, 0.003, 0.003, 120),
    (89.998, 0.0, 0.002, 200, 120),
]


@pytest.fixture(scope="module")
def world(spark):
    """Return curated listings and a great-circle distance matrix indexed by listing id."""
    rng = np.random.default_rng(0)
    coordinates = np.vstack([rng.normal(c[:2], c[2:4], (c[4], 2)) for c in CLUSTERS])
    rng.shuffle(coordinates)
    latitudes = np.minimum(coordinates[:, 0], 90).round(8)
    longitudes = ((coordinates[:, 1] + 180) % 360 - 180).round(8)
    rows = [
        attributes(
            n, latitude=f"{lat:.8f}", longitude=f"{lon:.8f}", bedrooms=str(n % 2)
        )
        for n, (lat, lon) in enumerate(zip(latitudes, longitudes))
    ]
    lat = np.radians(latitudes)[:, None]
    lon = np.radians(longitudes)[:, None]
    haversine = np.sin((lat - lat.T) / 2) ** 2
    haversine += np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    return curated(spark, APARTMENT_ATTRIBUTES, rows), 2 * 6_371_000 * np.arcsin(
        haversine**0.5
    )


def test_comparables_are_ranked_by_rounded_distance_then_id(spark, world):
    listings_df, distances = world
    expected = []
    for listing_id, row in enumerate(np.floor(distances + 0.5).astype(int)):
        order = np.argsort(row, kind="stable")
        candidates = order[
            (order != listing_id)
            & (order % 2 == listing_id % 2)
            & (row[order] <= 1_000)
        ]
        expected += [
            (listing_id, i + 1, other_id, row[other_id], None)
            for i, other_id in enumerate(candidates[:5])
        ]
    actual_df = places.nearby_comparables(listings_df, curated(spark, APARTMENTS, []))
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_candidate_pairs_scale_near_linearly_in_dense_cluster(spark, monkeypatch):
    original_join = spatial._meetings
    pair_counts = Counter()

    def spy_join(probes_df, heads_df):
        pair_counts[size] += original_join(probes_df, heads_df).count()
        return original_join(probes_df, heads_df)

    monkeypatch.setattr(spatial, "_meetings", spy_join)
    for size in (2_000, 4_000):
        points = np.random.default_rng(size).uniform(0, 2, (size, 2))
        rows = [(n, 1, {"x": x, "y": y, "z": 0.0}) for n, (x, y) in enumerate(points)]
        schema = "id bigint, kind int, point struct<x: double, y: double, z: double>"
        actual_df = spatial.nearest_neighbours(
            create_small_dataframe(spark, rows, schema), "kind", 5, 1_000
        )
        distances = np.floor(np.linalg.norm(points[:, None] - points, axis=2) + 0.5)
        np.fill_diagonal(distances, np.inf)
        nearest = np.argsort(distances, axis=1, kind="stable")[:, :5]
        assert [
            row.neighbour.id for row in sorted(actual_df.collect())
        ] == nearest.ravel().tolist()
    assert pair_counts[4_000] < 2.5 * pair_counts[2_000]


def test_neighbourhoods_match_reference_dbscan(world):
    listings_df, distances = world
    adjacency = distances <= 250
    is_core = adjacency.sum(axis=1) >= 5
    noise_label = len(adjacency)
    labels, prev_labels = np.arange(noise_label), None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(adjacency & is_core, labels, noise_label).min(axis=1),
            labels,
        )
    point_types = np.select(
        [is_core, labels < noise_label], ["core", "border"], "isolated"
    )
    expected = [
        (n, adjacency[n].sum(), point_types[n], label if label < noise_label else None)
        for n, label in enumerate(labels)
    ]
    assert set(point_types) == {"core", "border", "isolated"}
    assert (
        sorted(map(tuple, places.listing_neighbourhoods(listings_df).collect()))
        == expected
    )
