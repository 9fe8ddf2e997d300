"""Geospatial listing analytics: comparables, neighbourhood clusters and relisted apartments."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.analytics.listings import get_max_listing_prices
from staymetrics.functions.geometry import (
    grid_cell,
    arc_to_chord,
    has_valid_coordinates,
    to_cartesian,
)
from staymetrics.operators.components import connected_components
from staymetrics.operators.frames import union_by_name
from staymetrics.operators.skew import skew_join
from staymetrics.operators.spatial import nearest_neighbours, sum_weights_within_radius
from staymetrics.sources.scratch import materialize


def nearby_comparables(
    attributes: DataFrame, apartments: DataFrame, k: int = 5, radius_m: int = 1_000
) -> DataFrame:
    """Find each listing's ``k`` nearest neighbours with the same bedroom count, and their prices."""
    points = _get_listing_points(
        attributes.filter(F.col("bedrooms").isNotNull()), "bedrooms"
    )
    listings = materialize(
        points.join(get_max_listing_prices(apartments), "id", "left")
    )
    return nearest_neighbours(listings, "bedrooms", k, radius_m).select(
        "id",
        "place",
        F.col("neighbour.id").alias("comparable_id"),
        "distance_m",
        F.col("neighbour.price").alias("comparable_price"),
    )


def listing_neighbourhoods(
    attributes: DataFrame, radius_m: float = 250, min_neighbours: int = 5
) -> DataFrame:
    """Cluster listings into neighbourhoods with DBSCAN.

    A listing with at least ``min_neighbours`` neighbours, including itself, is ``core``. Adjacent
    core listings form a cluster, labelled with their smallest id. A ``border`` listing is assigned
    to the adjacent cluster with the smallest label, and all other listings are ``isolated``.
    """
    listings = materialize(_get_listing_points(attributes))
    sites = materialize(_group_points_into_blocks(listings, radius_m, min_neighbours))
    neighbour_stats = materialize(
        sum_weights_within_radius(sites, radius_m, "block")
        .groupBy("site")
        .agg(
            F.sum("weight").alias("neighbours"),
            F.collect_list("block").alias("blocks_in_reach"),
        )
        .join(sites, "site")
    )
    is_core = F.col("neighbours") >= min_neighbours
    # Adjacency is symmetric, so edges from core blocks also give each block's core neighbours.
    edges = (
        neighbour_stats.filter(is_core)
        .select(
            F.col("block").alias("node"), F.explode("blocks_in_reach").alias("other")
        )
        .distinct()
    )
    core_blocks = (
        neighbour_stats.filter(is_core).select(F.col("block").alias("other")).distinct()
    )
    components = connected_components(edges.join(core_blocks, "other", "left_semi"))
    cluster_labels = (
        edges.join(components, "node", "left")
        .groupBy(F.col("other").alias("block"))
        .agg(F.min(F.coalesce("component", "node")).alias("neighbourhood_id"))
    )
    points = neighbour_stats.select("point", "block", "neighbours")
    labelled_points = skew_join(points, cluster_labels, "block", "left")
    kind = (
        F.when(is_core, "core")
        .when(F.col("neighbourhood_id").isNotNull(), "border")
        .otherwise("isolated")
    )
    return skew_join(listings, labelled_points, "point").select(
        "id", "neighbours", kind.alias("kind"), "neighbourhood_id"
    )


def _group_points_into_blocks(
    listings: DataFrame, radius_m: float, min_neighbours: int
) -> DataFrame:
    """Group distinct points into blocks that are either entirely core or entirely non-core.

    Each grid cell's diagonal equals the radius, so all listings in a cell are neighbours. A cell
    with at least ``min_neighbours`` listings forms one core block; otherwise each point is its own
    block. Blocks are labelled with their smallest listing id, and the number of blocks within the
    radius of any point is bounded.
    """
    cell = grid_cell(F.col("point"), arc_to_chord(radius_m) / math.sqrt(3))
    sites = listings.groupBy("point").agg(
        F.min("id").alias("site"), F.count("*").alias("weight")
    )
    cells = listings.groupBy(cell.alias("cube")).agg(
        F.when(F.count("*") >= min_neighbours, F.min("id")).alias("block")
    )
    return skew_join(
        sites.withColumn("cube", cell), cells.dropna(), "cube", "left"
    ).select("site", "point", "weight", F.coalesce("block", "site").alias("block"))


def _get_listing_points(attributes: DataFrame, *feature_cols: str) -> DataFrame:
    """Return one ``point`` per listing, from its minimum (latitude, longitude, features) tuple."""
    min_location = F.min(F.struct("latitude", "longitude", *feature_cols)).alias(
        "chosen"
    )
    point = to_cartesian(F.col("latitude"), F.col("longitude"))
    return (
        attributes.filter(has_valid_coordinates())
        .groupBy("id")
        .agg(min_location)
        .select("id", "chosen.*")
        .select("id", point.alias("point"), *feature_cols)
    )


def relisted_apartment_groups(attributes: DataFrame) -> DataFrame:
    """Group listings of the same apartment by transitive matches on address or exact coordinates.

    Each listing is linked only to the smallest id with the same address or coordinates, so the
    edge count is linear in the number of listings that share a match key.
    """
    match_keys = materialize(
        attributes.select(
            F.col("id").alias("node"),
            F.struct(F.lower("cityname"), F.lower("address")).alias("address"),
            F.when(has_valid_coordinates(), F.struct("latitude", "longitude")).alias(
                "position"
            ),
        ).distinct()
    )

    def build_edges(key_col: str) -> DataFrame:
        keyed_nodes = match_keys.filter(F.col(key_col).isNotNull()).select(
            "node", key_col
        )
        shared_keys = (
            keyed_nodes.groupBy(key_col)
            .agg(F.min("node").alias("other"), F.max("node").alias("largest"))
            .filter(F.col("other") < F.col("largest"))
        )
        return skew_join(keyed_nodes, shared_keys, key_col).select("node", "other")

    groups = connected_components(
        union_by_name([build_edges("address"), build_edges("position")])
    )
    return (
        match_keys.select("node")
        .distinct()
        .join(groups, "node", "left")
        .select(
            F.col("node").alias("id"),
            F.coalesce("component", "node").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )
