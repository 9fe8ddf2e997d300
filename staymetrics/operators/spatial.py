"""Exact nearest-neighbour and radius searches on grids that adapt to point density.

Both searches operate on *sites*: distinct points that represent all items at the same location. A
fixed grid would compare all sites in a dense cell pairwise in a single task.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staymetrics.functions.geometry import (
    AXES,
    chord_to_arc,
    grid_cell,
    chord_distance,
    arc_to_chord,
    length,
    build_axis_struct,
)
from staymetrics.operators.frames import union_by_name, top_n_per_group
from staymetrics.operators.skew import skew_join
from staymetrics.sources.scratch import materialize

# Boxes with more sites are split into cubes a quarter as wide, until they are under a millimetre.
MAX_LEAF_SITES = 96
SPLIT_FACTOR = 4
MIN_SIDE_M = 0.001

# Number of sites per cube that the nearest-neighbour search checks before subdividing the rest.
CANDIDATE_SITES_PER_CUBE = 64


def nearest_neighbours(
    items: DataFrame, group_col: str, places: int, radius_m: int
) -> DataFrame:
    """Find up to ``places`` nearest neighbours of each item, within its group and the radius.

    ``items`` has a unique ``id``, a ``point`` and the group column. Distances are rounded to whole
    metres and ties are broken by smallest id. The result has ``id``, ``place``, ``distance_m`` and
    ``neighbour``, a struct of the neighbour's id and remaining columns.
    """
    k = places + 1
    extra_cols = [
        name for name in items.columns if name not in ("id", group_col, "point")
    ]
    site_keys = [group_col, "point"]
    # Ties are broken by smallest id, so only the first k items of a site can be neighbours.
    sites = materialize(
        top_n_per_group(items, site_keys, ["id"], k)
        .groupBy(*site_keys)
        .agg(
            F.min("id").alias("site"),
            F.collect_list(F.struct("id", *extra_cols)).alias("items"),
        )
    )
    nearest = (
        _nearest_items(sites, group_col, k, radius_m)
        .groupBy("site")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_m", "neighbour"))).alias(
                "nearest"
            )
        )
        .join(sites.select("site", *site_keys), "site")
    )
    neighbours = F.filter(
        "nearest", lambda candidate: candidate["neighbour"]["id"] != F.col("id")
    )
    return (
        skew_join(items.select("id", *site_keys), nearest, site_keys)
        .select(
            "id", F.posexplode(F.slice(neighbours, 1, places)).alias("index", "near")
        )
        .select("id", (F.col("index") + 1).alias("place"), "near.*")
    )


def _nearest_items(
    sites: DataFrame, group_col: str, k: int, radius_m: int
) -> DataFrame:
    """Find the ``k`` nearest items for each site.

    A site is compared with only the first few sites, by id, of each cube in its search radius. The
    rest are subdivided into smaller cubes, each searched only if its minimum distance and minimum
    id could improve on the current k-th result. In dense areas this prunes almost all of them.
    """
    num_levels = math.ceil(math.log2(radius_m + 1))
    point = F.col("point")
    target = F.col("target")
    side = 2 * _cube_side()
    search_radii = _compute_search_radius(sites, group_col, k, num_levels, radius_m)
    probes = _with_cube_key(
        _explode_neighbour_cells(search_radii, point, point, F.col("reach"), side),
        group_col,
    )
    site_cells = _explode_levels(sites, num_levels + 1).withColumn(
        "cell", grid_cell(point, side)
    )
    targets = _with_cube_key(site_cells, group_col).withColumnsRenamed(
        {"site": "first_id", "point": "target"}
    )
    previous_results: list[DataFrame] = []
    for depth in count(1):
        probes = materialize(probes.select("site", "point", "reach", "cube"))
        candidates = materialize(
            top_n_per_group(targets, ["cube"], ["first_id"], CANDIDATE_SITES_PER_CUBE)
        )
        matches = union_by_name(
            [
                *previous_results,
                _filter_within_radius(_meetings(probes, candidates), radius_m),
            ]
        )
        top_k = materialize(
            top_n_per_group(matches, ["site"], ["distance_m", "neighbour.id"], k)
        )

        full_cubes = candidates.filter(
            F.col("place") == CANDIDATE_SITES_PER_CUBE
        ).selectExpr("cube", "first_id AS last_met")
        cubes_to_split = materialize(
            full_cubes.join(probes.select("cube").distinct(), "cube")
        )
        if cubes_to_split.isEmpty():
            return top_k
        cell = grid_cell(target, side / SPLIT_FACTOR**depth)
        targets = materialize(
            skew_join(targets, cubes_to_split, "cube")
            .filter("first_id > last_met")
            .withColumn("parent", F.col("cube"))
            .withColumn(
                "cube",
                F.concat_ws(
                    ",", "parent", *(cell[axis] % SPLIT_FACTOR for axis in AXES)
                ),
            )
            .drop("last_met")
        )
        probes = _refine_probes(probes, targets, top_k.filter(F.col("place") == k))
        previous_results = [top_k]


def _meetings(probes: DataFrame, heads: DataFrame) -> DataFrame:
    return skew_join(probes, heads.select("cube", "target", "items"), "cube")


def _filter_within_radius(candidate_pairs: DataFrame, radius_m: int) -> DataFrame:
    chord = chord_distance(F.col("point"), F.col("target"))
    return (
        candidate_pairs.filter(chord <= F.col("reach"))
        .withColumn("distance_m", _chord_to_rounded_metres(chord))
        .filter(F.col("distance_m") <= radius_m)
        .select("site", "distance_m", F.explode("items").alias("neighbour"))
    )


def _refine_probes(
    probes: DataFrame, targets: DataFrame, kth_nearest: DataFrame
) -> DataFrame:
    """Expand each probe to the child cubes that could improve on its current k-th nearest item."""
    point, target = F.col("point"), F.col("target")
    children = targets.groupBy("parent", "cube").agg(
        build_axis_struct(lambda axis: F.min(target[axis])).alias("low"),
        build_axis_struct(lambda axis: F.max(target[axis])).alias("high"),
        F.min("first_id").alias("id"),
    )
    upper_bounds = kth_nearest.select(
        "site", F.struct("distance_m", "neighbour.id").alias("to_beat")
    )
    min_distance = _min_box_distance(point, point, F.col("low"), F.col("high"))
    lower_bound = F.struct(
        _chord_to_rounded_metres(min_distance).alias("distance_m"), "id"
    )
    return (
        skew_join(probes.withColumnRenamed("cube", "parent"), children, "parent")
        .filter(min_distance <= F.col("reach"))
        .join(upper_bounds, "site", "left")
        .filter(F.col("to_beat").isNull() | (lower_bound < F.col("to_beat")))
    )


def _chord_to_rounded_metres(chord: Column) -> Column:
    return F.floor(chord_to_arc(chord) + 0.5).cast("int")


def _compute_search_radius(
    sites: DataFrame, group_col: str, k: int, num_levels: int, radius_m: int
) -> DataFrame:
    """Compute the search radius and grid level for each site.

    Cubes have a side of 2^level metres. The smallest enclosing cube with at least ``k`` items
    bounds the distance from a site to its nearest items.
    """
    point, side = F.col("point"), _cube_side()
    site_cells = _explode_levels(sites, num_levels).select(
        "site",
        group_col,
        "level",
        grid_cell(point, side).alias("cell"),
        F.size("items").alias("held"),
    )
    min_levels = (
        top_n_per_group(_with_cube_key(site_cells, group_col), ["cube"], ["held"], k)
        .withColumn("in_cube", F.sum("held").over(Window.partitionBy("cube")))
        .filter(F.col("in_cube") < k)
        .groupBy("site")
        .agg((F.max("level") + 1).alias("level"))
    )
    site_levels = (
        sites.drop("items").join(min_levels, "site", "left").fillna(0, "level")
    )
    far_corner_distance = length(
        lambda axis: side / 2 + F.abs(F.pmod(point[axis], side) - side / 2)
    )
    bound = F.least(
        F.when(F.col("level") < num_levels, far_corner_distance), F.lit(radius_m)
    )
    # Add one metre to include items that tie after rounding to whole metres.
    return site_levels.withColumn("reach", bound + 1)


def _explode_levels(sites: DataFrame, num_levels: int) -> DataFrame:
    return sites.withColumn("level", F.explode(F.lit(list(range(num_levels)))))


def _cube_side() -> Column:
    return F.expr("shiftleft(1, level)")


def _with_cube_key(rows: DataFrame, group_col: str) -> DataFrame:
    """Encode cell, level and group as a string, which sorts and shuffles much faster than a struct."""
    cube_key = F.concat_ws(",", *(f"cell.{axis}" for axis in AXES), "level", group_col)
    return rows.withColumn("cube", cube_key).drop("cell", group_col)


def _explode_neighbour_cells(
    rows: DataFrame,
    low: Column,
    high: Column,
    reach: Column | float,
    side: Column | float,
) -> DataFrame:
    """Emit a row per ``cell`` intersecting the box from ``low`` to ``high``, padded by ``reach``."""
    for axis in AXES:
        first = F.floor((low[axis] - reach) / side)
        last = F.floor((high[axis] + reach) / side)
        rows = rows.withColumn(axis, F.explode(F.sequence(first, last)))
    return rows.withColumn("cell", F.struct(*AXES)).drop(*AXES)


def sum_weights_within_radius(sites: DataFrame, radius_m: float, by: str) -> DataFrame:
    """Sum the ``weight`` of all sites within the radius of each ``site``, per value of ``by``.

    ``sites`` has the columns ``site``, ``point``, ``weight`` and ``by``; a site's own weight is
    included. This dual-tree algorithm compares pairs of boxes instead of pairs of sites (Gray and
    Moore, "N-body problems in statistical learning", 2000). Pairs entirely within the radius are
    aggregated in bulk, pairs outside it are pruned, and dense boxes that straddle the boundary are
    split. Individual sites are compared only between leaf boxes on the boundary.
    """
    chord_radius = arc_to_chord(radius_m)
    members, pairs = _build_box_pairs(sites, chord_radius)
    query_sites = members.select(F.col("box").alias("own"), "site", "point")
    target_sites = members.select(
        F.col("box").alias("other"), F.col("point").alias("target"), by, "weight"
    )
    total_weight = F.sum("weight").alias("weight")
    box_totals = (
        pairs.filter("whole")
        .join(target_sites.groupBy("other", by).agg(total_weight), "other")
        .groupBy("own", by)
        .agg(total_weight)
    )
    point = F.col("point")
    # Each boundary pair expands to thousands of comparisons, so don't size partitions by bytes.
    num_partitions = int(sites.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    boundary_matches = (
        pairs.filter(~F.col("whole"))
        .repartition(num_partitions, "own")
        .join(query_sites, "own")
        .filter(
            _min_box_distance(point, point, F.col("low"), F.col("high")) <= chord_radius
        )
        .join(target_sites, "other")
        .filter(chord_distance(point, F.col("target")) <= chord_radius)
    )
    matches = (skew_join(query_sites, box_totals, "own"), boundary_matches)
    return (
        union_by_name(df.select("site", by, "weight") for df in matches)
        .groupBy("site", by)
        .agg(total_weight)
    )


def _build_box_pairs(sites: DataFrame, reach: float) -> tuple[DataFrame, DataFrame]:
    """Return box memberships, and box pairs covering each site pair within ``reach`` exactly once."""
    query, target = F.col("own"), F.col("other")
    in_range = (
        _min_box_distance(query["low"], query["high"], target["low"], target["high"])
        <= reach
    )
    # Swapping the corners gives the maximum distance between the two boxes.
    fully_in_range = (
        _min_box_distance(query["high"], query["low"], target["high"], target["low"])
        <= reach
    )
    is_resolved = F.col("whole") | (query["is_leaf"] & target["is_leaf"])

    members = [_assign_boxes(sites.withColumn("parent", F.lit(0)), reach, 0)]
    boxes = _compute_bounding_boxes(members[0], reach)
    bbox = F.col("outline")
    pairs = (
        _explode_neighbour_cells(
            boxes.select(bbox.alias("own")), query["low"], query["high"], reach, reach
        )
        .join(boxes.select("outline.box.cell", bbox.alias("other")), "cell")
        .drop("cell")
    )
    resolved_pairs = []
    for depth in count(1):
        classified_pairs = materialize(
            pairs.filter(in_range).withColumn("whole", fully_in_range)
        )
        resolved_pairs.append(classified_pairs.filter(is_resolved))
        pairs = classified_pairs.filter(~is_resolved).select("own", "other")
        if pairs.isEmpty():
            break
        side = reach / SPLIT_FACTOR**depth
        dense_boxes = pairs.filter(~query["is_leaf"]).select("own.box").distinct()
        dense_sites = skew_join(members[-1], dense_boxes, "box", "left_semi")
        dense_sites = dense_sites.withColumn("parent", F.col("box"))
        members.append(materialize(_assign_boxes(dense_sites, side, depth)))
        boxes = materialize(_compute_bounding_boxes(members[-1], side))
        pairs = _expand_to_children(
            _expand_to_children(pairs, "own", boxes), "other", boxes
        )

    return union_by_name(df.drop("parent") for df in members), union_by_name(
        resolved_pairs
    ).select(
        query["box"].alias("own"),
        target["box"].alias("other"),
        "other.low",
        "other.high",
        "whole",
    )


def _assign_boxes(sites: DataFrame, side: float, depth: int) -> DataFrame:
    cell = grid_cell(F.col("point"), side)
    return sites.withColumn(
        "box", F.struct(F.lit(depth).alias("depth"), cell.alias("cell"))
    )


def _compute_bounding_boxes(members: DataFrame, side: float) -> DataFrame:
    """Return each box with its parent, the minimum bounding box of its sites and a leaf flag."""
    point = F.col("point")
    bbox = F.struct(
        "box",
        build_axis_struct(lambda axis: F.min(point[axis])).alias("low"),
        build_axis_struct(lambda axis: F.max(point[axis])).alias("high"),
        ((F.count("*") <= MAX_LEAF_SITES) | F.lit(side < MIN_SIDE_M)).alias("is_leaf"),
    )
    return members.groupBy("parent", "box").agg(bbox.alias("outline")).drop("box")


def _expand_to_children(pairs: DataFrame, end: str, children: DataFrame) -> DataFrame:
    """Replace the box in each pair's ``end`` column with its children, if it has any."""
    joined = pairs.join(children, F.col(f"{end}.box") == F.col("parent"), "left")
    return joined.withColumn(end, F.coalesce("outline", end)).select("own", "other")


def _min_box_distance(
    low: Column, high: Column, other_low: Column, other_high: Column
) -> Column:
    """Return the minimum distance between two bounding boxes."""

    def axis_distance(axis: str) -> Column:
        return F.greatest(
            other_low[axis] - high[axis], low[axis] - other_high[axis], F.lit(0.0)
        )

    return length(axis_distance)
