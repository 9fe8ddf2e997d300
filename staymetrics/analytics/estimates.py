"""Approximate aggregations over large tables using fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.analytics.listings import with_city
from staymetrics.analytics.viewing import get_view_events
from staymetrics.functions.dates import month_start

# 2^14 registers give HyperLogLog a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def booking_price_quartiles(bookings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Estimate booking price quartiles per city, grouping unknown listings under a null city."""
    prices = bookings.filter(F.col("total_price").isNotNull()).select(
        "apartment_id", "total_price"
    )
    quartiles = F.percentile_approx("total_price", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        with_city(prices, attributes, "left")
        .groupBy("cityname")
        .agg(
            F.count("*").alias("booking_count"),
            *(quartiles[i].alias(name) for i, name in enumerate(["p25", "p50", "p75"])),
        )
    )


def unique_viewers(views: DataFrame, attributes: DataFrame) -> DataFrame:
    """Estimate distinct viewers by city and month, by city, by month and overall.

    Only the finest grain scans the views; coarser grains merge its sketches.
    """
    sketches = (
        with_city(get_view_events(views), attributes, "inner")
        .groupBy("cityname", month_start("day").alias("month_start"))
        .agg(
            F.count("*").alias("views"),
            F.hll_sketch_agg("user_id", HLL_REGISTER_BITS).alias("viewers"),
        )
    )
    grain = F.lit(["city_month", "city", "month", "total"])[F.grouping_id().cast("int")]
    return (
        sketches.cube("cityname", "month_start")
        .agg(
            grain.alias("grain"),
            F.sum("views").alias("view_count"),
            F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("viewer_estimate"),
        )
        .select("grain", "cityname", "month_start", "view_count", "viewer_estimate")
    )


def heavy_hitters(views: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Find listings and users that account for at least ``1 / inverse_support`` of all view rows.

    Map-side partial aggregation counts ids before the shuffle, which is as fast here as a
    frequent-items sketch and makes ``view_estimate`` exact.
    """
    entity_ids = F.create_map(
        F.lit("listing"), "apartment_id", F.lit("user"), "user_id"
    )
    total_views = F.lit(views.count()).cast("bigint")
    return (
        views.select(F.explode(entity_ids).alias("kind", "entity_id"))
        .filter(F.col("entity_id").isNotNull())
        .groupBy("kind", "entity_id")
        .agg(F.count("*").alias("view_estimate"), total_views.alias("total_views"))
        .filter(F.col("view_estimate") * inverse_support >= total_views)
    )
