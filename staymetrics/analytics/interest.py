"""Co-view similarity and PageRank over the user-listing view graph."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.operators.frames import top_n_per_group
from staymetrics.operators.skew import SALT_COLUMN, SaltPlan, skew_join
from staymetrics.sources.scratch import materialize

# Accounts that viewed more listings than this are treated as bots or agencies.
MAX_LISTINGS_PER_USER = 200
MIN_SHARED_VIEWERS = 2

DAMPING = 0.85
CHECKPOINT_INTERVAL = 2

# Materialized pairs are highly compressed, so each input split needs multiple partitions.
PARTITIONS_PER_SPLIT = 2


def also_viewed_listings(views: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each listing's ``top_n`` most co-viewed listings, with their cosine similarity.

    Each task keeps at most 201 listings per user before the shuffle, which is enough to detect
    bots. The remaining per-user lists are bounded, so cost scales linearly with the user count.
    """
    baskets = materialize(
        top_n_per_group(
            _get_user_listing_pairs(views),
            ["user_id"],
            ["apartment_id"],
            MAX_LISTINGS_PER_USER + 1,
        )
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("apartment_id")).alias("listings"))
        .filter(F.size("listings") <= MAX_LISTINGS_PER_USER)
        .select("listings")
    )
    remaining_listings = F.slice("listings", F.col("index") + 2, MAX_LISTINGS_PER_USER)
    symmetric_pairs = F.explode(F.create_map("smaller", "larger", "larger", "smaller"))
    coviews = (
        baskets.select("listings", F.posexplode("listings").alias("index", "smaller"))
        .select("smaller", F.explode(remaining_listings).alias("larger"))
        .groupBy("smaller", "larger")
        .agg(F.count("*").alias("shared_viewers"))
        .filter(F.col("shared_viewers") >= MIN_SHARED_VIEWERS)
        .select(symmetric_pairs.alias("apartment_id", "other_id"), "shared_viewers")
    )
    top = top_n_per_group(
        coviews, ["apartment_id"], [F.desc("shared_viewers"), "other_id"], top_n
    )
    viewer_counts = (
        baskets.select(F.explode("listings").alias("listing"))
        .groupBy("listing")
        .count()
    )
    similarity = F.col("shared_viewers") / F.sqrt(
        F.col("own").cast("double") * F.col("others")
    )
    return (
        skew_join(top, viewer_counts.toDF("other_id", "others"), "other_id")
        .join(viewer_counts.toDF("apartment_id", "own"), "apartment_id")
        .withColumn("similarity", similarity)
        .select("apartment_id", "place", "other_id", "shared_viewers", "similarity")
    )


def listing_interest_rank(views: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute PageRank for listings on the bipartite user-listing view graph.

    Scores propagate in two hops, from listings to viewers and back to listings, which avoids
    generating listing pairs. Scores keep a mean of 1 and are divided by the listing count at the
    end.
    """
    pairs = materialize(_get_user_listing_pairs(views))
    scores = pairs.groupBy("apartment_id").agg(
        F.count("*").alias("links"), F.lit(1.0).alias("score")
    )
    with (
        _propagation_step(pairs, "apartment_id", "user_id") as propagate_to_users,
        _propagation_step(pairs, "user_id", "apartment_id") as propagate_to_listings,
    ):
        for iteration in range(1, iterations + 1):
            propagated = propagate_to_listings(propagate_to_users(scores))
            scores = propagated.withColumn(
                "score", 1 - DAMPING + DAMPING * F.col("score")
            )
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
    normalized = F.col("score") / max(scores.count(), 1)
    return scores.select(
        "apartment_id", F.col("links").alias("viewers"), normalized.alias("score")
    )


@contextmanager
def _propagation_step(
    pairs: DataFrame, sender: str, receiver: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that distributes each ``sender`` node's score evenly across its edges.

    The edges are partitioned once and cached, so each iteration shuffles only scores.
    """
    salt_plan = SaltPlan.of(pairs, sender).stored()
    num_partitions = max(pairs.rdd.getNumPartitions(), 1) * PARTITIONS_PER_SPLIT
    salted_edges = (
        salt_plan.deal(pairs).repartition(num_partitions, sender, SALT_COLUMN).persist()
    )

    def propagate(scores: DataFrame) -> DataFrame:
        contributions = salt_plan.copy(
            scores.selectExpr(sender, "score / links AS share")
        )
        return (
            salted_edges.join(contributions.hint("shuffle_hash"), [sender, SALT_COLUMN])
            .groupBy(receiver)
            .agg(F.count("*").alias("links"), F.sum("share").alias("score"))
        )

    try:
        yield propagate
    finally:
        salted_edges.unpersist()


def _get_user_listing_pairs(views: DataFrame) -> DataFrame:
    return views.select("user_id", "apartment_id").distinct()
