"""Recommend listings based on each user's affinity to listing clusters.

Listings visited by the same users, such as those in one town, form a cluster. A listing's score is
the probability of reaching it by sampling a cluster from the user's history and then a listing
from that cluster's history. Every step uses the full history and scales linearly with it.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staymetrics.analytics.guests import filter_dated_bookings
from staymetrics.analytics.viewing import get_view_events
from staymetrics.operators.frames import (
    with_pushdown_barrier,
    union_by_name,
    top_n_per_group,
)
from staymetrics.operators.numbering import count_up_to, number_rows
from staymetrics.operators.sizing import small_tasks
from staymetrics.operators.skew import SALT_COLUMN, SaltPlan, skew_join
from staymetrics.sources.scratch import Store, materialize, workspace

# Number of label propagation iterations (listings to users and back).
CLUSTER_PASSES = 2

# Pseudo-count added to each cluster's visits to down-weight clusters with little history.
PRIOR_VISITS = 20

# Global fallback cluster of all listings. Its weight is so small that it only backfills short lists.
_EVERYTHING, _EVERYTHING_WEIGHT = -1, 1e-9

# Cluster rankings are looked up in pages of this many listings, one per bit of a bigint mask.
_PAGE_SIZE = 64

_USER_LISTING_KEYS = ("user_id", "apartment_id")
_WEIGHT = (
    f"count / visits * if(cluster = {_EVERYTHING}, {_EVERYTHING_WEIGHT}, 1) AS weight"
)


def recommend_listings(
    views: DataFrame, bookings: DataFrame, cutoff: date, places: int = 10
) -> DataFrame:
    """Return the top ``places`` unseen listings for each user active before the cutoff.

    If a user has seen n listings in a cluster, their best unseen ones are among its n + ``places``
    most visited. Pruning to these candidates gives the same result as scoring every pair.
    """
    events = get_view_events(views), filter_dated_bookings(bookings).withColumnRenamed(
        "booking_date", "day"
    )
    with workspace(views.sparkSession) as store:
        with small_tasks(views, bookings):
            # Project and deduplicate each table separately to keep unused columns out of shuffles.
            pairs = (
                df.filter(F.col("day") < cutoff).select(*_USER_LISTING_KEYS).distinct()
                for df in events
            )
            history = store(union_by_name(pairs).distinct())
        # Every visit counts twice: in its listing's cluster and in the global cluster.
        with small_tasks(history, history):
            salt_plans = _build_lanes(history)
            ranked = store(
                _rank_listings(cluster_listings(history, salt_plans), places)
            )
            long_histories, short_histories = salt_plans["user_id"].split(history)
            requests = store(
                _build_page_requests(
                    short_histories, ranked, salt_plans["apartment_id"], places
                )
            )
            candidates = (
                _score_paged_candidates(requests, ranked),
                _score_long_history_candidates(
                    store(long_histories), ranked, places, store
                ),
            )
            sort_keys = [F.desc("score"), "apartment_id"]
            top_n = union_by_name(
                top_n_per_group(df, ["user_id"], sort_keys, places) for df in candidates
            )
            return materialize(
                top_n.select("user_id", "place", "apartment_id", "score")
            )


def _rank_listings(clustered: DataFrame, places: int) -> DataFrame:
    """Assign each listing a zero-based ``position`` in its own cluster and the global cluster.

    Also adds the cluster's ``visits`` and ``sure_users``, the minimum user count among its top
    candidates. Cluster labels are replaced with small integers to reduce shuffle size.
    """
    members = union_by_name(
        [clustered, clustered.withColumn("cluster", F.lit(_EVERYTHING))]
    )
    ranked = number_rows(
        members, ["cluster", F.desc("users"), "apartment_id"], "number"
    )
    clusters = ranked.groupBy("cluster").agg(
        F.min("number").alias("start"), (F.sum("users") + PRIOR_VISITS).alias("visits")
    )
    candidate_thresholds = ranked.selectExpr(
        "cluster",
        f"number - {_top_candidate_count(places) - 1} AS start",
        "users AS sure_users",
    )
    cluster_stats = clusters.join(candidate_thresholds, ["cluster", "start"], "left")
    return skew_join(ranked, cluster_stats, "cluster").selectExpr(
        "apartment_id",
        "users",
        f"if(cluster = {_EVERYTHING}, cluster, start) AS cluster",
        "visits",
        "sure_users",
        "number - start AS position",
    )


def _top_candidate_count(places: int) -> int:
    """Return how many candidates per cluster fill most users' lists. Affects only performance."""
    return places + places // 3


def _build_page_requests(
    history: DataFrame, ranked: DataFrame, lanes: SaltPlan, places: int
) -> DataFrame:
    """Encode each user's top unseen positions in each cluster as one ``wanted`` bitmask per page.

    A cluster whose top candidates fill the user's list gives a lower bound on the final scores.
    Listings with fewer than ``least_users`` users score below that bound and can be pruned. Each
    user's history is processed in a single task.
    """
    unseen_expr = f"slice(array_except(sequence(0L, count + {places}), seen), 1, {places}) AS unseen"
    has_enough_candidates = F.array_max("unseen") < _top_candidate_count(places)
    score_bound = F.when(has_enough_candidates, F.col("weight") * F.col("sure_users"))
    min_score = F.coalesce(
        F.max(score_bound).over(Window.partitionBy("user_id")), F.lit(0)
    )
    pages_expr = f"array_distinct(transform(unseen, at -> at DIV {_PAGE_SIZE}))"
    bit_expr = (
        f"if(at DIV {_PAGE_SIZE} = page, shiftleft(1L, int(at % {_PAGE_SIZE})), 0)"
    )
    return (
        lanes.join(history, ranked.drop("users"), by="user_id")
        .repartition("user_id")
        .groupBy("user_id", "cluster", "visits", "sure_users")
        .agg(F.count("*").alias("count"), F.collect_list("position").alias("seen"))
        .selectExpr(
            "user_id", "cluster", "count", "visits", "sure_users", _WEIGHT, unseen_expr
        )
        .withColumn("least_users", min_score / F.col("weight"))
        .filter("least_users <= visits + 1")
        .withColumn("page", F.explode(F.expr(pages_expr)))
        .selectExpr(
            "user_id",
            "cluster",
            "page",
            "count",
            "floor(least_users) AS least_users",
            f"aggregate(unseen, 0L, (bits, at) -> bits | {bit_expr}) AS wanted",
        )
    )


def _score_paged_candidates(requests: DataFrame, ranked: DataFrame) -> DataFrame:
    """Score the requested listings, shuffling them by user as one row per page."""
    listing_struct = F.expr(
        f"struct(int(position % {_PAGE_SIZE}) AS line, users, apartment_id)"
    )
    pages = ranked.groupBy(
        "cluster", F.expr(f"position DIV {_PAGE_SIZE} AS page"), "visits"
    ).agg(F.sort_array(F.collect_list(listing_struct)).alias("listings"))
    matches_expr = "filter(listings, it -> getbit(wanted, it.line) = 1 AND it.users >= least_users)"
    matched_pages = (
        skew_join(requests, pages, ["cluster", "page"])
        .withColumn("found", with_pushdown_barrier(F.expr(matches_expr)))
        .filter("size(found) > 0")
        .selectExpr("user_id", _WEIGHT, "found.users", "found.apartment_id")
        .repartition("user_id")
    )
    return (
        matched_pages.selectExpr(
            "user_id", "weight", "inline(arrays_zip(users, apartment_id))"
        )
        .groupBy(*_USER_LISTING_KEYS)
        .agg(F.max(F.col("weight") * F.col("users")).alias("score"))
    )


def _score_long_history_candidates(
    history: DataFrame, ranked: DataFrame, places: int, store: Store
) -> DataFrame:
    """Score the top unseen listings for users whose history is too large for a single task."""
    members = ranked.select("apartment_id", "cluster", "visits")
    cluster_visits = skew_join(history, members, "apartment_id")
    affinities = store(cluster_visits.groupBy("user_id", "cluster", "visits").count())
    candidates = count_up_to(affinities, F.col("count") + places, "number").selectExpr(
        "user_id", "cluster", "number - 1 AS position", _WEIGHT
    )
    listings = ranked.select("cluster", "position", "apartment_id", "users")
    scored = skew_join(candidates, listings, ["cluster", "position"]).selectExpr(
        *_USER_LISTING_KEYS, "weight * users AS score", "false AS is_seen"
    )
    return (
        union_by_name([scored, history.withColumn("is_seen", F.lit(True))])
        .groupBy(*_USER_LISTING_KEYS)
        .agg(F.max("score").alias("score"), F.bool_or("is_seen").alias("is_seen"))
        .filter("NOT is_seen")
        .drop("is_seen")
    )


def _build_lanes(history: DataFrame) -> dict[str, SaltPlan]:
    return {key: SaltPlan.of(history, key).stored() for key in _USER_LISTING_KEYS}


def cluster_listings(
    history: DataFrame, lanes: Mapping[str, SaltPlan] | None = None
) -> DataFrame:
    """Assign each listing a ``cluster`` by label propagation and count its ``users``.

    Users take the most frequent label among their listings, and vice versa. Ties go to the larger
    label, so popular listings start with small labels to avoid collapsing into one giant cluster.
    All iterations run as one query and reuse a single shuffle of the history per join key.
    """
    initial_label_expr = (
        "bigint(shiftrightunsigned(xxhash64(apartment_id), 11) / sqrt(count(*)))"
    )
    lanes = lanes or _build_lanes(history)
    edges = history.filter("user_id IS NOT NULL AND apartment_id IS NOT NULL")

    def propagate_labels(labels: DataFrame, src_key: str, dst_key: str) -> DataFrame:
        labeled_edges = lanes[src_key].join(
            edges, labels.select(src_key, "cluster"), by=dst_key
        )
        return labeled_edges.select(dst_key, "cluster")

    def select_top_label(label_counts: DataFrame, *keys: str) -> DataFrame:
        top_label = F.max(F.struct("count", "cluster")).alias("best")
        aggregated = label_counts.groupBy(*keys).agg(
            top_label, F.sum("users").alias("users")
        )
        return aggregated.select(*keys, "best.*", "users")

    def compute_mode(labels: DataFrame, *keys: str) -> DataFrame:
        label_counts = labels.groupBy(*keys, "cluster").count()
        return select_top_label(label_counts.withColumn("users", F.col("count")), *keys)

    listings = history.groupBy("apartment_id").agg(
        F.expr(initial_label_expr).alias("cluster")
    )
    for _ in range(CLUSTER_PASSES):
        # Map-side aggregation barely reduces a user's few labels, so count after a single shuffle.
        salted = lanes["user_id"].deal(
            propagate_labels(listings, "apartment_id", "user_id"), by="cluster"
        )
        users = select_top_label(
            compute_mode(
                salted.repartition("user_id", SALT_COLUMN), "user_id", SALT_COLUMN
            ),
            "user_id",
        )
        listings = compute_mode(
            propagate_labels(users, "user_id", "apartment_id"), "apartment_id"
        )
    return materialize(listings.drop("count"))
