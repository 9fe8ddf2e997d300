"""Tests for model accuracy on held-out data, data leakage and sparse training data."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from staymetrics.analytics.listings import listing_cities
from staymetrics.analytics.viewing import build_activity_events
from staymetrics.models import (
    cancellations,
    forecasts,
    prices,
    queries,
    recommendations,
    segments,
)
from staymetrics.models.queries import ACTIVITY_CUTOFF, LISTING_CUTOFF
from staymetrics.operators import skew
from staymetrics.schemas import APARTMENT_ATTRIBUTES, APARTMENTS, BOOKINGS, USER_VIEWING
from staymetrics.sources.tables import CuratedTables
from tests.compare import bag
from tests.made_up import attributes, booking, curated, listing, view


@pytest.fixture(scope="module")
def tables(spark, folder_of, pytestconfig):
    return CuratedTables(spark, folder_of(pytestconfig.getoption("--accuracy-tables")))


def test_price_model_beats_median_baseline_on_test_split(spark, tables):
    listings = queries.predict_listing_price(spark, tables.data_dir).toPandas()
    listings["price"] = listings.price.astype(float)
    train, test = (listings[listings.split == split] for split in ("train", "test"))
    median_abs_error = (test.predicted_price - test.price).abs().median()
    assert median_abs_error <= 0.65 * (train.price.median() - test.price).abs().median()


def test_price_model_trains_only_on_older_listings(spark):
    features = [
        attributes(1),
        attributes(2, cityname="Unseen", square_feet="big"),
        attributes(3),
    ]
    holdout = [
        listing(2, price="9000", listing_created_on="2022-01-01"),
        listing(3, price="0"),
    ]

    def predict_by_split(rows):
        input_dfs = curated(spark, APARTMENTS, rows), curated(
            spark, APARTMENT_ATTRIBUTES, features
        )
        predictions_df = prices.predict_prices(*input_dfs, LISTING_CUTOFF)
        return dict(predictions_df.select("split", "predicted_price").collect())

    assert predict_by_split(holdout) == {"test": None, "unpriced": None}
    expected = dict.fromkeys(["train", "test", "unpriced"], 80)
    assert predict_by_split(
        [listing(1, listing_created_on="NaT"), *holdout]
    ) == pytest.approx(expected)


def test_cancellation_model_meets_auc_threshold_without_label_leakage(tables):
    risks_df = cancellations.predict_cancellations(tables.bookings, ACTIVITY_CUTOFF)
    test = risks_df.where("split = 'test'").toPandas()
    num_positives = test.canceled.sum()
    num_negatives = (~test.canceled).sum()
    auc = (
        test.cancel_risk.rank()[test.canceled].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert auc >= 0.67
    assert test.cancel_risk.mean() == pytest.approx(test.canceled.mean(), abs=0.05)

    status = F.when(F.col("booking_date") < ACTIVITY_CUTOFF, F.col("booking_status"))
    relabeled_df = tables.bookings.withColumn(
        "booking_status", status.otherwise("canceled")
    )
    rerun_df = cancellations.predict_cancellations(relabeled_df, ACTIVITY_CUTOFF)
    assert bag(rerun_df[["booking_id", "cancel_risk"]]) == bag(
        risks_df[["booking_id", "cancel_risk"]]
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, tables):
    seen_by_user = defaultdict(set)
    future_bookings = defaultdict(set)
    recs_by_user = defaultdict(list)
    for user, apartment, day, confirmed in build_activity_events(
        tables.views, tables.bookings
    ).collect():
        if day < ACTIVITY_CUTOFF:
            seen_by_user[user].add(apartment)
        elif confirmed is not None:
            future_bookings[user].add(apartment)
    for row in sorted(queries.recommend_listings(spark, tables.data_dir).collect()):
        recs_by_user[row.user_id].append(row)
    user_counts = Counter(
        apartment for apartments in seen_by_user.values() for apartment in apartments
    )
    by_popularity = sorted(
        user_counts, key=lambda apartment: (-user_counts[apartment], apartment)
    )

    hits = baseline_hits = 0
    for user, seen in seen_by_user.items():
        unseen, rows = user_counts.keys() - seen, recs_by_user.pop(user, [])
        recommended = {row.apartment_id for row in rows} & unseen
        assert len(recommended) == min(10, len(unseen))
        assert [row.place for row in rows] == list(range(1, len(recommended) + 1))
        assert all(
            prev_row.score >= next_row.score
            for prev_row, next_row in zip(rows, rows[1:])
        )
        hits += bool(recommended & future_bookings[user])
        popular = set(
            islice(
                (apartment for apartment in by_popularity if apartment in unseen), 10
            )
        )
        baseline_hits += bool(popular & future_bookings[user])
    assert not recs_by_user
    assert hits >= 1.5 * baseline_hits > 0


def test_recommendations_are_unaffected_by_post_cutoff_activity_and_salting(
    spark, folder_of, settings, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_LANE_ROWS", 10**9)
    edge_cases = CuratedTables(spark, folder_of("awkward"))
    cutoff = date(2022, 11, 1)
    expected = bag(
        recommendations.recommend_listings(
            edge_cases.views, edge_cases.bookings, cutoff
        )
    )
    monkeypatch.setattr(skew, "MIN_LANE_ROWS", 3)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    views_df = edge_cases.views.where(F.col("viewed_at") < cutoff)
    bookings_df = edge_cases.bookings.where(F.col("booking_date") < cutoff)
    assert (
        bag(recommendations.recommend_listings(views_df, bookings_df, cutoff))
        == expected
    )


def test_recommendations_match_brute_force_ranking(spark, folder_of):
    edge_cases = CuratedTables(spark, folder_of("awkward"))
    events_df = build_activity_events(edge_cases.views, edge_cases.bookings).where(
        F.col("day") < date.max
    )
    history_df = events_df.select("user_id", "apartment_id").distinct()
    seen = set(history_df.collect())
    listings = recommendations.cluster_listings(history_df).collect()
    cluster_by_apartment = {row.apartment_id: row.cluster for row in listings}
    cluster_visits = Counter(cluster_by_apartment[apartment] for _, apartment in seen)
    affinity = Counter(
        (user, cluster_by_apartment[apartment]) for user, apartment in seen
    )

    def score(user, row):
        prior = recommendations.PRIOR_VISITS
        user_score = (
            affinity[user, row.cluster]
            / (cluster_visits[row.cluster] + prior)
            * row.users
        )
        return user_score or 1e-12 * row.users

    expected = []
    for user in {user for user, _ in seen}:
        unseen = (row for row in listings if (user, row.apartment_id) not in seen)
        top_k = sorted((-score(user, row), row.apartment_id) for row in unseen)[:10]
        expected += [
            (user, rank, apartment) for rank, (_, apartment) in enumerate(top_k, 1)
        ]
    actual_df = recommendations.recommend_listings(
        edge_cases.views, edge_cases.bookings, date.max
    )
    assert bag(actual_df.drop("score")) == Counter(expected)


def test_per_listing_candidate_expansion_applies_only_to_long_histories(
    spark, monkeypatch
):
    expanded_users = []
    original_count_up_to = recommendations.count_up_to

    def spy_count_up_to(df, *args):
        expanded_users.append({row.user_id for row in df.collect()})
        return original_count_up_to(df, *args)

    monkeypatch.setattr(recommendations, "count_up_to", spy_count_up_to)
    history_lengths = {1, 3, 4, 53, 54, 55, 63, 64, 65, 125, 145, 150}
    views = [view(length, n) for length in history_lengths for n in range(length)]
    history_dfs = curated(spark, USER_VIEWING, views), curated(spark, BOOKINGS, [])
    paged_result = bag(
        recommendations.recommend_listings(*history_dfs, ACTIVITY_CUTOFF)
    )
    monkeypatch.setattr(skew, "MIN_LANE_ROWS", 3)
    assert (
        bag(recommendations.recommend_listings(*history_dfs, ACTIVITY_CUTOFF))
        == paged_result
    )
    assert len(paged_result) == sum(min(10, 150 - length) for length in history_lengths)
    assert expanded_users == [set(), history_lengths - {1, 3}]


def test_recommends_all_unseen_listings_when_few_remain(spark):
    views = [view(1, n) for n in range(40)] + [view(2, n) for n in range(37)]
    views += [view(3, 99, "2022-07-01"), view(2, 38, "2022-07-01"), view(4, 98, "NaT")]
    history_dfs = curated(spark, USER_VIEWING, views), curated(spark, BOOKINGS, [])
    recs_df = recommendations.recommend_listings(*history_dfs, ACTIVITY_CUTOFF)
    assert bag(recs_df[["user_id", "apartment_id"]]) == {
        (2, 37): 1,
        (2, 38): 1,
        (2, 39): 1,
    }


def test_segments_converge_and_explain_half_the_variance(spark, tables):
    users = queries.segment_users(spark, tables.data_dir).toPandas()
    features = np.log1p(users[list(segments.USER_FEATURES)].to_numpy(float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(users.segment) == set(range(5))
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(users)), users.segment].sum()
        <= (features**2).sum() / 2
    )


def test_all_identical_users_share_one_segment(spark):
    rows = [
        booking(n, user_id=user, total_price=f"{n}")
        for user in range(6)
        for n in (0, 1, 2)
    ]
    users_df = segments.segment_users(curated(spark, BOOKINGS, rows))
    assert bag(users_df.drop("user_id")) == {(2, 1.5, 2.0, 0): 6}


@pytest.mark.parametrize("users", [1, 3])
def test_each_user_gets_own_segment_when_fewer_users_than_segments(spark, users):
    rows = [booking(user_id=user, total_price=f"{10**user}") for user in range(users)]
    assert (
        len(bag(segments.segment_users(curated(spark, BOOKINGS, rows))[["segment"]]))
        == users
    )


def test_forecast_beats_naive_baseline_and_ignores_post_cutoff_bookings(tables):
    def run_forecast(bookings_df):
        forecast_df = forecasts.forecast_city_bookings(
            bookings_df, tables.attributes, ACTIVITY_CUTOFF
        )
        return sorted(forecast_df.collect())

    city_bookings_df = tables.bookings.join(
        listing_cities(tables.attributes), "apartment_id"
    )
    counts = bag(city_bookings_df.select("cityname", F.trunc("booking_date", "month")))
    rows = run_forecast(tables.bookings)
    assert all(actual == counts[city, month] for city, month, actual, _ in rows)
    total_abs_error = sum(abs(predicted - actual) for _, _, actual, predicted in rows)
    assert total_abs_error <= 0.9 * sum(
        abs(counts[row[0], date(2022, 6, 1)] - row[2]) for row in rows
    )
    train_only_rows = run_forecast(
        tables.bookings.where(F.col("booking_date") < ACTIVITY_CUTOFF)
    )
    assert [row.forecast_bookings for row in train_only_rows] == [
        row.forecast_bookings for row in rows
    ]


def test_site_forecast_scales_previous_year_or_falls_back_to_recent_months():
    doubled_history = {month: 10 if month < -12 else 20 for month in range(-24, 0)} | {
        -10: 50
    }
    assert forecasts.forecast_site_bookings(doubled_history, 2) == 100
    assert forecasts.forecast_site_bookings({-2: 10, -1: 30}, 2) == 20
    assert forecasts.forecast_site_bookings({}, 2) == 0


@pytest.mark.parametrize("growth", [0.1, 3.9, 4.1, 50])
def test_site_forecast_preserves_seasonality_at_any_growth_rate(growth):
    history = {
        month: 100 if month < -6 else 100 * growth for month in range(-24, 0)
    } | {-10: 300}
    assert forecasts.forecast_site_bookings(history, 2) == pytest.approx(300 * growth)


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_listing_price,
        queries.predict_cancellation,
        queries.recommend_listings,
        queries.segment_users,
        queries.forecast_city_bookings,
    ],
)
def test_predictions_are_finite_for_edge_cases_and_empty_for_empty_input(
    spark, folder_of, query
):
    predictions = [row[-1] for row in query(spark, folder_of("awkward")).collect()]
    assert predictions
    assert all(
        math.isfinite(prediction) and prediction >= 0 for prediction in predictions
    )
    assert query(spark, folder_of("empty")).count() == 0
