"""Segment users by booking frequency, average price and average length of stay."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.functions.bookings import is_valid_stay, nights
from staymetrics.sources.scratch import materialize

USER_FEATURES = ("booking_count", "mean_price", "mean_nights")

# K-means converges when no centroid moves more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.005


def segment_users(bookings: DataFrame, n_segments: int = 5) -> DataFrame:
    """Return each paying user's features and ``segment``, by k-means on standardized log features."""
    users = materialize(
        bookings.filter(is_valid_stay() & (F.col("total_price") > 0))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("booking_count"),
            (F.sum("total_price") / F.count("*")).cast("double").alias("mean_price"),
            F.avg(nights()).alias("mean_nights"),
        )
    )
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))
    vectors = users.withColumn(
        "habits", array_to_vector(F.array(*map(F.log1p, USER_FEATURES)))
    )
    stages = [
        StandardScaler(inputCol="habits", outputCol="features", withMean=True),
        # The "block" solver fails when there are fewer distinct points than segments.
        KMeans(
            k=n_segments,
            predictionCol="segment",
            tol=CONVERGENCE_TOLERANCE,
            maxIter=200,
            seed=0,
            solver="row",
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(vectors)
        .transform(vectors)
        .select(*users.columns, "segment")
    )
