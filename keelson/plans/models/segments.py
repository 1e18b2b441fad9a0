"""K-means user segmentation by session, battle, purchase and ship transaction counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from keelson.functions.columns import flag_column
from keelson.operators.events import select_distinct_events, union_by_name
from keelson.session import run_concurrently
from keelson.sources.inputs import Source, read_available_columns
from keelson.sources.schemas import BATTLES, PURCHASES, SESSIONS, SHIP_TRANSACTIONS
from keelson.sources.scratch import materialize

NUM_SEGMENTS = 5
COUNT_COLUMNS = {
    SESSIONS: "session_starts",
    BATTLES: "battle_count",
    PURCHASES: "purchase_count",
    SHIP_TRANSACTIONS: "ship_transaction_count",
}

# K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost fit.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 50
TOLERANCE = 0.01

Centroid = list[float]


def player_segments(
    spark: SparkSession, source: Source, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return the four event counts and the k-means ``segment`` of each user with a session.

    Counts are log-transformed and standardized to mean 0 and variance 1. Segments are numbered from
    least to most active. Many users have identical counts, so the model is fitted on distinct
    points, weighted by user count.
    """
    events_df = union_by_name(
        select_distinct_events(
            read_available_columns(spark, source, table), "user_id", flag_column(column)
        )
        for table, column in COUNT_COLUMNS.items()
    )
    users_df = materialize(
        events_df.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*(count(column).alias(column) for column in COUNT_COLUMNS.values()))
        .filter("session_starts > 0")
    )
    features_df = users_df.withColumn("point", _standardize_features(users_df))
    centroids = _fit_centroids(
        materialize(features_df.groupBy("point").count()), segments
    )
    assigned_df = _with_nearest_centroid(features_df, sorted(centroids, key=sum))
    return assigned_df.select("user_id", "nearest.segment", *COUNT_COLUMNS.values())


def _standardize_features(users_df: DataFrame) -> Column:
    log_counts = [log1p(column) for column in COUNT_COLUMNS.values()]
    stats = users_df.agg(
        *(
            struct(F.min(col) < F.max(col), avg(col), stddev_pop(col))
            for col in log_counts
        )
    ).first()
    scaled = (
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (has_variance, mean, stddev) in zip(log_counts, stats)
    )
    return array(*scaled)


def _fit_centroids(points_df: DataFrame, num_segments: int) -> list[Centroid]:
    """Fit ``num_segments`` centroids with no empty clusters, or fewer if points are too few."""
    sample_rows = points_df.take(num_segments + 1)
    if len(sample_rows) <= num_segments:
        return [row.point for row in sample_rows] or [[0.0] * len(COUNT_COLUMNS)]
    vectors_df = points_df.select(array_to_vector("point").alias("features"), "count")

    def fit_kmeans(seed: int) -> tuple[float, list[Centroid]]:
        model = KMeans(
            k=num_segments,
            weightCol="count",
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        ).fit(vectors_df)
        return model.summary.trainingCost, [
            centroid.tolist() for centroid in model.clusterCenters()
        ]

    _, centroids = min(run_concurrently(points_df.sparkSession, fit_kmeans, SEEDS))
    return fill_empty_segments(points_df, centroids, num_segments)


def fill_empty_segments(
    points_df: DataFrame, centroids: list[Centroid], num_segments: int
) -> list[Centroid]:
    """Reinitialize each missing or empty cluster at the point farthest from its nearest centroid.

    Every replacement lowers the total distance, so the loop terminates. ``points_df`` must contain
    at least ``num_segments`` distinct points.
    """
    while True:
        clusters = (
            _with_nearest_centroid(points_df, centroids)
            .groupBy("nearest.segment")
            .agg(F.max(struct("nearest.distance", "point")).alias("outlier"))
            .collect()
        )
        if len(clusters) == num_segments:
            return centroids
        farthest = max(row.outlier for row in clusters)
        centroids = [centroids[row.segment] for row in sorted(clusters)] + [
            farthest.point
        ]


def _with_nearest_centroid(
    points_df: DataFrame, centroids: list[Centroid]
) -> DataFrame:
    """Add a ``nearest`` struct with the closest centroid's ``segment`` and squared ``distance``."""
    coords = [F.col("point")[axis] for axis in range(len(centroids[0]))]
    candidates = (
        struct(
            sum(
                F.pow(coord - value, 2) for coord, value in zip(coords, centroid)
            ).alias("distance"),
            lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(centroids)
    )
    return points_df.withColumn("nearest", array_min(array(*candidates)))
