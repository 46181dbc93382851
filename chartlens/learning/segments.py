"""Cluster artists into peer segments so that they are benchmarked against comparable artists."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.core.scratch import materialize
from chartlens.core.snapshots import get_latest_records

METRIC_COLUMNS = ("youtube_subscribers", "youtube_total_views", "youtube_video_count")
Z_SCORE_COLUMNS = ("size_z", "affinity_z", "output_z")

_SEED = 7


def compute_z_scores(artist_daily_df: DataFrame) -> DataFrame:
    """Compute z-scores of log subscribers, views per subscriber and video count.

    Uses each artist's latest snapshot in which all metrics are positive.
    """
    valid_df = artist_daily_df.filter(
        " AND ".join(f"{name} > 0" for name in METRIC_COLUMNS)
    )
    log_metrics_df = materialize(
        get_latest_records(valid_df, ["artist_name"], "snapshot_date").selectExpr(
            "artist_name",
            "ln(youtube_subscribers) AS size_z",
            "ln(youtube_total_views / youtube_subscribers) AS affinity_z",
            "ln(youtube_video_count) AS output_z",
        )
    )
    stats_df = log_metrics_df.agg(
        *(
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in Z_SCORE_COLUMNS
        )
    )
    z_scores = {
        name: (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(
            Z_SCORE_COLUMNS, stats_df.first(), strict=True
        )
    }
    return log_metrics_df.withColumns(z_scores)


def segment(scores_df: DataFrame, n_segments: int = 5) -> DataFrame:
    """Assign each artist a ``segment`` using k-means on the z-scores, numbered by ascending mean audience size."""
    if scores_df.isEmpty():
        return scores_df.withColumn("segment", F.lit(0))
    features_df = VectorAssembler(
        inputCols=list(Z_SCORE_COLUMNS), outputCol="features"
    ).transform(scores_df)
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=n_segments, seed=_SEED, maxIter=100, tol=0.005, solver="row").fit(
        features_df
    )
    clustered_df = materialize(model.transform(features_df).drop("features"))
    audience_sizes = (
        clustered_df.groupBy("prediction").agg(F.avg("size_z").alias("size")).collect()
    )
    sorted_cluster_ids = [
        row.prediction
        for row in sorted(audience_sizes, key=lambda row: (row.size, row.prediction))
    ]
    segment_id = F.array_position(F.lit(sorted_cluster_ids), F.col("prediction")) - 1
    return clustered_df.withColumn("segment", segment_id.cast("int")).drop("prediction")


def compute_centroids(segmented_df: DataFrame) -> DataFrame:
    """Return the artist count and mean z-scores for each segment."""
    means = [F.avg(name).alias(name) for name in Z_SCORE_COLUMNS]
    return segmented_df.groupBy("segment").agg(F.count("*").alias("artists"), *means)
