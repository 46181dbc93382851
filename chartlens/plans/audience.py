"""Jobs that compute audience growth, engagement metrics and alerts."""

from pyspark.sql import DataFrame, SparkSession

from chartlens.core.scratch import frees_scratch
from chartlens.core.snapshots import get_latest_metrics
from chartlens.operators import metrics, videos
from chartlens.plans.views import publish_artist_view
from chartlens.plans.workspace import Workspace
from chartlens.rules import ALERT_RULES, VIDEO_RULES, AlertRules, VideoRules
from chartlens.schemas import TABLES


@frees_scratch
def artist_daily_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous snapshot's values to each artist snapshot and register the view ``v_artist_daily_with_lag``."""
    snapshots = Workspace(spark, data_dir).current("artist_daily")
    return publish_artist_view("v_artist_daily_with_lag", snapshots)


@frees_scratch
def artist_delta_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each artist's change over exactly seven days, also as the view ``v_artist_metrics_7d``."""
    snapshots = Workspace(spark, data_dir).current("artist_daily")
    return publish_artist_view("v_artist_metrics_7d", snapshots)


@frees_scratch
def agency_power_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each agency's audience per day, also as the view ``v_agency_power_daily``."""
    artist_daily = Workspace(spark, data_dir).table("artist_daily")
    snapshots = get_latest_metrics(
        artist_daily, TABLES["artist_daily"].key, *metrics.AUDIENCE_METRICS
    )
    return publish_artist_view("v_agency_power_daily", snapshots)


@frees_scratch
def artist_growth_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's 28-day gains, weekly growth and views per subscriber."""
    return metrics.compute_artist_growth(Workspace(spark, data_dir).artist_days())


@frees_scratch
def engagement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's new likes and comments per new view over 7-day and 28-day windows."""
    return metrics.compute_engagement_rates(Workspace(spark, data_dir).video_days())


@frees_scratch
def classify_music_videos(
    spark: SparkSession, data_dir: str, rules: VideoRules = VIDEO_RULES
) -> DataFrame:
    """Flag which stored videos are music videos and compute their view velocity."""
    classified = videos.classify(Workspace(spark, data_dir).video_days(), rules)
    return classified.selectExpr(
        "snapshot_date", "video_id", "mv_title", "excluded", "eligible", "velocity"
    )


@frees_scratch
def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of views per agency and day, as benchmarks for individual videos."""
    return videos.estimate_view_quantiles(Workspace(spark, data_dir).video_days())


@frees_scratch
def launch_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the consistency of each artist's first-week views across releases."""
    return metrics.compute_launch_stability(Workspace(spark, data_dir).video_days())


@frees_scratch
def threshold_alerts(
    spark: SparkSession, data_dir: str, rules: AlertRules = ALERT_RULES
) -> DataFrame:
    """Generate alerts for subscriber milestones, unusual weekly growth and page-view spikes."""
    return metrics.detect_alerts(Workspace(spark, data_dir).artist_days(), rules)


@frees_scratch
def organic_attention_spikes(
    spark: SparkSession, data_dir: str, rules: AlertRules = ALERT_RULES
) -> DataFrame:
    """Classify page-view spikes as promotion-driven (following a release or upload) or organic."""
    workspace = Workspace(spark, data_dir)
    releases = workspace.table("tracks").selectExpr(
        "artist_name_en AS artist_name", "release_date AS promoted_on"
    )
    uploads = workspace.table("video_daily").selectExpr(
        "artist_name", "published_at AS promoted_on"
    )
    return metrics.detect_attention_spikes(
        workspace.artist_days(), releases.union(uploads), rules
    )


@frees_scratch
def power_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each publicly traded agency's total subscribers with its share price."""
    workspace = Workspace(spark, data_dir)
    snapshots = get_latest_metrics(
        workspace.table("artist_daily"),
        TABLES["artist_daily"].key,
        "youtube_subscribers",
    )
    return metrics.compute_price_correlation(
        snapshots, workspace.current("stock_daily")
    )
