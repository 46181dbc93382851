"""Classify music videos and build the per-channel video lists and report rankings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.core.frames import deduplicate_by_key, top_n_per_group
from chartlens.core.skew import skew_join
from chartlens.functions.measures import age_in_days, clip_at_zero, round_half_even
from chartlens.functions.text import matches_any
from chartlens.functions.urls import thumbnail_url, watch_url
from chartlens.rules import (
    INDEPENDENT_AGENCY,
    MUSIC_CATEGORY_ID,
    REPORT_RULES,
    VIDEO_RULES,
    ReportRules,
    VideoRules,
)

# Per-channel list types, ordered from the strongest trending signal to the weakest.
SELECTIONS = ("hot_mv", "recent", "top_views")

_CHANNEL_DAY_KEY = ("snapshot_date", "youtube_channel_id")
_VIDEO_DAY_KEY = ["snapshot_date", "video_id"]
_QUANTILES = {"views_p50": 0.5, "views_p90": 0.9, "views_p99": 0.99}


def classify(videos: DataFrame, rules: VideoRules = VIDEO_RULES) -> DataFrame:
    """Add ``mv_title``, ``excluded``, ``eligible`` and ``velocity`` (views per day since upload, boosted for music).

    The age offset prevents videos that are only hours old from getting an inflated velocity.
    """
    flagged = videos.withColumns(
        {
            "mv_title": matches_any("title", rules.music_video_terms),
            "excluded": matches_any("title", rules.excluded_terms),
        }
    )
    has_mv_title = F.col("mv_title")
    is_music = F.col("category_id").eqNullSafe(MUSIC_CATEGORY_ID)
    has_valid_duration = (
        F.col("duration_sec").between(1, rules.max_duration_sec).eqNullSafe(True)
    )
    age_days = age_in_days("published_at", "snapshot_date", rules.unknown_age_days)
    velocity = (
        clip_at_zero("view_count")
        / (age_days + rules.age_offset_days)
        * F.when(has_mv_title, rules.title_boost).otherwise(1.0)
        * F.when(is_music, rules.category_boost).otherwise(1.0)
    )
    is_eligible = (
        has_valid_duration
        & ~F.col("excluded")
        & (has_mv_title | is_music | F.isnull("category_id"))
    )
    return flagged.withColumns({"eligible": is_eligible, "velocity": velocity})


def build_channel_lists(
    listings: DataFrame, details: DataFrame, rules: VideoRules = VIDEO_RULES
) -> DataFrame:
    """Build each channel's daily ``recent``, ``top_views`` and ``hot_mv`` lists from listings and video details.

    The first two preserve the provider's order and keep entries with no details. ``hot_mv`` ranks eligible uploads by
    velocity, breaking ties by recency. All three are computed with a single join and window.
    """
    classified = classify(skew_join(listings, details, _VIDEO_DAY_KEY, "left"), rules)
    is_upload = F.col("feed") == "channel_uploads"
    selections = F.array(
        F.when(is_upload, "recent").otherwise("top_views"),
        F.when(is_upload & F.col("eligible"), "hot_mv"),
    )
    entries = classified.withColumn("selection", F.explode(selections)).filter(
        "selection IS NOT NULL"
    )
    hot_velocity = F.when(
        F.col("selection") == "hot_mv", round_half_even("velocity", 6)
    )
    return top_n_per_group(
        entries,
        [*_CHANNEL_DAY_KEY, "selection"],
        [hot_velocity.desc(), "position"],
        rules.list_size,
        "list_rank",
    )


def build_artist_lists(channel_lists: DataFrame, roster: DataFrame) -> DataFrame:
    """Expand the output of :func:`build_channel_lists` into daily video rows for each artist on the channel."""
    artists = roster.selectExpr(
        "youtube_channel_id", "agency", "sub_agency", "artist_name_en AS artist_name"
    )
    url_exprs = {
        "url": watch_url("video_id"),
        "thumbnail_url": F.coalesce("thumbnail_url", thumbnail_url("video_id")),
    }
    artist_videos = skew_join(channel_lists, artists, "youtube_channel_id").withColumns(
        url_exprs
    )
    return artist_videos.selectExpr(
        "snapshot_date",
        "artist_name",
        "selection",
        "list_rank",
        "agency",
        "sub_agency",
        "youtube_channel_id",
        "video_id",
        "title",
        "url",
        "published_at",
        "view_count",
        "like_count",
        "comment_count",
        "thumbnail_url",
        "duration_sec",
        "category_id",
    )


def _fill_report_defaults(videos: DataFrame) -> DataFrame:
    return videos.fillna(
        {
            "agency": INDEPENDENT_AGENCY,
            "view_count": 0,
            "like_count": 0,
            "comment_count": 0,
        }
    )


def rank_trending(
    videos: DataFrame, report_date: Column, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Rank one snapshot's videos by age-adjusted views. If any ``hot_mv`` rows exist, only those are ranked."""
    is_hot = F.col("selection") == "hot_mv"
    age_days = age_in_days(
        "published_at", F.coalesce(report_date, "snapshot_date"), rules.unknown_age_days
    )
    scored = (
        _fill_report_defaults(
            videos.filter(is_hot | ~videos.agg(F.bool_or(is_hot)).scalar())
        )
        .withColumn("age_days", age_days)
        .withColumn(
            "hot_score",
            F.col("view_count") / (F.col("age_days") + rules.age_offset_days),
        )
        .withColumn("views_per_day", F.col("view_count") / (F.col("age_days") + 1))
    )
    priority = F.array_position(F.lit(list(reversed(SELECTIONS))), F.col("selection"))
    deduplicated = deduplicate_by_key(
        scored, _VIDEO_DAY_KEY, priority.desc(), F.desc("hot_score"), F.desc("row_id")
    )
    order_by = [round_half_even("hot_score", 2).desc(), "video_id"]
    return top_n_per_group(
        deduplicated, ["snapshot_date"], order_by, rules.trending_size, "video_rank"
    )


def rank_most_viewed(videos: DataFrame, rules: ReportRules = REPORT_RULES) -> DataFrame:
    """Return the most-viewed videos per snapshot, deduplicated across lists."""
    deduplicated = deduplicate_by_key(
        _fill_report_defaults(videos), _VIDEO_DAY_KEY, F.desc("view_count"), "row_id"
    )
    order_by = [F.desc("view_count"), "video_id"]
    return top_n_per_group(
        deduplicated, ["snapshot_date"], order_by, rules.most_viewed_size, "video_rank"
    )


def compute_list_sizes(videos: DataFrame) -> DataFrame:
    """Count rows per snapshot date and selection."""
    return videos.groupBy("snapshot_date", "selection").agg(
        F.count("*").alias("videos")
    )


def estimate_view_quantiles(
    videos: DataFrame, quantiles: Mapping[str, float] = _QUANTILES, accuracy: int = 2000
) -> DataFrame:
    """Estimate view quantiles per agency and day, with a relative rank error of at most ``1 / accuracy``.

    The quantile sketches stay small and are merged before the shuffle, regardless of an agency's video count.
    """
    aggregated = (
        videos.dropna(subset="view_count")
        .groupBy("snapshot_date", "agency")
        .agg(
            F.count("*").alias("videos"),
            F.percentile_approx("view_count", list(quantiles.values()), accuracy).alias(
                "estimates"
            ),
        )
    )
    return aggregated.withColumns(
        {name: F.get("estimates", i) for i, name in enumerate(quantiles)}
    ).drop("estimates")
