"""Daily song rankings: TOP measures sustained chart presence and HOT measures momentum."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.core.frames import top_n_per_group
from chartlens.core.scratch import materialize
from chartlens.functions.measures import clip_at_zero, zero_if_null, round_half_even
from chartlens.operators.points import decode_source_mask
from chartlens.operators.scoring import blend_scores
from chartlens.operators.tracks import active
from chartlens.rules import INDEPENDENT_AGENCY, SCORING_RULES, ScoringRules

_TRACK_DAY_KEY = ["as_of", "track_id"]


def _with_track_names(candidates: DataFrame, tracks: DataFrame) -> DataFrame:
    """Left join names from the track master. Missing or inactive tracks remain candidates, with null names."""
    names = active(tracks).selectExpr(
        "track_id", "artist_name_en", "track_name", "agency", "TRUE AS in_master"
    )
    return candidates.join(names, "track_id", "left")


def _select_top_songs(
    scored: DataFrame, tiebreaker_col: str, rules: ScoringRules
) -> DataFrame:
    """Return the top songs per day. Scores are rounded first so that floating-point error does not affect ranks."""
    scored = scored.withColumn("score", round_half_even("score", rules.score_decimals))
    order_by = [
        F.desc("score"),
        F.desc(tiebreaker_col),
        "artist_name_en",
        "track_name",
        "track_id",
    ]
    return (
        top_n_per_group(scored, ["as_of"], order_by, rules.song_list_size, "song_rank")
        .withColumns(
            {
                "platforms_hit": zero_if_null(F.bit_count("sources")),
                "platforms": decode_source_mask("sources", rules),
            }
        )
        .withColumnRenamed("audience_norm", "youtube_norm")
    )


def top_songs(
    points: DataFrame,
    counters: DataFrame,
    tracks: DataFrame,
    rules: ScoringRules = SCORING_RULES,
) -> DataFrame:
    """Rank songs by chart points blended with log video views. Both inputs have one row per ``as_of`` and track.

    Every active track is a candidate, but tracks without points or views cannot rank and only lower the minimum used
    to normalize points to 0. Detecting them by count avoids generating a row per track per day.
    """
    views = counters.select(
        *_TRACK_DAY_KEY, zero_if_null("view_count").alias("youtube_views")
    )
    candidates = materialize(
        _with_track_names(points.join(views, _TRACK_DAY_KEY, "full"), tracks).fillna(
            {"chart_points": 0}
        )
    )
    active_track_count = active(tracks).agg(F.count("*")).scalar()
    min_points = F.when(F.count("in_master") < active_track_count, 0).otherwise(
        F.min("chart_points")
    )
    log_views = F.when(F.col("youtube_views") > 0, F.log1p("youtube_views"))
    scored = blend_scores(
        candidates, F.col("chart_points"), log_views, rules, chart_floor=min_points
    )
    return _select_top_songs(
        scored.filter("chart_points > 0 OR audience_norm > 0"), "chart_points", rules
    ).selectExpr(
        "as_of",
        "song_rank",
        "track_id",
        "artist_name_en",
        "track_name",
        "agency",
        "score",
        "chart_points",
        "chart_norm",
        "youtube_views",
        "youtube_norm",
        "platforms",
        "platforms_hit",
    )


def hot_songs(
    signals: DataFrame,
    counters: DataFrame,
    tracks: DataFrame,
    rules: ScoringRules = SCORING_RULES,
) -> DataFrame:
    """Rank breakout signals by chart delta plus bonus, blended with video engagement.

    Comments have twice the weight of likes, and log views have one tenth the weight of log reactions.
    """
    video_metrics = counters.select(
        *_TRACK_DAY_KEY,
        clip_at_zero("view_count").alias("youtube_views"),
        clip_at_zero("like_count").alias("youtube_likes"),
        clip_at_zero("comment_count").alias("youtube_comments"),
    )
    candidates = materialize(
        _with_track_names(signals.join(video_metrics, _TRACK_DAY_KEY, "left"), tracks)
    )
    engagement = F.expr(
        "log1p(youtube_likes + 2 * youtube_comments) + 0.1D * log1p(greatest(youtube_views, 1))"
    )
    scored = blend_scores(
        candidates, F.expr("chart_delta + bonus"), engagement, rules
    ).fillna({"audience_norm": 0.0})
    return _select_top_songs(
        scored.filter("chart_recent > 0 OR audience_norm > 0"), "chart_delta", rules
    ).selectExpr(
        "as_of",
        "song_rank",
        "track_id",
        "artist_name_en",
        "track_name",
        "agency",
        "score",
        "chart_delta",
        "chart_recent",
        "chart_prev",
        "is_new_hits",
        "chart_norm",
        "youtube_norm",
        "youtube_views",
        "youtube_likes",
        "youtube_comments",
        "platforms",
        "platforms_hit",
    )


def to_report_schema(songs: DataFrame) -> DataFrame:
    """Add a common ``points`` column (chart points for TOP, chart delta for HOT) and fill nulls with defaults."""
    points_cols = [
        name for name in ("chart_points", "chart_delta") if name in songs.columns
    ]
    with_points = songs.withColumn("points", F.coalesce(*points_cols).cast("double"))
    return with_points.fillna(
        {"agency": INDEPENDENT_AGENCY, "score": 0.0, "points": 0.0, "youtube_views": 0}
    )
