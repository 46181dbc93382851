"""Weekly composite scores for artists and agencies, computed from Monday snapshots because those include page views."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.core.frames import top_n_per_group, union_all
from chartlens.core.ranking import add_row_number
from chartlens.core.scratch import materialize
from chartlens.functions.measures import (
    gain,
    zero_if_null,
    safe_divide,
    round_half_even,
)
from chartlens.operators.metrics import pageviews, compute_video_gains
from chartlens.operators.roster import MONDAY
from chartlens.operators.scoring import normalize

_ARTIST_WEEK_KEY = ["snapshot_date", "artist_name"]
# Round scores before ranking so that floating-point error does not affect the order.
_RANK_DECIMALS = 6


def _filter_mondays(df: DataFrame) -> DataFrame:
    """Keep only Mondays. Whole-week lags also fall on Mondays, so other days can be dropped before any shuffle."""
    return df.filter(F.weekday("snapshot_date") == MONDAY)


def artist_power(
    artist_days: DataFrame, entries: DataFrame, method: str = "min_max"
) -> DataFrame:
    """Compute each artist's weekly score as the mean of normalized subscribers and momentum.

    Momentum gives equal weight to the 28-day view gain, page views and the week's number of chart entries.
    """
    week_ending = F.next_day(F.date_sub("snapshot_date", 1), "Monday")
    entry_counts = entries.groupBy(
        week_ending.alias("snapshot_date"),
        F.col("artist_name_master").alias("artist_name"),
    ).agg(F.count("*").alias("places"))
    weekly_metrics = _filter_mondays(artist_days).select(
        *_ARTIST_WEEK_KEY,
        "agency",
        "youtube_subscribers",
        gain("youtube_total_views", 28, "artist_name").alias("views_gain"),
        pageviews().alias("pageviews"),
    )
    measures = {
        "subscribers_norm": F.col("youtube_subscribers"),
        "views_norm": F.col("views_gain"),
        "pageviews_norm": F.col("pageviews"),
        "chart_norm": zero_if_null("places"),
    }
    signals = materialize(weekly_metrics.join(entry_counts, _ARTIST_WEEK_KEY, "left"))
    return normalize(signals, "snapshot_date", measures, method).selectExpr(
        *_ARTIST_WEEK_KEY,
        "agency",
        *measures,
        "subscribers_norm / 2 + (views_norm + pageviews_norm + chart_norm) / 6 AS score",
    )


def agency_power(scores: DataFrame) -> DataFrame:
    """Compute each agency's total score, the share contributed by its top three artists, and its ``top_artist``."""
    group_keys = ["snapshot_date", "agency"]
    artist_scores = scores.select(*group_keys, "artist_name", "score")
    top_scores = top_n_per_group(
        artist_scores, group_keys, [F.desc("score")], 3, "place"
    ).selectExpr(*group_keys, "score AS top_score")
    # Floating-point error can push the top-three sum above the total, so cap it when no score is negative.
    top3_score = F.when(
        F.min("score") >= 0, F.least(F.sum("top_score"), F.sum("score"))
    ).otherwise(F.sum("top_score"))
    sort_key = F.when(
        F.isnotnull("score"),
        F.struct(-round_half_even("score", _RANK_DECIMALS), "artist_name"),
    )
    totals = (
        union_all([artist_scores, top_scores])
        .groupBy(group_keys)
        .agg(
            F.count("score").alias("artists"),
            F.sum("score").alias("total_score"),
            top3_score.alias("top3_score"),
            F.min_by("artist_name", sort_key).alias("top_artist"),
        )
    )
    return totals.withColumn("top3_share", F.try_divide("top3_score", "total_score"))


def rank_agencies(totals: DataFrame) -> DataFrame:
    """Add a weekly ``agency_rank`` to the output of :func:`agency_power`."""
    week_window = Window.partitionBy("snapshot_date").orderBy(
        round_half_even("total_score", _RANK_DECIMALS).desc(), "agency"
    )
    return totals.withColumn("agency_rank", F.row_number().over(week_window))


def with_rank_change(rankings: DataFrame) -> DataFrame:
    """Add each agency's ``rank_change`` from exactly seven days earlier. A positive value means it moved up."""
    return rankings.withColumn("rank_change", -gain("agency_rank", 7, "agency"))


def build_agency_series(rankings: DataFrame, columns: list[str]) -> DataFrame:
    """Collect each agency's time series into a ``weeks`` array and assign ``list_position`` from its latest week.

    The date must come first in ``columns``, since it determines the array's sort order.
    """
    series = rankings.groupBy("agency").agg(
        F.sort_array(F.collect_list(F.struct(*columns))).alias("weeks")
    )
    latest_week = F.element_at("weeks", -1)
    return add_row_number(
        series,
        [latest_week["snapshot_date"].desc(), latest_week["agency_rank"]],
        "list_position",
    )


def rank_artists(scores: DataFrame) -> DataFrame:
    """Add ``list_position`` to a single week's scores, ordered by descending score."""
    return add_row_number(
        scores,
        [round_half_even("score", _RANK_DECIMALS).desc(), "artist_name"],
        "list_position",
    )


def build_agency_profiles(scores: DataFrame) -> DataFrame:
    """Sum each :func:`artist_power` measure by agency and divide by that week's highest agency total."""
    measures = ("subscribers", "views", "pageviews", "chart")
    totals = scores.groupBy("snapshot_date", "agency").agg(
        *(F.sum(f"{name}_norm").alias(name) for name in measures)
    )
    week_window = Window.partitionBy("snapshot_date")
    return totals.withColumns(
        {
            name: zero_if_null(F.try_divide(name, F.max(name).over(week_window)))
            for name in measures
        }
    )


def compute_three_layer_scores(
    artist_days: DataFrame, video_days: DataFrame, method: str = "min_max"
) -> DataFrame:
    """Compute each artist's weekly score as the mean of normalized reach, engagement and affinity.

    Reach measures audience size, engagement measures likes and comments per view, and affinity uses views per
    subscriber as a proxy for repeat viewing.
    """
    reaction_rates = (
        compute_video_gains(_filter_mondays(video_days), windows=(7,))
        .dropna()
        .groupBy(_ARTIST_WEEK_KEY)
        .agg(
            safe_divide(
                F.sum(F.expr("likes_gain + comments_gain")), F.sum("views_gain")
            ).alias("reaction_rate")
        )
    )
    weekly_metrics = _filter_mondays(artist_days).select(
        *_ARTIST_WEEK_KEY,
        "youtube_subscribers",
        "youtube_total_views",
        pageviews().alias("pageviews"),
    )
    measures = {
        "subscribers_norm": F.col("youtube_subscribers"),
        "views_norm": F.col("youtube_total_views"),
        "pageviews_norm": F.col("pageviews"),
        "engagement": F.col("reaction_rate"),
        "affinity": safe_divide(
            F.col("youtube_total_views"), F.col("youtube_subscribers")
        ),
    }
    signals = materialize(weekly_metrics.join(reaction_rates, _ARTIST_WEEK_KEY, "left"))
    layer_scores = normalize(signals, "snapshot_date", measures, method).selectExpr(
        *_ARTIST_WEEK_KEY,
        "(subscribers_norm + views_norm + pageviews_norm) / 3 AS reach",
        "engagement",
        "affinity",
    )
    return layer_scores.withColumn(
        "score", F.expr("(reach + engagement + affinity) / 3")
    )
