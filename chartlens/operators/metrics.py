"""Gains, rates and alerts derived from cumulative daily counters.

*Snapshots* have one row per date, agency and artist. *Artist days* and *video days* have one row per date and artist
or video, so a time series stays continuous when its agency or list changes. Every window partition in this module is
a single time series with one row per day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartlens.core.frames import deduplicate_by_key, union_all
from chartlens.core.ranking import add_row_number
from chartlens.core.skew import skew_join
from chartlens.functions.measures import (
    daily_window,
    lag_by_days,
    gain,
    zero_if_null,
    safe_divide,
    weekly_growth,
)
from chartlens.rules import (
    ALERT_RULES,
    INDEPENDENT_AGENCY,
    MUSIC_CATEGORY_ID,
    AlertRules,
)

AUDIENCE_METRICS = (
    "youtube_subscribers",
    "youtube_total_views",
    "wikipedia_pv_ja",
    "wikipedia_pv_en",
)

_WINDOW_DAYS = (7, 28)
_VIDEO_COUNTERS = {
    "views": "view_count",
    "likes": "like_count",
    "comments": "comment_count",
}


def pageviews() -> Column:
    """Return the sum of an artist's Japanese and English page views, treating nulls as 0."""
    return zero_if_null("wikipedia_pv_ja") + zero_if_null("wikipedia_pv_en")


def _preceding_days_window() -> WindowSpec:
    return daily_window("artist_name").rowsBetween(Window.unboundedPreceding, -1)


def filter_for_agency_comparison(df: DataFrame, index_members: DataFrame) -> DataFrame:
    """Filter to the artists included in agency comparisons.

    Independent artists are numerous enough to outweigh any agency, so each is included only on the dates they appear
    in ``index_members``.
    """
    membership = index_members.selectExpr(
        "snapshot_date", "artist_name", "TRUE AS in_index"
    )
    # Safe to broadcast: the index has a fixed number of artists per calendar day.
    flagged = df.join(F.broadcast(membership), ["snapshot_date", "artist_name"], "left")
    return flagged.filter(
        ~F.col("agency").eqNullSafe(INDEPENDENT_AGENCY) | F.col("in_index")
    ).select(df.columns)


def build_label_rollup(snapshots: DataFrame, index_members: DataFrame) -> DataFrame:
    """Roll up daily audience metrics by label, by agency and overall. Independents count only while in the index."""
    eligible = filter_for_agency_comparison(snapshots, index_members)
    levels = ["snapshot_date", "agency", "sub_agency"]
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("youtube_subscribers", "youtube_total_views")
    ]
    label_totals = eligible.groupBy(levels).agg(
        F.count("*").alias("artists"), *sum_exprs
    )
    grain = (
        F.when(F.grouping("agency") == 1, "total")
        .when(F.grouping("sub_agency") == 1, "agency")
        .otherwise("label")
    )
    rollup = label_totals.groupingSets([levels, levels[:2], levels[:1]], *levels).agg(
        grain.alias("grain"), F.sum("artists").alias("artists"), *sum_exprs
    )
    return rollup.select(
        "snapshot_date",
        "grain",
        "agency",
        "sub_agency",
        "artists",
        "youtube_subscribers",
        "youtube_total_views",
    )


def compute_artist_growth(artist_days: DataFrame) -> DataFrame:
    """Compute each artist's 28- and 7-day gains, weekly growth and views per subscriber."""
    return artist_days.select(
        "snapshot_date",
        "artist_name",
        gain("youtube_subscribers", 28, "artist_name").alias("subscribers_28d"),
        gain("youtube_total_views", 28, "artist_name").alias("views_28d"),
        gain("youtube_total_views", 7, "artist_name").alias("views_7d"),
        weekly_growth("youtube_total_views", "artist_name").alias("weekly_growth"),
        safe_divide(F.col("youtube_total_views"), F.col("youtube_subscribers")).alias(
            "views_per_subscriber"
        ),
    )


def compute_track_deltas(counters: DataFrame) -> DataFrame:
    """Compute each track's 7- and 28-day gains and weekly growth from its daily counters."""
    gain_cols = [
        gain(counter, days, "track_id").alias(f"{name}_{days}d")
        for days in _WINDOW_DAYS
        for name, counter in _VIDEO_COUNTERS.items()
    ]
    growth = weekly_growth("view_count", "track_id").alias("weekly_growth")
    return counters.select("snapshot_date", "track_id", *gain_cols, growth)


def compute_video_gains(
    video_days: DataFrame, windows: tuple[int, ...] = _WINDOW_DAYS
) -> DataFrame:
    """Compute each video's gains per window, skipping windows with no snapshot on their start date."""

    def build_gain_struct(days: int) -> Column:
        has_baseline = F.isnotnull(lag_by_days("snapshot_date", days, "video_id"))
        gain_cols = [
            gain(counter, days, "video_id").alias(f"{name}_gain")
            for name, counter in _VIDEO_COUNTERS.items()
        ]
        return F.struct(F.when(has_baseline, days).alias("window_days"), *gain_cols)

    with_gains = video_days.withColumn(
        "windows", F.array(*map(build_gain_struct, windows))
    )
    return with_gains.select(
        "snapshot_date", "video_id", "artist_name", F.inline("windows")
    ).dropna(subset="window_days")


def compute_engagement_rates(video_days: DataFrame) -> DataFrame:
    """Compute new likes and comments per new view. A hidden counter yields a null rate rather than 0."""
    views = F.col("views_gain")
    likes = F.col("likes_gain")
    comments = F.col("comments_gain")
    rates = {
        "like_rate": safe_divide(likes, views),
        "comment_rate": safe_divide(comments, views),
        "engagement_rate": safe_divide(likes + comments, views),
    }
    return compute_video_gains(video_days).drop("artist_name").withColumns(rates)


def _floor_to_milestone(subscribers: Column, rules: AlertRules) -> Column:
    return subscribers - F.pmod(subscribers, rules.milestone_step)


def _is_spike(observed: Column, baseline: Column, factor: float) -> Column:
    return (baseline > 0) & (observed >= baseline * factor)


def detect_alerts(artist_days: DataFrame, rules: AlertRules = ALERT_RULES) -> DataFrame:
    """Detect subscriber milestones, growth spikes over an artist's past average and week-over-week page view spikes."""
    with_baselines = artist_days.withColumns(
        {
            "last_subscribers": F.last("youtube_subscribers", ignorenulls=True).over(
                _preceding_days_window()
            ),
            "growth": weekly_growth("youtube_total_views", "artist_name"),
            "last_pageviews": lag_by_days(pageviews(), 7, "artist_name"),
        }
    ).withColumn("usual_growth", F.avg("growth").over(_preceding_days_window()))

    def build_alert(
        name: str, condition: Column, observed: Column, baseline: Column
    ) -> Column:
        value_cols = observed.cast("double").alias("observed"), baseline.cast(
            "double"
        ).alias("baseline")
        return F.struct(F.when(condition, name).alias("alert"), *value_cols)

    subscriber_cols = F.col("youtube_subscribers"), F.col("last_subscribers")
    growth_cols = F.col("growth"), F.col("usual_growth")
    pageview_cols = pageviews(), F.col("last_pageviews")
    current_milestone, previous_milestone = (
        _floor_to_milestone(count, rules) for count in subscriber_cols
    )
    alerts = F.array(
        build_alert(
            "subscriber_milestone",
            current_milestone > previous_milestone,
            *subscriber_cols,
        ),
        build_alert(
            "growth_surge", _is_spike(*growth_cols, rules.growth_factor), *growth_cols
        ),
        build_alert(
            "pageview_surge",
            _is_spike(*pageview_cols, rules.pageview_factor),
            *pageview_cols,
        ),
    )
    return with_baselines.select(
        "snapshot_date", "artist_name", F.inline(alerts)
    ).dropna(subset="alert")


def detect_attention_spikes(
    artist_days: DataFrame, promotions: DataFrame, rules: AlertRules = ALERT_RULES
) -> DataFrame:
    """Detect page view spikes, attach the artist's latest ``promoted_on`` date and flag organic spikes.

    A spike is organic if there was no recent promotion. Spikes and distinct promotion dates are unioned into one
    timeline per artist to avoid a range join.
    """
    week_over_week = artist_days.select(
        "snapshot_date",
        "artist_name",
        pageviews().alias("pageviews"),
        lag_by_days(pageviews(), 7, "artist_name").alias("previous_pageviews"),
    )
    spikes = week_over_week.filter(
        _is_spike(
            F.col("pageviews"), F.col("previous_pageviews"), rules.pageview_factor
        )
    )
    promotion_dates = (
        promotions.dropna().distinct().withColumn("snapshot_date", F.col("promoted_on"))
    )
    last_promotion = F.max("promoted_on").over(daily_window("artist_name"))
    timeline = union_all([spikes, promotion_dates]).withColumn(
        "last_promotion", last_promotion
    )
    is_organic = F.isnull("last_promotion") | (
        F.datediff("snapshot_date", "last_promotion") > rules.promotion_days
    )
    return (
        timeline.filter("promoted_on IS NULL")
        .drop("promoted_on")
        .withColumn("is_organic", is_organic)
    )


def compute_launch_stability(video_days: DataFrame) -> DataFrame:
    """Compute the mean, exact median and coefficient of variation of each artist's first-week views.

    The median is computed with a distributed sort, so no single task has to hold all of an artist's launches.
    """
    first_week_views = video_days.filter(
        F.col("category_id") == MUSIC_CATEGORY_ID
    ).filter("datediff(snapshot_date, published_at) = 7 AND view_count IS NOT NULL")
    launches = deduplicate_by_key(
        first_week_views, ["video_id"], "snapshot_date"
    ).select("artist_name", "video_id", "view_count")
    ranked = add_row_number(
        launches, ["view_count", "video_id"], "place", within=["artist_name"]
    )
    stats = ranked.groupBy("artist_name").agg(
        F.count("*").alias("launches"),
        F.avg("view_count").alias("mean_views"),
        F.stddev_samp("view_count").alias("deviation"),
    )
    median_rows = skew_join(ranked, stats, "artist_name").filter(
        "2 * place BETWEEN launches AND launches + 2"
    )
    medians = median_rows.groupBy(stats.columns).agg(
        F.avg("view_count").alias("median_views")
    )
    return medians.withColumn(
        "variation", F.try_divide("deviation", "mean_views")
    ).drop("deviation")


def compute_price_correlation(snapshots: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between each listed agency's subscribers and closing price across trading days.

    A closing price is repeated, and sometimes revised, while the market is closed; only the latest version is used.
    """
    closing_prices = prices.groupBy("agency", "trade_date").agg(
        F.max_by("close_price", "snapshot_date").alias("close")
    )
    agency_subscribers = snapshots.groupBy(
        "agency", F.col("snapshot_date").alias("trade_date")
    ).agg(F.sum("youtube_subscribers").alias("subscribers"))
    daily_pairs = closing_prices.join(
        agency_subscribers, ["agency", "trade_date"], "left"
    ).selectExpr(
        "agency",
        "if(close IS NULL OR subscribers IS NULL, NULL, struct(trade_date, close, subscribers)) AS pair",
    )
    both_have_variance = F.expr(
        "min(pair.close) < max(pair.close) AND min(pair.subscribers) < max(pair.subscribers)"
    )
    # The built-in corr() raises in ANSI mode when either column is constant.
    pearson = F.try_divide(
        F.covar_pop("pair.close", "pair.subscribers"),
        F.stddev_pop("pair.close") * F.stddev_pop("pair.subscribers"),
    )
    return daily_pairs.groupBy("agency").agg(
        F.count("pair").alias("pairs"),
        F.min("pair.trade_date").alias("first_date"),
        F.max("pair.trade_date").alias("last_date"),
        F.when(both_have_variance, pearson).alias("correlation"),
    )
