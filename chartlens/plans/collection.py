"""Jobs that parse landed provider responses into daily snapshots.

Each ``publish_...`` step writes invalid responses to ``quarantine/``, writes its output as date-partitioned CSV and
returns the full DataFrame. The jobs run a step for a single ``run_date``, or for all landed runs. If a rerun produces
no rows, its date partition is left empty.
"""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.core.calendar import Calendar
from chartlens.core.scratch import frees_scratch, materialize
from chartlens.errors import MissingInputError
from chartlens.operators import attribution, charts, feeds, roster, videos
from chartlens.plans.workspace import Workspace
from chartlens.rules import STREAMING_PLATFORM, VIDEO_RULES, WEEKLY_PLATFORM, VideoRules
from chartlens.schemas import ISSUE_KEY
from chartlens.session import run_concurrently
from chartlens.sources import responses
from chartlens.sources.partitioned import DatePartitionedCsv


def _collect(
    work: Workspace,
    dataset_name: str,
    build_df: Callable[[], DataFrame],
    responses_df: DataFrame,
    unusable_df: DataFrame | None = None,
) -> tuple[DataFrame, Calendar]:
    """Materialize a step's output for reuse across writes, and return it with the run dates of its responses.

    Invalid responses are quarantined concurrently, along with any valid but unusable ones in ``unusable_df``.
    """

    def quarantine_responses() -> Calendar:
        run_dates = Calendar.of(responses_df, "run_date")
        rejected_df = responses.rejected(responses_df)
        rejected_df = (
            rejected_df if unusable_df is None else rejected_df.unionByName(unusable_df)
        )
        work.write_dated_table(
            f"quarantine/{dataset_name}", rejected_df, "run_date", run_dates
        )
        return run_dates

    collected_df, run_dates = run_concurrently(
        work.spark, lambda: materialize(build_df()), quarantine_responses
    )
    return collected_df, run_dates


def publish_country_charts(work: Workspace, landed: DataFrame) -> DataFrame:
    """Publish the store charts, attributed using the roster's store IDs, and their agency shares."""
    charts_df, run_dates = _collect(
        work,
        "apple_chart",
        lambda: attribution.attribute_by_store_id(
            feeds.country_chart_rows(landed), work.table("artists")
        ),
        responses.filter_by_feeds(landed, "country_chart"),
    )
    run_concurrently(
        work.spark,
        lambda: work.write_dated_csv(
            "apple_chart", charts_df, order=["chart_id", "chart_rank"], days=run_dates
        ),
        lambda: work.write_dated_csv(
            "apple_chart_summary",
            charts.compute_country_chart_shares(charts_df),
            days=run_dates,
        ),
    )
    return charts_df


def _attribute_rows(work: Workspace, df: DataFrame, platform: str) -> DataFrame:
    return attribution.attribute_by_crosswalk(
        df, platform, work.table("artist_crosswalk"), work.current("artists")
    )


def _reattribute_rows(
    work: Workspace, published: DataFrame, platform: str
) -> DataFrame:
    return materialize(
        _attribute_rows(
            work,
            published.drop(*attribution.ATTRIBUTION_COLUMNS, "match_status"),
            platform,
        )
    )


def _write_daily_charts(
    work: Workspace, charts_df: DataFrame, run_dates: Iterable[date] = ()
) -> DataFrame:
    run_concurrently(
        work.spark,
        lambda: work.write_dated_csv(
            "line_chart", charts_df, order=["chart_id", "list_position"], days=run_dates
        ),
        lambda: work.write_dated_csv(
            "line_chart_summary",
            charts.compute_genre_chart_shares(charts_df, ISSUE_KEY),
            days=run_dates,
        ),
    )
    return charts_df


def publish_daily_charts(work: Workspace, landed: DataFrame) -> DataFrame:
    """Publish the streaming charts, attributed using the crosswalk, and their agency shares."""
    charts_df, run_dates = _collect(
        work,
        "line_chart",
        lambda: _attribute_rows(
            work, feeds.parse_daily_charts(landed), STREAMING_PLATFORM
        ),
        responses.filter_by_feeds(landed, "daily_chart"),
    )
    return _write_daily_charts(work, charts_df, run_dates)


def recredit_daily_charts(work: Workspace, published: DataFrame) -> DataFrame:
    """Republish the output of :func:`publish_daily_charts` with current crosswalk attribution, without reparsing."""
    return _write_daily_charts(
        work, _reattribute_rows(work, published, STREAMING_PLATFORM)
    )


def _write_weekly_charts(work: Workspace, charts_df: DataFrame) -> DataFrame:
    issues_table = DatePartitionedCsv(work.output / "weekly_chart", charts_df.schema)
    issues_table.upsert(charts_df, ISSUE_KEY, version="file_id")
    work.write_dated_csv(
        "weekly_chart_summary",
        charts.compute_genre_chart_shares(
            issues_table.read(Calendar.of(charts_df)), ISSUE_KEY
        ),
    )
    return charts_df


def publish_weekly_charts(work: Workspace, landed: DataFrame) -> DataFrame:
    """Publish the weekly charts and their agency shares.

    A run may refetch an old issue of one programme, so issues are upserted instead of overwriting whole broadcast
    dates. Each issue is versioned by its source ``file_id``, so rerunning an earlier day never restores a stale copy.
    """
    charts_df, _ = _collect(
        work,
        "weekly_chart",
        lambda: _attribute_rows(work, feeds.weekly_chart_rows(landed), WEEKLY_PLATFORM),
        responses.filter_by_feeds(landed, "weekly_issue"),
    )
    return _write_weekly_charts(work, charts_df)


def recredit_weekly_charts(work: Workspace, published: DataFrame) -> DataFrame:
    """Republish the output of :func:`publish_weekly_charts` with current crosswalk attribution, without reparsing."""
    return _write_weekly_charts(
        work, _reattribute_rows(work, published, WEEKLY_PLATFORM)
    )


def publish_share_prices(work: Workspace, landed: DataFrame) -> DataFrame:
    """Publish listed agencies' share prices. Some may be missing; raise if all are, which indicates a broken feed."""
    quotes_df = materialize(feeds.parse_price_responses(landed))
    prices_df, run_dates = _collect(
        work,
        "stock_daily",
        lambda: feeds.build_share_price_rows(quotes_df, work.table("agencies")),
        responses.filter_by_feeds(landed, "price_bars"),
        quotes_df.filter("reason IS NOT NULL").drop("price"),
    )
    if prices_df.isEmpty():
        raise MissingInputError("no listed agency has a price")
    work.write_dated_csv("stock_daily", prices_df, days=run_dates)
    return prices_df


def publish_artist_snapshots(
    work: Workspace, landed: DataFrame, pageviews_every_day: bool = False
) -> DataFrame:
    """Publish channel statistics and page views for every roster artist. Raise if the roster is empty."""
    if work.table("artists").isEmpty():
        raise MissingInputError("the artist roster is empty")
    snapshots_df, run_dates = _collect(
        work,
        "artist_daily",
        lambda: roster.build_artist_snapshots(
            landed, work.current("artists"), pageviews_every_day
        ),
        responses.filter_by_feeds(landed, "channel_stats", "pageviews"),
    )
    work.write_dated_csv("artist_daily", snapshots_df, days=run_dates)
    return snapshots_df


def _parse_uploads(landed: DataFrame, rules: VideoRules) -> DataFrame:
    return feeds.parse_video_listings(landed, "channel_uploads", rules.newest_uploads)


def publish_video_selections(
    work: Workspace, landed: DataFrame, rules: VideoRules = VIDEO_RULES
) -> DataFrame:
    """Publish every artist's three video lists, and a report of their sizes."""

    def build_selections() -> DataFrame:
        listings_df = _parse_uploads(landed, rules).union(
            feeds.parse_video_listings(landed, "channel_top", rules.list_size)
        )
        channel_lists_df = videos.build_channel_lists(
            listings_df, feeds.video_details(landed), rules
        )
        return videos.build_artist_lists(
            channel_lists_df, roster.exclude_placeholders(work.current("artists"))
        )

    responses_df = responses.filter_by_feeds(
        landed, "channel_uploads", "channel_top", "video_details"
    )
    selections_df, run_dates = _collect(
        work, "video_daily", build_selections, responses_df
    )
    run_concurrently(
        work.spark,
        lambda: work.write_dated_csv("video_daily", selections_df, days=run_dates),
        lambda: work.write_report(
            "video_list_sizes", videos.compute_list_sizes(selections_df)
        ),
    )
    return selections_df


def publish_upload_playlists(
    work: Workspace, landed: DataFrame, rules: VideoRules = VIDEO_RULES
) -> DataFrame:
    """Publish each artist's uploads playlist with its latest videos, and report the artists that have no playlist."""
    run_dates = Calendar.of(
        responses.filter_by_feeds(landed, "channel_details"), "run_date"
    )
    playlist_dfs = feeds.upload_playlists(landed), feeds.parse_playlist_videos(
        landed, rules.newest_uploads
    )
    uploads_df, _ = _collect(
        work,
        "upload_playlists",
        lambda: roster.resolve_artist_uploads(
            work.current("artists"), run_dates, *playlist_dfs
        ),
        responses.filter_by_feeds(landed, "channel_details", "playlist_items"),
    )
    missing_df = uploads_df.filter("outcome = 'no_playlist'").select(
        "snapshot_date", "artist_name", "youtube_channel_id"
    )
    run_concurrently(
        work.spark,
        lambda: work.write_dated_csv(
            "upload_playlists", uploads_df, order=["artist_name"], days=run_dates
        ),
        lambda: work.write_report("artists_without_uploads", missing_df),
    )
    return uploads_df


@frees_scratch
def collect_country_charts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Parse store-chart responses into ranked, attributed chart rows."""
    work = Workspace(spark, data_dir, output_dir)
    return publish_country_charts(work, work.landed(run_date)).drop("feed_updated")


@frees_scratch
def collect_daily_charts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Parse streaming-chart responses into attributed rows. Output files also include scores, likes and images."""
    work = Workspace(spark, data_dir, output_dir)
    charts_df = publish_daily_charts(work, work.landed(run_date))
    return charts_df.drop(
        "score", "like_count", "artist_image_url", "album_image_url", "sub_agency"
    )


@frees_scratch
def collect_weekly_charts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Parse weekly-chart responses, including refetches and backfills, into one attributed issue per broadcast."""
    work = Workspace(spark, data_dir, output_dir)
    return publish_weekly_charts(work, work.landed(run_date)).drop(
        "sub_agency", "file_id"
    )


@frees_scratch
def collect_share_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Select each listed agency's latest valid price bar from the quote responses."""
    work = Workspace(spark, data_dir, output_dir)
    return publish_share_prices(work, work.landed(run_date)).drop(
        "market", "exchange_name", "quote_symbol"
    )


@frees_scratch
def collect_artist_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    pageviews_every_day: bool = False,
) -> DataFrame:
    """Build the daily snapshot of every roster artist from channel statistics and Monday's page views."""
    work = Workspace(spark, data_dir, output_dir)
    return publish_artist_snapshots(work, work.landed(run_date), pageviews_every_day)


@frees_scratch
def collect_video_selections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    rules: VideoRules = VIDEO_RULES,
) -> DataFrame:
    """Build each artist's lists of recent, most-viewed and hot music videos. The files also get their links."""
    work = Workspace(spark, data_dir, output_dir)
    selections_df = publish_video_selections(work, work.landed(run_date), rules)
    return selections_df.drop("sub_agency", "url", "thumbnail_url", "category_id")


@frees_scratch
def collect_weekly_pageviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Sum each artist's weekly article views, and report the articles that returned no data."""
    work = Workspace(spark, data_dir, output_dir)
    pageviews_df = materialize(
        roster.weekly_pageviews(work.landed(run_date), work.current("artists"))
    )
    missing_df = pageviews_df.filter("is_missing").drop("views", "is_missing")
    run_concurrently(
        spark,
        lambda: work.write_dated_csv(
            "weekly_pageviews",
            roster.pivot_pageviews_by_artist(pageviews_df),
            "period_end",
        ),
        lambda: work.write_report("missing_articles", missing_df),
    )
    return pageviews_df


@frees_scratch
def flatten_video_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Flatten video-detail responses into one typed row per video and day."""
    work = Workspace(spark, data_dir, output_dir)
    landed = work.landed(run_date)
    rejected_df = responses.rejected(responses.filter_by_feeds(landed, "video_details"))
    work.write_dated_table("quarantine/video_details", rejected_df, "run_date")
    return feeds.video_details(landed)


@frees_scratch
def flatten_channel_stats(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Flatten channel-statistics responses into one typed row per channel and day, including non-roster channels."""
    return feeds.channel_stats(Workspace(spark, data_dir).landed(run_date)).drop(
        "file_id"
    )


@frees_scratch
def flatten_video_listings(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """List every video in each channel's latest and most-viewed listings per day, in the provider's order."""
    landed = Workspace(spark, data_dir).landed(run_date)
    return feeds.parse_video_listings(landed, "channel_uploads").union(
        feeds.parse_video_listings(landed, "channel_top")
    )


@frees_scratch
def resolve_upload_playlists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Resolve each artist's channel to its uploads playlist and latest videos, and report which lookups fail.

    Reads the ``channel_details`` and ``playlist_items`` feeds. Requests for the latter are keyed by playlist.
    """
    work = Workspace(spark, data_dir, output_dir)
    return publish_upload_playlists(work, work.landed(run_date))


@frees_scratch
def hot_videos_per_channel(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    rules: VideoRules = VIDEO_RULES,
) -> DataFrame:
    """Select the fastest-growing music videos among each channel's latest uploads."""
    landed = Workspace(spark, data_dir).landed(run_date)
    channel_lists_df = videos.build_channel_lists(
        _parse_uploads(landed, rules), feeds.video_details(landed), rules
    )
    return channel_lists_df.filter("selection = 'hot_mv'").selectExpr(
        "snapshot_date",
        "youtube_channel_id",
        "list_rank",
        "video_id",
        "position AS upload_position",
        "velocity",
    )


@frees_scratch
def response_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Count failed, malformed and recovered responses per run and feed, and quarantine the invalid ones."""
    work = Workspace(spark, data_dir, output_dir)
    responses_df = work.landed(run_date).filter(~F.col("feed").startswith("csv_"))
    return _collect(
        work,
        "responses",
        lambda: responses.summarize_feed_health(responses_df),
        responses_df,
    )[0]
