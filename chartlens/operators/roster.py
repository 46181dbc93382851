"""Join the artist roster with API responses to build daily snapshots, page views, ID candidates and track seeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.core.calendar import Calendar
from chartlens.core.frames import union_all
from chartlens.core.skew import skew_join
from chartlens.core.snapshots import get_latest_records
from chartlens.operators import feeds
from chartlens.rules import INDEPENDENT_AGENCY
from chartlens.sources.responses import filter_by_feeds, problem, with_payload

LANGUAGES = ("ja", "en")
STORES = ("jp", "kr")
MONDAY = 0

# Page view counts are finalized late, so each run covers the seven days ending two days before the run date.
_PAGEVIEW_DELAY_DAYS = 2
_PAGEVIEW_PERIOD_DAYS = 7

_MAX_HITS_SHOWN = 3
_ERROR_EXCERPT_CHARS = 200
# Store report messages for "no results" and "failed to parse JSON".
_NO_STORE_HITS = "(該当なし)"
_UNREADABLE_STORE_HITS = "ERROR: JSONパース失敗"


def exclude_placeholders(roster: DataFrame) -> DataFrame:
    """Filter out placeholder roster rows, whose names start with an opening parenthesis."""
    return roster.filter(~F.col("artist_name_en").startswith("("))


def get_index_pool(roster: DataFrame) -> DataFrame:
    """Return the independent artists, who form the candidate pool for the index."""
    return roster.filter(F.col("agency") == INDEPENDENT_AGENCY).selectExpr(
        "artist_name_en AS artist_name", "sub_agency"
    )


def build_artist_snapshots(
    responses: DataFrame, roster: DataFrame, pageviews_every_day: bool = False
) -> DataFrame:
    """Build one row per artist and run date, even if no data was fetched for the artist.

    Page views are weekly totals, so by default they are populated only on Mondays.
    """
    run_dates = Calendar.of(filter_by_feeds(responses, "channel_stats"), "run_date")
    channels = feeds.channel_stats(responses).selectExpr(
        "snapshot_date",
        "youtube_channel_id",
        "subscribers AS youtube_subscribers",
        "total_views AS youtube_total_views",
        "video_count AS youtube_video_count",
        "thumbnail_url AS youtube_channel_thumbnail",
    )
    snapshots = skew_join(
        run_dates.repeat(roster, "snapshot_date"),
        channels,
        ["snapshot_date", "youtube_channel_id"],
        "left",
    )
    pageview_dates = Calendar(
        day for day in run_dates if pageviews_every_day or day.weekday() == MONDAY
    )
    article_views = feeds.parse_article_views(
        responses.filter(pageview_dates.contains("run_date"))
    )
    for lang in LANGUAGES:
        views = article_views.filter(F.col("lang") == lang).selectExpr(
            "run_date AS snapshot_date",
            f"article AS wikipedia_title_{lang}",
            f"views AS wikipedia_pv_{lang}",
        )
        snapshots = skew_join(
            snapshots, views, ["snapshot_date", f"wikipedia_title_{lang}"], "left"
        )
    return snapshots.selectExpr(
        "snapshot_date",
        "artist_name_en AS artist_name",
        "agency",
        "sub_agency",
        "youtube_subscribers",
        "youtube_total_views",
        "youtube_video_count",
        "youtube_channel_thumbnail",
        *(f"wikipedia_pv_{lang}" for lang in LANGUAGES),
    )


def weekly_pageviews(responses: DataFrame, roster: DataFrame) -> DataFrame:
    """Return page views per run, artist and language with an article, flagging null counts as ``is_missing``."""
    titles = roster.selectExpr(
        "artist_name_en AS artist_name",
        "agency",
        *(f"wikipedia_title_{lang} AS {lang}" for lang in LANGUAGES),
    )
    articles = titles.unpivot(
        ["artist_name", "agency"], list(LANGUAGES), "lang", "article"
    ).dropna(subset="article")
    expected = Calendar.of(filter_by_feeds(responses, "pageviews"), "run_date").repeat(
        articles, "run_date"
    )
    period_end = F.date_sub("run_date", _PAGEVIEW_DELAY_DAYS)
    return skew_join(
        expected,
        feeds.parse_article_views(responses),
        ["run_date", "article", "lang"],
        "left",
    ).select(
        "run_date",
        "artist_name",
        "lang",
        "agency",
        "article",
        F.date_sub(period_end, _PAGEVIEW_PERIOD_DAYS - 1).alias("period_start"),
        period_end.alias("period_end"),
        "views",
        F.isnull("views").alias("is_missing"),
    )


def pivot_pageviews_by_artist(pageviews: DataFrame) -> DataFrame:
    """Pivot the output of :func:`weekly_pageviews` to one row per run and artist, with a column per language."""
    language_cols = [
        F.max(F.when(F.col("lang") == lang, F.col("views"))).alias(
            f"wikipedia_pv_{lang}"
        )
        for lang in LANGUAGES
    ]
    return pageviews.groupBy(
        "run_date", "period_start", "period_end", "agency", "artist_name"
    ).agg(*language_cols)


def _find_artists_missing_id(roster: DataFrame, id_column: str) -> DataFrame:
    return (
        exclude_placeholders(roster)
        .filter(F.isnull(id_column))
        .select("artist_name_en", "source_file", "agency")
    )


def _get_latest_searches(
    responses: DataFrame, feed: str, *key_columns: str
) -> DataFrame:
    """Return the latest attempt for each search, including failed attempts so that they show up in the report."""
    attempts = get_latest_records(
        filter_by_feeds(responses, feed), key_columns, version="file_id"
    )
    return with_payload(attempts, feed).withColumnRenamed(
        "request_key", "artist_name_en"
    )


def _format_hits(hits_column: str, *fields: str) -> Column:
    def format_hit(hit: Column) -> Column:
        return F.array_join(F.array(*(hit[field] for field in fields)), " | ", "?")

    return F.concat_ws(
        " / ", F.transform(F.slice(hits_column, 1, _MAX_HITS_SHOWN), format_hit)
    )


def _format_http_status() -> Column:
    return F.coalesce(F.col("http_status").cast("string"), F.lit("?"))


def store_id_candidates(responses: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the top search hits per store, or an error or no-results message, for each artist without a store ID."""
    hits = _format_hits("payload.results", "artistName", "artistId", "primaryGenreName")
    outcome = (
        F.when(
            ~F.col("http_status").eqNullSafe(200),
            F.concat(F.lit("ERROR: HTTP "), _format_http_status()),
        )
        .when(problem().isNotNull(), _UNREADABLE_STORE_HITS)
        .when(F.size("payload.results") > 0, hits)
        .otherwise(_NO_STORE_HITS)
    )
    searches = _get_latest_searches(
        responses, "artist_search", "request_key", "locale"
    ).withColumn("outcome", outcome)
    candidates_by_store = searches.groupBy("artist_name_en").agg(
        *(
            F.max(F.when(F.col("locale") == store, F.col("outcome"))).alias(
                f"{store}_store_candidates"
            )
            for store in STORES
        )
    )
    return _find_artists_missing_id(roster, "apple_artist_id").join(
        candidates_by_store, "artist_name_en", "left"
    )


def channel_id_candidates(responses: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the top search hits, or the truncated error response, for each artist without a channel ID."""
    error = F.concat_ws(
        "",
        F.lit("ERROR: "),
        _format_http_status(),
        F.lit(" "),
        F.substring("body", 1, _ERROR_EXCERPT_CHARS),
    )
    outcome = F.when(
        problem().isNull(),
        _format_hits("payload.items.snippet", "channelTitle", "channelId"),
    )
    searches = _get_latest_searches(responses, "channel_search", "request_key").select(
        "artist_name_en", outcome.otherwise(error).alias("youtube_candidates")
    )
    return _find_artists_missing_id(roster, "youtube_channel_id").join(
        searches, "artist_name_en", "left"
    )


def build_track_seeds(
    responses: DataFrame, roster: DataFrame, entries: DataFrame, max_videos: int = 10
) -> DataFrame:
    """Build seed rows for the track master from each channel's most-viewed videos and the titles in ``entries``."""
    artists = exclude_placeholders(roster).select(
        "artist_name_en", "agency", "sub_agency", "youtube_channel_id"
    )
    videos = feeds.parse_video_listings(
        responses, "channel_top", max_videos, every_run=False
    ).select(
        "youtube_channel_id",
        F.col("listed_title").alias("track_name"),
        F.col("listed_date").alias("release_date"),
        F.col("video_id").alias("youtube_video_id"),
        F.lit(f"youtube_top{max_videos}").alias("selection_reason"),
    )
    titles = entries.select(
        F.col("artist_name_master").alias("artist_name_en"),
        "track_name",
        F.concat("platform", F.lit("_chart")).alias("selection_reason"),
    )
    video_seeds = skew_join(artists, videos, "youtube_channel_id")
    chart_seeds = skew_join(titles.dropna().distinct(), artists, "artist_name_en")
    return union_all([video_seeds, chart_seeds]).drop("youtube_channel_id")


def resolve_artist_uploads(
    roster: DataFrame, run_dates: Calendar, playlists: DataFrame, videos: DataFrame
) -> DataFrame:
    """Return the uploads playlist, its video IDs and the lookup ``outcome`` for each artist and run date.

    Placeholder rows and artists without a channel are excluded.
    """
    artists = exclude_placeholders(roster).dropna(subset="youtube_channel_id")
    expected = run_dates.repeat(
        artists.selectExpr("artist_name_en AS artist_name", "youtube_channel_id"),
        "snapshot_date",
    )
    with_playlist = skew_join(
        expected, playlists, ["snapshot_date", "youtube_channel_id"], "left"
    )
    return skew_join(
        with_playlist, videos, ["snapshot_date", "playlist_id"], "left"
    ).selectExpr(
        *("snapshot_date", "artist_name", "youtube_channel_id", "playlist_id"),
        """CASE
               WHEN playlist_id IS NULL THEN 'no_playlist'
               WHEN video_ids IS NULL THEN 'no_response'
               ELSE 'listed'
           END AS outcome""",
        "coalesce(video_ids, array()) AS video_ids",
    )
