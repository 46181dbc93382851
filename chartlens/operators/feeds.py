"""Parse landed provider responses into typed rows. Failed and malformed responses are skipped without raising."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.core.frames import explode_with_position, deduplicate_by_key
from chartlens.functions import parsing
from chartlens.functions.text import null_if_empty
from chartlens.functions.urls import larger_artwork
from chartlens.rules import TRACKED_GENRE_ID
from chartlens.sources.responses import REQUEST_KEY_COLUMNS, get_valid_payloads

DEFAULT_CURRENCY = "KRW"

_DAILY_REQUEST_KEY = ("run_date", "request_key")

# Field paths of the video ID and publication timestamp in each channel listing feed's items.
_LISTING_FIELDS = {
    "channel_uploads": ("contentDetails.videoId", "contentDetails.videoPublishedAt"),
    "channel_top": ("id.videoId", "snippet.publishedAt"),
}


def _clean_provider_id(raw_id: Column | str) -> Column:
    return null_if_empty(F.trim(raw_id))


def country_chart_rows(landed: DataFrame) -> DataFrame:
    """Parse store chart entries for each run. The feed has no rank field, so rank is derived from array position."""
    responses = get_valid_payloads(landed, "country_chart", REQUEST_KEY_COLUMNS)
    return explode_with_position(
        responses, "payload.feed.results", "chart_rank"
    ).select(
        F.col("run_date").alias("snapshot_date"),
        F.col("request_key").alias("chart_id"),
        F.col("locale").alias("country"),
        "chart_rank",
        null_if_empty("payload.feed.updated").alias("feed_updated"),
        null_if_empty("item.id").alias("apple_track_id"),
        null_if_empty("item.name").alias("track_name"),
        null_if_empty("item.artistId").alias("apple_artist_id"),
        null_if_empty("item.artistName").alias("artist_name_local"),
        parsing.parse_as("item.releaseDate", "date").alias("release_date"),
        larger_artwork(null_if_empty("item.artworkUrl100")).alias("artwork_url"),
        F.array_contains("item.genres.genreId", TRACKED_GENRE_ID)
        .eqNullSafe(True)
        .alias("in_genre"),
    )


def parse_daily_charts(landed: DataFrame) -> DataFrame:
    """Parse streaming chart entries for each run, attributing each track to its first listed artist."""
    responses = get_valid_payloads(
        landed, "daily_chart", _DAILY_REQUEST_KEY
    ).selectExpr(
        "run_date AS snapshot_date",
        "request_key AS chart_id",
        "payload.response.result.chart AS chart",
    )
    tracks = explode_with_position(responses, "chart.items.tracks", "list_position")
    return tracks.withColumn("artist", F.get("item.artists", 0)).select(
        "snapshot_date",
        "chart_id",
        "list_position",
        F.coalesce(parsing.loose_date("chart.chartDate"), "snapshot_date").alias(
            "chart_date"
        ),
        F.expr("item.rank.currentRank AS chart_rank"),
        F.expr("item.rank.rankVariation AS rank_variation"),
        F.expr("item.rank.isNew IS TRUE AS is_new"),
        _clean_provider_id("item.trackId").alias("line_track_id"),
        null_if_empty("item.trackTitle").alias("track_name"),
        F.expr("item.rank.score AS score"),
        F.expr("item.listenedCount AS listened_count"),
        F.expr("item.likeCount AS like_count"),
        null_if_empty("artist.imageUrl").alias("artist_image_url"),
        null_if_empty("item.album.imageUrl").alias("album_image_url"),
        _clean_provider_id("artist.artistId").alias("line_artist_id"),
        null_if_empty("artist.artistName").alias("artist_name_local"),
    )


def weekly_chart_rows(landed: DataFrame) -> DataFrame:
    """Parse weekly chart entries, dated by broadcast, from the latest non-empty response for each issue."""
    responses = get_valid_payloads(landed, "weekly_issue").select(
        F.coalesce(parsing.parse_slash_date("payload.date"), "run_date").alias(
            "snapshot_date"
        ),
        F.col("request_key").alias("chart_id"),
        parsing.date_in_path("payload.prevHosoDate").alias("previous_date"),
        "payload.ranking",
        "file_id",
    )
    has_entries = F.expr("(size(ranking) > 0) IS TRUE")
    issues = deduplicate_by_key(
        responses, ["snapshot_date", "chart_id"], has_entries.desc(), F.desc("file_id")
    )
    return explode_with_position(issues, "ranking", "list_position").select(
        "snapshot_date",
        "chart_id",
        "list_position",
        parsing.parse_count("item.rank", "int").alias("chart_rank"),
        "previous_date",
        _clean_provider_id("item.songId").alias("spaceshower_song_id"),
        null_if_empty("item.songTitle").alias("track_name"),
        _clean_provider_id("item.artistId").alias("spaceshower_artist_id"),
        null_if_empty("item.artistName").alias("artist_name_local"),
        "file_id",
    )


def parse_price_responses(landed: DataFrame) -> DataFrame:
    """Parse each run's quote responses into a ``price`` from the last complete bar, or a failure ``reason``.

    Bars arrive as parallel arrays that may contain nulls. If no bar is complete, fall back to the quoted market price
    and the run date.
    """
    responses = get_valid_payloads(landed, "price_bars", _DAILY_REQUEST_KEY)
    last_bar_index = """
        array_max(transform(
            bars.close, (close, at) -> if(close IS NOT NULL AND get(result.timestamp, at) IS NOT NULL, at, NULL)
        ))
    """
    with_last_bar = (
        responses.withColumn("result", F.get("payload.chart.result", 0))
        .withColumn("bars", F.get("result.indicators.quote", 0))
        .withColumn("bar", F.expr(last_bar_index))
    )
    price = F.struct(
        F.coalesce(
            parsing.epoch_to_utc_date(F.get("result.timestamp", "bar")), "run_date"
        ).alias("trade_date"),
        F.coalesce(
            null_if_empty("result.meta.currency"), F.lit(DEFAULT_CURRENCY)
        ).alias("currency"),
        F.get("bars.open", "bar").alias("open_price"),
        F.get("bars.high", "bar").alias("high_price"),
        F.get("bars.low", "bar").alias("low_price"),
        F.coalesce(F.get("bars.close", "bar"), "result.meta.regularMarketPrice").alias(
            "close_price"
        ),
        F.get("bars.volume", "bar").alias("volume"),
    )
    reason = """
        CASE
            WHEN payload.chart.error IS NOT NULL THEN 'provider_error'
            WHEN result IS NULL THEN 'no_result'
            WHEN price.close_price IS NULL THEN 'no_price'
        END AS reason
    """
    return with_last_bar.withColumn("price", price).selectExpr(
        *landed.columns, "price", reason
    )


def build_share_price_rows(responses: DataFrame, agencies: DataFrame) -> DataFrame:
    """Build a share price row per listed agency and run from the output of :func:`parse_price_responses`."""
    quotes = responses.filter("reason IS NULL").selectExpr(
        "run_date AS snapshot_date", "request_key AS quote_symbol", "price.*"
    )
    listings = agencies.select(
        "agency", "ticker", "market", "exchange_name", "quote_symbol"
    )
    return quotes.join(listings, "quote_symbol").select(
        "snapshot_date",
        *listings.columns,
        "trade_date",
        "currency",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
    )


def _parse_batch_items(
    landed: DataFrame, feed: str, id_column: str, *value_columns: Column
) -> DataFrame:
    """Parse a batched feed into one row per run and ID. IDs can repeat across batches; keep the last occurrence."""
    items = explode_with_position(
        get_valid_payloads(landed, feed), "payload.items", "_position"
    ).filter("item.id != ''")
    records = items.select(
        F.col("run_date").alias("snapshot_date"),
        F.col("item.id").alias(id_column),
        *value_columns,
        "file_id",
        "_position",
    )
    return deduplicate_by_key(
        records, ["snapshot_date", id_column], F.desc("file_id"), F.desc("_position")
    ).drop("_position")


def channel_stats(landed: DataFrame) -> DataFrame:
    """Parse each channel's cumulative counters per run, including the source ``file_id``."""
    return _parse_batch_items(
        landed,
        "channel_stats",
        "youtube_channel_id",
        null_if_empty("item.snippet.title").alias("channel_title"),
        parsing.parse_count("item.statistics.subscriberCount").alias("subscribers"),
        parsing.parse_count("item.statistics.viewCount").alias("total_views"),
        parsing.parse_count("item.statistics.videoCount").alias("video_count"),
        null_if_empty("item.snippet.thumbnails.default.url").alias("thumbnail_url"),
    )


def video_details(landed: DataFrame) -> DataFrame:
    """Parse each video's metadata and cumulative counters per run."""
    thumbnails = [
        null_if_empty(f"item.snippet.thumbnails.{size}.url")
        for size in ("medium", "default")
    ]
    return _parse_batch_items(
        landed,
        "video_details",
        "video_id",
        null_if_empty("item.snippet.title").alias("title"),
        null_if_empty("item.snippet.categoryId").alias("category_id"),
        parsing.parse_iso_timestamp_date("item.snippet.publishedAt").alias(
            "published_at"
        ),
        parsing.parse_count("item.statistics.viewCount").alias("view_count"),
        parsing.parse_count("item.statistics.likeCount").alias("like_count"),
        parsing.parse_count("item.statistics.commentCount").alias("comment_count"),
        F.coalesce(*thumbnails).alias("thumbnail_url"),
        parsing.duration_seconds("item.contentDetails.duration").alias("duration_sec"),
    ).drop("file_id")


def upload_playlists(landed: DataFrame) -> DataFrame:
    """Return the last non-empty uploads ``playlist_id`` for each channel and run."""
    items = explode_with_position(
        get_valid_payloads(landed, "channel_details"), "payload.items", "position"
    )
    playlists = items.withColumn(
        "playlist_id", F.col("item.contentDetails.relatedPlaylists.uploads")
    )
    by_channel = playlists.filter("item.id != '' AND playlist_id != ''").groupBy(
        F.col("run_date").alias("snapshot_date"),
        F.col("item.id").alias("youtube_channel_id"),
    )
    return by_channel.agg(
        F.max_by("playlist_id", F.struct("file_id", "position")).alias("playlist_id")
    )


def parse_playlist_videos(landed: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` video IDs, in order, from each playlist's latest valid response per run."""
    video_ids = F.expr(
        "coalesce(filter(payload.items.contentDetails.videoId, id -> id != ''), array())"
    )
    return get_valid_payloads(landed, "playlist_items", _DAILY_REQUEST_KEY).select(
        F.col("run_date").alias("snapshot_date"),
        F.col("request_key").alias("playlist_id"),
        F.slice(video_ids, 1, limit).alias("video_ids"),
    )


def parse_video_listings(
    landed: DataFrame, feed: str, limit: int | None = None, every_run: bool = True
) -> DataFrame:
    """Parse each channel's ``channel_uploads`` or ``channel_top`` listing in order, up to ``limit`` videos if set.

    Items without a video ID are dropped before positions are assigned. If ``every_run`` is false, only each channel's
    latest listing is used.
    """
    id_field, published_field = _LISTING_FIELDS[feed]
    responses = get_valid_payloads(
        landed, feed, _DAILY_REQUEST_KEY if every_run else ["request_key"]
    )
    items = F.expr(f"filter(payload.items, item -> item.{id_field} != '')")
    return explode_with_position(
        responses, items if limit is None else F.slice(items, 1, limit), "position"
    ).select(
        F.col("run_date").alias("snapshot_date"),
        F.col("request_key").alias("youtube_channel_id"),
        "feed",
        "position",
        F.col(f"item.{id_field}").alias("video_id"),
        null_if_empty("item.snippet.title").alias("listed_title"),
        parsing.parse_iso_timestamp_date(f"item.{published_field}").alias(
            "listed_date"
        ),
    )


def parse_article_views(landed: DataFrame) -> DataFrame:
    """Sum page views per article and language over the week each run fetched. Views are null, not 0, without items."""
    return get_valid_payloads(landed, "pageviews", REQUEST_KEY_COLUMNS).selectExpr(
        "run_date",
        "request_key AS article",
        "locale AS lang",
        """CASE WHEN size(payload.items) > 0
               THEN aggregate(payload.items, 0L, (total, day) -> total + coalesce(day.views, 0))
           END AS views""",
    )
