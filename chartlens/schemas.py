"""Explicit schemas for the stored tables and provider responses.

Schemas are never inferred: provider IDs and tickers are strings whose leading zeros must be preserved.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSchema:
    """A flat table's DDL schema and natural key. A later row supersedes an earlier one with the same key."""

    ddl: str
    key: tuple[str, ...]

    @property
    def types(self) -> dict[str, str]:
        """The Spark type of each column, in column order."""
        return dict(column.split() for column in self.ddl.split(","))


CHART_TABLES = ("apple_chart", "line_chart", "weekly_chart")
SNAPSHOT_TABLES = ("artist_daily", "video_daily", "stock_daily", *CHART_TABLES)
# Master tables that start empty and are populated by jobs.
DERIVED_MASTER_TABLES = ("tracks", "artist_crosswalk", "track_crosswalk")
MASTER_TABLES = ("agencies", "artists", *DERIVED_MASTER_TABLES)

# Deduplication keys: one row per day, even if an artist changes agency or a video appears in several lists.
ARTIST_DAY_KEY = ("artist_name", "snapshot_date")
VIDEO_DAY_KEY = ("video_id", "snapshot_date")

ISSUE_KEY = ("snapshot_date", "chart_id")
_CHART_PLACE_KEY = (*ISSUE_KEY, "chart_rank")

TABLES = {
    "agencies": TableSchema(
        """agency string, logo_url string, logo_source string, notes string, wikipedia_title string, ticker string,
        market string, exchange_name string, quote_symbol string""",
        key=("agency",),
    ),
    "artists": TableSchema(
        """row_id bigint, artist_name_en string, agency string, sub_agency string, artist_name_ja string,
        youtube_channel_id string, apple_artist_id string, wikipedia_title_ja string, wikipedia_title_en string,
        status string, notes string, image_url string, source_file string""",
        key=("artist_name_en",),
    ),
    "tracks": TableSchema(
        """track_id string, agency string, sub_agency string, artist_name_en string, track_name string,
        release_date date, track_type string, youtube_video_id string, artwork_url string,
        selection_reason array<string>, status string, platforms array<string>, first_seen date, last_seen date""",
        key=("track_id",),
    ),
    "artist_crosswalk": TableSchema(
        """platform string, external_artist_id string, artist_name_en string, source_file string, match_status string,
        observed_name string, first_seen date, last_seen date, notes string""",
        key=("platform", "external_artist_id"),
    ),
    "track_crosswalk": TableSchema(
        """platform string, external_track_id string, artist_name_en string, track_name string, source_file string,
        match_status string, observed_artist_name string, observed_track_name string, first_seen date, last_seen date,
        notes string""",
        key=("platform", "external_track_id"),
    ),
    "artist_spellings": TableSchema(
        """row_id bigint, platform string, external_artist_id string, locale string, observed_name string,
        track_titles array<string>, first_seen date, match_status string, artist_name_en string""",
        key=("platform", "external_artist_id"),
    ),
    "apple_chart": TableSchema(
        """row_id bigint, landed_at timestamp, snapshot_date date, chart_id string, country string, chart_rank int,
        feed_updated string, track_name string, artist_name_local string, apple_artist_id string,
        apple_track_id string, release_date date, artwork_url string, in_genre boolean, agency string,
        sub_agency string, artist_name_master string""",
        key=_CHART_PLACE_KEY,
    ),
    "line_chart": TableSchema(
        """row_id bigint, landed_at timestamp, snapshot_date date, chart_id string, chart_date date, chart_rank int,
        rank_variation int, is_new boolean, track_name string, line_track_id string, score double,
        listened_count bigint, like_count bigint, artist_image_url string, album_image_url string,
        artist_name_local string, line_artist_id string, agency string, sub_agency string, artist_name_master string,
        match_status string, source_entry_url string""",
        key=_CHART_PLACE_KEY,
    ),
    "weekly_chart": TableSchema(
        """row_id bigint, landed_at timestamp, snapshot_date date, chart_id string, chart_rank int, track_name string,
        spaceshower_song_id string, artist_name_local string, spaceshower_artist_id string, agency string,
        sub_agency string, artist_name_master string, match_status string, source_entry_url string""",
        key=_CHART_PLACE_KEY,
    ),
    "artist_daily": TableSchema(
        """row_id bigint, landed_at timestamp, snapshot_date date, agency string, sub_agency string,
        artist_name string, youtube_subscribers bigint, youtube_total_views bigint, youtube_video_count bigint,
        youtube_channel_thumbnail string, wikipedia_pv_ja bigint, wikipedia_pv_en bigint""",
        key=("snapshot_date", "agency", "artist_name"),
    ),
    "video_daily": TableSchema(
        """row_id bigint, landed_at timestamp, snapshot_date date, agency string, sub_agency string,
        artist_name string, youtube_channel_id string, selection string, list_rank int, video_id string, title string,
        url string, published_at date, view_count bigint, like_count bigint, comment_count bigint,
        thumbnail_url string, duration_sec int, category_id string""",
        key=("snapshot_date", "video_id", "selection"),
    ),
    "stock_daily": TableSchema(
        """row_id bigint, landed_at timestamp, snapshot_date date, trade_date date, agency string, ticker string,
        market string, exchange_name string, quote_symbol string, currency string, open_price double,
        high_price double, low_price double, close_price double, volume bigint""",
        key=("snapshot_date", "agency"),
    ),
    "landed_files": TableSchema(
        """file_id bigint, landed_at timestamp, feed string, run_date date, request_key string, locale string,
        http_status int, body string""",
        key=("file_id",),
    ),
}

# Primary key of each master table. An artist may have several roster rows, so the roster is keyed by row ID.
MASTER_KEYS = {
    name: ("row_id",) if name == "artists" else TABLES[name].key
    for name in MASTER_TABLES
}

# JSON payload schema for each feed, limited to the fields the library reads.
PAYLOAD_SCHEMAS = {
    "country_chart": """
        feed struct<updated string, results array<struct<
            id string, name string, artistId string, artistName string, releaseDate string, artworkUrl100 string,
            genres array<struct<genreId string>>>>>""",
    "daily_chart": """
        response struct<result struct<chart struct<chartDate string, items struct<tracks array<struct<
            trackId string, trackTitle string, listenedCount bigint, likeCount bigint, album struct<imageUrl string>,
            artists array<struct<artistId string, artistName string, imageUrl string>>,
            rank struct<currentRank int, rankVariation int, isNew boolean, score double>>>>>>>""",
    "weekly_issue": """
        date string, prevHosoDate string,
        ranking array<struct<rank string, songId string, songTitle string, artistId string, artistName string>>""",
    "channel_stats": """
        items array<struct<
            id string, snippet struct<title string, thumbnails struct<default struct<url string>>>,
            statistics struct<subscriberCount string, viewCount string, videoCount string>>>""",
    "channel_uploads": """
        items array<struct<
            contentDetails struct<videoId string, videoPublishedAt string>, snippet struct<title string>>>""",
    "channel_details": """
        items array<struct<id string, contentDetails struct<relatedPlaylists struct<uploads string>>>>""",
    "playlist_items": "items array<struct<contentDetails struct<videoId string>>>",
    "channel_top": """
        items array<struct<id struct<videoId string>, snippet struct<publishedAt string, title string>>>""",
    "video_details": """
        items array<struct<
            id string,
            snippet struct<title string, publishedAt string, categoryId string,
                thumbnails struct<medium struct<url string>, default struct<url string>>>,
            statistics struct<viewCount string, likeCount string, commentCount string>,
            contentDetails struct<duration string>>>""",
    "pageviews": "items array<struct<views bigint>>",
    "artist_search": "results array<struct<artistName string, artistId string, primaryGenreName string>>",
    "channel_search": "items array<struct<snippet struct<channelTitle string, channelId string>>>",
    "price_bars": """
        chart struct<error string, result array<struct<
            meta struct<currency string, regularMarketPrice double>, timestamp array<bigint>,
            indicators struct<quote array<struct<
                open array<double>, high array<double>, low array<double>, close array<double>,
                volume array<bigint>>>>>>>""",
    "logo_summary": "thumbnail struct<source string>",
}
