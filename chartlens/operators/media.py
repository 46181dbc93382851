"""Enrich the master tables with images from charts, channels and articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.core.frames import deduplicate_by_key, union_all
from chartlens.core.skew import skew_join
from chartlens.core.storage import create_literal_df
from chartlens.functions.text import match_key, null_if_empty
from chartlens.functions.urls import larger_artwork, thumbnail_url, watch_url
from chartlens.operators.tracks import active
from chartlens.rules import INDEPENDENT_AGENCY, STORE_PLATFORM, STREAMING_PLATFORM
from chartlens.sources.responses import get_valid_payloads

_TRACK_KEY = ["artist_key", "track_key"]


def _get_latest_image(
    df: DataFrame,
    key: Column,
    image_column: str,
    order: Column | str,
    output_column: str,
) -> DataFrame:
    """Return the last non-null image for each key, according to ``order``."""
    return (
        df.dropna(subset=image_column)
        .groupBy(key)
        .agg(F.max_by(image_column, order).alias(output_column))
    )


def _coalesce_with_source(
    df: DataFrame, target: str, source_column: str, sources: dict[str, str]
) -> DataFrame:
    """Coalesce ``sources`` (label to column) into ``target``, recording the label used and whether ``target`` changed."""
    value = F.coalesce(*sources.values())
    label = F.coalesce(
        *(F.when(F.isnotnull(column), name) for name, column in sources.items())
    )
    return df.withColumns(
        {
            target: value,
            source_column: label,
            "changed": ~value.eqNullSafe(F.col(target)),
        }
    )


def get_roster_images(artists: DataFrame, artist_column: str) -> DataFrame:
    """Return the latest non-null ``artist_image_url`` for each artist name across its roster rows."""
    artist_name = F.col("artist_name_en").alias(artist_column)
    return _get_latest_image(
        artists, artist_name, "image_url", "row_id", "artist_image_url"
    )


def agency_logos(agencies: DataFrame) -> DataFrame:
    """Return each agency's ``agency_logo_url``."""
    return agencies.selectExpr("agency", "logo_url AS agency_logo_url")


def enrich_artist_images(
    artists: DataFrame, streaming_entries: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Set each roster row's image, preferring the streaming chart portrait, then stored image, then channel thumbnail."""
    portraits = _get_latest_image(
        streaming_entries,
        F.col("artist_name_master").alias("artist_name_en"),
        "artist_image_url",
        F.struct("chart_id", "chart_rank"),
        "portrait",
    )
    thumbnails = _get_latest_image(
        snapshots,
        F.col("artist_name").alias("artist_name_en"),
        "youtube_channel_thumbnail",
        "row_id",
        "thumbnail",
    )
    joined = skew_join(
        artists,
        portraits.join(thumbnails, "artist_name_en", "full"),
        "artist_name_en",
        "left",
    )
    sources = {"chart": "portrait", "stored": "image_url", "channel": "thumbnail"}
    return _coalesce_with_source(joined, "image_url", "image_source", sources).select(
        *artists.columns, "image_source", "changed"
    )


def _with_match_keys(df: DataFrame, artist_column: str) -> DataFrame:
    return df.withColumns(
        {"artist_key": match_key(artist_column), "track_key": match_key("track_name")}
    )


def enrich_track_artwork(
    tracks: DataFrame, store_entries: DataFrame, streaming_entries: DataFrame
) -> DataFrame:
    """Set each track's artwork, preferring store artwork (Japan first), then existing artwork, then the album image."""

    def get_image_candidates(df: DataFrame, image_column: str) -> DataFrame:
        return _with_match_keys(
            df.dropna(subset=["artist_name_master", "track_name", image_column]),
            "artist_name_master",
        )

    chart_position = F.struct("chart_id", "chart_rank")
    japan_position_desc = F.when(
        F.col("country") == "jp", chart_position
    ).desc_nulls_last()
    covers = deduplicate_by_key(
        get_image_candidates(store_entries, "artwork_url"),
        _TRACK_KEY,
        japan_position_desc,
        "country",
        chart_position,
    )
    albums = deduplicate_by_key(
        get_image_candidates(streaming_entries, "album_image_url"),
        _TRACK_KEY,
        chart_position.desc(),
    )
    images = covers.select(
        *_TRACK_KEY, larger_artwork("artwork_url").alias("cover")
    ).join(albums.select(*_TRACK_KEY, "album_image_url"), _TRACK_KEY, "full")
    joined = skew_join(
        _with_match_keys(tracks, "artist_name_en"), images, _TRACK_KEY, "left"
    )
    sources = {
        STORE_PLATFORM: "cover",
        "stored": "artwork_url",
        STREAMING_PLATFORM: "album_image_url",
    }
    enriched = _coalesce_with_source(joined, "artwork_url", "artwork_source", sources)
    return enriched.select(*tracks.columns, "artwork_source", "changed")


def enrich_agency_logos(
    agencies: DataFrame, artists: DataFrame, landed: DataFrame
) -> DataFrame:
    """Fill missing agency logos from Wikipedia thumbnails, flagging those rows as ``filled``.

    The result covers every agency in ``agencies`` or ``artists``, plus the placeholder agency for independent artists.
    """
    independent_agency = create_literal_df(
        agencies.sparkSession, [(INDEPENDENT_AGENCY,)], "agency string"
    )
    all_agencies = (
        union_all(
            [agencies.select("agency"), artists.select("agency"), independent_agency]
        )
        .dropna()
        .distinct()
    )
    thumbnails = get_valid_payloads(landed, "logo_summary", ["request_key"]).select(
        F.col("request_key").alias("wikipedia_title"),
        null_if_empty("payload.thumbnail.source").alias("thumbnail"),
    )
    joined = all_agencies.join(
        agencies.join(thumbnails, "wikipedia_title", "left"), "agency", "left"
    )
    enriched = joined.withColumn(
        "filled", F.expr("logo_url IS NULL AND thumbnail IS NOT NULL")
    ).withColumns(
        {
            "logo_url": F.coalesce("logo_url", "thumbnail"),
            "logo_source": F.expr("if(filled, 'wikipedia_summary', logo_source)"),
            "notes": F.expr("if(filled, wikipedia_title, notes)"),
        }
    )
    return enriched.select(*agencies.columns, "filled")


def get_latest_thumbnails(videos: DataFrame) -> DataFrame:
    """Return the last non-null thumbnail per snapshot date and video as ``seen_thumbnail``."""
    with_thumbnails = videos.dropna(subset="thumbnail_url")
    by_video = with_thumbnails.groupBy(
        "snapshot_date", F.col("video_id").alias("youtube_video_id")
    )
    return by_video.agg(F.max_by("thumbnail_url", "row_id").alias("seen_thumbnail"))


def with_images(
    tracks: DataFrame, artists: DataFrame, agencies: DataFrame, thumbnails: DataFrame
) -> DataFrame:
    """Add image and video URLs to tracks, preferring an observed thumbnail to one built from the video ID.

    ``thumbnails`` must have a ``seen_thumbnail`` column; all its other columns form the join key.
    """
    url_columns = {
        "watch_url": watch_url("youtube_video_id"),
        "thumbnail_url": F.coalesce(
            "seen_thumbnail", thumbnail_url("youtube_video_id", "default")
        ),
    }
    return (
        tracks.transform(skew_join, agency_logos(agencies), "agency", "left")
        .transform(
            skew_join,
            get_roster_images(artists, "artist_name_en"),
            "artist_name_en",
            "left",
        )
        .transform(
            skew_join, thumbnails, thumbnails.drop("seen_thumbnail").columns, "left"
        )
        .withColumns(url_columns)
        .select(*tracks.columns, "agency_logo_url", "artist_image_url", *url_columns)
    )


def build_display_details(
    tracks: DataFrame, artists: DataFrame, agencies: DataFrame, videos: DataFrame
) -> DataFrame:
    """Build image and video URLs for each active track, using thumbnails from a single snapshot of ``videos``."""
    track_columns = (
        "track_id",
        "artist_name_en",
        "track_name",
        "agency",
        "youtube_video_id",
        "artwork_url",
    )
    thumbnails = get_latest_thumbnails(videos).drop("snapshot_date")
    return with_images(
        active(tracks).select(*track_columns), artists, agencies, thumbnails
    ).drop("youtube_video_id")
