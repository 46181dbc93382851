"""Jobs that build the dashboard's leaderboards, video lists and combined report document."""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.core.calendar import Calendar
from chartlens.core.scratch import frees_scratch, materialize
from chartlens.core.storage import Location
from chartlens.functions.urls import thumbnail_url, watch_url
from chartlens.operators import leaderboards, media, songs, videos
from chartlens.plans.songs import rank_songs
from chartlens.plans.workspace import Workspace
from chartlens.rules import REPORT_RULES, ReportRules
from chartlens.session import run_concurrently
from chartlens.sources import document

_VIDEO_COLUMNS = (
    "video_rank",
    "video_id",
    "title",
    "artist_name",
    "agency",
    "selection",
)
_VELOCITY_COLUMNS = ("age_days", "hot_score", "views_per_day")
_COUNTER_COLUMNS = ("published_at", "view_count", "like_count", "comment_count")

# Maps each section to its (key field, ranking field).
_SECTION_FIELDS = {
    "agencies": ("agency", "subscribers"),
    "artists": ("artist_name", "youtube_subscribers"),
    "top_songs": ("track_id", "score"),
    "hot_songs": ("track_id", "score"),
    "youtube_hot": ("video_id", "hot_score"),
    "youtube_videos": ("video_id", "view_count"),
}


def _build_song_section(enriched_df: DataFrame) -> DataFrame:
    return songs.to_report_schema(enriched_df).selectExpr(
        "song_rank AS list_position",
        "track_id",
        "artist_name_en",
        "track_name",
        "agency",
        "sub_agency",
        "score",
        "points",
        "youtube_views",
        "platforms",
        "youtube_video_id",
        "artwork_url",
        "artist_image_url",
        "agency_logo_url",
        "watch_url",
        "thumbnail_url",
    )


def _build_video_section(
    workspace: Workspace, ranked: DataFrame, *metric_columns: str
) -> DataFrame:
    enriched_df = ranked.join(
        media.get_roster_images(workspace.table("artists"), "artist_name"),
        "artist_name",
        "left",
    ).join(media.agency_logos(workspace.table("agencies")), "agency", "left")
    url_columns = {
        "url": F.coalesce("url", watch_url("video_id")),
        "thumbnail_url": F.coalesce("thumbnail_url", thumbnail_url("video_id")),
    }
    output_columns = [
        *_VIDEO_COLUMNS,
        "sub_agency",
        *_COUNTER_COLUMNS,
        "duration_sec",
        *metric_columns,
        *url_columns,
    ]
    return (
        enriched_df.withColumns(url_columns)
        .selectExpr(*output_columns, "artist_image_url", "agency_logo_url")
        .withColumnRenamed("video_rank", "list_position")
    )


def _build_metadata(
    workspace: Workspace,
    agencies: DataFrame,
    trending: DataFrame,
    song_days: Calendar,
    rules: ReportRules,
) -> DataFrame:
    source_dates = {
        "artists": workspace.newest_date("artist_daily"),
        "songs": song_days.last,
        "videos": workspace.newest_date("video_daily"),
    }
    from_hot_lists = trending.selectExpr("bool_or(selection = 'hot_mv')").scalar()
    population = F.when(from_hot_lists, "each channel's hot music videos").otherwise(
        "all videos"
    )
    method = F.concat(
        F.lit(f"views / (age in days + {rules.age_offset_days}) among "), population
    )
    agency_list_df = agencies.selectExpr(
        "sort_array(collect_list(struct(agency_rank, agency))) AS agencies"
    )
    return agency_list_df.withColumns(source_dates).select(
        F.lit(rules.title).alias("title"),
        F.coalesce(*source_dates).alias("report_date"),
        F.lit(datetime.now(UTC)).alias("generated_at"),
        F.struct(*source_dates).alias("source_dates"),
        method.alias("hot_video_method"),
        F.col("agencies.agency").alias("agencies"),
    )


def publish_report(
    workspace: Workspace,
    song_days: Calendar,
    song_lists: Mapping[str, DataFrame] | None = None,
    rules: ReportRules = REPORT_RULES,
) -> Location:
    """Overwrite ``report.json``, ranking songs for ``song_days`` unless precomputed ``song_lists`` are provided."""
    snapshot = workspace.newest("artist_daily")
    agencies = workspace.table("agencies")
    target = workspace.output / "report.json"

    def write_artists() -> None:
        ranked = leaderboards.rank_artists_by_subscribers(
            snapshot, workspace.table("artists"), agencies
        )
        writer.write_section(
            "artists", ranked.withColumnRenamed("overall_rank", "list_position")
        )

    def write_song_list(name: str, df: DataFrame) -> DataFrame:
        writer.write_section(f"{name}_songs", _build_song_section(df))
        return df

    def write_songs() -> None:
        if song_lists:
            run_concurrently(
                workspace.spark,
                *(partial(write_song_list, *item) for item in song_lists.items()),
            )
        else:
            rank_songs(workspace, song_days, finish=write_song_list)

    def write_agencies_and_videos() -> None:
        ranked = leaderboards.rank_agencies_by_subscribers(snapshot, agencies)
        videos_df = materialize(workspace.newest("video_daily"))
        trending = materialize(
            videos.rank_trending(
                videos_df, workspace.newest_date("artist_daily"), rules
            )
        )
        run_concurrently(
            workspace.spark,
            lambda: writer.write_meta(
                _build_metadata(workspace, ranked, trending, song_days, rules)
            ),
            lambda: writer.write_section(
                "agencies", ranked.withColumnRenamed("agency_rank", "list_position")
            ),
            lambda: writer.write_section(
                "youtube_hot",
                _build_video_section(workspace, trending, *_VELOCITY_COLUMNS),
            ),
            lambda: writer.write_section(
                "youtube_videos",
                _build_video_section(
                    workspace, videos.rank_most_viewed(videos_df, rules)
                ),
            ),
        )

    with document.new_document(target, list(_SECTION_FIELDS)) as writer:
        run_concurrently(
            workspace.spark, write_songs, write_artists, write_agencies_and_videos
        )
    return target


@frees_scratch
def report_document(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ReportRules = REPORT_RULES,
) -> DataFrame:
    """Publish the dashboard report of agencies, artists, songs and videos, then read it back and return a summary."""
    workspace = Workspace(spark, data_dir, output_dir)
    report = publish_report(workspace, workspace.ranking_days().newest(), rules=rules)
    types = {
        field: dtype
        for pair in _SECTION_FIELDS.values()
        for field, dtype in zip(pair, ("string", "double"))
    }
    entries = document.read_entries(
        report, ", ".join(f"{field} {dtype}" for field, dtype in types.items())
    )
    summary = F.coalesce(
        *(
            F.when(
                F.col("section") == name,
                F.struct(F.col(key).alias("entry_id"), F.col(measure).alias("measure")),
            )
            for name, (key, measure) in _SECTION_FIELDS.items()
        )
    )
    report_date = document.read_meta(report, "report_date date").scalar()
    return entries.withColumns(
        {"outline": summary, "report_date": report_date}
    ).selectExpr(
        "section",
        "list_position",
        "report_date",
        "outline.entry_id",
        "agency",
        "outline.measure",
    )


@frees_scratch
def artist_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all artists by subscribers in the latest snapshot, overall and within their agency."""
    workspace = Workspace(spark, data_dir)
    snapshot = workspace.newest("artist_daily")
    return leaderboards.rank_artists_by_subscribers(
        snapshot, workspace.table("artists"), workspace.table("agencies")
    )


@frees_scratch
def agency_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agencies by their artists' total subscribers in the latest snapshot."""
    workspace = Workspace(spark, data_dir)
    return leaderboards.rank_agencies_by_subscribers(
        workspace.newest("artist_daily"), workspace.table("agencies")
    )


@frees_scratch
def trending_videos(
    spark: SparkSession, data_dir: str, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """List the videos with the highest view velocity (views relative to age) in the latest snapshot."""
    workspace = Workspace(spark, data_dir)
    ranked = videos.rank_trending(
        workspace.newest("video_daily"), workspace.newest_date("artist_daily"), rules
    )
    return ranked.selectExpr(*_VIDEO_COLUMNS, "view_count", *_VELOCITY_COLUMNS)


@frees_scratch
def most_viewed_videos(
    spark: SparkSession, data_dir: str, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """List the most-viewed videos in the latest snapshot."""
    ranked = videos.rank_most_viewed(
        Workspace(spark, data_dir).newest("video_daily"), rules
    )
    return ranked.selectExpr(*_VIDEO_COLUMNS, *_COUNTER_COLUMNS)
