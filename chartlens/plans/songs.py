"""Song scoring and ranking jobs. Those with ``as_of`` process that date, or backfill all dates in one pass if omitted."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartlens.core.calendar import Calendar
from chartlens.core.scratch import frees_scratch, materialize
from chartlens.core.snapshots import get_latest_records, get_latest_snapshot
from chartlens.operators import media, metrics, points, songs, tracks
from chartlens.plans.workspace import Workspace
from chartlens.rules import SCORING_RULES, ScoringRules
from chartlens.schemas import TABLES
from chartlens.session import run_concurrently

SONG_LISTS = ("top", "hot")

_RANKED_SONG_COLUMNS = (
    "as_of",
    "song_rank",
    "track_id",
    "artist_name_en",
    "track_name",
    "agency",
    "score",
)


def _compute_track_counters(
    track_master_df: DataFrame, videos_df: DataFrame
) -> DataFrame:
    latest_videos_df = get_latest_records(videos_df, TABLES["video_daily"].key)
    return tracks.compute_daily_counters(
        latest_videos_df,
        materialize(tracks.match_videos_to_tracks(videos_df, track_master_df)),
    )


def rank_songs(
    work: Workspace,
    days: Calendar,
    list_names: Sequence[str] = SONG_LISTS,
    rules: ScoringRules = SCORING_RULES,
    finish: Callable[[str, DataFrame], DataFrame] = lambda _, df: materialize(df),
    entries: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Rank the named song lists for ``days`` and add images. Chart and video processing is shared across the lists.

    ``finish`` is called with each list's name and DataFrame as soon as it is ranked, and materializes it by default.
    Chart entries are scored here unless ``entries`` provides the result of ``points.get_attributed_entries`` for ``days``.
    """
    track_master_df = work.table("tracks")
    videos_df = work.table("video_daily")

    def compute_video_counters() -> tuple[DataFrame, Calendar]:
        snapshot_days = days.in_force(work.days("video_daily"))
        snapshots_df = videos_df.filter(snapshot_days.contains())
        return (
            materialize(
                days.carry_forward(
                    _compute_track_counters(track_master_df, snapshots_df),
                    snapshot_days,
                )
            ),
            snapshot_days,
        )

    points_df, (counters_df, snapshot_days) = run_concurrently(
        work.spark,
        lambda: points.compute_track_points_by_date(
            work.chart_rows(), track_master_df, days, rules, entries
        ),
        compute_video_counters,
    )

    def add_images(ranked_df: DataFrame) -> DataFrame:
        """Add images to a materialized list. It is small, so semi-join the masters and videos to it before any shuffle."""
        details_df = tracks.active(track_master_df).select(
            "track_id", "sub_agency", "youtube_video_id", "artwork_url"
        )
        details_df = materialize(details_df.join(ranked_df, "track_id", "left_semi"))
        ranked_videos_df = videos_df.join(
            details_df.selectExpr("youtube_video_id AS video_id"),
            "video_id",
            "left_semi",
        )
        thumbnails_df = days.carry_forward(
            media.get_latest_thumbnails(
                ranked_videos_df.filter(snapshot_days.contains())
            ),
            snapshot_days,
        )
        artists_df = work.table("artists").join(
            ranked_df, "artist_name_en", "left_semi"
        )
        enriched_df = ranked_df.join(details_df, "track_id", "left").select(
            *ranked_df.columns, *details_df.columns[1:]
        )
        return media.with_images(
            enriched_df,
            artists_df,
            work.table("agencies"),
            thumbnails_df.drop("snapshot_date"),
        )

    def rank_list(name: str) -> DataFrame:
        if name == "top":
            ranked_df = songs.top_songs(
                points.compute_window_points(points_df, "track_id", days, rules),
                counters_df,
                track_master_df,
                rules,
            )
        else:
            ranked_df = songs.hot_songs(
                points.compute_breakout_signals(points_df, days, rules),
                counters_df,
                track_master_df,
                rules,
            )
        return finish(name, add_images(materialize(ranked_df)))

    return dict(
        zip(
            list_names,
            run_concurrently(
                work.spark, *(partial(rank_list, name) for name in list_names)
            ),
            strict=True,
        )
    )


def publish_song_lists(
    work: Workspace,
    days: Calendar,
    list_names: Sequence[str] = SONG_LISTS,
    rules: ScoringRules = SCORING_RULES,
    entries: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Rank the named lists and write each as date-partitioned CSV."""
    rankings = rank_songs(work, days, list_names, rules, entries=entries)
    write_ranking = partial(
        work.write_dated_csv, date_column="as_of", order=["song_rank"], days=days
    )
    run_concurrently(
        work.spark,
        *(partial(write_ranking, f"{name}_songs", df) for name, df in rankings.items()),
    )
    return rankings


@frees_scratch
def top_songs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
    rules: ScoringRules = SCORING_RULES,
) -> DataFrame:
    """Rank the TOP songs by a week of chart points blended with video views."""
    work = Workspace(spark, data_dir, output_dir)
    ranked_df = publish_song_lists(work, work.ranking_days(as_of), ["top"], rules)[
        "top"
    ]
    return ranked_df.selectExpr(
        *_RANKED_SONG_COLUMNS,
        "chart_points",
        "chart_norm",
        "youtube_views",
        "youtube_norm",
        "platforms",
    )


@frees_scratch
def hot_songs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
    rules: ScoringRules = SCORING_RULES,
) -> DataFrame:
    """Rank the HOT songs by three days of chart momentum blended with video engagement."""
    work = Workspace(spark, data_dir, output_dir)
    ranked_df = publish_song_lists(work, work.ranking_days(as_of), ["hot"], rules)[
        "hot"
    ]
    momentum_columns = ("chart_delta", "chart_recent", "chart_prev", "is_new_hits")
    return ranked_df.selectExpr(
        *_RANKED_SONG_COLUMNS, *momentum_columns, "chart_norm", "youtube_norm"
    )


@frees_scratch
def resolve_chart_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every attributed chart title to a master track, falling back to a hashed ID."""
    work = Workspace(spark, data_dir)
    return tracks.resolve_titles(
        materialize(tracks.get_charted_titles(work.entries())), work.table("tracks")
    )


@frees_scratch
def track_chart_points(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    rules: ScoringRules = SCORING_RULES,
) -> DataFrame:
    """Sum each track's points over seven days of daily charts and two weekly issues."""
    work = Workspace(spark, data_dir)
    days = work.ranking_days(as_of)
    points_df = points.compute_track_points_by_date(
        work.chart_rows(), work.table("tracks"), days, rules
    )
    totals_df = points.compute_window_points(points_df, "track_id", days, rules)
    return totals_df.withColumn(
        "platforms", points.decode_source_mask("sources", rules)
    ).drop("sources")


@frees_scratch
def track_breakout_signals(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    rules: ScoringRules = SCORING_RULES,
) -> DataFrame:
    """Compare each track's last three days of points with the previous three, and add debut and climb bonuses."""
    work = Workspace(spark, data_dir)
    days = work.ranking_days(as_of)
    points_df = points.compute_track_points_by_date(
        work.chart_rows(), work.table("tracks"), days, rules
    )
    return points.compute_breakout_signals(points_df, days, rules).drop("sources")


@frees_scratch
def comeback_trajectories(
    spark: SparkSession, data_dir: str, rules: ScoringRules = SCORING_RULES
) -> DataFrame:
    """Compute each release's chart points by week since its release date, to compare comeback performance over time."""
    work = Workspace(spark, data_dir)
    charts_df = work.chart_rows()
    track_master_df = work.table("tracks")
    return points.compute_release_curves(
        points.compute_track_points_by_date(
            charts_df, track_master_df, Calendar.of(charts_df), rules
        ),
        track_master_df,
    )


@frees_scratch
def track_daily_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map videos to tracks, and write each track's most-viewed video and its counters per day."""
    work = Workspace(spark, data_dir, output_dir)
    counters_df = _compute_track_counters(
        work.table("tracks"), work.table("video_daily")
    )
    return (
        work.write_dated_table("fact_track_daily", counters_df)
        .read()
        .selectExpr(*counters_df.columns)
    )


@frees_scratch
def track_counter_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's 7- and 28-day deltas and its weekly growth."""
    work = Workspace(spark, data_dir)
    return metrics.compute_track_deltas(
        _compute_track_counters(work.table("tracks"), work.table("video_daily"))
    )


@frees_scratch
def track_display_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every active track with the images and links used in rankings and reports."""
    work = Workspace(spark, data_dir)
    master_dfs = (work.table(name) for name in ("tracks", "artists", "agencies"))
    return media.build_display_details(
        *master_dfs, get_latest_snapshot(work.table("video_daily"))
    )
