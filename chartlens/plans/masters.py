"""Jobs that maintain the master tables: the two crosswalks, the track master and all images.

Each ``update_...`` step saves its changed rows as a new version under ``state/`` for later steps and runs.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from chartlens.core.calendar import Calendar
from chartlens.core.frames import union_all
from chartlens.core.scratch import frees_scratch, materialize
from chartlens.errors import InvalidInputError
from chartlens.operators import identity, master_log, media, tracks, videos
from chartlens.operators.master_log import NAME_LOG_SCHEMA, STATE_LOG_SCHEMA
from chartlens.plans.inventory import DailyCheckpoint, refresh_inventory
from chartlens.plans.workspace import Workspace
from chartlens.schemas import (
    CHART_TABLES,
    DERIVED_MASTER_TABLES,
    MASTER_KEYS,
    MASTER_TABLES,
    TABLES,
)
from chartlens.session import run_concurrently
from chartlens.sources.partitioned import DatePartitionedTable

_ENTITIES = ("artist", "track")


def _validate_master_table(table: str, allowed_tables: tuple[str, ...]) -> None:
    if table not in allowed_tables:
        raise InvalidInputError(
            f"{table} is none of the master tables {', '.join(allowed_tables)}"
        )


def _build_owner_suggestions(
    workspace: Workspace, observations: DataFrame
) -> DataFrame:
    return identity.suggest_owners(
        identity.get_observed_ids(observations, "artist"), workspace.current("artists")
    )


def update_artist_crosswalk(workspace: Workspace, observations: DataFrame) -> DataFrame:
    """Merge the artist IDs from chart observations into the artist crosswalk."""
    suggestions = materialize(_build_owner_suggestions(workspace, observations))
    merged = workspace.save_master(
        "artist_crosswalk",
        identity.merge_artist_crosswalk(
            workspace.table("artist_crosswalk"), suggestions
        ),
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.write_report(
            "artist_review_queue", identity.build_review_queue(merged, suggestions)
        ),
        lambda: workspace.write_report(
            "artist_match_counts", identity.count_by_match_status(merged, "artist")
        ),
    )
    return merged


def update_track_crosswalk(workspace: Workspace, observations: DataFrame) -> DataFrame:
    """Merge the track IDs from chart observations into the track crosswalk. Run after ``update_artist_crosswalk``."""
    track_ids = identity.get_observed_ids(observations, "track")
    merged = workspace.save_master(
        "track_crosswalk",
        identity.merge_track_crosswalk(
            workspace.table("track_crosswalk"),
            track_ids,
            workspace.table("artist_crosswalk"),
        ),
    )
    workspace.write_report(
        "track_match_counts", identity.count_by_match_status(merged, "track")
    )
    return merged


def update_track_master(workspace: Workspace) -> DataFrame:
    """Merge the crosswalk's tracks into the track master."""
    groups = materialize(
        tracks.build_canonical_groups(workspace.table("track_crosswalk"))
    )
    merged = workspace.save_master(
        "tracks",
        tracks.merge_master(
            workspace.table("tracks"),
            groups,
            workspace.current("artists"),
            workspace.newest("video_daily"),
        ),
    )
    workspace.write_report("track_coverage", tracks.coverage(merged))
    return merged


def _save_enriched(
    workspace: Workspace, table: str, df: DataFrame, report_name: str, *count_exprs: str
) -> DataFrame:
    df = materialize(df)
    save = workspace.revise_master if "changed" in df.columns else workspace.save_master
    run_concurrently(
        workspace.spark,
        lambda: save(table, df),
        lambda: workspace.write_report(
            report_name, df.selectExpr("count(*) AS total", *count_exprs)
        ),
    )
    return df


def update_artist_images(workspace: Workspace) -> DataFrame:
    """Refresh the roster's images."""
    df = media.enrich_artist_images(
        workspace.table("artists"),
        workspace.newest("line_chart"),
        workspace.newest("artist_daily"),
    )
    return _save_enriched(
        workspace, "artists", df, "artist_images", "count_if(changed) AS changed"
    )


def update_track_artwork(workspace: Workspace) -> DataFrame:
    """Refresh the track master's artwork."""
    df = media.enrich_track_artwork(
        workspace.table("tracks"),
        workspace.newest("apple_chart"),
        workspace.newest("line_chart"),
    )
    count_exprs = "count_if(changed) AS changed", "count(artwork_url) AS with_artwork"
    return _save_enriched(workspace, "tracks", df, "track_artwork", *count_exprs)


def update_agency_logos(workspace: Workspace) -> DataFrame:
    """Add missing agencies and fill in missing logos."""
    df = media.enrich_agency_logos(
        workspace.table("agencies"), workspace.table("artists"), workspace.landed()
    )
    return _save_enriched(
        workspace, "agencies", df, "agency_logos", "count_if(filled) AS filled"
    )


@frees_scratch
def mine_observed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every artist and track ID ever charted, with the dates it was seen and its latest names."""
    observations = materialize(identity.sightings(Workspace(spark, data_dir).entries()))
    return union_all(
        identity.get_observed_ids(observations, entity) for entity in _ENTITIES
    )


@frees_scratch
def match_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every artist name variant seen on a chart to the roster, rejecting ambiguous matches."""
    workspace = Workspace(spark, data_dir)
    return identity.match_names(workspace.entries(), workspace.current("artists"))


@frees_scratch
def suggest_artist_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a roster artist for every charted artist ID, with the match reason."""
    workspace = Workspace(spark, data_dir)
    return _build_owner_suggestions(
        workspace, identity.sightings(workspace.entries())
    ).drop("suggested_agency")


@frees_scratch
def merge_artist_crosswalk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract artist IDs from all chart history and merge them into the crosswalk, preserving confirmed matches."""
    workspace = Workspace(spark, data_dir, output_dir, optional=DERIVED_MASTER_TABLES)
    return update_artist_crosswalk(workspace, identity.sightings(workspace.entries()))


@frees_scratch
def match_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the artist crosswalk merge, returning each charted ID's suggested match and resulting status."""
    workspace = Workspace(spark, data_dir, optional=DERIVED_MASTER_TABLES)
    suggestions = materialize(
        _build_owner_suggestions(workspace, identity.sightings(workspace.entries()))
    )
    merged = identity.merge_artist_crosswalk(
        workspace.table("artist_crosswalk"), suggestions
    )
    return identity.build_review_queue(merged, suggestions)


@frees_scratch
def merge_track_crosswalk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract track IDs from all chart history and merge them into the crosswalk, inheriting artist and status."""
    workspace = Workspace(spark, data_dir, output_dir, optional=DERIVED_MASTER_TABLES)
    observations = materialize(identity.sightings(workspace.entries()))
    update_artist_crosswalk(workspace, observations)
    return update_track_crosswalk(workspace, observations)


@frees_scratch
def match_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crosswalk rows by entity type, platform and match status."""
    workspace = Workspace(spark, data_dir)
    return union_all(
        identity.count_by_match_status(workspace.table(f"{entity}_crosswalk"), entity)
        for entity in _ENTITIES
    )


@frees_scratch
def canonical_track_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the providers' track IDs into canonical tracks with stable hashed IDs."""
    return tracks.build_canonical_groups(
        Workspace(spark, data_dir).table("track_crosswalk")
    )


@frees_scratch
def suggest_track_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the video that best represents each track, preferring official music videos."""
    workspace = Workspace(spark, data_dir)
    suggestions = tracks.suggest_videos(
        workspace.table("tracks"), workspace.newest("video_daily")
    )
    return suggestions.select("track_id", "video_id", "score")


@frees_scratch
def merge_track_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the crosswalk's tracks into the track master, preserving curated values and filling in missing ones."""
    return update_track_master(
        Workspace(spark, data_dir, output_dir, optional=["tracks"])
    ).selectExpr(
        "track_id",
        "artist_name_en",
        "track_name",
        "agency",
        "sub_agency",
        "release_date",
        "track_type",
        "status",
        "youtube_video_id",
        "artwork_url",
        "platforms",
        "selection_reason",
        "first_seen",
        "last_seen",
    )


@frees_scratch
def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the track master's platform, video and artwork coverage, and the size of each video list."""
    workspace = Workspace(spark, data_dir)
    sizes = videos.compute_list_sizes(workspace.newest("video_daily"))
    return tracks.coverage(workspace.table("tracks")).union(
        sizes.selectExpr("'selection'", "selection", "videos")
    )


@frees_scratch
def enrich_artist_images(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the roster's images from the latest streaming chart and channel thumbnails."""
    df = update_artist_images(Workspace(spark, data_dir, output_dir))
    return df.select("row_id", "artist_name_en", "image_url", "image_source", "changed")


@frees_scratch
def enrich_track_artwork(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the track master's artwork from the latest store and streaming charts."""
    df = update_track_artwork(Workspace(spark, data_dir, output_dir))
    return df.select("track_id", "artwork_url", "artwork_source", "changed")


@frees_scratch
def enrich_agency_logos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add missing agencies and fill in missing logos from ingested article summaries."""
    df = update_agency_logos(Workspace(spark, data_dir, output_dir))
    return df.select("agency", "logo_url", "logo_source", "notes", "filled")


@frees_scratch
def adopt_edited_master(
    spark: SparkSession, data_dir: str, output_dir: str, table: str, edited: str
) -> DataFrame:
    """Import a manually edited Parquet copy of a master table as the current version for later jobs and daily runs."""
    _validate_master_table(table, MASTER_TABLES)
    edited_df = spark.read.parquet(str(edited))
    key_columns = MASTER_KEYS[table]
    is_invalid_key = " OR ".join(
        ["count > 1", *(f"{column} IS NULL" for column in key_columns)]
    )
    if not edited_df.groupBy(*key_columns).count().filter(is_invalid_key).isEmpty():
        raise InvalidInputError(
            f"the edited {table} has a missing or repeated {', '.join(key_columns)}"
        )
    return Workspace(spark, data_dir, output_dir).save_master(
        table, edited_df.select(*TABLES[table].types)
    )


@frees_scratch
def saved_master(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    table: str,
    as_of: date | None = None,
) -> DataFrame:
    """Read a full master table, either its current version or its state after the daily runs through ``as_of``."""
    _validate_master_table(table, MASTER_TABLES)
    workspace = Workspace(spark, data_dir, output_dir, optional=DERIVED_MASTER_TABLES)
    workspace.run_date = as_of and as_of + timedelta(days=1)
    return workspace.table(table)


def _get_master_log(workspace: Workspace) -> DatePartitionedTable:
    return DatePartitionedTable(
        workspace.output / "master_log", STATE_LOG_SCHEMA.ddl, "valid_from"
    )


def _update_master_log(
    workspace: Workspace, prior_days: Calendar, row_counts: Mapping[date, int]
) -> None:
    """Rebuild the change log for the dates in ``row_counts`` from their chart rows and the log for ``prior_days``."""
    days = Calendar(row_counts)
    state_log = _get_master_log(workspace)
    name_log = DatePartitionedTable(
        workspace.output / "state" / "name_log", NAME_LOG_SCHEMA.ddl, "valid_from"
    )
    prior_names = master_log.newest(name_log.read(prior_days), NAME_LOG_SCHEMA)
    name_changes = materialize(
        master_log.detect_name_changes(
            workspace.entries(row_counts), prior_names, min(days), "_task"
        )
    )

    def write_state_changes() -> None:
        prior_state = materialize(
            master_log.newest(state_log.read(prior_days), STATE_LOG_SCHEMA)
        )
        roster = workspace.current("artists")
        changes = master_log.compute_state_changes(
            name_changes.unionByName(prior_names), prior_state, roster, min(days)
        )
        state_log.synchronize(materialize(changes), days)

    run_concurrently(
        workspace.spark,
        write_state_changes,
        lambda: name_log.synchronize(name_changes, days),
    )


@frees_scratch
def master_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_day: date = date.max,
) -> DataFrame:
    """Replay daily updates to both crosswalks and the track master into a change log and return the SCD Type 2 history.

    The master tables start empty. Each run adds the chart dates through ``last_day`` that are missing from the log,
    writing only the changed records for each. Late-arriving rows for a logged date trigger a rebuild from that date.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    checkpoint = DailyCheckpoint(workspace, "master_log")
    inventories = refresh_inventory(workspace, tables=CHART_TABLES).values()
    last_day = max([last_day, *checkpoint.days])
    days = Calendar(day for inv in inventories for day in inv.days if day <= last_day)
    inputs = {day: [inv.version(day) for inv in inventories] for day in days}
    if start := min(checkpoint.outdated(inputs), default=None):
        prior_days = Calendar(day for day in checkpoint.days if day < start)
        pending_days = Calendar(
            day for day in [*days, *checkpoint.days] if day >= start
        )
        _update_master_log(
            workspace,
            prior_days,
            {
                day: sum(inv.row_count(day) for inv in inventories)
                for day in pending_days
            },
        )
        checkpoint.confirm(inputs)
    versions = master_log.with_valid_to(
        _get_master_log(workspace).read(checkpoint.days), STATE_LOG_SCHEMA.key
    )
    return versions.select(
        *STATE_LOG_SCHEMA.key,
        "valid_from",
        "valid_to",
        "artist_name_en",
        "track_name",
        "status",
    )


@frees_scratch
def logged_master(
    spark: SparkSession, data_dir: str, output_dir: str, table: str, as_of: date
) -> DataFrame:
    """Read a master table's records, with owners and statuses, from the ``master_history`` change log as of a date."""
    _validate_master_table(table, DERIVED_MASTER_TABLES)
    workspace = Workspace(spark, data_dir, output_dir)
    log = _get_master_log(workspace).read(
        day for day in DailyCheckpoint(workspace, "master_log").days if day <= as_of
    )
    return (
        master_log.newest(log.filter(log["master"] == table), STATE_LOG_SCHEMA)
        .select(*STATE_LOG_SCHEMA.types)
        .drop("master")
    )
