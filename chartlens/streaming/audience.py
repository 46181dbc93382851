"""Streaming jobs that update artist and channel metrics."""

from pyspark.sql import DataFrame, SparkSession

from chartlens.core.scratch import frees_scratch, materialize
from chartlens.operators import feeds
from chartlens.plans.workspace import Workspace
from chartlens.rules import ALERT_RULES, AlertRules
from chartlens.schemas import TABLES
from chartlens.session import run_concurrently
from chartlens.sources import responses
from chartlens.sources.partitioned import DatePartitionedTable
from chartlens.sources.state import VersionedChangeTable
from chartlens.streaming.runner import catch_up, quarantine, read_table_stream
from chartlens.streaming.state import milestone_changes

_CHANNEL_STATS_SCHEMA = """
    snapshot_date date, youtube_channel_id string, channel_title string, subscribers bigint, total_views bigint,
    video_count bigint, thumbnail_url string, file_id bigint
"""
_MILESTONE_SCHEMA = "artist_name string, snapshot_date date, milestone bigint, subscribers bigint, previous_best bigint"


@frees_scratch
def stream_snapshot_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert snapshots into the daily artist fact table, including late-arriving and corrected records."""
    workspace = Workspace(spark, data_dir, output_dir)
    table_spec = TABLES["artist_daily"]
    fact_table = DatePartitionedTable(
        workspace.output / "live_artist_daily", table_spec.ddl
    )
    has_null_key = " OR ".join(f"{column} IS NULL" for column in table_spec.key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: quarantine(
                workspace, "live_artist_daily", batch_df.filter(has_null_key), batch_id
            ),
            lambda: fact_table.upsert_versions(
                batch_df.filter(f"NOT ({has_null_key})"), table_spec.key, "row_id"
            ),
        )

    catch_up(
        workspace,
        "live_artist_daily",
        read_table_stream(workspace, "artist_daily", files_per_batch),
        process_batch,
    )
    return fact_table.read().selectExpr(
        *table_spec.key,
        "row_id",
        "sub_agency",
        "youtube_subscribers",
        "youtube_total_views",
        "youtube_video_count",
        "wikipedia_pv_ja",
        "wikipedia_pv_en",
    )


@frees_scratch
def stream_channel_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parse incoming channel statistics and upsert the latest record per channel and date."""
    workspace = Workspace(spark, data_dir, output_dir)
    stats_table = DatePartitionedTable(
        workspace.output / "channel_stats", _CHANNEL_STATS_SCHEMA
    )
    key_cols = ["snapshot_date", "youtube_channel_id"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: quarantine(
                workspace, "channel_stats", responses.rejected(batch_df), batch_id
            ),
            lambda: stats_table.upsert_versions(
                feeds.channel_stats(batch_df), key_cols, "file_id"
            ),
        )

    landed_files = read_table_stream(workspace, "landed_files", files_per_batch)
    catch_up(
        workspace,
        "channel_stats",
        responses.filter_by_feeds(landed_files, "channel_stats"),
        process_batch,
    )
    return stats_table.read().select(
        *key_cols,
        "channel_title",
        "subscribers",
        "total_views",
        "video_count",
        "thumbnail_url",
    )


@frees_scratch
def stream_subscriber_milestones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    rules: AlertRules = ALERT_RULES,
) -> DataFrame:
    """Record when an artist first reaches each million-subscriber milestone, retracting any a correction invalidates.

    Each artist's subscriber history is kept in Spark's state store. A batch writes only added, updated or retracted
    milestones as the next version of the stored table.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    changes = milestone_changes(
        read_table_stream(workspace, "artist_daily", files_per_batch),
        rules.milestone_step,
    )
    milestones_table = VersionedChangeTable(
        workspace.output / "state" / "subscriber_milestones",
        _MILESTONE_SCHEMA,
        ["artist_name", "snapshot_date"],
    )
    catch_up(
        workspace,
        "milestone_changes",
        changes,
        lambda batch_df, _: milestones_table.save_changes(materialize(batch_df)),
    )
    return milestones_table.rows()
