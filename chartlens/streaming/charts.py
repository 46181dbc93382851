"""Streaming jobs for chart data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.core.calendar import Calendar
from chartlens.core.scratch import frees_scratch, materialize
from chartlens.operators import charts, identity
from chartlens.plans.workspace import Workspace
from chartlens.schemas import CHART_TABLES, TABLES
from chartlens.sources.partitioned import DatePartitionedTable
from chartlens.sources.state import VersionedChangeTable
from chartlens.streaming.runner import catch_up, read_table_stream

_SHARE_SCHEMA = "window_end date, country string, agency string, charted_rows bigint, share_pct double"


@frees_scratch
def stream_agency_chart_share(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    window_days: int = 7,
) -> DataFrame:
    """Update each agency's rolling share of store charts per country as snapshots and corrections arrive.

    A correction must retract the row it replaces, which a running count cannot do. The latest row for each chart
    position is stored instead, and each batch recomputes only the windows that contain one of its dates.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    key_cols = TABLES["apple_chart"].key
    stream_df = read_table_stream(workspace, "apple_chart", files_per_batch).select(
        *key_cols, "row_id", "country", "agency"
    )
    positions_table = DatePartitionedTable(
        workspace.output / "chart_places", stream_df.schema
    )
    shares_table = DatePartitionedTable(
        workspace.output / "rolling_chart_shares", _SHARE_SCHEMA, "window_end"
    )
    window_offsets = [timedelta(days=offset) for offset in range(window_days)]

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        positions_table.upsert_versions(batch_df, key_cols, "row_id")
        window_ends = Calendar(
            day + offset for day in Calendar.of(batch_df) for offset in window_offsets
        )
        window_positions = positions_table.read(
            Calendar(end - offset for end in window_ends for offset in window_offsets)
        )
        daily_counts = window_positions.groupBy(
            "snapshot_date", "country", "agency"
        ).agg(F.count("*").alias("places"))
        shares_table.replace(
            charts.compute_rolling_shares(daily_counts, window_days).filter(
                window_ends.contains("window_end")
            )
        )

    catch_up(workspace, "rolling_chart_shares", stream_df, process_batch)
    return shares_table.read().selectExpr(
        "window_end", "country", "agency", "charted_rows", "share_pct"
    )


@frees_scratch
def stream_new_chart_artists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a registry of charting artist IDs and return the unmatched ones as pool candidates.

    The streaming state and the stored registry include every ID. Matched IDs are filtered out at read time, so an ID
    leaves the result as soon as it is matched and returns with its full statistics if the match is reverted. A batch
    writes only the records for its own IDs as the next version of the registry.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    chart_entries = charts.chart_rows(
        *(read_table_stream(workspace, name, files_per_batch) for name in CHART_TABLES)
    )
    artist_stats = identity.aggregate_artist_chart_stats(chart_entries)
    key_cols = ["platform", "external_artist_id"]
    registry = VersionedChangeTable(
        workspace.output / "state" / "artist_register",
        artist_stats.schema.toDDL(),
        key_cols,
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        registry.save_changes(
            materialize(batch_df.withColumn("is_removed", F.lit(False)))
        )

    catch_up(workspace, "register_changes", artist_stats, process_batch, mode="update")
    return identity.unmatched(
        registry.rows(), workspace.table("artist_crosswalk"), workspace.table("artists")
    )
