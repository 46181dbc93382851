"""Jobs that compute metrics from the stored charts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.core.frames import union_all
from chartlens.core.scratch import frees_scratch, materialize
from chartlens.operators import attribution, charts
from chartlens.plans.workspace import Workspace
from chartlens.rules import STORE_PLATFORM
from chartlens.session import run_concurrently

_ENTRY_COLUMNS = (
    "platform",
    "snapshot_date",
    "chart_id",
    "chart_rank",
    "chart_date",
    "country",
    "external_artist_id",
    "external_track_id",
    "artist_name_local",
    "track_name",
    "artist_name_master",
    "agency",
    "in_genre",
    "is_new",
    "rank_variation",
    "artwork_url",
    "chart_size",
    "points",
)


@frees_scratch
def unified_chart_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three chart sources to a single long-format table, with points for each entry."""
    workspace = Workspace(spark, data_dir, output_dir)
    entries = charts.scored_entries(workspace.chart_rows()).selectExpr(*_ENTRY_COLUMNS)
    return (
        workspace.write_dated_table("chart_entries", entries)
        .read()
        .selectExpr(*_ENTRY_COLUMNS)
    )


@frees_scratch
def chart_share_by_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each agency's share of every store chart per day."""
    workspace = Workspace(spark, data_dir, output_dir)
    shares = materialize(
        charts.compute_country_chart_shares(workspace.current("apple_chart"))
    )
    workspace.write_dated_csv("apple_chart_summary", shares)
    return shares


@frees_scratch
def chart_share_by_agency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each agency's share of every issue of the streaming and weekly genre charts."""
    workspace = Workspace(spark, data_dir, output_dir)
    shares = materialize(
        charts.compute_genre_chart_shares(
            workspace.entries().filter(F.col("platform") != STORE_PLATFORM)
        )
    )

    def write_summary(table_name: str) -> None:
        platform_shares = shares.filter(
            F.col("platform") == charts.PLATFORMS[table_name]
        ).drop("platform")
        workspace.write_dated_csv(f"{table_name}_summary", platform_shares)

    run_concurrently(
        spark,
        partial(write_summary, "line_chart"),
        partial(write_summary, "weekly_chart"),
    )
    return shares


@frees_scratch
def genre_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tracked genre's daily share of each country's store charts."""
    return charts.compute_genre_shares(
        Workspace(spark, data_dir).current("apple_chart")
    )


@frees_scratch
def country_rank_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each track's rank in Japan, Korea and the United States, keeping tracks absent from a country."""
    return charts.compute_rank_gaps(Workspace(spark, data_dir).current("apple_chart"))


@frees_scratch
def market_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify where new tracks chart first, the lag to other countries, and tracks that never chart elsewhere."""
    return charts.compute_country_lead_lag(
        Workspace(spark, data_dir).current("apple_chart")
    )


@frees_scratch
def stale_chart_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a store chart was unchanged, to measure the feed's actual update frequency."""
    return charts.detect_stale_issues(Workspace(spark, data_dir).current("apple_chart"))


@frees_scratch
def chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each track's store-chart history into runs of consecutive appearances, with length, peak and re-entries."""
    return charts.compute_chart_runs(Workspace(spark, data_dir).table("apple_chart"))


@frees_scratch
def approx_charted_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of charting tracks and artists per agency and country, by week and overall."""
    return charts.estimate_reach(Workspace(spark, data_dir).current("apple_chart"))


@frees_scratch
def reattribute_chart_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reattribute all chart history using the current roster and crosswalk, write it, and return the changed rows."""
    workspace = Workspace(spark, data_dir, output_dir)
    crosswalk = workspace.table("artist_crosswalk")
    roster = workspace.current("artists")

    def reattribute_table(table_name: str, platform: str) -> DataFrame:
        reattributed = attribution.reattribute(
            workspace.current(table_name), platform, crosswalk, roster
        )
        return attribution.filter_changed_attributions(
            workspace.write_dated_table(
                f"reattributed/{table_name}", reattributed
            ).read(),
            platform,
        )

    return union_all(
        run_concurrently(
            spark,
            *(partial(reattribute_table, *chart) for chart in charts.PLATFORMS.items()),
        )
    )
