"""Jobs that build review lists for roster and track master maintainers. They do not modify any master table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.core.calendar import Calendar
from chartlens.core.scratch import frees_scratch, materialize
from chartlens.operators import charts, clusters, roster, similarity, tracks
from chartlens.plans.workspace import Workspace
from chartlens.schemas import CHART_TABLES


def _publish_as_report(work: Workspace, report_name: str, df: DataFrame) -> DataFrame:
    df = materialize(df)
    work.write_report(report_name, df)
    return df


@frees_scratch
def store_id_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List store search results for the roster artists that lack a store ID."""
    work = Workspace(spark, data_dir, output_dir)
    return _publish_as_report(
        work,
        "store_id_candidates",
        roster.store_id_candidates(work.landed(), work.current("artists")),
    )


@frees_scratch
def channel_id_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List channel search results for the roster artists that lack a channel ID."""
    work = Workspace(spark, data_dir, output_dir)
    candidates_df = roster.channel_id_candidates(work.landed(), work.current("artists"))
    return _publish_as_report(work, "channel_id_candidates", candidates_df)


@frees_scratch
def seed_track_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    chart_dates: int = 3,
) -> DataFrame:
    """Suggest tracks to seed the track master from the most-viewed videos and each chart table's latest dates."""
    work = Workspace(spark, data_dir, output_dir)
    chart_dfs = [work.table(table_name) for table_name in CHART_TABLES]
    recent_df = charts.chart_rows(
        *(df.filter(Calendar.of(df).newest(chart_dates).contains()) for df in chart_dfs)
    )
    seeds_df = roster.build_track_seeds(
        work.landed(), work.current("artists"), charts.get_current_entries(recent_df)
    )
    return _publish_as_report(work, "seed_track_candidates", seeds_df).drop(
        "sub_agency"
    )


@frees_scratch
def fuzzy_artist_candidates(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the three closest roster names within ``max_distance`` for each unmatched artist ID."""
    work = Workspace(spark, data_dir)
    return similarity.find_nearest_names(
        work.table("artist_crosswalk"), work.table("artists"), max_distance
    )


@frees_scratch
def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster provider IDs that were ever attributed to the same artist, and flag clusters with conflicting owners."""
    work = Workspace(spark, data_dir)
    charts_df = work.chart_rows().filter(F.isnotnull("external_artist_id"))
    return clusters.build_identity_clusters(work.table("artist_crosswalk"), charts_df)


@frees_scratch
def track_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find different songs that share one hashed track ID because match keys drop non-Latin text."""
    return tracks.find_id_collisions(
        tracks.get_charted_titles(Workspace(spark, data_dir).entries())
    )
