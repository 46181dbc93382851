"""Data quality jobs that check ingestion completeness and master data integrity."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartlens.core.frames import union_all
from chartlens.core.scratch import frees_scratch
from chartlens.core.storage import create_literal_df
from chartlens.operators import audit
from chartlens.plans.workspace import Workspace
from chartlens.schemas import SNAPSHOT_TABLES, TABLES


def _audit_history(datasets: Mapping[str, DataFrame]) -> DataFrame:
    deliveries = audit.deliveries(datasets)
    return audit.audit_completeness(
        deliveries, audit.build_audit_date_range(deliveries), list(datasets)
    )


def publish_audit(
    workspace: Workspace, audit_date: date, deliveries: DataFrame
) -> None:
    """Write each dataset's ingestion counts and any warning for ``audit_date``."""
    counts = audit.audit_completeness(
        deliveries,
        create_literal_df(workspace.spark, [(audit_date,)], "audit_date date"),
        list(SNAPSHOT_TABLES),
    )
    workspace.write_dated_csv(
        "audit", audit.with_warning(counts), "audit_date", order=["dataset"]
    )


@frees_scratch
def collection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion counts per dataset and calendar day, including days with no data."""
    workspace = Workspace(spark, data_dir)
    return _audit_history({name: workspace.table(name) for name in SNAPSHOT_TABLES})


@frees_scratch
def empty_feed_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warnings for days when a required feed is missing or the artist snapshot has no subscriber counts."""
    workspace = Workspace(spark, data_dir)
    chart_dates = {
        name: workspace.table(name).select("snapshot_date")
        for name in ("apple_chart", "line_chart")
    }
    counts = _audit_history(
        {"artist_daily": workspace.table("artist_daily"), **chart_dates}
    )
    return audit.with_warning(counts).select("audit_date", "warning").dropna()


@frees_scratch
def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each dataset's arrival and correction delays to determine the lookback window for reruns."""
    workspace = Workspace(spark, data_dir)
    return union_all(
        audit.compute_arrival_delays(
            workspace.table(name), TABLES[name].key
        ).selectExpr(f"'{name}' AS dataset", "*")
        for name in SNAPSHOT_TABLES
    )


@frees_scratch
def master_data_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate IDs, ambiguous names and broken references in the master tables for maintainers to fix."""
    workspace = Workspace(spark, data_dir)
    master_tables = (
        workspace.table(name) for name in ("agencies", "tracks", "artist_crosswalk")
    )
    return audit.find_master_data_problems(workspace.current("artists"), *master_tables)
