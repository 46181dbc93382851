"""Jobs that score artists every Monday and compare their agencies."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.core.calendar import Calendar
from chartlens.core.scratch import frees_scratch, materialize
from chartlens.core.snapshots import get_latest_snapshot
from chartlens.errors import InvalidInputError
from chartlens.operators import metrics, power
from chartlens.operators.roster import MONDAY
from chartlens.plans.artist_index import members_in_force
from chartlens.plans.index_ledger import IndexLedger
from chartlens.plans.workspace import Workspace
from chartlens.schemas import TableSchema
from chartlens.session import run_concurrently
from chartlens.sources import document

_WEEK_SCHEMA = TableSchema(
    """snapshot_date date, agency_rank int, rank_change int, artists bigint, total_score double, top3_score double,
    top_artist string""",
    key=("snapshot_date",),
)
# Each week's scores depend on the preceding four weeks of data.
_LOOKBACK = timedelta(days=28)


def _compute_scores(
    workspace: Workspace, method: str = "min_max", as_of: date | None = None
) -> DataFrame:
    """Compute artist scores for every Monday, or only for ``as_of`` if given."""
    if as_of is None:
        return power.artist_power(workspace.artist_days(), workspace.entries(), method)
    in_window = F.col("snapshot_date").between(as_of - _LOOKBACK, as_of)
    scores = power.artist_power(
        workspace.artist_days().filter(in_window),
        workspace.entries().filter(in_window),
        method,
    )
    return scores.filter(F.col("snapshot_date") == as_of)


def _compute_all_and_eligible_scores(
    workspace: Workspace,
    method: str = "min_max",
    as_of: date | None = None,
    keeps_state: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return all scores and those eligible for agency totals. Independent artists qualify only while in the index."""
    days = Calendar.of(workspace.table("artist_daily")) if as_of is None else [as_of]
    mondays = Calendar(day for day in days if day.weekday() == MONDAY)
    scores, members = run_concurrently(
        workspace.spark,
        lambda: materialize(_compute_scores(workspace, method, as_of)),
        lambda: (
            IndexLedger(workspace).members_in_force(mondays)
            if keeps_state
            else members_in_force(workspace, mondays)
        ),
    )
    return scores, materialize(metrics.filter_for_agency_comparison(scores, members))


@frees_scratch
def artist_power_score(
    spark: SparkSession, data_dir: str, method: str = "min_max"
) -> DataFrame:
    """Score every artist weekly, weighting size and momentum equally, with ``min_max`` or ``z_score`` scaling."""
    return _compute_scores(Workspace(spark, data_dir), method)


@frees_scratch
def agency_power_score(
    spark: SparkSession,
    data_dir: str,
    method: str = "min_max",
    index_members_only: bool = False,
) -> DataFrame:
    """Sum artist scores by agency and week, both overall and for each agency's top three artists.

    Independent artists are grouped as one agency. ``index_members_only`` limits that group to index members.
    """
    workspace = Workspace(spark, data_dir)
    scores = (
        _compute_all_and_eligible_scores(workspace, method)[1]
        if index_members_only
        else _compute_scores(workspace, method)
    )
    return power.agency_power(scores).drop("top_artist")


@frees_scratch
def agency_radar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare agencies weekly on subscribers, views, page views and charts, each scaled to [0, 1] for a radar chart.

    Independent artists are included only while they are in the index.
    """
    return power.build_agency_profiles(
        _compute_all_and_eligible_scores(Workspace(spark, data_dir))[1]
    )


@frees_scratch
def three_layer_score(
    spark: SparkSession, data_dir: str, method: str = "min_max"
) -> DataFrame:
    """Score every artist weekly on reach, engagement and affinity."""
    workspace = Workspace(spark, data_dir)
    return power.compute_three_layer_scores(
        workspace.artist_days(), workspace.video_days(), method
    )


@frees_scratch
def weekly_power_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Score artists and rank agencies for one or all Mondays, publish ``power.json``, and return its time series.

    Scores are partitioned by date. The document is built from all stored weeks and contains each agency's time series
    and the latest week's artists ranked by score. Independent artists are included only while they are in the index.
    Index membership is also persisted, so an incremental run for a new Monday reads only its lookback window.
    """
    if as_of is not None and as_of.weekday() != MONDAY:
        raise InvalidInputError(f"{as_of} is not a Monday")
    workspace = Workspace(spark, data_dir, output_dir)
    days = [] if as_of is None else [as_of]
    scores, eligible_scores = _compute_all_and_eligible_scores(
        workspace, as_of=as_of, keeps_state=True
    )
    flags = eligible_scores.selectExpr(
        "snapshot_date", "artist_name", "TRUE AS is_counted"
    )
    tables = {
        "artist_power": scores.join(
            flags, ["snapshot_date", "artist_name"], "left"
        ).fillna({"is_counted": False}),
        "agency_power": power.rank_agencies(power.agency_power(eligible_scores)).drop(
            "top3_share"
        ),
    }

    def write_and_reload(name: str) -> DataFrame:
        return workspace.write_dated_table(name, tables[name], days=days).read()

    artists, agencies = run_concurrently(
        spark,
        lambda: write_and_reload("artist_power"),
        lambda: write_and_reload("agency_power"),
    )
    sections = {
        "agencies": power.build_agency_series(
            power.with_rank_change(agencies), list(_WEEK_SCHEMA.types)
        ),
        "artists": power.rank_artists(
            get_latest_snapshot(artists.filter("is_counted")).drop("is_counted")
        ),
    }
    meta = agencies.agg(
        F.max("snapshot_date").alias("newest_week"),
        F.lit(datetime.now(UTC)).alias("generated_at"),
    )
    document.write_document(workspace.output / "power.json", meta, sections)

    entries = document.read_entries(
        workspace.output / "power.json",
        f"agency string, weeks array<struct<{_WEEK_SCHEMA.ddl}>>",
    )
    date_column, *metric_columns = _WEEK_SCHEMA.types
    return entries.select("agency", F.inline("weeks")).select(
        date_column, "agency", *metric_columns
    )
