"""Independent artist index jobs. Jobs that accept ``as_of`` process that date, or backfill all dates if omitted."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.core.calendar import Calendar
from chartlens.core.scratch import frees_scratch, materialize
from chartlens.operators import artist_index, metrics, points
from chartlens.operators.roster import get_index_pool
from chartlens.plans.index_ledger import IndexLedger
from chartlens.plans.workspace import Workspace
from chartlens.rules import INDEX_RULES, SCORING_RULES, IndexRules, ScoringRules
from chartlens.session import run_concurrently
from chartlens.sources.partitioned import DatePartitionedCsv


def _pool(workspace: Workspace) -> DataFrame:
    return get_index_pool(workspace.current("artists"))


def score_pool(
    workspace: Workspace,
    days: Calendar,
    rules: ScoringRules = SCORING_RULES,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Score each pool artist per day, reusing ``entries`` from ``points.get_attributed_entries`` if provided."""
    momentum = points.artist_momentum(
        workspace.chart_rows(), _pool(workspace), days, rules, entries
    )
    return artist_index.compute_pool_scores(
        momentum, workspace.table("artist_daily").filter(days.contains()), rules
    )


def _contenders(
    workspace: Workspace,
    days: Calendar,
    rules: IndexRules,
    entries: DataFrame | None = None,
) -> DataFrame:
    return materialize(
        artist_index.select_top_candidates(
            score_pool(workspace, days, rules.scoring, entries), rules
        )
    )


def members_in_force(
    workspace: Workspace, days: Calendar, rules: IndexRules = INDEX_RULES
) -> DataFrame:
    """Return the index membership as of each day, with one row per ``snapshot_date`` and ``artist_name``.

    Recomputes the full membership history, for use in stateless jobs. Stateful jobs use an ``IndexLedger``.
    """
    end_date = max(days, default=date.min)
    ranking_days = Calendar(day for day in workspace.ranking_days() if day <= end_date)
    member_lists = artist_index.build_member_lists(
        _contenders(workspace, ranking_days, rules), rules=rules
    )
    effective_lists = days.carry_forward(
        member_lists.selectExpr("as_of AS snapshot_date", "members"), ranking_days
    )
    return effective_lists.selectExpr(
        "as_of AS snapshot_date", "explode(members) AS artist_name"
    )


def publish_index(
    workspace: Workspace,
    days: Calendar,
    rules: IndexRules = INDEX_RULES,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Rebalance the index over ``days`` and write the members and changelog, partitioned by date.

    Starts from the latest member list stored before the first day, if there is one.
    """
    members_table = DatePartitionedCsv(
        workspace.output / "index_members", artist_index.MEMBER_SCHEMA, "as_of"
    )
    previous_date = Calendar(members_table.days()).newest(
        before=min(days, default=date.min)
    )
    candidates = _contenders(workspace, days, rules, entries)
    member_lists = materialize(
        artist_index.build_member_lists(
            candidates,
            members_table.read(previous_date) if previous_date else None,
            rules,
        )
    )
    members = artist_index.members(candidates, member_lists)
    changelog = artist_index.build_changelog(
        member_lists, candidates, _pool(workspace), rules
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.write_dated_csv(
            "index_members", members, "as_of", order=["index_rank"], days=days
        ),
        lambda: workspace.write_dated_csv(
            "index_changelog", changelog, "as_of", days=days
        ),
    )
    return members


@frees_scratch
def artist_chart_momentum(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    rules: ScoringRules = SCORING_RULES,
) -> DataFrame:
    """Sum each independent artist's points over seven days of daily charts and two weekly issues."""
    workspace = Workspace(spark, data_dir)
    return points.artist_momentum(
        workspace.chart_rows(), _pool(workspace), workspace.ranking_days(as_of), rules
    )


@frees_scratch
def pool_composite_scores(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    rules: ScoringRules = SCORING_RULES,
) -> DataFrame:
    """Score and rank every independent artist by chart momentum blended with channel size."""
    workspace = Workspace(spark, data_dir)
    return artist_index.rank_pool(
        score_pool(workspace, workspace.ranking_days(as_of), rules), rules
    )


@frees_scratch
def index_rebalance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
    rules: IndexRules = INDEX_RULES,
) -> DataFrame:
    """Rebalance the index daily, retaining existing members until they rank well below the entry cutoff."""
    workspace = Workspace(spark, data_dir, output_dir)
    members = publish_index(workspace, workspace.ranking_days(as_of), rules)
    return members.selectExpr(
        "as_of",
        "index_rank",
        "artist_name",
        "sub_agency",
        "pool_rank",
        "score",
        "is_new",
    )


@frees_scratch
def index_restatements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: IndexRules = INDEX_RULES,
) -> DataFrame:
    """Restate the index for late-arriving and corrected rows, and compare each day's restated and published lists.

    Both series are stored by date. Subsequent runs are incremental: they rescore only the dates affected by new rows
    and overwrite only the dates whose lists change.
    """
    ledger = IndexLedger(Workspace(spark, data_dir, output_dir), rules)
    return artist_index.compare_restated_lists(
        *run_concurrently(spark, ledger.published, ledger.restated)
    )


@frees_scratch
def index_membership_changes(
    spark: SparkSession, data_dir: str, rules: IndexRules = INDEX_RULES
) -> DataFrame:
    """Return the artists added to and removed from the index on each day."""
    workspace = Workspace(spark, data_dir)
    member_lists = artist_index.build_member_lists(
        _contenders(workspace, workspace.ranking_days(), rules), rules=rules
    )
    return artist_index.compute_membership_changes(member_lists).withColumn(
        "pool_size", _pool(workspace).agg(F.count("*")).scalar()
    )


@frees_scratch
def agency_label_rollup(
    spark: SparkSession,
    data_dir: str,
    statuses: Sequence[str] | None = None,
    rules: IndexRules = INDEX_RULES,
) -> DataFrame:
    """Roll up audience metrics by label, by agency and overall. Independent artists count only while in the index.

    If provided, ``statuses`` filters artists by roster status.
    """
    workspace = Workspace(spark, data_dir)
    snapshots = workspace.current("artist_daily")
    if statuses is not None:
        filtered_artists = workspace.current("artists").filter(
            F.col("status").isin(*statuses)
        )
        snapshots = snapshots.join(
            filtered_artists.selectExpr("artist_name_en AS artist_name"),
            "artist_name",
            "left_semi",
        )
    return metrics.build_label_rollup(
        snapshots,
        members_in_force(
            workspace, Calendar.of(workspace.table("artist_daily")), rules
        ),
    )
