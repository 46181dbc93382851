"""Incremental artist index updates from a stream of daily rankings."""

from pyspark.sql import DataFrame, SparkSession

from chartlens.core.calendar import Calendar
from chartlens.core.frames import union_all
from chartlens.core.scratch import frees_scratch, materialize
from chartlens.core.storage import read_parquet
from chartlens.operators import artist_index
from chartlens.operators.artist_index import RANKED_DAY_SCHEMA
from chartlens.plans.artist_index import score_pool
from chartlens.plans.workspace import Workspace
from chartlens.rules import INDEX_RULES, IndexRules
from chartlens.sources.state import VersionedTable
from chartlens.streaming.runner import catch_up, read_stream
from chartlens.streaming.state import track_membership_changes

_CHANGE_SCHEMA = "as_of date, artist_name string, change string, pool_rank int"


def apply_ranking_stream(
    workspace: Workspace, daily_rankings: DataFrame, rules: IndexRules = INDEX_RULES
) -> DataFrame:
    """Apply a stream of complete daily rankings to the index and return the full log of entries and exits.

    Membership is kept in Spark's state store, and dates on or before the last processed date are ignored. Each batch
    writes its own log partition, which is overwritten on replay. A dropped member can have any rank, so the full
    rankings are unioned with the membership changes for the rank lookup.
    """
    log_dir = workspace.output / "live_index_log"
    ranks = daily_rankings.select("as_of", "artist_name", "pool_rank")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df)
        changes = materialized_df.dropna(subset="change").drop("pool_rank")
        ranked_changes = artist_index.with_pool_ranks(
            changes, materialized_df.filter("change IS NULL")
        )
        ranked_changes.write.mode("overwrite").parquet(
            (log_dir / f"batch={batch_id}").path
        )

    catch_up(
        workspace,
        "live_index",
        union_all([track_membership_changes(ranks, rules), ranks]),
        process_batch,
    )
    return read_parquet(log_dir, _CHANGE_SCHEMA).drop("batch")


@frees_scratch
def stream_index_rebalance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: IndexRules = INDEX_RULES,
) -> DataFrame:
    """Compute rankings for dates added since the last run and log the resulting index entries and exits."""
    workspace = Workspace(spark, data_dir, output_dir)
    rankings_table = VersionedTable(workspace.output / "ranked_days", RANKED_DAY_SCHEMA)
    latest_rankings = rankings_table.newest()
    last_ranked_date = (
        None
        if latest_rankings is None
        else max(Calendar.of(latest_rankings, "as_of"), default=None)
    )
    new_dates = Calendar(
        day
        for day in workspace.ranking_days()
        if last_ranked_date is None or day > last_ranked_date
    )
    if new_dates or latest_rankings is None:
        rankings_table.save(
            artist_index.rank_pool(
                score_pool(workspace, new_dates, rules.scoring), rules.scoring
            )
        )
    return apply_ranking_stream(
        workspace, read_stream(rankings_table.folder / "*", RANKED_DAY_SCHEMA), rules
    )
