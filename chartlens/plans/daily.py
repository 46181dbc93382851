"""The end-to-end daily pipeline, from landed responses to master tables, rankings, index, report and audit.

A run reads only the state saved by earlier days and its own output, and saves everything as new editions under its
run date. Runs are therefore idempotent: any day can be rerun after an interruption or a fix and yields the same tables.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from time import monotonic
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from chartlens.core.calendar import Calendar
from chartlens.core.frames import union_all
from chartlens.core.scratch import frees_scratch, materialize, scratch_scope
from chartlens.core.storage import create_literal_df, create_empty_df
from chartlens.operators import identity, points
from chartlens.plans import collection, masters
from chartlens.plans.artist_index import publish_index
from chartlens.plans.audit import publish_audit
from chartlens.plans.day_workspace import DayWorkspace, exclude_existing_rows
from chartlens.plans.inventory import refresh_inventory
from chartlens.plans.report import publish_report
from chartlens.plans.songs import publish_song_lists
from chartlens.plans.workspace import Workspace
from chartlens.rules import INDEX_RULES, SCORING_RULES
from chartlens.schemas import CHART_TABLES, ISSUE_KEY, SNAPSHOT_TABLES
from chartlens.session import run_concurrently
from chartlens.sources.state import VersionedTable

logger = logging.getLogger(__name__)

_STAGE_STATUS_SCHEMA = "run_date date, stage string, status string, error string"
_LIST_ENTRY_SCHEMA = (
    "as_of date, list_name string, list_rank int, member string, score double"
)
_LIST_POSITION_KEY = (*ISSUE_KEY, "list_position")


@dataclass(frozen=True)
class _Collector:
    """A snapshot table's collection step and the sort columns that define its ingestion order.

    Tables attributed using the crosswalk also have a ``recredit`` step to reattribute rows after the crosswalk changes.
    """

    publish: Callable[[Workspace, DataFrame], DataFrame]
    order: tuple[str, ...]
    recredit: Callable[[Workspace, DataFrame], DataFrame] | None = None


_COLLECTORS = {
    "artist_daily": _Collector(
        collection.publish_artist_snapshots, ("snapshot_date", "artist_name")
    ),
    "video_daily": _Collector(
        collection.publish_video_selections,
        ("snapshot_date", "artist_name", "selection", "list_rank"),
    ),
    "stock_daily": _Collector(
        collection.publish_share_prices, ("snapshot_date", "agency")
    ),
    "apple_chart": _Collector(
        collection.publish_country_charts, (*ISSUE_KEY, "country", "chart_rank")
    ),
    "line_chart": _Collector(
        collection.publish_daily_charts,
        _LIST_POSITION_KEY,
        collection.recredit_daily_charts,
    ),
    "weekly_chart": _Collector(
        collection.publish_weekly_charts,
        _LIST_POSITION_KEY,
        collection.recredit_weekly_charts,
    ),
}


class DailyRun:
    """Orchestrates one day's stages. Failures are recorded, and later stages continue with the current tables."""

    def __init__(self, work: DayWorkspace) -> None:
        self.work = work
        self.errors: dict[str, str | None] = {}
        self._published: dict[str, DataFrame] = {}

    def run(self) -> list[DataFrame]:
        """Run all stages, concurrently where independent, and return the entries of the ranked lists."""
        work = self.work
        run_dates = Calendar([self.work.run_date])
        try:
            sightings_df, _ = run_concurrently(
                work.spark, self._match_charted_artists, self._collect_counters
            )
            run_concurrently(
                work.spark,
                partial(self._update_tracks, sightings_df),
                self._credit_newly_matched_ids,
            )
            song_lists, index_df = self._rank(run_dates)
            self._together(report=lambda: publish_report(work, run_dates, song_lists))
        finally:
            self._together(
                audit=lambda: publish_audit(work, work.run_date, work.deliveries())
            )
            self._write_statuses()
        entry_dfs = [
            _to_list_entries(list_name, df, "song_rank", "track_id")
            for list_name, df in (song_lists or {}).items()
        ]
        return (
            entry_dfs
            if index_df is None
            else [
                *entry_dfs,
                _to_list_entries("index", index_df, "index_rank", "artist_name"),
            ]
        )

    def _collect(self, table_name: str) -> None:
        """Add the day's rows to a table. If this run already published them, reattribute them instead of reparsing."""
        work = self.work
        collector = _COLLECTORS[table_name]
        if table_name in self._published:
            df = collector.recredit(work, self._published[table_name])
        else:
            df = self._published[table_name] = collector.publish(
                work, work.landed(work.run_date)
            )
        work.add_rows(table_name, df, collector.order)

    def _collect_counters(self) -> None:
        table_names = [name for name in _COLLECTORS if name not in CHART_TABLES]
        self._together(
            **{f"collect_{name}": partial(self._collect, name) for name in table_names},
            agency_logos=lambda: masters.update_agency_logos(self.work),
        )

    def _match_charted_artists(self) -> DataFrame:
        """Collect the charts, merge their artist IDs into the crosswalk, and return all historical sightings."""
        work = self.work
        self._together(
            **{f"collect_{name}": partial(self._collect, name) for name in CHART_TABLES}
        )
        if (sightings_df := self._attempt("mine_ids", work.sightings)) is None:
            sightings_df = identity.sightings(work.entries().limit(0))
        self._attempt(
            "artist_crosswalk",
            lambda: masters.update_artist_crosswalk(work, sightings_df),
        )
        return sightings_df

    def _update_tracks(self, sightings_df: DataFrame) -> None:
        self._attempt(
            "track_crosswalk",
            lambda: masters.update_track_crosswalk(self.work, sightings_df),
        )
        self._attempt("track_master", lambda: masters.update_track_master(self.work))

    def _credit_newly_matched_ids(self) -> None:
        self._together(
            recollect_line_chart=partial(self._collect, "line_chart"),
            recollect_weekly_chart=partial(self._collect, "weekly_chart"),
        )
        self._attempt("artist_images", lambda: masters.update_artist_images(self.work))

    def _rank(self, run_dates: Calendar) -> list[Any]:
        """Refresh the artwork, and publish the song lists and the index, scoring the charts once for both."""
        work = self.work

        def score_charts() -> DataFrame | None:
            try:
                return materialize(
                    points.get_attributed_entries(work.chart_rows(), run_dates)
                )
            except Exception:
                # Each ranking falls back to scoring the charts itself, so any failure is recorded under its own stage.
                logger.exception("scoring the charts failed on %s", work.run_date)
                return None

        refresh_artwork = partial(
            self._attempt, "track_artwork", lambda: masters.update_track_artwork(work)
        )
        entries_df, _ = run_concurrently(work.spark, score_charts, refresh_artwork)
        return self._together(
            song_lists=lambda: publish_song_lists(work, run_dates, entries=entries_df),
            index=lambda: publish_index(
                work,
                run_dates,
                entries=entries_df if INDEX_RULES.scoring == SCORING_RULES else None,
            ),
        )

    def _together(self, **stages: Callable[[], Any]) -> list[Any]:
        """Run independent stages concurrently and return their results, with None for each failed stage."""
        return run_concurrently(
            self.work.spark,
            *(partial(self._attempt, *stage) for stage in stages.items()),
        )

    def _attempt(self, stage_name: str, run_stage: Callable[[], Any]) -> Any:
        self.errors[stage_name] = "interrupted"
        self.work.spark.sparkContext.setJobDescription(
            f"{self.work.run_date} {stage_name}"
        )
        start_time = monotonic()
        try:
            result = run_stage()
        except Exception as error:
            logger.exception("stage %s failed on %s", stage_name, self.work.run_date)
            self.errors[stage_name] = f"{type(error).__name__}: {error}".splitlines()[0]
            return None
        logger.info(
            "stage %s took %.1f s on %s",
            stage_name,
            monotonic() - start_time,
            self.work.run_date,
        )
        self.errors[stage_name] = None
        return result

    def _write_statuses(self) -> None:
        run_date = self.work.run_date
        statuses = [
            (run_date, stage, "failed" if error else "ok", error)
            for stage, error in self.errors.items()
        ]
        status_df = create_literal_df(self.work.spark, statuses, _STAGE_STATUS_SCHEMA)
        self.work.write_dated_csv(
            "stage_status", status_df, "run_date", order=["stage"]
        )


def _to_list_entries(
    list_name: str, df: DataFrame, rank_col: str, member_col: str
) -> DataFrame:
    return df.selectExpr(
        "as_of",
        f"'{list_name}' AS list_name",
        f"{rank_col} AS list_rank",
        f"{member_col} AS member",
        "score",
    )


@frees_scratch
def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Run the daily pipeline for each date in the range that has landed store charts, and return the ranked lists."""
    work = Workspace(spark, data_dir, output_dir, optional=SNAPSHOT_TABLES)
    landed_days = Calendar.of(
        work.landed().filter("feed = 'country_chart'"), "run_date"
    )
    run_dates = [day for day in landed_days if first_day <= day <= last_day]
    inventory = refresh_inventory(work, run_dates[-1]) if run_dates else {}
    entry_dfs = []
    for day in run_dates:
        with scratch_scope() as retain:
            entry_dfs += map(
                retain,
                DailyRun(
                    DayWorkspace(spark, data_dir, work.output.path, day, inventory)
                ).run(),
            )
    return (
        union_all(entry_dfs)
        if entry_dfs
        else create_empty_df(spark, _LIST_ENTRY_SCHEMA)
    )


@frees_scratch
def archive_collected_rows(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Append the rows collected by daily runs to the snapshot tables in ``data_dir``, which all other jobs read.

    Each table must be a directory of files. Existing rows are skipped; the result counts the appended rows per table.
    Writes are append-only, so a weekly issue refetched with fewer positions keeps its extra rows in the archive.
    """
    run_workspace = DayWorkspace(spark, data_dir, output_dir, date.max)
    archive_workspace = Workspace(spark, data_dir, optional=SNAPSHOT_TABLES)

    def archive_table(table_name: str) -> DataFrame:
        is_revised_date = run_workspace.revised_days(table_name).contains()
        archived_df = archive_workspace.table(table_name).filter(is_revised_date)
        new_df = materialize(
            exclude_existing_rows(
                run_workspace.table(table_name).filter(is_revised_date),
                archived_df,
                table_name,
            )
        )
        new_df.write.mode("append").parquet(
            (archive_workspace.data / f"{table_name}.parquet").path
        )
        return new_df.selectExpr(f"'{table_name}' AS dataset", "count(*) AS appended")

    return union_all(
        run_concurrently(
            spark, *(partial(archive_table, name) for name in SNAPSHOT_TABLES)
        )
    )


@frees_scratch
def expired_editions(
    spark: SparkSession, data_dir: str, output_dir: str, keep_runs: int = 14
) -> DataFrame:
    """List the editions that a retention policy can delete while keeping the last ``keep_runs`` runs rerunnable."""
    state_dir = Workspace(spark, data_dir, output_dir).output / "state"
    tables = {
        name: VersionedTable(state_dir / name, schema="") for name in state_dir.names()
    }
    expired = [
        (name, edition.path)
        for name, table in tables.items()
        for edition in table.expired(keep_runs)
    ]
    return spark.createDataFrame(expired, "table_name string, folder string")
