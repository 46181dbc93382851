"""Incrementally maintain the stored daily index membership so that it matches a full backfill.

A date's scores depend only on its lookback window, so only dates with new rows in that window are rescored. Membership
also depends on the previous day. It is replayed from the last stored list before the first rescored date, using each
date's stored top candidates, until the recomputed list matches the stored one.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.core.calendar import Calendar
from chartlens.core.frames import union_all
from chartlens.core.scratch import frees_scratch, materialize
from chartlens.core.snapshots import ingestion_date
from chartlens.operators import artist_index, charts, points
from chartlens.operators.artist_index import MEMBER_SCHEMA, RANKED_DAY_SCHEMA
from chartlens.operators.roster import get_index_pool
from chartlens.plans.inventory import DailyCheckpoint, Inventory, refresh_inventory
from chartlens.plans.workspace import Workspace
from chartlens.rules import INDEX_RULES, WEEKLY_PLATFORM, IndexRules
from chartlens.schemas import CHART_TABLES, ISSUE_KEY
from chartlens.sources.partitioned import DatePartitionedTable
from chartlens.sources.state import VersionedTable

INDEX_TABLES = ("artist_daily", *CHART_TABLES)

_INITIAL_REPLAY_MARGIN = 7


def _weekly_issues(workspace: Workspace, inventory: Inventory) -> DataFrame:
    """Return each weekly chart issue with its first ingestion date, reading only dates whose row count changed."""
    schema = "snapshot_date date, chart_id string, landed_on date, row_count bigint"
    state_table = VersionedTable(workspace.output / "state" / "weekly_issues", schema)
    counts = dict(
        state_table.rows().groupBy("snapshot_date").sum("row_count").collect()
    )
    if changed := Calendar(
        day
        for day in [*inventory.days, *counts]
        if counts.get(day) != inventory.row_count(day)
    ):
        changed_df = workspace.table("weekly_chart").filter(changed.contains())
        issues = changed_df.groupBy(*ISSUE_KEY).agg(
            F.min(ingestion_date()), F.count("*")
        )
        state_table.save(state_table.rows().filter(~changed.contains()).union(issues))
    return state_table.rows().withColumn("platform", F.lit(WEEKLY_PLATFORM))


class IndexLedger:
    """Index membership stored as two date-partitioned tables in a workspace's output directory.

    ``index_restated`` is computed from all rows. ``index_published`` is point-in-time: it ranks each date on the rows
    ingested by the end of that day (UTC), matching a run on that day. Changing the pool or the rules invalidates every
    date in both. ``censuses`` holds precomputed partition stats for the ``INDEX_TABLES``; see ``refresh_inventory``.
    """

    def __init__(
        self,
        workspace: Workspace,
        rules: IndexRules = INDEX_RULES,
        censuses: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.work = workspace
        self.rules = rules
        self._inventory = refresh_inventory(
            workspace, tables=INDEX_TABLES, censuses=censuses
        )
        self._weekly_issues = _weekly_issues(workspace, self._inventory["weekly_chart"])
        self._pool = get_index_pool(workspace.current("artists"))
        self._pool_version = tuple(
            self._pool.selectExpr("count(*)", "bit_xor(xxhash64(*))").first()
        )

    def restated(self, end_date: date = date.max) -> DataFrame:
        """Return daily membership through ``end_date``, computed from all rows, including late-arriving ones."""
        return self._update("index_restated", end_date, as_known=False).read(
            self._days(end_date)
        )

    def published(self, end_date: date = date.max) -> DataFrame:
        """Return daily membership through ``end_date``, computed from the rows available on each date."""
        return self._update("index_published", end_date, as_known=True).read(
            self._days(end_date)
        )

    def members_in_force(self, days: Calendar) -> DataFrame:
        """Return ``snapshot_date`` and ``artist_name`` rows from the latest restated list as of each given date."""
        end_date = max(days, default=date.min)
        members = self._update("index_restated", end_date, as_known=False).read(
            days.in_force(self._days(end_date))
        )
        filled = days.carry_forward(
            members.selectExpr("as_of AS snapshot_date", "artist_name"),
            self._days(end_date),
        )
        return filled.selectExpr("as_of AS snapshot_date", "artist_name")

    def _days(self, end_date: date) -> Calendar:
        return Calendar(
            day for day in self._inventory["apple_chart"].days if day <= end_date
        )

    @frees_scratch
    def _update(
        self, name: str, end_date: date, as_known: bool
    ) -> DatePartitionedTable:
        members = DatePartitionedTable(self.work.output / name, MEMBER_SCHEMA, "as_of")
        checkpoint = DailyCheckpoint(self.work, name)
        candidates = DatePartitionedTable(
            self.work.output / "state" / f"{name}_contenders",
            RANKED_DAY_SCHEMA,
            "as_of",
        )
        sources = self._sources(self._days(end_date), as_known)
        inputs = {}
        previous_day = None
        for day, partitions in sources.items():
            cutoff = day if as_known else date.max
            versions = [
                (table, dt, self._inventory[table].version(dt, cutoff))
                for table, dt in partitions
            ]
            inputs[day] = (
                [entry for entry in versions if entry[-1]],
                previous_day,
                self._pool_version,
                self.rules,
            )
            previous_day = day
        if stale_days := checkpoint.outdated(inputs):
            ranked = self._contenders(
                {day: sources[day] for day in stale_days}, as_known
            )
            candidates.synchronize(materialize(ranked), stale_days)
            scored_days = {*checkpoint.days, *inputs}
            self._replay(
                members,
                candidates,
                [day for day in self._days(date.max) if day in scored_days],
                stale_days,
            )
            checkpoint.confirm(inputs)
        return members

    def _sources(
        self, days: Calendar, as_known: bool
    ) -> dict[date, list[tuple[str, date]]]:
        """Map each date to the (table, snapshot date) partitions that its scores depend on."""
        known_from = (
            F.greatest("snapshot_date", "landed_on")
            if as_known
            else F.col("snapshot_date")
        )
        known_issues = self._weekly_issues.withColumn("known_from", known_from)
        issues = points.with_counts_until(known_issues, self.rules.scoring)
        last_day = F.max(
            F.coalesce("counts_until", F.lit(max(days, default=None)).cast("date"))
        )
        weekly_ranges = sorted(issues.groupBy("snapshot_date").agg(last_day).collect())
        offsets = [
            timedelta(days=offset) for offset in range(self.rules.scoring.lookback_days)
        ]
        return {
            day: [
                ("artist_daily", day),
                *(
                    (table, day - offset)
                    for table in ("apple_chart", "line_chart")
                    for offset in offsets
                ),
                *(
                    ("weekly_chart", start)
                    for start, end in weekly_ranges
                    if start <= day <= end
                ),
            ]
            for day in days
        }

    def _contenders(
        self, sources: Mapping[date, list[tuple[str, date]]], as_known: bool
    ) -> DataFrame:
        def read_source(name: str) -> DataFrame:
            dates = Calendar(
                dt
                for partitions in sources.values()
                for table, dt in partitions
                if table == name
            )
            in_range = F.col("snapshot_date").between(dates.first, dates.last)
            return self.work.table(name).filter(in_range & dates.contains())

        chart_df = charts.chart_rows(*map(read_source, CHART_TABLES), "landed_at")
        snapshots = read_source("artist_daily")
        momentum = (points.momentum_as_known if as_known else points.artist_momentum)(
            chart_df, self._pool, Calendar(sources), self.rules.scoring
        )
        known_df = (
            snapshots.filter(ingestion_date() <= F.col("snapshot_date"))
            if as_known
            else snapshots
        )
        return artist_index.select_top_candidates(
            artist_index.compute_pool_scores(momentum, known_df, self.rules.scoring),
            self.rules,
        )

    def _replay(
        self,
        members: DatePartitionedTable,
        candidates: DatePartitionedTable,
        days: list[date],
        stale_days: Calendar,
    ) -> None:
        """Replay membership and rewrite changed partitions together, as a partial write could end the next replay early."""
        start = days.index(min(stale_days))
        end = days.index(max(stale_days)) + 1
        margin = _INITIAL_REPLAY_MARGIN
        members.recover()
        previous, batches, changed_days = members.read(days[:start][-1:]), [], []
        while batch_days := days[start : end + margin]:
            ranked = candidates.read(batch_days)
            batch_df = materialize(
                artist_index.members(
                    ranked,
                    artist_index.build_member_lists(ranked, previous, self.rules),
                )
            )
            batches.append(batch_df)
            changed_days += members.differing_parts(batch_df, batch_days)
            if batch_days[-1] not in changed_days:
                break
            start = end = end + margin
            previous = batch_df.filter(F.col("as_of") == batch_days[-1])
            margin = 2 * margin
        if changed_days:
            members.rewrite(
                changed_days,
                lambda _: union_all(batches).filter(
                    Calendar(changed_days).contains("as_of")
                ),
            )
