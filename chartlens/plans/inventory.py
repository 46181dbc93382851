"""Per-date statistics for the snapshot tables, used to detect changes without rescanning history."""

import hashlib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.core.calendar import Calendar
from chartlens.core.frames import union_all
from chartlens.core.snapshots import ingestion_date
from chartlens.core.storage import create_literal_df
from chartlens.plans.workspace import Workspace
from chartlens.schemas import SNAPSHOT_TABLES
from chartlens.sources.state import VersionedTable

_ARRIVALS_SCHEMA = "dataset string, snapshot_date date, landed_on date, row_count bigint, last_row_id bigint"


class Inventory(NamedTuple):
    """Statistics for one snapshot table: (ingestion date, row count, max ``row_id``) entries per snapshot date."""

    arrivals: dict[date, list[tuple[date, int, int]]]

    @property
    def days(self) -> Calendar:
        """The snapshot dates that have rows."""
        return Calendar(self.arrivals)

    @property
    def last_row_id(self) -> int | None:
        """The maximum ``row_id`` across all dates."""
        return max(
            (row_id for batches in self.arrivals.values() for _, _, row_id in batches),
            default=None,
        )

    def row_count(self, day: date) -> int:
        """Return the row count for a snapshot date."""
        return sum(count for _, count, _ in self.arrivals.get(day, ()))

    def version(self, day: date, as_of: date = date.max) -> str:
        """Return a version string that changes whenever ``day`` gains a row ingested on or before ``as_of``."""
        batches = [
            (count, row_id)
            for ingested_on, count, row_id in self.arrivals.get(day, ())
            if ingested_on <= as_of
        ]
        return (
            f"{sum(count for count, _ in batches)}/{max(row_id for _, row_id in batches)}"
            if batches
            else ""
        )


def _group_inventories_by_table(
    stats_df: DataFrame, tables: Sequence[str]
) -> dict[str, Inventory]:
    arrivals = defaultdict(lambda: defaultdict(list))
    for dataset, day, *batch_stats in stats_df.collect():
        arrivals[dataset][day].append(tuple(batch_stats))
    return {name: Inventory(dict(arrivals[name])) for name in tables}


def _row_counts_match(
    workspace: Workspace, inventories: Mapping[str, Inventory]
) -> bool:
    """Return whether every table's actual row count matches its inventory."""
    count_dfs = [
        workspace.table(name).selectExpr(f"'{name}' AS dataset", "count(*) AS size")
        for name in inventories
    ]
    expected_counts = {
        name: sum(map(inventory.row_count, inventory.days))
        for name, inventory in inventories.items()
    }
    return not count_dfs or dict(union_all(count_dfs).collect()) == expected_counts


def refresh_inventory(
    workspace: Workspace,
    run_date: date | None = None,
    tables: Sequence[str] = SNAPSHOT_TABLES,
    censuses: Mapping[str, DataFrame] | None = None,
) -> dict[str, Inventory]:
    """Incrementally update and return the saved inventory of the given snapshot tables.

    Only rows above the ``row_id`` high-water mark are read; Parquet statistics skip the rest. Total row counts, which
    need only the file footers, are then checked against the inventory, and a mismatch triggers a full recount. A table
    that is new to the inventory is scanned in full and needs no such check. That scan is skipped if ``censuses`` holds
    the table's ``compute_partition_stats`` result. Corrections are expected to arrive as new rows, so in-place updates
    are not detected.
    """
    state_table = VersionedTable(
        workspace.output / "state" / "arrivals", _ARRIVALS_SCHEMA
    )

    def read_new_rows(name: str, inventory: Inventory) -> DataFrame:
        if censuses and name in censuses and inventory.last_row_id is None:
            return censuses[name]
        return (
            workspace.table(name)
            .filter(
                F.lit(True)
                if inventory.last_row_id is None
                else F.col("row_id") > inventory.last_row_id
            )
            .withColumns(
                {
                    "landed_on": ingestion_date(),
                    "row_count": F.lit(1),
                    "last_row_id": F.col("row_id"),
                }
            )
        )

    def update_stats(existing_df: DataFrame) -> dict[str, Inventory]:
        previous = _group_inventories_by_table(existing_df, tables)
        new_dfs = [
            read_new_rows(name, inventory)
            .withColumn("dataset", F.lit(name))
            .select(existing_df.columns)
            for name, inventory in previous.items()
        ]
        grouped = union_all([existing_df, *new_dfs]).groupBy(
            "dataset", "snapshot_date", "landed_on"
        )
        totals = grouped.agg(
            F.sum("row_count").alias("row_count"),
            F.max("last_row_id").alias("last_row_id"),
        )
        inventories = _group_inventories_by_table(
            state_table.read(state_table.save(totals, run_date)), tables
        )
        if _row_counts_match(
            workspace,
            {name: inventories[name] for name in tables if previous[name].arrivals},
        ):
            return inventories
        return update_stats(state_table.rows().filter(~F.col("dataset").isin(*tables)))

    return update_stats(state_table.rows())


class DailyCheckpoint:
    """Tracks the inputs each output date was last computed from. Call ``confirm`` only after all other writes."""

    def __init__(self, workspace: Workspace, name: str) -> None:
        self._saved = VersionedTable(
            workspace.output / "state" / f"{name}_days", "day date, inputs string"
        )
        self._done = dict(self._saved.rows().collect())

    @property
    def days(self) -> Calendar:
        """All processed dates, whether or not their inputs have since changed."""
        return Calendar(self._done)

    def outdated(self, inputs: Mapping[date, object]) -> Calendar:
        """Return the dates that are unprocessed or whose inputs differ from the checkpoint."""
        return Calendar(
            day
            for day, value in inputs.items()
            if self._done.get(day) != _digest(value)
        )

    def confirm(self, inputs: Mapping[date, object]) -> None:
        """Commit the checkpoint, marking each date as processed with the given inputs."""
        self._done |= {day: _digest(value) for day, value in inputs.items()}
        self._saved.save(
            create_literal_df(
                self._saved.folder.spark, list(self._done.items()), self._saved.schema
            )
        )


def _digest(value: object) -> str:
    return hashlib.sha1(repr(value).encode()).hexdigest()
