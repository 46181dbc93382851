"""A daily run's view of the tables, and the state that lets runs work incrementally instead of rescanning history."""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from chartlens.core.calendar import Calendar
from chartlens.core.frames import (
    conform_to_schema,
    order_keys_by_cardinality,
    union_all,
)
from chartlens.core.ranking import add_row_number
from chartlens.core.scratch import materialize
from chartlens.core.storage import create_literal_df
from chartlens.operators import audit, charts, identity
from chartlens.plans.inventory import Inventory
from chartlens.plans.workspace import Workspace
from chartlens.schemas import (
    CHART_TABLES,
    DERIVED_MASTER_TABLES,
    ISSUE_KEY,
    SNAPSHOT_TABLES,
    TABLES,
)
from chartlens.sources.partitioned import DatePartitionedTable
from chartlens.sources.state import VersionedSnapshotTable


def exclude_existing_rows(
    df: DataFrame, existing_df: DataFrame, table_name: str
) -> DataFrame:
    """Return the snapshot table rows that are not in ``existing_df``.

    Runs and the data directory assign row IDs independently, so ``row_id`` alone is not a unique join key.
    """
    join_key = F.struct("row_id", "landed_at", *TABLES[table_name].key).alias("_same")
    existing_keys_df = existing_df.select("snapshot_date", join_key)
    return (
        df.select("*", join_key)
        .join(existing_keys_df, existing_keys_df.columns, "left_anti")
        .select(df.columns)
    )


class DayWorkspace(Workspace):
    """A daily run's view of the tables. The first run requires only the roster and the landed files.

    Stored history is never copied. A run saves only the dates it changes, as an edition whose rows each have a *role*:
    ``collected`` by a run, ``stored`` in the data directory, or ``replaced`` by collected rows. A changed date is read
    from its latest edition. Late-arriving rows in the data directory are merged on read, take precedence over
    collected rows with the same key, and are included in the next edition. Adding rows requires the data directory's
    inventory.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        run_date: date,
        inventory: Mapping[str, Inventory] | None = None,
    ) -> None:
        super().__init__(
            spark,
            data_dir,
            output_dir,
            optional=(*SNAPSHOT_TABLES, *DERIVED_MASTER_TABLES, "agencies"),
        )
        self.run_date = run_date
        self._inventory = inventory
        self._revisions = {
            name: self._editions(name).index(before=run_date)
            for name in SNAPSHOT_TABLES
        }
        # Per-table metadata: the last assigned row ID, and each date's edition row count and merged source version.
        self._notes = {
            name: self._editions(name).notes(before=run_date)
            for name in SNAPSHOT_TABLES
        }
        self._delivered: dict[str, tuple] = {}

    def days(self, name: str) -> Calendar:
        """Return the dates on which a snapshot table has rows. Uses the inventory, if available, to avoid a scan."""
        if self._inventory is None:
            return super().days(name)
        return Calendar([*self._inventory[name].days, *self._revisions[name]])

    def newest_date(self, name: str) -> Column:
        """Return the latest date as a literal, so that reading a date collected by a run never scans stored history."""
        return self.days(name).last

    def save_master(self, name: str, df: DataFrame) -> DataFrame:
        """Save a master table's changes, and cache the full table so that later stages need not merge them again."""
        if (base_edition := self._edition(name)) is None:
            return super().save_master(name, df)
        master_df = materialize(conform_to_schema(df, TABLES[name].types))
        self._own_editions[name] = self._saved(name).save_differences(
            master_df, base_edition, self.run_date, self.table(name)
        )
        self._tables[name] = master_df
        return master_df

    def add_rows(self, name: str, df: DataFrame, order: Sequence[str]) -> None:
        """Upsert collected rows into a snapshot table. A collected chart issue replaces the entire stored issue."""
        if not (days := Calendar([*Calendar.of(df), *self._outdated_days(name)])):
            return
        table_spec = TABLES[name]
        inventory = self._inventory[name]
        metadata = self._notes[name]
        last_row_id = max(metadata.get("last_row_id", 0), inventory.last_row_id or 0)
        ingestion_cols = {
            "row_id": F.col("row_id") + last_row_id,
            "landed_at": F.lit(datetime.combine(self.run_date, time.min, UTC)),
        }
        new_df = conform_to_schema(
            add_row_number(df, order, "row_id").withColumns(ingestion_cols),
            table_spec.types,
        )
        upsert_window = Window.partitionBy(
            *order_keys_by_cardinality(
                ISSUE_KEY if name in CHART_TABLES else table_spec.key
            )
        )
        is_superseded = F.bool_or(F.isnull("role")).over(upsert_window)
        role = (
            F.when(F.isnull("role"), "collected")
            .when(is_superseded, "replaced")
            .otherwise(F.col("role"))
        )
        revised_df = union_all([new_df, self._with_roles(name, days)]).withColumn(
            "role", role
        )

        # Collect the audit metrics while writing the edition to avoid a second scan.
        audit_date = self._audited_day(name, days)
        observation = Observation()
        dedup_window = Window.partitionBy(
            *order_keys_by_cardinality(table_spec.key)
        ).orderBy(F.col("role") == "replaced", F.desc("row_id"))
        is_current = (F.row_number().over(dedup_window) == 1) & (
            F.col("role") != "replaced"
        )
        is_audited = is_current & (F.col("snapshot_date") == audit_date)
        metrics = [
            F.count("*").alias("edition_rows"),
            *audit.build_delivery_aggregates(table_spec.types, F.col("counts")),
        ]
        observed_df = revised_df.withColumn("counts", is_audited).observe(
            observation, F.max("row_id").alias("last_row_id"), *metrics
        )

        def build_metadata() -> dict:
            return {
                "last_row_id": max(last_row_id, observation.get["last_row_id"]),
                "versions": metadata.get("versions", {})
                | {str(day): inventory.version(day) for day in days},
                "edition_rows": metadata.get("edition_rows", {})
                | {str(day): observation.get["edition_rows"] for day in days},
            }

        versioned_table = self._editions(name)
        revision_index = self._revisions[name]
        self._revisions[name] = versioned_table.save_dates(
            observed_df.drop("counts"), self.run_date, revision_index, build_metadata
        )
        self._notes[name] = build_metadata()
        self._tables[name] = self._open(name)
        if audit_date in days:
            self._delivered[name] = (
                name,
                audit_date,
                *map(observation.get.get, audit.DELIVERY_METRICS),
            )

    def deliveries(self) -> DataFrame:
        """Return each table's ``audit.deliveries`` for the run date, scanning only dates this run has not written."""
        audit_dates = {
            name: self._audited_day(name)
            for name in SNAPSHOT_TABLES
            if name not in self._delivered
        }
        unobserved_dfs = {
            name: self.table(name).filter(F.col("snapshot_date") == day)
            for name, day in audit_dates.items()
            if day
        }
        observed_df = create_literal_df(
            self.spark, list(self._delivered.values()), audit.DELIVERY_SCHEMA
        )
        return (
            union_all([observed_df, audit.deliveries(unobserved_dfs)])
            if unobserved_dfs
            else observed_df
        )

    def revised_days(self, name: str) -> Calendar:
        """Return the dates of a snapshot table that runs have changed."""
        return Calendar(self._revisions[name])

    def sightings(self) -> DataFrame:
        """Return sightings for all chart history, recomputing only the stale daily and monthly partitions."""
        versions_by_month: dict[date, dict[date, list]] = defaultdict(
            lambda: defaultdict(list)
        )
        for name in CHART_TABLES:
            for day in self.days(name):
                version = (
                    name,
                    self._inventory[name].version(day),
                    self._revisions[name].get(day),
                )
                versions_by_month[day.replace(day=1)][day].append(version)

        def compute_daily_sightings(days: Calendar) -> DataFrame:
            entries_df = charts.partition_entries_by_date(
                self.chart_rows(), {day: self._chart_row_count(day) for day in days}
            )
            return identity.sightings(entries_df, "snapshot_date", "_task").drop(
                "_task"
            )

        def compute_monthly_sightings(month_starts: Calendar) -> DataFrame:
            versions = {
                day: version
                for month_start in month_starts
                for day, version in versions_by_month[month_start].items()
            }
            daily_df = _refresh_stale_partitions(
                DatePartitionedTable(self.output / "state" / "daily_sightings", schema),
                versions,
                compute_daily_sightings,
            )
            return identity.merge_sightings(
                daily_df, F.trunc("snapshot_date", "month").alias("snapshot_date")
            )

        schema = compute_daily_sightings(Calendar([])).schema
        versions = {
            month_start: sorted(daily_versions.items())
            for month_start, daily_versions in versions_by_month.items()
        }
        monthly_df = _refresh_stale_partitions(
            DatePartitionedTable(self.output / "state" / "monthly_sightings", schema),
            versions,
            compute_monthly_sightings,
        )
        return monthly_df.drop("snapshot_date")

    def _editions(self, name: str) -> VersionedSnapshotTable:
        return VersionedSnapshotTable(
            self.output / "state" / name, f"{TABLES[name].ddl}, role string"
        )

    def _chart_row_count(self, day: date) -> int:
        """Estimate a date's chart row count: its rows in the data directory plus those of the edition containing it."""
        return sum(
            self._inventory[name].row_count(day)
            + self._notes[name].get("edition_rows", {}).get(str(day), 0)
            for name in CHART_TABLES
        )

    def _audited_day(self, name: str, new_days: Calendar | tuple = ()) -> date | None:
        """Return the run date if the table has it. The weekly chart is not expected daily, so use its latest date."""
        latest_date = max(
            (day for day in [*self.days(name), *new_days] if day <= self.run_date),
            default=None,
        )
        return (
            latest_date
            if name == "weekly_chart" or latest_date == self.run_date
            else None
        )

    def _outdated_days(self, name: str) -> Calendar:
        """Return the revised dates whose source data has since changed, or all of them if there is no inventory."""
        if self._inventory is None:
            return self.revised_days(name)
        merged_versions = self._notes[name].get("versions", {})
        inventory = self._inventory[name]
        return Calendar(
            day
            for day in self._revisions[name]
            if merged_versions.get(str(day)) != inventory.version(day)
        )

    def _edition_rows(self, name: str, days: Calendar) -> DataFrame | None:
        revision_index = {
            day: self._revisions[name][day]
            for day in days
            if day in self._revisions[name]
        }
        return (
            self._editions(name)
            .read_dates(revision_index)
            .fillna({"role": "collected"})
            if revision_index
            else None
        )

    def _with_roles(self, name: str, days: Calendar) -> DataFrame:
        """Merge the collected and replaced rows for the given dates with the data directory's current rows."""
        stored_df = (
            self._stored(name)
            .filter(days.contains())
            .withColumn("role", F.lit("stored"))
        )
        if (edition_df := self._edition_rows(name, days)) is None:
            return stored_df
        changes_df = edition_df.filter("role != 'stored'")
        # A collected row replaced all rows with its key, so any remaining stored row must have landed later.
        is_superseded = F.bool_or(F.col("role") == "stored").over(
            Window.partitionBy(*TABLES[name].key)
        )
        role = F.when(
            (F.col("role") == "collected") & is_superseded, "replaced"
        ).otherwise(F.col("role"))
        return (
            exclude_existing_rows(stored_df, changes_df, name)
            .unionByName(changes_df)
            .withColumn("role", role)
        )

    def _open(self, name: str) -> DataFrame:
        if name == "landed_files":
            return self._stored(name).filter(F.col("run_date") <= self.run_date)
        if not self._revisions.get(name):
            return super()._open(name)
        stale_days = self._outdated_days(name)
        revised_dfs = [
            self._edition_rows(
                name, Calendar(self._revisions[name].keys() - stale_days)
            ),
            self._with_roles(name, stale_days) if stale_days else None,
        ]
        active_df = (
            union_all(df for df in revised_dfs if df is not None)
            .filter("role != 'replaced'")
            .drop("role")
        )
        return (
            self._stored(name)
            .filter(~self.revised_days(name).contains())
            .unionByName(active_df)
        )


def _refresh_stale_partitions(
    table: DatePartitionedTable,
    input_versions: Mapping[date, object],
    compute_partitions: Callable[[Calendar], DataFrame],
) -> DataFrame:
    """Read a derived table's date partitions, first recomputing any not built from the given input version.

    The version is tracked by a marker file in the partition directory, so overwriting a partition deletes its marker.
    """
    markers = {
        day: table.part(day)
        / f"_VERSION-{hashlib.sha1(repr(version).encode()).hexdigest()}"
        for day, version in input_versions.items()
    }
    if stale_days := Calendar(
        day for day, marker in markers.items() if not marker.exists()
    ):
        table.replace_as_dealt(compute_partitions(stale_days))
        for day in stale_days:
            markers[day].touch()
    return table.read(input_versions)
