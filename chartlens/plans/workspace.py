"""Access to a job's input tables and output locations."""

import logging
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.core.calendar import Calendar
from chartlens.core.frames import conform_to_schema
from chartlens.core.snapshots import get_latest_records, newest_date
from chartlens.core.storage import Location, create_empty_df, get_shared_dir
from chartlens.errors import MissingInputError
from chartlens.operators import charts
from chartlens.schemas import (
    ARTIST_DAY_KEY,
    CHART_TABLES,
    MASTER_KEYS,
    TABLES,
    VIDEO_DAY_KEY,
)
from chartlens.sources.csv_files import write_csv
from chartlens.sources.partitioned import DatePartitionedCsv, DatePartitionedTable
from chartlens.sources.state import VersionedChangeTable

logger = logging.getLogger(__name__)

# Session config key for a comma-separated list of tables that are treated as empty when missing.
OPTIONAL_TABLES_CONF = "spark.chartlens.optionalTables"


class Workspace:
    """A job's data and output directories.

    The data directory stores each table as ``<name>.parquet``, either a file or a directory. A missing table is an error
    unless the job or session declares it optional, in which case it is empty. A master table saved to the output
    directory takes precedence over the one in the data directory.
    """

    # The daily run date used to read and save master tables. If None, the job continues from the latest version.
    run_date: date | None = None

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        optional: Collection[str] = (),
    ) -> None:
        self.spark = spark
        self._optional = {
            *optional,
            *map(str.strip, spark.conf.get(OPTIONAL_TABLES_CONF, "").split(",")),
        }
        self.data = Location(spark, str(data_dir))
        self._output_dir = output_dir
        self._run_name = f"chartlens-output-{uuid.uuid4().hex}"
        self._tables: dict[str, DataFrame] = {}
        self._own_editions: dict[str, Location] = {}

    @cached_property
    def output(self) -> Location:
        """The output directory. Defaults to a run-specific path under the cluster's shared directory."""
        if self._output_dir is not None:
            return Location(self.spark, str(self._output_dir))
        run_dir = get_shared_dir(self.spark) / self._run_name
        logger.info("writing to %s", run_dir.path)
        return run_dir

    def require(self, name: str) -> bool:
        """Return whether a table exists in the data directory. Raise if the directory or a required table is missing."""
        source = self.data / f"{name}.parquet"
        if source.exists():
            return True
        if not self.data.exists():
            raise MissingInputError(f"the data folder {self.data.path} does not exist")
        if name not in self._optional:
            raise MissingInputError(
                f"{source.path} does not exist; list {name} in {OPTIONAL_TABLES_CONF} to go without it"
            )
        return False

    def table(self, name: str) -> DataFrame:
        """Return all rows of a table, including duplicate and superseded records."""
        if name not in self._tables:
            self._tables.setdefault(name, self._open(name))
        return self._tables[name]

    def current(self, name: str, key_columns: Sequence[str] | None = None) -> DataFrame:
        """Return a table's latest record per key, using its natural key by default."""
        return get_latest_records(self.table(name), key_columns or TABLES[name].key)

    def days(self, name: str) -> Calendar:
        """Return the dates on which a snapshot table has rows."""
        return Calendar.of(self.table(name))

    def newest_date(self, name: str) -> Column:
        """Return a snapshot table's latest date, or null if it is empty."""
        return newest_date(self.table(name))

    def newest(self, name: str) -> DataFrame:
        """Return a snapshot table's deduplicated records for its latest date."""
        return get_latest_records(
            self.table(name).filter(F.col("snapshot_date") == self.newest_date(name)),
            TABLES[name].key,
        )

    def landed(self, run_date: date | None = None) -> DataFrame:
        """Return the landed responses and files, optionally filtered to one run date."""
        landed_df = self.table("landed_files")
        return (
            landed_df
            if run_date is None
            else landed_df.filter(F.col("run_date") == run_date)
        )

    def artist_days(self) -> DataFrame:
        """Return one snapshot per artist and date, deduplicated across agencies."""
        return self.current("artist_daily", ARTIST_DAY_KEY)

    def video_days(self) -> DataFrame:
        """Return one row per video and date, deduplicated across lists."""
        return self.current("video_daily", VIDEO_DAY_KEY)

    def chart_rows(self) -> DataFrame:
        """Return all rows of the three chart tables in long format."""
        return charts.chart_rows(*(self.table(name) for name in CHART_TABLES))

    def entries(self, row_counts: Mapping[date, int] | None = None) -> DataFrame:
        """Return the current rows of the three chart tables in long format.

        If approximate ``row_counts`` are given, keep only those dates and partition so each ``_task`` holds a single date.
        """
        if row_counts is not None:
            return charts.partition_entries_by_date(
                self.chart_rows(), row_counts, together=charts.PLACE_COLUMNS
            )
        return charts.get_current_entries(self.chart_rows())

    def ranking_days(self, as_of: date | None = None) -> Calendar:
        """Return the date to rank or, for a backfill, every date with a store chart."""
        return (
            Calendar.of(self.table("apple_chart"))
            if as_of is None
            else Calendar([as_of])
        )

    def save_master(self, name: str, df: DataFrame) -> DataFrame:
        """Save a master table for later reads and runs by writing the changed rows, and return the saved table."""
        versioned_table = self._saved(name)
        master_df = conform_to_schema(df, TABLES[name].types)
        self._own_editions[name] = versioned_table.save_differences(
            master_df, self._edition(name), self.run_date
        )
        self._tables[name] = versioned_table.read(self._own_editions[name])
        return self._tables[name]

    def revise_master(self, name: str, df: DataFrame) -> DataFrame:
        """Like ``save_master``, but for a materialized copy of the full table with modified rows flagged as ``changed``."""
        master_df, changed_df = (
            conform_to_schema(source_df, TABLES[name].types)
            for source_df in (df, df.filter("changed"))
        )
        self._own_editions[name] = self._saved(name).save_revised(
            master_df, changed_df, self._edition(name), self.run_date
        )
        self._tables[name] = master_df
        return master_df

    def write_dated_csv(
        self,
        name: str,
        df: DataFrame,
        date_column: str = "snapshot_date",
        order: Sequence[str] = (),
        days: Iterable[date] = (),
    ) -> None:
        """Write date-partitioned CSV, overwriting the partitions present in ``df`` and clearing any other ``days``."""
        DatePartitionedCsv(self.output / name, df.schema, date_column).replace(
            df, order, days
        )

    def write_dated_table(
        self,
        name: str,
        df: DataFrame,
        date_column: str = "snapshot_date",
        days: Iterable[date] = (),
    ) -> DatePartitionedTable:
        """Write date-partitioned Parquet, overwriting the partitions present in ``df`` and clearing any other ``days``."""
        table = DatePartitionedTable(self.output / name, df.schema, date_column)
        table.replace(df, parts=days)
        return table

    def write_report(self, name: str, df: DataFrame) -> None:
        """Overwrite a human-readable CSV report."""
        write_csv(df, self.output / "reports" / name)

    def _saved(self, name: str) -> VersionedChangeTable:
        return VersionedChangeTable(
            self.output / "state" / name, TABLES[name].ddl, MASTER_KEYS[name]
        )

    def _edition(self, name: str) -> Location | None:
        """Return the location of the saved master table version in effect for this workspace, if any."""
        if (
            name in self._own_editions
            or name not in MASTER_KEYS
            or self._output_dir is None
        ):
            return self._own_editions.get(name)
        return next(self._saved(name).editions(before=self.run_date or date.max), None)

    def _open(self, name: str) -> DataFrame:
        version = self._edition(name)
        return (
            self._stored(name) if version is None else self._saved(name).read(version)
        )

    def _stored(self, name: str) -> DataFrame:
        if self.require(name):
            return self.spark.read.schema(TABLES[name].ddl).parquet(
                (self.data / f"{name}.parquet").path
            )
        logger.info("%s does not exist and is taken to be empty", name)
        return create_empty_df(self.spark, TABLES[name].ddl)
