"""Versioned tables that persist state between runs."""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlens.core.frames import order_keys_by_cardinality, deduplicate_by_key
from chartlens.core.storage import Location, create_empty_df

_COMPLETE = "_COMPLETE"
_DATE_INDEX_FILE = "_DATES.json"
_NOTES = "_NOTES.json"
_CHAIN = "_CHAIN.json"


def _version_name(version_dir: Location) -> str:
    return version_dir.path.rsplit("/", 1)[1]


def _read_json(file: Location, default: object):
    return json.loads(file.read_text()) if file.exists() else default


class VersionedTable:
    """A table stored as a series of versions, each written to a new directory and committed with a marker file.

    A job can read one version while writing the next, and an interrupted write leaves the previous version intact.
    Directories are named ``<run date>.<number>``, so a daily run can read the table as it was before its run date.
    """

    def __init__(self, folder: Location, schema: StructType | str) -> None:
        self.folder = folder
        self.schema = schema

    def editions(self, before: date = date.max) -> Iterator[Location]:
        """Yield the committed versions from runs before the given date, newest first."""
        for name in reversed(self.folder.names()):
            if name < before.isoformat() and (self.folder / name / _COMPLETE).exists():
                yield self.folder / name

    def read(self, version_dir: Location) -> DataFrame:
        """Read one version of the table."""
        return self.folder.spark.read.schema(self.schema).parquet(version_dir.path)

    def newest(self, before: date = date.max) -> DataFrame | None:
        """Read the latest committed version before the given date, or return None if there is none."""
        return next(map(self.read, self.editions(before)), None)

    def rows(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if the table was never saved."""
        latest_df = self.newest()
        return (
            create_empty_df(self.folder.spark, self.schema)
            if latest_df is None
            else latest_df
        )

    def save(self, df: DataFrame, run_date: date | None = None) -> Location:
        """Write a new version for ``run_date`` (default: the latest run) and return its directory."""
        version_dir = self.folder / self._next_name(run_date)
        df.write.parquet(version_dir.path)
        (version_dir / _COMPLETE).touch()
        return version_dir

    def expired(self, keep_runs: int) -> list[Location]:
        """List the versions not needed by future runs or by a rerun of any of the last ``keep_runs`` runs."""
        names = self._names()
        latest_by_run = {
            name.split(".")[0]: name
            for name in names
            if (self.folder / name / _COMPLETE).exists()
        }
        recent_versions = list(latest_by_run.values())[-max(keep_runs, 0) - 1 :]
        retained = {
            version
            for name in recent_versions
            for version in [*self._chain(name), *self._index(name).values()]
        }
        return [
            self.folder / name
            for name in names
            if name not in retained and name < max(retained, default="")
        ]

    def _names(self) -> list[str]:
        return [name for name in self.folder.names() if name[0].isdigit()]

    def _next_name(self, run_date: date | None) -> str:
        versions = [name.split(".") for name in self._names()]
        run = str(run_date or max((run for run, _ in versions), default=date.min))
        return f"{run}.{max((int(number) for other_run, number in versions if other_run == run), default=0) + 1:06d}"

    def _chain(self, name: str) -> list[str]:
        """Return the versions that ``name`` depends on, oldest first, followed by ``name`` itself."""
        return [*_read_json(self.folder / name / _CHAIN, []), name]

    def _index(self, name: str) -> dict[date, str]:
        version_dir = self.folder / name
        if not (
            (version_dir / _COMPLETE).exists()
            and (version_dir / _DATE_INDEX_FILE).exists()
        ):
            return {}
        index = json.loads((version_dir / _DATE_INDEX_FILE).read_text())
        return {date.fromisoformat(day): version for day, version in index.items()}


class VersionedSnapshotTable(VersionedTable):
    """A versioned snapshot table in which each version stores only the date partitions it changes.

    Each version also has an index mapping every date changed so far to the version that stores it, so a run reads one
    small file regardless of how many runs preceded it.
    """

    def index(self, before: date) -> dict[date, str]:
        """Return the date index of the latest committed version before the given date."""
        latest_dir = next(self.editions(before), None)
        return {} if latest_dir is None else self._index(_version_name(latest_dir))

    def notes(self, before: date) -> dict:
        """Return the metadata saved with the latest committed version before the given date."""
        latest_dir = next(self.editions(before), None)
        return {} if latest_dir is None else _read_json(latest_dir / _NOTES, {})

    def read_dates(self, index: Mapping[date, str]) -> DataFrame:
        """Read all date partitions in ``index``, which must not be empty."""
        folders = (self.folder / name / f"date={day}" for day, name in index.items())
        return self.folder.spark.read.schema(self.schema).parquet(
            *(folder.path for folder in folders)
        )

    def save_dates(
        self,
        df: DataFrame,
        run_date: date,
        index: Mapping[date, str],
        get_metadata: Callable[[], dict] = dict,
    ) -> dict[date, str]:
        """Write the dates in ``df``, then the metadata, as a new version on top of ``index``. Return the new index."""
        name = self._next_name(run_date)
        version_dir = self.folder / name
        df.withColumn("date", df["snapshot_date"]).write.parquet(
            version_dir.path, partitionBy="date"
        )
        dates = [
            date.fromisoformat(entry.removeprefix("date="))
            for entry in version_dir.names()
            if entry.startswith("date=")
        ]
        index = {**index, **dict.fromkeys(dates, name)}
        (version_dir / _DATE_INDEX_FILE).write_text(
            json.dumps({str(day): version for day, version in index.items()})
        )
        (version_dir / _NOTES).write_text(json.dumps(get_metadata()))
        (version_dir / _COMPLETE).touch()
        return index


class VersionedChangeTable(VersionedTable):
    """A versioned table with a unique, non-null key, stored as deltas of upserted and deleted rows.

    Reading a version merges its delta chain into the last full snapshot. A new full snapshot is written every
    ``max_chain`` versions, which bounds the merge cost and lets older versions expire.
    """

    def __init__(
        self, folder: Location, schema: str, key: Sequence[str], max_chain: int = 16
    ) -> None:
        super().__init__(folder, schema)
        self.key = order_keys_by_cardinality(key)
        self.max_chain = max_chain

    def read(self, version_dir: Location) -> DataFrame:
        """Read the full table as of the given version."""
        snapshot, *deltas = self._chain(_version_name(version_dir))
        base_df = super().read(self.folder / snapshot)
        if not deltas:
            return base_df
        reader = self.folder.spark.read.schema(
            f"{self.schema}, is_removed boolean, step int"
        )
        changes_df = reader.parquet(*((self.folder / name).path for name in deltas))
        return self._applied(
            base_df,
            (
                deduplicate_by_key(changes_df, self.key, F.desc("step"))
                if deltas[1:]
                else changes_df
            ),
        )

    def save_differences(
        self,
        df: DataFrame,
        base_dir: Location | None,
        run_date: date | None = None,
        base_df: DataFrame | None = None,
    ) -> Location:
        """Save the full table ``df`` as a delta against the base version, and return the new version's directory.

        Pass ``base_df`` if it is already available to avoid merging the base version's delta chain again.
        """
        if self._needs_whole(base_dir):
            return self.save(df, run_date)
        old_df = (self.read(base_dir) if base_df is None else base_df).select(
            *self.key, F.struct("*").alias("old")
        )
        new_df = df.select(*self.key, F.struct("*").alias("new"))
        diff_df = new_df.join(old_df, self.key, "full").filter("NOT new <=> old")
        changes_df = diff_df.selectExpr(
            "coalesce(new, old) AS row", "new IS NULL AS is_removed"
        )
        return self._extend(
            base_dir, changes_df.select("row.*", "is_removed"), run_date
        )

    def save_revised(
        self,
        df: DataFrame,
        updates_df: DataFrame,
        base_dir: Location | None,
        run_date: date | None = None,
    ) -> Location:
        """Save ``df`` without computing a diff. It must differ from the base version only by ``updates_df``."""
        if self._needs_whole(base_dir):
            return self.save(df, run_date)
        return self._extend(
            base_dir, updates_df.withColumn("is_removed", F.lit(False)), run_date
        )

    def save_changes(self, changes_df: DataFrame) -> Location:
        """Upsert each row by key, or delete its key if ``is_removed`` is true. This operation is idempotent."""
        base_dir = next(self.editions(), None)
        if self._needs_whole(base_dir):
            return self.save(self._applied(self.rows(), changes_df))
        return self._extend(base_dir, changes_df, None)

    def _needs_whole(self, base_dir: Location | None) -> bool:
        return (
            base_dir is None
            or len(self._chain(_version_name(base_dir))) >= self.max_chain
        )

    def _applied(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(changes_df, self.key, "left_anti").select(
            base_df.columns
        )
        return unchanged_df.union(
            changes_df.filter("NOT is_removed").select(base_df.columns)
        )

    def _extend(
        self, base_dir: Location, changes_df: DataFrame, run_date: date | None
    ) -> Location:
        chain = self._chain(_version_name(base_dir))
        version_dir = self.folder / self._next_name(run_date)
        changes_df.withColumn("step", F.lit(len(chain))).write.parquet(version_dir.path)
        (version_dir / _CHAIN).write_text(json.dumps(chain))
        (version_dir / _COMPLETE).touch()
        return version_dir
