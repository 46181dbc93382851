"""Parquet and CSV tables partitioned by date or bucket, with idempotent writes."""

import json
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlens.core.calendar import Calendar
from chartlens.core.scratch import frees_scratch
from chartlens.core.skew import repartition_by_date
from chartlens.core.snapshots import get_latest_records, split_unique_and_duplicate_keys
from chartlens.core.storage import Location, create_empty_df
from chartlens.session import session_setting
from chartlens.sources.csv_files import (
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    flatten_lists,
)

_STAGING_DIR = "_pending"
_STAGED = "_STAGED"
_APPLIED = "_APPLIED"
_REPLACED_PARTITIONS_FILE = "_PARTS.json"
_BUCKET_COUNT_FILE = "_BUCKETS"
_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Minimum average rows per output file for a date to be written without a shuffle.
_LEAST_FILE_ROWS = 10_000
# Maximum number of such dates per write pass. A task that reaches its open file limit sorts all its remaining rows.
_OPEN_DATES = 32


class PartitionedTable:
    """A Parquet table partitioned by one column. Writes touch only affected partitions; one writer at a time."""

    def __init__(
        self, folder: Location, schema: StructType | str, partition_column: str
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.column = partition_column

    @property
    def _partition(self) -> str:
        return self.column

    def part(self, value: object) -> Location:
        """Return the directory for a partition value."""
        return self.folder / f"{self._partition}={value}"

    def parts_of(self, df: DataFrame) -> list:
        """Return the distinct non-null partition values in ``df``."""
        return [row[0] for row in df.select(self.column).dropna().distinct().collect()]

    def read(self, parts: Iterable | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Return an empty DataFrame if the table does not exist."""
        if parts is None:
            folders = [self.folder] if self.folder.exists() else []
        else:
            folders = [self.part(value) for value in self._stored_among(parts)]
        return (
            self._load([folder.path for folder in folders])
            if folders
            else create_empty_df(self.folder.spark, self.schema)
        )

    def replace(
        self, df: DataFrame, order: Sequence[str] = (), parts: Iterable = ()
    ) -> None:
        """Overwrite the partitions in ``df`` and truncate any others in ``parts``. Sort each file by ``order``."""
        if existing_partitions := set(map(str, self._stored_among(parts))):
            for value in existing_partitions - set(map(str, self.parts_of(df))):
                self.clear(value)
        self._write_parts(self._gathered(df, order))

    def replace_as_dealt(self, df: DataFrame) -> None:
        """Overwrite the partitions in ``df`` without a shuffle. Each task writes one file per partition value."""
        self._write_parts(self._as_stored(df))

    def clear(self, value: object) -> None:
        """Truncate a partition, leaving an empty file that preserves the schema."""
        empty_df = self._as_stored(
            create_empty_df(self.folder.spark, self.schema)
        ).drop(self._partition)
        self._save(empty_df.write.mode("overwrite"), self.part(value))

    def upsert(
        self, df: DataFrame, key: Sequence[str], version: str | None = None
    ) -> None:
        """Upsert ``df``, replacing all existing rows with the same key unless they have a higher ``version``.

        A key may have multiple rows, but must not span partitions.
        """

        def merge(existing_df: DataFrame) -> DataFrame:
            updates_df = df
            if version:
                max_versions_df = existing_df.groupBy(*key).agg(
                    F.max(version).alias("_stored")
                )
                joined_df = df.join(max_versions_df, list(key), "left")
                updates_df = joined_df.filter(
                    f"(_stored > {version}) IS NOT TRUE"
                ).drop("_stored")
            return existing_df.join(updates_df, list(key), "left_anti").unionByName(
                updates_df
            )

        self.rewrite(self.parts_of(df) if self.folder.exists() else [], merge)

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete all existing rows that match ``keys_df`` and insert ``df``, which may be empty."""
        self.recover()
        stale_df = self.read().join(keys_df, keys_df.columns, "left_semi")
        if parts := self.parts_of(
            stale_df.select(self.column).union(df.select(self.column))
        ):
            self.rewrite(
                parts,
                lambda existing_df: existing_df.join(
                    keys_df, keys_df.columns, "left_anti"
                ).unionByName(df),
            )

    def upsert_versions(self, df: DataFrame, key: Sequence[str], version: str) -> None:
        """Upsert ``df``, keeping the highest version of each key regardless of arrival order."""
        parts = self.parts_of(df) if self.folder.exists() else []
        self.rewrite(
            parts,
            lambda existing_df: get_latest_records(
                existing_df.unionByName(df), key, version
            ),
        )

    def differing_parts(self, df: DataFrame, parts: Iterable) -> list:
        """Compare ``df`` with the existing rows in ``parts`` and return the partitions that differ."""
        existing_df = self.read(parts)
        signed_df = existing_df.withColumn("_sign", F.lit(-1)).unionByName(
            df.withColumn("_sign", F.lit(1))
        )
        return self.parts_of(
            signed_df.groupBy(existing_df.columns)
            .agg(F.sum("_sign").alias("_sum"))
            .filter("_sum != 0")
        )

    def synchronize(self, df: DataFrame, parts: Iterable) -> None:
        """Make the given partitions match ``df``, rewriting only those that differ."""
        self.recover()
        if changed_partitions := self.differing_parts(df, parts):
            self.rewrite(
                changed_partitions,
                lambda _: df.filter(F.col(self.column).isin(changed_partitions)),
            )

    def rewrite(
        self, parts: Iterable, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the given partitions with the result of applying ``transform`` to their existing rows.

        Partition overwrites are not atomic on plain files, so the new data is fully staged first. This lets
        :meth:`recover` complete an interrupted overwrite.
        """
        self.recover()
        existing_partitions = self._stored_among(parts)
        existing_df = self.read(existing_partitions)
        updated_df = transform(existing_df).select(existing_df.columns)
        if not existing_partitions:
            self.replace(updated_df)
            return
        with (self.folder / _STAGING_DIR).working_folder() as staging_dir:
            updated_df.write.parquet(staging_dir.path)
            (staging_dir / _REPLACED_PARTITIONS_FILE).write_text(
                json.dumps(existing_partitions, default=str)
            )
            (staging_dir / _STAGED).touch()
            self._apply(staging_dir)

    def recover(self) -> None:
        """Complete any rewrite that was fully staged but interrupted before all its partitions were overwritten."""
        staging_root = self.folder / _STAGING_DIR
        for staging_dir in (staging_root / name for name in staging_root.names()):
            if (staging_dir / _STAGED).exists() and not (
                staging_dir / _APPLIED
            ).exists():
                self._apply(staging_dir)

    def _gathered(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        # Rebalancing produces one file for a small partition and splits a large one across tasks as needed.
        return (
            self._as_stored(df)
            .hint("rebalance", self._partition)
            .sortWithinPartitions(self._partition, *order)
        )

    def _write_parts(self, df: DataFrame) -> None:
        writer = df.write.partitionBy(self._partition)
        # Skip dynamic partition overwrite for a new table to avoid moving every file a second time.
        if self.folder.exists():
            writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
        # Opening a file has a fixed cost, so keep AQE from coalescing all small partitions into one task.
        with session_setting(self.folder.spark, _MIN_PARTITION_SIZE_CONF, "1b"):
            self._save(writer, self.folder)

    def _stored_among(self, parts: Iterable) -> list:
        return (
            [value for value in parts if self.part(value).exists()]
            if self.folder.exists()
            else []
        )

    def _apply(self, staging_dir: Location) -> None:
        staged_df = self.folder.spark.read.schema(self.schema).parquet(staging_dir.path)
        self.replace(
            staged_df,
            parts=json.loads((staging_dir / _REPLACED_PARTITIONS_FILE).read_text()),
        )
        (staging_dir / _APPLIED).touch()

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df

    def _save(self, writer: DataFrameWriter, folder: Location) -> None:
        writer.parquet(folder.path)

    def _load(self, paths: list[str]) -> DataFrame:
        return (
            self.folder.spark.read.schema(self.schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )


class DatePartitionedTable(PartitionedTable):
    """A table partitioned by date."""

    def __init__(
        self,
        folder: Location,
        schema: StructType | str,
        date_column: str = "snapshot_date",
    ) -> None:
        super().__init__(folder, schema, date_column)

    def days(self) -> list[date]:
        """List the partition dates from the directory names, without reading any data."""
        prefix = f"{self._partition}="
        names = self.folder.names()
        return [
            date.fromisoformat(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        ]

    @frees_scratch
    def replace_with_current(
        self,
        history: DataFrame,
        key: Sequence[str],
        version: str = "row_id",
        census: DataFrame | None = None,
    ) -> None:
        """Overwrite the dates in ``history`` with the latest record per key, dropping the ``version`` column.

        ``key`` must include the date column. Dates with many rows per task are written without a shuffle, except for
        duplicate keys. Only those duplicates and dates that would produce many small files are shuffled, and only
        once, regardless of how the history is ordered on disk.
        Pass precomputed partition statistics as ``census`` to skip the scan that classifies the dates.
        """
        if census is None:
            census = history.select(
                self.column,
                F.spark_partition_id().alias("_task"),
                F.lit(1).alias("row_count"),
            )
        task_counts_df = census.groupBy(self.column, "_task").agg(
            F.sum("row_count").alias("count")
        )
        date_stats = (
            task_counts_df.dropna()
            .groupBy(self.column)
            .agg(F.sum("count"), F.avg("count"))
            .collect()
        )
        row_counts = {day: total for day, total, _ in date_stats}
        dense_dates = sorted(
            day
            for day, _, avg_file_rows in date_stats
            if avg_file_rows >= _LEAST_FILE_ROWS
        )

        def repartition_and_deduplicate(
            df: DataFrame, dates: Iterable[date]
        ) -> DataFrame:
            repartitioned_df = repartition_by_date(
                df, {day: row_counts[day] for day in dates}, key, self.column
            )
            latest_df = get_latest_records(
                repartitioned_df, [*key, "_task"], version
            ).drop(version, "_task")
            return self._as_stored(latest_df).sortWithinPartitions(
                self._partition, *key
            )

        if not dense_dates:
            self._write_parts(repartition_and_deduplicate(history, row_counts))
            return
        # Each pass covers a date range, so one scan finds both the duplicate keys and the sparse dates in it.
        batch_boundaries = dense_dates[_OPEN_DATES::_OPEN_DATES]
        for batch_index in range(len(batch_boundaries) + 1):
            dates = {
                day
                for day in row_counts
                if bisect_right(batch_boundaries, day) == batch_index
            }
            in_batch = Calendar(dates).contains(self.column)
            batch_df = history.filter(
                in_batch if batch_index else in_batch | F.isnull(self.column)
            )
            unique_df, remaining_df = split_unique_and_duplicate_keys(
                batch_df,
                key,
                among=Calendar(dates.intersection(dense_dates)).contains(self.column),
            )
            # With one open writer per date, a task avoids a sort that could spill all its rows to disk.
            with session_setting(
                self.folder.spark, _MAX_FILE_WRITERS_CONF, str(_OPEN_DATES + 1)
            ):
                self._write_parts(
                    self._as_stored(unique_df.drop(version)).unionByName(
                        repartition_and_deduplicate(remaining_df, dates)
                    )
                )


class DatePartitionedCsv(DatePartitionedTable):
    """A date-partitioned table stored as UTF-8 CSV with a header, in directories named ``date=...``.

    Each file includes the date column so it can be shared on its own. Nulls are blank and arrays are pipe-delimited.
    """

    @property
    def _partition(self) -> str:
        return "date"

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return flatten_lists(df).withColumn(self._partition, F.col(self.column))

    def _save(self, writer: DataFrameWriter, folder: Location) -> None:
        writer.options(**CSV_WRITE_OPTIONS).csv(folder.path)

    def _load(self, paths: list[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(self.schema).options(
            **CSV_READ_OPTIONS, basePath=self.folder.path
        )
        return reader.csv(paths).drop(self._partition)


class BucketedTable(PartitionedTable):
    """A table hash-partitioned by key, so that updating a few keys rewrites only a few partitions.

    The number of buckets is fixed when the table is first opened.
    """

    def __init__(
        self, folder: Location, schema: StructType, key: Sequence[str], buckets: int
    ) -> None:
        super().__init__(
            folder, StructType(list(schema)).add("bucket", "integer"), "bucket"
        )
        if not (folder / _BUCKET_COUNT_FILE).exists():
            (folder / _BUCKET_COUNT_FILE).write_text(str(buckets))
        self._bucket = F.pmod(
            F.hash(*key), int((folder / _BUCKET_COUNT_FILE).read_text())
        )

    def bucketed(self, df: DataFrame) -> DataFrame:
        """Add the ``bucket`` column, which every write requires."""
        return df.withColumn("bucket", self._bucket)
