"""Incremental loading of an archive, which holds one folder of CSV files per table.

Each fact table has a *manifest* with the name, size, modification time and record counts of every loaded file. Only
new or changed files are parsed. Deduplication can still depend on unchanged files, so records whose key occurs in
several files are stored in a separate *contested* table. The manifest is written last: after an interrupted run, the
same files are detected as changed again, and reloading them is idempotent.
"""

import hashlib
import json
import re
from collections.abc import Callable, Iterator, Mapping
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.core.calendar import Calendar
from chartlens.core.frames import deduplicate_by_key, union_all
from chartlens.core.scratch import frees_scratch, materialize
from chartlens.core.skew import skew_join
from chartlens.core.storage import (
    FileEntry,
    Location,
    create_literal_df,
    create_empty_df,
)
from chartlens.errors import MissingInputError
from chartlens.schemas import TABLES
from chartlens.session import run_concurrently
from chartlens.sources.csv_columns import build_column_report
from chartlens.sources.csv_folders import CsvFiles
from chartlens.sources.partitioned import BucketedTable, DatePartitionedTable
from chartlens.sources.state import VersionedTable
from chartlens.sources.warehouse import (
    FACTS,
    ROSTER_FEED,
    FactSpec,
    Warehouse,
    get_roster_types,
)

TRACK_FEED = "csv_track_master"

_FILE_SCHEMA = "request_key string, size bigint, modified_at bigint, header_map string"
_MANIFEST_SCHEMA = f"{_FILE_SCHEMA}, records bigint, rejected bigint, unreadable_cells bigint, loaded map<date, bigint>"
_VISIBLE_FILE_PATTERN = r"^[^._]"


class Archive:
    """Loads an archive folder into a warehouse.

    ``header_maps`` maps source header names to column names for each feed folder. Files are listed and loaded in
    batches of ``files_per_batch``, which bounds driver memory and the work lost if a run is interrupted.
    """

    def __init__(
        self,
        folder: Location,
        store: Warehouse,
        header_maps: Mapping[str, Mapping[str, str]] | None = None,
        files_per_batch: int = 5000,
    ) -> None:
        self.folder = folder
        self.store = store
        self._header_maps = header_maps or {}
        self._files_per_batch = files_per_batch

    def check_delivery(self) -> None:
        """Raise ``MissingInputError`` if a required fact table has no input files."""
        for fact in FACTS:
            if fact.required and not any(self._files(fact.feed, fact.file_pattern)):
                raise MissingInputError(
                    f"{self.folder.path} has no dated file in {fact.feed}"
                )

    def load_fact(self, fact: FactSpec) -> DataFrame:
        """Upsert new and changed files into a fact table and return load statistics for every file in its feed folder.

        Rows are retained even if their source file is deleted or no longer contains them. Only song lists are fully
        replaced.
        """
        spark = self.folder.spark
        header_map = self._header_map_text(fact.feed)
        manifest = VersionedTable(
            self.store.folder / "state" / f"{fact.feed}_manifest", _MANIFEST_SCHEMA
        )
        entries = (self.folder / fact.feed).files()
        listing_dfs = [create_empty_df(spark, _FILE_SCHEMA)]
        self.store.prepare(fact)
        while batch := list(islice(entries, self._files_per_batch)):
            listing_dfs.append(
                materialize(
                    create_literal_df(
                        spark, [(*entry, header_map) for entry in batch], _FILE_SCHEMA
                    )
                )
            )
            dated_files_df = listing_dfs[-1].filter(
                F.col("request_key").rlike(fact.file_pattern)
            )
            if changed := dated_files_df.join(
                manifest.rows(), dated_files_df.columns, "left_anti"
            ).collect():
                self._load_files(fact, changed, manifest)
        counts_df = manifest.rows().withColumn(
            "loaded", F.expr("aggregate(map_values(loaded), 0L, (sum, n) -> sum + n)")
        )
        return (
            union_all(listing_dfs)
            .select(
                "request_key",
                (~F.col("request_key").rlike(fact.file_pattern)).alias("is_stray"),
            )
            .join(counts_df, "request_key", "left")
            .selectExpr(
                *(
                    f"'{fact.feed}' AS feed",
                    "request_key AS file_name",
                    "is_stray",
                    "records",
                    "rejected",
                ),
                *(
                    "records - rejected - loaded AS superseded",
                    "loaded",
                    "unreadable_cells",
                ),
            )
        )

    def column_reports(self, fact: FactSpec) -> Iterator[DataFrame]:
        """Yield one report per batch of a fact table's files, showing how each column would be loaded."""

        @frees_scratch
        def build_report(file_names: list[str]) -> DataFrame:
            files = CsvFiles(
                self.folder / fact.feed, file_names, self._header_maps.get(fact.feed)
            )
            return materialize(build_column_report(fact, files.records))

        entries = self._files(fact.feed, fact.file_pattern)
        while batch := list(islice(entries, self._files_per_batch)):
            yield build_report([entry.name for entry in batch])

    def load_artists(self) -> DataFrame:
        """Overwrite ``dim_artist`` from all roster files, using the union of their columns, and return it."""

        def read_artists(files: CsvFiles) -> DataFrame:
            return files.records(
                get_roster_types(files.column_names()),
                [F.col("request_key").alias("source_file")],
            )

        ddl = ", ".join(
            f"{name} string" for name in ["source_file", *get_roster_types([])]
        )
        return self._load_dimension("dim_artist", ROSTER_FEED, ddl, read_artists)

    def load_tracks(self) -> DataFrame:
        """Overwrite ``dim_track`` from the track master files, parsing pipe-delimited arrays, and return it."""
        schema = TABLES["tracks"]
        array_cols = {
            name: F.split(name, r"\|")
            for name, spark_type in schema.types.items()
            if spark_type.startswith("array")
        }

        def read_tracks(files: CsvFiles) -> DataFrame:
            return files.records(
                schema.types | dict.fromkeys(array_cols, "string")
            ).withColumns(array_cols)

        return self._load_dimension("dim_track", TRACK_FEED, schema.ddl, read_tracks)

    def _files(self, feed: str, pattern: str) -> Iterator[FileEntry]:
        return (
            entry
            for entry in (self.folder / feed).files()
            if re.match(pattern, entry.name)
        )

    def _header_map_text(self, feed: str) -> str:
        """Serialize a feed's header mapping for change detection: files must be reloaded if the mapping changes."""
        return json.dumps(dict(self._header_maps.get(feed, {})), sort_keys=True)

    @frees_scratch
    def _load_dimension(
        self, name: str, feed: str, columns: str, read: Callable[[CsvFiles], DataFrame]
    ) -> DataFrame:
        """Reload a dimension table unless its marker file shows that the source is unchanged.

        With no source files, keep the existing table or create an empty one.
        """
        spark = self.folder.spark
        folder = self.store.folder / name
        entries = sorted(self._files(feed, _VISIBLE_FILE_PATTERN))
        fingerprint = hashlib.sha1(
            json.dumps([entries, self._header_map_text(feed)]).encode()
        ).hexdigest()
        marker = folder / f"_SOURCE-{fingerprint}"
        if marker.exists() or (folder.exists() and not entries):
            return spark.read.parquet(folder.path)
        file_names = [entry.name for entry in entries]
        files = (
            CsvFiles(self.folder / feed, file_names, self._header_maps.get(feed))
            if file_names
            else None
        )
        source_df = create_empty_df(spark, columns) if files is None else read(files)
        dimension_df = self.store.replace_dimension(name, source_df)
        marker.touch()
        return dimension_df

    @frees_scratch
    def _load_files(
        self, fact: FactSpec, changed: list[tuple], manifest: VersionedTable
    ) -> None:
        spark = self.folder.spark
        store = self.store
        manifest_df = manifest.rows()
        files_df = create_literal_df(spark, changed, _FILE_SCHEMA)
        source = CsvFiles(
            self.folder / fact.feed,
            [name for name, *_ in changed],
            self._header_maps.get(fact.feed),
        )
        records_df = materialize(fact.records_of_files(source.records))
        file_names_df = files_df.select("request_key")
        rejected_df = fact.keyless(records_df)
        quarantine = BucketedTable(
            store.folder / "quarantine" / fact.feed,
            rejected_df.schema,
            ["request_key"],
            buckets=16,
        )
        previous_days_df = manifest_df.join(
            file_names_df, "request_key", "left_semi"
        ).select(F.explode(F.map_keys("loaded")))
        days = Calendar.of(records_df.select("snapshot_date").union(previous_days_df))
        unchanged_files_df = manifest_df.join(file_names_df, "request_key", "left_anti")

        def deduplicate_and_upsert() -> DataFrame:
            columns = [*fact.types, "request_key"]
            contested_table = DatePartitionedTable(
                store.folder / "contested" / fact.name,
                records_df.select(columns).schema,
            )
            contested_table.recover()
            stored_df = (
                store.table(fact)
                .read(days)
                .filter("file_id IS NULL")
                .selectExpr("*", "source_file AS request_key")
            )
            existing_df = stored_df.select(columns).unionByName(
                contested_table.read(days)
            )
            unchanged_df = skew_join(
                existing_df, unchanged_files_df.select("request_key"), "request_key"
            )
            stale_df = skew_join(stored_df, file_names_df, "request_key").select(
                *fact.types
            )
            candidates_df = materialize(
                _resolve_key_conflicts(
                    fact,
                    records_df,
                    unchanged_df,
                    None if fact.list_of_file else stale_df,
                )
            )
            contested_df = candidates_df.filter(
                "claimants > 1 AND request_key IS NOT NULL"
            ).select(columns)
            if contested_table.days() or not contested_df.isEmpty():
                contested_table.rewrite(days, lambda _: contested_df)
            store.upsert(fact, candidates_df.filter("wins AND is_affected"), files_df)
            return candidates_df

        candidates_df, _ = run_concurrently(
            spark,
            deduplicate_and_upsert,
            lambda: quarantine.replace_keys(
                file_names_df, quarantine.bucketed(rejected_df)
            ),
        )
        manifest.save(
            _with_loaded_counts(
                unchanged_files_df.unionByName(
                    _with_record_counts(fact, files_df, records_df), True
                ),
                candidates_df,
                days,
            )
        )


def _resolve_key_conflicts(
    fact: FactSpec,
    records: DataFrame,
    unchanged_df: DataFrame,
    stale_df: DataFrame | None,
) -> DataFrame:
    """Return the last record per key and file, with ``wins`` set on the one whose file name sorts last.

    ``unchanged_df`` holds records from unchanged files. ``stale_df`` holds records from earlier versions of the changed
    files; these have no file name, so they have the lowest priority. ``is_affected`` marks keys found in ``records``
    or ``stale_df``.
    """
    changed_dfs = [
        records.dropna(subset=list(fact.key)),
        *([] if stale_df is None else [stale_df]),
    ]
    combined_df = union_all(
        [
            union_all(changed_dfs).withColumn("is_own", F.lit(True)),
            unchanged_df.withColumn("is_own", F.lit(False)),
        ]
    )
    deduplicated_df = deduplicate_by_key(
        combined_df, [*fact.key, "request_key"], F.desc("record_number")
    )
    key_window = Window.partitionBy(*fact.key)
    return deduplicated_df.withColumns(
        {
            "wins": F.col("request_key").eqNullSafe(
                F.max("request_key").over(key_window)
            ),
            "claimants": F.count("*").over(key_window),
            "is_affected": F.bool_or("is_own").over(key_window),
        }
    )


def _with_record_counts(
    fact: FactSpec, files_df: DataFrame, records: DataFrame
) -> DataFrame:
    """Add per-file counts of records, rejected records and unparseable cells, none of which depend on other files."""
    counts_df = records.groupBy("request_key").agg(
        F.count("*").alias("records"),
        (F.count("*") - F.expr(f"count({', '.join(fact.key)})")).alias("rejected"),
        F.sum("unreadable_cells").alias("unreadable_cells"),
    )
    return files_df.join(counts_df, "request_key", "left").fillna(
        0, counts_df.columns[1:]
    )


def _with_loaded_counts(
    manifest_df: DataFrame, candidates_df: DataFrame, days: Calendar
) -> DataFrame:
    """Recompute each file's per-date ``loaded`` counts for ``days``, leaving other dates unchanged."""
    daily_counts_df = candidates_df.groupBy("request_key", "snapshot_date").agg(
        F.count_if("wins").alias("wins")
    )
    file_counts_df = daily_counts_df.groupBy("request_key").agg(
        F.collect_list(F.struct("snapshot_date", "wins")).alias("wins")
    )
    unchanged_counts = F.map_filter("loaded", lambda day, _: ~day.isin(list(days)))
    empty_map = F.create_map().cast("map<date, bigint>")
    count_maps = (
        F.coalesce(counts, empty_map)
        for counts in (unchanged_counts, F.map_from_entries("wins"))
    )
    return (
        manifest_df.join(file_counts_df, "request_key", "left")
        .withColumn("loaded", F.map_concat(*count_maps))
        .drop("wins")
    )
