"""Warehouse tables: two dimensions overwritten on every load, and six date-partitioned facts that are upserted."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.core.calendar import Calendar
from chartlens.core.frames import conform_to_schema, deduplicate_by_key, union_all
from chartlens.core.scratch import materialize
from chartlens.core.snapshots import compute_partition_stats, get_latest_records
from chartlens.core.storage import Location, read_parquet
from chartlens.errors import MissingInputError
from chartlens.functions.parsing import parse_as
from chartlens.functions.urls import thumbnail_url
from chartlens.schemas import TABLES, TableSchema
from chartlens.session import run_concurrently
from chartlens.sources.csv_files import (
    DATED_FILE_PATTERN,
    column_names,
    csv_records,
    get_latest_files,
)
from chartlens.sources.partitioned import DatePartitionedTable

ROSTER_FEED = "csv_artist_master"
ROSTER_COLUMNS = (
    "artist_name_en",
    "agency",
    "sub_agency",
    "youtube_channel_id",
    "apple_artist_id",
    "status",
    "notes",
    "debut_date",
    "artist_type",
)

_SONG_RANK_LAYOUT = TableSchema(
    """snapshot_date date, rank_type string, song_rank int, track_id string, artist_name_en string, track_name string,
    agency string, score double, chart_points double, chart_delta double, youtube_views bigint, platforms string,
    sub_agency string, youtube_video_id string, agency_logo_url string, artist_image_url string, artwork_url string,
    thumbnail_url string""",
    key=("snapshot_date", "rank_type", "song_rank"),
)
_SONG_LIST_FILE_PATTERN = r"^(top|hot)_(\d{4}-\d\d-\d\d)\.csv\z"

_LINEAGE_COLUMNS = ("run_date", "file_id", "request_key", "record_number")
# Audit columns for each fact row's last load: timestamp, source file and outcome ("inserted", "updated" or "kept").
_LOAD_AUDIT_SCHEMA = (
    "loaded_at timestamp, file_id bigint, source_file string, outcome string"
)
_CREATED = "_CREATED"
_SEEDED = "_SEEDED"
# An empty table gets an empty file in this date partition so that readers can infer its schema.
_SENTINEL_DATE = date(1970, 1, 1)

# Reads records from a set of files, given the column types and any extra expressions to select.
RecordSource = Callable[[Mapping[str, str], Sequence[Column | str]], DataFrame]


def _read_snapshot_records(
    source: RecordSource, types: Mapping[str, str], keep: Sequence[Column | str]
) -> DataFrame:
    return source(types, keep)


def _read_video_records(
    source: RecordSource, types: Mapping[str, str], keep: Sequence[Column | str]
) -> DataFrame:
    """Read video records, defaulting ``thumbnail_url`` in files that predate it. Blanks in newer files stay null."""
    records_df = source(
        types, [*keep, F.array_contains("header", "thumbnail_url").alias("is_newer")]
    )
    thumbnail = F.when(F.col("is_newer"), F.col("thumbnail_url")).otherwise(
        thumbnail_url("video_id")
    )
    return records_df.withColumn("thumbnail_url", thumbnail).drop("is_newer")


def _parse_song_list_filename() -> dict[str, Column]:
    """Extract a song list's snapshot date and rank type, which appear only in its file name."""
    return {
        "snapshot_date": parse_as(
            F.regexp_extract("request_key", _SONG_LIST_FILE_PATTERN, 2), "date"
        ),
        "rank_type": F.regexp_extract("request_key", _SONG_LIST_FILE_PATTERN, 1),
    }


def _read_song_list_records(
    source: RecordSource, types: Mapping[str, str], keep: Sequence[Column | str]
) -> DataFrame:
    filename_columns = _parse_song_list_filename()
    csv_types = {
        name: spark_type
        for name, spark_type in types.items()
        if name not in filename_columns
    }
    records_df = source(
        csv_types,
        [*keep, *(column.alias(name) for name, column in filename_columns.items())],
    )
    return records_df.dropna(subset="snapshot_date")


@dataclass(frozen=True)
class FactSpec:
    """Definition of a fact table, its source feed and the optional history table that seeds it."""

    name: str
    feed: str
    history: str | None
    key: tuple[str, ...]
    file_pattern: str = DATED_FILE_PATTERN
    reader: Callable[
        [RecordSource, Mapping[str, str], Sequence[Column | str]], DataFrame
    ] = _read_snapshot_records
    required: bool = False
    # If each file holds a complete list, derives the list's key from the file name, so a reload deletes removed ranks.
    list_of_file: Callable[[], dict[str, Column]] | None = None

    @property
    def types(self) -> dict[str, str]:
        """The fact's column names and types, excluding load metadata."""
        schema = TABLES[self.history] if self.history else _SONG_RANK_LAYOUT
        return {
            name: spark_type
            for name, spark_type in schema.types.items()
            if name not in ("row_id", "landed_at")
        }

    def records(self, landed_df: DataFrame) -> DataFrame:
        """Parse the latest version of each of the feed's files into typed records with lineage columns."""
        files_df = get_latest_files(landed_df, self.feed, self.file_pattern)
        return self.reader(partial(csv_records, files_df), self.types, _LINEAGE_COLUMNS)

    def records_of_files(self, source: RecordSource) -> DataFrame:
        """Read typed records from files in a directory, with their position and ``unreadable_cells`` count."""
        lineage = [
            F.lit(None).cast("bigint").alias("file_id"),
            "request_key",
            "record_number",
            "unreadable_cells",
        ]
        return self.reader(source, self.types, lineage)

    def records_of_run(self, df: DataFrame, run_date: date) -> DataFrame:
        """Convert a daily run's output to records, treating it as a single file ordered by ``row_id``."""
        typed_df = conform_to_schema(df, {**self.types, "row_id": "bigint"})
        lineage = (
            F.lit(run_date),
            F.lit(None).cast("bigint"),
            F.lit("daily run"),
            F.col("row_id"),
        )
        return typed_df.withColumns(
            dict(zip(_LINEAGE_COLUMNS, lineage, strict=True))
        ).selectExpr(*_LINEAGE_COLUMNS, *self.types)

    def winners(self, records_df: DataFrame) -> DataFrame:
        """Drop records with null key columns and keep the latest per key, by file ID, file name, then position."""
        valid_df = records_df.dropna(subset=list(self.key))
        return deduplicate_by_key(
            valid_df,
            self.key,
            F.desc("file_id"),
            F.desc("request_key"),
            F.desc("record_number"),
        )

    def keyless(self, records_df: DataFrame) -> DataFrame:
        """Return records with any null key column, listing those columns in ``null_key_columns``."""
        null_key_columns = F.concat_ws(
            ", ", *(F.expr(f"if({name} IS NULL, '{name}', NULL)") for name in self.key)
        )
        return records_df.withColumn("null_key_columns", null_key_columns).filter(
            "null_key_columns != ''"
        )

    def landed_files(self, landed_df: DataFrame) -> DataFrame:
        """Return all landed versions of the feed's files whose names match ``file_pattern``."""
        return landed_df.filter(
            (F.col("feed") == self.feed) & F.col("request_key").rlike(self.file_pattern)
        )

    def check_delivery(self, landed_df: DataFrame) -> None:
        """Raise if the fact is required and no matching file has landed for its feed."""
        if self.required and self.landed_files(landed_df).isEmpty():
            raise MissingInputError(f"no dated file of the feed {self.feed} has landed")


ARTIST_FACT = FactSpec(
    "fact_artist_daily",
    "csv_artist_daily",
    "artist_daily",
    TABLES["artist_daily"].key,
    required=True,
)
COUNTRY_CHART_FACT = FactSpec(
    "fact_apple_chart_daily",
    "csv_apple_chart",
    "apple_chart",
    TABLES["apple_chart"].key,
)
DAILY_CHART_FACT = FactSpec(
    "fact_line_chart_daily",
    "csv_line_chart",
    "line_chart",
    (*TABLES["line_chart"].key, "line_track_id"),
)
VIDEO_FACT = FactSpec(
    "fact_youtube_video_daily",
    "csv_video_daily",
    "video_daily",
    TABLES["video_daily"].key,
    reader=_read_video_records,
)
SHARE_PRICE_FACT = FactSpec(
    "fact_stock_price_daily",
    "csv_stock_daily",
    "stock_daily",
    TABLES["stock_daily"].key,
)
SONG_RANK_FACT = FactSpec(
    "fact_song_rank_daily",
    "csv_song_ranking",
    history=None,
    key=_SONG_RANK_LAYOUT.key,
    file_pattern=_SONG_LIST_FILE_PATTERN,
    reader=_read_song_list_records,
    list_of_file=_parse_song_list_filename,
)
FACTS = (
    ARTIST_FACT,
    COUNTRY_CHART_FACT,
    DAILY_CHART_FACT,
    VIDEO_FACT,
    SHARE_PRICE_FACT,
    SONG_RANK_FACT,
)
SNAPSHOT_FACTS = tuple(fact for fact in FACTS if fact.history)


def get_roster_types(header_names: Iterable[str]) -> dict[str, str]:
    """Return the artist dimension's column types: the standard columns plus any extras in the roster headers."""
    known_columns = {*ROSTER_COLUMNS, "source_file", "loaded_at"}
    extra_columns = {
        name.lower(): name for name in header_names if name.lower() not in known_columns
    }
    return dict.fromkeys([*ROSTER_COLUMNS, *extra_columns.values()], "string")


def ensure_readable(table: DatePartitionedTable) -> None:
    """Ensure the table has at least one file, even if it has no rows."""
    if not table.days():
        table.clear(_SENTINEL_DATE)


class Warehouse:
    """A warehouse stored under one directory. All writes from an instance share the same ``loaded_at``."""

    def __init__(self, folder: Location, loaded_at: datetime) -> None:
        self.folder = folder
        self.loaded_at = loaded_at
        self._censuses: dict[str, DataFrame] = {}

    def table(self, fact: FactSpec) -> DatePartitionedTable:
        """Return the date-partitioned table for a fact."""
        columns_ddl = ", ".join(
            f"{name} {spark_type}" for name, spark_type in fact.types.items()
        )
        return DatePartitionedTable(
            self.folder / fact.name, f"{columns_ddl}, {_LOAD_AUDIT_SCHEMA}"
        )

    def count_histories(
        self, histories: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Return partition statistics for each history that seeds a new fact, materialized for :meth:`prepare`."""

        def materialize_stats(name: str) -> None:
            self._censuses[name] = materialize(compute_partition_stats(histories[name]))

        seed_tables = {
            fact.history
            for fact in SNAPSHOT_FACTS
            if not (self.table(fact).folder / _CREATED).exists()
        }
        if stats_jobs := [
            partial(materialize_stats, name)
            for name in histories
            if name in seed_tables
        ]:
            run_concurrently(self.folder.spark, *stats_jobs)
        return dict(self._censuses)

    def prepare(
        self, fact: FactSpec, read_history: Callable[[str], DataFrame] | None = None
    ) -> None:
        """Create the fact table if needed and recover any interrupted load.

        The first call with ``read_history`` seeds the fact from its history table, skipping keys that have already
        been loaded.
        """
        table = self.table(fact)
        table.recover()
        if read_history and fact.history and not (table.folder / _SEEDED).exists():
            history_df = self._stamped(
                read_history(fact.history).selectExpr("row_id", *fact.types)
            )
            null_file_columns = "bigint(NULL) AS file_id", "string(NULL) AS source_file"
            seed_df = history_df.selectExpr(
                "*", *null_file_columns, "'kept' AS outcome"
            )

            def backfill_missing_keys(existing_df: DataFrame) -> DataFrame:
                latest_df = get_latest_records(seed_df, fact.key).drop("row_id")
                combined_df = union_all(
                    [existing_df, latest_df.withColumn("is_history", F.lit(True))]
                )
                return deduplicate_by_key(
                    combined_df, fact.key, F.asc_nulls_first("is_history")
                )

            if (table.folder / _CREATED).exists():
                table.rewrite(
                    Calendar.of(read_history(fact.history)), backfill_missing_keys
                )
            else:
                table.replace_with_current(
                    seed_df, fact.key, census=self._censuses.get(fact.history)
                )
            (table.folder / _SEEDED).touch()
        if not (table.folder / _CREATED).exists():
            ensure_readable(table)
            (table.folder / _CREATED).touch()

    def load_landed(
        self,
        fact: FactSpec,
        landed_df: DataFrame,
        read_history: Callable[[str], DataFrame],
    ) -> None:
        """Incrementally load a fact's feed, parsing and upserting only the latest file versions not yet loaded."""
        spark = self.folder.spark

        def parse_new_files() -> tuple[DataFrame, DataFrame] | None:
            files_df = materialize(self._unloaded(fact, landed_df))
            if (min_file_id := files_df.agg(F.min("file_id")).first()[0]) is None:
                return None
            contents_df = landed_df.filter(F.col("file_id") >= min_file_id).join(
                files_df, "file_id", "left_semi"
            )
            return files_df, materialize(fact.records(contents_df))

        batch, _ = run_concurrently(
            spark, parse_new_files, lambda: self.prepare(fact, read_history)
        )
        if batch:
            files_df, records_df = batch
            quarantine_records = partial(
                self.quarantine, fact, records_df, files_df.select("request_key")
            )
            run_concurrently(
                spark,
                partial(self.upsert, fact, records_df, files_df),
                quarantine_records,
            )
            files_df.write.mode("append").parquet(self._file_log(fact).path)

    def pending(
        self,
        fact: FactSpec,
        landed_df: DataFrame,
        read_history: Callable[[str], DataFrame],
    ) -> DataFrame:
        """Return the records :meth:`load_landed` would upsert, each with the ``stored`` row it would replace, if any.

        This is a dry run: nothing is written to the warehouse, and only the affected date partitions are read.
        """
        contents_df = fact.landed_files(landed_df).join(
            self._unloaded(fact, landed_df), "file_id", "left_semi"
        )
        latest_df = materialize(fact.winners(fact.records(contents_df)))
        table = self.table(fact)
        key = list(fact.key)
        dates = Calendar.of(latest_df)
        existing_df = table.read(dates)
        if fact.history and not (table.folder / _SEEDED).exists():
            seed_df = get_latest_records(
                read_history(fact.history).filter(dates.contains()), key
            )
            existing_df = union_all(
                [existing_df, seed_df.join(existing_df, key, "left_anti")]
            )
        previous_df = existing_df.select(
            *key, F.struct(*fact.types, "file_id").alias("stored")
        )
        upserts_df = latest_df.join(previous_df, key, "left").filter(
            "(stored.file_id > file_id) IS NOT TRUE"
        )
        return upserts_df.select(*fact.types, "stored")

    def upsert(
        self, fact: FactSpec, records_df: DataFrame, files_df: DataFrame | None = None
    ) -> DataFrame:
        """Upsert records into a prepared fact table, and return each upserted record's key and ``outcome``.

        Only date partitions with changes are rewritten. An unchanged row keeps its load time, and a row from a more
        recently landed file is never overwritten. ``files_df`` lists the source files, so that a list's rows are
        deleted even when its file is now empty.
        """
        table = self.table(fact)
        row_struct = f"struct({', '.join(fact.types)})"
        list_keys_df = None
        if fact.list_of_file:
            key_source_df = (
                records_df
                if files_df is None
                else files_df.withColumns(fact.list_of_file())
            )
            list_keys_df = (
                key_source_df.select(*fact.list_of_file()).dropna().distinct()
            )
        existing_df = table.read(
            Calendar.of(records_df if list_keys_df is None else list_keys_df)
        )
        previous_df = existing_df.selectExpr(
            *fact.key,
            f"struct({row_struct} AS row, loaded_at, file_id, source_file) AS stored",
        )
        upserts_df = materialize(
            self._stamped(fact.winners(records_df))
            .join(previous_df, list(fact.key), "left")
            .filter("(stored.file_id > file_id) IS NOT TRUE")
            .selectExpr(
                *fact.types,
                f"if(stored.row <=> {row_struct}, stored.loaded_at, loaded_at) AS loaded_at",
                "file_id",
                "if(stored IS NULL, 'inserted', 'updated') AS outcome",
                "request_key AS source_file",
                f"""stored.row <=> {row_struct} AND stored.file_id <=> file_id AND stored.source_file <=> request_key
                    AS same""",
            )
        )
        changed_df = upserts_df.filter("NOT same").drop("same")
        stale_keys_df = changed_df.select(*fact.key)
        if list_keys_df is not None:
            deleted_df = existing_df.join(
                list_keys_df, list_keys_df.columns, "left_semi"
            ).join(upserts_df, list(fact.key), "left_anti")
            stale_keys_df = stale_keys_df.union(deleted_df.select(*fact.key))
        if dates := Calendar.of(stale_keys_df):
            table.rewrite(
                dates,
                lambda df: df.join(
                    stale_keys_df, list(fact.key), "left_anti"
                ).unionByName(changed_df),
            )
        return upserts_df.select(*fact.key, "outcome")

    def quarantine(
        self, fact: FactSpec, records_df: DataFrame, sources_df: DataFrame
    ) -> None:
        """Quarantine records with null key columns, replacing any previously quarantined from the same sources."""
        invalid_df = fact.keyless(records_df)
        DatePartitionedTable(
            self.folder / "quarantine" / fact.name, invalid_df.schema, "run_date"
        ).replace_keys(sources_df, invalid_df)

    def replace_artists(self, landed_df: DataFrame) -> DataFrame:
        """Overwrite ``dim_artist`` from all roster files, using the union of their columns, and return it.

        If there are no roster files, the dimension is left unchanged, or created empty if it does not exist.
        """
        folder = self.folder / "dim_artist"
        files_df = get_latest_files(landed_df, ROSTER_FEED)
        if folder.exists() and landed_df.filter(F.col("feed") == ROSTER_FEED).isEmpty():
            return folder.spark.read.parquet(folder.path)
        records_df = csv_records(
            files_df,
            get_roster_types(column_names(files_df)),
            [F.col("request_key").alias("source_file")],
        )
        return self.replace_dimension("dim_artist", records_df)

    def replace_tracks(self, tracks_df: DataFrame) -> DataFrame:
        """Overwrite ``dim_track`` with the track master, and return it."""
        return self.replace_dimension("dim_track", tracks_df)

    def replace_dimension(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a dimension's data and schema, and return the stored table.

        Spark clears the target directory before evaluating an overwrite. The input is therefore materialized first, so
        that an unreadable source leaves the existing dimension intact.
        """
        folder = self.folder / name
        timestamped_df = self._stamped(materialize(df))
        timestamped_df.write.mode("overwrite").parquet(folder.path)
        return folder.spark.read.schema(timestamped_df.schema).parquet(folder.path)

    def _file_log(self, fact: FactSpec) -> Location:
        return self.folder / "loaded_files" / fact.name

    def _unloaded(self, fact: FactSpec, landed_df: DataFrame) -> DataFrame:
        """Return the name and ID of each feed file whose latest version has not been loaded yet."""
        loaded_df = read_parquet(
            self._file_log(fact), "request_key string, file_id bigint"
        )
        file_versions_df = (
            fact.landed_files(landed_df)
            .select("request_key", "file_id")
            .union(loaded_df)
        )
        latest_df = file_versions_df.groupBy("request_key").agg(
            F.max("file_id").alias("file_id")
        )
        return latest_df.join(loaded_df, ["request_key", "file_id"], "left_anti")

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn("loaded_at", F.lit(self.loaded_at))
