"""Jobs that load CSV files into the warehouse in ``output_dir``, register it in the catalog, and export history as CSV."""

from collections.abc import Callable, Mapping
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.core.frames import conform_to_schema, union_all
from chartlens.core.ranking import add_row_number
from chartlens.core.scratch import frees_scratch, materialize
from chartlens.core.snapshots import get_latest_records, get_latest_snapshot
from chartlens.core.storage import Location, create_literal_df, create_empty_df
from chartlens.operators import audit, songs
from chartlens.plans.day_workspace import DayWorkspace
from chartlens.plans.index_ledger import INDEX_TABLES, IndexLedger
from chartlens.plans.songs import SONG_LISTS
from chartlens.plans.views import ARTIST_VIEWS, SONG_VIEWS, publish_views
from chartlens.plans.workspace import Workspace
from chartlens.schemas import SNAPSHOT_TABLES, TABLES
from chartlens.session import run_concurrently
from chartlens.sources import warehouse
from chartlens.sources.archive import Archive
from chartlens.sources.catalog import Catalog
from chartlens.sources.csv_columns import build_column_report
from chartlens.sources.csv_files import (
    csv_records,
    get_latest_files,
    ingest_folder,
    read_csv,
)
from chartlens.sources.partitioned import DatePartitionedCsv, DatePartitionedTable
from chartlens.sources.warehouse import FactSpec, Warehouse, ensure_readable

# The column summed for each artist view in the catalog overview.
_SUBSCRIBER_COLUMNS = {
    "v_artist_daily_with_lag": "youtube_subscribers_prev",
    "v_artist_metrics_7d": "subscribers_delta_7d",
    "v_agency_power_daily": "youtube_subscribers",
}
# Stored columns excluded from each table's job result.
_HIDDEN_COLUMNS = {
    "dim_track": ("selection_reason", "platforms"),
    "fact_apple_chart_daily": ("feed_updated", "sub_agency"),
    "fact_youtube_video_daily": ("agency", "sub_agency", "youtube_channel_id", "url"),
    "fact_stock_price_daily": ("market", "exchange_name", "quote_symbol"),
    "fact_song_rank_daily": (
        "sub_agency",
        "youtube_video_id",
        "agency_logo_url",
        "artist_image_url",
        "artwork_url",
        "thumbnail_url",
    ),
}
# Non-key columns returned by the streaming chart job. Their order differs from the stored schema.
_DAILY_CHART_DISPLAY_COLUMNS = (
    "chart_date",
    "rank_variation",
    "is_new",
    "track_name",
    "line_artist_id",
    "score",
    "listened_count",
    "like_count",
    "artist_image_url",
    "artist_name_master",
)


def _open(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Workspace, Warehouse]:
    work = Workspace(spark, data_dir, output_dir)
    return work, Warehouse(work.output, loaded_at=datetime.now(UTC))


def _refresh_and_read_fact(store: Warehouse, fact: FactSpec) -> DataFrame:
    """Read a fact table after a write, and refresh its catalog entry if it is registered."""
    fact_df = store.table(fact).read()
    Catalog.of(store.folder).refresh([(fact.name, fact_df.schema)])
    return fact_df


def _load(work: Workspace, store: Warehouse, fact: FactSpec) -> DataFrame:
    store.load_landed(fact, work.landed(), work.table)
    return _refresh_and_read_fact(store, fact)


def _order_key_columns_first(
    columns: list[str], key_columns: tuple[str, ...]
) -> list[str]:
    return [*key_columns, *(name for name in columns if name not in key_columns)]


def _get_display_columns(fact: FactSpec) -> list[str]:
    if fact is warehouse.DAILY_CHART_FACT:
        return [*fact.key, *_DAILY_CHART_DISPLAY_COLUMNS]
    return [
        name
        for name in _order_key_columns_first(list(fact.types), fact.key)
        if name not in _HIDDEN_COLUMNS.get(fact.name, ())
    ]


def _load_with_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None, fact: FactSpec
) -> DataFrame:
    """Load one fact table, and return all its rows with their latest load outcome: inserted, updated or kept."""
    work, store = _open(spark, data_dir, output_dir)
    fact.check_delivery(work.landed())
    return _load(work, store, fact).select(*_get_display_columns(fact), "outcome")


@frees_scratch
def land_csv_folder(
    spark: SparkSession, data_dir: str, folder: str, feed: str, run_date: date
) -> DataFrame:
    """Ingest small CSV files, such as rosters, into the landing zone as a feed's latest files, and return their metadata.

    Appends to ``landed_files.parquet`` in ``data_dir``, which must be a Parquet directory. A missing ``folder`` is a no-op.
    Each file is stored as a single column value; use ``load_csv_folders`` for snapshot files of any size.
    """
    work = Workspace(spark, data_dir)
    source_dir = Location(spark, str(folder))
    table_spec = TABLES["landed_files"]
    if not source_dir.exists():
        return create_empty_df(spark, table_spec.ddl).drop("body")
    max_file_id = work.landed().agg(F.max("file_id")).first()[0] or 0
    files_df = add_row_number(
        ingest_folder(source_dir, feed, run_date), ["request_key"], "file_id"
    )
    landed_df = conform_to_schema(
        files_df.withColumn("file_id", F.col("file_id") + max_file_id), table_spec.types
    )
    landed_df.write.mode("append").parquet((work.data / "landed_files.parquet").path)
    return landed_df.drop("body")


@frees_scratch
def load_artist_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed artist snapshot files into the daily artist fact table. At least one file is required."""
    return _load_with_outcomes(spark, data_dir, output_dir, warehouse.ARTIST_FACT)


@frees_scratch
def load_country_chart_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed store-chart files, including corrections, into the country chart fact table."""
    return _load_with_outcomes(
        spark, data_dir, output_dir, warehouse.COUNTRY_CHART_FACT
    )


@frees_scratch
def load_daily_chart_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed streaming-chart files. The key includes the track, so a corrected rank keeps both tracks."""
    return _load_with_outcomes(spark, data_dir, output_dir, warehouse.DAILY_CHART_FACT)


@frees_scratch
def load_video_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed video snapshot files, with legacy or current schemas, into the daily video fact table."""
    return _load_with_outcomes(spark, data_dir, output_dir, warehouse.VIDEO_FACT)


@frees_scratch
def load_share_price_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed share-price files into the daily price fact table."""
    return _load_with_outcomes(spark, data_dir, output_dir, warehouse.SHARE_PRICE_FACT)


@frees_scratch
def load_song_rank_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load archived TOP and HOT song lists into one ranking fact table, parsing each date from the file name."""
    work, store = _open(spark, data_dir, output_dir)
    return _load(work, store, warehouse.SONG_RANK_FACT).select(
        _get_display_columns(warehouse.SONG_RANK_FACT)
    )


@frees_scratch
def refresh_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the artist dimension with the landed roster files, and the track dimension with the track master."""
    work, store = _open(spark, data_dir, output_dir)
    artists_df, tracks_df = run_concurrently(
        spark,
        lambda: store.replace_artists(work.landed()),
        lambda: store.replace_tracks(work.table("tracks")),
    )
    Catalog.of(store.folder).refresh(
        [("dim_artist", artists_df.schema), ("dim_track", tracks_df.schema)]
    )
    return artists_df.selectExpr("source_file", *warehouse.ROSTER_COLUMNS)


def _load_and_publish(
    work: Workspace,
    store: Warehouse,
    catalog: Catalog,
    **extra_loaders: Callable[[], DataFrame],
) -> dict[str, DataFrame]:
    """Load the dimensions, facts and any extra tables concurrently, register them and create the views."""
    for fact in warehouse.FACTS:
        fact.check_delivery(work.landed())
    loaders = {
        "dim_artist": lambda: store.replace_artists(work.landed()),
        "dim_track": lambda: store.replace_tracks(work.table("tracks")),
        **{fact.name: partial(_load, work, store, fact) for fact in warehouse.FACTS},
        **extra_loaders,
    }
    tables = dict(
        zip(loaders, run_concurrently(work.spark, *loaders.values()), strict=True)
    )
    catalog.create_schemas()
    for name, df in tables.items():
        catalog.register(name, df.schema)
    publish_views(catalog)
    return tables


@frees_scratch
def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_schema: str | None = None,
    view_schema: str | None = None,
) -> DataFrame:
    """Refresh both dimensions, upsert all six facts, register them, and return each table's row count and date range."""
    work, store = _open(spark, data_dir, output_dir)
    tables = _load_and_publish(
        work, store, Catalog.of(store.folder, table_schema, view_schema)
    )
    return union_all(_summarize_table(name, df) for name, df in tables.items())


@frees_scratch
def publish_warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_schema: str | None = None,
    view_schema: str | None = None,
) -> DataFrame:
    """Load and register the warehouse, weekly chart and index tables, and return row counts per catalog object and date."""
    work, store = _open(spark, data_dir, output_dir)
    catalog = Catalog.of(store.folder, table_schema, view_schema)
    # New fact tables and the index both need per-date row counts of the history tables, so share a single scan.
    history_counts = store.count_histories(
        {name: work.table(name) for name in INDEX_TABLES}
    )

    def load_weekly_chart(name: str) -> DataFrame:
        chart_df = work.table("weekly_chart")
        table_spec = TABLES["weekly_chart"]
        table = DatePartitionedTable(store.folder / name, table_spec.ddl)
        table.recover()
        new_records_df = materialize(
            get_latest_records(chart_df, table_spec.key).join(
                table.read(), "row_id", "left_anti"
            )
        )
        table.upsert_versions(new_records_df, table_spec.key, "row_id")
        ensure_readable(table)
        return table.read()

    def load_index(name: str) -> DataFrame:
        members_df = (
            IndexLedger(work, censuses=history_counts)
            .restated()
            .withColumnRenamed("as_of", "snapshot_date")
        )
        table = DatePartitionedTable(store.folder / name, members_df.schema)
        table.synchronize(members_df, table.days())
        ensure_readable(table)
        return table.read()

    extra_loaders = {
        "fact_spaceshower_chart_weekly": load_weekly_chart,
        "fact_index_daily": load_index,
    }
    tables = _load_and_publish(
        work,
        store,
        catalog,
        **{name: partial(loader, name) for name, loader in extra_loaders.items()},
    )
    catalog_objects = {
        **{(name, "table"): spark.table(catalog.table(name)) for name in tables},
        **{
            (name, "view"): spark.table(catalog.view(name))
            for name in (*ARTIST_VIEWS, *SONG_VIEWS)
        },
    }
    combined_df = union_all(
        df.selectExpr(
            f"'{name}' AS object_name",
            (
                "date(NULL) AS snapshot_date"
                if name.startswith("dim_")
                else "snapshot_date"
            ),
            f"bigint({_SUBSCRIBER_COLUMNS.get(name, 'NULL')}) AS subscribers",
        )
        for (name, _), df in catalog_objects.items()
    )
    counts_df = combined_df.groupBy("object_name", "snapshot_date").agg(
        F.count("*").alias("row_count"), F.sum("subscribers").alias("subscribers")
    )
    overview_df = create_literal_df(
        spark, list(catalog_objects), "object_name string, kind string"
    ).join(counts_df, "object_name", "left")
    columns = (
        "object_name",
        "snapshot_date",
        "kind",
        "coalesce(row_count, 0) AS row_count",
        "subscribers",
    )
    return materialize(overview_df.selectExpr(*columns))


@frees_scratch
def load_csv_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    header_maps: Mapping[str, Mapping[str, str]] | None = None,
    files_per_batch: int = 5000,
) -> DataFrame:
    """Upsert dated CSV files of any size and width into the five snapshot fact tables, and return a per-file load report.

    ``data_dir`` has one directory per feed; only ``csv_artist_daily`` is required. Records are deduplicated by key:
    the last record in the file whose name sorts last is *loaded*, and the others are *superseded*. Records with an
    incomplete key are *rejected* and quarantined. Files without a date in their name are skipped.
    A rerun parses only new and changed files. See ``import_csv_archive`` for ``header_maps``.
    """
    work, store = _open(spark, data_dir, output_dir)
    archive = Archive(work.data, store, header_maps, files_per_batch)
    archive.check_delivery()

    def load_fact(fact: FactSpec) -> DataFrame:
        load_report_df = archive.load_fact(fact)
        _refresh_and_read_fact(store, fact)
        return load_report_df

    return union_all(
        run_concurrently(
            spark, *(partial(load_fact, fact) for fact in warehouse.SNAPSHOT_FACTS)
        )
    )


@frees_scratch
def import_csv_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    header_maps: Mapping[str, Mapping[str, str]] | None = None,
    files_per_batch: int = 5000,
) -> DataFrame:
    """Load a full CSV archive with custom header names into all eight tables, and profile their main columns.

    In addition to the directories read by ``load_csv_folders``, the archive may contain rosters in ``csv_artist_master``,
    the track master in ``csv_track_master`` and song lists in ``csv_song_ranking``. ``header_maps`` maps headers to
    column names per directory, e.g. ``{"csv_apple_chart": {"date": "snapshot_date", "rank": "chart_rank"}}``. A rerun
    parses only what has changed. The result has row, non-null and distinct counts per column, for reconciliation with
    the source.
    """
    work, store = _open(spark, data_dir, output_dir)
    archive = Archive(work.data, store, header_maps, files_per_batch)
    archive.check_delivery()

    def load_fact(fact: FactSpec) -> DataFrame:
        archive.load_fact(fact)
        return _refresh_and_read_fact(store, fact).select(_get_display_columns(fact))

    loaders = (
        archive.load_artists,
        archive.load_tracks,
        *(partial(load_fact, fact) for fact in warehouse.FACTS),
    )
    artists_df, tracks_df, *fact_dfs = run_concurrently(spark, *loaders)
    Catalog.of(store.folder).refresh(
        [("dim_artist", artists_df.schema), ("dim_track", tracks_df.schema)]
    )
    return audit.profile_columns(
        {
            "dim_artist": artists_df.select("source_file", *warehouse.ROSTER_COLUMNS),
            "dim_track": tracks_df.drop("loaded_at", *_HIDDEN_COLUMNS["dim_track"]),
            **{
                fact.name: df
                for fact, df in zip(warehouse.FACTS, fact_dfs, strict=True)
            },
        }
    )


@frees_scratch
def landed_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loaded, missing and ignored columns of each landed snapshot file, and the values lost on load."""
    landed_df = Workspace(spark, data_dir).landed()
    return union_all(
        build_column_report(
            fact,
            partial(
                csv_records, get_latest_files(landed_df, fact.feed, fact.file_pattern)
            ),
        )
        for fact in warehouse.SNAPSHOT_FACTS
    )


@frees_scratch
def archive_column_report(
    spark: SparkSession,
    data_dir: str,
    header_maps: Mapping[str, Mapping[str, str]] | None = None,
    files_per_batch: int = 5000,
) -> DataFrame:
    """Report which columns and values in an archive's snapshot files an import would lose, to validate header maps."""
    work, store = _open(spark, data_dir, None)
    archive = Archive(work.data, store, header_maps, files_per_batch)
    archive.check_delivery()
    feed_reports = run_concurrently(
        spark,
        *(
            partial(list, archive.column_reports(fact))
            for fact in warehouse.SNAPSHOT_FACTS
        ),
    )
    return union_all(report_df for reports in feed_reports for report_df in reports)


@frees_scratch
def preview_warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the stored values that the next load would fill, change or erase, per snapshot fact table, date and column.

    An upsert replaces whole rows, so a file with an older schema nulls out the newer columns. This dry run reports that
    without writing to the warehouse. If no warehouse exists, files are compared with the history that would seed it.
    """
    work, store = _open(spark, data_dir, output_dir)

    def preview_fact(fact: FactSpec) -> DataFrame:
        value_columns = [name for name in fact.types if name not in fact.key]
        effects_df = audit.summarize_upsert_effects(
            store.pending(fact, work.landed(), work.table), value_columns
        )
        count_columns = ("new_keys", "stored_keys", "filled", "changed", "erased")
        return effects_df.select(
            F.lit(fact.name).alias("table_name"),
            "snapshot_date",
            "column_name",
            *count_columns,
        )

    return union_all(
        run_concurrently(
            spark, *(partial(preview_fact, fact) for fact in warehouse.SNAPSHOT_FACTS)
        )
    )


@frees_scratch
def load_daily_run(
    spark: SparkSession,
    data_dir: str,
    daily_dir: str,
    run_date: date,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the snapshots and song lists that one daily run wrote to ``daily_dir``, and count the outcomes."""
    work = Workspace(spark, data_dir, output_dir, optional=SNAPSHOT_TABLES)
    store = Warehouse(work.output, loaded_at=datetime.now(UTC))
    next_day_work = DayWorkspace(
        spark, data_dir, daily_dir, run_date + timedelta(days=1)
    )
    partition_dirs = {
        name: next_day_work.output / f"{name}_songs" / f"date={run_date}"
        for name in SONG_LISTS
    }
    existing_dirs = {
        name: directory
        for name, directory in partition_dirs.items()
        if directory.exists()
    }
    ranking_files_df = spark.createDataFrame(
        [(f"{name}_{run_date}.csv",) for name in existing_dirs], "request_key string"
    )

    def read_song_lists() -> DataFrame:
        ranking_dfs = [
            read_csv(directory).selectExpr(
                "*", "as_of AS snapshot_date", f"'{name}' AS rank_type"
            )
            for name, directory in existing_dirs.items()
        ]
        return (
            union_all(ranking_dfs)
            if ranking_dfs
            else create_empty_df(spark, "snapshot_date date")
        )

    def load_fact(fact: FactSpec) -> DataFrame:
        source_df = (
            next_day_work.table(fact.history).filter(F.col("snapshot_date") == run_date)
            if fact.history
            else read_song_lists()
        )
        records_df = materialize(fact.records_of_run(source_df, run_date))
        store.prepare(fact, work.table)
        store.quarantine(
            fact, records_df, records_df.select("run_date", "request_key").distinct()
        )
        outcomes_df = store.upsert(fact, records_df, ranking_files_df)
        _refresh_and_read_fact(store, fact)
        return outcomes_df.groupBy(F.lit(fact.name).alias("table_name"), "outcome").agg(
            F.count("*").alias("row_count")
        )

    return union_all(
        run_concurrently(spark, *(partial(load_fact, fact) for fact in warehouse.FACTS))
    )


def _summarize_table(name: str, df: DataFrame) -> DataFrame:
    date_range_exprs = [
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
    ]
    base_exprs = [F.lit(name).alias("table_name"), F.count("*").alias("row_count")]
    return df.agg(
        *base_exprs, *(date_range_exprs if "snapshot_date" in df.columns else [])
    )


@frees_scratch
def latest_song_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest archived TOP and HOT lists in the common report schema."""
    fact = warehouse.SONG_RANK_FACT
    archive_df = materialize(fact.records(Workspace(spark, data_dir).landed())).dropna(
        subset="song_rank"
    )
    return songs.to_report_schema(
        fact.winners(get_latest_snapshot(archive_df))
    ).selectExpr(
        *fact.key,
        "track_id",
        "artist_name_en",
        "track_name",
        "agency",
        "score",
        "points",
        "youtube_views",
    )


@frees_scratch
def export_dated_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "video_daily",
) -> DataFrame:
    """Export a snapshot table's latest record per key as date-partitioned CSV, and return the rows read back."""
    work = Workspace(spark, data_dir, output_dir)
    export_df = work.current(table).drop("row_id", "landed_at")
    export_df = export_df.selectExpr(
        *_order_key_columns_first(export_df.columns, TABLES[table].key)
    )
    csv_table = DatePartitionedCsv(work.output / "export" / table, export_df.schema)
    csv_table.replace(export_df)
    return csv_table.read()
