"""Test that loading a long history into the warehouse avoids shuffling or sorting most rows."""

import random
from datetime import date

import pytest

from chartlens.core import snapshots
from chartlens.core.storage import Location
from chartlens.plans import warehouse
from chartlens.plans.workspace import Workspace
from chartlens.sources import partitioned
from tests.support import (
    assert_same_rows,
    csv_file,
    day,
    make_df,
    rows_to_dict,
    write_tables,
)

KEY = ("snapshot_date", "agency", "artist_name")


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Write two large dates and a small one, with corrections and duplicates; return the path and latest values."""
    rng = random.Random(1)
    sizes = {day(1): 12_000, day(8): 12_000, day(9): 50}
    keys = [
        (dt, "North" if n % 9 else None, f"Act {n}")
        for dt, size in sizes.items()
        for n in range(size)
    ]
    records = list(enumerate(keys + rng.choices(keys, k=900) + keys[-3:]))
    rows = [
        {**dict(zip(KEY, key)), "row_id": row_id, "youtube_subscribers": row_id}
        for row_id, key in records
    ]
    rows += rng.choices(rows, k=200)
    rng.shuffle(rows)
    correction = csv_file(
        "csv_artist_daily", "1.csv", [(*KEY, "youtube_subscribers"), (*keys[1], 7)]
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("history"), artist_daily=rows, landed_files=[correction]
    )
    return data_dir, {key: row_id for row_id, key in records} | {keys[1]: 7}


def assert_seeded_without_shuffle(plans):
    """Assert there is no shuffle or sort between the artist fact's initial write and its first history scan."""
    [plan] = [
        plan for plan in plans if "artist_daily.parquet" in plan and "kept" in plan
    ]
    above_scan = plan.partition("artist_daily.parquet")[0]
    assert "Exchange" not in above_scan and "Sort" not in above_scan


@pytest.mark.parametrize(
    ("words", "least_alone"),
    [(1 << 19, 995), (1, 0)],
    ids=["roomy filter", "full filter"],
)
def test_duplicate_keys_are_never_classified_as_unique(
    spark, monkeypatch, words, least_alone
):
    monkeypatch.setattr(snapshots, "_FILTER_WORDS", words)
    rows = list(enumerate([*range(1300), *range(1000, 1300), None, None]))
    splits = snapshots.split_unique_and_duplicate_keys(
        make_df(spark, "row_id bigint, chart_rank int", rows), ["chart_rank"]
    )
    unique_rows, duplicate_rows = (df.collect() for df in splits)
    assert_same_rows(unique_rows + duplicate_rows, rows)
    assert len(unique_rows) >= least_alone and {
        row.chart_rank for row in unique_rows
    } <= set(range(1000))


def test_load_writes_large_partitions_without_shuffle(
    spark, history, tmp_path, written_plans
):
    (data_dir, expected), conf_before = history, spark.conf.getAll
    counts = warehouse.warehouse_load(
        spark, data_dir, tmp_path, "long_tables", "long_views"
    )
    assert rows_to_dict(counts, "table_name", "row_count")["fact_artist_daily"] == len(
        expected
    )
    stored = spark.table("long_tables.fact_artist_daily").select(
        *KEY, "youtube_subscribers"
    )
    assert {row[:3]: row[3] for row in stored.collect()} == expected
    assert (
        len(list(tmp_path.glob(f"fact_artist_daily/snapshot_date={day(9)}/*.parquet")))
        == 1
    )
    assert_seeded_without_shuffle(written_plans)
    assert spark.conf.getAll == conf_before


def test_published_views_count_each_latest_record_once(
    spark, history, tmp_path, written_plans
):
    data_dir, expected = history
    overview = warehouse.publish_warehouse_catalog(
        spark, data_dir, tmp_path, "published_tables", "published_views"
    )
    totals = rows_to_dict(
        overview.filter("object_name = 'v_agency_power_daily'"),
        "snapshot_date",
        "subscribers",
    )
    dates = {key[0] for key in expected}
    assert totals == {
        dt: sum(value for key, value in expected.items() if key[0] == dt)
        for dt in dates
    }
    assert_seeded_without_shuffle(written_plans)


@pytest.mark.parametrize(("open_dates", "passes"), [(32, 1), (2, 2)])
def test_duplicates_and_small_partitions_share_one_scan(
    spark, tmp_path, monkeypatch, written_plans, open_dates, passes
):
    monkeypatch.setattr(partitioned, "_LEAST_FILE_ROWS", 10)
    monkeypatch.setattr(partitioned, "_OPEN_DATES", open_dates)
    sizes = {
        None: 2,
        day(1): 2,
        day(2): 12,
        day(3): 12,
        day(4): 2,
        day(5): 12,
        date.max: 2,
    }
    keys = [
        (dt, None, f"Act {n}" if n else None)
        for dt, size in sizes.items()
        for n in range(size)
    ]
    records = list(enumerate(keys + [(dt, None, None) for dt in sizes]))
    rows = [
        {**dict(zip(KEY, key)), "row_id": row_id, "youtube_subscribers": row_id}
        for row_id, key in records
    ]
    versions = Workspace(
        spark, write_tables(tmp_path / "data", artist_daily=rows + rows[::5])
    ).table("artist_daily")

    table = partitioned.DatePartitionedTable(
        Location(spark, str(tmp_path / "fact")), versions.drop("row_id").schema
    )
    table.replace_with_current(versions, KEY)
    expected = {key: (*key, row_id) for row_id, key in records}
    assert_same_rows(
        table.read().select(*KEY, "youtube_subscribers").collect(), expected.values()
    )
    # Each pass scans once for the keys, then once each for the unshuffled and shuffled rows.
    assert [plan.count("artist_daily.parquet") for plan in written_plans] == [
        1,
        2,
    ] * passes


def seed_interleaved(spark, output_dir, dates):
    """Seed a table from a single-partition history with interleaved dates, correcting two of each date's ten keys."""
    columns = (
        f"date_add(DATE '{day(1)}', int(id % {dates})) AS snapshot_date",
        f"id div {dates} % 10 AS act",
    )
    history = spark.range(12 * dates, numPartitions=1).selectExpr(
        "id AS row_id", *columns, "id AS figure"
    )
    table = partitioned.DatePartitionedTable(
        Location(spark, str(output_dir / "fact")), history.drop("row_id").schema
    )
    table.replace_with_current(history, ["snapshot_date", "act"])
    assert sorted(row.figure for row in table.read().collect()) == list(
        range(2 * dates, 12 * dates)
    )


def test_sparse_interleaved_history_is_shuffled_once(spark, tmp_path, written_plans):
    seed_interleaved(spark, tmp_path, dates=5)
    assert [plan.count("Exchange") for plan in written_plans] == [1]
    assert len(list(tmp_path.glob("fact/*/*.parquet"))) == 5


def test_each_pass_stays_below_concurrent_writer_limit_to_avoid_sort(
    spark, tmp_path, monkeypatch
):
    original_save = partitioned.DatePartitionedTable._save
    writer_headroom = []

    def save_and_record_headroom(table, writer, folder):
        partitions_before = len(table.days())
        original_save(table, writer, folder)
        writer_headroom.append(
            int(spark.conf.get(partitioned._MAX_FILE_WRITERS_CONF))
            - (len(table.days()) - partitions_before)
        )

    monkeypatch.setattr(partitioned, "_LEAST_FILE_ROWS", 10)
    monkeypatch.setattr(
        partitioned.DatePartitionedTable, "_save", save_and_record_headroom
    )
    seed_interleaved(spark, tmp_path, dates=40)
    assert min(writer_headroom) > 0
