"""Tests for CSV folder loads: header mapping, incremental reruns and failure recovery. Invalid values are synthetic."""

import os
import random

import pytest

from chartlens.plans import warehouse
from chartlens.sources import archive
from chartlens.sources.state import VersionedTable
from tests.support import (
    assert_same_rows,
    csv_file,
    list_parquet_files,
    day,
    rows_to_dict,
    read_parquet,
)

HEADER = ("snapshot_date", "agency", "artist_name", "youtube_subscribers")


def write(base_dir, relative_path, *records):
    """Write a CSV file to the inbox and advance its mtime, so even an immediate rewrite is detected as newer."""
    path = base_dir / "inbox" / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    previous_mtime = path.stat().st_mtime if path.exists() else 0
    path.write_bytes(csv_file("", "", records)["body"].encode())
    os.utime(path, (previous_mtime + 60, previous_mtime + 60))


@pytest.fixture
def parsed(monkeypatch):
    """Record the names of the files parsed during loads."""
    file_names, original_reader = [], archive.CsvFiles
    monkeypatch.setattr(
        archive,
        "CsvFiles",
        lambda *args: file_names.extend(args[1]) or original_reader(*args),
    )
    return file_names


def test_archive_import_maps_headers_and_skips_unchanged_input_on_rerun(
    spark, tmp_path, parsed
):
    write(
        tmp_path,
        "csv_artist_daily/1.csv",
        ("date", *HEADER[1:]),
        *((day(n), "North", "A", 5) for n in (1, 2)),
    )
    write(
        tmp_path,
        "csv_stock_daily/1.csv",
        ("agency", "date", "close"),
        ("N", day(1), "0.0"),
        ("S", day(1), "-0.0"),
    )
    write(
        tmp_path,
        "csv_song_ranking/top_2025-02-01.csv",
        ("rank", "track_id"),
        (1, "a"),
        (1, "b"),
        ("", "c"),
    )
    write(
        tmp_path,
        "csv_song_ranking/top_2025-02-30.csv",
        ("rank", "track_id"),
        (1, "no such day"),
    )
    write(tmp_path, "csv_song_ranking/summary.csv", ("rank", "track_id"), (1, "stray"))
    write(
        tmp_path,
        "csv_artist_master/main.csv",
        ("name", "fan club"),
        ("A", "Glows"),
        ("A", ""),
    )
    write(
        tmp_path,
        "csv_track_master/tracks.csv",
        ("track_id", "track_name", "platforms"),
        ("t", " a\n", "apple|line"),
    )
    header_mappings = {
        "csv_artist_daily": {"date": "snapshot_date"},
        "csv_stock_daily": {"date": "snapshot_date", "close": "close_price"},
        "csv_song_ranking": {"rank": "song_rank"},
        "csv_artist_master": {"name": "artist_name_en"},
    }

    def import_and_profile():
        parsed.clear()
        rows = warehouse.import_csv_archive(
            spark, tmp_path / "inbox", tmp_path / "out", header_mappings
        ).collect()
        return {(row.table_name, row.column_name): tuple(row[2:]) for row in rows}

    initial_profile = import_and_profile()
    assert initial_profile["fact_artist_daily", "snapshot_date"] == (2, 2, 2)
    assert (
        initial_profile["fact_stock_price_daily", "close_price"]
        == initial_profile["dim_artist", "artist_name_en"]
        == (2, 2, 1)
    )
    assert initial_profile["dim_track", "agency"] == (1, 0, 0) and initial_profile[
        "fact_line_chart_daily", "score"
    ] == (0, 0, 0)
    assert [
        row["track_id"]
        for row in read_parquet(tmp_path / "out" / "fact_song_rank_daily")
    ] == ["b"]
    assert [
        row["track_id"] for row in read_parquet(tmp_path / "out" / "quarantine")
    ] == ["c"]
    [track] = read_parquet(tmp_path / "out" / "dim_track")
    assert (track["track_name"], track["platforms"]) == (" a\n", ["apple", "line"])
    assert {
        row["fan club"] for row in read_parquet(tmp_path / "out" / "dim_artist")
    } == {"Glows", None}
    assert (
        len(
            {
                row["loaded_at"]
                for row in read_parquet(tmp_path / "out")
                if "loaded_at" in row
            }
        )
        == 1
    )

    initial_files = list_parquet_files(tmp_path / "out")
    assert (
        import_and_profile() == initial_profile
        and parsed == []
        and list_parquet_files(tmp_path / "out") == initial_files
    )

    write(tmp_path, "csv_artist_master/more.csv", ("name",), ("B",))
    write(
        tmp_path, "csv_song_ranking/top_2025-02-01.csv", ("rank", "track_id"), (2, "c")
    )
    assert import_and_profile()["dim_artist", "artist_name_en"] == (3, 3, 2)
    assert sorted(parsed) == ["main.csv", "more.csv", "top_2025-02-01.csv"]
    assert [
        row["song_rank"]
        for row in read_parquet(tmp_path / "out" / "fact_song_rank_daily")
    ] == [2]
    assert read_parquet(tmp_path / "out" / "quarantine") == []


def test_out_of_order_incremental_loads_report_same_counts_as_full_load(
    spark, tmp_path, parsed
):
    rng = random.Random(3)
    records_by_file = {}
    expected_facts = {}
    for changed_file_ids, files_per_batch in [
        ("24", 9),
        ("135", 4),
        ("45", 9),
        ("3", 9),
    ]:
        for file_id in changed_file_ids:
            keys = [
                (day(rng.randint(1, 2)), "North", rng.choice(["A", "B", "C", ""]))
                for _ in range(4)
            ]
            records_by_file[f"{file_id}.csv"] = [
                (*key, rng.randrange(1000)) for key in keys
            ]
            write(
                tmp_path,
                f"csv_artist_daily/{file_id}.csv",
                HEADER,
                *records_by_file[f"{file_id}.csv"],
            )
        parsed.clear()
        load_summary_df = warehouse.load_csv_folders(
            spark, tmp_path / "inbox", tmp_path, files_per_batch=files_per_batch
        )

        latest_by_key = {
            record[:3]: (name, record)
            for name in sorted(records_by_file)
            for record in records_by_file[name]
            if record[2]
        }
        expected_facts |= {key: record for key, (_, record) in latest_by_key.items()}
        assert sorted(parsed) == [f"{file_id}.csv" for file_id in changed_file_ids]
        assert rows_to_dict(load_summary_df, "file_name", "rejected", "loaded") == {
            name: (
                sum(not record[2] for record in records),
                [source_file for source_file, _ in latest_by_key.values()].count(name),
            )
            for name, records in records_by_file.items()
        }
        fact_df = spark.read.parquet(str(tmp_path / "fact_artist_daily"))
        assert_same_rows(fact_df.select(*HEADER).collect(), expected_facts.values())
        rejected_values = [
            record[3]
            for records in records_by_file.values()
            for record in records
            if not record[2]
        ]
        assert sorted(
            row["youtube_subscribers"] for row in read_parquet(tmp_path / "quarantine")
        ) == sorted(rejected_values)


def test_rerun_recovers_from_failure_before_manifest_is_saved(
    spark, tmp_path, monkeypatch
):
    write(tmp_path, "csv_artist_daily/1.csv", HEADER, (day(1), "North", "A", 1))
    write(tmp_path, "csv_artist_daily/2.csv", HEADER, (day(1), "North", "A", 2))
    warehouse.load_csv_folders(spark, tmp_path / "inbox", tmp_path)

    def fail_save(*_args):
        raise OSError("stopped")

    write(tmp_path, "csv_artist_daily/2.csv", HEADER, (day(2), "North", "B", 3))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(VersionedTable, "save", fail_save)
        warehouse.load_csv_folders(spark, tmp_path / "inbox", tmp_path)
    load_summary_df = warehouse.load_csv_folders(spark, tmp_path / "inbox", tmp_path)
    assert rows_to_dict(load_summary_df, "file_name", "loaded") == {
        "1.csv": 1,
        "2.csv": 1,
    }
    subscribers_by_file = {
        row["source_file"]: row["youtube_subscribers"]
        for row in read_parquet(tmp_path / "fact_artist_daily")
    }
    assert subscribers_by_file == {"1.csv": 1, "2.csv": 3}
