"""Test dry-run reports of what a load would drop or overwrite. Malformed headers and cells are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chartlens.core.storage import Location
from chartlens.plans import warehouse
from chartlens.schemas import TABLES
from chartlens.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    csv_file,
    list_parquet_files,
    day,
    landed_on,
    rows_to_dict,
    read_parquet,
    run_sql,
    write_tables,
)

KEY = ("snapshot_date", "agency", "artist_name")
SUBSCRIBERS = "youtube_subscribers"
VIEWS = "youtube_total_views"
MALFORMED_ROWS = [
    ("date", "agency", "artist_name", SUBSCRIBERS, SUBSCRIBERS, ""),
    (day(1), "North", "A", "1,204", "n/a", "", "left over"),
    ("2025-02-30", "North", "B", "12.7"),
    (day(1), "", "C", 3, 4, "note"),
]


def test_landed_column_report_classifies_every_column(spark, tmp_path):
    files = [
        ("1.csv", [KEY, (day(1), "North", "Old")]),
        ("1.csv", MALFORMED_ROWS),
        ("2.csv", [KEY]),
        ("summary.csv", MALFORMED_ROWS),
    ]
    data_dir = write_tables(
        tmp_path, landed_files=[csv_file("csv_artist_daily", *file) for file in files]
    )
    report = warehouse.landed_column_report(spark, data_dir).collect()
    assert {row[:2] for row in report} == {("csv_artist_daily", "1.csv")}
    assert_same_rows(
        [row[2:] for row in report if row.status != "absent" or row.is_key],
        [
            (None, "snapshot_date", "absent", 3, 0, 0, None, True),
            (1, "date", "ignored", 3, 3, 0, None, False),
            (2, "agency", "read", 3, 2, 0, None, True),
            (3, "artist_name", "read", 3, 3, 0, None, True),
            (4, SUBSCRIBERS, "read", 3, 3, 2, "1,204", False),
            (5, SUBSCRIBERS, "repeated", 3, 2, 0, None, False),
            (6, "", "ignored", 3, 1, 0, None, False),
            (7, None, "surplus", 1, 1, 0, None, False),
        ],
    )


def test_archive_report_applies_header_maps_and_predicts_unparseable_cells(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    header_maps = {"csv_artist_daily": {"date": "snapshot_date"}}
    (input_dir / "csv_artist_daily").mkdir(parents=True)
    for name, records in {"1.csv": MALFORMED_ROWS, "2.csv": MALFORMED_ROWS[:2]}.items():
        (input_dir / "csv_artist_daily" / name).write_bytes(
            csv_file("", "", records)["body"].encode()
        )
    report = warehouse.archive_column_report(
        spark, input_dir, header_maps, files_per_batch=1
    )
    date_columns = rows_to_dict(
        report.filter("position = 1"), "file_name", "column_name", "status", "example"
    )
    assert date_columns == {
        "1.csv": ("snapshot_date", "read", "2025-02-30"),
        "2.csv": ("snapshot_date", "read", None),
    }
    predicted = rows_to_dict(
        report.groupBy("file_name").agg(F.sum("unreadable").alias("cells")),
        "file_name",
        "cells",
    )
    load_summary = warehouse.load_csv_folders(
        spark, input_dir, tmp_path / "out", header_maps
    )
    assert (
        predicted
        == rows_to_dict(load_summary, "file_name", "unreadable_cells")
        == {"1.csv": 3, "2.csv": 1}
    )


def test_preview_counts_pending_changes_without_writing(spark, tmp_path):
    def make_snapshot_file(file_id, header, *records):
        rows = [(day(1), "North", *record) for record in records]
        return csv_file(
            "csv_artist_daily",
            f"{file_id}.csv",
            [(*KEY, *header), *rows],
            file_id=file_id,
        )

    def run_preview():
        df = warehouse.preview_warehouse_load(spark, data_dir, output_dir)
        return rows_to_dict(
            df, "column_name", "new_keys", "stored_keys", "filled", "changed", "erased"
        )

    stored = [("A", 1, 10), ("B", None, 20), ("C", 3, 30)]
    history = [
        dict(zip((*KEY, SUBSCRIBERS, VIEWS), (day(1), "North", *row))) for row in stored
    ]
    old_schema_file = make_snapshot_file(
        5, [SUBSCRIBERS], ("A", 1), ("A", 7), ("B", 2), ("D", 4), ("", 5)
    )
    data_dir = write_tables(
        tmp_path / "data", artist_daily=history, landed_files=[old_schema_file]
    )
    output_dir = tmp_path / "out"
    before = run_preview()
    assert (before[SUBSCRIBERS], before[VIEWS]) == (
        (1, 2, 1, 1, 0),
        (1, 2, 0, 0, 2),
    ) and not output_dir.exists()

    warehouse.load_artist_fact(spark, data_dir, output_dir)
    superseded = make_snapshot_file(4, [SUBSCRIBERS], ("B", 99))
    correction = make_snapshot_file(6, [SUBSCRIBERS, VIEWS], ("A", 7, 10))
    write_tables(tmp_path / "data", landed_files=[superseded, correction])
    written_files = list_parquet_files(output_dir)
    after = run_preview()
    assert (after[SUBSCRIBERS], after[VIEWS]) == (
        (0, 1, 0, 0, 0),
        (0, 1, 1, 0, 0),
    ) and list_parquet_files(output_dir) == written_files


def test_missing_thumbnail_column_changes_only_non_default_urls(spark, tmp_path):
    key = ("snapshot_date", "video_id", "selection")
    thumbnails = {
        "a": "https://img.video.example/vi/a/mqdefault.jpg",
        "b": "https://img.video.example/own.jpg",
    }
    history = [
        dict(zip(key, (day(1), video, "recent")), thumbnail_url=url)
        for video, url in thumbnails.items()
    ]
    old_schema_file = csv_file(
        "csv_video_daily",
        "1.csv",
        [key, *((day(1), video, "recent") for video in thumbnails)],
    )
    tables = dict.fromkeys(TABLES, ()) | {
        "video_daily": history,
        "landed_files": [old_schema_file],
    }
    data_dir = write_tables(tmp_path, **tables)
    preview = warehouse.preview_warehouse_load(spark, data_dir)
    assert rows_to_dict(preview, "column_name", "stored_keys", "changed", "erased")[
        "thumbnail_url"
    ] == (2, 1, 0)
    assert_same_rows(preview.collect(), run_sql("preview_warehouse_load", data_dir))


def test_replace_dimension_preserves_existing_data_when_source_fails(spark, tmp_path):
    store = Warehouse(Location(spark, str(tmp_path)), landed_on(1))
    store.replace_dimension("dim_track", spark.range(1))
    with pytest.raises(PySparkException, match="unreadable source"):
        store.replace_dimension(
            "dim_track",
            spark.range(2).filter("assert_true(id < 1, 'unreadable source') IS NULL"),
        )
    assert [row["id"] for row in read_parquet(tmp_path / "dim_track")] == [0]
