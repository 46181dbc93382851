"""Tests for warehouse loads: corrections, quarantine, idempotency and views. Malformed CSV values are synthetic."""

import pytest

from chartlens.errors import InvalidInputError, MissingInputError
from chartlens.plans import warehouse
from chartlens.sources.catalog import configure_catalog_refresh
from chartlens.sources.warehouse import FACTS
from tests.support import (
    assert_same_rows,
    csv_file,
    list_parquet_files,
    day,
    rows_to_dict,
    read_parquet,
    write_tables,
)

HEADER = ("snapshot_date", "agency", "artist_name", "youtube_subscribers")


def make_snapshot(name, subscribers, number=1):
    return {
        "snapshot_date": day(number),
        "agency": "North",
        "artist_name": name,
        "youtube_subscribers": subscribers,
    }


def test_load_upserts_valid_rows_and_quarantines_null_keys(spark, tmp_path):
    records = [
        (day(1), "North", "B", "1,204"),
        (day(2), "North", "C", 3),
        ("2025-02-30", "", "D", 4),
    ]
    landed_files = [
        csv_file("csv_artist_daily", "2025-03-03.csv", [HEADER, *records]),
        csv_file(
            "csv_artist_daily",
            "summary_2025-03-03.csv",
            [HEADER, (day(1), "North", "Stray", 9)],
        ),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        artist_daily=[make_snapshot("A", 1), make_snapshot("B", 2)],
        landed_files=landed_files,
    )
    actual = rows_to_dict(
        warehouse.load_artist_fact(spark, data_dir, tmp_path),
        "artist_name",
        "youtube_subscribers",
        "outcome",
    )
    assert actual == {"A": (1, "kept"), "B": (None, "updated"), "C": (3, "inserted")}
    [rejected_row] = read_parquet(tmp_path / "quarantine")
    assert (rejected_row["record_number"], rejected_row["null_key_columns"]) == (
        3,
        "snapshot_date, agency",
    )


def test_warehouse_load_uses_single_timestamp_and_is_idempotent(spark, tmp_path):
    landed_files = [
        csv_file(
            "csv_artist_daily",
            "1.csv",
            [HEADER, (day(8), "North", "A", 15), ("", "North", "A", 0)],
        ),
        csv_file("csv_artist_master", "main.csv", [("artist_name_en",), ("A",)]),
        csv_file(
            "csv_song_ranking",
            "top_2025-02-01.csv",
            [("song_rank", "track_id"), (1, "old")],
        ),
        csv_file(
            "csv_song_ranking",
            "hot_2025-02-02.csv",
            [("song_rank", "track_id"), (1, "new")],
        ),
    ]
    tables = {
        "artist_daily": [make_snapshot("A", 10)],
        "tracks": [{"track_id": "t"}],
        "landed_files": landed_files,
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    output_dir = tmp_path / "warehouse"

    def read_output_tables():
        return {
            name: read_parquet(output_dir / name)
            for name in ["quarantine", *(fact.name for fact in FACTS)]
        }

    counts = rows_to_dict(
        warehouse.warehouse_load(spark, data_dir, output_dir), "table_name", "row_count"
    )
    assert (
        counts["fact_artist_daily"],
        counts["fact_line_chart_daily"],
        counts["dim_track"],
    ) == (2, 0, 1)
    assert (
        len(
            {row["loaded_at"] for row in read_parquet(output_dir) if "loaded_at" in row}
        )
        == 1
    )
    initial_tables = read_output_tables()

    assert (
        rows_to_dict(
            warehouse.warehouse_load(spark, data_dir, output_dir),
            "table_name",
            "row_count",
        )
        == counts
    )
    assert read_output_tables() == initial_tables
    assert (
        rows_to_dict(
            spark.table("v_artist_metrics_7d"), "snapshot_date", "subscribers_delta_7d"
        )[day(8)]
        == 5
    )
    assert (
        rows_to_dict(
            spark.table("v_artist_daily_with_lag"),
            "snapshot_date",
            "youtube_subscribers_prev",
        )[day(8)]
        == 10
    )
    assert spark.table("v_agency_power_daily").count() == 2
    assert rows_to_dict(spark.table("v_song_rank_latest"), "rank_type", "track_id") == {
        "hot": "new"
    }


def test_load_without_artist_snapshots_raises_and_writes_nothing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        landed_files=[csv_file("csv_artist_daily", "summary.csv", [HEADER])],
    )
    with pytest.raises(MissingInputError):
        warehouse.warehouse_load(spark, data_dir, tmp_path / "warehouse")
    assert not (tmp_path / "warehouse").exists()


def test_redelivered_song_ranking_replaces_all_its_previous_rows(spark, tmp_path):
    header = ("song_rank", "track_id")
    initial_files = [
        csv_file(
            "csv_song_ranking", "top_2025-02-01.csv", [header, (1, "a"), (2, "b")]
        ),
        csv_file("csv_song_ranking", "hot_2025-02-01.csv", [header, (1, "c")]),
    ]
    warehouse.load_song_rank_fact(
        spark, write_tables(tmp_path / "first", landed_files=initial_files), tmp_path
    )
    updated_files = [
        csv_file(
            "csv_song_ranking", "top_2025-02-01.csv", [header, (1, "d")], file_id=3
        )
    ]
    fact_df = warehouse.load_song_rank_fact(
        spark, write_tables(tmp_path / "second", landed_files=updated_files), tmp_path
    )
    assert rows_to_dict(fact_df, "track_id", "rank_type") == {"c": "hot", "d": "top"}
    header_only_files = [
        csv_file(
            "csv_song_ranking", f"{rank_type}_2025-02-01.csv", [header], file_id=file_id
        )
        for file_id, rank_type in ((4, "top"), (5, "hot"))
    ]
    assert warehouse.load_song_rank_fact(
        spark,
        write_tables(tmp_path / "third", landed_files=header_only_files),
        tmp_path,
    ).isEmpty()
    assert read_parquet(tmp_path / "fact_song_rank_daily") == []


def test_artist_dimension_adopts_source_schema_and_is_unchanged_without_files(
    spark, tmp_path
):
    def refresh(folder, *landed_files):
        data_dir = write_tables(tmp_path / folder, landed_files=landed_files)
        return rows_to_dict(
            warehouse.refresh_dimensions(spark, data_dir, tmp_path),
            "artist_name_en",
            "apple_artist_id",
        )

    refresh(
        "first",
        csv_file(
            "csv_artist_master",
            "a.csv",
            [("artist_name_en", "retired column"), ("Old", "x")],
        ),
    )
    records = [
        ("apple_artist_id", "artist_name_en", "fan.club"),
        ("007", "New", "Glows"),
    ]
    assert refresh("second", csv_file("csv_artist_master", "b.csv", records)) == {
        "New": "007"
    }
    [artist_row] = read_parquet(tmp_path / "dim_artist")
    assert artist_row["fan.club"] == "Glows" and "retired column" not in artist_row
    assert refresh("third") == {"New": "007"}


def test_csv_folder_can_be_landed_and_loaded(spark, tmp_path):
    existing_file = csv_file(
        "csv_artist_daily",
        "1.csv",
        [HEADER, (day(1), "North", "Superseded", 1)],
        file_id=40,
    )
    data_dir = write_tables(tmp_path / "data", landed_files=[existing_file])
    input_dir = tmp_path / "inbox"
    assert warehouse.land_csv_folder(
        spark, data_dir, input_dir, "csv_artist_daily", day(2)
    ).isEmpty()

    input_dir.mkdir()
    (input_dir / "1.csv").write_text(
        f'{",".join(HEADER)}\n{day(1)},North,"별, ""빛""\n",5\n', encoding="utf-8"
    )
    (input_dir / "notes.txt").write_text("not a table")
    landed_df = warehouse.land_csv_folder(
        spark, data_dir, input_dir, "csv_artist_daily", day(2)
    )
    assert rows_to_dict(landed_df, "request_key", "file_id") == {"1.csv": 41}
    assert rows_to_dict(
        warehouse.load_artist_fact(spark, data_dir),
        "artist_name",
        "youtube_subscribers",
    ) == {'별, "빛"\n': 5}


def make_snapshot_file(file_id, name, *records):
    return csv_file("csv_artist_daily", name, [HEADER, *records], file_id=file_id)


def test_reload_is_no_op_and_new_file_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def load(*landed_files):
        fact_df = warehouse.load_artist_fact(
            spark, write_tables(tmp_path / "data", landed_files=landed_files), tmp_path
        )
        return rows_to_dict(
            fact_df, "snapshot_date", "youtube_subscribers", "outcome"
        ), list_parquet_files(tmp_path / "fact_artist_daily")

    initial_result = load(
        *(
            make_snapshot_file(10 * n, f"{n}.csv", (day(n), "North", "A", n))
            for n in (1, 2, 3)
        )
    )
    assert load() == initial_result
    assert (
        load(make_snapshot_file(15, "1_late.csv", (day(2), "North", "A", 99)))
        == initial_result
    )
    rows, files = load(make_snapshot_file(40, "3.csv", (day(3), "North", "A", 33)))
    assert rows == {
        day(1): (1, "inserted"),
        day(2): (2, "inserted"),
        day(3): (33, "updated"),
    }
    assert {file.parent.name for file in files ^ initial_result[1]} == {
        f"snapshot_date={day(3)}"
    }


def test_catalog_objects_are_readable_when_empty_persist_across_sessions_and_reflect_new_loads(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        landed_files=[make_snapshot_file(1, "1.csv", (day(1), "North", "A", 5))],
    )
    output_dir = tmp_path / "it's here"
    schemas = {"table_schema": "own_tables", "view_schema": "own_views"}
    summary_df = warehouse.publish_warehouse_catalog(
        spark, data_dir, output_dir, **schemas
    )
    catalog_objects = rows_to_dict(
        summary_df, "object_name", "snapshot_date", "kind", "row_count", "subscribers"
    )
    assert len(catalog_objects) == 14
    assert (catalog_objects["dim_artist"], catalog_objects["v_agency_power_daily"]) == (
        (None, "table", 0, None),
        (day(1), "view", 1, 5),
    )
    for name in (
        name for name, (_, kind, _, _) in catalog_objects.items() if kind == "table"
    ):
        assert sorted(spark.read.parquet(str(output_dir / name)).dtypes) == sorted(
            spark.table(f"own_tables.{name}").dtypes
        )

    new_file = make_snapshot_file(
        2, "8.csv", (day(1), "North", "A", 6), (day(8), "North", "A", 9)
    )
    warehouse.load_artist_fact(
        spark, write_tables(tmp_path / "data", landed_files=[new_file]), output_dir
    )
    for session, view in (
        (spark, "v_artist_metrics_7d"),
        (spark.newSession(), "own_views.v_artist_metrics_7d"),
    ):
        assert rows_to_dict(
            session.table(view), "snapshot_date", "subscribers_delta_7d"
        ) == {day(1): None, day(8): 3}


def test_load_does_not_overwrite_unrelated_table_with_same_name(spark, tmp_path):
    spark.sql("CREATE SCHEMA taken")
    spark.range(1).write.saveAsTable("taken.dim_artist")
    data_dir = write_tables(tmp_path, landed_files=[make_snapshot_file(1, "1.csv")])
    with pytest.raises(InvalidInputError, match="no warehouse table"):
        warehouse.warehouse_load(spark, data_dir, table_schema="taken")
    assert spark.table("taken.dim_artist").count() == 1


def test_load_csv_folders_reports_record_counts_for_every_file(spark, tmp_path):
    files = {
        "csv_artist_daily/1.csv": [
            HEADER,
            (day(1), "North", "A", "n/a"),
            (day(1), "North", "B", 2),
            ("soon", "", "C", 1.5),
        ],
        "csv_artist_daily/1_fix + more.csv": [
            HEADER[::-1],
            (3, "A", "North", day(1)),
            (),
            *[(4, 'D,\r\n"d"', "North", day(2))] * 2,
        ],
        "csv_artist_daily/2.csv": [],
        "csv_artist_daily/summary.csv": [HEADER, (day(1), "North", "Stray", 9)],
        "csv_video_daily/1.csv": [
            ("snapshot_date", "video_id", "selection"),
            (day(1), "v", "recent"),
        ],
    }
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "warehouse"
    with pytest.raises(MissingInputError, match="csv_artist_daily"):
        warehouse.load_csv_folders(spark, input_dir, output_dir)
    for name, records in files.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(csv_file("", "", records)["body"].encode())

    counts = [
        (False, 3, 1, 1, 1, 3),
        (False, 3, 0, 1, 2, 0),
        (False, 0, 0, 0, 0, 0),
        (True, *[None] * 5),
        (False, 1, 0, 0, 1, 0),
    ]
    expected = [(*name.split("/"), *row) for name, row in zip(files, counts)]
    assert_same_rows(
        warehouse.load_csv_folders(spark, input_dir, output_dir).collect(), expected
    )
    subscribers_by_artist = {
        row["artist_name"]: row["youtube_subscribers"]
        for row in read_parquet(output_dir / "fact_artist_daily")
    }
    assert subscribers_by_artist == {"A": 3, "B": 2, 'D,\r\n"d"': 4}
    assert [row["artist_name"] for row in read_parquet(output_dir / "quarantine")] == [
        "C"
    ]
    assert read_parquet(output_dir / "fact_youtube_video_daily")[0][
        "thumbnail_url"
    ].endswith("/v/mqdefault.jpg")

    files_before = list_parquet_files(output_dir / "fact_artist_daily")
    assert_same_rows(
        warehouse.load_csv_folders(spark, input_dir, output_dir).collect(), expected
    )
    assert list_parquet_files(output_dir / "fact_artist_daily") == files_before


def test_load_is_visible_to_open_session_and_registers_only_new_partitions(
    spark, tmp_path, monkeypatch
):
    initial_file = make_snapshot_file(
        1, "1.csv", (day(1), "North", "A", 5), (day(2), "North", "A", 6)
    )
    data_dir = write_tables(tmp_path / "data", landed_files=[initial_file])
    schemas = ("open_tables", "open_views")
    warehouse.warehouse_load(spark, data_dir, tmp_path, *schemas)
    reader_session = spark.newSession()

    def read_subscribers():
        return rows_to_dict(
            reader_session.table("open_views.v_agency_power_daily"),
            "snapshot_date",
            "youtube_subscribers",
        )

    assert read_subscribers() == {day(1): 5, day(2): 6}
    configure_catalog_refresh(reader_session, "open_tables")
    assert read_subscribers() == {day(1): 5, day(2): 6}

    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    new_file = make_snapshot_file(
        2, "3.csv", (day(1), "North", "A", 7), (day(3), "North", "A", 8)
    )
    warehouse.load_artist_fact(
        spark, write_tables(tmp_path / "data", landed_files=[new_file]), tmp_path
    )
    assert read_subscribers() == {day(1): 7, day(2): 6, day(3): 8}
    [ddl_statement] = [
        statement for statement in statements if not statement.startswith("SHOW")
    ]
    assert ddl_statement.endswith(
        f"ADD IF NOT EXISTS PARTITION (snapshot_date='{day(3)}')"
    )


def test_history_backfill_does_not_overwrite_rows_from_earlier_folder_load(
    spark, tmp_path
):
    (tmp_path / "inbox" / "csv_artist_daily").mkdir(parents=True)
    initial_file = make_snapshot_file(1, "1.csv", (day(1), "North", "A", 9))
    (tmp_path / "inbox" / "csv_artist_daily" / "1.csv").write_text(initial_file["body"])
    warehouse.load_csv_folders(spark, tmp_path / "inbox", tmp_path)
    history = [
        make_snapshot("A", 1),
        make_snapshot("B", 2),
        make_snapshot("C", 3, number=2),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        artist_daily=history,
        landed_files=[make_snapshot_file(1, "2.csv")],
    )
    actual = rows_to_dict(
        warehouse.load_artist_fact(spark, data_dir, tmp_path),
        "artist_name",
        "youtube_subscribers",
        "outcome",
    )
    assert actual == {"A": (9, "inserted"), "B": (2, "kept"), "C": (3, "kept")}


def test_corrected_file_on_later_run_date_clears_its_quarantined_rows(spark, tmp_path):
    invalid_files = [
        make_snapshot_file(number, f"{number}.csv", ("soon", "North", f"A{number}", 1))
        for number in (1, 2)
    ]
    corrected_file = make_snapshot_file(3, "1.csv", (day(1), "North", "A1", 1)) | {
        "run_date": day(2)
    }
    for landed_files in (invalid_files, [corrected_file]):
        warehouse.load_artist_fact(
            spark, write_tables(tmp_path / "data", landed_files=landed_files), tmp_path
        )
    assert [row["artist_name"] for row in read_parquet(tmp_path / "quarantine")] == [
        "A2"
    ]
