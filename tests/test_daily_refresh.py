"""End-to-end tests for the daily refresh pipeline."""

import json

import pytest

from chartlens.operators import audit
from chartlens.plans import charts, daily, masters, warehouse
from chartlens.plans.day_workspace import DayWorkspace
from chartlens.plans.inventory import refresh_inventory
from chartlens.plans.workspace import Workspace
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    day,
    make_df,
    reference_track_id,
    landed_on,
    rows_to_dict,
    get_physical_plan,
    read_csv,
    read_parquet,
    response,
    write_only_tables,
    write_tables,
)


@pytest.fixture(scope="module")
def first_day(spark, tmp_path_factory):
    """Run the initial refresh on one store chart and return the data directory, output directory and rankings."""
    chart = {
        "feed": {
            "results": [
                {"id": "1", "name": "Glow", "artistId": "007", "artistName": "Unit A"}
            ]
        }
    }
    data_dir = write_only_tables(
        tmp_path_factory.mktemp("data"),
        landed_files=[response("country_chart", "c", chart, locale="jp")],
        artists=[
            {"artist_name_en": "Unit A", "agency": "OTHER", "apple_artist_id": "007"}
        ],
    )
    output_dir = tmp_path_factory.mktemp("output")
    return (
        data_dir,
        output_dir,
        rows_to_dict(
            daily.daily_refresh(spark, data_dir, output_dir), "list_name", "member"
        ),
    )


def test_refresh_continues_despite_failed_stage_and_missing_tables(first_day):
    _, output_dir, rankings = first_day
    assert rankings == {
        "top": reference_track_id("Unit A", "Glow"),
        "hot": reference_track_id("Unit A", "Glow"),
        "index": "Unit A",
    }
    stage_errors = {
        row["stage"]: row["error"]
        for row in read_csv(output_dir / "stage_status")
        if row["status"] != "ok"
    }
    assert stage_errors == {
        "collect_stock_daily": "MissingInputError: no listed agency has a price"
    }
    counts = {
        row["dataset"]: (row["row_count"], row["warning"])
        for row in read_csv(output_dir / "audit")
    }
    assert (counts["apple_chart"], counts["line_chart"]) == (
        ("1", ""),
        ("", "line_chart_missing"),
    )


def test_daily_output_is_loaded_to_warehouse_and_archived_idempotently(
    spark, first_day, tmp_path
):
    data_dir, output_dir, _ = first_day
    loaded = rows_to_dict(
        warehouse.load_daily_run(spark, data_dir, output_dir, day(1), tmp_path),
        "table_name",
        "row_count",
    )
    assert loaded == {"fact_apple_chart_daily": 1, "fact_song_rank_daily": 2}
    chart_points = {
        row["rank_type"]: row["chart_points"]
        for row in read_parquet(tmp_path / "fact_song_rank_daily")
    }
    assert chart_points == {"top": 1.0, "hot": None}

    for expected in (1, 0):
        appended = rows_to_dict(
            daily.archive_collected_rows(spark, data_dir, output_dir),
            "dataset",
            "appended",
        )
        assert appended["apple_chart"] == sum(appended.values()) == expected
    assert rows_to_dict(
        charts.chart_runs(spark, data_dir), "apple_track_id", "first_date"
    ) == {"1": day(1)}


def test_incremental_runs_process_only_chart_dates_with_new_rows(
    spark, tmp_path, written_plans
):
    def make_chart_row(day_number, artist_id, row_id):
        return {
            "snapshot_date": day(day_number),
            "chart_id": "c",
            "chart_rank": 1,
            "apple_artist_id": artist_id,
            "row_id": row_id,
        }

    def run_day(day_number, *new_rows):
        """Build a crosswalk from all sightings and return its artist IDs and the dates processed in this run."""
        data_dir = write_tables(tmp_path / "data", apple_chart=new_rows)
        sightings_dir = tmp_path / "state" / "daily_sightings"
        files_before = list_parquet_files(sightings_dir)
        written_plans.clear()
        workspace = DayWorkspace(
            spark,
            data_dir,
            tmp_path,
            day(day_number),
            refresh_inventory(Workspace(spark, data_dir, tmp_path)),
        )
        crosswalk_df = masters.update_artist_crosswalk(
            Workspace(spark, data_dir), workspace.sightings()
        )
        ids = sorted(row.external_artist_id for row in crosswalk_df.collect())
        return ids, sorted(
            file.parent.name.partition("=")[2]
            for file in list_parquet_files(sightings_dir) - files_before
        )

    history = [
        make_chart_row(-20, "a", 10),
        make_chart_row(1, "wrong", 11),
        make_chart_row(2, "b", 12),
    ]
    assert run_day(5, *history) == (
        ["a", "b", "wrong"],
        [str(day(day_number)) for day_number in (-20, 1, 2)],
    )
    assert run_day(6) == (["a", "b", "wrong"], [])
    chart_scans = [
        line
        for line in "".join(written_plans).splitlines()
        if "apple_chart.parquet" in line
    ]
    assert len(chart_scans) == 1 and "GreaterThan(row_id,12)" in chart_scans[0]

    assert run_day(7, make_chart_row(1, "right", 13)) == (
        ["a", "b", "right"],
        [str(day(1))],
    )
    assert run_day(8, make_chart_row(3, "low row ID", 1)) == (
        ["a", "b", "low row ID", "right"],
        [str(day(3))],
    )


def test_late_row_for_collected_date_updates_next_day_crosswalk_and_rankings(
    spark, tmp_path
):
    def make_chart_response(day_number, *titles):
        results = [
            {"id": title, "name": title, "artistId": "007", "artistName": "Unit A"}
            for title in titles
        ]
        return response(
            "country_chart",
            "c",
            {"feed": {"results": results}},
            locale="jp",
            run_date=day(day_number),
        )

    roster = [{"artist_name_en": "Unit A", "agency": "OTHER", "apple_artist_id": "007"}]
    responses = [
        make_chart_response(1, "Glow", "Misprint"),
        make_chart_response(2, "Glow"),
    ]
    data_dir = write_only_tables(
        tmp_path / "data", landed_files=responses, artists=roster
    )
    daily.daily_refresh(spark, data_dir, tmp_path, last_day=day(1))

    late_row = {
        "snapshot_date": day(1),
        "chart_id": "c",
        "country": "jp",
        "chart_rank": 2,
        "landed_at": landed_on(2),
    }
    correction = {
        "track_name": "Echo",
        "apple_artist_id": "008",
        "artist_name_master": "Unit A",
        "row_id": 1,
    }
    write_only_tables(tmp_path / "data", apple_chart=[late_row | correction])
    rankings_df = daily.daily_refresh(spark, data_dir, tmp_path, first_day=day(2))
    top_tracks = rows_to_dict(
        rankings_df.filter("list_name = 'top'"), "list_rank", "member"
    )
    assert top_tracks == {
        1: reference_track_id("Unit A", "Glow"),
        2: reference_track_id("Unit A", "Echo"),
    }
    crosswalk_df = Workspace(spark, data_dir, tmp_path).table("artist_crosswalk")
    assert rows_to_dict(crosswalk_df, "external_artist_id", "artist_name_en") == {
        "007": "Unit A",
        "008": "Unit A",
    }


def test_late_rows_are_merged_on_read_until_next_write_without_restoring_replaced_rows(
    spark, tmp_path
):
    def make_chart_row(day_number, rank, title, **columns):
        return {
            "snapshot_date": day(day_number),
            "chart_id": "c",
            "chart_rank": rank,
            "track_name": title,
            **columns,
        }

    def make_workspace(day_number, *new_rows):
        data_dir = write_tables(tmp_path / "data", apple_chart=new_rows)
        return DayWorkspace(
            spark,
            data_dir,
            tmp_path,
            day(day_number),
            refresh_inventory(Workspace(spark, data_dir, tmp_path)),
        )

    def get_first_day_chart(workspace):
        return rows_to_dict(
            workspace.current("apple_chart").filter(f"snapshot_date = '{day(1)}'"),
            "chart_rank",
            "track_name",
        )

    workspace = make_workspace(
        1, *(make_chart_row(1, rank, "stored") for rank in (1, 2, 3))
    )
    workspace.add_rows(
        "apple_chart",
        make_df(
            spark,
            "apple_chart",
            [make_chart_row(1, 1, "new"), make_chart_row(1, 2, "new")],
        ),
        ["chart_rank"],
    )
    assert get_first_day_chart(workspace) == {1: "new", 2: "new"}

    workspace = make_workspace(
        2,
        make_chart_row(1, 2, "late", row_id=4),
        make_chart_row(1, 4, "late", row_id=5),
    )
    expected = {1: "new", 2: "late", 4: "late"}
    assert get_first_day_chart(workspace) == expected
    workspace.add_rows(
        "apple_chart",
        make_df(spark, "apple_chart", [make_chart_row(2, 1, "new")]),
        ["chart_rank"],
    )
    assert get_first_day_chart(
        make_workspace(3)
    ) == expected and "Join" not in get_physical_plan(
        make_workspace(3).table("apple_chart")
    )


def test_observed_audit_metrics_read_no_files_and_match_full_scan(spark, tmp_path):
    def make_snapshot(name, subscribers):
        return {
            "snapshot_date": day(3),
            "artist_name": name,
            "youtube_subscribers": subscribers,
        }

    data_dir = write_tables(
        tmp_path / "data",
        artist_daily=[
            make_snapshot("A", 1),
            make_snapshot("B", 2),
            make_snapshot("B", 3),
        ],
    )
    workspace = DayWorkspace(
        spark,
        data_dir,
        tmp_path,
        day(3),
        refresh_inventory(Workspace(spark, data_dir, tmp_path)),
    )
    collected_df = make_df(
        spark, "artist_daily", [make_snapshot("A", None), make_snapshot("C", 4)]
    )
    workspace.add_rows("artist_daily", collected_df, ["artist_name"])
    weekly_rows = [
        {"snapshot_date": day(day_number), "chart_id": "w", "chart_rank": 1}
        for day_number in (-6, 1, 1, 8)
    ]
    workspace.add_rows(
        "weekly_chart", make_df(spark, "weekly_chart", weekly_rows), ["row_id"]
    )

    observed_df = workspace.deliveries()
    assert observed_df.inputFiles() == []
    expected = [
        ("artist_daily", day(3), 3, 2, 0, 0),
        ("weekly_chart", day(1), 1, None, None, None),
    ]
    assert_same_rows(observed_df.collect(), expected)
    scanned_df = audit.deliveries(
        {name: workspace.table(name) for name in ("artist_daily", "weekly_chart")}
    )
    assert set(observed_df.collect()) <= set(scanned_df.collect())
