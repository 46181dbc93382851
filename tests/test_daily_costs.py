"""Tests that a daily run shuffles the chart history once and avoids recomputing existing results."""

import random

import pytest

from chartlens.core import skew
from chartlens.core.calendar import Calendar
from chartlens.operators import identity, points
from chartlens.operators.containment import join_contained
from chartlens.operators.roster import get_index_pool
from chartlens.plans import daily, masters
from chartlens.plans.day_workspace import DayWorkspace
from chartlens.plans.inventory import refresh_inventory
from chartlens.plans.workspace import Workspace
from chartlens.rules import ScoringRules
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    reference_track_id,
    rows_to_dict,
    get_physical_plan,
    read_csv,
    response,
    write_tables,
)


def make_day_workspace(spark, data_dir, output_dir, day_number):
    return DayWorkspace(
        spark,
        data_dir,
        output_dir,
        day(day_number),
        refresh_inventory(Workspace(spark, data_dir, output_dir)),
    )


@pytest.fixture(scope="module")
def chart_history(tmp_path_factory):
    """Write two dates of store charts with corrections to most positions and some duplicate rows."""
    rng = random.Random(1)
    rows = [
        {
            "row_id": row_id,
            "snapshot_date": day(rng.choice([1, 1, 1, 2])),
            "chart_id": f"c{rng.randrange(20)}",
            "chart_rank": rng.choice([None, 1, 2, 3]),
            "apple_artist_id": str(rng.randrange(60)),
        }
        for row_id in range(400)
    ]
    return write_tables(tmp_path_factory.mktemp("charts"), apple_chart=rows + rows[::9])


def test_initial_inventory_scans_table_once(
    spark, chart_history, tmp_path, written_plans, collected_plans
):
    refresh_inventory(Workspace(spark, chart_history, tmp_path))
    assert (
        sum("apple_chart.parquet" in plan for plan in written_plans + collected_plans)
        == 1
    )


def test_inventory_refresh_counts_duplicate_rows_and_previously_empty_tables(
    spark, tmp_path
):
    def refresh_row_counts():
        inventory = refresh_inventory(Workspace(spark, tmp_path / "data", tmp_path))
        return [
            inventory[name].row_count(day(1))
            for name in ("apple_chart", "line_chart", "weekly_chart")
        ]

    row = {"row_id": 5, "snapshot_date": day(1)}
    write_tables(tmp_path / "data", apple_chart=[row, row])
    assert refresh_row_counts() == [2, 0, 0]
    write_tables(tmp_path / "data", line_chart=[row])
    assert refresh_row_counts() == [2, 1, 0]
    write_tables(tmp_path / "data", apple_chart=[row, row | {"row_id": None}])
    assert refresh_row_counts() == [4, 1, 0]


def test_sighting_extraction_shuffles_chart_history_once(
    spark, chart_history, tmp_path, written_plans
):
    workspace = make_day_workspace(spark, chart_history, tmp_path, 3)
    written_plans.clear()
    workspace.sightings()
    assert [
        plan.count("Exchange")
        for plan in written_plans
        if "apple_chart.parquet" in plan
    ] == [1]


def test_splitting_a_date_across_tasks_yields_same_sightings(
    spark, chart_history, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "_MOST_TASK_ROWS", 80)
    workspace = make_day_workspace(spark, chart_history, tmp_path, 3)
    merged_df = identity.merge_sightings(workspace.sightings())
    assert_same_rows(
        merged_df.collect(), identity.sightings(workspace.entries()).collect()
    )
    assert (
        len(
            list(
                tmp_path.glob(f"state/daily_sightings/snapshot_date={day(1)}/*.parquet")
            )
        )
        > 2
    )


def test_latest_snapshot_lookup_does_not_scan_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        artist_daily=[{"snapshot_date": day(2), "artist_name": "Stored"}],
    )
    workspace = make_day_workspace(spark, data_dir, tmp_path, 3)
    assert rows_to_dict(
        workspace.newest("artist_daily"), "artist_name", "snapshot_date"
    ) == {"Stored": day(2)}
    assert workspace.newest("video_daily").isEmpty()

    collected_df = make_df(
        spark, "artist_daily", [{"snapshot_date": day(3), "artist_name": "Collected"}]
    )
    workspace.add_rows("artist_daily", collected_df, ["artist_name"])
    assert rows_to_dict(
        workspace.newest("artist_daily"), "artist_name", "snapshot_date"
    ) == {"Collected": day(3)}
    assert "artist_daily.parquet" not in get_physical_plan(
        workspace.newest("artist_daily")
    )


def test_downstream_stages_read_saved_master_without_repeating_merge(spark, tmp_path):
    glow, echo, deleted = (
        {"track_id": name, "artist_name_en": "A", "track_name": name}
        for name in ("Glow", "Echo", "X")
    )
    chart_row = {
        "snapshot_date": day(1),
        "artist_name_master": "A",
        "track_name": "Glow",
        "artwork_url": "cover",
    }
    data_dir = write_tables(tmp_path / "data", apple_chart=[chart_row])
    workspace = make_day_workspace(spark, data_dir, tmp_path, 1)
    workspace.save_master("tracks", make_df(spark, "tracks", [glow, deleted]))
    workspace.save_master("tracks", make_df(spark, "tracks", [glow, echo]))
    assert "Join" not in get_physical_plan(workspace.table("tracks"))
    masters.update_track_artwork(workspace)
    assert "Join" not in get_physical_plan(workspace.table("tracks"))

    for reader in (workspace, DayWorkspace(spark, data_dir, tmp_path, day(2))):
        artwork_df = reader.table("tracks").select("track_id", "artwork_url")
        assert_same_rows(artwork_df.collect(), [("Glow", "cover"), ("Echo", None)])


def test_charts_are_scored_once_for_song_lists_and_index(
    spark, tmp_path, written_plans
):
    results = [
        {"id": "1", "name": "Glow", "artistId": "007"},
        {"id": "2", "artistId": "008"},
        {"name": "Echo"},
    ]
    chart = response(
        "country_chart", "c", {"feed": {"results": results}}, locale="jp", file_id=1
    )
    roster = [
        {"artist_name_en": name, "agency": "OTHER", "apple_artist_id": artist_id}
        for name, artist_id in (
            ("Unit A", "007"),
            ("Untitled", "008"),
            ("Absent", None),
        )
    ]
    rankings_df = daily.daily_refresh(
        spark, write_tables(tmp_path, landed_files=[chart, chart], artists=roster)
    )
    song_rows = [
        (name, 1, reference_track_id("Unit A", "Glow")) for name in ("top", "hot")
    ]
    index_rows = [
        ("index", 1, "Unit A"),
        ("index", 2, "Untitled"),
        ("index", 3, "Absent"),
    ]
    assert_same_rows(
        rankings_df.select("list_name", "list_rank", "member").collect(),
        song_rows + index_rows,
    )
    assert sum("bit_count(ranks" in plan for plan in written_plans) == 1


def test_shared_entries_preserve_artist_points_when_song_lookback_is_longer(
    spark, awkward_dir
):
    workspace = Workspace(spark, awkward_dir)
    rules = ScoringRules(lookback_days=2, momentum_days=3)
    chart_rows = workspace.chart_rows()
    pool_df = get_index_pool(workspace.current("artists"))
    days = workspace.ranking_days().newest(2)
    actual = points.artist_momentum(
        chart_rows,
        pool_df,
        days,
        rules,
        points.get_attributed_entries(chart_rows, days, rules),
    ).collect()
    assert_same_rows(
        actual, points.artist_momentum(chart_rows, pool_df, days, rules).collect()
    )
    assert any(row.chart_points for row in actual)


def test_scoring_error_fails_only_the_two_ranking_stages(spark, tmp_path, monkeypatch):
    def fail(*_):
        raise ValueError("unreadable")

    monkeypatch.setattr(points, "scored_entries", fail)
    run = daily.DailyRun(
        make_day_workspace(spark, write_tables(tmp_path / "data"), tmp_path, 1)
    )
    assert run._rank(Calendar([day(1)])) == [None, None]
    assert run.errors == {"track_artwork": None} | dict.fromkeys(
        ("song_lists", "index"), "ValueError: unreadable"
    )


def test_newly_matched_ids_are_attributed_without_reparsing_charts(
    spark, tmp_path, written_plans
):
    artists = [{"artistId": "a", "artistName": "Unit A"}, {"artistName": "No ID"}]
    tracks = [
        {"artists": [artist], "rank": {"currentRank": rank}}
        for rank, artist in enumerate(artists, start=1)
    ]
    ranking = [
        artist | {"rank": str(rank)} for rank, artist in enumerate(artists, start=1)
    ]
    responses = [
        response(
            "daily_chart",
            "c",
            {"response": {"result": {"chart": {"items": {"tracks": tracks}}}}},
            file_id=1,
        ),
        response("weekly_issue", "w", {"ranking": ranking}, file_id=2),
        response("daily_chart", "failed", None, http_status=500, file_id=3),
        response("country_chart", "empty", {}, file_id=4),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        landed_files=responses * 2,
        artists=[{"artist_name_en": "Unit A"}],
    )
    daily.daily_refresh(spark, data_dir, tmp_path)

    next_workspace = DayWorkspace(spark, data_dir, tmp_path, day(2))
    for table in ("line_chart", "weekly_chart"):
        assert rows_to_dict(
            next_workspace.table(table), "chart_rank", "artist_name_master"
        ) == {1: "Unit A", 2: None}
        assert sorted(
            row["artist_name_master"] for row in read_csv(tmp_path / table)
        ) == ["", "Unit A"]
    assert rows_to_dict(
        spark.read.parquet(str(tmp_path / "quarantine/line_chart")), "file_id", "reason"
    ) == {3: "http_500"}
    # Each feed is scanned once for valid rows and once for quarantined responses.
    for feed in ("daily_chart", "weekly_issue"):
        assert sum(f"EqualTo(feed,{feed})" in plan for plan in written_plans) == 2


def test_containment_join_computes_catalogue_once(spark, written_plans):
    catalogue_df = spark.range(5).selectExpr(
        "'A' AS artist", "md5(string(id)) AS track_key"
    )
    titles_df = make_df(
        spark,
        "artist string, title_key string",
        [("A", f"{catalogue_df.first().track_key}remix")],
    )
    pairs_df = join_contained(titles_df, catalogue_df, "artist", small_catalogue=2)
    assert pairs_df.count() == 1
    assert (
        sum(
            "Range (0, 5" in plan
            for plan in [*written_plans, get_physical_plan(pairs_df)]
        )
        == 1
    )
