"""Tests that the versioned master history matches the result of merging chart data one day at a time."""

import random

import pytest

from chartlens.core import skew
from chartlens.definitions import build_sql_query
from chartlens.plans.masters import logged_master, master_history
from chartlens.plans.workspace import Workspace
from chartlens.schemas import CHART_TABLES, DERIVED_MASTER_TABLES, TABLES
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    list_parquet_files,
    day,
    reference_track_id,
    rows_to_dict,
    read_parquet,
    write_tables,
)

_MERGES = {
    "artist_crosswalk": (
        "merge_artist_crosswalk",
        "platform, external_artist_id, artist_name_en, NULL, match_status",
    ),
    "track_crosswalk": (
        "merge_track_crosswalk",
        "platform, external_track_id, artist_name_en, track_name, match_status",
    ),
    "tracks": (
        "merge_track_master",
        "NULL, track_id, artist_name_en, track_name, status",
    ),
}


def run_daily_sql_merges(data_dir):
    """Run the three SQL merges once per chart date and return every record version."""
    versions, latest_by_key = [], {}
    with connect_duckdb(data_dir, "TABLE") as conn:
        for table in (*DERIVED_MASTER_TABLES, "video_daily", *CHART_TABLES):
            conn.sql(f"CREATE TABLE all_{table} AS FROM {table}; DELETE FROM {table}")
        dates_query = " UNION ".join(
            f"SELECT snapshot_date FROM all_{table}" for table in CHART_TABLES
        )
        for (snapshot_date,) in sorted(conn.sql(dates_query).fetchall()):
            for table in CHART_TABLES:
                conn.sql(
                    f"INSERT INTO {table} FROM all_{table} WHERE snapshot_date = '{snapshot_date}'"
                )
            for master, (merge_job, columns) in _MERGES.items():
                conn.sql(
                    f"CREATE OR REPLACE TABLE {master} AS {build_sql_query(merge_job)}"
                )
                for platform, entry_id, *attributes in conn.sql(
                    f"SELECT {columns} FROM {master}"
                ).fetchall():
                    previous = latest_by_key.get((master, platform, entry_id))
                    if previous is None or previous[5:] != attributes:
                        versions.append(
                            [
                                master,
                                platform,
                                entry_id,
                                snapshot_date,
                                None,
                                *attributes,
                            ]
                        )
                        latest_by_key[master, platform, entry_id] = versions[-1]
                        if previous:
                            previous[4] = snapshot_date
    return versions


def make_high_churn_charts(seed):
    """Generate chart rows for a few IDs whose names, credits and titles change frequently.

    The churn causes artist mappings to be inherited, lost and restored.
    """
    rng = random.Random(seed)
    names = [
        "Unit A",
        "Guest",
        "GUEST!",
        "Nova",
        "nova",
        "Twin",
        "별",
        "Lone",
        None,
        None,
    ]
    return [
        {
            "snapshot_date": day(day_number),
            "chart_date": day(day_number),
            "chart_id": "c",
            "chart_rank": rng.randint(1, 12),
            "line_artist_id": rng.choice([*"abcdefgh", None]),
            "line_track_id": rng.choice([*map(str, range(40)), *[None] * 10]),
            "artist_name_local": rng.choices(names, [1, *[6] * 9])[0],
            "artist_name_master": rng.choice([*names[1:6], *[None] * 15]),
            "track_name": rng.choice(["Glow", "GLOW!", "Glow (Remix)", None]),
        }
        for day_number in range(1, 13)
        for _ in range(12)
    ]


def write_data_folder(data_dir, line_chart):
    roster = [{"artist_name_en": name} for name in ("Unit A", "Twin", "T.win")]
    return write_tables(
        data_dir,
        **dict.fromkeys(TABLES, ()) | {"artists": roster, "line_chart": line_chart},
    )


@pytest.mark.parametrize("charts", ["awkward", "restless"])
def test_backfill_matches_daily_merges(spark, awkward_dir, tmp_path, charts):
    data_dir = (
        awkward_dir
        if charts == "awkward"
        else write_data_folder(tmp_path, make_high_churn_charts(seed=1))
    )
    assert_same_rows(
        master_history(spark, data_dir).collect(), run_daily_sql_merges(data_dir)
    )


def test_incremental_runs_match_daily_merges_with_late_arriving_data(spark, tmp_path):
    rows = make_high_churn_charts(seed=2)
    data_dir = write_data_folder(tmp_path / "data", rows)
    for day_number in (5, 6, 12):
        history_df = master_history(spark, data_dir, tmp_path, last_day=day(day_number))
    assert_same_rows(history_df.collect(), run_daily_sql_merges(data_dir))

    files_before = list_parquet_files(tmp_path / "master_log")
    write_tables(
        tmp_path / "data",
        line_chart=[rows[110] | {"row_id": 999, "line_artist_id": "late"}],
    )
    assert_same_rows(
        master_history(spark, data_dir, tmp_path).collect(),
        run_daily_sql_merges(data_dir),
    )
    assert (
        min(
            file.parent.name
            for file in list_parquet_files(tmp_path / "master_log") - files_before
        )
        == f"valid_from={day(10)}"
    )


def test_name_extraction_skips_chart_date_and_uses_last_name_per_day(
    spark, tmp_path, written_plans
):
    def make_chart_row(row_id, day_number, rank, title, track_id="t"):
        row = {"row_id": row_id, "snapshot_date": day(day_number), "chart_rank": rank}
        return row | {"line_track_id": track_id, "track_name": title}

    rows = [
        make_chart_row(-5, 1, 3, "Draft"),
        make_chart_row(7, 1, 1, "Glow"),
        make_chart_row(2**62, 1, 2, None),
        make_chart_row(8, 1, None, "X", None),
    ]
    history_df = master_history(
        spark,
        write_data_folder(tmp_path, [*rows, *rows, make_chart_row(1, 2, 1, "Later")]),
    )
    assert_same_rows(
        history_df.collect(),
        [("track_crosswalk", "line", "t", day(1), None, None, "Glow", "unmatched")],
    )
    [extraction_plan] = [plan for plan in written_plans if "line_track_id" in plan]
    assert "chart_date#" not in extraction_plan and "decimal" not in extraction_plan


def test_history_stores_only_changes_and_supports_point_in_time_reads(spark, tmp_path):
    def make_chart_row(
        day_number, rank, artist_id, track_id, local_name, credited_name=None
    ):
        ids = {
            "line_artist_id": artist_id,
            "line_track_id": track_id,
            "artist_name_master": credited_name,
        }
        names = {"artist_name_local": local_name, "track_name": "Glow"}
        return {"snapshot_date": day(day_number), "chart_rank": rank, **names, **ids}

    rows = [
        make_chart_row(1, 1, "a", "t", "Yunitto"),
        make_chart_row(2, 1, "a", "t", "Yunitto"),
        make_chart_row(3, 1, "a", None, None, "Unit A"),
    ]
    data_dir = write_data_folder(tmp_path / "data", rows)
    assert_same_rows(
        master_history(spark, data_dir, tmp_path).collect(),
        [
            ("artist_crosswalk", "line", "a", day(1), day(3), None, None, "unmatched"),
            (
                "artist_crosswalk",
                "line",
                "a",
                day(3),
                None,
                "Unit A",
                None,
                "confirmed",
            ),
            ("track_crosswalk", "line", "t", day(1), day(3), None, "Glow", "unmatched"),
            (
                "track_crosswalk",
                "line",
                "t",
                day(3),
                None,
                "Unit A",
                "Glow",
                "confirmed",
            ),
            (
                "tracks",
                None,
                reference_track_id("Unit A", "Glow"),
                day(3),
                None,
                "Unit A",
                "Glow",
                "active",
            ),
        ],
    )
    assert len(read_parquet(tmp_path / "master_log")) == 5
    for day_number, status in ((2, "unmatched"), (3, "confirmed")):
        snapshot_df = logged_master(
            spark, data_dir, tmp_path, "track_crosswalk", day(day_number)
        )
        assert rows_to_dict(snapshot_df, "entry_id", "status") == {"t": status}


def test_name_extraction_shuffles_once_with_multiple_tasks_per_date(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(skew, "_MOST_TASK_ROWS", 6)
    rows = [
        row | {"row_id": row_id}
        for row_id, row in enumerate(make_high_churn_charts(seed=3)[:48])
    ]
    unranked_rows = [
        row | {"row_id": 100 + row["row_id"], "chart_id": None, "chart_rank": None}
        for row in rows[::5]
    ]
    data_dir = write_data_folder(tmp_path, rows + rows[::7] + unranked_rows)
    assert_same_rows(
        master_history(spark, data_dir).collect(), run_daily_sql_merges(data_dir)
    )
    extraction_plans = [
        plan
        for plan in written_plans
        if "line_chart.parquet" in plan and "line_track_id" in plan
    ]
    assert [plan.count("Exchange") for plan in extraction_plans] == [1]


def test_skewed_single_track_chart_is_distributed_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "_MOST_TASK_ROWS", 100)
    rows = [
        {
            "snapshot_date": day(1),
            "chart_id": "c",
            "chart_rank": rank,
            "line_track_id": "1",
        }
        for rank in range(400)
    ]
    entries_df = Workspace(spark, write_data_folder(tmp_path, rows)).entries(
        {day(1): len(rows), day(2): 0}
    )
    rows_per_task = [
        count for _, count in entries_df.groupBy("_task").count().collect()
    ]
    assert sum(rows_per_task) == len(rows)
    assert max(rows_per_task) < 150
