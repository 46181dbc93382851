"""Test that stored index lists match a backfill after any correction and only affected dates are recomputed."""

import re

import pytest

from chartlens.definitions import build_sql_query
from chartlens.plans.artist_index import index_restatements
from chartlens.plans.inventory import DailyCheckpoint
from chartlens.plans.power import weekly_power_report
from chartlens.rules import IndexRules, ScoringRules
from chartlens.sources.partitioned import DatePartitionedTable
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_parquet_files,
    day,
    landed_on,
    write_tables,
)

SINGLE_MEMBER_RULES = IndexRules(
    size=1, stay_rank=2, scoring=ScoringRules(lookback_days=1)
)
CANDIDATE_POOL = [{"artist_name_en": name, "agency": "OTHER"} for name in "ABC"]


def issue(day_number, ranking, landed=None, version=0):
    """Build one day's store chart with a row per artist, ranked by letter order in `ranking`."""
    chart = {
        "snapshot_date": day(day_number),
        "chart_id": "c",
        "country": "jp",
        "in_genre": True,
    }
    landed_at = landed_on(landed or day_number)
    base_id = 10_000 * version + 10 * day_number
    return [
        {
            **chart,
            "landed_at": landed_at,
            "row_id": base_id + rank,
            "chart_rank": rank,
            "artist_name_master": name,
        }
        for rank, name in enumerate(ranking, start=1)
    ]


def get_partition_dates(files):
    return {file.parent.name.partition("=")[2] for file in files}


def test_correction_restates_affected_partitions_and_preserves_published_index(
    spark, tmp_path, monkeypatch
):
    history = [
        row for n in range(1, 41) for row in issue(n, "ACB" if n == 12 else "ABC")
    ]
    data_dir = write_tables(
        tmp_path / "data", artists=CANDIDATE_POOL, apple_chart=history
    )
    assert (
        index_restatements(spark, data_dir, tmp_path, SINGLE_MEMBER_RULES)
        .filter("change != 'same'")
        .isEmpty()
    )
    published, restated = (
        list_parquet_files(tmp_path / f"index_{name}")
        for name in ("published", "restated")
    )

    def fail_checkpoint(*_args):
        raise OSError("stopped")

    write_tables(tmp_path / "data", apple_chart=issue(1, "BAC", landed=41, version=1))
    compared_dates = []
    original_diff = DatePartitionedTable.differing_parts
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(
            DatePartitionedTable,
            "differing_parts",
            lambda *args: compared_dates.extend(args[2]) or original_diff(*args),
        )
        patch.setattr(DailyCheckpoint, "confirm", fail_checkpoint)
        index_restatements(spark, data_dir, tmp_path, SINGLE_MEMBER_RULES)
    assert day(12) <= max(compared_dates) < day(40)

    changes = index_restatements(spark, data_dir, tmp_path, SINGLE_MEMBER_RULES).filter(
        "change != 'same'"
    )
    assert_same_rows(
        changes.select(
            "as_of", "artist_name", "published_rank", "restated_rank", "change"
        ).collect(),
        [
            (day(n), *change)
            for n in range(1, 12)
            for change in [("A", 1, None, "removed"), ("B", None, 1, "added")]
        ],
    )
    assert list_parquet_files(tmp_path / "index_published") == published
    # Day 12 is also rewritten: its member is unchanged but is now a new entrant.
    assert get_partition_dates(
        list_parquet_files(tmp_path / "index_restated") - restated
    ) == {str(day(n)) for n in range(1, 13)}


def test_incremental_runs_match_backfill(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    snapshots = ("artist_daily", "apple_chart", "line_chart", "weekly_chart")
    data_dir = write_tables(
        tmp_path / "data",
        **{name: rows for name, rows in tables.items() if name not in snapshots},
    )
    for is_late in (False, True):
        batch = {
            name: [
                r for r in tables[name] if (r["landed_at"] > landed_on(16)) == is_late
            ]
            for name in snapshots
        }
        result = index_restatements(
            spark, write_tables(tmp_path / "data", **batch), tmp_path
        )
        assert_matches_sql(result, build_sql_query("index_restatements"), data_dir)


def test_weekly_report_scans_only_lookback_and_propagates_corrections_to_next_week(
    spark, tmp_path, written_plans
):
    def make_snapshot(day_number, agency, subscribers, row_id):
        values = {"youtube_subscribers": subscribers, "row_id": row_id}
        return {
            "snapshot_date": day(day_number),
            "agency": agency,
            "artist_name": agency,
            **values,
        }

    def run_report(day_number, **tables):
        written_plans.clear()
        return weekly_power_report(
            spark, write_tables(tmp_path / "data", **tables), tmp_path, day(day_number)
        ).collect()

    weekly = [
        {"snapshot_date": day(n), "chart_id": "w", "chart_rank": 1} for n in (1, 43, 50)
    ]
    initial = [make_snapshot(50, "North", 1, 1), make_snapshot(50, "South", 2, 2)]
    run_report(
        50,
        artists=CANDIDATE_POOL,
        apple_chart=issue(1, "ABC") + issue(50, "ABC"),
        weekly_chart=weekly,
        artist_daily=initial,
    )
    run_report(
        57,
        apple_chart=issue(57, "ABC"),
        artist_daily=[
            make_snapshot(57, "North", 1, 3),
            make_snapshot(57, "South", 2, 4),
        ],
    )
    scans = [
        line
        for line in "".join(written_plans).splitlines()
        if re.search(r"FileScan.*_chart\.parquet", line)
    ]
    lower_bounds = [
        re.search(
            r"GreaterThan\(row_id|GreaterThanOrEqual\(snapshot_date,([-\d]+)", scan
        )
        for scan in scans
    ]
    assert scans and all(
        "line_chart" in scan or (bound and (bound[1] or "9") >= str(day(29)))
        for scan, bound in zip(scans, lower_bounds)
    )

    corrected = run_report(50, artist_daily=[make_snapshot(50, "North", 3, 5)])
    changes = {
        row.agency: row.rank_change for row in corrected if row.snapshot_date == day(57)
    }
    assert changes == {"North": -1, "South": 1}
    assert_same_rows(
        corrected, weekly_power_report(spark, str(tmp_path / "data")).collect()
    )
