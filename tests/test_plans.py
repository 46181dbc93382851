"""Tests for the physical plan properties required to run at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartlens.core.calendar import Calendar
from chartlens.jobs import get_all_jobs
from chartlens.operators import attribution, feeds, points
from chartlens.plans import songs
from chartlens.plans.views import ARTIST_VIEWS
from chartlens.plans.workspace import Workspace
from chartlens.rules import SCORING_RULES
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    rows_to_dict,
    get_physical_plan,
    write_tables,
)


@pytest.mark.parametrize(
    "name",
    [
        "hot_songs",
        "pool_composite_scores",
        "artist_leaderboard",
        "trending_videos",
        "fuzzy_artist_candidates",
    ],
)
def test_jobs_avoid_cross_joins_single_partition_sorts_and_python_udfs(
    spark, awkward_dir, written_plans, name
):
    result_df = get_all_jobs()[name](spark, awkward_dir)
    for plan in [*written_plans, get_physical_plan(result_df)]:
        assert not re.search(
            r"CartesianProduct|NestedLoop|Python|Sort .*\n.*Exchange SinglePartition",
            plan,
        )


def test_single_day_ranking_pushes_down_lookback_filter_and_prunes_columns(
    spark, awkward_dir, written_plans
):
    songs.track_chart_points(spark, awkward_dir, as_of=day(30))
    apple_scans = [
        line
        for line in "".join(written_plans).splitlines()
        if "FileScan" in line and "country" in line
    ]
    assert len(apple_scans) == 2
    for scan in apple_scans:
        assert f"GreaterThan(snapshot_date,{day(23)})" in scan
        assert f"LessThanOrEqual(snapshot_date,{day(30)})" in scan
        assert "artwork_url" not in scan


def test_non_scoring_chart_snapshots_are_filtered_before_shuffle(spark, tmp_path):
    base_row = {"snapshot_date": day(30), "chart_rank": 1}
    apple_rows = [
        {**base_row, "chart_id": country, "country": country}
        for country in ("jp", "us")
    ]
    weekly_rows = [
        {**base_row, "chart_id": "w", "snapshot_date": day(day_number)}
        for day_number in (1, 8, 15)
    ]
    chart_df = Workspace(
        spark, write_tables(tmp_path, apple_chart=apple_rows, weekly_chart=weekly_rows)
    ).chart_rows()
    entries_df = points._get_scoring_entries(
        chart_df, Calendar([day(30)]), 7, SCORING_RULES
    )

    snapshots_df = spark.read.parquet(
        *(path for path in entries_df.inputFiles() if "scratch" in path)
    )
    assert rows_to_dict(snapshots_df, "snapshot_date", "chart_id") == {
        day(8): "w",
        day(15): "w",
        day(30): "jp",
    }
    post_shuffle_plan, pre_shuffle_plan = get_physical_plan(entries_df).split(
        "Exchange hashpartitioning"
    )
    assert "Join" in pre_shuffle_plan and "Join" not in post_shuffle_plan


@pytest.mark.parametrize(
    "flatten", [feeds.country_chart_rows, feeds.weekly_chart_rows, feeds.video_details]
)
def test_response_body_is_validated_once_and_parsed_once(spark, awkward_dir, flatten):
    plan_lines = get_physical_plan(
        flatten(Workspace(spark, awkward_dir).landed())
    ).splitlines()
    assert (
        sum(line.count("from_json(") for line in plan_lines if "FileScan" not in line)
        == 2
    )


def test_artist_time_series_views_reuse_scan_and_shuffle(spark, tmp_path):
    # Each tuple is (date, agency, subscribers, expected previous value, expected 7-day delta).
    series = [
        (None, "North", 1, None, 0),
        (day(1), "North", 10, 1, None),
        (day(2), "North", None, 10, None),
        (day(8), "North", 15, None, 5),
        (day(9), "North", 20, 15, None),
        (day(17), "North", 30, 20, None),
        (day(1), None, 3, None, None),
        (day(8), None, 4, 3, None),
    ]
    rows = [
        dict(zip(("snapshot_date", "agency", "youtube_subscribers"), snapshot))
        for snapshot in series
    ]
    source_df = Workspace(spark, write_tables(tmp_path, artist_daily=rows)).table(
        "artist_daily"
    )
    lagged_df = spark.sql(ARTIST_VIEWS["v_artist_daily_with_lag"], source=source_df)
    weekly_df = spark.sql(ARTIST_VIEWS["v_artist_metrics_7d"], source=source_df)
    key_columns = ("snapshot_date", "agency")
    union_df = lagged_df.select(*key_columns, "youtube_subscribers_prev").union(
        weekly_df.select(*key_columns, "subscribers_delta_7d")
    )
    assert_same_rows(
        union_df.collect(),
        [(*snapshot[:2], value) for snapshot in series for value in snapshot[3:]],
    )
    assert "ReusedExchange" in get_physical_plan(union_df)


@pytest.mark.usefixtures("many_tasks")
def test_skewed_artist_join_key_is_split_across_tasks(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    chart_df = spark.range(90_000, numPartitions=8).selectExpr(
        "string(if(pmod(id, 3) = 0, 0, id)) AS apple_artist_id",
        "sha1(string(id)) AS track_name",
    )
    roster_df = make_df(
        spark,
        "artists",
        [{"artist_name_en": name, "apple_artist_id": "0"} for name in ("Old", "Hot")],
    )
    attributed_df = attribution.attribute_by_store_id(chart_df, roster_df)
    rows = attributed_df.withColumn("task", F.spark_partition_id()).collect()
    hot_key_counts = Counter(
        row.task for row in rows if row.artist_name_master == "Hot"
    )
    assert hot_key_counts.total() == 30_000
    assert max(hot_key_counts.values()) < 10_000
