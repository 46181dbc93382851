"""Tests for audience totals, growth, alerts and power scores against hand-computed values."""

import json

import pytest

from chartlens.operators.power import agency_power
from chartlens.plans import artist_index, audience, power, report
from chartlens.rules import IndexRules
from tests.support import assert_same_rows, day, make_df, rows_to_dict, write_tables


def make_snapshot(
    name, subscribers=None, views=None, number=1, agency="North", **columns
):
    metrics = {"youtube_subscribers": subscribers, "youtube_total_views": views}
    return {
        "snapshot_date": day(number),
        "artist_name": name,
        "agency": agency,
        **metrics,
        **columns,
    }


def test_totals_preserve_nulls_and_leaderboards_coalesce_to_independent_and_zero(
    spark, tmp_path
):
    snapshots = [
        make_snapshot("B", 1, wikipedia_pv_ja=9),
        make_snapshot("B", 5, wikipedia_pv_ja=2),
        make_snapshot(
            "A", 5, 40, wikipedia_pv_en=1, youtube_channel_thumbnail="channel"
        ),
        make_snapshot("C", 10, agency="OTHER", youtube_channel_thumbnail="channel"),
        make_snapshot("D", agency=None),
    ]
    dimension_tables = {
        "artists": [{"artist_name_en": "A", "image_url": "portrait"}],
        "agencies": [{"agency": "North", "logo_url": "logo"}],
    }
    data_dir = write_tables(tmp_path, artist_daily=snapshots, **dimension_tables)
    assert_same_rows(
        audience.agency_power_daily(spark, data_dir).collect(),
        [
            (day(1), "North", 2, 10, 40, 3),
            (day(1), "OTHER", 1, 10, None, 0),
            (day(1), None, 1, None, None, 0),
        ],
    )
    agency_rows = report.agency_leaderboard(spark, data_dir).collect()
    assert_same_rows(
        agency_rows, [(1, "North", 2, 10, 40, "logo"), (2, "OTHER", 2, 10, 0, None)]
    )
    assert_same_rows(
        report.artist_leaderboard(spark, data_dir).collect(),
        [
            (1, 1, "C", "OTHER", None, 10, 0, 0, 0, "channel", None),
            (2, 1, "A", "North", None, 5, 40, 0, 1, "portrait", "logo"),
            (3, 2, "B", "North", None, 5, 0, 2, 0, None, "logo"),
            (4, 2, "D", "OTHER", None, 0, 0, 0, 0, None, None),
        ],
    )


def test_growth_spans_agency_changes_and_requires_positive_baseline(spark, tmp_path):
    daily_metrics = [(1, 10, 100), (15, 0, 100), (22, None, 140), (29, 8, 200)]
    rows = [
        make_snapshot("A", subscribers, views, n, agency=f"Agency {n}")
        for n, subscribers, views in daily_metrics
    ]
    assert_same_rows(
        audience.artist_growth_metrics(
            spark, write_tables(tmp_path, artist_daily=rows)
        ).collect(),
        [
            (day(1), "A", None, None, None, None, 10.0),
            (day(15), "A", None, None, None, None, None),
            (day(22), "A", None, None, 40, None, None),
            (day(29), "A", -2, 100, 60, 0.5, 25.0),
        ],
    )


def test_alerts_trigger_at_threshold_but_not_below(spark, tmp_path):
    weekly_metrics = [
        (999_000, 0, 0),
        (None, 100, 10),
        (1_000_000, 250, 30),
        (1_999_000, 550, 89),
        (2_000_000, 1299, None),
    ]
    rows = [
        make_snapshot("A", *metrics[:2], number=1 + 7 * n, wikipedia_pv_ja=metrics[2])
        for n, metrics in enumerate(weekly_metrics)
    ]
    assert_same_rows(
        audience.threshold_alerts(
            spark, write_tables(tmp_path, artist_daily=rows)
        ).collect(),
        [
            (day(15), "A", "subscriber_milestone", 1e6, 999_000.0),
            (day(15), "A", "pageview_surge", 30.0, 10.0),
            (day(22), "A", "growth_surge", 1.0, 0.5),
            (day(29), "A", "subscriber_milestone", 2e6, 1_999_000.0),
        ],
    )


def test_correlation_uses_latest_close_per_trading_day(spark, tmp_path):
    closes = [
        ("North", 1, 1, 1.0),
        ("North", 2, 2, 3.0),
        ("North", 3, 3, 99.0),
        ("North", 3, 4, 2.0),
    ]
    closes += [("Flat", 1, 1, 5.0), ("Flat", 2, 2, 5.0), ("Unheard", 1, 1, 5.0)]
    prices = [
        {
            "agency": agency,
            "trade_date": day(trade_day),
            "snapshot_date": day(snapshot_day),
            "close_price": close,
        }
        for agency, trade_day, snapshot_day, close in closes
    ]
    snapshots = [
        make_snapshot("A", 10 * n, number=n, agency=agency)
        for n in (1, 2, 3, 4)
        for agency in ("North", "Flat")
    ]
    assert_same_rows(
        audience.power_price_correlation(
            spark, write_tables(tmp_path, artist_daily=snapshots, stock_daily=prices)
        ).collect(),
        [
            ("North", 3, day(1), day(3), 0.5),
            ("Flat", 2, day(1), day(2), None),
            ("Unheard", 0, None, None, None),
        ],
    )


def test_power_score_weights_size_and_momentum_equally(spark, tmp_path):
    snapshots = [
        make_snapshot("A", 100, 50, 29),
        make_snapshot("B", 0, 90, 29, wikipedia_pv_ja=3, wikipedia_pv_en=1),
        make_snapshot("C", 50, 70, 29, wikipedia_pv_en=1),
        make_snapshot("D", None, None, 29),
        make_snapshot("E", 20, None, 29),
        make_snapshot("Not on a Monday", 999, 999, 30),
        *(make_snapshot(name, views=40, agency="Former") for name in "AB"),
    ]
    appearances = [("A", 22), ("A", 23), ("C", 29), ("C", 28), ("B", 30)]
    chart_entries = [
        {"snapshot_date": day(day_number), "artist_name_master": name}
        for name, day_number in appearances
    ]
    data_dir = write_tables(tmp_path, artist_daily=snapshots, line_chart=chart_entries)
    assert_same_rows(
        [
            row[1:2] + row[3:]
            for row in power.artist_power_score(spark, data_dir).collect()
            if row[0] > day(1)
        ],
        [
            ("A", 1.0, 0.0, 0.0, 0.5, 7 / 12),
            ("B", 0.0, 1.0, 1.0, 0.0, 4 / 12),
            ("C", 0.5, 0.0, 0.25, 1.0, 5.5 / 12),
            ("D", 0.0, 0.0, 0.0, 0.0, 0.0),
            ("E", 0.2, 0.0, 0.0, 0.0, 0.1),
        ],
    )
    assert_same_rows(
        power.agency_power_score(spark, data_dir).collect(),
        [
            (day(1), "Former", 2, 0.0, 0.0, None),
            (day(29), "North", 5, 1.475, 1.375, 1.375 / 1.475),
        ],
    )


def test_top3_score_can_exceed_total_with_negative_scores(spark):
    rows = [
        (day(1), "North", name, score)
        for name, score in zip("ABCDE", (1.0, 1.0, -0.5, -1.0, -2.0))
    ]
    totals_df = agency_power(
        make_df(
            spark,
            "snapshot_date date, agency string, artist_name string, score double",
            rows,
        )
    )
    assert rows_to_dict(totals_df, "top_artist", "total_score", "top3_score") == {
        "A": (-1.5, 1.5)
    }


def test_three_layer_score(spark, tmp_path):
    snapshots = [
        make_snapshot("A", 100, 200, 8, wikipedia_pv_ja=5),
        make_snapshot("B", 50, 400, 8),
        make_snapshot("C", 0, 0, 8),
    ]
    video_deltas = [
        ("a1", "A", 100, 5, 5),
        ("a2", "A", 300, 10, 0),
        ("hidden", "A", 1, None, 9),
        ("b", "B", 10, 1, 1),
    ]
    videos = [
        {"snapshot_date": day(day_number), "video_id": video_id, "artist_name": name}
        | dict(
            zip(
                ("view_count", "like_count", "comment_count"),
                metrics if day_number == 8 else (0, 0, 0),
            )
        )
        for video_id, name, *metrics in video_deltas
        for day_number in (1, 8)
    ]
    assert_same_rows(
        power.three_layer_score(
            spark, write_tables(tmp_path, artist_daily=snapshots, video_daily=videos)
        ).collect(),
        [
            (day(8), "A", 2.5 / 3, 0.0, 0.0, 2.5 / 9),
            (day(8), "B", 0.5, 1.0, 1.0, 2.5 / 3),
            (day(8), "C", 0.0, 0.0, 0.0, 0.0),
        ],
    )


@pytest.fixture(scope="module")
def independents(tmp_path_factory):
    """Write a dataset with one top agency artist and 40 tied independents. The first 15 enter the index on day 2."""
    names = [f"Solo {i:02d}" for i in range(40)]
    artists = [
        ("Star", 100, "North"),
        ("Rookie", 0, None),
        *((name, 10, "OTHER") for name in names),
    ]
    return write_tables(
        tmp_path_factory.mktemp("independents"),
        artists=[{"artist_name_en": name, "agency": "OTHER"} for name in names],
        apple_chart=[{"snapshot_date": day(2), "chart_id": "c", "chart_rank": 1}],
        artist_daily=[
            make_snapshot(name, subscribers, number=n, agency=agency)
            for name, subscribers, agency in artists
            for n in (1, 8)
        ],
    )


def test_agency_comparisons_count_independents_only_while_in_the_index(
    spark, independents
):
    radar_scores = {
        row[:2]: row.subscribers
        for row in power.agency_radar_profile(spark, independents).collect()
    }
    expected = {
        (day(1), "North"): 1,
        (day(1), None): 0,
        (day(8), "OTHER"): 1,
        (day(8), "North"): 1 / 1.5,
        (day(8), None): 0,
    }
    assert radar_scores == pytest.approx(expected)
    totals_df = power.agency_power_score(
        spark, independents, index_members_only=True
    ).filter("agency = 'OTHER'")
    assert rows_to_dict(totals_df, "snapshot_date", "artists") == {day(8): 15}
    rollup_df = artist_index.agency_label_rollup(spark, independents).filter(
        "grain = 'total'"
    )
    assert rows_to_dict(
        rollup_df, "snapshot_date", "artists", "youtube_subscribers"
    ) == {day(1): (2, 100), day(8): (17, 250)}


def test_weekly_report_adds_one_week_per_run(spark, independents, tmp_path):
    power.weekly_power_report(spark, independents, tmp_path, day(8))
    assert_same_rows(
        power.weekly_power_report(spark, independents, tmp_path, day(1)).collect(),
        [
            (day(1), "North", 1, None, 1, 0.5, 0.5, "Star"),
            (day(1), None, 2, None, 1, 0.0, 0.0, "Rookie"),
            (day(8), "OTHER", 1, None, 15, 0.75, 0.15, "Solo 00"),
            (day(8), "North", 2, -1, 1, 0.5, 0.5, "Star"),
            (day(8), None, 3, -1, 1, 0.0, 0.0, "Rookie"),
        ],
    )
    report_json = json.loads((tmp_path / "power.json").read_text(encoding="utf-8"))
    assert [
        (entry["agency"], len(entry["weeks"])) for entry in report_json["agencies"]
    ] == [
        ("OTHER", 1),
        ("North", 2),
        (None, 2),
    ]
    assert [entry["artist_name"] for entry in report_json["artists"]] == [
        "Star",
        *(f"Solo {n:02d}" for n in range(15)),
        "Rookie",
    ]


def test_index_membership_depends_on_previous_snapshot(spark, tmp_path):
    rankings = {1: "ABCD", 2: "CABD", 3: "CDAB", 5: "DCBA"}
    data_dir = write_tables(
        tmp_path,
        artists=[{"artist_name_en": name, "agency": "OTHER"} for name in "ABCD"],
        apple_chart=[
            {"snapshot_date": day(day_number), "chart_id": "c", "chart_rank": 1}
            for day_number in rankings
        ],
        artist_daily=[
            make_snapshot(name, 9 - position, number=day_number, agency="OTHER")
            for day_number, names in rankings.items()
            for position, name in enumerate(names)
        ],
    )
    changes_df = artist_index.index_membership_changes(
        spark, data_dir, IndexRules(size=2, stay_rank=3)
    )
    assert rows_to_dict(changes_df, "as_of", "entered", "dropped") == {
        day(1): (["A", "B"], []),
        day(2): ([], []),
        day(3): (["C"], ["B"]),
        day(5): (["D"], ["A"]),
    }
