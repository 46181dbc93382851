"""Tests for chart shares, rank gaps, market lead/lag and points on small charts against hand-computed values."""

from chartlens.plans import artist_index, audit, charts, songs
from tests.support import (
    assert_same_rows,
    day,
    reference_track_id,
    landed_on,
    rows_to_dict,
    write_tables,
)


def place(rank, country="jp", number=1, **columns):
    return {
        "snapshot_date": day(number),
        "chart_id": country,
        "country": country,
        "chart_rank": rank,
        **columns,
    }


def test_store_shares_count_all_current_entries_but_report_only_in_genre(
    spark, tmp_path
):
    attributions = [
        ("Corrected", True),
        ("North", False),
        (None, True),
        *[(None, False)] * 13,
    ]
    base_entries = [
        place(rank, agency=agency, in_genre=in_genre)
        for rank, (agency, in_genre) in enumerate(attributions, start=1)
    ]
    extra_entries = [
        place(1, agency="North", in_genre=True),
        place(1, chart_id="jp2", in_genre=True),
        place(1, "us", in_genre=False),
    ]
    data_dir = write_tables(tmp_path, apple_chart=base_entries + extra_entries)
    assert_same_rows(
        charts.chart_share_by_country(spark, data_dir).collect(),
        [
            (day(1), "jp", "jp", "North", 2, 16, 12.5),
            (day(1), "jp", "jp", "(未登録K-pop)", 1, 16, 6.2),
            (day(1), "jp2", "jp", "(未登録K-pop)", 1, 1, 100.0),
        ],
    )
    genre_shares = charts.genre_share_by_country(spark, data_dir).collect()
    assert_same_rows(
        genre_shares, [(day(1), "jp", 2, 17, 3, 17.6), (day(1), "us", 1, 1, 0, 0.0)]
    )


def test_genre_chart_shares_include_entries_with_null_agency_or_rank(spark, tmp_path):
    line_entries = [
        place(1, agency="North"),
        place(2),
        place(None, agency="Corrected"),
        place(None, agency="North"),
    ]
    data_dir = write_tables(
        tmp_path, line_chart=line_entries, weekly_chart=[place(1, agency="north")]
    )
    assert_same_rows(
        charts.chart_share_by_agency(spark, data_dir).collect(),
        [
            ("line", day(1), "jp", "North", 2, 3, 66.7),
            ("line", day(1), "jp", "(未登録)", 1, 3, 33.3),
            ("spaceshower", day(1), "jp", "north", 1, 1, 100.0),
        ],
    )


def test_rank_gaps_use_best_rank_per_country_and_are_null_for_missing_countries(
    spark, tmp_path
):
    ranks = [
        ("a", 9, "jp"),
        ("a", 3, "jp"),
        ("a", 5, "us"),
        ("b", 1, "kr"),
        ("c", 1, "fr"),
        (None, 2, "kr"),
    ]
    data_dir = write_tables(
        tmp_path,
        apple_chart=[
            place(rank, country, apple_track_id=track_id)
            for track_id, rank, country in ranks
        ],
    )
    assert_same_rows(
        charts.country_rank_gap(spark, data_dir).collect(),
        [
            (day(1), "a", 3, None, 5, None, -2, None, 2),
            (day(1), "b", None, 1, None, None, None, None, 1),
        ],
    )


def test_market_lead_lag_counts_only_new_tracks(spark, tmp_path):
    debuts = {
        "already there": {"jp": 1, "kr": 1, "us": 4},
        "old in us": {"jp": 2, "us": 4},
        "one day ahead": {"jp": 2, "kr": 3},
        "four days ahead": {"jp": 2, "kr": 6},
        "together": {"jp": 5, "kr": 5},
        "behind": {"jp": 9, "kr": 2},
        "stays home": {"jp": 3},
    }
    rows = [
        place(rank, country, debut_day + day_offset, apple_track_id=track_id)
        for rank, (track_id, debut_by_country) in enumerate(debuts.items())
        for country, debut_day in debut_by_country.items()
        for day_offset in (0, 1)
    ]
    assert_same_rows(
        charts.market_lead_lag(
            spark, write_tables(tmp_path, apple_chart=[*rows, place(1, "fr")])
        ).collect(),
        [
            ("jp", "kr", 5, 2, 1, 1, 1, 2.5),
            ("kr", "jp", 4, 1, 1, 2, 0, 7.0),
            ("jp", "us", 5, 0, 0, 0, 5, None),
            ("kr", "us", 4, 0, 0, 0, 4, None),
            ("us", "jp", 0, 0, 0, 0, 0, None),
            ("us", "kr", 0, 0, 0, 0, 0, None),
        ],
    )


def test_chart_size_counts_distinct_ranks_across_a_sparse_range(spark, tmp_path):
    ranks = [None, None, -64, -1, 0, 1, 1, 63, 64, 65, 2**31 - 1]
    entries_df = charts.unified_chart_entries(
        spark, write_tables(tmp_path, line_chart=[place(rank) for rank in ranks])
    )
    assert rows_to_dict(entries_df, "chart_rank", "chart_size") == dict.fromkeys(
        ranks, 9
    )


def test_momentum_counts_seven_days_two_countries_and_two_weekly_snapshots(
    spark, tmp_path
):
    artist_columns = {"artist_name_master": "A"}
    store_entries = [
        place(1, "jp", 8, in_genre=True, **artist_columns),
        place(2, "jp", 8, in_genre=False, **artist_columns),
        place(3, "jp", 8, in_genre=False, agency="OTHER", **artist_columns),
        place(1, "us", 8, in_genre=True, **artist_columns),
    ]
    artists = [
        {"artist_name_en": name, "agency": agency}
        for name, agency in ("AX", "BX", "CX")
    ]
    artists += [{"artist_name_en": name, "agency": "OTHER"} for name in "AB"]
    data_dir = write_tables(
        tmp_path,
        artists=artists,
        apple_chart=store_entries,
        line_chart=[
            place(1, number=1, **artist_columns),
            place(None, number=2, **artist_columns),
        ],
        weekly_chart=[
            place(1, number=day_number, **artist_columns)
            for day_number in (-20, -13, -6, 9)
        ],
    )
    momentum = artist_index.artist_chart_momentum(spark, data_dir).collect()
    assert_same_rows(
        momentum, [(day(8), "A", None, 3 + 1 + 0 + 2, 3), (day(8), "B", None, 0, 0)]
    )


def test_comeback_trajectory_groups_by_week_since_release(spark, tmp_path):
    track = {
        "track_id": reference_track_id("A", "Glow"),
        "artist_name_en": "A",
        "track_name": "Glow",
        "release_date": day(3),
    }
    chart_entries = [
        place(1, number=day_number, artist_name_master="A", track_name="Glow")
        for day_number in (2, 3, 9, 10)
    ]
    trajectory_df = songs.comeback_trajectories(
        spark, write_tables(tmp_path, line_chart=chart_entries, tracks=[track])
    )
    assert rows_to_dict(
        trajectory_df, "week", "days_charted", "chart_points", "share_of_best_week"
    ) == {
        1: (2, 2, 1.0),
        2: (1, 1, 0.5),
    }


def test_late_arrival_profile_counts_first_and_last_arrival_per_key(spark, tmp_path):
    rows = [
        place(rank, landed_at=landed_on(day_number))
        for rank, day_number in [(1, 1), (2, 1), (2, 4), (3, 2)]
    ]
    delays_df = audit.late_arrival_profile(
        spark, write_tables(tmp_path, apple_chart=rows)
    )
    assert rows_to_dict(delays_df, "days_late", "keys_landed", "keys_settled") == {
        0: (2, 1),
        1: (1, 1),
        3: (0, 1),
    }
