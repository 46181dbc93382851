"""Tests for jobs against hand-calculated results, independent of their SQL queries. All test data is synthetic."""

from chartlens.plans import audience, charts, collection, curation, warehouse
from tests.support import (
    assert_same_rows,
    csv_file,
    day,
    reference_track_id,
    rows_to_dict,
    response,
    write_tables,
)


def place(number, rank, **columns):
    return {
        "snapshot_date": day(number),
        "chart_id": "c",
        "chart_rank": rank,
        **columns,
    }


def link(platform, artist_id, name, status="confirmed"):
    return {
        "platform": platform,
        "external_artist_id": artist_id,
        "artist_name_en": name,
        "match_status": status,
    }


def test_request_counts_as_recovered_only_when_success_follows_failure(spark, tmp_path):
    landed_files = [
        response("pageviews", "retried", "{}", http_status=500),
        response("pageviews", "retried", "{}"),
        response("pageviews", "spoilt later", "{}"),
        response("pageviews", "spoilt later", '{"items": ['),
        *[response("pageviews", "lost", None, http_status=None, file_id=9)] * 2,
        csv_file("csv_artist_daily", "1.csv", []),
    ]
    health_df = collection.response_health(
        spark, write_tables(tmp_path, landed_files=landed_files)
    )
    assert_same_rows(health_df.collect(), [(day(1), "pageviews", 5, 2, 1, 2, 3, 1, 1)])


def test_superseded_attribution_still_links_two_artists_into_one_cluster(
    spark, tmp_path
):
    crosswalk = [
        link("line", "1", "A"),
        link("line", "2", "B", "candidate"),
        link("line", "3", "A", "unmatched"),
    ]
    apple_rows = [
        place(1, 1, apple_artist_id="9", artist_name_master=name) for name in "AB"
    ]
    data_dir = write_tables(
        tmp_path, artist_crosswalk=crosswalk, apple_chart=apple_rows
    )
    cluster_rows = [
        (*member, "apple:9", 3, 2, True)
        for member in [("apple", "9"), ("line", "1"), ("line", "2")]
    ]
    singleton_row = ("line", "3", "line:3", 1, 0, False)
    assert_same_rows(
        curation.artist_identity_clusters(spark, data_dir).collect(),
        [*cluster_rows, singleton_row],
    )


def test_track_id_collisions_flag_non_latin_titles_but_ignore_case_and_punctuation(
    spark, tmp_path
):
    titles = ["별", "빛", "빛!", "Glow", "GLOW!"]
    rows = [
        place(1, rank, artist_name_master="A", track_name=title)
        for rank, title in enumerate(titles)
    ]
    collisions_df = curation.track_id_collisions(
        spark, write_tables(tmp_path, apple_chart=rows)
    )
    assert_same_rows(
        collisions_df.collect(), [(reference_track_id("A", ""), "A", ["별", "빛"], 3)]
    )


def test_chart_staleness_depends_on_entries_regardless_of_timestamp_or_date_gap(
    spark, tmp_path
):
    snapshots = {
        1: ("mon", "a", None),
        2: ("mon", "a", None),
        5: ("fri", "a", None),
        6: ("fri", None, "a"),
    }
    rows = [
        place(number, rank, feed_updated=feed_updated, apple_track_id=track_id)
        for number, (feed_updated, *track_ids) in snapshots.items()
        for rank, track_id in enumerate(track_ids, start=1)
    ]
    assert_same_rows(
        charts.stale_chart_issues(
            spark, write_tables(tmp_path, apple_chart=rows)
        ).collect(),
        [
            ("c", day(1), 2, None, False, False, 0),
            ("c", day(2), 2, day(1), True, True, 1),
            ("c", day(5), 2, day(2), True, False, 4),
            ("c", day(6), 2, day(5), False, True, 0),
        ],
    )


def test_chart_run_ends_when_track_is_absent_but_not_when_snapshot_is_missing(
    spark, tmp_path
):
    entries = [
        (1, 5, "a"),
        (3, 9, "a"),
        (3, 2, "a"),
        (4, 2, "a"),
        (5, 1, None),
        (6, 7, "a"),
    ]
    rows = [
        place(number, rank, apple_track_id=track_id)
        for number, rank, track_id in entries
    ]
    assert_same_rows(
        charts.chart_runs(spark, write_tables(tmp_path, apple_chart=rows)).collect(),
        [
            ("c", "a", 1, day(1), day(4), 3, 2, day(3), False),
            ("c", "a", 2, day(6), day(6), 1, 7, day(6), True),
        ],
    )


def test_reattribution_returns_only_changed_rows_and_keeps_names_missing_from_artist_master(
    spark, tmp_path
):
    attribution = {"artist_name_master": "A", "agency": "North"}
    data_dir = write_tables(
        tmp_path,
        artists=[{"artist_name_en": "A", "agency": "North", "apple_artist_id": "1"}],
        artist_crosswalk=[
            link("line", "7", "Gone"),
            link("line", "8", "A", "candidate"),
        ],
        apple_chart=[
            place(1, 1, apple_artist_id="1", **attribution),
            place(1, 2, apple_artist_id="2", **attribution),
        ],
        line_chart=[
            place(1, 1, line_artist_id="7"),
            place(1, 2, line_artist_id="8"),
            place(1, 3),
        ],
    )
    assert_same_rows(
        charts.reattribute_chart_rows(spark, data_dir).collect(),
        [
            ("apple", day(1), "c", 2, "A", "North", None, None, None),
            ("line", day(1), "c", 1, None, None, "Gone", None, None),
            ("line", day(1), "c", 2, None, None, "A", "North", None),
        ],
    )


def test_launch_stability_uses_music_video_snapshots_exactly_seven_days_after_release(
    spark, tmp_path
):
    def make_video(video_id, artist, views, snapshot_day=8, category="10"):
        dates = {"published_at": day(1), "snapshot_date": day(snapshot_day)}
        return {
            "video_id": video_id,
            "artist_name": artist,
            "view_count": views,
            "category_id": category,
            **dates,
        }

    rows = [
        make_video("a", "A", 10),
        make_video("b", "A", 30),
        make_video("c", "A", 99, snapshot_day=9),
        make_video("d", "A", 99, category="24"),
    ]
    stability_df = audience.launch_stability(
        spark, write_tables(tmp_path, video_daily=[*rows, make_video("e", "B", 5)])
    )
    assert_same_rows(
        stability_df.collect(),
        [("A", 2, 20.0, 20.0, 0.5**0.5), ("B", 1, 5.0, 5.0, None)],
    )


def test_attention_spike_is_organic_at_least_fifteen_days_after_promotion(
    spark, tmp_path
):
    pageviews = {
        "Promoted": (10, 30),
        "Organic": (10, 30),
        "Unknown": (1, 5),
        "Short": (10, 29),
        "New": (0, 50),
    }
    snapshots = [
        {"snapshot_date": day(number), "artist_name": name, "wikipedia_pv_ja": count}
        for name, counts in pageviews.items()
        for number, count in zip((15, 22), counts)
    ]
    tracks = [
        {"track_id": str(n), "artist_name_en": "Organic", "release_date": day(n)}
        for n in (7, 23)
    ]
    videos = [
        {"snapshot_date": day(9), "artist_name": "Promoted", "published_at": day(8)}
    ]
    data_dir = write_tables(
        tmp_path, artist_daily=snapshots, tracks=tracks, video_daily=videos
    )
    assert_same_rows(
        audience.organic_attention_spikes(spark, data_dir).collect(),
        [
            (day(22), "Promoted", 30, 10, day(8), False),
            (day(22), "Organic", 30, 10, day(7), True),
            (day(22), "Unknown", 5, 1, None, True),
        ],
    )


def test_apple_chart_upsert_replaces_entire_row(spark, tmp_path):
    header = ("chart_rank", "chart_id", "snapshot_date", "in_genre")
    records = [
        header,
        (2, "c", day(1), "YES"),
        (3, "c", day(1), ""),
        ("4.0", "c", day(1), "1"),
    ]
    existing_rows = [
        place(1, rank, track_name="Stored", in_genre=False) for rank in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path,
        apple_chart=existing_rows,
        landed_files=[csv_file("csv_apple_chart", "1.csv", records)],
    )
    fact_df = warehouse.load_country_chart_fact(spark, data_dir)
    assert rows_to_dict(fact_df, "chart_rank", "track_name", "in_genre", "outcome") == {
        1: ("Stored", False, "kept"),
        2: (None, True, "updated"),
        3: (None, False, "inserted"),
    }


def test_line_chart_correction_keeps_both_tracks_at_same_rank(spark, tmp_path):
    header = (
        "snapshot_date",
        "chart_id",
        "chart_rank",
        "line_track_id",
        "score",
        "is_new",
    )
    landed_files = [
        csv_file(
            "csv_line_chart", "1.csv", [header, (day(1), "c", 1, "new", "1,204", "1")]
        )
    ]
    data_dir = write_tables(
        tmp_path,
        line_chart=[place(1, 1, line_track_id="old", score=2.5)],
        landed_files=landed_files,
    )
    actual = rows_to_dict(
        warehouse.load_daily_chart_fact(spark, data_dir),
        "line_track_id",
        "score",
        "is_new",
        "outcome",
    )
    assert actual == {"old": (2.5, None, "kept"), "new": (None, True, "inserted")}


def test_share_price_load_keeps_last_record_of_latest_file_and_ticker_leading_zeros(
    spark, tmp_path
):
    def make_price_file(name, *close_prices):
        records = [
            (day(1), "North", "035900", close_price, "12.7")
            for close_price in close_prices
        ]
        header = ("snapshot_date", "agency", "ticker", "close_price", "volume")
        return csv_file("csv_stock_daily", name, [header, *records])

    data_dir = write_tables(
        tmp_path,
        landed_files=[make_price_file("2.csv", 1), make_price_file("1.csv", 2, 3.5)],
    )
    actual = rows_to_dict(
        warehouse.load_share_price_fact(spark, data_dir),
        "agency",
        "ticker",
        "close_price",
        "volume",
        "outcome",
    )
    assert actual == {"North": ("035900", 3.5, None, "inserted")}
