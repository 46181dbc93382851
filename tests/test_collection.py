"""Tests for collection job outputs and bad-response handling. All responses are synthetic."""

import pytest

from chartlens.errors import MissingInputError
from chartlens.plans import collection, curation
from tests.support import (
    assert_same_rows,
    day,
    rows_to_dict,
    read_csv,
    read_parquet,
    response,
    write_tables,
)

ARTIST = {
    "artist_name_en": "Unit A",
    "agency": "North",
    "apple_artist_id": "007",
    "youtube_channel_id": "ch",
    "wikipedia_title_ja": "A",
    "wikipedia_title_en": "A",
}


def make_store_chart_response(*titles, **columns):
    results = [
        {"name": title, "artistId": "007", "genres": [{"genreId": "51"}]}
        for title in titles
    ]
    return response(
        "country_chart", "c1", {"feed": {"results": results}}, locale="jp", **columns
    )


def weekly_issue(chart_id, *titles, **columns):
    ranking = [
        {"rank": str(rank), "songTitle": title}
        for rank, title in enumerate(titles, start=1)
    ]
    return response(
        "weekly_issue", chart_id, {"date": "2025/03/02", "ranking": ranking}, **columns
    )


def test_bad_responses_are_quarantined_without_superseding_valid_ones(spark, tmp_path):
    responses = [
        make_store_chart_response("Glow", "Run"),
        make_store_chart_response("Unavailable", http_status=503),
        make_store_chart_response("Timed out", http_status=None),
        response("country_chart", "c1", '{"feed": {"results": [', locale="jp"),
        response("country_chart", "c1", '{"feed": {}} trailing', locale="jp"),
        response("country_chart", "c1", None, locale="jp"),
        response("country_chart", "c1", '"x","results":[]', locale="jp"),
        response("country_chart", "c1", '{"a":1},"b":2', locale="jp"),
    ]
    data_dir = write_tables(tmp_path / "data", landed_files=responses, artists=[ARTIST])
    chart_df = collection.collect_country_charts(spark, data_dir, tmp_path)
    assert rows_to_dict(chart_df, "chart_rank", "track_name", "agency") == {
        1: ("Glow", "North"),
        2: ("Run", "North"),
    }
    reasons = {
        row["file_id"]: row["reason"] for row in read_parquet(tmp_path / "quarantine")
    }
    assert reasons == {
        2: "http_503",
        3: "no_response",
        6: "empty_body",
        **dict.fromkeys([4, 5, 7, 8], "invalid_json"),
    }
    [summary] = read_csv(tmp_path / "apple_chart_summary")
    assert (summary["agency"], summary["share_pct"]) == ("North", "100.0")


def test_rerun_overwrites_only_its_date_partition(spark, tmp_path):
    responses = [
        make_store_chart_response("Glow"),
        make_store_chart_response("Wrong", "Also wrong", run_date=day(2)),
    ]
    data_dir = write_tables(tmp_path / "data", landed_files=responses, artists=[ARTIST])
    collection.collect_country_charts(spark, data_dir, tmp_path)
    write_tables(
        tmp_path / "data",
        landed_files=[make_store_chart_response("Right", run_date=day(2), file_id=3)],
    )
    collection.collect_country_charts(spark, data_dir, tmp_path, run_date=day(2))
    assert [row["track_name"] for row in read_csv(tmp_path / "apple_chart")] == [
        "Glow",
        "Right",
    ]


def test_empty_rerun_clears_its_date_partition(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        landed_files=[
            make_store_chart_response("Glow"),
            make_store_chart_response("Wrong", run_date=day(2)),
        ],
    )
    collection.collect_country_charts(spark, data_dir, tmp_path)
    write_tables(
        tmp_path / "data",
        landed_files=[make_store_chart_response(run_date=day(2), file_id=3)],
    )
    assert collection.collect_country_charts(
        spark, data_dir, tmp_path, run_date=day(2)
    ).isEmpty()
    for name in ("apple_chart", "apple_chart_summary"):
        assert [row["snapshot_date"] for row in read_csv(tmp_path / name)] == [
            str(day(1))
        ]


def test_refetched_weekly_issue_is_upserted_and_survives_rerun_of_older_date(
    spark, tmp_path
):
    responses = [
        weekly_issue("w1", "Wrong", "Also wrong"),
        weekly_issue("w2", "Other programme"),
        weekly_issue("w1", "Right", run_date=day(2)),
        weekly_issue("w2", run_date=day(2)),
    ]
    data_dir = write_tables(tmp_path / "data", landed_files=responses)
    for run_date in (day(1), day(2), day(1)):
        collection.collect_weekly_charts(spark, data_dir, tmp_path, run_date)
    assert sorted(row["track_name"] for row in read_csv(tmp_path / "weekly_chart")) == [
        "Other programme",
        "Right",
    ]
    assert [
        row["chart_size"] for row in read_csv(tmp_path / "weekly_chart_summary")
    ] == ["1", "1"]


def make_quote_response(symbol, **result):
    return response(
        "price_bars", symbol, {"chart": {"error": None, "result": [result]}}
    )


LISTED_AGENCIES = [
    {"agency": symbol, "quote_symbol": symbol}
    for symbol in ("bar", "quoted", "none", "refused")
]


def test_share_prices_use_last_complete_bar_and_quarantine_missing_prices(
    spark, tmp_path
):
    responses = [
        make_quote_response(
            "bar",
            timestamp=[0, 86_400, 172_800],
            indicators={"quote": [{"close": [10, 11, None], "volume": [5]}]},
        ),
        make_quote_response(
            "quoted", meta={"regularMarketPrice": 7.5, "currency": "JPY"}
        ),
        make_quote_response("none"),
        response("price_bars", "refused", {"chart": {"error": {"code": "Not Found"}}}),
    ]
    data_dir = write_tables(
        tmp_path / "data", landed_files=responses, agencies=LISTED_AGENCIES
    )
    prices_df = collection.collect_share_prices(spark, data_dir, tmp_path)
    prices = rows_to_dict(prices_df, "agency", "close_price", "volume", "currency")
    assert prices == {"bar": (11.0, None, "KRW"), "quoted": (7.5, None, "JPY")}
    reasons = {
        row["request_key"]: row["reason"]
        for row in read_parquet(tmp_path / "quarantine")
    }
    assert reasons == {"none": "no_price", "refused": "provider_error"}


def test_share_prices_raise_when_no_agency_has_a_price(spark, tmp_path):
    with pytest.raises(MissingInputError):
        collection.collect_share_prices(
            spark,
            write_tables(
                tmp_path,
                landed_files=[make_quote_response("none")],
                agencies=LISTED_AGENCIES,
            ),
        )


def test_artist_snapshots_raise_on_empty_roster(spark, tmp_path):
    with pytest.raises(MissingInputError):
        collection.collect_artist_snapshots(
            spark, write_tables(tmp_path, landed_files=[], artists=[])
        )


def test_pageviews_are_populated_only_on_mondays_unless_forced(spark, tmp_path):
    views = {"items": [{"views": 4}, {}, {"views": 5}]}
    responses = [
        response("channel_stats", "batch", None, run_date=day(day_number))
        for day_number in (1, 2)
    ]
    responses += [
        response("pageviews", "A", views, locale="ja", run_date=day(day_number))
        for day_number in (1, 2)
    ]
    data_dir = write_tables(tmp_path, landed_files=responses, artists=[ARTIST])
    default_df = collection.collect_artist_snapshots(spark, data_dir)
    assert rows_to_dict(default_df, "snapshot_date", "wikipedia_pv_ja") == {
        day(1): 9,
        day(2): None,
    }
    forced_df = collection.collect_artist_snapshots(
        spark, data_dir, run_date=day(2), pageviews_every_day=True
    )
    assert rows_to_dict(forced_df, "snapshot_date", "wikipedia_pv_ja") == {day(2): 9}


def test_weekly_pageviews_distinguish_zero_views_from_missing_data(spark, tmp_path):
    responses = [
        response("pageviews", "A", {"items": [{}]}, locale="ja"),
        response("pageviews", "A", {"items": []}, locale="en"),
    ]
    collection.collect_weekly_pageviews(
        spark,
        write_tables(tmp_path, landed_files=responses, artists=[ARTIST]),
        tmp_path,
    )
    [week] = read_csv(tmp_path / "weekly_pageviews")
    assert (week["period_start"], week["wikipedia_pv_ja"], week["wikipedia_pv_en"]) == (
        str(day(-7)),
        "0",
        "",
    )
    assert [
        row["lang"] for row in read_csv(tmp_path / "reports" / "missing_articles")
    ] == ["en"]


def test_hot_lists_rank_short_music_videos_by_boosted_velocity(spark, tmp_path):
    uploads = {
        "plain": ("Glow", "PT10M", "2500"),
        "boosted": ("Glow MV", "PT3M", "2100"),
        "too_long": ("Glow MV", "PT10M1S", "9000"),
        "excluded": ("Alive MV", "PT3M", "9000"),
    }
    details = [
        {
            "id": video_id,
            "snippet": {"title": title, "categoryId": "10"},
            "contentDetails": {"duration": duration},
            "statistics": {"viewCount": views},
        }
        for video_id, (title, duration, views) in uploads.items()
    ]
    upload_items = [
        {"contentDetails": {"videoId": video_id}}
        for video_id in ["", *uploads, "no_details"]
    ]
    responses = [
        response("channel_uploads", "ch", {"items": upload_items}),
        response("video_details", "1", {"items": details}),
    ]
    data_dir = write_tables(tmp_path / "data", landed_files=responses, artists=[ARTIST])

    hot_videos = rows_to_dict(
        collection.hot_videos_per_channel(spark, data_dir),
        "video_id",
        "list_rank",
        "velocity",
    )
    assert hot_videos == {
        "boosted": (1, pytest.approx(2100 / 37 * 1.35 * 1.15)),
        "plain": (2, pytest.approx(2500 / 37 * 1.15)),
    }

    collection.collect_video_selections(spark, data_dir, tmp_path)
    sizes = {
        row["selection"]: row["videos"]
        for row in read_csv(tmp_path / "reports" / "video_list_sizes")
    }
    assert sizes == {"recent": "5", "hot_mv": "2"}
    for row in read_csv(tmp_path / "video_daily"):
        assert row["video_id"] in row["url"] and row["video_id"] in row["thumbnail_url"]


def test_search_reports_show_hits_and_failures(spark, tmp_path):
    hits = {"results": [{"artistName": name, "artistId": "01"} for name in "ABCD"]}
    responses = [
        response("artist_search", "Unit B", hits, locale="jp"),
        response("artist_search", "Unit B", hits, locale="kr"),
        response("artist_search", "Unit B", None, locale="kr", http_status=429),
    ]
    artists = [
        ARTIST,
        {"artist_name_en": "Unit B"},
        {"artist_name_en": "(to be named)"},
    ]
    curation.store_id_candidates(
        spark, write_tables(tmp_path, landed_files=responses, artists=artists), tmp_path
    )
    [row] = read_csv(tmp_path / "reports" / "store_id_candidates")
    assert row["jp_store_candidates"] == "A | 01 | ? / B | 01 | ? / C | 01 | ?"
    assert row["kr_store_candidates"] == "ERROR: HTTP 429"


def test_daily_chart_entries_use_first_artist_and_only_accepted_matches(
    spark, tmp_path
):
    def make_track(*artist_ids, **rank):
        artists = [
            {"artistId": artist_id, "artistName": "ユニット"}
            for artist_id in artist_ids
        ]
        return {
            "trackId": " 05 ",
            "trackTitle": "",
            "listenedCount": 7,
            "artists": artists,
            "rank": rank,
        }

    tracks = [
        make_track(" 01", "02", currentRank=4, rankVariation=-2, isNew=True),
        make_track("02"),
        make_track("03"),
        make_track(),
    ]
    body = {
        "response": {
            "result": {"chart": {"chartDate": "2025.3.2", "items": {"tracks": tracks}}}
        }
    }
    matches = [
        ("01", "Unit A", "confirmed"),
        ("02", "Not listed", "candidate"),
        ("03", "Unit A", "unmatched"),
    ]
    crosswalk = [
        {
            "platform": "line",
            "external_artist_id": artist_id,
            "artist_name_en": name,
            "match_status": status,
        }
        for artist_id, name, status in matches
    ]
    responses = [response("daily_chart", "d", body)]
    data_dir = write_tables(
        tmp_path, landed_files=responses, artist_crosswalk=crosswalk, artists=[ARTIST]
    )
    rows = (
        collection.collect_daily_charts(spark, data_dir)
        .orderBy("list_position")
        .collect()
    )
    assert rows[0][:12] == (
        day(1),
        "d",
        1,
        day(0),
        4,
        -2,
        True,
        "05",
        None,
        7,
        "01",
        "ユニット",
    )
    assert [
        (row.is_new, row.artist_name_master, row.match_status, row.agency)
        for row in rows
    ] == [
        (True, "Unit A", "confirmed", "North"),
        (False, "Not listed", "candidate", None),
        (False, None, None, None),
        (False, None, None, None),
    ]


def test_channel_stats_keep_latest_record_and_listings_skip_blank_ids(spark, tmp_path):
    def make_stats_body(**statistics):
        return {
            "items": [
                {"id": "ch", "snippet": {"title": "Unit A"}, "statistics": statistics},
                {"id": ""},
            ]
        }

    uploads = [
        {
            "contentDetails": {
                "videoId": video_id,
                "videoPublishedAt": "2025-03-01T23:00:00Z",
            }
        }
        for video_id in ("", "u")
    ]
    responses = [
        response(
            "channel_stats",
            "1",
            make_stats_body(subscriberCount="5", viewCount="6", videoCount="7"),
        ),
        response(
            "channel_stats",
            "2",
            make_stats_body(subscriberCount="1,2", viewCount="5000000000"),
        ),
        response("channel_uploads", "ch", {"items": uploads}),
        response(
            "channel_top",
            "ch",
            {"items": [{"id": {"videoId": "t"}, "snippet": {"title": "Glow"}}]},
        ),
    ]
    data_dir = write_tables(tmp_path, landed_files=responses)
    assert collection.flatten_channel_stats(spark, data_dir).collect() == [
        (day(1), "ch", "Unit A", None, 5 * 10**9, None, None),
    ]
    assert_same_rows(
        collection.flatten_video_listings(spark, data_dir).collect(),
        [
            (day(1), "ch", "channel_uploads", 1, "u", None, day(-1)),
            (day(1), "ch", "channel_top", 1, "t", "Glow", None),
        ],
    )


def test_channel_search_distinguishes_hits_empty_results_errors_and_missing_responses(
    spark, tmp_path
):
    hits = [
        {"snippet": {"channelTitle": title, "channelId": "c"}} for title in "AB"
    ] + [{}, {}]
    responses = [
        response("channel_search", "Found", {"items": hits}),
        response("channel_search", "Nothing", {}),
        response("channel_search", "Refused", "quota", http_status=403),
    ]
    artists = [
        ARTIST,
        *(
            {"artist_name_en": name}
            for name in ("Found", "Nothing", "Refused", "Not asked")
        ),
    ]
    candidates_df = curation.channel_id_candidates(
        spark, write_tables(tmp_path, landed_files=responses, artists=artists)
    )
    expected = {
        "Found": "A | c / B | c / ? | ?",
        "Nothing": "",
        "Refused": "ERROR: 403 quota",
        "Not asked": None,
    }
    assert (
        rows_to_dict(candidates_df, "artist_name_en", "youtube_candidates") == expected
    )


def test_track_seeds_use_top_ten_videos_and_latest_three_chart_dates(spark, tmp_path):
    items = [
        {"id": {"videoId": f"v{i}"}, "snippet": {"title": "Glow"}} for i in range(11)
    ]
    entries = [
        ("Unit A", "Too old", 1),
        ("Unit A", "Glow", 2),
        ("Unit A", "Glow", 3),
        ("Stranger", "Run", 9),
    ]
    chart_rows = [
        {"artist_name_master": name, "track_name": title, "snapshot_date": day(n)}
        for name, title, n in entries
    ]
    responses = [response("channel_top", "ch", {"items": items})]
    seeds_df = curation.seed_track_candidates(
        spark,
        write_tables(
            tmp_path, landed_files=responses, artists=[ARTIST], line_chart=chart_rows
        ),
    )
    expected = [(f"v{i}", "youtube_top10") for i in range(10)] + [(None, "line_chart")]
    assert_same_rows(
        seeds_df.collect(),
        [("Unit A", "North", "Glow", None, *source) for source in expected],
    )


def test_resolves_upload_playlists_and_reports_failure_reasons(spark, tmp_path):
    def make_channel(channel_id, playlist_id):
        return {
            "id": channel_id,
            "contentDetails": {"relatedPlaylists": {"uploads": playlist_id}},
        }

    def make_playlist_response(playlist_id, *video_ids, **columns):
        items = [{"contentDetails": {"videoId": video_id}} for video_id in video_ids]
        return response("playlist_items", playlist_id, {"items": items}, **columns)

    channels = {
        "A": "UC1",
        "Twin": "UC1",
        "Lost": "UC2",
        "Bare": "UC3",
        "Quiet": "UC4",
        "(Spare)": "UC1",
        "None": None,
    }
    responses = [
        response(
            "channel_details",
            "1",
            {"items": [make_channel(f"UC{i}", f"p{i}") for i in (1, 2, 4)]},
        ),
        response(
            "channel_details",
            "2",
            {"items": [make_channel("UC1", ""), make_channel("UC3", None)]},
        ),
        make_playlist_response("p1", "outdated"),
        make_playlist_response("p1", "v", "", "v", *map(str, range(60))),
        make_playlist_response("p2", "failed", http_status=500),
        make_playlist_response("p2", "another day", run_date=day(2)),
        response("playlist_items", "p4", {}),
    ]
    roster = [
        {"artist_name_en": name, "youtube_channel_id": channel_id}
        for name, channel_id in channels.items()
    ]
    data_dir = write_tables(tmp_path / "data", artists=roster, landed_files=responses)
    latest_uploads = ("p1", "listed", ["v", "v", *map(str, range(48))])
    playlists_df = collection.resolve_upload_playlists(spark, data_dir, tmp_path)
    assert rows_to_dict(
        playlists_df, "artist_name", "playlist_id", "outcome", "video_ids"
    ) == {
        **dict.fromkeys(["A", "Twin"], latest_uploads),
        "Lost": ("p2", "no_response", []),
        "Bare": (None, "no_playlist", []),
        "Quiet": ("p4", "listed", []),
    }
    assert [
        row["artist_name"]
        for row in read_csv(tmp_path / "reports" / "artists_without_uploads")
    ] == ["Bare"]
    assert [row["reason"] for row in read_parquet(tmp_path / "quarantine")] == [
        "http_500"
    ]
