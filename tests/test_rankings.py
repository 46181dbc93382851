"""Tests for song rankings, the artist index and the report."""

import json
from dataclasses import replace

import pytest

from chartlens.operators import artist_index as index
from chartlens.plans import artist_index, charts, report, songs
from chartlens.rules import SCORING_RULES, IndexRules
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    reference_track_id,
    rows_to_dict,
    read_csv,
    run_sql,
    write_tables,
)


def place(title, rank, number=7, **columns):
    track_fields = {"artist_name_master": "A", "track_name": title}
    return {
        "snapshot_date": day(number),
        "chart_id": "c",
        "country": "jp",
        "chart_rank": rank,
        **track_fields,
        **columns,
    }


def track(title, **columns):
    return {
        "track_id": reference_track_id("A", title),
        "artist_name_en": "A",
        "track_name": title,
        "agency": "North",
        **columns,
    }


def test_points_use_full_chart_size_with_minimum_of_one(spark, tmp_path):
    chart_rows = [
        place("a", 1),
        place("b", 2, artist_name_master=None),
        place("c", 9),
        place("d", None),
    ]
    entries_df = charts.unified_chart_entries(
        spark, write_tables(tmp_path, line_chart=chart_rows)
    )
    assert rows_to_dict(entries_df, "track_name", "points") == {
        "a": 4,
        "b": 3,
        "c": 1,
        "d": None,
    }


@pytest.mark.parametrize(
    ("uncharted", "lowest_score"), [([], 0.0), ([track("Silent")], 0.5)]
)
def test_uncharted_active_track_sets_normalization_minimum(
    spark, tmp_path, uncharted, lowest_score
):
    master_rows = [track("Glow"), track("Fade"), *uncharted]
    data_dir = write_tables(
        tmp_path, apple_chart=[place("Glow", 1), place("Fade", 2)], tracks=master_rows
    )
    scores = rows_to_dict(
        songs.top_songs(spark, data_dir), "track_name", "score", "youtube_norm"
    )
    assert scores == {"Glow": (1.0, None), "Fade": (lowest_score, None)}


def test_top_songs_output_is_sorted_and_includes_images(spark, tmp_path):
    video = {
        "snapshot_date": day(6),
        "video_id": "v",
        "selection": "recent",
        "artist_name": "A",
        "view_count": 50,
    }
    data_dir = write_tables(
        tmp_path / "data",
        apple_chart=[place("Glow", 1), place("Fade", 2), place("Unlisted", 3)],
        tracks=[
            track("Glow", youtube_video_id="v", artwork_url="cover"),
            track("Fade"),
        ],
        video_daily=[
            {**video, "thumbnail_url": "still"},
            {**video, "snapshot_date": day(8), "thumbnail_url": "late"},
        ],
        artists=[{"artist_name_en": "A", "image_url": "portrait"}],
        agencies=[{"agency": "North", "logo_url": "logo"}],
    )
    songs.top_songs(
        spark, data_dir, tmp_path, rules=replace(SCORING_RULES, song_list_size=2)
    )
    first, second = read_csv(tmp_path / "top_songs")
    assert (first["score"], second["score"], first["platforms"]) == (
        "0.7",
        "0.35",
        "apple_jp",
    )
    image_urls = [
        first[column]
        for column in (
            "artwork_url",
            "artist_image_url",
            "agency_logo_url",
            "thumbnail_url",
        )
    ]
    assert image_urls == ["cover", "portrait", "logo", "still"]


def test_backfill_output_matches_daily_runs(spark, tmp_path):
    video = {"video_id": "v", "selection": "recent", "artist_name": "A"}
    data_dir = write_tables(
        tmp_path / "data",
        apple_chart=[place("Glow", 1, day_number) for day_number in (1, 3)],
        tracks=[track("Glow", youtube_video_id="v")],
        video_daily=[
            {
                **video,
                "snapshot_date": day(day_number),
                "thumbnail_url": f"still {day_number}",
            }
            for day_number in (1, 2)
        ],
    )
    songs.top_songs(spark, data_dir, tmp_path / "backfill")
    for day_number in (1, 3):
        songs.top_songs(spark, data_dir, tmp_path / "daily", day(day_number))
    backfill_rows = read_csv(tmp_path / "backfill")
    assert backfill_rows == read_csv(tmp_path / "daily")
    assert [row["thumbnail_url"] for row in backfill_rows] == ["still 1", "still 2"]


def test_breakout_signals_include_bonus_and_weekly_charts(spark, tmp_path):
    rank_changes = [(5, 40, True), (6, 30, True), (7, -5, False), (4, 99, True)]
    data_dir = write_tables(
        tmp_path,
        line_chart=[
            place("Glow", 1, n, rank_variation=delta, is_new=is_new)
            for n, delta, is_new in rank_changes
        ],
        weekly_chart=[
            place("Fade", 1, day_number) for day_number in (-40, -30, -20, 8)
        ],
    )
    signals_df = songs.track_breakout_signals(spark, data_dir, as_of=day(7))
    assert rows_to_dict(
        signals_df, "track_id", "chart_recent", "chart_prev", "chart_delta", "bonus"
    ) == {
        reference_track_id("A", "Glow"): (3, 1, 2, 90),
        reference_track_id("A", "Fade"): (2, 2, 0, 0),
    }


@pytest.mark.parametrize("job", [songs.top_songs, songs.hot_songs])
def test_single_day_ranking_matches_backfill(spark, awkward_dir, job):
    expected = [row for row in run_sql(job.__name__, awkward_dir) if row[0] == day(31)]
    assert expected
    assert_same_rows(job(spark, awkward_dir, as_of=day(31)).collect(), expected)


@pytest.mark.parametrize(
    ("last_member", "entered", "dropped"),
    [(17, [], []), (18, ["rank 01"], ["rank 18"]), (99, ["rank 01"], ["rank 99"])],
)
def test_top_ranked_candidate_enters_index_only_when_member_drops_out(
    spark, last_member, entered, dropped
):
    current_ranks = [(day(9), f"rank {rank:02d}", rank) for rank in range(1, 21)]
    previous_members = [
        (day(1), f"rank {rank:02d}") for rank in [*range(2, 16), last_member]
    ]
    member_lists_df = index.build_member_lists(
        make_df(spark, "as_of date, artist_name string, pool_rank int", current_ranks),
        make_df(spark, "as_of date, artist_name string", previous_members),
    )
    assert rows_to_dict(
        index.compute_membership_changes(member_lists_df),
        "previous_as_of",
        "entered",
        "dropped",
    ) == {day(1): (entered, dropped)}


def test_pool_without_subscribers_ranks_by_chart_points_and_breaks_ties_by_code_point(
    spark,
):
    points = {"First": 443, "Second": 211, "Third": 127, "Upper": 0, "lower": 0}
    schema = "as_of date, artist_name string, chart_points bigint, platforms_hit int"
    momentum_df = make_df(
        spark, schema, [(day(1), name, total, 0) for name, total in points.items()]
    )
    ranked_rows = (
        index.rank_pool(
            index.compute_pool_scores(momentum_df, make_df(spark, "artist_daily"))
        )
        .orderBy("pool_rank")
        .collect()
    )
    assert [row.artist_name for row in ranked_rows] == list(points)
    assert [round(row.score, 6) for row in ranked_rows] == [
        1.0,
        0.476298,
        0.286682,
        0.0,
        0.0,
    ]


def test_index_rules_reject_size_greater_than_stay_rank():
    with pytest.raises(ValueError, match="stay_rank"):
        IndexRules(size=15, stay_rank=10)


def test_index_rebalance_resumes_from_latest_prior_membership(
    spark, awkward_dir, tmp_path
):
    backfill_rows = run_sql("index_rebalance", awkward_dir)
    for as_of in (day(1), day(2), day(3), day(2)):
        members_df = artist_index.index_rebalance(spark, awkward_dir, tmp_path, as_of)
        assert_same_rows(
            members_df.collect(), [row for row in backfill_rows if row[0] == as_of]
        )
    assert [row["index_rank"] for row in read_csv(tmp_path / "index_members")] == [
        str(n) for n in range(1, 16)
    ] * 3
    first_entry = read_csv(tmp_path / "index_changelog")[0]
    assert (
        first_entry["summary"].startswith("entered: ")
        and int(first_entry["pool_size"]) > 17
    )


def test_rollup_filters_by_artist_status(spark, tmp_path):
    roster = [
        {"artist_name_en": status, "status": status}
        for status in ("active", "disbanded")
    ]
    snapshots = [
        {"snapshot_date": day(1), "agency": "North", "artist_name": row["status"]}
        for row in roster
    ]
    data_dir = write_tables(tmp_path, artists=roster, artist_daily=snapshots)
    rollup_df = artist_index.agency_label_rollup(spark, data_dir, statuses=["active"])
    assert rows_to_dict(rollup_df, "grain", "artists") == {
        "label": 1,
        "agency": 1,
        "total": 1,
    }


def test_report_is_single_document_with_metadata_and_six_sections(
    spark, awkward_dir, tmp_path
):
    report.report_document(spark, awkward_dir, tmp_path)
    document = json.loads((tmp_path / "report.json").read_text(encoding="utf-8"))
    meta = document.pop("meta")
    assert list(document) == [
        "agencies",
        "artists",
        "top_songs",
        "hot_songs",
        "youtube_hot",
        "youtube_videos",
    ]
    assert meta["report_date"] == meta["source_dates"]["artists"] and meta[
        "generated_at"
    ].endswith("Z")
    assert meta["agencies"] == [entry["agency"] for entry in document["agencies"]]
    assert "hot music videos" in meta["hot_video_method"]
    assert document["top_songs"][0].keys() == document["hot_songs"][0].keys()
    for entries in document.values():
        assert [entry["list_position"] for entry in entries] == list(
            range(1, len(entries) + 1)
        )
        assert len({tuple(entry) for entry in entries}) == 1
