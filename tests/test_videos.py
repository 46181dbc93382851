"""Tests for video matching and metrics in tracks, song rankings and the dashboard, using hand-calculated values."""

from math import log

from chartlens.plans import audience, masters, report, songs, warehouse
from tests.support import assert_same_rows, csv_file, day, rows_to_dict, write_tables


def video(video_id, views, selection="recent", number=7, **columns):
    base_columns = {
        "snapshot_date": day(number),
        "selection": selection,
        "list_rank": 1,
        "artist_name": "A",
    }
    return {**base_columns, "video_id": video_id, "view_count": views, **columns}


def track(title, **columns):
    return {
        "track_id": title.lower(),
        "artist_name_en": "A",
        "track_name": title,
        **columns,
    }


def test_video_matches_track_by_video_id_then_by_first_title_match(spark, tmp_path):
    tracks = [
        track("Afterglow"),
        track("Glow"),
        track("Run", youtube_video_id="r"),
        track("Old", status="retired"),
    ]
    videos = [
        video("r", None, title="Glow", like_count=2),
        video("g2", 9, title="GLOW (live)"),
        video("g1", 9, title="Gl-ow MV", comment_count=1),
        video("a", 1, title="Afterglow"),
        video("a", 50, title="Afterglow"),
        video("cover", 99, title="Glow", artist_name="a"),
        video("o", 99, title="Old"),
    ]
    assert_same_rows(
        songs.track_daily_counters(
            spark, write_tables(tmp_path, tracks=tracks, video_daily=videos)
        ).collect(),
        [
            (day(7), "run", "r", None, 2, None),
            (day(7), "glow", "g1", 9, None, 1),
            (day(7), "afterglow", "a", 50, None, None),
        ],
    )


def test_video_suggestion_prefers_official_title_over_views_and_applies_selection_penalty(
    spark, tmp_path
):
    videos = [
        video("official", None, "other", title="Glow M/V"),
        video("popular", 10**9, "hot_mv", title="Glow mv"),
        video("fade1", 1_000_005, "top_views", title="Fade"),
        video("fade2", 5, "hot_mv", title="Fade"),
        video("fade3", 2_000_004, title="Fade"),
        video("yesterday", 5, number=6, title="Run MV"),
        video("short", 5, title="Go MV"),
    ]
    data_dir = write_tables(
        tmp_path,
        tracks=[track(title) for title in ("Glow", "Fade", "Run", "Go")],
        video_daily=videos,
    )
    assert rows_to_dict(
        masters.suggest_track_video(spark, data_dir), "track_id", "video_id", "score"
    ) == {
        "glow": ("official", 10**12 - 3_000_001),
        "fade": ("fade2", 4),
        "run": (None, None),
        "go": (None, None),
    }


def test_hot_score_combines_momentum_and_engagement(spark, tmp_path):
    def make_chart_rows(number, *titles, **columns):
        chart_columns = {
            "snapshot_date": day(number),
            "chart_id": "c",
            "artist_name_master": "A",
            **columns,
        }
        return [
            {**chart_columns, "chart_rank": rank, "track_name": title}
            for rank, title in enumerate(titles, start=1)
        ]

    data_dir = write_tables(
        tmp_path,
        tracks=[
            track(title, youtube_video_id=title)
            for title in ("Rise", "Debut", "Fall", "Gone")
        ],
        apple_chart=make_chart_rows(4, "Gone", "Fall", "Rise", country="jp")
        + make_chart_rows(7, "Rise", None, None, None, country="jp"),
        line_chart=make_chart_rows(5, "Debut", is_new=True, rank_variation=3),
        video_daily=[
            video("Rise", 99, like_count=5, comment_count=2),
            video("Fall", 0, like_count=1),
            video("Gone", -1),
        ],
    )
    # Min-max scaling: momentum ranges from -3 (Gone) to 1 + 20 + 3 (Debut), engagement from Gone (min) to Rise (max).
    fall_engagement = log(2) / (log(10) + 0.1 * log(100) - 0.1 * log(2))
    assert_same_rows(
        songs.hot_songs(spark, data_dir, as_of=day(7))
        .drop("as_of", "artist_name_en", "track_name", "agency")
        .collect(),
        [
            (1, "debut", 0.7, 1, 1, 0, 1, 1.0, 0.0),
            (2, "rise", 0.455556, 3, 4, 1, 0, 6 / 27, 1.0),
            (
                3,
                "fall",
                round(0.7 / 27 + 0.3 * fall_engagement, 6),
                -2,
                0,
                2,
                0,
                1 / 27,
                fall_engagement,
            ),
        ],
    )


def test_trending_videos_use_hot_selection_and_most_viewed_use_all_selections(
    spark, tmp_path
):
    videos = [
        video("undated", 2100, "hot_mv"),
        video("future", 700, "hot_mv", published_at=day(20), agency="North"),
        video("hidden", None, "hot_mv", published_at=day(5)),
        video("future", 800, "top_views"),
        video("not hot", 9000),
    ]
    data_dir = write_tables(
        tmp_path,
        video_daily=videos,
        artist_daily=[{"snapshot_date": day(8), "artist_name": "A"}],
    )
    assert_same_rows(
        report.trending_videos(spark, data_dir)
        .drop("title", "artist_name", "selection")
        .collect(),
        [
            (1, "future", "North", 700, 0, 100.0, 700.0),
            (2, "undated", "OTHER", 2100, 14, 100.0, 140.0),
            (3, "hidden", "OTHER", 0, 3, 0.0, 0.0),
        ],
    )
    most_viewed = rows_to_dict(
        report.most_viewed_videos(spark, data_dir),
        "video_rank",
        "video_id",
        "view_count",
    )
    assert most_viewed == {
        1: ("not hot", 9000),
        2: ("undated", 2100),
        3: ("future", 800),
        4: ("hidden", 0),
    }


def test_trending_videos_prefer_recent_over_top_views_without_hot_selection(
    spark, tmp_path
):
    videos = [video("v", 70, published_at=day(7)), video("v", 7000, "top_views")]
    trending_df = report.trending_videos(
        spark, write_tables(tmp_path, video_daily=videos)
    )
    assert rows_to_dict(trending_df, "selection", "hot_score") == {"recent": 10.0}


def test_engagement_rate_is_null_for_zero_view_delta_or_null_counter(spark, tmp_path):
    counts = [(1, 100, 10, 1), (8, 300, 30, None), (15, 300, 35, 2), (29, 1100, 60, 11)]
    rows = [
        video("v", views, number=n, like_count=likes, comment_count=comments)
        for n, views, likes, comments in counts
    ]
    assert_same_rows(
        audience.engagement_rates(
            spark, write_tables(tmp_path, video_daily=rows)
        ).collect(),
        [
            (day(8), "v", 7, 200, 20, None, 0.1, None, None),
            (day(15), "v", 7, 0, 5, None, None, None, None),
            (day(29), "v", 28, 1000, 50, 10, 0.05, 0.01, 0.06),
        ],
    )


def test_latest_song_ranks_normalizes_top_and_hot_rankings_to_one_schema(
    spark, tmp_path
):
    ranking_files = {
        "top_2025-03-03.csv": [
            ("song_rank", "chart_points", "agency", "score"),
            (1, 12, "North", 0.5),
        ],
        "hot_2025-03-03.csv": [
            ("song_rank", "chart_delta", "youtube_views"),
            (1, -3, 8),
            (2, "", "n/a"),
        ],
        "top_2025-03-02.csv": [("song_rank",), (1,)],
    }
    data_dir = write_tables(
        tmp_path,
        landed_files=[
            csv_file("csv_song_ranking", *file) for file in ranking_files.items()
        ],
    )
    assert_same_rows(
        warehouse.latest_song_ranks(spark, data_dir)
        .drop("snapshot_date", "track_id", "artist_name_en", "track_name")
        .collect(),
        [
            ("top", 1, "North", 0.5, 12.0, 0),
            ("hot", 1, "OTHER", 0.0, -3.0, 8),
            ("hot", 2, "OTHER", 0.0, 0.0, 0),
        ],
    )
