"""Tests for master table images, logos, list columns and data quality checks against hand-computed values."""

from chartlens.plans import audit, masters
from tests.support import (
    assert_same_rows,
    day,
    reference_track_id,
    rows_to_dict,
    response,
    write_tables,
)


def place(rank, name="A", number=2, **columns):
    return {
        "snapshot_date": day(number),
        "chart_id": "c",
        "chart_rank": rank,
        "artist_name_master": name,
        **columns,
    }


def test_artist_image_prefers_chart_then_stored_then_channel(spark, tmp_path):
    chart_rows = [
        place(2, artist_image_url="last"),
        place(1, artist_image_url="first"),
        place(3),
    ]
    data_dir = write_tables(
        tmp_path,
        artists=[
            {"artist_name_en": name, "image_url": url}
            for name, url in zip("ABCD", ("old", "kept", None, None))
        ],
        line_chart=[*chart_rows, place(1, "D", number=1, artist_image_url="yesterday")],
        artist_daily=[
            {
                "snapshot_date": day(1),
                "artist_name": name,
                "youtube_channel_thumbnail": "still",
            }
            for name in "ABC"
        ],
    )
    assert_same_rows(
        masters.enrich_artist_images(spark, data_dir).collect(),
        [
            (1, "A", "last", "chart", True),
            (2, "B", "kept", "stored", False),
            (3, "C", "still", "channel", True),
            (4, "D", None, None, False),
        ],
    )


def test_apple_artwork_prefers_last_jp_row_then_first_row_and_is_resized(
    spark, tmp_path
):
    covers = [
        ("jp", "GLOW", "early"),
        ("jp", "Glow!", "x/100x100bb.jpg"),
        ("kr", "Glow", "korean"),
    ]
    covers += [("us", "Fade", "american"), ("kr", "Fade", "korean")]
    stored_urls = {"Glow": "old", "Fade": "korean", "Run": "kept", "Stay": None}
    data_dir = write_tables(
        tmp_path,
        tracks=[
            {
                "track_id": name,
                "artist_name_en": "a",
                "track_name": name,
                "artwork_url": stored_urls[name],
            }
            for name in stored_urls
        ],
        apple_chart=[
            place(rank, country=country, track_name=name, artwork_url=url)
            for rank, (country, name, url) in enumerate(covers)
        ],
        line_chart=[
            place(rank, track_name=name, album_image_url="album")
            for rank, name in enumerate(stored_urls)
        ],
    )
    assert rows_to_dict(
        masters.enrich_track_artwork(spark, data_dir),
        "track_id",
        "artwork_url",
        "artwork_source",
        "changed",
    ) == {
        "Glow": ("x/300x300bb.jpg", "apple", True),
        "Fade": ("korean", "apple", False),
        "Run": ("kept", "stored", False),
        "Stay": ("album", "line", True),
    }


def test_logo_enrichment_fills_only_missing_logos_and_returns_all_agencies(
    spark, tmp_path
):
    agencies = [
        {"agency": name, "wikipedia_title": name, "logo_url": url}
        for name, url in (("Has", "own"), ("Lacks", None))
    ]
    responses = [
        response("logo_summary", name, {"thumbnail": {"source": "found"}})
        for name in ("Has", "Lacks")
    ]
    responses.append(response("logo_summary", "Lacks", "<html>", http_status=500))
    data_dir = write_tables(
        tmp_path,
        agencies=agencies,
        artists=[{"artist_name_en": "A", "agency": "New"}],
        landed_files=responses,
    )
    assert rows_to_dict(
        masters.enrich_agency_logos(spark, data_dir),
        "agency",
        "logo_url",
        "logo_source",
        "notes",
        "filled",
    ) == {
        "Has": ("own", None, None, False),
        "Lacks": ("found", "wikipedia_summary", "Lacks", True),
        "New": (None, None, None, False),
        "OTHER": (None, None, None, False),
    }


def test_merged_lists_put_chart_reasons_first_and_deduplicate_youtube(spark, tmp_path):
    reasons_by_title = {
        "Glow": ["pick", "", "chart:line", None],
        "Fade": ["youtube_top10"],
    }
    tracks = [
        {
            "track_id": reference_track_id("A", title),
            "track_name": title,
            "youtube_video_id": "v",
        }
        | {"platforms": ["zine"], "selection_reason": reasons}
        for title, reasons in reasons_by_title.items()
    ]
    crosswalk = [
        {
            "platform": platform,
            "external_track_id": title,
            "artist_name_en": "A",
            "track_name": title,
        }
        | {"match_status": "confirmed"}
        for title in reasons_by_title
        for platform in ("line", "apple")
    ]
    merged_df = masters.merge_track_master(
        spark, write_tables(tmp_path, tracks=tracks, track_crosswalk=crosswalk)
    )
    assert rows_to_dict(merged_df, "track_name", "platforms", "selection_reason") == {
        "Glow": (
            ["apple", "line", "zine", "youtube"],
            ["chart:apple", "chart:line", "pick", "youtube"],
        ),
        "Fade": (
            ["apple", "line", "zine"],
            ["chart:apple", "chart:line", "youtube_top10"],
        ),
    }


def test_audit_reports_duplicate_ids_and_orphaned_references_but_ignores_blanks(
    spark, tmp_path
):
    artists = [
        ("A-1", "North", "ch"),
        ("a1", "Nowhere", "ch"),
        ("별", None, None),
        ("달", None, None),
    ]
    orphaned_mapping = {"platform": "line", "artist_name_en": "Gone"}
    data_dir = write_tables(
        tmp_path,
        agencies=[{"agency": "North"}],
        artists=[
            dict(zip(("artist_name_en", "agency", "youtube_channel_id"), artist))
            for artist in artists
        ],
        tracks=[
            {"track_id": name, "artist_name_en": name, "youtube_video_id": "v"}
            for name in ("a1", "Gone")
        ],
        artist_crosswalk=[
            {**orphaned_mapping, "external_artist_id": status, "match_status": status}
            for status in ("candidate", "unmatched")
        ],
    )
    assert_same_rows(
        audit.master_data_problems(spark, data_dir).collect(),
        [
            *(("shared_channel", name, "ch") for name in ("A-1", "a1")),
            *(("ambiguous_name", name, "a1") for name in ("A-1", "a1")),
            *(("shared_video", track_id, "v") for track_id in ("a1", "Gone")),
            ("unknown_agency", "a1", "Nowhere"),
            ("track_of_unknown_artist", "Gone", "Gone"),
            ("id_of_unknown_artist", "line:candidate", "Gone"),
        ],
    )
