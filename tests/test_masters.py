"""Tests for external ID matching and master table merge rules."""

import pytest

from chartlens.errors import InvalidInputError
from chartlens.operators import identity, tracks
from chartlens.plans import masters
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    reference_track_id,
    rows_to_dict,
    read_csv,
    read_parquet,
    write_tables,
)

ROSTER = [
    {
        "artist_name_en": "Glowworm",
        "apple_artist_id": "by_id",
        "source_file": "main.csv",
    },
    {"artist_name_en": "Runner", "source_file": "pool.csv"},
    {"artist_name_en": "A-B", "source_file": "main.csv"},
    {"artist_name_en": "ab", "source_file": "main.csv"},
]


def places(*rows):
    """Build one Apple chart snapshot from (artist ID, local name, credited name, track ID) tuples."""
    columns = (
        "apple_artist_id",
        "artist_name_local",
        "artist_name_master",
        "apple_track_id",
    )
    return [
        {
            "snapshot_date": day(5),
            "chart_id": "c",
            "chart_rank": rank,
            "track_name": "Glow",
            **dict(zip(columns, row)),
        }
        for rank, row in enumerate(rows, start=1)
    ]


def stored(external_id, status, artist_name):
    ids = {"external_artist_id": external_id, "external_track_id": external_id}
    return {
        "platform": "apple",
        **ids,
        "match_status": status,
        "artist_name_en": artist_name,
        "notes": "by hand",
    }


def test_artist_crosswalk_merge_applies_all_matching_rules(spark, tmp_path):
    chart_rows = places(
        ("by_id", "Runner"),
        ("by_name", "RUNNER!", "Glowworm"),
        ("by_credit", "ランナー", "runner"),
        ("unverified", "AB", "A-B"),
        ("ambiguous", "AB"),
        ("unknown", "Nobody"),
        ("non_latin", "별"),
        ("settled", "Runner"),
        ("still_candidate", "Nobody"),
    )
    crosswalk = [
        stored("settled", "confirmed", "Glowworm"),
        stored("still_candidate", "candidate", "Runner"),
        stored("by_name", "confirmed", None),
        stored("not_charted", "unmatched", None),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        artists=ROSTER,
        apple_chart=chart_rows,
        artist_crosswalk=crosswalk,
    )
    merged_df = masters.merge_artist_crosswalk(spark, data_dir, tmp_path)
    assert rows_to_dict(
        merged_df, "external_artist_id", "artist_name_en", "match_status", "notes"
    ) == {
        "by_id": ("Glowworm", "confirmed", "apple_artist_id"),
        "by_name": ("Runner", "confirmed", "exact_name"),
        "by_credit": ("Runner", "confirmed", "chart_artist_name_master"),
        "unverified": ("A-B", "candidate", "chart_artist_name_master_unverified"),
        "ambiguous": (None, "unmatched", "ambiguous"),
        "unknown": (None, "unmatched", "no_master_match"),
        "non_latin": (None, "unmatched", "empty_name"),
        "settled": ("Glowworm", "confirmed", "by hand"),
        "still_candidate": ("Runner", "candidate", "by hand"),
        "not_charted": (None, "unmatched", "by hand"),
    }
    review_queue = {
        row["external_artist_id"]: row
        for row in read_csv(tmp_path / "reports" / "artist_review_queue")
    }
    assert (
        review_queue["settled"]["suggested_artist_name_en"] == "Runner"
        and "not_charted" not in review_queue
    )
    counts = {
        row["match_status"]: row["ids"]
        for row in read_csv(tmp_path / "reports" / "artist_match_counts")
    }
    assert counts == {"confirmed": "4", "candidate": "2", "unmatched": "4"}


def test_tracks_inherit_artist_matches_from_same_run_unless_join_key_is_empty(
    spark, tmp_path
):
    chart_rows = places(
        ("a1", "runner", None, "inherits"),
        ("a2", "별", "Glowworm", "credited"),
        ("a3", "달", None, "empty_key"),
        ("a1", "runner", "Runner", "settled"),
    )
    crosswalk = [stored("settled", "confirmed", "Glowworm")]
    data_dir = write_tables(
        tmp_path, artists=ROSTER, apple_chart=chart_rows, track_crosswalk=crosswalk
    )
    merged_df = masters.merge_track_crosswalk(spark, data_dir)
    assert rows_to_dict(
        merged_df, "external_track_id", "artist_name_en", "match_status"
    ) == {
        "inherits": ("Runner", "confirmed"),
        "credited": ("Glowworm", "confirmed"),
        "empty_key": (None, "unmatched"),
        "settled": ("Glowworm", "confirmed"),
    }


def test_observed_ids_use_latest_non_null_name_by_snapshot_date(spark, tmp_path):
    history = [(1, "Old", 900), (2, "New", 5), (3, None, 6)]
    chart_rows = [
        {**places(("a", name))[0], "snapshot_date": day(n), "row_id": row_id}
        for n, name, row_id in history
    ]
    observed_df = masters.mine_observed_ids(
        spark, write_tables(tmp_path, apple_chart=chart_rows)
    )
    assert rows_to_dict(
        observed_df, "external_id", "observed_artist_name", "first_seen", "last_seen"
    ) == {"a": ("New", day(1), day(3))}


def test_unmatched_excludes_matched_ids(spark):
    ids_df = make_df(
        spark,
        "platform string, external_artist_id string",
        [("apple", "by_id"), ("line", "by_id")],
    )
    ids_df = ids_df.union(
        make_df(
            spark,
            "platform string, id string",
            [("apple", "named"), ("apple", "nameless")],
        )
    )
    crosswalk = [
        stored("named", "candidate", "Runner"),
        stored("nameless", "confirmed", None),
    ]
    unmatched_df = identity.unmatched(
        ids_df,
        make_df(spark, "artist_crosswalk", crosswalk),
        make_df(spark, "artists", ROSTER),
    )
    assert_same_rows(unmatched_df.collect(), [("line", "by_id"), ("apple", "nameless")])


def test_titles_resolve_by_exact_match_substring_or_hashed_id(spark):
    master_rows = [
        {"track_id": "glow", "artist_name_en": "Unit A", "track_name": "Glow"},
        {"track_id": "run", "artist_name_en": "Unit A", "track_name": "Run"},
        {
            "track_id": "retired",
            "artist_name_en": "Unit A",
            "track_name": "Fade",
            "status": "retired",
        },
    ]
    names = ["GLOW!", "Glow (Remix)", "Run (Remix)", "Fade"]
    titles_df = make_df(
        spark,
        "artist_name_master string, track_name string",
        [("unit-a", name) for name in names],
    )
    resolved_df = tracks.resolve_titles(
        titles_df, make_df(spark, "tracks", master_rows)
    )
    assert rows_to_dict(resolved_df, "track_name", "track_id", "method") == {
        "GLOW!": ("glow", "exact"),
        "Glow (Remix)": ("glow", "contains"),
        "Run (Remix)": (reference_track_id("Unit A", "Run (Remix)"), "hashed"),
        "Fade": (reference_track_id("Unit A", "Fade"), "hashed"),
    }


@pytest.mark.parametrize(
    "job", [masters.merge_artist_crosswalk, masters.merge_track_crosswalk]
)
def test_crosswalk_merge_is_idempotent(spark, awkward_dir, tmp_path, job):
    assert_same_rows(
        job(spark, awkward_dir, tmp_path).collect(),
        job(spark, awkward_dir, tmp_path).collect(),
    )


@pytest.mark.parametrize(
    ("job", "report"),
    [
        (masters.enrich_artist_images, "artist_images"),
        (masters.enrich_track_artwork, "track_artwork"),
    ],
)
def test_master_enrichment_is_idempotent(spark, awkward_dir, tmp_path, job, report):
    changed_count = job(spark, awkward_dir, tmp_path).filter("changed").count()
    assert (
        int(read_csv(tmp_path / "reports" / report)[0]["changed"]) == changed_count > 0
    )
    assert any(row["agency"] for row in read_parquet(tmp_path / "state"))
    assert job(spark, awkward_dir, tmp_path).filter("changed").isEmpty()


def test_track_master_merge_handles_initial_load(spark, tmp_path):
    crosswalk = [
        {**stored(external_id, "confirmed", "Runner"), "track_name": title}
        for external_id, title in ("1a", "2A")
    ]
    data_dir = write_tables(tmp_path / "data", track_crosswalk=crosswalk)
    master_df = masters.merge_track_master(spark, data_dir, tmp_path)
    assert rows_to_dict(
        master_df, "track_id", "track_name", "status", "selection_reason"
    ) == {reference_track_id("Runner", "a"): ("A", "active", ["chart:apple"])}
    coverage = {
        row["label"]: row["total"]
        for row in read_csv(tmp_path / "reports" / "track_coverage")
    }
    assert coverage == {
        "all": "1",
        "with_video": "0",
        "with_artwork": "0",
        "apple": "1",
    }


def test_merge_preserves_manual_confirmation(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", artists=ROSTER, apple_chart=places(("a", "ランナー"))
    )
    merged_df = masters.merge_artist_crosswalk(spark, data_dir, tmp_path)
    assert rows_to_dict(merged_df, "external_artist_id", "match_status") == {
        "a": "unmatched"
    }

    def apply_manual_edit(dir_name, *rows):
        edited_path = f"{write_tables(tmp_path / dir_name, artist_crosswalk=rows)}/artist_crosswalk.parquet"
        masters.adopt_edited_master(
            spark, data_dir, tmp_path, "artist_crosswalk", edited_path
        )

    apply_manual_edit("edit", stored("a", "confirmed", "Runner"))
    with pytest.raises(InvalidInputError, match="repeated"):
        apply_manual_edit(
            "faulty_edit",
            stored("a", "confirmed", "Glowworm"),
            stored("a", "confirmed", "ab"),
        )
    merged_df = masters.merge_artist_crosswalk(spark, data_dir, tmp_path)
    assert rows_to_dict(merged_df, "external_artist_id", "artist_name_en") == {
        "a": "Runner"
    }
