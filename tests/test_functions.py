"""Test column expressions against hand-computed values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from chartlens.functions import parsing, text, urls
from chartlens.functions.measures import gain, min_max, percent, weekly_growth
from chartlens.rules import VIDEO_RULES
from tests.support import day, make_df, reference_track_id, rows_to_dict


def check(spark, build_expr, cases):
    df = make_df(spark, "text string", [(case,) for case in cases])
    assert (
        rows_to_dict(df.withColumn("result", build_expr("text")), "text", "result")
        == cases
    )


def test_match_key_keeps_only_ascii_alphanumerics(spark):
    check(
        spark,
        text.match_key,
        {"It's Me!": "itsme", "A-B 9": "ab9", "별빛": "", "Ｚｏë": "", None: ""},
    )


def test_wide_key_preserves_unicode_letters(spark):
    check(spark, text.wide_key, {"별 빛!": "별빛", "Zoë ²": "zoë", None: ""})


def test_hashed_track_id_ignores_case_and_punctuation(spark):
    expected = reference_track_id("Unit A", "Glow")
    check(
        spark,
        lambda title: text.hashed_track_id(F.lit("UNIT-a"), title),
        {"Glow": expected, "G.L.O.W": expected},
    )


def test_existing_track_ids_are_stable(spark):
    expected = {
        "trk_5eeb53e07d6b": ("ILLIT", "It's Me"),
        "trk_69c5375146af": ("ATEEZ", "BAD"),
        "trk_11accf1e0993": ("BIGBANG", "별"),
    }
    tracks = make_df(spark, "artist string, title string", expected.values())
    assert (
        rows_to_dict(
            tracks.withColumn("id", text.hashed_track_id("artist", "title")),
            "id",
            "artist",
            "title",
        )
        == expected
    )


def test_percent_rounds_half_to_even(spark):
    cases = {(15, 40): 37.5, (1, 16): 6.2, (3, 16): 18.8, (3, 2000): 0.2, (1, 3): 33.3}
    df = make_df(spark, "part int, whole int", cases).withColumn(
        "share", percent(F.col("part"), F.col("whole"))
    )
    assert {row[:2]: row.share for row in df.collect()} == cases


def test_wide_key_distinguishes_non_latin_titles(spark):
    titles = make_df(spark, "artist string, title string", [("A", "별"), ("A", "달")])
    assert (
        titles.select(text.hashed_track_id("artist", "title")).distinct().count() == 1
    )
    assert (
        titles.select(text.hashed_track_id("artist", "title", text.wide_key))
        .distinct()
        .count()
        == 2
    )


def test_title_terms_match_substrings_and_any_whitespace(spark):
    cases = {
        "Olive": True,
        "FANCAM": True,
        "fan　\tcam": True,
        "EP.3": True,
        "Sleep well": False,
        None: False,
    }
    check(
        spark, lambda title: text.matches_any(title, VIDEO_RULES.excluded_terms), cases
    )


def test_empty_term_list_matches_nothing(spark):
    check(spark, lambda title: text.matches_any(title, ()), {"anything": False})


@pytest.mark.parametrize(
    ("spark_type", "cases"),
    [
        (
            "int",
            {
                "007": 7,
                "-4": -4,
                "12.7": None,
                "1,204": None,
                " 5": None,
                "5\n": None,
                "3000000000": None,
            },
        ),
        (
            "bigint",
            {
                "5000000000": 5_000_000_000,
                "9" * 30: None,
                "１２": None,
                "": None,
                None: None,
            },
        ),
        (
            "double",
            {
                "12.5": 12.5,
                "-3": -3.0,
                "1e-05": 0.00001,
                "1,204": None,
                "NaN": None,
                "1d": None,
            },
        ),
        (
            "date",
            {
                "2024-02-29": date(2024, 2, 29),
                "2025-02-29": None,
                "2025-2-3": None,
                "0000-01-01": None,
            },
        ),
        (
            "boolean",
            {
                "1": True,
                "TRUE": True,
                "Yes": True,
                "0": False,
                "no": False,
                "t": False,
                None: False,
            },
        ),
    ],
)
def test_cells_are_parsed_strictly(spark, spark_type, cases):
    check(spark, lambda cell: parsing.parse_as(cell, spark_type), cases)


def test_parses_durations(spark):
    cases = {
        "PT1H2M3S": 3723,
        " PT45S ": 45,
        "PT": 0,
        "P1DT1H": None,
        "PT3S2M": None,
        "PT9999999H": None,
        "": None,
    }
    check(spark, parsing.duration_seconds, cases)


def test_parses_feed_dates(spark):
    check(
        spark,
        parsing.loose_date,
        {"2025.4.5": date(2025, 4, 5), "2025/04/05": date(2025, 4, 5), "4.5": None},
    )
    check(
        spark,
        parsing.date_in_path,
        {"/123456789/20250318/x": date(2025, 3, 18), "20251399": None, "/a/": None},
    )


def test_epoch_dates_are_in_utc(spark):
    cases = {
        "1743811199": date(2025, 4, 4),
        "1743811200": date(2025, 4, 5),
        "-1": date(1969, 12, 31),
    }
    check(
        spark,
        lambda seconds: parsing.epoch_to_utc_date(F.col(seconds).cast("bigint")),
        cases,
    )


def test_larger_artwork_rewrites_url_dimensions(spark):
    check(
        spark,
        urls.larger_artwork,
        {"x-100x100bb.jpg": "x-300x300bb.jpg", "a/100x100.png": "a/300x300.png"},
    )


def test_min_max_returns_zero_for_zero_range_or_null(spark):
    df = make_df(
        spark,
        "id int, value int, low int, high int",
        [(1, 5, 0, 20), (2, 5, 5, 5), (3, None, 0, 20)],
    )
    scaled = df.withColumn(
        "scaled", min_max(F.col("value"), F.col("low"), F.col("high"))
    )
    assert rows_to_dict(scaled, "id", "scaled") == {1: 0.25, 2: 0.0, 3: 0.0}


def test_gains_use_calendar_days_not_row_offsets(spark):
    counts = {1: 100, 2: 110, 8: 150, 10: 170, 15: 250}
    df = make_df(
        spark,
        "id int, snapshot_date date, views int",
        [(1, day(n), views) for n, views in counts.items()],
    )
    result = df.withColumns(
        {"gain": gain("views", 7, "id"), "growth": weekly_growth("views", "id")}
    )
    assert rows_to_dict(result, "views", "gain", "growth") == {
        100: (None, None),
        110: (None, None),
        150: (50, None),
        170: (None, None),
        250: (100, 1.0),
    }
