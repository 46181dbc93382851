"""Test the machine learning jobs on held-out data."""

import math
import random
from datetime import timedelta
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from chartlens.learning import cross_script, overlaps, transliteration
from chartlens.learning.cross_script import normalize_match_key
from chartlens.learning.edit_costs import Alignments, EditCosts, learn_edit_costs
from chartlens.plans import learning
from tests.support import (
    day,
    make_df,
    rows_to_dict,
    read_csv,
    get_sample_data_dir,
    run_sql,
    write_tables,
)


def read_sample_rows(table):
    return pq.read_table(
        Path(get_sample_data_dir("sf0.01")) / f"{table}.parquet"
    ).to_pylist()


def get_latest_by_key(rows, *key_cols):
    return {
        tuple(row[name] for name in key_cols): row
        for row in sorted(rows, key=lambda row: row["row_id"])
    }


def test_forecast_beats_naive_baseline_without_data_leakage(spark, tmp_path):
    rows = read_sample_rows("video_daily")
    week = timedelta(days=7)
    cutoff = max(row["snapshot_date"] for row in rows) - week
    forecasts = learning.forecast_weekly_views(
        spark, get_sample_data_dir("sf0.01"), tmp_path
    )

    counts = {
        key: row["view_count"]
        for key, row in get_latest_by_key(rows, "snapshot_date", "video_id").items()
    }

    def get_weekly_gain(video, start):
        before = counts.get((start, video))
        after = counts.get((start + week, video))
        return None if before is None or after is None else after - before

    videos = [
        video
        for (snapshot_date, video), count in counts.items()
        if snapshot_date == cutoff and count is not None
    ]
    gains = {
        video: (get_weekly_gain(video, cutoff - week), get_weekly_gain(video, cutoff))
        for video in videos
    }
    assert rows_to_dict(forecasts, "video_id", "previous_gain", "actual_gain") == gains

    predicted = rows_to_dict(forecasts, "video_id", "predicted_gain")
    assert all(0 <= value < np.inf for value in predicted.values())
    valid_gains = {
        video: pair
        for video, pair in gains.items()
        if None not in pair and min(pair) >= 0
    }
    log_gains = np.log1p(
        [(*pair, predicted[video]) for video, pair in valid_gains.items()]
    )
    naive_error, model_error = (
        np.abs(log_gains[:, column] - log_gains[:, 1]).mean() for column in (0, 2)
    )
    assert model_error < 0.8 * naive_error
    [report] = read_csv(tmp_path / "reports" / "view_forecast_quality")
    assert float(report["model_error"]) == pytest.approx(model_error)
    assert PipelineModel.load(str(tmp_path / "models" / "view_forecast")).stages

    perturbed_rows = [
        {**row, "view_count": 1} if row["snapshot_date"] > cutoff else row
        for row in rows
    ]
    rerun = learning.forecast_weekly_views(
        spark, write_tables(tmp_path / "data", video_daily=perturbed_rows)
    )
    assert rows_to_dict(rerun, "video_id", "predicted_gain") == pytest.approx(predicted)


def test_survival_model_has_high_auc_and_is_calibrated_without_data_leakage(
    spark, tmp_path
):
    rows = read_sample_rows("apple_chart")
    last_date = max(row["snapshot_date"] for row in rows)
    cutoff = last_date - timedelta(days=7)
    result = learning.predict_chart_survival(
        spark, get_sample_data_dir("sf0.01"), tmp_path
    )
    predictions = {row[:2]: row for row in result.collect()}

    def get_chart_entries(snapshot_date):
        current = get_latest_by_key(
            rows, "snapshot_date", "chart_id", "chart_rank"
        ).values()
        return {
            (row["chart_id"], row["apple_track_id"])
            for row in current
            if row["snapshot_date"] == snapshot_date
        }

    last_entries = get_chart_entries(last_date)
    outcomes = {
        key: key in last_entries if key[0] in dict(last_entries) else None
        for key in get_chart_entries(cutoff)
        if key[1]
    }
    assert {key: row.survived for key, row in predictions.items()} == outcomes

    pos_probs, neg_probs = (
        [row.probability for row in predictions.values() if row.survived is label]
        for label in (True, False)
    )
    auc = np.greater.outer(pos_probs, neg_probs).mean()
    assert auc > 0.8
    assert np.mean(pos_probs + neg_probs) == pytest.approx(
        len(pos_probs) / len(pos_probs + neg_probs), abs=0.05
    )
    [report] = read_csv(tmp_path / "reports" / "chart_survival_quality")
    assert float(report["area_under_roc"]) == pytest.approx(auc, abs=0.01)

    perturbed_rows = [
        {**row, "apple_track_id": "gone"} if row["snapshot_date"] > cutoff else row
        for row in rows
    ]
    rerun = learning.predict_chart_survival(
        spark, write_tables(tmp_path / "data", apple_chart=perturbed_rows)
    )
    expected = {key: row.probability for key, row in predictions.items()}
    assert {row[:2]: row.probability for row in rerun.collect()} == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "days", [(1, 8), (1, 8, 15)], ids=["nothing to learn from", "one example"]
)
def test_short_history_yields_valid_predictions(spark, tmp_path, days):
    data_dir = write_tables(
        tmp_path,
        video_daily=[
            {"snapshot_date": day(n), "video_id": "v", "view_count": 100 * n}
            for n in days
        ],
        apple_chart=[
            {
                "snapshot_date": day(n),
                "chart_id": "c",
                "chart_rank": 1,
                "apple_track_id": "t",
            }
            for n in days
        ],
    )
    assert (
        0
        <= learning.forecast_weekly_views(spark, data_dir).first().predicted_gain
        < 1e6
    )
    assert (
        0 <= learning.predict_chart_survival(spark, data_dir).first().probability <= 1
    )


def test_segments_are_compact_and_ordered_by_artist_size(spark, tmp_path):
    rows = learning.artist_segments(
        spark, get_sample_data_dir("sf0.01"), tmp_path
    ).collect()
    features = np.array([row[1:4] for row in rows])
    segments = np.array([row.segment for row in rows])
    assert features.mean(axis=0) == pytest.approx(0, abs=1e-9) and features.std(
        axis=0
    ) == pytest.approx(1)

    centroids = np.array([features[segments == i].mean(axis=0) for i in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 0]) > 0).all()
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    assert distances[np.arange(len(rows)), segments].sum() <= 0.5 * (features**2).sum()
    assert sum(
        int(row["artists"])
        for row in read_csv(tmp_path / "reports" / "artist_segments")
    ) == len(rows)


@pytest.mark.parametrize(
    ("subscribers", "expected"),
    [([3], [0]), ([3, 3], [0, 0]), ([9, 3, 9, 5], [2, 0, 2, 1])],
)
def test_fewer_distinct_artists_than_segments(spark, tmp_path, subscribers, expected):
    base_row = {
        "snapshot_date": day(1),
        "youtube_total_views": 10,
        "youtube_video_count": 7,
    }
    snapshots = [
        {**base_row, "artist_name": str(i), "youtube_subscribers": count}
        for i, count in enumerate([*subscribers, None])
    ]
    segments = learning.artist_segments(
        spark, write_tables(tmp_path, artist_daily=snapshots)
    )
    assert [row.segment for row in sorted(segments.collect())] == expected


def test_match_key_normalizes_character_width_and_kana(spark):
    cases = {"Ｇｌｏｗ ９！": "glow9", "ぐろう": "グロウ", "별 빛": "별빛"}
    assert (
        rows_to_dict(
            make_df(spark, "name string", zip(cases)).withColumn(
                "key", normalize_match_key("name")
            ),
            "name",
            "key",
        )
        == cases
    )


def test_cross_script_proposals_recover_held_out_matches(spark, tmp_path):
    names = (
        "artists",
        "artist_crosswalk",
        "track_crosswalk",
        "apple_chart",
        "line_chart",
        "weekly_chart",
    )
    tables = {name: read_sample_rows(name) for name in names}
    roster = {
        row[1] for row in run_sql("current_artists", get_sample_data_dir("sf0.01"))
    }
    held_out = {}
    for row in tables["artist_crosswalk"]:
        is_non_latin = any(char >= "ぁ" for char in row["observed_name"] or "")
        if (
            row["match_status"] == "confirmed"
            and row["artist_name_en"] in roster
            and is_non_latin
        ):
            held_out[row["platform"], row["external_artist_id"]] = row["artist_name_en"]
            row.update(match_status="unmatched", artist_name_en=None)

    proposals = learning.learn_cross_script_matches(
        spark, write_tables(tmp_path / "data", **tables), tmp_path
    )
    is_correct = [
        held_out[row[:2]] == row.artist_name_en
        for row in proposals.collect()
        if row[:2] in held_out
    ]
    assert sum(is_correct) >= 0.75 * len(held_out) > 20
    assert np.mean(is_correct) >= 0.9
    assert read_csv(tmp_path / "reports" / "cross_script_matches_quality")


def make_confirmed_crosswalk(titles_by_artist):
    """Build track crosswalk rows with a confirmed Apple match for each artist and title."""
    credits = [
        (artist, title)
        for artist, titles in titles_by_artist.items()
        for title in titles
    ]
    return [
        {
            "platform": "apple",
            "external_track_id": str(n),
            "artist_name_en": artist,
            "track_name": title,
        }
        | {"match_status": "confirmed"}
        for n, (artist, title) in enumerate(credits)
    ]


@pytest.mark.parametrize("namesakes", [1, 20], ids=["rare titles", "common titles"])
def test_full_title_overlap_outranks_single_title_matches(spark, tmp_path, namesakes):
    titles = ["Glow", "Fade", "Run"]
    titles_by_artist = {
        f"A {title} {i}": [title] for title in titles for i in range(namesakes)
    } | {"Zed": titles}
    unmatched = {
        "platform": "line",
        "external_artist_id": "9",
        "match_status": "unmatched",
        "observed_name": "ゼッド",
    }
    data_dir = write_tables(
        tmp_path,
        artists=[{"artist_name_en": name} for name in titles_by_artist],
        artist_crosswalk=[unmatched],
        track_crosswalk=make_confirmed_crosswalk(titles_by_artist),
        line_chart=[{"line_artist_id": "9", "track_name": title} for title in titles],
    )
    proposals = learning.learn_cross_script_matches(
        spark, data_dir, min_probability=0.5 if namesakes == 1 else 0.1
    )
    assert rows_to_dict(
        proposals, "external_artist_id", "artist_name_en", "shared_titles"
    ) == {"9": ("Zed", 3)}


def test_recall_counts_held_out_ids_that_have_no_candidate(spark, tmp_path):
    confirmed = {
        "platform": "line",
        "match_status": "confirmed",
        "observed_name": "ほし",
    }
    crosswalk = [
        {**confirmed, "external_artist_id": str(n), "artist_name_en": f"Act {n}"}
        for n in range(40)
    ]
    learning.learn_cross_script_matches(
        spark, write_tables(tmp_path / "data", artist_crosswalk=crosswalk), tmp_path
    )
    [report] = read_csv(tmp_path / "reports" / "cross_script_matches_quality")
    assert int(report["ids"]) > 0 and report["recall"] == "0.0"


def test_matches_transliterated_names_and_skips_unknown_artists(spark, tmp_path):
    # These artists and spellings are synthetic; the model is trained on the sample's confirmed spellings.
    cases = {
        "モンタリズ・ケム（公式）": "Montaliz Kem",
        "몬타리즈 켐": "Montaliz Kem",
        "そるみかん": "SOL-mikan",
        "ヌヌヌガガガ": None,
    }
    unmatched = [
        {
            "platform": "own",
            "external_artist_id": name,
            "observed_name": name,
            "match_status": "unmatched",
        }
        for name in cases
    ]
    roster = read_sample_rows("artists") + [
        {"artist_name_en": name} for name in ("Montaliz Kem", "SOL-mikan")
    ]
    data_dir = write_tables(
        tmp_path / "data",
        artists=roster,
        artist_spellings=read_sample_rows("artist_spellings") + unmatched,
    )
    proposals = learning.match_transliterated_names(spark, data_dir, tmp_path).filter(
        "platform = 'own'"
    )
    assert rows_to_dict(proposals, "observed_name", "artist_name_en") == {
        name: artist for name, artist in cases.items() if artist
    }
    reports = read_csv(tmp_path / "reports" / "transliteration_quality")
    assert len(reports) == 2 and all(
        float(row["precision"]) >= 0.95 and float(row["recall"]) >= 0.9
        for row in reports
    )


def test_edit_costs_learn_synthetic_script_and_tolerate_common_substitutions(spark):
    rng = random.Random(1)
    script = {"α": "ka", "β": "mi", "γ": "n", "δ": "sto", "ε": "", "ζ": "re"}
    spellings = [rng.choices(list(script), k=5) for _ in range(150)]
    pairs = [
        (units, "".join(map(script.get, units)).replace("r", rng.choice("rl")))
        for units in spellings
    ]
    costs, _ = learn_edit_costs(
        make_df(
            spark, "units array<string>, letters string", [*pairs, (["α"], "mistaken")]
        )
    )
    names = ["kamisto", "rekamisto", "lekamisto", "pekamisto", "unrelated"]
    test_df = make_df(
        spark,
        "units array<string>, letters string",
        [(list("ζαεβδ"), name) for name in names],
    )
    odds = rows_to_dict(
        test_df.withColumn("odds", costs.log_odds("units", "letters")),
        "letters",
        "odds",
    )
    assert test_df.select(costs.usual_reading("units")).first()[0][1:] == "ekamisto"
    assert odds["rekamisto"] == pytest.approx(odds["lekamisto"], abs=0.5)
    assert (
        odds["lekamisto"] > max(odds["pekamisto"], odds["kamisto"]) + 5
        and odds["unrelated"] < 0
    )


@pytest.mark.parametrize("min_shared", [0, 0.35, 1])
def test_trigram_index_finds_all_names_meeting_overlap_threshold(spark, min_shared):
    rng = random.Random(2)
    grams = {
        str(i): rng.sample("abcdefghijklmnop", rng.randint(1, 9)) for i in range(60)
    }
    probes = make_df(
        spark, "external_artist_id string, grams array<string>", grams.items()
    )
    probes = probes.selectExpr("*", "'line' AS platform")
    names = make_df(
        spark, "artist_name_en string, name_grams array<string>", grams.items()
    )
    actual = {
        row[1:]
        for row in transliteration._find_phonetic_candidates(
            probes, names, min_shared
        ).collect()
    }
    overlap_counts = {
        (left, right): len({*grams[left]} & {*grams[right]})
        for left in grams
        for right in grams
    }
    assert actual == {
        pair
        for pair, count in overlap_counts.items()
        if count >= max(1, min_shared * len(grams[pair[0]]))
    }


# Transliteration counts for a synthetic script.
READINGS = {
    ("α", "ka"): 9.0,
    ("α", "k"): 2.0,
    ("β", "mik"): 5.0,
    ("β", ""): 1.0,
    ("γ", "a"): 7.0,
}


def brute_force_alignment_odds(costs, units, letters):
    """Compute a pair's odds by recursively summing over all alignments."""

    @cache
    def get_suffix_odds(unit_idx, letter_idx):
        odds = float((unit_idx, letter_idx) == (len(units), len(letters)))
        for size in range(min(3, len(letters) - letter_idx) + 1):
            if size:
                odds += costs.gap_odds()[size - 1] * get_suffix_odds(
                    unit_idx, letter_idx + size
                )
            if unit_idx < len(units):
                count = READINGS.get(
                    (units[unit_idx], letters[letter_idx : letter_idx + size]), 0.0
                )
                odds += costs.odds(units[unit_idx], size, count) * get_suffix_odds(
                    unit_idx + 1, letter_idx + size
                )
        return odds

    return get_suffix_odds(0, 0)


def test_batched_alignment_of_variable_length_pairs_matches_brute_force():
    rng = random.Random(4)
    costs = EditCosts(READINGS, 4.0)
    spellings = [rng.choices("αβγδ", k=i % 7) for i in range(20)]
    names = ["".join(rng.choices(["ka", "mik", "a", "i"], k=i % 6)) for i in range(20)]
    spelling_idx, name_idx = np.divmod(np.arange(400), 20)
    expected = [
        math.log(brute_force_alignment_odds(costs, spellings[i], names[j]))
        for i, j in zip(spelling_idx, name_idx)
    ]
    assert Alignments(costs, pa.array(spellings), pa.array(names)).log_odds(
        spelling_idx, name_idx
    ) == pytest.approx(expected)
    assert (
        Alignments(costs, pa.array([["β"]]), pa.array([""])).log_odds(
            spelling_idx[:1], name_idx[:1]
        )
        < 0
    )


def test_phonetic_search_sums_all_candidate_odds_but_emits_one_row_per_block(
    spark, monkeypatch
):
    monkeypatch.setattr(overlaps, "_BLOCK_ROWS", 70)
    rng = random.Random(5)
    costs = EditCosts(READINGS, 4.0)
    roster = {
        f"Act {i}": "".join(rng.choices(["ka", "mik", "a"], k=3)) for i in range(200)
    }
    spellings = {str(i): rng.choices("αβγ", k=3) for i in range(10)}
    probes = [
        ("line", artist_id, units, ["x", "y"], [f"Act {artist_id}"])
        for artist_id, units in spellings.items()
    ]
    names = [(name, letters, ["x"]) for name, letters in roster.items()] + [
        ("Unlike", "kakaka", ["z"])
    ]
    array_fields = (
        "units array<string>, grams array<string>, title_owners array<string>"
    )
    rows = transliteration._find_phonetic_candidates(
        make_df(
            spark, f"platform string, external_artist_id string, {array_fields}", probes
        ),
        make_df(
            spark,
            "artist_name_en string, letters string, name_grams array<string>",
            names,
        ),
        0.35,
        costs,
    ).collect()
    assert len(rows) == 3 * len(spellings)
    for artist_id, units in spellings.items():
        odds = {
            name: brute_force_alignment_odds(costs, units, roster[name])
            for name in roster
            if name != f"Act {artist_id}"
        }
        candidates = [row for row in rows if row.external_artist_id == artist_id]
        assert sum(row.total for row in candidates) == pytest.approx(
            sum(odds.values()), rel=1e-12
        )
        assert max((row.odds, row.artist_name_en) for row in candidates)[1] == max(
            odds, key=lambda name: (odds[name], name)
        )


def test_finds_all_pairs_sharing_two_blocking_keys_for_small_and_large_key_sets(spark):
    rng = random.Random(3)
    id_cols = ("external_artist_id", "candidate")
    keys_by_id = {
        str(i): rng.sample(range(90), rng.choice([1, 4, 12, 13, 40])) for i in range(40)
    }
    rows = [
        ("p", artist_id, "title", str(key))
        for artist_id, keys in keys_by_id.items()
        for key in keys
    ]
    schemas = (
        f"platform string, {name} string, kind string, clue string" for name in id_cols
    )
    dfs = (make_df(spark, schema, rows) for schema in schemas)
    actual = set(
        map(
            tuple,
            cross_script._find_candidates_sharing_two_keys(*dfs)
            .select(*id_cols)
            .collect(),
        )
    )
    assert actual == {
        (left, right)
        for left in keys_by_id
        for right in keys_by_id
        if len({*keys_by_id[left]} & {*keys_by_id[right]}) > 1
    }


@pytest.mark.parametrize(("rare_clue_artists", "expected"), [(16, 0), (0, 20)])
def test_common_blocking_key_filter_can_be_disabled(spark, rare_clue_artists, expected):
    titles_by_artist = {f"Act {i}": ["Glow"] for i in range(20)}
    unmatched = {
        "platform": "line",
        "external_artist_id": "9",
        "match_status": "unmatched",
    }
    schema = "platform string, external_artist_id string, artist_name_local string, track_name string"
    pairs = cross_script.candidates(
        make_df(spark, "artist_crosswalk", [unmatched]),
        make_df(spark, "track_crosswalk", make_confirmed_crosswalk(titles_by_artist)),
        make_df(
            spark, "artists", [{"artist_name_en": name} for name in titles_by_artist]
        ),
        make_df(spark, schema, [("line", "9", None, "Glow")]),
        rare_clue_artists,
    )
    assert pairs.count() == expected
