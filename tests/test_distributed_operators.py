"""Test operators that avoid single-task stages and cross joins against naive Python reference implementations."""

import random
from functools import cache
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from chartlens.core.calendar import Calendar
from chartlens.core.graph import connected_components
from chartlens.core.ranking import add_row_number, add_group_row_number
from chartlens.core.skew import skew_join
from chartlens.core.snapshots import get_latest_records
from chartlens.operators import similarity
from chartlens.operators.containment import join_contained
from chartlens.operators.scoring import normalize
from chartlens.operators.similarity import find_nearest_keys
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    rows_to_dict,
    get_physical_plan,
)

pytestmark = pytest.mark.usefixtures("many_tasks")


def words(rng, count, lengths, alphabet="ab"):
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)}
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aaaabc"), rng.randrange(3), f"n{i}") for i in range(600)]
    df = make_df(spark, "team string, score int, name string", rows).repartition(3)
    order_by = [F.desc("score"), "name"]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))

    global_ranks = {row[2]: rank for rank, row in enumerate(sorted_rows, start=1)}
    assert (
        rows_to_dict(add_row_number(df, order_by, "place"), "name", "place")
        == global_ranks
    )

    teams = groupby(sorted(sorted_rows, key=lambda row: row[0]), key=lambda row: row[0])
    team_ranks = {
        row[2]: rank for _, team in teams for rank, row in enumerate(team, start=1)
    }
    assert (
        rows_to_dict(
            add_row_number(df, order_by, "place", within=["team"]), "name", "place"
        )
        == team_ranks
    )


def test_z_scores_are_computed_per_day(spark):
    rows = [(1, day(1), 1), (2, day(1), 3), (3, day(1), None), (4, day(2), 9)]
    scaled_df = normalize(
        make_df(spark, "id int, day date, value int", rows),
        "day",
        {"z": F.col("value")},
        "z_score",
    )
    assert rows_to_dict(scaled_df, "id", "z") == {1: -1.0, 2: 1.0, 3: 0.0, 4: 0.0}


def test_skewed_key_is_partially_deduplicated_before_shuffle(spark):
    df = spark.range(60_000).selectExpr(
        "id AS row_id", "least(id, 40000) AS place", "place div 50 AS issue"
    )
    latest_df = get_latest_records(df, ["issue", "place"])
    assert "Partial" in get_physical_plan(latest_df)
    assert latest_df.selectExpr("count(*)", "max(row_id)").first() == (40_001, 59_999)


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        skew_join(make_df(spark, "id int"), make_df(spark, "id bigint"), "id")


@pytest.mark.parametrize("either_way", [False, True])
@pytest.mark.parametrize("small_catalogue", [5, 1000])
def test_containment_join_finds_every_pair_once(spark, either_way, small_catalogue):
    rng, min_length = random.Random(2), 2
    long_key = words(rng, 1, [150])[0]
    titles = [
        (artist, key)
        for artist in ("big", "small", None)
        for key in words(rng, 60, range(14))
    ]
    titles += [("big", long_key), ("big", long_key[20:110])]
    catalogue = [
        ("big", key)
        for key in [*words(rng, 60, range(11)), long_key[5:140], long_key[:139] + "c"]
    ]
    catalogue += [("small", "abab"), ("small", ""), (None, "ab")]

    def contains(text, substring):
        return len(substring) >= min_length and substring in text

    expected = [
        (artist, title, track)
        for artist, title in titles
        for track_artist, track in catalogue
        if artist and artist == track_artist
        if contains(title, track)
        or (either_way and (title == track or contains(track, title)))
    ]
    pairs_df = join_contained(
        make_df(spark, "artist string, title_key string", titles),
        make_df(spark, "artist string, track_key string", catalogue),
        "artist",
        min_length,
        either_way,
        small_catalogue,
        or_equal=either_way,
    )
    assert_same_rows(
        pairs_df.select("artist", "title_key", "track_key").collect(), expected
    )


@cache
def edit_distance(one, other):
    costs = list(range(len(other) + 1))
    for row, char in enumerate(one, start=1):
        prev_costs, costs = costs, [row]
        for column, other_char in enumerate(other):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (char != other_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize(
    ("max_distance", "shown"), [(1, 999), (2, 999), (2, 3), (2, 1)]
)
def test_nearest_keys_match_brute_force_for_varied_lengths_and_dense_clusters(
    spark, max_distance, shown
):
    rng = random.Random(3)

    def add_typos(word):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos] + rng.choice(["", "a", "z"]) + word[pos + rng.randrange(2) :]
            )
        return word

    random_keys = words(rng, 24, [4, 5, 7, 12, 30, 62, 63, 64, 65, 66, 67, 90], "abcd")
    clustered_keys = [f"unit{rng.randrange(300)}" for _ in range(250)]
    names = [(f"name {rng.random()}", key) for key in random_keys + clustered_keys]
    probes = sorted({add_typos(word) for word in random_keys * 4 + clustered_keys[:60]})

    def get_expected_matches(probe):
        candidates = [
            (edit_distance(probe, key), name)
            for name, key in names
            if abs(len(probe) - len(key)) <= max_distance
        ]
        top_matches = sorted(pair for pair in candidates if pair[0] <= max_distance)[
            :shown
        ]
        return [
            (probe, name, distance, rank)
            for rank, (distance, name) in enumerate(top_matches, start=1)
        ]

    probes_df = make_df(spark, "probe_key string", zip(probes))
    matches_df = find_nearest_keys(
        probes_df,
        make_df(spark, "name string, name_key string", names),
        max_distance,
        shown,
    )
    assert_same_rows(
        matches_df.collect(),
        [row for probe in probes for row in get_expected_matches(probe)],
    )


def test_nearest_keys_avoid_all_pairs_comparison_for_long_shared_prefix(
    spark, monkeypatch
):
    calls = []
    original_join = similarity._sharing_a_signature
    monkeypatch.setattr(
        similarity,
        "_sharing_a_signature",
        lambda *args: calls.append(args) or original_join(*args),
    )
    keys = [
        "thesymphonyorchestraandchorusofthecityof" + suffix
        for suffix in words(random.Random(5), 200, [40], "abcdefgh")
    ]
    probes = {key[:50] + key[51:]: key for key in keys}
    names_df = make_df(spark, "name string, name_key string", zip(keys, keys))
    matches_df = find_nearest_keys(
        make_df(spark, "probe_key string", zip(probes)),
        names_df,
        max_distance=2,
        shown=3,
    )
    assert rows_to_dict(matches_df, "probe_key", "name") == probes
    assert sum(original_join(*args).count() for args in calls) < 5 * len(keys)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(100, 300), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((450, leaf) for leaf in range(400, 500)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (9, 9),
    ]
    expected = {
        **dict.fromkeys(range(101, 300), 100),
        **dict.fromkeys(range(401, 500), 400),
        2: 1,
        3: 1,
    }
    assert (
        rows_to_dict(
            connected_components(make_df(spark, "one int, other int", edges)),
            "node",
            "parent",
        )
        == expected
    )


def test_calendar_returns_latest_dates():
    days = Calendar(map(day, (9, 2, 4, 4)))
    assert [list(days.newest(count)) for count in (0, 2, 5)] == [
        [],
        [day(4), day(9)],
        list(days),
    ]
    assert list(days.newest(before=day(9))) == [day(4)]


def test_date_ranges_explode_to_one_row_per_calendar_date(spark):
    ranges = [
        ("closed", day(1), day(4)),
        ("open", day(4), None),
        ("past", day(-9), day(0)),
        ("future", day(20), None),
    ]
    df = make_df(spark, "name string, start date, until date", ranges)
    exploded_df = (
        Calendar(map(day, (2, 4, 9)))
        .spread(df, "start", "until")
        .select("name", "as_of")
    )
    assert_same_rows(
        exploded_df.collect(),
        [("closed", day(2)), ("closed", day(4)), ("open", day(4)), ("open", day(9))],
    )


def test_snapshots_are_filled_forward_only(spark):
    df = make_df(
        spark, "snapshot_date date", [(day(2),), (day(3),), (day(5),), (day(20),)]
    )
    filled_df = Calendar(map(day, (1, 2, 5, 9))).carry_forward(df, Calendar.of(df))
    assert rows_to_dict(filled_df, "as_of", "snapshot_date") == {
        day(2): day(2),
        day(5): day(5),
        day(9): day(5),
    }


def test_group_row_numbers_continue_across_buckets_missing_the_group(spark):
    labels = random.Random(4).choices(["hot", "warm", "rare"], [20, 9, 1], k=300)
    df = make_df(spark, "overall bigint, label string", enumerate(labels, start=1))
    expected = [
        (rank, label, labels[:rank].count(label))
        for rank, label in enumerate(labels, start=1)
    ]
    assert_same_rows(
        add_group_row_number(df, "overall", ["label"], "place", stretch=7).collect(),
        expected,
    )
