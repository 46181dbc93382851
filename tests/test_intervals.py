"""Test that date-binned interval lookups match a brute-force comparison against every interval."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from chartlens.core.intervals import max_over_active_intervals
from tests.support import assert_same_rows, make_df

_INTERVAL_SCHEMA = "name string, valid_from date, valid_to date, worth int"


def brute_force_interval_max(intervals):
    def get_active_values(name, as_of):
        return (
            value
            for key, start, end, value in intervals
            if key == name and start <= as_of < (end or date.max)
        )

    boundaries = {
        (name, boundary)
        for name, *endpoints, _ in intervals
        for boundary in endpoints
        if boundary
    }
    return [
        (
            name,
            boundary,
            max(filter(None, get_active_values(name, boundary)), default=None),
        )
        for name, boundary in boundaries
    ]


@pytest.mark.usefixtures("many_tasks")
def test_short_long_empty_and_open_intervals_around_epoch(spark):
    rng, intervals = random.Random(1), []
    for _ in range(900):
        name = rng.choice(["hot", *(f"key {rng.randrange(120)}" for _ in range(2))])
        start = date(1970, 1, 1) + timedelta(rng.randint(-300, 300))
        days = int(2 ** rng.uniform(-1, 9))
        end, value = (
            (None, rng.randint(1, 9))
            if rng.random() < 0.1
            else (start + timedelta(days), 600 - days)
        )
        intervals.append((name, start, end, value if rng.random() < 0.95 else None))
    result = max_over_active_intervals(
        make_df(spark, _INTERVAL_SCHEMA, intervals + intervals[:9]),
        ["name"],
        F.col("worth"),
        "best",
    )
    assert_same_rows(result.collect(), brute_force_interval_max(intervals))


def test_empty_input_returns_no_rows(spark):
    assert max_over_active_intervals(
        make_df(spark, _INTERVAL_SCHEMA), ["name"], F.col("worth"), "best"
    ).isEmpty()
