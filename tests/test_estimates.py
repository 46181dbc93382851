"""Tests that sketch-based distinct counts and quantiles are within tolerance of the exact values."""

import math

import pytest

from chartlens.definitions import build_sql_query
from chartlens.operators import charts, videos
from chartlens.plans.audience import approx_view_quantiles
from chartlens.plans.charts import approx_charted_reach
from tests.support import connect_duckdb, get_sample_data_dir

QUANTILES = (0.5, 0.9, 0.99)


@pytest.fixture(params=["awkward", "sample"])
def any_data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else get_sample_data_dir("sf0.01")


def test_approx_reach_has_exact_groups_and_distinct_counts_within_tolerance(
    spark, any_data_dir
):
    exact = connect_duckdb(any_data_dir).sql(f"""
        SELECT date_trunc('week', snapshot_date)::DATE AS week, country, agency,
            count(*), count(DISTINCT apple_track_id), count(DISTINCT apple_artist_id)
        FROM ({build_sql_query("current_store_rows")})
        GROUP BY country, agency, ROLLUP (week)
    """)
    expected = {
        row[:3]: (row[3], pytest.approx(row[4:], rel=0.05, abs=2))
        for row in exact.fetchall()
    }
    assert {
        row[:3]: (row[3], row[4:])
        for row in approx_charted_reach(spark, any_data_dir).collect()
    } == expected


def test_approx_reach_is_within_tolerance_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr(
        "date_add(DATE '2025-03-03', int(id div 300000) * 7) AS snapshot_date",
        "'jp' AS country",
        "'North' AS agency",
        "string(pmod(id, 400000)) AS apple_track_id",
        "string(NULL) AS apple_artist_id",
    )
    rollup_row = charts.estimate_reach(df).filter("week_start IS NULL").first()
    assert rollup_row[3:] == (600_000, pytest.approx(400_000, rel=0.03), 0)


def test_approx_quantiles_are_group_values_within_rank_tolerance(spark, any_data_dir):
    exact = connect_duckdb(any_data_dir).sql(f"""
        SELECT snapshot_date, agency, list(view_count ORDER BY view_count)
        FROM ({build_sql_query("video_days")}) WHERE view_count IS NOT NULL GROUP BY ALL
    """)
    groups = {row[:2]: row[2] for row in exact.fetchall()}
    estimates = approx_view_quantiles(spark, any_data_dir).collect()
    assert {row[:2]: row.videos for row in estimates} == {
        group: len(views) for group, views in groups.items()
    }
    for row in estimates:
        for quantile, estimate in zip(QUANTILES, row[3:], strict=True):
            low = math.floor((quantile - 0.005) * row.videos)
            high = math.ceil((quantile + 0.005) * row.videos) + 1
            assert estimate in groups[row[:2]][max(low - 1, 0) : high]


def test_approx_quantiles_are_within_tolerance_for_large_group(spark):
    df = spark.range(200_000, numPartitions=7).selectExpr(
        "DATE '2025-03-03' AS snapshot_date",
        "'North' AS agency",
        "pmod(id * 7919, 200000) AS view_count",
    )
    assert videos.estimate_view_quantiles(df).first()[3:] == pytest.approx(
        [200_000 * q for q in QUANTILES], abs=400
    )
