"""Test that jobs match their SQL definitions exactly on data with hot keys."""

import pytest

from chartlens.definitions import build_sql_query
from chartlens.jobs import get_all_jobs
from chartlens.operators.containment import SMALL_CATALOGUE_THRESHOLD
from tests.awkward_data import ARTIST_NAMES, generate_edge_case_tables
from tests.support import assert_matches_sql, write_tables


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write edge-case tables skewed by duplicates of one chart row and one snapshot, and an artist with many tracks."""
    tables = generate_edge_case_tables(seed=3)
    for name in ("apple_chart", "artist_daily"):
        tables[name] += [tables[name][0]] * 12_000
    tables["tracks"] += [
        {
            "track_id": f"extra_{i}",
            "artist_name_en": ARTIST_NAMES[0],
            "track_name": f"Afterglow {i}",
        }
        for i in range(SMALL_CATALOGUE_THRESHOLD + 1)
    ]
    return write_tables(tmp_path_factory.mktemp("hot"), **tables)


@pytest.mark.parametrize(
    "name", ["top_songs", "suggest_track_video", "chart_runs", "artist_delta_7d"]
)
def test_job_matches_sql_on_skewed_data(spark, hot_dir, name):
    assert_matches_sql(
        get_all_jobs()[name](spark, hot_dir), build_sql_query(name), hot_dir
    )
