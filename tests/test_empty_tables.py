"""Tests that jobs with data-dependent logic succeed and return no rows when all input tables are empty."""

import pytest

from chartlens.jobs import get_all_jobs
from chartlens.schemas import TABLES
from tests.support import write_tables


@pytest.mark.parametrize(
    "name",
    [
        "daily_refresh",
        "report_document",
        "index_rebalance",
        "index_restatements",
        "master_history",
        "resolve_upload_playlists",
        "stream_subscriber_milestones",
        "collection_audit",
        "artist_segments",
        "match_transliterated_names",
        "weekly_power_report",
        "market_lead_lag",
        "predict_chart_survival",
        "stream_agency_chart_share",
    ],
)
def test_empty_input_returns_empty_output(spark, tmp_path, name):
    assert get_all_jobs()[name](
        spark, write_tables(tmp_path, **dict.fromkeys(TABLES, ()))
    ).isEmpty()
