"""Tests that streaming jobs match their batch SQL queries regardless of batching, arrival order and failures."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from chartlens.core.storage import Location
from chartlens.definitions import build_sql_query
from chartlens.operators.artist_index import RANKED_DAY_SCHEMA
from chartlens.plans.workspace import Workspace
from chartlens.rules import IndexRules
from chartlens.schemas import CHART_TABLES
from chartlens.streaming import artist_index, audience, charts, runner
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_parquet_files,
    day,
    make_df,
    rows_to_dict,
    read_parquet,
    response,
    run_sql,
    write_tables,
)

STREAMS = [
    (audience, "stream_snapshot_upsert", ["artist_daily"]),
    (audience, "stream_channel_stats", ["landed_files"]),
    (audience, "stream_subscriber_milestones", ["artist_daily"]),
    (charts, "stream_agency_chart_share", ["apple_chart"]),
    (charts, "stream_new_chart_artists", CHART_TABLES),
]


def stopping_after_one_batch(work, name, stream, apply, **options):
    """Run a stream that fails after applying a micro-batch but before committing it to the checkpoint."""

    def apply_and_fail(batch_df, batch_id):
        apply(batch_df, batch_id)
        raise OSError("stopped")

    runner.catch_up(work, name, stream, apply_and_fail, **options)


def reading(day_number, subscribers, row_id, agency="North"):
    columns = {"youtube_subscribers": subscribers, "row_id": row_id}
    return {
        "snapshot_date": day(day_number),
        "artist_name": "A",
        "agency": agency,
        **columns,
    }


def test_snapshot_upsert_reads_only_new_files_and_quarantines_null_keys(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        artist_daily=[reading(1, 5, 9), reading(1, 6, 10, agency=None)],
    )
    write_tables(tmp_path / "data", artist_daily=[reading(1, 4, 2)])
    fact_df = audience.stream_snapshot_upsert(
        spark, data_dir, tmp_path, files_per_batch=1
    )
    assert rows_to_dict(fact_df, "row_id", "youtube_subscribers") == {9: 5}
    assert [row["row_id"] for row in read_parquet(tmp_path / "quarantine")] == [10]
    assert (
        audience.stream_snapshot_upsert(spark, data_dir, tmp_path).inputFiles()
        == fact_df.inputFiles()
    )


def test_correction_retracts_milestone_and_preserves_earlier_ones(spark, tmp_path):
    history = [
        reading(1, 900_000, 1),
        reading(2, 1_100_000, 2),
        reading(3, 9_000_000, 3),
        reading(4, 2_000_000, 4),
    ]
    data_dir = write_tables(tmp_path / "data", artist_daily=history)
    initial_df = audience.stream_subscriber_milestones(spark, data_dir, tmp_path)
    assert rows_to_dict(initial_df, "snapshot_date", "milestone") == {
        day(2): 1_000_000,
        day(3): 9_000_000,
    }

    write_tables(tmp_path / "data", artist_daily=[reading(3, 950_000, 5)])
    revised_df = audience.stream_subscriber_milestones(spark, data_dir, tmp_path)
    assert rows_to_dict(revised_df, "snapshot_date", "milestone", "previous_best") == {
        day(2): (1_000_000, 900_000),
        day(4): (2_000_000, 1_100_000),
    }


@pytest.mark.parametrize(
    ("job", "table", "state"),
    [
        (
            audience.stream_subscriber_milestones,
            "artist_daily",
            "subscriber_milestones",
        ),
        (charts.stream_new_chart_artists, "line_chart", "artist_register"),
    ],
)
def test_micro_batch_writes_state_only_for_changed_artists(
    spark, tmp_path, job, table, state
):
    def make_row(artist, day_number, subscribers):
        return reading(day_number, subscribers, day_number) | dict.fromkeys(
            ["artist_name", "line_artist_id"], str(artist)
        )

    job(
        spark,
        write_tables(
            tmp_path / "data",
            **{table: [make_row(artist, 1, 10) for artist in range(40)]},
        ),
        tmp_path,
    )
    files_before = list_parquet_files(tmp_path / "state" / state)
    no_op_rows = [
        make_row(artist, 2, 20) | {"line_artist_id": None} for artist in range(1, 40)
    ]
    job(
        spark,
        write_tables(
            tmp_path / "data", **{table: [make_row(0, 2, 1_000_000), *no_op_rows]}
        ),
        tmp_path,
    )
    assert (
        spark.read.parquet(
            *map(str, list_parquet_files(tmp_path / "state" / state) - files_before)
        ).count()
        == 1
    )


def test_channel_stats_use_latest_successful_response_regardless_of_arrival_order(
    spark, tmp_path
):
    def make_response(file_id, subscribers, **columns):
        counters = {"subscriberCount": subscribers, "viewCount": "x"}
        item = {"id": "UC1", "snippet": {"title": "A"}, "statistics": counters}
        return response(
            "channel_stats",
            "batch",
            {"items": [item, {"id": ""}]},
            file_id=file_id,
            **columns,
        )

    write_tables(
        tmp_path / "data",
        landed_files=[make_response(2, "20"), make_response(3, "30", http_status=500)],
    )
    data_dir = write_tables(
        tmp_path / "data",
        landed_files=[make_response(1, "10"), make_response(4, "40", run_date=day(2))],
    )
    assert_same_rows(
        audience.stream_channel_stats(spark, data_dir, files_per_batch=1).collect(),
        [
            (day(1), "UC1", "A", 20, None, None, None),
            (day(2), "UC1", "A", 40, None, None, None),
        ],
    )


def test_corrected_chart_entry_moves_rolling_share_between_agencies(spark, tmp_path):
    def make_entry(day_number, rank, agency, row_id):
        chart_columns = {
            "snapshot_date": day(day_number),
            "chart_id": "c",
            "country": "jp",
        }
        return {**chart_columns, "chart_rank": rank, "agency": agency, "row_id": row_id}

    write_tables(
        tmp_path / "data",
        apple_chart=[make_entry(1, 1, "North", 1), make_entry(1, 2, "North", 2)],
    )
    new_rows = [
        make_entry(1, 2, "South", 3),
        make_entry(2, 1, "South", 4),
        make_entry(2, 2, "South", 5),
    ]
    data_dir = write_tables(tmp_path / "data", apple_chart=new_rows)
    assert_same_rows(
        charts.stream_agency_chart_share(
            spark, data_dir, files_per_batch=1, window_days=2
        )
        .drop("country")
        .collect(),
        [
            *[(day(1), "North", 1, 50.0), (day(1), "South", 1, 50.0)],
            *[
                (day(2), "North", 1, 25.0),
                (day(2), "South", 3, 75.0),
                (day(3), "South", 2, 100.0),
            ],
        ],
    )


def test_new_chart_artists_aggregates_full_history_per_unmatched_id(spark, tmp_path):
    def make_entry(artist_id, day_number, rank, name):
        dates = {"snapshot_date": day(day_number), "chart_date": day(day_number - 1)}
        return {
            **dates,
            "line_artist_id": artist_id,
            "chart_rank": rank,
            "artist_name_local": name,
        }

    crosswalk_row = {
        "platform": "line",
        "external_artist_id": "known",
        "artist_name_en": "A",
        "match_status": "candidate",
    }
    rows = [
        make_entry("new", 5, 9, None),
        make_entry("new", 3, 4, "Nova"),
        make_entry("known", 3, 1, "A"),
        make_entry(None, 3, 2, "?"),
    ]
    write_tables(tmp_path / "data", line_chart=rows, artist_crosswalk=[crosswalk_row])
    data_dir = write_tables(
        tmp_path / "data", line_chart=[make_entry("new", 2, 7, "Early spelling")]
    )
    new_artists_df = charts.stream_new_chart_artists(spark, data_dir, files_per_batch=1)
    assert_same_rows(
        new_artists_df.collect(), [("line", "new", "Nova", day(1), day(4), 4)]
    )


def test_index_stream_retains_members_within_stay_rank_and_fills_vacancies_by_rank(
    spark, tmp_path
):
    feed = Location(spark, str(tmp_path / "feed"))
    workspace = Workspace(spark, tmp_path, tmp_path)
    for batch in ({1: "ABCD", 2: "CABD"}, {2: "DCBA", 3: "CDBA", 4: "ADC"}):
        rows = [
            {"as_of": day(day_number), "artist_name": name, "pool_rank": rank}
            for day_number, ranking in batch.items()
            for rank, name in enumerate(ranking, start=1)
        ]
        make_df(spark, RANKED_DAY_SCHEMA, rows).write.mode("append").parquet(feed.path)
        changes_df = artist_index.apply_ranking_stream(
            workspace,
            runner.read_stream(feed, RANKED_DAY_SCHEMA),
            IndexRules(size=2, stay_rank=3),
        )
    assert_same_rows(
        changes_df.collect(),
        [
            *[(day(1), "A", "entered", 1), (day(1), "B", "entered", 2)],
            *[(day(3), "C", "entered", 1), (day(3), "A", "dropped", 4)],
            *[(day(4), "A", "entered", 1), (day(4), "B", "dropped", None)],
        ],
    )


def test_index_stream_ignores_processed_dates_and_recovers_from_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    ranked_rows = run_sql("pool_composite_scores", awkward_dir)
    feed = Location(spark, str(tmp_path / "feed"))
    workspace = Workspace(spark, awkward_dir, tmp_path)

    def append_and_process(rows):
        make_df(spark, RANKED_DAY_SCHEMA, rows).write.mode("append").parquet(feed.path)
        return artist_index.apply_ranking_stream(
            workspace, runner.read_stream(feed, RANKED_DAY_SCHEMA)
        )

    append_and_process([row for row in ranked_rows if row[0] <= day(8)] * 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(artist_index, "catch_up", stopping_after_one_batch)
        append_and_process([row for row in ranked_rows if day(8) < row[0] <= day(23)])
    reversed_rank_rows = [
        (*row[:-1], 30 - row[-1]) for row in ranked_rows if row[0] in (day(2), day(23))
    ]
    changes_df = append_and_process(
        reversed_rank_rows + [row for row in ranked_rows if row[0] > day(23)]
    )
    assert changes_df.filter("change = 'dropped'").count() > 0
    assert_same_rows(
        changes_df.collect(), run_sql("stream_index_rebalance", awkward_dir)
    )


def test_index_stream_ranks_only_new_dates(spark, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    apple_rows = tables.pop("apple_chart")
    data_dir = write_tables(tmp_path / "data", **tables)
    for is_second_batch in (False, True):
        batch_rows = [
            row
            for row in apple_rows
            if (row["snapshot_date"] > day(16)) == is_second_batch
        ]
        write_tables(tmp_path / "data", apple_chart=batch_rows)
        changes_df = artist_index.stream_index_rebalance(spark, data_dir, tmp_path)
    assert_matches_sql(changes_df, build_sql_query("stream_index_rebalance"), data_dir)
    assert len(read_parquet(tmp_path / "ranked_days")) == len(
        run_sql("pool_composite_scores", data_dir)
    )
