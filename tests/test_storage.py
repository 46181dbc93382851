"""Tests for table storage: lossless round trips, repeated writes and recovery from partial writes."""

import json
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from chartlens.core.scratch import frees_scratch, materialize, release_materialized
from chartlens.core.storage import Location, get_shared_dir
from chartlens.errors import MissingInputError, SharedFolderError
from chartlens.plans.workspace import OPTIONAL_TABLES_CONF, Workspace
from chartlens.session import run_concurrently
from chartlens.sources.csv_files import csv_records
from chartlens.sources.csv_folders import CsvFiles
from chartlens.sources.document import read_entries, write_document
from chartlens.sources.partitioned import DatePartitionedCsv, DatePartitionedTable
from chartlens.sources.state import (
    VersionedChangeTable,
    VersionedSnapshotTable,
    VersionedTable,
)
from tests.support import (
    assert_same_rows,
    csv_file,
    day,
    make_df,
    rows_to_dict,
    read_csv,
    read_parquet,
)

NOTES_SCHEMA = "id int, note string, snapshot_date date"


def make_csv_edge_case_texts(count):
    """Generate reproducible random strings containing CSV special characters."""
    rng = random.Random(5)
    tokens = ['"', '""', ",", "\n", "\r\n", "\r", " ", "\\", "#", "a", "별", "\t", "🎵"]
    return ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(count)]


def test_landed_and_folder_csv_preserve_values_and_map_columns_by_header(
    spark, tmp_path
):
    texts = [*make_csv_edge_case_texts(300), 'long, "quoted" ' * 20_000]
    files = [
        csv_file("notes", "a.csv", [("id", "note"), *enumerate(texts)]),
        csv_file(
            "notes",
            "b.csv",
            [("extra", "note", "id"), ("x", "swapped", -1), ("x", "", -2)],
        ),
        {"feed": "notes", "body": "﻿id\n-3\n\n-4,surplus"},
        {"feed": "notes", "body": 'id,note\r\n-5,5" disk\r\n-6\r\n'},
        {"feed": "notes", "body": "id,note\r\n"},
        {"feed": "notes", "body": None},
    ]
    records_df = csv_records(
        make_df(spark, "landed_files", files), {"id": "int", "note": "string"}
    )
    expected = {
        **dict(enumerate(texts)),
        -1: "swapped",
        -2: None,
        -3: None,
        -4: None,
        -5: '5" disk',
        -6: None,
    }
    assert rows_to_dict(records_df, "id", "note") == expected

    for i, file in enumerate(files):
        (tmp_path / f"{i}.csv").write_bytes((file["body"] or "").encode())
    folder_files = CsvFiles(
        Location(spark, str(tmp_path)), [f"{i}.csv" for i in range(len(files))]
    )
    assert (
        rows_to_dict(
            folder_files.records({"id": "int", "note": "string"}), "id", "note"
        )
        == expected
    )


def test_csv_parses_correctly_when_input_splits_start_inside_a_field(
    spark, settings, tmp_path
):
    settings(
        {"spark.sql.files.maxPartitionBytes": 150, "spark.sql.files.openCostInBytes": 1}
    )
    texts = [
        *make_csv_edge_case_texts(150),
        'looks like\n7,"a record"\n' * 30,
        *make_csv_edge_case_texts(150),
    ]
    body = (
        csv_file("", "", [("id", "note"), *enumerate(texts)])["body"]
        + '-1,bare\r-2,"never closed\n-3,still read'
    )
    (tmp_path / "big [1].csv").write_bytes(body.encode())
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    records_df = CsvFiles(Location(spark, str(tmp_path)), ["big [1].csv"]).records(
        {"id": "int", "note": "string"}
    )
    assert rows_to_dict(records_df, "id", "note") == {
        **dict(enumerate(texts)),
        -1: "bare",
        -2: "never closed",
        -3: "still read",
    }


def test_csv_supports_wide_files_and_header_aliases(spark, tmp_path):
    header = [*(f"extra_{i}" if i % 7 else "" for i in range(200)), "number", "note"]
    (tmp_path / "wide.csv").write_text(
        csv_file("", "", [header, [*["x"] * 200, 77, "last"]])["body"]
    )
    files = CsvFiles(Location(spark, str(tmp_path)), ["wide.csv"], {"number": "id"})
    assert rows_to_dict(
        files.records({"id": "int", "note": "string"}), "id", "note"
    ) == {77: "last"}


def test_partitioned_csv_round_trips_with_spark_and_external_readers(spark, tmp_path):
    texts = dict(enumerate([*make_csv_edge_case_texts(300), None]))
    table = DatePartitionedCsv(Location(spark, str(tmp_path)), NOTES_SCHEMA)
    table.replace(
        make_df(
            spark,
            NOTES_SCHEMA,
            [(row_id, text, day(row_id % 2)) for row_id, text in texts.items()],
        )
    )
    assert rows_to_dict(table.read(), "id", "note") == texts
    assert {int(row["id"]): row["note"] or None for row in read_csv(tmp_path)} == texts


@pytest.mark.parametrize("kind", [DatePartitionedTable, DatePartitionedCsv])
def test_replace_and_upsert_affect_only_matching_partitions_and_keys(
    spark, tmp_path, kind
):
    table = kind(Location(spark, str(tmp_path / "notes")), NOTES_SCHEMA)
    assert table.read().isEmpty()
    table.replace(
        make_df(
            spark,
            NOTES_SCHEMA,
            [(row_id, "old", day(row_id // 2)) for row_id in range(6)],
        )
    )
    table.replace(make_df(spark, NOTES_SCHEMA, [(0, "replaced", day(0))]))
    table.upsert(
        make_df(spark, NOTES_SCHEMA, [(2, "updated", day(1)), (9, "inserted", day(7))]),
        ["snapshot_date", "id"],
    )
    notes = rows_to_dict(table.read(), "id", "note")
    assert notes == {
        0: "replaced",
        2: "updated",
        3: "old",
        4: "old",
        5: "old",
        9: "inserted",
    }
    assert table.days() == [day(0), day(1), day(2), day(7)]


def test_upsert_failure_during_partition_overwrite_loses_no_data(
    spark, tmp_path, monkeypatch
):
    table = DatePartitionedTable(Location(spark, str(tmp_path)), NOTES_SCHEMA)
    table.replace(
        make_df(spark, NOTES_SCHEMA, [(1, "kept", day(1)), (2, "old", day(1))])
    )
    original_replace = table.replace

    def fail_after_partial_write(df, parts):
        original_replace(df.filter("id = 2"), parts=parts)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(table, "replace", fail_after_partial_write)
        table.upsert(make_df(spark, NOTES_SCHEMA, [(2, "new", day(1))]), ["id"])

    table.upsert(make_df(spark, NOTES_SCHEMA, [(2, "newer", day(1))]), ["id"])
    table.recover()
    assert rows_to_dict(table.read(), "id", "note") == {1: "kept", 2: "newer"}


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = VersionedTable(Location(spark, str(tmp_path)), NOTES_SCHEMA)
    assert table.newest() is None
    table.save(make_df(spark, NOTES_SCHEMA, [(1, "first", day(1))]), day(1))
    table.save(make_df(spark, NOTES_SCHEMA, [(1, "second", day(1))]), day(2))
    make_df(spark, NOTES_SCHEMA, [(1, "unfinished", day(1))]).write.parquet(
        str(tmp_path / f"{day(3)}.000001")
    )
    assert table.rows().first().note == "second"
    assert table.newest(before=day(2)).first().note == "first"


def test_version_saved_between_runs_is_visible_only_to_next_run(spark, tmp_path):
    table = VersionedTable(Location(spark, str(tmp_path)), NOTES_SCHEMA)
    table.save(make_df(spark, NOTES_SCHEMA, [(1, "before any run", day(1))]))
    table.save(make_df(spark, NOTES_SCHEMA, [(1, "by the run", day(1))]), day(1))
    table.save(make_df(spark, NOTES_SCHEMA, [(1, "by hand", day(1))]))
    assert [
        table.newest(before=day(day_number)).first().note for day_number in (1, 2)
    ] == ["before any run", "by hand"]


@pytest.mark.usefixtures("many_tasks")
def test_multi_partition_write_produces_single_ordered_json_document(spark, tmp_path):
    target = Location(spark, str(tmp_path / "report.json"))
    texts = [*make_csv_edge_case_texts(200), None]
    entries_df = make_df(
        spark, "list_position int, text string", enumerate(texts, start=1)
    ).repartition(3)
    write_document(
        target, make_df(spark, "title string", [("old",)]), {"long": entries_df}
    )
    write_document(
        target,
        make_df(spark, "title string", [("새",)]),
        {"empty": entries_df.limit(0), "long": entries_df},
    )
    document = json.loads(Path(target.path).read_text(encoding="utf-8"))
    assert list(document) == ["meta", "empty", "long"]
    assert (document["meta"], document["empty"]) == ({"title": "새"}, [])
    assert [entry["text"] for entry in document["long"]] == texts
    assert_same_rows(
        read_entries(target, "text string").drop("section").collect(),
        enumerate(texts, start=1),
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_job_deletes_scratch_tables_not_referenced_by_result(spark):
    scratch_dfs = {}

    @frees_scratch
    def job(should_fail=False):
        scratch_dfs["step"], scratch_dfs["aside"] = run_concurrently(
            spark, *[lambda: materialize(spark.range(3))] * 2
        )
        scratch_dfs["result"] = materialize(scratch_dfs["step"].filter("id > 0"))
        if should_fail:
            raise OSError("stopped")
        return scratch_dfs["result"]

    def list_remaining_tables():
        return [
            name
            for name, df in scratch_dfs.items()
            if Location(spark, df.inputFiles()[0]).exists()
        ]

    assert job().count() == 2 and list_remaining_tables() == ["result"]
    with pytest.raises(OSError, match="stopped"):
        job(should_fail=True)
    assert list_remaining_tables() == []


def test_scratch_table_referenced_only_by_subquery_is_retained(spark):
    job = frees_scratch(
        lambda: spark.range(1).select(
            materialize(spark.range(3)).selectExpr("max(id)").scalar()
        )
    )
    assert job().first()[0] == 2


def test_shared_dir_falls_back_to_warehouse_dir_but_rejects_local_path_on_cluster(
    spark,
):
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        conf = {"spark.sql.warehouse.dir": "file:/tables"}
        return SimpleNamespace(
            conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
        )

    assert (
        get_shared_dir(make_stub_session("local[2]")).path
        == "file:/tables/chartlens-shared"
    )
    with pytest.raises(SharedFolderError):
        get_shared_dir(make_stub_session("yarn"))


def test_missing_table_raises_unless_marked_optional_by_job_or_session(spark, tmp_path):
    with pytest.raises(MissingInputError, match="tracks"):
        Workspace(spark, str(tmp_path)).table("tracks")
    assert (
        Workspace(spark, str(tmp_path), optional=["tracks"]).table("tracks").isEmpty()
    )
    lenient_session = spark.newSession()
    lenient_session.conf.set(OPTIONAL_TABLES_CONF, "line_chart, tracks")
    assert Workspace(lenient_session, str(tmp_path)).table("tracks").isEmpty()
    with pytest.raises(MissingInputError):
        Workspace(lenient_session, str(tmp_path / "mistyped")).table("tracks")


def test_version_expires_when_no_retained_run_references_it(spark, tmp_path):
    master_table = VersionedTable(
        Location(spark, str(tmp_path / "masters")), NOTES_SCHEMA
    )
    snapshot_table = VersionedSnapshotTable(
        Location(spark, str(tmp_path / "dates")), NOTES_SCHEMA
    )
    index = {}
    for run_day, changed_day in enumerate([1, 2, 2, 4], start=1):
        df = make_df(spark, NOTES_SCHEMA, [(run_day, "", day(changed_day))])
        master_table.save(df, day(run_day))
        index = snapshot_table.save_dates(df, day(run_day), index)
    assert rows_to_dict(
        snapshot_table.read_dates(snapshot_table.index(before=day(4))),
        "snapshot_date",
        "id",
    ) == {day(1): 1, day(2): 3}
    assert [
        Path(version.path).stem for version in master_table.expired(keep_runs=1)
    ] == [str(day(1)), str(day(2))]
    assert [
        Path(version.path).stem for version in snapshot_table.expired(keep_runs=1)
    ] == [str(day(2))]


def test_change_table_stores_deltas_and_reconstructs_each_version(spark, tmp_path):
    table = VersionedChangeTable(
        Location(spark, str(tmp_path)), "id int, note string", ["id"], max_chain=3
    )
    states = [
        {1: "a", 2: "b", 3: None},
        {1: "a", 2: "c", 3: None},
        {1: "a", 3: None, 4: "d"},
        {1: "a", 2: "back"},
    ]
    versions = [None]
    for run_day, state in enumerate(states, start=1):
        versions.append(
            table.save_differences(
                make_df(spark, table.schema, state.items()), versions[-1], day(run_day)
            )
        )
    assert [len(read_parquet(Path(version.path))) for version in versions[1:]] == [
        3,
        1,
        2,
        2,
    ]
    assert [
        rows_to_dict(table.newest(before=day(i + 2)), "id", "note") for i in range(4)
    ] == states
    assert (
        table.expired(keep_runs=1) == [] and table.expired(keep_runs=0) == versions[1:4]
    )


def test_release_materialized_deletes_own_scratch_tables_but_not_input(spark):
    input_df = materialize(spark.range(3))

    @frees_scratch
    def run_step(df):
        first_df = materialize(df)
        files = first_df.inputFiles()
        second_df = materialize(first_df)
        release_materialized(first_df)
        release_materialized(df)
        assert not any(Location(spark, file).exists() for file in files)
        return second_df

    assert run_step(input_df).count() == input_df.count() == 3
