"""Tests that partitioned tables and multi-part documents are written in parallel and remain complete."""

import json

import pytest

from chartlens.core.storage import Location
from chartlens.sources.document import new_document
from chartlens.sources.partitioned import DatePartitionedCsv


def _make_entries_df(spark, num_rows):
    return spark.range(num_rows, 0, -1).selectExpr("id AS list_position")


def test_small_date_partitions_are_written_in_parallel_as_one_file_each(
    spark, tmp_path
):
    df = spark.range(60, numPartitions=3).selectExpr(
        "date_add(DATE '2025-03-01', int(id % 20)) AS snapshot_date"
    )
    table = DatePartitionedCsv(Location(spark, str(tmp_path / "days")), df.schema)
    conf_before = spark.conf.getAll
    table.replace(df)

    files = list(tmp_path.glob("days/date=*/part-*.csv"))
    assert len(files) == len(table.days()) == 20
    assert len({file.name.split("-")[1] for file in files}) > 1
    assert table.read().count() == 60
    assert spark.conf.getAll == conf_before


@pytest.mark.usefixtures("many_tasks")
def test_document_order_is_independent_of_write_order(spark, tmp_path):
    with new_document(
        Location(spark, str(tmp_path / "report.json")), ["first", "second"]
    ) as writer:
        writer.write_section("second", _make_entries_df(spark, 50))
        writer.write_meta(spark.sql("SELECT 'weekly' AS title"))
        writer.write_section("first", _make_entries_df(spark, 0))

    document = json.loads((tmp_path / "report.json").read_text(encoding="utf-8"))
    assert list(document) == ["meta", "first", "second"]
    assert (document["meta"], document["first"]) == ({"title": "weekly"}, [])
    assert [entry["list_position"] for entry in document["second"]] == list(
        range(1, 51)
    )


def test_missing_section_raises_and_preserves_existing_document(spark, tmp_path):
    (tmp_path / "report.json").write_text("{}", encoding="utf-8")
    with pytest.raises(ValueError, match="all its sections"):
        with new_document(
            Location(spark, str(tmp_path / "report.json")), ["songs"]
        ) as writer:
            writer.write_meta(spark.sql("SELECT 'weekly' AS title"))
    assert (tmp_path / "report.json").read_text(encoding="utf-8") == "{}"
