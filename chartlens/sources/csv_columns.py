"""Telling what a load makes of every column of some CSV files.

A load does not fail on a renamed header or a number such as ``1,204``: it stores null. This shows where that happens.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.functions.parsing import parse_as
from chartlens.sources.warehouse import FactSpec, RecordSource


def _cells_with_headers(types: Mapping[str, str]) -> Column:
    """A record's cells with their positions and header names, and an empty one for each column that its file lacks."""
    present = """transform(arrays_zip(header, _cells), (pair, at) ->
        struct(at + 1 AS position, pair.header AS column_name, if(pair._cells = '', NULL, pair._cells) AS cell))"""

    def absent(name: Column) -> Column:
        return F.struct(
            F.expr("int(NULL) AS position"),
            name.alias("column_name"),
            F.expr("string(NULL) AS cell"),
        )

    return F.concat(
        F.expr(present),
        F.transform(F.array_except(F.lit(list(types)), "header"), absent),
    )


def _column_status(types: Mapping[str, str]) -> Column:
    return (
        F.when(F.isnull("position"), "absent")
        .when(F.isnull("column_name"), "surplus")
        .when(~F.col("column_name").isin(*types), "ignored")
        .when(F.expr("array_position(header, column_name) < position"), "repeated")
        .otherwise("read")
    )


def _invalid_cell(types: Mapping[str, str]) -> Column:
    """The cell if its column is read and it does not have the column's type, else null."""

    def fails_as(kind: str) -> Column:
        has_kind = F.col("column_name").isin(
            [name for name in types if types[name] == kind]
        )
        return F.when(has_kind & parse_as("cell", kind).isNull(), F.col("cell"))

    return F.when(
        F.col("status") == "read",
        F.coalesce(*map(fails_as, sorted(set(types.values())))),
    )


def build_column_report(fact: FactSpec, source: RecordSource) -> DataFrame:
    """One row per column of each of a fact's files that has records, from one scan of them.

    A column's ``status`` is ``read``, ``absent`` from the file, ``ignored`` as unknown to the fact, ``repeated`` after
    an earlier one of its name, or ``surplus`` beyond the header's end. Of its ``records``, the ``filled`` ones have a
    cell there, and the ``unreadable`` ones a cell that is stored as null; ``example`` is the least of those.
    """
    cells = (
        source(fact.types, ["request_key", "header", "_cells"])
        .select(
            "request_key", "header", F.inline_outer(_cells_with_headers(fact.types))
        )
        .withColumn("status", _column_status(fact.types))
        .withColumn("lost", _invalid_cell(fact.types))
    )
    counts = cells.groupBy(
        F.col("request_key").alias("file_name"), "position", "column_name", "status"
    ).agg(
        F.count("*").alias("records"),
        F.count("cell").alias("filled"),
        F.count("lost").alias("unreadable"),
        F.min("lost").alias("example"),
    )
    is_key = F.col("column_name").isin(*fact.key).eqNullSafe(True)
    return counts.select(F.lit(fact.feed).alias("feed"), "*", is_key.alias("is_key"))
