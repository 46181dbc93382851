"""CSV helpers that resolve columns by header name.

Spark's CSV reader resolves columns by position, so it cannot read files with reordered or missing columns in one scan.
This module splits each record into an array of cells and maps them to columns using the file's own header. Landed files
are small, so each is stored in a single row and parsed in place. Use ``csv_folders`` for files of any size in a folder.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.core.frames import explode_with_position
from chartlens.core.snapshots import get_latest_records
from chartlens.core.storage import Location
from chartlens.functions.parsing import parse_as

_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {**_DIALECT, "emptyValue": ""}
CSV_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

# Snapshot file names start with a date; any other file in the feed, such as a summary, is excluded.
DATED_FILE_PATTERN = r"(?s)^[0-9].*\.csv(?!.)"

# Possessive quantifiers keep matching linear and avoid stack overflows for cells of any length.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n])(?!\A﻿){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def split_cells(record: Column | str) -> Column:
    """Split a record into unquoted cells. Most records contain no quotes and only need a plain comma split."""

    def unquote(cell: Column) -> Column:
        return F.when(
            cell.startswith('"'), F.regexp_replace(cell, '^"|"("?)', "$1")
        ).otherwise(cell)

    raw_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CELL_PATTERN}),"), 1
    )
    return F.when(
        F.contains(record, F.lit('"')), F.transform(raw_cells, unquote)
    ).otherwise(F.split(record, ","))


def _parse_header() -> Column:
    return split_cells(F.regexp_extract("body", _RECORD_PATTERN, 0))


def get_latest_files(
    landed_df: DataFrame, feed: str, name_pattern: str | None = None
) -> DataFrame:
    """Return the latest version of each file in a feed, optionally filtered by a file name pattern."""
    files_df = landed_df.filter(F.col("feed") == feed)
    if name_pattern:
        files_df = files_df.filter(F.col("request_key").rlike(name_pattern))
    return get_latest_records(files_df, ["request_key"], version="file_id")


def get_header_names(files: DataFrame) -> list[str]:
    """Return the distinct non-empty names in the ``header`` array column, sorted."""
    names_df = (
        files.select(F.explode("header").alias("name")).filter("name != ''").distinct()
    )
    return sorted(row.name for row in names_df.collect())


def column_names(files: DataFrame) -> list[str]:
    """Return the distinct column names across all landed file headers, sorted."""
    return get_header_names(files.select(_parse_header().alias("header")))


def with_column_positions(files: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add ``_places``, an array with the zero-based ``header`` index of each requested column, or -1 if missing."""
    positions = F.transform(
        F.lit(list(types)),
        lambda name: (F.array_position("header", name) - 1).cast("int"),
    )
    return files.withColumn("_places", positions)


def cast_records(
    records_df: DataFrame, types: Mapping[str, str], keep: Sequence[Column | str]
) -> DataFrame:
    """Extract each column from ``_cells`` by its index in ``_places`` and cast it to its declared type."""
    raw_cols = {
        name: F.expr(f"nullif(get(_cells, _places[{index}]), '')")
        for index, name in enumerate(types)
    }
    typed_cols = {
        name: parse_as(raw_cols[name], spark_type) for name, spark_type in types.items()
    }
    parse_failures = [
        raw_cols[name].isNotNull() & typed_cols[name].isNull()
        for name in types
        if types[name] != "string"
    ]
    counted_df = records_df.withColumn(
        "unreadable_cells",
        sum((failed.cast("int") for failed in parse_failures), F.lit(0)),
    )
    return counted_df.select(
        *keep, *(column.alias(name) for name, column in typed_cols.items())
    )


def csv_records(
    files: DataFrame, types: Mapping[str, str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Parse landed files into one typed row per record. Missing columns, empty cells and unparseable values are null.

    ``keep`` lists extra expressions to select. They can reference the file's columns, its ``header``, the record's raw
    ``_cells``, its ``unreadable_cells`` count and its ``record_number``, which starts at 1 after the header.
    """
    indexed_df = with_column_positions(
        files.withColumn("header", _parse_header()), types
    )
    lines_df = explode_with_position(
        indexed_df,
        F.regexp_extract_all("body", F.lit(_RECORD_PATTERN), 0),
        "_line",
        "_record",
    )
    record_cols = {
        "record_number": F.expr("_line - 1L"),
        "_cells": split_cells("_record"),
    }
    records_df = lines_df.filter("_line > 1").withColumns(record_cols)
    return cast_records(records_df, types, keep)


def ingest_folder(folder: Location, feed: str, run_date: date) -> DataFrame:
    """Read a folder of small CSV files as ``landed_files`` rows, one per file, without assigning ``file_id``."""
    files_df = (
        folder.spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .load(folder.path)
    )
    return files_df.select(
        F.col("modificationTime").alias("landed_at"),
        F.lit(feed).alias("feed"),
        F.lit(run_date).alias("run_date"),
        F.substring_index("path", "/", -1).alias("request_key"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )


def flatten_lists(df: DataFrame) -> DataFrame:
    """Convert array columns to pipe-delimited strings for CSV output."""
    array_cols = [
        name for name, spark_type in df.dtypes if spark_type.startswith("array")
    ]
    return (
        df.withColumns({name: F.array_join(name, "|") for name in array_cols})
        if array_cols
        else df
    )


def read_csv(folder: Location) -> DataFrame:
    """Read CSV files written by this library, with all columns as strings."""
    return folder.spark.read.options(**CSV_READ_OPTIONS).csv(folder.path)


def write_csv(df: DataFrame, folder: Location) -> None:
    """Overwrite an unpartitioned CSV report."""
    flatten_lists(df).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(
        folder.path
    )
