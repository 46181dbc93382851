"""Splittable CSV reader for files of any size and width, with parallelism that scales with file size.

Quoted cells can contain line breaks, so Spark's CSV reader must read each file in a single task. This module reads
files as plain text lines, which are splittable. Each split computes its record boundaries for both possible starting
states, outside and inside quotes. A one-row summary per split then resolves the actual state, and the few multiline
records are reassembled (based on Ge et al., "Speculative Distributed CSV Data Parsing", 2019).
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartlens.core.scratch import materialize
from chartlens.core.skew import skew_join
from chartlens.core.storage import Location
from chartlens.sources.csv_files import (
    get_header_names,
    split_cells,
    cast_records,
    with_column_positions,
)

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PATTERN}\z'
)
_SPLIT_KEY = ["request_key", "split"]


def _accumulate_quote_state(df: DataFrame, order: WindowSpec) -> DataFrame:
    """Replace each row's quote state transition with the cumulative transition up to and including that row.

    A transition records whether the text ends inside quotes when it starts outside (``opens``) and when it starts
    inside (``stays``). Each one sets, toggles or preserves the state, so the result depends only on the last transition
    that set the state and the number of toggles since.
    """
    running_window = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parity_df = df.withColumn(
        "flipped",
        F.count_if(F.expr("opens AND NOT stays")).over(running_window) % 2 == 1,
    )
    base_state = F.last(
        F.expr("if(opens = stays, opens != flipped, NULL)"), ignorenulls=True
    )
    state_df = parity_df.withColumn("decision", base_state.over(running_window))
    transition_cols = {
        name: F.expr(f"coalesce(decision, {name == 'stays'}) != flipped")
        for name in ("opens", "stays")
    }
    return state_df.withColumns(transition_cols).drop("flipped", "decision")


def _read_lines(folder: Location, file_names: Sequence[str]) -> DataFrame:
    """Read lines with their terminators, per-split line numbers and previous record boundary for each starting state."""
    paths = [
        re.sub(r"([\\*?\[\]{}])", r"\\\1", (folder / name).path) for name in file_names
    ]
    split_lines_sql = "if(contains(rtrim('\r', value), '\r'), split(value || '\n', '(?<=\r)(?!\n)'), array(value || '\n'))"
    raw_df = folder.spark.read.text(paths, lineSep="\n").select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "request_key"
        ),
        F.col("_metadata.file_block_start").alias("split"),
        F.explode(F.expr(split_lines_sql)).alias("text"),
    )
    has_quote = F.col("text").contains('"')
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy("place")
    line_cols = {
        "place": F.monotonically_increasing_id(),
        "opens": has_quote & F.col("text").rlike(_ENDS_IN_QUOTES_PATTERN),
        "stays": ~has_quote
        | F.concat(F.lit('"'), "text").rlike(_ENDS_IN_QUOTES_PATTERN),
    }
    numbered_df = _accumulate_quote_state(
        raw_df.withColumns(line_cols).withColumn(
            "line", F.row_number().over(split_window)
        ),
        split_window,
    )
    preceding_window = split_window.rowsBetween(Window.unboundedPreceding, -1)
    boundary_cols = {
        f"end_unless_{name}": F.max(F.expr(f"if({name}, NULL, line)")).over(
            preceding_window
        )
        for name in ("opens", "stays")
    }
    return numbered_df.withColumns(boundary_cols).drop("place")


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Return each split's starting quote state, line offset, and last record boundary before it and in its file."""
    splits_df = lines_df.groupBy(_SPLIT_KEY).agg(
        F.max("line").alias("lines"),
        *(F.max_by(name, "line").alias(name) for name in ("opens", "stays")),
        *(
            F.expr(f"max(if({name}, NULL, line)) AS end_unless_{name}")
            for name in ("opens", "stays")
        ),
    )
    file_window = Window.partitionBy("request_key").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    start_cols = {
        "starts_inside": F.lag("opens", 1, False).over(file_window),
        "lines_before": F.coalesce(F.sum("lines").over(preceding_window), F.lit(0)),
    }
    last_boundary = F.max(
        F.expr("lines_before + if(starts_inside, end_unless_stays, end_unless_opens)")
    )
    boundary_cols = {
        "end_before": last_boundary.over(preceding_window),
        "final_end": last_boundary.over(Window.partitionBy("request_key")),
    }
    return (
        _accumulate_quote_state(splits_df, file_window)
        .withColumns(start_cols)
        .withColumns(boundary_cols)
        .select(*_SPLIT_KEY, *start_cols, *boundary_cols)
        .fillna(0)
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Group lines into records, numbered by their first ``line``. After an unclosed quote, each line is a record."""
    resolved_df = skew_join(
        lines_df, materialize(_summarize_splits(lines_df)), _SPLIT_KEY
    ).selectExpr(
        "request_key",
        "text",
        "lines_before + line AS line",
        "coalesce(lines_before + if(starts_inside, end_unless_stays, end_unless_opens), end_before) + 1 AS first_line",
        "if(starts_inside, stays, opens) AS goes_on",
        "final_end",
    )
    is_single_line = F.expr("line > final_end OR (line = first_line AND NOT goes_on)")
    multiline_groups = resolved_df.filter(~is_single_line).groupBy(
        "request_key", "first_line"
    )
    multiline_df = multiline_groups.agg(
        F.expr("array_join(sort_array(collect_list(struct(line, text))).text, '')")
    )
    records_df = (
        resolved_df.filter(is_single_line)
        .select("request_key", "line", "text")
        .union(multiline_df)
    )
    return records_df.withColumn("text", F.rtrim("text", F.lit("\r\n"))).filter(
        "text != ''"
    )


class CsvFiles:
    """Reads selected CSV files in a folder as records. ``header_map`` maps source header names to column names."""

    def __init__(
        self,
        folder: Location,
        file_names: Sequence[str],
        header_map: Mapping[str, str] | None = None,
    ) -> None:
        def resolve_column_name(name: Column) -> Column:
            alias_matches = (
                F.when(name == alias, column)
                for alias, column in (header_map or {}).items()
            )
            return F.coalesce(*alias_matches, name)

        self._records = _assemble_records(materialize(_read_lines(folder, file_names)))
        first_records_df = self._records.groupBy("request_key").agg(
            F.min(F.struct("line", "text")).alias("first")
        )
        header = F.transform(split_cells("first.text"), resolve_column_name).alias(
            "header"
        )
        self._headers = materialize(
            first_records_df.select(
                "request_key", F.col("first.line").alias("header_line"), header
            )
        )

    def column_names(self) -> list[str]:
        """Return the distinct column names across all file headers, sorted."""
        return get_header_names(self._headers)

    def records(
        self, types: Mapping[str, str], keep: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Return one typed row per record, like ``csv_files.csv_records``. ``request_key`` holds the file name.

        ``record_number`` is the offset of the record's first line from the header line.
        """
        records_df = skew_join(
            self._records, with_column_positions(self._headers, types), "request_key"
        ).filter("line > header_line")
        record_cols = {
            "record_number": F.expr("line - header_line"),
            "_cells": split_cells("text"),
        }
        return cast_records(records_df.withColumns(record_cols), types, keep)
