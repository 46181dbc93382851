"""Distributed row numbering for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlens.core.scratch import materialize
from chartlens.core.skew import skew_join


def add_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number, globally or within groups of non-null keys. The ordering must have no ties.

    A window would sort each group in a single task. Instead, a range-partitioned sort distributes the rows, and each
    row's number is its position in its partition plus the row count of all preceding partitions.
    """
    sorted_df = df.orderBy(*within, *order)
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                "_task": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("_task").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - min_id
        next_row_number += row_count
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_task]"
    )
    numbered_df = indexed_df.withColumn(
        output_col, F.col(output_col) + partition_offset
    ).drop("_task")
    if not within:
        return numbered_df
    group_starts_df = numbered_df.groupBy(*within).agg(
        F.min(output_col).alias("_start")
    )
    return (
        skew_join(numbered_df, group_starts_df, within)
        .withColumn(output_col, F.expr(f"{output_col} - _start + 1"))
        .drop("_start")
    )


def add_group_row_number(
    df: DataFrame,
    row_number_col: str,
    group_cols: Sequence[str],
    output_col: str,
    stretch: int = 1 << 18,
) -> DataFrame:
    """Add a 1-based row number within groups of non-null keys, ordered by the global ``row_number_col``.

    To avoid a second range-partitioned sort, a window numbers the rows within buckets of ``stretch`` consecutive
    global row numbers, and the group's row count in the preceding buckets is added as an offset.
    """
    bucket_cols = [*group_cols, "_stretch"]
    bucketed_df = df.withColumn("_stretch", F.expr(f"{row_number_col} div {stretch:d}"))
    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_stretch")
    )
    offsets_df = (
        bucketed_df.groupBy(bucket_cols)
        .count()
        .select(*bucket_cols, (running_count - F.col("count")).alias("_before"))
    )
    numbered_df = bucketed_df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(bucket_cols).orderBy(row_number_col)),
    )
    return numbered_df.join(offsets_df, bucket_cols).select(
        *df.columns, F.expr(f"_before + {output_col} AS {output_col}")
    )
