"""Point-in-time lookups over overlapping date intervals, without a per-key cross join of intervals and dates.

Dates are split into aligned (dyadic) *blocks* of 1, 2, 4, ... days, as in a segment tree. An interval decomposes into
at most two blocks of each size, and a date falls in exactly one of each. Intervals are aggregated per block, and dates
are then joined to their blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlens.core.frames import union_all
from chartlens.core.scratch import materialize
from chartlens.core.skew import skew_join


def _split_into_dyadic_blocks(intervals_df: DataFrame) -> DataFrame:
    """Explode each bounded interval into one row per ``block``. A block at a given ``level`` spans 2^level days."""
    level_expr = (
        "explode(sequence(0, length(bin(datediff(valid_to, valid_from))) - 1)) AS level"
    )
    block_bounds = {
        "low": F.expr("-shiftright(-unix_date(valid_from), level)"),
        "high": F.expr("shiftright(unix_date(valid_to), level)"),
    }
    # Only the first and last blocks can lack the sibling needed to merge into a block at the next level.
    unpaired_block_expr = "explode(array(if(low & 1 = 1, low, NULL), if(high & 1 = 1, high - 1, NULL))) AS block"
    block_ranges_df = (
        intervals_df.dropna(subset="valid_to")
        .selectExpr("*", level_expr)
        .withColumns(block_bounds)
        .filter("low < high")
    )
    return block_ranges_df.selectExpr("*", unpaired_block_expr).dropna(subset="block")


def max_over_active_intervals(
    intervals_df: DataFrame, key_cols: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Return each key's maximum active value on every date that one of its intervals starts or ends, or null if none.

    Keys must be non-null. Intervals are half-open, ``[valid_from, valid_to)``, and a null ``valid_to`` is open-ended.
    The result has the date in ``valid_from`` and the value in ``output_col``.
    """
    max_value = F.max(output_col).alias(output_col)
    deduped_df = materialize(
        intervals_df.groupBy(*key_cols, "valid_from", "valid_to").agg(
            F.max(value).alias(output_col)
        )
    )
    block_max_df = (
        _split_into_dyadic_blocks(deduped_df)
        .groupBy(*key_cols, "level", "block")
        .agg(max_value)
    )
    boundary_date = F.explode(F.array_compact(F.array("valid_from", "valid_to"))).alias(
        "valid_from"
    )
    open_ended_value = F.when(F.isnull("valid_to"), F.col(output_col)).alias("lasting")
    boundaries_df = (
        deduped_df.select(*key_cols, boundary_date, open_ended_value)
        .groupBy(*key_cols, "valid_from")
        .agg(F.max("lasting").alias("lasting"))
    )
    probes_df = skew_join(
        boundaries_df.drop("lasting"),
        block_max_df.select(*key_cols, "level").distinct(),
        key_cols,
    )
    probe_blocks_df = probes_df.withColumn(
        "block", F.expr("shiftright(unix_date(valid_from), level)")
    )
    candidates_df = union_all(
        [
            boundaries_df,
            skew_join(probe_blocks_df, block_max_df, [*key_cols, "level", "block"]),
        ]
    )
    boundary_max_df = candidates_df.groupBy(*key_cols, "valid_from").agg(
        max_value, F.max("lasting").alias("lasting")
    )
    open_ended_running_max = F.max("lasting").over(
        Window.partitionBy(*key_cols).orderBy("valid_from")
    )
    return boundary_max_df.select(
        *key_cols,
        "valid_from",
        F.greatest(output_col, open_ended_running_max).alias(output_col)
    )
