"""Generic DataFrame transformations: top-N per group, deduplication, array explosion and schema alignment."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Key columns that have few distinct values regardless of table size.
_LOW_CARDINALITY_COLUMNS = ("platform", "snapshot_date", "run_date", "as_of")


def order_keys_by_cardinality(key_cols: Iterable[str]) -> list[str]:
    """Move low-cardinality key columns last to speed up the sort in a window, join or aggregation.

    Spark stores a prefix of the first sort column next to each row pointer and only fetches rows when prefixes tie.
    """
    return sorted(key_cols, key=lambda name: name in _LOW_CARDINALITY_COLUMNS)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so a large group is never sent to one task in full.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*order_keys_by_cardinality(group_cols)).orderBy(*order)
    )
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit:d}")


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], *order: Column | str
) -> DataFrame:
    """Keep the first row per key in the given order. Null keys are treated as equal."""
    return top_n_per_group(df, key_cols, order, 1, "_first").drop("_first")


def explode_with_position(
    df: DataFrame, array_col: Column | str, position_col: str, item_col: str = "item"
) -> DataFrame:
    """Explode an array into one row per element, with its 1-based position.

    For a plain ``posexplode``, Spark infers a non-empty filter on the array and pushes it below the expression that
    builds the array, so a JSON or CSV payload would be parsed three times. ``posexplode_outer`` parses it once.
    """
    exploded_df = df.select(
        "*", F.posexplode_outer(array_col).alias(position_col, item_col)
    )
    return exploded_df.filter(f"{position_col} IS NOT NULL").withColumn(
        position_col, F.expr(f"{position_col} + 1")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the given columns, in order, filling missing columns with null."""
    existing_cols = {name.lower() for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({name if name.lower() in existing_cols else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        )
    )
