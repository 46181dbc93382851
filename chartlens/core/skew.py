"""Joins and repartitioning for skewed keys, such as an artist, an agency or a missing ID."""

from collections.abc import Mapping, Sequence
from datetime import date
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows per task: enough to justify a separate task and output file, but few enough to sort and aggregate in memory.
_MIN_ROWS_PER_TASK = 50_000
_MOST_TASK_ROWS = 750_000


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that Spark can always split a hot key in ``rows`` across several tasks.

    A small side is broadcast as usual. Otherwise adaptive query execution (AQE) splits skewed partitions, but only if
    the join reads both sides directly from a shuffle and no downstream operator relies on its partitioning. A side
    that was just deduplicated on the join key breaks that rule, since Spark reuses its shuffle. Adding the key's hash
    to the join key leaves the result unchanged and gives the join a partitioning that no upstream or downstream
    operator shares. The hash comes first so that the join's sorts rarely have to compare the keys themselves.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if any(
        rows.schema[name].dataType != other.schema[name].dataType for name in join_keys
    ):
        raise TypeError(
            f"{', '.join(join_keys)} must have the same type on both sides, or equal keys would hash differently"
        )
    key_hash = F.hash(*join_keys)
    return (
        rows.withColumn("_tag", key_hash)
        .join(other.withColumn("_tag", key_hash), ["_tag", *join_keys], how)
        .drop("_tag")
    )


def repartition_by_date(
    rows: DataFrame,
    row_counts: Mapping[date, int],
    together: Sequence[str],
    date_col: str = "snapshot_date",
) -> DataFrame:
    """Repartition so that each partition (``_task``) holds one date, co-locating rows with equal ``together`` values.

    Each date gets a number of partitions based on its approximate row count. Dates missing from ``row_counts`` go to
    the first partition. Windows and aggregations that include ``_task`` in their keys, and a subsequent write
    partitioned by date, need no further shuffle.
    """
    rows_per_core = (
        sum(row_counts.values()) / rows.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_partition = min(max(rows_per_core, _MIN_ROWS_PER_TASK), _MOST_TASK_ROWS)
    map_entries, total_partitions = [], 0
    for day, row_count in sorted(row_counts.items()):
        num_partitions = max(ceil(row_count / rows_per_partition), 1)
        map_entries.append(
            f"DATE '{day}', named_struct('start', {total_partitions}, 'tasks', {num_partitions})"
        )
        total_partitions += num_partitions
    partition_range = f"CAST(map({', '.join(map_entries)}) AS map<date, struct<start int, tasks int>>)[{date_col}]"
    partition_id = F.expr(
        f"coalesce({partition_range}.start + pmod(hash({', '.join(together)}), {partition_range}.tasks), 0)"
    )
    return rows.withColumn("_task", partition_id).repartitionById(
        max(total_partitions, 1), "_task"
    )


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before a step that multiplies rows, since Spark sizes tasks by their input."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
