"""Deduplication and snapshot selection for tables with duplicate, late-arriving and corrected records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.core.frames import deduplicate_by_key
from chartlens.core.scratch import materialize
from chartlens.functions.parsing import epoch_to_utc_date

# Maximum number of 64-bit words in the Bloom filter of duplicate keys, regardless of table size.
_FILTER_WORDS = 1 << 19


def get_latest_records(
    df: DataFrame, key: Sequence[str], version: str = "row_id"
) -> DataFrame:
    """Return the latest version of each key as a single row, even if it was ingested more than once."""
    return deduplicate_by_key(df, key, F.desc(version))


def split_unique_and_duplicate_keys(
    df: DataFrame, key: Sequence[str], among: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split a stored table into rows whose key is definitely unique and rows that may be duplicates.

    Most keys in a history table occur once, so only the small second DataFrame needs the shuffle in
    :func:`get_latest_records`. The split shuffles only the key hashes and adds the repeated ones to a Bloom filter.
    All rows of a key end up in the same DataFrame, and a saturated filter only makes the second one larger.

    ``among`` is a predicate on the key. Rows that do not match it go to the second DataFrame unchecked.
    """
    should_check = F.lit(True) if among is None else among
    hashed_df = df.withColumn("_hash", F.xxhash64(*key))
    word_index = F.pmod("_hash", F.lit(_FILTER_WORDS))
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (32, 40, 48)
    )
    duplicate_hashes_df = (
        hashed_df.filter(should_check).groupBy("_hash").count().filter("count > 1")
    )
    bloom_filter_df = materialize(
        duplicate_hashes_df.groupBy(word_index.alias("_word")).agg(
            F.expr(f"bit_or({bit_mask}) AS _marks")
        )
    )
    probed_df = hashed_df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter_df), "_word", "left"
    )
    is_unique = should_check & F.expr(f"(({bit_mask}) & ~coalesce(_marks, 0L)) != 0")
    return probed_df.filter(is_unique).select(df.columns), probed_df.filter(
        ~is_unique.eqNullSafe(True)
    ).select(df.columns)


def get_latest_metrics(
    df: DataFrame, key: Sequence[str], *metric_cols: str
) -> DataFrame:
    """Return the key and metric columns of each key's latest record. Numeric columns aggregate without a sort."""
    if not metric_cols:
        return df.select(*key).distinct()
    return df.groupBy(*key).agg(
        *(F.expr(f"max_by({name}, row_id) AS {name}") for name in metric_cols)
    )


def ingestion_date() -> Column:
    """Return a row's UTC ingestion date. Rows without ``landed_at`` are assumed to arrive on their snapshot date."""
    return F.coalesce(epoch_to_utc_date(F.unix_seconds("landed_at")), "snapshot_date")


def compute_partition_stats(df: DataFrame) -> DataFrame:
    """Compute ``row_count`` and ``last_row_id`` per snapshot date, ingestion date and input partition (``_task``)."""
    annotated_df = df.withColumns(
        {"landed_on": ingestion_date(), "_task": F.spark_partition_id()}
    )
    return annotated_df.groupBy("snapshot_date", "landed_on", "_task").agg(
        F.count("*").alias("row_count"), F.max("row_id").alias("last_row_id")
    )


def newest_date(df: DataFrame) -> Column:
    """Return the latest ``snapshot_date`` as a scalar subquery."""
    return df.agg(F.max("snapshot_date")).scalar()


def get_latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot date. The filter is pushed down to the scan, which skips other dates."""
    return df.filter(F.col("snapshot_date") == newest_date(df))
