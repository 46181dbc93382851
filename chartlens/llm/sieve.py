"""Size-bounded Bloom filters stored as bitmaps, and joins that use them to avoid shuffling most rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.core.skew import skew_join

# Number of bits in the bitmaps built by Spark's bitmap functions.
PAGE_BITS = 1 << 15

_BITS_PER_KEY = 32
_MAX_BITS = 1 << 28


def build_bitmap_pages(df: DataFrame, key: Column, n_bits: int) -> DataFrame:
    """Set bit ``key`` modulo ``n_bits`` for every row, and return each non-empty ``page`` with its ``bitmap``."""
    bit_index = F.pmod(key, n_bits)
    grouped = df.groupBy(F.floor(bit_index / PAGE_BITS).alias("page"))
    return grouped.agg(F.bitmap_construct_agg(bit_index % PAGE_BITS).alias("bitmap"))


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that definitely do not.

    ``keys_df`` should be materialized. The Bloom filter is capped at 32 MB; exceeding its capacity only raises the
    false positive rate.
    """
    n_bits = min(_BITS_PER_KEY * keys_df.count() + 1, _MAX_BITS)
    key_hash = F.xxhash64(*on)
    bit_index = F.pmod(key_hash, n_bits)
    indexed_df = df.select(
        F.struct("*").alias("row"),
        F.floor(bit_index / PAGE_BITS).alias("page"),
        bit_index.alias("bit"),
    )
    joined_df = indexed_df.join(
        F.broadcast(build_bitmap_pages(keys_df, key_hash, n_bits)), "page", "left"
    )
    byte_sql = f"int(conv(hex(substring(bitmap, int(bit % {PAGE_BITS} div 8) + 1, 1)), 16, 10))"
    might_match = F.expr(f"getbit({byte_sql}, int(bit % 8)) <=> 1")
    return joined_df.filter(might_match).select("row.*"), joined_df.filter(
        ~might_match
    ).select("row.*")


def sparse_left_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join to a materialized table that matches few rows, shuffling only the rows that may match.

    ``right_df`` is never broadcast: it still grows with the corpus, and its arrays take far more memory than disk.
    """
    candidate_df, unmatched_df = split_by_bloom_filter(left_df, right_df, on)
    return skew_join(candidate_df, right_df.hint("merge"), on, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
