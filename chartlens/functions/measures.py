"""Shared arithmetic for shares, rates and scores."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def clip_at_zero(value: Column | str) -> Column:
    """Replace null and negative values with 0."""
    return F.greatest(value, F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, numerator / denominator)


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round the binary floating-point value half to even, so 203 / 200, which is just under 1.015, becomes 1.01.

    ``bround`` rounds the shortest decimal representation instead, which is much slower and would give 1.02.
    """
    scale = 10**decimals
    return F.rint((F.col(value) if isinstance(value, str) else value) * scale) / scale


def percent(part: Column, total: Column) -> Column:
    """Compute a percentage, rounded half to even to one decimal place. Dividing last preserves exact ties."""
    return F.rint(part * 1000 / total) / 10


def min_max(value: Column, min_value: Column, max_value: Column) -> Column:
    """Min-max normalize a value to the range 0 to 1. Return 0 if the value is null or the bounds are equal."""
    return F.coalesce(safe_divide(value - min_value, max_value - min_value), F.lit(0.0))


def age_in_days(
    published_date: Column | str, as_of: Column | str, default: int
) -> Column:
    """Return the days since publication, clipped at 0, or ``default`` if the publication date is null."""
    return clip_at_zero(F.coalesce(F.datediff(as_of, published_date), F.lit(default)))


def daily_window(*partition_cols: str) -> WindowSpec:
    """Return a time-series window ordered by ``snapshot_date``, whose range frames count calendar days.

    Each series has one row per day, so partition size is bounded by the date range. All frames share one shuffle.
    """
    return Window.partitionBy(*partition_cols).orderBy(F.unix_date("snapshot_date"))


def lag_by_days(value: Column | str, days: int, *partition_cols: str) -> Column:
    """Return the value exactly ``days`` days earlier (later if negative), or null if that date has no row."""
    return F.first(value).over(daily_window(*partition_cols).rangeBetween(-days, -days))


def gain(counter_col: str, days: int, *partition_cols: str) -> Column:
    """Compute the increase in a cumulative counter over exactly ``days`` calendar days."""
    return F.col(counter_col) - lag_by_days(counter_col, days, *partition_cols)


def weekly_growth(counter_col: str, *partition_cols: str) -> Column:
    """Compute the week-over-week growth rate of a counter's gain. Return null unless last week's gain was positive."""
    last_week_gain = lag_by_days(counter_col, 7, *partition_cols) - lag_by_days(
        counter_col, 14, *partition_cols
    )
    return safe_divide(gain(counter_col, 7, *partition_cols), last_week_gain) - 1
