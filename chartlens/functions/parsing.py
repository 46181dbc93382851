"""Strict parsers for provider text. Malformed values become null regardless of the session's ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TYPE_PATTERNS = {
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "double": r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?",
    "date": rf"{_YEAR_PATTERN}-\d\d-\d\d",
}
_TRUE_VALUES = ("1", "true", "yes")
_DURATION_PATTERN = r"^PT(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?\z"
_SECONDS_PER_DAY = 86_400


def _match_or_empty(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise an empty string, which fails any later cast."""
    return F.regexp_extract(text, rf"^{pattern}\z", 0)


def parse_as(text: Column | str, spark_type: str) -> Column:
    """Parse text as a Spark type. ``12.7`` and ``1,204`` are not valid integers, and booleans are never null."""
    if spark_type == "string":
        return F.col(text) if isinstance(text, str) else text
    if spark_type == "boolean":
        return F.coalesce(F.lower(text).isin(*_TRUE_VALUES), F.lit(False))
    return _match_or_empty(text, _TYPE_PATTERNS[spark_type]).try_cast(spark_type)


def parse_count(text: Column | str, spark_type: str = "bigint") -> Column:
    """Parse a digits-only count. A hidden counter becomes null, not 0."""
    return _match_or_empty(text, r"\d+").try_cast(spark_type)


def parse_iso_timestamp_date(text: Column | str) -> Column:
    """Parse the date part of an ISO timestamp."""
    return parse_as(F.substring(text, 1, len("yyyy-MM-dd")), "date")


def parse_slash_date(text: Column | str) -> Column:
    """Parse a date in strict ``yyyy/MM/dd`` format."""
    return F.translate(
        _match_or_empty(text, rf"{_YEAR_PATTERN}/\d\d/\d\d"), "/", "-"
    ).try_cast("date")


def loose_date(text: Column | str) -> Column:
    """Parse a year, month and day separated by dots or slashes, with optional leading zeros."""
    return F.translate(
        _match_or_empty(text, rf"{_YEAR_PATTERN}[./]\d\d?[./]\d\d?"), "./", "--"
    ).try_cast("date")


def date_in_path(path: Column | str) -> Column:
    """Parse the first eight-digit segment of a path as a ``yyyyMMdd`` date."""
    segment = F.regexp_extract(path, r"(?:^|/)(\d{8})(?:/|\z)", 1)
    return parse_as(
        F.regexp_replace(segment, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3"), "date"
    )


def epoch_to_utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(epoch_seconds / _SECONDS_PER_DAY).try_cast("int")
    )


def duration_seconds(text: Column | str) -> Column:
    """Convert an ISO duration of whole hours, minutes and seconds to seconds. Return null if it has a day component."""
    duration = F.trim(text)
    hours, minutes, seconds = (
        F.coalesce(
            F.regexp_extract(duration, _DURATION_PATTERN, group).try_cast("double"),
            F.lit(0.0),
        )
        for group in (1, 2, 3)
    )
    return F.when(
        duration.rlike(_DURATION_PATTERN),
        (hours * 3600 + minutes * 60 + seconds).try_cast("int"),
    )
