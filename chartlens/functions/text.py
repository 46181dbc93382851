"""Match keys, hashed IDs and text normalization helpers."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def match_key(text: Column | str) -> Column:
    """Lowercase the text and keep only ``a-z`` and ``0-9``. Null and entirely non-Latin text give an empty key."""
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+", "")


def wide_key(text: Column | str) -> Column:
    """Normalize text like :func:`match_key`, but keep all Unicode letters and digits."""
    return F.regexp_replace(
        F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{Nd}]+", ""
    )


def hashed_track_id(
    artist: Column | str,
    title: Column | str,
    key: Callable[[Column | str], Column] = match_key,
) -> Column:
    """Build a deterministic track ID that ignores case and punctuation.

    With the default key, an artist's entirely non-Latin titles collide on one ID; ``key=wide_key`` distinguishes them.
    """
    digest = F.sha1(F.concat_ws("|", key(artist), key(title)))
    return F.concat(F.lit("trk_"), F.substring(digest, 1, 12))


def matches_any(text: Column | str, patterns: Iterable[str]) -> Column:
    """Check whether the text contains any pattern, ignoring case. A space in a pattern matches optional whitespace."""
    combined_pattern = "|".join(pattern.replace(" ", r"\s*") for pattern in patterns)
    if not combined_pattern:
        return F.lit(False)
    return F.coalesce(F.rlike(text, F.lit(f"(?iU){combined_pattern}")), F.lit(False))


def drop_empty_tokens(tokens: Column | str) -> Column:
    """Remove nulls and empty strings from an array. A null array becomes an empty array."""
    return F.array_remove(F.array_compact(F.coalesce(tokens, F.array())), "")
