"""Exact nearest-neighbor search over names by edit distance, without a cross join.

Both sides generate *signatures* (blocking keys) such that any two keys within the distance threshold share at least
one. Only pairs that share a signature are compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.core.frames import top_n_per_group
from chartlens.core.skew import repartition_across_cores, skew_join
from chartlens.functions.text import match_key

_MIN_KEY_LENGTH = 4
# Longer keys have too many deletion variants to enumerate, and their segments are selective enough to join on.
_LONG_KEY_LENGTH = 64
_SEGMENT_LENGTH = 8


def _build_deletion_signatures(df: DataFrame, key: str, max_distance: int) -> DataFrame:
    """Generate a ``signature`` for each variant of a key with up to ``max_distance`` characters deleted.

    ``cuts`` encodes the deleted positions.
    """
    variants = df.selectExpr("*", f"{key} AS variant", "1 AS cut", "0L AS cuts")
    for _ in range(max_distance):
        # Delete from left to right so each set of positions is generated once. A position past the end is a no-op.
        variants = variants.withColumn(
            "cut", F.expr("explode(sequence(cut, length(variant) + 1))")
        ).withColumns(
            {
                "cuts": F.expr("if(cut > length(variant), cuts, cuts * 256 + cut)"),
                "variant": F.expr("overlay(variant PLACING '' FROM cut FOR 1)"),
            }
        )
    return variants.selectExpr(*df.columns, "xxhash64(variant) AS signature", "cuts")


def _build_segment_signatures(
    df: DataFrame, key: str, max_distance: int, slack: int
) -> DataFrame:
    """Split each long key into more than ``max_distance`` consecutive segments and generate a ``signature`` for each.

    A nonzero ``slack`` also generates signatures to match keys whose length and segment offsets differ by up to
    ``slack`` characters.
    """
    width = min(_SEGMENT_LENGTH, _LONG_KEY_LENGTH // (max_distance + 1))
    segment_expr = f"substr({key}, 1 + part * {width} + shift, {width})"
    return (
        df.selectExpr(
            "*",
            f"explode(sequence(length({key}) - {slack}, length({key}) + {slack})) AS size",
        )
        .filter(f"size > {_LONG_KEY_LENGTH}")
        .selectExpr("*", f"explode(sequence(0, int(size div {width}) - 1)) AS part")
        .selectExpr("*", f"explode(sequence(-{slack}, {slack})) AS shift")
        .selectExpr(*df.columns, f"xxhash64(size, part, {segment_expr}) AS signature")
    )


def _select_rarest_segments(
    names: DataFrame, probe_segments: DataFrame, max_distance: int
) -> DataFrame:
    """Select the ``max_distance + 1`` segments of each long name that are least frequent among the probes.

    By the pigeonhole principle, at least one of any ``max_distance + 1`` segments is unchanged in a match, so the join
    can skip high-frequency segments.
    """
    signature_counts = probe_segments.groupBy("signature").count().hint("merge")
    segments = skew_join(
        _build_segment_signatures(names.distinct(), "name_key", max_distance, slack=0),
        signature_counts,
        "signature",
        "left",
    )
    return top_n_per_group(
        segments,
        ["name", "name_key"],
        [F.asc_nulls_first("count"), "signature"],
        max_distance + 1,
        "place",
    )


def _sharing_a_signature(probes: DataFrame, names: DataFrame) -> DataFrame:
    # Force a sort-merge join: size estimates ignore the explode into signatures and could wrongly trigger a broadcast.
    return probes.join(names.hint("merge"), "signature").select(
        "probe_key", "name", "name_key"
    )


def find_nearest_keys(
    probes: DataFrame, names: DataFrame, max_distance: int, shown: int
) -> DataFrame:
    """Return up to ``shown`` nearest names for each ``probe_key``, by Levenshtein ``distance`` to their ``name_key``.

    Names that differ only at the same deleted positions are equidistant from any probe that requires substitutions at
    those positions. Only the first ``shown`` of them can appear in its results, so the rest are pruned for that
    signature. This bounds the cost of large groups of near-duplicate names.
    """
    probes = repartition_across_cores(probes.select("probe_key").distinct())
    names = repartition_across_cores(names.select("name", "name_key"))
    short_name_signatures = _build_deletion_signatures(
        names.filter(F.length("name_key") <= _LONG_KEY_LENGTH), "name_key", max_distance
    )
    short_pairs = _sharing_a_signature(
        _build_deletion_signatures(
            probes.filter(F.length("probe_key") <= _LONG_KEY_LENGTH + max_distance),
            "probe_key",
            max_distance,
        ),
        top_n_per_group(
            short_name_signatures, ["signature", "cuts"], ["name"], shown, "place"
        ),
    )
    probe_segments = _build_segment_signatures(
        probes, "probe_key", max_distance, slack=max_distance
    )
    long_pairs = _sharing_a_signature(
        probe_segments, _select_rarest_segments(names, probe_segments, max_distance)
    )
    distance = F.levenshtein("probe_key", "name_key", max_distance).alias("distance")
    matches = (
        short_pairs.union(long_pairs)
        .select("probe_key", "name", distance)
        .filter("distance >= 0")
        .distinct()
    )
    return top_n_per_group(
        matches, ["probe_key"], ["distance", "name"], shown, "candidate_rank"
    )


def find_nearest_names(
    crosswalk: DataFrame, roster: DataFrame, max_distance: int = 2, shown: int = 3
) -> DataFrame:
    """Return the roster names closest to each unmatched artist ID's observed name, comparing their match keys."""
    unmatched = (
        crosswalk.filter("match_status = 'unmatched'")
        .select(
            "platform",
            "external_artist_id",
            "observed_name",
            match_key("observed_name").alias("probe_key"),
        )
        .filter(F.length("probe_key") >= _MIN_KEY_LENGTH)
    )
    names = (
        roster.selectExpr("artist_name_en AS name")
        .distinct()
        .withColumn("name_key", match_key("name"))
        .filter(F.length("name_key") >= _MIN_KEY_LENGTH)
    )
    return skew_join(
        unmatched, find_nearest_keys(unmatched, names, max_distance, shown), "probe_key"
    ).selectExpr(
        "platform",
        "external_artist_id",
        "candidate_rank",
        "observed_name",
        "name AS artist_name_en",
        "distance",
    )
