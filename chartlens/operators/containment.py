"""Join titles to tracks by substring match, avoiding a full cross join per artist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.core.frames import union_all
from chartlens.core.scratch import materialize
from chartlens.core.skew import repartition_across_cores, skew_join

# Up to this many tracks, comparing a title with each track is cheaper than splitting it into n-grams.
SMALL_CATALOGUE_THRESHOLD = 128
_MAX_ANCHOR_LENGTH = 64


def join_contained(
    titles: DataFrame,
    catalogue: DataFrame,
    artist_column: str,
    min_length: int = 1,
    either_way: bool = False,
    small_catalogue: int = SMALL_CATALOGUE_THRESHOLD,
    or_equal: bool = False,
) -> DataFrame:
    """Join each title to the same artist's tracks whose ``track_key`` is a substring of its ``title_key``.

    With ``either_way``, the title key may also be a substring of the track key. The substring must have at least
    ``min_length`` characters (1 or more); with ``or_equal``, shorter keys still match on equality. Each matching pair
    is returned once. Artists with at most ``small_catalogue`` tracks are joined directly, which bounds the comparisons
    per title; larger catalogues use an n-gram index.
    """
    track_length_filter, title_length_filter = (
        f"length({key}) >= {min_length:d}" for key in ("track_key", "title_key")
    )
    catalogue = materialize(
        (catalogue if or_equal else catalogue.filter(track_length_filter)).dropna(
            subset=[artist_column]
        )
    )
    match_condition = f"title_key = track_key OR ({track_length_filter} AND contains(title_key, track_key))"
    if either_way:
        match_condition += (
            f" OR ({title_length_filter} AND contains(track_key, title_key))"
        )
    skewed_artists = materialize(
        catalogue.groupBy(artist_column)
        .count()
        .filter(F.col("count") > small_catalogue)
        .select(artist_column)
    )
    if skewed_artists.isEmpty():
        return skew_join(titles, catalogue, artist_column).filter(match_condition)

    titles = materialize(titles)
    skewed_tracks = materialize(
        skew_join(catalogue, skewed_artists, artist_column, "left_semi")
    )
    matches = [
        skew_join(
            titles,
            skew_join(catalogue, skewed_artists, artist_column, "left_anti"),
            artist_column,
        ).filter(match_condition),
        _join_on_anchors(
            titles,
            "title_key",
            skewed_tracks.filter(track_length_filter),
            "track_key",
            artist_column,
        ),
    ]
    if or_equal:
        short_key_tracks = skewed_tracks.filter(
            f"NOT {track_length_filter}"
        ).withColumn("title_key", F.col("track_key"))
        matches.append(
            skew_join(titles, short_key_tracks, [artist_column, "title_key"])
        )
    if either_way:
        skewed_titles = skew_join(
            titles.filter(title_length_filter),
            skewed_artists,
            artist_column,
            "left_semi",
        )
        reverse_matches = _join_on_anchors(
            skewed_tracks, "track_key", skewed_titles, "title_key", artist_column
        )
        matches.append(reverse_matches.filter("title_key != track_key"))
    return union_all(matches)


def _join_on_anchors(
    texts: DataFrame,
    text_column: str,
    phrases: DataFrame,
    phrase_column: str,
    artist_column: str,
) -> DataFrame:
    """Join texts to the phrases they contain, using equi-joins that never produce a non-matching pair.

    A phrase's anchor is its longest prefix with a power-of-two length, capped at ``_MAX_ANCHOR_LENGTH``. A text that
    contains the phrase also contains its anchor, so n-grams of those few widths locate every candidate start offset.
    At each offset, a substring is extracted for each phrase length under that anchor and joined on the full phrase.
    """
    anchor_width = F.expr(
        f"least(shiftleft(1, length(bin(length({phrase_column}))) - 1), {_MAX_ANCHOR_LENGTH})"
    )
    anchor_widths = phrases.select(
        artist_column, anchor_width.alias("_width")
    ).distinct()
    anchors = phrases.select(
        artist_column,
        F.left(phrase_column, anchor_width).alias("_anchor"),
        F.length(phrase_column).alias("_size"),
    ).distinct()
    ngrams = (
        repartition_across_cores(skew_join(texts, anchor_widths, artist_column))
        .filter(f"_width <= length({text_column})")
        .withColumn(
            "_at", F.expr(f"explode(sequence(1, length({text_column}) - _width + 1))")
        )
        .withColumn("_anchor", F.substr(text_column, "_at", "_width"))
    )
    # Size estimates ignore the fan-out from exploding texts into n-grams, so force a sort-merge join over a broadcast.
    candidates = (
        skew_join(ngrams, anchors.hint("merge"), [artist_column, "_anchor"])
        .withColumn(phrase_column, F.substr(text_column, "_at", "_size"))
        .filter(
            f"length({phrase_column}) = _size AND instr({text_column}, {phrase_column}) = _at"
        )
    )
    return skew_join(
        candidates.select(*texts.columns, phrase_column),
        phrases,
        [artist_column, phrase_column],
    )
