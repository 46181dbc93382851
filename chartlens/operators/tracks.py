"""Build the track master from the crosswalk and resolve chart titles and videos to track IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.core.frames import deduplicate_by_key, union_all
from chartlens.core.scratch import materialize
from chartlens.core.skew import skew_join
from chartlens.functions.measures import zero_if_null
from chartlens.functions.text import (
    drop_empty_tokens,
    hashed_track_id,
    match_key,
    wide_key,
)
from chartlens.operators.attribution import usable
from chartlens.operators.containment import join_contained

# Minimum key lengths for substring matches against chart titles and video titles, respectively.
_MIN_PARTIAL_TITLE_LENGTH = 4
_MIN_VIDEO_TITLE_LENGTH = 3
# The ID join and the title join each imply one of these filters. Applying both up front lets them reuse one shuffle.
_IS_NAMED_VIDEO = "video_id IS NOT NULL AND artist_name IS NOT NULL"

# Video scoring weights, in views: the official-title bonus outweighs any view count, and each list has a penalty.
_OFFICIAL_TITLE_PATTERN = "M/V|MV|Official"
_OFFICIAL_BONUS = 10**12
_LIST_PENALTIES = {"hot_mv": 0, "top_views": 1_000_000, "recent": 2_000_000}
_OTHER_LIST_PENALTY = 3_000_000


def active(tracks: DataFrame) -> DataFrame:
    """Return the tracks eligible for ranking. A null status is treated as active."""
    return tracks.filter("status IS NULL OR status = 'active'")


def _master_sort_order() -> Column:
    """Return the track master's sort key, used to break ties between equally good matches."""
    return F.struct("agency", "artist_name_en", "track_name", "track_id")


def resolve_titles(titles: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add ``track_id`` and ``method`` to rows with an ``artist_name_master`` and a ``track_name``.

    Titles are matched to the artist's active tracks by key (``exact``), then by substring in either direction, e.g.
    for remixes (``contains``). Unmatched titles fall back to the ID that the master would generate (``hashed``).
    """
    title_cols = ["artist_name_master", "track_name"]
    match_keys = {
        "artist_key": match_key("artist_name_master"),
        "title_key": match_key("track_name"),
    }
    track_lookup = (
        active(tracks)
        .groupBy(
            match_key("artist_name_en").alias("artist_key"),
            match_key("track_name").alias("track_key"),
        )
        .agg(
            F.min(_master_sort_order()).alias("first_track"),
            F.max(_master_sort_order()).alias("last_track"),
        )
    )
    keyed_titles = titles.select(title_cols).distinct().withColumns(match_keys)
    matches = (
        join_contained(
            keyed_titles,
            track_lookup,
            "artist_key",
            _MIN_PARTIAL_TITLE_LENGTH,
            either_way=True,
            or_equal=True,
        )
        .groupBy(title_cols)
        .agg(
            F.expr(
                "max(if(title_key = track_key, last_track.track_id, NULL)) AS exact_id"
            ),
            F.min("first_track")["track_id"].alias("partial_id"),
        )
    )
    joined = titles.join(materialize(matches), title_cols, "left")
    method = (
        F.when(F.isnotnull("exact_id"), "exact")
        .when(F.isnotnull("partial_id"), "contains")
        .otherwise("hashed")
    )
    return joined.select(
        *titles.columns,
        F.coalesce(
            "exact_id",
            "partial_id",
            hashed_track_id("artist_name_master", "track_name"),
        ).alias("track_id"),
        method.alias("method"),
    )


def get_charted_titles(entries: DataFrame) -> DataFrame:
    """Return the distinct chart titles attributed to an artist, with the number of chart entries for each."""
    attributed = entries.dropna(subset=["artist_name_master", "track_name"])
    return attributed.groupBy("artist_name_master", "track_name").agg(
        F.count("*").alias("chart_rows")
    )


def find_id_collisions(titles: DataFrame) -> DataFrame:
    """Find hashed ID collisions in :func:`get_charted_titles` output, caused by keys dropping non-Latin characters."""
    return (
        titles.groupBy(
            hashed_track_id("artist_name_master", "track_name").alias("track_id")
        )
        .agg(
            F.min("artist_name_master").alias("artist_name"),
            F.sort_array(F.collect_set(wide_key("track_name"))).alias("wide_keys"),
            F.sum("chart_rows").alias("chart_rows"),
        )
        .filter("size(wide_keys) > 1")
    )


def match_videos_to_tracks(videos: DataFrame, tracks: DataFrame) -> DataFrame:
    """Match each combination of video ID, artist and title to an active track.

    A match on the stored video ID takes precedence; otherwise the title must contain one of the artist's track names.
    Titles are deduplicated across days and lists before matching.
    """
    tracks = active(tracks)
    titles = (
        videos.select("video_id", "artist_name", "title")
        .filter(_IS_NAMED_VIDEO)
        .distinct()
    )
    keyed_titles = titles.withColumn("title_key", match_key("title"))
    tracks_by_video_id = (
        tracks.dropna(subset="youtube_video_id")
        .groupBy(F.col("youtube_video_id").alias("video_id"))
        .agg(F.max(_master_sort_order()).alias("track"))
    )
    tracks_by_title = tracks.groupBy(
        F.col("artist_name_en").alias("artist_name"),
        match_key("track_name").alias("track_key"),
    ).agg(F.min(_master_sort_order()).alias("track"))
    matches = union_all(
        [
            skew_join(keyed_titles, tracks_by_video_id, "video_id").withColumn(
                "by_title", F.lit(False)
            ),
            join_contained(keyed_titles, tracks_by_title, "artist_name").withColumn(
                "by_title", F.lit(True)
            ),
        ]
    )
    return matches.groupBy("video_id", "artist_name", "title").agg(
        F.expr("min(struct(by_title, track)).track.track_id AS track_id")
    )


def compute_daily_counters(videos: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the view, like and comment counts of each track's most-viewed video per day.

    Expects current video rows and the output of :func:`match_videos_to_tracks`.
    """
    matches = matches.selectExpr(
        "video_id AS owned_id",
        "artist_name AS owner",
        "title AS owned_title",
        "track_id",
    )
    track_videos = videos.join(
        matches,
        F.expr("video_id = owned_id AND artist_name = owner AND title <=> owned_title"),
    )
    most_viewed = deduplicate_by_key(
        track_videos,
        ["snapshot_date", "track_id"],
        zero_if_null("view_count").desc(),
        "video_id",
        F.desc("row_id"),
    )
    return most_viewed.select(
        "snapshot_date",
        "track_id",
        "video_id",
        "view_count",
        "like_count",
        "comment_count",
    )


def suggest_videos(tracks: DataFrame, videos: DataFrame) -> DataFrame:
    """Add the ``video_id`` and ``score`` of each track's highest-scoring video in a single daily snapshot."""
    penalty_map = F.create_map(
        *(F.lit(item) for pair in _LIST_PENALTIES.items() for item in pair)
    )
    score = (
        zero_if_null("view_count")
        + F.when(
            F.col("title").rlike(_OFFICIAL_TITLE_PATTERN), _OFFICIAL_BONUS
        ).otherwise(0)
        - F.coalesce(
            F.try_element_at(penalty_map, "selection"), F.lit(_OTHER_LIST_PENALTY)
        )
        - F.col("list_rank")
    )
    scored_videos = videos.select(
        F.col("artist_name").alias("artist_name_en"),
        match_key("title").alias("title_key"),
        F.struct(score.alias("score"), "video_id").alias("video"),
    )
    join_keys = ["artist_name_en", "track_key"]
    keyed_tracks = tracks.withColumn("track_key", match_key("track_name"))
    best_videos = (
        join_contained(
            scored_videos,
            keyed_tracks.select(join_keys).distinct(),
            "artist_name_en",
            _MIN_VIDEO_TITLE_LENGTH,
        )
        .groupBy(join_keys)
        .agg(F.max("video").alias("video"))
    )
    return skew_join(keyed_tracks, best_videos, join_keys, "left").select(
        *tracks.columns, "video.video_id", "video.score"
    )


def build_canonical_groups(crosswalk: DataFrame) -> DataFrame:
    """Group provider track IDs by hashed ID. The longest title is canonical because it is the least abbreviated."""
    with_title = usable(crosswalk).withColumn(
        "title", F.coalesce("track_name", "observed_track_name")
    )
    return (
        with_title.dropna(subset="title")
        .groupBy(hashed_track_id("artist_name_en", "title").alias("track_id"))
        .agg(
            F.max_by("artist_name_en", F.struct("platform", "external_track_id")).alias(
                "artist_name_en"
            ),
            F.min_by("title", F.struct(-F.length("title"), "title")).alias(
                "track_name"
            ),
            F.sort_array(F.collect_set("platform")).alias("platforms"),
            F.count("*").alias("external_ids"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def merge_master(
    tracks: DataFrame, groups: DataFrame, roster: DataFrame, videos: DataFrame
) -> DataFrame:
    """Upsert the output of :func:`build_canonical_groups` into the track master.

    Curated values take precedence, nulls are filled and no tracks are deleted.
    """
    updates = (
        suggest_videos(groups, videos)
        .transform(
            skew_join,
            roster.select("artist_name_en", "agency", "sub_agency"),
            "artist_name_en",
            "left",
        )
        .select("track_id", F.struct("*").alias("found"))
    )
    platforms = drop_empty_tokens("found.platforms")
    chart_reasons = F.transform(
        platforms, lambda platform: F.concat(F.lit("chart:"), platform)
    )
    merge_exprs = {
        "artist_name_en": F.col("found.artist_name_en"),
        "track_name": F.coalesce("track_name", "found.track_name"),
        "agency": F.coalesce("agency", "found.agency"),
        "sub_agency": F.coalesce("sub_agency", "found.sub_agency"),
        "track_type": F.coalesce("track_type", F.lit("chart")),
        "status": F.coalesce("status", F.lit("active")),
        "youtube_video_id": F.coalesce("youtube_video_id", "found.video_id"),
        "platforms": F.sort_array(
            F.array_union(platforms, drop_empty_tokens("platforms"))
        ),
        "selection_reason": F.array_union(
            chart_reasons, drop_empty_tokens("selection_reason")
        ),
        "first_seen": F.least("first_seen", "found.first_seen"),
        "last_seen": F.greatest("last_seen", "found.last_seen"),
    }
    needs_youtube_tag = """
        found IS NOT NULL AND youtube_video_id IS NOT NULL
        AND NOT exists(selection_reason, reason -> contains(reason, 'youtube'))
    """
    tag_exprs = {
        name: F.array_union(name, F.array(F.lit("youtube")))
        for name in ("platforms", "selection_reason")
    }
    merged = _update(
        tracks.join(updates, "track_id", "full"), F.isnotnull("found"), merge_exprs
    )
    return _update(merged, F.expr(needs_youtube_tag), tag_exprs).select(tracks.columns)


def _update(df: DataFrame, condition: Column, updates: dict[str, Column]) -> DataFrame:
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def coverage(tracks: DataFrame) -> DataFrame:
    """Count tracks in total, with a video, with artwork and per platform."""
    totals = tracks.agg(
        F.count("*").alias("all"),
        F.count("youtube_video_id").alias("with_video"),
        F.count("artwork_url").alias("with_artwork"),
    )
    platforms = tracks.select(
        F.explode(F.array_distinct(drop_empty_tokens("platforms"))).alias("label")
    )
    return union_all(
        [
            totals.unpivot(
                [F.lit("tracks").alias("metric")], totals.columns, "label", "total"
            ),
            platforms.groupBy(F.lit("platform").alias("metric"), "label").agg(
                F.count("*").alias("total")
            ),
        ]
    )
