"""Resolve provider artist and track IDs to roster names, and maintain the artist and track crosswalks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.core.frames import order_keys_by_cardinality, deduplicate_by_key
from chartlens.core.skew import skew_join
from chartlens.functions.text import match_key
from chartlens.operators.attribution import (
    ACCEPTED_MATCH_FILTER,
    get_store_id_owners,
    usable,
)
from chartlens.rules import STORE_PLATFORM

# Confirmed rows with an artist name were verified manually or by strong evidence. Later runs must not reassign them.
_CONFIRMED_MATCH_FILTER = "match_status = 'confirmed' AND artist_name_en IS NOT NULL"
_RECENCY_EXPR = f"unix_date(snapshot_date) * {2**64} + row_id"


def _latest_non_null(column: str) -> Column:
    """Aggregate to the latest non-null value, so a name missing from the provider never overwrites an earlier one."""
    return F.max_by(column, F.when(F.isnotnull(column), F.col("recency")))


def sightings(
    entries: DataFrame, *group_columns: str, recency: str = _RECENCY_EXPR
) -> DataFrame:
    """Aggregate chart history into distinct combinations of IDs and names, each with its date range and recency.

    Recency encodes the snapshot date and row ID as one number. This lets the full-history scan use hash aggregation,
    which partially aggregates a hot artist's rows within each task. If observations are only compared within a single
    date, the narrower ``row_id`` is sufficient as ``recency``.
    """
    time_columns = {
        "first_seen": F.col("chart_date"),
        "last_seen": F.col("chart_date"),
        "recency": F.expr(recency),
    }
    return merge_sightings(entries.withColumns(time_columns), *group_columns)


def merge_sightings(observations: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Merge observations with the same IDs and names, optionally within each period given by ``group_columns``."""
    key_columns = (
        "external_artist_id",
        "external_track_id",
        "artist_name_local",
        "track_name",
        "artist_name_master",
    )
    return observations.groupBy(*group_columns, "platform", *key_columns).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("recency").alias("recency"),
    )


def get_observed_ids(
    observations: DataFrame, entity: str, *group_columns: str
) -> DataFrame:
    """Return the date range and latest names of each ``artist`` or ``track`` ID in the output of :func:`sightings`.

    Pass ``group_columns`` to aggregate per period.
    """
    with_ids = observations.withColumnRenamed(
        f"external_{entity}_id", "external_id"
    ).dropna(subset="external_id")
    title = (
        _latest_non_null("track_name")
        if entity == "track"
        else F.lit(None).cast("string")
    )
    group_key = ["platform", "external_id", *group_columns]
    aggregated = with_ids.groupBy(order_keys_by_cardinality(group_key)).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        _latest_non_null("artist_name_local").alias("observed_artist_name"),
        title.alias("observed_track_name"),
        _latest_non_null("artist_name_master").alias("chart_master_name"),
    )
    return aggregated.select(
        F.lit(entity).alias("entity"), *group_key, *aggregated.columns[len(group_key) :]
    )


def aggregate_artist_chart_stats(entries: DataFrame) -> DataFrame:
    """Compute each artist ID's latest name, date range and best rank from batch or streaming chart entries.

    Every aggregate is a minimum or maximum, so duplicates and arrival order do not affect the result.
    """
    with_ids = entries.dropna(subset="external_artist_id").withColumn(
        "recency", F.struct("snapshot_date", "row_id")
    )
    return with_ids.groupBy("platform", "external_artist_id").agg(
        _latest_non_null("artist_name_local").alias("observed_name"),
        F.min("chart_date").alias("first_seen"),
        F.max("chart_date").alias("last_seen"),
        F.min("chart_rank").alias("best_rank"),
    )


def unmatched(
    artist_ids: DataFrame, crosswalk: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return the artist IDs that match neither a usable crosswalk row nor a roster row."""
    join_key = ["platform", "external_artist_id"]
    known_ids = (
        usable(crosswalk)
        .select(join_key)
        .union(artists.select(F.lit(STORE_PLATFORM), "apple_artist_id"))
    )
    return artist_ids.join(known_ids, join_key, "left_anti")


def _group_names_by_key(roster: DataFrame) -> DataFrame:
    """Count and collect roster names per non-empty match key, setting ``owner`` only if there is exactly one."""
    keyed = roster.withColumn("match_key", match_key("artist_name_en")).filter(
        "match_key != ''"
    )
    return keyed.groupBy("match_key").agg(
        F.count("*").alias("namesakes"),
        F.sort_array(F.collect_list("artist_name_en")).alias("candidates"),
        F.expr(
            "if(count(*) = 1, min(struct(artist_name_en, source_file, agency)), NULL) AS owner"
        ),
    )


_NAME_MATCH_REASON_EXPR = """
    CASE
        WHEN match_key = '' THEN 'empty_name'
        WHEN namesakes = 1 THEN 'exact_name'
        WHEN namesakes > 1 THEN 'ambiguous'
        ELSE 'no_master_match'
    END
"""


def match_names(entries: DataFrame, roster: DataFrame) -> DataFrame:
    """Find candidate roster names for each distinct chart artist name. A match requires exactly one candidate."""
    observed_names = (
        entries.dropna(subset="artist_name_local")
        .groupBy(F.col("artist_name_local").alias("observed_name"))
        .agg(F.count("*").alias("chart_rows"))
        .withColumn("match_key", match_key("observed_name"))
    )
    return skew_join(
        observed_names, _group_names_by_key(roster), "match_key", "left"
    ).selectExpr(
        "observed_name",
        "chart_rows",
        "match_key",
        "coalesce(candidates, array()) AS candidates",
        f"{_NAME_MATCH_REASON_EXPR} AS reason",
        "owner.artist_name_en",
    )


def suggest_owners(artist_ids: DataFrame, roster: DataFrame) -> DataFrame:
    """Suggest the best matching artist for each observed artist ID, with the match ``reason``.

    Order of precedence: a roster match on the store ID, on the observed name, or on the name credited on the chart,
    and finally the credited name itself, unverified.
    """
    by_name = _group_names_by_key(roster)
    by_credited_name = by_name.selectExpr(
        "match_key AS credited_key", "owner AS credited_owner"
    )
    by_store_id = get_store_id_owners(roster).select(
        F.lit(STORE_PLATFORM).alias("platform"),
        F.col("apple_artist_id").alias("external_id"),
        F.struct("artist_name_en", "source_file", "agency").alias("id_owner"),
    )
    keyed = artist_ids.withColumns(
        {
            "match_key": match_key("observed_artist_name"),
            "credited_key": match_key("chart_master_name"),
        }
    )
    matches = (
        keyed.join(by_store_id, ["platform", "external_id"], "left")
        .transform(
            skew_join,
            by_name.select("match_key", "namesakes", "owner"),
            "match_key",
            "left",
        )
        .transform(skew_join, by_credited_name, "credited_key", "left")
        .withColumn("best", F.coalesce("id_owner", "owner", "credited_owner"))
    )
    return matches.selectExpr(
        "platform",
        "external_id AS external_artist_id",
        "observed_artist_name AS observed_name",
        "first_seen",
        "last_seen",
        "coalesce(best.artist_name_en, chart_master_name) AS suggested_name",
        "best.source_file",
        f"""CASE
                WHEN id_owner IS NOT NULL THEN 'apple_artist_id'
                WHEN owner IS NOT NULL OR chart_master_name IS NULL THEN {_NAME_MATCH_REASON_EXPR}
                WHEN credited_owner IS NOT NULL THEN 'chart_artist_name_master'
                ELSE 'chart_artist_name_master_unverified'
            END AS reason""",
        "best.agency AS suggested_agency",
    )


def _outer_join_mined(
    existing: DataFrame, updates: DataFrame, id_column: str
) -> DataFrame:
    """Full outer join existing rows to updates, nested in the ``mined`` struct, and extend each ID's date range."""
    join_key = order_keys_by_cardinality(["platform", id_column])
    return existing.join(
        updates.select(*join_key, F.struct("*").alias("mined")), join_key, "full"
    ).withColumns(
        {
            "first_seen": F.least("first_seen", "mined.first_seen"),
            "last_seen": F.greatest("last_seen", "mined.last_seen"),
        }
    )


def merge_artist_crosswalk(existing: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Upsert the output of :func:`suggest_owners` into the artist crosswalk.

    Confirmed rows keep their artist, and a missing suggestion never downgrades an accepted match.
    """
    action = f"""
        CASE
            WHEN mined IS NULL OR ({_CONFIRMED_MATCH_FILTER}) THEN 'keep'
            WHEN mined.suggested_name IS NOT NULL THEN 'assign'
            WHEN {ACCEPTED_MATCH_FILTER} THEN 'keep'
            ELSE 'unmatch'
        END
    """
    joined = _outer_join_mined(existing, suggestions, "external_artist_id").withColumn(
        "action", F.expr(action)
    )
    return joined.selectExpr(
        "platform",
        "external_artist_id",
        "if(action = 'assign', mined.suggested_name, artist_name_en) AS artist_name_en",
        "if(action = 'assign', mined.source_file, source_file) AS source_file",
        """CASE
               WHEN action = 'keep' THEN match_status
               WHEN action = 'unmatch' THEN 'unmatched'
               WHEN mined.reason = 'chart_artist_name_master_unverified' THEN 'candidate'
               ELSE 'confirmed'
           END AS match_status""",
        "coalesce(mined.observed_name, observed_name) AS observed_name",
        "first_seen",
        "last_seen",
        "if(action = 'keep', notes, mined.reason) AS notes",
    )


def build_review_queue(merged: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Join each observed artist ID's suggested match to its merged status for manual review."""
    suggested = suggestions.selectExpr(
        "platform",
        "external_artist_id",
        "suggested_name AS suggested_artist_name_en",
        "source_file AS suggested_source_file",
        "suggested_agency",
    )
    return suggested.join(
        merged.drop("source_file"), ["platform", "external_artist_id"]
    )


def _build_artist_lookup(artist_crosswalk: DataFrame) -> DataFrame:
    """Build a lookup with one usable artist row per platform and match key, covering observed and roster names."""
    aliases = F.array(match_key("observed_name"), match_key("artist_name_en"))
    keyed = (
        usable(artist_crosswalk)
        .withColumn("artist_key", F.explode(aliases))
        .filter("artist_key != ''")
    )
    return deduplicate_by_key(
        keyed, ["platform", "artist_key"], F.desc("external_artist_id")
    ).select(
        "platform",
        "artist_key",
        F.struct("artist_name_en", "source_file", "match_status").alias("link"),
    )


def merge_track_crosswalk(
    existing: DataFrame, track_ids: DataFrame, artist_crosswalk: DataFrame
) -> DataFrame:
    """Upsert observed track IDs into the track crosswalk.

    A track credited to an artist on the charts is confirmed. Otherwise it inherits the artist and status of the artist
    row matching its observed artist name, so ``artist_crosswalk`` must be merged first.
    """
    updates = (
        track_ids.withColumnRenamed("external_id", "external_track_id")
        .withColumn("artist_key", match_key("observed_artist_name"))
        .transform(
            skew_join,
            _build_artist_lookup(artist_crosswalk),
            ["platform", "artist_key"],
            "left",
        )
    )
    action = f"""
        CASE
            WHEN mined IS NULL OR ({_CONFIRMED_MATCH_FILTER}) THEN 'keep'
            WHEN mined.chart_master_name IS NOT NULL THEN 'confirm'
            WHEN mined.link IS NOT NULL THEN 'inherit'
            WHEN {ACCEPTED_MATCH_FILTER} THEN 'keep'
            ELSE 'unmatch'
        END
    """
    joined = _outer_join_mined(existing, updates, "external_track_id").withColumn(
        "action", F.expr(action)
    )
    return joined.selectExpr(
        "platform",
        "external_track_id",
        """CASE action
               WHEN 'confirm' THEN mined.chart_master_name
               WHEN 'inherit' THEN mined.link.artist_name_en
               ELSE artist_name_en
           END AS artist_name_en""",
        "coalesce(track_name, mined.observed_track_name) AS track_name",
        "if(action = 'inherit', mined.link.source_file, source_file) AS source_file",
        """CASE action
               WHEN 'confirm' THEN 'confirmed'
               WHEN 'inherit' THEN mined.link.match_status
               WHEN 'unmatch' THEN 'unmatched'
               ELSE match_status
           END AS match_status""",
        "coalesce(mined.observed_artist_name, observed_artist_name) AS observed_artist_name",
        "coalesce(mined.observed_track_name, observed_track_name) AS observed_track_name",
        "first_seen",
        "last_seen",
        "if(action = 'confirm', 'chart_artist_name_master', notes) AS notes",
    )


def count_by_match_status(crosswalk: DataFrame, entity: str) -> DataFrame:
    """Count all crosswalk IDs, and those mapped to an artist, per platform and match status."""
    return crosswalk.groupBy(
        F.lit(entity).alias("entity"), "platform", "match_status"
    ).agg(F.count("*").alias("ids"), F.count("artist_name_en").alias("named_ids"))
