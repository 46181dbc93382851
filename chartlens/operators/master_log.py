"""Compute the daily change log from merging charts into both crosswalks and the track master, in one query plan.

Merging one day at a time would take several Spark jobs per day. However, an entry can only change when its ID's names,
the artist row it inherits from, or a track ID in its group changes. Each master table is therefore computed with a
window over those change dates only, and the next table joins to its validity intervals. A window partition holds one
entry's changes, so it has at most one row per day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartlens.core.frames import deduplicate_by_key, union_all
from chartlens.core.intervals import max_over_active_intervals
from chartlens.core.scratch import materialize
from chartlens.core.skew import skew_join
from chartlens.functions.text import hashed_track_id, match_key
from chartlens.operators import identity
from chartlens.schemas import TableSchema

# Change logs of each artist or track ID's latest names and each master entry's state, effective from valid_from.
NAME_LOG_SCHEMA = TableSchema(
    """entity string, platform string, external_id string, valid_from date, observed_artist_name string,
    observed_track_name string, chart_master_name string""",
    key=("entity", "platform", "external_id"),
)
STATE_LOG_SCHEMA = TableSchema(
    """master string, platform string, entry_id string, valid_from date, artist_name_en string, track_name string,
    status string""",
    key=("master", "platform", "entry_id"),
)

_ENTRY_KEY = ("platform", "entry_id")
_VALID_TO_OR_MAX_DATE = "coalesce(valid_to, DATE '9999-12-31')"


def _history_window(key: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*key).orderBy("valid_from")


def _filter_changed_rows(df: DataFrame, schema: TableSchema, start: date) -> DataFrame:
    """Return rows on or after ``start`` that differ from the previous row for the same key."""
    state = F.struct(
        *(
            column
            for column in schema.types
            if column not in (*schema.key, "valid_from")
        )
    )
    compared = df.withColumn(
        "is_same", state.eqNullSafe(F.lag(state).over(_history_window(schema.key)))
    )
    return compared.filter(~F.col("is_same") & (F.col("valid_from") >= start)).select(
        *schema.types
    )


def with_valid_to(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``valid_to`` as the next ``valid_from`` for the same key, or null for the latest row."""
    return df.withColumn("valid_to", F.lead("valid_from").over(_history_window(key)))


def newest(change_log: DataFrame, schema: TableSchema) -> DataFrame:
    """Return the latest row for each key in a change log."""
    return deduplicate_by_key(change_log, schema.key, F.desc("valid_from"))


def detect_name_changes(
    entries: DataFrame, prior_names: DataFrame, start: date, *partition_columns: str
) -> DataFrame:
    """Return a row per ID and date, from ``start`` on, where the ID is new or its names changed.

    ``prior_names`` is the baseline. If ``entries`` is already partitioned, pass its ``partition_columns`` to aggregate
    the observations without a shuffle.
    """
    observations = identity.sightings(
        entries, "snapshot_date", *partition_columns, recency="row_id"
    )
    # The log only uses snapshot dates. Drop the chart dates here to keep them out of every shuffle.
    daily = materialize(
        observations.drop("first_seen", "last_seen", *partition_columns)
    )
    dated = daily.withColumns(
        dict.fromkeys(("valid_from", "first_seen", "last_seen"), F.col("snapshot_date"))
    )
    history = union_all(
        [
            prior_names,
            *(
                identity.get_observed_ids(dated, entity, "valid_from")
                for entity in ("artist", "track")
            ),
        ]
    )
    name_columns = ("observed_artist_name", "observed_track_name", "chart_master_name")
    forward_filled = history.withColumns(
        {
            column: F.last(column, ignorenulls=True).over(
                _history_window(NAME_LOG_SCHEMA.key)
            )
            for column in name_columns
        }
    )
    return _filter_changed_rows(forward_filled, NAME_LOG_SCHEMA, start)


def _crosswalk(
    master_name: str, suggestions: DataFrame, prior_states: DataFrame
) -> DataFrame:
    """Compute each ID's state after each day's suggestion: its first confirmed match, or else its latest match."""
    match_expr = (
        "if(artist_name_en IS NULL, NULL, struct(artist_name_en, status)) AS offer"
    )
    prior_matches = prior_states.filter(F.col("master") == master_name).selectExpr(
        *_ENTRY_KEY, "valid_from", "track_name", match_expr
    )
    window = _history_window(_ENTRY_KEY)
    first_confirmed = F.first(
        F.expr("if(offer.status = 'confirmed', offer, NULL)"), ignorenulls=True
    ).over(window)
    resolved_match = F.coalesce(
        first_confirmed, F.last("offer", ignorenulls=True).over(window)
    )
    state_columns = {
        "master": F.lit(master_name),
        "artist_name_en": resolved_match["artist_name_en"],
        "track_name": F.first("track_name", ignorenulls=True).over(window),
        "status": F.coalesce(resolved_match["status"], F.lit("unmatched")),
    }
    return materialize(
        with_valid_to(
            union_all([suggestions, prior_matches]).withColumns(state_columns),
            _ENTRY_KEY,
        ).drop("offer")
    )


def _suggest_artist_matches(name_log: DataFrame, roster: DataFrame) -> DataFrame:
    artist_ids = name_log.filter("entity = 'artist'").selectExpr(
        "*", "valid_from AS first_seen", "valid_from AS last_seen"
    )
    status = (
        "if(reason = 'chart_artist_name_master_unverified', 'candidate', 'confirmed')"
    )
    return identity.suggest_owners(artist_ids, roster).selectExpr(
        *(
            "platform",
            "external_artist_id AS entry_id",
            "first_seen AS valid_from",
            "observed_name",
        ),
        f"if(suggested_name IS NULL, NULL, struct(suggested_name AS artist_name_en, {status} AS status)) AS offer",
    )


def _suggest_track_matches(name_log: DataFrame, artists: DataFrame) -> DataFrame:
    """Suggest each track's chart-credited artist, falling back to the artist row matching its observed artist name."""
    join_key = ["platform", "artist_key"]
    alias = F.explode(F.array(match_key("observed_name"), match_key("artist_name_en")))
    aliases = artists.withColumn("artist_key", alias).filter("artist_key != ''")
    candidate = F.expr("struct(entry_id, struct(artist_name_en, status) AS offer)")
    artist_lookup = with_valid_to(
        max_over_active_intervals(aliases, join_key, candidate, "leader"), join_key
    ).filter("leader IS NOT NULL")

    tracks = name_log.filter("entity = 'track'").withColumnRenamed(
        "external_id", "entry_id"
    )
    uncredited = with_valid_to(tracks, _ENTRY_KEY).filter("chart_master_name IS NULL")
    joined = skew_join(
        uncredited.withColumn("artist_key", match_key("observed_artist_name")),
        artist_lookup.selectExpr(
            *join_key,
            "valid_from AS linked_from",
            f"{_VALID_TO_OR_MAX_DATE} AS linked_to",
            "leader.offer",
        ),
        join_key,
    )
    overlapping = joined.filter(
        f"linked_from < {_VALID_TO_OR_MAX_DATE} AND valid_from < linked_to"
    )
    inherited_matches = overlapping.selectExpr(
        *_ENTRY_KEY, "greatest(valid_from, linked_from) AS valid_from", "offer"
    )
    match_expr = "if(chart_master_name IS NULL, NULL, struct(chart_master_name AS artist_name_en, 'confirmed' AS status))"
    direct_matches = tracks.selectExpr(
        *_ENTRY_KEY,
        "valid_from",
        "observed_track_name AS track_name",
        f"{match_expr} AS offer",
    )
    by_entry_and_date = union_all([direct_matches, inherited_matches]).groupBy(
        *_ENTRY_KEY, "valid_from"
    )
    return by_entry_and_date.agg(
        F.max("track_name").alias("track_name"), F.max("offer").alias("offer")
    )


def _derive_track_states(crosswalk: DataFrame, prior_states: DataFrame) -> DataFrame:
    """Derive track master states from the track crosswalk.

    Each track keeps the longest title from its first day, and takes its artist from the active crosswalk entry with
    the highest ``(platform, entry_id)`` in its group.
    """
    track_id = hashed_track_id("artist_name_en", "track_name")
    entries = crosswalk.dropna(subset="track_name").withColumn("track_id", track_id)
    track_artists = max_over_active_intervals(
        entries, ["track_id"], F.struct(*_ENTRY_KEY, "artist_name_en"), "leader"
    ).dropna()
    title = F.min_by(
        "track_name", F.struct("valid_from", -F.length("track_name"), "track_name")
    ).alias("track_name")
    new_states = track_artists.join(
        entries.groupBy("track_id").agg(title), "track_id"
    ).selectExpr(
        *("'tracks' AS master", "track_id AS entry_id", "valid_from"),
        *("leader.artist_name_en", "track_name", "'active' AS status"),
    )
    history = union_all([prior_states.filter("master = 'tracks'"), new_states])
    return history.withColumn(
        "track_name", F.first("track_name").over(_history_window(["entry_id"]))
    )


def compute_state_changes(
    name_log: DataFrame, prior_states: DataFrame, roster: DataFrame, start: date
) -> DataFrame:
    """Compute state changes for all three master tables from ``start`` on, given every ID's names and prior states.

    Each daily merge covers all IDs ever seen, so names logged before ``start`` are treated as effective on ``start``
    and matched against the current roster.
    """
    clamped = name_log.withColumn("since", F.greatest("valid_from", F.lit(start)))
    latest = deduplicate_by_key(
        clamped, [*NAME_LOG_SCHEMA.key, "since"], F.desc("valid_from")
    )
    effective_names = latest.withColumn("valid_from", F.col("since"))
    is_usable = (F.col("valid_from") >= start) & F.isnotnull("artist_name_en")
    artists = _crosswalk(
        "artist_crosswalk",
        _suggest_artist_matches(effective_names, roster),
        prior_states,
    )
    tracks = _crosswalk(
        "track_crosswalk",
        _suggest_track_matches(effective_names, artists.filter(is_usable)),
        prior_states,
    )
    return _filter_changed_rows(
        union_all(
            [
                artists,
                tracks,
                _derive_track_states(tracks.filter(is_usable), prior_states),
            ]
        ),
        STATE_LOG_SCHEMA,
        start,
    )
