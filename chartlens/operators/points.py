"""Chart points over sliding windows, computed for a single date or for all dates in one pass.

Each entry has a validity interval: a daily entry is valid for the lookback period, and a weekly entry until its chart
has published enough newer issues. Entries are pre-aggregated by date and then exploded over their intervals. This
avoids a range join and reduces a track that appears on many charts to one row per date before the explode.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlens.core.calendar import Calendar
from chartlens.core.scratch import materialize
from chartlens.core.skew import skew_join
from chartlens.core.snapshots import ingestion_date
from chartlens.functions.measures import clip_at_zero, zero_if_null
from chartlens.operators.charts import (
    ISSUE_COLUMNS,
    compute_issue_sizes,
    compute_rank_points,
    scored_entries,
)
from chartlens.operators.tracks import resolve_titles
from chartlens.rules import (
    SCORING_RULES,
    STORE_PLATFORM,
    STREAMING_PLATFORM,
    WEEKLY_PLATFORM,
    ScoringRules,
)

_TITLE_KEY = ["artist_name_master", "track_name"]
_VALIDITY_COLUMNS = ["snapshot_date", "counts_until"]


def _get_source_labels(rules: ScoringRules) -> list[str]:
    """Return the sorted scoring source labels. Source sets are encoded as bitmasks so ``bit_or`` can union them."""
    return sorted(
        [
            *(f"{STORE_PLATFORM}_{country}" for country in rules.store_countries),
            STREAMING_PLATFORM,
            WEEKLY_PLATFORM,
        ]
    )


def decode_source_mask(
    sources: Column | str, rules: ScoringRules = SCORING_RULES
) -> Column:
    """Decode a source bitmask into a sorted array of labels."""
    return F.filter(
        F.lit(_get_source_labels(rules)), lambda _, bit: F.getbit(sources, bit) == 1
    )


def _source_index(rules: ScoringRules) -> Column:
    """Return the 1-based index of a row's source, or 0 for a non-scoring source."""
    return F.array_position(
        F.lit(_get_source_labels(rules)), F.concat_ws("_", "platform", "country")
    ).cast("int")


def _get_scoring_entries(
    chart_rows: DataFrame, days: Calendar, window_days: int, rules: ScoringRules
) -> DataFrame:
    """Return the entries valid on any date in ``days``, with ``points``, their ``sources`` bit and ``counts_until``.

    Filtering at the issue level first avoids shuffling issues from non-scoring countries and expired weekly issues.
    """
    is_weekly = F.col("platform") == WEEKLY_PLATFORM
    is_recent = F.col("snapshot_date") > F.date_sub(days.first, window_days)
    candidates = chart_rows.filter(
        (F.col("snapshot_date") <= days.last) & (is_weekly | is_recent)
    )
    source_index = _source_index(rules)
    chart_window = Window.partitionBy("platform", "chart_id").orderBy("snapshot_date")
    superseded_on = F.lead("snapshot_date", rules.weekly_issues).over(chart_window)
    expires_on = F.when(is_weekly, superseded_on).otherwise(
        F.date_add("snapshot_date", window_days)
    )
    issues = (
        compute_issue_sizes(candidates, having=source_index > 0)
        .withColumn("counts_until", F.date_sub(expires_on, 1))
        .filter(F.isnull("counts_until") | (F.col("counts_until") >= days.first))
    )
    return (
        scored_entries(candidates.withColumn("source", source_index), issues)
        .filter("source > 0")
        .withColumns(
            {
                "points": zero_if_null("points"),
                "sources": F.expr("shiftleft(1L, source - 1)"),
                "is_weekly": is_weekly,
            }
        )
    )


def get_attributed_entries(
    chart_rows: DataFrame, days: Calendar, rules: ScoringRules = SCORING_RULES
) -> DataFrame:
    """Return the entries that can score for a track or artist on any date in ``days``, pruned to the needed columns.

    A caller that ranks both songs and artists can materialize the result once and pass it to both as ``entries``.
    """
    window_days = max(rules.lookback_days, 2 * rules.momentum_days)
    attributed = _get_scoring_entries(chart_rows, days, window_days, rules).dropna(
        subset="artist_name_master"
    )
    measures = ("points", "sources", "is_new", "rank_variation")
    return attributed.select(
        *_TITLE_KEY,
        *_VALIDITY_COLUMNS,
        "is_weekly",
        "platform",
        "in_genre",
        "agency",
        *measures,
    )


def compute_track_points_by_date(
    chart_rows: DataFrame,
    tracks: DataFrame,
    days: Calendar,
    rules: ScoringRules = SCORING_RULES,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Aggregate points, debuts and rank gains by chart date and title, and resolve each title's ``track_id``.

    The result feeds both song rankings. Pass ``entries`` to reuse the output of :func:`get_attributed_entries` for the
    same rows, days and rules.
    """
    if entries is None:
        entries = get_attributed_entries(chart_rows, days, rules)
    title_points = materialize(
        entries.dropna(subset=_TITLE_KEY)
        .groupBy(*_TITLE_KEY, *_VALIDITY_COLUMNS, "is_weekly")
        .agg(
            F.sum("points").alias("points"),
            F.bit_or("sources").alias("sources"),
            F.count_if("is_new").alias("debuts"),
            F.sum(clip_at_zero("rank_variation")).alias("climbs"),
        )
    )
    return resolve_titles(title_points, tracks).drop(*_TITLE_KEY, "method")


def _explode_to_as_of_dates(
    points_by_date: DataFrame, days: Calendar, window_days: int
) -> DataFrame:
    """Explode each row to one row per ``as_of`` date on which it is valid, and add its ``age`` in days."""
    exploded = days.spread(points_by_date, *_VALIDITY_COLUMNS).withColumn(
        "age", F.datediff("as_of", "snapshot_date")
    )
    return exploded.filter(f"is_weekly OR age < {window_days:d}")


def compute_window_points(
    points_by_date: DataFrame,
    key_column: str,
    days: Calendar,
    rules: ScoringRules = SCORING_RULES,
) -> DataFrame:
    """Aggregate ``chart_points`` and ``sources`` per track or artist over each date's lookback window."""
    return (
        _explode_to_as_of_dates(points_by_date, days, rules.lookback_days)
        .groupBy("as_of", key_column)
        .agg(
            F.sum("points").alias("chart_points"), F.bit_or("sources").alias("sources")
        )
    )


def compute_breakout_signals(
    points_by_date: DataFrame, days: Calendar, rules: ScoringRules = SCORING_RULES
) -> DataFrame:
    """Compare each track's points in the recent and previous periods, and compute a bonus for debuts and rank gains.

    Weekly issues count in both periods, so they keep a track eligible without affecting its delta.
    """
    is_recent = f"age < {rules.momentum_days:d}"
    period_totals = (
        _explode_to_as_of_dates(points_by_date, days, 2 * rules.momentum_days)
        .groupBy("as_of", "track_id")
        .agg(
            F.expr(f"sum(if(is_weekly OR {is_recent}, points, 0)) AS chart_recent"),
            F.expr(f"sum(if(is_weekly OR NOT {is_recent}, points, 0)) AS chart_prev"),
            F.expr(
                f"sum(CASE WHEN is_weekly THEN 0 WHEN {is_recent} THEN points ELSE -points END) AS chart_delta"
            ),
            F.expr(f"sum(if({is_recent}, debuts, 0)) AS is_new_hits"),
            F.expr(f"sum(if({is_recent}, climbs, 0)) AS rank_up"),
            F.expr(f"bit_or(if(is_weekly OR {is_recent}, sources, 0)) AS sources"),
        )
    )
    bonus = F.col("is_new_hits") * rules.new_entry_bonus + F.least(
        "rank_up", F.lit(rules.climb_bonus_limit)
    )
    return period_totals.withColumn("bonus", bonus)


def _is_artist_scoring_entry() -> Column:
    is_tracked = (
        (F.col("platform") != STORE_PLATFORM)
        | F.col("in_genre")
        | F.isnotnull("agency")
    )
    return is_tracked & F.isnotnull("artist_name_master")


def _expand_to_full_pool(
    artist_points: DataFrame, pool: DataFrame, days: Calendar
) -> DataFrame:
    return (
        days.repeat(pool)
        .join(artist_points, ["as_of", "artist_name"], "left")
        .withColumns(
            {
                "chart_points": zero_if_null("chart_points"),
                "platforms_hit": zero_if_null(F.bit_count("sources")),
            }
        )
        .drop("sources")
    )


def artist_momentum(
    chart_rows: DataFrame,
    pool: DataFrame,
    days: Calendar,
    rules: ScoringRules = SCORING_RULES,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Compute daily points and source counts for every artist in ``pool``, with 0 for artists who did not chart.

    Pass ``entries`` to reuse the output of :func:`get_attributed_entries` for the same rows, days and rules.
    """
    if entries is None:
        entries = _get_scoring_entries(chart_rows, days, rules.lookback_days, rules)
    points_by_date = (
        entries.filter(_is_artist_scoring_entry())
        .groupBy(
            F.col("artist_name_master").alias("artist_name"),
            *_VALIDITY_COLUMNS,
            "is_weekly",
        )
        .agg(F.sum("points").alias("points"), F.bit_or("sources").alias("sources"))
        .join(pool, "artist_name", "left_semi")
    )
    return _expand_to_full_pool(
        compute_window_points(points_by_date, "artist_name", days, rules), pool, days
    )


def with_counts_until(
    issues: DataFrame, rules: ScoringRules = SCORING_RULES
) -> DataFrame:
    """Add ``counts_until``, each issue's last valid date, or null for a weekly issue that is not yet superseded.

    A weekly issue is superseded only once enough newer issues have arrived, based on their ``known_from`` dates.
    Issues may arrive out of order.
    """
    newest_first = Window.partitionBy("platform", "chart_id").orderBy(
        F.desc("snapshot_date")
    )
    is_weekly = F.col("platform") == WEEKLY_PLATFORM
    newer_issues_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    arrival_dates = F.sort_array(
        F.collect_list(F.when(is_weekly, F.col("known_from"))).over(newer_issues_window)
    )
    superseded_on = F.when(is_weekly, F.get(arrival_dates, rules.weekly_issues - 1))
    expires_on = superseded_on.otherwise(
        F.date_add("snapshot_date", rules.lookback_days)
    )
    return issues.withColumn("counts_until", F.date_sub(expires_on, 1))


def momentum_as_known(
    chart_rows: DataFrame,
    pool: DataFrame,
    days: Calendar,
    rules: ScoringRules = SCORING_RULES,
) -> DataFrame:
    """Compute point-in-time :func:`artist_momentum`, using only rows with ``landed_at`` on or before each date.

    A row is valid from its ingestion date until a later row for the same issue and rank supersedes it. These intervals
    also give each issue's size on each date, so all dates are computed in a single pass rather than one pass per date.
    """
    later_rows_window = Window.partitionBy(*ISSUE_COLUMNS, "chart_rank").orderBy(
        F.desc("row_id")
    )
    superseded_on = F.min("known_from").over(
        later_rows_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    attributed_artist = F.when(
        _is_artist_scoring_entry() & (_source_index(rules) > 0),
        F.col("artist_name_master"),
    )
    intervals = materialize(
        chart_rows.withColumn(
            "known_from", F.greatest("snapshot_date", ingestion_date())
        )
        .withColumns(
            {
                "current_until": F.date_sub(superseded_on, 1),
                "artist_name": attributed_artist,
                "source": _source_index(rules),
            }
        )
        .filter("(current_until < known_from) IS NOT TRUE")
        .select(
            *ISSUE_COLUMNS,
            "chart_rank",
            "known_from",
            "current_until",
            "artist_name",
            "source",
        )
    )
    issues = with_counts_until(
        intervals.groupBy(*ISSUE_COLUMNS).agg(F.min("known_from").alias("known_from")),
        rules,
    )
    with_expiry = skew_join(
        intervals, materialize(issues.drop("known_from")), ISSUE_COLUMNS
    )
    scoring_intervals = with_expiry.withColumn(
        "counts_until", F.least("counts_until", "current_until")
    )

    def explode_by_day(df: DataFrame) -> DataFrame:
        return days.spread(df, "known_from", "counts_until")

    issue_sizes = materialize(
        explode_by_day(scoring_intervals)
        .groupBy(*ISSUE_COLUMNS, "as_of")
        .agg(F.count("*").alias("chart_size"))
    )
    pool_entries = skew_join(
        explode_by_day(skew_join(scoring_intervals, pool, "artist_name", "left_semi")),
        issue_sizes,
        [*ISSUE_COLUMNS, "as_of"],
    )
    artist_points = pool_entries.groupBy("as_of", "artist_name").agg(
        F.sum(compute_rank_points()).alias("chart_points"),
        F.expr("bit_or(shiftleft(1L, source - 1)) AS sources"),
    )
    return _expand_to_full_pool(artist_points, pool, days)


def compute_release_curves(points_by_date: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute each master track's points per week since release, and their ratio to its best week.

    Tracks without a release date are excluded. Week 1 starts on the release date, which makes releases from different
    dates comparable.
    """
    releases = tracks.select("track_id", "artist_name_en", "track_name", "release_date")
    daily_points = points_by_date.groupBy("track_id", "snapshot_date").agg(
        F.sum("points").alias("points")
    )
    weekly_points = (
        daily_points.join(releases, "track_id")
        .filter("snapshot_date >= release_date")
        .groupBy(
            *releases.columns,
            F.expr("int(datediff(snapshot_date, release_date) div 7 + 1) AS week"),
        )
        .agg(F.count("*").alias("days_charted"), F.sum("points").alias("chart_points"))
    )
    best_week_points = F.max("chart_points").over(Window.partitionBy("track_id"))
    return weekly_points.withColumn(
        "share_of_best_week", F.try_divide("chart_points", best_week_points)
    )
