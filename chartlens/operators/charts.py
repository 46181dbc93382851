"""Union the three chart schemas into one long-format table and compute shares, rank gaps and chart runs.

An *issue* is one chart on one date, and a *place* is one rank in an issue. *Entries* are the current rows of all charts
in long format; filters on platform or date are pushed down to the underlying scans. Parameters named ``raw_df`` take
rows as stored, including duplicate and superseded rows.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlens.core.calendar import Calendar
from chartlens.core.frames import union_all
from chartlens.core.scratch import materialize
from chartlens.core.skew import repartition_by_date, skew_join
from chartlens.core.snapshots import get_latest_records
from chartlens.functions.measures import percent
from chartlens.rules import (
    STORE_PLATFORM,
    STREAMING_PLATFORM,
    UNREGISTERED,
    UNREGISTERED_IN_GENRE,
    WEEKLY_PLATFORM,
)
from chartlens.schemas import ISSUE_KEY

PLATFORMS = {
    "apple_chart": STORE_PLATFORM,
    "line_chart": STREAMING_PLATFORM,
    "weekly_chart": WEEKLY_PLATFORM,
}
ARTIST_ID_COLUMNS = {
    STORE_PLATFORM: "apple_artist_id",
    STREAMING_PLATFORM: "line_artist_id",
    WEEKLY_PLATFORM: "spaceshower_artist_id",
}
TRACK_ID_COLUMNS = {
    STORE_PLATFORM: "apple_track_id",
    STREAMING_PLATFORM: "line_track_id",
    WEEKLY_PLATFORM: "spaceshower_song_id",
}

ISSUE_COLUMNS = ("platform", *ISSUE_KEY)
PLACE_COLUMNS = (*ISSUE_COLUMNS, "chart_rank")

# HyperLogLog sketches with 2^14 registers have a relative error under 1% and use at most 16 KB each.
_SKETCH_PRECISION = 14


def chart_rows(
    store: DataFrame, streaming: DataFrame, weekly: DataFrame, *extra_columns: str
) -> DataFrame:
    """Union the three chart tables or streams in long format. Any ``extra_columns`` must exist in all three."""

    def to_long_format(
        df: DataFrame, platform: str, *platform_columns: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{platform}' AS platform",
            "row_id",
            "snapshot_date",
            "chart_id",
            "chart_rank",
            f"{ARTIST_ID_COLUMNS[platform]} AS external_artist_id",
            f"{TRACK_ID_COLUMNS[platform]} AS external_track_id",
            "artist_name_local",
            "track_name",
            "artist_name_master",
            "agency",
            *extra_columns,
            *platform_columns,
        )

    return union_all(
        [
            to_long_format(
                store,
                STORE_PLATFORM,
                "snapshot_date AS chart_date",
                "country",
                "in_genre",
                "artwork_url",
            ),
            to_long_format(
                streaming,
                STREAMING_PLATFORM,
                "chart_date",
                "is_new",
                "rank_variation",
                "album_image_url AS artwork_url",
            ),
            to_long_format(weekly, WEEKLY_PLATFORM, "snapshot_date AS chart_date"),
        ]
    )


def get_current_entries(raw_df: DataFrame, *partition_columns: str) -> DataFrame:
    """Return the latest row per place in :func:`chart_rows`. Pass existing ``partition_columns`` to avoid a shuffle."""
    return get_latest_records(
        raw_df, [*ISSUE_COLUMNS, "chart_rank", *partition_columns]
    )


def partition_entries_by_date(
    raw_df: DataFrame,
    row_counts: Mapping[date, int],
    together: Sequence[str] = ISSUE_COLUMNS,
) -> DataFrame:
    """Return :func:`get_current_entries` for the dates with estimated ``row_counts``, with one date per ``_task``.

    By default each issue stays in one task. Pass ``together=PLACE_COLUMNS`` to spread a large issue over its date's tasks.
    """
    filtered = raw_df.filter(Calendar(row_counts).contains())
    return get_current_entries(
        repartition_by_date(filtered, row_counts, together), "_task"
    )


def compute_issue_sizes(raw_df: DataFrame, having: Column | None = None) -> DataFrame:
    """Compute ``chart_size`` per issue, optionally only for issues with at least one row matching ``having``.

    Distinct ranks are counted using 64-bit bitmaps, which keeps the shuffle small regardless of duplicate rows.
    """
    rank_bitmaps = raw_df.groupBy(*ISSUE_COLUMNS, F.shiftright("chart_rank", 6)).agg(
        F.expr("bit_or(shiftleft(1L, coalesce(chart_rank, 0) & 63)) AS ranks"),
        F.bool_or(F.lit(True) if having is None else having).alias("is_wanted"),
    )
    issues = rank_bitmaps.groupBy(*ISSUE_COLUMNS).agg(
        F.sum(F.bit_count("ranks")).alias("chart_size"),
        F.bool_or("is_wanted").alias("is_wanted"),
    )
    return issues.filter("is_wanted").drop("is_wanted")


def compute_rank_points() -> Column:
    """Convert a non-null rank to points: ``chart_size`` for rank 1, one fewer per rank below, with a minimum of 1."""
    return F.expr(
        "if(chart_rank IS NULL, NULL, greatest(chart_size - chart_rank + 1, 1))"
    )


def scored_entries(
    raw_df: DataFrame, issue_sizes: DataFrame | None = None
) -> DataFrame:
    """Return the current entries with ``chart_size`` and ``points``.

    ``issue_sizes`` restricts the result to a subset of :func:`compute_issue_sizes`. It is materialized first so that
    Spark has an accurate size estimate and can filter out rows from other issues before the shuffle.
    """
    with_sizes = skew_join(
        raw_df,
        materialize(
            compute_issue_sizes(raw_df) if issue_sizes is None else issue_sizes
        ),
        ISSUE_COLUMNS,
    )
    return get_current_entries(with_sizes).withColumn("points", compute_rank_points())


def _compute_shares(
    df: DataFrame, issue_columns: Sequence[str], agency: Column
) -> DataFrame:
    """Compute each agency's count and share of places per issue. Null agencies count only towards ``chart_size``."""
    agency_counts = df.groupBy(*issue_columns, agency.alias("agency")).agg(
        F.count("*").alias("charted_tracks")
    )
    with_sizes = agency_counts.withColumn(
        "chart_size", F.sum("charted_tracks").over(Window.partitionBy(*issue_columns))
    )
    share = percent(F.col("charted_tracks"), F.col("chart_size"))
    return with_sizes.filter("agency IS NOT NULL").withColumn("share_pct", share)


def compute_country_chart_shares(df: DataFrame) -> DataFrame:
    """Compute agency shares per store chart. These span all genres, so only in-genre unattributed rows get a bucket."""
    agency = F.coalesce("agency", F.when(F.col("in_genre"), UNREGISTERED_IN_GENRE))
    return _compute_shares(df, ["snapshot_date", "chart_id", "country"], agency)


def compute_genre_chart_shares(
    df: DataFrame, issue_columns: Sequence[str] = ISSUE_COLUMNS
) -> DataFrame:
    """Compute agency shares per genre chart issue, grouping all unattributed places into one bucket."""
    return _compute_shares(df, issue_columns, F.coalesce("agency", F.lit(UNREGISTERED)))


def compute_genre_shares(df: DataFrame) -> DataFrame:
    """Compute the tracked genre's share of all store chart places per country and day."""
    issue_counts = df.groupBy("snapshot_date", "country", "chart_id").agg(
        F.count("*").alias("places"), F.count_if("in_genre").alias("in_genre")
    )
    country_counts = issue_counts.groupBy("snapshot_date", "country").agg(
        F.count("*").alias("charts"),
        F.sum("places").alias("chart_rows"),
        F.sum("in_genre").alias("genre_rows"),
    )
    return country_counts.withColumn(
        "share_pct", percent(F.col("genre_rows"), F.col("chart_rows"))
    )


def compute_rank_gaps(
    df: DataFrame, countries: Sequence[str] = ("jp", "kr", "us")
) -> DataFrame:
    """Compute each store track's best rank per country and day, and the rank difference for each country pair."""
    best_rank_exprs = [
        F.min(F.when(F.col("country") == code, F.col("chart_rank"))).alias(
            f"rank_{code}"
        )
        for code in countries
    ]
    ranks = (
        df.filter(F.col("country").isin(*countries) & F.isnotnull("apple_track_id"))
        .groupBy("snapshot_date", "apple_track_id")
        .agg(*best_rank_exprs)
    )
    gap_exprs = [
        f"rank_{left} - rank_{right} AS gap_{left}_{right}"
        for left, right in combinations(countries, 2)
    ]
    country_count_expr = " + ".join(
        f"int(rank_{code} IS NOT NULL)" for code in countries
    )
    return ranks.selectExpr("*", *gap_exprs, f"{country_count_expr} AS countries")


def compute_country_lead_lag(df: DataFrame) -> DataFrame:
    """For each country pair, count the first country's new tracks that chart there earlier, later, or only there.

    A track is new unless it was already charting on any country's first day of data. Each track's debuts are compared
    within one row holding an element per country, and the median uses a frequency table of lead days, so group sizes
    stay bounded as the data grows.
    """
    debuts = materialize(
        df.dropna(subset="apple_track_id")
        .groupBy("apple_track_id", "country")
        .agg(F.min("snapshot_date").alias("debut"))
    )
    start_dates = materialize(
        debuts.groupBy("country").agg(F.min("debut").alias("start"))
    )
    new_tracks = (
        skew_join(debuts, start_dates, "country")
        .groupBy("apple_track_id")
        .agg(
            F.collect_list(F.struct("country", "debut")).alias("debuts"),
            F.expr("bool_and(debut > start) AS is_new"),
        )
        .filter("is_new")
    )
    lead_counts = materialize(
        new_tracks.selectExpr("inline(debuts)", "debuts")
        .selectExpr(
            "country", "debut", "inline(debuts) AS (other_country, other_debut)"
        )
        .groupBy(
            "country", "other_country", F.datediff("other_debut", "debut").alias("lead")
        )
        .count()
    )
    pair_stats = lead_counts.groupBy("country", "other_country").agg(
        F.expr("sum(if(lead > 0, count, 0)) AS ahead"),
        F.expr("sum(if(lead = 0, count, 0)) AS same_day"),
        F.expr("sum(if(lead < 0, count, 0)) AS behind"),
        F.expr("percentile(if(lead > 0, lead, NULL), 0.5, count) AS median_lead_days"),
    )
    all_countries = start_dates.agg(F.collect_list("country")).scalar()
    pairs = start_dates.select("country", all_countries.alias("others")).selectExpr(
        "country", "explode(others) AS other_country"
    )
    count_columns = ["tracks", "ahead", "same_day", "behind"]
    return (
        pairs.filter("country != other_country")
        .join(
            lead_counts.filter("country = other_country").selectExpr(
                "country", "count AS tracks"
            ),
            "country",
            "left",
        )
        .join(pair_stats, pairs.columns, "left")
        .fillna(0, subset=count_columns)
        .selectExpr(
            *pairs.columns,
            *count_columns,
            "tracks - ahead - same_day - behind AS never_crossed",
            "median_lead_days",
        )
    )


def detect_stale_issues(df: DataFrame) -> DataFrame:
    """Flag store issues that duplicate the previous issue, and count the days since the content last changed.

    Each place is compared with the previous row for the same rank. An issue is stale if it has the same size as the
    previous issue and every place had the same track on that issue's date. Window partitions hold one row per date.
    """
    place_window = Window.partitionBy("chart_id", "chart_rank").orderBy("snapshot_date")
    is_same_track = (
        F.lag("apple_track_id").over(place_window).eqNullSafe(F.col("apple_track_id"))
    )
    places = df.withColumn(
        "also_held_on", F.when(is_same_track, F.lag("snapshot_date").over(place_window))
    )
    issues = places.groupBy("chart_id", "snapshot_date").agg(
        F.count("*").alias("chart_size"),
        F.expr(
            "if(count(also_held_on) = count(*), min(also_held_on), NULL) AS all_held_on"
        ),
        F.max("feed_updated").alias("stamp"),
    )
    chart_window = Window.partitionBy("chart_id").orderBy("snapshot_date")
    previous_issue = F.lag(F.struct("snapshot_date", "chart_size", "stamp")).over(
        chart_window
    )
    compared = issues.withColumn("previous", previous_issue).selectExpr(
        "chart_id",
        "snapshot_date",
        "chart_size",
        "previous.snapshot_date AS previous_date",
        "(all_held_on = previous.snapshot_date AND chart_size = previous.chart_size) IS TRUE AS is_stale",
        "(stamp = previous.stamp) IS TRUE AS same_stamp",
    )
    last_change_date = F.max(F.when(~F.col("is_stale"), F.col("snapshot_date"))).over(
        chart_window
    )
    return compared.withColumn(
        "days_unchanged", F.datediff("snapshot_date", last_change_date)
    )


def get_best_track_ranks(raw_df: DataFrame, issues: DataFrame) -> DataFrame:
    """Return each store track's best current rank per issue, joined to the matching row of ``issues``."""
    best_ranks = (
        get_latest_records(raw_df, [*ISSUE_KEY, "chart_rank"])
        .dropna(subset="apple_track_id")
        .groupBy("chart_id", "apple_track_id", "snapshot_date")
        .agg(
            F.min("chart_rank").alias("chart_rank"),
            F.min("release_date").alias("release_date"),
        )
    )
    return skew_join(best_ranks, materialize(issues), ISSUE_KEY)


def compute_chart_runs(raw_df: DataFrame) -> DataFrame:
    """Find each store track's runs of consecutive issues on a chart. Days without an issue do not break a run.

    This is a gaps-and-islands query. Issues are numbered in ascending order, ending at 0 for the latest. Within a run,
    the issue number and the track's row number increase together, so their difference identifies the run.
    """
    latest_first_window = Window.partitionBy("chart_id").orderBy(
        F.desc("snapshot_date")
    )
    issues = (
        raw_df.select(*ISSUE_KEY)
        .distinct()
        .withColumn("issue", 1 - F.row_number().over(latest_first_window))
    )
    key_columns = ["chart_id", "apple_track_id"]
    appearances = get_best_track_ranks(raw_df, issues)
    track_window = Window.partitionBy(*key_columns)
    runs = (
        appearances.withColumn(
            "run", F.col("issue") - F.row_number().over(track_window.orderBy("issue"))
        )
        .groupBy(*key_columns, "run")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("issues"),
            F.min("chart_rank").alias("peak_rank"),
            F.expr(
                "min_by(snapshot_date, shiftleft(bigint(chart_rank), 31) + issue) AS peak_date"
            ),
            F.expr("max(issue) = 0 AS ongoing"),
        )
    )
    numbered_runs = runs.withColumn(
        "run", F.row_number().over(track_window.orderBy("run"))
    )
    return numbered_runs.withColumnRenamed("run", "run_number")


def estimate_reach(df: DataFrame) -> DataFrame:
    """Estimate distinct store tracks and artists per agency and country, by week and overall (null ``week_start``).

    A single scan builds weekly HyperLogLog sketches, which are merged to produce the overall estimates.
    """
    weekly_sketches = df.groupBy(
        F.trunc("snapshot_date", "week").alias("week_start"), "country", "agency"
    ).agg(
        F.count("*").alias("places"),
        F.hll_sketch_agg("apple_track_id", _SKETCH_PRECISION).alias("tracks"),
        F.hll_sketch_agg("apple_artist_id", _SKETCH_PRECISION).alias("artists"),
    )
    grouping_sets = [["week_start", "country", "agency"], ["country", "agency"]]
    return weekly_sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("places").alias("chart_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("tracks")).alias("distinct_tracks"),
        F.hll_sketch_estimate(F.hll_union_agg("artists")).alias("distinct_artists"),
    )


def compute_rolling_shares(daily_places: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute each agency's rolling share of a country's places from ``places`` counts per date, country and agency."""
    window_ends = F.sequence(
        "snapshot_date", F.date_add("snapshot_date", window_days - 1)
    )
    agency_counts = (
        daily_places.withColumn("window_end", F.explode(window_ends))
        .groupBy("window_end", "country", "agency")
        .agg(F.sum("places").alias("charted_rows"))
    )
    total = F.sum("charted_rows").over(Window.partitionBy("window_end", "country"))
    return agency_counts.withColumn("share_pct", F.col("charted_rows") * 100 / total)
