"""Named views for SQL users. Each is a Spark SQL query over a single table, ``{source}``."""

from pyspark.sql import DataFrame

from chartlens.sources.catalog import Catalog
from chartlens.sources.warehouse import ARTIST_FACT, SONG_RANK_FACT

ARTIST_VIEWS = {
    # Each snapshot with the previous snapshot's values, regardless of the date gap. An agency change starts a new series.
    "v_artist_daily_with_lag": """
        SELECT snapshot_date, agency, artist_name, sub_agency, youtube_subscribers, youtube_total_views,
            lag(youtube_subscribers) OVER series AS youtube_subscribers_prev,
            lag(youtube_total_views) OVER series AS youtube_total_views_prev
        FROM {source}
        WINDOW series AS (PARTITION BY agency, artist_name ORDER BY snapshot_date)
    """,
    # Deltas over exactly seven days within the same non-null agency. The window is partitioned and ordered like the one
    # above, so that a query for the same metric in both views can scan and shuffle the snapshots once.
    "v_artist_metrics_7d": """
        SELECT snapshot_date, agency, artist_name, sub_agency, youtube_subscribers, youtube_total_views,
            wikipedia_pv_ja, wikipedia_pv_en,
            if(agency IS NULL, NULL, youtube_subscribers - first(youtube_subscribers) OVER week_before)
                AS subscribers_delta_7d,
            if(agency IS NULL, NULL, youtube_total_views - first(youtube_total_views) OVER week_before)
                AS views_delta_7d
        FROM {source}
        WINDOW week_before AS (
            PARTITION BY agency, artist_name ORDER BY snapshot_date RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING
        )
    """,
    # Artist count and total subscribers, views and page views per agency and day.
    "v_agency_power_daily": """
        SELECT snapshot_date, agency, count(*) AS artist_count, sum(youtube_subscribers) AS youtube_subscribers,
            sum(youtube_total_views) AS youtube_total_views,
            sum(coalesce(wikipedia_pv_ja, 0) + coalesce(wikipedia_pv_en, 0)) AS wikipedia_pv
        FROM {source}
        GROUP BY snapshot_date, agency
    """,
}
# Song rankings for the latest snapshot date, which is computed across both rank types.
SONG_VIEWS = {
    "v_song_rank_latest": "SELECT * FROM {source} WHERE snapshot_date = (SELECT max(snapshot_date) FROM {source})"
}


def publish_artist_view(name: str, snapshots_df: DataFrame) -> DataFrame:
    """Register one of the ``ARTIST_VIEWS`` as a temporary view over artist snapshots, and return its DataFrame."""
    view_df = snapshots_df.sparkSession.sql(ARTIST_VIEWS[name], source=snapshots_df)
    view_df.createOrReplaceTempView(name)
    return view_df


def publish_views(catalog: Catalog) -> None:
    """Create all views as permanent views. They reference the fact tables by name, so they reflect later loads."""
    for fact, views in ((ARTIST_FACT, ARTIST_VIEWS), (SONG_RANK_FACT, SONG_VIEWS)):
        for name, query in views.items():
            catalog.create_view(name, query.format(source=catalog.table(fact.name)))
