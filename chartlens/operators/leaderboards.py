"""Rank artists and agencies by subscriber count for a single snapshot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.core.ranking import add_row_number, add_group_row_number
from chartlens.core.skew import skew_join
from chartlens.operators.media import agency_logos, get_roster_images
from chartlens.operators.metrics import AUDIENCE_METRICS
from chartlens.rules import INDEPENDENT_AGENCY


def _fill_report_defaults(snapshot: DataFrame) -> DataFrame:
    return snapshot.fillna(
        {"agency": INDEPENDENT_AGENCY, **dict.fromkeys(AUDIENCE_METRICS, 0)}
    )


def rank_artists_by_subscribers(
    snapshot: DataFrame, artists: DataFrame, agencies: DataFrame
) -> DataFrame:
    """Rank artists by subscribers, overall and within each agency, and add artist images and agency logos."""
    enriched = (
        _fill_report_defaults(snapshot)
        .transform(
            skew_join, get_roster_images(artists, "artist_name"), "artist_name", "left"
        )
        .transform(skew_join, agency_logos(agencies), "agency", "left")
        .withColumn(
            "image_url", F.coalesce("artist_image_url", "youtube_channel_thumbnail")
        )
    )
    output_columns = [
        "artist_name",
        "agency",
        "sub_agency",
        *AUDIENCE_METRICS,
        "image_url",
        "agency_logo_url",
    ]
    order = [F.desc("youtube_subscribers"), "artist_name", "row_id"]
    ranked = add_row_number(
        enriched.select(*output_columns, "row_id"), order, "overall_rank"
    )
    return add_group_row_number(
        ranked, "overall_rank", ["agency"], "agency_rank"
    ).selectExpr(
        "int(overall_rank) AS overall_rank",
        "int(agency_rank) AS agency_rank",
        *output_columns
    )


def rank_agencies_by_subscribers(snapshot: DataFrame, agencies: DataFrame) -> DataFrame:
    """Rank agencies by their artists' total subscribers. All independent artists are grouped as one agency."""
    totals = (
        _fill_report_defaults(snapshot)
        .groupBy("snapshot_date", "agency")
        .agg(
            F.count("*").alias("artists"),
            F.sum("youtube_subscribers").alias("subscribers"),
            F.sum("youtube_total_views").alias("views"),
        )
        .join(agencies.select("agency", "logo_url"), "agency", "left")
    )
    window = Window.partitionBy("snapshot_date").orderBy(
        F.desc("subscribers"), "agency"
    )
    return totals.select(F.row_number().over(window).alias("agency_rank"), "*").drop(
        "snapshot_date"
    )
