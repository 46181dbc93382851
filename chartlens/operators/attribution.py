"""Attribute chart rows to roster artists.

Every lookup table is first deduplicated on its join key, so attribution never adds or drops a chart row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.core.skew import skew_join
from chartlens.core.snapshots import get_latest_records
from chartlens.operators.charts import ARTIST_ID_COLUMNS
from chartlens.rules import STORE_PLATFORM

ATTRIBUTION_COLUMNS = ("artist_name_master", "agency", "sub_agency")

ACCEPTED_MATCH_FILTER = "match_status IN ('confirmed', 'candidate')"


def usable(crosswalk: DataFrame) -> DataFrame:
    """Filter the crosswalk to confirmed or candidate matches with a non-null artist name."""
    return crosswalk.filter(f"{ACCEPTED_MATCH_FILTER} AND artist_name_en IS NOT NULL")


def get_store_id_owners(artists: DataFrame) -> DataFrame:
    """Return one roster row per store ID, keeping the latest row when artists share an ID."""
    return get_latest_records(
        artists.dropna(subset="apple_artist_id"), ["apple_artist_id"]
    )


def attribute_by_store_id(df: DataFrame, artists: DataFrame) -> DataFrame:
    """Attribute store chart rows by joining to the roster on store ID."""
    artist_lookup = get_store_id_owners(artists).selectExpr(
        "apple_artist_id",
        "artist_name_en AS artist_name_master",
        "agency",
        "sub_agency",
    )
    return skew_join(df, artist_lookup, "apple_artist_id", "left").selectExpr(
        *df.columns, *ATTRIBUTION_COLUMNS
    )


def attribute_by_crosswalk(
    df: DataFrame, platform: str, crosswalk: DataFrame, roster: DataFrame
) -> DataFrame:
    """Attribute a platform's rows using the artist crosswalk. Artists missing from the roster keep their mapped name."""
    artist_id_column = ARTIST_ID_COLUMNS[platform]
    artist_lookup = (
        usable(crosswalk)
        .filter(F.col("platform") == platform)
        .transform(
            skew_join,
            roster.select("artist_name_en", "agency", "sub_agency"),
            "artist_name_en",
            "left",
        )
        .selectExpr(
            f"external_artist_id AS {artist_id_column}",
            "artist_name_en AS artist_name_master",
            "match_status",
            "agency",
            "sub_agency",
        )
    )
    return skew_join(df, artist_lookup, artist_id_column, "left").selectExpr(
        *df.columns, *artist_lookup.columns[1:]
    )


def reattribute(
    df: DataFrame, platform: str, crosswalk: DataFrame, roster: DataFrame
) -> DataFrame:
    """Recompute attribution for one platform's stored rows, keeping the old values in ``previous_...`` columns."""
    unattributed = df.withColumnsRenamed(
        {name: f"previous_{name}" for name in ATTRIBUTION_COLUMNS}
    ).drop("match_status")
    return (
        attribute_by_store_id(unattributed, roster)
        if platform == STORE_PLATFORM
        else attribute_by_crosswalk(unattributed, platform, crosswalk, roster)
    )


def filter_changed_attributions(reattributed: DataFrame, platform: str) -> DataFrame:
    """Return the rows from :func:`reattribute` whose artist, agency or sub-agency changed."""
    unchanged_condition = " AND ".join(
        f"{name} <=> previous_{name}" for name in ATTRIBUTION_COLUMNS
    )
    changed = reattributed.filter(f"NOT ({unchanged_condition})").withColumn(
        "platform", F.lit(platform)
    )
    return changed.selectExpr(
        "platform",
        "snapshot_date",
        "chart_id",
        "chart_rank",
        "previous_artist_name_master AS old_name",
        "previous_agency AS old_agency",
        "artist_name_master AS new_name",
        "agency AS new_agency",
        "sub_agency AS new_sub_agency",
    )
