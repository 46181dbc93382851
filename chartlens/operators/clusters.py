"""Cluster provider IDs that have ever been attributed to the same artist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.core.frames import union_all
from chartlens.core.graph import connected_components
from chartlens.core.scratch import materialize
from chartlens.core.skew import skew_join
from chartlens.operators.attribution import ACCEPTED_MATCH_FILTER

_ARTIST_ID_KEY = ["platform", "external_artist_id"]


def build_identity_clusters(crosswalk: DataFrame, chart_rows: DataFrame) -> DataFrame:
    """Cluster artist IDs that are transitively linked by shared names, flagging clusters with several names as conflicts.

    Only IDs with multiple names create edges between names, so connected components runs on a graph of just those
    names, regardless of the number of IDs and chart rows.
    """
    attributions = [
        crosswalk.selectExpr(
            *_ARTIST_ID_KEY,
            f"if({ACCEPTED_MATCH_FILTER}, artist_name_en, NULL) AS name",
        ),
        chart_rows.selectExpr(*_ARTIST_ID_KEY, "artist_name_master AS name"),
    ]
    id_name_pairs = materialize(union_all(attributions).distinct())
    id_nodes = id_name_pairs.groupBy(_ARTIST_ID_KEY).agg(F.min("name").alias("node"))
    components = connected_components(
        skew_join(id_name_pairs, id_nodes, _ARTIST_ID_KEY)
        .select("name", "node")
        .dropna()
    )

    label = F.concat_ws(":", *_ARTIST_ID_KEY)
    id_roots = skew_join(id_nodes, components, "node", "left").select(
        *_ARTIST_ID_KEY, F.coalesce("parent", "node").alias("root")
    )
    extra_name_counts = components.groupBy(F.col("parent").alias("root")).agg(
        F.count("*").alias("further_names")
    )
    clusters = (
        id_roots.dropna(subset="root")
        .groupBy("root")
        .agg(F.min(label).alias("least_label"), F.count("*").alias("ids"))
        .join(extra_name_counts, "root", "left")
    )
    return skew_join(id_roots, clusters, "root", "left").select(
        *_ARTIST_ID_KEY,
        F.coalesce("least_label", label).alias("cluster_id"),
        F.expr("coalesce(ids, 1) AS cluster_ids"),
        F.expr("if(root IS NULL, 0, 1 + coalesce(further_names, 0)) AS cluster_names"),
        F.expr("further_names IS NOT NULL AS has_conflict"),
    )
