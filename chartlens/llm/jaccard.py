"""Group near-duplicates with an exact, size-aware Jaccard join on word shingles (based on Deng, Tao and Li, 2018).

Under a global element ordering, two similar sets share at least ``c`` elements in their *prefixes*. Small sets are
matched by enumerating the ``c``-subsets of their prefixes. Large sets have too many subsets, so they scan the posting
lists of their prefix elements and count the hits. The size boundary between the two strategies is chosen to minimize
the estimated cost. Every candidate pair is verified on the full sets.

Grouping never expands a large group into all its pairs. Identical sets are deduplicated before the join. Members of a
large posting list are first compared only with its most representative member (the *hub*), and sets that are already
connected are not compared after that.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.core.frames import deduplicate_by_key
from chartlens.core.graph import connected_components
from chartlens.core.scratch import frees_scratch
from chartlens.core.skew import skew_join
from chartlens.llm.blocks import store
from chartlens.llm.shingles import shingle_sets
from chartlens.llm.sieve import split_by_bloom_filter

_LARGE_POSTING_LIST_SIZE = 8
_SIZE_CLASSES_PER_DOUBLING = 4


@dataclass(frozen=True)
class _Bounds:
    """Overlap and prefix bounds derived from the Jaccard threshold, using exact integer arithmetic."""

    threshold: Fraction
    subset_size: int

    @classmethod
    def of(cls, threshold: float, subset_size: int) -> "_Bounds":
        """Validate the arguments and build the bounds, interpreting ``threshold`` as an exact decimal."""
        if subset_size < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "subset_size must be at least 1, and threshold above 0 and at most 1"
            )
        return cls(Fraction(threshold).limit_denominator(1_000_000), subset_size)

    def similar(self, overlap_sql: str) -> Column:
        """Return whether the overlap meets the threshold for sets of ``size`` and ``other_size`` elements."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return F.expr(
            f"({overlap_sql}) * {denominator + numerator}L >= (size + other_size) * {numerator}L"
        )

    def postings(self, sets: DataFrame) -> DataFrame:
        """Explode each set into one posting per prefix element.

        ``reach`` is an upper bound on the overlap, assuming the element is among the first ``c`` common elements. All
        sets are padded with the same ``c - 1`` trailing values, so even sets with one common element share a subset.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        padding_sql = ", ".join(f"{i}L" for i in range(self.subset_size - 1))
        min_overlap_sql = f"(size * {numerator} + {denominator - 1}) div {denominator}"
        prefix_sql = f"slice(concat(shared, array({padding_sql})), 1, int(n_shared - {min_overlap_sql} + {self.subset_size}))"
        exploded = sets.withColumn("n_shared", F.size("shared")).selectExpr(
            "id", "size", "n_shared", f"posexplode({prefix_sql}) AS (place, key)"
        )
        max_overlap_sql = (
            f"least(n_shared, n_shared - place + {self.subset_size - 1}) AS reach"
        )
        return exploded.selectExpr(
            "key", "id", "size", "size - n_shared + place AS place", max_overlap_sql
        )


def _verified(pairs: DataFrame, sets: DataFrame, bounds: _Bounds) -> DataFrame:
    """Return the (``id``, ``other``) pairs that meet the threshold, with their exact ``jaccard`` similarity."""
    other_sets = sets.selectExpr(
        "id AS other", "size AS other_size", "shared AS other_shared"
    )
    joined = skew_join(skew_join(pairs, sets, "id"), other_sets, "other")
    with_overlap = joined.withColumn(
        "overlap", F.size(F.array_intersect("shared", "other_shared"))
    )
    matches = with_overlap.filter(bounds.similar("overlap"))
    return store(
        matches.selectExpr(
            "id", "other", "overlap / (size + other_size - overlap) AS jaccard"
        )
    )


def _assign_hubs(postings: DataFrame, bounds: _Bounds) -> DataFrame:
    """Prune the posting lists and assign each large list a ``hub``: the member with the fewest rarer elements.

    Drops single-set lists, and entries that cannot meet the threshold even against the smallest set in their list.
    """
    list_stats = postings.groupBy("key").agg(
        F.count("*").alias("members"),
        F.min(F.struct("place", "id")).alias("first"),
        F.min("size").alias("other_size"),
    )
    hub = F.when(F.col("members") > _LARGE_POSTING_LIST_SIZE, F.col("first.id"))
    hubs = list_stats.filter("members > 1").select(
        "key", "other_size", hub.alias("hub")
    )
    return (
        skew_join(postings, hubs, "key")
        .filter(bounds.similar("reach"))
        .drop("other_size")
    )


def _filter_cross_group_entries(entries: DataFrame) -> DataFrame:
    """Keep the entries of posting lists that span multiple groups.

    ``outsider`` flags entries outside their list's largest group; every cross-group pair includes at least one.
    ``rivals`` is an upper bound on the number of comparisons an entry needs.
    """
    group_counts = entries.groupBy("key", "group").count()
    list_stats = group_counts.groupBy("key").agg(
        F.sum("count").alias("members"), F.max(F.struct("count", "group")).alias("main")
    )
    return skew_join(
        entries, list_stats.filter("members > main.count"), "key"
    ).selectExpr(
        *(f"`{name}`" for name in entries.columns),
        "`group` != main.group AS outsider",
        "members - if(`group` = main.group, main.count, 1) AS rivals",
    )


def _join_posting_lists(
    entries: DataFrame, bounds: _Bounds, least_size: int = 0
) -> DataFrame:
    """Self-join the posting lists, returning one row per list for each cross-group pair that may be similar.

    The larger set of a pair must have at least ``least_size`` elements. ``outsider`` entries are first joined with the
    distinct set sizes in their list, so one that cannot match a large group costs a few rows instead of one per member.
    """
    left_entries = entries.filter("outsider").select(
        "key", "id", "group", "size", "reach"
    )
    right_entries = entries.select(
        "key",
        *(
            F.col(name).alias(f"other_{name}")
            for name in entries.columns
            if name != "key"
        ),
    )
    may_match = bounds.similar("least(reach, other_reach)")
    size_buckets = right_entries.groupBy("key", "other_size").agg(
        F.max("other_reach").alias("other_reach")
    )
    probes = skew_join(left_entries, size_buckets, "key").filter(
        may_match & (F.greatest("size", "other_size") >= least_size)
    )
    joined = skew_join(right_entries, probes.drop("other_reach"), ["key", "other_size"])
    is_canonical_pair = F.expr(
        "`group` != other_group AND (id < other_id OR NOT other_outsider)"
    )
    return joined.filter(may_match & is_canonical_pair).selectExpr(
        "greatest(id, other_id) AS id", "least(id, other_id) AS other"
    )


def choose_size_boundary(entries: DataFrame, subset_size: int) -> int:
    """Return the size boundary with the lowest estimated row count: smaller sets enumerate subsets, others scan lists.

    ``entries`` has one row per set (``id``, ``size``) and prefix element, with the ``rivals`` count for that element's
    posting list. Costs are aggregated into four size buckets per doubling, so at most a few hundred rows are collected.
    """
    set_stats = entries.groupBy("id", "size").agg(
        F.count("*").alias("elements"), F.sum("rivals").alias("rivals")
    )
    n_subsets = prod(
        F.greatest(F.col("elements") - i, F.lit(0)) / (i + 1)
        for i in range(subset_size)
    )
    bucket_costs = set_stats.groupBy(
        F.floor(F.log2("size") * _SIZE_CLASSES_PER_DOUBLING)
    ).agg(
        (F.max("size") + 1).alias("boundary"),
        F.sum(n_subsets - F.col("elements") - F.col("rivals")).alias("extra"),
    )
    rows = sorted(bucket_costs.select("boundary", "extra").collect())
    return min(
        [
            (0, 0),
            *zip(accumulate(row.extra for row in rows), (row.boundary for row in rows)),
        ]
    )[1]


def _explode_prefix_subsets(entries: DataFrame, subset_size: int) -> DataFrame:
    """Return one entry per subset of each prefix, keyed by the subset's hash, with its last element's ``reach``."""
    elements = F.sort_array(F.collect_list(F.struct("place", "key", "reach")))
    subsets = (
        entries.groupBy("id", "group", "size")
        .agg(elements.alias("rest"))
        .withColumn("key", F.lit(0))
    )
    for _ in range(subset_size):
        exploded = subsets.select(
            "id",
            "group",
            "size",
            "key",
            "rest",
            F.posexplode("rest").alias("taken", "element"),
        )
        subsets = exploded.withColumns(
            {
                "key": F.xxhash64("key", "element.key"),
                "rest": F.expr("slice(rest, taken + 2, size(rest))"),
            }
        )
    return subsets.select("key", "id", "group", "size", "element.reach")


def _find_candidate_pairs(
    entries: DataFrame, bounds: _Bounds, boundary: int
) -> DataFrame:
    """Return pairs of small sets that share a subset, plus pairs with a large set that share enough posting lists."""
    subsets = _explode_prefix_subsets(
        entries.filter(F.col("size") < boundary), bounds.subset_size
    )
    small_set_pairs = _join_posting_lists(
        store(_filter_cross_group_entries(subsets)), bounds
    ).distinct()
    size_filtered = entries.filter(F.col("size") >= int(boundary * bounds.threshold))
    hit_counts = (
        _join_posting_lists(size_filtered, bounds, least_size=boundary)
        .groupBy("id", "other")
        .count()
    )
    return small_set_pairs.union(
        hit_counts.filter(F.col("count") >= bounds.subset_size).drop("count")
    )


def _find_cross_group_edges(
    postings: DataFrame, sets: DataFrame, bounds: _Bounds, boundary: int | None
) -> DataFrame:
    """Run the size-aware join and return every similar pair whose postings have different ``group`` values."""
    entries = store(_filter_cross_group_entries(postings))
    boundary = (
        choose_size_boundary(entries, bounds.subset_size)
        if boundary is None
        else boundary
    )
    return _verified(_find_candidate_pairs(entries, bounds, boundary), sets, bounds)


@frees_scratch
def _find_connected_components(
    sets: DataFrame, bounds: _Bounds, boundary: int | None
) -> DataFrame:
    """Given distinct sets, map each non-root ``id`` to its ``root``, the minimum ID in its connected component."""
    postings = store(_assign_hubs(bounds.postings(sets), bounds))
    hub_pairs = postings.filter("id != hub").selectExpr("id", "hub AS other").distinct()
    hub_components = connected_components(
        _verified(hub_pairs, sets, bounds).drop("jaccard")
    ).toDF("id", "root")

    grouped_postings = skew_join(postings, hub_components, "id", "left").withColumn(
        "group", F.coalesce("root", "id")
    )
    edges = _find_cross_group_edges(
        grouped_postings.drop("hub", "root"), sets, bounds, boundary
    )
    return connected_components(edges.drop("jaccard").union(hub_components)).toDF(
        "id", "root"
    )


def _deduplicate_shingle_sets(
    docs: DataFrame, width: int, bounds: _Bounds
) -> tuple[DataFrame, DataFrame]:
    """Return each document with its canonical ``id``, and the canonical sets that could match another set.

    The canonical ID is the minimum ``doc_id`` among documents with an identical shingle set.
    """
    shingles = shingle_sets(docs.filter("doc_id IS NOT NULL"), width, bounds.threshold)
    doc_sets = (
        shingles.groupBy("doc_id")
        .agg(F.max(F.struct("size", "fingerprint")).alias("set"))
        .select("doc_id", "set.*")
    )
    canonical_ids = (
        doc_sets.filter("size > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("id"))
    )
    members = store(
        skew_join(doc_sets, canonical_ids, "fingerprint", "left").withColumn(
            "id", F.coalesce("id", "doc_id")
        )
    )
    canonical_sets = shingles.filter("size(shared) > 0").join(
        members.filter("id = doc_id"), ["doc_id", "fingerprint"], "left_semi"
    )
    deduplicated = deduplicate_by_key(canonical_sets, ["doc_id", "fingerprint"], "size")
    return members, store(deduplicated.selectExpr("doc_id AS id", "size", "shared"))


@frees_scratch
def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    subset_size: int = 2,
    boundary: int | None = None,
) -> DataFrame:
    """Group documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per ID with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID in the connected component)
    and ``copy_of`` (the minimum ID with an identical set). ``subset_size`` and ``boundary``, the minimum size of a
    large set, affect performance but never the result. By default the boundary is chosen by estimated cost.

    A text with fewer than ``width`` words forms a single shingle. Empty and null texts have no shingles and never
    match. Rows with a null ID are dropped. For duplicate IDs, a row with the largest set is used. The threshold is
    inclusive. Each text is processed in full by a single task, and an empty input returns no rows.
    """
    bounds = _Bounds.of(threshold, subset_size)
    members, sets = _deduplicate_shingle_sets(docs, width, bounds)
    return skew_join(
        members, _find_connected_components(sets, bounds, boundary), "id", "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, id) AS component_id",
        "id AS copy_of",
    )


@frees_scratch
def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    subset_size: int = 2,
    boundary: int | None = None,
) -> DataFrame:
    """Return every similar pair of distinct shingle sets as ``doc_id``, ``other_id`` and ``jaccard``.

    Each set is identified by its ``copy_of`` ID, and the smaller ID comes first. The number of pairs is quadratic in
    the number of mutually similar sets, so prefer :func:`near_duplicate_groups` unless the pairs themselves are needed.
    """
    bounds = _Bounds.of(threshold, subset_size)
    _, sets = _deduplicate_shingle_sets(docs, width, bounds)
    postings = store(
        _assign_hubs(bounds.postings(sets), bounds)
        .drop("hub")
        .withColumn("group", F.col("id"))
    )
    edges = _find_cross_group_edges(postings, sets, bounds, boundary)
    return edges.selectExpr("other AS doc_id", "id AS other_id", "jaccard")


@frees_scratch
def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per near-duplicate group, with the minimum ID and all input columns. Null-ID rows are all kept."""
    groups = near_duplicate_groups(docs, width, threshold).selectExpr(
        "doc_id", "doc_id = component_id AS stays"
    )
    duplicate_ids = store(
        groups.join(docs.groupBy("doc_id").count(), "doc_id").filter(
            "count > 1 OR NOT stays"
        )
    )
    # Shuffle only the rows that may be near-duplicates or may have a duplicate ID.
    candidates, passthrough = split_by_bloom_filter(
        docs.select("doc_id", F.struct("*").alias("row")), duplicate_ids, ["doc_id"]
    )
    retained = candidates.filter("doc_id IS NOT NULL").join(
        duplicate_ids.filter("NOT stays").hint("merge"), "doc_id", "left_anti"
    )
    deduplicated = deduplicate_by_key(
        retained, ["doc_id"], F.octet_length("row.text").desc(), F.xxhash64("row.text")
    )
    return (
        deduplicated.union(passthrough.filter("doc_id IS NOT NULL"))
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )
