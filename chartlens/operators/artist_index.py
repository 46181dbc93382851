"""Build an index of the top independent artists, with a rank buffer to limit membership turnover."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlens.core.frames import top_n_per_group
from chartlens.core.ranking import add_row_number
from chartlens.core.scratch import materialize
from chartlens.core.snapshots import get_latest_metrics
from chartlens.functions.measures import clip_at_zero, round_half_even
from chartlens.operators.scoring import blend_scores
from chartlens.rules import (
    INDEPENDENT_AGENCY,
    INDEX_RULES,
    SCORING_RULES,
    IndexRules,
    ScoringRules,
)

RANKED_DAY_SCHEMA = """
    as_of date, artist_name string, sub_agency string, chart_points bigint, platforms_hit int,
    youtube_subscribers bigint, chart_norm double, subscribers_norm double, score double, pool_rank int
"""
MEMBER_SCHEMA = f"index_rank int, {RANKED_DAY_SCHEMA}, is_new boolean"

_ARTIST_DAY_KEY = ["as_of", "artist_name"]


def compute_pool_scores(
    momentum: DataFrame, artist_daily: DataFrame, rules: ScoringRules = SCORING_RULES
) -> DataFrame:
    """Score each pool artist by blending chart momentum with the log subscriber count from the same day's snapshot."""
    independents = artist_daily.filter(
        F.col("agency") == INDEPENDENT_AGENCY
    ).withColumnRenamed("snapshot_date", "as_of")
    subscribers = get_latest_metrics(
        independents, _ARTIST_DAY_KEY, "youtube_subscribers"
    )
    # Force a sort-merge join: counters compress so well that file-size estimates could wrongly trigger a broadcast.
    signals = materialize(
        momentum.join(subscribers.hint("merge"), _ARTIST_DAY_KEY, "left")
    )
    scored = blend_scores(
        signals,
        F.col("chart_points"),
        F.log1p(clip_at_zero("youtube_subscribers")),
        rules,
    )
    return scored.withColumnRenamed("audience_norm", "subscribers_norm")


def _pool_sort_order(rules: ScoringRules) -> list[Column | str]:
    return [
        round_half_even("score", rules.score_decimals).desc(),
        F.desc("platforms_hit"),
        "artist_name",
    ]


def rank_pool(scores: DataFrame, rules: ScoringRules = SCORING_RULES) -> DataFrame:
    """Add each artist's daily ``pool_rank``."""
    ranked = add_row_number(
        scores, _pool_sort_order(rules), "pool_rank", within=["as_of"]
    )
    return ranked.withColumn("pool_rank", F.col("pool_rank").cast("int"))


def select_top_candidates(
    scores: DataFrame, rules: IndexRules = INDEX_RULES
) -> DataFrame:
    """Return the top ``stay_rank`` artists per day. The rest cannot be members, so a full sort is avoided."""
    return top_n_per_group(
        scores, ["as_of"], _pool_sort_order(rules.scoring), rules.stay_rank, "pool_rank"
    )


def build_member_lists(
    ranked: DataFrame,
    previous_members: DataFrame | None = None,
    rules: IndexRules = INDEX_RULES,
) -> DataFrame:
    """Return one row per ``as_of`` with ``members``, ``previous_as_of`` and ``previous_members``.

    Members ranked within ``stay_rank`` are retained, and open slots go to the highest-ranked non-members. The
    ``previous_members`` argument provides ``as_of`` and ``artist_name`` for the membership before the first day.

    Each day depends on the previous one, so this is the only sequential step. It folds over ``stay_rank`` names per
    day, regardless of pool size.
    """
    daily_rankings = (
        ranked.filter(F.col("pool_rank") <= rules.stay_rank)
        .groupBy("as_of")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(pool_rank, artist_name))).artist_name AS ranking"
            )
        )
    )
    timeline = daily_rankings.agg(
        F.sort_array(F.collect_list(F.struct("as_of", "ranking"))).alias("days")
    )
    if previous_members is None:
        initial_state = F.expr(
            "struct(CAST(NULL AS date) AS as_of, CAST(array() AS array<string>) AS members)"
        )
    else:
        initial_state = previous_members.selectExpr(
            "struct(max(as_of) AS as_of, collect_list(artist_name) AS members)"
        ).scalar()

    def rebalance(acc: Column, day: Column) -> Column:
        retained = F.array_intersect(day["ranking"], F.element_at(acc, -1)["members"])
        members = F.slice(F.array_union(retained, day["ranking"]), 1, rules.size)
        return F.concat(
            acc,
            F.array(F.struct(day["as_of"].alias("as_of"), members.alias("members"))),
        )

    initial_acc = F.expr(
        "CAST(array(start) AS array<struct<as_of date, members array<string>>>)"
    )
    history = timeline.withColumn("start", initial_state).select(
        F.aggregate("days", initial_acc, rebalance).alias("lists")
    )
    return history.selectExpr("""inline(transform(
               slice(lists, 2, size(lists)),
               (list, at) -> struct(
                   list.as_of AS as_of,
                   list.members AS members,
                   lists[at].as_of AS previous_as_of,
                   lists[at].members AS previous_members
               )
           ))""")


def members(ranked: DataFrame, member_lists: DataFrame) -> DataFrame:
    """Return the ranked rows for each day's members, with ``index_rank`` and an ``is_new`` flag."""
    member_rows = ranked.join(member_lists, "as_of").filter(
        "array_contains(members, artist_name)"
    )
    return member_rows.select(
        F.row_number()
        .over(Window.partitionBy("as_of").orderBy("pool_rank"))
        .alias("index_rank"),
        *ranked.columns,
        F.expr("NOT array_contains(previous_members, artist_name) AS is_new"),
    )


def compute_membership_changes(member_lists: DataFrame) -> DataFrame:
    """Return the artists that ``entered`` or ``dropped`` out of the index each day."""
    changes = member_lists.selectExpr(
        "as_of",
        "previous_as_of",
        "sort_array(array_except(members, previous_members)) AS entered",
        "sort_array(array_except(previous_members, members)) AS dropped",
    )
    return changes.withColumn("changed", F.expr("size(entered) + size(dropped) > 0"))


def build_changelog(
    member_lists: DataFrame,
    ranked: DataFrame,
    pool: DataFrame,
    rules: IndexRules = INDEX_RULES,
) -> DataFrame:
    """Enrich :func:`compute_membership_changes` with the pool size, the applied weights and a one-line summary."""
    subscriber_flags = ranked.groupBy("as_of").agg(
        F.bool_or(F.isnotnull("subscribers_norm")).alias("has_subscribers")
    )
    summary_exprs = [
        f"if(size({change}) > 0, '{change}: ' || array_join({change}, ', '), NULL)"
        for change in ("entered", "dropped")
    ]
    detail_columns = {
        "pool_size": pool.agg(F.count("*")).scalar(),
        "chart_weight": F.when(
            F.col("has_subscribers"), rules.scoring.chart_weight
        ).otherwise(1.0),
        "subscriber_weight": F.when(
            F.col("has_subscribers"), rules.scoring.audience_weight
        ).otherwise(0.0),
        "stay_rank": F.lit(rules.stay_rank),
        "summary": F.expr(
            f"if(changed, concat_ws('; ', {', '.join(summary_exprs)}), 'no change')"
        ),
    }
    return (
        compute_membership_changes(member_lists)
        .join(subscriber_flags, "as_of")
        .withColumns(detail_columns)
    )


def with_pool_ranks(changes: DataFrame, ranked: DataFrame) -> DataFrame:
    """Add the same-day ``pool_rank`` to index entries and exits. The rank is null if the artist has left the pool."""
    # There are at most two changes per index slot per day, so broadcast them to avoid shuffling the large side.
    ranks = (
        ranked.join(F.broadcast(changes), _ARTIST_DAY_KEY, "left_semi")
        .select(*_ARTIST_DAY_KEY, "pool_rank")
        .distinct()
    )
    return changes.join(ranks, _ARTIST_DAY_KEY, "left")


def compare_restated_lists(published: DataFrame, restated: DataFrame) -> DataFrame:
    """Diff the published and restated daily lists, returning both ranks, both scores and the ``change`` per artist."""

    def select_version(df: DataFrame, prefix: str) -> DataFrame:
        return df.selectExpr(
            *_ARTIST_DAY_KEY, f"index_rank AS {prefix}_rank", f"score AS {prefix}_score"
        )

    joined = select_version(published, "published").join(
        select_version(restated, "restated"), _ARTIST_DAY_KEY, "full"
    )
    return joined.selectExpr(
        *(
            *_ARTIST_DAY_KEY,
            "published_rank",
            "restated_rank",
            "published_score",
            "restated_score",
        ),
        """CASE
               WHEN published_rank IS NULL THEN 'added'
               WHEN restated_rank IS NULL THEN 'removed'
               WHEN published_rank != restated_rank THEN 'moved'
               ELSE 'same'
           END AS change""",
    )
