"""Propose matches for unmatched artist IDs in kana, hangul or full-width letters, which standard match keys strip.

Each ID has *match keys* (the ``clue`` column) derived from its observed names and charted track titles. A key votes for
every artist associated with it, weighted by that artist's share of the evidence, so a title used by many artists has
little weight. A logistic regression trained on the confirmed IDs converts the votes into a match probability.

An ID is scored using only the roster and confirmed matches on *other* platforms. This prevents a confirmed ID's label
from leaking into its own features and keeps the evidence consistent between training and inference.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.core.frames import deduplicate_by_key, union_all
from chartlens.core.scratch import materialize
from chartlens.core.skew import skew_join
from chartlens.functions.text import wide_key
from chartlens.learning import linear
from chartlens.operators.charts import PLATFORMS

_ARTIST_KEY = ["platform", "external_artist_id"]
_MATCH_KEY_COLUMNS = ["kind", "clue"]
_FEATURE_COLUMNS = ("name_vote", "title_votes", "title_coverage", "title_overlap")

_NON_LATIN_PATTERN = r"[\p{IsHiragana}\p{IsKatakana}\p{IsHangul}０-９Ａ-Ｚａ-ｚ]"
_BRACKET_PATTERN = r"[()\[\]（）]"
_HOLDOUT_MODULUS = 5
# Above this many common keys per ID or candidate, joining on single keys is cheaper than generating key pairs.
_MAX_KEYS_FOR_PAIRING = 12

# Full-width ASCII and hiragana are at fixed code point offsets from plain ASCII and katakana, respectively.
_CHAR_NORMALIZATION_MAP = {
    **{chr(code): chr(code - 0xFEE0) for code in range(ord("！"), ord("～") + 1)},
    **{chr(code): chr(code + 0x60) for code in range(ord("ぁ"), ord("ゖ") + 1)},
}


def normalize_match_key(text: Column | str) -> Column:
    """Build a match key for text in any script, ignoring character width, case, punctuation and kana type."""
    return wide_key(
        F.translate(
            text,
            "".join(_CHAR_NORMALIZATION_MAP),
            "".join(_CHAR_NORMALIZATION_MAP.values()),
        )
    )


def _extract_name_keys(
    df: DataFrame, name_col: Column | str, *keep_cols: Column | str
) -> DataFrame:
    """Split names on brackets and return a match key per part, as names often include a second script in brackets."""
    parts_df = df.select(
        *keep_cols, F.explode(F.split(name_col, _BRACKET_PATTERN)).alias("clue")
    )
    return parts_df.withColumns(
        {"kind": F.lit("name"), "clue": normalize_match_key("clue")}
    ).filter("clue != ''")


def extract_title_keys(
    df: DataFrame, title_col: Column | str, *keep_cols: Column | str
) -> DataFrame:
    """Build title match keys, dropping featured artists and versions that providers add in brackets or after a dash."""
    base_title = F.regexp_replace(title_col, r"\([^()]*\)|\[[^\[\]]*\]| - .*", "")
    return df.select(
        *keep_cols,
        F.lit("title").alias("kind"),
        normalize_match_key(base_title).alias("clue"),
    ).filter("clue != ''")


def _compute_vote_shares(evidence_df: DataFrame, rare_key_threshold: int) -> DataFrame:
    """Compute each candidate's ``share`` of the evidence per platform and match key, using only other sources."""
    support_df = materialize(
        evidence_df.withColumn("platform", F.explode(F.lit(list(PLATFORMS.values()))))
        .filter("platform != source")
        .groupBy(
            "platform", *_MATCH_KEY_COLUMNS, F.col("artist_name_en").alias("candidate")
        )
        .count()
    )
    is_common = (
        F.count("*") > rare_key_threshold if rare_key_threshold else F.lit(False)
    )
    totals_df = support_df.groupBy("platform", *_MATCH_KEY_COLUMNS).agg(
        F.sum("count").alias("total"), is_common.alias("is_common")
    )
    votes_df = skew_join(support_df, totals_df, ["platform", *_MATCH_KEY_COLUMNS])
    return materialize(
        votes_df.withColumn("share", F.expr("count / total")).drop("count", "total")
    )


def _build_key_pairs(df: DataFrame, entity_col: str) -> DataFrame:
    """Return every unordered pair of hashed match keys for each platform and entity."""
    hashed_df = df.select(
        "platform", entity_col, F.xxhash64(*_MATCH_KEY_COLUMNS).alias("one")
    )
    return skew_join(
        hashed_df, hashed_df.withColumnRenamed("one", "other"), ["platform", entity_col]
    ).filter("one < other")


def _find_candidates_sharing_two_keys(
    keys_df: DataFrame, votes_df: DataFrame
) -> DataFrame:
    """Find IDs and candidates that share at least two match keys.

    Join on key pairs when both have few keys; otherwise join on single keys and count the matches.
    """

    def split_by_key_count(
        df: DataFrame, entity_col: str
    ) -> tuple[DataFrame, DataFrame]:
        counted_df = materialize(
            skew_join(
                df, df.groupBy("platform", entity_col).count(), ["platform", entity_col]
            )
        )
        is_small = F.col("count") <= _MAX_KEYS_FOR_PAIRING
        return counted_df.filter(is_small).drop("count"), counted_df.filter(
            ~is_small
        ).drop("count")

    (small_keys_df, large_keys_df), (small_votes_df, large_votes_df) = (
        split_by_key_count(keys_df, "external_artist_id"),
        split_by_key_count(votes_df, "candidate"),
    )
    key_pair_dfs = _build_key_pairs(
        small_keys_df, "external_artist_id"
    ), _build_key_pairs(small_votes_df, "candidate")
    single_key_joins = (large_keys_df, votes_df), (small_keys_df, large_votes_df)
    matches_df = union_all(
        skew_join(*sides, ["platform", *_MATCH_KEY_COLUMNS])
        for sides in single_key_joins
    )
    multi_match_df = (
        matches_df.groupBy(*_ARTIST_KEY, "candidate").count().filter("count > 1")
    )
    return union_all(
        [skew_join(*key_pair_dfs, ["platform", "one", "other"]), multi_match_df]
    )


def _collect_candidate_votes(
    keys_df: DataFrame, votes_df: DataFrame, rare_key_threshold: int
) -> DataFrame:
    """Return the votes from each ID's match keys for each of its candidates.

    Joining on a common key would produce the cross product of its IDs and artists. A candidate must therefore match on
    a rare key, a common key with a high vote share, or two common keys. It then gets the votes of all shared keys.
    """
    join_keys = ["platform", *_MATCH_KEY_COLUMNS]
    common_votes_df = votes_df.filter("is_common")
    common_keys_df = skew_join(
        keys_df, common_votes_df.select(join_keys).distinct(), join_keys
    )
    selective_votes_df = votes_df.filter(
        f"NOT is_common OR share * {rare_key_threshold:d} >= 1"
    )
    one_key_matches_df = materialize(skew_join(keys_df, selective_votes_df, join_keys))
    two_key_matches_df = _find_candidates_sharing_two_keys(
        common_keys_df, common_votes_df
    )
    pairs_df = union_all(
        df.select(*_ARTIST_KEY, "candidate")
        for df in (one_key_matches_df, two_key_matches_df)
    ).distinct()
    common_matches_df = skew_join(
        skew_join(pairs_df, common_keys_df, _ARTIST_KEY),
        common_votes_df,
        [*join_keys, "candidate"],
    )
    return one_key_matches_df.filter("NOT is_common").unionByName(common_matches_df)


def candidates(
    artist_crosswalk_df: DataFrame,
    track_crosswalk_df: DataFrame,
    roster_df: DataFrame,
    charts_df: DataFrame,
    rare_key_threshold: int = 16,
) -> DataFrame:
    """Return one row of model features per crosswalk ID and candidate roster artist.

    A match key associated with more than ``rare_key_threshold`` artists is *common*. On its own, it yields only
    candidates with a vote share of at least ``1 / rare_key_threshold``. With a threshold of 0, no key is common and
    every artist that shares a key with the ID is a candidate.
    """
    charted_df = materialize(
        charts_df.select(*_ARTIST_KEY, "artist_name_local", "track_name")
        .dropna(subset=_ARTIST_KEY)
        .distinct()
    )
    names_df = artist_crosswalk_df.select(*_ARTIST_KEY, "observed_name").union(
        charted_df.select(*_ARTIST_KEY, "artist_name_local")
    )
    keys_df = materialize(
        union_all(
            [
                _extract_name_keys(names_df, "observed_name", *_ARTIST_KEY),
                extract_title_keys(charted_df, "track_name", *_ARTIST_KEY),
            ]
        ).distinct()
    )
    is_confirmed = F.col("match_status") == "confirmed"
    source = F.col("platform").alias("source")
    roster_names = F.concat_ws(
        "(", "artist_name_en", "artist_name_ja", "wikipedia_title_ja"
    )
    title = F.coalesce("track_name", "observed_track_name")
    evidence_df = union_all(
        [
            _extract_name_keys(
                roster_df,
                roster_names,
                F.lit("roster").alias("source"),
                "artist_name_en",
            ),
            extract_title_keys(
                track_crosswalk_df.filter(is_confirmed), title, source, "artist_name_en"
            ),
            skew_join(
                keys_df, artist_crosswalk_df.filter(is_confirmed), _ARTIST_KEY
            ).select(source, "artist_name_en", *_MATCH_KEY_COLUMNS),
        ]
    ).transform(skew_join, roster_df, "artist_name_en", "left_semi")
    vote_totals_df = (
        _collect_candidate_votes(
            keys_df,
            _compute_vote_shares(evidence_df, rare_key_threshold),
            rare_key_threshold,
        )
        .groupBy(*_ARTIST_KEY, "candidate")
        .agg(
            F.expr("max(if(kind = 'name', share, 0)) AS name_vote"),
            F.expr("sum(if(kind = 'title', share, 0)) AS title_share"),
            F.expr("count_if(kind = 'title') AS shared_titles"),
        )
    )
    title_counts_df = keys_df.groupBy(_ARTIST_KEY).agg(
        F.expr("greatest(count_if(kind = 'title'), 1) AS titles")
    )
    ids_df = artist_crosswalk_df.selectExpr(
        *_ARTIST_KEY, "observed_name", "match_status", "artist_name_en AS owner"
    )
    features = {
        "title_votes": F.log1p("title_share"),
        "title_coverage": F.col("title_share") / F.col("titles"),
        "title_overlap": F.col("shared_titles") / F.col("titles"),
    }
    return materialize(
        skew_join(
            vote_totals_df, title_counts_df.join(ids_df, _ARTIST_KEY), _ARTIST_KEY
        ).withColumns(features)
    )


def _select_confirmed_split(df: DataFrame, held_out: bool) -> DataFrame:
    """Return the training or holdout split of confirmed IDs, grouped by artist so holdout artists are unseen."""
    is_held_out = F.pmod(F.xxhash64("owner"), _HOLDOUT_MODULUS) == 0
    return df.filter("match_status = 'confirmed' AND owner IS NOT NULL").filter(
        is_held_out == held_out
    )


def fit(candidates_df: DataFrame) -> PipelineModel | None:
    """Train a classifier on confirmed IDs to predict which of their :func:`candidates` is the correct artist."""
    train_df = _select_confirmed_split(candidates_df, held_out=False).withColumn(
        "label", F.expr("double(candidate = owner)")
    )
    has_both_classes = train_df.select("label").distinct().count() == 2
    return (
        linear.fit(train_df, _FEATURE_COLUMNS, "binomial") if has_both_classes else None
    )


def _select_best_candidates(
    candidates_df: DataFrame, model: PipelineModel | None
) -> DataFrame:
    fallback_score = F.expr(
        "greatest(name_vote, title_overlap * title_share / (title_share + 1))"
    )
    scored_df = linear.predict(model, candidates_df, fallback_score)
    return deduplicate_by_key(
        scored_df.withColumnRenamed("prediction", "probability"),
        _ARTIST_KEY,
        F.desc("probability"),
        "candidate",
    )


def propose_matches(
    candidates_df: DataFrame, model: PipelineModel | None, min_probability: float
) -> DataFrame:
    """Return the most likely artist for each unmatched non-Latin ID, if the match meets ``min_probability``."""
    unmatched_df = candidates_df.filter(
        (F.col("match_status") == "unmatched")
        & F.col("observed_name").rlike(_NON_LATIN_PATTERN)
    )
    return (
        _select_best_candidates(unmatched_df, model)
        .filter(F.col("probability") >= min_probability)
        .selectExpr(
            *_ARTIST_KEY,
            "observed_name",
            "candidate AS artist_name_en",
            "probability",
            "name_vote > 0 AS name_matches",
            "shared_titles",
        )
    )


def quality(
    crosswalk_df: DataFrame,
    candidates_df: DataFrame,
    model: PipelineModel | None,
    min_probability: float,
) -> DataFrame:
    """Compute precision and recall on all held-out confirmed IDs, including those without a candidate.

    Latin and non-Latin names are reported separately.
    """
    best_candidates_df = _select_best_candidates(
        _select_confirmed_split(candidates_df, held_out=True), model
    ).select(*_ARTIST_KEY, "candidate", "probability")
    is_proposed = F.col("probability") >= min_probability
    true_positives = F.count_if(is_proposed & (F.col("candidate") == F.col("owner")))
    return (
        _select_confirmed_split(
            crosswalk_df.withColumnRenamed("artist_name_en", "owner"), held_out=True
        )
        .join(best_candidates_df, _ARTIST_KEY, "left")
        .groupBy(
            F.col("observed_name")
            .rlike(_NON_LATIN_PATTERN)
            .eqNullSafe(True)
            .alias("other_script")
        )
        .agg(
            F.count("*").alias("ids"),
            F.try_divide(true_positives, F.count_if(is_proposed)).alias("precision"),
            (true_positives / F.count("*")).alias("recall"),
        )
    )
