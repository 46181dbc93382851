"""Match names transliterated into kana or hangul to the roster's Latin-script names.

Edit costs for aligning each *unit* (a kana or a hangul jamo) with Latin letters are learned from confirmed spellings.
Candidates for a new spelling come from looking up its most likely romanization in a trigram index of the roster, and
from track titles credited to a single artist. Each candidate is scored by the learned costs and its shared titles, then
normalized against the other candidates and the probability that the artist is not on the roster at all.
"""

import math
import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.core.frames import union_all
from chartlens.core.scratch import materialize
from chartlens.core.skew import repartition_across_cores, skew_join
from chartlens.functions.text import match_key
from chartlens.learning.cross_script import normalize_match_key, extract_title_keys
from chartlens.learning.edit_costs import Alignments, EditCosts, learn_edit_costs
from chartlens.learning.overlaps import compare_block_pairs, find_overlapping_pairs

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARTIST_KEY = ["platform", "external_artist_id"]
_CANDIDATE_SCHEMA = "platform string, external_artist_id string, artist_name_en string"

_UNACCENTED_VOWELS = {"á": "a", "é": "e", "í": "i", "ó": "o", "ú": "u"}
# Letters that Japanese or Korean does not distinguish. Both scripts also insert a "u" after consonants.
_PHONETIC_EQUIVALENTS = {"l": "r", "v": "b", "f": "p", "z": "j", "c": "k", "q": "k"}
_EPENTHETIC_VOWEL = "u"
# One character, optionally followed by a small kana that modifies its sound.
_SYLLABLE_PATTERN = ".[ァィゥェォャュョ]?"
# Unicode orders hangul syllables by initial consonant, then by 21 vowels, then by 28 endings.
_FIRST_HANGUL = ord("가")
_VOWELS = 21
_ENDINGS = 28
_LAST_WORD_PATTERN = r"(?U)(?<=\w)\W+(\w+)\W*\z"

_NGRAM_SIZE = 3
_HOLDOUT_MODULUS = 5
# Assume that a listed title belongs to the artist 90% of the time, and to another artist otherwise.
_TITLE_MATCH_ODDS = 9
# Cap the log odds so that summing the odds cannot overflow.
_MAX_LOG_ODDS = 600


def _normalize_name(name: Column | str) -> Column:
    return F.translate(
        F.lower(name), "".join(_UNACCENTED_VOWELS), "".join(_UNACCENTED_VOWELS.values())
    )


def _phonetic_trigrams(letters: Column | str) -> Column:
    """Return a name's distinct trigrams, padded at both ends, after phonetic normalization for kana and hangul."""
    phonetic = F.translate(
        letters,
        "".join(_PHONETIC_EQUIVALENTS) + _EPENTHETIC_VOWEL,
        "".join(_PHONETIC_EQUIVALENTS.values()),
    )
    padded = F.concat(
        F.lit("^" * (_NGRAM_SIZE - 1)), phonetic, F.lit("$" * (_NGRAM_SIZE - 1))
    )
    return F.array_distinct(
        F.regexp_extract_all(padded, F.lit(f"(?=(.{{{_NGRAM_SIZE}}}))"), 1)
    )


def _units(spelling: Column) -> Column:
    def decompose_syllable(syllable: Column) -> Column:
        code = F.ascii(syllable) - _FIRST_HANGUL
        jamo_indices = {
            "initial": code / _ENDINGS / _VOWELS,
            "vowel": code / _ENDINGS % _VOWELS,
            "ending": code % _ENDINGS,
        }
        jamo = F.array(
            *(
                F.concat(F.lit(f"{part} "), F.floor(index))
                for part, index in jamo_indices.items()
            )
        )
        return F.when(
            syllable.rlike("^[가-힣]"), F.array_remove(jamo, "ending 0")
        ).otherwise(F.array(syllable))

    return F.flatten(
        F.transform(
            F.regexp_extract_all(
                _normalize_name(normalize_match_key(spelling)),
                F.lit(_SYLLABLE_PATTERN),
                0,
            ),
            decompose_syllable,
        )
    )


def _add_name_components(spellings: DataFrame) -> DataFrame:
    """Add ``units``, ``last_word`` (multi-word names only) and the units before it, ignoring text in parentheses."""
    base_name = F.regexp_replace("observed_name", "[(（][^)）]*[)）]", "")
    last_word = F.nullif(F.regexp_extract(base_name, _LAST_WORD_PATTERN, 1), F.lit(""))
    without_last_word = F.regexp_replace(base_name, _LAST_WORD_PATTERN, "")
    return spellings.withColumns(
        {
            "units": _units(base_name),
            "last_word": last_word,
            "earlier_units": _units(without_last_word),
        }
    )


def _is_held_out() -> Column:
    """Flag the holdout set. Splitting by artist ensures that evaluation only sees names absent from training."""
    return F.pmod(F.xxhash64("artist_name_en"), _HOLDOUT_MODULUS) == 0


def _is_confirmed() -> Column:
    return F.expr("match_status <=> 'confirmed' AND artist_name_en IS NOT NULL")


def fit_transliteration_model(
    spellings: DataFrame,
) -> tuple[EditCosts, DataFrame, DataFrame]:
    """Return the edit costs, the costs as a table, and whether each ``last_word`` is a suffix such as "official"."""
    examples = _add_name_components(
        spellings.filter(_is_confirmed() & ~_is_held_out()).drop("track_titles")
    )
    with_letters = examples.withColumn(
        "letters", match_key(_normalize_name("artist_name_en"))
    )
    non_empty = with_letters.filter("size(units) > 0 AND letters != ''")
    pairs = materialize(repartition_across_cores(non_empty))
    costs, cost_table = learn_edit_costs(pairs)
    full_log_odds, trimmed_log_odds = (
        costs.log_odds(units, "letters") for units in ("units", "earlier_units")
    )
    is_suffix = trimmed_log_odds > F.greatest(full_log_odds, F.lit(0.0))
    suffix_votes = pairs.dropna(subset="last_word").select(
        "last_word", is_suffix.cast("int").alias("is_addition")
    )
    return (
        costs,
        cost_table,
        suffix_votes.groupBy("last_word").agg(
            (F.avg("is_addition") > 0.5).alias("is_addition")
        ),
    )


def _find_phonetic_candidates(
    probes: DataFrame,
    names: DataFrame,
    min_shared: float,
    costs: EditCosts | None = None,
) -> DataFrame:
    """Pair each ID with every name that shares at least ``min_shared`` of its trigrams, and no fewer than one.

    The number of candidates per ID grows with the roster. If ``costs`` is given, they are therefore scored in the task
    that finds them and reduced to one row per ID and roster block: see :func:`_select_most_likely_names`.
    """

    def compare_blocks(probe_block: pa.Table, roster: pa.Table) -> pa.Table:
        roster = roster.sort_by("artist_name_en")
        pair_batches = find_overlapping_pairs(
            probe_block["grams"].combine_chunks(),
            roster["name_grams"].combine_chunks(),
            min_shared,
        )
        if costs is not None:
            return _select_most_likely_names(probe_block, roster, pair_batches, costs)
        return _build_candidate_table(
            probe_block, roster, *np.hstack([np.empty((2, 0), np.intp), *pair_batches])
        )

    return compare_block_pairs(
        probes,
        names,
        compare_blocks,
        (
            f"{_CANDIDATE_SCHEMA}, odds double, total double"
            if costs
            else _CANDIDATE_SCHEMA
        ),
    )


def _build_candidate_table(
    probes: pa.Table, roster: pa.Table, probe_idx: np.ndarray, name_idx: np.ndarray
) -> pa.Table:
    return (
        probes.select(_ARTIST_KEY)
        .take(probe_idx)
        .append_column("artist_name_en", roster["artist_name_en"].take(name_idx))
    )


def _select_most_likely_names(
    probes: pa.Table, roster: pa.Table, pair_batches: Iterable[tuple], costs: EditCosts
) -> pa.Table:
    """Return each ID's most likely name among the given row pairs, with its ``odds`` and the ``total`` over all pairs.

    Ties go to the last name. An ID's ``title_owners`` are excluded because they are scored with their title matches.
    """
    alignments = Alignments(
        costs, probes["units"].combine_chunks(), roster["letters"].combine_chunks()
    )
    artists = roster["artist_name_en"].combine_chunks()
    owners = probes["title_owners"].combine_chunks()
    artist_idx, owner_idx = (
        pc.index_in(names, artists).fill_null(-1).to_numpy()
        for names in (artists, owners.flatten())
    )
    title_pair_keys = pa.array(
        (pc.list_parent_indices(owners).to_numpy() * len(roster) + owner_idx)[
            owner_idx >= 0
        ]
    )
    best_name_idx = np.full(len(probes), -1)
    max_odds = np.zeros(len(probes))
    total_odds = np.zeros(len(probes))
    for probe_idx, name_idx in pair_batches:
        is_phonetic_only = ~pc.is_in(
            probe_idx * len(roster) + artist_idx[name_idx], title_pair_keys
        ).to_numpy(zero_copy_only=False)
        probe_idx = probe_idx[is_phonetic_only]
        name_idx = name_idx[is_phonetic_only]
        odds = np.exp(
            np.minimum(alignments.log_odds(probe_idx, name_idx), _MAX_LOG_ODDS)
        )
        np.add.at(total_odds, probe_idx, odds)
        np.maximum.at(max_odds, probe_idx, odds)
        np.maximum.at(
            best_name_idx,
            probe_idx,
            np.where(odds == max_odds[probe_idx], name_idx, -1),
        )
    probe_idx = np.flatnonzero(best_name_idx >= 0)
    best_candidates = _build_candidate_table(
        probes, roster, probe_idx, best_name_idx[probe_idx]
    )
    return best_candidates.append_column(
        "odds", pa.array(max_odds[probe_idx])
    ).append_column("total", pa.array(total_odds[probe_idx]))


def _find_single_artist_titles(spellings: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the titles credited to exactly one artist across the track master and the training spellings."""
    training_titles = spellings.filter(_is_confirmed() & ~_is_held_out()).select(
        "artist_name_en", F.explode("track_titles")
    )
    credits = extract_title_keys(
        tracks.select("artist_name_en", "track_name").union(training_titles),
        "track_name",
        "artist_name_en",
    )
    sole_artist = F.expr(
        "if(min(artist_name_en) = max(artist_name_en), min(artist_name_en), NULL) AS artist_name_en"
    )
    return credits.groupBy("clue").agg(sole_artist).dropna()


def find_best_matches(
    spellings: DataFrame,
    costs: EditCosts,
    last_words: DataFrame,
    roster: DataFrame,
    tracks: DataFrame,
    min_shared: float = 0.35,
    min_probability: float = 0.6,
) -> DataFrame:
    """Return the unmatched and held-out spellings with their romanization (``sounds_like``) and ``proposal``, if any.

    A name is a candidate if it shares ``min_shared`` of the spelling's trigrams, regardless of edit distance; at 0 one
    shared trigram is enough. The most likely candidate is proposed if its ``probability`` reaches ``min_probability``.
    """
    targets = spellings.filter(
        (F.col("match_status") == "unmatched") | (_is_confirmed() & _is_held_out())
    )
    trimmed = skew_join(
        _add_name_components(targets), last_words, "last_word", "left"
    ).selectExpr(*_ARTIST_KEY, "if(is_addition, earlier_units, units) AS units")
    romanized = trimmed.withColumn("sounds_like", costs.usual_reading("units"))
    probes = materialize(
        romanized.withColumn("grams", _phonetic_trigrams("sounds_like"))
    )
    normalized_roster = roster.select(
        "artist_name_en", match_key(_normalize_name("artist_name_en")).alias("letters")
    )
    names = materialize(
        normalized_roster.withColumn("name_grams", _phonetic_trigrams("letters"))
    )

    titles = extract_title_keys(
        targets.select(*_ARTIST_KEY, F.explode("track_titles").alias("title")),
        "title",
        *_ARTIST_KEY,
    ).distinct()
    title_matches = skew_join(
        titles, _find_single_artist_titles(spellings, tracks), "clue"
    ).groupBy(*_ARTIST_KEY, "artist_name_en")
    shared_title_counts = materialize(
        title_matches.agg(F.count("clue").alias("shared_titles"))
    )
    title_candidates = repartition_across_cores(
        skew_join(shared_title_counts, names, "artist_name_en").join(
            probes, _ARTIST_KEY
        )
    )

    # Prior: an artist is equally likely to be on or off the roster, and all roster names are equally likely.
    n_names = max(names.count(), 1)
    name_log_odds = F.when(
        F.size("units") > 0, costs.log_odds("units", "letters")
    ).otherwise(0.0)
    log_odds = name_log_odds + F.col("shared_titles") * math.log(
        _TITLE_MATCH_ODDS * n_names
    )
    title_scores = title_candidates.withColumn(
        "odds", F.exp(F.least(log_odds, F.lit(_MAX_LOG_ODDS)))
    )

    title_owners = shared_title_counts.groupBy(_ARTIST_KEY).agg(
        F.sort_array(F.collect_list("artist_name_en")).alias("title_owners")
    )
    phonetic_probes = (
        probes.filter("sounds_like != ''")
        .drop("sounds_like")
        .join(title_owners, _ARTIST_KEY, "left")
    )
    phonetic_scores = _find_phonetic_candidates(
        phonetic_probes, names.filter("letters != ''"), min_shared, costs
    )
    scored = union_all(
        [
            title_scores.withColumn("total", F.col("odds")),
            phonetic_scores.withColumn("shared_titles", F.lit(0)),
        ]
    )
    best = scored.groupBy(_ARTIST_KEY).agg(
        F.max(F.struct("odds", "artist_name_en", "shared_titles")).alias("best"),
        (F.max("odds") / (F.sum("total") + n_names)).alias("probability"),
    )
    proposed = best.filter(F.col("probability") >= min_probability).selectExpr(
        *_ARTIST_KEY,
        "best.artist_name_en AS proposal",
        "probability",
        "best.shared_titles",
    )
    return (
        targets.drop("track_titles")
        .join(probes.select(*_ARTIST_KEY, "sounds_like"), _ARTIST_KEY)
        .join(proposed, _ARTIST_KEY, "left")
    )


def proposals(matches: DataFrame) -> DataFrame:
    """Select the proposals for unmatched spellings from :func:`find_best_matches`, for register maintainers to review."""
    return matches.filter(
        "match_status = 'unmatched' AND proposal IS NOT NULL"
    ).selectExpr(
        *_ARTIST_KEY,
        "locale",
        "observed_name",
        "sounds_like",
        "proposal AS artist_name_en",
        "probability",
        "shared_titles",
    )


def quality(matches: DataFrame) -> DataFrame:
    """Compute precision and recall per locale on all held-out confirmed spellings."""
    n_correct = F.count_if(F.col("proposal") == F.col("artist_name_en"))
    return (
        matches.filter(_is_confirmed())
        .groupBy("locale")
        .agg(
            F.count("*").alias("ids"),
            F.try_divide(n_correct, F.count("proposal")).alias("precision"),
            (n_correct / F.count("*")).alias("recall"),
        )
    )
