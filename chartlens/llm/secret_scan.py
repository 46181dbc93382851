"""Secret detection: high-recall regexes find candidates, and a random forest filters out the false positives.

The forest is trained on manually labelled findings. Its features cover a candidate's length, character transitions,
dictionary word coverage, document path and surrounding words.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlens.core.scratch import frees_scratch, materialize
from chartlens.core.storage import Location
from chartlens.llm.model_files import read_arrays, write_arrays
from chartlens.llm.sieve import sparse_left_join
from chartlens.llm.words import strings

# Each alternative captures the candidate in a group named after its kind. Key prefixes are defined by the providers.
_CANDIDATE_PATTERN = re.compile(
    r"""
      -----BEGIN[A-Z ]{1,30}PRIVATE\ KEY-----\s*(?P<private_key>[A-Za-z0-9+/=]+(?:\r?\n[A-Za-z0-9+/=]+)*+)
    | \b(?P<provider_key>
          (?:AKIA|ASIA)[A-Z0-9]{16}
        | (?i:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|[rs]k_test_)[A-Za-z0-9_-]{10,}
        | AIza[A-Za-z0-9_-]{35}
      )
    | ://[^\s:/@]{1,64}:(?P<url_password>[^\s/@]{4,}+)@
    | (?i:password|passwd|pwd|secret|token|(?:api|access|secret|private)[_-]?key)
      ["']?[ \t]*[=:][ \t]*["']?(?P<assignment>[^\s"',;]{6,})
    | (?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?P<random_string>[A-Za-z0-9+/_-]{20,}={0,2})
    """,
    re.VERBOSE,
)
# Every candidate match contains one of these, so texts without any can skip the full regex.
_PREFILTER_PATTERN = r"[0-9=:_-]|AKIA|ASIA|AIza"
_CONTEXT_CHARACTERS = 48
_CANDIDATE_FIELDS = [
    ("kind", pa.string()),
    ("start", pa.int32()),
    ("end", pa.int32()),
    *((name, pa.string()) for name in ("value", "before", "after")),
]

# Words common in identifiers and placeholders. Real keys are random and rarely contain them.
DICTIONARY = tuple("""
    access account action admin and api application auth build cache change client code config connection content
    controller create data default delete demo dummy env error event example factory fake file for from get handler
    here hidden image index info input insert item key list load local login manager message model module name new none
    not null number object page pass placeholder private process product project provider public put read redacted
    release replace report request required response result sample secret server service session set static string test
    text the this todo token type update user value version view with word your
    """.split())
# Nearby keywords that indicate, respectively, a credential, a harmless digest or ID, and an example value.
_CONTEXT_KEYWORDS = (
    frozenset(
        "password passwd pwd secret token key apikey auth authorization bearer credential private".split()
    ),
    frozenset(
        "commit sha md hash checksum digest etag id uuid revision version integrity trace".split()
    ),
    frozenset("example sample dummy fake test mock placeholder your replace".split()),
)
# Path keywords that indicate, respectively, tests, documentation, generated files and production configuration.
_PATH_KEYWORDS = (
    frozenset("test tests spec fixture fixtures mock mocks".split()),
    frozenset("doc docs readme example examples sample samples tutorial".split()),
    frozenset("lock vendor dist sum changelog".split()),
    frozenset("env config settings prod production deploy credentials secrets".split()),
)


def _character_class(character: str) -> int:
    return (
        0
        if character.islower()
        else 1 if character.isupper() else 2 if character.isdigit() else 3
    )


def _extract_lowercase_words(text: str | None) -> list[str]:
    return re.findall("[a-z]+", (text or "").lower())


def extract_features(
    dictionary: Sequence[str],
    value: str,
    before: str | None,
    after: str | None,
    path: str | None,
) -> list:
    """Return the feature vector for a non-empty candidate."""
    length = len(value)
    lower_value = value.lower()
    char_classes = [_character_class(character) for character in value]
    covered_positions = {
        position
        for word in dictionary
        if word in lower_value
        for match in re.finditer(re.escape(word), lower_value)
        for position in range(*match.span())
    }
    left_words = _extract_lowercase_words(before)
    right_words = _extract_lowercase_words(after)
    path_words = _extract_lowercase_words(path)
    features = [
        length,
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        *(char_classes.count(char_class) / length for char_class in range(4)),
        sum(prev != curr for prev, curr in pairwise(char_classes)) / length,
        *(
            sum(ord(curr) - ord(prev) == step for prev, curr in pairwise(value))
            / length
            for step in (0, 1)
        ),
        len(covered_positions) / length,
        bool(
            (match := _CANDIDATE_PATTERN.match(value))
            and match.lastgroup == "provider_key"
        ),
        (before or "").rstrip(" \t\"'").endswith(("=", ":")),
        *(
            not keywords.isdisjoint(context)
            for keywords in _CONTEXT_KEYWORDS
            for context in (left_words[-2:], left_words + right_words)
        ),
        *(not keywords.isdisjoint(path_words) for keywords in _PATH_KEYWORDS),
    ]
    return list(map(float, features))


def _add_features(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    def extract_batch_features(
        values: pa.Array, before: pa.Array, after: pa.Array, paths: pa.Array
    ) -> pa.Array:
        candidates = zip(*map(strings, (values, before, after, paths)))
        return pa.array(
            [extract_features(dictionary, *candidate) for candidate in candidates],
            pa.list_(pa.float64()),
        )

    features = F.arrow_udf(extract_batch_features, "array<double>")(
        "value", "before", "after", "path"
    )
    return findings.withColumn("features", array_to_vector(features))


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and its dictionary. ``forest`` is None unless the training data had both classes."""

    forest: RandomForestClassificationModel | None
    dictionary: Sequence[str]

    def judge(self, findings: DataFrame) -> DataFrame:
        """Add the ``probability`` that each finding is a secret. Without a model, every finding scores 1."""
        if self.forest is None:
            return findings.withColumn("probability", F.lit(1.0))
        predictions_df = self.forest.transform(_add_features(findings, self.dictionary))
        return predictions_df.select(
            *findings.columns, vector_to_array("probability")[1].alias("probability")
        )

    def save(self, directory: Location) -> None:
        """Save the filter to a directory, which must not already contain one."""
        write_arrays(directory, {"dictionary": np.array(self.dictionary, str)})
        if self.forest is not None:
            self.forest.save((directory / "forest").path)

    @classmethod
    def load(cls, directory: Location) -> "SecretFilter":
        """Load a saved filter from a directory."""
        model_dir = directory / "forest"
        forest = (
            RandomForestClassificationModel.load(model_dir.path)
            if model_dir.exists()
            else None
        )
        return cls(forest, read_arrays(directory)["dictionary"].tolist())


@frees_scratch
def train_secret_filter(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    trees: int = 40,
    depth: int = 10,
    seed: int = 0,
) -> SecretFilter:
    """Train a filter on findings with ``value``, its context ``before`` and ``after``, ``path`` and ``is_secret``.

    Findings without a value or a label are ignored. Other nulls are treated as empty strings.
    """
    labelled_df = findings.filter("value != '' AND is_secret IS NOT NULL")
    train_df = materialize(
        _add_features(labelled_df, dictionary).selectExpr(
            "features", "double(is_secret) AS label"
        )
    )
    if train_df.agg(F.min("label") < F.max("label")).first()[0]:
        return SecretFilter(
            RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(
                train_df
            ),
            dictionary,
        )
    return SecretFilter(None, dictionary)


def _find_candidates_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        filtered_batch = batch.filter(
            pc.match_substring_regex(batch["text"], _PREFILTER_PATTERN)
        )
        row_indices, matches = [], []
        for row_idx, text in enumerate(strings(filtered_batch["text"])):
            for match in _CANDIDATE_PATTERN.finditer(text):
                start, end = match.span(match.lastgroup)
                before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
                after = text[end : end + _CONTEXT_CHARACTERS]
                row_indices.append(row_idx)
                matches.append(
                    (match.lastgroup, start, end, text[start:end], before, after)
                )
        metadata = filtered_batch.drop_columns("text").take(
            pa.array(row_indices, pa.int64())
        )
        candidates = pa.RecordBatch.from_struct_array(
            pa.array(matches, pa.struct(_CANDIDATE_FIELDS))
        )
        yield pa.record_batch(
            [*metadata.columns, *candidates.columns],
            [*metadata.schema.names, *candidates.schema.names],
        )


def find_candidates(docs: DataFrame, path: Column) -> DataFrame:
    """Return every candidate secret with its context. Once labelled, these rows can be used to train a filter."""
    input_df = docs.select("doc_id", path.cast("string").alias("path"), "text")
    candidate_schema = StructType.fromDDL(
        "kind string, start int, end int, value string, before string, after string"
    )
    return input_df.mapInArrow(
        _find_candidates_in_batches,
        StructType([*input_df.drop("text").schema, *candidate_schema]),
    )


def scan_secrets(
    docs: DataFrame, path: Column, secret_filter: SecretFilter, threshold: float = 0.5
) -> DataFrame:
    """Return one row per candidate with ``doc_id``, ``path``, ``kind``, ``start``, ``end`` and the prediction.

    Offsets are in code points, and the value is only exposed as ``value_sha256``. Empty or null text has no candidates,
    a null path provides no signal, null IDs pass through, and duplicate rows are each reported. Long texts are scanned
    in full, ``threshold`` is inclusive, and empty input returns no rows. Requires no shuffle.
    """
    return secret_filter.judge(find_candidates(docs, path)).select(
        *("doc_id", "path", "kind", "start", "end"),
        F.sha2("value", 256).alias("value_sha256"),
        "probability",
        (F.col("probability") >= threshold).alias("is_secret"),
    )


@frees_scratch
def mask_secrets(
    docs: DataFrame, path: Column, secret_filter: SecretFilter, threshold: float = 0.5
) -> DataFrame:
    """Replace each secret that :func:`scan_secrets` finds in ``text`` with ``[SECRET]``, keeping all rows and columns.

    Null text stays null, IDs are not used, duplicate rows are masked identically, and empty input returns no rows. Only
    texts that may contain a secret are shuffled.
    """
    join_key = F.xxhash64(path.cast("string"), "text")
    is_secret = F.col("probability") >= threshold
    keyed_df = docs.select(join_key.alias("doc_id"), path.alias("path"), "text")
    # Scanning and scoring in one task would start a second Python worker per core, and those persist across jobs.
    candidates_df = materialize(find_candidates(keyed_df, F.col("path")))
    grouped = secret_filter.judge(candidates_df).groupBy(
        F.col("doc_id").alias("text_key")
    )
    spans_df = grouped.agg(
        F.sort_array(F.collect_set(F.when(is_secret, F.struct("start", "end")))).alias(
            "spans"
        )
    )
    nested_df = docs.select(join_key.alias("text_key"), F.struct("*").alias("document"))
    joined_df = sparse_left_join(
        nested_df, materialize(spans_df.filter("size(spans) > 0")), ["text_key"]
    )
    unmasked_segments_sql = """zip_with(
        array_prepend(spans.end, 0),
        array_append(spans.start, length(readable)),
        (first, last) -> substring(readable, first + 1, last - first)
    )"""
    masked_text = F.expr(
        f"if(spans IS NULL, document.text, array_join({unmasked_segments_sql}, '[SECRET]'))"
    )
    valid_utf8_df = joined_df.withColumn(
        "readable", F.when(F.isnotnull("spans"), F.make_valid_utf8("document.text"))
    )
    return valid_utf8_df.select(
        F.col("document").withField("text", masked_text).alias("document")
    ).select("document.*")
