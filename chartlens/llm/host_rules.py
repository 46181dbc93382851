"""Document-level quality rules and host-level blocking, implemented with Spark built-in functions only.

The observed failure rate is noisy for hosts with few documents. Rates are therefore shrunk toward the corpus mean
using a beta prior whose strength is estimated from the between-host variance.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.core.scratch import materialize
from chartlens.core.skew import skew_join

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]+"
_REPEAT_WINDOW = 3
# Prior strength is a pseudo-count of documents, clamped between 1 and this cap (used with no between-host variance).
_MAX_PRIOR_STRENGTH = 1_000_000.0


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the document quality rules, and the smoothed failure rate above which a host is blocked."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 50
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to a predicate on the ``measure`` columns that is true when the rule fails."""
        return {
            "too_short": F.col("n_words") < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeat_word_percent * F.col("n_words"),
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * F.col("n_words"),
            "repeated_lines": 100 * F.col("n_dup_lines")
            > self.max_duplicate_line_percent * F.col("n_lines"),
        }


def extract_host(url: Column) -> Column:
    """Return the lowercased URL host without a leading ``www.`` or ``m.``, or null if the URL has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.(?=.+\.)", ""
    )


def _sorted_window_hashes(words: Column) -> Column:
    """Return the 64-bit hash and position of each word window, sorted so that identical windows are adjacent."""

    def hash_window(_word: Column, pos: Column) -> Column:
        window_hash = F.xxhash64(
            *(F.get(words, pos + offset) for offset in range(_REPEAT_WINDOW))
        )
        return F.struct(window_hash.alias("key"), pos.alias("place"))

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - _REPEAT_WINDOW + 1, F.lit(0))
    )
    return F.sort_array(F.transform(start_words, hash_window))


def _count_repeated_words(windows: Column) -> Column:
    def is_repeated(window: Column, index: Column) -> Column:
        return (window["key"] == F.get(windows, index - 1)["key"]) | (
            window["key"] == F.get(windows, index + 1)["key"]
        )

    starts = F.filter(windows, is_repeated)["place"]
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(
                    starts, lambda pos: F.sequence(pos, pos + _REPEAT_WINDOW - 1)
                )
            )
        )
    )


def measure(docs: DataFrame, host: Column) -> DataFrame:
    """Compute the per-document metrics used by the quality rules, without a shuffle.

    ``word_chars`` counts characters in words, and ``n_symbols`` counts characters in ``#*$%&|<>``. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the
    words covered by any occurrence of a word trigram that appears more than once in the text.
    """
    text = F.coalesce("text", F.lit(""))
    tokenized = docs.select(
        "doc_id",
        host.alias("host"),
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        (F.length(text) - F.length(F.regexp_replace(text, _SYMBOL_PATTERN, ""))).alias(
            "n_symbols"
        ),
    ).withColumn("windows", _sorted_window_hashes(F.col("words")))
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    return tokenized.select(
        "doc_id",
        "host",
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments (Kleinman, 1973) and return ``(alpha, beta)``.

    ``host_stats`` must have ``documents`` and ``failures`` columns. Falls back to a uniform prior when between-host
    variance cannot be separated from sampling noise, for example with a single host or no failures.
    """
    n_hosts, n_docs, n_failures, weighted_squares, squared_sizes = (
        host_stats.selectExpr(
            "count(*)",
            "sum(documents)",
            "sum(failures)",
            "sum(pow(failures, 2) / documents)",
            "sum(pow(documents, 2))",
        ).first()
    )
    if n_hosts < 2 or n_docs == n_hosts or n_failures in (0, n_docs):
        return 1.0, 1.0
    mean = n_failures / n_docs
    chi_squared = (weighted_squares - n_docs * mean**2) / (mean * (1 - mean))
    correlation = (chi_squared - (n_hosts - 1)) / (
        n_docs - squared_sizes / n_docs - (n_hosts - 1)
    )
    strength = (
        min(max(1 / correlation - 1, 1.0), _MAX_PRIOR_STRENGTH)
        if correlation > 0
        else _MAX_PRIOR_STRENGTH
    )
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(evaluated_docs: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate ``failed_rules`` into a smoothed failure rate and a blocked flag for each non-null ``host``."""
    count_aggs = [
        F.count("*").alias("documents"),
        F.count_if(F.size("failed_rules") > 0).alias("failures"),
    ]
    host_stats = materialize(
        evaluated_docs.filter("host IS NOT NULL").groupBy("host").agg(*count_aggs)
    )
    alpha, beta = fit_beta_prior(host_stats)
    smoothed_rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return host_stats.select(
        "*",
        smoothed_rate.alias("host_failure_rate"),
        (smoothed_rate > max_failure_rate).alias("host_blocked"),
    )


def apply_rules(
    docs: DataFrame, host: Column, rules: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Evaluate each document against the quality rules and its host's failure rate.

    Returns one row per input row with the columns of ``measure``, ``failed_rules`` (rule names),
    ``host_failure_rate``, ``host_blocked``, and ``kept``, which is true if no rule failed and the host is not blocked.

    An empty or null text has no words and fails as too short. A document with a null host has no host failure rate and
    is evaluated on its text alone. Duplicate rows count once per occurrence, and null IDs pass through. Text is read
    once and never shuffled. Host counts are pre-aggregated map-side, and Spark splits skewed hosts when the results are
    joined back. Long texts are not truncated. Values exactly at a threshold pass, and an empty input returns no rows.
    """
    failed_rules = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in rules.failures().items())
        )
    )
    evaluated_docs = materialize(measure(docs, host)).withColumn(
        "failed_rules", failed_rules
    )
    joined = skew_join(
        evaluated_docs,
        evaluate_hosts(evaluated_docs, rules.max_host_failure_rate),
        "host",
        "left",
    )
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    is_kept = (F.size("failed_rules") == 0) & ~is_blocked
    return joined.select(
        *evaluated_docs.columns,
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
        is_kept.alias("kept"),
    )
