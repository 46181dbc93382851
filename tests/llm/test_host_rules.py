"""Check that rule counts match a Python reference and that host blocking accounts for sample size."""

import random

import pytest
from pyspark.sql import functions as F

from chartlens.llm.host_rules import (
    apply_rules,
    fit_beta_prior,
    evaluate_hosts,
    measure,
    extract_host,
)
from tests.llm.brute_force import compute_rule_counts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import assert_same_rows, make_df, rows_to_dict, get_physical_plan


def test_counts_match_brute_force_without_python_udfs_or_shuffle(spark):
    rng = random.Random(5)
    texts = [
        "".join(
            rng.choices(
                ["a", "b", "#", "<😀", " ", " ", "\n", "\r"], k=rng.randrange(60)
            )
        )
        for _ in range(300)
    ]
    rows = [
        *enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                "a a a",
                "a a a a",
                " ".join(generate_words(rng, 100_000)),
            ]
        ),
        (None, "a"),
        (0, "a"),
    ]
    metrics_df = measure(documents(spark, rows), F.lit("site"))
    assert_same_rows(
        metrics_df.collect(),
        [(doc_id, "site", *compute_rule_counts(text)) for doc_id, text in rows],
    )
    plan = get_physical_plan(
        measure(
            spark.range(3).selectExpr("id AS doc_id", "string(id) AS text"),
            F.lit("site"),
        )
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_high_failure_rate_blocks_large_host_but_not_small_host(spark, many_tasks):
    rng = random.Random(6)
    host_stats = {f"site{i}": (40, 2 + i % 9) for i in range(40)}
    host_stats |= {"spam": (40, 36), "tiny": (3, 2), None: (10, 9)}
    rows = [
        (
            f"{host}-{i}",
            "too short" if i < n_failures else " ".join(generate_words(rng, 60)),
            host,
        )
        for host, (n_docs, n_failures) in host_stats.items()
        for i in range(n_docs)
    ]
    evaluated_df = apply_rules(
        make_df(spark, "doc_id string, text string, kept string", rows), F.col("kept")
    )
    results = rows_to_dict(
        evaluated_df, "doc_id", "failed_rules", "host_blocked", "kept"
    )
    assert results["spam-39"] == ([], True, False)
    assert (
        results["tiny-2"]
        == results["None-9"]
        == results["site8-39"]
        == ([], False, True)
    )
    assert results["site0-0"] == (["too_short"], False, False)


def test_failed_rules_are_reported_by_name(spark):
    words = [f"w{i}" for i in range(50)]
    texts = [
        " ".join(words),
        " ".join(words[:49]),
        " ".join(words[:25] * 2),
        "# ".join(words),
        " ".join(words) + "\nx" * 6,
    ]
    evaluated_df = apply_rules(
        documents(spark, enumerate(texts)), F.lit(None).cast("string")
    )
    expected = [[], ["too_short"], ["repeated_words"], ["symbols"], ["repeated_lines"]]
    assert rows_to_dict(evaluated_df, "doc_id", "failed_rules") == dict(
        enumerate(expected)
    )


def test_prior_recovers_failure_rate_distribution(spark):
    rng = random.Random(7)
    hosts = [(rng.randint(1, 80), rng.betavariate(2, 8)) for _ in range(4000)]
    rows = [
        (n_docs, sum(rng.random() < rate for _ in range(n_docs)))
        for n_docs, rate in hosts
    ]
    assert fit_beta_prior(
        make_df(spark, "documents bigint, failures bigint", rows)
    ) == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize("rows", [[], [(9, 3)], [(1, 0), (1, 1)], [(5, 0), (4, 0)]])
def test_prior_is_uniform_with_insufficient_data(spark, rows):
    assert fit_beta_prior(
        make_df(spark, "documents bigint, failures bigint", rows)
    ) == (1, 1)


def test_extracts_hosts_from_urls_and_handles_empty_input(spark):
    host_by_url = {
        "https://WWW.Example.org:81/a": "example.org",
        "http://m.example": "m.example",
        "not a url": None,
    }
    hosts_df = make_df(spark, "url string", [(url,) for url in host_by_url]).withColumn(
        "host", extract_host(F.col("url"))
    )
    assert rows_to_dict(hosts_df, "url", "host") == host_by_url
    assert apply_rules(documents(spark, []), F.col("host")).collect() == []


def test_host_exactly_at_threshold_is_not_blocked(spark):
    evaluated_df = make_df(
        spark,
        "host string, failed_rules array<string>",
        [("a", ["too_short"]), ("a", [])],
    )
    for threshold, is_blocked in ((0.5, False), (0.49, True)):
        results = rows_to_dict(
            evaluate_hosts(evaluated_df, threshold),
            "host",
            "host_failure_rate",
            "host_blocked",
        )
        assert results == {"a": (0.5, is_blocked)}
