"""Patterns detect candidate secrets and a random forest filters out false positives. All keys are synthetic."""

import hashlib

import pytest
from pyspark.sql import functions as F

from chartlens.llm.secret_scan import (
    extract_features,
    mask_secrets,
    scan_secrets,
    train_secret_filter,
)
from chartlens.llm.starter_labels import generate_secret_findings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, make_df, rows_to_dict, read_parquet

_FAKE_HEX_SECRET = hashlib.sha1(b"made up").hexdigest()


@pytest.fixture(scope="module")
def secret_filter(spark):
    return train_secret_filter(generate_secret_findings(spark))


def test_held_out_accuracy(spark, secret_filter):
    predictions = secret_filter.judge(
        generate_secret_findings(spark, count=1000, seed=1)
    )
    assert (
        predictions.selectExpr("avg(int((probability >= 0.5) = is_secret))").first()[0]
        >= 0.97
    )


def test_distinguishes_credentials_from_false_positives(spark, secret_filter):
    cases = {
        f'é😀 token = "{_FAKE_HEX_SECRET}" and so on': (
            "assignment",
            _FAKE_HEX_SECRET,
            True,
        ),
        f"DB_PASSWORD={_FAKE_HEX_SECRET[:18]}": (
            "assignment",
            _FAKE_HEX_SECRET[:18],
            True,
        ),
        f"use AKIA{_FAKE_HEX_SECRET[:16].upper()} for now": (
            "provider_key",
            f"AKIA{_FAKE_HEX_SECRET[:16].upper()}",
            True,
        ),
        f"mysql://app:{_FAKE_HEX_SECRET[:20]}@db.example": (
            "url_password",
            _FAKE_HEX_SECRET[:20],
            True,
        ),
        f"fixed in commit {_FAKE_HEX_SECRET} last week": (
            "random_string",
            _FAKE_HEX_SECRET,
            False,
        ),
        'api_key = "your_api_key_here"': ("assignment", "your_api_key_here", False),
        "password: xxxxxxxxxxxx": ("assignment", "x" * 12, False),
        "see user_session_handler_config_v2 for more": (
            "random_string",
            "user_session_handler_config_v2",
            False,
        ),
    }
    findings = scan_secrets(
        documents(spark, enumerate(cases)), F.lit("blog.example"), secret_filter
    )
    texts = list(cases)
    assert {
        texts[r.doc_id]: (r.kind, texts[r.doc_id][r.start : r.end], r.is_secret)
        for r in findings.collect()
    } == cases
    assert "value" not in findings.columns


def test_file_path_affects_classification_of_identical_findings(spark, secret_filter):
    docs = documents(
        spark,
        [(1, f'token = "{_FAKE_HEX_SECRET}"'), (2, f'token = "{_FAKE_HEX_SECRET}"')],
    )
    path = F.when(F.col("doc_id") == 1, "deploy/prod.env").otherwise(
        "tests/fixtures/login.json"
    )
    assert rows_to_dict(
        scan_secrets(docs, path, secret_filter), "doc_id", "is_secret"
    ) == {1: True, 2: False}


def test_features_match_hand_computed_values():
    features = extract_features(["key"], "Key-1223", "", "", "")
    (
        length,
        entropy,
        lower,
        upper,
        digit,
        other,
        class_changes,
        repeats,
        sequential,
        dictionary_coverage,
        *_,
    ) = features
    assert (length, entropy, lower, upper, digit, other) == (
        8,
        2.75,
        2 / 8,
        1 / 8,
        4 / 8,
        1 / 8,
    )
    assert (class_changes, repeats, sequential, dictionary_coverage) == (
        3 / 8,
        1 / 8,
        2 / 8,
        3 / 8,
    )


def test_handles_edge_case_rows_and_empty_tables(spark, secret_filter):
    leak = f"token={_FAKE_HEX_SECRET}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, leak),
        (20, leak),
        (20, leak),
        (21, "a-b_" * 250_000 + " " + leak),
    ]
    findings = scan_secrets(
        documents(spark, rows), F.lit(None), secret_filter
    ).collect()
    assert sorted(((row.doc_id, row.start) for row in findings), key=str) == [
        (20, 6),
        (20, 6),
        (21, 1_000_007),
        (None, 6),
    ]
    assert (
        scan_secrets(documents(spark, []), F.lit(None), secret_filter).collect() == []
    )


def test_masking_replaces_only_secrets(spark, secret_filter):
    template = 'é😀 token = "{0}" after commit {1}, or DB_PASSWORD={0}'
    unmasked = template.format(_FAKE_HEX_SECRET, _FAKE_HEX_SECRET)
    masked = template.format("[SECRET]", _FAKE_HEX_SECRET)

    def make_corpus(text):
        return documents(
            spark,
            [
                *enumerate(EDGE_CASE_TEXTS),
                (None, text),
                (1, text),
                (1, text),
                (2, "word " * 9999 + text),
            ],
        )

    actual = mask_secrets(make_corpus(unmasked), F.lit(None), secret_filter)
    assert actual.dtypes == make_corpus(unmasked).dtypes
    assert_same_rows(actual.collect(), make_corpus(masked).collect())
    assert (
        mask_secrets(documents(spark, []), F.lit(None), secret_filter).collect() == []
    )


def test_flags_all_candidates_when_training_data_lacks_a_class(spark):
    rows = [
        ("abc", None, None, None, False),
        (None, "", "", "", True),
        ("abc", "", "", "", None),
    ]
    labelled = make_df(
        spark,
        "value string, before string, after string, path string, is_secret boolean",
        rows,
    )
    findings = scan_secrets(
        documents(spark, [(1, "pwd=changeme")]),
        F.lit(""),
        train_secret_filter(labelled),
    )
    assert rows_to_dict(findings, "doc_id", "is_secret") == {1: True}


def test_probability_matches_mean_tree_prediction_on_hand_computed_features(
    spark, secret_filter, tmp_path
):
    secret_filter.forest.save(str(tmp_path / "forest"))
    nodes = {
        (row["treeID"], row["nodeData"]["id"]): row["nodeData"]
        for row in read_parquet(tmp_path / "forest/data")
    }
    # Length, entropy, four character classes, three kinds of transition, dictionary coverage, key prefix, assignment.
    value_features = [8, 3, 3 / 8, 2 / 8, 2 / 8, 1 / 8, 3 / 8, 0, 2 / 8, 3 / 8, 0, 1]
    features = [*value_features, 1, 1, 0, 0, 0, 1, 1, 0, 0, 0]

    def predict_tree(tree_id, node_id=0):
        node = nodes[tree_id, node_id]
        if node["leftChild"] < 0:
            return node["impurityStats"][1] / sum(node["impurityStats"])
        goes_left = (
            features[node["split"]["featureIndex"]]
            <= node["split"]["leftCategoriesOrThreshold"][0]
        )
        return predict_tree(tree_id, node["leftChild" if goes_left else "rightChild"])

    docs = documents(spark, [(1, "token = keyAB-12 for example")])
    path = F.lit("tests/login.py")
    [finding] = scan_secrets(docs, path, secret_filter).collect()
    assert finding.probability == pytest.approx(sum(map(predict_tree, range(40))) / 40)
    assert (
        scan_secrets(docs, path, secret_filter, threshold=finding.probability)
        .first()
        .is_secret
    )
