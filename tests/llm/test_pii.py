"""Tests for CRF inference against brute force, and for PII tagging. All personal data is synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from chartlens.llm import crf as field
from chartlens.llm.crf import Crf
from chartlens.llm.pii import find_pattern_spans, train_pii_tagger
from chartlens.llm.starter_labels import generate_pii_examples
from tests.llm.brute_force import find_pii_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import assert_same_rows, rows_to_dict


@pytest.fixture(scope="module")
def tagger(spark):
    return train_pii_tagger(generate_pii_examples(spark))


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(7)
    crf = Crf(rng.normal(size=(9, 3)), rng.normal(size=(3, 3)))
    lengths = np.array([3, 1, 5, 2, 5, 4])
    features = rng.integers(9, size=(2, lengths.sum()))
    best_tags = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for scores in np.split(crf.weights[features].sum(axis=0), np.cumsum(lengths)[:-1]):
        paths = list(product(range(3), repeat=len(scores)))
        totals = [
            scores[range(len(p)), p].sum()
            + sum(crf.transitions[t] for t in pairwise((0, *p, 0)))
            for p in paths
        ]
        path_probs = np.exp(totals) / np.exp(totals).sum()
        best_tags += paths[np.argmax(path_probs)]
        marginals.append(
            sum(prob * np.eye(3)[list(path)] for path, prob in zip(paths, path_probs))
        )
        for path, prob in zip(paths, path_probs):
            np.add.at(transition_counts, ((0, *path), (*path, 0)), prob)
    actual_marginals, actual_counts = crf.marginals(features, lengths)
    assert crf.viterbi(features, lengths).tolist() == best_tags
    assert np.allclose(actual_marginals, np.concatenate(marginals)) and np.allclose(
        actual_counts, transition_counts
    )


def test_linear_time_patterns_match_reference_patterns():
    rng = random.Random(8)
    parts = [
        "a",
        "_",
        "@",
        "@b.c",
        ".",
        ".1",
        ".25",
        "0",
        "0000",
        "4242",
        "256",
        "+1",
        " ",
        "-",
        "(",
        ")",
        "é",
        "٣",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(20_000)]
    assert {span.kind for text in texts for span in find_pattern_spans(text)} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    for text in texts:
        assert list(find_pattern_spans(text)) == list(find_pii_spans(text)), text


def test_held_out_precision_and_recall_on_crf_only_entity_types(spark, tagger):
    examples = generate_pii_examples(spark, count=1000, seed=1).toArrow()
    kinds = ("name", "address", "national_id")
    labelled = enumerate(examples["spans"].to_pylist())
    expected = {
        (row, s["kind"], s["start"], s["end"])
        for row, spans in labelled
        for s in spans
        if s["kind"] in kinds
    }
    predicted = enumerate(tagger.find(examples["text"].combine_chunks()))
    actual = {
        (row, *span[:3])
        for row, spans in predicted
        for span in spans
        if span.kind in kinds
    }
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_redaction(spark, tagger):
    clean = (
        "The New York Times ran 1234567 tests of Spark 4.1 on 2024-05-03. "
        + " ".join(generate_words(random.Random(1), 9000))
    )
    cases = {
        "😀 Ask Dr. Maria Okafor or call (202) 555-0143 today.": "😀 Ask Dr. [NAME] or call [PHONE] today.",
        "é 221 Quince Street\nssn 900-12-3456, jo at example dot com": "é [ADDRESS]\nssn [NATIONAL_ID], [EMAIL]",
        "mail a.b@example.org%%% from 192.0.2.1 not 300.0.2.1": "mail [EMAIL]%%% from [IP] not 300.0.2.1",
        "both 4242424242424242 4000056655665556 but 4242424242424243": "both [CARD] [CARD] but 4242424242424243",
        "to root@192.0.2.1 now": "to [EMAIL] now",
        clean: clean,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    rows = [*enumerate(cases), (None, "to root@192.0.2.1 now"), (0, next(iter(cases)))]
    redacted = documents(spark, rows).select("doc_id", tagger.redacted("text"))
    assert_same_rows(
        redacted.collect(), [(doc_id, cases[text]) for doc_id, text in rows]
    )


def test_spans_use_code_point_offsets_and_adversarial_text_is_fully_scanned(
    spark, tagger
):
    adversarial = " ".join(
        ["a" * 300_000, "1" * 300_000 + ".1.1.1", "+1" + " " * 300_000, "x"]
    )
    docs = documents(
        spark, [(1, "😀é a@b.example"), (2, f"{adversarial} a@b.example"), (3, None)]
    )
    actual = rows_to_dict(
        docs.withColumn("spans", tagger.spans("text")), "doc_id", "spans"
    )
    assert actual == {
        1: [("email", 3, 14, True)],
        2: [("email", len(adversarial) + 1, len(adversarial) + 12, True)],
        3: [],
    }
    assert documents(spark, []).select(tagger.spans("text")).collect() == []


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("plain", None), ("torn", [None, ("name", None, 2)])]]
)
def test_falls_back_to_patterns_without_valid_training_examples(spark, rows):
    labelled = spark.createDataFrame(
        rows, "text string, spans array<struct<kind string, start int, end int>>"
    )
    assert train_pii_tagger(labelled).find(pa.array(["Dr. No a@b.example"])) == [
        [("email", 7, 18, True)]
    ]


@pytest.mark.parametrize(
    "stickiness", [0, 50], ids=["paths that forget", "paths that remember"]
)
def test_chunked_viterbi_matches_single_pass(monkeypatch, stickiness):
    rng = np.random.default_rng(9)
    crf = Crf(
        rng.normal(size=(30, 4)), rng.normal(size=(4, 4)) + stickiness * np.eye(4)
    )
    features = rng.integers(30, size=(2, 3010))
    lengths = np.array([3, 3000, 7])
    monkeypatch.setattr(field, "_STRETCH", 10_000)
    expected = crf.viterbi(features, lengths)
    monkeypatch.setattr(field, "_STRETCH", 16)
    assert np.array_equal(crf.viterbi(features, lengths), expected)


def test_long_line_is_decoded_in_few_vectorized_steps(tagger, monkeypatch):
    steps, original_recur = [], field._recur
    monkeypatch.setattr(
        field,
        "_recur",
        lambda rows, step_fn, *args: original_recur(
            rows, lambda pos: steps.append(pos) or step_fn(pos), *args
        ),
    )
    line = " ".join(
        [*generate_words(random.Random(2), 100_000), "signed by Dr. Maria Okafor"]
    )
    assert (
        tagger.find(pa.array([line])) == [[("name", len(line) - 12, len(line), False)]]
        and len(steps) < 1000
    )


def test_detects_common_names_without_context_cues_and_ignores_salutations(tagger):
    sentences = {
        "Please contact Maria Okafor about the invoice.": ["Maria Okafor"],
        "John Smith lives in Leeds.": ["John Smith"],
        "The report was written by Priya Raman and checked by Stefan Vogel.": [
            "Priya Raman",
            "Stefan Vogel",
        ],
        "We thank Olivia Brandt, who found the error.": ["Olivia Brandt"],
        "Dear Customer, your parcel has left New York.": [],
        "The United Nations met on Monday.": [],
    }
    actual = tagger.find(pa.array(list(sentences)))
    assert {
        text: [text[s.start : s.end] for s in spans]
        for text, spans in zip(sentences, actual)
    } == sentences
