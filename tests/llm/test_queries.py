"""Integration tests that run the jobs on the sample data with their production parameters."""

import hashlib
import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from chartlens.llm import queries
from tests.llm import brute_force
from tests.llm.corpus import get_tokenizer_file, split_words
from tests.support import assert_same_rows, rows_to_dict, get_sample_data_dir


@pytest.fixture(scope="module")
def data():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def docs(data):
    return table(data, "documents", "doc_id", "text")


def table(data, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_language_model_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, data, docs
):
    tokens = {doc_id: [*split_words(text, lower=True), None] for doc_id, text in docs}
    counts = Counter(
        token
        for doc_id in tokens
        if assign_fold(doc_id, 10)
        for token in tokens[doc_id]
    )
    total, expected = counts.total(), []
    for doc_id, words in tokens.items():
        baseline = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in words
        )
        expected.append(
            (
                doc_id,
                not assign_fold(doc_id, 10),
                len(words),
                sum(token in counts for token in words),
                total,
                baseline,
            )
        )
    scores = queries.language_model_scores(spark, data).collect()
    assert_same_rows([row[:6] for row in scores], expected)
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_flags_exactly_the_documents_containing_most_of_a_benchmark_item(
    spark, data, docs
):
    items = [
        " ".join(split_words(text)[1:-1]) for [text] in table(data, "benchmark", "text")
    ]
    normalized = {doc_id: " ".join(split_words(text)) for doc_id, text in docs}
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in normalized.items()
    }
    assert any(expected.values())
    assert (
        rows_to_dict(
            queries.benchmark_contamination(spark, data), "doc_id", "contaminated"
        )
        == expected
    )


def test_quality_scores_predict_held_out_labels(spark, data, docs):
    scores = rows_to_dict(
        queries.quality_scores(spark, data), "doc_id", "held_out", "score", "predicted"
    )
    assert {doc_id: row[0] for doc_id, row in scores.items()} == {
        doc_id: assign_fold(doc_id, 4) == 2 for doc_id, _ in docs
    }
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in scores.values()
    )
    labels = [
        (doc_id, label)
        for doc_id, label in table(data, "labels", "doc_id", "quality")
        if assign_fold(doc_id, 4) == 2
    ]
    assert np.mean([scores[doc_id][2] == label for doc_id, label in labels]) >= 0.95


def test_substring_dedup(spark, data, docs):
    expected = [
        (*counts, sha256(" ".join(words)))
        for *counts, words in brute_force.remove_repeated_words(docs, 50)
    ]
    assert_same_rows(queries.substring_dedup(spark, data).collect(), expected)


def test_quality_rules_have_exact_counts_and_high_accuracy_on_docs_meeting_min_length(
    spark, data, docs
):
    results = {
        row.doc_id: row for row in queries.host_quality_rules(spark, data).collect()
    }
    for doc_id, text in docs:
        words, characters, symbols, _, lines, repeated = (
            brute_force.compute_rule_counts(text)
        )
        assert results[doc_id][1:7] == (
            words,
            characters,
            symbols,
            lines,
            repeated,
            words < 50 or 2 * repeated > words,
        )
    labels = [
        (results[doc_id], label)
        for doc_id, label in table(data, "labels", "doc_id", "quality")
    ]
    assert (
        np.mean([row.kept == label for row, label in labels if row.n_words >= 50])
        >= 0.98
    )


def test_token_assignments_are_reported_as_secrets(spark, data, docs):
    flagged_ids = {
        row.doc_id
        for row in queries.secret_findings(spark, data).filter("is_secret").collect()
    }
    assert {
        doc_id for doc_id, text in docs if 'token = "' in (text or "")
    } <= flagged_ids
    assert 0 < len(flagged_ids) < len(docs) / 10


def test_personal_data(spark, data, docs):
    kinds = ["email", "ip", "card", "phone"]
    actual = {row.doc_id: row for row in queries.personal_data(spark, data).collect()}
    for doc_id, text in docs:
        spans = sorted(brute_force.find_pii_spans(text or ""), key=lambda span: span[1])
        serialized = [f"{kind}:{start}:{end}" for kind, start, end, _ in spans]
        assert actual[doc_id][1:6] == (
            *(sum(span[0] == kind for span in spans) for kind in kinds),
            sha256(",".join(serialized)),
        )
        assert set(serialized) <= set(actual[doc_id].spans.split(",")) and bool(
            serialized
        ) == bool(actual[doc_id].spans)


def test_warc_round_trip(spark, data):
    pages = {
        page_id: html or ""
        for page_id, html in sorted(table(data, "pages", "page_id", "html"))
    }
    last_id_by_html = {html: page_id for page_id, html in pages.items()}
    record_types = {
        page_id: (
            ("response", None)
            if last_id_by_html[html] == page_id
            else ("revisit", last_id_by_html[html])
        )
        for page_id, html in pages.items()
    }
    expected = [
        (page_id, len(html.encode()), brute_force.digest(html), *record_types[page_id])
        for page_id, html in pages.items()
    ]
    assert_same_rows(
        [
            row[:5]
            for row in queries.warc_round_trip(spark, data).filter("verified").collect()
        ],
        expected,
    )


def test_jaccard_join(spark, data, docs):
    groups = rows_to_dict(
        queries.jaccard_join(spark, data), "doc_id", "n_shingles", "component_id"
    )
    assert groups == brute_force.jaccard_groups(docs, 4, 0.85)


def test_packed_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, data, docs
):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_file("word_bpe_49k.json")))
    ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in docs
    }
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in queries.packed_sequences(spark, data).collect():
        tokens = np.array(ids[piece.doc_id], "<u4")
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(tokens[piece.start :][: piece.length]),
            len(tokens),
        )
        by_document[piece.doc_id].append((piece.start, piece.length))
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))

    def get_contiguous_length(parts):
        starts, lengths = zip(*sorted(parts))
        assert starts == (0, *accumulate(lengths[:-1]))
        return sum(lengths)

    assert {
        doc_id: get_contiguous_length(parts) for doc_id, parts in by_document.items()
    } == {n: len(ids[n]) for n in ids}
    lengths = list(map(get_contiguous_length, by_sequence.values()))
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.99 * 2048


def test_packs_all_conversations_within_limits_with_low_padding(spark, data):
    sequences = queries.packed_conversations(
        spark, data, str(get_tokenizer_file("word_bpe_49k.json").parent)
    ).collect()
    packed_conv_ids = {
        segment.doc_id.conv_id for row in sequences for segment in row.segments
    }
    assert packed_conv_ids == {
        conv_id for [conv_id] in table(data, "conversations", "conv_id")
    }
    for row in sequences:
        assert row.n_tokens <= 2048 and len(row.segments) <= 8
        assert sum(segment.loss_tokens for segment in row.segments) <= 1536
    assert np.mean([row.n_tokens for row in sequences]) > 0.85 * 2048


def test_conversation_trie_matches_brute_force(spark, data):
    chats = defaultdict(list)
    for conv_id, _, role, text in sorted(
        table(data, "conversations", "conv_id", "turn", "role", "text")
    ):
        chats[conv_id].append((role or "", text or ""))
    assert_same_rows(
        queries.conversation_trie(spark, data).collect(),
        brute_force.build_trie_nodes(chats),
    )


def test_collocations_match_brute_force(spark, data):
    rows = [
        (lang or "und", text) for lang, text in table(data, "documents", "lang", "text")
    ]
    expected = [
        (*row[:4], *row[5:]) for row in brute_force.find_collocations(rows, 30, 4, 2000)
    ]
    assert len(expected) > 100
    assert_same_rows(queries.phrase_collocations(spark, data).collect(), expected)


def test_suffix_array_dedup_matches_brute_force(spark, data, docs):
    expected = [
        (*counts, len(removed_spans), hashlib.sha256(deduplicated).hexdigest())
        for *counts, removed_spans, deduplicated in brute_force.remove_repeated_bytes(
            docs, 50
        )
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, data).collect(), expected)
