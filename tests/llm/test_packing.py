"""Packed pieces reassemble into the tokenizer's output, and every sequence stays within its limits."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartlens.llm import packing, tokenization
from chartlens.llm.packing import (
    SequenceLimits,
    Piece,
    assemble_sequences,
    pack,
    pack_conversations,
    pack_examples,
)
from chartlens.llm.queries import pack_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    get_tokenizer_file,
)
from tests.support import assert_same_rows, make_df

_CHAT_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def example(doc_id, prompt_tokens, answer_tokens):
    length = prompt_tokens + answer_tokens
    return Piece(doc_id, np.zeros(0), [(prompt_tokens, length)], 0, length)


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("max_padding", [None, 0])
def test_packing_respects_limits_and_places_each_token_once(monkeypatch, max_padding):
    monkeypatch.setattr(packing, "_POOL_PIECES", 100)
    rng = random.Random(1)
    limits = SequenceLimits(tokens=100, segments=4, loss_tokens=40)
    examples = [
        example(doc_id, rng.choice([0, 3, 50, 250]), rng.choice([1, 5, 30, 90]))
        for doc_id in range(500)
    ]
    pieces = defaultdict(list)
    for sequence in pack(examples, limits, max_padding):
        positions = [
            (piece, pos)
            for piece in sequence
            for pos in range(piece.start, piece.start + piece.length)
        ]
        assert len(positions) <= 100 and 1 <= len(sequence) <= 4
        assert sum(pos in range(*piece.answers[0]) for piece, pos in positions) <= 40
        for piece in sequence:
            pieces[piece.doc_id].append(range(piece.start, piece.start + piece.length))
    for original in examples:
        assert sorted(
            pos for piece in pieces[original.doc_id] for pos in piece
        ) == list(range(original.length))
        if max_padding is None and original.length <= 100 and original.demands[2] <= 40:
            assert len(pieces[original.doc_id]) == 1


def test_long_prompts_are_paired_with_long_answers():
    examples = (
        [example("answer", 5, 45)] * 10
        + [example("even", 25, 25)] * 10
        + [example("prompt", 45, 5)] * 10
    )
    sequences = [
        sorted(piece.doc_id for piece in seq)
        for seq in pack(examples, SequenceLimits(100, 8, loss_tokens=50))
    ]
    assert sorted(sequences) == [["answer", "prompt"]] * 10 + [["even", "even"]] * 5


def test_splitting_equal_length_examples_eliminates_padding():
    examples = [example(doc_id, 0, 55) for doc_id in range(100)]
    limits = SequenceLimits(100, 8, 100)
    assert (
        len(list(pack(examples, limits))),
        len(list(pack(examples, limits, max_padding=0))),
    ) == (100, 55)


def test_cached_word_encoder_matches_text_encoder(monkeypatch):
    monkeypatch.setattr(tokenization, "_MAX_REMEMBERED_WORDS", 50)
    rng = random.Random(2)
    tokenizer_json = get_tokenizer_file("word_bpe_49k.json").read_text(encoding="utf-8")
    parts = [
        "it",
        "It",
        "J",
        "'s",
        "ΟΔΟΣ",
        "e",
        "\u0301",
        "\u030c",
        "12",
        ".",
        ",",
        "!?",
        "”",
        "😀",
    ]
    parts += ["<|endoftext|>", "<|Endoftext|>", *" \t\n\r\x0b\x0c\x1f\x85\xa0"]
    cached = tokenization.CachedWordEncoder(tokenizer_json)
    reference = tokenization.TextEncoder(tokenizer_json)
    for _ in range(20):
        texts = pa.array(
            [
                *EDGE_CASE_TEXTS[:5],
                *("".join(rng.choices(parts, k=12)) for _ in range(200)),
            ]
        )
        assert [ids.tolist() for ids in cached.encode(texts)] == [
            ids.tolist() for ids in reference.encode(texts)
        ]


def test_cached_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        tokenization.CachedWordEncoder(
            get_tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")
        )


@pytest.mark.parametrize(
    ("vocabulary", "by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_round_trip_through_assembled_sequences(spark, vocabulary, by_word):
    rng = random.Random(3)
    path = str(get_tokenizer_file(vocabulary))
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, size)) for size in [*range(0, 300, 3), 20_000]),
    ]
    docs = documents(spark, enumerate(texts))
    pieces = pack_examples(
        docs, path, 1, SequenceLimits(256, 16, 256), max_padding=2, by_word=by_word
    )
    sequences = assemble_sequences(pieces.coalesce(2), 256, pad_id=258).collect()
    parts = defaultdict(list)
    for sequence in sequences:
        ids, offset = unpack_token_ids(sequence.ids), 0
        for segment in sequence.segments:
            assert segment.offset == offset
            parts[segment.doc_id].append(
                (segment.start, ids[offset : offset + segment.length])
            )
            offset += segment.length
        assert (
            ids[offset:] == ([] if offset.bit_count() == 1 else [258] * (256 - offset))
            and offset <= 256
        )
    encoded = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [
        sum((ids for _, ids in sorted(parts[n])), []) for n in range(len(texts))
    ] == [[*e.ids, 1] for e in encoded]
    assert sum(sequence.n_tokens for sequence in sequences) > 0.98 * 256 * len(
        sequences
    )


def test_excludes_prompts_from_loss_and_packs_null_and_duplicate_rows(spark):
    # The instruction and its answers are synthetic.
    docs = documents(spark, [(1, "a cat"), (1, "a cat"), (None, "a dog"), (2, None)])
    path = str(get_tokenizer_file("word_bpe_49k.json"))
    prompt = F.when(F.col("doc_id") == 1, "name a pet")
    pieces = (
        pack_examples(docs, path, 1, prompt=prompt)
        .select("doc_id", "length", "loss_tokens")
        .collect()
    )
    assert sorted(map(tuple, pieces), key=str) == [
        (1, 6, 3),
        (1, 6, 3),
        (2, 1, 1),
        (None, 3, 3),
    ]
    assert pack_examples(documents(spark, []), path, 1).collect() == []


def test_conversations_preserve_turn_order_with_assistant_only_loss(spark, many_tasks):
    # The conversation turns are synthetic.
    rng = random.Random(4)
    path = str(get_tokenizer_file("word_bpe_49k.json"))
    roles = ["user", "assistant", None]
    lengths = {**{conv_id: rng.randint(1, 6) for conv_id in range(60)}, 99: 100}
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, size)) for size in (1, 3, 8, 20, 150)),
    ]
    keyed_rows = [
        (conv, turn, rng.choice(roles), rng.choice(texts))
        for conv in lengths
        for turn in range(lengths[conv])
    ]
    keyed_rows.append((100, 0, "assistant", "revised"))
    null_key_rows = [
        (None, 0, "user", "no chat"),
        (3, None, "assistant", "no turn"),
        (None, None, None, None),
    ]
    rows = [*keyed_rows, *null_key_rows, keyed_rows[0], (100, 0, "assistant", "draft")]
    chats = make_df(spark, _CHAT_SCHEMA, rng.sample(rows, len(rows))).selectExpr(
        "*", "1 AS doc_id", "2 AS prompt"
    )
    pieces = pack_conversations(
        chats.repartition(3), path, 1, SequenceLimits(128, 3, 48), max_turns=8
    )

    tokenizer = Tokenizer.from_file(path)
    expected = defaultdict(list)
    for conv_id, turn, role, text in [*keyed_rows, *null_key_rows]:
        header, body = (
            e.ids
            for e in tokenizer.encode_batch(
                [f"{role or ''}:\n", text or ""], add_special_tokens=False
            )
        )
        tokens = [
            *((token, False) for token in header),
            *((token, role == "assistant") for token in [*body, 1]),
        ]
        expected[conv_id, None if turn is None else turn // 8] += tokens

    actual = []
    for sequence in assemble_sequences(pieces, 128).collect():
        assert sequence.n_tokens <= 128 and len(sequence.segments) <= 3
        assert (
            sum(
                end - start
                for segment in sequence.segments
                for start, end in segment.loss_spans
            )
            <= 48
        )
        for segment in sequence.segments:
            for pos, token in enumerate(
                unpack_token_ids(sequence.ids)[segment.offset :][: segment.length]
            ):
                is_loss_token = any(
                    start <= pos < end for start, end in segment.loss_spans
                )
                actual.append(
                    (*segment.doc_id, segment.start + pos, token, is_loss_token)
                )
    assert_same_rows(
        actual,
        [
            (*key, pos, *token)
            for key in expected
            for pos, token in enumerate(expected[key])
        ],
    )
    assert pack_conversations(make_df(spark, _CHAT_SCHEMA), path, 1).collect() == []


def test_packing_matches_reference_dot_product_heuristic():
    rng, limits = random.Random(5), (128, 4, 64)
    sizes = [(rng.randrange(60), rng.randint(1, 60)) for _ in range(300)]
    pending = {
        doc_id: (prompt + answer, 1, answer)
        for doc_id, (prompt, answer) in enumerate(sizes)
    }
    expected = []
    while pending:
        capacity = limits
        expected.append([])
        while candidates := [
            doc_id
            for doc_id, demands in pending.items()
            if all(map(int.__le__, demands, capacity))
        ]:
            best = max(
                candidates,
                key=lambda n: sum(
                    d * c / limit**2
                    for d, c, limit in zip(pending[n], capacity, limits)
                ),
            )
            capacity = [
                remaining - demand
                for remaining, demand in zip(capacity, pending.pop(best))
            ]
            expected[-1].append(best)
    packed = pack(
        [example(doc_id, *size) for doc_id, size in enumerate(sizes)],
        SequenceLimits(*limits),
    )
    assert [[piece.doc_id for piece in sequence] for sequence in packed] == expected


def test_short_documents_pack_with_low_padding(spark):
    docs = documents(
        spark,
        enumerate(["one two three four five six seven eight nine ten"] * 5000),
        partitions=1,
    )
    pieces = pack_documents(docs, str(get_tokenizer_file("")))
    n_tokens, n_sequences = pieces.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert n_tokens >= 55_000 and n_tokens > 0.97 * 2048 * n_sequences


def test_cached_word_encoder_handles_hash_collisions(monkeypatch):
    tokenizer_json = get_tokenizer_file("word_bpe_49k.json").read_text(encoding="utf-8")
    cached = tokenization.CachedWordEncoder(tokenizer_json)
    reference = tokenization.TextEncoder(tokenizer_json)
    monkeypatch.setattr(
        tokenization.Words,
        "hashes",
        lambda words: (words.ends - words.starts).astype(np.uint64),
    )
    for texts in (pa.array(["house cat"]), pa.array(["mouse", "dog house"])):
        assert list(map(list, cached.encode(texts))) == list(
            map(list, reference.encode(texts))
        )
