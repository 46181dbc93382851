"""Detect and redact personally identifiable information (PII).

Regular expressions match well-formed email addresses, IPv4 addresses, card numbers and international phone numbers. A
conditional random field (CRF) detects what they miss: names, street addresses, national numbers, obfuscated addresses
and numbers that run into adjacent text. It tags every token of every line using the word shapes of the token and its
neighbours, nearby context words and a list of common given names. Rows are processed independently, without a shuffle.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.core.storage import Location
from chartlens.llm.arrays import lengths_to_offsets, is_run_start, concat_ranges
from chartlens.llm.crf import Crf, fit_crf
from chartlens.llm.model_files import read_arrays, write_arrays
from chartlens.llm.words import (
    Words,
    iter_batch_slices,
    split_words,
    strings,
    encode_texts,
    translate,
    split_buffer,
)

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    by_pattern: bool


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in digits]


def _is_ipv4(text: str) -> bool:
    return all(
        len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
        for octet in text.split(".")
    )


def _is_ip(text: str) -> bool:
    try:
        ipaddress.ip_address(text)
    except ValueError:
        return False
    return True


def _is_card_number(text: str) -> bool:
    """Return whether the text has 12 to 19 digits that pass the Luhn check."""
    number = _extract_digits(text)[::-1]
    return (
        12 <= len(number) <= 19
        and (sum(number[::2]) + sum(sum(divmod(2 * d, 10)) for d in number[1::2])) % 10
        == 0
    )


# Regex and validator for each PII kind. To keep matching linear in the text length, the email pattern also consumes
# words without a domain, and the IP pattern never starts a match in the middle of a number.
_PATTERNS: dict[str, tuple[str, Callable[[str], bool]]] = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        lambda text: "@" in text,
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PATTERNS)
# The CRF only sees a few tokens at a time and cannot check lengths or checksums, so validate these kinds per span.
_VALIDATORS = {
    "ip": _is_ip,
    "card": _is_card_number,
    "phone": lambda text: 7 <= len(_extract_digits(text)) <= 15,
    "email": re.compile(r"(?i)@|\bat\b.{1,80}\bdot\b").search,
    "address": re.compile(r"[0-9]\W+[^\W0-9]|[^\W0-9]\W+[0-9]").search,
}

_NON_ASCII_BYTES = bytes(range(128, 256))
_WORD_SHAPE_TABLE = bytes.maketrans(
    (ascii_lowercase + ascii_uppercase + digits).encode() + _NON_ASCII_BYTES,
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * len(_NON_ASCII_BYTES),
)
# Maps each token attribute to the positions, relative to the current token, at which it is used as a feature.
_FEATURE_TEMPLATES = {
    "word": (-2, -1, 0, 1, 2),
    "shape": (-1, 0, 1),
    "short_shape": (-1, 0, 1),
    "next_byte": (-1, 0),
}
# Within a template, feature 0 is a position outside the line, 1 is an out-of-vocabulary value, and the rest are known.
_NO_TOKEN, _FIRST_KNOWN = 0, 2
_MIN_OCCURRENCES = 3
# Common given names. They all map to the same word feature, so the model generalizes from some names to the rest.
GIVEN_NAMES = """
    adam ahmed aisha alan alex alice amanda amy andrea andrew angela anna anthony antonio barbara ben brian camille
    carlos carmen carol charles chen chris christopher claire daniel david deborah diego donald edward elena elizabeth
    emily emma eric fatima francisco gary george giulia hannah hans helen henry hiroshi isabel ivan jacob james jane
    jason javier jean jeffrey jennifer jessica john jonathan jorge josé joseph joshua juan julia karen kate kenneth
    kevin klaus laura linda lisa louis lucas lucy luis marco margaret maria marie martin mary matthew mei melissa
    michael michelle miguel mohammed nancy nicholas nicole olga oliver olivia omar pablo patricia patrick paul pedro
    peter pierre priya rachel rahul rebecca richard robert ryan samuel sandra sarah scott sofia sophie stefan stephanie
    stephen steven susan thomas timothy wei william yuki
""".split()


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping regex matches of each PII kind that pass its validator."""
    for kind, (pattern, is_valid) in _PATTERNS.items():
        if kind != "email" or "@" in text:
            yield from (
                Span(kind, *match.span(), True)
                for match in re.finditer(pattern, text)
                if is_valid(match[0])
            )


class _Tokens(NamedTuple):
    """A tokenized batch of texts: token positions, token counts per line and a hash of each token attribute."""

    words: Words
    offsets: np.ndarray
    line_lengths: np.ndarray
    attributes: dict[str, np.ndarray]

    def locate(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each given token's text index and its start and end offsets within that text, in code points."""
        text_indices = np.searchsorted(self.words.bounds, tokens, side="right") - 1
        byte_offsets = np.array(
            [
                self.offsets[text_indices],
                self.words.starts[tokens],
                self.words.ends[tokens],
            ]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            np.flatnonzero(self.words.data & 0xC0 == 0x80), byte_offsets
        )
        return text_indices, starts - text_starts, ends - text_starts


def _byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    return translate(data, bytes(byte in members for byte in range(256))).view(bool)


def _tokenize(texts: pa.Array) -> _Tokens:
    """Split texts into alphanumeric tokens, keeping the punctuation that is part of addresses and numbers.

    For example, ``Room-1042`` has the shape ``Aa-0000`` and the short shape ``Aa-0``.
    """
    data, offsets = encode_texts(texts)
    shapes = translate(data, _WORD_SHAPE_TABLE).copy()
    lead_positions = np.flatnonzero(data == 0xC3)
    accented_capitals = lead_positions[data[lead_positions + 1] < 0x9F]
    shapes[accented_capitals] = shapes[accented_capitals + 1] = ord("A")

    is_alnum = _byte_membership_mask(shapes, b"aA0")
    is_digit = shapes == ord("0")
    in_token = is_alnum | _byte_membership_mask(data, b".-_@+%:/'") & np.roll(
        is_alnum, 1
    ) & np.roll(is_alnum, -1)
    in_token |= _byte_membership_mask(data, b"+(") & np.roll(is_digit, -1) | (
        data == ord(")")
    ) & np.roll(is_digit, 1)
    shapes[~in_token] = ord(" ")
    words = split_buffer(shapes, offsets)._replace(
        data=np.frombuffer(data.tobytes().lower(), np.uint8)
    )
    word_hashes = words.hashes()
    name_hashes = split_words(pa.array(GIVEN_NAMES)).hashes()
    attributes = {
        "word": np.where(
            pd.Index(name_hashes).get_indexer(word_hashes) < 0,
            word_hashes,
            name_hashes[0],
        ),
        "shape": split_buffer(
            shapes[is_run_start(shapes) | is_digit], offsets[:1]
        ).hashes(),
        "short_shape": split_buffer(shapes[is_run_start(shapes)], offsets[:1]).hashes(),
        "next_byte": data[words.ends].astype(np.uint64),
    }
    line_lengths = np.diff(
        np.searchsorted(words.starts, np.flatnonzero(data == ord("\n"))), prepend=0
    )
    return _Tokens(words, offsets, line_lengths[line_lengths > 0], attributes)


def _extract_features(
    tokens: _Tokens, vocabularies: dict[str, np.ndarray]
) -> tuple[np.ndarray, int]:
    """Return a matrix of feature indices with one row per template, and the total number of features."""
    tokens_before = concat_ranges(
        np.zeros_like(tokens.line_lengths), tokens.line_lengths
    )
    tokens_after = (
        np.repeat(tokens.line_lengths - 1, tokens.line_lengths) - tokens_before
    )
    rows, n_features = [], 0
    for attribute, shifts in _FEATURE_TEMPLATES.items():
        value_ids = (
            pd.Index(vocabularies[attribute]).get_indexer(tokens.attributes[attribute])
            + _FIRST_KNOWN
        )
        for shift in shifts:
            out_of_bounds = (
                tokens_before < -shift if shift < 0 else tokens_after < shift
            )
            rows.append(
                np.where(out_of_bounds, _NO_TOKEN, np.roll(value_ids, -shift))
                + n_features
            )
            n_features += len(vocabularies[attribute]) + _FIRST_KNOWN
    return np.array(rows), n_features


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF with BIO tags: 0 is outside any span, ``2k + 1`` begins kind ``k`` and ``2k + 2`` continues it."""

    kinds: list[str]
    known: dict[str, np.ndarray]
    crf: Crf

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's regex spans and any valid CRF spans they don't fully cover, sorted by start, then kind."""
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for text_index, span in self._tagged(texts):
            spans[text_index].append(span)
        may_match = (
            pc.match_substring_regex(texts, "[0-9@]").fill_null(False).to_pylist()
        )
        for i in (i for i, crf_spans in enumerate(spans) if crf_spans or may_match[i]):
            [text] = strings(texts[i : i + 1])
            detected = list(find_pattern_spans(text))
            covered = np.zeros(len(text), bool)
            for span in detected:
                covered[span.start : span.end] = True
            for span in spans[i]:
                span_slice = slice(span.start, span.end)
                if not covered[span_slice].all() and _VALIDATORS.get(span.kind, bool)(
                    text[span_slice]
                ):
                    detected.append(span)
            spans[i] = sorted(
                detected,
                key=lambda span: (
                    span.start,
                    [*PATTERN_KINDS, span.kind].index(span.kind),
                ),
            )
        return spans

    def spans(self, text: Column | str) -> Column:
        """Return an array column of PII spans, as structs of ``kind``, ``start``, ``end`` and ``by_pattern``.

        An empty or null text has no spans. Texts and lines of any length are tagged without truncation. Rows are
        processed independently, so duplicate rows get the same spans and empty input produces none. Ties go to the
        lowest tag, which favors no detection.
        """

        def pii_spans(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    spans
                    for part in iter_batch_slices(texts)
                    for spans in self.find(texts[part])
                ],
                _SPANS_TYPE,
            )

        return_type = (
            "array<struct<kind string, start int, end int, by_pattern boolean>>"
        )
        return F.arrow_udf(pii_spans, return_type)(F.make_valid_utf8(text))

    def redacted(self, text: Column | str) -> Column:
        """Replace each PII span with its kind, such as ``[EMAIL]``. Overlapping spans are merged; null stays null."""

        def redact(texts: pa.Array) -> pa.Array:
            spans = [
                spans
                for part in iter_batch_slices(texts)
                for spans in self.find(texts[part])
            ]
            has_pii = pa.array(map(bool, spans), pa.bool_())
            masked = map(
                _mask_spans, strings(texts.filter(has_pii)), filter(None, spans)
            )
            return pc.replace_with_mask(texts, has_pii, pa.array(masked, texts.type))

        return F.arrow_udf(redact, "string")(F.make_valid_utf8(text))

    def save(self, folder: Location) -> None:
        """Save the tagger to ``folder``, which must not already contain one."""
        write_arrays(
            folder,
            {"kinds": np.array(self.kinds, str), **self.known, **self.crf._asdict()},
        )

    @classmethod
    def load(cls, folder: Location) -> PiiTagger:
        """Load the tagger saved in ``folder``."""
        arrays = read_arrays(folder)
        vocabularies = {
            attribute: arrays[attribute] for attribute in _FEATURE_TEMPLATES
        }
        return cls(
            arrays["kinds"].tolist(), vocabularies, Crf(*map(arrays.get, Crf._fields))
        )

    def _tagged(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        tokens = _tokenize(texts)
        tags = self.crf.viterbi(
            _extract_features(tokens, self.known)[0], tokens.line_lengths
        )
        kind_ids = (tags - 1) // 2
        is_start = (tags % 2 == 1) | is_run_start(kind_ids)
        is_start[lengths_to_offsets(tokens.line_lengths)[:-1]] = True
        first_tokens, last_tokens = (
            np.flatnonzero(boundary & (tags > 0))
            for boundary in (is_start, np.roll(is_start, -1))
        )
        (text_indices, starts, _), (_, _, ends) = tokens.locate(
            first_tokens
        ), tokens.locate(last_tokens)
        for text_index, kind_id, start, end in zip(
            text_indices.tolist(),
            kind_ids[first_tokens].tolist(),
            starts.tolist(),
            ends.tolist(),
        ):
            yield text_index, Span(self.kinds[kind_id], start, end, False)


def train_pii_tagger(
    labelled: DataFrame, max_examples: int = 10_000, max_characters: int = 2000
) -> PiiTagger:
    """Train a tagger on a small table of ``text`` and labelled ``spans`` (structs of ``kind``, ``start`` and ``end``).

    Texts longer than ``max_characters`` are skipped, and up to ``max_examples`` of the rest are sampled by hash. Null
    ``spans`` means the text contains no PII, and incomplete spans are ignored. Without training examples, the tagger
    returns only regex matches.
    """
    valid_spans = F.expr(
        "filter(spans, span -> span.kind IS NOT NULL AND span.start < span.end) AS spans"
    )
    candidates = labelled.select("text", valid_spans).where(
        F.length("text") <= max_characters
    )
    sample = (
        candidates.orderBy(F.xxhash64("text", "spans")).limit(max_examples).toArrow()
    )
    annotations = [spans or [] for spans in sample["spans"].to_pylist()]
    kinds = sorted({span["kind"] for spans in annotations for span in spans})

    tokens = _tokenize(sample["text"].combine_chunks())
    _, starts, ends = tokens.locate(np.arange(len(tokens.words.starts)))
    tags = np.zeros(len(starts), np.int64)
    for lo, hi, spans in zip(tokens.words.bounds, tokens.words.bounds[1:], annotations):
        for span in spans:
            span_tokens = lo + np.flatnonzero(
                (starts[lo:hi] < span["end"]) & (ends[lo:hi] > span["start"])
            )
            tags[span_tokens] = 2 * kinds.index(span["kind"]) + 2
            tags[span_tokens[:1]] -= 1

    value_counts = {
        name: np.unique(values, return_counts=True)
        for name, values in tokens.attributes.items()
    }
    vocabularies = {
        name: values[counts >= _MIN_OCCURRENCES]
        for name, (values, counts) in value_counts.items()
    }
    features, n_features = _extract_features(tokens, vocabularies)
    return PiiTagger(
        kinds,
        vocabularies,
        fit_crf(features, tokens.line_lengths, tags, (n_features, 2 * len(kinds) + 1)),
    )
