"""Batch encoding of texts to token IDs using a ``tokenizers`` vocabulary file."""

import os
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from chartlens.llm.arrays import lengths_to_offsets, concat_ranges
from chartlens.llm.words import Words, strings, encode_texts, split_buffer

_MAX_REMEMBERED_WORDS = 1_000_000
_PROBE_TEXT = "It's a Quick, brown\tfox.\nThe end... ÉTÉ, 2.5 été"


class TextEncoder:
    """Encodes whole texts, without special tokens, padding or truncation. A null text has no tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs of each text."""
        return [np.array(ids, np.uint32) for ids in self._encode_each(strings(texts))]

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into words, lowercasing initial capitals and separating trailing periods and commas."""
    data, offsets = encode_texts(texts)
    is_lower = data - np.uint8(ord("a")) < 26
    is_initial_capital = (
        (data - np.uint8(ord("A")) < 26)
        & (np.roll(data, 1) <= ord(" "))
        & np.roll(is_lower, -1)
    )
    punct_positions = np.flatnonzero(
        ((data == ord(".")) | (data == ord(","))) & np.roll(is_lower, 1)
    )
    lowercased = data + is_initial_capital * np.uint8(ord("a") - ord("A"))
    return split_buffer(
        np.insert(lowercased, punct_positions, ord(" ")),
        offsets + np.searchsorted(punct_positions, offsets),
    )


class CachedWordEncoder(TextEncoder):
    """Caches the token IDs of each distinct word, which is several times faster than encoding whole texts.

    The output matches :class:`TextEncoder` if the tokenizer lowercases, splits on and discards whitespace, and splits
    punctuation from letters. Raises ``ValueError`` if a probe text shows that the tokenizer is incompatible.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        self._forget()
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist()
            != self._encode_each([_PROBE_TEXT])[0]
        ):
            raise ValueError("this tokenizer cannot be applied word by word")

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs of each text."""
        if len(self._known) > _MAX_REMEMBERED_WORDS:
            self._forget()
        words = _split_normalized_words(texts)
        hashes = words.hashes()
        word_bytes = words.to_arrow()
        cache_indices = pd.Index(self._known).get_indexer(hashes)
        cache_misses = np.flatnonzero(cache_indices < 0)
        new_hashes, first_indices, inverse = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        cache_indices[cache_misses] = len(self._known) + inverse

        new_ids = self._encode_words(words.spell(cache_misses[first_indices]))
        self._known = np.concatenate([self._known, new_hashes])
        self._sizes = np.concatenate(
            [self._sizes, np.fromiter(map(len, new_ids), np.int64)]
        )
        self._ids = np.concatenate(
            [self._ids, np.fromiter(chain.from_iterable(new_ids), np.uint32)]
        )
        self._spellings = pa.concat_arrays(
            [self._spellings, word_bytes.take(cache_misses[first_indices])]
        )
        # Hashes are only used for cache lookup. On a hash collision, fall back to uncached encoding for this batch.
        if not self._spellings.take(cache_indices).equals(word_bytes):
            return super().encode(texts)

        token_counts = self._sizes[cache_indices]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._sizes)[cache_indices], token_counts)
        ]
        return np.split(ids, lengths_to_offsets(token_counts)[words.bounds[1:-1]])

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode each word. Words of only ``a`` to ``z`` need no normalization or pre-tokenization and skip both."""
        model = self._tokenizer.model
        fast_path_mask = [
            word.isascii() and word.isalpha() and word.islower() for word in words
        ]
        slow_path_ids = iter(
            self._encode_each(
                [
                    word
                    for word, use_fast_path in zip(words, fast_path_mask)
                    if not use_fast_path
                ]
            )
        )
        return [
            (
                [token.id for token in model.tokenize(word)]
                if use_fast_path
                else next(slow_path_ids)
            )
            for word, use_fast_path in zip(words, fast_path_mask)
        ]

    def _forget(self) -> None:
        self._known, self._sizes, self._ids = (
            np.zeros(0, np.uint64),
            np.zeros(0, np.int64),
            np.zeros(0, np.uint32),
        )
        self._spellings = pa.array([], pa.large_binary())
