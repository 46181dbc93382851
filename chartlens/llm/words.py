"""Vectorized word splitting and hashing for batches of texts, without allocating a Python object per word."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartlens.llm.arrays import lengths_to_offsets, is_run_start, combine_hashes

_SLICE_BYTES = 1 << 20
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

_Item = TypeVar("_Item")


class Words(NamedTuple):
    """The words of a batch of texts, as byte ranges in one buffer. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed from its bytes (eight at a time) and its length."""
        uint64_view = view_as_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = combine_hashes(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], 1
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = combine_hashes(hashes[pending], chunks)
            pending = pending[remaining_bytes > 8]
        for word_index in pending:
            digest = hashlib.blake2b(
                self.data[self.starts[word_index] : self.ends[word_index]],
                digest_size=8,
            ).digest()
            hashes[word_index] = int.from_bytes(digest)
        return combine_hashes(hashes, lengths.view(np.uint64))

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).take(
            np.arange(1, len(offsets), 2)
        )

    def spell(self, indices: np.ndarray) -> list[str]:
        """Decode the words at the given indices to strings."""
        data = self.data.tobytes()
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [data[start:end].decode(errors="replace") for start, end in spans]


def view_as_uint64(data: np.ndarray) -> np.ndarray:
    """Return the next eight bytes at every offset, including the end, as a zero-padded little-endian uint64."""
    return np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))


def hash_byte_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the ``width`` bytes at each start position."""
    uint64_view = view_as_uint64(data)
    hashes = np.ones(len(starts), np.uint64)
    for offset in range(0, width, 8):
        hashes = combine_hashes(
            hashes,
            uint64_view[starts + offset] & _LOW_BYTE_MASKS[min(width - offset, 8)],
        )
    return hashes


def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts into one UTF-8 buffer, each newline-terminated, and return the buffer and text offsets."""
    empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(empty), empty, newline
    )
    offsets = np.frombuffer(terminated.buffers()[1], np.int64, len(terminated) + 1)
    return np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_buffer(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split a buffer on whitespace. Every text in the buffer must end with whitespace."""
    in_word = (data != 32) & (data - np.uint8(9) > 4)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into words. ``lower`` lowercases ASCII letters only."""
    return split_buffer(*encode_texts(pc.ascii_lower(texts) if lower else texts))


def strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings. Nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def iter_batch_slices(*columns: pa.Array) -> Iterator[slice]:
    """Split a batch into row slices of about 1 MB of text each, to bound the size of intermediate arrays."""
    sizes = sum(pc.binary_length(texts).fill_null(0).to_numpy() for texts in columns)
    slice_starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(sizes)[:-1] // _SLICE_BYTES)
    ).tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(sizes)])


def batch_by_size(
    items: Iterable[_Item], size_fn: Callable[[_Item], int], limit: int
) -> Iterator[list[_Item]]:
    """Group consecutive items into batches of total size at most ``limit``. An oversized item gets its own batch."""
    batch, total_size = [], 0
    for item in items:
        size = size_fn(item)
        if batch and total_size + size > limit:
            yield batch
            batch, total_size = [], 0
        batch.append(item)
        total_size += size
    if batch:
        yield batch
