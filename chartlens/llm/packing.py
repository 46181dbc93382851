"""Pack examples into training sequences by vector bin packing (the dot-product heuristic of Panigrahy et al., 2011).

Each sequence has limits on tokens, segments and loss tokens. It is filled greedily: among the pieces that fit, pick the
one whose demand vector has the largest dot product with the remaining capacity, both normalized by the limits.
A sequence with little loss capacity left thus favors long prompts, and one with few tokens left favors long answers.

Each task tokenizes and packs its own partition, one bounded pool of pieces at a time. Documents need no shuffle;
conversation turns are shuffled to co-locate the turns of each example.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartlens.core.frames import deduplicate_by_key
from chartlens.llm.tokenization import TextEncoder, CachedWordEncoder
from chartlens.llm.words import iter_batch_slices

_POOL_PIECES = 1024
_SEQUENCES_PER_PARTITION = 1 << 32
_TURN_COLUMNS = ("doc_id", "prompt", "text", "bears_loss", "is_last")
_PIECE_SCHEMA = """
    start long, length long, loss_tokens long, loss_spans array<struct<start long, end long>>, doc_tokens long,
    sequence_id long, offset long, ids binary
"""


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


class Piece(NamedTuple):
    """A slice of an example: ``length`` of its ``ids`` from ``start``. ``answers`` lists its sorted loss ranges."""

    doc_id: object
    ids: np.ndarray
    answers: Sequence[tuple[int, int]]
    start: int
    length: int

    @property
    def loss_spans(self) -> list[tuple[int, int]]:
        """The token ranges included in the loss, relative to the start of the piece."""
        spans = (
            (max(start - self.start, 0), min(end - self.start, self.length))
            for start, end in self.answers
        )
        return [(start, end) for start, end in spans if start < end]

    @property
    def demands(self) -> tuple[int, int, int]:
        """The capacity this piece requires, as (tokens, segments, loss tokens)."""
        return self.length, 1, sum(end - start for start, end in self.loss_spans)

    def cut(self, tokens: int, loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix within both limits and the remainder. Either may be empty."""
        length = min(self.length, tokens)
        for start, end in self.loss_spans:
            if end - start > loss_tokens:
                length = min(length, start + loss_tokens)
                break
            loss_tokens -= end - start
        return self._replace(length=length), self._replace(
            start=self.start + length, length=self.length - length
        )


def _pack_pool(
    pool: list[Piece], capacity: np.ndarray, max_padding: int | None
) -> Iterator[list[Piece]]:
    demands = np.array([piece.demands for piece in pool], float).T.copy()
    pending = np.ones(len(pool), bool)
    while pending.any():
        remaining, sequence = capacity.astype(float), []
        while remaining[0] and remaining[1] and pending.any():
            scores = remaining / capacity**2 @ demands
            fits = pending & (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            must_split = not fits.any()
            if must_split and (max_padding is None or remaining[0] <= max_padding):
                break
            best = np.argmax(scores * (pending if must_split else fits))
            placed, rest = pool[best].cut(int(remaining[0]), int(remaining[2]))
            if not placed.length:
                break
            sequence.append(placed)
            remaining -= placed.demands
            pool[best], demands[:, best], pending[best] = (
                rest,
                rest.demands,
                rest.length > 0,
            )
        yield sequence


def pack(
    examples: Iterable[Piece], limits: SequenceLimits, max_padding: int | None = None
) -> Iterator[list[Piece]]:
    """Yield sequences containing each input token exactly once. A pool's last sequence is repacked with the next."""

    def split_to_limits() -> Iterator[Piece]:
        for rest in examples:
            while rest.length:
                piece, rest = rest.cut(limits.tokens, limits.loss_tokens)
                yield piece

    pieces = split_to_limits()
    carryover = []
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    while new_pieces := list(islice(pieces, _POOL_PIECES)):
        *finished, carryover = _pack_pool(carryover + new_pieces, capacity, max_padding)
        yield from finished
    if carryover:
        yield carryover


def _tokenize_examples(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[Piece]:
    """Tokenize consecutive turns and yield complete examples. Each turn is its prompt, its text and the end token."""
    end_token = np.array([end_id], "<u4")
    parts = []
    answers = []
    length = 0
    for rows in (
        batch[part]
        for batch in batches
        for part in iter_batch_slices(batch["prompt"], batch["text"])
    ):
        encoded = encoder.encode(pa.concat_arrays([rows["prompt"], rows["text"]]))
        metadata = (
            rows[name].to_pylist() for name in ("doc_id", "bears_loss", "is_last")
        )
        for doc_id, has_loss, is_last, prompt_ids, text_ids in zip(
            *metadata, encoded, encoded[len(rows) :]
        ):
            parts += [prompt_ids, text_ids, end_token]
            length += len(prompt_ids) + len(text_ids) + 1
            if has_loss:
                answers.append((length - len(text_ids) - 1, length))
            if is_last:
                yield Piece(
                    doc_id,
                    np.concatenate(parts, dtype=end_token.dtype),
                    answers,
                    0,
                    length,
                )
                parts, answers, length = [], [], 0


def _to_piece_rows(sequences: Iterable[list[Piece]], first_id: int) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences, first_id):
        offset = 0
        for piece in sequence:
            ids = piece.ids[piece.start :][: piece.length].tobytes()
            loss_fields = (piece.demands[2], piece.loss_spans)
            yield piece.doc_id, piece.start, piece.length, *loss_fields, len(
                piece.ids
            ), sequence_id, offset, ids
            offset += piece.length


def _pack_turns(
    turns: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits,
    max_padding: int | None,
    by_word: bool,
) -> DataFrame:
    """Tokenize and pack each partition. Turns must be in a deterministic order, with each example contiguous."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = StructType(
        [turns.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)]
    ).toNullable()
    piece_type = pa.struct(to_arrow_schema(schema))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = (CachedWordEncoder if by_word else TextEncoder)(tokenizer_json)
        sequences = pack(
            _tokenize_examples(chain([first_batch], batches), encoder, end_id),
            limits,
            max_padding,
        )
        piece_rows = _to_piece_rows(
            sequences, first_batch["partition"][0].as_py() * _SEQUENCES_PER_PARTITION
        )
        while chunk := list(islice(piece_rows, _POOL_PIECES)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, piece_type))

    return turns.select(
        *_TURN_COLUMNS, F.spark_partition_id().alias("partition")
    ).mapInArrow(pack_partition, schema)


def pack_examples(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    *,
    prompt: Column | None = None,
    max_padding: int | None = None,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize and pack every row. An example is its ``prompt`` (masked from the loss), its text and ``end_id``.

    By default an example is split only if it exceeds a limit on its own, which suits instruction data. With
    ``max_padding``, a piece is also split to fill a sequence that would otherwise need more padding than that, which
    suits plain documents. ``by_word`` enables a fast path for tokenizers that lowercase, drop whitespace and split off
    punctuation.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the example, ``loss_tokens`` and
    ``loss_spans`` within the piece, ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and ``ids`` as
    little-endian 32-bit integers. Sequence IDs are unique but not consecutive. Rows are sorted deterministically within
    each partition, so a retried task produces the same packing.

    A null text or prompt is treated as empty, so every example has at least its end token. A null ID is passed through,
    and duplicate rows are each packed. Ties between pieces are broken by their order in the partition. Empty input
    produces no pieces.
    """
    rows = docs.select(
        "doc_id", (F.lit("") if prompt is None else prompt).alias("prompt"), "text"
    )
    sorted_rows = rows.sortWithinPartitions(F.xxhash64(*rows.columns))
    turns = sorted_rows.selectExpr("*", "TRUE AS bears_loss", "TRUE AS is_last")
    return _pack_turns(turns, tokenizer_file, end_id, limits, max_padding, by_word)


def pack_conversations(
    conversations: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    *,
    learned_role: str = "assistant",
    max_turns: int = 256,
    by_word: bool = False,
) -> DataFrame:
    """Pack conversations (rows of ``conv_id``, an integer ``turn``, ``role`` and ``text``) for instruction tuning.

    Each turn is formatted as ``role:``, a newline, its text and ``end_id``. Only the texts and end tokens of
    ``learned_role`` are included in the loss. A new example starts every ``max_turns`` turn numbers, which spreads very
    long conversations across tasks. An example is split only if it exceeds a limit on its own. The output schema
    matches :func:`pack_examples`, with ``doc_id`` as a struct of ``conv_id`` and the example's ``part`` number.

    A null text or role is treated as empty. Rows are deduplicated by conversation and turn number, keeping the text
    that sorts last. A row with a null ``conv_id`` or ``turn`` becomes a standalone example.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be at least 1")
    rows = conversations.select(
        F.struct("conv_id", F.expr(f"turn div {max_turns:d}").alias("part")).alias(
            "doc_id"
        ),
        "turn",
        F.concat_ws("", "role", F.lit(":\n")).alias("prompt"),
        "text",
        F.col("role").eqNullSafe(learned_role).alias("bears_loss"),
    )
    has_key = F.isnotnull("doc_id.conv_id") & F.isnotnull("turn")
    deduplicated = deduplicate_by_key(
        rows.where(has_key), ["doc_id", "turn"], F.desc("text"), "prompt"
    )
    is_last = F.lead("turn").over(Window.partitionBy("doc_id").orderBy("turn")).isNull()
    turns = deduplicated.withColumn("is_last", is_last).union(
        rows.where(~has_key).withColumn("is_last", F.lit(True))
    )
    sorted_turns = turns.sortWithinPartitions(
        F.xxhash64("doc_id"), "doc_id", "turn", "prompt", "text"
    )
    return _pack_turns(sorted_turns, tokenizer_file, end_id, limits, None, by_word)


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with its ordered ``segments``, ``n_tokens`` and ``ids`` padded to ``length``.

    A sequence whose length is a power of two is not padded, since it can be batched with others of the same length.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(
            F.struct("offset", *pieces.drop("sequence_id", "offset").columns)
        )
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(length - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    segments = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        segments.alias("segments"),
        "n_tokens",
        F.concat(ids, padding).alias("ids"),
    )
