"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re
import tracemalloc
from collections.abc import Callable, Iterable
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = [
    "ba",
    "do",
    "ri",
    "mel",
    "ton",
    "sa",
    "ke",
    "lu",
    "né",
    "vor",
    "ish",
    "an",
]
_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = [
    "id",
    "key",
    "size",
    "row",
    "start",
    "score",
    "block",
    "words",
    "host",
    "spans",
    "text_key",
    "_tag",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünï ÇODE no break 😀 \x00 end",
    "x" * 5000,
    "a\n\na\r\na ",
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, independently of the library under test."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words of one to four syllables, so that short words recur and long ones are rare."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame of ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("clash")))
    )


def get_tokenizer_file(name: str) -> Path:
    """Return the path of a public vocabulary file, or skip the test if ``TOKENIZER_DIR`` is not set."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"], name)


def measure_peak_memory_mb(func: Callable[[], object]) -> float:
    """Return the peak memory, in MB, allocated by Python and numpy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()
