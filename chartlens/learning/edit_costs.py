"""Learn edit costs for transliterating the units of a script into Latin letters (after Ristad and Yianilos, 1998).

An *edit* either maps one unit to a *reading* of up to three letters or inserts letters that the spelling omits (a
*gap*). Expectation-maximisation sums over all alignments of each confirmed spelling with its artist's name within each
partition, and Spark aggregates the expected edit counts. Model size depends on the scripts, not on the number of names.
"""

import math
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlens.core.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_READING_LENGTH = 3
# Placeholder unit for letters inserted between units. A gap's reading encodes only its length.
_GAP = ""
_INITIAL_GAP_COUNTS = {
    (_GAP, "?" * size): 1.0 if size else 300.0
    for size in range(_MAX_READING_LENGTH + 1)
}
_MIN_FREQUENCY = 0.001
# Pairs are scored in vectorized batches of about this many letters, so that each batch fits in the CPU cache.
_LETTER_BATCH_SIZE = 1 << 14
# Training stores the odds at every (unit, letter) position, so long spellings need smaller batches.
_POSITION_BATCH_SIZE = 1 << 19


class EditCosts:
    """Transliteration model based on (unit, reading) counts, with a prior mapping letters and digits to themselves.

    The null model assumes that an unrelated name has a given letter at any position with probability
    ``1 / perplexity``.
    """

    def __init__(self, counts: dict[tuple[str, str], float], perplexity: float) -> None:
        self._counts = Counter(counts)
        self._totals = Counter()
        self._choices = perplexity
        self._counts.update(
            {
                (letter, letter): 20.0
                for letter in "abcdefghijklmnopqrstuvwxyz0123456789"
            }
        )
        self._counts.update(_INITIAL_GAP_COUNTS)
        for (unit, _), count in self._counts.items():
            self._totals[unit] += count
        self._usual = dict(
            sorted(self._counts, key=lambda edit: (self._counts[edit], edit))
        )

    def usual_reading(self, units_col: str) -> Column:
        """Transliterate an array of units by concatenating the most frequent reading of each."""

        def transliterate(spellings: pa.Array) -> pa.Array:
            readings = (
                "".join(self._usual.get(unit, "") for unit in row)
                for row in spellings.to_pylist()
            )
            return pa.array(readings, pa.string())

        return F.arrow_udf(transliterate, "string")(units_col)

    def log_odds(self, units_col: str, letters_col: str) -> Column:
        """Return the log-likelihood ratio of the letters as a transliteration of the units versus an unrelated name."""

        def score_pairs(spellings: pa.Array, names: pa.Array) -> pa.Array:
            row_indices = np.arange(len(spellings))
            return pa.array(
                Alignments(self, spellings, names).log_odds(row_indices, row_indices)
            )

        return F.arrow_udf(score_pairs, "double")(units_col, letters_col)

    def odds(self, unit: str, length: int, count: float = 0.0) -> float:
        """Return the smoothed odds of a reading of ``length`` letters observed ``count`` times for the unit."""
        # Add one pseudocount, spread over all possible readings, so that unseen readings have nonzero odds.
        return (count * self._choices**length + 1 / (_MAX_READING_LENGTH + 1)) / (
            self._totals[unit] + 1
        )

    def known_odds(self) -> Iterator[tuple[str, str, float]]:
        """Yield ``(unit, reading, odds)`` for every known edit."""
        for (unit, reading), count in self._counts.items():
            yield unit, reading, self.odds(unit, len(reading), count)

    def gap_odds(self) -> list[float]:
        """Return the odds of each gap length, starting at one letter."""
        return [
            self._counts[_GAP, "?" * length] / self._totals[_GAP]
            for length in range(1, _MAX_READING_LENGTH + 1)
        ]


class Alignments:
    """Vectorized alignment of spellings with names. A pair is identified by a row index into each array.

    Pairs with equal name lengths are batched into arrays with one row per letter and one column per pair.
    """

    def __init__(self, costs: EditCosts, spellings: pa.Array, names: pa.Array) -> None:
        encoded_units = spellings.flatten().dictionary_encode()
        code_points = np.frombuffer(
            "".join(names.to_pylist()).encode("utf-32-le"), "<u4"
        )
        alphabet, self._letters = np.unique(code_points, return_inverse=True)
        self._script = encoded_units.dictionary.to_pylist()
        self._alphabet = list(map(chr, alphabet))
        self._units = encoded_units.indices.to_numpy().astype(np.intp)
        self._n_units = spellings.value_lengths().to_numpy()
        self._n_letters = pc.utf8_length(names).to_numpy()
        self._first_unit, self._first_letter = (
            np.cumsum(lengths) - lengths for lengths in (self._n_units, self._n_letters)
        )
        self._gaps = np.array(costs.gap_odds())[:, None]
        self._tabulate(costs)

    def log_odds(
        self, spelling_indices: np.ndarray, name_indices: np.ndarray
    ) -> np.ndarray:
        """Return the log of each pair's odds summed over all alignments of its spelling and name."""
        odds = np.empty(len(spelling_indices))
        for pair_indices, units, letters in self._groups(
            spelling_indices, name_indices
        ):
            forward_rows = self._forward(
                (self._factors(unit, letters) for unit in units), letters
            )
            with np.errstate(over="ignore"):
                final_odds = np.array([row[-1] for row in forward_rows])
            odds[pair_indices] = final_odds[
                self._n_units[spelling_indices[pair_indices]],
                np.arange(len(pair_indices)),
            ]
        return np.log(odds.clip(1e-300, 1e300))

    def expected_edits(self, doubt: float) -> pa.Table:
        """Compute expected edit counts (the E-step), aligning each spelling with the name in the same row.

        Each pair is weighted by ``odds / (odds + doubt)`` to discount pairs that may be mislabeled.
        """
        gap_counts, count_tables = np.zeros(_MAX_READING_LENGTH + 1), []
        for n_units in np.unique(self._n_units):
            row_indices = np.flatnonzero(self._n_units == n_units)
            for _, units, letters in self._groups(row_indices, row_indices):
                with np.errstate(over="ignore"):
                    batch_gap_counts, edits = self._count(units, letters, doubt)
                gap_counts += batch_gap_counts
                count_tables.append(_sum_edit_counts(edits))
        edits, counts = _sum_edit_counts(pa.concat_tables(count_tables)).columns
        unit_ids, *letters = np.unravel_index(edits.to_numpy(), self._edit_shape)
        alphabet = pa.array(["", *self._alphabet])
        readings = pc.binary_join_element_wise(*map(alphabet.take, letters), "")
        table = pa.table(
            {
                "unit": pa.array(self._script, "string").take(unit_ids),
                "reading": readings,
                "count": counts,
            }
        )
        gap_rows = [
            {"unit": _GAP, "reading": "?" * length, "count": count}
            for length, count in enumerate(gap_counts)
            if count
        ]
        return pa.concat_tables([table, pa.Table.from_pylist(gap_rows, table.schema)])

    @property
    def _edit_shape(self) -> tuple[int, ...]:
        """The shape used to encode an edit's unit and letters as a flat index. Short readings are padded with 0."""
        return (
            max(len(self._script), 1),
            *[len(self._alphabet) + 1] * _MAX_READING_LENGTH,
        )

    def _tabulate(self, costs: EditCosts) -> None:
        """Build a trie of readings per unit, so that memory grows only with the known readings.

        A node is a unit plus a reading prefix, or only the prefix length if no known reading starts with that prefix.
        For each node and next letter, ``_odds`` holds the odds of that reading and ``_next`` the child node's offset.
        """
        letter_ids = {
            letter: letter_id for letter_id, letter in enumerate(self._alphabet)
        }
        nodes = {(unit, ""): unit_id for unit_id, unit in enumerate(self._script)}
        known_edits = [
            edit
            for edit in costs.known_odds()
            if (edit[0], "") in nodes and set(edit[1]) <= letter_ids.keys()
        ]
        for length in range(1, _MAX_READING_LENGTH):
            prefixes = [
                (unit, reading[:length])
                for unit, reading, _ in known_edits
                if len(reading) > length
            ]
            for node in [*((unit, length) for unit in self._script), *prefixes]:
                nodes.setdefault(node, len(nodes))
        self._silent = np.array([costs.odds(unit, 0) for unit in self._script])
        self._odds, self._next = (
            np.zeros((len(nodes), len(letter_ids)), dtype) for dtype in (float, np.intp)
        )
        for (unit, prefix), node in nodes.items():
            length = (prefix if isinstance(prefix, int) else len(prefix)) + 1
            self._odds[node], self._next[node] = costs.odds(unit, length), nodes.get(
                (unit, length), 0
            ) * len(letter_ids)
            if prefix and isinstance(prefix, str):
                self._next[nodes[unit, prefix[:-1]], letter_ids[prefix[-1]]] = (
                    node * len(letter_ids)
                )
        for unit, reading, odds in known_edits:
            if reading:
                self._odds[nodes[unit, reading[:-1]], letter_ids[reading[-1]]] = odds
            else:
                self._silent[nodes[unit, ""]] = odds

    def _groups(
        self, spelling_indices: np.ndarray, name_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield pair indices, units and letters in batches of equal name length.

        Shorter spellings are padded with arbitrary units.
        """
        n_units = self._n_units[spelling_indices]
        n_letters = self._n_letters[name_indices]
        for length in np.flatnonzero(np.bincount(n_letters)):
            remaining = np.flatnonzero(n_letters == length)
            remaining = remaining[np.argsort(-n_units[remaining], kind="stable")]
            while len(remaining):
                max_units = int(n_units[remaining[0]])
                batch_size = (
                    min(_LETTER_BATCH_SIZE, _POSITION_BATCH_SIZE // (max_units + 1))
                    // (length + 1)
                    + 1
                )
                pair_indices = remaining[:batch_size]
                remaining = remaining[batch_size:]
                units = self._units.take(
                    self._first_unit[spelling_indices[pair_indices]]
                    + np.arange(max_units)[:, None],
                    mode="clip",
                )
                yield pair_indices, units, self._letters.take(
                    self._first_letter[name_indices[pair_indices]]
                    + np.arange(length)[:, None]
                )

    def _factors(self, unit: np.ndarray, letters: np.ndarray) -> list[np.ndarray]:
        """Return the edit odds for each pair's unit at each start position, with one array per reading length from 0."""
        factors = [self._silent.take(unit)]
        node_offsets = unit * len(self._alphabet)
        for length in range(1, min(_MAX_READING_LENGTH, len(letters)) + 1):
            reading_indices = node_offsets + letters[length - 1 :]
            factors.append(self._odds.take(reading_indices, mode="clip"))
            if length < _MAX_READING_LENGTH:
                node_offsets = self._next.take(reading_indices[:-1], mode="clip")
        return factors

    def _forward(
        self, unit_factors: Iterable[list[np.ndarray]], letters: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Run the forward algorithm, yielding the total odds at each letter position initially and after each unit."""
        row = np.zeros((len(letters) + 1, letters.shape[1]))
        row[0] = 1.0
        yield self._with_gaps(row)
        for factors in unit_factors:
            prev_row, row = row, row * factors[0]
            for length, factor in enumerate(factors[1:], 1):
                row[length:] += prev_row[:-length] * factor
            yield self._with_gaps(row)

    def _with_gaps(self, row: np.ndarray) -> np.ndarray:
        for position in range(1, len(row)):
            row[position : position + _MAX_READING_LENGTH] += (
                self._gaps[: len(row) - position] * row[position - 1]
            )
        return row

    def _count(
        self, units: np.ndarray, letters: np.ndarray, doubt: float
    ) -> tuple[np.ndarray, pa.Table]:
        """Run forward-backward on pairs of the same shape and return expected counts per gap length and ``edit``."""
        unit_factors = [self._factors(unit, letters) for unit in units]
        n_positions = len(letters) + 1
        reversed_factors = (
            [deletion_odds, *(factor[::-1] for factor in reading_odds)]
            for deletion_odds, *reading_odds in reversed(unit_factors)
        )
        forward = np.array(list(self._forward(unit_factors, letters)))
        backward = np.array(list(self._forward(reversed_factors, letters)))[::-1, ::-1]
        total = forward[-1, -1] + doubt
        is_valid = (0 < total) & (total < math.inf)
        forward = np.where(is_valid, forward, 0.0)
        backward = np.where(is_valid, backward, 0.0)
        total = np.where(is_valid, total, 1.0)

        gap_counts = np.zeros(_MAX_READING_LENGTH + 1)
        gap_counts[0] = ((len(units) + 1) * forward[-1, -1] / total).sum()
        for length, factor in enumerate(self._gaps[: len(letters)], 1):
            gap_counts[length] = (
                forward[:, :-length] * factor * backward[:, length:] / total
            ).sum()
        edits, counts, base = [], [], self._edit_shape[-1]
        for step, factors in enumerate(unit_factors):
            edit_ids = np.tile(
                units[step] * base**_MAX_READING_LENGTH, (n_positions, 1)
            )
            for length, factor in enumerate(factors):
                if length:
                    edit_ids = edit_ids[:-1] + (letters[length - 1 :] + 1) * base ** (
                        _MAX_READING_LENGTH - length
                    )
                edits.append(edit_ids.ravel())
                counts.append(
                    (
                        forward[step, : n_positions - length]
                        * factor
                        * backward[step + 1, length:]
                        / total
                    ).ravel()
                )
        return gap_counts, pa.table(
            {
                "edit": pa.chunked_array(edits, "int64"),
                "count": pa.chunked_array(counts, "double"),
            }
        )


def _sum_edit_counts(edits: pa.Table) -> pa.Table:
    totals = edits.group_by("edit", use_threads=False).aggregate([("count", "sum")])
    return pa.table({"edit": totals["edit"], "count": totals["count_sum"]})


def _compute_expected_edits(
    costs: EditCosts, doubt: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield from Alignments(
                costs, batch["units"], batch["letters"]
            ).expected_edits(doubt).to_batches()


def learn_edit_costs(
    pairs_df: DataFrame, n_iterations: int = 6
) -> tuple[EditCosts, DataFrame]:
    """Fit edit costs to materialized pairs of ``units`` and ``letters``.

    Return the model and a DataFrame of each edit's ``count`` and ``cost``. Mislabeled pairs are down-weighted in the
    second half of the iterations, once the model can distinguish them from correct ones.
    """
    letter_counts = [
        count
        for _, count in pairs_df.select(F.explode(F.split("letters", "")))
        .groupBy("col")
        .count()
        .collect()
    ]
    perplexity = math.prod(
        (sum(letter_counts) / count) ** (count / sum(letter_counts))
        for count in letter_counts
    )
    costs = EditCosts({}, perplexity)
    for iteration in range(max(n_iterations, 1)):
        e_step = partial(
            _compute_expected_edits, costs, float(iteration >= n_iterations / 2)
        )
        partial_counts_df = pairs_df.select("units", "letters").mapInArrow(
            e_step, "unit string, reading string, count double"
        )
        counts_df = partial_counts_df.groupBy("unit", "reading").agg(
            F.sum("count").alias("count")
        )
        shares_df = counts_df.withColumn(
            "share",
            F.try_divide("count", F.sum("count").over(Window.partitionBy("unit"))),
        )
        costs_df = materialize(
            shares_df.filter(F.col("share") >= _MIN_FREQUENCY).withColumn(
                "cost", -F.log("share")
            )
        )
        costs = EditCosts(
            {(row.unit, row.reading): row["count"] for row in costs_df.collect()},
            perplexity,
        )
    return costs, costs_df.drop("share")
