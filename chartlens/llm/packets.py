"""Shuffle large numbers of small entries as packets: rows of compressed arrays with hundreds of entries or more.

Entries are range-partitioned by a 64-bit *address*, and each target partition owns one address range. A source writing
to millions of targets would end up with one entry per packet, so the number of targets per source is capped by the
*fan-out*. Beyond that, entries go through two or more shuffle stages, each of which narrows the range further.
"""

import math
from collections.abc import Callable, Sequence
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from chartlens.llm.arrays import is_run_start

PACKET_SCHEMA = """
    source long, target long, first long, entries long, arrays array<array<binary>>, widths array<int>,
    origins array<binary>, tally long
"""
# Session config key for the maximum number of target partitions per source.
FAN_OUT_CONF_KEY = "spark.chartlens.llm.fanOut"
_DEFAULT_FAN_OUT = 4096

# Maps addresses, sorted in ascending order, to their target partitions.
Partitioner = Callable[[np.ndarray], np.ndarray]


class Entries(NamedTuple):
    """Parallel arrays of each entry's address, values and original source (None if that is the current source)."""

    addresses: np.ndarray
    values: Sequence[np.ndarray]
    origins: np.ndarray | None = None

    def sorted_by(self, key: np.ndarray) -> "Entries":
        """Return the entries stably sorted by the parallel array ``key``."""
        order = np.argsort(key, kind="stable")
        origins = None if self.origins is None else self.origins[order]
        return Entries(
            self.addresses[order], [values[order] for values in self.values], origins
        )


def _width(values: np.ndarray) -> int:
    return values.itemsize if values.dtype.kind == "S" else 0


def compress(values: np.ndarray) -> list[bytes]:
    """Compress integers as one plane per byte position, so that small values take less than a byte each.

    Fixed-width byte strings are compressed as a single plane.
    """
    if _width(values):
        return [pa.compress(values.tobytes(), "zstd", asbytes=True)]
    uint64_values = values.astype("<u8")
    planes = uint64_values.view(np.uint8).reshape(-1, 8).T
    n_planes = max(1, (int(uint64_values.max(initial=0)).bit_length() + 7) // 8)
    return [
        pa.compress(plane.tobytes(), "zstd", asbytes=True)
        for plane in planes[:n_planes]
    ]


def expand(planes: Sequence[bytes], count: int, width: int = 0) -> np.ndarray:
    """Decompress the output of :func:`compress` into integers, or into byte strings if ``width`` is nonzero."""
    if width:
        return np.frombuffer(
            pa.decompress(planes[0], count * width, "zstd", asbytes=True), f"S{width}"
        )
    byte_matrix = np.zeros((count, 8), np.uint8)
    for position, plane in enumerate(planes if count else []):
        byte_matrix[:, position] = np.frombuffer(
            pa.decompress(plane, count, "zstd", asbytes=True), np.uint8
        )
    return byte_matrix.view("<i8").ravel()


def repartition_and_group(df: DataFrame, n_groups: int, *key_cols: str) -> GroupedData:
    """Group rows into task-sized groups, repartitioning to ``n_groups`` if the session has fewer shuffle partitions."""
    needs_repartition = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) < n_groups
    )
    return (df.repartition(n_groups, *key_cols) if needs_repartition else df).groupBy(
        *key_cols
    )


def plan_range_counts(spark: SparkSession, n_targets: int) -> list[int]:
    """Return the number of address ranges after each shuffle stage, ending with at least ``n_targets``."""
    max_fan_out = max(2, int(spark.conf.get(FAN_OUT_CONF_KEY, str(_DEFAULT_FAN_OUT))))
    n_stages = max(1, math.ceil(math.log(max(n_targets, 1), max_fan_out)))
    fan_out = math.ceil(max(n_targets, 1) ** (1 / n_stages))
    return [fan_out ** (stage + 1) for stage in range(n_stages)]


def equal_ranges(count: int) -> Partitioner:
    """Return a partitioner that splits the address space into ``count`` equal ranges."""
    return lambda addresses: (addresses >> 32) * np.uint64(count) >> 32


def encode_packets(
    source: int, entries: Entries, partitioner: Partitioner, tally: int = 0
) -> pa.Table:
    """Encode entries, sorted by address, as one packet per target. The ``tally`` column sums to the given value."""
    targets = partitioner(entries.addresses)
    run_starts = np.flatnonzero(is_run_start(targets))
    slices = [slice(*bounds) for bounds in pairwise([*run_starts, len(targets)])]
    deltas = np.diff(entries.addresses, prepend=np.uint64(0))
    deltas[run_starts] = 0
    arrays = [
        [compress(values[part]) for values in (deltas, *entries.values)]
        for part in slices
    ]
    origins = [
        None if entries.origins is None else compress(entries.origins[part])
        for part in slices
    ]
    return pa.table(
        {
            "source": np.full(len(slices), source),
            "target": targets[run_starts].view(np.int64),
            "first": entries.addresses[run_starts].view(np.int64),
            "entries": np.diff(run_starts, append=len(targets)),
            "arrays": pa.array(arrays, pa.list_(pa.list_(pa.binary()))),
            "widths": pa.array(
                [list(map(_width, entries.values))] * len(slices), pa.list_(pa.int32())
            ),
            "origins": pa.array(origins, pa.list_(pa.binary())),
            "tally": tally * (run_starts == 0),
        }
    )


def decode_packets(packets: pa.Table) -> Entries:
    """Decode one or more packets and concatenate their entries in row order."""
    chunks = []
    for row in packets.to_pylist():
        deltas, *values = map(
            expand, row["arrays"], repeat(row["entries"]), [0, *row["widths"]]
        )
        deltas[0] = row["first"]
        origins = (
            expand(row["origins"], len(deltas))
            if row["origins"]
            else np.full(len(deltas), row["source"])
        )
        chunks.append([np.cumsum(deltas.view(np.uint64)), origins, *values])
    columns = list(zip(*chunks))
    chunks.clear()
    # Release each column's chunks as soon as they are concatenated, which nearly halves peak memory.
    addresses, origins, *values = (
        np.concatenate(columns.pop(0)) for _ in range(len(columns))
    )
    return Entries(addresses, values, origins)


def relayed(
    packets: DataFrame,
    n_sources: int,
    fan_out: int,
    partitioners: Sequence[Partitioner],
) -> DataFrame:
    """Route packets through one additional shuffle stage for each of the successively finer ``partitioners``.

    Each relay merges one address range from ``fan_out`` sources, so it holds about as many entries as a single source.
    """

    def make_relay(partitioner: Partitioner) -> Callable[[pa.Table], pa.Table]:
        def relay(group: pa.Table) -> pa.Table:
            entries = decode_packets(group)
            tally = group["tally"].to_numpy().sum()
            return encode_packets(
                group["relay"][0].as_py(),
                entries.sorted_by(entries.addresses),
                partitioner,
                tally,
            )

        return relay

    n_relays = n_sources
    for partitioner in partitioners:
        n_relays = math.ceil(max(n_relays, 1) / fan_out)
        assigned = packets.withColumn("relay", F.pmod(F.xxhash64("source"), n_relays))
        relay_groups = repartition_and_group(
            assigned, max(n_sources, fan_out), "relay", "target"
        )
        packets = relay_groups.applyInArrow(make_relay(partitioner), PACKET_SCHEMA)
    return packets
