"""Build a prefix trie of conversations to find shared prefixes and the tokens saved by encoding them only once.

Each conversation is encoded as a *path* with one fixed-width symbol per turn, and the paths are sorted globally.
Adjacent paths are connected by an edge whose depth is their longest common prefix (LCP) length in turns. Union-find
processes the edges by descending depth: each union is a branching node and finalizes all nodes below it on one side.

A task cannot finalize the nodes on its first and last paths, because adjacent partitions may share them. It therefore
contracts its forest to those two boundary paths, with partial aggregates for their subtrees. Boundary paths are sorted
and merged the same way, thousands per task, until few enough remain for a single task to finalize the root. A node's
members are never collected, so a prefix or whole conversation shared by most of the data adds no extra cost.
"""

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartlens.core.frames import union_all
from chartlens.core.scratch import frees_scratch, materialize
from chartlens.core.skew import skew_join
from chartlens.llm.words import batch_by_size

# A symbol is 12 bytes of the turn's SHA-256 plus 4 bytes for its size. A node ID is 16 bytes of its path's SHA-256.
_DIGEST_BYTES = 12
_SYMBOL_BYTES = 16
_NAME_BYTES = 16
_TURNS_AT_ONCE = 50_000
_COUNTS_TYPE = pa.list_(pa.list_(pa.int64()))
_OPEN_PATH_SCHEMA = pa.schema(
    {"path": pa.binary(), "conv_id": pa.int64(), "tallies": _COUNTS_TYPE}
)


class Trie(NamedTuple):
    """The trie's ``nodes`` and its ``endings``, which map each ``conv_id`` to the ``node`` of its last turn."""

    nodes: DataFrame
    endings: DataFrame


class _Tally(NamedTuple):
    """Partial aggregates over a node's members and finalized children."""

    conv_id: int
    n_convs: int
    n_ends: int
    n_children: int
    n_leaves: int
    saved_tokens: int

    def plus(self, other: "_Tally") -> "_Tally":
        return _Tally(
            min(self.conv_id, other.conv_id), *map(sum, zip(self[1:], other[1:]))
        )


_NODE_SCHEMA = pa.schema(
    {
        "node": pa.binary(),
        "parent": pa.binary(),
        **dict.fromkeys(["depth", *_Tally._fields], pa.int64()),
    }
)
_RESULT_SCHEMA = pa.unify_schemas(
    [
        _NODE_SCHEMA,
        pa.schema({"parent_conv_id": pa.int64(), "is_seam": pa.bool_()}),
        _OPEN_PATH_SCHEMA,
    ]
)


class _Branch(NamedTuple):
    """An open path (its nodes are not yet finalized), with partial aggregates for some nodes keyed by depth."""

    path: bytes
    conv_id: int
    tallies: dict[int, _Tally]

    @classmethod
    def of(
        cls, path: bytes, conv_id: int, tallies: list[list[int]] | None = None
    ) -> "_Branch":
        """Create a branch from a contracted path, or from a single conversation if ``tallies`` is None."""
        if tallies is None:
            return cls(
                path,
                conv_id,
                {len(path) // _SYMBOL_BYTES: _Tally(conv_id, 1, 1, 0, 0, 0)},
            )
        return cls(path, conv_id, {depth: _Tally(*tally) for depth, *tally in tallies})

    def symbols(self) -> Iterator[bytes]:
        return (
            self.path[start : start + _SYMBOL_BYTES]
            for start in range(0, len(self.path), _SYMBOL_BYTES)
        )

    def turns_shared_with(self, other: "_Branch") -> int:
        mismatches = (
            depth
            for depth, (left, right) in enumerate(zip(self.symbols(), other.symbols()))
            if left != right
        )
        return next(mismatches, min(len(self.path), len(other.path)) // _SYMBOL_BYTES)

    def add(self, depth: int, tally: _Tally) -> None:
        self.tallies[depth] = (
            self.tallies[depth].plus(tally) if depth in self.tallies else tally
        )

    def finish_below(self, depth: int) -> list[tuple]:
        """Finalize nodes deeper than ``depth`` bottom-up, rolling totals up to each parent, and return their rows."""
        digest, nodes = hashlib.sha256(), []
        node_ids = [digest.digest()[:_NAME_BYTES]]
        sizes = [0]
        for symbol in self.symbols():
            digest.update(symbol)
            node_ids.append(digest.digest()[:_NAME_BYTES])
            sizes.append(int.from_bytes(symbol[_DIGEST_BYTES:]))
        for level in range(len(node_ids) - 1, depth, -1):
            conv_id, n_convs, n_ends, n_children, n_leaves, saved_tokens = (
                self.tallies.pop(level)
            )
            n_leaves = max(n_leaves, 1)
            saved_tokens = saved_tokens + (n_convs - 1) * sizes[level]
            parent = node_ids[level - 1] if level else None
            nodes.append(
                (
                    node_ids[level],
                    parent,
                    level,
                    conv_id,
                    n_convs,
                    n_ends,
                    n_children,
                    n_leaves,
                    saved_tokens,
                )
            )
            self.add(level - 1, _Tally(conv_id, n_convs, 0, 1, n_leaves, saved_tokens))
        return nodes

    def absorb(self, other: "_Branch", depth: int) -> list[tuple]:
        """Merge in a branch that diverges from this one after ``depth`` turns, and return the finalized nodes."""
        nodes = other.finish_below(depth)
        for level, tally in other.tallies.items():
            self.add(level, tally)
        return nodes


def _contract_paths(branches: list[_Branch]) -> tuple[list[tuple], list[_Branch]]:
    """Merge sorted paths. Return the finalized nodes and the first and last paths, which remain open."""
    parents = list(range(len(branches)))
    last = len(branches) - 1
    nodes = []

    def find(index: int) -> int:
        while parents[index] != index:
            parents[index] = parents[parents[index]]
            index = parents[index]
        return index

    lcp_lengths = [prev.turns_shared_with(curr) for prev, curr in pairwise(branches)]
    for edge in sorted(range(last), key=lcp_lengths.__getitem__, reverse=True):
        left, right = find(edge), find(edge + 1)
        if (left, right) != (0, last):
            root, child = (right, left) if right == last else (left, right)
            parents[child] = root
            nodes += branches[root].absorb(branches[child], lcp_lengths[edge])
    return nodes, [branches[index] for index in sorted({0, last})]


def _to_result_batch(columns: dict[str, list]) -> pa.RecordBatch:
    n_rows = len(columns["conv_id"])
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in _RESULT_SCHEMA
        ],
        _RESULT_SCHEMA,
    )


def _nodes_to_batch(nodes: list[tuple]) -> pa.RecordBatch:
    """Convert finalized nodes to a batch. ``is_seam`` flags nodes whose children in earlier batches lack ``parent_conv_id``."""
    columns = {
        name: [node[index] for node in nodes]
        for index, name in enumerate(_NODE_SCHEMA.names)
    }
    conv_id_by_node = dict(zip(columns["node"], columns["conv_id"]))
    child_counts = Counter(columns["parent"])
    is_seam = [
        child_counts[node_id] < n_children
        for node_id, n_children in zip(columns["node"], columns["n_children"])
    ]
    return _to_result_batch(
        {
            **columns,
            "parent_conv_id": list(map(conv_id_by_node.get, columns["parent"])),
            "is_seam": is_seam,
        }
    )


def _contract_partition(
    is_all: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's finalized nodes, then its open paths unless it holds all remaining paths (``is_all``)."""
    branches = (
        _Branch.of(*row)
        for batch in batches
        for row in zip(*batch.to_pydict().values())
    )
    open_branches = []
    for chunk in batch_by_size(
        branches, lambda branch: len(branch.path) // _SYMBOL_BYTES + 1, _TURNS_AT_ONCE
    ):
        nodes, open_branches = _contract_paths(open_branches + chunk)
        yield _nodes_to_batch(nodes)
    if is_all and open_branches:
        first, *others = open_branches
        nodes = [
            node
            for other in others
            for node in first.absorb(other, first.turns_shared_with(other))
        ]
        yield _nodes_to_batch(nodes + first.finish_below(-1))
    elif open_branches:
        paths, conv_ids, tallies = zip(*open_branches)
        serialized_tallies = [
            [[depth, *tally] for depth, tally in by_depth.items()]
            for by_depth in tallies
        ]
        yield _to_result_batch(
            {
                "path": list(paths),
                "conv_id": list(conv_ids),
                "tallies": serialized_tallies,
            }
        )


def _turn_content_columns() -> tuple[Column, Column, Column]:
    """Return column expressions for a turn's role, its text and their hex digest."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)
    return role, text, F.substring(digest, 1, 2 * _DIGEST_BYTES)


def _build_paths(
    turns: DataFrame, size: Column | None, conv_ids: DataFrame | None
) -> DataFrame:
    """Build each conversation's ``path``. Texts are replaced by their symbols before the shuffle."""
    _, text, digest = _turn_content_columns()
    size = (
        F.octet_length(text) if size is None else F.greatest(size.cast("int"), F.lit(0))
    )
    symbol = F.concat(digest, F.lpad(F.hex(size), 8, "0"))
    steps = turns.select(
        "conv_id", F.struct("turn", symbol.alias("symbol")).alias("step")
    )
    valid_steps = (
        steps if conv_ids is None else union_all([steps, conv_ids.select("conv_id")])
    ).dropna(subset="conv_id")
    path = F.unhex(F.array_join(F.sort_array(F.collect_list("step"))["symbol"], ""))
    return valid_steps.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        path.alias("path")
    )


@frees_scratch
def build_trie(
    turns: DataFrame,
    size: Column | None = None,
    conv_ids: DataFrame | None = None,
    paths_per_merge: int = 4096,
) -> Trie:
    """Build a prefix trie from rows with an integer ``conv_id``, a ``turn`` sort key, ``role`` and ``text``.

    Each distinct prefix of turns is a node, and the empty prefix is the root. A node's *members* are the conversations
    that start with its prefix. ``size`` is a turn's token count and defaults to its text's length in UTF-8 bytes.
    ``conv_ids`` may list conversations with no turns. ``paths_per_merge`` bounds the work per task and does not affect
    the result.

    Each node has an ID derived only from its turns (``node``), a ``depth``, its minimum member ID (``conv_id``), a
    ``parent`` and ``parent_conv_id`` (null for the root), and counts of its members (``n_convs``), of members that end
    at it (``n_ends``) and of its children. ``n_leaves`` counts the leaves in its subtree, itself included, and
    ``saved_tokens`` sums ``(n_convs - 1) * size`` over the nodes in that subtree.

    A null role or text is treated as empty. Null turn numbers sort first, and ties are broken by a content hash.
    Duplicate rows count as separate turns. Rows with a null ID are dropped, and if there are no conversations there is
    no root. Texts may be any length, but each conversation must fit in a task's memory at 16 bytes per turn.
    """
    if paths_per_merge < 4:
        raise ValueError("paths_per_merge must be at least 4")
    paths = materialize(_build_paths(turns, size, conv_ids))
    sort_keys = ["path", "conv_id"]
    result_schema = from_arrow_schema(_RESULT_SCHEMA)
    round_results = []
    branches = paths.select(sort_keys).repartitionByRange(*sort_keys)
    n_partitions = None
    while True:
        contract = partial(_contract_partition, n_partitions == 1)
        round_results.append(
            materialize(
                branches.sortWithinPartitions(sort_keys).mapInArrow(
                    contract, result_schema
                )
            )
        )
        if n_partitions == 1:
            break
        open_paths = (
            round_results[-1].where("path IS NOT NULL").select(_OPEN_PATH_SCHEMA.names)
        )
        n_partitions = max(math.ceil(open_paths.count() / paths_per_merge), 1)
        branches = (
            open_paths.repartitionByRange(n_partitions, *sort_keys)
            if n_partitions > 1
            else open_paths.repartition(1)
        )

    nodes = union_all(round_results).where("node IS NOT NULL").drop("path", "tallies")
    parent_lookup = nodes.where("is_seam").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    backfilled = skew_join(
        nodes.where("parent_conv_id IS NULL").drop("parent_conv_id"),
        parent_lookup,
        "parent",
        "left",
    )
    node_id = F.unhex(F.substring(F.sha2("path", 256), 1, 2 * _NAME_BYTES))
    return Trie(
        nodes.where("parent_conv_id IS NOT NULL")
        .unionByName(backfilled)
        .drop("is_seam"),
        paths.select("conv_id", node_id.alias("node")),
    )


def attach_turn_content(trie: Trie, turns: DataFrame) -> Trie:
    """Add the ``role`` and ``text`` of each node's last turn, taken from the ``turns`` the trie was built from.

    The result holds the full conversations with each shared prefix stored once: following ``parent`` from an ending
    reconstructs a conversation in reverse. Both columns are null only for the root. Each node joins on its minimum
    member ID, so it matches one row no matter how many conversations share it.
    """
    role, text, digest = _turn_content_columns()
    content = turns.select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text")
    )
    depth = (
        F.row_number()
        .over(Window.partitionBy("conv_id").orderBy("turn", digest))
        .cast("long")
    )
    content_with_depth = (
        content.dropna(subset="conv_id").withColumn("depth", depth).drop("turn")
    )
    return trie._replace(
        nodes=trie.nodes.join(
            content_with_depth.hint("merge"), ["conv_id", "depth"], "left"
        )
    )


def _hash_ending_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist())
        )
        for node, members in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(b"%d" % next(members)[1])
            for _, conv_id in members:
                digest.update(b",%d" % conv_id)
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    digests = iter_digests()
    while chunk := list(islice(digests, _TURNS_AT_ONCE)):
        yield pa.RecordBatch.from_pylist(chunk)


def add_ending_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the SHA-256 of the ascending, comma-separated IDs that end at each node.

    SHA-256 does not support partial aggregation, so each node's IDs are streamed through one task without buffering.
    """
    sorted_endings = trie.endings.repartition("node").sortWithinPartitions(
        "node", "conv_id"
    )
    digests = sorted_endings.mapInArrow(
        _hash_ending_ids, "node binary, ends_sha256 string"
    )
    non_terminal_nodes = trie.nodes.where("n_ends = 0").withColumn(
        "ends_sha256", F.sha2(F.lit(""), 256)
    )
    return non_terminal_nodes.unionByName(
        trie.nodes.where("n_ends > 0").join(digests.hint("merge"), "node")
    )
