"""The distributed trie build matches a brute-force dictionary of all prefixes. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from chartlens.llm import prefix_trie
from chartlens.llm.prefix_trie import build_trie, attach_turn_content
from chartlens.llm.queries import build_trie_report
from tests.llm.brute_force import build_trie_nodes
from tests.support import assert_same_rows, make_df

_TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
_CONFLICTING_COLUMNS = ["path", "node", "step", "depth", "tallies", "symbol", "_tag"]


def make_turns_df(spark, rows):
    return (
        make_df(spark, _TURN_SCHEMA, rows)
        .repartition(3)
        .withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, F.lit("clash")))
    )


def make_branching_chats():
    """Generate chats from a few distinct turns: a third are identical, some are empty and two are very long."""
    rng = random.Random(1)
    turns = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", ""),
        ("", "é😀"),
        ("use", "rhi"),
        ("user", "x" * 5000),
    ]
    chats = [
        rng.choices(turns, [8, 4, 2, 1, 1, 1], k=rng.randrange(7)) for _ in range(200)
    ]
    chats += [turns[:3]] * 100 + [turns[:2] * 150, turns[:2] * 100 + turns[2:]]
    return dict(zip(rng.sample(range(-1000, 1000), len(chats)), chats))


@pytest.mark.parametrize(
    "paths_per_merge", [4096, 4], ids=["merged at once", "merged in rounds"]
)
def test_trie_matches_brute_force(
    spark, many_tasks, settings, monkeypatch, paths_per_merge
):
    settings({"spark.sql.shuffle.partitions": 11})
    monkeypatch.setattr(prefix_trie, "_TURNS_AT_ONCE", 40)
    chats = make_branching_chats()
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    conv_ids = make_df(spark, "conv_id bigint", [(conv_id,) for conv_id in chats])
    trie = build_trie(
        make_turns_df(spark, rows), conv_ids=conv_ids, paths_per_merge=paths_per_merge
    )
    assert_same_rows(build_trie_report(trie).collect(), build_trie_nodes(chats))


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, None, None),
        (1, 0, "user", "a"),
        (2, 5, "", ""),
        (2, 6, "user", "a"),
        (2, 6, "user", "a"),
    ]
    rows += [(None, 0, "user", "lost")]
    chats = {1: [("", ""), ("user", "a")], 2: [("", ""), ("user", "a"), ("user", "a")]}
    assert_same_rows(
        build_trie_report(build_trie(make_turns_df(spark, rows))).collect(),
        build_trie_nodes(chats),
    )
    tied = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    assert [
        row.n_convs for row in build_trie(make_turns_df(spark, tied)).nodes.collect()
    ] == [2, 2, 2]


def test_terminal_nodes_link_to_root_and_size_accepts_token_counts(spark):
    rows = [
        (1, 0, "user", "one two three"),
        (1, 1, "assistant", "yes"),
        (2, 0, "user", "one two three"),
    ]
    trie = build_trie(make_turns_df(spark, rows), size=F.size(F.split("text", " ")))
    nodes = {bytes(row.node): row for row in trie.nodes.collect()}
    terminals = {row.conv_id: nodes[bytes(row.node)] for row in trie.endings.collect()}
    assert terminals[1].parent == terminals[2].node and (
        terminals[2].depth,
        terminals[2].n_ends,
    ) == (1, 1)
    assert (
        nodes[bytes(terminals[2].parent)].parent is None
        and nodes[bytes(terminals[2].parent)].saved_tokens == 3
    )


def reconstruct_conversations(trie):
    """Return each conversation's turns along the path from the root to its terminal node."""
    nodes = {bytes(row.node): row for row in trie.nodes.collect()}

    def get_path_turns(node):
        return (
            [*get_path_turns(nodes[bytes(node.parent)]), (node.role, node.text)]
            if node.depth
            else []
        )

    return {
        row.conv_id: get_path_turns(nodes[bytes(row.node)])
        for row in trie.endings.collect()
    }


def test_trie_with_content_round_trips_conversations_and_deduplicates_prefixes(
    spark, many_tasks
):
    chats = make_branching_chats()
    turns = make_turns_df(
        spark,
        [
            (conv_id, i, *turn)
            for conv_id, chat in chats.items()
            for i, turn in enumerate(chat)
        ],
    )
    conv_ids = make_df(spark, "conv_id bigint", [(conv_id,) for conv_id in chats])
    trie = attach_turn_content(build_trie(turns, conv_ids=conv_ids), turns)
    assert reconstruct_conversations(trie) == chats
    assert trie.nodes.count() == len(
        {
            tuple(chat[:depth])
            for chat in chats.values()
            for depth in range(len(chat) + 1)
        }
    )


def test_attaches_matching_content_for_tied_null_and_duplicate_turns(spark):
    tied = [(0, "user", "x" * size) for size in range(1, 7)]
    turns = make_turns_df(
        spark,
        [
            (conv_id, *turn)
            for conv_id in (1, 2, None)
            for turn in [*tied, tied[0], (None,) * 3]
        ],
    )
    root, *nodes = (
        attach_turn_content(build_trie(turns), turns).nodes.orderBy("depth").collect()
    )
    assert (root.role, root.text, nodes[0].role, nodes[0].text, len(nodes)) == (
        None,
        None,
        "",
        "",
        8,
    )
    assert [node.saved_tokens for node in nodes] == [
        sum(len(node.text) for node in nodes[i:]) for i in range(8)
    ]


def test_empty_input_produces_no_nodes(spark):
    assert (
        attach_turn_content(
            build_trie(make_turns_df(spark, [])), make_turns_df(spark, [])
        ).nodes.collect()
        == []
    )
    assert build_trie_report(build_trie(make_turns_df(spark, []))).collect() == []
