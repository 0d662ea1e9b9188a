"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from kithlink.llm.prefix_trie import PrefixTrie, with_end_digests
from tests.llm.corpus import sort_rows, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_trie(conversations):
    """Return the expected trie nodes for a mapping of conversation ID to (role, text) turns."""
    members = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = {}
    for node in sorted(members, key=len, reverse=True):
        ids, child_rows = members[node], children[node]
        terminal_ids = ",".join(
            str(i) for i in ids if len(conversations[i]) == len(node)
        )
        saved_chars = (len(ids) - 1) * len(node[-1][1]) if node else 0
        rows[node] = (
            *(
                ids[0],
                len(node),
                members[node[:-1]][0] if node else None,
                len(ids),
                len(child_rows),
            ),
            *(
                sum(row[5] for row in child_rows) or 1,
                saved_chars + sum(row[6] for row in child_rows),
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )
        if node:
            children[node[:-1]].append(rows[node])
    return sort_rows(rows.values())


def described(trie):
    return sort_rows(
        with_end_digests(trie.nodes(), trie.ends()).drop("node", "content")
    )


def create_turns_df(session, conversations):
    rows = [
        (i, 3 * n, *turn)
        for i, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return session.createDataFrame(rows, TURNS_SCHEMA)


def test_small_trie_matches_hand_computed_nodes(spark):
    hello = ("user", "héllo")
    yes = ("assistant", "yes")
    no = ("assistant", "no")
    trie = PrefixTrie(
        create_turns_df(
            spark, {9: [hello, yes], 10: [hello, yes], 11: [hello, no], 8: [hello]}
        )
    )
    nodes = trie.nodes().join(trie.texts(), "content", "left").drop("node", "content")
    assert sort_rows(nodes) == sort_rows(
        [
            (8, 0, None, 4, 1, 2, 18, None, None),
            (8, 1, 8, 4, 2, 2, 18, *hello),
            (9, 2, 8, 2, 0, 1, 3, *yes),
            (11, 2, 8, 1, 0, 1, 0, *no),
        ]
    )


@pytest.mark.parametrize(
    "session, width", [("spark", 8), ("spark", 1), ("tight_spark", 3)]
)
def test_nodes_match_brute_force_with_long_conversations_and_skew(
    request, session, width
):
    rng = random.Random(5)
    turns = [("user", "a"), ("user", "b😀"), ("assistant", "a"), ("", "")]
    ids = iter(rng.sample(range(-5000, 5000), 1000))
    conversations = {
        next(ids): rng.choices(turns, k=rng.randint(1, 10)) for _ in range(300)
    }
    long_conversation = rng.choices(turns, k=350)
    conversations |= {
        next(ids): long_conversation[:n] + turns[: n % 3]
        for n in (7, 8, 9, 15, 16, 200, 350, 350)
    }
    conversations |= {next(ids): turns[:2] for _ in range(400)}
    trie = PrefixTrie(
        create_turns_df(request.getfixturevalue(session), conversations), width=width
    )
    assert described(trie) == brute_force_trie(conversations)


def test_handles_nulls_duplicates_long_texts_and_empty_conversations(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, 5, "", ""),
        (2, 6, "user", long_text),
    ]
    rows += [
        (3, 0, "", ""),
        (3, 1, "user", long_text + "y"),
        (None, 0, "user", "nobody's"),
    ]
    rows += [(4, 0, "ab", "c"), (4, 0, "ab", "c"), (5, 0, "a", "bc")]
    turns = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA)
    ).selectExpr("*", "1 as depth")
    conv_ids = spark.createDataFrame([(0,), (0,), (1,), (None,)], "conv_id int")
    shared_turns = [("", ""), ("user", long_text)]
    assert described(PrefixTrie(turns, conv_ids)) == brute_force_trie(
        {
            0: [],
            1: shared_turns,
            2: shared_turns,
            3: [("", ""), ("user", long_text + "y")],
        }
        | {4: [("ab", "c")] * 2, 5: [("a", "bc")]}
    )
    assert described(PrefixTrie(turns.limit(0))) == []


@pytest.mark.parametrize(
    "spellings", [["abcd"], ["abcd", "cdab", "abab", "ab", "abcdab", "ba"]]
)
def test_handles_single_conversation_and_identical_blocks_at_different_offsets(
    spark, spellings
):
    conversations = {
        i: [("user", text) for text in word] for i, word in enumerate(spellings)
    }
    assert described(
        PrefixTrie(create_turns_df(spark, conversations), width=2)
    ) == brute_force_trie(conversations)


def test_turn_order_ties_are_broken_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 7, "user", "b"),
        (2, 7, "user", "a"),
    ]
    terminal_nodes = PrefixTrie(spark.createDataFrame(rows, TURNS_SCHEMA)).ends()
    assert terminal_nodes.select("node").distinct().count() == 1
