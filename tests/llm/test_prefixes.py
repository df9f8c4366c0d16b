"""The trie of conversations against one built in memory, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from segmint.llm.prefixes import conversation_trie


def table(spark, rows):
    """The given turns with further columns whose names the operator uses itself."""
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    return turns.withColumns({c: F.lit("x") for c in ("key", "depth", "own", "leaf", "shared")})


def expected(chats: dict[int, tuple]) -> dict:
    members = defaultdict(list)
    for conv, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = Counter(turns[:-1] for turns in members if turns)
    leaves, saved = Counter(), Counter()
    for turns, convs in members.items():
        for depth in range(len(turns) + 1):
            leaves[turns[:depth]] += not children[turns]
            saved[turns[:depth]] += (len(convs) - 1) * len(turns[-1][1]) if turns else 0
    return {
        (convs[0], len(turns)): (
            members[turns[:-1]][0] if turns else None, len(convs), children[turns], leaves[turns], saved[turns],
            hashlib.sha256(",".join(str(c) for c in convs if len(chats[c]) == len(turns)).encode()).hexdigest(),
        )
        for turns, convs in members.items()
    }


# With the smallest sketch, cells are shared by chance, and more beginnings are grouped exactly.
@pytest.mark.parametrize("bits", [16, 22])
def test_equals_trie_in_memory(spark, bits):
    rng = random.Random(4)
    chats = {i: tuple((rng.choice("ua"), rng.choice(["hi", "ok é", ""])) for _ in range(rng.randint(0, 5))) for i in range(300)}
    chats |= {i: (("u", "hello"), ("a", f"{i}")) for i in range(300, 500)}  # many branch off at one turn
    chats |= {i: (("u", "hello"), ("a", "same"), ("u", "bye")) for i in range(500, 700)}
    chats |= {700: tuple(("u", str(i)) for i in range(120))}
    chats |= {i: tuple(("u", f"{i} {k}") for k in range(4)) for i in range(-9000, 0)}
    rows = [(c, k, *turn) for c, turns in chats.items() for k, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in chats] + [(None,)], "conv_id long")
    got = conversation_trie(table(spark, rows), ids, bits).collect()
    assert len(got) == len({r[:2] for r in got})
    assert {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in got} == expected(chats)


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 1, "u", "x"), (1, 1, "u", "x"), (2, 0, "", ""), (2, 5, "u", "x"), (None, 0, "u", "x")]
    first, x = ("", ""), ("u", "x")
    got = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in conversation_trie(table(spark, rows)).collect()}
    assert got == expected({1: (first, x, x), 2: (first, x)})
    assert conversation_trie(table(spark, [])).collect() == []
    alone = conversation_trie(table(spark, [(7, 0, "u", "x")])).collect()
    assert {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in alone} == expected({7: (x,)})
