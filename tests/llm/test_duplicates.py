"""Near duplicates, repeated strings and search against brute force on built rows."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from segmint.llm import jaccard
from segmint.llm.jaccard import Powers, linked_groups, link_near_duplicates, pairs_of_parts
from segmint.llm.repeats import LENGTH, remove_repeats, repeated_starts, suffix_order

SCHEMA = "doc_id long, text string, component_id string, key int"


def built_documents() -> list[tuple[int | None, str | None]]:
    """Made-up texts: originals, copies with small edits, shared passages, and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(400)]
    passage = rng.choices(words, k=70)
    docs: list[tuple[int | None, str | None]] = []
    for _ in range(40):
        text = rng.choices(words, k=rng.randint(30, 400))
        if rng.random() < 0.4:
            text[10:10] = passage
        docs.append((len(docs) * 3, " ".join(text)))
        for _ in range(rng.choice([0, 0, 1, 6])):
            edited = list(text)
            for _ in range(rng.choice([0, 1, 3, 8])):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            docs.append((len(docs) * 3, rng.choice([" ", "\n", " \t"]).join(edited)))
    odd = [None, "", "  \n ", "one", "ONE", "a b c d", "a  b c D", "é ü 漢字 " * 60, "x" * 350, "ab " * 5_000]
    docs += [(1_000 + i, text) for i, text in enumerate(odd)]
    return docs


def table(spark, docs):
    return spark.createDataFrame([(i, t, "other", 7) for i, t in docs], SCHEMA)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def groups(docs) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in docs}
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


@pytest.mark.parametrize("block_docs", [4_000, 3])
def test_near_duplicates_equal_brute_force(spark, block_docs):
    docs = built_documents()
    got = link_near_duplicates(table(spark, docs), block_docs=block_docs)
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == groups(docs)


def test_near_duplicates_of_odd_rows(spark):
    assert link_near_duplicates(table(spark, [])).collect() == []
    same = [(5, "a b c d e f"), (5, "a b c d e f"), (2, "A b  c d e f"), (None, "a b c d e f")]
    got = sorted(map(tuple, link_near_duplicates(table(spark, same)).select("doc_id", "component_id").collect()), key=str)
    assert [r for r in got if r[0] is not None] == [(2, 2), (5, 2), (5, 2)]
    assert len(got) == 4
    text = " ".join("abcdefghijklmnopqrstuvwxyz")
    several = [(1, text), (1, text + " 1"), (1, text[::-1]), (2, text), (3, text[::-1] + " 1")]
    assert link_near_duplicates(table(spark, several)).count() == 5


def test_texts_hashed_together_keep_their_own_shingles(monkeypatch):
    texts = [t or "" for _, t in built_documents()] + ["", "end", "start here", "x"]
    data, offsets = np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *(len(t.encode()) for t in texts)])
    alone = [next(jaccard.shingle_sets(d := np.frombuffer(t.encode(), np.uint8), np.array([0, len(d)]), Powers())) for t in texts]
    assert [len(s) for s in alone] == [len(shingles(t)) for t in texts]
    for stretch in (1, 5_000, 1 << 20):
        monkeypatch.setattr(jaccard, "STRETCH", stretch)
        calls = list(jaccard.word_hashes(data, offsets, Powers()))
        assert stretch == 1 or len(calls) < len(texts) / 2
        assert all(map(np.array_equal, jaccard.shingle_sets(data, offsets, Powers()), alone))


def test_links_reach_through_a_chain():
    sets = [np.arange(k, k + 100, dtype=np.uint64) for k in range(0, 60, 10)] + [np.arange(900, 1000, dtype=np.uint64)]
    ids = np.arange(10, 17)
    assert linked_groups(ids, sets, np.ones(7, bool)).tolist() == [10] * 6 + [16]


def test_links_to_documents_that_do_not_ask():
    sets = [np.arange(k, k + 100, dtype=np.uint64) for k in (10, 30, 20)]
    assert linked_groups(np.array([1, 3, 2]), sets, np.array([False, True, True])).tolist() == [1, 1, 1]


def test_large_blocks_meet_in_pairs_of_parts(spark):
    # 400 documents of 100 shingles; 300 share all of them with others, and 100 only 60.
    data = [(1, d, bytes(800), 100 if d < 300 else 60, d < 100) for d in range(400)]
    rows = spark.createDataFrame(data, "component long, doc_id long, shingles binary, shared long, near boolean")
    met: dict[tuple[int, int], set[int]] = {}
    for r in pairs_of_parts(rows, 50).collect():
        met.setdefault((r["one"], r["two"]), set()).add(r["doc_id"])
    assert max(map(len, met.values())) < 150
    together = {(a, b) for docs in met.values() for a in docs for b in docs}
    assert {(a, b) for a in range(100, 300) for b in range(300)} <= together
    assert not any(a >= 300 and b >= 300 for a, b in together)


def test_links_across_two_sides():
    rng = np.random.default_rng(2)
    sets = [np.arange(k, k + 100, dtype=np.uint64) for k in rng.integers(0, 900, 60)]
    ids, side = np.arange(60), np.arange(60) % 2 == 0
    got = linked_groups(ids, sets, np.ones(60, bool), side)
    for a in range(0, 60, 2):
        for b in range(1, 60, 2):
            both = len(np.intersect1d(sets[a], sets[b]))
            assert 100 * both < 80 * (200 - both) or got[a] == got[b]


def expected_left(docs) -> dict[int, tuple[int, int, int, bytes]]:
    seen, out = set(), {}
    for i, text in sorted(docs):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for p in range(len(data) - LENGTH + 1):
            part = data[p : p + LENGTH]
            if part in seen:
                covered[p : p + LENGTH] = b"\1" * LENGTH
            seen.add(part)
        runs = sum(1 for k, c in enumerate(covered) if c and (k == 0 or not covered[k - 1]))
        out[i] = (len(data), sum(covered), runs, bytes(b for b, c in zip(data, covered, strict=True) if not c))
    return out


@pytest.mark.parametrize("max_phrases", [1_000, 3, 1])
def test_repeats_equal_brute_force(spark, max_phrases):
    docs = built_documents()
    got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in remove_repeats(table(spark, docs), max_phrases).collect()}
    assert got == expected_left(docs)


def test_repeats_of_odd_rows(spark):
    assert remove_repeats(table(spark, [])).collect() == []
    text = "".join(map(str, range(200)))
    got = remove_repeats(table(spark, [(1, text), (1, text), (None, text), (2, text)])).collect()
    assert sorted((str(r[0]), r[2]) for r in got) == [("1", 0), ("1", 0), ("2", len(text)), ("None", 0)]


@pytest.mark.parametrize("letters", [1, 2, 4, 200])
def test_run_length_index(letters):
    rng = np.random.default_rng(letters)
    text = rng.integers(0, letters, 900).astype(np.uint8)
    text = np.r_[text, text[100:420], text[:250], rng.integers(0, letters, 50).astype(np.uint8), text[300:900]]
    order, rank = suffix_order(text)
    assert order.tolist() == sorted(range(len(text)), key=lambda p: text[p:].tobytes())
    assert (order[rank] == np.arange(len(text))).all()
    starts = np.flatnonzero(rng.random(len(text) - LENGTH + 1) < 0.7)
    parts = [text[p : p + LENGTH].tobytes() for p in starts]
    assert repeated_starts(text, starts).tolist() == [p in parts[:k] for k, p in enumerate(parts)]
