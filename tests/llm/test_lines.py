"""Shared lines against a plain count over all documents, on built texts."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from segmint.llm.lines import drop_shared_lines


def table(spark, rows):
    """The given documents with further columns whose names the operator uses itself."""
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("key", "first", "cut", "documents")})


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line))


def expected(rows, min_documents):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None:
                holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [
            x for x in lines
            if doc is None or len(key(x)) < 10 or len(holders[key(x)]) < min_documents or min(holders[key(x)]) == doc
        ]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("min_documents", [2, 3])
def test_equals_plain_count(spark, min_documents):
    rng = random.Random(8)
    pool = [f"{'Line' * rng.randint(1, 4)} {i} {rng.choice(['É', 'x', '水' * 9])}" for i in range(40)]
    pool += ["Ééééééééé", "éÉÉÉÉÉÉÉÉÉ", "éééééééééé", "short", "", "   "]
    rows = [(i, "\n".join(rng.choice(["", " ", "\t"]) + rng.choice(pool) + rng.choice(["", "\r"]) for _ in range(rng.randint(1, 9)))) for i in range(150)]
    rows += [(i, f"Copyright notice of everyone\nonly document {i} says this") for i in range(150, 250)]
    rows += [(3, None), (4, ""), (5, "one text, twice\n"), (5, "one text, twice\n"), (None, "Copyright notice of everyone"), (None, None)]
    rows += [(999, "\n".join(["a long text's line"] * 50_000 + ["COPYRIGHT notice of everyone "]))]
    got = drop_shared_lines(table(spark, rows).repartition(5), min_documents).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, min_documents)


def test_empty_table(spark):
    assert drop_shared_lines(table(spark, [])).collect() == []
