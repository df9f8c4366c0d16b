"""Licences, languages, toxicity, templates, URLs, chats and mixing on built rows."""

from __future__ import annotations

import itertools
import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from segmint.llm.benchmarks import find_benchmark_items
from segmint.llm.chat import digest_chats, format_chats, read_chats
from segmint.llm.languages import fit_dictionaries, identify_languages
from segmint.llm.licenses import KNOWN_NOTICES, known_digests, license_texts, scan_licenses
from segmint.llm.mixing import mix_documents
from segmint.llm.toxicity import learn_toxicity, toxicity
from segmint.llm.urls import RULES, judge_urls, labelled_by_words


def rows(spark, data, schema="doc_id long, text string"):
    """The given rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame(data, schema).withColumns({c: F.lit("x") for c in ("score", "words", "digest", "key", "rate")})


def test_licenses(spark):
    known = known_digests(spark, license_texts() + KNOWN_NOTICES)
    british = dict(license_texts())["MIT"].replace("sublicense", "sublicence").upper().replace(",", " ,")
    data = [
        (1, "Copyright (c) 2020 A. Person\n\n" + british),
        (2, "Some text.\nReleased under the MIT licence!\nMore."),
        (3, "released under the mit license and more"),
        (4, None), (5, ""), (6, "..."),
        (7, "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0."),
    ]
    got = scan_licenses(rows(spark, data), known).collect()
    assert {tuple(r) for r in got} == {(1, "MIT", True, 1), (2, "MIT", False, 1), (7, "CC-BY-NC-4.0", False, 2)}
    assert scan_licenses(rows(spark, []), known).collect() == []
    assert sorted(map(tuple, scan_licenses(rows(spark, data), known, 1).collect())) == sorted(map(tuple, got))


def test_licenses_in_any_line_layout(spark):
    names = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0"]
    owners = ["", "Copyright (c) 2020, A. Person\nAll rights reserved.\n\n", "# (c) 2020 A. Person\n#\n"]
    data, expected = [], set()
    for name, owner, width in itertools.product(names, owners, (60, 72, 78, 118)):
        paragraphs = re.split(r"\n\s*\n", dict(license_texts())[name].strip())
        lines = [line for p in paragraphs for line in ["", *textwrap.wrap(" ".join(p.split()), width)]][1:]
        data.append((len(data), owner + "\n".join(lines)))
        expected.add((len(data) - 1, name, True))
    got = scan_licenses(rows(spark, data), known_digests(spark, license_texts()))
    assert {tuple(r)[:3] for r in got.collect()} == expected


SYLLABLES = {"aa": ["tha", "ing", "the", "wh"], "bb": ["ung", "sch", "ein", "pf"], "cc": ["eau", "ou", "que", "ment"]}


def invented(rng: random.Random, language: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


def test_languages_held_out(spark):
    rng = random.Random(3)
    names = list(SYLLABLES)
    data = [(i, invented(rng, names[i % 3], 80), names[i % 3]) for i in range(240)]
    docs = rows(spark, data, "doc_id long, text string, lang string")
    found = identify_languages(docs.where("doc_id >= 120"), fit_dictionaries(docs.where("doc_id < 120")))
    got = {r["doc_id"]: r for r in found.collect()}
    right = sum(got[i]["lang_pred"] == names[i % 3] for i in range(120, 240))
    assert right >= 118
    assert all(0 <= r["score"] <= 1 for r in got.values())
    odd = rows(spark, [(1, None), (2, ""), (3, "123 ..."), (3, "123 ..."), (4, invented(rng, "bb", 20_000))])
    found = identify_languages(odd, fit_dictionaries(docs)).select("doc_id", "lang_pred").collect()
    assert sorted(map(tuple, found)) == [(1, "und"), (2, "und"), (3, "und"), (3, "und"), (4, "bb")]
    assert [r["lang_pred"] for r in identify_languages(odd, {}).collect()] == ["und"] * 5


def test_toxicity_held_out(spark):
    # Made-up texts; the marked ones hold invented insults.
    rng = random.Random(4)
    data, labels = [], []
    for i in range(400):
        words = invented(rng, "aa", 60).split()
        if i % 4 == 0:
            for _ in range(3):
                words[rng.randrange(60)] = rng.choice(["zorgbrain", "blurkhead"])
        data.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs, known = rows(spark, data), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = learn_toxicity(docs, known.where("doc_id < 200"))
    got = dict(map(tuple, docs.where("doc_id >= 200").select("doc_id", toxicity(F.col("text"), model)).collect()))
    assert sum((s >= 0.3) == (i % 4 == 0) for i, s in got.items()) >= 198
    odd = rows(spark, [(1, None), (2, ""), (3, "zorgbrain " * 30_000)])
    scores = [r[0] for r in odd.orderBy("doc_id").select(toxicity(F.col("text"), model)).collect()]
    assert scores[0] == scores[1] < 0.3 and 0 <= scores[2] <= 1
    # A sample with as many toxic as other texts doesn't raise the scores of texts that say nothing.
    balanced = learn_toxicity(docs, known, rows_per_label=60)
    assert odd.where("doc_id = 2").select(toxicity(F.col("text"), balanced)).first()[0] < 0.3
    nothing = learn_toxicity(docs, known.where("false"))
    assert 0 <= odd.select(toxicity(F.col("text"), nothing)).first()[0] < 0.01


QUESTION = "Yesterday a man called Bob bought 12 red apples and gave Bob 5 kg of them to his friend in town."


def test_changed_questions_are_found(spark):
    data = [
        (1, "Before it. " + QUESTION + " After it."),
        (2, QUESTION.replace("Bob", "Eve").replace("12", "31").replace("5 kg", "7 lb")),
        (3, QUESTION.replace("gave Bob", "gave Eve")),
        (4, QUESTION[:40]), (5, None), (6, ""), (7, "word " * 3_000),
    ]
    benchmark = rows(spark, [(9, QUESTION), (9, QUESTION), (8, None), (7, "too short")], "item_id long, text string")
    for bound in (2_000_000, 1):
        got = find_benchmark_items(rows(spark, data), benchmark, max_broadcast_windows=bound).collect()
        assert {(r["doc_id"], r["item_id"], r["same_values"]) for r in got} == {(1, 9, True), (2, 9, False)}
    assert find_benchmark_items(rows(spark, []), benchmark).collect() == []


def test_changed_names_that_begin_sentences(spark):
    apples = (
        "Tom has 12 red apples. Tom gives 5 apples to Ann. Tom then buys 3 kg of pears on the market. "
        "How many apples does Tom have now? The market has many more apples. What does it cost how often?"
    )
    data = [
        (1, apples), (2, "Some text. " + apples.replace("Tom", "Eve")), (3, apples.replace("Tom", "Mary Ann").replace("12", "1 200")),
        (4, apples.replace("Tom gives", "Eve gives")), (5, "The man has old red boots. What gives more apples to them? How then buys he all of it now?"),
    ]
    got = find_benchmark_items(rows(spark, data), rows(spark, [(9, apples)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["same_values"]) for r in got} == {(1, True), (2, False), (3, False)}


def test_exact_copies_behind_lone_marks(spark):
    data = [(1, "Il demande : " + QUESTION), (2, "! ? Vraiment ?\n: " + QUESTION + " !"), (3, QUESTION.replace("gave Bob", "gave Eve"))]
    got = find_benchmark_items(rows(spark, data), rows(spark, [(9, QUESTION)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["same_values"]) for r in got} == {(1, True), (2, True)}


def test_values_with_another_number_of_words(spark):
    question = "on the way to the old market my neighbour Bob sold 1200 eggs to a baker from the next village"
    data = [
        (1, question.replace("Bob", "Mary Ann Lee")), (2, question.replace("1200", "3 400 500")),
        (3, question.replace("Bob", "Mary Ann").replace("1200", "7")), (4, question.replace("my neighbour Bob sold", "we bought")[:60]),
    ]
    got = find_benchmark_items(rows(spark, data), rows(spark, [(9, question)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["n_windows"], r["same_values"]) for r in got} == {(i, 13, False) for i in (1, 2, 3)}  # 20 words have 13 windows


def test_url_rules_and_trees(spark):
    urls = [
        ("https://WWW.Example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://m.example.com/en/1?x=1", "m.example.com", "/en/1", "example.com/en/", "block"),
        ("http://badexample.com/en/1", "badexample.com", "/en/1", "com/", "allow"),
        ("http://a.net/es/", "a.net", "/es/", "net/es/", "block"),
        ("http://a.net#/es/", "a.net", "", None, "allow"),
        ("http://x.com", "x.com", "", None, "allow"),
        ("no address", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://cheap-pills-1.org/a", "cheap-pills-1.org", "/a", None, "block"),
    ]
    pages = [(i, u[0]) for i, u in enumerate(urls)]
    more = [(100 + i, f"http://{'casino-' + 'x' * (i % 7) if i % 5 == 0 else 'thin' * (1 + i % 4)}{i}.org/{i}") for i in range(400)]
    table = rows(spark, pages + more, "page_id long, url string")
    labelled = labelled_by_words(table.where("page_id >= 100"), ["casino"])
    got = {r["page_id"]: tuple(r)[1:5] for r in judge_urls(table, RULES, labelled).collect()}
    assert [got[i] for i in range(len(urls))] == [u[1:] for u in urls]
    plain = judge_urls(table.where("page_id < 9"), RULES, labelled.where("false")).where("page_id = 8").first()
    assert (plain["verdict"], plain["score"]) == ("allow", 0.0)
    assert judge_urls(table.where("false"), RULES, labelled).collect() == []


def test_rates_of_all_suffixes_count(spark):
    # Made-up URLs that differ only in their folder; of 600 rare folders, every other one is always unwanted.
    urls = [(f"http://site.org/{1_000 + k}/{n}", 0) for k in range(1_001) for n in range(3)]
    urls += [(f"http://site.org/{5_000 + k}/{n}", k % 2) for k in range(600) for n in range(2)]
    labelled = spark.createDataFrame(urls, "url string, label int")
    pages = spark.createDataFrame([(1, "http://site.org/5127/0"), (2, "http://site.org/5172/0")], "page_id long, url string")
    for bound in ({}, {"max_broadcast_suffixes": 10}):
        got = judge_urls(pages, [], labelled, min_suffix_rows=2, **bound).collect()
        assert {r["page_id"]: r["verdict"] for r in got} == {1: "block", 2: "allow"}


def test_chats_round_trip(spark):
    # Made-up turns; several quote control strings of chat templates.
    turns = [
        (1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nhi"), (1, 1, "assistant", r"<\|im_sep|> </s>[INST] a <"),
        (1, 2, "assistant", "|b"), (1, 3, "us\ner%0A<|", None), (1, 4, None, r"\[\/INST]"), (1, 5, "assistant", ""),
        (2, 0, "assistant", "é漢😀"), (2, 0, "assistant", "é漢😀"), (None, None, "user", "x"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1))
    chats = format_chats(table)
    got = {r["conv_id"]: r for r in read_chats(chats).collect()}
    for conv in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in got[conv]["turns"]] == own
        assert got[conv]["learned"] == "".join(t for r, t in own if r == "assistant")
    assert got[1]["formatted"].count("<|im_start|>assistant") == 2
    assert {r["conv_id"]: r["n_turns"] for r in digest_chats(chats).collect()} == {1: 6, 2: 2, None: 1}
    assert format_chats(table.where("false")).collect() == []


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    names = ["aa", "aa", "aa", "bb", "cc"]
    data = [(i, invented(rng, names[i % 5], rng.randint(20, 200))) for i in range(300)] + [(900, None), (901, "")]
    docs = rows(spark, data)
    labels = spark.createDataFrame([(i, names[i % 5]) for i in range(150)], "doc_id long, domain string")
    mixed = mix_documents(docs, labels, {"aa": 0.2, "bb": 0.3, "cc": 0.5}).collect()
    total = sum(r["tokens"] for r in mixed)
    for name, share in (("aa", 0.2), ("bb", 0.3), ("cc", 0.5)):
        used = sum(r["tokens"] * r["rate"] for r in mixed if r["domain"] == name)
        assert used / total == pytest.approx(share, abs=0.03)
    assert len(mixed) == 302 and min(r["rate"] for r in mixed) >= 0
    assert mix_documents(docs.where("false"), labels, {"aa": 1.0, "bb": 0.0}).collect() == []
