"""Finds benchmark questions in documents, also where their numbers, names or units were changed.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of template words are joined by hash. A match counts only if its slots
are consistent: wherever the question repeats a value, the document repeats
the value that stands for it.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.sinks import stage
from .corpus import read

UNITS = "mm|cm|m|km|in|ft|yd|mi|mg|g|kg|t|oz|lb|lbs|ml|cl|l|s|sec|min|h|hr|hrs|kmh|mph|kwh|w|kw|v|a|hz|usd|eur|gbp"

NAME, NUMBER, UNIT = "\u0001n", "\u0001d", "\u0001u"


#: A capitalised word from its start, and what may stand inside a word.
INSIDE = r"[\p{L}\p{N}'’-]"
CAPITALISED = rf"\p{{Lu}}{INSIDE}*"


def ordinary_openers(texts: DataFrame) -> list[str]:
    """Capitalised words of the benchmark that it also has in lower case, so that they are no names."""
    found = F.regexp_extract_all("text", F.lit(rf"(?<!{INSIDE})({INSIDE}+)"))
    words = texts.select(F.explode(found).alias("word")).distinct()
    plain = words.where("word = lower(word)")
    opening = words.where(F.col("word").rlike(rf"^{CAPITALISED}$")).withColumn("plain", F.lower("word"))
    return sorted(r["word"] for r in opening.join(plain.select(F.col("word").alias("plain")), "plain").select("word").collect())


def any_of(words: list[str]) -> str:
    """A pattern for any of the words, grouped by first letter so that few of them are tried."""
    groups = {first: "|".join(re.escape(w[1:]) for w in own) for first, own in groupby(sorted(words), key=lambda w: w[0])}
    return "|".join(f"{first}(?:{rest})" for first, rest in groups.items()) or r"(?!)"


def template(text: Column, openers: list[str]) -> Column:
    """The text in lower case without punctuation; names, numbers and units as placeholders followed by their values.

    A name is a capitalised word, unless it begins a sentence and is one of
    ``openers``. A unit is a unit's sign right after a number. Names with only
    blanks between them are one name, and such numbers one number, so a value
    may change its number of words. Values keep where marks or blanks stood
    between their parts.
    """
    name = rf"(?=\p{{Lu}})(?<!{INSIDE})(?:(?<=[\p{{L}}\p{{N}},;]\s)|(?!(?:{any_of(openers)})(?!{INSIDE}))){CAPITALISED}"
    named = F.regexp_replace(text, name, f"{NAME}$0")
    named = F.regexp_replace(named, rf"({NAME}|\G(?!^))({INSIDE}*)\s+{NAME}", "$1$2\u0002")
    parted = r"(\d)(?:[.,:]|\s+)(?=\d)"
    marked = F.when(text.rlike(parted), F.regexp_replace(named, parted, "$1\u0002")).otherwise(named)
    lowered = F.lower(F.translate(marked, ".,;:!?\"'()[]", ""))
    digits = F.regexp_replace(lowered, rf"(?=[$€£\d])(?<!\S)([$€£]?\d\S*?)(\s+)({UNITS})(?!\S)", rf"$1$2{UNIT}$3")
    digits = F.regexp_replace(digits, r"(?=[$€£\d])(?<!\S)[$€£]?\d\S*", f"{NUMBER}$0")
    return F.when(text.rlike(r"\d"), digits).otherwise(lowered)


def template_words(texts: DataFrame, key: str, openers: list[str]) -> DataFrame:
    """The template words of each text, and their hashes without values."""
    forms = texts.where(F.col("text").isNotNull()).select(key, template(F.col("text"), openers).alias("form"))
    words = forms.select(key, F.array_remove(F.split("form", r"\s+"), "").alias("words"))
    kinds = F.transform("words", lambda w: F.xxhash64(F.when(w.startswith("\u0001"), F.substring(w, 1, 2)).otherwise(w)))
    return words.select(key, "words", kinds.alias("kinds"))


def each_window(size: int, make: Callable[[Column], Column]) -> Column:
    """What ``make`` gives for the first place (from 1) of every window of ``size`` template words; null for shorter texts.

    To be exploded by an outer explode: a filter on the windows, which Spark
    adds to a plain one, would build the template twice.
    """
    made = F.transform(F.sequence(F.lit(1), F.size("kinds") - size + 1), make)
    return F.when(F.size("kinds") >= size, made)


def template_windows(words: DataFrame, key: str, size: int) -> DataFrame:
    """Every window of :func:`template_words`: the key, its place, its hash and the values of its placeholders."""
    values = F.transform("words", lambda w: F.when(w.startswith("\u0001"), F.substr(w, F.lit(3))))

    # The slots are cut here because columns beside an explode are computed anew for each of its rows.
    def window(i: Column) -> Column:
        slots = F.array_compact(F.slice("values", i, size))
        return F.struct((i - 1).alias("place"), F.xxhash64(F.slice("kinds", i, size)).alias("hash"), slots.alias("slots"))

    windows = words.select(key, "kinds", values.alias("values")).select(key, F.explode_outer(each_window(size, window)).alias("window"))
    return windows.where("window IS NOT NULL").select(key, "window.*")


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, size: int = 8, min_windows: int = 6, max_broadcast_windows: int = 2_000_000
) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, n_windows, n_slots, same_values.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. An item is found where ``min_windows`` windows in line with each
    other match (all windows of an item that has fewer) with consistent slots.
    ``same_values`` tells that no value was changed. Texts under ``size`` words
    or null and documents without id match nothing; a name or number of several words counts as one.
    Rows with one id count as one document or item, and other columns are
    ignored. The item windows are broadcast if they are at most
    ``max_broadcast_windows``, and shuffled otherwise.
    """
    benchmark = benchmark.select("item_id", "text").distinct()
    openers = ordinary_openers(benchmark)
    items = template_windows(template_words(benchmark, "item_id", openers), "item_id", size)
    items = items.withColumn("needed", F.count("*").over(Window.partitionBy("item_id"))).select(
        "hash",
        "item_id",
        F.col("place").alias("item_place"),
        F.col("slots").alias("item_slots"),
        F.least("needed", F.lit(min_windows)).alias("needed"),
    )
    small = items.limit(max_broadcast_windows + 1).count() <= max_broadcast_windows
    items = F.broadcast(items) if small else items
    # Most documents share no window with an item. The others are stored, and only they need the values of placeholders.
    hashes = each_window(size, lambda i: F.xxhash64(F.slice("kinds", i, size)))
    hashes = template_words(docs.select("doc_id", "text"), "doc_id", openers).select("doc_id", F.explode_outer(hashes).alias("hash"))
    near = stage(hashes.join(items, "hash", "left_semi").select("doc_id").distinct(), "documents-near-items")
    near = stage(docs.select("doc_id", "text").join(near, "doc_id", "left_semi"), "texts-near-items")
    windows = template_windows(template_words(near, "doc_id", openers), "doc_id", size)
    hits = windows.join(items, "hash").where(F.size("slots") == F.size("item_slots"))
    pairs = F.array_distinct(
        F.flatten(F.collect_set(F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc"))))
    )
    runs = hits.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.count_distinct("item_place").alias("n_windows"), F.min("needed").alias("needed"), pairs.alias("pairs")
    )
    consistent = F.size(F.array_distinct(F.transform("pairs", lambda p: p["item"]))) == F.size("pairs")
    return (
        runs.where((F.col("n_windows") >= F.col("needed")) & consistent)
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("n_windows").alias("n_windows"),
            F.max(F.size("pairs")).alias("n_slots"),
            F.max(F.forall("pairs", lambda p: p["item"] == p["doc"])).alias("same_values"),
        )
    )


def run_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items in all documents."""
    return find_benchmark_items(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
