"""Finds licence texts and licence notices by the digest of their canonical form.

Two texts get the same digest when they differ only in case, punctuation,
spacing, copyright lines or equivalent spellings. A text is looked up whole;
so is each of its lines, since most documents carry a licence as a notice line.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read

#: Spellings that count as the same word in a licence text, as published matching rules have it.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "customisation": "customization",
    "favour": "favor",
    "fulfil": "fulfill",
    "initialise": "initialize",
    "licence": "license",
    "licenced": "licensed",
    "modelling": "modeling",
    "organisation": "organization",
    "programme": "program",
    "realise": "realize",
    "recognised": "recognized",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

#: Titles that stand over a licence text or are left out.
TITLES = {
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
}


def license_texts() -> list[tuple[str, str]]:
    """The whole licence texts that come with this module, each with and without its titles and appendix."""
    found = []
    for file in sorted(resources.files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text()
        forms = {text, re.split(r"\n\s*APPENDIX:", text)[0]}
        found += [(name, f"{title}{form}") for form in sorted(forms) for title in ["", *(f"{t}\n\n" for t in TITLES.get(name, []))]]
    return found


#: Known licence notices: (licence identifier, text).
KNOWN_NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under CC BY 4.0."),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
]


#: Copyright lines at the start of a text or paragraph, where no wrapping of the licence's own sentences puts them.
COPYRIGHT_LINES = (
    r"(?i)(\A|\n[^\p{L}\p{N}\n]*\n)"
    r"(?:[^\p{L}\p{N}\n(©]*(?:copyright\b|\(c\)\s*\d|©|all rights reserved)[^\n]*(?:\n|\z))+"
)


def plain_words(text: Column) -> Column:
    """The text without copyright lines, in lower case, as words joined by single blanks."""
    kept = F.regexp_replace(text, COPYRIGHT_LINES, "$1\n")
    return F.trim(F.lower(F.regexp_replace(kept, r"[^\p{L}\p{N}]+", " ")))


def spelled_alike(words: Column) -> Column:
    """Plain words with each variant spelling replaced."""
    same = F.create_map(*[F.lit(x) for pair in EQUIVALENT_WORDS.items() for x in pair])
    return F.array_join(F.transform(F.split(words, " "), lambda w: F.coalesce(same[w], w)), " ")


def known_digests(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    """One row for each distinct digest of the known texts: digest, license and the text's first word."""
    known = spark.createDataFrame(texts, "license string, text string")
    words = known.select("license", spelled_alike(plain_words(F.col("text"))).alias("words")).where("words != ''")
    first = F.substring_index("words", " ", 1).alias("first")
    return words.groupBy(F.sha2("words", 256).alias("digest"), first).agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, known: DataFrame, max_broadcast_texts: int = 1_000_000) -> DataFrame:
    """Every licence found in ``docs`` (``doc_id``, ``text``): doc_id, license, whole_text, n_places.

    ``known`` comes from ``known_digests``, for any list of texts; it is
    broadcast if it has at most ``max_broadcast_texts`` rows. ``whole_text`` tells that the document as a whole is that
    licence, and ``n_places`` counts the lines (or whole texts) that match.
    Documents without a match, without text or of blanks only give no row;
    repeated rows of one ``doc_id`` count together. Other columns are ignored.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, r"\R"), lambda x: F.length(x) > 0)
    whole = F.array(F.struct(F.lit(True).alias("whole"), text.alias("unit")))
    parts = F.transform(lines, lambda x: F.struct(F.lit(False).alias("whole"), x.alias("unit")))
    units = F.explode(F.when(F.size(lines) > 1, F.concat(whole, parts)).otherwise(whole))
    words = (
        docs.where(text.isNotNull())
        .select("doc_id", units.alias("u"))
        .select("doc_id", "u.whole", plain_words(F.col("u.unit")).alias("words"))
    )
    if known.limit(max_broadcast_texts + 1).count() <= max_broadcast_texts:
        # Only texts that begin like a known one need their spelling and digest.
        begins = [r["first"] for r in known.select("first").distinct().collect()]
        words = words.where(spelled_alike(F.substring_index("words", " ", 1)).isin(begins))
        known = F.broadcast(known)
    hits = words.withColumn("digest", F.sha2(spelled_alike(F.col("words")), 256)).join(known, "digest")
    return hits.groupBy("doc_id", "license").agg(F.max("whole").alias("whole_text"), F.count("*").alias("n_places"))


def run_license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Licences of all documents."""
    return scan_licenses(read(spark, tables, "documents"), known_digests(spark, license_texts() + KNOWN_NOTICES))
