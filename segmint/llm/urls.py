"""Judges URLs by rules on host and path, and by boosted trees over lexical features where no rule fits.

The trees learn from labelled URLs: their length, depth, share of digits,
entropy, parameters, hyphens, and how often URLs with the same suffix are
unwanted.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read

#: (verdict, host, path): fits the host and its subdomains where the path starts with the rule's.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

#: Words that mark the hosts of unwanted sites; URLs with them are the examples to learn from.
UNWANTED_WORDS = ["ads", "adult", "bets", "casino", "pills", "spam"]

FEATURES = ["length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "hyphens", "suffix_share", "suffix_blocked"]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty if the URL is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def matched_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of rule and verdict; else null."""
    fits = []
    for verdict, host, path in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r)):
        here = (F.col("host") == host) | F.col("host").endswith("." + host)
        hit = F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(here & F.col("path").startswith(path), hit))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def lexical_features(pages: DataFrame) -> DataFrame:
    """Adds the features that need only the URL, and its suffix: the host's last label and the first folder."""
    url = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    share = F.transform(
        F.array_distinct(F.split(url, "")), lambda c: F.when(c != "", (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size)
    )
    return pages.select(
        "*",
        F.length(url).alias("length"),
        F.length("host").alias("host_length"),
        F.size(F.split("path", "/")).alias("depth"),
        (F.length(F.regexp_replace(url, r"\D", "")) / size).alias("digit_ratio"),
        F.aggregate(share, F.lit(0.0), lambda a, p: a - F.coalesce(p * F.log2(p), F.lit(0.0))).alias("entropy"),
        F.when(url.contains("?"), F.size(F.split(F.substring_index(url, "?", -1), "&"))).otherwise(0).alias("parameters"),
        (F.length(url) - F.length(F.replace(url, F.lit("-"), F.lit("")))).alias("hyphens"),
        F.concat_ws("/", F.substring_index("host", ".", -1), F.get(F.split("path", "/"), F.lit(1))).alias("suffix"),
    )


def with_features(urls: DataFrame) -> DataFrame:
    """Adds host, path and lexical features to rows that have ``url``."""
    host, path = host_and_path(F.col("url"))
    return lexical_features(urls.select("*", host.alias("host"), path.alias("path")))


def join_suffixes(rows: DataFrame, suffixes: DataFrame, frequent: float = 0.001) -> DataFrame:
    """Adds the rates of any number of suffixes to the rows.

    Those with at least the share ``frequent`` are few and are broadcast. Their
    rows are spread by URL in the second join, where they match nothing.
    """
    rates = ["suffix_share", "suffix_blocked"]
    common = suffixes.where(F.col("suffix_share") >= frequent).withColumnsRenamed({c: f"common_{c}" for c in rates})
    others = suffixes.where(F.col("suffix_share") < frequent).withColumnRenamed("suffix", "other_suffix")
    spread = F.concat(F.lit("\u0000"), F.xxhash64("url").cast("string"))
    rows = rows.join(F.broadcast(common), "suffix", "left")
    rows = rows.withColumn("join_key", F.when(F.col("common_suffix_share").isNull(), F.col("suffix")).otherwise(spread))
    joined = rows.join(others, F.col("join_key") == F.col("other_suffix"), "left")
    joined = joined.withColumns({c: F.coalesce(f"common_{c}", c) for c in rates})
    return joined.drop("join_key", "other_suffix", *(f"common_{c}" for c in rates))


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str, str]], labelled: DataFrame, rows_per_label: int = 10_000,
    trees: int = 12, min_suffix_rows: int = 50, max_broadcast_suffixes: int = 100_000,
) -> DataFrame:
    """Verdict on each URL of ``pages`` (``page_id``, ``url``): page_id, host, path, rule, verdict, score.

    ``rule`` is null where no rule fits; then ``verdict`` is that of the trees,
    and ``score`` their probability that the URL is unwanted (null elsewhere).
    They are fitted on about ``rows_per_label`` rows each of ``labelled``
    (``url``, ``label`` 1 for unwanted, else 0), chosen by a hash. If one of
    the labels is missing, URLs without a rule are allowed with score 0.
    The rates of suffixes are broadcast if they are at most
    ``max_broadcast_suffixes``; else only those of frequent ones are.
    Repeated rows each get their verdict; other columns are ignored.
    """
    pages = with_features(pages.select("page_id", "url")).withColumn("hit", matched_rule(rules))
    labelled = with_features(labelled.select("url", F.col("label").cast("double").alias("label")))
    counts = {r["label"]: r["count"] for r in labelled.where("label in (0, 1)").groupBy("label").count().collect()}
    ruled = F.col("hit").isNotNull()
    shown = ["page_id", "host", "path", F.col("hit.rule").alias("rule")]
    if len(counts) < 2:
        verdict = F.coalesce("hit.verdict", F.lit("allow")).alias("verdict")
        return pages.select(*shown, verdict, F.when(~ruled, F.lit(0.0)).alias("score"))
    total, unwanted = sum(counts.values()), counts[1.0] / sum(counts.values())
    suffixes = (
        labelled.groupBy("suffix")
        .agg(F.count("*").alias("n"), F.sum("label").alias("blocked"))
        .where(F.col("n") >= min_suffix_rows)  # the label of a few rows would give itself away
        .select(
            "suffix",
            (F.col("n") / total).alias("suffix_share"),
            ((F.col("blocked") + unwanted) / (F.col("n") + 1)).alias("suffix_blocked"),
        )
    )

    small = suffixes.limit(max_broadcast_suffixes + 1).count() <= max_broadcast_suffixes

    def known(rows: DataFrame) -> DataFrame:
        found = rows.join(F.broadcast(suffixes), "suffix", "left") if small else join_suffixes(rows, suffixes)
        return found.fillna({"suffix_share": 0.0, "suffix_blocked": unwanted})

    draw = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) / 1_000_000
    rate = F.when(F.col("label") == 1, rows_per_label / counts[1.0]).otherwise(rows_per_label / counts[0.0])
    trained = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            GBTClassifier(maxIter=trees, maxDepth=3, maxBins=32, seed=7),
        ]
    ).fit(known(labelled.where(draw < rate)).select("label", *FEATURES))
    score = vector_to_array("probability")[1]
    return trained.transform(known(pages)).select(
        *shown,
        F.when(ruled, F.col("hit.verdict")).when(score >= 0.5, "block").otherwise("allow").alias("verdict"),
        F.when(~ruled, score).alias("score"),
    )


def labelled_by_words(pages: DataFrame, words: list[str]) -> DataFrame:
    """Labels URLs by their host: 1 if a part between dots or hyphens is one of the words, else 0."""
    host, _ = host_and_path(F.col("url"))
    marked = host.rlike(rf"(?:^|[.-])(?:{'|'.join(words)})(?:[.-]|$)")
    return pages.where("url is not null").select("url", marked.cast("int").alias("label"))


def run_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    pages = read(spark, tables, "pages")
    return judge_urls(pages, RULES, labelled_by_words(pages, UNWANTED_WORDS))
