"""Turns raw documents into a training mix, stage by stage.

Each stage takes the session, the documents that the one before it kept, and
the folder with the tables it learns from. Its result is written as Parquet
and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.benchmarks import find_benchmark_items
from segmint.llm.corpus import read
from segmint.llm.jaccard import link_near_duplicates
from segmint.llm.mixing import TARGETS, language_quality_domains, mix_documents
from segmint.llm.repeats import remove_repeats
from segmint.llm.toxicity import learn_toxicity, toxicity
from segmint.sources.sinks import stage

#: Documents with at least this toxicity go.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps documents that score below the threshold."""
    model = learn_toxicity(docs, read(spark, tables, "labels"))
    return docs.where(toxicity(F.col("text"), model) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    copies = link_near_duplicates(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cuts strings of 100 bytes and more that occurred before, and counts the characters anew.

    A character of which only some bytes were cut goes as a whole.
    """

    @F.arrow_udf("string")
    def whole_characters(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else t.decode(errors="ignore") for t in texts.to_pylist()], pa.string())

    kept = remove_repeats(docs).where("n_removed > 0").select("doc_id", whole_characters("kept").alias("_kept")).distinct()
    cut = docs.join(kept, "doc_id", "left").withColumn("text", F.coalesce("_kept", "text"))
    count = F.when(F.col("_kept").isNull(), F.col("n_chars")).otherwise(F.length("text"))
    return cut.withColumn("n_chars", count.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps documents that hold no benchmark item."""
    leaks = find_benchmark_items(docs, read(spark, tables, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def weigh_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Adds each document's domain and how often to use it, so that the mix meets the target weights.

    The new columns replace any of the same names.
    """
    labels = language_quality_domains(docs, read(spark, tables, "labels"))
    rates = mix_documents(docs, labels, TARGETS).select("doc_id", "tokens", "domain", "rate")
    return docs.drop("tokens", "domain", "rate").join(rates.dropDuplicates(["doc_id"]), "doc_id", "left")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixing weights", weigh_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents."""
    docs = read(spark, tables, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables), f"pipeline-{name.replace(' ', '-')}")
    return docs
