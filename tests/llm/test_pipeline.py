"""The stages of the corpus pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    before = docs.count()
    for name, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, small_dir)
        assert docs.dtypes == spark.read.parquet(f"{small_dir}/documents.parquet").dtypes, name
    assert before / 2 < docs.count() < before


def test_result_has_rates(spark, small_dir):
    mixed = corpus_pipeline.run(spark, small_dir)
    assert mixed.where("rate is null or rate < 0 or domain is null").count() == 0
    assert mixed.select("doc_id").distinct().count() == mixed.count()


def test_empty_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("false")
    for name, step in corpus_pipeline.STAGES:
        docs = step(spark, docs, small_dir)
        assert docs.count() == 0, name


def test_cut_repeats_leaves_valid_text(spark, small_dir):
    # Made-up text: the repeated bytes end inside a character.
    shared = "".join(map(str, range(100, 150)))
    data = [(1, shared + "é", "xx", "s", 151), (2, "a" + shared + "è", "xx", "s", 152)]
    docs = spark.createDataFrame(data, spark.read.parquet(f"{small_dir}/documents.parquet").schema)
    got = corpus_pipeline.cut_repeats(spark, docs, small_dir).where(F.col("doc_id") == 2).first()
    assert (got["text"], got["n_chars"]) == ("a", 1)


def test_cut_repeats_keeps_replacement_characters(spark, small_dir):
    # Made-up text that holds a genuine U+FFFD beside a cut inside a character.
    shared = "".join(map(str, range(100, 150)))
    data = [(1, shared + "é", "xx", "s", 151), (2, "a\ufffd" + shared + "è", "xx", "s", 153)]
    docs = spark.createDataFrame(data, spark.read.parquet(f"{small_dir}/documents.parquet").schema)
    got = corpus_pipeline.cut_repeats(spark, docs, small_dir).where(F.col("doc_id") == 2).first()
    assert (got["text"], got["n_chars"]) == ("a\ufffd", 2)


def test_stages_take_nulls_repeated_rows_and_clashing_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "xx", "s", 0), (-2, "", "xx", "s", 0)], docs.schema)
    docs = docs.limit(60).unionByName(odd).withColumns({c: F.lit("x") for c in ("tokens", "domain", "rate", "score", "kept")})
    for name, step in corpus_pipeline.STAGES:
        docs = step(spark, docs, small_dir)
        assert {-1, -2} <= {r["doc_id"] for r in docs.select("doc_id").collect()}, name
    assert len(docs.columns) == len(set(docs.columns)) == 10
