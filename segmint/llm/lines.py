"""Drops lines that several documents share, such as menus, footers and notices.

Lines are compared by a digest of their key: the line without blanks around
it, with A-Z in lower case. Only digests are shuffled to find the shared ones;
texts move once, to meet the list of their own lines to drop.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import lookup_with_default
from ..sources.sinks import stage
from .corpus import read

BLANKS = b" \t\n\v\f\r"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line's key; None if the key has fewer than ``min_chars`` characters."""
    key = line.strip(BLANKS).lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode(errors="replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def line_keys(text: Column, min_chars: int) -> Column:
    """The distinct keys of a text's lines."""

    @F.arrow_udf("array<binary>")
    def keys(texts: pa.Array) -> pa.Array:
        lines = ((t or b"").split(b"\n") for t in texts.cast(pa.large_binary()).to_pylist())
        return pa.array([list({line_key(x, min_chars) for x in own} - {None}) for own in lines], pa.list_(pa.binary()))

    return keys(text)


def without_lines(text: Column, cut: Column, min_chars: int) -> Column:
    """A text without the lines whose keys are in ``cut``, its number of lines and that of dropped ones."""
    kind = pa.struct([("kept", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])

    @F.arrow_udf("kept string, n_lines long, n_dropped long")
    def drop(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        rows = []
        for one, gone in zip(texts.cast(pa.large_binary()).to_pylist(), cuts.to_pylist(), strict=True):
            lines, gone = (one or b"").split(b"\n"), set(gone or ())
            kept = [x for x in lines if line_key(x, min_chars) not in gone] if gone else lines
            rows.append((b"\n".join(kept), len(lines), len(lines) - len(kept)))
        text, lines, dropped = zip(*rows, strict=True) if rows else ((), (), ())
        columns = [pa.array(text, pa.binary()).cast(pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())]
        return pa.StructArray.from_arrays(columns, fields=list(kind))

    return drop(text, cut)


def drop_shared_lines(docs: DataFrame, min_documents: int = 2, min_chars: int = 10) -> DataFrame:
    """Drops lines found in at least ``min_documents`` documents, except in the one with the smallest id.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Lines end
    at line breaks only, and a null or empty text is one empty line. Lines
    whose key has fewer than ``min_chars`` characters always stay, as do all
    lines of rows without an id, which count for no document. Rows of one id
    are one document, and each gives a row of the result: ``doc_id``,
    ``kept`` (the other lines in their order), ``n_lines`` (before) and
    ``n_dropped``.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", F.explode(line_keys(F.col("text"), min_chars)).alias("key"))
    counts = lines.groupBy("key").agg(F.count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("first"))
    shared = stage(counts.where(F.col("documents") >= min_documents), "shared-lines")
    # Very common lines are spread over many tasks. There are at most four for each shuffle partition.
    total = shared.agg(F.sum("documents")).first()[0] or 0
    share = total / (4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    common = shared.where(F.col("documents") > share)
    repeated = lookup_with_default(lines, shared, "key", "first", None, common).where("first != doc_id")
    cuts = repeated.groupBy("doc_id").agg(F.collect_set("key").alias("cut"))
    # Rows without an id match nothing; the second key keeps them from meeting in one task.
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(0)
    found = docs.withColumn("_spread", spread).join(cuts.withColumn("_spread", F.lit(0).cast("long")), ["doc_id", "_spread"], "left")
    return found.select("doc_id", without_lines(F.col("text"), F.col("cut"), min_chars).alias("_left")).select("doc_id", "_left.*")


def run_shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without lines that an earlier document has; the kept text as a digest."""
    left = drop_shared_lines(read(spark, tables, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
