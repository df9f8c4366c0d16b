"""Shared steps of the corpus operators: table reads, labelled samples, text bytes and packed rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``tables``."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows_per_label: int, max_chars: int
) -> list[tuple[object, str]]:
    """At most ``rows_per_label`` (label, text) pairs of each label, to fit a classifier on the driver.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and the
    column ``label`` with a few distinct values. Rows with the smallest hashes
    of their ids are chosen, so the sample is the same in every run. Rows
    without id, text or label, texts over ``max_chars`` and repeated texts take
    no part.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).alias("_label"))
    known = known.where(F.col("_id").isNotNull() & F.col("_label").isNotNull())
    # The label counts tell below which hash enough rows lie. So only a few more than needed are ranked.
    enough = rows_per_label + 8 * rows_per_label**0.5 + 50
    share = F.broadcast(known.groupBy("_label").agg((F.lit(enough) / F.count("*")).alias("_share")))
    low = F.xxhash64("_id") / 2.0**64 + 0.5 <= F.col("_share")
    order = Window.partitionBy("_label").orderBy(F.xxhash64("_id"), "_id")
    picked = (
        known.join(share, "_label")
        .where(low)
        .select("_id", "_label")
        .distinct()
        .withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") <= rows_per_label)
        .drop("_n")
    )
    texts = docs.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text"))
    texts = texts.where(F.col("_text").isNotNull() & (F.length("_text") <= max_chars))
    rows = texts.join(F.broadcast(picked), "_id").select("_label", "_text").distinct().collect()
    return sorted((tuple(r) for r in rows), key=lambda r: (str(r[0]), r[1]))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each row's offsets into them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


#: Rows of packed arrays: every row holds the elements that one batch has for one bucket.
PACKED = "bucket int, data binary"


def pack(bucket: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket with the bytes of its records (a structured array)."""
    order = np.argsort(bucket, kind="stable")
    bucket, data = bucket[order], records[order].tobytes()
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.zeros(0, np.int64)
    ends = np.r_[starts[1:], len(bucket)] * records.itemsize
    blobs = [data[a:b] for a, b in zip(starts * records.itemsize, ends, strict=False)]
    return pa.record_batch(
        [pa.array(bucket[starts], pa.int32()), pa.array(blobs, pa.binary())], names=["bucket", "data"]
    )


def unpack(blobs: Iterator[bytes], kind: np.dtype) -> np.ndarray:
    """The records of all rows of one bucket."""
    return np.frombuffer(b"".join(blobs), kind)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that all their bits depend on all bits of the input."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))
