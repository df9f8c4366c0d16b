"""Streaming daily spend: repeated events across files count once, and a restart
resumes from the checkpoint without loss or doubling."""

from __future__ import annotations

import datetime as dt
import decimal
from segmint.sources.schemas import schema_of
from segmint.sources.sinks import read_days
from segmint.streaming.spend import DAILY_SPEND, daily_spend, start_daily_spend


def _purchases(spark, rows):
    full = [
        (eid, uid, dt.datetime.combine(day, dt.time(12)), day, 10, status, decimal.Decimal(amount), 100, None, None, None)
        for eid, uid, day, status, amount in rows
    ]
    return spark.createDataFrame(full, schema_of("purchases"))


def test_stream_equals_batch_after_restart(spark, scratch):
    d1, d2 = dt.date(2025, 9, 1), dt.date(2025, 9, 2)
    first = [(1, 7, d1, 1, "4.99"), (2, 7, d1, 1, "9.99"), (3, 8, d2, 0, "1.99"), (4, 8, d2, 1, "19.99")]
    second = [(2, 7, d1, 1, "9.99"), (5, 7, d1, 1, "0.99"), (6, 9, d2, 1, "2.50")]
    third = [(4, 8, d2, 1, "19.99"), (7, 9, d1, 1, "1.00")]
    source = f"{scratch}/landing"
    paths = (f"{scratch}/store", f"{scratch}/report", f"{scratch}/checkpoint")
    _purchases(spark, first).coalesce(1).write.mode("append").parquet(source)
    _purchases(spark, second).coalesce(1).write.mode("append").parquet(source)
    start_daily_spend(spark, source, *paths).awaitTermination()
    _purchases(spark, third).coalesce(1).write.mode("append").parquet(source)
    start_daily_spend(spark, source, *paths).awaitTermination()

    got = sorted(tuple(r) for r in read_days(spark, paths[1], DAILY_SPEND).collect())
    batch = daily_spend(_purchases(spark, first + second + third))
    assert got == sorted(tuple(r) for r in batch.collect())
    assert dict(((r[0], r[1]), r[3]) for r in got)[(7, d1)] == 3
