"""Daily successful purchase totals per user, maintained from a purchase stream.

The successful purchases of each day are kept with one row per event, and the
totals of the days that a micro-batch touches are computed anew from them (see
:mod:`segmint.streaming.batches`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.facts import dedupe_events
from ..sources.schemas import schema_of
from .batches import day_batch_writer

DAILY_SPEND = "user_id bigint, day date, amount decimal(28,2), purchases bigint"


def daily_spend(purchases: DataFrame) -> DataFrame:
    """Amount and count of successful purchases per user and day, one row per event."""
    paid = dedupe_events(purchases.where(F.col("status") == 1).select("event_id", "user_id", "day", "amount"))
    return paid.groupBy("user_id", "day").agg(
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.count(F.lit(1)).alias("purchases"),
    )


def start_daily_spend(
    spark: SparkSession,
    source_path: str,
    state_path: str,
    report_path: str,
    checkpoint_path: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining daily spend at ``report_path`` from purchases under ``source_path``."""
    stream = (
        spark.readStream.schema(schema_of("purchases"))
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_path)
        .where(F.col("status") == 1)
        .select("event_id", "user_id", "day", "status", "amount")
    )
    write = day_batch_writer(state_path, merge=dedupe_events, report_path=report_path, report=daily_spend)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
