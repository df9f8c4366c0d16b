"""Evaluation of the promotion on built rows, and a refresh that stops halfway."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from math import sqrt

import pytest

from segmint.plans import segmentation, tokens
from segmint.plans.refresh import run_refresh_promotion, write_promotion
from segmint.sources.schemas import schema_of
from segmint.sources.sinks import read_result, table_path
from segmint.sources.tables import Warehouse

from .compare import rows_of_spark

DAY = dt.date(2025, 9, 1)
PURCHASES = "event_id long, user_id long, day date, status int, amount decimal(18,2)"


def test_refresh_replaces_all_tables_or_none(spark, small_dir):
    summary = {r["table_name"]: r for r in run_refresh_promotion(spark, small_dir).collect()}
    sources = ("bonus_rewards", "level_rewards", "spin_rewards", "purchase_rewards")
    assert len(summary) == 12 and summary["reward_ledger"]["row_count"] == sum(summary[n]["row_count"] for n in sources)
    files = {n: read_result(spark, small_dir, n).inputFiles() for n in summary}
    # A run whose tables were written, but that stopped before it named them, changes nothing.
    runs = write_promotion(Warehouse(spark, small_dir), table_path(spark, small_dir, "x")[:-2])
    assert len(runs) == 12
    assert {n: read_result(spark, small_dir, n).inputFiles() for n in summary} == files


def test_published_segments_equal_the_segment_table(spark, small_dir):
    for _ in range(2):
        published = segmentation.run_publish_segments(spark, small_dir)
    expected = rows_of_spark(segmentation.run_segment_users(spark, small_dir))
    assert rows_of_spark(published) == expected == rows_of_spark(segmentation.published_segments(spark, small_dir))


def test_discounts_by_hand(spark, scratch):
    rows = [(2, "gold", 0.5, 1, 1, 10, 1, 1, 3.0, 0.0, 0.0), (2, "silver", 0.5, 1, 1, 10, 1, 1, 3.0, 0.0, 0.0)]
    spark.createDataFrame(rows, schema_of("token_settings")).write.parquet(f"{scratch}/token_settings.parquet")
    # Three users of segment 2 spent over 50; the fourth spent exactly 50. Ten tokens are worth 3 coins.
    grants = [
        ("deposit", 1, 100, 60, 300.0), ("spin", 1, 20, None, None),
        ("deposit", 2, 50, 30, 100.0), ("deposit", 2, 50, 30, 50.0), ("rank_up", 2, 300, None, None),
        ("deposit", 3, 10, 51, 30.0), ("deposit", 4, 999, 50, 1.0), ("spin", 5, 999, None, None),
    ]
    ledger = spark.createDataFrame(grants, "source string, user_id long, tokens long, price int, coins double")
    job = tokens.Tokens(Warehouse(spark, scratch))
    job.segments = spark.createDataFrame([(u, 2) for u in range(1, 6)], "user_id long, segment int")
    job.active_wagers = spark.createDataFrame([(1, 360), (9, 1)], "user_id long, wager long")
    (row,) = job.discount_report_of(ledger).collect()
    # All tokens: 120, 400, 10. Bought ones are worth 30, 30 and 3 coins, all of them 36, 120 and 3.
    assert tuple(row) == pytest.approx((2, 3, 120.0, 30 / 300, 36 / 300, 36.0, 36 / 360))
