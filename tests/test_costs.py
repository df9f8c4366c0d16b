"""Reward costs on built rows, and against both ledgers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from segmint.operators.aggregates import weighted_median
from segmint.plans.costs import (
    medal_cost,
    run_segment_reward_cost,
    run_token_settings_sheet,
    segment_reward_cost,
    token_cost,
    token_settings_sheet,
)
from segmint.plans.tokens import rankup_token_table
from segmint.sources.schemas import schema_of

DAY, NEXT = dt.date(2025, 9, 1), dt.date(2025, 9, 2)


def test_costs_by_hand(spark):
    ledger = spark.createDataFrame(
        [(2, DAY, 3, 1, 9), (2, DAY, 1, None, 0), (3, NEXT, None, None, None)],
        "segment int, day date, common_total long, rare_total long, epic_total long",
    )
    values = spark.createDataFrame([(2, "common", 10), (2, "rare", 100)], "segment long, rarity string, coins long")
    grants = spark.createDataFrame(
        [(2, DAY, 30, None), (2, DAY, 10, 500), (4, DAY, 5, 5)], "segment int, day date, tokens long, coins long"
    )
    plays = spark.createDataFrame(
        [(2, "gold", 20, 7.0), (2, "silver", 20, 7.0), (4, "gold", 0, 7.0)], "segment int, tier string, bet_1 long, ev_1 double"
    )
    wager = spark.createDataFrame([(2, DAY, 77), (1, NEXT, 5)], "segment int, day date, wager long")
    got = segment_reward_cost(medal_cost(ledger, values), token_cost(grants, plays), wager).collect()
    assert [tuple(r) for r in got] == [
        (1, NEXT, 0.0, 0.0, 0.0, 5, 0.0, None),
        (2, DAY, 140.0, 14.0, 500.0, 77, 2.0, 154 / 500),
        (3, NEXT, 0.0, 0.0, 0.0, 0, None, None),
        (4, DAY, 0.0, 0.0, 5.0, 0, None, 0.0),
    ]


def test_cost_report_has_one_row_per_segment_and_day(spark, odd_dir):
    rows = run_segment_reward_cost(spark, odd_dir)
    assert rows.select("segment", "day").distinct().count() == rows.count() > 0
    assert rows.select(F.sum("wager"), F.sum("medal_coins"), F.sum("token_coins")).first()[0] > 0


def test_settings_sheet(spark, small_dir):
    sheet = run_token_settings_sheet(spark, small_dir)
    assert len(sheet.columns) == 49 and sheet.count() > 0
    assert sheet.where("rankup_9_1 is null or tokens_gold is null").count() == 0


def test_settings_sheet_by_hand(spark):
    # Made-up settings of one segment with two of the four tiers.
    rows = [(5, "gold", 0.5, 30, 150, 1, 40, 1, 0.0, 0.0, 0.0), (5, "silver", 0.25, 10, 150, 1, 40, 1, 0.0, 0.0, 0.0)]
    settings = spark.createDataFrame(rows, schema_of("token_settings"))
    (row,) = token_settings_sheet(settings).collect()
    assert (row["probability_gold"], row["probability_silver"], row["probability_diamond"]) == (0.5, 0.25, None)
    assert (row["tokens_gold"], row["tokens_silver"], row["tokens_platinum"]) == (30.0, 10.0, None)
    ranks = {(r["item_id"], r["rank"]): r["tokens"] for r in rankup_token_table(settings).collect()}
    assert all(row[f"rankup_{f}_{r}"] == t for (f, r), t in ranks.items()) and len(ranks) == 40


def test_median_skips_rows_of_no_weight(spark):
    rows = spark.createDataFrame([(1, 1.0, 1), (1, 2.0, 0), (1, 3.0, 1)], "k int, x double, w int")
    assert weighted_median(rows, ["k"], "x", "w").first()["median"] == pytest.approx(2.0)
