"""Spin odds under other hit factors, and users grouped by behaviour."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmint.config import DEFAULT_SETTINGS
from segmint.plans.behaviour import MEASURES, behaviour_segments, run_behaviour_segments
from segmint.plans.costs import run_segment_reward_cost
from segmint.plans.odds import odds_scenarios, tune_spin_odds
from segmint.plans.rewards import Rewards
from segmint.plans.segmentation import stored_segments
from segmint.plans.sql import statement
from segmint.sources.schemas import MEDAL_VALUES, schema_of
from segmint.sources.tables import Warehouse

from .compare import duckdb_over


def test_hit_factor_by_hand(spark):
    # A token is worth half a coin. In segment 2 five tokens may be granted, in segment 3 all of them.
    chances = spark.createDataFrame(
        [(2, 3, 0.0, True), (2, 2, 0.25, True), (2, 1, 0.5, True), (2, 4, 0.5, True), (2, 9, 4.0, False), (3, 5, 0.5, True), (4, 9, 0.0, True)],
        "segment int, tokens long, needed double, wins boolean",
    )
    wagers = spark.createDataFrame([(2, 500), (3, 500), (4, 500), (5, 100)], "segment int, wager long")
    plays = spark.createDataFrame([(s, "gold", 1.0, 1, 1, 10, 1, 1, 5.0, 0.0, 0.0) for s in (2, 3, 4)], schema_of("token_settings"))
    got = {r["segment"]: tuple(r)[1:] for r in tune_spin_odds(chances, wagers, plays).collect()}
    assert got[2] == pytest.approx((500, 0.01, 2.0)) and 0.5 * got[2][2] >= 1
    assert got[3] == (500, 0.005, None)
    # A draw of zero wins at any odds, so no factor is enough.
    assert got[4] == (500, 0.009, None) and got[5] == (100, 0.0, None)


def test_scenarios_follow_the_odds(spark, odd_dir):
    wh = Warehouse(spark, odd_dir)
    values = spark.read.schema(MEDAL_VALUES).parquet(wh.path("medal_values"))
    report = odds_scenarios(wh, stored_segments(spark, odd_dir), values, (1.0, 2.0)).collect()
    con = duckdb_over(odd_dir)
    for factor in (1.0, 2.0):
        con.execute(f"CREATE OR REPLACE VIEW reward_odds AS SELECT * REPLACE (hit_rate * {factor} AS hit_rate) FROM '{odd_dir}/reward_odds.parquet'")
        wins = dict(con.execute(f"SELECT segment, count(*) FROM ({statement('spin_rewards')}) GROUP BY ALL").fetchall())
        done = dict(con.execute(
            f"SELECT segment, count(DISTINCT (user_id, item_id)) FROM ({statement('progression')}) WHERE stage = 5 GROUP BY ALL"
        ).fetchall())
        rows = {r["segment"]: r for r in report if r["hit_factor"] == factor}
        assert {s: r["spin_wins"] for s, r in rows.items() if r["spin_wins"]} == wins
        assert {s: r["finished"] for s, r in rows.items() if r["finished"]} == done
    sums = [F.sum(c) for c in ("medal_coins", "token_coins", "wager")]
    for segment, *expected in run_segment_reward_cost(spark, odd_dir).groupBy("segment").agg(*sums).collect():
        (row,) = (r for r in report if (r["hit_factor"], r["segment"]) == (1.0, segment))
        assert [row["medal_coins"], row["token_coins"], row["wager"]] == pytest.approx(expected)


def test_users_are_near_the_mean_of_their_group(spark, odd_dir):
    users = run_behaviour_segments(spark, odd_dir).toPandas()
    logs = np.stack([np.log1p(users[m].astype(float).fillna(0).clip(lower=0)) for m in MEASURES], 1)
    points, own = (logs - logs.mean(0)) / logs.std(0), users["cluster"].to_numpy() - 1
    assert users["user_id"].is_unique and set(own) == set(range(12))
    means = np.stack([points[own == g].mean(0) for g in range(12)])
    apart = ((points[:, None] - means) ** 2).sum(2)
    nearest = apart[np.arange(len(own)), own]
    assert (nearest <= apart.min(1) + 1e-9).mean() >= 0.99
    assert nearest.sum() <= 0.2 * (points**2).sum()


def test_grouping_few_users(spark, odd_dir):
    wh = Warehouse(spark, odd_dir)
    segments = spark.createDataFrame([], "user_id long, segment int")
    for n in (0, 1, 3):
        users = spark.createDataFrame([(-u, dt.date(2025, 9, 1), 10 * u) for u in range(n)], "user_id long, day date, level int")
        got = behaviour_segments(users.withColumn("login_recency", F.lit(None).cast("int")), wh.spin_totals, wh.purchases, segments).collect()
        assert len(got) == n == len({r["cluster"] for r in got})


def test_likely_spins_hold_the_winners_of_all_factors(spark):
    levels = spark.createDataFrame([(20, 1.0, 1, 1)], schema_of("levels"))
    odds = spark.createDataFrame([("spin", 1, 2, 0.0, 1e9, 4.0, 0.25, 0.25, 0.25, 0.25)], schema_of("reward_odds"))
    segments = spark.createDataFrame([(1, 2)], "user_id long, segment int")
    spins = spark.range(500).selectExpr(
        "id AS event_id", "id % 2 AS user_id", "timestamp_ntz'2025-09-01 10:00:00' AS ts", "date'2025-09-01' AS day", "20 AS level", "100L AS bet")
    low, high = (Rewards(SimpleNamespace(levels=levels, reward_odds=odds), replace(DEFAULT_SETTINGS, hit_factor=f), segments=segments) for f in (0.5, 2.0))
    likely = low.likely_spins(spins.union(spins))
    won = [sorted(tuple(r) for r in rewards.winners_of(likely).collect()) for rewards in (low, high)]
    assert won == [sorted(tuple(r) for r in rewards.spin_rewards_of(spins).collect()) for rewards in (low, high)]
    assert 0 < len(won[1]) < len(won[0]) < 500
