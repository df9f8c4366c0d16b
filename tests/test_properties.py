"""Properties of the reward and progress jobs on the smallest tables."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from segmint.plans.progress import cumulative_medals, derive_thresholds, progression
from segmint.plans.rewards import ITEMS, Rewards, daily_grants
from segmint.plans.segmentation import Segmentation
from segmint.sources.tables import Warehouse


def _ledger_rows(spark, base, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        wh = Warehouse(spark, base)
        segments = Segmentation(wh).segment_users
        return sorted(tuple(r) for r in Rewards(wh, segments=segments).reward_ledger.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_ledger_does_not_depend_on_partitioning(spark, small_dir):
    assert _ledger_rows(spark, small_dir, 3) == _ledger_rows(spark, small_dir, 13)


def test_daily_cap_holds(spark, odd_dir):
    bonus = Rewards(Warehouse(spark, odd_dir)).bonus_rewards
    assert bonus.groupBy("user_id", "day").count().where("count > 2").count() == 0
    assert bonus.groupBy("event_id").count().where("count > 1").count() == 0


def test_stages_never_fall_and_totals_match_ledger(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    rewards = Rewards(wh)
    ledger = rewards.reward_ledger
    cumulative = cumulative_medals(daily_grants(ledger))
    stages = progression(cumulative, rewards.segments, derive_thresholds(wh.segment_rules, wh.chest_pool))
    w = Window.partitionBy("user_id", "item_id").orderBy("day")
    fell = stages.withColumn("_prev", F.lag("stage").over(w)).where(F.col("stage") < F.col("_prev"))
    assert fell.count() == 0

    final = cumulative.groupBy("user_id", "item_id").agg(F.max_by("total", "day").alias("total"))
    sums = ledger.select("user_id", F.explode(F.array(*[
        F.struct(F.lit(i).alias("item_id"), F.coalesce(F.col(f"item_{i}"), F.lit(0)).alias("m")) for i in ITEMS
    ])).alias("_m")).groupBy("user_id", F.col("_m.item_id").alias("item_id")).agg(F.sum("_m.m").alias("total"))
    assert sorted(tuple(r) for r in final.collect()) == sorted(tuple(r) for r in sums.collect())


def test_sampled_shares_follow_the_odds(spark, data_root):
    wh = Warehouse(spark, f"{data_root}/sf0.01")
    bonus = Rewards(wh).bonus_rewards.where(F.col("segment") == 1)
    odds = wh.reward_odds.where((F.col("trigger") == "collect_or_wheel") & (F.col("segment_lo") == 1)).first()
    n = bonus.count()
    shares = {r.tier: r["count"] / n for r in bonus.groupBy("tier").count().collect()}
    for tier in ("silver", "gold", "platinum", "diamond"):
        expected = odds[tier]
        assert abs(shares.get(tier, 0.0) - expected) < 4 * (expected * (1 - expected) / n) ** 0.5 + 1e-9
