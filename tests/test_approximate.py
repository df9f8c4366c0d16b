"""The approximate medians return observed values whose rank is near the middle."""

from __future__ import annotations

from pyspark.sql import functions as F

from segmint.operators.aggregates import approx_median


def _rank_ok(values, m, tolerance=0.01):
    values = sorted(v for v in values if v is not None)
    n = len(values)
    below = sum(1 for v in values if v < m)
    upto = sum(1 for v in values if v <= m)
    return m in values and below + 1 - tolerance * n <= n / 2 + 1 and upto + tolerance * n >= n / 2


def test_approx_median_rank(spark):
    data = [(k, float((i * 7919) % 1000)) for k in range(3) for i in range(3000 + 500 * k)]
    df = spark.createDataFrame(data + [(0, None)], "k int, x double")
    got = df.groupBy("k").agg(approx_median("x").alias("m")).collect()
    for r in got:
        values = [x for k, x in data if k == r.k]
        assert _rank_ok(values, r.m)


def test_approx_segment_medians_on_tables(spark, small_dir):
    from segmint.plans.backtest import Backtest
    from segmint.sources.tables import Warehouse

    bt = Backtest(Warehouse(spark, small_dir))
    seg = bt.seg.segment_users.select("user_id", "segment")
    rows = bt.rewards.bet_ratios.join(seg, "user_id", "left").withColumn(
        "segment", F.coalesce("segment", F.lit(1))
    ).select("segment", "bet", "bet_ratio").collect()
    for r in bt.approx_segment_medians.collect():
        group = [x for x in rows if x.segment == r.segment]
        assert r.n == len(group)
        assert _rank_ok([x.bet for x in group], r.median_bet)
        ratios = [x.bet_ratio for x in group]
        if any(v is not None for v in ratios):
            assert _rank_ok(ratios, r.median_ratio)
