"""Hand-worked cases for the operators: bounds, ties, NULLs and partitioning."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from segmint.config import DEFAULT_SETTINGS, SNAP_STEPS, Calendar, PromotionSettings
from segmint.functions.expressions import (
    classify_stage,
    is_milestone,
    snap_to_steps,
    tier_from_draw,
    uniform_draw,
)
from segmint.operators.aggregates import exact_quantiles, weighted_median
from segmint.operators.joins import apply_overrides, band_join, classify_by_rules, priority_union
from segmint.operators.windows import band_score, cyclic_index, global_row_number, score_band_table
from segmint.plans.backtest import run_backtest_segments
from segmint.plans.rewards import exclusive_spin_bands, expand_bundles, match_spin_band
from segmint.plans.segmentation import daily_purchase_grid, peak_window, rolling_window_totals, run_play_scores


def test_weighted_median_interpolates_between_positions(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 1), (1, 2.0, 1), (1, 10.0, 3), (2, 5.0, 4), (3, None, 2), (3, 7.0, 0)],
        "k int, x double, w long",
    )
    got = {r.k: r.median for r in weighted_median(df, ["k"], "x", "w").collect()}
    assert got[1] == pytest.approx(6.0)
    assert got[2] == pytest.approx(5.0)
    assert got[3] is None


def test_weighted_median_keeps_equal_values_apart(spark):
    # Positions 0.125, 0.375 and 0.75: the median lies a third of the way from 1 to 3.
    df = spark.createDataFrame([(1, 1.0, 1), (1, 1.0, 1), (1, 3.0, 2)], "k int, x double, w long")
    assert weighted_median(df, ["k"], "x", "w").first().median == pytest.approx(5 / 3)


def test_exact_quantiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "bet long")
    q = df.agg(exact_quantiles("bet", [0.05, 0.5, 0.95]).alias("q")).first().q
    assert [round(v, 6) for v in q] == [1.15, 2.5, 8.95]


def test_snap_examples(spark):
    values = [0.0, 2.5, 97.0, 1234.0, 2600.0, 123456.0, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.s for r in df.select(snap_to_steps("v", SNAP_STEPS, 0.05).alias("s")).collect()]
    assert got == [1.0, 2.0, 100.0, 1200.0, 2500.0, 125000.0, None]


def test_snap_steps_are_the_28_round_numbers():
    assert len(SNAP_STEPS) == 28
    assert SNAP_STEPS[:7] == (1.0, 5.0, 10.0, 50.0, 100.0, 500.0, 1000.0)
    assert SNAP_STEPS[-1] == 1e10


def test_tier_from_draw_edges(spark):
    df = spark.createDataFrame(
        [(0.0,), (0.0999,), (0.1,), (0.6,), (0.89,), (0.95,), (1.01,), (None,)], "x double"
    ).withColumns({"silver": F.lit(0.1), "gold": F.lit(0.5), "platinum": F.lit(0.3), "diamond": F.lit(0.1)})
    got = [r.t for r in df.select(tier_from_draw("x").alias("t")).collect()]
    assert got == ["silver", "silver", "gold", "platinum", "platinum", "diamond", "unknown", "unknown"]


def test_uniform_draw_ignores_partitioning(spark):
    ids = spark.range(0, 2000).withColumnRenamed("id", "event_id")
    a = {r.event_id: r.u for r in ids.select("event_id", uniform_draw("event_id", "hit").alias("u")).collect()}
    b = {r.event_id: r.u for r in ids.repartition(7).select("event_id", uniform_draw("event_id", "hit").alias("u"))
         .collect()}
    assert a == b
    assert all(0.0 <= u < 1.0 for u in a.values())
    mean = sum(a.values()) / len(a)
    assert 0.45 < mean < 0.55


def test_uniform_draw_known_value(spark):
    # First 13 hex digits of md5('42|hit|5') read as an integer, over 2^52.
    row = spark.range(5, 6).select(uniform_draw(F.col("id"), "hit").alias("u")).first()
    assert abs(row.u - 1592958395405559 / 2**52) < 1e-15


def test_milestone_steps(spark):
    levels = [1, 2, 5, 6, 10, 100, 101, 104, 200, 201, 204, 300, 302, 303, 400, 500, 501, 502, 503, None]
    df = spark.createDataFrame([(v,) for v in levels], "level int")
    kept = [r.level for r in df.where(is_milestone("level")).collect()]
    assert kept == [5, 10, 100, 104, 200, 201, 204, 300, 302, 400, 500, 501, 502, 503]


def test_classify_stage_bounds_and_nulls(spark):
    df = spark.createDataFrame(
        [(0, 100), (12, 100), (13, 100), (74, 100), (99, 100), (100, 100), (500, 100), (None, 100), (5, None)],
        "total long, unit long",
    )
    got = [r.s for r in df.select(classify_stage("total", "unit", DEFAULT_SETTINGS.stage_thresholds).alias("s"))
           .collect()]
    assert got == [0, 0, 1, 3, 4, 5, 5, None, None]


def test_score_bands_cover_ratios_once(spark):
    bands = score_band_table(spark)
    assert bands.count() == 40
    first, last = bands.orderBy("band").first(), bands.orderBy(F.desc("band")).first()
    assert first.lo == 0.0 and first.hi == pytest.approx((2 / 3) ** 18)
    assert last.hi == 1e9 and last.score == 2 * last.lo
    ratios = spark.createDataFrame([(0.0,), (1.0,), (1.5,), (2.25,), (1e8,), (1e9,), (-1.0,), (None,)], "ratio double")
    got = band_join(ratios, bands.select("lo", "hi", "score"), "ratio").groupBy("ratio").count().collect()
    counts = {r.ratio: r["count"] for r in got}
    assert counts[0.0] == counts[1.0] == counts[1.5] == counts[2.25] == counts[1e8] == 1
    matched = band_join(ratios, bands.select("lo", "hi", "score"), "ratio").where("score is not null")
    assert sorted(r.ratio for r in matched.collect()) == [0.0, 1.0, 1.5, 2.25, 1e8]
    edge = band_join(spark.createDataFrame([(1.0,)], "ratio double"), bands, "ratio").first()
    assert edge.lo == 1.0 and edge.hi == 1.5


def test_computed_band_equals_the_band_join_on_all_edges(spark):
    edges = [r.lo for r in score_band_table(spark).collect()]
    values = [v for e in [*edges, 1e9] for v in (math.nextafter(e, -1), e, math.nextafter(e, math.inf), e * 1.2)]
    ratios = spark.createDataFrame([(v,) for v in [*values, math.nan, math.inf, None]], "ratio double")
    expected = band_join(ratios, score_band_table(spark), "ratio").select("ratio", "score")
    got = ratios.select("ratio", band_score("ratio").alias("score"))
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_play_scores_use_no_nested_loop(spark, small_dir):
    for query in (run_play_scores, run_backtest_segments):
        plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_bundle_codes(spark):
    offers = spark.createDataFrame(
        [(1, "3G"), (2, "1P"), (3, "2D"), (4, "2S"), (5, "0P"), (6, None), (7, "xG"), (8, "10g"), (9, "G")],
        "price int, bundle_code string",
    )
    rows = sorted((r.price, r.copy, r.tier) for r in expand_bundles(offers).collect())
    assert rows == [
        (1, 1, "gold"), (1, 2, "gold"), (1, 3, "gold"), (2, 1, "platinum"), (3, 1, "diamond"), (3, 2, "diamond"),
        (4, 1, "unknown"), (4, 2, "unknown"),
    ] + [(8, i, "unknown") for i in range(1, 11)]


def test_shared_spin_band_edge_goes_to_higher_band(spark):
    odds = spark.createDataFrame(
        [("spin", 1, 2, 0.0, 0.5, 8.0, 1.0, 0.0, 0.0, 0.0), ("spin", 1, 2, 0.5, 2.0, 4.0, 1.0, 0.0, 0.0, 0.0),
         ("spin", 1, 2, 0.5, 2.0, 4.0, 1.0, 0.0, 0.0, 0.0)],
        "trigger string, segment_lo int, segment_hi int, ratio_lo double, ratio_hi double, hit_rate double, "
        "silver double, gold double, platinum double, diamond double",
    )
    spins = spark.createDataFrame([(1, 1, 0.5), (2, 2, 0.2), (3, 2, 3.0), (4, 3, 1.0)],
                                  "event_id long, segment int, bet_ratio double")
    got = sorted((r.event_id, r.ratio_lo) for r in match_spin_band(spins, exclusive_spin_bands(odds)).collect())
    assert got == [(1, 0.5), (2, 0.0)]


def test_rules_last_match_wins_and_nulls_never_match(spark):
    rules = spark.createDataFrame(
        [(1, 5, 1, 100, 0.0, 10.0, 0, 99, 1, 100), (2, 6, 1, 100, 0.0, 5.0, 0, 49, 1, 100),
         (3, 7, 0, 100, 0.0, 10.0, 0, 99, 1, 100)],
        "rule_order int, segment int, is_payer int, max_login_recency int, effort_lo double, effort_hi double, "
        "bucket_lo int, bucket_hi int, level_lo int, level_hi int",
    )
    pop = spark.createDataFrame(
        [(1, 1, 10, 5.0, 10, 50), (2, 1, 10, 7.0, 10, 50), (3, 1, 100, 5.0, 10, 50), (4, 1, 10, 5.0, 10, None),
         (5, 0, 10, 0.0, 99, 1)],
        "user_id long, is_payer int, login_recency int, effort double, bucket int, level int",
    )
    got = {r.user_id: r.rule_segment for r in classify_by_rules(pop, rules).collect()}
    assert got == {1: 6, 2: 5, 3: None, 4: None, 5: 7}


def test_overrides_upsert(spark):
    base = spark.createDataFrame([(1, 5), (2, None), (3, 6)], "user_id long, rule_segment int")
    over = spark.createDataFrame([(3, 11), (4, 12)], "user_id long, segment int")
    got = sorted(tuple(r) for r in apply_overrides(base, over).collect())
    assert got == [(1, 5, False), (2, None, False), (3, 11, True), (4, 12, True)]


def test_priority_union_earliest_wins(spark):
    a = spark.createDataFrame([(1, "a"), (2, "a")], "user_id long, src string")
    b = spark.createDataFrame([(2, "b"), (3, "b"), (3, "b")], "user_id long, src string")
    got = sorted(tuple(r) for r in priority_union([a, b]).collect())
    assert got == [(1, "a"), (2, "a"), (3, "b")]


def test_global_row_number_ignores_partitioning(spark):
    base = dt.datetime(2025, 9, 1)
    rows = [(i, base + dt.timedelta(seconds=(i * 37) % 500)) for i in range(600)]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz")
    expected = {eid: n for n, (eid, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), start=1)}
    for parts in (1, 5):
        got = global_row_number(df.repartition(parts), ["ts", "event_id"], out="r")
        assert {r.event_id: r.r for r in got.collect()} == expected
    slots = df.select(cyclic_index(F.lit(1), 250).alias("a"), cyclic_index(F.lit(250), 250).alias("b")).first()
    assert (slots.a, slots.b) == (2, 1)


def _dense_best(daily: dict, cfg: PromotionSettings):
    """Brute force over every complete window of the dense grid."""
    import math

    cal = cfg.calendar
    days = [cal.history_start + dt.timedelta(days=i) for i in range(cal.history_days)]
    n = cal.window_days
    best = None
    for end_i in range(n - 1, len(days)):
        window = days[end_i - n + 1:end_i + 1]
        amount = sum(daily.get(d, (0, 0))[0] for d in window)
        coins = sum(daily.get(d, (0, 0))[1] for d in window)
        recency = len(days) - end_i
        decay = (1 - cfg.decay_floor) / (1 + math.exp(cfg.decay_rate * (recency - cfg.decay_shift))) + cfg.decay_floor
        key = (decay * cfg.money_to_score * coins, end_i)
        if best is None or key > best[0]:
            best = (key, days[end_i], amount)
    return best[1], best[2]


def test_peak_window_matches_dense_grid(spark):
    cfg = PromotionSettings(calendar=Calendar(anchor=dt.date(2025, 9, 1)))
    start = cfg.calendar.history_start
    users = {
        1: {start + dt.timedelta(days=3): (10, 100)},
        2: {start + dt.timedelta(days=100): (5, 50), start + dt.timedelta(days=150): (5, 50),
            start + dt.timedelta(days=364): (1, 10)},
        3: {start + dt.timedelta(days=200): (3, 0)},
        4: {start + dt.timedelta(days=d): (1, 10) for d in range(0, 365, 30)},
    }
    rows = [(u, d, float(a), c) for u, days in users.items() for d, (a, c) in days.items()]
    daily = spark.createDataFrame(rows, "user_id long, day date, amount double, coins long").withColumn(
        "amount", F.col("amount").cast("decimal(28,2)")
    )
    got = {r.user_id: r for r in peak_window(daily, cfg).collect()}
    for u, days in users.items():
        end, amount = _dense_best(days, cfg)
        assert got[u].window_end == end, u
        assert float(got[u].amount) == amount, u
    grid = daily_purchase_grid(daily, cfg)
    assert grid.count() == 4 * 365
    rolled = rolling_window_totals(grid, cfg).where(F.col("user_id") == 2)
    assert rolled.where(F.col("amount_67").isNull()).count() == 66


def test_salted_lookup_equals_plain_lookup(spark):
    from segmint.operators.joins import hot_keys, lookup_with_default

    # One key holds most rows, as an automated account would.
    facts = spark.createDataFrame(
        [(i, 7 if i % 3 else (i % 50), i % 5) for i in range(3000)], "event_id long, user_id long, bet long"
    )
    members = spark.createDataFrame([(7, 4), (1, 2), (2, None)], "user_id long, segment int")
    hot = hot_keys(facts, "user_id", share=0.1, fraction=0.5)
    assert [r.user_id for r in hot.collect()] == [7]
    plain = sorted(tuple(r) for r in lookup_with_default(facts, members).collect())
    split = lookup_with_default(facts, members, hot=hot, salts=8)
    assert sorted(tuple(r) for r in split.collect()) == plain
    assert split.columns == ["user_id", "event_id", "bet", "segment"]


def test_ranked_quantiles_equal_exact_percentiles(spark):
    import random

    from segmint.operators.aggregates import ranked_quantiles

    rng = random.Random(5)
    rows = []
    for g, n in ((1, 4000), (2, 1), (None, 250), (4, 2), (5, 777)):
        for _ in range(n):
            pick = rng.random()
            v = None if pick < 0.05 else (0.0 if pick < 0.3 else (rng.random() * 100 if g != 5 else float(rng.randint(0, 9))))
            rows.append((g, v))
    rows.append((6, None))
    df = spark.createDataFrame(rows, "g int, x double")
    probs = [0.0, 0.05, 0.1, 0.33, 0.5, 0.9, 0.95, 0.99, 1.0]
    got = {r.g: (r.n, r.q) for r in ranked_quantiles(df, ["g"], "x", probs, buckets=40).collect()}
    want = {r.g: (r.n, r.q) for r in df.groupBy("g").agg(F.count("x").alias("n"),
                                                         exact_quantiles("x", probs).alias("q")).collect()}
    assert set(got) == {k for k, (n, _) in want.items() if n > 0}
    for k, (n, q) in got.items():
        assert n == want[k][0]
        assert q == pytest.approx(want[k][1], rel=1e-12, abs=1e-12)
    whole = ranked_quantiles(df, [], "x", probs, buckets=13).first().q
    assert whole == pytest.approx(df.agg(exact_quantiles("x", probs).alias("q")).first().q, rel=1e-12)


def test_global_row_number_splits_a_busy_second(spark):
    second = dt.datetime(2025, 9, 1)
    df = spark.range(5000).select(F.col("id").alias("event_id"), F.lit(second).cast("timestamp_ntz").alias("ts"))
    got = global_row_number(df.repartition(7), ["ts", "event_id"], out="n")
    assert got.where("n != event_id + 1").count() == 0 and got.count() == 5000


def test_global_row_number_ignores_daylight_saving(spark):
    rows = [(1, dt.datetime(2025, 3, 9, 1, 59)), (2, dt.datetime(2025, 3, 9, 2, 30)),
            (3, dt.datetime(2025, 3, 9, 3, 15)), (4, dt.datetime(2025, 11, 2, 1, 30)),
            (5, dt.datetime(2025, 11, 2, 1, 10))]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {r.event_id: r.n for r in global_row_number(df, ["ts", "event_id"], out="n").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {1: 1, 2: 2, 3: 3, 5: 4, 4: 5}
