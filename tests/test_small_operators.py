"""The small table operators on rows built in the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from segmint.operators import facts as fact_tables
from segmint.operators.aggregates import active_totals, order_report, profile_columns
from segmint.operators.calibration import allocate_budget, level_to_class_max, rescale_to_target
from segmint.operators.facts import dealt, dedupe_events, tasks_for, union_events
from segmint.operators.joins import interval_join, price_lookup
from segmint.operators.windows import running_totals


def test_price_lookup_modes(spark):
    offers = spark.createDataFrame([(1, 10), (12, 120), (13, 130)], "price int, coins long")
    facts = spark.createDataFrame(
        [(1, "0.99"), (2, "12.49"), (3, "12.50"), (4, "99.10"), (5, None)], "event_id long, amount string"
    ).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    ceil = {r.event_id: (r.price, r.coins) for r in price_lookup(facts, offers, mode="ceil").collect()}
    near = {r.event_id: (r.price, r.coins) for r in price_lookup(facts, offers, mode="round").collect()}
    assert ceil == {1: (1, 10), 2: (13, 130), 3: (13, 130), 4: (100, None), 5: (None, None)}
    assert near == {1: (1, 10), 2: (12, 120), 3: (13, 130), 4: (99, None), 5: (None, None)}


def test_order_report_puts_missing_last(spark):
    df = spark.createDataFrame([(1, None), (2, 5.0), (3, 1.0), (None, 2.0)], "a int, b double")
    assert [r.a for r in order_report(df, [("b", False)]).collect()] == [2, None, 3, 1]
    assert [r.a for r in order_report(df, [("a", True)]).collect()] == [1, 2, 3, None]


def test_active_totals(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (2, None), (3, 7), (3, 1), (3, 2)], "u long, bet long")
    assert sorted(tuple(r) for r in active_totals(df, "u", "bet", 2).collect()) == [(3, 3, 10)]


def test_running_totals_of_several_columns(spark):
    df = spark.createDataFrame([(1, 1, 5, 1), (1, 2, 7, 0), (2, 1, 1, 4)], "u int, day int, a long, b long")
    got = running_totals(df, ["u"], "day", {"a": "all_a", "b": "all_b"})
    assert {(r.u, r.day): (r.all_a, r.all_b) for r in got.collect()} == {(1, 1): (5, 1), (1, 2): (12, 1), (2, 1): (1, 4)}


def test_running_totals(spark):
    d = dt.date(2025, 9, 1)
    df = spark.createDataFrame(
        [(1, d, 3), (1, d + dt.timedelta(days=1), 5), (1, d + dt.timedelta(days=3), 2), (2, d, 7)],
        "u long, day date, v long",
    )
    run = {(r.u, r.day): r.total for r in running_totals(df, ["u"], "day", "v").collect()}
    assert run[(1, d + dt.timedelta(days=3))] == 10 and run[(2, d)] == 7


def test_tasks_grow_in_number_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(fact_tables, "TASK_ROWS", 10)
    events = spark.range(400).selectExpr("id % 300 AS event_id", "id % 300 AS bet")
    assert tasks_for(events.limit(50)) is None and tasks_for(events) == 40
    once = dedupe_events(events, tasks=tasks_for(events))
    assert once.rdd.getNumPartitions() == 40
    assert sorted(r.event_id for r in once.collect()) == list(range(300))
    assert dealt(events, "bet").rdd.getNumPartitions() == 40 and dealt(events.limit(50), "bet").count() == 50


def test_interval_join(spark):
    facts = spark.createDataFrame([(1, dt.date(2025, 1, 5)), (1, dt.date(2025, 3, 1)), (2, dt.date(2025, 1, 1))],
                                  "user_id long, day date")
    windows = spark.createDataFrame([(1, dt.date(2025, 1, 1), dt.date(2025, 1, 5))],
                                    "user_id long, window_start date, window_end date")
    inside = interval_join(facts, windows, "user_id", "day")
    assert [(r.user_id, r.day) for r in inside.collect()] == [(1, dt.date(2025, 1, 5))]


def test_union_events_tags_and_aligns(spark):
    a = spark.createDataFrame([(1, 5)], "event_id long, tokens long")
    b = spark.createDataFrame([(2, 6, 9)], "event_id long, tokens long, price int")
    out = union_events({"spin": a, "deposit": b}, ["event_id", "tokens", "price"], types={"price": "int"})
    assert sorted(tuple(r) for r in out.collect()) == [("deposit", 2, 6, 9), ("spin", 1, 5, None)]


def test_calibration_operators(spark):
    prizes = spark.createDataFrame(
        [(1, 1, 1, "Common Medal", 10.0, 0.5), (1, 1, 2, "Rare Medal", 20.0, 0.5),
         (1, 2, 1, "Common Medal", 30.0, 1.0), (1, 3, 1, "Coins", 0.0, 1.0)],
        "segment int, reel int, position int, label string, value double, probability double",
    ).withColumn("target", F.lit(30.0))
    scaled = {(r.reel, r.position): r.scaled for r in rescale_to_target(prizes, ["segment", "reel"], "value",
                                                                       "probability", "target").collect()}
    assert scaled[(1, 1)] == 20.0 and scaled[(1, 2)] == 40.0 and scaled[(3, 1)] is None
    maxed = {(r.reel, r.position): r.value for r in level_to_class_max(prizes, ["segment"], "value", "label").collect()}
    assert maxed == {(1, 1): 30.0, (1, 2): 20.0, (2, 1): 30.0, (3, 1): 0.0}
    rows = spark.createDataFrame([(1, 1.0, 10), (1, 3.0, 10), (2, 1.0, 7)], "g int, w double, budget long")
    alloc = allocate_budget(rows, ["g"], "w", "budget", F.when(F.col("w") == 1.0, F.lit(5)))
    assert sorted((r.g, r.w, r.allocated) for r in alloc.collect()) == [(1, 1.0, 5), (1, 3.0, 8), (2, 1.0, 7)]


def test_profile_columns(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    row = profile_columns(df, ["x"]).first()
    assert (row.min, row.q1, row.median, row.q3, row.max, row.nulls) == (1.0, 1.75, 2.5, 4.75, 10.0, 1)
