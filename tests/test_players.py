"""Sessions and purchase propensity on built rows and on changed data."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from segmint.operators.windows import sessions
from segmint.plans import players
from segmint.plans.players import play_around_purchases, play_sessions
from segmint.plans.propensity import purchase_propensity
from segmint.sources.tables import Warehouse

START = dt.datetime(2025, 9, 1, 23, 0)


def after(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def test_sessions_by_hand(spark):
    spins = spark.createDataFrame(
        [
            (1, 7, after(0), 5), (2, 7, after(30), 0), (2, 7, after(30), 0), (3, 7, after(60), 7), (4, 7, after(60), 1),
            (5, 7, after(90) + dt.timedelta(microseconds=1), 2), (6, 8, after(59), 3), (7, 8, after(89), 4),
        ],
        "event_id long, user_id long, ts timestamp_ntz, bet long",
    )
    won = spins.where("event_id in (3, 4, 7)")
    got = sorted(map(tuple, play_sessions(spins, won).select("user_id", "session_start", "session_end", "spins", "wager", "rewards").collect()))
    assert got == [
        (7, after(0), after(60), 4, 13, 2),
        (7, after(90) + dt.timedelta(microseconds=1), after(90) + dt.timedelta(microseconds=1), 1, 2, 0),
        (8, after(59), after(89), 2, 7, 1),
    ]
    assert play_sessions(spins.limit(0), won.limit(0)).collect() == []


def test_tasks_grow_in_number_with_the_spins(spark, monkeypatch):
    monkeypatch.setattr(players, "TASK_SPINS", 2)
    spins = spark.range(100).selectExpr("id AS event_id", "id % 60 AS user_id", "timestamp_ntz'2025-09-01 10:00:00' AS ts", "1L AS bet")
    found = play_sessions(spins, spins.limit(0))
    assert found.rdd.getNumPartitions() == 50
    assert found.count() == 60


def test_sessions_of_a_user_with_many_events(spark):
    rng = random.Random(2)
    rows, at = [], {u: START for u in range(31)}
    for i in range(5000):  # user 0 has 40 % of all events, often across an hour
        user = 0 if rng.random() < 0.4 else rng.randint(1, 30)
        at[user] += dt.timedelta(minutes=rng.choice([0, 1, 7, 29, 30, 31, 300]))
        rows.append((user, at[user], 1))
    expected, last = {}, {}
    for user, time, _ in sorted(rows):
        if user not in last or time - last[user][0] > dt.timedelta(minutes=30):
            last[user] = (time, time)
        last[user] = (time, last[user][1])
        end, n = expected.get((user, last[user][1]), (None, 0))
        expected[user, last[user][1]] = (time, n + 1)
    events = spark.createDataFrame(rows, "user_id int, ts timestamp_ntz, n int").repartition(4)
    got = sessions(events, "user_id", "ts", 1800, ["n"]).collect()
    assert {(r["user_id"], r["session_start"]): (r["session_end"], r["n"]) for r in got} == expected


def test_play_around_purchases_on_busy_days(spark):
    rng, day, tick = random.Random(3), dt.timedelta(days=1), dt.timedelta(microseconds=1)
    bought = [(n, n % 2, START + dt.timedelta(minutes=rng.randint(0, 3000))) for n in range(20)]
    edges = [(user, ts + step) for _, user, ts in bought for step in (-day - tick, -day, -tick, tick * 0, day - tick, day)]
    times = edges + [(rng.randint(0, 2), START + dt.timedelta(seconds=rng.randint(-200_000, 400_000))) for _ in range(3000)]
    spins = [(n, user, ts, n % 5) for n, (user, ts) in enumerate(times)]
    expected = {}
    for n, user, ts in bought:
        before = [bet for _, u, t, bet in spins if u == user and ts - day <= t < ts]
        later = [bet for _, u, t, bet in spins if u == user and ts <= t < ts + day]
        expected[n] = (len(before), sum(before), len(later), sum(later))
    got = play_around_purchases(
        spark.createDataFrame([(*row, 1) for row in bought], "event_id long, user_id long, ts timestamp_ntz, amount int"),
        spark.createDataFrame(spins + spins[:99], "event_id long, user_id long, ts timestamp_ntz, bet long"),
    )
    columns = ("spins_before", "wager_before", "spins_after", "wager_after")
    assert {r["event_id"]: tuple(r[c] for c in columns) for r in got.collect()} == expected
    # A frame that moves along with the rows is added up anew for each of them.
    assert "RangeFrame, -" not in got._jdf.queryExecution().toString()


def test_propensity_ranks_buyers_and_knows_nothing_of_the_promotion(spark, data_root):
    wh, anchor = Warehouse(spark, f"{data_root}/sf0.01"), dt.date(2025, 9, 1)
    found = purchase_propensity(wh.user_snapshot, wh.spin_totals, wh.purchases).toPandas()
    share = found["bought"].mean()
    top = found.sort_values("probability", ascending=False).head(len(found) // 10)
    assert found["bought"].sum() >= 50 and top["bought"].mean() >= 4 * share
    assert share / 2 <= found["probability"].mean() <= 2 * share
    # Other purchases and play from the anchor day on change no probability.
    later = F.col("day") >= F.lit(anchor)
    purchases = wh.purchases.withColumns({"user_id": F.when(later, 1).otherwise(F.col("user_id")), "amount": F.when(later, 9).otherwise(F.col("amount"))})
    changed = purchase_propensity(wh.user_snapshot, wh.spin_totals.where(~later), purchases).toPandas()
    both = found.merge(changed, on="user_id")
    assert len(both) == len(found) == found["user_id"].nunique()
    assert (both["probability_x"] - both["probability_y"]).abs().max() < 1e-9


def test_propensity_without_earlier_purchases(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    got = purchase_propensity(wh.user_snapshot, wh.spin_totals, wh.purchases.limit(0))
    assert {tuple(r)[1:] for r in got.collect()} == {(0.0, False)}
