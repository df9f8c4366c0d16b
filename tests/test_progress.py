"""Running medal totals, on rows built in the tests."""

from __future__ import annotations

import datetime as dt

from segmint.plans.progress import cumulative_medals
from segmint.plans.rewards import ITEMS


def test_figures_are_added_up_in_one_pass(spark):
    days = [dt.date(2025, 9, d) for d in (1, 2, 5)]
    rows = [(user, day, *[user * n * i for i in ITEMS]) for user in (1, 2) for n, day in enumerate(days, 1)]
    grants = spark.createDataFrame(rows, "user_id long, day date, " + ", ".join(f"medals_{i} long" for i in ITEMS))
    found = cumulative_medals(grants)
    got = {(r.user_id, r.item_id, r.day): (r.medals, r.total) for r in found.collect()}
    assert got == {(u, i, day): (u * n * i, u * i * (1, 3, 6)[n - 1]) for u in (1, 2) for i in ITEMS for n, day in enumerate(days, 1)}
    # Sorting needs a row per user and day, not one per figure: the figures are split after the totals.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Window")
