"""How likely each user is to buy during the promotion, learned from earlier snapshots.

Users are described as they were known on a snapshot day: the snapshot itself
and purchases and play of the months before it. Those of earlier snapshots
show who went on to buy; a logistic regression over them then rates the users
of the promotion's own snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, PromotionSettings
from ..operators.facts import dedupe_events
from ..sources.sinks import stage
from ..sources.tables import Warehouse

#: Days before a snapshot whose facts describe a user, in all and by recent parts.
KNOWN_DAYS, RECENT_DAYS = 180, (14, 45, 180)
#: An earlier snapshot teaches if at least so many days of its outcome are past.
OUTCOME_DAYS = 60


def seen_from(facts: DataFrame, anchors: Sequence[dt.date], first: int, last: int) -> DataFrame:
    """Repeats each fact for every anchor day that it lies ``first`` to ``last`` days after, with its ``age`` in days."""
    age = F.datediff(F.col("anchor"), F.col("day"))
    days = F.array(*[F.lit(a) for a in anchors]).cast("array<date>")
    return facts.withColumn("anchor", F.explode(days)).withColumn("age", age).where(age.between(-last, -first))


def describe_users(snapshots: DataFrame, spin_totals: DataFrame, purchases: DataFrame, anchors: Sequence[dt.date]) -> DataFrame:
    """Each user of the snapshots of ``anchors``, described by what was known before that day."""

    def recent(value: str, what: str) -> list[Column]:
        return [F.sum(F.when(F.col("age") <= d, F.col(value)).otherwise(0)).cast("double").alias(f"{what}_{d}") for d in RECENT_DAYS]

    per_day = purchases.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("paid"))
    paid = seen_from(per_day, anchors, -KNOWN_DAYS, -1).groupBy("anchor", "user_id").agg(
        *recent("n", "purchases"), *recent("paid", "paid"), F.min("age").alias("last_purchase")
    )
    per_day = spin_totals.distinct().groupBy("user_id", "day").agg(F.sum("bet_total").alias("wager"), F.lit(1).alias("played"))
    played = seen_from(per_day, anchors, -KNOWN_DAYS, -1).groupBy("anchor", "user_id").agg(
        *recent("wager", "wager"), *recent("played", "days"), F.min("age").alias("last_play")
    )
    known = snapshots.withColumnRenamed("day", "anchor").where(F.col("anchor").isin(list(anchors))).dropDuplicates(["anchor", "user_id"])
    known = known.withColumn("never_paid", F.isnull("purchase_recency").cast("int"))
    rows = known.join(paid, ["anchor", "user_id"], "left").join(played, ["anchor", "user_id"], "left")
    far = F.lit(2 * KNOWN_DAYS)
    gaps = {c: F.least(F.coalesce(F.col(c), far), far) for c in ("last_purchase", "last_play", "purchase_recency", "login_recency")}
    rows = rows.withColumns(gaps)
    values = [c for c in rows.columns if c not in ("anchor", "user_id")]
    return rows.select("anchor", "user_id", *[F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(c) for c in values])


def purchase_propensity(snapshots: DataFrame, spin_totals: DataFrame, purchases: DataFrame,
                        cfg: PromotionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``probability`` of a purchase in the promotion for each user of its snapshot, and whether one was ``bought``.

    Apart from the promotion's own snapshot, only facts from before the anchor
    day are used, so the result can be made on that day. Without an earlier
    purchase, or with nothing else, all users get the share of buyers.
    """
    cal = cfg.calendar
    paid = dedupe_events(purchases.where(F.col("status") == 1).select("event_id", "user_id", "day", "amount"))
    past = F.col("day") < F.lit(cal.snapshot_day)
    latest = cal.snapshot_day - dt.timedelta(days=OUTCOME_DAYS)
    earlier = [r["day"] for r in snapshots.where(F.col("day") <= F.lit(latest)).select("day").distinct().collect()]
    users = describe_users(snapshots, spin_totals.where(past), paid.where(past), [*earlier, cal.snapshot_day])
    buyers = seen_from(paid.where(past), earlier, 0, cal.window_days - 1).select("anchor", "user_id").distinct()
    names = [c for c in users.columns if c not in ("anchor", "user_id")]
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(users).select("anchor", "user_id", "features")
    rows = stage(rows, "described-users")
    lessons = rows.where(F.col("anchor") < F.lit(cal.snapshot_day)).join(
        buyers.withColumn("label", F.lit(1.0)), ["anchor", "user_id"], "left").fillna(0.0, ["label"])
    now = rows.where(F.col("anchor") == F.lit(cal.snapshot_day))
    n, share = lessons.agg(F.count("*"), F.avg("label")).first()
    if n == 0 or share in (0.0, 1.0):
        rated = now.select("user_id", F.lit(float(share or 0)).alias("probability"))
    else:
        model = LogisticRegression(regParam=0.01, maxIter=100).fit(lessons)
        rated = model.transform(now).select("user_id", vector_to_array("probability")[1].alias("probability"))
    promotion = F.col("day").between(F.lit(cal.promo_start), F.lit(cal.promo_end))
    bought = paid.where(promotion).select("user_id", F.lit(True).alias("bought")).distinct()
    return rated.join(bought, "user_id", "left").fillna(False, ["bought"])


def run_purchase_propensity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of a promotion purchase for each user of the anchor day's snapshot."""
    wh = Warehouse(spark, base_dir)
    return purchase_propensity(wh.user_snapshot, wh.spin_totals, wh.purchases)
