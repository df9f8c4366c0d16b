"""How players play and pay over time: sessions, play around purchases, and payers by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, PromotionSettings
from ..functions.expressions import epoch_micros
from ..operators.facts import dedupe_events
from ..operators.windows import sessions
from ..sources.tables import Warehouse, scan_period
from .rewards import rewards_job
from .segmentation import AMOUNT

DAY_MICROS = 24 * 3600 * 1_000_000
#: Spins that one task sorts into sessions, on average.
TASK_SPINS = 200_000


def play_sessions(spins: DataFrame, spin_rewards: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's playing sessions with their spins, wager and rewards.

    A spin more than ``gap_minutes`` after the user's previous one opens a
    session. Rewards join by their own time, which is that of their spin, so
    they need no join with the spins.
    """
    nothing = F.lit(0).cast("long")
    played = spins.select("user_id", "ts", "event_id", F.lit(1).cast("long").alias("spins"), F.col("bet").alias("wager"), nothing.alias("rewards"))
    won = spin_rewards.select("user_id", "ts", "event_id", nothing.alias("spins"), nothing.alias("wager"), F.lit(1).cast("long").alias("rewards"))
    return sessions(played.unionByName(won), "user_id", "ts", gap_minutes * 60, ["spins", "wager", "rewards"],
                    copies_by=["event_id", "rewards"], tasks=max(16, spins.count() // TASK_SPINS))


def play_around_purchases(purchases: DataFrame, spins: DataFrame) -> DataFrame:
    """Spins and wager of the buyer in the 24 hours before and after each purchase.

    Spins are dealt by user and day, so a busy player's are spread over many
    tasks. A purchase divides its own day, and the moments a day before and
    after it divide the days beside. What lies before each of these moments is
    a running total, so the work grows with the spins of a day, not with
    their square.
    """
    bought = dedupe_events(purchases).select("event_id", "user_id", "ts", "amount", epoch_micros("ts").alias("_t"))
    day = F.floor(F.col("_t") / DAY_MICROS)
    moments = bought.withColumn("_step", F.explode(F.array(*[F.lit(n) for n in (-1, 0, 1)])))
    moments = moments.withColumn("_t", F.col("_t") + F.col("_step") * DAY_MICROS).withColumn("_day", day)
    played = spins.select("event_id", "user_id", "bet", epoch_micros("ts").alias("_t")).withColumn("_day", day)
    played = played.join(moments.select("user_id", "_day").distinct(), ["user_id", "_day"], "left_semi")
    played = played.dropDuplicates(["user_id", "_day", "event_id"]).drop("event_id").withColumn("_spin", F.lit(1))
    rows = played.unionByName(moments, allowMissingColumns=True)
    whole = Window.partitionBy("user_id", "_day")
    earlier = whole.orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    sums = {}
    for name, value in (("spins", "_spin"), ("wager", "bet")):
        early = F.coalesce(F.sum(value).over(earlier), F.lit(0))
        late = F.coalesce(F.sum(value).over(whole), F.lit(0)) - early
        sums[f"{name}_before"] = F.when(F.col("_step") == -1, late).when(F.col("_step") == 0, early)
        sums[f"{name}_after"] = F.when(F.col("_step") == 0, late).when(F.col("_step") == 1, early)
    return rows.withColumns(sums).where("_step IS NOT NULL").groupBy("event_id", "user_id", "ts", "amount").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("spins_before", "wager_before", "spins_after", "wager_after")]
    )


def payer_retention(purchases: DataFrame) -> DataFrame:
    """Payers of each starting month who buy in later months, and what they spent by then.

    Months in which nobody of a cohort bought have a row as well.
    """
    paid = dedupe_events(purchases.where(F.col("status") == 1).select("event_id", "user_id", "day", "amount"))
    monthly = paid.groupBy("user_id", F.trunc("day", "month").alias("month")).agg(F.sum("amount").alias("revenue"))
    monthly = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    month_no = F.months_between("month", "cohort").cast("int")
    sums = monthly.groupBy("cohort", month_no.alias("month_no")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("revenue").cast(AMOUNT).alias("revenue"), F.max("month").alias("_month")
    )
    # From here on there is a row per pair of months.
    everywhere = Window.partitionBy()
    sizes = sums.withColumn("_last", F.max("_month").over(everywhere)).where("month_no = 0").select(
        "cohort", F.col("active").alias("payers"),
        F.explode(F.sequence(F.lit(0), F.months_between("_last", "cohort").cast("int"))).alias("month_no"),
    )
    so_far = Window.partitionBy("cohort").orderBy("month_no").rowsBetween(Window.unboundedPreceding, 0)
    filled = sizes.join(sums.drop("_month"), ["cohort", "month_no"], "left").fillna(0, ["active", "revenue"])
    return filled.select(
        "cohort", "month_no", "payers", "active", (F.col("active") / F.col("payers")).alias("retention"),
        F.col("revenue").cast(AMOUNT).alias("revenue"), F.sum("revenue").over(so_far).cast(AMOUNT).alias("revenue_to_date"),
    )


def run_play_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """All spins of all dates as sessions with gaps of at most 30 minutes."""
    return play_sessions(Warehouse(spark, base_dir).spins, rewards_job(spark, base_dir).spin_rewards)


def run_play_around_purchases(spark: SparkSession, base_dir: str, cfg: PromotionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Play in the day before and after each successful promotion purchase."""
    wh, cal = Warehouse(spark, base_dir), cfg.calendar
    purchases = scan_period(wh.purchases, cal.promo_start, cal.promo_end).where(F.col("status") == 1)
    near = F.col("day").between(F.date_sub(F.lit(cal.promo_start), 1), F.date_add(F.lit(cal.promo_end), 1))
    return play_around_purchases(purchases, wh.spins.where(near))


def run_payer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention and revenue of payers by starting month."""
    return payer_retention(Warehouse(spark, base_dir).purchases)
