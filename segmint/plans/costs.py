"""What the promotion's rewards cost, and the token settings on one sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, PromotionSettings
from ..operators.facts import dedupe_events, tasks_for
from ..sources.schemas import MEDAL_VALUES
from ..sources.sinks import materialize, table_path
from ..sources.tables import Warehouse, scan_period
from .rewards import rewards_job, stored_ledger
from .segmentation import stored_segments
from .tokens import Tokens, rankup_token_table

TIERS = ["silver", "gold", "platinum", "diamond"]
RARITIES = ["common", "rare", "epic"]


def medal_cost(ledger: DataFrame, medal_values: DataFrame) -> DataFrame:
    """Coin value of the medals per segment and day; a missing value counts 0."""
    medals = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rarity"), F.col(f"{r}_total").alias("medals")) for r in RARITIES
    ]))
    values = medal_values.groupBy("segment", "rarity").agg(F.max("coins").alias("coins"))
    totals = (
        ledger.select("segment", "day", medals.alias("m"))
        .groupBy("segment", "day", "m.rarity")
        .agg(F.sum("m.medals").alias("medals"))
    )
    return totals.join(F.broadcast(values), ["segment", "rarity"], "left").groupBy("segment", "day").agg(
        F.sum(F.coalesce(F.col("medals") * F.col("coins"), F.lit(0)).cast("double")).alias("medal_coins")
    )


def token_cost(ledger: DataFrame, token_settings: DataFrame) -> DataFrame:
    """Coin value of the tokens and purchased coins per segment and day."""
    plays = token_settings.groupBy("segment").agg(F.max("bet_1").alias("bet_1"), F.max("ev_1").alias("ev_1"))
    value = F.try_divide(F.col("tokens").cast("double"), F.col("bet_1").cast("double")) * F.col("ev_1")
    totals = ledger.groupBy("segment", "day").agg(F.sum("tokens").alias("tokens"), F.sum("coins").alias("coins"))
    return totals.join(F.broadcast(plays), "segment", "left").select(
        "segment", "day", F.coalesce(value, F.lit(0.0)).alias("token_coins"),
        F.coalesce(F.col("coins").cast("double"), F.lit(0.0)).alias("purchased_coins"),
    )


def paid_wager(spins: DataFrame, segments: DataFrame, cfg: PromotionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Wager of paid promotion spins per segment and day; users without a segment count as segment 1."""
    cal = cfg.calendar
    paid = scan_period(spins, cal.promo_start, cal.promo_end).where("bet > 0")
    paid = dedupe_events(paid, tasks=tasks_for(paid))
    # Per user and day first, so a busy account sends few rows to the join.
    daily = paid.groupBy("user_id", "day").agg(F.sum("bet").alias("bet"))
    return daily.join(segments.select("user_id", "segment"), "user_id", "left").groupBy(
        F.coalesce("segment", F.lit(1)).alias("segment"), "day"
    ).agg(F.sum("bet").alias("wager"))


def segment_reward_cost(medals: DataFrame, tokens: DataFrame, wager: DataFrame) -> DataFrame:
    """Cost of the rewards of each segment and day against wager and purchases, sorted by both."""
    keys = ["segment", "day"]
    rows = medals.join(tokens, keys, "full").join(wager, keys, "full")
    cost = F.col("medal_coins") + F.col("token_coins")
    return rows.select(
        F.col("segment").cast("int").alias("segment"), "day",
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("medal_coins", "token_coins", "purchased_coins")],
        F.coalesce("wager", F.lit(0)).cast("long").alias("wager"),
    ).withColumns({
        "cost_to_wager": F.try_divide(cost, F.col("wager").cast("double")),
        "cost_to_purchases": F.try_divide(cost, F.col("purchased_coins")),
    }).orderBy(*keys)


def token_settings_sheet(token_settings: DataFrame) -> DataFrame:
    """One row per segment: odds and tokens by chest tier, and rank-up tokens by figure and rank."""
    tiers = [
        F.avg(F.when(F.col("tier") == t, F.col(source).cast("double"))).alias(f"{out}_{t}")
        for source, out in (("token_probability", "probability"), ("tokens", "tokens")) for t in TIERS
    ]
    ranks = [
        F.avg(F.when((F.col("item_id") == f) & (F.col("rank") == r), F.col("tokens").cast("double"))).alias(f"rankup_{f}_{r}")
        for f in range(9, 17) for r in range(1, 6)
    ]
    rankups = rankup_token_table(token_settings).groupBy("segment").agg(*ranks)
    sheet = token_settings.groupBy(F.col("segment").cast("int").alias("segment")).agg(*tiers)
    return sheet.join(rankups, "segment", "left").orderBy("segment")


def run_segment_reward_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coin value of medals and tokens per segment and day, against wager and purchases."""
    wh = Warehouse(spark, base_dir)
    segments = stored_segments(spark, base_dir)
    ledger = stored_ledger(spark, base_dir)
    tokens = Tokens(wh, rewards=rewards_job(spark, base_dir, segments), stage=lambda name: table_path(spark, base_dir, name))
    grants = materialize(tokens.token_ledger, table_path(spark, base_dir, "token_ledger"))
    values = spark.read.schema(MEDAL_VALUES).parquet(wh.path("medal_values"))
    return segment_reward_cost(
        medal_cost(ledger, values), token_cost(grants, wh.token_settings), paid_wager(wh.spins, segments)
    )


def run_token_settings_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The promotion's token settings as one sheet."""
    return token_settings_sheet(Warehouse(spark, base_dir).token_settings)
