"""Spin odds before launch: the hit factor that meets a payout target, and what other odds would cost.

A hit factor multiplies the number of spins that one win takes. Draws don't
change with it, so a spin that wins at some factor also wins at all lower ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, PromotionSettings
from ..functions.expressions import tier_from_draw, uniform_draw
from ..operators.facts import dedupe_events
from ..operators.joins import settings
from ..sources.schemas import MEDAL_VALUES
from ..sources.sinks import stage
from ..sources.tables import Warehouse, scan_period
from .costs import medal_cost, paid_wager, segment_reward_cost, token_cost
from .progress import cumulative_medals, derive_thresholds, progression
from .rewards import Rewards, daily_grants, exclusive_spin_bands, hits_rate, match_spin_band, with_bet_ratio
from .segmentation import stored_segments
from .tokens import Tokens, segment_values

#: Spin tokens should be worth this share of the wager.
TARGET_PAYOUT = 0.005
SPIN_COLUMNS = ("event_id", "user_id", "ts", "day", "level", "bet")


def token_chances(tokens: Tokens) -> DataFrame:
    """Promotion spins that get tokens if they win: ``segment``, ``tokens``, ``needed`` and whether one ``wins`` now.

    A spin wins at each hit factor below ``1 / needed``.
    """
    rewards, cfg = tokens.rewards, tokens.cfg
    spins = scan_period(tokens.wh.spins.select(*SPIN_COLUMNS), cfg.calendar.promo_start, cfg.calendar.promo_end)
    rated = with_bet_ratio(dedupe_events(spins.where("bet > 0")), tokens.wh.levels, cfg)
    banded = match_spin_band(rewards.with_segment(rated, rewards.hot_spin_users), exclusive_spin_bands(rewards.reward_odds))
    drawn = banded.where("hit_rate > 0").withColumns({
        "hit": uniform_draw("event_id", "hit", cfg.seed),
        "tier": tier_from_draw(uniform_draw("event_id", "tier", cfg.seed)),
    })
    return tokens.token_winners(drawn).where("tokens > 0").select(
        "segment", "tokens", (F.col("hit") * F.col("hit_rate")).alias("needed"), hits_rate().alias("wins")
    )


def payout(tokens: str) -> Column:
    """Worth of ``tokens`` relative to the wager; tokens of a segment without a reel bet are worth nothing."""
    worth = F.try_divide(F.col(tokens).cast("double"), F.col("bet_1").cast("double")) * F.col("ev_1")
    return F.coalesce(worth, F.lit(0.0)) / F.col("wager")


def tune_spin_odds(chances: DataFrame, wagers: DataFrame, token_settings: DataFrame, target: float = TARGET_PAYOUT) -> DataFrame:
    """The payout of each segment now, and the smallest hit factor at which it is within ``target``.

    ``chances`` comes from :func:`token_chances` and is read several times, so
    it should be a stored table. ``wagers`` has the ``wager`` per ``segment``.
    The factor is null if even a win on every spin stays within the target.

    Tokens are summed from the surest winner on, until the payout exceeds the
    target. The place is found in parts: first among ranges of ``needed`` a
    thousandth wide, then among a thousand parts of the range found, then among
    its rows. So no task sorts the spins of a whole segment.
    """
    plays = settings(segment_values(token_settings).select("segment", "bet_1", "ev_1"))
    limits = wagers.join(plays, "segment", "left")
    surest = F.lit(-(2**40))
    ranges = [F.coalesce(F.floor(F.log2("needed") * 2**bits), surest) for bits in (10, 20)]
    rows = chances.withColumn("_before", F.lit(0).cast("long"))
    in_order = Window.partitionBy("segment").orderBy("_part")
    for part in (*ranges, F.col("needed")):
        rows = rows.withColumn("_part", part)
        sums = rows.groupBy("segment", "_part").agg(F.sum("tokens").alias("_own"), F.max("_before").alias("_before"))
        sums = sums.withColumn("_total", F.col("_before") + F.sum("_own").over(in_order))
        over = sums.join(F.broadcast(limits), "segment").where(payout("_total") > target)
        first = over.groupBy("segment").agg(F.min(F.struct("_part", (F.col("_total") - F.col("_own")).alias("_before"))).alias("_f"))
        first = stage(first.select("segment", "_f.*"), "payout-crossing")
        rows = rows.drop("_before").join(F.broadcast(first), ["segment", "_part"])
    # Rounded up by a hair, so that the spin at the limit surely loses.
    factor = F.when(F.col("_part") > 0, (1 + 2.0**-50) / F.col("_part"))
    now = chances.where("wins").groupBy("segment").agg(F.sum("tokens").alias("tokens"))
    return limits.join(now, "segment", "left").join(first, "segment", "left").select(
        F.col("segment").cast("int").alias("segment"), F.col("wager").cast("long").alias("wager"),
        payout("tokens").alias("payout_now"), factor.alias("hit_factor"),
    )


def odds_scenarios(wh: Warehouse, segments: DataFrame, medal_values: DataFrame, factors: Sequence[float] = (0.5, 1.0, 2.0),
                   cfg: PromotionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Cost and finished figures per segment if all hit rates were multiplied by each of ``factors``.

    Rewards that don't depend on spin odds are made once. Spins that lose even
    at the lowest factor are dropped once, and the others get their segment, so
    a scenario only compares their draws with its odds.
    """
    likely = Rewards(wh, replace(cfg, hit_factor=min(factors)), segments=segments)
    spins = scan_period(wh.spins.select(*SPIN_COLUMNS), cfg.calendar.promo_start, cfg.calendar.promo_end)
    spins = stage(likely.likely_spins(spins, likely.hot_spin_users, likely.spin_tasks), "likely-winners")
    others = {n: stage(getattr(likely, n), f"scenario-{n}") for n in ("bonus_rewards", "level_rewards", "purchase_rewards")}
    grants = Tokens(wh, cfg, rewards=likely)
    bought, ranked = (stage(t, "scenario-tokens") for t in (grants.purchase_tokens, grants.rankup_tokens))
    wager = stage(paid_wager(wh.spins, segments, cfg), "scenario-wager")
    units = stage(derive_thresholds(wh.segment_rules, wh.chest_pool, cfg), "scenario-units")
    scenarios = None
    for factor in factors:
        rewards = Rewards(wh, replace(cfg, hit_factor=factor), segments=segments)
        won = stage(rewards.winners_of(spins), "scenario-spin-rewards")
        # Numbering the rewards stores them, so the ledger needs no second copy.
        ledger = rewards.ledger_of(others["bonus_rewards"], others["level_rewards"], won, others["purchase_rewards"])
        tokens = grants.ledger_of(bought, grants.spin_tokens_of(won), ranked)
        cost = segment_reward_cost(medal_cost(ledger, medal_values), token_cost(tokens, wh.token_settings), wager)
        totals = cost.groupBy("segment").agg(*[F.sum(c).alias(c) for c in ("medal_coins", "token_coins", "wager")])
        wins = won.groupBy("segment").agg(F.count(F.lit(1)).alias("spin_wins"))
        stages = progression(cumulative_medals(daily_grants(ledger)), segments.select("user_id", "segment"), units, cfg)
        done = stages.where(F.col("stage") == len(cfg.stage_thresholds)).select("segment", "user_id", "item_id").distinct()
        finished = done.groupBy("segment").agg(F.count(F.lit(1)).alias("finished"))
        report = totals.join(wins, "segment", "left").join(finished, "segment", "left").fillna(0, ["spin_wins", "finished"]).select(
            F.lit(float(factor)).alias("hit_factor"), "segment", "spin_wins", "medal_coins", "token_coins", "wager",
            F.try_divide(F.col("medal_coins") + F.col("token_coins"), F.col("wager").cast("double")).alias("cost_to_wager"),
            "finished",
        )
        report = stage(report, "scenario-report")
        scenarios = report if scenarios is None else scenarios.unionByName(report)
    return scenarios


def run_tune_spin_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hit factor per segment at which spin tokens are worth 0.5 % of the wager."""
    wh, segments = Warehouse(spark, base_dir), stored_segments(spark, base_dir)
    chances = stage(token_chances(Tokens(wh, rewards=Rewards(wh, segments=segments))), "token-chances")
    wagers = stage(paid_wager(wh.spins, segments).groupBy("segment").agg(F.sum("wager").alias("wager")), "segment-wagers")
    return tune_spin_odds(chances, wagers, wh.token_settings)


def run_odds_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost and finished figures per segment with spins that win twice as often, as now, and half as often."""
    wh = Warehouse(spark, base_dir)
    medal_values = spark.read.schema(MEDAL_VALUES).parquet(wh.path("medal_values"))
    return odds_scenarios(wh, stored_segments(spark, base_dir), medal_values)
