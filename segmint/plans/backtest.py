"""Back-test of segment targets against the promotion, and bet-size reports.

Promotion play is pre-aggregated per user, level and average bet before any
per-user window, so the weighted median and the level median of a heavy user
work on at most one row per distinct (level, bet size).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, PromotionSettings
from ..functions.expressions import level_bucket
from ..operators.aggregates import (
    approx_median,
    exact_quantiles,
    order_report,
    profile_columns,
    quantile_grid,
    quantile_report,
    ranked_quantiles,
    with_weighted_median_candidate,
)
from ..operators.joins import lookup_with_default, price_lookup, settings
from ..sources.sinks import materialize, table_path
from ..sources.tables import Warehouse
from .rewards import Rewards, with_bet_ratio
from .segmentation import (
    AMOUNT,
    Segmentation,
    attach_ratio_score,
    bet_groups,
    stored_segments,
    successful_purchases,
)

TOP_PROGRESS_Q = [round(0.80 + 0.01 * i, 2) for i in range(21)]
DECILES = [round(0.1 * i, 1) for i in range(11)]


class Backtest:
    """Promotion play and purchases measured against each user's segment target."""

    def __init__(self, wh: Warehouse, cfg: PromotionSettings = DEFAULT_SETTINGS,
                 segmentation: Segmentation | None = None, segments: DataFrame | None = None,
                 stage: Callable[[str], str] | None = None):
        self.wh = wh
        self.cfg = cfg
        self.cal = cfg.calendar
        self.seg = segmentation or Segmentation(wh, cfg)
        self.rewards = Rewards(wh, cfg, self.seg, segments=segments)
        self._stage = stage

    @cached_property
    def player_table(self) -> DataFrame:
        """The per-player back-test, staged once when the reports read it several times."""
        if self._stage is None:
            return self.backtest_segments
        return materialize(self.backtest_segments, self._stage("backtest_players"))

    @cached_property
    def bet_histogram(self) -> DataFrame:
        """Bet counts and wager per user, day, level and average bet of the promotion."""
        g = bet_groups(self.wh.spin_totals, self.cal.promo_start, self.cal.promo_end, ("user_id", "day", "level"))
        return g.select("user_id", "day", "level", "avg_bet", "bet_count", F.col("bet_total").alias("wager"))

    @cached_property
    def weighted_median_ratio(self) -> DataFrame:
        """Bet-count-weighted median bet ratio per user over the promotion."""
        h = with_bet_ratio(self.bet_histogram, self.wh.levels, self.cfg, value="avg_bet")
        kept = h.where(F.col("bet_ratio").isNotNull() & (F.col("bet_count") > 0))
        staged = with_weighted_median_candidate(kept, ["user_id"], "bet_ratio", "bet_count")
        return staged.groupBy("user_id").agg(
            F.max("_median_candidate").alias("median_ratio"),
            F.sum("bet_count").alias("bet_count"),
        )

    @cached_property
    def player_play(self) -> DataFrame:
        """Per promotion player: bets, wager, median level, median ratio and play score."""
        rows = self.wh.spin_totals.where(F.col("bet_total") > 0)
        groups = bet_groups(rows, self.cal.promo_start, self.cal.promo_end, ("user_id", "level"))
        scored = attach_ratio_score(groups, self.wh.levels, self.cfg)
        staged = with_weighted_median_candidate(scored, ["user_id"], "ratio", "bet_count")
        per_user = staged.groupBy("user_id").agg(
            F.sum("bet_count").alias("bet_count"),
            F.sum(F.col("bet_count") * F.col("avg_bet")).alias("wager"),
            F.floor(F.median("level")).cast("int").alias("median_level"),
            F.max("_median_candidate").alias("median_ratio"),
            F.coalesce(F.sum(F.col("bet_count") * F.col("score")), F.lit(0.0)).alias("play_score"),
        )
        return per_user.withColumn("level_bucket", level_bucket("median_level", self.cfg.level_bucket_width))

    @cached_property
    def player_purchases(self) -> DataFrame:
        """Per user: promotion purchase amount, score and coin balance change."""
        p = successful_purchases(
            self.wh.purchases.select("event_id", "user_id", "day", "status", "amount", "balance_before",
                                     "balance_after"),
            self.cal.promo_start, self.cal.promo_end,
        )
        priced = price_lookup(p, self.wh.offers.select("price", "coins"), mode="ceil")
        return priced.groupBy("user_id").agg(
            F.sum("amount").cast(AMOUNT).alias("amount"),
            F.sum(F.coalesce(F.col("coins"), F.lit(0))).alias("_coins"),
            F.sum(F.col("balance_after") - F.col("balance_before")).alias("coin_change"),
        ).withColumn("purchase_score", F.lit(self.cfg.money_to_score) * F.col("_coins")).drop("_coins")

    @cached_property
    def backtest_segments(self) -> DataFrame:
        """Per promotion player: play, purchases, segment target and progress."""
        c = self.cfg
        seg = self.rewards.segments
        targets = settings(self.seg.segment_settings.select("segment", "target"))
        j = self.player_play.join(self.player_purchases, "user_id", "left")
        j = lookup_with_default(j, seg, "user_id", "segment", c.default_segment).join(targets, "segment", "left")
        amount = F.coalesce(F.col("amount"), F.lit(0).cast(AMOUNT))
        pscore = F.coalesce(F.col("purchase_score"), F.lit(0.0))
        total = pscore + F.coalesce(F.col("play_score"), F.lit(0.0))
        staged = j.withColumns({"_amount": amount, "_pscore": pscore, "_total": total})
        return staged.select(
            "user_id", F.col("segment").cast("int").alias("segment"), "bet_count", "wager", "median_level",
            "level_bucket", "median_ratio", "play_score",
            F.col("_amount").cast(AMOUNT).alias("amount"),
            F.col("_pscore").alias("purchase_score"),
            F.coalesce(F.col("coin_change"), F.lit(0)).cast("long").alias("coin_change"),
            F.col("_total").alias("total"),
            "target",
            F.try_divide(F.col("_total"), F.col("target")).alias("progress"),
            F.when(F.col("_total") != 0, F.col("play_score") / F.col("_total")).alias("play_share"),
        )

    def spenders(self) -> DataFrame:
        return self.player_table.where(F.col("amount") > F.lit(self.cfg.backtest_min_amount))

    @cached_property
    def backtest_progress_report(self) -> DataFrame:
        """Median progress and play share by segment for players who spent over the minimum."""
        return quantile_report(
            self.spenders(), ["segment"],
            [("progress", [0.5], ["median_progress"]), ("play_share", [0.5], ["median_play_share"])],
            [F.count(F.lit(1)).alias("players")],
        )

    @cached_property
    def backtest_level_share(self) -> DataFrame:
        """Median play share by level bucket for players who spent over the minimum."""
        return quantile_report(
            self.spenders(), ["level_bucket"], [("play_share", [0.5], ["median_play_share"])],
            [F.count(F.lit(1)).alias("players")],
        )

    @cached_property
    def backtest_top_progress(self) -> DataFrame:
        """Upper progress quantiles per segment."""
        q = ranked_quantiles(self.player_table, ["segment"], "progress", TOP_PROGRESS_Q, out="_q")
        probs = F.array(*[F.lit(p) for p in TOP_PROGRESS_Q])
        return q.select(
            "segment", F.posexplode(F.arrays_zip(probs.alias("p"), F.col("_q").alias("v"))).alias("_i", "_pv")
        ).select("segment", F.col("_pv.p").alias("q"), F.col("_pv.v").alias("progress"))

    @cached_property
    def backtest_ratio_spread(self) -> DataFrame:
        """Spread of players' median bet ratio by segment."""
        return quantile_report(
            self.player_table, ["segment"],
            [("median_ratio", [0.05, 0.10, 0.90, 0.95], ["p05", "p10", "p90", "p95"])],
            [F.count(F.lit(1)).alias("players"), F.max("median_ratio").alias("max_ratio")],
        ).select("segment", "players", "p05", "p10", "p90", "p95", "max_ratio")

    @cached_property
    def level_quantiles(self) -> DataFrame:
        """Exact quantiles of promotion bet size per level with count and maximum."""
        s = self.rewards.promo_spins.where((F.col("bet") > 0) & F.col("level").isNotNull())
        agg = s.groupBy("level").agg(
            F.count(F.lit(1)).alias("n"), F.max("bet").alias("max_bet"),
            exact_quantiles("bet", [0.05, 0.5, 0.95]).alias("_q"),
        )
        return agg.select("level", "n", "max_bet", *[F.col("_q")[i].alias(n) for i, n in
                                                   enumerate(["p05", "p50", "p95"])])

    @cached_property
    def ratio_deciles(self) -> DataFrame:
        """Whole-table deciles of the promotion spin bet ratio."""
        return quantile_grid(self.rewards.bet_ratios, [], "bet_ratio", DECILES, "q", "value")

    @cached_property
    def approx_segment_medians(self) -> DataFrame:
        """Approximate medians of bets and bet ratios per segment."""
        r = lookup_with_default(self.rewards.bet_ratios, self.rewards.segments,
                                "user_id", "segment", self.cfg.default_segment, hot=self.rewards.hot_spin_users)
        return r.groupBy("segment").agg(
            F.count(F.lit(1)).alias("n"),
            approx_median("bet").alias("median_bet"),
            approx_median("bet_ratio").alias("median_ratio"),
        ).withColumn("segment", F.col("segment").cast("int"))

    @cached_property
    def profile_purchases(self) -> DataFrame:
        """Column profile of purchase amounts, coins and levels."""
        return profile_columns(self.wh.purchases, ["amount", "offer_coins", "level"])


def _bt(spark: SparkSession, base_dir: str) -> Backtest:
    return Backtest(Warehouse(spark, base_dir))


def backtest_job(spark: SparkSession, base_dir: str) -> Backtest:
    """The back-test over the stored segment table, staging the per-player table for the reports."""
    return Backtest(Warehouse(spark, base_dir), segments=stored_segments(spark, base_dir),
                    stage=lambda name: table_path(spark, base_dir, name))


def run_bet_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bet counts per user, day, level and average bet over the promotion."""
    return _bt(spark, base_dir).bet_histogram


def run_weighted_median_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted median bet ratio per user over the promotion."""
    return _bt(spark, base_dir).weighted_median_ratio


def run_backtest_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per promotion player: play, purchases, target and progress."""
    return backtest_job(spark, base_dir).backtest_segments


def run_backtest_progress_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median progress and play share by segment for spenders."""
    return order_report(backtest_job(spark, base_dir).backtest_progress_report, [("segment", True)])


def run_backtest_level_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median play share by level bucket for spenders."""
    return order_report(backtest_job(spark, base_dir).backtest_level_share, [("level_bucket", True)])


def run_backtest_top_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upper progress quantiles per segment."""
    return backtest_job(spark, base_dir).backtest_top_progress


def run_backtest_ratio_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread of median bet ratio by segment."""
    return backtest_job(spark, base_dir).backtest_ratio_spread


def run_level_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact bet quantiles per level."""
    return _bt(spark, base_dir).level_quantiles


def run_ratio_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deciles of the promotion spin bet ratio."""
    return _bt(spark, base_dir).ratio_deciles


def run_approx_segment_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate medians of bets and ratios per segment."""
    return backtest_job(spark, base_dir).approx_segment_medians


def run_profile_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of purchase amounts, coins and levels."""
    return _bt(spark, base_dir).profile_purchases

