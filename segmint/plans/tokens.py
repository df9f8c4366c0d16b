"""Token grants and their cost: purchase, spin and rank-up tokens, the token
ledger, active wagers, payout and discount reports, and checks of the token
settings."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, FIGURE_RARITY, PromotionSettings
from ..functions.expressions import sample_by_rate, uniform_draw
from ..operators.aggregates import active_totals, approx_median, order_report, quantile_report
from ..operators.calibration import allocate_budget
from ..operators.facts import dedupe_events, union_events
from ..operators.joins import level_multipliers, lookup_with_default, settings
from ..sources.sinks import materialize, table_path, write_delimited
from ..sources.tables import Warehouse
from .rewards import Rewards, rewards_job

RANKUP_COLUMNS = ["segment", "item_id", "rank", "tokens"]


def segment_values(token_settings: DataFrame) -> DataFrame:
    """Reel bets, expected values and rank-up plays per segment.

    These repeat across a segment's tiers, so any row gives them.
    """
    cols = ["rankup_plays", "bet_1", "bet_2", "bet_3", "ev_1", "ev_2", "ev_3"]
    return token_settings.groupBy("segment").agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def rankup_token_table(token_settings: DataFrame, cfg: PromotionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Tokens per segment, figure and rank, sharing each segment's rank-up budget by weight.

    ``tokens = ceil(weight / total weight * rankup_plays * bet_2)``, with a floor
    of ``ceil(bet_1 / 3)`` on rank 1 of the floor figures. Rows are generated
    per segment with ``explode``; no join is needed, and the budget is shared
    with the window allocator of :mod:`segmint.operators.calibration`.
    """
    weights = dict(cfg.rank_weight)
    figures = F.array(*[
        F.struct(F.lit(i).alias("item_id"), F.lit(weights[r]).alias("w")) for i, r in sorted(FIGURE_RARITY.items())
    ])
    vals = segment_values(token_settings)
    rows = vals.select(
        "segment", "rankup_plays", "bet_1", "bet_2", F.explode(figures).alias("_f"),
    ).select("segment", "rankup_plays", "bet_1", "bet_2", "_f.item_id", "_f.w").withColumn(
        "rank", F.explode(F.sequence(F.lit(1), F.lit(cfg.ranks)))
    ).withColumns({
        "weight": F.col("rank").cast("double") * F.col("w"),
        "_budget": F.col("rankup_plays") * F.col("bet_2"),
    })
    floor = F.when(
        (F.col("rank") == 1) & F.col("item_id").isin(*cfg.floor_figures),
        F.ceil(F.col("bet_1") / F.lit(cfg.floor_divisor)),
    )
    shared = allocate_budget(rows, ["segment"], "weight", "_budget", floor, out="tokens")
    return shared.select(
        F.col("segment").cast("int").alias("segment"),
        F.col("item_id").cast("int").alias("item_id"),
        F.col("rank").cast("int").alias("rank"),
        "weight",
        F.col("tokens").cast("long").alias("tokens"),
    )


def token_settings_checks(token_settings: DataFrame, cfg: PromotionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Two checks per segment: starter tokens cover one reel-1 play; the cap exceeds any spin grant."""
    table = rankup_token_table(token_settings, cfg)
    starter = table.where((F.col("rank") == 1) & F.col("item_id").isin(*cfg.floor_figures)).groupBy("segment").agg(
        F.sum("tokens").cast("double").alias("value")
    )
    vals = segment_values(token_settings)
    largest = token_settings.groupBy("segment").agg(F.max("tokens").cast("double").alias("value"))
    tutorial = vals.join(starter, "segment", "left").select(
        "segment", F.lit("tutorial_tokens").alias("check"), "value", F.col("bet_1").cast("double").alias("limit"),
    )
    cap = vals.join(largest, "segment", "left").select(
        "segment", F.lit("max_cap").alias("check"), "value", (F.lit(10.0) * F.col("bet_3")).alias("limit"),
    )
    return tutorial.withColumn("passed", F.col("value") >= F.col("limit")).unionByName(
        cap.withColumn("passed", F.col("limit") > F.col("value"))
    ).select(F.col("segment").cast("int").alias("segment"), "check", "value", "limit", "passed")


class Tokens:
    """Token grants and cost reports of one promotion."""

    def __init__(self, wh: Warehouse, cfg: PromotionSettings = DEFAULT_SETTINGS, rewards: Rewards | None = None,
                 stage: Callable[[str], str] | None = None):
        self.wh = wh
        self.cfg = cfg
        self.cal = cfg.calendar
        self.rewards = rewards or Rewards(wh, cfg)
        self._stage = stage

    @cached_property
    def segments(self) -> DataFrame:
        return self.rewards.segments

    def with_segment(self, df: DataFrame) -> DataFrame:
        return lookup_with_default(df, self.segments, "user_id", "segment", self.cfg.default_segment)

    @cached_property
    def purchase_tokens(self) -> DataFrame:
        """Tokens and coins of each successful promotion purchase."""
        c = self.cfg
        p = self.rewards.promo_purchases.withColumn("price", F.round(F.col("amount"), 0).cast("int"))
        offers = settings(self.wh.offers.select(F.col("price").alias("_price"), F.col("tokens")))
        lv = settings(level_multipliers(self.wh.levels, c.level_platform, c.level_group))
        j = p.join(offers, F.col("price") == F.col("_price"), "left").join(lv, "level", "left")
        out = self.with_segment(j)
        return out.select(
            "event_id", "user_id", "day", F.col("segment").cast("int").alias("segment"), "price", "tokens",
            (F.col("offer_coins").cast("double") * F.col("multiplier")).alias("coins"),
        )

    def token_winners(self, spin_rewards: DataFrame) -> DataFrame:
        """The winning spins whose token draw wins as well, with their ``tokens``."""
        ts = settings(
            self.wh.token_settings.select("segment", "tier", "token_probability", "tokens")
            .dropDuplicates(["segment", "tier"])
        )
        j = spin_rewards.join(ts, ["segment", "tier"], "inner")
        return j.where(sample_by_rate(uniform_draw("event_id", "token", self.cfg.seed), "token_probability"))

    def spin_tokens_of(self, spin_rewards: DataFrame) -> DataFrame:
        return self.token_winners(spin_rewards).select("event_id", "user_id", "day", "segment", "tier", "tokens")

    @cached_property
    def spin_tokens(self) -> DataFrame:
        """Tokens of winning spins, by segment and reward tier."""
        return self.spin_tokens_of(self.rewards.spin_rewards)

    @cached_property
    def rankup_token_table(self) -> DataFrame:
        return rankup_token_table(self.wh.token_settings, self.cfg)

    @cached_property
    def rankup_tokens(self) -> DataFrame:
        """Tokens of the current promotion's figure rank-ups, whatever their date."""
        c = self.cfg
        ev = dedupe_events(
            self.wh.play_events.select("event_id", "user_id", "day", "kind", "item_id", "rank", "promo_id", "action")
            .where((F.col("kind") == "rank_up") & (F.col("action") == c.rankup_action)
                   & (F.col("promo_id") == c.rankup_promo_id))
        )
        j = self.with_segment(ev).join(settings(self.rankup_token_table.drop("weight")),
                                       ["segment", "item_id", "rank"], "inner")
        return j.select("event_id", "user_id", "day", F.col("segment").cast("int").alias("segment"),
                        "item_id", "rank", "tokens")

    def ledger_of(self, purchase: DataFrame, spin: DataFrame, rankup: DataFrame) -> DataFrame:
        return union_events(
            {"deposit": purchase, "spin": spin, "rank_up": rankup},
            ["event_id", "user_id", "day", "segment", "tokens", "price", "coins"],
            types={"price": "int", "coins": "double"},
        )

    @cached_property
    def token_ledger(self) -> DataFrame:
        """All token grants of the promotion."""
        return self.ledger_of(self.purchase_tokens, self.spin_tokens, self.rankup_tokens)

    @cached_property
    def active_wagers(self) -> DataFrame:
        """Bets and wager of users with more than the minimum of paid promotion spins."""
        spins = self.rewards.promo_spins.where(F.col("bet") > 0)
        return active_totals(spins, "user_id", "bet", self.cfg.active_min_bets)

    def heaviest_accounts(self, k: int = 20) -> DataFrame:
        """The ``k`` accounts with the most promotion spins, with their share of spins and wager.

        Spins and wager are summed per user with map-side combining; the top
        ``k`` is taken per partition and merged, so no task sees more than its
        own users. The two table totals reach the driver as numbers only.
        """
        spins = self.rewards.promo_spins
        per_user = spins.groupBy("user_id").agg(
            F.count(F.lit(1)).alias("spins"), F.sum("bet").alias("wager")
        )
        totals = per_user.agg(F.sum("spins").alias("s"), F.sum("wager").alias("w")).first()
        top = per_user.orderBy(F.desc("spins"), F.asc("user_id")).limit(k)
        order = Window.orderBy(F.desc("spins"), F.asc("user_id"))
        return top.select(
            F.row_number().over(order).cast("int").alias("rank"),
            "user_id", "spins", F.col("wager").cast("long").alias("wager"),
            F.try_divide(F.col("spins").cast("double"), F.lit(float(totals["s"] or 0))).alias("spin_share"),
            F.try_divide(F.col("wager").cast("double"), F.lit(float(totals["w"] or 0))).alias("wager_share"),
        )

    def payout_report_of(self, spin_tokens: DataFrame) -> DataFrame:
        """Spread by segment of spin-token value relative to wager for active players."""
        c = self.cfg
        per_user = spin_tokens.groupBy("user_id").agg(F.sum("tokens").alias("tokens")).where(F.col("tokens") > 0)
        j = self.with_segment(per_user.join(self.active_wagers, "user_id", "inner")).join(
            settings(segment_values(self.wh.token_settings).select("segment", "bet_1", "ev_1")), "segment", "left"
        )
        payout = F.round(
            F.try_divide(F.col("ev_1") * F.try_divide(F.col("tokens").cast("double"), F.col("bet_1").cast("double")),
                         F.col("wager").cast("double")),
            c.payout_digits,
        )
        per_user = j.select("segment", payout.alias("payout"))
        if self._stage is not None:
            per_user = materialize(per_user, self._stage("payouts"))
        report = quantile_report(
            per_user, ["segment"],
            [("payout", [0.05, 0.5, 0.95, 0.99], ["p05", "p50", "p95", "p99"])],
            [F.count(F.lit(1)).alias("users")],
        )
        return report.select(F.col("segment").cast("int").alias("segment"), "users", "p05", "p50", "p95", "p99")

    @cached_property
    def payout_report(self) -> DataFrame:
        return self.payout_report_of(self.spin_tokens)

    def discount_report_of(self, ledger: DataFrame) -> DataFrame:
        """Median token value against purchases and wager, by segment, for paying users."""
        c = self.cfg
        dep = F.col("source") == "deposit"
        per_user = ledger.groupBy("user_id").agg(
            F.sum("tokens").alias("all_tokens"),
            F.sum(F.when(dep, F.col("tokens"))).alias("bought"),
            F.sum(F.when(dep, F.col("coins"))).alias("coins"),
            F.sum(F.when(dep, F.col("price"))).alias("spent"),
        ).where(F.col("spent") > F.lit(c.discount_min_spent))
        vals = settings(segment_values(self.wh.token_settings).select("segment", "bet_1", "ev_1"))
        j = (
            self.with_segment(per_user)
            .join(vals, "segment", "left")
            .join(self.active_wagers.select("user_id", "wager"), "user_id", "left")
        )

        def value(t: F.Column) -> F.Column:
            return F.try_divide(t.cast("double"), F.col("bet_1").cast("double")) * F.col("ev_1")

        return j.groupBy("segment").agg(
            F.count(F.lit(1)).alias("users"),
            approx_median(F.col("all_tokens").cast("double")).alias("median_tokens"),
            approx_median(F.try_divide(value(F.col("bought")), F.col("coins"))).alias("median_purchase_discount"),
            approx_median(F.try_divide(value(F.col("all_tokens")), F.col("coins"))).alias("median_discount"),
            approx_median(value(F.col("all_tokens"))).alias("median_value"),
            approx_median(F.try_divide(value(F.col("all_tokens")), F.col("wager").cast("double")))
            .alias("median_value_to_wager"),
        ).withColumn("segment", F.col("segment").cast("int"))

    @cached_property
    def discount_report(self) -> DataFrame:
        return self.discount_report_of(self.token_ledger)


def _tokens(spark: SparkSession, base_dir: str) -> Tokens:
    return Tokens(Warehouse(spark, base_dir))


def tokens_job(spark: SparkSession, base_dir: str) -> Tokens:
    """Token grants over the stored segment table."""
    return Tokens(Warehouse(spark, base_dir), rewards=rewards_job(spark, base_dir),
                  stage=lambda name: table_path(spark, base_dir, name))


def _stored(spark: SparkSession, base_dir: str, name: str, df: DataFrame) -> DataFrame:
    return materialize(df, table_path(spark, base_dir, name))


def run_purchase_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens and coins of each successful promotion purchase."""
    return tokens_job(spark, base_dir).purchase_tokens


def run_spin_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens granted to winning spins."""
    return tokens_job(spark, base_dir).spin_tokens


def run_rankup_token_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token grant per segment, figure and rank."""
    return rankup_token_table(Warehouse(spark, base_dir).token_settings)


def run_rankup_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of the current promotion's rank-ups."""
    return tokens_job(spark, base_dir).rankup_tokens


def run_token_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """All token grants; stores each source's grant table and the union."""
    t = tokens_job(spark, base_dir)
    purchase = _stored(spark, base_dir, "purchase_tokens", t.purchase_tokens)
    spin = _stored(spark, base_dir, "spin_tokens", t.spin_tokens)
    rankup = _stored(spark, base_dir, "rankup_tokens", t.rankup_tokens)
    return _stored(spark, base_dir, "token_ledger", t.ledger_of(purchase, spin, rankup))


def run_active_wagers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bets and wager of users with more than 1,000 paid promotion spins."""
    return _tokens(spark, base_dir).active_wagers


def run_hot_user_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 accounts with the most promotion spins and their share of spins and wager."""
    return _tokens(spark, base_dir).heaviest_accounts(20)


def run_payout_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread by segment of spin-token value relative to wager."""
    return order_report(tokens_job(spark, base_dir).payout_report, [("segment", True)])


def run_discount_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median token value relative to purchases and wager by segment."""
    return order_report(tokens_job(spark, base_dir).discount_report, [("segment", True)])


def run_token_settings_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-segment checks of the token settings."""
    return token_settings_checks(Warehouse(spark, base_dir).token_settings)


def export_rankup_tokens(spark: SparkSession, table: DataFrame, path: str) -> DataFrame:
    """Export the rank-up token table as CSV with a header and read the export back."""
    written = write_delimited(table, path, RANKUP_COLUMNS)
    back = spark.read.option("header", True).schema(
        "segment INT, item_id INT, rank INT, tokens BIGINT"
    ).csv(written)
    return back


def run_export_rankup_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rank-up token table exported as CSV and read back."""
    table = rankup_token_table(Warehouse(spark, base_dir).token_settings)
    return export_rankup_tokens(spark, table, table_path(spark, base_dir, "rankup_tokens_csv"))

