"""Rewards for recorded promotion events, the reward ledger and its reports.

Each event gets repeatable draws from a hash of its key, so a reward never
depends on partitioning, retries or the order rows arrive in. Odds, bands and
chest contents are fixed-size settings and are broadcast; the only shuffles of
fact rows are the de-duplication on the event key and the lookup of each
user's segment.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import BUNDLE_TIERS, DEFAULT_SETTINGS, FIGURE_RARITY, TIERS, PromotionSettings
from ..functions.expressions import baseline_bet, is_milestone, sample_by_rate, tier_from_draw, uniform_draw
from ..operators.facts import dedupe_events, tasks_for, union_events
from ..operators.joins import (
    assign_from_pool,
    expand_ranges,
    hot_keys,
    level_multipliers,
    lookup_with_default,
    settings,
)
from ..operators.windows import cyclic_index, global_row_number
from ..sources.sinks import materialize, read_days, reuse, table_path, write_period
from ..sources.tables import Warehouse, day_key, month_key, scan_period
from .segmentation import SEGMENT_TABLES, Segmentation, stored_segments

ITEMS = sorted(FIGURE_RARITY)
LEDGER_TABLES = (*SEGMENT_TABLES, "spins", "play_events", "reward_odds", "chest_pool")


def with_bet_ratio(df: DataFrame, levels: DataFrame, cfg: PromotionSettings, value: str = "bet") -> DataFrame:
    """Attach ``baseline`` (the level's expected bet) and ``bet_ratio = value / baseline``."""
    lv = settings(level_multipliers(levels, cfg.level_platform, cfg.level_group))
    return (
        df.join(lv, "level", "left")
        .withColumn("baseline", baseline_bet("level", "multiplier", cfg.base_bet, cfg.starter_levels))
        .withColumn("bet_ratio", F.try_divide(F.col(value).cast("double"), F.col("baseline")))
        .drop("multiplier")
    )


def bundle_rows(code: Column, tiers: dict[str, str] = BUNDLE_TIERS) -> tuple[Column, Column]:
    """Count and tier of a bundle code ``<n><letter>``.

    The count is NULL unless the prefix is a whole number; the tier is
    ``unknown`` for letters outside ``tiers``. Letters compare case-sensitively.
    """
    prefix = F.substr(code, F.lit(1), F.length(code) - 1)
    letter = F.substring(code, -1, 1)
    count = F.when(prefix.rlike(r"^[0-9]+$"), prefix.try_cast("int"))
    tier = None
    for key, name in tiers.items():
        tier = F.when(letter == key, F.lit(name)) if tier is None else tier.when(letter == key, F.lit(name))
    return count, tier.otherwise(F.lit("unknown"))


def expand_bundles(offers: DataFrame) -> DataFrame:
    """One row per chest of each price's bundle: ``price, copy, tier``."""
    count, tier = bundle_rows(F.col("_code"))
    staged = offers.select("price", F.col("bundle_code").alias("_code")).select(
        "price", count.alias("n"), tier.alias("tier")
    )
    return expand_ranges(staged.withColumn("_one", F.lit(1)), "_one", "n", "copy").select(
        "price", F.col("copy").cast("int").alias("copy"), "tier"
    )


def expand_spin_odds(odds: DataFrame) -> DataFrame:
    """Spin odds bands spread to one row per segment of their segment range."""
    spin = odds.where(F.col("trigger") == "spin").distinct()
    return expand_ranges(spin, "segment_lo", "segment_hi", "segment").select(
        F.col("segment").cast("int").alias("segment"), "ratio_lo", "ratio_hi", "hit_rate", *TIERS
    )


def exclusive_spin_bands(odds: DataFrame) -> DataFrame:
    """Spin bands per segment, each carrying the bands that outrank it.

    Bands are closed and may share an edge; a ratio on a shared edge belongs to
    the band with the larger lower bound. Rows listing the same lower bound for
    a segment twice keep one of them. Each band lists the bands of its
    segment with a larger lower bound, so a broadcast join can test the rule in
    its condition and never needs a second pass over the spins.
    """
    spread = expand_spin_odds(odds)
    one = spread.groupBy("segment", "ratio_lo").agg(F.min(F.struct("ratio_hi", "hit_rate", *TIERS)).alias("_b"))
    per_segment = one.select("segment", "ratio_lo", *[F.col(f"_b.{c}").alias(c) for c in ("ratio_hi", "hit_rate", *TIERS)])
    w = Window.partitionBy("segment")
    return per_segment.withColumn(
        "_higher",
        F.filter(
            F.collect_list(F.struct(F.col("ratio_lo").alias("lo"), F.col("ratio_hi").alias("hi"))).over(w),
            lambda b: b["lo"] > F.col("ratio_lo"),
        ),
    )


def match_spin_band(spins: DataFrame, bands: DataFrame) -> DataFrame:
    """Attach each spin's odds band by segment and bet ratio; spins without a band drop."""
    b = settings(bands.withColumnRenamed("segment", "_bseg"))
    r = F.col("bet_ratio")
    cond = (
        (F.col("segment") == F.col("_bseg"))
        & r.between(F.col("ratio_lo"), F.col("ratio_hi"))
        & ~F.exists(F.col("_higher"), lambda h: r.between(h["lo"], h["hi"]))
    )
    return spins.join(b, cond, "inner").drop("_bseg", "_higher")


def hits_rate() -> Column:
    """True when a spin's ``hit`` draw wins at one hit per ``hit_rate`` spins."""
    return sample_by_rate("hit", F.try_divide(F.lit(1.0), F.col("hit_rate")))


def trigger_odds(odds: DataFrame, trigger: str) -> DataFrame:
    """Tier odds of one trigger keyed by its segment.

    A segment listed twice keeps one row (the smallest odds in column order), so
    each event gets exactly one tier.
    """
    rows = odds.where((F.col("trigger") == trigger) & F.col("segment_lo").isNotNull())
    one = rows.groupBy(F.col("segment_lo").alias("segment")).agg(
        F.min(F.struct(*TIERS)).alias("_odds")
    )
    return settings(one.select("segment", *[F.col(f"_odds.{t}").alias(t) for t in TIERS]))


def assign_tier(df: DataFrame, odds: DataFrame, cfg: PromotionSettings, key: str = "event_id") -> DataFrame:
    """Tier from the ``tier`` draw of each event and the odds of its segment."""
    return (
        df.join(odds, "segment", "left")
        .withColumn("tier", tier_from_draw(uniform_draw(key, "tier", cfg.seed)))
        .drop(*TIERS)
    )


def chest_contents(pool: DataFrame) -> DataFrame:
    """Chest contents keyed by tier and slot."""
    cols = [f"item_{i}" for i in ITEMS] + ["common_total", "rare_total", "epic_total"]
    return pool.select("tier", "slot", *cols).dropDuplicates(["tier", "slot"])


class Rewards:
    """Rewards of one promotion for the events of one warehouse."""

    def __init__(self, wh: Warehouse, cfg: PromotionSettings = DEFAULT_SETTINGS,
                 segmentation: Segmentation | None = None, segments: DataFrame | None = None):
        self.wh = wh
        self.cfg = cfg
        self.cal = cfg.calendar
        self.seg = segmentation or Segmentation(wh, cfg)
        self._segments = segments

    @cached_property
    def segments(self) -> DataFrame:
        """Segment per user: the given table, else the segmentation's result."""
        if self._segments is not None:
            return self._segments.select("user_id", "segment")
        return self.seg.segment_users.select("user_id", "segment")

    def with_segment(self, df: DataFrame, hot: DataFrame | None = None) -> DataFrame:
        return lookup_with_default(df, self.segments, "user_id", "segment", self.cfg.default_segment, hot=hot)

    @cached_property
    def hot_spin_users(self) -> DataFrame:
        """Users holding a large share of the promotion's spins (at most four per shuffle partition's share)."""
        parts = int(self.wh.spark.conf.get("spark.sql.shuffle.partitions"))
        # Sampling the raw scan is enough for an estimate and needs no shuffle of the spins.
        raw = scan_period(self.wh.spins.select("user_id", "day"), self.cal.promo_start, self.cal.promo_end)
        return hot_keys(raw, "user_id", share=1.0 / (4 * parts))

    @cached_property
    def spin_tasks(self) -> int | None:
        """Number of tasks for steps that hold the promotion's spins in memory."""
        return tasks_for(scan_period(self.wh.spins.select("day"), self.cal.promo_start, self.cal.promo_end))

    def promo_events(self, df: DataFrame, tasks: int | None = None) -> DataFrame:
        return dedupe_events(scan_period(df, self.cal.promo_start, self.cal.promo_end), tasks=tasks)

    # Spins -----------------------------------------------------------------

    @cached_property
    def promo_spins(self) -> DataFrame:
        cols = ["event_id", "user_id", "ts", "day", "level", "bet"]
        return self.promo_events(self.wh.spins.select(*cols), self.spin_tasks)

    @cached_property
    def bet_ratios(self) -> DataFrame:
        """Each promotion spin's bet relative to its level's baseline bet."""
        return with_bet_ratio(self.promo_spins, self.wh.levels, self.cfg).select(
            "event_id", "user_id", "level", "bet", "baseline", "bet_ratio"
        )

    @cached_property
    def scan_period(self) -> DataFrame:
        """Spin rows of the promotion, repeats kept, with integer day and month keys."""
        s = scan_period(self.wh.spins.select("event_id", "day"), self.cal.promo_start, self.cal.promo_end)
        return s.select("event_id", "day", day_key(F.col("day")).alias("day_key"),
                        month_key(F.col("day")).alias("month_key"))

    @cached_property
    def event_draws(self) -> DataFrame:
        """Three independent repeatable draws per distinct spin event."""
        ids = self.wh.spins.select("event_id").where(F.col("event_id").isNotNull()).distinct()
        s = self.cfg.seed
        return ids.select(
            "event_id",
            uniform_draw("event_id", "hit", s).alias("hit"),
            uniform_draw("event_id", "tier", s).alias("tier"),
            uniform_draw("event_id", "token", s).alias("token"),
        )

    @cached_property
    def reward_odds(self) -> DataFrame:
        """The odds with their hit rates multiplied by the promotion's hit factor."""
        return self.wh.reward_odds.withColumn("hit_rate", F.col("hit_rate") * F.lit(self.cfg.hit_factor))

    def possible_winners(self, spins: DataFrame) -> DataFrame:
        """Paid spins, rated, whose draw wins at their bet ratio in some segment.

        A spin's draw needs nothing but its key, so certain losers go before
        any shuffle. The odds are a few dozen settings rows.
        """
        c = self.cfg
        rated = with_bet_ratio(spins.where(F.col("bet") > 0), self.wh.levels, c).drop("baseline")
        drawn = rated.withColumn("hit", uniform_draw("event_id", "hit", c.seed))
        odds = self.reward_odds.where(F.col("trigger") == "spin").select("ratio_lo", "ratio_hi", "hit_rate")
        wins = F.col("bet_ratio").between(F.col("ratio_lo"), F.col("ratio_hi")) & hits_rate()
        return drawn.join(settings(odds), wins, "left_semi")

    def likely_spins(self, spins: DataFrame, hot: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
        """The possible winners with their segment, one row per event.

        ``hot`` lists users whose spins are split over several tasks when the
        segment is looked up. Repeated spins are removed in ``tasks`` tasks.
        """
        return self.with_segment(dedupe_events(self.possible_winners(spins), tasks=tasks), hot)

    def winners_of(self, likely: DataFrame) -> DataFrame:
        """The winning ones of :meth:`likely_spins` with their tier, from odds by segment and bet ratio.

        The likely spins of lower hit rates hold all winners of higher ones.
        """
        hits = match_spin_band(likely, exclusive_spin_bands(self.reward_odds)).where(hits_rate())
        return hits.withColumn("tier", tier_from_draw(uniform_draw("event_id", "tier", self.cfg.seed))).select(
            "event_id", "user_id", "ts", "day", "level", F.col("segment").cast("int").alias("segment"),
            "tier", "bet_ratio",
        )

    def spin_rewards_of(self, spins: DataFrame, hot: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
        """Winning spins with their tier; one row per event (see :meth:`likely_spins`)."""
        return self.winners_of(self.likely_spins(spins, hot, tasks))

    @cached_property
    def spin_rewards(self) -> DataFrame:
        spins = self.wh.spins.select("event_id", "user_id", "ts", "day", "level", "bet")
        promo = scan_period(spins, self.cal.promo_start, self.cal.promo_end)
        return self.spin_rewards_of(promo, self.hot_spin_users, self.spin_tasks)

    # Play events -------------------------------------------------------------

    @cached_property
    def play_events(self) -> DataFrame:
        return self.wh.play_events

    def capped_bonus_events(self, events: DataFrame) -> DataFrame:
        """The first ``daily_cap`` bonus collections and mini-games per user and day.

        Planned as a window group limit: each map task keeps only its own first
        rows of every user-day before the shuffle, so a busy user sends a
        handful of rows.
        """
        w = Window.partitionBy("user_id", "day").orderBy("ts", "event_id")
        return (
            events.withColumn("rn", F.row_number().over(w))
            .where(F.col("rn") <= self.cfg.daily_cap)
        )

    @cached_property
    def daily_cap(self) -> DataFrame:
        """First bonus and mini-game events per user and day, over all dates."""
        ev = dedupe_events(
            self.play_events.select("event_id", "user_id", "ts", "day", "kind")
            .where(F.col("kind").isin("collect_bonus", "minigame"))
        )
        return self.capped_bonus_events(ev).select("event_id", "user_id", "day", F.col("rn").cast("int"))

    def bonus_rewards_of(self, events: DataFrame) -> DataFrame:
        ev = self.promo_events(
            events.select("event_id", "user_id", "ts", "day", "level", "kind")
            .where(F.col("kind").isin("collect_bonus", "minigame"))
        )
        capped = self.capped_bonus_events(ev).drop("rn", "kind")
        rewarded = assign_tier(self.with_segment(capped), trigger_odds(self.wh.reward_odds, "collect_or_wheel"),
                               self.cfg)
        return rewarded.select("event_id", "user_id", "ts", "day", "level",
                               F.col("segment").cast("int").alias("segment"), "tier")

    @cached_property
    def bonus_rewards(self) -> DataFrame:
        """Tiers of each user's first bonus collections or mini-games per promotion day."""
        return self.bonus_rewards_of(self.play_events)

    @cached_property
    def milestone_levels(self) -> DataFrame:
        """Level-ups, over all dates, that reach a milestone level."""
        ev = dedupe_events(
            self.play_events.select("event_id", "user_id", "kind", "level").where(F.col("kind") == "level_up")
        )
        return ev.where(is_milestone("level")).select("event_id", "user_id", "level")

    def level_rewards_of(self, events: DataFrame) -> DataFrame:
        ev = self.promo_events(
            events.select("event_id", "user_id", "ts", "day", "level", "kind").where(F.col("kind") == "level_up")
        )
        ev = ev.where(F.col("level").isNotNull() & is_milestone("level")).drop("kind")
        rewarded = assign_tier(self.with_segment(ev), trigger_odds(self.wh.reward_odds, "level_up"), self.cfg)
        return rewarded.select("event_id", "user_id", "ts", "day", "level",
                               F.col("segment").cast("int").alias("segment"), "tier")

    @cached_property
    def level_rewards(self) -> DataFrame:
        """Tiers of qualifying level-ups of the promotion."""
        return self.level_rewards_of(self.play_events)

    # Purchases ---------------------------------------------------------------

    @cached_property
    def promo_purchases(self) -> DataFrame:
        p = self.wh.purchases.where(F.col("status") == 1).select(
            "event_id", "user_id", "ts", "day", "level", "amount", "offer_coins"
        )
        return self.promo_events(p)

    @cached_property
    def purchase_rewards(self) -> DataFrame:
        """One row per chest of the bundle bought with each successful promotion purchase.

        A missing price, an empty code or a count that is not a whole number keeps
        the purchase as one row with a NULL tier.
        """
        offers = settings(self.wh.offers.select(F.col("price").alias("_price"), F.col("bundle_code").alias("_code")))
        priced = self.promo_purchases.withColumn("price", F.round(F.col("amount"), 0).cast("int")).join(
            offers, F.col("price") == F.col("_price"), "left"
        )
        count, tier = bundle_rows(F.col("_code"))
        staged = priced.withColumns({"_n": count, "_tier": tier})
        copies = (
            F.when(F.col("_n") >= 1, F.sequence(F.lit(1), F.col("_n")))
            .when(F.col("_n").isNotNull(), F.array().cast("array<int>"))
            .otherwise(F.array(F.lit(1)))
        )
        return staged.select(
            "event_id", F.explode(copies).alias("copy"), "user_id", "ts", "day", "level", "price",
            F.when(F.col("_n").isNotNull(), F.col("_tier")).alias("tier"),
        ).select("event_id", F.col("copy").cast("int").alias("copy"), "user_id", "ts", "day", "level",
                 "price", "tier")

    # Ledger ------------------------------------------------------------------

    def ledger_of(self, bonus: DataFrame, level: DataFrame, spin: DataFrame, purchase: DataFrame) -> DataFrame:
        """Union the four reward sources, number them in time order and attach chest contents.

        Most rewards come from spins, so their number decides how many tasks sort them.
        """
        cols = ["event_id", "copy", "user_id", "ts", "day", "level", "segment", "tier"]
        one = F.lit(1)
        rows = union_events(
            {
                "collect_or_wheel": bonus.withColumn("copy", one),
                "level_up": level.withColumn("copy", one),
                "spin": spin.withColumn("copy", one),
                "deposit": self.with_segment(purchase),
            },
            cols,
            types={"copy": "int", "segment": "int"},
        )
        numbered = global_row_number(rows, ["ts", "source", "event_id", "copy"], out="_r", tasks=self.spin_tasks)
        slotted = numbered.withColumn("slot", cyclic_index("_r", self.cfg.pool_slots)).drop("_r")
        out = assign_from_pool(slotted, chest_contents(self.wh.chest_pool), ["tier", "slot"])
        return out.select(
            "source", "event_id", F.col("copy").cast("int").alias("copy"), "user_id", "ts", "day", "level",
            F.col("segment").cast("int").alias("segment"), "tier", "slot",
            *[f"item_{i}" for i in ITEMS], "common_total", "rare_total", "epic_total",
        )

    @cached_property
    def reward_ledger(self) -> DataFrame:
        return self.ledger_of(self.bonus_rewards, self.level_rewards, self.spin_rewards, self.purchase_rewards)

    @cached_property
    def pool_slots(self) -> DataFrame:
        """Cyclic chest slot of every bonus reward in time order."""
        numbered = global_row_number(self.bonus_rewards.select("event_id", "ts"), ["ts", "event_id"], out="_r")
        return numbered.select("event_id", cyclic_index("_r", self.cfg.pool_slots).alias("slot"))


def daily_grants(ledger: DataFrame) -> DataFrame:
    """Rewards, sources, tiers, medals and level range per user and day."""
    lvl = F.when(F.col("source") == "level_up", F.col("level") - 1).otherwise(F.col("level"))
    src = {"bonus_num": "collect_or_wheel", "level_up_num": "level_up", "spin_num": "spin", "deposit_num": "deposit"}
    return ledger.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("rewards"),
        *[F.count_if(F.col("source") == v).alias(k) for k, v in src.items()],
        *[F.count_if(F.col("tier") == t).alias(f"{t}_num") for t in TIERS],
        *[F.sum(F.coalesce(F.col(f"item_{i}"), F.lit(0))).cast("long").alias(f"medals_{i}") for i in ITEMS],
        F.min(lvl).cast("int").alias("min_level"),
        F.max(lvl).cast("int").alias("max_level"),
    )


def claim_counts(ledger: DataFrame) -> DataFrame:
    """Rewards and distinct users per segment, source, tier and claim day."""
    return ledger.groupBy("segment", "source", "tier", "day").agg(
        F.count(F.lit(1)).alias("rewards"),
        F.count_distinct("user_id").alias("users"),
    )


def reward_totals(ledger: DataFrame) -> DataFrame:
    """Medals by rarity and distinct users per segment, source, tier and day."""
    return ledger.groupBy("segment", "source", "tier", "day").agg(
        *[F.sum(F.coalesce(F.col(f"{r}_total"), F.lit(0))).cast("long").alias(r) for r in ("common", "rare", "epic")],
        F.count_distinct("user_id").alias("users"),
    )


def _rewards(spark: SparkSession, base_dir: str) -> Rewards:
    return Rewards(Warehouse(spark, base_dir))


def rewards_job(spark: SparkSession, base_dir: str, segments: DataFrame | None = None) -> Rewards:
    """Rewards over the stored segment table."""
    seg = stored_segments(spark, base_dir) if segments is None else segments
    return Rewards(Warehouse(spark, base_dir), segments=seg)


def _stored(spark: SparkSession, base_dir: str, name: str, df: DataFrame, **kw) -> DataFrame:
    return materialize(df, table_path(spark, base_dir, name), **kw)


def stored_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reward ledger, written once for all its readers until a source table changes."""
    wh = Warehouse(spark, base_dir)
    return reuse(spark, table_path(spark, base_dir, "reward_ledger"), [wh.path(name) for name in LEDGER_TABLES],
                 lambda: rewards_job(spark, base_dir).reward_ledger, DEFAULT_SETTINGS)


def run_bet_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each promotion spin's bet relative to its level's baseline bet."""
    return _rewards(spark, base_dir).bet_ratios


def run_scan_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Promotion spin rows with integer day and month keys."""
    return _rewards(spark, base_dir).scan_period


def run_event_draws(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three repeatable uniform draws per spin."""
    return _rewards(spark, base_dir).event_draws


def run_expand_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per chest of each offer's bundle code."""
    return expand_bundles(Warehouse(spark, base_dir).offers)


def run_expand_spin_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spin odds bands spread to one row per segment."""
    return expand_spin_odds(Warehouse(spark, base_dir).reward_odds)


def run_milestone_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level-ups that reach a milestone level."""
    return _rewards(spark, base_dir).milestone_levels


def run_daily_cap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first bonus and mini-game events of each user per day."""
    return _rewards(spark, base_dir).daily_cap


def run_bonus_rewards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tiers of each user's first bonus collections or mini-games per day, stored."""
    return _stored(spark, base_dir, "bonus_rewards", rewards_job(spark, base_dir).bonus_rewards)


def run_level_rewards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tiers of qualifying level-ups, stored."""
    return _stored(spark, base_dir, "level_rewards", rewards_job(spark, base_dir).level_rewards)


def run_spin_rewards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winning spins with tiers, stored."""
    return _stored(spark, base_dir, "spin_rewards", rewards_job(spark, base_dir).spin_rewards)


def run_purchase_rewards(spark: SparkSession, base_dir: str) -> DataFrame:
    """One reward per chest bought in the promotion, stored."""
    return _stored(spark, base_dir, "purchase_rewards", rewards_job(spark, base_dir).purchase_rewards)


def run_pool_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cyclic chest slot of every bonus reward in time order."""
    return rewards_job(spark, base_dir).pool_slots


def run_reward_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """All promotion rewards with chest contents, stored once."""
    return stored_ledger(spark, base_dir)


def run_daily_grants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewards, tiers, medals and level range per user and day."""
    return daily_grants(stored_ledger(spark, base_dir))


def run_claim_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim counts per segment, source, tier and day, stored as a report."""
    return _stored(spark, base_dir, "claim_counts", claim_counts(stored_ledger(spark, base_dir)))


def run_reward_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medals by rarity and users per segment, source, tier and day, stored as a report."""
    return _stored(spark, base_dir, "reward_totals", reward_totals(stored_ledger(spark, base_dir)))


def write_reward_periods(spark: SparkSession, ledger: DataFrame, path: str, start: dt.date, end: dt.date,
                         days: int = 7) -> DataFrame:
    """Write the ledger into a day-partitioned table one range of ``days`` at a time.

    Each range replaces only its own days, so a repeated or resumed range
    leaves the table equal to the ledger. The loop runs over calendar ranges on
    the driver; every range write is a distributed job over the stored ledger.
    """
    cur = start
    while cur <= end:
        stop = min(cur + dt.timedelta(days=days - 1), end)
        write_period(ledger, path, cur, stop)
        cur = stop + dt.timedelta(days=1)
    return read_days(spark, path, ledger.schema)


def run_write_reward_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reward ledger written by 7-day ranges into a day-partitioned table and read back."""
    cal = DEFAULT_SETTINGS.calendar
    ledger = stored_ledger(spark, base_dir)
    return write_reward_periods(spark, ledger, table_path(spark, base_dir, "reward_periods"),
                                cal.promo_start, cal.promo_end)
