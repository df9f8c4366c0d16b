"""Segmentation: each payer's peak purchase window, play inside it, effort scores,
cohorts, rule segments, loyalty overrides and the final segment per user.

The flow is one lazy plan. Facts are filtered to their period at the scan,
de-duplicated by event key, and pre-aggregated per user and day before any
per-user window, so a heavy user costs at most one row per day.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, PromotionSettings
from ..functions.expressions import baseline_bet, bucket_of, effort_score, effort_target, logistic_decay
from ..operators.aggregates import exact_quantiles, order_report, with_weighted_median_candidate
from ..operators.facts import dedupe_events
from ..operators.joins import (
    apply_overrides,
    classify_by_rules,
    drop_members,
    interval_join,
    level_multipliers,
    price_lookup,
    priority_union,
    settings,
)
from ..operators.windows import band_score, score_bands_column
from ..sources.sinks import reuse, stage, table_path, write_database
from ..sources.tables import Warehouse, read_database, scan_period

AMOUNT = "decimal(28,2)"
#: Tables that the segments depend on.
SEGMENT_TABLES = ("purchases", "spin_totals", "user_snapshot", "levels", "offers", "segment_rules")


def successful_purchases(purchases: DataFrame, start, end) -> DataFrame:
    """Status-1 purchases of ``[start, end]``, one row per event."""
    return dedupe_events(scan_period(purchases, start, end).where(F.col("status") == 1))


def daily_purchases(purchases: DataFrame, offers: DataFrame, cfg: PromotionSettings) -> DataFrame:
    """Per payer and day of the history: amount paid and list coins of the prices paid.

    A price missing from the list adds its amount but no coins.
    """
    cal = cfg.calendar
    paid = successful_purchases(purchases.select("event_id", "user_id", "day", "status", "amount"),
                                cal.history_start, cal.history_end)
    priced = price_lookup(paid, offers.select("price", "coins"), mode="ceil")
    return priced.groupBy("user_id", "day").agg(
        F.sum("amount").cast(AMOUNT).alias("amount"),
        F.sum(F.coalesce(F.col("coins"), F.lit(0))).cast("long").alias("coins"),
    )


def peak_window(daily: DataFrame, cfg: PromotionSettings) -> DataFrame:
    """Each payer's window of ``window_days`` with the highest decayed purchase score.

    Windows end on each history day that completes a full window. Between two
    days where a purchase enters or leaves the window the window's totals are
    constant while the decay rises with the end day, so the best window, and
    the largest window amount, are found among the ends just before and on
    each entry and exit day plus the first and last possible ends. Those few
    candidate ends per purchase day are scored with a range frame instead of a
    dense 365-day grid; the result is the same for any sign of the amounts.
    Ties go to the later end.
    """
    cal = cfg.calendar
    n = cal.window_days
    last = cal.history_days
    first = n
    dnum = (F.datediff(F.col("day"), F.lit(cal.history_start)) + 1).cast("int")
    zero_amount = F.lit(0).cast(AMOUNT)
    zero_coins = F.lit(0).cast("long")

    def entry(d, amount, coins, cand):
        return F.struct(d.alias("d"), amount.alias("amount"), coins.alias("coins"), F.lit(cand).alias("cand"))

    d0 = F.col("d0")
    entries = F.array(
        entry(d0, F.col("amount"), F.col("coins"), False),
        *[entry(d0 + off, zero_amount, zero_coins, True) for off in (-1, 0, n - 1, n)],
        entry(F.lit(first), zero_amount, zero_coins, True),
        entry(F.lit(last), zero_amount, zero_coins, True),
    )
    rows = (
        daily.select("user_id", dnum.alias("d0"), "amount", "coins")
        .select("user_id", F.explode(entries).alias("e"))
        .select("user_id", "e.*")
        .where(~F.col("cand") | F.col("d").between(first, last))
    )
    frame = Window.partitionBy("user_id").orderBy("d").rangeBetween(-(n - 1), 0)
    scored = rows.withColumns({
        "w_amount": F.sum("amount").over(frame).cast(AMOUNT),
        "w_coins": F.sum("coins").over(frame),
    }).where("cand")
    recency = (F.lit(last + 1) - F.col("d")).cast("int")
    decay = logistic_decay(recency, cfg.decay_rate, cfg.decay_shift, cfg.decay_floor)
    scored = scored.select(
        "user_id", "d", "w_amount",
        (F.lit(cfg.money_to_score) * F.col("w_coins")).alias("score"),
        recency.alias("recency"),
        decay.alias("decay"),
    ).withColumn("decayed_score", F.col("decay") * F.col("score"))
    best = scored.groupBy("user_id").agg(
        F.max_by(
            F.struct("d", "w_amount", "score", "recency", "decay", "decayed_score"),
            F.struct("decayed_score", "d"),
        ).alias("b"),
        F.max("w_amount").alias("peak_amount"),
    )
    end = F.date_add(F.lit(cal.history_start), F.col("b.d") - 1)
    return best.select(
        "user_id",
        F.date_sub(end, n - 1).alias("window_start"),
        end.alias("window_end"),
        F.col("b.w_amount").alias("amount"),
        F.col("b.score").alias("score"),
        F.col("b.recency").alias("recency"),
        F.col("b.decay").alias("decay"),
        (F.col("b.decay") * F.col("b.w_amount").cast("double")).alias("decayed_amount"),
        F.col("b.decayed_score").alias("decayed_score"),
        F.col("peak_amount").cast(AMOUNT).alias("peak_amount"),
    )


def daily_purchase_grid(daily: DataFrame, cfg: PromotionSettings) -> DataFrame:
    """One row per payer and history day, zero on days without purchases.

    A payer's paid days (at most one per history day) are gathered into a map
    and the calendar is generated next to it, so the grid needs no join.
    """
    cal = cfg.calendar
    per_user = daily.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("day", F.struct("amount", "coins")))).alias("paid")
    )
    grid = per_user.select(
        "user_id", "paid",
        F.explode(F.sequence(F.lit(cal.history_start), F.lit(cal.history_end))).alias("day"),
    )
    hit = F.element_at(F.col("paid"), F.col("day"))
    return grid.select(
        "user_id", "day",
        F.coalesce(hit["amount"], F.lit(0).cast(AMOUNT)).cast(AMOUNT).alias("amount"),
        (F.lit(cfg.money_to_score) * F.coalesce(hit["coins"], F.lit(0))).alias("score"),
        F.coalesce(hit["coins"], F.lit(0)).cast("long").alias("coins"),
    )


def rolling_window_totals(grid: DataFrame, cfg: PromotionSettings) -> DataFrame:
    """Trailing window totals on every day of every payer's grid.

    The grid is built per user, so the window reuses its partitioning.
    """
    cal = cfg.calendar
    n = cal.window_days
    w = Window.partitionBy("user_id").orderBy("day")
    frame = w.rowsBetween(-(n - 1), 0)
    full = F.row_number().over(w) >= n
    return grid.select(
        "user_id", "day",
        F.when(full, F.min("day").over(frame)).alias("window_start"),
        F.when(full, F.sum("amount").over(frame)).cast(AMOUNT).alias("amount_67"),
        F.when(full, F.lit(cfg.money_to_score) * F.sum("coins").over(frame)).alias("score_67"),
        (F.datediff(F.lit(cal.history_end), F.col("day")) + 1).cast("int").alias("recency"),
    )


def bet_groups(spin_totals: DataFrame, start, end, keys: tuple[str, ...]) -> DataFrame:
    """Distinct daily bet rows of ``[start, end]`` grouped by ``keys`` and average bet.

    The daily totals are already aggregated per user, day, level and bet size,
    so even the busiest account has only a few rows per day. They are hash
    partitioned once on the user; the removal of repeated rows, the grouping,
    the join with per-user windows and the per-user medians all reuse that
    partitioning.
    """
    rows = (
        scan_period(spin_totals, start, end)
        .repartition("user_id")
        .distinct()
        .withColumn("avg_bet", F.try_divide(F.col("bet_total").cast("double"), F.col("bet_count").cast("double")))
    )
    return rows.groupBy(*keys, "avg_bet").agg(
        F.sum("bet_count").alias("bet_count"),
        F.sum("bet_total").alias("bet_total"),
    )


def attach_ratio_score(groups: DataFrame, levels: DataFrame, cfg: PromotionSettings) -> DataFrame:
    """Bet ratio against the level baseline and its band score."""
    c = cfg
    lv = settings(level_multipliers(levels, c.level_platform, c.level_group))
    ratio = F.try_divide(F.col("avg_bet"), baseline_bet("level", "multiplier", c.base_bet, c.starter_levels))
    with_ratio = groups.join(lv, "level", "left").withColumn("ratio", ratio).drop("multiplier")
    score = band_score("ratio", c.band_base_num, c.band_base_den, c.band_k_lo, c.band_k_hi, c.band_top)
    return with_ratio.withColumn("score", score)


def play_totals(scored: DataFrame, key: str = "user_id") -> DataFrame:
    """Per user: bets, wager, ratio sum, band-scored play, weighted median ratio, unmatched bets."""
    staged = with_weighted_median_candidate(scored, [key], "ratio", "bet_count")
    return staged.groupBy(key).agg(
        F.sum("bet_count").alias("bet_count"),
        F.sum("bet_total").alias("wager"),
        F.sum(F.col("bet_count") * F.col("ratio")).alias("ratio_sum"),
        F.sum(F.col("bet_count") * F.col("score")).alias("play_score"),
        F.max("_median_candidate").alias("median_ratio"),
        F.sum(F.when(F.col("score").isNull(), F.col("bet_count")).otherwise(F.lit(0))).alias("unmatched_bets"),
    )


def select_cohorts(snapshot: DataFrame, cfg: PromotionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Label snapshot users ``non_payer`` or ``churned_payer``; users in neither are dropped.

    Non-payers have reached ``nonpayer_min_level`` and either never paid, or
    still log in but last paid more than ``lapse_days`` ago. Churned payers paid
    once and have not logged in for more than ``lapse_days``. The first label
    wins; a NULL value fails its test.
    """
    c = cfg
    non_payer = (F.col("level") >= c.nonpayer_min_level) & (
        (F.col("purchase_count") == 0)
        | ((F.col("login_recency") <= c.lapse_days) & (F.col("purchase_recency") > c.lapse_days))
    )
    churned = (F.col("purchase_count") > 0) & (F.col("login_recency") > c.lapse_days)
    cohort = F.when(non_payer, F.lit("non_payer")).when(churned, F.lit("churned_payer"))
    return snapshot.withColumn("cohort", cohort).where(F.col("cohort").isNotNull())


def segment_settings(rules: DataFrame) -> DataFrame:
    """Per segment, the settings of its rule with the lowest ``rule_order`` and its effort target.

    The rule order is unique, so the first rule is found with a plain minimum
    and joined back to the (broadcast) rule table.
    """
    first = rules.groupBy("segment").agg(F.min("rule_order").alias("rule_order"))
    picked = first.join(settings(rules.drop("segment")), "rule_order", "inner")
    return picked.select(
        "segment",
        "name",
        "base_effort",
        "effort_platinum",
        effort_target("base_effort", "uplift_buffer", "extra_buffer").alias("target"),
    )


class Segmentation:
    """The segmentation of one promotion over one warehouse."""

    def __init__(self, wh: Warehouse, cfg: PromotionSettings = DEFAULT_SETTINGS):
        self.wh = wh
        self.cfg = cfg
        self.cal = cfg.calendar

    @cached_property
    def daily(self) -> DataFrame:
        return daily_purchases(self.wh.purchases, self.wh.offers, self.cfg)

    @cached_property
    def peak_window(self) -> DataFrame:
        return peak_window(self.daily, self.cfg)

    @cached_property
    def grid(self) -> DataFrame:
        return daily_purchase_grid(self.daily, self.cfg)

    @cached_property
    def daily_purchase_grid(self) -> DataFrame:
        return self.grid.drop("coins")

    @cached_property
    def rolling_window_totals(self) -> DataFrame:
        return rolling_window_totals(self.grid, self.cfg)

    @cached_property
    def score_bands(self) -> DataFrame:
        """The bet-ratio score bands of every segment named in the rules."""
        c = self.cfg
        bands = score_bands_column(c.band_base_num, c.band_base_den, c.band_k_lo, c.band_k_hi, c.band_top)
        segs = self.wh.segment_rules.select("segment").where(F.col("segment").isNotNull()).distinct()
        return segs.select("segment", F.explode(bands).alias("_b")).select(
            F.col("segment").cast("int").alias("segment"), "_b.band", "_b.lo", "_b.hi", "_b.score"
        )

    @cached_property
    def play_scores(self) -> DataFrame:
        """Play of each payer inside the payer's peak window; zeros for payers without play."""
        cal = self.cal
        windows = self.peak_window.select("user_id", "window_start", "window_end")
        # Payers' windows come first: the rows of all others need no dedupe and no grouping.
        played = interval_join(self.wh.spin_totals, windows, "user_id", "day").drop("window_start", "window_end")
        inside = bet_groups(played, cal.history_start, cal.history_end, ("user_id", "day", "level"))
        totals = play_totals(attach_ratio_score(inside, self.wh.levels, self.cfg))
        payers = self.peak_window.select("user_id", "decay")
        out = payers.join(totals, "user_id", "left")
        return out.select(
            "user_id",
            F.coalesce("bet_count", F.lit(0)).cast("long").alias("bet_count"),
            F.coalesce("wager", F.lit(0)).cast("long").alias("wager"),
            F.coalesce(F.col("ratio_sum"), F.lit(0.0)).alias("ratio_sum"),
            F.coalesce(F.col("play_score"), F.lit(0.0)).alias("play_score"),
            (F.coalesce(F.col("play_score"), F.lit(0.0)) * F.col("decay")).alias("decayed_play_score"),
            F.col("median_ratio"),
            F.coalesce("unmatched_bets", F.lit(0)).cast("long").alias("unmatched_bets"),
        )

    @cached_property
    def effort_scores(self) -> DataFrame:
        """Effort, base coins, play-to-purchase ratio and bucket of each payer."""
        c = self.cfg
        p = self.peak_window.select("user_id", "score", "decayed_score")
        s = self.play_scores.select("user_id", "play_score", "decayed_play_score")
        j = p.join(s, "user_id", "left")
        return j.select(
            "user_id",
            effort_score("decayed_score", "decayed_play_score", c.play_uplift).alias("effort"),
            (F.col("decayed_score") / F.lit(c.money_to_score)).alias("base_coins"),
            F.when((F.col("play_score") > 0) & (F.col("score") > 0), F.col("play_score") / F.col("score"))
            .alias("play_to_purchase"),
            bucket_of("user_id", c.bucket_count, c.seed).alias("bucket"),
        )

    @cached_property
    def history_payers(self) -> DataFrame:
        return successful_purchases(
            self.wh.purchases.select("event_id", "user_id", "day", "status", "amount"),
            self.cal.history_start, self.cal.history_end,
        )

    @cached_property
    def snapshot(self) -> DataFrame:
        """The snapshot on the anchor day, one row per user."""
        snap = self.wh.user_snapshot.where(F.col("day") == F.lit(self.cal.snapshot_day))
        return snap.dropDuplicates(["user_id"])

    @cached_property
    def churn_cohorts(self) -> DataFrame:
        """Non-payers and churned payers of the snapshot who did not pay in the history."""
        labelled = select_cohorts(self.snapshot, self.cfg).select("user_id", "cohort", "level", "login_recency")
        return drop_members(labelled, self.history_payers, "user_id")

    @cached_property
    def loyalty_overrides(self) -> DataFrame:
        """Users whose loyalty tier and yearly revenue force the gold or platinum-plus segment."""
        c = self.cfg
        revenue = self.history_payers.groupBy("user_id").agg(F.sum("amount").cast(AMOUNT).alias("revenue"))
        s = self.snapshot.join(revenue, "user_id", "left").withColumn(
            "revenue", F.coalesce(F.col("revenue"), F.lit(0).cast(AMOUNT))
        )
        tier = F.col("loyalty_tier")
        low = (tier < c.override_tier) & (F.col("purchase_recency") > c.lapse_days) & (
            F.col("purchase_max") > F.lit(c.low_tier_min_purchase)
        )
        gold = (tier == c.override_tier) & (F.col("revenue") < F.lit(c.gold_max_revenue))
        high = (tier > c.override_tier) & (F.col("revenue") < F.lit(c.platinum_plus_max_revenue))
        return s.where(low | gold | high).select(
            "user_id", "loyalty_tier", "revenue",
            F.when(tier == c.override_tier, F.lit(c.gold_segment)).otherwise(F.lit(c.platinum_plus_segment))
            .alias("segment"),
        )

    @cached_property
    def segment_population(self) -> DataFrame:
        """Payers with scores, then the snapshot cohorts; the earliest source of a user wins."""
        c = self.cfg
        payers = self.peak_window.select("user_id", "decayed_amount").join(
            self.effort_scores.select("user_id", "effort", "bucket"), "user_id", "left"
        ).select(
            "user_id", F.lit("payer").alias("cohort"), F.lit(1).alias("is_payer"), "effort", "bucket",
            "decayed_amount",
        )
        cohorts = self.churn_cohorts.select(
            "user_id", "cohort",
            F.when(F.col("cohort") == "non_payer", F.lit(0)).otherwise(F.lit(1)).alias("is_payer"),
            F.lit(0.0).alias("effort"),
            bucket_of("user_id", c.bucket_count, c.seed).alias("bucket"),
            F.lit(0.0).alias("decayed_amount"),
        )
        pop = priority_union([payers, cohorts], "user_id")
        snap = self.snapshot.select("user_id", "level", "login_recency")
        return pop.join(snap, "user_id", "left").select(
            "user_id", "cohort", F.col("is_payer").cast("int").alias("is_payer"), "effort",
            F.col("bucket").cast("int").alias("bucket"), "level", "login_recency", "decayed_amount",
        )

    @cached_property
    def classify_by_rules(self) -> DataFrame:
        return classify_by_rules(self.segment_population, self.wh.segment_rules)

    @cached_property
    def apply_overrides(self) -> DataFrame:
        return apply_overrides(self.classify_by_rules, self.loyalty_overrides)

    @cached_property
    def segment_settings(self) -> DataFrame:
        return segment_settings(self.wh.segment_rules)

    @cached_property
    def final_segments(self) -> DataFrame:
        """Segment per user with the default for unassigned users, decayed amount and target."""
        c = self.cfg
        seg = self.apply_overrides.select(
            "user_id",
            F.coalesce(F.col("segment"), F.lit(c.default_segment)).alias("segment"),
            F.col("segment").isNull().alias("unassigned"),
        )
        amounts = self.peak_window.select("user_id", F.col("decayed_amount").alias("_da"))
        targets = settings(self.segment_settings.select("segment", "target"))
        return (
            seg.join(amounts, "user_id", "left")
            .join(targets, "segment", "left")
            .select(
                "user_id", F.col("segment").cast("int").alias("segment"),
                F.coalesce(F.col("_da"), F.lit(0.0)).alias("decayed_amount"),
                "target", "unassigned",
            )
        )

    @cached_property
    def segment_users(self) -> DataFrame:
        return self.final_segments.drop("unassigned")

    @cached_property
    def segment_size_report(self) -> DataFrame:
        """Size, 95th-percentile level multiplier and unassigned count per final segment."""
        lv = settings(level_multipliers(self.wh.levels, self.cfg.level_platform, self.cfg.level_group))
        levels = self.segment_population.select("user_id", "level").join(lv, "level", "left")
        j = self.final_segments.join(levels.select("user_id", "multiplier"), "user_id", "left")
        return j.groupBy("segment").agg(
            F.count(F.lit(1)).alias("users"),
            exact_quantiles("multiplier", [0.95])[0].alias("multiplier_p95"),
            F.count_if(F.col("unassigned")).alias("unassigned"),
        )

    @cached_property
    def user_buckets(self) -> DataFrame:
        c = self.cfg
        users = self.wh.user_snapshot.select("user_id").where(F.col("user_id").isNotNull()).distinct()
        return users.select("user_id", bucket_of("user_id", c.bucket_count, c.seed).alias("bucket"))


def _seg(spark: SparkSession, base_dir: str) -> Segmentation:
    return Segmentation(Warehouse(spark, base_dir))


def stored_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The segment table, written once for all its readers until a source table changes.

    The settings of each segment with its target are stored beside it.
    """
    seg = _seg(spark, base_dir)
    reuse(spark, table_path(spark, base_dir, "segment_settings"), [seg.wh.path("segment_rules")],
          lambda: seg.segment_settings, seg.cfg)

    def build() -> DataFrame:
        # All steps are joins by user, which Spark runs in one task for each share of the users.
        # Storing them one by one keeps what such a task holds at once small.
        for name in ("peak_window", "play_scores", "loyalty_overrides", "segment_population", "apply_overrides"):
            setattr(seg, name, stage(getattr(seg, name), name.replace("_", "-")))
        return seg.segment_users

    return reuse(spark, table_path(spark, base_dir, "segment_users"), [seg.wh.path(name) for name in SEGMENT_TABLES],
                 build, seg.cfg)


def run_peak_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payer's best recency-weighted purchase window of the history year."""
    return _seg(spark, base_dir).peak_window


def run_daily_purchase_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero-filled daily purchase amount and score per payer over the history year."""
    return _seg(spark, base_dir).daily_purchase_grid


def run_rolling_window_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing window purchase totals and recency on every history day of every payer."""
    return _seg(spark, base_dir).rolling_window_totals


def run_play_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Play volume and band-scored play of each payer inside the peak window."""
    return _seg(spark, base_dir).play_scores


def run_effort_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effort score, base coins, play-to-purchase ratio and bucket per payer."""
    return _seg(spark, base_dir).effort_scores


def run_churn_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-payer and churned-payer cohorts of the anchor-day snapshot."""
    return _seg(spark, base_dir).churn_cohorts


def run_loyalty_overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users forced into the gold or platinum-plus segment by loyalty tier and revenue."""
    return _seg(spark, base_dir).loyalty_overrides


def run_segment_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users to segment, earliest source winning."""
    return _seg(spark, base_dir).segment_population


def run_classify_by_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule segment per population user; the last matching rule wins."""
    return _seg(spark, base_dir).classify_by_rules


def run_apply_overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule segments with the loyalty overrides upserted."""
    return _seg(spark, base_dir).apply_overrides


def run_segment_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final segment, decayed amount and target per user, stored as the segment table."""
    return stored_segments(spark, base_dir)


def run_score_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bet-ratio score bands of each segment."""
    return _seg(spark, base_dir).score_bands


PUBLISH_URL_KEY = "segmint.publish.url"


PUBLISHED = "PROMO_SEGMENT_USERS"


def publish_segments(spark: SparkSession, segments: DataFrame, url: str, table: str = PUBLISHED,
                     batch_size: int = 1024) -> DataFrame:
    """Replace the promotion's database table with the segment table and read it back."""
    write_database(segments, url, table, batch_size)
    return read_segments(spark, url, table, segments)


def read_segments(spark: SparkSession, url: str, table: str = PUBLISHED, users_of: DataFrame | None = None) -> DataFrame:
    """The promotion's database table, read by ranges of users in parallel.

    The ranges come from ``users_of``, else from a first read of the ids alone.
    """
    ids = read_database(spark, url, table).select("user_id") if users_of is None else users_of
    users = ids.agg(F.min("user_id").cast("long"), F.max("user_id").cast("long")).first()
    split = {} if users[0] is None else {"split_column": "user_id", "bounds": tuple(users)}
    return read_database(spark, url, table, **split).select(
        F.col("user_id").cast("long").alias("user_id"), F.col("segment").cast("int").alias("segment"),
        F.col("decayed_amount").cast("double").alias("decayed_amount"),
        F.col("target").cast("double").alias("target"),
    )


def run_publish_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each user's segment and target to the promotion's database table.

    The database is ``segmint.publish.url`` when set; otherwise an embedded
    Derby database under the tables folder, which only this Spark process can
    open (executors of other machines cannot reach it).
    """
    url = spark.conf.get(PUBLISH_URL_KEY, None)
    if not url:
        url = f"jdbc:derby:{table_path(spark, base_dir, 'promotion_db')};create=true"
    return publish_segments(spark, stored_segments(spark, base_dir), url)


def published_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The segments in the promotion's database table.

    Without ``segmint.publish.url`` nobody but this process can have filled the
    embedded database, so they are published first.
    """
    url = spark.conf.get(PUBLISH_URL_KEY, None)
    return read_segments(spark, url) if url else run_publish_segments(spark, base_dir)


def run_segment_size_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, multiplier spread and unassigned count of each final segment."""
    return order_report(_seg(spark, base_dir).segment_size_report, [("segment", True)])


def run_user_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """A repeatable bucket 0-99 for every snapshot user."""
    return _seg(spark, base_dir).user_buckets
