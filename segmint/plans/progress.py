"""Progress through figure stages: medal units per segment, running medal totals
and the stage each user reaches per figure and reward day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, FIGURE_RARITY, PromotionSettings, figure_counts
from ..functions.expressions import classify_stage
from ..operators.aggregates import unpivot_items
from ..operators.joins import lookup_with_default, settings
from ..operators.windows import running_totals
from ..sources.sinks import materialize, table_path
from ..sources.tables import Warehouse
from .rewards import ITEMS, daily_grants, stored_ledger
from .segmentation import segment_settings, stored_segments


def rarity_of(item: str = "item_id") -> F.Column:
    """Rarity name of a figure id."""
    expr = None
    for i, r in sorted(FIGURE_RARITY.items()):
        cond = F.col(item) == i
        expr = F.when(cond, F.lit(r)) if expr is None else expr.when(cond, F.lit(r))
    return expr


def derive_thresholds(rules: DataFrame, pool: DataFrame, cfg: PromotionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Medal unit per segment and rarity.

    ``m_r`` is the mean rarity total of platinum chests, rounded up; the unit is
    ``ceil(factor_r * effort_platinum * m_r / figures_r)``. Segments and
    rarities are joined on the rarity name, never crossed.
    """
    counts = figure_counts()
    rarities = [r for r, _ in cfg.rarity_factor]
    plat = pool.where(F.col("tier") == "platinum")
    means = plat.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rarity"), F.col(f"{r}_total").alias("total")) for r in rarities
    ])).alias("_m")).select("_m.*").groupBy("rarity").agg(F.ceil(F.avg("total")).alias("m"))
    factors = F.array(*[
        F.struct(F.lit(r).alias("rarity"), F.lit(float(f)).alias("f"), F.lit(float(counts[r])).alias("n"))
        for r, f in cfg.rarity_factor
    ])
    seg = segment_settings(rules).select("segment", "effort_platinum", F.explode(factors).alias("_f")).select(
        "segment", "effort_platinum", "_f.*"
    )
    return seg.join(settings(means), "rarity", "inner").select(
        F.col("segment").cast("int").alias("segment"),
        "rarity",
        F.ceil(F.col("f") * F.col("effort_platinum") * F.col("m") / F.col("n")).cast("long").alias("unit"),
    )


def cumulative_medals(grants: DataFrame) -> DataFrame:
    """Running medal total per user and figure over the user's reward days, in date order.

    All figures are added up in one pass over a user's days and become rows of
    their own afterwards, so no row is sorted once per figure.
    """
    medals = grants.select("user_id", "day", *[f"medals_{i}" for i in ITEMS])
    totals = running_totals(medals, ["user_id"], "day", {f"medals_{i}": f"total_{i}" for i in ITEMS})
    figures = F.array(*[
        F.struct(F.lit(i).alias("item_id"), F.col(f"medals_{i}").alias("medals"), F.col(f"total_{i}").alias("total")) for i in ITEMS
    ])
    return totals.select("user_id", "day", F.explode(figures).alias("_m")).select(
        "user_id", F.col("_m.item_id").cast("int").alias("item_id"), "day", "_m.medals", "_m.total"
    )


def progression(cumulative: DataFrame, segments: DataFrame, units: DataFrame,
                cfg: PromotionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stage per user, figure and reward day from the running total and the segment's unit."""
    with_seg = lookup_with_default(cumulative, segments, "user_id", "segment", cfg.default_segment)
    with_unit = with_seg.withColumn("rarity", rarity_of()).join(
        settings(units), ["segment", "rarity"], "left"
    )
    return with_unit.select(
        "user_id", "item_id", "day", F.col("segment").cast("int").alias("segment"), "total",
        classify_stage("total", "unit", cfg.stage_thresholds).alias("stage"),
    )


def stage_distribution(stages: DataFrame) -> DataFrame:
    """Users at each stage per segment and figure, taking each user's last reward day.

    Each user's final stage per figure is picked with ``max_by`` on the day (a
    per-key aggregate that combines on the map side), then users are counted
    per segment, figure and stage. A NULL stage (no unit for the segment) is
    its own group.
    """
    last = stages.groupBy("user_id", "item_id").agg(
        F.max_by(F.struct("segment", "stage"), F.col("day")).alias("_s")
    )
    return last.groupBy(
        F.col("_s.segment").alias("segment"), "item_id", F.col("_s.stage").alias("stage")
    ).agg(F.count(F.lit(1)).alias("users"))


def pool_presence_histogram(pool: DataFrame) -> DataFrame:
    """Chests per tier and pattern of positive figure counts per rarity."""
    def positives(rarity: str) -> F.Column:
        cols = [F.when(F.col(f"item_{i}") > 0, 1).otherwise(0) for i, r in sorted(FIGURE_RARITY.items()) if r == rarity]
        total = cols[0]
        for c in cols[1:]:
            total = total + c
        return total.cast("int")

    return pool.select(
        "tier", positives("common").alias("common_n"), positives("rare").alias("rare_n"), positives("epic").alias("epic_n")
    ).groupBy("tier", "common_n", "rare_n", "epic_n").agg(F.count(F.lit(1)).alias("chests"))


def pool_positive_stats(pool: DataFrame) -> DataFrame:
    """Smallest and mean positive amount and largest amount per tier and figure."""
    long = unpivot_items(pool, ["tier"], ITEMS)
    pos = F.when(F.col("amount") > 0, F.col("amount"))
    return long.groupBy("tier", "item_id").agg(
        F.min(pos).alias("min_positive"),
        F.avg(pos).alias("mean_positive"),
        F.max("amount").alias("max_amount"),
    ).select("tier", F.col("item_id").cast("int").alias("item_id"), "min_positive", "mean_positive", "max_amount")


def pool_mean_pivot(pool: DataFrame) -> DataFrame:
    """Mean medals of each figure per chest tier, one column per figure."""
    long = unpivot_items(pool, ["tier"], ITEMS)
    wide = long.groupBy("tier").pivot("item_id", ITEMS).agg(F.avg("amount"))
    return wide.select("tier", *[F.col(str(i)).alias(f"mean_{i}") for i in ITEMS])


def _stored_grants(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_grants(stored_ledger(spark, base_dir))


def run_derive_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medal unit per segment and rarity."""
    wh = Warehouse(spark, base_dir)
    return derive_thresholds(wh.segment_rules, wh.chest_pool)


def run_cumulative_medals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running medal totals per user and figure over reward days."""
    return cumulative_medals(_stored_grants(spark, base_dir))


def run_progression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage per user, figure and reward day; stores the daily progress and the stage tables."""
    wh = Warehouse(spark, base_dir)
    segments = stored_segments(spark, base_dir)
    grants = daily_grants(stored_ledger(spark, base_dir))
    cumulative = materialize(cumulative_medals(grants), table_path(spark, base_dir, "daily_progress"))
    stages = progression(cumulative, segments.select("user_id", "segment"),
                         derive_thresholds(wh.segment_rules, wh.chest_pool))
    return materialize(stages, table_path(spark, base_dir, "stages"))


def run_stage_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per segment, figure and final stage of the promotion."""
    return stage_distribution(run_progression(spark, base_dir))


def run_pool_presence_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chests per tier and pattern of positive figures per rarity."""
    return pool_presence_histogram(Warehouse(spark, base_dir).chest_pool)


def run_pool_positive_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive medal statistics per tier and figure."""
    return pool_positive_stats(Warehouse(spark, base_dir).chest_pool)


def run_pool_mean_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean medals per figure and chest tier as a cross-table."""
    return pool_mean_pivot(Warehouse(spark, base_dir).chest_pool)
