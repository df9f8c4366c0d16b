"""Runs the whole promotion, from facts to reports, and replaces all its stored tables together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, PromotionSettings
from ..sources.sinks import Run, current_run, set_current, stage, table_path, write_run
from ..sources.tables import Warehouse
from .progress import cumulative_medals, derive_thresholds, progression
from .rewards import Rewards, claim_counts, daily_grants, reward_totals
from .segmentation import Segmentation
from .tokens import Tokens


def write_promotion(wh: Warehouse, folder: str, cfg: PromotionSettings = DEFAULT_SETTINGS) -> dict[str, Run]:
    """Write the results of one promotion below ``folder``, each built from the ones written before it.

    Returns the new runs by table path. The tables stand for their previous
    runs until :func:`segmint.sources.sinks.set_current` is given these.
    """
    runs: dict[str, Run] = {}

    def keep(name: str, df: DataFrame) -> DataFrame:
        path = f"{folder}/{name}"
        runs[path] = write_run(df, path)
        return runs[path].read(wh.spark)

    seg = Segmentation(wh, cfg)
    seg.peak_window = stage(seg.peak_window, "peak-window")
    segments = keep("segment_users", seg.segment_users)
    rewards = Rewards(wh, cfg, segments=segments)
    rewards.spin_rewards = keep("spin_rewards", rewards.spin_rewards)
    ledger = keep("reward_ledger", rewards.ledger_of(
        keep("bonus_rewards", rewards.bonus_rewards), keep("level_rewards", rewards.level_rewards),
        rewards.spin_rewards, keep("purchase_rewards", rewards.purchase_rewards),
    ))
    grants = keep("daily_grants", daily_grants(ledger))
    units = derive_thresholds(wh.segment_rules, wh.chest_pool)
    keep("progression", progression(cumulative_medals(grants), segments.select("user_id", "segment"), units, cfg))
    keep("claim_counts", claim_counts(ledger))
    keep("reward_totals", reward_totals(ledger))
    tokens = Tokens(wh, cfg, rewards=rewards)
    keep("rankup_token_table", tokens.rankup_token_table)
    keep("token_ledger", tokens.token_ledger)
    return runs


def run_refresh_promotion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the promotion's twelve stored tables by one new run; rows and distinct users of each."""
    folder = table_path(spark, base_dir, "").rstrip("/")
    runs = write_promotion(Warehouse(spark, base_dir), folder)
    set_current(spark, runs)
    summary = None
    for path in runs:
        table = current_run(spark, path).read(spark)
        users = F.count_distinct("user_id") if "user_id" in table.columns else F.lit(None).cast("long")
        row = table.agg(F.count(F.lit(1)).alias("row_count"), users.alias("users")).select(
            F.lit(path.rsplit("/", 1)[1]).alias("table_name"), "row_count", "users"
        )
        summary = row if summary is None else summary.unionByName(row)
    return summary
