"""Calibration of prize tables: expectation per group, rescaling to a target,
snapping to round numbers, and class maxima.

Each operator works per group of any table (here a segment's reel), with
window aggregates, so it scales to tables with many groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, SNAP_STEPS
from ..operators.aggregates import expected_value
from ..operators.calibration import level_to_class_max, rescale_to_target, snap_values
from ..operators.joins import settings
from ..sources.tables import Warehouse
from .tokens import segment_values

def reel_targets(token_settings: DataFrame) -> DataFrame:
    """Target expected value per segment and reel from the token settings."""
    vals = segment_values(token_settings)
    return vals.select(
        "segment",
        F.explode(F.array(*[
            F.struct(F.lit(r).alias("reel"), F.col(f"ev_{r}").alias("target")) for r in (1, 2, 3)
        ])).alias("_t"),
    ).select("segment", "_t.reel", "_t.target")


def run_expected_reel_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected prize value of each segment's reel."""
    prizes = Warehouse(spark, base_dir).reel_prizes
    return expected_value(prizes, ["segment", "reel"], "value", "probability")


def run_rescale_reel_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prize values scaled so each reel's expectation meets its segment's target."""
    wh = Warehouse(spark, base_dir)
    prizes = wh.reel_prizes.join(settings(reel_targets(wh.token_settings)), ["segment", "reel"], "left")
    return rescale_to_target(prizes, ["segment", "reel"], "value", "probability", "target").select(
        "segment", "reel", "position", "scaled"
    )


def run_snap_reel_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prize values snapped to round numbers with each reel's resulting expectation."""
    prizes = Warehouse(spark, base_dir).reel_prizes
    cfg = DEFAULT_SETTINGS
    return snap_values(prizes, ["segment", "reel"], "value", "probability", SNAP_STEPS, cfg.snap_tolerance).select(
        "segment", "reel", "position", "snapped", "group_ev"
    )


def run_class_max_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prizes of one rarity class set to the class's highest value across a segment's reels."""
    prizes = Warehouse(spark, base_dir).reel_prizes
    return level_to_class_max(prizes, ["segment"], "value", "label").select(
        "segment", "reel", "position", "label", "value"
    )
