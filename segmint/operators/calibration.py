"""Calibration of value tables per group: rescaling to a target expectation,
snapping to round numbers, class maxima and budget allocation.

Each operator works per group of any table with window aggregates, so a table
with many groups (a catalogue of prices, a budget across many orders) is
handled in one pass without collecting groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import SNAP_STEPS
from ..functions.expressions import snap_to_steps

# Prize label words that mark a rarity class, in the order they are tested.
CLASS_WORDS = ("Common", "Rare", "Epic")


def rescale_to_target(df: DataFrame, keys: Sequence[str], value: str, prob: str, target: str,
                      out: str = "scaled") -> DataFrame:
    """``value * target / sum(value * prob)`` per group; a zero or NULL denominator gives NULL."""
    denom = F.sum(F.col(value) * F.col(prob)).over(Window.partitionBy(*keys))
    return df.withColumn(out, F.try_divide(F.col(value) * F.col(target), denom))


def snap_values(df: DataFrame, keys: Sequence[str], value: str, prob: str, steps: Sequence[float] = SNAP_STEPS,
                tolerance: float = 0.05) -> DataFrame:
    """Reprice values to round numbers and report each group's resulting expectation."""
    snapped = df.withColumn("snapped", snap_to_steps(value, steps, tolerance))
    return snapped.withColumn(
        "group_ev", F.sum(F.col("snapped") * F.col(prob)).over(Window.partitionBy(*keys))
    )


def label_class(label: str | Column, words: Sequence[str] = CLASS_WORDS) -> Column:
    """The first class word contained in the label (case-sensitive), else NULL."""
    lab = F.col(label) if isinstance(label, str) else label
    expr = None
    for wd in words:
        cond = lab.contains(wd)
        expr = F.when(cond, F.lit(wd)) if expr is None else expr.when(cond, F.lit(wd))
    return expr


def level_to_class_max(df: DataFrame, keys: Sequence[str], value: str, label: str) -> DataFrame:
    """Rows of a rarity class take the class's highest value within the group; others keep theirs."""
    cls = label_class(label)
    staged = df.withColumn("_class", cls)
    top = F.max(value).over(Window.partitionBy(*keys, "_class"))
    return staged.withColumn(value, F.when(F.col("_class").isNotNull(), top).otherwise(F.col(value))).drop("_class")


def allocate_budget(df: DataFrame, keys: Sequence[str], weight: str, budget: str,
                    floor: Column | None = None, out: str = "allocated") -> DataFrame:
    """``ceil(weight / sum(weight) * budget)`` per group, then an optional floor; may exceed the budget."""
    share = F.ceil(F.col(weight) / F.sum(weight).over(Window.partitionBy(*keys)) * F.col(budget))
    alloc = share if floor is None else F.greatest(share, floor)
    return df.withColumn(out, alloc.cast("long"))
