"""Column expressions shared by the jobs. All are Spark built-ins, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import MILESTONE_STEPS, TIERS

TWO_POW_52 = float(2**52)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform_draw(key: str | Column, name: str, seed: int = 42) -> Column:
    """A repeatable uniform number in [0, 1) for a row key.

    The first 13 hex digits (52 bits) of ``md5('<seed>|<name>|<key>')`` read as an
    integer and divided by 2^52. The value depends only on the key, never on the
    partitioning or on the order of rows; different names give independent draws.
    A NULL key gives NULL.
    """
    k = col(key)
    digest = F.md5(F.concat(F.lit(f"{seed}|{name}|"), k.cast("string")))
    value = F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / F.lit(TWO_POW_52)
    return F.when(k.isNotNull(), value)


def bucket_of(key: str | Column, n: int = 100, seed: int = 42, name: str = "bucket") -> Column:
    """A repeatable bucket in 0..n-1."""
    return F.floor(uniform_draw(key, name, seed) * n).cast("int")


def logistic_decay(recency: str | Column, rate: float, shift: float, floor: float) -> Column:
    """``(1 - floor) / (1 + exp(rate * (recency - shift))) + floor``: near 1 for recent
    windows, falling to ``floor`` for old ones, halfway at ``shift``."""
    r = col(recency)
    return F.lit(1.0 - floor) / (F.lit(1.0) + F.exp(F.lit(rate) * (r - F.lit(shift)))) + F.lit(floor)


def baseline_bet(level: str | Column, multiplier: str | Column, base: float = 800.0,
                 starter: tuple[int, int] = (1, 24)) -> Column:
    """Expected bet of a level: ``base * multiplier``, halved for the starter levels."""
    full = F.lit(base) * col(multiplier)
    return F.when(col(level).between(starter[0], starter[1]), full / F.lit(2.0)).otherwise(full)


def milestone_step(level: str | Column) -> Column:
    """Step of the band holding ``level - 1``; NULL outside every band."""
    prev = col(level) - 1
    expr = None
    for lo, hi, step in MILESTONE_STEPS:
        cond = prev >= lo if hi is None else prev.between(lo, hi)
        expr = F.when(cond, F.lit(step)) if expr is None else expr.when(cond, F.lit(step))
    return expr


def is_milestone(level: str | Column) -> Column:
    """True when the level reached is a multiple of its band's step."""
    step = milestone_step(level)
    return step.isNotNull() & (F.pmod(col(level), step) == 0)


def tier_from_draw(
    draw: str | Column,
    odds: Sequence[str | Column] = TIERS,
    labels: Sequence[str] = TIERS,
    unknown: str = "unknown",
) -> Column:
    """The first tier whose cumulative probability exceeds the draw.

    The last tier also takes a draw equal to the full sum; a draw beyond it, or a
    NULL draw or probability, gives ``unknown``.
    """
    x = col(draw)
    cumulative = None
    expr = None
    for i, (p, label) in enumerate(zip(odds, labels)):
        cumulative = col(p) if cumulative is None else cumulative + col(p)
        last = i == len(labels) - 1
        cond = (x <= cumulative) if last else (x < cumulative)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(unknown))


def classify_stage(total: str | Column, unit: str | Column, thresholds: Sequence[float]) -> Column:
    """Stage 0..len(thresholds)-1 for the first threshold with ``total < t * unit``,
    else len(thresholds). A NULL total or unit gives NULL."""
    t, u = col(total), col(unit)
    expr = F.when(t.isNull() | u.isNull(), F.lit(None).cast("int"))
    for k, threshold in enumerate(thresholds):
        expr = expr.when(t < F.lit(float(threshold)) * u, F.lit(k))
    return expr.otherwise(F.lit(len(thresholds)))


def snap_to_steps(value: str | Column, steps: Sequence[float], tolerance: float) -> Column:
    """Reprice to a round number.

    Uses the largest step ``s`` with ``|rint(v / s) * s - v| / v < tolerance`` (1 if
    none), then ``greatest(1, rint(v / s) * s)``. NULL stays NULL.
    """
    v = col(value)
    arr = F.array(*[F.lit(float(s)) for s in steps])
    fits = F.filter(
        arr,
        lambda s: F.try_divide(F.abs(F.rint(v / s) * s - v), v) < F.lit(tolerance),
    )
    step = F.coalesce(F.array_max(fits), F.lit(1.0))
    return F.when(v.isNotNull(), F.greatest(F.lit(1.0), F.rint(v / step) * step))


def sample_by_rate(draw: str | Column, probability: str | Column) -> Column:
    """True when the row's draw falls below its own probability (NULL never samples)."""
    return F.coalesce(col(draw) < col(probability), F.lit(False))


def effort_score(purchase: str | Column, play: str | Column, uplift: float = 1.2) -> Column:
    """``greatest(uplift * purchase, purchase + play)``, with missing play counted as 0."""
    p = col(purchase)
    return F.greatest(F.lit(uplift) * p, p + F.coalesce(col(play), F.lit(0.0)))


def effort_target(base: str | Column, uplift: str | Column, extra: str | Column) -> Column:
    """Effort target of a segment: ``base * (1 + uplift + extra)``."""
    return col(base) * (F.lit(1.0) + col(uplift) + col(extra))


def level_bucket(level: str | Column, width: int = 50) -> Column:
    """The level rounded down to a multiple of ``width``."""
    lv = col(level)
    return (lv - F.pmod(lv, F.lit(width))).cast("int")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 of a zone-less timestamp, without any time zone.

    Casting a zone-less timestamp to a zoned one reads it in the session time
    zone, which skips or repeats an hour at daylight-saving changes and can put
    two values out of order. The date, hour, minute and second fields of a
    zone-less value involve no zone, so the offset is built from them.
    """
    t = col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = days * 86400 + F.hour(t).cast("long") * 3600 + F.minute(t).cast("long") * 60
    fraction = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    return seconds * 1_000_000 + fraction
