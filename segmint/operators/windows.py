"""Window operators: score bands, running totals and global row numbers."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import epoch_micros
from ..sources.sinks import stage


def score_bands_column(
    base_num: int = 3,
    base_den: int = 2,
    k_lo: int = -18,
    k_hi: int = 20,
    top: float = 1e9,
) -> Column:
    """Array of score bands of a ratio, as ``struct(band, lo, hi, score)``.

    Edges are 0 and (base_num/base_den)^k for k in [k_lo, k_hi]; ``hi`` is the
    next edge, or ``top`` for the last band; the score is the midpoint, or
    ``2 * lo`` in the last band. Each power is an exact integer power divided
    once, which gives the correctly rounded edge. Built from expressions, so it
    can be attached to any row without a join.
    """
    n_bands = k_hi - k_lo + 2

    def edge(k: Column) -> Column:
        num = F.pow(F.lit(float(base_num)), F.abs(k))
        den = F.pow(F.lit(float(base_den)), F.abs(k))
        return F.when(k >= 0, num / den).otherwise(den / num)

    def band(b: Column) -> Column:
        lo = F.when(b == 1, F.lit(0.0)).otherwise(edge(b + (k_lo - 2)))
        hi = F.when(b == n_bands, F.lit(float(top))).otherwise(edge(b + (k_lo - 1)))
        score = F.when(b == n_bands, F.lit(2.0) * lo).otherwise((lo + hi) / F.lit(2.0))
        return F.struct(b.alias("band"), lo.alias("lo"), hi.alias("hi"), score.alias("score"))

    return F.transform(F.sequence(F.lit(1), F.lit(n_bands)), band)


def score_band_table(
    spark: SparkSession,
    base_num: int = 3,
    base_den: int = 2,
    k_lo: int = -18,
    k_hi: int = 20,
    top: float = 1e9,
) -> DataFrame:
    """The score bands as a table: ``band, lo, hi, score``."""
    bands = score_bands_column(base_num, base_den, k_lo, k_hi, top)
    return spark.range(1).select(F.explode(bands).alias("_b")).select("_b.*")


def band_score(value: str, base_num: int = 3, base_den: int = 2, k_lo: int = -18, k_hi: int = 20, top: float = 1e9) -> Column:
    """Score of the band of :func:`score_bands_column` that holds the column ``value``; NULL outside all bands.

    The edges are powers of one base, so a logarithm gives the band. Rounding
    can make it miss by one, which a look at the band's own edges puts right.
    """
    powers = [base_num**k / base_den**k if k >= 0 else base_den**-k / base_num**-k for k in range(k_lo, k_hi + 1)]
    lower, upper = [0.0, *powers], [*powers, float(top)]
    middle = [(a + b) / 2.0 for a, b in zip(lower[:-1], upper[:-1], strict=True)]
    lo, hi, score = (F.array(*[F.lit(x) for x in xs]) for xs in (lower, upper, [*middle, 2.0 * lower[-1]]))
    v = F.col(value)
    near = F.floor(F.log(v) / F.lit(math.log(base_num / base_den))) - k_lo + 1
    near = F.greatest(F.lit(0), F.least(F.lit(len(lower) - 1), F.coalesce(near, F.lit(0)))).cast("int")
    band = near + F.when(v >= F.get(hi, near), 1).when(v < F.get(lo, near), -1).otherwise(0)
    return F.when((v >= 0) & (v < top), F.get(score, band))


def running_totals(df: DataFrame, keys: Sequence[str], order: str, value: str | Mapping[str, str], out: str = "total") -> DataFrame:
    """Cumulative sum of ``value`` per key up to and including each row's ``order`` value.

    Several columns share one sort if ``value`` maps each of them to the name of its total.
    """
    w = Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    totals = {value: out} if isinstance(value, str) else value
    return df.withColumns({total: F.sum(c).over(w) for c, total in totals.items()})


def global_row_number(df: DataFrame, order: Sequence[str], out: str = "row_number", tasks: int | None = None) -> DataFrame:
    """Number all rows 1..n in the order of the ``order`` columns, which must be unique together.

    The rows are split into ranges of that order, sorted and stored with their
    range and place in it; a busy second is split like any other. Each range
    then starts after the rows of those before it, one small count per range.
    Storing first means that both steps see the same ranges. There are ``tasks``
    of them if given, else Spark's settings decide.
    """
    number = [] if tasks is None else [tasks]
    # Spark's id holds the range in its upper bits and the place in the lower 33.
    ranges = df.repartitionByRange(*number, *order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    stored = stage(ranges, "numbered").withColumn("_range", F.shiftright("_id", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.col("_id").bitwiseAND(F.lit(2**33 - 1)) + 1
    return stored.join(F.broadcast(starts), "_range").withColumn(out, F.col("_start") + place).drop("_id", "_range", "_start")


def cyclic_index(row_number: str | Column, n: int) -> Column:
    """``(row_number mod n) + 1``: the first row gets 2 and the n-th gets 1."""
    r = F.col(row_number) if isinstance(row_number, str) else row_number
    return (F.pmod(r, F.lit(n)) + 1).cast("int")


def sessions(events: DataFrame, key: str, time: str, gap_seconds: int, totals: Sequence[str],
             copies_by: Sequence[str] = (), chunk_seconds: int = 3600, tasks: int | None = None) -> DataFrame:
    """One row per session of a ``key``: events that follow each other within ``gap_seconds``.

    Adds up the columns ``totals``; rows equal in ``key``, ``time`` and
    ``copies_by`` count once if the latter is given. A key's events are split
    by hours and grouped within each; then the parts of a session, at most a
    few an hour, are joined where the gap between them is short enough. So the
    events of a busy key are spread over many tasks, and only its parts meet.
    A task sorts all its events at once, so ``tasks`` should grow with their
    number; without it, Spark's settings decide.

    Columns: ``key``, ``session_start``, ``session_end`` and the totals.
    """
    gap, t = gap_seconds * 1_000_000, F.col("_t")
    placed = events.select(key, time, epoch_micros(time).alias("_t"), *totals, *[c for c in copies_by if c not in totals])
    number = [] if tasks is None else [tasks]
    placed = placed.withColumn("_chunk", F.floor(t / (chunk_seconds * 1_000_000))).repartition(*number, key, "_chunk")
    if copies_by:
        placed = placed.dropDuplicates([key, "_chunk", "_t", *copies_by])

    def numbered(rows: DataFrame, window, start: str, end: str) -> DataFrame:
        opens = F.coalesce(F.col(start) - F.lag(end).over(window) > gap, F.lit(True))
        return rows.withColumn("_opens", opens.cast("int")).withColumn("_no", F.sum("_opens").over(window))

    parts = numbered(placed, Window.partitionBy(key, "_chunk").orderBy("_t"), "_t", "_t").groupBy(key, "_chunk", "_no").agg(
        F.min(time).alias("session_start"), F.max(time).alias("session_end"), F.min("_t").alias("_from"), F.max("_t").alias("_to"),
        *[F.sum(c).alias(c) for c in totals],
    ).drop("_no").repartition(*number, key)
    return numbered(parts, Window.partitionBy(key).orderBy("_from"), "_from", "_to").groupBy(key, "_no").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), *[F.sum(c).alias(c) for c in totals],
    ).drop("_no")
