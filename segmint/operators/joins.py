"""Joins: dimension lookups, range and band joins, rule classification and upserts.

Settings tables (levels, price list, rules, odds, bands, chest pool) have a
fixed size that does not grow with the facts, so they are broadcast and the
large side is never shuffled for them. Joins between two user-grain tables are
left to the planner, which picks a sort-merge join or, when adaptive execution
measures a small side, a broadcast at run time; adaptive skew handling splits
a hot user's partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settings(df: DataFrame) -> DataFrame:
    """Mark a fixed-size settings table for broadcasting."""
    return F.broadcast(df)


def level_multipliers(levels: DataFrame, platform: int = 1, group: int = 1) -> DataFrame:
    """The game's own level table: one multiplier per level."""
    return (
        levels.where((F.col("platform") == platform) & (F.col("group_id") == group))
        .select("level", "multiplier")
        .dropDuplicates(["level"])
    )


def drop_members(df: DataFrame, cohort: DataFrame, key: str = "user_id") -> DataFrame:
    """Rows of ``df`` whose key is not in ``cohort`` (anti-join)."""
    return df.join(cohort.select(key), key, "left_anti")


def hot_keys(df: DataFrame, key: str, share: float, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keys that hold at least ``share`` of the rows, estimated from a sample.

    At most ``1 / share`` keys can qualify, so the result has a proven size
    bound and can be broadcast. Only one number (the sample size) reaches the
    driver. A key missed by the sample is still joined correctly, only
    without the split.
    """
    sampled = df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    total = sampled.count()
    counts = sampled.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(max(1.0, share * total))).select(key)


def lookup_with_default(
    facts: DataFrame,
    members: DataFrame,
    key: str = "user_id",
    value: str = "segment",
    default: object = 1,
    hot: DataFrame | None = None,
    salts: int = 32,
) -> DataFrame:
    """Attach each row's ``value`` from a one-row-per-key table, or ``default``.

    With ``hot`` (a small table of keys that hold a large share of the facts,
    see :func:`hot_keys`), the rows of those keys are spread over ``salts``
    join partitions by a hash of the whole row, and their member rows are
    repeated once per salt; other keys join as usual. A key holding a third of
    all rows then costs ``salts`` tasks instead of one.
    """
    found = members.select(key, F.col(value).alias("_found"))
    if hot is None:
        joined = facts.join(found, key, "left")
    else:
        tag = F.broadcast(hot.select(key).distinct().withColumn("_hot", F.lit(True)))
        row_hash = F.xxhash64(*[F.col(c) for c in facts.columns])
        salted = facts.join(tag, key, "left").withColumn(
            "_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)).cast("int")
        ).drop("_hot")
        spread = found.join(tag, key, "left").withColumn(
            "_salt",
            F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
        ).drop("_hot")
        joined = salted.join(spread, [key, "_salt"], "left").drop("_salt")
    return joined.withColumn(value, F.coalesce(F.col("_found"), F.lit(default))).drop("_found")


def price_lookup(
    facts: DataFrame,
    offers: DataFrame,
    amount: str = "amount",
    mode: str = "ceil",
    out: str = "price",
) -> DataFrame:
    """Attach the price-list row of each fact's rounded amount.

    ``mode`` is ``ceil`` (next whole price) or ``round`` (nearest, halves away
    from zero). A missing price leaves the offer columns NULL.
    """
    if mode == "ceil":
        key = F.ceil(F.col(amount))
    elif mode == "round":
        key = F.round(F.col(amount), 0)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    price_cols = [c for c in offers.columns if c != "price"]
    right = settings(offers.select(F.col("price").alias("_price"), *price_cols))
    return (
        facts.withColumn(out, key.cast("int"))
        .join(right, F.col(out) == F.col("_price"), "left")
        .drop("_price")
    )


def band_join(
    df: DataFrame,
    bands: DataFrame,
    value: str,
    lo: str = "lo",
    hi: str = "hi",
    keys: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Attach the band with ``lo <= value < hi`` (half-open); a miss gives NULLs.

    The band table is broadcast; with no key the join is a broadcast nested
    loop over a few dozen bands per row.
    """
    b = settings(bands)
    cond = (F.col(value) >= b[lo]) & (F.col(value) < b[hi])
    for k in keys:
        cond = cond & (df[k] == b[k])
    out = df.join(b, cond, how)
    for k in keys:
        out = out.drop(b[k])
    return out


def interval_join(
    facts: DataFrame,
    windows: DataFrame,
    key: str = "user_id",
    day: str = "day",
    start: str = "window_start",
    end: str = "window_end",
) -> DataFrame:
    """Facts that fall inside their own key's window, both ends included."""
    w = windows.withColumnRenamed(key, "_wkey")
    return (
        facts.join(w, (F.col(key) == F.col("_wkey")) & F.col(day).between(F.col(start), F.col(end)), "inner")
        .drop("_wkey")
    )


def classify_by_rules(
    df: DataFrame,
    rules: DataFrame,
    key: str = "user_id",
    out: str = "rule_segment",
) -> DataFrame:
    """Segment of the last matching rule, by ``rule_order``; no match gives NULL.

    A rule matches when ``is_payer`` is equal, ``login_recency <
    max_login_recency`` and effort, bucket and level lie in its closed ranges.
    NULLs never match. The rule table is broadcast and joined on ``is_payer``;
    the pick per user is an aggregate on the key the population is already
    partitioned by.
    """
    r = settings(rules.select(
        F.col("is_payer").alias("_r_payer"), "rule_order", F.col("segment").alias("_r_segment"),
        "max_login_recency", "effort_lo", "effort_hi", "bucket_lo", "bucket_hi", "level_lo", "level_hi",
    ))
    cond = (
        (F.col("is_payer") == F.col("_r_payer"))
        & (F.col("login_recency") < F.col("max_login_recency"))
        & F.col("effort").between(F.col("effort_lo"), F.col("effort_hi"))
        & F.col("bucket").between(F.col("bucket_lo"), F.col("bucket_hi"))
        & F.col("level").between(F.col("level_lo"), F.col("level_hi"))
    )
    matched = df.select(key, "is_payer", "login_recency", "effort", "bucket", "level").join(r, cond, "left")
    return matched.groupBy(key).agg(
        F.max_by(F.col("_r_segment"), F.col("rule_order")).alias(out)
    )


def apply_overrides(
    base: DataFrame,
    overrides: DataFrame,
    key: str = "user_id",
    base_value: str = "rule_segment",
    override_value: str = "segment",
    out: str = "segment",
) -> DataFrame:
    """Upsert: override rows replace the base value and insert missing keys.

    Adds ``overridden``, true for keys present in ``overrides``.
    """
    b = base.select(key, F.col(base_value).alias("_base"))
    o = overrides.select(key, F.col(override_value).alias("_over"), F.lit(True).alias("_in"))
    return b.join(o, key, "full").select(
        key,
        F.when(F.col("_in"), F.col("_over")).otherwise(F.col("_base")).alias(out),
        F.coalesce(F.col("_in"), F.lit(False)).alias("overridden"),
    )


def priority_union(frames: Sequence[DataFrame], key: str = "user_id") -> DataFrame:
    """Union of frames with the same columns; a key keeps the row of the earliest frame.

    Each frame keeps one row per key (repeats of a key within a frame are
    copies), and a later frame adds only keys absent from every earlier one,
    by anti-joins on the key. No rows are sorted or gathered per key.
    """
    out = None
    seen = None
    for f in frames:
        one = f.dropDuplicates([key])
        fresh = one if seen is None else one.join(seen, key, "left_anti")
        out = fresh if out is None else out.unionByName(fresh)
        keys = one.select(key)
        seen = keys if seen is None else seen.unionByName(keys)
    return out


def expand_ranges(df: DataFrame, lo: str, hi: str, out: str) -> DataFrame:
    """One row for every integer in ``[lo, hi]``; empty or NULL ranges give none."""
    return df.where(F.col(lo) <= F.col(hi)).withColumn(out, F.explode(F.sequence(F.col(lo), F.col(hi))))


def assign_from_pool(df: DataFrame, pool: DataFrame, keys: Sequence[str] = ("tier", "slot")) -> DataFrame:
    """Attach the contents listed in a fixed-size pool table for each row's keys.

    A left join on the keys: rows without a pool entry (a NULL or unlisted tier)
    keep NULL contents. The pool is one row per key and is broadcast.
    """
    return df.join(settings(pool.dropDuplicates(list(keys))), list(keys), "left")
