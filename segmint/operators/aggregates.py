"""Aggregates: weighted medians, exact and approximate quantiles, profiles and pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import stage


def with_weighted_median_candidate(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    weight: str,
    out: str = "_median_candidate",
) -> DataFrame:
    """Add a column that, aggregated with ``max`` per key, is the weighted median of ``x``.

    Rows with NULL ``x`` or a weight that is NULL or not positive take no part.
    Rows are sorted by ``(x, weight)``; row i sits at position
    ``(cumulative weight - weight / 2) / total weight``; the median is ``x``
    interpolated linearly at position 0.5, clamped to the first and last
    values. Equal values are not merged. Exactly one row per key carries the
    result, so the caller can compute it in the same aggregate as its other
    per-key totals.
    """
    ok = F.col(x).isNotNull() & F.col(weight).isNotNull() & (F.col(weight) > 0)
    w_eff = F.when(ok, F.col(weight).cast("double")).otherwise(F.lit(0.0))
    part = Window.partitionBy(*keys)
    # Rows that take no part come last, so none stands between two others.
    ordered = part.orderBy(ok.desc(), F.col(x).asc_nulls_first(), F.col(weight).asc_nulls_first())
    staged = df.withColumns({
        "_wm_ok": ok,
        "_wm_w": w_eff,
        "_wm_cum": F.sum(w_eff).over(ordered.rowsBetween(Window.unboundedPreceding, 0)),
        "_wm_total": F.sum(w_eff).over(part),
    })
    staged = staged.withColumn(
        "_wm_pos", F.when(F.col("_wm_ok"), (F.col("_wm_cum") - F.col("_wm_w") / 2.0) / F.col("_wm_total"))
    )
    staged = staged.withColumns({
        "_wm_next_pos": F.lead("_wm_pos").over(ordered),
        "_wm_next_x": F.lead(x).over(ordered),
    })
    first = F.col("_wm_cum") == F.col("_wm_w")
    interp = F.col(x) + (F.lit(0.5) - F.col("_wm_pos")) / (F.col("_wm_next_pos") - F.col("_wm_pos")) * (
        F.col("_wm_next_x") - F.col(x)
    )
    candidate = (
        F.when(~F.col("_wm_ok"), F.lit(None).cast("double"))
        .when(first & (F.col("_wm_pos") > 0.5), F.col(x).cast("double"))
        .when(
            (F.col("_wm_pos") <= 0.5) & F.col("_wm_next_pos").isNull(), F.col(x).cast("double")
        )
        .when(
            (F.col("_wm_pos") <= 0.5) & (F.col("_wm_next_pos") > 0.5), interp.cast("double")
        )
    )
    return staged.withColumn(out, candidate).drop(
        "_wm_ok", "_wm_w", "_wm_cum", "_wm_total", "_wm_pos", "_wm_next_pos", "_wm_next_x"
    )


def weighted_median(df: DataFrame, keys: Sequence[str], x: str, weight: str, out: str = "median") -> DataFrame:
    """Weighted median of ``x`` per key (see :func:`with_weighted_median_candidate`)."""
    staged = with_weighted_median_candidate(df, keys, x, weight)
    return staged.groupBy(*keys).agg(F.max("_median_candidate").alias(out))


def exact_quantiles(x: str | Column, probs: Sequence[float]) -> Column:
    """Array of exact quantiles with linear interpolation at ``p * (n - 1)``; NULLs skipped.

    Spark keeps a count per distinct value and merges partial aggregates, so a
    large group costs memory in its number of distinct values, not rows.
    """
    c = F.col(x) if isinstance(x, str) else x
    return F.percentile(c.cast("double"), F.array(*[F.lit(float(p)) for p in probs]))


def quantile_grid(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    probs: Sequence[float],
    q_col: str = "q",
    out: str = "value",
) -> DataFrame:
    """One row per group and probability: the exact quantile of ``x``."""
    agg = df.where(F.col(x).isNotNull()).groupBy(*keys).agg(exact_quantiles(x, probs).alias("_q"))
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    return agg.select(
        *keys,
        F.posexplode(F.arrays_zip(probs_arr.alias("p"), F.col("_q").alias("v"))).alias("_i", "_pv"),
    ).select(*keys, F.col("_pv.p").alias(q_col), F.col("_pv.v").alias(out))


def approx_median(x: str | Column, accuracy: int = 10000) -> Column:
    """An observed value whose rank is within ``n / accuracy`` of the middle rank."""
    c = F.col(x) if isinstance(x, str) else x
    return F.percentile_approx(c, F.lit(0.5), F.lit(accuracy))


def profile_columns(df: DataFrame, columns: Sequence[str], name_col: str = "column_name") -> DataFrame:
    """Minimum, quartiles, mean, maximum and NULL count of each column, one row per column.

    The quartiles are exact and found for all columns together, without ever
    holding the values of a column in one task (see :func:`ranked_quantiles`).
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias("_v"), F.col(c).isNull().alias("_null")) for c in columns
    ])).alias("_c")).select("_c.*")
    found = quantile_report(long, [name_col], [("_v", [0.25, 0.5, 0.75], ["q1", "median", "q3"])], [
        F.min("_v").alias("min"), F.avg("_v").alias("mean"), F.max("_v").alias("max"), F.count_if(F.col("_null")).alias("nulls"),
    ])
    names = df.sparkSession.createDataFrame([(c,) for c in columns], f"{name_col} string")
    return names.join(found, name_col, "left").select(
        name_col, "min", "q1", "median", "q3", "mean", "max", F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls")
    )


def expected_value(df: DataFrame, keys: Sequence[str], value: str, prob: str, out: str = "ev") -> DataFrame:
    """``sum(value * prob)`` per group, not divided by the sum of probabilities."""
    return df.groupBy(*keys).agg(F.sum(F.col(value) * F.col(prob)).alias(out))


def unpivot_items(df: DataFrame, ids: Sequence[str], items: Sequence[int], prefix: str = "item_",
                  id_col: str = "item_id", value_col: str = "amount") -> DataFrame:
    """Long form of numbered item columns: one row per input row and item."""
    return df.select(
        *ids,
        F.explode(F.array(*[
            F.struct(F.lit(i).alias(id_col), F.col(f"{prefix}{i}").alias(value_col)) for i in items
        ])).alias("_it"),
    ).select(*ids, f"_it.{id_col}", f"_it.{value_col}")


def active_totals(df: DataFrame, key: str, value: str, minimum: int,
                  count_out: str = "bets", total_out: str = "wager") -> DataFrame:
    """Row count and sum of ``value`` per key, keeping keys with more than ``minimum`` rows.

    Counting combines on the map side, so a key holding a large share of the
    rows sends one partial row per task.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_out), F.sum(value).alias(total_out))
    return per_key.where(F.col(count_out) > minimum)


def order_report(df: DataFrame, order: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort a report on several keys, each ascending (True) or descending, missing values last."""
    return df.orderBy(*[
        F.col(c).asc_nulls_last() if ascending else F.col(c).desc_nulls_last() for c, ascending in order
    ])


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL keys match each other; keeps the left key columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    if not keys:
        return left.join(F.broadcast(r), how=how) if how == "inner" else left.join(r, how=how)
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def ranked_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    probs: Sequence[float],
    out: str = "q",
    count_out: str = "n",
    buckets: int = 1000,
    accuracy: int = 10000,
) -> DataFrame:
    """Exact quantiles of ``x`` per group for groups of any size; NULLs skipped.

    Gives the same values as :func:`exact_quantiles` (linear interpolation at
    ``p * (n - 1)``) without holding a group in one task. Approximate cut
    points split each group's values into about ``buckets`` ranges; rows are
    counted per distinct value (ties collapse), the counts of the ranges give
    each range's first rank, and a window inside each range gives every
    distinct value its rank interval. Only the values at the ranks the
    quantiles need are kept and interpolated. A task holds one range of one
    group, about ``n / buckets`` distinct values.

    Returns the keys, ``count_out`` (non-NULL rows) and ``out``, an array with
    one quantile per probability.
    """
    keys = list(keys)
    v = df.select(*keys, F.col(x).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    cut_probs = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    # Approximate cut points can differ between evaluations, so all readers share stored ones.
    cuts = stage(v.groupBy(*keys).agg(
        F.percentile_approx("_x", cut_probs, accuracy).alias("_cuts"),
        F.count(F.lit(1)).alias("_n"),
    ), "cut-points")
    distinct = v.groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_c"))
    # The number of cut points up to a value, found by halves: each step is taken if the cut there isn't past it.
    halves = F.array(*[F.lit(1 << i) for i in reversed(range(buckets.bit_length()))])
    passed = F.aggregate(halves, F.lit(0), lambda at, step: F.when(F.get("_cuts", at + step - 1) <= F.col("_x"), at + step).otherwise(at))
    per_value = join_null_safe(distinct, cuts.select(*keys, "_cuts"), keys).withColumn("_b", passed).drop("_cuts")
    per_range = per_value.groupBy(*keys, "_b").agg(F.sum("_c").alias("_rc"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(*keys, "_b", F.coalesce(F.sum("_rc").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*keys, "_b").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    spans = join_null_safe(per_value, offsets, [*keys, "_b"]).withColumn(
        "_last", F.col("_off") + F.sum("_c").over(inside) - 1
    ).withColumn("_first", F.col("_last") - F.col("_c") + 1)

    wanted = cuts.select(
        *keys, "_n",
        F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_i", "_p"),
    ).withColumn("_pos", F.col("_p") * (F.col("_n") - 1)).withColumns({
        "_lo": F.floor("_pos").cast("long"), "_hi": F.ceil("_pos").cast("long"),
    })
    ends = wanted.select(*keys, "_i", F.explode(F.array(
        F.struct(F.lit(0).alias("_end"), F.col("_lo").alias("_rank")),
        F.struct(F.lit(1).alias("_end"), F.col("_hi").alias("_rank")),
    )).alias("_e")).select(*keys, "_i", "_e._end", "_e._rank")
    ends = ends.select(*[F.col(k).alias(f"_w_{k}") for k in keys], "_i", "_end", "_rank")
    cond_keys = [spans[k].eqNullSafe(ends[f"_w_{k}"]) for k in keys]
    hit = spans.join(
        ends,
        cond_keys + [ends["_rank"].between(spans["_first"], spans["_last"])],
        "inner",
    ).select(*keys, "_i", "_end", "_x")
    values = hit.groupBy(*keys, "_i").agg(
        F.max(F.when(F.col("_end") == 0, F.col("_x"))).alias("_xlo"),
        F.max(F.when(F.col("_end") == 1, F.col("_x"))).alias("_xhi"),
    )
    q = join_null_safe(wanted.select(*keys, "_i", "_pos", "_lo", "_hi"), values, [*keys, "_i"])
    interp = F.when(F.col("_lo") == F.col("_hi"), F.col("_xlo")).otherwise(
        (F.col("_hi") - F.col("_pos")) * F.col("_xlo") + (F.col("_pos") - F.col("_lo")) * F.col("_xhi")
    )
    arrays = q.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_i", interp.alias("_v")))), lambda s: s["_v"]).alias(out)
    )
    return join_null_safe(cuts.select(*keys, F.col("_n").alias(count_out)), arrays, keys, "left")


def quantile_report(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Sequence[tuple[str, Sequence[float], Sequence[str]]],
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per group: the ``extra`` aggregates and exact quantile columns.

    ``quantiles`` lists ``(column, probabilities, output names)``; each is
    computed with :func:`ranked_quantiles`, so a group of any size is spread
    over many tasks. A group whose values are all NULL gets NULL quantiles.
    """
    keys = list(keys)
    out = df.groupBy(*keys).agg(*extra) if extra else df.select(*keys).distinct()
    for x, probs, names in quantiles:
        q = ranked_quantiles(df, keys, x, probs, out="_q", count_out="_qn")
        cols = q.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
        out = join_null_safe(out, cols, keys, "left")
    return out
