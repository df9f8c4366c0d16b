"""Groups users by how they play and pay, without any rules, to compare with the rule-based segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_SETTINGS, PromotionSettings
from ..operators.facts import dealt, dedupe_events
from ..sources.sinks import stage
from ..sources.tables import Warehouse, scan_period
from .segmentation import stored_segments

MEASURES = ("level", "login_recency", "revenue", "wager")


def behaviour_segments(snapshots: DataFrame, spin_totals: DataFrame, purchases: DataFrame, segments: DataFrame, groups: int = 12,
                       tries: int = 4, cfg: PromotionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each user of the anchor day's snapshot with its measures, ``segment`` and ``cluster`` (1 to ``groups``).

    Users are grouped by k-means over the logarithms of their measures, each
    scaled to the same spread. The best of ``tries`` starts is kept. If no more
    than ``groups`` users differ, equal ones form a cluster.
    """
    cal, spark = cfg.calendar, snapshots.sparkSession
    history = (cal.history_start, cal.history_end)
    paid = dedupe_events(scan_period(purchases.where("status = 1"), *history)).groupBy("user_id").agg(F.sum("amount").alias("revenue"))
    # Dealt out before any grouping: a task that reads a large file would else keep all its rows in memory.
    totals = scan_period(spin_totals, *history)
    played = dealt(totals, *totals.columns).distinct().groupBy("user_id").agg(F.sum("bet_total").alias("wager"))
    users = snapshots.where(F.col("day") == F.lit(cal.snapshot_day)).dropDuplicates(["user_id"]).select("user_id", "level", "login_recency")
    users = users.join(paid, "user_id", "left").join(played, "user_id", "left").join(segments.select("user_id", "segment"), "user_id", "left")
    users = stage(users.withColumns({
        "revenue": F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)"), "wager": F.coalesce("wager", F.lit(0)).cast("long"),
    }), "user-measures")
    logs = users.withColumns({f"_{m}": F.log1p(F.greatest(F.coalesce(F.col(m).cast("double"), F.lit(0.0)), F.lit(0.0))) for m in MEASURES})
    names = [f"_{m}" for m in MEASURES]
    different = logs.select(names).distinct().limit(groups + 1).collect()
    if len(different) <= groups:
        numbers = [(*row, n) for n, row in enumerate(sorted(different), 1)]
        numbers = spark.createDataFrame(numbers, ", ".join(f"{n} double" for n in names) + ", cluster int")
        return logs.join(F.broadcast(numbers), names).select(*users.columns, "cluster")
    points = VectorAssembler(inputCols=names, outputCol="_logs").transform(logs)
    scaler = StandardScaler(withMean=True, withStd=True, inputCol="_logs", outputCol="features").fit(points)
    points = stage(scaler.transform(points).select(*users.columns, "features"), "user-points")
    kmeans = KMeans(k=groups, maxIter=200, tol=1e-6, initSteps=8)
    models = [kmeans.copy({kmeans.seed: cfg.seed + n}).fit(points) for n in range(tries)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    return best.transform(points).select(*users.columns, (F.col("prediction") + 1).cast("int").alias("cluster"))


def run_behaviour_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users of the anchor day's snapshot in 12 groups of alike play and payment."""
    wh = Warehouse(spark, base_dir)
    return behaviour_segments(wh.user_snapshot, wh.spin_totals, wh.purchases, stored_segments(spark, base_dir))
