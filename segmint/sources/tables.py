"""Readers of the warehouse facts and settings tables.

Facts are read as Parquet with their declared schemas, so a job never depends on
schema inference, and Catalyst can push the day filters and column choices of
each job down to the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import FACT_SCHEMAS, SETTINGS_REQUIRED, schema_of


class Warehouse:
    """The fact and settings tables stored as ``<name>.parquet`` under one folder.

    With ``facts_dir`` the facts come from there, such as an import stored by
    day, of which each job then reads only the days of its own period.
    """

    def __init__(self, spark: SparkSession, base_dir: str, facts_dir: str | None = None):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.facts_dir = (facts_dir or base_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.facts_dir if name in FACT_SCHEMAS else self.base_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(schema_of(name)).parquet(self.path(name))

    @property
    def spins(self) -> DataFrame:
        return self.table("spins")

    @property
    def spin_totals(self) -> DataFrame:
        return self.table("spin_totals")

    @property
    def purchases(self) -> DataFrame:
        return self.table("purchases")

    @property
    def play_events(self) -> DataFrame:
        return self.table("play_events")

    @property
    def user_snapshot(self) -> DataFrame:
        return self.table("user_snapshot")

    @property
    def levels(self) -> DataFrame:
        return self.table("levels")

    @property
    def offers(self) -> DataFrame:
        return self.table("offers")

    @property
    def segment_rules(self) -> DataFrame:
        return self.table("segment_rules")

    @property
    def reward_odds(self) -> DataFrame:
        return self.table("reward_odds")

    @property
    def chest_pool(self) -> DataFrame:
        return self.table("chest_pool")

    @property
    def token_settings(self) -> DataFrame:
        return self.table("token_settings")

    @property
    def reel_prizes(self) -> DataFrame:
        return self.table("reel_prizes")


def scan_period(df: DataFrame, start: dt.date, end: dt.date, day_col: str = "day") -> DataFrame:
    """Rows whose day lies in ``[start, end]``, both ends included.

    The bounds are literals, so the filter reaches the Parquet scan (and prunes
    partitions when the table is stored by day).
    """
    return df.where(F.col(day_col).between(F.lit(start), F.lit(end)))


def day_key(day: Column) -> Column:
    """``yyyyMMdd`` as an integer."""
    return F.date_format(day, "yyyyMMdd").cast("int")


def month_key(day: Column) -> Column:
    """``yyyyMM`` as an integer."""
    return F.date_format(day, "yyyyMM").cast("int")


def read_delimited(spark: SparkSession, path: str, name: str, sep: str = "\t") -> DataFrame:
    """Read a settings file with a header line, trimming whitespace, as the table ``name``.

    Values are parsed with the declared schema; a row whose value does not parse
    becomes NULL there, so :func:`check_settings` can report it.
    """
    return (
        spark.read.schema(schema_of(name))
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def check_settings(df: DataFrame, name: str) -> DataFrame:
    """Mark each settings row valid when its required columns are filled.

    Adds ``valid`` (boolean) and ``missing`` (the names of the empty required
    columns, comma separated, or NULL).
    """
    required = [c for c in SETTINGS_REQUIRED.get(name, ()) if c in df.columns]
    missing = F.concat_ws(
        ",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required]
    ) if required else F.lit("")
    return df.withColumn("missing", F.when(missing != "", missing)).withColumn(
        "valid", F.col("missing").isNull()
    )


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str | None = None,
    bounds: tuple[int, int] | tuple[dt.date, dt.date] | None = None,
    partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Load a table or a parenthesised query from a JDBC database.

    With ``split_column`` and ``bounds`` the read is split into ``partitions``
    parallel range queries, so a large table is not read by one task.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if split_column is not None and bounds is not None:
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", bounds[0])
            .option("upperBound", bounds[1])
            .option("numPartitions", partitions)
        )
    return reader.load()
