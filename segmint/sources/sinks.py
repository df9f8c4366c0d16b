"""Writers of result tables.

Result tables live under one shared folder: the session setting
``segmint.tables.dir`` when given, else ``<spark.checkpoint.dir>/segmint-tables``.
Writing a table and reading it back also cuts the lineage of long jobs, so a
lost executor recomputes from the stored table rather than from the raw facts.

Every write gets a folder of its own, and a small note then says which folder a
table's name stands for. So a new result replaces the previous one at once, and
DataFrames that read the previous one still work.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import re
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES_DIR_KEY = "segmint.tables.dir"
#: Notes on stored tables: of the runs of a name, the one with the highest number counts.
RUNS = "name string, run string, schema string, number long"
#: Notes on a table kept by day: of the writes of a day, the one with the highest number counts.
DAYS = "day date, write string, filled boolean, number long"


def tables_root(spark: SparkSession) -> str:
    """Folder that holds result tables, from the session's settings.

    On a cluster the folder must be shared, so it comes from ``segmint.tables.dir``
    or ``spark.checkpoint.dir``. A local-mode session with neither set gets a
    fresh temporary folder, recorded as its ``segmint.tables.dir``.
    """
    root = spark.conf.get(TABLES_DIR_KEY, None)
    if not root:
        checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not checkpoint:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError(
                    f"set {TABLES_DIR_KEY} or spark.checkpoint.dir to a folder shared by the cluster"
                )
            checkpoint = tempfile.mkdtemp(prefix="segmint-")
            spark.conf.set(TABLES_DIR_KEY, f"{checkpoint}/segmint-tables")
        root = checkpoint.rstrip("/") + "/segmint-tables"
    return root.rstrip("/")


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Path of the result table ``name`` computed from the facts in ``source_dir``.

    The folder carries a digest of the whole source path, so two warehouses
    whose folders share a last name never share results.
    """
    source = source_dir.rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(source) or "tables")
    digest = hashlib.sha256(source.encode()).hexdigest()[:12]
    return f"{tables_root(spark)}/{tag}-{digest}/{name}"


@dataclass(frozen=True)
class Run:
    """One written result: its folder and the schema of its rows."""

    folder: str
    schema: T.StructType

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.folder)


def write_run(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> Run:
    """Write ``df`` to a new folder below ``path``; :func:`set_current` makes it the table's content."""
    run = Run(f"{path}/run-{uuid.uuid4().hex}", df.schema)
    df.write.partitionBy(*partition_by).parquet(run.folder)
    return run


def _notes(path: str) -> str:
    return f"{os.path.dirname(path)}/stored-tables"


def set_current(spark: SparkSession, runs: Mapping[str, Run]) -> None:
    """Let each table path stand for the given run of it from now on.

    The tables lie in one folder. Their notes are written as one file, so all
    of them change together, or none after a stop halfway.
    """
    (notes,) = {_notes(path) for path in runs}
    last = _stored(spark, notes, RUNS).agg(F.max("number")).first()[0] or 0
    rows = [(os.path.basename(p), os.path.basename(r.folder), r.schema.json(), last + 1) for p, r in runs.items()]
    spark.createDataFrame(rows, RUNS).coalesce(1).write.mode("append").parquet(notes)


def current_run(spark: SparkSession, path: str) -> Run:
    """The run that the table at ``path`` stands for."""
    mine = _stored(spark, _notes(path), RUNS).where(F.col("name") == os.path.basename(path))
    last = mine.agg(F.max_by(F.struct("run", "schema"), F.struct("number", "run"))).first()[0]
    if last is None:
        raise ValueError(f"no table is stored at {path}")
    return Run(f"{path}/{last['run']}", T.StructType.fromJson(json.loads(last["schema"])))


def read_result(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The latest stored result ``name`` of the facts in ``source_dir``."""
    return current_run(spark, table_path(spark, source_dir, name)).read(spark)


def replaced_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Folders of stored results that later ones replaced: ``name`` and ``folder``.

    Nothing in the library deletes them. Their owner can, once no job reads them.
    """
    folder = os.path.dirname(table_path(spark, source_dir, "any"))
    notes = _stored(spark, f"{folder}/stored-tables", RUNS)
    last = notes.groupBy("name").agg(F.max_by("run", F.struct("number", "run")).alias("run"))
    old = notes.select("name", "run").distinct().join(last, ["name", "run"], "left_anti")
    return old.select("name", F.concat(F.lit(f"{folder}/"), "name", F.lit("/"), "run").alias("folder"))


def materialize(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` by ``df`` and return it read back.

    DataFrames returned by earlier calls keep reading their own files,
    whatever runs later or at the same time.
    """
    run = write_run(df, path, partition_by)
    set_current(df.sparkSession, {path: run})
    return run.read(df.sparkSession)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate step to the tables folder and return it read back."""
    return write_run(df, f"{tables_root(df.sparkSession)}/stages/{name}").read(df.sparkSession)


def source_state(spark: SparkSession, paths: Sequence[str]) -> str:
    """A digest of the names, sizes and times of all files below ``paths``; their content isn't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    row = files.agg(F.count("path"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return hashlib.sha256(repr(tuple(row)).encode()).hexdigest()


#: Runs written by this Spark application that :func:`reuse` can return again, and the last one of each table.
_runs: dict[tuple[str, str, str], Run] = {}
_last: dict[tuple[str, str], Run] = {}


def reuse(spark: SparkSession, path: str, sources: Sequence[str], build: Callable[[], DataFrame],
          settings: object = None) -> DataFrame:
    """The stored table at ``path``, built only if its sources or ``settings`` changed.

    A table is reused within one Spark application, so results never outlive
    the code that made them.
    """
    app = spark.sparkContext.applicationId
    key = (app, path, f"{source_state(spark, sources)} {settings!r}")
    if key not in _runs:
        _runs[key] = write_run(build(), path)
    if _last.get((app, path)) != _runs[key]:
        set_current(spark, {path: _runs[key]})
        _last[app, path] = _runs[key]
    return _runs[key].read(spark)


def _stored(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_days(df: DataFrame, path: str, days: Sequence[dt.date], day_col: str = "day") -> None:
    """Replace the given days of the table at ``path`` by the rows of ``df``.

    ``df`` holds rows of these days only; a day without rows becomes empty.
    Nothing is deleted: the rows go to folders of their own, and a note per
    day then says which write counts, so :func:`read_days` sees all of a write
    or nothing, also after a stop halfway.
    """
    spark, write = df.sparkSession, f"write-{uuid.uuid4().hex}"
    df.withColumn("_write", F.lit(write)).write.mode("append").partitionBy("_write", day_col).parquet(f"{path}/rows")
    written = _stored(spark, f"{path}/rows/_write={write}", df.schema)
    filled = {row[0] for row in written.select(day_col).distinct().collect()}
    last = _stored(spark, f"{path}/days", DAYS).agg(F.max("number")).first()[0] or 0
    notes = spark.createDataFrame([(day, write, day in filled, last + 1) for day in days], DAYS)
    notes.coalesce(1).write.mode("append").parquet(f"{path}/days")


def read_days(spark: SparkSession, path: str, schema: str | T.StructType, day_col: str = "day",
              days: Sequence[dt.date] | None = None) -> DataFrame:
    """The table that :func:`write_days` keeps at ``path``: each day as last written, or only the given ``days``.

    The notes, one per calendar day, name the folders to read. Folders of
    other days and of replaced writes aren't even listed.
    """
    notes = _stored(spark, f"{path}/days", DAYS)
    if days is not None:
        notes = notes.where(F.col("day").isin(list(days)))
    last = notes.groupBy("day").agg(F.max_by(F.struct("write", "filled"), F.struct("number", "write")).alias("last"))
    current = last.where("last.filled").select("last.write", "day").collect()
    columns = spark.createDataFrame([], schema)
    if not current:
        return columns
    fields = T.StructType([*columns.schema.fields, T.StructField("_write", T.StringType())])
    folders = sorted(f"{path}/rows/_write={row['write']}/{day_col}={row['day']}" for row in current)
    return spark.read.schema(fields).option("basePath", f"{path}/rows").parquet(*folders).select(columns.columns)


def write_period(df: DataFrame, path: str, start: dt.date, end: dt.date, day_col: str = "day") -> None:
    """Replace the days of ``[start, end]`` in the table at ``path`` (see :func:`write_days`)."""
    days = [start + dt.timedelta(days=n) for n in range((end - start).days + 1)]
    write_days(df.where(F.col(day_col).between(F.lit(start), F.lit(end))), path, days, day_col)


def write_delimited(df: DataFrame, path: str, columns: list[str], sep: str = ",") -> str:
    """Replace the export at ``path`` by the chosen columns as delimited text with a header.

    Returns the folder of the new files, which ``current_run(spark, path)`` gives as well.
    """
    chosen = df.select(*columns)
    run = Run(f"{path}/run-{uuid.uuid4().hex}", chosen.schema)
    chosen.write.option("header", True).option("sep", sep).csv(run.folder)
    set_current(df.sparkSession, {path: run})
    return run.folder


def write_database(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 1024,
    properties: dict[str, str] | None = None,
    connections: int = 16,
) -> None:
    """Replace a JDBC table with ``df``, inserting ``batch_size`` rows per round trip over a few connections."""
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("numPartitions", connections)
        .mode("overwrite")
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
