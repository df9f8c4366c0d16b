"""De-duplication and union of event tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Fact rows that one task handles at once, on average.
TASK_ROWS = 250_000


def tasks_for(rows: DataFrame) -> int | None:
    """Number of tasks for steps that keep their share of ``rows`` in memory; None if a few are enough.

    Spark's own number of tasks is a setting, so their memory would grow with the rows.
    """
    tasks = rows.count() // TASK_ROWS
    return tasks if tasks > 16 else None


def dedupe_events(df: DataFrame, key: str = "event_id", tasks: int | None = None) -> DataFrame:
    """Keep one row per event key.

    Repeated rows of an event are exact copies, so which copy survives does not
    matter. The de-duplication is a hash aggregate on the key with map-side
    combining; the key is unique per event, so no task receives a hot group.
    With ``tasks`` (see :func:`tasks_for`) the rows are first dealt out to that
    many, so that no reading task keeps all events of a large file in memory.
    """
    rows = df if tasks is None else df.repartition(tasks, key)
    return rows.dropDuplicates([key])


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to as many tasks as :func:`tasks_for` gives; unchanged if few are enough."""
    tasks = tasks_for(df)
    return df if tasks is None else df.repartition(tasks, *keys)


def union_events(sources: Mapping[str, DataFrame], columns: Sequence[str], tag: str = "source",
                 types: Mapping[str, str] | None = None) -> DataFrame:
    """Concatenate several event tables into one, keeping every row.

    Each source is tagged with its name in ``tag``; a column a source lacks is
    NULL there, and ``types`` casts columns so the sources line up.
    """
    types = dict(types or {})
    out = None
    for name, df in sources.items():
        cols = []
        for c in columns:
            value = F.col(c) if c in df.columns else F.lit(None)
            cols.append((value.cast(types[c]) if c in types else value).alias(c))
        part = df.select(F.lit(name).alias(tag), *cols)
        out = part if out is None else out.unionByName(part)
    return out
