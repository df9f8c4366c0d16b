"""How the segment table is built."""

from __future__ import annotations

from segmint.plans.segmentation import stored_segments
from segmint.sources import sinks


def test_segments_are_built_in_small_steps(spark, small_dir, scratch, monkeypatch):
    joins, write = [], sinks.write_run

    def counted(df, *rest):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return write(df, *rest)

    monkeypatch.setattr(sinks, "write_run", counted)
    monkeypatch.setattr(sinks, "tables_root", lambda _: f"{scratch}/tables")
    assert stored_segments(spark, small_dir).count() > 0
    # All joins of a step are by user, so one task holds the rows of all of them at once.
    assert max(joins) <= 6, joins
