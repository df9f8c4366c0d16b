"""Round trips of the sinks and sources: day-range writes, delimited text and JDBC."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from segmint.plans import rewards, segmentation, tokens
from segmint.sources.sinks import (
    current_run,
    materialize,
    read_days,
    read_result,
    replaced_runs,
    reuse,
    table_path,
    write_database,
    write_delimited,
    write_period,
)
from segmint.plans.segmentation import peak_window
from segmint.sources.tables import check_settings, read_database, read_delimited, scan_period

RESULT_TABLES = {
    "segment_users": segmentation.run_segment_users,
    "bonus_rewards": rewards.run_bonus_rewards,
    "level_rewards": rewards.run_level_rewards,
    "spin_rewards": rewards.run_spin_rewards,
    "purchase_rewards": rewards.run_purchase_rewards,
}


def _rows(spark):
    start = dt.date(2025, 9, 1)
    data = [(i, start + dt.timedelta(days=i % 20), i * 10) for i in range(200)]
    return spark.createDataFrame(data, "event_id long, day date, value long")


def test_write_period_repeat_and_resume(spark, scratch):
    df = _rows(spark)
    path = f"{scratch}/by_day"
    start = dt.date(2025, 9, 1)
    for lo in range(0, 20, 7):
        write_period(df, path, start + dt.timedelta(days=lo), start + dt.timedelta(days=min(lo + 6, 19)))
    # Repeat one range and write an overlapping one, as a restart would.
    write_period(df, path, start + dt.timedelta(days=7), start + dt.timedelta(days=13))
    write_period(df, path, start + dt.timedelta(days=10), start + dt.timedelta(days=16))
    back = read_days(spark, path, df.schema)
    assert back.count() == 200
    assert sorted(tuple(r) for r in back.select("event_id", F.col("day").cast("date"), "value").collect()) == sorted(
        tuple(r) for r in df.collect()
    )


def test_write_period_clears_days_without_rows(spark, scratch):
    df, path = _rows(spark), f"{scratch}/by_day"
    first, last = dt.date(2025, 9, 1), dt.date(2025, 9, 20)
    write_period(df, path, first, last)
    left = df.where(F.col("day") != dt.date(2025, 9, 4))
    write_period(left, path, first, dt.date(2025, 9, 10))
    back = read_days(spark, path, df.schema)
    assert sorted(map(tuple, back.select(df.columns).collect())) == sorted(map(tuple, left.collect()))


def test_only_folders_of_current_days_are_read(spark, scratch):
    df, path = _rows(spark), f"{scratch}/by_day"
    first, last = dt.date(2025, 9, 1), dt.date(2025, 9, 20)
    for _ in range(2):
        write_period(df, path, first, last)
    folders = {f.rsplit("/", 1)[0] for f in read_days(spark, path, df.schema).inputFiles()}
    assert len(folders) == 20 and len({f.split("_write=")[1].split("/")[0] for f in folders}) == 1
    some = read_days(spark, path, df.schema, days=[first, dt.date(2030, 1, 1)])
    assert {f.split("day=")[1].split("/")[0] for f in some.inputFiles()} == {"2025-09-01"} and some.count() == 10


def test_later_run_replaces_the_table_but_not_earlier_results(spark, scratch):
    path = f"{scratch}/table"
    first = materialize(_rows(spark), path)
    again = materialize(_rows(spark).where("event_id < 5"), path)
    assert (first.count(), again.count(), current_run(spark, path).read(spark).count()) == (200, 5, 5)
    materialize(_rows(spark).where("false"), path, ["day"])
    assert current_run(spark, path).read(spark).count() == 0
    with pytest.raises(ValueError, match="no table"):
        current_run(spark, f"{scratch}/other")


@pytest.mark.parametrize("name, run", RESULT_TABLES.items())
def test_second_run_replaces_the_stored_result(spark, small_dir, name, run):
    first, second = (run(spark, small_dir) for _ in range(2))
    assert sorted(map(str, read_result(spark, small_dir, name).collect())) == sorted(map(str, second.collect()))
    assert first.count() == second.count() > 0


def test_second_export_replaces_the_first(spark, small_dir):
    first, second = (tokens.run_export_rankup_tokens(spark, small_dir) for _ in range(2))
    export = current_run(spark, table_path(spark, small_dir, "rankup_tokens_csv"))
    assert set(second.inputFiles()) == set(spark.read.csv(export.folder).inputFiles())
    assert first.count() == second.count() == 480
    old = {r["folder"] for r in replaced_runs(spark, small_dir).where("name = 'rankup_tokens_csv'").collect()}
    assert export.folder not in old and any(first.inputFiles()[0].removeprefix("file://").startswith(f) for f in old)


def test_same_folder_name_in_two_places_stays_apart(spark):
    assert table_path(spark, "s3://a/promo", "ledger") != table_path(spark, "s3://b/promo", "ledger")
    assert table_path(spark, "s3://a/promo/", "ledger") == table_path(spark, "s3://a/promo", "ledger")


def test_delimited_round_trip(spark, scratch):
    df = _rows(spark)
    first, again = (write_delimited(df, f"{scratch}/csv", ["event_id", "value"]) for _ in range(2))
    assert first != again
    back = spark.read.option("header", True).schema("event_id long, value long").csv(again)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.select("event_id", "value").collect())


def test_settings_file_checks(spark, scratch):
    # Made-up settings rows; the third lacks a multiplier.
    text = "level\tmultiplier\tplatform\tgroup_id\n 1 \t1.0\t1\t1\n2\t1.5\t1\t1\n3\t\t1\t1\n"
    path = f"{scratch}/levels.tsv"
    with open(path, "w") as fh:
        fh.write(text)
    checked = check_settings(read_delimited(spark, path, "levels"), "levels")
    rows = {r.level: (r.valid, r.missing) for r in checked.collect()}
    assert rows == {1: (True, None), 2: (True, None), 3: (False, "multiplier")}


def test_jdbc_round_trip(spark, scratch):
    url = f"jdbc:derby:{scratch}/db;create=true"
    df = _rows(spark)
    write_database(df, url, "EVENTS", batch_size=64)
    write_database(df, url, "EVENTS", batch_size=64)
    back = read_database(spark, url, "EVENTS", split_column="EVENT_ID", bounds=(0, 200), partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert back.count() == 200


def test_stored_table_is_reused_until_a_source_changes(spark, scratch):
    source, built = f"{scratch}/source", []
    _rows(spark).write.parquet(source)

    def build():
        built.append(1)
        return spark.read.parquet(source).groupBy("day").count()

    first = reuse(spark, f"{scratch}/result", [source], build)
    assert reuse(spark, f"{scratch}/result", [source], build).collect() and len(built) == 1
    _rows(spark).write.mode("append").parquet(source)
    assert reuse(spark, f"{scratch}/result", [source], build).agg(F.sum("count")).first()[0] == 400
    assert len(built) == 2 and first.agg(F.sum("count")).first()[0] == 200
    reuse(spark, f"{scratch}/result", [source], build, settings="others")
    assert len(built) == 3
