"""Merging of delivered event files, on made-up events."""
import os
from datetime import datetime

from pyspark.sql import functions as F

from lakeshore.plans.deliveries import merge_events, merge_files, merged_events
from lakeshore.schemas import CLEAN_EVENT, RAW_EVENT


def delivery(spark, rows):
    """Clean rows from (id, created, login, hour of the file)."""
    full = [(i, created, "PushEvent", "1", login, True, "2", "a/b", None, hour) for i, created, login, hour in rows]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_EVENT)
    return spark.createDataFrame(full, f"{fields}, delivered timestamp_ntz")


def files(path, prefix="created_date="):
    return {day: sorted(os.listdir(f"{path}/{day}")) for day in os.listdir(path) if day.startswith(prefix)}


def test_only_touched_days_are_written(spark, scratch):
    path, at = f"{scratch}/events", lambda day, hour=0: datetime(2026, 3, day, hour)
    assert merge_events(delivery(spark, []), path) == []
    first = [("a", at(1), "x", at(1, 9)), ("b", at(2), "x", at(2, 9)), ("c", None, "x", at(2, 9)), ("b", at(2), "w", at(2, 9)), (None, at(2), "x", at(2))]
    assert merge_events(delivery(spark, first), path) == ["2026-03-01", "2026-03-02", "none"]
    before = files(path)
    # A late event of the second day, and copies of known ones.
    late = [("bb", at(2), "x", at(3, 10)), ("a", at(1), "copy", at(3, 10)), ("b", at(2), "copy", at(2, 10))]
    assert merge_events(delivery(spark, late), path) == ["2026-03-02"]
    after = files(path)
    assert {day for day in before if before[day] != after[day]} == {"created_date=2026-03-02"}
    assert merge_events(delivery(spark, first + late), path) == [] and files(path) == after
    # An earlier file that arrives last has its say, and moves an event to another day.
    assert merge_events(delivery(spark, [("a", at(5), "early", at(1, 8))]), path) == ["2026-03-01", "2026-03-05"]
    got = sorted((r.id, r.actor_login, r.created_date) for r in merged_events(spark, path).collect())
    assert got == [("a", "early", "2026-03-05"), ("b", "w", "2026-03-02"), ("bb", "x", "2026-03-02"), ("c", "x", "none")]


def test_rows_without_id_are_set_aside_once(spark, scratch):
    line = lambda i, kind: (i, kind, None, None, None, True, "2026-03-01T10:00:00Z" if kind else None)
    raw = spark.createDataFrame([line("1", "PushEvent"), line(None, "WatchEvent"), line(None, None)], RAW_EVENT)
    for name in ["2026-03-01-9.json.gz", "2026-03-01-10.json.gz", "2026-03-01-9.json.gz"]:
        merge_files(raw.withColumn("source_file", F.lit(name)), scratch)
    assert sorted(r.source_hour for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == ["2026-03-01-10", "2026-03-01-9"]
    assert [str(r.delivered) for r in merged_events(spark, f"{scratch}/events").collect()] == ["2026-03-01 09:00:00"]
