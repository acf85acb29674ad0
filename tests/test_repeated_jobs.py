"""Jobs that are called again keep what earlier calls stored."""
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.functions.text import clean_word, commit_word_rows
from lakeshore.plans import events, tallies, trip_reports
from lakeshore.sources.loads import backfill, load_file_range
from lakeshore.sources.readers import read_table
from lakeshore.sources.writers import read_csv_export, register_table, write_csv
from lakeshore.streaming import events as streams


@pytest.fixture()
def january(spark, sf001, scratch):
    """A data folder whose yellow trips are of January to March 2020 only."""
    trips = read_table(spark, sf001, "yellow_trips").where("tpep_pickup_datetime >= '2020-01-01' and tpep_pickup_datetime < '2020-04-01'")
    trips.write.parquet(f"{scratch}/all/yellow_trips.parquet")
    trips.where("month(tpep_pickup_datetime) != 2").write.parquet(f"{scratch}/gap/yellow_trips.parquet")
    return scratch


def test_months_stay_and_an_emptied_month_is_empty(spark, sf001, january):
    path = f"{january}/table"
    first = trip_reports.yellow_monthly_backfill(spark, f"{january}/all", "2020-01", "2020-03", path=path)
    before = Counter(r.period for r in first.select("period").collect())
    assert set(before) == {"2020-01", "2020-02", "2020-03"}
    trip_reports.yellow_monthly_backfill(spark, sf001, "2021-01", "2021-01", path=path)
    again = trip_reports.yellow_monthly_backfill(spark, f"{january}/gap", "2020-02", "2020-03", path=path)
    after = Counter(r.period for r in again.select("period").collect())
    assert after.pop("2021-01") > 0
    assert after == {"2020-01": before["2020-01"], "2020-03": before["2020-03"]}
    assert spark.table("yellow_tripdata").count() == again.count()


def test_hourly_files_append_twice(spark, sf001, scratch):
    once = events.event_hourly_ingest(spark, sf001, root=scratch).count()
    assert events.event_hourly_ingest(spark, sf001, root=scratch).count() == 2 * once
    events.event_load_tolerant(spark, sf001, root=scratch)
    assert spark.read.parquet(f"{scratch}/github_data").count() == 3 * once


def test_stream_jobs_go_on_where_they_stopped(spark, sf001, scratch):
    archive = read_table(spark, sf001, "event_archive")
    files = sorted(r[0] for r in archive.select("source_file").distinct().collect())
    name, landing = os.path.basename(scratch), f"{scratch}/landing"

    def land(some):
        (archive.where(F.col("source_file").isin(some)).coalesce(2).write.mode("append").partitionBy("source_file")
         .option("compression", "gzip").json(landing))

    half = len(files) // 2
    land(files[:half])
    assert streams.event_count_job(spark, landing, f"{name}_count").first()[0] == streams.ingest_job(spark, landing, f"{name}_rows").count()
    shutil.rmtree(f"{landing}/source_file={files[0]}")
    land(files[half:])
    want = archive.where("id is not null or type is not null or created_at is not null").count()
    assert streams.ingest_job(spark, landing, f"{name}_rows").count() == want
    assert streams.event_count_job(spark, landing, f"{name}_count").first()[0] == want


def test_closed_windows_do_not_depend_on_the_size_of_batches(spark, sf001, scratch):
    archive = read_table(spark, sf001, "event_archive").where("source_file like '2026-03-0_-_.json.gz'")
    archive.repartition(1).write.partitionBy("source_file").option("compression", "gzip").json(f"{scratch}/landing")
    name = os.path.basename(scratch)
    got = [sorted(map(tuple, streams.closed_windows_job(spark, f"{scratch}/landing", "200 hours", f"{name}_{n}", files_per_trigger=n).collect()), key=str) for n in (20, 1000)]
    assert got[0] == got[1]


def test_files_follow_the_size_of_a_period(spark, scratch):
    rows = spark.range(1100).select("id", F.when(F.col("id") < 1000, "2020-01-05").otherwise("2020-02-05").cast("timestamp_ntz").alias("ts"))
    backfill(rows, f"{scratch}/t", F.date_format("ts", "yyyy-MM"), F.col("ts"), "2020-01-01", "2020-03-01", rows_per_file=100)
    files = {m: len([f for f in os.listdir(f"{scratch}/t/period={m}") if f.endswith(".parquet")]) for m in ("2020-01", "2020-02")}
    assert files["2020-02"] == 1 and 7 <= files["2020-01"] <= 10


def test_a_table_that_owns_its_files_is_not_replaced(spark, scratch):
    spark.sql("DROP TABLE IF EXISTS owns_its_files")
    spark.range(3).write.saveAsTable("owns_its_files")
    spark.range(5).write.parquet(f"{scratch}/other")
    with pytest.raises(ValueError, match="owns its files"):
        register_table(spark, "owns_its_files", f"{scratch}/other")
    assert spark.table("owns_its_files").count() == 3
    spark.sql("DROP TABLE owns_its_files")


def test_csv_keeps_empty_and_missing_texts_apart(spark, scratch):
    rows = [("", 1), (None, 2), (" a ", 3), ("NULL", 4), ("\\N", 5), ("\\\\N", 6), ("\\n", 7)]
    write_csv(spark.createDataFrame(rows, "word string, n int"), scratch)
    assert sorted(map(tuple, read_csv_export(spark, scratch, "word string, n int").collect()), key=lambda r: r[1]) == rows


def test_only_decimal_numbers_are_populations(spark):
    lines = [f"1\t2\t{x}" for x in ("3.5d", "4f", "0x1p3", "3.5", "1e2", "-.5", "NaN", "", "7 ")]
    got = [r.population for r in tallies.grid_population(spark.createDataFrame([(x, "ABC") for x in lines], "_c0 string, country string")).collect()]
    assert got == [None, None, None, 3.5, 100.0, -0.5, None, None, 7.0]


def test_long_runs_of_white_space_are_cleaned_once_and_fast(spark):
    piece = spark.createDataFrame([("a" + "\n" * 400_000 + "b\n",)], "p string")
    assert piece.select(F.length(clean_word(F.col("p")))).first()[0] == 400_002
    flat = spark.createDataFrame([("1", '[{"message": "Fix it 12"}]')], "id string, payload_commits string")
    words = commit_word_rows(flat)
    assert [r.word for r in words.collect()] == ["fix", "it"]
    assert words._jdf.queryExecution().optimizedPlan().toString().count("Punct") == 1


def test_a_range_of_monthly_files(spark, sf001, scratch):
    """Made-up files: column order differs, and rows have dates of other months."""
    os.makedirs(f"{scratch}/in")
    for month, text in {"2020-01": "VendorID,store_and_fwd_flag\n1,\n2,\\N\n", "2020-02": "store_and_fwd_flag,VendorID\nY,3\n", "2021-01": "VendorID\n4\n"}.items():
        with open(f"{scratch}/in/yellow_{month}.csv", "w") as file:
            file.write(text)
    load = lambda first, last: load_file_range(spark, f"{scratch}/in/yellow_{{month}}.csv", trip_reports.months(first, last), f"{scratch}/out", schemas.YELLOW_TRIPS)
    want = [("2020-01", 1), ("2020-01", 2), ("2020-02", 3)]
    for _ in range(2):
        assert sorted((r.period, r.VendorID) for r in load("2019-12", "2020-12").collect()) == want
    assert sorted((r.period, r.VendorID) for r in load("2021-01", "2021-02").collect()) == want + [("2021-01", 4)]
    assert load("2030-01", "2030-02").count() == 4
    with open(f"{scratch}/in/yellow_2020-01.csv") as file:
        header = file.readline()
    with open(f"{scratch}/in/yellow_2020-01.csv", "w") as file:
        file.write(header)
    assert sorted((r.period, r.VendorID) for r in load("2020-01", "2020-12").collect()) == [("2020-02", 3), ("2021-01", 4)]
