import threading

from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.plans import dashboard, events
from lakeshore.plans.dashboard import METRICS, add_event_files, publish, refresh
from lakeshore.sources.readers import read_table


def test_a_file_counts_once_and_a_bad_one_not_at_all(spark, sf001, scratch):
    raw = read_table(spark, sf001, "event_archive")
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())[:3]
    raw = raw.where(F.col("source_file").isin(files))
    unreadable = raw.limit(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in raw.schema.fields[:-1]], F.lit(files[1]).alias("source_file"))
    bad = raw.unionByName(unreadable).unionByName(unreadable)
    add_event_files(bad, scratch, max_bad_records=1)
    stored = spark.read.schema(events.HOURLY_TABLE_SCHEMA).parquet(scratch)
    assert {r[0] for r in stored.select("source_hour").distinct().collect()} == {f.removesuffix(".json.gz") for f in (files[0], files[2])}
    for _ in range(2):
        add_event_files(raw, scratch)
    stored = spark.read.schema(events.HOURLY_TABLE_SCHEMA).parquet(scratch)
    assert stored.count() == raw.where("id is not null or type is not null or created_at is not null").count()


def test_figures_agree_and_each_has_its_view(spark, sf001, scratch):
    raw = events.archive_rows(spark, sf001)
    first = refresh(spark, raw.where("source_file < '2026-03-03'"), scratch)
    second = refresh(spark, raw.where("source_file >= '2026-03-03'"), scratch)
    for figures in (first, second):
        sums = {r.metric: r.value for r in figures.groupBy("metric").agg(F.sum("value").alias("value")).collect()}
        assert set(sums) == set(METRICS)
        assert sums["total_events"] == sums["events_per_hour"] == sums["events_per_minute"] and abs(sums["type_share"] - 100) < 1e-9
    total = spark.table("event_dashboard_total_events").first().value
    assert total == second.where("metric = 'total_events'").first().value > first.where("metric = 'total_events'").first().value
    assert total == spark.table("github_data_clean").count()


def test_readers_never_see_two_versions_or_none(spark):
    def figures(n):
        return spark.range(200).select(F.lit("total_events").alias("metric"), F.lit(None).cast("timestamp").alias("time"),
                                       F.col("id").cast("string").alias("label"), F.lit(float(n)).alias("value"))

    publish(figures(0), "made_up_dashboard")
    seen, errors, done = set(), [], threading.Event()

    def read():
        while not done.is_set():
            try:
                seen.add(tuple(spark.sql("SELECT min(value), max(value), count(*) FROM made_up_dashboard_total_events").first()))
            except Exception as error:
                errors.append(error)

    reader = threading.Thread(target=read)
    reader.start()
    for n in range(1, 9):
        publish(figures(n), "made_up_dashboard")
    done.set()
    reader.join()
    assert not errors and len(seen) > 1
    assert all(low == high and count == 200 for low, high, count in seen)


def test_no_events(spark, scratch):
    flat = spark.createDataFrame([], schemas.FLAT_EVENT)
    rows = dashboard.dashboard_figures(events.clean_events(flat), flat, events.commit_words(flat), f"{scratch}/counts").collect()
    assert [(r.metric, r.value) for r in rows] == [("total_events", 0.0)]
