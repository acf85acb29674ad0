"""Round trips of sources, sinks, layouts, backfills and loads on fresh folders."""
import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.plans import events, trip_reports
from lakeshore.sources import layout
from lakeshore.sources.readers import read_csv_typed, read_seed, read_table
from lakeshore.sources.writers import read_csv_export, write_csv


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_backfill_rerun_replaces_only_its_month(spark, sf001, scratch):
    trips = trip_reports.fhv(spark, sf001)
    path = f"{scratch}/fhv"
    trip_reports.monthly_backfill(trips, "pickup_datetime", path, "2019-01", "2019-03", 2)
    trip_reports.monthly_backfill(trips, "pickup_datetime", path, "2019-02", "2019-02", 2)
    trip_reports.monthly_backfill(trips, "pickup_datetime", path, "2019-05", "2019-05", 2)
    got = spark.read.parquet(path).groupBy("period").count()
    want = (trips.where((F.col("pickup_datetime") >= "2019-01-01") & (F.col("pickup_datetime") < "2019-04-01")
                        | (F.date_format("pickup_datetime", "yyyy-MM") == "2019-05"))
            .groupBy(F.date_format("pickup_datetime", "yyyy-MM").alias("period")).count())
    assert sorted(got.collect()) == sorted(want.collect())
    files = spark.read.parquet(path).where("period = '2019-02'").select(F.input_file_name()).distinct().count()
    assert 1 <= files <= 2


def test_partition_filter_reaches_the_scan(spark, sf001, scratch):
    clean = layout.with_time_partition(events.clean_event_rows(spark, sf001), "created_at_timestamp",
                                       "created_hour", "hour")
    layout.write_layout(clean, f"{scratch}/hourly", partition_by=["created_hour"], cluster_by=["id"])
    some = events.read_clean_hours(spark, f"{scratch}/hourly", dt.datetime(2026, 2, 22, 1),
                                   dt.datetime(2026, 2, 22, 3))
    plan = _plan(some)
    assert "PartitionFilters: [isnotnull(created_hour" in plan
    hours = {r.created_hour for r in some.select("created_hour").distinct().collect()}
    assert hours and all("2026-02-22-01" <= h <= "2026-02-22-03" for h in hours)
    # rows inside each file are sorted by id
    per_file = (spark.read.parquet(f"{scratch}/hourly").withColumn("f", F.input_file_name())
                .groupBy("f").agg(F.collect_list("id").alias("ids")).collect())
    assert all(r.ids == sorted(r.ids) for r in per_file)


def test_clustered_table_skips_row_groups(spark, sf001, scratch):
    trips = trip_reports.fhv(spark, sf001)
    layout.write_layout(trips, f"{scratch}/clustered", cluster_by=["dispatching_base_num", "SR_Flag"])
    df = spark.read.parquet(f"{scratch}/clustered").where(F.col("dispatching_base_num") == "B74020")
    assert "PushedFilters: [IsNotNull(dispatching_base_num), EqualTo(dispatching_base_num,B74020)]" in _plan(df)
    assert df.count() == trips.where(F.col("dispatching_base_num") == "B74020").count()


def test_csv_round_trips_exact_text(spark, scratch):
    df = spark.createDataFrame([("a ", 3), (" b,c", 2), ('q"uote', 1)], "word string, n bigint")
    write_csv(df, f"{scratch}/csv")
    back = read_csv_export(spark, f"{scratch}/csv", "word string, n bigint")
    assert sorted(back.collect()) == sorted(df.collect())


def test_typed_csv_binds_columns_by_name(spark, scratch):
    with open(f"{scratch}/zones.csv", "w") as f:
        f.write("zone,LocationID,service_zone,Borough\nNA,265,N/A,Unknown\nX,1,Boro Zone,A\n")
    got = read_csv_typed(spark, f"{scratch}/zones.csv", schemas.TAXI_ZONES).collect()
    assert [tuple(r) for r in got] == [(265, "Unknown", "NA", "N/A"), (1, "A", "X", "Boro Zone")]
    seed = read_seed(spark, f"{scratch}/zones.csv", {"LocationID": "int"})
    assert seed.schema["LocationID"].dataType.simpleString() == "int"
    assert seed.where("zone = 'NA'").count() == 1


def test_hourly_ingest_appends_and_refuses_bad_hours(spark, sf001, scratch):
    raw = read_table(spark, sf001, "event_archive")
    one_hour = raw.where(F.col("source_file") == raw.select(F.min("source_file")).first()[0])
    n = events.flat_events(one_hour).count()
    events.ingest_hours(one_hour, f"{scratch}/hourly", "t_ingest", f"{scratch}/table")
    table = events.ingest_hours(one_hour, f"{scratch}/hourly", "t_ingest", f"{scratch}/table")
    assert table.count() == 2 * n
    bad = one_hour.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "source_file"
                            else F.col("source_file") for f in raw.schema.fields])
    with pytest.raises(events.TooManyBadRecords):
        events.ingest_hours(bad, f"{scratch}/hourly2", "t_ingest2", f"{scratch}/table2",
                            max_bad_records=0)
    report = events.tolerant_load(one_hour.unionByName(bad), "t_tol", f"{scratch}/tol", max_bad_records=0)
    assert [tuple(r)[2:] for r in report.collect()] == [(n, "failed")]
    assert not spark.read.parquet(f"{scratch}/tol").count()


def test_hourly_backfill_is_idempotent(spark, sf001, scratch):
    raw = read_table(spark, sf001, "event_archive")
    path = f"{scratch}/backfill"
    events.hourly_backfill(raw, path, dt.datetime(2026, 3, 1, 0), dt.datetime(2026, 3, 1, 5))
    first = spark.read.parquet(path).count()
    events.hourly_backfill(raw, path, dt.datetime(2026, 3, 1, 3), dt.datetime(2026, 3, 1, 5))
    assert spark.read.parquet(path).count() == first
    hours = {r.source_hour for r in spark.read.parquet(path).select("source_hour").distinct().collect()}
    assert hours <= {f"2026-03-01-{h}" for h in range(6)}


def test_conversions_round_trip(spark, sf001, scratch):
    from lakeshore.sources.convert import csv_to_parquet, json_to_parquet
    from lakeshore.sources.readers import read_csv_inferred, read_csv_untyped
    zones = read_table(spark, sf001, "taxi_zones")
    zones.select("zone", "service_zone", "locationid", "borough").write.option("header", True).csv(f"{scratch}/z")
    back = csv_to_parquet(spark, f"{scratch}/z", f"{scratch}/zp", schemas.TAXI_ZONES, files=2)
    assert sorted(back.collect()) == sorted(zones.collect())
    assert len({r[0] for r in back.select(F.input_file_name()).collect()}) <= 2
    assert read_csv_untyped(spark, f"{scratch}/z").schema["locationid"].dataType.simpleString() == "string"
    assert read_csv_inferred(spark, f"{scratch}/z").schema["locationid"].dataType.simpleString() == "int"
    with open(f"{scratch}/e.json", "w") as f:
        f.write('{"id": "1", "type": "PushEvent", "created_at": "2026-03-01T00:00:00Z", '
                '"actor": {"id": 5, "login": "a"}, "payload": {"commits": []}}\n')
        f.write("not json at all\n")   # an unreadable line, made up for the test
    flat = json_to_parquet(spark, f"{scratch}/e.json", f"{scratch}/ep", schemas.RAW_EVENT,
                           columns=["id", "actor_id", "payload_commits"], required=["id", "type"],
                           file_column="source_file")
    assert [tuple(r) for r in flat.collect()] == [("1", 5, "[]")]


def test_wall_clock_parsing(spark):
    from lakeshore.functions.columns import parse_wall_clock
    df = spark.createDataFrame([("2021-01-15 23:59:59",), ("junk",), (None,)], "s string")
    got = [r.t for r in df.select(parse_wall_clock("s").alias("t")).collect()]
    assert got == [dt.datetime(2021, 1, 15, 23, 59, 59), None, None]


def test_period_from_file_names_in_one_read(spark, scratch):
    from lakeshore.sources.loads import period_from_file_name
    for month, n in (("2021-01", 2), ("2021-02", 3)):
        with open(f"{scratch}/trips_{month}.csv", "w") as f:
            f.write("VendorID,tpep_pickup_datetime\n" + "".join(f"1,{month}-05 10:00:00\n" for _ in range(n)))
    df = read_csv_typed(spark, f"{scratch}/trips_*.csv", schemas.YELLOW_TRIPS)
    got = dict(df.groupBy(period_from_file_name().alias("period")).count().collect())
    assert got == {"2021-01": 2, "2021-02": 3}


def test_lenient_integer_casts_from_text(spark, scratch):
    with open(f"{scratch}/t.csv", "w") as f:
        f.write("VendorID,passenger_count,trip_distance\n1.0,2,1.5\nabc,,x\n")
    got = [tuple(r) for r in read_csv_typed(spark, f"{scratch}/t.csv", schemas.YELLOW_TRIPS)
           .select("VendorID", "passenger_count", "trip_distance").collect()]
    assert got == [(1, 2, 1.5), (None, None, None)]


def test_command_line_runner(spark, sf001, scratch):
    from lakeshore.__main__ import main, resolve
    from lakeshore.plans import trips
    assert resolve("plans.trips:dim_zones_table") is trips.dim_zones_table
    assert main(["plans.trip_reports:busiest_base", sf001, "--output", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == 1


def test_clean_table_grain_is_a_parameter(spark, sf001):
    hourly = events.events_clean_table(spark, sf001, grain="hour")
    stored = spark.read.table("github_data_clean")
    assert "created_hour" in stored.columns and "created_date" not in stored.columns
    assert hourly.count() == events.clean_event_rows(spark, sf001).count()
    daily = events.events_clean_table(spark, sf001)
    assert "created_date" in spark.read.table("github_data_clean").columns
    # each rebuild is a new version: the earlier result stays readable
    assert daily.count() == hourly.count()
