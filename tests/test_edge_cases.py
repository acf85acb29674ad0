"""Hand-built rows for the rules that are easy to get wrong."""
import datetime as dt
import json

from pyspark.sql import functions as F

from lakeshore import schemas
from lakeshore.functions.columns import (divisibility_label, parse_utc_timestamp,
                                         payment_description, range_bucket, route_label)
from lakeshore.functions.flatten import flatten
from lakeshore.plans import events, trips
from lakeshore.operators import quality


def _commits(*messages):
    return json.dumps([{"sha": "x", "message": m} for m in messages])


def words_of(spark, payload):
    flat = spark.createDataFrame([("1", "PushEvent", payload)], "id string, type string, payload_commits string")
    return [r.word for r in events.commit_words(flat).collect()]


def test_tokenizer_rules(spark):
    assert words_of(spark, _commits("Fix bug #123 in v2.0")) == ["fix", "bug", "in", "v"]
    assert words_of(spark, _commits("re-run foo_bar")) == ["rerun", "foobar"]
    assert words_of(spark, _commits("one\n\ntwo\tthree")) == ["one\n\ntwo\tthree"]
    assert words_of(spark, _commits("\tDone.\n")) == ["done"]
    assert words_of(spark, _commits("Été  ÉTÉ")) == ["été", "été"]
    assert words_of(spark, _commits("123 !!!")) == []
    assert words_of(spark, "[]") == []
    assert words_of(spark, None) == []
    assert words_of(spark, json.dumps([{"message": None}])) == []
    assert words_of(spark, _commits("a\x1c", "B")) == ["a", "b"]


def test_word_count_matches_word_rows(spark):
    payloads = [_commits("Fix bug #123 in v2.0", "re-run foo_bar"), "[]", None,
                json.dumps([{"message": None}, {"message": "Done."}])]
    flat = spark.createDataFrame([(str(i), "PushEvent", p) for i, p in enumerate(payloads)],
                                 "id string, type string, payload_commits string")
    stats = {r.id: (r.commits_count, r.words_count) for r in events.push_commit_stats(flat).collect()}
    assert stats == {"0": (2, 6), "1": (0, 0), "2": (None, 0), "3": (2, 1)}


def test_plain_tokens_keep_case_and_punctuation(spark):
    flat = spark.createDataFrame([("1", "PushEvent", _commits("Fix  bug\t#1\n", None))],
                                 "id string, type string, payload_commits string")
    got = {r.word: r["count"] for r in events.plain_token_counts(flat).collect()}
    assert got == {"Fix": 1, "bug": 1, "#1": 1}


def test_flatten_stops_at_arrays(spark):
    df = spark.createDataFrame([({"b": 1, "c": [2]},)], "a struct<b:int, c:array<int>>")
    row = flatten(df).collect()[0]
    assert row.asDict() == {"a_b": 1, "a_c": "[2]"}


def test_minute_end_and_hour_start(spark):
    ts = ["2026-03-01T10:00:00Z", "2026-03-01T10:00:59Z", "2026-03-01T10:01:00Z"]
    flat = spark.createDataFrame([(str(i), t, "PushEvent") for i, t in enumerate(ts)],
                                 "id string, created_at string, type string")
    clean = flat.select("id", parse_utc_timestamp("created_at").alias("created_at_timestamp"), "type")
    minutes = {r.time_by_minute: r.event_count_per_minute
               for r in events.events_per_minute(clean).collect()}
    assert minutes == {dt.datetime(2026, 3, 1, 10, 1): 2, dt.datetime(2026, 3, 1, 10, 2): 1}
    hours = {r.hour: r["count"] for r in events.events_per_hour_by_type(clean).collect()}
    assert hours == {dt.datetime(2026, 3, 1, 10, 0): 3}


def test_timestamp_parsing_is_strict(spark):
    cases = {"2026-02-27T13:22:19.562Z": dt.datetime(2026, 2, 27, 13, 22, 19, 562000),
             "2026-02-27T13:22:19Z": dt.datetime(2026, 2, 27, 13, 22, 19),
             "2026-02-27 13:22:19": None, "2026-02-27T13:22:19+01": None,
             "2026-02-30T00:00:00Z": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_utc_timestamp("s").alias("t")).collect()}
    assert got == cases


def test_scalar_labels(spark):
    df = spark.createDataFrame([(21,), (9,), (10,), (None,), (0,)], "n int")
    got = [r.l for r in df.select(divisibility_label("n").alias("l")).collect()]
    assert got == ["s/21", "a/9", "e/10", None, "s/0"]
    df = spark.createDataFrame([(-1,), (0,), (4,), (5,), (40,), (43,), (None,)], "x int")
    got = [r.b for r in df.select(range_bucket("x", 0, 43, 5).alias("b")).collect()]
    assert got == [0, 1, 1, 2, 9, 9, None]
    df = spark.createDataFrame([(0,), (1,), (6,), (7,), (None,)], "p int")
    got = [r.d for r in df.select(payment_description("p").alias("d")).collect()]
    assert got == [None, "Credit card", "Voided trip", None, None]
    df = spark.createDataFrame([(4, None), (4, 5)], "a int, b int")
    got = [(r.x, r.y) for r in df.select(route_label("a", "b", True).alias("x"),
                                         route_label("a", "b").alias("y")).collect()]
    assert got == [("4-", None), ("4-5", "4-5")]


YELLOW = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.YELLOW_TRIPS.fields)


def _yellow_row(vendor, pickup, pu=1, do=2, total=10.0, payment=1):
    row = {f.name: None for f in schemas.YELLOW_TRIPS.fields}
    row.update(VendorID=vendor, tpep_pickup_datetime=pickup, tpep_dropoff_datetime=pickup,
               PULocationID=pu, DOLocationID=do, total_amount=total, payment_type=payment,
               fare_amount=1.0, extra=0.0, mta_tax=0.5, tip_amount=0.0, tolls_amount=0.0,
               improvement_surcharge=0.3, trip_distance=1.0)
    return tuple(row[f.name] for f in schemas.YELLOW_TRIPS.fields)


def test_staging_dedupes_and_keys(spark):
    t = dt.datetime(2021, 1, 1, 0, 30, 10)
    raw = spark.createDataFrame([_yellow_row(1, t, total=12.0), _yellow_row(1, t, total=11.0),
                                 _yellow_row(None, t)], YELLOW)
    staged = trips.stage_yellow(raw).collect()
    assert len(staged) == 1
    assert staged[0].tripid == "960f9cd3ea05fd0d54f70542d2dd30b7"
    assert float(staged[0].total_amount) == 11.0
    assert staged[0].trip_type == 1 and float(staged[0].ehail_fee) == 0.0


def test_fact_keeps_both_services_and_drops_unknown_zones(spark):
    t = dt.datetime(2021, 1, 1, 0, 30, 10)
    yellow = trips.stage_yellow(spark.createDataFrame(
        [_yellow_row(1, t), _yellow_row(2, t, pu=3), _yellow_row(2, t + dt.timedelta(seconds=1), do=9)],
        YELLOW))
    green = yellow.where(F.col("vendorid") == 1).withColumn("ehail_fee", F.lit(None).cast("decimal(38,9)"))
    zones = spark.createDataFrame([(1, "A", "Z1", "Boro Zone"), (2, "B", "Z2", "Yellow Zone"),
                                   (3, "Unknown", "NV", "N/A")],
                                  "locationid int, borough string, zone string, service_zone string")
    fact = trips.fact_trips(green, yellow, trips.zone_dimension(zones))
    rows = fact.collect()
    assert sorted(r.service_type for r in rows) == ["Green", "Yellow"]
    assert len({r.tripid for r in rows}) == 1
    mart = {r.service_type: r.revenue_monthly_ehail_fee for r in trips.monthly_zone_revenue(fact).collect()}
    assert mart["Green"] is None and float(mart["Yellow"]) == 0.0


def test_mart_merges_ids_sharing_a_name(spark):
    t = dt.datetime(2021, 1, 1, 0, 30, 10)
    yellow = trips.stage_yellow(spark.createDataFrame(
        [_yellow_row(1, t, pu=1), _yellow_row(1, t + dt.timedelta(seconds=1), pu=2)], YELLOW))
    green = yellow.limit(0)
    zones = spark.createDataFrame([(1, "A", "Same", "Boro Zone"), (2, "A", "Same", "Boro Zone")],
                                  "locationid int, borough string, zone string, service_zone string")
    mart = trips.monthly_zone_revenue(trips.fact_trips(green, yellow, zones)).collect()
    assert len(mart) == 1 and mart[0].total_monthly_trips == 2


def test_quality_checks_pass_and_fail(spark):
    df = spark.createDataFrame([(1, 1), (1, 7), (2, None), (None, 0)], "k int, p int")
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    report = quality.test_report([
        quality.unique_test("m", df, "k"), quality.not_null_test("m", df, "k", "error"),
        quality.relationships_test("m", df, "k", parent, "id"),
        quality.accepted_values_test("m", df, "p", [1, 2])])
    got = {(r.test, r.failures, r.status) for r in report.collect()}
    assert got == {("unique", 1, "warn"), ("not_null", 1, "error"), ("relationships", 0, "pass"),
                   ("accepted_values", 2, "warn")}
    try:
        quality.assert_passed(report)
        raised = False
    except quality.DataTestFailure:
        raised = True
    assert raised
    fresh = quality.freshness(spark.createDataFrame([(None,)], "t timestamp"), "t",
                              dt.datetime(2026, 3, 1, 4), 6).collect()[0]
    assert fresh.newest is None and fresh.status == "error"


def test_top_destination_keeps_ties(spark):
    from lakeshore.operators.relational import count_by, rows_at_max
    df = spark.createDataFrame([(1,), (1,), (2,), (2,), (3,)], "d int")
    got = sorted((r.d, r["count"]) for r in rows_at_max(count_by(df, ["d"]), "count").collect())
    assert got == [(1, 2), (2, 2)]


def test_latest_matches_a_full_sort(spark):
    base = dt.datetime(2026, 3, 1)
    data = [(str(i % 7), base + dt.timedelta(minutes=i % 5)) for i in range(30)]
    data += [("x", None), (None, None), (None, base), ("3", base + dt.timedelta(minutes=4))]
    df = spark.createDataFrame(data, "id string, created_at_timestamp timestamp")
    order = events.latest_order()
    for n in (1, 3, 7, 12, 31, 33, 34, 50):
        want = [tuple(r) for r in df.orderBy(*order).collect()][:n]
        got = [tuple(r) for r in events.latest(df, n).collect()]
        assert got == want, n


def test_model_test_run_is_marked_failed_on_errors(spark):
    df = spark.createDataFrame([(None,)], "k int")
    bad = quality.test_report([quality.not_null_test("m", df, "k", "error")])
    good = quality.test_report([quality.not_null_test("m", df, "k", "warn")])
    assert quality.run_outcome(bad).first().run_status == "failed"
    assert quality.run_outcome(good).first().run_status == "passed"


def test_one_pass_row_checks_match_separate_checks(spark):
    df = spark.createDataFrame([(1, 1, 9), (1, 7, None), (2, None, 3), (None, 0, 1), (5, 7, 2)],
                               "k int, p int, z int")
    parent = spark.createDataFrame([(1,), (2,), (2,), (3,)], "id int")
    flagged = quality.with_parent_flag(df, "z", parent, "id", "__z")
    one = quality.row_checks_report("m", flagged, [
        quality.not_null_check("k"), quality.relationships_check("z", "__z", "error"),
        quality.accepted_values_check("p", [1, 2])])
    separate = quality.test_report([
        quality.not_null_test("m", df, "k"), quality.relationships_test("m", df, "z", parent, "id", "error"),
        quality.accepted_values_test("m", df, "p", [1, 2])])
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, separate.collect()))
    assert flagged.count() == df.count()


def test_exclusion_filter_rules(spark):
    from lakeshore.plans import trip_reports
    df = spark.createDataFrame([(None, 30), ("B1", 25), ("B1", 26), ("B1", None), ("B74020", 30),
                                ("b74020", 30)], "dispatching_base_num string, SR_Flag int")
    got = [tuple(r) for r in trip_reports.exclude_bases(df, ["B74020"], 25).collect()]
    assert sorted(got, key=str) == sorted([("B1", 26), ("B1", None), ("b74020", 30)], key=str)


def test_outer_join_keeps_one_sided_hours(spark):
    t = dt.datetime(2021, 1, 1, 10)
    yellow = spark.createDataFrame([(t, 1, 5.0), (t, 2, 7.0)],
                                   "tpep_pickup_datetime timestamp_ntz, PULocationID int, total_amount double")
    green = spark.createDataFrame([(t, 1, 3.0)],
                                  "lpep_pickup_datetime timestamp_ntz, PULocationID int, total_amount double")
    zones = spark.createDataFrame([(1, "A", "Z1", "Boro Zone"), (2, "Unknown", "NV", "N/A")],
                                  "locationid int, borough string, zone string, service_zone string")
    out = trips.revenue_by_zone(trips.hourly_zone_revenue(green, "lpep_pickup_datetime", dt.datetime(2020, 1, 1)),
                                trips.hourly_zone_revenue(yellow, "tpep_pickup_datetime", dt.datetime(2020, 1, 1)),
                                zones)
    rows = {r.zone_id: r for r in out.collect()}
    assert rows[2].green_amount is None and rows[2].green_number_records is None
    assert float(rows[2].yellow_amount) == 7.0 and rows[2].borough == "Unknown"
    assert float(rows[1].green_amount) == 3.0 and rows[1].yellow_number_records == 1


def test_fact_drops_null_zone_ids(spark):
    t = dt.datetime(2021, 1, 1, 0, 30, 10)
    yellow = trips.stage_yellow(spark.createDataFrame([_yellow_row(1, t, pu=None)], YELLOW))
    zones = spark.createDataFrame([(1, "A", "Z1", "Boro Zone"), (2, "B", "Z2", "Yellow Zone")],
                                  "locationid int, borough string, zone string, service_zone string")
    assert trips.fact_trips(yellow.limit(0), yellow, zones).count() == 0


def test_date_literals_ignore_the_local_time_zone(spark, sf001):
    import os
    import time
    from lakeshore.plans import trip_reports
    from tests.compare import same_rows
    from tests.conftest import duck
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        con = duck(sf001)
        same_rows(trip_reports.trips_on_date(spark, sf001), con, trip_reports.TRIPS_ON_DATE_SQL)
        same_rows(trip_reports.fhv_year_count(spark, sf001), con, trip_reports.FHV_YEAR_COUNT_SQL)
        # collected instants are shown in the local zone, so compare the computed columns
        got = events.events_freshness(spark, sf001).select("age_hours", "status")
        same_rows(got, con, f"SELECT age_hours, status FROM ({events.EVENTS_FRESHNESS_SQL}) f")
    finally:
        if before is None:
            del os.environ["TZ"]
        else:
            os.environ["TZ"] = before
        time.tzset()
