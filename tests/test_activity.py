"""Reports on active accounts and on trips under way, on made-up rows and against exact counts."""
import random
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from lakeshore.plans.activity import add_to_summaries, daily_summaries, sessions, trailing_accounts
from lakeshore.plans.trip_reports import most_under_way
from tests.test_deliveries import files

START = datetime(2026, 3, 1)


def test_sessions_end_after_a_long_pause(spark):
    at = lambda minutes, micros=0: START + timedelta(minutes=minutes, microseconds=micros)
    rows = [("1", at(0), "PushEvent", "r"), ("1", at(30), None, None), ("1", at(60), "PushEvent", "r"), ("1", at(60), "WatchEvent", "s"),
            ("1", at(90, 1), "PushEvent", "r"), ("2", at(29), "WatchEvent", None), (None, at(0), "PushEvent", "r"), ("3", None, "PushEvent", "r")]
    rows += [("bot", at(25 * k), "PushEvent", str(k % 7)) for k in range(300)]
    events = spark.createDataFrame(rows, "actor_id_string string, created_at_timestamp timestamp, type string, repo_id_string string")
    got = {(r.actor_id_string, r.session_start): (r.session_end, r.events, r.pushes, r.repositories) for r in sessions(events).collect()}
    assert got == {("1", at(0)): (at(60), 4, 2, 2), ("1", at(90, 1)): (at(90, 1), 1, 1, 1), ("2", at(29)): (at(29), 1, 0, 0),
                   ("bot", at(0)): (at(25 * 299), 300, 300, 7)}


def test_trailing_accounts_from_summaries(spark, scratch):
    rng, path, days = random.Random(8), f"{scratch}/summaries", defaultdict(set)
    rows = [(str(int(rng.paretovariate(0.4)) % 20_000), START + timedelta(days=rng.choice([0, 1, 2, 5, 9, 30, 31]), hours=rng.randrange(24))) for _ in range(30_000)]
    for actor, time in rows:
        days[time.date()].add(actor)
    events = spark.createDataFrame(rows + [(None, START), ("1", None)], "actor_id_string string, created_at_timestamp timestamp")
    late = F.col("created_at_timestamp") < F.lit("2026-03-02 12:00:00").cast("timestamp")
    add_to_summaries(events.where(~late | F.col("actor_id_string").isNull()), path)
    before = files(path, "day=")
    add_to_summaries(events.where(late), path)
    add_to_summaries(events.where(late), path)
    after = files(path, "day=")
    assert {day for day in before if before[day] != after[day]} == {"day=2026-03-02"}
    got = {(r.day, r.window_days): r.actors for r in trailing_accounts(daily_summaries(spark, path)).collect()}
    assert set(got) == {(day, n) for day in days for n in (1, 7, 28)}
    for (day, n), actors in got.items():
        exact = len(set().union(*[days[d] for d in list(days) if timedelta(0) <= day - d < timedelta(days=n)]))
        assert abs(actors - exact) <= 0.05 * exact


def test_trips_under_way(spark):
    at = lambda hours: START + timedelta(hours=hours)
    rows = [("a", at(1), at(2)), ("a", at(2), at(3)), ("a", at(23), at(26)), ("a", at(23), at(49)), ("a", at(30), at(30)), ("a", at(60), None),
            ("b", at(5), at(4)), (None, at(5), at(6)), (None, at(5), at(6)), ("c", None, at(1))]
    trips = spark.createDataFrame(rows, "hvfhs_license_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    got = {(r.hvfhs_license_num, r.day.day): (r.peak_trips, r.peak_time) for r in most_under_way(trips).collect()}
    assert got == {("a", 1): (2, at(23)), ("a", 2): (2, at(24)), ("a", 3): (1, at(48)), ("b", 1): (0, at(0)), (None, 1): (2, at(5))}
