"""Who is active and when: reports over the merged events, where each event id stands once."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.plans.deliveries import EVENT_DELIVERIES_MERGE_SQL, event_deliveries_merge
from lakeshore.sources.writers import materialize

PUSH = "PushEvent"


def sessions(clean: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Each account's events in sessions without a pause of more than ``pause_minutes``.

    Events without an account or a time are left out. Events of one clock interval of
    that length always belong together. So they are summed up first, before the shuffle, and
    a busy account sends no more than one row per interval and repository to be put in order.
    """
    pause = pause_minutes * 60
    used = clean.where(F.col("actor_id_string").isNotNull() & F.col("created_at_timestamp").isNotNull())
    interval = F.floor(F.unix_seconds("created_at_timestamp") / pause)
    parts = used.groupBy("actor_id_string", interval.alias("interval"), "repo_id_string").agg(
        F.min("created_at_timestamp").alias("first"), F.max("created_at_timestamp").alias("last"),
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("type") == PUSH).alias("pushes"))
    slots = parts.groupBy("actor_id_string", "interval").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("pushes").alias("pushes"),
        F.collect_set("repo_id_string").alias("repositories"))
    in_order = Window.partitionBy("actor_id_string").orderBy("interval")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(F.coalesce(gap > pause * 1_000_000, F.lit(True)), F.col("first"))
    return (slots.withColumn("begins", begins).withColumn("session_start", F.last("begins", ignorenulls=True).over(in_order))
            .withColumn("repository", F.explode_outer("repositories")).withColumn("place", F.when(
                F.coalesce(F.col("repository") == F.get("repositories", F.lit(0)), F.lit(True)), 1).otherwise(0))
            .groupBy("actor_id_string", "session_start").agg(
                F.max("last").alias("session_end"), F.sum(F.col("events") * F.col("place")).alias("events"),
                F.sum(F.col("pushes") * F.col("place")).alias("pushes"), F.count_distinct("repository").alias("repositories")))


# ---------------------------------------------------------------- active accounts

SUMMARY = "day date, accounts binary"
# 2^14 registers: estimates are off by less than 1% as a rule, and a summary has 16 KB at most.
REGISTERS_LOG2 = 14


def daily_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries, one per day; none if nothing is stored yet."""
    try:
        return spark.read.schema(SUMMARY).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SUMMARY)


def add_to_summaries(clean: DataFrame, path: str) -> None:
    """Add events to the stored summary of the day on which they were created.

    A summary is a sketch of the day's distinct accounts. Sketches merge, so late
    events need no earlier event again, and an event that is added twice changes nothing.
    """
    spark = clean.sparkSession
    new = (clean.where(F.col("actor_id_string").isNotNull() & F.col("created_at_timestamp").isNotNull())
           .groupBy(F.to_date("created_at_timestamp").alias("day")).agg(F.hll_sketch_agg("actor_id_string", REGISTERS_LOG2).alias("accounts")))
    new = materialize(new, session.checkpoint_location(spark, "account-summaries"))
    old = daily_summaries(spark, path).join(F.broadcast(new.select("day")), "day", "left_semi")
    merged = materialize(old.unionByName(new).groupBy("day").agg(F.hll_union_agg("accounts").alias("accounts")),
                         session.checkpoint_location(spark, "account-summaries"))
    (merged.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def trailing_accounts(summaries: DataFrame, windows: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Estimated number of distinct accounts in the calendar days up to each stored day, per window length."""
    ends = F.explode(F.sequence(F.col("day"), F.date_add("day", max(windows) - 1))).alias("end")
    reached = (summaries.select("day", "accounts", ends).join(summaries.select(F.col("day").alias("end")), "end")
               .withColumn("window_days", F.explode(F.array(*[F.lit(n) for n in windows])))
               .where(F.date_diff("end", "day") < F.col("window_days")))
    return (reached.groupBy(F.col("end").alias("day"), "window_days")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("accounts")).cast("double").alias("actors")))


# ---------------------------------------------------------------- volume

def volume_by_hour(clean: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Events per hour and type on the given UTC days, beside what is usual at that hour.

    Usual is the median of the same hour on the seven days before. Hours without
    events count 0.
    """
    hour = F.date_trunc("hour", "created_at_timestamp")
    start, end = [F.lit(f"{day} 00:00:00").cast("timestamp") for day in (first_day - timedelta(days=7), last_day + timedelta(days=1))]
    typed = clean.where(F.col("type").isNotNull() & F.col("created_at_timestamp").isNotNull())
    # One pass counts the hours that matter; the rest only shows which types there are.
    counted = F.when((F.col("created_at_timestamp") >= start) & (F.col("created_at_timestamp") < end), hour)
    counts = materialize(typed.groupBy("type", counted.alias("hour")).agg(F.count(F.lit(1)).alias("events")),
                         session.checkpoint_location(clean.sparkSession, "events-by-hour"))
    hours = F.sequence(start, end - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    grid = counts.select("type").distinct().withColumn("hour", F.explode(hours))
    before = Window.partitionBy("type", F.hour("hour")).orderBy("hour").rowsBetween(-7, -1)
    return (grid.join(counts, ["type", "hour"], "left").withColumn("events", F.coalesce("events", F.lit(0)))
            .withColumn("usual_events", F.get(F.array_sort(F.collect_list("events").over(before)), F.lit(3)))
            .where(F.col("hour") >= F.lit(f"{first_day} 00:00:00").cast("timestamp"))
            .select("hour", "type", "events", "usual_events", (F.col("events") - F.col("usual_events")).alias("difference")))


# ---------------------------------------------------------------- jobs

def actor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of all accounts: start, end, events, pushes and repositories."""
    return sessions(event_deliveries_merge(spark, data_dir)).select(
        "actor_id_string", "session_start", "session_end", "events", "pushes", "repositories")


def active_actors_trailing(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Active accounts over 1, 7 and 28 days, from the summaries at ``path`` (new ones if not given)."""
    path = path or session.run_location(spark, "active_actors")
    add_to_summaries(event_deliveries_merge(spark, data_dir), path)
    return trailing_accounts(daily_summaries(spark, path))


def event_volume_monitor(spark: SparkSession, data_dir: str, first_day: date = date(2026, 3, 1), last_day: date = date(2026, 3, 7)) -> DataFrame:
    """Hourly volume of every event type against the week before."""
    return volume_by_hour(event_deliveries_merge(spark, data_dir), first_day, last_day)


# ---------------------------------------------------------------- DuckDB statements

ACTOR_SESSIONS_SQL = f"""
WITH used AS (SELECT * FROM ({EVENT_DELIVERIES_MERGE_SQL}) m WHERE actor_id_string IS NOT NULL AND created_at_timestamp IS NOT NULL),
marked AS (SELECT *, CASE WHEN created_at_timestamp - lag(created_at_timestamp) OVER (PARTITION BY actor_id_string ORDER BY created_at_timestamp, id)
                               <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins FROM used),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY actor_id_string ORDER BY created_at_timestamp, id ROWS UNBOUNDED PRECEDING) AS number FROM marked)
SELECT actor_id_string, min(created_at_timestamp) AS session_start, max(created_at_timestamp) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE type = 'PushEvent') AS pushes, count(DISTINCT repo_id_string) AS repositories
FROM numbered GROUP BY actor_id_string, number"""

EVENT_VOLUME_MONITOR_SQL = f"""
WITH counts AS (SELECT type, date_trunc('hour', created_at_timestamp) AS hour, count(*) AS n FROM ({EVENT_DELIVERIES_MERGE_SQL}) m
                WHERE type IS NOT NULL AND created_at_timestamp IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT type, unnest(generate_series(TIMESTAMP '2026-03-01', TIMESTAMP '2026-03-07 23:00:00', INTERVAL 1 HOUR)) AS hour FROM (SELECT DISTINCT type FROM counts) t),
past AS (SELECT type, hour, unnest(range(1, 8)) AS days FROM grid),
usual AS (SELECT past.type, past.hour, CAST(median(coalesce(n, 0)) AS BIGINT) AS usual_events
          FROM past LEFT JOIN counts ON counts.type = past.type AND counts.hour = past.hour - to_days(CAST(days AS INTEGER)) GROUP BY 1, 2)
SELECT hour, type, coalesce(n, 0) AS events, usual_events, coalesce(n, 0) - usual_events AS difference
FROM usual LEFT JOIN counts USING (type, hour)"""
