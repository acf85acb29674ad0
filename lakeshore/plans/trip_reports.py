"""Reports and loads over the raw trip feeds: street-hail (yellow, green),
for-hire (FHV) and high-volume for-hire (HVFHV) trips.

Date predicates are written as ranges on the raw timestamp wherever the
question allows, so Parquet statistics skip row groups outside the range.
Top-k reports use a total order and ``orderBy().limit()``, which Spark runs as
a bounded per-partition top-k followed by one small merge.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeshore import schemas, session
from lakeshore.functions.columns import (divisibility_label, duration_minutes, exact_mean,
                                         month_label, wall_clock,
                                         period_label, route_label, truncate_wall_clock)
from lakeshore.operators.relational import count_by, rows_at_max, top_k
from lakeshore.sources import layout
from lakeshore.sources.loads import backfill
from lakeshore.sources.readers import bind_by_name, read_table, table_path
from lakeshore.sources.writers import register_table


def _ts(value) -> F.Column:
    return wall_clock(value)


def _count(df: DataFrame, name: str = "count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def _read(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    session.prepare(spark)
    return bind_by_name(read_table(spark, data_dir, name), schema)


def yellow(spark, data_dir):
    """Yellow trips bound by name to their declared schema."""
    return _read(spark, data_dir, "yellow_trips", schemas.YELLOW_TRIPS)


def green(spark, data_dir):
    """Green trips bound by name to their declared schema (their own column order)."""
    return _read(spark, data_dir, "green_trips", schemas.GREEN_TRIPS)


def fhv(spark, data_dir):
    """For-hire trips bound by name to their declared schema."""
    return _read(spark, data_dir, "fhv_trips", schemas.FHV_TRIPS)


def hvfhv(spark, data_dir):
    """High-volume for-hire trips bound by name to their declared schema."""
    return _read(spark, data_dir, "hvfhv_trips", schemas.HVFHV_TRIPS)


# ---------------------------------------------------------------- street-hail trips

def trips_between(trips: DataFrame, ts: str, start, end) -> DataFrame:
    """Rows with ``ts`` between ``start`` and ``end``, both ends included."""
    return trips.where(F.col(ts).between(_ts(start), _ts(end)))


def trips_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips picked up on 15 January 2021, as an inclusive time range."""
    return _count(trips_between(yellow(spark, data_dir), "tpep_pickup_datetime",
                                "2021-01-15 00:00:00", "2021-01-15 23:59:59"))


def trips_on_day_of_month(spark: SparkSession, data_dir: str, day: int = 15) -> DataFrame:
    """Yellow trips picked up on a given day of any month of any year."""
    trips = yellow(spark, data_dir)
    return _count(trips.where(F.dayofmonth("tpep_pickup_datetime") == day))


def max_tip_per_day(spark: SparkSession, data_dir: str, month: int = 1) -> DataFrame:
    """Largest yellow tip per day of month, over trips of one month number (any year)."""
    trips = yellow(spark, data_dir).where(F.month("tpep_pickup_datetime") == month)
    return (trips.groupBy(F.dayofmonth("tpep_pickup_datetime").alias("day"))
                 .agg(F.max("tip_amount").alias("max_tip")))


def largest_value_rows(df: DataFrame, measure: str, order: list[str], limit: int) -> DataFrame:
    """Up to ``limit`` rows whose ``measure`` equals its maximum, first by ``order``.

    One bounded top-k on (measure desc, order...) suffices: the rows at the
    maximum come first, and the few rows taken are cut back to those equal to
    the largest value among them.
    """
    ranked = top_k(df, limit, [F.col(measure).desc_nulls_last(),
                               *[F.col(c).asc_nulls_last() for c in order]])
    return rows_at_max(ranked, measure)


def max_tip_trips(spark: SparkSession, data_dir: str, month: int = 1, limit: int = 3) -> DataFrame:
    """Up to three yellow trips of a month number whose tip equals that month's largest."""
    trips = yellow(spark, data_dir).where(F.month("tpep_pickup_datetime") == month)
    others = [c for c in schemas.YELLOW_TRIPS.fieldNames() if c != "tpep_pickup_datetime"]
    return largest_value_rows(trips, "tip_amount", ["tpep_pickup_datetime", *others], limit)


def top_dropoff_from_zone(spark: SparkSession, data_dir: str, zone: int = 43, month: int = 1,
                          day: int = 14) -> DataFrame:
    """Most frequent drop-off zone for trips from one zone on one day of the year; ties kept."""
    trips = yellow(spark, data_dir)
    picked = trips.where((F.col("PULocationID") == zone)
                         & (F.month("tpep_pickup_datetime") == month)
                         & (F.dayofmonth("tpep_pickup_datetime") == day))
    return rows_at_max(count_by(picked, ["DOLocationID"]), "count")


def avg_total_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total amount per 'PU-DO' pair of yellow trips (a NULL id is empty text)."""
    trips = yellow(spark, data_dir)
    return (trips.groupBy(route_label("PULocationID", "DOLocationID", null_as_empty=True).alias("pudo"))
                 .agg(exact_mean("total_amount").alias("avg")))


def trips_per_month_label(trips: DataFrame, ts: str) -> DataFrame:
    """Trips per month, labelled like 'Jan 2021' -> (ym, cnt)."""
    return trips.groupBy(month_label(ts).alias("ym")).agg(F.count(F.lit(1)).alias("cnt"))


def yellow_trips_per_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips per 'Jan 2021'-style month label."""
    return trips_per_month_label(yellow(spark, data_dir), "tpep_pickup_datetime")


def _month_start(ym: str) -> datetime:
    y, m = (int(p) for p in ym.split("-"))
    return datetime(y, m, 1)


def _month_after(ym: str) -> datetime:
    y, m = (int(p) for p in ym.split("-"))
    return datetime(y + m // 12, m % 12 + 1, 1)


def months(first: str, last: str) -> list[str]:
    """Labels 'yyyy-MM' from ``first`` to ``last``, both included."""
    start, end = ([int(x) for x in m.split("-")] for m in (first, last))
    return [f"{k // 12:04d}-{k % 12 + 1:02d}" for k in range(start[0] * 12 + start[1] - 1, end[0] * 12 + end[1])]


def monthly_backfill(trips: DataFrame, ts: str, path: str, first: str, last: str,
                     files_per_month: int | None = None) -> None:
    """Load months ``first``..``last`` ('yyyy-MM', inclusive) into a month-partitioned table.

    Re-running a month replaces it; months outside the run are untouched.
    """
    backfill(trips, path, period_label(ts, "month"), F.col(ts),
             _month_start(first), _month_after(last), files_per_month)


def _backfill_job(spark, trips, ts, name, first, last, files, path):
    """Load into the table at ``path``, registered as ``name``; without ``path`` into a new one without a name."""
    folder = path or session.run_location(spark, name)
    monthly_backfill(trips, ts, folder, first, last, files)
    schema = StructType([*trips.schema.fields, StructField("period", StringType())])
    if path is None:
        return spark.read.schema(schema).parquet(folder)
    return register_table(spark, name, folder, partitioned=True, schema=schema)


# Each backfill adds to the table at ``path`` and names it; without ``path`` it fills a new table.

def yellow_monthly_backfill(spark: SparkSession, data_dir: str, first: str = "2020-01",
                            last: str = "2021-07", files_per_month: int | None = None,
                            path: str | None = None) -> DataFrame:
    """Backfill yellow trips into table ``yellow_tripdata`` partitioned by period."""
    return _backfill_job(spark, yellow(spark, data_dir), "tpep_pickup_datetime",
                         "yellow_tripdata", first, last, files_per_month, path)


def green_monthly_backfill(spark: SparkSession, data_dir: str, first: str = "2020-01",
                           last: str = "2021-07", files_per_month: int | None = None,
                            path: str | None = None) -> DataFrame:
    """Backfill green trips (bound by name, their own layout) into ``green_tripdata``."""
    return _backfill_job(spark, green(spark, data_dir), "lpep_pickup_datetime",
                         "green_tripdata", first, last, files_per_month, path)


def yellow_external_table(spark: SparkSession, data_dir: str, name: str = "yellow_trips_external") -> DataFrame:
    """Register the yellow trip files as a named table without copying them; select all."""
    session.prepare(spark)
    register_table(spark, name, table_path(data_dir, "yellow_trips"))
    return spark.sql(f"SELECT * FROM `{name}`")


# ---------------------------------------------------------------- for-hire trips

def fhv_year_count(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """For-hire trips picked up in one calendar year."""
    trips = fhv(spark, data_dir)
    return _count(trips.where((F.col("pickup_datetime") >= _ts(datetime(year, 1, 1)))
                              & (F.col("pickup_datetime") < _ts(datetime(year + 1, 1, 1)))))


LISTED_BASES = ["B71187", "B73364", "B76011"]


def fhv_listed_bases_count(spark: SparkSession, data_dir: str, bases=tuple(LISTED_BASES),
                           first: date = date(2019, 1, 1), last: date = date(2019, 3, 31)) -> DataFrame:
    """Trips of listed bases (exact text) with pickup date in [first, last]."""
    trips = fhv(spark, data_dir)
    start = datetime.combine(first, datetime.min.time())
    end = datetime.combine(last, datetime.min.time()) + timedelta(days=1)
    in_range = (F.col("pickup_datetime") >= _ts(start)) & (F.col("pickup_datetime") < _ts(end))
    return _count(trips.where(F.col("dispatching_base_num").isin(list(bases)) & in_range))


EXCLUDED_BASES = ["B74020", "B78805", "B70452"]


def exclude_bases(trips: DataFrame, bases, threshold: int) -> DataFrame:
    """Trips with a non-NULL base outside ``bases`` whose flag is above ``threshold`` or NULL."""
    base = F.col("dispatching_base_num")
    flag = F.col("SR_Flag")
    return trips.where(base.isNotNull() & ~base.isin(list(bases))
                       & ((flag > threshold) | flag.isNull()))


def fhv_excluded_bases(spark: SparkSession, data_dir: str, bases=tuple(EXCLUDED_BASES),
                       threshold: int = 25) -> DataFrame:
    """Trips not from the excluded bases whose shared-ride flag is above a threshold or NULL."""
    return exclude_bases(fhv(spark, data_dir), bases, threshold)


def fhv_after_date_by_base(spark: SparkSession, data_dir: str,
                           after: date = date(2019, 5, 1)) -> DataFrame:
    """Trips with pickup date later than ``after``, ordered by base (NULL first)."""
    trips = fhv(spark, data_dir)
    start = datetime.combine(after, datetime.min.time()) + timedelta(days=1)
    # Order within a base is open: the other columns break ties, so a very common
    # base is split over several range partitions instead of sorted by one task.
    return (trips.where(F.col("pickup_datetime") >= _ts(start))
                 .orderBy(F.col("dispatching_base_num").asc_nulls_first(),
                          *[F.col(c).asc_nulls_last() for c in schemas.FHV_TRIPS.fieldNames()[1:]]))


def fhv_sr_flag_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that carry a shared-ride flag, highest flag first."""
    trips = fhv(spark, data_dir)
    others = [c for c in schemas.FHV_TRIPS.fieldNames() if c != "SR_Flag"]
    return (trips.where(F.col("SR_Flag").isNotNull())
                 .orderBy(F.col("SR_Flag").desc(), *[F.col(c).asc_nulls_last() for c in others]))


def fhv_distinct_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct non-NULL bases (text compared exactly)."""
    trips = fhv(spark, data_dir)
    return trips.agg(F.count_distinct("dispatching_base_num").alias("bases"))


def approx_distinct_bases(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-NULL bases (relative std. error ``rsd``)."""
    trips = fhv(spark, data_dir)
    return trips.agg(F.approx_count_distinct("dispatching_base_num", rsd).cast("double")
                     .alias("approx_bases"))


def fhv_trips_per_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips per 'Jan 2019'-style month label."""
    return trips_per_month_label(fhv(spark, data_dir), "pickup_datetime")


def fhv_partitioned_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store FHV trips partitioned by pickup date, clustered by base inside each partition."""
    trips = fhv(spark, data_dir).withColumn("pickup_date", F.to_date("pickup_datetime"))
    return layout.store_layout(trips, "fhv_trips_partitioned_clustered",
                               session.table_location(spark, "fhv_trips_partitioned_clustered"),
                               partition_by=["pickup_date"], cluster_by=["dispatching_base_num"])


SR_FLAG_BOUNDS = (0, 43, 5)


def fhv_range_partitioned(spark: SparkSession, data_dir: str, bounds=SR_FLAG_BOUNDS) -> DataFrame:
    """Store FHV trips partitioned by shared-ride flag range, clustered by base."""
    start, end, step = bounds
    trips = layout.with_range_bucket(fhv(spark, data_dir), "SR_Flag", "sr_flag_bucket",
                                     start, end, step)
    stored = layout.store_layout(trips, "fhv_trips_range_partitioned",
                                 session.table_location(spark, "fhv_trips_range_partitioned"),
                                 partition_by=["sr_flag_bucket"], cluster_by=["dispatching_base_num"])
    return stored.select(*schemas.FHV_TRIPS.fieldNames(),
                         F.col("sr_flag_bucket").cast("int").alias("sr_flag_bucket"))


def fhv_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store FHV trips clustered by base and shared-ride flag, without partitions."""
    return layout.store_layout(fhv(spark, data_dir), "fhv_trips_clustered",
                               session.table_location(spark, "fhv_trips_clustered"),
                               cluster_by=["dispatching_base_num", "SR_Flag"])


def fhv_monthly_backfill(spark: SparkSession, data_dir: str, first: str = "2019-01",
                         last: str = "2019-12", files_per_month: int | None = None,
                            path: str | None = None) -> DataFrame:
    """Backfill FHV trips into table ``fhv_tripdata`` partitioned by period."""
    return _backfill_job(spark, fhv(spark, data_dir), "pickup_datetime", "fhv_tripdata",
                         first, last, files_per_month, path)


# ---------------------------------------------------------------- high-volume for-hire trips

def hvfhv_trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-volume trips per pickup day (wall-clock midnight)."""
    trips = hvfhv(spark, data_dir)
    return count_by(trips, [truncate_wall_clock("day", "pickup_datetime").alias("day")])


def hvfhv_longest_trips(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` longest trips by minutes between pickup and drop-off."""
    trips = hvfhv(spark, data_dir).select(
        "hvfhs_license_num", "pickup_datetime", "dropoff_datetime",
        duration_minutes("pickup_datetime", "dropoff_datetime").alias("diff_min"))
    return top_k(trips, k, [F.col("diff_min").desc_nulls_last(),
                            F.col("hvfhs_license_num").asc(), F.col("pickup_datetime").asc(),
                            F.col("dropoff_datetime").asc()])


def most_under_way(trips: DataFrame) -> DataFrame:
    """Per licence and day with a pickup: the most trips under way at one instant, and the first such instant.

    A trip is under way from its pickup up to, not including, its drop-off. Starts
    and ends are summed per instant before the shuffle, and each day is put in order by
    itself; what is still under way at midnight comes from the sums of the days before.
    """
    key = ["hvfhs_license_num", "day"]
    change = lambda column, n: F.struct(F.col(column).alias("time"), F.lit(n).alias("change"), F.lit(n == 0).alias("asked"))
    trips = trips.where(F.col("pickup_datetime").isNotNull()).withColumn("midnight", F.col("pickup_datetime").cast("date").cast("timestamp_ntz"))
    lasting = F.col("dropoff_datetime") > F.col("pickup_datetime")
    steps = F.when(lasting, F.array(change("midnight", 0), change("pickup_datetime", 1), change("dropoff_datetime", -1))).otherwise(F.array(change("midnight", 0)))
    changes = (trips.select("hvfhs_license_num", F.explode(steps).alias("at")).groupBy("hvfhs_license_num", "at.time")
               .agg(F.sum("at.change").alias("change"), F.bool_or("at.asked").alias("asked")).withColumn("day", F.col("time").cast("date")))
    within = changes.withColumn("level", F.sum("change").over(Window.partitionBy(*key).orderBy("time")))
    days = within.groupBy(*key).agg(F.sum("change").alias("change"), F.bool_or("asked").alias("asked"), F.max("level").alias("level"),
                                    F.min_by("time", F.struct(-F.col("level"), F.col("time"))).alias("peak_time"))
    # One row per licence and day.
    before = Window.partitionBy("hvfhs_license_num").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (days.withColumn("peak_trips", F.col("level") + F.coalesce(F.sum("change").over(before), F.lit(0)))
            .where("asked").select(*key, "peak_trips", "peak_time"))


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most high-volume trips of each licence at the same time, per day."""
    return most_under_way(hvfhv(spark, data_dir))


def base_counts(trips: DataFrame) -> DataFrame:
    """Trips per dispatching base (exact text) -> (dispatching_base_num, c)."""
    return trips.groupBy("dispatching_base_num").agg(F.count(F.lit(1)).alias("c"))


def busiest_base_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest per-base trip count (an aggregate over an aggregate)."""
    return base_counts(hvfhv(spark, data_dir)).agg(F.max("c").alias("max_count"))


def busiest_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base with the most trips (ties: smallest base text) and its count."""
    counts = base_counts(hvfhv(spark, data_dir))
    return top_k(counts, 1, [F.col("c").desc(), F.col("dispatching_base_num").asc_nulls_last()])


def zone_pair_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup-drop-off zone-name pair; trips with an unknown id are dropped.

    Trips are first counted per id pair, so the zone joins see at most one row
    per distinct id pair, and the small lookup is broadcast by Spark.
    """
    per_ids = trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n"))
    pu = zones.select(F.col("locationid").alias("__pu"), F.col("zone").alias("__pu_zone"))
    do = zones.select(F.col("locationid").alias("__do"), F.col("zone").alias("__do_zone"))
    named = (per_ids.join(pu, per_ids["PULocationID"] == pu["__pu"])
                    .join(do, per_ids["DOLocationID"] == do["__do"]))
    return (named.groupBy(route_label("__pu_zone", "__do_zone").alias("pair"))
                 .agg(F.sum("n").alias("c")))


def top_zone_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent zone-name pairs of high-volume trips."""
    trips = hvfhv(spark, data_dir)
    zones = bind_by_name(read_table(spark, data_dir, "taxi_zones"), schemas.TAXI_ZONES)
    return top_k(zone_pair_counts(trips, zones), k,
                 [F.col("c").desc(), F.col("pair").asc_nulls_first()])


def location_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per 'PU-DO' id pair (NULL when either id is NULL), no lookup."""
    trips = hvfhv(spark, data_dir)
    return (trips.groupBy(route_label("PULocationID", "DOLocationID").alias("pair"))
                 .agg(F.count(F.lit(1)).alias("c")))


def hvfhv_license_trips(spark: SparkSession, data_dir: str, license_num: str = "HV0003") -> DataFrame:
    """Times and zone ids of every trip of one licence (exact text)."""
    trips = hvfhv(spark, data_dir)
    return (trips.where(F.col("hvfhs_license_num") == license_num)
                 .select("pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"))


def hvfhv_base_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with its dates and the divisibility label of its pickup zone id."""
    trips = hvfhv(spark, data_dir)
    return trips.select(divisibility_label("PULocationID").alias("base_id"),
                        F.to_date("pickup_datetime").alias("pickup_date"),
                        F.to_date("dropoff_datetime").alias("dropoff_date"),
                        "PULocationID", "DOLocationID")


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the raw tables that state what each report returns.

TRIPS_ON_DATE_SQL = """
SELECT count(*) AS count FROM yellow_trips
WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2021-01-15 00:00:00' AND TIMESTAMP '2021-01-15 23:59:59'"""

TRIPS_ON_DAY_OF_MONTH_SQL = """
SELECT count(*) AS count FROM yellow_trips WHERE day(tpep_pickup_datetime) = 15"""

MAX_TIP_PER_DAY_SQL = """
SELECT CAST(day(tpep_pickup_datetime) AS INTEGER) AS day, max(tip_amount) AS max_tip
FROM yellow_trips WHERE month(tpep_pickup_datetime) = 1 GROUP BY 1"""

MAX_TIP_TRIPS_SQL = """
SELECT * FROM yellow_trips
WHERE month(tpep_pickup_datetime) = 1
  AND tip_amount = (SELECT max(tip_amount) FROM yellow_trips WHERE month(tpep_pickup_datetime) = 1)
ORDER BY tpep_pickup_datetime ASC NULLS LAST, VendorID ASC NULLS LAST,
         tpep_dropoff_datetime ASC NULLS LAST, passenger_count ASC NULLS LAST,
         trip_distance ASC NULLS LAST, RatecodeID ASC NULLS LAST,
         store_and_fwd_flag ASC NULLS LAST, PULocationID ASC NULLS LAST,
         DOLocationID ASC NULLS LAST, payment_type ASC NULLS LAST, fare_amount ASC NULLS LAST,
         extra ASC NULLS LAST, mta_tax ASC NULLS LAST, tip_amount ASC NULLS LAST,
         tolls_amount ASC NULLS LAST, improvement_surcharge ASC NULLS LAST,
         total_amount ASC NULLS LAST, congestion_surcharge ASC NULLS LAST
LIMIT 3"""

TOP_DROPOFF_FROM_ZONE_SQL = """
WITH c AS (
  SELECT DOLocationID, count(*) AS count FROM yellow_trips
  WHERE PULocationID = 43 AND month(tpep_pickup_datetime) = 1 AND day(tpep_pickup_datetime) = 14
  GROUP BY 1)
SELECT * FROM c WHERE count = (SELECT max(count) FROM c)"""

AVG_TOTAL_PER_ROUTE_SQL = """
SELECT coalesce(CAST(PULocationID AS VARCHAR), '') || '-' || coalesce(CAST(DOLocationID AS VARCHAR), '') AS pudo,
       CAST(sum(CAST(total_amount AS DECIMAL(38,9))) AS DOUBLE) / count(total_amount) AS avg
FROM yellow_trips GROUP BY 1"""

YELLOW_TRIPS_PER_MONTH_LABEL_SQL = """
SELECT strftime(tpep_pickup_datetime, '%b %Y') AS ym, count(*) AS cnt FROM yellow_trips GROUP BY 1"""

YELLOW_MONTHLY_BACKFILL_SQL = """
SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS period FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01' AND tpep_pickup_datetime < TIMESTAMP '2021-08-01'"""

GREEN_MONTHLY_BACKFILL_SQL = """
SELECT *, strftime(lpep_pickup_datetime, '%Y-%m') AS period FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01' AND lpep_pickup_datetime < TIMESTAMP '2021-08-01'"""

YELLOW_EXTERNAL_TABLE_SQL = "SELECT * FROM yellow_trips"

FHV_YEAR_COUNT_SQL = "SELECT count(*) AS count FROM fhv_trips WHERE year(pickup_datetime) = 2019"

FHV_LISTED_BASES_COUNT_SQL = """
SELECT count(*) AS count FROM fhv_trips
WHERE dispatching_base_num IN ('B71187', 'B73364', 'B76011')
  AND CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2019-03-31'"""

FHV_EXCLUDED_BASES_SQL = """
SELECT * FROM fhv_trips
WHERE dispatching_base_num NOT IN ('B74020', 'B78805', 'B70452')
  AND (SR_Flag > 25 OR SR_Flag IS NULL)"""

FHV_AFTER_DATE_BY_BASE_SQL = """
SELECT * FROM fhv_trips WHERE CAST(pickup_datetime AS DATE) > DATE '2019-05-01'
ORDER BY dispatching_base_num ASC NULLS FIRST"""

FHV_SR_FLAG_SORTED_SQL = "SELECT * FROM fhv_trips WHERE SR_Flag IS NOT NULL ORDER BY SR_Flag DESC"

FHV_DISTINCT_BASES_SQL = "SELECT count(DISTINCT dispatching_base_num) AS bases FROM fhv_trips"

FHV_TRIPS_PER_MONTH_LABEL_SQL = """
SELECT strftime(pickup_datetime, '%b %Y') AS ym, count(*) AS cnt FROM fhv_trips GROUP BY 1"""

FHV_PARTITIONED_CLUSTERED_SQL = """
SELECT *, CAST(pickup_datetime AS DATE) AS pickup_date FROM fhv_trips"""

FHV_RANGE_PARTITIONED_SQL = """
SELECT *, CASE WHEN SR_Flag IS NULL THEN NULL WHEN SR_Flag < 0 THEN 0
               ELSE CAST(least(floor(SR_Flag / 5) + 1, 9) AS INTEGER) END AS sr_flag_bucket
FROM fhv_trips"""

FHV_CLUSTERED_SQL = "SELECT * FROM fhv_trips"

FHV_MONTHLY_BACKFILL_SQL = """
SELECT *, strftime(pickup_datetime, '%Y-%m') AS period FROM fhv_trips
WHERE pickup_datetime >= TIMESTAMP '2019-01-01' AND pickup_datetime < TIMESTAMP '2020-01-01'"""

HVFHV_TRIPS_PER_DAY_SQL = """
SELECT date_trunc('day', pickup_datetime) AS day, count(*) AS count FROM hvfhv_trips GROUP BY 1"""

HVFHV_LONGEST_TRIPS_SQL = """
SELECT hvfhs_license_num, pickup_datetime, dropoff_datetime,
       CAST(epoch(dropoff_datetime) - epoch(pickup_datetime) AS DOUBLE) / 60 AS diff_min
FROM hvfhv_trips
ORDER BY diff_min DESC NULLS LAST, hvfhs_license_num, pickup_datetime, dropoff_datetime
LIMIT 20"""

BUSIEST_BASE_COUNT_SQL = """
SELECT max(c) AS max_count FROM (SELECT dispatching_base_num, count(*) AS c FROM hvfhv_trips GROUP BY 1) t"""

BUSIEST_BASE_SQL = """
SELECT dispatching_base_num, count(*) AS c FROM hvfhv_trips GROUP BY 1
ORDER BY c DESC, dispatching_base_num ASC LIMIT 1"""

TOP_ZONE_PAIRS_SQL = """
SELECT pu.zone || '-' || dz.zone AS pair, count(*) AS c
FROM hvfhv_trips t JOIN taxi_zones pu ON t.PULocationID = pu.locationid
JOIN taxi_zones dz ON t.DOLocationID = dz.locationid
GROUP BY 1 ORDER BY c DESC, pair ASC NULLS FIRST LIMIT 10"""

LOCATION_PAIR_COUNTS_SQL = """
SELECT CAST(PULocationID AS VARCHAR) || '-' || CAST(DOLocationID AS VARCHAR) AS pair, count(*) AS c
FROM hvfhv_trips GROUP BY 1"""

HVFHV_LICENSE_TRIPS_SQL = """
SELECT pickup_datetime, dropoff_datetime, PULocationID, DOLocationID FROM hvfhv_trips
WHERE hvfhs_license_num = 'HV0003'"""

HVFHV_BASE_LABELS_SQL = """
SELECT CASE WHEN PULocationID % 7 = 0 THEN 's/' || CAST(PULocationID AS VARCHAR)
            WHEN PULocationID % 3 = 0 THEN 'a/' || CAST(PULocationID AS VARCHAR)
            ELSE 'e/' || CAST(PULocationID AS VARCHAR) END AS base_id,
       CAST(pickup_datetime AS DATE) AS pickup_date, CAST(dropoff_datetime AS DATE) AS dropoff_date,
       PULocationID, DOLocationID
FROM hvfhv_trips"""

TRIPS_UNDER_WAY_SQL = """
WITH changes AS (
  SELECT hvfhs_license_num, pickup_datetime AS time, 1 AS change FROM hvfhv_trips WHERE dropoff_datetime > pickup_datetime
  UNION ALL SELECT hvfhs_license_num, dropoff_datetime, -1 FROM hvfhv_trips WHERE dropoff_datetime > pickup_datetime
  UNION ALL SELECT DISTINCT hvfhs_license_num, date_trunc('day', pickup_datetime), 0 FROM hvfhv_trips WHERE pickup_datetime IS NOT NULL),
levels AS (SELECT hvfhs_license_num, time, sum(change) OVER (PARTITION BY hvfhs_license_num ORDER BY time) AS level FROM changes)
SELECT hvfhs_license_num, CAST(time AS DATE) AS day, CAST(max(level) AS BIGINT) AS peak_trips, arg_min(time, (-level, time)) AS peak_time
FROM levels
WHERE (coalesce(hvfhs_license_num, ''), CAST(time AS DATE)) IN (SELECT (coalesce(hvfhs_license_num, ''), CAST(pickup_datetime AS DATE)) FROM hvfhv_trips)
GROUP BY 1, 2"""
