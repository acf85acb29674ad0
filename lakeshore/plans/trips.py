"""Trip models: staging, zone dimension, trip fact, revenue mart and model tests.

The models form one lazy plan: each service is deduplicated with one shuffle,
joined to the (small) zone dimension twice, and aggregated with one more
shuffle. Jobs at the bottom read the raw tables from a data folder, store the
tables the models are materialized as, and return the result.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore import schemas, session
from lakeshore.functions.columns import (MONEY, PAYMENT_DESCRIPTIONS, exact_mean,
                                         payment_description, surrogate_key,
                                         truncate_wall_clock, wall_clock)
from lakeshore.operators import quality
from lakeshore.operators.relational import (first_per_key, join_dimension, union_common,
                                            union_tagged)
from lakeshore.sources.readers import apply_types, bind_by_name, read_table
from lakeshore.sources.writers import materialize, replace_table, write_parquet

ACCEPTED_PAYMENT_TYPES = [1, 2, 3, 4, 5, 6]

# Staged column order.
STAGED_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description", "congestion_surcharge"]

MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
                 "improvement_surcharge", "total_amount", "congestion_surcharge"]


def _stage(raw: DataFrame, schema, prefix: str) -> DataFrame:
    """Shared staging of one service; ``prefix`` is 'tpep' or 'lpep'."""
    pickup, dropoff = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
    trips = bind_by_name(raw, schema).where(F.col("VendorID").isNotNull())
    others = [f.name for f in schema.fields if f.name not in ("VendorID", pickup)]
    # The near-unique pickup time leads the key: the sort then settles most
    # comparisons on its prefix instead of falling through to the other columns.
    trips = first_per_key(trips, [pickup, "VendorID"], others)
    has_trip_type = "trip_type" in schema.fieldNames()
    c = {
        "tripid": surrogate_key(F.col("VendorID"), F.date_format(pickup, "yyyy-MM-dd HH:mm:ss")),
        "vendorid": F.col("VendorID"),
        "ratecodeid": F.col("RatecodeID"),
        "pickup_locationid": F.col("PULocationID"),
        "dropoff_locationid": F.col("DOLocationID"),
        "pickup_datetime": F.col(pickup),
        "dropoff_datetime": F.col(dropoff),
        "store_and_fwd_flag": F.col("store_and_fwd_flag"),
        "passenger_count": F.col("passenger_count"),
        "trip_distance": F.col("trip_distance").cast(MONEY),
        "trip_type": F.col("trip_type") if has_trip_type else F.lit(1),
        "ehail_fee": (F.col("ehail_fee") if has_trip_type else F.lit(0)).cast(MONEY),
        "payment_type": F.col("payment_type"),
        "payment_type_description": payment_description("payment_type"),
    }
    for m in MONEY_COLUMNS:
        c.setdefault(m, F.col(m).cast(MONEY))
    return trips.select(*[c[name].alias(name) for name in STAGED_COLUMNS])


def stage_yellow(raw: DataFrame) -> DataFrame:
    """Staged yellow trips: NULL vendors dropped, one row per vendor and pickup second,
    hashed trip key, money as decimal(38,9), payment description; trip_type 1, e-hail fee 0."""
    return _stage(raw, schemas.YELLOW_TRIPS, "tpep")


def stage_green(raw: DataFrame) -> DataFrame:
    """Staged green trips, as :func:`stage_yellow` with trip type and e-hail fee from the data."""
    return _stage(raw, schemas.GREEN_TRIPS, "lpep")


def zone_dimension(zones: DataFrame) -> DataFrame:
    """The zone lookup with 'Boro' replaced by 'Green' in the service zone (case-sensitive)."""
    z = bind_by_name(zones, schemas.TAXI_ZONES)
    return z.select("locationid", "borough", "zone",
                    F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green"))
                     .alias("service_zone"))


FACT_COLUMNS = (
    ["tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid", "pickup_borough",
     "pickup_zone", "dropoff_locationid", "dropoff_borough", "dropoff_zone"]
    + [c for c in STAGED_COLUMNS if c not in (
        "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid")])


def fact_trips(green_staged: DataFrame, yellow_staged: DataFrame, dim_zones: DataFrame) -> DataFrame:
    """Both services tagged 'Green'/'Yellow', kept when both zones are known.

    Zones of borough 'Unknown' do not count as known; NULL or unmatched ids drop
    the trip. The dimension is small and fixed in size, so Spark broadcasts it.
    """
    trips = union_tagged({"Green": green_staged, "Yellow": yellow_staged})
    known = dim_zones.where(~F.col("borough").eqNullSafe("Unknown"))
    pu = known.select(F.col("locationid").alias("__pu"), F.col("borough").alias("pickup_borough"),
                      F.col("zone").alias("pickup_zone"))
    do = known.select(F.col("locationid").alias("__do"), F.col("borough").alias("dropoff_borough"),
                      F.col("zone").alias("dropoff_zone"))
    joined = (trips.join(pu, trips["pickup_locationid"] == pu["__pu"])
                   .join(do, trips["dropoff_locationid"] == do["__do"]))
    return joined.select(*FACT_COLUMNS)


def _double_mean(c: str):
    return exact_mean(c)


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Per pickup zone name, month and service: nine money sums, trip count, two means."""
    sums = [F.sum(m).alias("revenue_monthly_fare" if m == "fare_amount" else f"revenue_monthly_{m}")
            for m in MONEY_COLUMNS]
    return (fact.groupBy(F.col("pickup_zone").alias("revenue_zone"),
                         truncate_wall_clock("month", "pickup_datetime").alias("revenue_month"),
                         "service_type")
                .agg(*sums, F.count("tripid").alias("total_monthly_trips"),
                     _double_mean("passenger_count").alias("avg_montly_passenger_count"),
                     _double_mean("trip_distance").alias("avg_montly_trip_distance")))


def service_union(green_raw: DataFrame, yellow_raw: DataFrame) -> DataFrame:
    """Raw green and yellow trips on their shared columns, in green's order, tagged
    'green'/'yellow'. Nothing is filtered or deduplicated."""
    green = bind_by_name(green_raw, schemas.GREEN_TRIPS).withColumnsRenamed(
        {"lpep_pickup_datetime": "pickup_datetime", "lpep_dropoff_datetime": "dropoff_datetime"})
    yellow = bind_by_name(yellow_raw, schemas.YELLOW_TRIPS).withColumnsRenamed(
        {"tpep_pickup_datetime": "pickup_datetime", "tpep_dropoff_datetime": "dropoff_datetime"})
    return union_common({"green": green, "yellow": yellow})


REPORT_MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                "improvement_surcharge", "total_amount", "congestion_surcharge"]


def monthly_revenue_by_zone_id(trips: DataFrame) -> DataFrame:
    """Per pickup zone id, month and service on raw trips: eight sums and two means."""
    sums = [F.sum(F.col(m).cast(MONEY)).alias(
        "revenue_monthly_fare" if m == "fare_amount" else f"revenue_monthly_{m}")
        for m in REPORT_MONEY]
    return (trips.groupBy(F.col("PULocationID").alias("revenue_zone"),
                          truncate_wall_clock("month", "pickup_datetime").alias("revenue_month"),
                          "service_type")
                 .agg(*sums,
                      _double_mean("passenger_count").alias("avg_montly_passenger_count"),
                      _double_mean("trip_distance").alias("avg_montly_trip_distance")))


def hourly_zone_revenue(trips: DataFrame, pickup: str, since) -> DataFrame:
    """(hour, zone, amount, number_records) for trips picked up at or after ``since``."""
    recent = trips.where(F.col(pickup) >= wall_clock(since))
    return (recent.groupBy(truncate_wall_clock("hour", pickup).alias("hour"),
                           F.col("PULocationID").alias("zone"))
                  .agg(F.sum(F.col("total_amount").cast(MONEY)).alias("amount"),
                       F.count(F.lit(1)).alias("number_records")))


def revenue_by_zone(green_hourly: DataFrame, yellow_hourly: DataFrame, zones: DataFrame) -> DataFrame:
    """Green and yellow hourly revenue side by side, labelled with the zone's attributes.

    Groups from either side are kept (the missing side is NULL); rows whose zone
    is not in the lookup are dropped.
    """
    g = green_hourly.select("hour", "zone", F.col("amount").alias("green_amount"),
                            F.col("number_records").alias("green_number_records"))
    y = yellow_hourly.select("hour", "zone", F.col("amount").alias("yellow_amount"),
                             F.col("number_records").alias("yellow_number_records"))
    both = g.join(y, ["hour", "zone"], "full_outer")
    labelled = join_dimension(both, zones, "zone", "locationid",
                              {"borough": "borough", "zone": "zone_name",
                               "service_zone": "service_zone"})
    return labelled.select("hour", F.col("zone").alias("zone_id"), "green_amount",
                           "green_number_records", "yellow_amount", "yellow_number_records",
                           "borough", "zone_name", "service_zone")


def model_test_report(green_staged: DataFrame, yellow_staged: DataFrame, zones: DataFrame,
                      mart: DataFrame) -> DataFrame:
    """The declared tests of the staging models and the mart, one row per test.

    Per staging model, the not-null, relationship and accepted-value tests are
    conditional counts of one aggregation (zone ids joined as flags), and the
    uniqueness test is one grouping on the trip key: two passes, not five.
    """
    parts = []
    for model, df in (("stg_green_trips", green_staged), ("stg_yellow_trips", yellow_staged)):
        flagged = quality.with_parent_flag(df, "pickup_locationid", zones, "locationid", "__pu_zone")
        flagged = quality.with_parent_flag(flagged, "dropoff_locationid", zones, "locationid",
                                           "__do_zone")
        dropoff_severity = "error" if model == "stg_green_trips" else "warn"
        parts.append(quality.row_checks_report(model, flagged, [
            quality.not_null_check("tripid"),
            quality.relationships_check("pickup_locationid", "__pu_zone"),
            quality.relationships_check("dropoff_locationid", "__do_zone", dropoff_severity),
            quality.accepted_values_check("payment_type", ACCEPTED_PAYMENT_TYPES),
        ]))
        parts.append(quality.unique_test(model, df, "tripid").summary())
    parts.append(quality.row_checks_report("monthly_zone_revenue", mart, [
        quality.not_null_check("revenue_monthly_total_amount", "error")]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def zone_orphans(staged_by_service: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """(service_type, role, locationid, trips) for non-NULL zone ids absent from the lookup.

    Each service is read once: both roles of a trip become two (role, id) rows,
    which are counted per id before they meet the lookup, so the anti join sees
    one row per distinct (role, id).
    """
    out = None
    for service, df in staged_by_service.items():
        roles = df.select(F.explode(F.array(*[
            F.struct(F.lit(role).alias("role"), F.col(f"{role}_locationid").alias("locationid"))
            for role in ("pickup", "dropoff")])).alias("r")).select("r.*")
        ids = (roles.where(F.col("locationid").isNotNull())
                    .groupBy("role", "locationid").agg(F.count(F.lit(1)).alias("trips")))
        orphans = quality.orphan_rows(ids, "locationid", zones, "locationid")
        part = orphans.select(F.lit(service).alias("service_type"), "role", "locationid", "trips")
        out = part if out is None else out.unionByName(part)
    return out


def payment_violations(staged_by_service: dict[str, DataFrame]) -> DataFrame:
    """(service_type, payment_type, trips) for codes outside the accepted list."""
    out = None
    for service, df in staged_by_service.items():
        part = quality.unaccepted_values(df, "payment_type", ACCEPTED_PAYMENT_TYPES, "trips").select(
            F.lit(service).alias("service_type"), "payment_type", "trips")
        out = part if out is None else out.unionByName(part)
    return out


def monthly_service_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per month, pickup borough and service, and their share of the month and borough.

    ``trips`` has service_type, pickup_datetime and PULocationID. A zone id that is
    NULL or unknown counts as borough 'Unknown'. Trips are counted per zone id
    first, so the zone lookup and the shares only see the counts.
    """
    counts = (trips.groupBy(F.trunc("pickup_datetime", "month").cast("timestamp_ntz").alias("month"), "PULocationID", "service_type")
              .agg(F.count(F.lit(1)).alias("trips")))
    named = (counts.join(zones.select("locationid", "borough"), F.col("PULocationID") == F.col("locationid"), "left")
             .groupBy("month", F.coalesce("borough", F.lit("Unknown")).alias("borough"), "service_type").agg(F.sum("trips").alias("trips")))
    return named.withColumn("share", 100 * F.col("trips") / F.sum("trips").over(Window.partitionBy("month", "borough")))


# ---------------------------------------------------------------- jobs

def monthly_service_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the trips of each month and pickup borough divide among the four services."""
    session.prepare(spark)
    starts = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime", "fhv": "pickup_datetime", "hvfhv": "pickup_datetime"}
    parts = [read_table(spark, data_dir, f"{service}_trips").select(F.lit(service).alias("service_type"), F.col(start).alias("pickup_datetime"), "PULocationID")
             for service, start in starts.items()]
    return monthly_service_share(reduce(DataFrame.unionByName, parts), read_table(spark, data_dir, "taxi_zones"))


def _inputs(spark: SparkSession, data_dir: str):
    session.prepare(spark)
    return (read_table(spark, data_dir, "green_trips"), read_table(spark, data_dir, "yellow_trips"),
            read_table(spark, data_dir, "taxi_zones"))


def staged_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow trips (a view: computed on read)."""
    session.prepare(spark)
    return stage_yellow(read_table(spark, data_dir, "yellow_trips"))


def staged_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged green trips (a view: computed on read)."""
    session.prepare(spark)
    return stage_green(read_table(spark, data_dir, "green_trips"))


# Type overrides of the zone lookup; every other column stays text.
ZONE_COLUMN_TYPES = {"locationid": "int"}


def zone_seed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup into the catalog as table ``taxi_zone_lookup``, typed per column."""
    session.prepare(spark)
    zones = apply_types(read_table(spark, data_dir, "taxi_zones"), ZONE_COLUMN_TYPES)
    return replace_table(zones, "taxi_zone_lookup", session.table_location(spark, "taxi_zone_lookup"))


def dim_zones_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild table ``dim_zones`` in full and return it."""
    session.prepare(spark)
    dim = zone_dimension(read_table(spark, data_dir, "taxi_zones"))
    return replace_table(dim, "dim_zones", session.table_location(spark, "dim_zones"))


def _fact(spark, data_dir):
    green, yellow, zones = _inputs(spark, data_dir)
    return fact_trips(stage_green(green), stage_yellow(yellow), zone_dimension(zones))


def fact_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild table ``fact_trips`` in full and return it."""
    fact = _fact(spark, data_dir)
    return replace_table(fact, "fact_trips", session.table_location(spark, "fact_trips"))


def monthly_zone_revenue_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild table ``dm_monthly_zone_revenue`` in full from the trip fact and return it."""
    mart = monthly_zone_revenue(_fact(spark, data_dir))
    return replace_table(mart, "dm_monthly_zone_revenue",
                         session.table_location(spark, "dm_monthly_zone_revenue"))


def trip_model_test_report(spark: SparkSession, data_dir: str,
                           fail_on_error: bool = False) -> DataFrame:
    """Build staging views, the zone, fact and mart tables, then run the declared tests.

    Returns one row per test and stores the report and the run's outcome
    ('failed' when an error-severity test failed). With ``fail_on_error`` the
    run also raises :class:`quality.DataTestFailure` in that case.
    """
    green, yellow, zones = _inputs(spark, data_dir)
    # Staged rows feed the fact table and ten tests: store them once so the
    # deduplicating shuffle runs once per service.
    green_stg = materialize(stage_green(green), session.checkpoint_location(spark, "stg_green_trips"))
    yellow_stg = materialize(stage_yellow(yellow),
                             session.checkpoint_location(spark, "stg_yellow_trips"))
    green_stg.createOrReplaceTempView("stg_green_trips")
    yellow_stg.createOrReplaceTempView("stg_yellow_trips")
    dim = replace_table(zone_dimension(zones), "dim_zones", session.table_location(spark, "dim_zones"))
    fact = replace_table(fact_trips(green_stg, yellow_stg, dim), "fact_trips",
                         session.table_location(spark, "fact_trips"))
    mart = replace_table(monthly_zone_revenue(fact), "dm_monthly_zone_revenue",
                         session.table_location(spark, "dm_monthly_zone_revenue"))
    report = replace_table(model_test_report(green_stg, yellow_stg, zones, mart),
                           "model_test_report", session.table_location(spark, "model_test_report"))
    # The run's outcome: failed when an error-severity test failed.
    replace_table(quality.run_outcome(report), "model_test_run",
                  session.table_location(spark, "model_test_run"))
    if fail_on_error:
        quality.assert_passed(report)
    return report


def fact_tripid_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip keys occurring more than once in the trip fact."""
    return quality.duplicate_values(_fact(spark, data_dir), "tripid")


def trip_zone_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips with a zone id missing from the lookup, per service, role and id."""
    green, yellow, zones = _inputs(spark, data_dir)
    return zone_orphans({"Green": stage_green(green), "Yellow": stage_yellow(yellow)}, zones)


def payment_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips with a payment code outside 1-6, per service and code."""
    green, yellow, _ = _inputs(spark, data_dir)
    return payment_violations({"Green": stage_green(green), "Yellow": stage_yellow(yellow)})


def service_union_common(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw green and yellow trips on their shared columns, tagged by service."""
    green, yellow, _ = _inputs(spark, data_dir)
    return service_union(green, yellow)


def trips_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips per service."""
    union = service_union_common(spark, data_dir)
    return union.groupBy("service_type").agg(F.count(F.lit(1)).alias("count"))


def monthly_revenue_by_zone_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly report on raw trips to its own folder (replacing it) and return it."""
    report = monthly_revenue_by_zone_id(service_union_common(spark, data_dir))
    path = session.table_location(spark, "report_monthly_revenue_by_zone_id")
    write_parquet(report, path, mode="overwrite")
    return spark.read.parquet(path)


REVENUE_SINCE = datetime(2020, 1, 1)


def hourly_revenue_by_zone_report(spark: SparkSession, data_dir: str,
                                  since: datetime = REVENUE_SINCE) -> DataFrame:
    """Green and yellow hourly reports, each written to its own folder, then joined.

    The joined report is built from the two stored reports (so neither is
    computed twice) and written to a third folder.
    """
    green, yellow, zones = _inputs(spark, data_dir)
    g_path = session.table_location(spark, "report_revenue_green_hourly")
    y_path = session.table_location(spark, "report_revenue_yellow_hourly")
    j_path = session.table_location(spark, "report_revenue_by_zone")
    write_parquet(hourly_zone_revenue(green, "lpep_pickup_datetime", since), g_path, mode="overwrite")
    write_parquet(hourly_zone_revenue(yellow, "tpep_pickup_datetime", since), y_path, mode="overwrite")
    joined = revenue_by_zone(spark.read.parquet(g_path), spark.read.parquet(y_path),
                             bind_by_name(zones, schemas.TAXI_ZONES))
    write_parquet(joined, j_path, mode="overwrite")
    return spark.read.parquet(j_path)


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the raw tables (registered as views under their own
# names) that state what the models return; the tests compare each model with them.

def _money_sql(c: str) -> str:
    return f"CAST({c} AS DECIMAL(38,9))"


def _staged_sql(table: str, schema, prefix: str) -> str:
    pickup, dropoff = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
    others = [f.name for f in schema.fields if f.name not in ("VendorID", pickup)]
    order = ", ".join(f"{c} ASC NULLS LAST" for c in others)
    green = "trip_type" in schema.fieldNames()
    payment = " ".join(f"WHEN {k} THEN '{v}'" for k, v in PAYMENT_DESCRIPTIONS.items())
    return f"""
SELECT md5(CAST(VendorID AS VARCHAR) || '-' || strftime({pickup}, '%Y-%m-%d %H:%M:%S')) AS tripid,
       VendorID AS vendorid, RatecodeID AS ratecodeid, PULocationID AS pickup_locationid,
       DOLocationID AS dropoff_locationid, {pickup} AS pickup_datetime,
       {dropoff} AS dropoff_datetime, store_and_fwd_flag, passenger_count,
       {_money_sql('trip_distance')} AS trip_distance,
       {'trip_type' if green else '1'} AS trip_type,
       {_money_sql('fare_amount')} AS fare_amount, {_money_sql('extra')} AS extra,
       {_money_sql('mta_tax')} AS mta_tax, {_money_sql('tip_amount')} AS tip_amount,
       {_money_sql('tolls_amount')} AS tolls_amount,
       {_money_sql('ehail_fee' if green else '0')} AS ehail_fee,
       {_money_sql('improvement_surcharge')} AS improvement_surcharge,
       {_money_sql('total_amount')} AS total_amount, payment_type,
       CASE payment_type {payment} END AS payment_type_description,
       {_money_sql('congestion_surcharge')} AS congestion_surcharge
FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, {pickup} ORDER BY {order}) AS rn
      FROM {table} WHERE VendorID IS NOT NULL) AS ranked
WHERE rn = 1"""


STAGED_YELLOW_TRIPS_SQL = _staged_sql("yellow_trips", schemas.YELLOW_TRIPS, "tpep")
STAGED_GREEN_TRIPS_SQL = _staged_sql("green_trips", schemas.GREEN_TRIPS, "lpep")

ZONE_SEED_SQL = "SELECT locationid, borough, zone, service_zone FROM taxi_zones"

DIM_ZONES_SQL = """
SELECT locationid, borough, zone, replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones"""

FACT_TRIPS_SQL = f"""
WITH trips AS (
  SELECT *, 'Green' AS service_type FROM ({STAGED_GREEN_TRIPS_SQL}) AS g
  UNION ALL
  SELECT *, 'Yellow' AS service_type FROM ({STAGED_YELLOW_TRIPS_SQL}) AS y),
known AS (SELECT * FROM ({DIM_ZONES_SQL}) AS d WHERE borough IS DISTINCT FROM 'Unknown')
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid, t.pickup_locationid,
       pu.borough AS pickup_borough, pu.zone AS pickup_zone, t.dropoff_locationid,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, t.pickup_datetime,
       t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count, t.trip_distance, t.trip_type,
       t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee,
       t.improvement_surcharge, t.total_amount, t.payment_type, t.payment_type_description,
       t.congestion_surcharge
FROM trips t
JOIN known pu ON t.pickup_locationid = pu.locationid
JOIN known dz ON t.dropoff_locationid = dz.locationid"""

MONTHLY_ZONE_REVENUE_SQL = f"""
SELECT pickup_zone AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month,
       service_type,
       sum(fare_amount) AS revenue_monthly_fare, sum(extra) AS revenue_monthly_extra,
       sum(mta_tax) AS revenue_monthly_mta_tax, sum(tip_amount) AS revenue_monthly_tip_amount,
       sum(tolls_amount) AS revenue_monthly_tolls_amount,
       sum(ehail_fee) AS revenue_monthly_ehail_fee,
       sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       sum(total_amount) AS revenue_monthly_total_amount,
       sum(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
       count(tripid) AS total_monthly_trips,
       CAST(sum(CAST(passenger_count AS DECIMAL(38,9))) AS DOUBLE) / count(passenger_count) AS avg_montly_passenger_count,
       CAST(sum(CAST(trip_distance AS DECIMAL(38,9))) AS DOUBLE) / count(trip_distance) AS avg_montly_trip_distance
FROM ({FACT_TRIPS_SQL}) AS fact
GROUP BY 1, 2, 3"""

FACT_TRIPID_DUPLICATES_SQL = f"""
SELECT tripid, count(*) AS occurrences FROM ({FACT_TRIPS_SQL}) AS fact
WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1"""

TRIP_ZONE_ORPHANS_SQL = f"""
WITH staged AS (
  SELECT 'Green' AS service_type, * FROM ({STAGED_GREEN_TRIPS_SQL}) AS g
  UNION ALL
  SELECT 'Yellow' AS service_type, * FROM ({STAGED_YELLOW_TRIPS_SQL}) AS y),
roles AS (
  SELECT service_type, 'pickup' AS role, pickup_locationid AS locationid FROM staged
  UNION ALL
  SELECT service_type, 'dropoff' AS role, dropoff_locationid AS locationid FROM staged)
SELECT service_type, role, locationid, count(*) AS trips FROM roles
WHERE locationid IS NOT NULL AND locationid NOT IN (SELECT locationid FROM taxi_zones)
GROUP BY 1, 2, 3"""

PAYMENT_TYPE_VIOLATIONS_SQL = f"""
WITH staged AS (
  SELECT 'Green' AS service_type, * FROM ({STAGED_GREEN_TRIPS_SQL}) AS g
  UNION ALL
  SELECT 'Yellow' AS service_type, * FROM ({STAGED_YELLOW_TRIPS_SQL}) AS y)
SELECT service_type, payment_type, count(*) AS trips FROM staged
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)
GROUP BY 1, 2"""


def _model_test_sql(model: str, staged: str) -> str:
    severity_dropoff = "error" if model == "stg_green_trips" else "warn"
    return f"""
SELECT '{model}' AS model, 'unique' AS test, 'tripid' AS column_name, 'warn' AS severity,
       (SELECT count(*) FROM (SELECT tripid FROM ({staged}) s WHERE tripid IS NOT NULL
        GROUP BY tripid HAVING count(*) > 1) d) AS failures
UNION ALL
SELECT '{model}', 'not_null', 'tripid', 'warn',
       (SELECT count(*) FROM ({staged}) s WHERE tripid IS NULL)
UNION ALL
SELECT '{model}', 'relationships', 'pickup_locationid', 'warn',
       (SELECT count(*) FROM ({staged}) s WHERE pickup_locationid IS NOT NULL
        AND pickup_locationid NOT IN (SELECT locationid FROM taxi_zones))
UNION ALL
SELECT '{model}', 'relationships', 'dropoff_locationid', '{severity_dropoff}',
       (SELECT count(*) FROM ({staged}) s WHERE dropoff_locationid IS NOT NULL
        AND dropoff_locationid NOT IN (SELECT locationid FROM taxi_zones))
UNION ALL
SELECT '{model}', 'accepted_values', 'payment_type', 'warn',
       (SELECT count(DISTINCT payment_type) FROM ({staged}) s WHERE payment_type IS NOT NULL
        AND payment_type NOT IN (1, 2, 3, 4, 5, 6))"""


TRIP_MODEL_TESTS_SQL = f"""
SELECT model, test, column_name, severity, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM ({_model_test_sql('stg_green_trips', STAGED_GREEN_TRIPS_SQL)}
      UNION ALL {_model_test_sql('stg_yellow_trips', STAGED_YELLOW_TRIPS_SQL)}
      UNION ALL
      SELECT 'monthly_zone_revenue', 'not_null', 'revenue_monthly_total_amount', 'error',
             (SELECT count(*) FROM ({MONTHLY_ZONE_REVENUE_SQL}) m
              WHERE revenue_monthly_total_amount IS NULL)) AS t"""

SERVICE_UNION_COMMON_SQL = """
SELECT VendorID, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       payment_type, congestion_surcharge, 'green' AS service_type
FROM green_trips
UNION ALL
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag, RatecodeID,
       PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type,
       congestion_surcharge, 'yellow'
FROM yellow_trips"""

TRIPS_PER_SERVICE_SQL = f"""
SELECT service_type, count(*) AS count FROM ({SERVICE_UNION_COMMON_SQL}) u GROUP BY 1"""

MONTHLY_REVENUE_BY_ZONE_ID_SQL = f"""
SELECT PULocationID AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month,
       service_type,
       sum({_money_sql('fare_amount')}) AS revenue_monthly_fare,
       sum({_money_sql('extra')}) AS revenue_monthly_extra,
       sum({_money_sql('mta_tax')}) AS revenue_monthly_mta_tax,
       sum({_money_sql('tip_amount')}) AS revenue_monthly_tip_amount,
       sum({_money_sql('tolls_amount')}) AS revenue_monthly_tolls_amount,
       sum({_money_sql('improvement_surcharge')}) AS revenue_monthly_improvement_surcharge,
       sum({_money_sql('total_amount')}) AS revenue_monthly_total_amount,
       sum({_money_sql('congestion_surcharge')}) AS revenue_monthly_congestion_surcharge,
       CAST(sum(CAST(passenger_count AS DECIMAL(38,9))) AS DOUBLE) / count(passenger_count) AS avg_montly_passenger_count,
       CAST(sum(CAST(trip_distance AS DECIMAL(38,9))) AS DOUBLE) / count(trip_distance) AS avg_montly_trip_distance
FROM ({SERVICE_UNION_COMMON_SQL}) u
GROUP BY 1, 2, 3"""

HOURLY_REVENUE_BY_ZONE_SQL = f"""
WITH g AS (
  SELECT date_trunc('hour', lpep_pickup_datetime) AS hour, PULocationID AS zone,
         sum({_money_sql('total_amount')}) AS amount, count(*) AS number_records
  FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2),
y AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, PULocationID AS zone,
         sum({_money_sql('total_amount')}) AS amount, count(*) AS number_records
  FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2),
j AS (
  SELECT coalesce(g.hour, y.hour) AS hour, coalesce(g.zone, y.zone) AS zone,
         g.amount AS green_amount, g.number_records AS green_number_records,
         y.amount AS yellow_amount, y.number_records AS yellow_number_records
  FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone)
SELECT j.hour, z.locationid AS zone_id, j.green_amount, j.green_number_records, j.yellow_amount,
       j.yellow_number_records, z.borough, z.zone AS zone_name, z.service_zone
FROM j JOIN taxi_zones z ON j.zone = z.locationid"""

MONTHLY_SERVICE_SHARE_SQL = """
WITH trips AS (
  SELECT 'yellow' AS service_type, tpep_pickup_datetime AS pickup, PULocationID AS pickup_zone FROM yellow_trips UNION ALL
  SELECT 'green', lpep_pickup_datetime, PULocationID FROM green_trips UNION ALL
  SELECT 'fhv', pickup_datetime, PULocationID FROM fhv_trips UNION ALL
  SELECT 'hvfhv', pickup_datetime, PULocationID FROM hvfhv_trips),
counts AS (
  SELECT CAST(date_trunc('month', pickup) AS TIMESTAMP) AS month, coalesce(borough, 'Unknown') AS borough, service_type, count(*) AS trips
  FROM trips LEFT JOIN taxi_zones ON pickup_zone = locationid GROUP BY ALL)
SELECT *, 100 * trips / sum(trips) OVER (PARTITION BY month, borough) AS share FROM counts"""
