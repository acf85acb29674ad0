"""The clean event table with one row per event id, kept up as hourly files are delivered."""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from lakeshore import schemas, session
from lakeshore.operators.relational import first_per_key
from lakeshore.plans import events
from lakeshore.sources.writers import materialize

# ``delivered`` is the hour of the file that a row came with; ``created_date`` names the row's partition.
MERGED_SCHEMA = StructType([*schemas.CLEAN_EVENT.fields, StructField("delivered", TimestampNTZType()), StructField("created_date", StringType())])
# Rows that were loaded before any file was merged.
LOADED = datetime(1, 1, 1)
NO_DATE = "none"


def merged_events(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``; empty if nothing has been merged yet."""
    try:
        return spark.read.schema(MERGED_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MERGED_SCHEMA)


def merge_events(clean: DataFrame, path: str) -> list[str]:
    """Merge clean rows with their ``delivered`` hour into the table at ``path``; returns the days it wrote.

    The row of the earliest file stays, whatever the order of the merges; of several
    rows of one file, the first in the order of its columns. Rows without an id are left
    out. Days are sorted by id, so Parquet's statistics are the index by which known ids are
    found: only row groups whose range of ids overlaps that of the new rows are read. Only days with a
    new or replaced row are written again, and merging the same files again writes nothing.
    """
    spark = clean.sparkSession
    stage = lambda df: materialize(df, session.checkpoint_location(spark, "merge_events"))
    day = F.coalesce(F.date_format("created_at_timestamp", "yyyy-MM-dd"), F.lit(NO_DATE))
    delivered = clean.where(F.col("id").isNotNull()).select(*schemas.CLEAN_EVENT_COLUMNS, "delivered", day.alias("created_date"))
    new = stage(first_per_key(delivered, ["id"], ["delivered", *schemas.CLEAN_EVENT_COLUMNS]))
    stored = merged_events(spark, path)
    low, high = new.agg(F.min("id"), F.max("id")).first()
    known = (stored.where(F.col("id").between(low, high))
             .select("id", F.col("delivered").alias("known_delivered"), F.col("created_date").alias("known_date")))
    changes = stage(new.join(known, "id", "left").where(F.col("known_date").isNull() | (F.col("delivered") < F.col("known_delivered"))))
    # One row per day.
    days = {r[0] for r in changes.select(F.explode(F.array("created_date", "known_date")).alias("day")).distinct().collect()} - {None}
    if not days:
        return []
    kept = stored.where(F.col("created_date").isin(days)).join(changes.select("id"), "id", "left_anti")
    merged = stage(kept.unionByName(changes.select(*new.columns)))
    (merged.repartitionByRange("created_date", "id").sortWithinPartitions("created_date", "id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("created_date").parquet(path))
    for emptied in days - {r[0] for r in merged.select("created_date").distinct().collect()}:
        merged.limit(0).drop("created_date").write.mode("overwrite").parquet(f"{path}/created_date={emptied}")
    return sorted(days)


def merge_files(raw: DataFrame, path: str) -> list[str]:
    """Merge archive lines into the table ``<path>/events``; returns the days it wrote.

    Readable lines without an id go to ``<path>/quarantine``, by file; a file that is merged again replaces its own.
    """
    flat = events.flat_events(raw, keep=("source_file",)).withColumn("source_hour", events.source_hour())
    (flat.where(F.col("id").isNull()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_hour").parquet(f"{path}/quarantine"))
    delivered = flat.withColumn("delivered", events.hour_start(F.col("source_hour")))
    return merge_events(events.clean_events(delivered, keep=("delivered",)), f"{path}/events")


def event_deliveries_merge(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge the loaded events, then the archive's files, into the clean table below ``path``, and return it.

    Without ``path`` the table is a new one.
    """
    path = path or session.run_location(spark, "event_deliveries_merge")
    merge_events(events.clean_event_rows(spark, data_dir).withColumn("delivered", F.lit(LOADED).cast("timestamp_ntz")), f"{path}/events")
    merge_files(events.archive_rows(spark, data_dir), path)
    return merged_events(spark, f"{path}/events").select(*schemas.CLEAN_EVENT_COLUMNS)


# ---------------------------------------------------------------- DuckDB statement

EVENT_DELIVERIES_MERGE_SQL = events.CLEAN_EVENTS_SQL.replace("FROM event_rows", rf"""FROM (
  SELECT * EXCLUDE (delivered) FROM (
    SELECT *, NULL AS delivered FROM event_rows
    UNION ALL
    SELECT id, created_at, type, actor.id, actor.login, public, repo.id, repo.name, CAST(to_json(payload.commits) AS VARCHAR),
           strptime(regexp_replace(source_file, '\.json\.gz$', ''), '%Y-%m-%d-%H')
    FROM event_archive)
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered NULLS FIRST) = 1) AS merged""")
