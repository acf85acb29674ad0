"""The hourly refresh of the event tables and of all figures that are shown of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore import schemas, session
from lakeshore.functions.columns import add_interval
from lakeshore.plans import events
from lakeshore.sources import layout
from lakeshore.sources.loads import accepted_rows, file_load_report
from lakeshore.sources.writers import materialize, register_table

METRICS = ["total_events", "events_per_hour", "events_per_minute", "type_share", "commits_per_push", "top_words"]


def add_event_files(raw: DataFrame, path: str, max_bad_records: int = events.MAX_BAD_RECORDS) -> None:
    """Add hourly files to the flat event table at ``path``; one with too many unreadable lines adds nothing.

    Each file is a partition of its own. A file that is loaded again, after a
    failure or with more lines, takes the place of its earlier rows.
    """
    accepted = accepted_rows(raw, file_load_report(raw, max_bad_records=max_bad_records))
    (events.flat_events(accepted, keep=("source_file",)).withColumn("source_hour", events.source_hour()).drop("source_file")
     .repartition("source_hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_hour").parquet(path))


def dashboard_figures(clean: DataFrame, flat: DataFrame, words: DataFrame, work: str) -> DataFrame:
    """All figures as rows (metric, time, label, value).

    One scan of the clean events counts them by minute and type. The counts are
    stored at ``work``; the total, the hours, the minutes and the types are sums of
    them, so they always agree.
    """
    counts = materialize(clean.groupBy(F.date_trunc("minute", "created_at_timestamp").alias("minute"), "type").agg(F.count(F.lit(1)).alias("n")), work)
    n, no_time, no_label = F.sum("n"), F.lit(None).cast("timestamp"), F.lit(None).cast("string")

    def figure(metric: str, rows: DataFrame, value: Column, time: Column = no_time, label: Column = no_label) -> DataFrame:
        return rows.select(F.lit(metric).alias("metric"), time.alias("time"), label.alias("label"), value.cast("double").alias("value"))

    types = counts.groupBy("type").agg(n.alias("n"))
    return reduce(DataFrame.unionByName, [
        figure("total_events", types.agg(F.coalesce(n, F.lit(0)).alias("n")), F.col("n")),
        figure("events_per_hour", counts.groupBy(F.date_trunc("hour", "minute").alias("hour"), "type").agg(n.alias("n")), F.col("n"), F.col("hour"), F.col("type")),
        figure("events_per_minute", counts.groupBy("minute").agg(n.alias("n")), F.col("n"), add_interval(F.col("minute"), 1, "minute")),
        figure("type_share", types.withColumn("total", n.over(Window.partitionBy())), F.lit(100.0) * F.col("n") / F.col("total"), label=F.col("type")),
        figure("commits_per_push", events.commit_count_distribution(flat), F.col("pushes"), label=F.col("commits_count").cast("string")),
        figure("top_words", events.top_words(words), F.col("count"), label=F.col("word")),
    ])


def publish(figures: DataFrame, name: str = "event_dashboard") -> DataFrame:
    """Store the figures as the new version of table ``name``, with a view ``<name>_<metric>`` of each.

    The views read the table, and the table is pointed at its new files at once, so
    no reader sees figures of two refreshes together.
    """
    spark = figures.sparkSession
    path = session.table_location(spark, name)
    figures.write.parquet(path)
    stored = register_table(spark, name, path, schema=figures.schema)
    for metric in METRICS:
        spark.sql(f"CREATE VIEW IF NOT EXISTS `{name}_{metric}` AS SELECT time, label, value FROM `{name}` WHERE metric = '{metric}'")
    return stored


def refresh(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Add the files of ``raw`` to the flat event table at ``path``, rebuild the tables that depend on it, publish all figures."""
    add_event_files(raw, path)
    flat = spark.read.schema(events.HOURLY_TABLE_SCHEMA).parquet(path).select(*schemas.FLAT_EVENT_COLUMNS)
    clean = layout.store_layout(layout.with_time_partition(events.clean_events(flat), "created_at_timestamp", "created_date", "day"),
                                "github_data_clean", session.table_location(spark, "github_data_clean"), partition_by=["created_date"])
    words = layout.store_layout(events.commit_words(flat), "words_data", session.table_location(spark, "words_data"),
                                cluster_by=["github_event_foreign_key", "word"])
    return publish(dashboard_figures(clean, flat, words, session.checkpoint_location(spark, "event-counts")))


def event_dashboard_refresh(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Refresh the dashboard with every file of the archive.

    The flat event table at ``path`` is a new one if not given; the loaded event
    rows are its partition ``loaded``.
    """
    path = path or session.run_location(spark, "event_dashboard")
    (events.event_rows(spark, data_dir).withColumn("source_hour", F.lit("loaded")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("source_hour").parquet(path))
    return refresh(spark, events.archive_rows(spark, data_dir), path)


# ---------------------------------------------------------------- DuckDB statement

_ALL_EVENTS_SQL = f"SELECT * FROM event_rows UNION ALL BY NAME SELECT * FROM ({events.EVENT_HOURLY_INGEST_SQL}) a"


def _over_all_events(sql: str) -> str:
    return sql.replace("event_rows", "all_events")


EVENT_DASHBOARD_SQL = f"""
WITH all_events AS MATERIALIZED ({_ALL_EVENTS_SQL})
SELECT 'total_events' AS metric, CAST(NULL AS TIMESTAMP) AS time, CAST(NULL AS VARCHAR) AS label, CAST(count(*) AS DOUBLE) AS value FROM all_events
UNION ALL SELECT 'events_per_hour', hour, type, count FROM ({_over_all_events(events.EVENTS_PER_HOUR_BY_TYPE_SQL)}) a
UNION ALL SELECT 'events_per_minute', time_by_minute, NULL, event_count_per_minute FROM ({_over_all_events(events.EVENTS_PER_MINUTE_SQL)}) b
UNION ALL SELECT 'type_share', NULL, type, share FROM ({_over_all_events(events.EVENT_TYPE_SHARE_SQL)}) c
UNION ALL SELECT 'commits_per_push', NULL, CAST(commits_count AS VARCHAR), pushes FROM ({_over_all_events(events.COMMIT_COUNT_DISTRIBUTION_SQL)}) d
UNION ALL SELECT 'top_words', NULL, word, count FROM ({_over_all_events(events.TOP_COMMIT_WORDS_SQL)}) e"""
