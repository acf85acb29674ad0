"""Incremental event jobs on Structured Streaming.

New hourly archive files are picked up from a folder as they land. Every job
reuses the batch transforms of :mod:`lakeshore.plans.events`, so once the
input is drained each result equals its batch twin. Progress lives in the
checkpoint folder: a restarted job resumes after the last committed file,
neither skipping nor repeating one.

Aggregates run without a watermark, because late events must still be
counted in their own hour or minute; their state therefore grows with the
number of distinct groups (hours, minutes, words). Results are written with
``foreachBatch`` as a new version per micro-batch, which a retried batch
replaces. The clean-table ingest writes each micro-batch into
its own folder (replaced on retry) together with its count of skipped lines;
the word table uses the Parquet file sink, whose commit log makes appends
exactly-once. An optional watermark mode bounds the state of window counts.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DateType, LongType, StringType, StructField, StructType,
                               TimestampType)

from lakeshore import schemas, session
from lakeshore.plans import events
from lakeshore.sources.loads import unreadable

ARCHIVE_SCHEMA = StructType(schemas.RAW_EVENT.fields + [StructField("source_file", StringType())])


def archive_stream(spark: SparkSession, source_dir: str,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Raw archive lines from gzip JSON files landing below ``source_dir``.

    Files may sit in ``source_file=<name>`` folders (the name becomes the
    ``source_file`` column) or directly in the folder (the file name is used).
    Unreadable lines become rows of NULLs.
    """
    reader = spark.readStream.schema(ARCHIVE_SCHEMA).option("mode", "PERMISSIVE")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    raw = reader.json(source_dir)
    return raw.withColumn("source_file",
                          F.coalesce(F.col("source_file"), F.col("_metadata.file_name")))


def counted(raw: DataFrame, name: str = "archive_lines") -> DataFrame:
    """Attach per-batch counts of readable and unreadable lines to the query progress."""
    bad = unreadable(raw)
    return raw.observe(name, F.count(F.when(bad, F.lit(1))).alias("unreadable"),
                       F.count(F.when(~bad, F.lit(1))).alias("readable"))


def clean_stream(raw: DataFrame) -> DataFrame:
    """Readable lines flattened and cleaned (unreadable ones skipped)."""
    return events.clean_events(events.flat_events(raw))


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)


INGESTED_SCHEMA = StructType(schemas.CLEAN_EVENT.fields + [
    StructField("created_date", DateType()), StructField("batch_id", LongType())])
REJECTS_SCHEMA = StructType([StructField("source_file", StringType()),
                             StructField("unreadable", LongType()),
                             StructField("batch_id", LongType())])


def _ingest_batch(table_path: str, rejects_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch owns its folders, below those of the days, and replaces
        # them when retried, so a batch that runs again never duplicates rows.
        batch = batch.persist()
        try:
            (batch.where(unreadable(batch)).groupBy("source_file")
                  .agg(F.count(F.lit(1)).alias("unreadable"))
                  .write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}"))
            (clean_stream(batch).withColumn("created_date", F.to_date("created_at_timestamp"))
                  .withColumn("batch_id", F.lit(batch_id))
                  .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                  .partitionBy("created_date", "batch_id").parquet(table_path))
        finally:
            batch.unpersist()
    return write


def ingest(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
           files_per_trigger: int | None = None, available_now: bool = True,
           interval: str = "1 minute", rejects_path: str | None = None) -> StreamingQuery:
    """Append the clean rows of newly arrived files to a table partitioned by UTC day.

    Unreadable lines are skipped; per micro-batch and file their number is
    stored in ``rejects_path`` (default: ``<table_path>_rejects``) and also
    reported in the query progress (observed metric ``archive_lines``). With
    ``available_now`` the run drains the files present and stops; else it keeps
    running on ``interval``. Read the results with :func:`read_ingested` and
    :func:`read_rejects`.
    """
    raw = counted(archive_stream(spark, source_dir, files_per_trigger))
    writer = (raw.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_ingest_batch(table_path, rejects_path or f"{table_path}_rejects")))
    query = _trigger(writer, available_now, interval).start()
    return _run(query) if available_now else query


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean rows appended by :func:`ingest` (day partitions prune on ``created_date``)."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(table_path)


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """Unreadable lines skipped by :func:`ingest`, per micro-batch and source file."""
    return spark.read.schema(REJECTS_SCHEMA).parquet(rejects_path)


def commit_word_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                       files_per_trigger: int | None = None, available_now: bool = True,
                       interval: str = "1 minute") -> StreamingQuery:
    """Append word rows of newly arrived push events to the word table."""
    raw = archive_stream(spark, source_dir, files_per_trigger)
    words = events.commit_words(events.flat_events(raw))
    writer = (words.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    query = _trigger(writer, available_now, interval).start(table_path)
    return _run(query) if available_now else query


def _publish_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/versions/{batch_id}")
        # One small file, which appears at once when the version is complete.
        published = batch.sparkSession.range(batch_id, batch_id + 1, numPartitions=1)
        published.write.mode("append").parquet(f"{path}/published")
    return write


def current_result(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a result kept by :func:`running_result`."""
    newest = spark.read.schema("id long").parquet(f"{path}/published").agg(F.max("id")).first()[0]
    return spark.read.parquet(f"{path}/versions/{newest}")


@contextmanager
def _state_partitions(spark: SparkSession, n: int | None):
    """Start a stateful query with ``n`` state partitions (kept by its checkpoint after that)."""
    if n is None:
        yield
        return
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def running_result(result: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                   interval: str = "1 minute", state_partitions: int | None = None) -> StreamingQuery:
    """Keep the full current result of a streaming aggregate stored at ``path``.

    Every micro-batch writes a new version, so readers never find it half written, and what
    they read earlier stays. Read it with :func:`current_result`. Older versions are left for a
    retention policy to remove.

    ``state_partitions`` fixes the number of state-store partitions when the
    query first starts (a restarted query keeps the number in its checkpoint);
    every micro-batch runs one task per state partition.
    """
    writer = (result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_publish_each_batch(path)))
    with _state_partitions(result.sparkSession, state_partitions):
        query = _trigger(writer, available_now, interval).start()
    return _run(query) if available_now else query


def event_count(clean: DataFrame) -> DataFrame:
    """Running total of ingested rows."""
    return clean.groupBy().agg(F.count(F.lit(1)).alias("count"))


def events_per_hour(clean: DataFrame) -> DataFrame:
    """Hourly counts by type (hour labelled by its start); late rows count in their hour."""
    return events.events_per_hour_by_type(clean)


def events_per_minute(clean: DataFrame) -> DataFrame:
    """Per-minute counts labelled by the minute's end; late rows count in their minute."""
    return events.events_per_minute(clean)


def windowed_counts(clean: DataFrame, duration: str, watermark: str, by_type: bool,
                    label: str = "start") -> DataFrame:
    """Tumbling-window counts with bounded state: rows later than ``watermark`` behind
    the newest event are dropped, and a window is emitted once, when it closes.

    ``label`` picks the window's start or end as its timestamp. Use this mode when
    state must stay bounded; without a watermark nothing is ever dropped.
    """
    keys = [F.window("created_at_timestamp", duration).alias("w")]
    if by_type:
        keys.append(F.col("type"))
    counts = (clean.where(F.col("created_at_timestamp").isNotNull())
                   .withWatermark("created_at_timestamp", watermark)
                   .groupBy(*keys).agg(F.count(F.lit(1)).alias("count")))
    return counts.select(*(["type"] if by_type else []),
                         F.col(f"w.{label}").alias("window_" + label), "count")


def closed_windows(result: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                   interval: str = "1 minute", state_partitions: int | None = None) -> StreamingQuery:
    """Append each closed window once to a Parquet table (exactly once via the sink's log)."""
    writer = (result.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    with _state_partitions(result.sparkSession, state_partitions):
        query = _trigger(writer, available_now, interval).start(path)
    return _run(query) if available_now else query


def top_words(raw: DataFrame, k: int = 50) -> DataFrame:
    """Running word counts of push events, output as the current top ``k``."""
    words = events.commit_words(events.flat_events(raw))
    return events.top_words(words, k)


# ---------------------------------------------------------------- jobs over a landing folder

def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    # The same folder for every call, so that a job goes on where its last run stopped.
    root = f"{session.storage_root(spark)}/lakeshore/streams/{name}"
    return f"{root}/data", f"{root}/_checkpoint"


def ingest_job(spark: SparkSession, source_dir: str, name: str = "github_data_clean_stream",
               files_per_trigger: int | None = None) -> DataFrame:
    """Drain ``source_dir`` into the clean table ``name`` and return the table."""
    session.prepare(spark)
    data, checkpoint = _paths(spark, name)
    ingest(spark, source_dir, data, checkpoint, files_per_trigger)
    return read_ingested(spark, data).select(*schemas.CLEAN_EVENT_COLUMNS)


def ingest_rejects_job(spark: SparkSession, source_dir: str,
                       name: str = "github_data_clean_stream",
                       files_per_trigger: int | None = None) -> DataFrame:
    """Drain ``source_dir`` into the clean table ``name``; return the unreadable lines
    skipped per source file."""
    session.prepare(spark)
    data, checkpoint = _paths(spark, name)
    ingest(spark, source_dir, data, checkpoint, files_per_trigger)
    return (read_rejects(spark, f"{data}_rejects").groupBy("source_file")
            .agg(F.sum("unreadable").alias("unreadable")))


def closed_windows_job(spark: SparkSession, source_dir: str, watermark: str, name: str = "closed_windows_stream",
                       duration: str = "1 hour",
                       files_per_trigger: int | None = None) -> DataFrame:
    """Drain ``source_dir`` into per-type window counts appended as windows close.

    Windows close once the newest event time seen is ``watermark`` past their
    end; rows arriving later than that are dropped, which keeps state bounded. So
    choose a ``watermark`` longer than the longest known delay.
    """
    session.prepare(spark)
    data, checkpoint = _paths(spark, name)
    raw = archive_stream(spark, source_dir, files_per_trigger)
    counts = windowed_counts(clean_stream(raw), duration, watermark, by_type=True)
    closed_windows(counts, data, checkpoint, state_partitions=spark.sparkContext.defaultParallelism)
    return spark.read.schema(CLOSED_WINDOWS_SCHEMA).parquet(data)


CLOSED_WINDOWS_SCHEMA = StructType([StructField("type", StringType()),
                                    StructField("window_start", TimestampType()),
                                    StructField("count", LongType())])


def word_table_job(spark: SparkSession, source_dir: str, name: str = "words_data_stream",
                   files_per_trigger: int | None = None) -> DataFrame:
    """Drain ``source_dir`` into the word table ``name`` and return it."""
    session.prepare(spark)
    data, checkpoint = _paths(spark, name)
    commit_word_stream(spark, source_dir, data, checkpoint, files_per_trigger)
    return spark.read.parquet(data)


def _aggregate_job(spark, source_dir, name, build, files_per_trigger, from_raw=False):
    session.prepare(spark)
    data, checkpoint = _paths(spark, name)
    raw = archive_stream(spark, source_dir, files_per_trigger)
    # one state partition per core of the cluster
    running_result(build(raw if from_raw else clean_stream(raw)), data, checkpoint,
                   state_partitions=spark.sparkContext.defaultParallelism)
    return current_result(spark, data)


def event_count_job(spark: SparkSession, source_dir: str, name: str = "event_count_stream",
                    files_per_trigger: int | None = None) -> DataFrame:
    """Drain ``source_dir`` into the running event count and return it."""
    return _aggregate_job(spark, source_dir, name, event_count, files_per_trigger)


def events_per_hour_job(spark: SparkSession, source_dir: str, name: str = "events_per_hour_stream",
                        files_per_trigger: int | None = None) -> DataFrame:
    """Drain ``source_dir`` into the hourly counts by type and return them."""
    return _aggregate_job(spark, source_dir, name, events_per_hour, files_per_trigger)


def events_per_minute_job(spark: SparkSession, source_dir: str,
                          name: str = "events_per_minute_stream",
                          files_per_trigger: int | None = None) -> DataFrame:
    """Drain ``source_dir`` into the per-minute counts and return them."""
    return _aggregate_job(spark, source_dir, name, events_per_minute, files_per_trigger)


def top_words_job(spark: SparkSession, source_dir: str, name: str = "top_words_stream",
                  files_per_trigger: int | None = None) -> DataFrame:
    """Drain ``source_dir`` into the current top words and return them."""
    return _aggregate_job(spark, source_dir, name, top_words, files_per_trigger, from_raw=True)
