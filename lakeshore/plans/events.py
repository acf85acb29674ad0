"""Software-activity events: flattening, the clean table, metrics and commit words.

Raw archive lines (nested JSON) are flattened to the nine-column flat event
table, which is cleaned into typed rows. Metrics are plain aggregations of
the clean rows; commit words are exploded from the commit JSON and cleaned with
native string functions, so no Python runs per row.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeshore import schemas, session
from lakeshore.functions import text
from lakeshore.functions.columns import add_interval, parse_utc_timestamp, wall_clock
from lakeshore.functions.flatten import JSON_OPTIONS, flatten
from lakeshore.operators import quality
from lakeshore.operators.relational import count_by, top_k
from lakeshore.sources import layout
from lakeshore.sources.loads import accepted_rows, backfill, file_load_report, unreadable
from lakeshore.sources.readers import bind_by_name, read_table
from lakeshore.sources.writers import append_table, register_table, stored_schema

PUSH = "PushEvent"


# ---------------------------------------------------------------- transforms

def flatten_all(raw: DataFrame) -> DataFrame:
    """Every nested field as a parent_child column; arrays as JSON text."""
    return flatten(raw)


def flat_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readable archive lines as the nine-column flat event table (plus ``keep``).

    A line with NULL id, type and created_at is unreadable and skipped. The
    commit array becomes JSON text with every field written ('[]' when empty,
    NULL when absent).
    """
    readable = raw.where(~unreadable(raw))
    return readable.select(
        "id", "created_at", "type",
        F.col("actor.id").alias("actor_id"), F.col("actor.login").alias("actor_login"),
        "public",
        F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("repo_name"),
        F.to_json(F.col("payload.commits"), JSON_OPTIONS).alias("payload_commits"),
        *keep)


def clean_events(flat: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed clean rows (plus ``keep``): UTC instant of created_at, ids as decimal text. Nothing filtered."""
    return flat.select(
        "id", parse_utc_timestamp("created_at").alias("created_at_timestamp"), "type",
        F.col("actor_id").cast("string").alias("actor_id_string"), "actor_login", "public",
        F.col("repo_id").cast("string").alias("repo_id_string"), "repo_name", "payload_commits", *keep)


def events_per_hour_by_type(clean: DataFrame) -> DataFrame:
    """(type, hour, count); an hour is labelled by its start."""
    return count_by(clean, ["type", F.date_trunc("hour", "created_at_timestamp").alias("hour")])


def minute_end(ts: str = "created_at_timestamp"):
    """The end of the minute containing ``ts`` (10:00:00 and 10:00:59 give 10:01)."""
    return add_interval(F.date_trunc("minute", ts), 1, "minute")


def events_per_minute(clean: DataFrame) -> DataFrame:
    """(time_by_minute, event_count_per_minute); a minute is labelled by its end."""
    return count_by(clean, [minute_end().alias("time_by_minute")], "event_count_per_minute")


def event_type_share(clean: DataFrame) -> DataFrame:
    """(type, events, share): count per type and its percentage of all rows.

    The total is a window over the per-type counts, which hold one row per type.
    """
    counts = count_by(clean, ["type"], "events")
    total = F.sum("events").over(Window.partitionBy())
    return counts.select("type", "events",
                         (F.lit(100.0) * F.col("events") / total).alias("share"))


def id_checks(clean: DataFrame) -> DataFrame:
    """Unique and not-null checks on the event id: (check, id, occurrences)."""
    dupes = quality.duplicate_values(clean, "id").select(
        F.lit("unique").alias("check"), "id", "occurrences")
    nulls = (quality.null_rows(clean, "id").agg(F.count(F.lit(1)).alias("occurrences"))
             .where(F.col("occurrences") > 0)
             .select(F.lit("not_null").alias("check"), F.lit(None).cast("string").alias("id"),
                     "occurrences"))
    return dupes.unionByName(nulls)


def latest_order():
    """Newest first (NULL timestamps last), then id."""
    return [F.col("created_at_timestamp").desc_nulls_last(), F.col("id").asc_nulls_last()]


def latest(clean: DataFrame, n: int = 1_000_000) -> DataFrame:
    """The newest ``n`` rows in order: created_at_timestamp descending (NULL last), then id.

    Counts per hour tell which hour holds the n-th row, counts per second and per
    microsecond where in it. Newer rows are kept as they are, and only the rows of
    that one instant are ranked, so no task gathers the newest rows of all others.
    """
    micros = F.unix_micros(F.col("created_at_timestamp"))
    newer, inside, missing = F.lit(False), F.col("created_at_timestamp").isNotNull(), n
    for unit in (3_600_000_000, 1_000_000, 1):
        step = F.floor(micros / F.lit(unit)) if unit > 1 else micros
        counts = clean.where(inside).groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("held"))
        upto = F.sum("held").over(Window.orderBy(F.col("step").desc()).rowsBetween(Window.unboundedPreceding, 0))
        cut = counts.withColumn("upto", upto).where(F.col("upto") >= missing).orderBy("upto").first()
        if cut is None:
            # Fewer rows have a timestamp: all of them, and the first of those without one.
            missing -= clean.where(inside).count()
            newer, inside = inside, F.col("created_at_timestamp").isNull()
            break
        newer, inside = newer | (inside & (step > cut.step)), inside & (step == cut.step)
        missing -= cut.upto - cut.held
    return clean.where(newer).unionByName(top_k(clean.where(inside), missing, latest_order())).orderBy(*latest_order())


def pushes(flat: DataFrame) -> DataFrame:
    """Rows of type exactly 'PushEvent'."""
    return flat.where(F.col("type") == PUSH)


def commit_count_distribution(flat: DataFrame) -> DataFrame:
    """(commits_count, pushes): push events per number of commits."""
    return count_by(pushes(flat), [text.commits_count("payload_commits").alias("commits_count")],
                    "pushes")


def push_commit_stats(flat: DataFrame) -> DataFrame:
    """(id, commits_count, words_count) for every push row."""
    return pushes(flat).select(
        "id", text.commits_count("payload_commits").alias("commits_count"),
        text.cleaned_word_count("payload_commits").alias("words_count"))


def commit_words(flat: DataFrame) -> DataFrame:
    """Word table: (github_event_foreign_key, word), one row per cleaned word occurrence."""
    return text.commit_word_rows(pushes(flat))


def word_counts(words: DataFrame) -> DataFrame:
    """(word, count) per distinct word (partial counts are combined before the shuffle)."""
    return words.groupBy("word").agg(F.count("word").alias("count"))


def top_words(words: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent words, ties broken by word."""
    return top_k(word_counts(words), k, [F.col("count").desc(), F.col("word").asc()])


def plain_token_counts(flat: DataFrame) -> DataFrame:
    """(word, count) over raw whitespace-separated tokens of push commit messages."""
    return word_counts(text.raw_token_rows(pushes(flat)))


def source_hour(file_column: str = "source_file"):
    """Hour label of an archive file: its name without '.json.gz'."""
    return F.regexp_replace(F.col(file_column), r"\.json\.gz$", "")


def hour_start(label):
    """Start of an hour label 'yyyy-MM-dd-H' (UTC wall clock, no zone)."""
    return F.to_timestamp_ntz(label, F.lit("yyyy-MM-dd-H"))


def arrival_delay(raw: DataFrame) -> DataFrame:
    """(delay_hours, events, missed_share): how many hours after its creation an event's first file came.

    Each id counts once, by its earliest file. ``missed_share`` is the percentage
    of events with a known delay that come later still: what a job misses that
    waits so many hours.
    """
    file_hour = hour_start(source_hour())
    first = raw.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(F.struct(file_hour.alias("file_hour"), "created_at")).alias("first"))
    created = F.date_trunc("hour", parse_utc_timestamp("first.created_at")).cast("timestamp_ntz")
    counts = (first.groupBy(F.timestamp_diff("HOUR", created, F.col("first.file_hour")).cast("int").alias("delay_hours"))
              .agg(F.count(F.lit(1)).alias("events")))
    # One row per delay.
    known = Window.partitionBy(F.col("delay_hours").isNull())
    later = F.coalesce(F.sum("events").over(known.orderBy(F.desc("delay_hours")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return counts.withColumn("missed_share", F.when(F.col("delay_hours").isNotNull(), 100 * later / F.sum("events").over(known)))


# ---------------------------------------------------------------- jobs

def event_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delays of all archived events, and the share that a job with a given wait misses."""
    return arrival_delay(archive_rows(spark, data_dir))


def event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return bind_by_name(read_table(spark, data_dir, "event_rows"), schemas.FLAT_EVENT)


def archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "event_archive")


def clean_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean event rows, computed from the flat event table."""
    return clean_events(event_rows(spark, data_dir))


def events_clean_table(spark: SparkSession, data_dir: str, grain: str = "day") -> DataFrame:
    """Rebuild table ``github_data_clean`` in full, partitioned by UTC day (or ``grain``),
    and return it."""
    column = {"day": "created_date", "hour": "created_hour", "month": "created_month"}[grain]
    clean = layout.with_time_partition(clean_event_rows(spark, data_dir), "created_at_timestamp",
                                       column, grain)
    path = session.table_location(spark, "github_data_clean")
    layout.write_layout(clean, path, partition_by=[column])
    stored = register_table(spark, "github_data_clean", path, partitioned=True,
                            schema=stored_schema(clean, [column]))
    return stored.select(*schemas.CLEAN_EVENT_COLUMNS)


def events_hour_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean rows partitioned by UTC hour ('yyyy-MM-dd-HH') and sorted by id."""
    clean = layout.with_time_partition(clean_event_rows(spark, data_dir), "created_at_timestamp",
                                       "created_hour", "hour")
    stored = layout.store_layout(clean, "github_data_clean_hourly",
                                 session.table_location(spark, "github_data_clean_hourly"),
                                 partition_by=["created_hour"], cluster_by=["id"])
    return stored.select(*schemas.CLEAN_EVENT_COLUMNS)


def read_clean_hours(spark: SparkSession, path: str, first_hour: datetime,
                     last_hour: datetime) -> DataFrame:
    """Read the hour-partitioned clean table for [first_hour, last_hour]; only those
    partitions are listed and scanned."""
    fmt = "%Y-%m-%d-%H"
    return layout.read_partitions(spark, path, "created_hour", first_hour.strftime(fmt),
                                  last_hour.strftime(fmt))


def event_total_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of clean event rows, repeated rows included."""
    return clean_event_rows(spark, data_dir).agg(F.count(F.lit(1)).alias("count"))


def events_per_hour_by_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events per type and UTC hour (labelled by its start)."""
    return events_per_hour_by_type(clean_event_rows(spark, data_dir))


def events_per_minute_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events per UTC minute (labelled by its end)."""
    return events_per_minute(clean_event_rows(spark, data_dir))


def event_type_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean events per type and their percentage of all rows."""
    return event_type_share(clean_event_rows(spark, data_dir))


def events_id_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offending values of the unique and not-null checks on the event id."""
    return id_checks(clean_event_rows(spark, data_dir))


FRESHNESS_AS_OF = datetime(2026, 3, 1, 4, 0, 0, tzinfo=timezone.utc)


def events_freshness(spark: SparkSession, data_dir: str, as_of: datetime = FRESHNESS_AS_OF,
                     max_age_hours: float = 6.0) -> DataFrame:
    """Error when the newest clean event is older than ``max_age_hours`` at ``as_of`` (UTC)."""
    return quality.freshness(clean_event_rows(spark, data_dir), "created_at_timestamp",
                             as_of, max_age_hours)


def latest_events(spark: SparkSession, data_dir: str, n: int = 1_000_000) -> DataFrame:
    """The newest ``n`` clean events."""
    return latest(clean_event_rows(spark, data_dir), n)


def commit_count_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Push events per number of commits."""
    return commit_count_distribution(event_rows(spark, data_dir))


def push_commit_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits and cleaned words of every push row."""
    return push_commit_stats(event_rows(spark, data_dir))


def commit_word_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace table ``words_data`` in full, clustered by event key then word; return it."""
    words = commit_words(event_rows(spark, data_dir))
    return layout.store_layout(words, "words_data", session.table_location(spark, "words_data"),
                               cluster_by=["github_event_foreign_key", "word"])


def top_commit_words(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent cleaned commit words."""
    return top_words(commit_words(event_rows(spark, data_dir)), k)


def commit_word_count_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each raw whitespace-separated commit token."""
    return plain_token_counts(event_rows(spark, data_dir))


def event_flatten_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive line with all nested fields flattened."""
    return flatten_all(archive_rows(spark, data_dir))


MAX_BAD_RECORDS = 1000


class TooManyBadRecords(RuntimeError):
    """Raised when an hourly file holds more unreadable lines than allowed."""


def ingest_hours(raw: DataFrame, hourly_path: str, table_name: str | None, table_path: str,
                 max_bad_records: int = MAX_BAD_RECORDS) -> DataFrame:
    """Flatten hourly archive rows and append them to the flat event table.

    Each hour is written as its own Parquet partition (re-writing an hour
    replaces that hour's files); the rows are then appended to the flat event
    table, so loading an hour twice appends it twice. Refuses the whole load
    when an hour holds more than ``max_bad_records`` unreadable lines.
    """
    report = file_load_report(raw, max_bad_records=max_bad_records).select("source_file", "status")
    files = report.collect()   # one row per file of this load
    failed = sorted(r.source_file for r in files if r.status == "failed")
    if failed:
        raise TooManyBadRecords(f"more than {max_bad_records} unreadable lines in: {failed}")
    hourly = flat_events(raw, keep=("source_file",)).withColumn("source_hour", source_hour())
    (hourly.drop("source_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_hour").parquet(hourly_path))
    hours = sorted({re.sub(r"\.json\.gz$", "", r.source_file) for r in files})
    loaded = (raw.sparkSession.read.schema(HOURLY_TABLE_SCHEMA).parquet(hourly_path)
              .where(F.col("source_hour").isin(hours)).select(*schemas.FLAT_EVENT_COLUMNS))
    return append_table(loaded, table_name, table_path)


def event_hourly_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append every hourly file of the archive to the flat event table below ``root``.

    The table is registered as ``github_data``, and each call adds to it. Without
    ``root`` the files go to a new table of their own, which has no name.
    """
    folder = root or session.run_location(spark, "event_hourly_ingest")
    table = ingest_hours(archive_rows(spark, data_dir), f"{folder}/hourly", root and "github_data",
                         f"{folder}/github_data")
    return table.select(*schemas.FLAT_EVENT_COLUMNS)


def hourly_backfill(raw: DataFrame, path: str, first_hour: datetime | None = None,
                    last_hour: datetime | None = None) -> None:
    """Load every hourly file in [first_hour, last_hour] into an hour-partitioned table.

    Partitioned by ``source_hour``. A re-run hour is replaced, and is empty if its
    file is gone or unreadable; other hours stay. Unreadable lines are skipped.
    """
    rows = flat_events(raw, keep=("source_file",)).withColumn("source_hour", source_hour()).drop("source_file")
    backfill(rows, path, F.col("source_hour"), hour_start(F.col("source_hour")), first_hour,
             last_hour and last_hour + timedelta(hours=1), period_column="source_hour")


HOURLY_TABLE_SCHEMA = StructType(schemas.FLAT_EVENT.fields + [StructField("source_hour", StringType())])


def event_hourly_backfill(spark: SparkSession, data_dir: str, first_hour: datetime | None = None,
                          last_hour: datetime | None = None, path: str | None = None) -> DataFrame:
    """Backfill the archive's hours into the hour-partitioned table at ``path`` and return it.

    Without ``path`` the hours go to a new table.
    """
    path = path or session.run_location(spark, "github_data_hourly")
    hourly_backfill(archive_rows(spark, data_dir), path, first_hour, last_hour)
    return spark.read.schema(HOURLY_TABLE_SCHEMA).parquet(path)


def tolerant_load(raw: DataFrame, table_name: str | None, table_path: str,
                  max_bad_records: int = MAX_BAD_RECORDS) -> DataFrame:
    """Per file, count readable and unreadable lines; append the readable lines of
    accepted files to the flat event table. Returns the per-file report."""
    report = file_load_report(raw, max_bad_records=max_bad_records)
    path = f"{table_path}_load_report"
    report.write.mode("overwrite").parquet(path)
    stored = raw.sparkSession.read.parquet(path)
    append_table(flat_events(accepted_rows(raw, stored)), table_name, table_path)
    return stored


def event_load_tolerant(spark: SparkSession, data_dir: str,
                        max_bad_records: int = MAX_BAD_RECORDS, root: str | None = None) -> DataFrame:
    """Per-file load report of the archive; accepted files append to the flat table below ``root``.

    The table is registered as ``github_data``. Without ``root`` it is a new one without a name.
    """
    folder = root or session.run_location(spark, "event_load_tolerant")
    return tolerant_load(archive_rows(spark, data_dir), root and "github_data", f"{folder}/github_data",
                         max_bad_records)


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the raw tables that state what each job returns.

CLEAN_EVENTS_SQL = r"""
SELECT id,
       CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
            THEN try_cast(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP)
       END AS created_at_timestamp,
       type, CAST(actor_id AS VARCHAR) AS actor_id_string, actor_login, public,
       CAST(repo_id AS VARCHAR) AS repo_id_string, repo_name, payload_commits
FROM event_rows"""

EVENT_TOTAL_COUNT_SQL = f"SELECT count(*) AS count FROM ({CLEAN_EVENTS_SQL}) c"

EVENTS_PER_HOUR_BY_TYPE_SQL = f"""
SELECT type, date_trunc('hour', created_at_timestamp) AS hour, count(*) AS count
FROM ({CLEAN_EVENTS_SQL}) c GROUP BY 1, 2"""

EVENTS_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', created_at_timestamp) + INTERVAL 1 MINUTE AS time_by_minute,
       count(*) AS event_count_per_minute
FROM ({CLEAN_EVENTS_SQL}) c GROUP BY 1"""

EVENT_TYPE_SHARE_SQL = f"""
SELECT type, count(*) AS events, 100.0 * count(*) / sum(count(*)) OVER () AS share
FROM ({CLEAN_EVENTS_SQL}) c GROUP BY 1"""

EVENTS_ID_CHECKS_SQL = f"""
SELECT 'unique' AS "check", id, count(*) AS occurrences FROM ({CLEAN_EVENTS_SQL}) c
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'not_null', NULL, count(*) FROM ({CLEAN_EVENTS_SQL}) c WHERE id IS NULL HAVING count(*) > 0"""

EVENTS_FRESHNESS_SQL = f"""
SELECT newest, age_hours, CASE WHEN age_hours <= 6 THEN 'pass' ELSE 'error' END AS status
FROM (SELECT max(created_at_timestamp) AS newest,
             (epoch(TIMESTAMP '2026-03-01 04:00:00') - epoch(max(created_at_timestamp))) / 3600.0
               AS age_hours
      FROM ({CLEAN_EVENTS_SQL}) c) t"""

LATEST_EVENTS_SQL = f"""
SELECT * FROM ({CLEAN_EVENTS_SQL}) c
ORDER BY created_at_timestamp DESC NULLS LAST, id ASC LIMIT 1000000"""

COMMIT_COUNT_DISTRIBUTION_SQL = """
SELECT CAST(json_array_length(payload_commits) AS INTEGER) AS commits_count, count(*) AS pushes
FROM event_rows WHERE type = 'PushEvent' GROUP BY 1"""

# One cleaned word: lower-case (full mapping: capital I with dot above becomes 'i' plus a
# combining dot), delete ASCII punctuation and digits, strip edge whitespace.
_CLEAN_PIECE_SQL = (r"regexp_replace(regexp_replace(lower(replace({p}, chr(304), 'i' || chr(775))), "
                    r"'[[:punct:]0-9]', '', 'g'), "
                    r"'^[\t-\r\x1c-\x1f\x85\p{{Z}}]+|[\t-\r\x1c-\x1f\x85\p{{Z}}]+$', '', 'g')")

COMMIT_WORD_TABLE_SQL = f"""
WITH msgs AS (
  SELECT id, unnest(CAST(json_extract_string(payload_commits, '$[*].message') AS VARCHAR[]))
           AS message
  FROM event_rows WHERE type = 'PushEvent'),
pieces AS (SELECT id, unnest(string_split(message, ' ')) AS piece FROM msgs),
words AS (SELECT id AS github_event_foreign_key, {_CLEAN_PIECE_SQL.format(p='piece')} AS word
          FROM pieces)
SELECT * FROM words WHERE word <> ''"""

TOP_COMMIT_WORDS_SQL = f"""
SELECT word, count(*) AS count FROM ({COMMIT_WORD_TABLE_SQL}) w
GROUP BY word ORDER BY count DESC, word ASC LIMIT 50"""

PUSH_COMMIT_STATS_SQL = f"""
SELECT id, CAST(json_array_length(payload_commits) AS INTEGER) AS commits_count,
       CAST(coalesce(len(list_filter(
         list_transform(
           flatten(list_transform(
             coalesce(CAST(json_extract_string(payload_commits, '$[*].message') AS VARCHAR[]), []),
             lambda m: coalesce(string_split(m, ' '), []))),
           lambda p: {_CLEAN_PIECE_SQL.format(p='p')}),
         lambda w: w <> '')), 0) AS INTEGER) AS words_count
FROM event_rows WHERE type = 'PushEvent'"""

COMMIT_WORD_COUNT_PLAIN_SQL = r"""
WITH msgs AS (
  SELECT unnest(CAST(json_extract_string(payload_commits, '$[*].message') AS VARCHAR[])) AS message
  FROM event_rows WHERE type = 'PushEvent'),
tokens AS (
  SELECT unnest(regexp_split_to_array(message, '[\t-\r\x1c-\x1f\x85\p{Z}]+')) AS word FROM msgs)
SELECT word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY word"""

_READABLE_SQL = "NOT (id IS NULL AND type IS NULL AND created_at IS NULL)"

EVENT_FLATTEN_ALL_SQL = """
SELECT id, type, actor.id AS actor_id, actor.login AS actor_login,
       actor.display_login AS actor_display_login, actor.gravatar_id AS actor_gravatar_id,
       actor.url AS actor_url, actor.avatar_url AS actor_avatar_url, repo.id AS repo_id,
       repo.name AS repo_name, repo.url AS repo_url, payload.push_id AS payload_push_id,
       payload.size AS payload_size, payload.distinct_size AS payload_distinct_size,
       payload.ref AS payload_ref, payload.head AS payload_head, payload.before AS payload_before,
       CAST(to_json(payload.commits) AS VARCHAR) AS payload_commits, public, created_at,
       source_file
FROM event_archive"""

EVENT_HOURLY_INGEST_SQL = f"""
SELECT id, created_at, type, actor.id AS actor_id, actor.login AS actor_login, public,
       repo.id AS repo_id, repo.name AS repo_name,
       CAST(to_json(payload.commits) AS VARCHAR) AS payload_commits
FROM event_archive WHERE {_READABLE_SQL}"""

EVENT_HOURLY_BACKFILL_SQL = rf"""
SELECT id, created_at, type, actor.id AS actor_id, actor.login AS actor_login, public,
       repo.id AS repo_id, repo.name AS repo_name,
       CAST(to_json(payload.commits) AS VARCHAR) AS payload_commits,
       regexp_replace(source_file, '\.json\.gz$', '') AS source_hour
FROM event_archive WHERE {_READABLE_SQL}"""

EVENT_LOAD_TOLERANT_SQL = f"""
SELECT source_file,
       CASE WHEN bad > 1000 THEN 0 ELSE readable END AS loaded, bad,
       CASE WHEN bad > 1000 THEN 'failed' ELSE 'loaded' END AS status
FROM (SELECT source_file, count(*) FILTER (WHERE {_READABLE_SQL}) AS readable,
             count(*) FILTER (WHERE NOT ({_READABLE_SQL})) AS bad
      FROM event_archive GROUP BY 1) t"""

EVENT_ARRIVAL_DELAY_SQL = rf"""
WITH first AS (
  SELECT id, min(strptime(regexp_replace(source_file, '\.json\.gz$', ''), '%Y-%m-%d-%H')) AS file_hour,
         arg_min(created_at, strptime(regexp_replace(source_file, '\.json\.gz$', ''), '%Y-%m-%d-%H')) AS created_at
  FROM event_archive WHERE id IS NOT NULL GROUP BY id),
delays AS (
  SELECT CAST(date_diff('hour', date_trunc('hour', created_at_timestamp), file_hour) AS INTEGER) AS delay_hours, count(*) AS events
  FROM (SELECT file_hour, CASE WHEN regexp_full_match(created_at, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?Z')
               THEN try_cast(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS created_at_timestamp FROM first)
  GROUP BY 1)
SELECT delay_hours, events, CASE WHEN delay_hours IS NOT NULL THEN 100 * coalesce(
         (SELECT sum(later.events) FROM delays later WHERE later.delay_hours > delays.delay_hours), 0)
         / (SELECT sum(events) FROM delays WHERE delay_hours IS NOT NULL) END AS missed_share
FROM delays"""
