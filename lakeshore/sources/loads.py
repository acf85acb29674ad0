"""Period backfills and tolerant loads of hourly files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from lakeshore.functions.columns import wall_clock
from lakeshore.sources.readers import bind_by_name
from lakeshore.sources.writers import NULL_MARK, restore_marks

_FILE, _FILES = "__file", "__files"


def backfill(df: DataFrame, path: str, period: Column, period_start: Column,
             first_start=None, end_exclusive=None, files_per_period: int | None = None,
             period_column: str = "period", rows_per_file: int = 1_000_000) -> None:
    """Load every period whose start lies in [first_start, end_exclusive).

    The bounds are wall-clock values (datetime, date or text), Columns, or None
    for no bound. Rows are written partitioned by ``period_column``. A period that
    is loaded again replaces its earlier rows, and is empty if it has none now;
    periods outside the run are left as they are. The range predicate is on the
    source timestamp, so Parquet statistics skip data outside the run.
    Each period is spread over as many files as its number of rows asks for, or over
    ``files_per_period``; each file is written by its own task.
    """
    within = F.lit(True)
    if first_start is not None:
        within &= period_start >= (first_start if isinstance(first_start, Column) else wall_clock(first_start))
    if end_exclusive is not None:
        within &= period_start < (end_exclusive if isinstance(end_exclusive, Column) else wall_clock(end_exclusive))
    picked = df.where(within).withColumn(period_column, period)
    # One row per period of the run. There are more tasks than files, so that few files share one.
    files = F.lit(files_per_period) if files_per_period else F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file))
    sizes = picked.groupBy(period_column).agg(files.cast("int").alias(_FILES)).collect()
    spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.col(_FILES))
    spark = df.sparkSession
    sizes_table = spark.createDataFrame(sizes, picked.select(period_column).schema.add(_FILES, IntegerType()))
    emptied = _stored_periods(picked, path, within, period_column) - {r[0] for r in sizes}
    (picked.join(F.broadcast(sizes_table), picked[period_column].eqNullSafe(sizes_table[period_column])).drop(sizes_table[period_column])
     .withColumn(_FILE, spread).repartition(3 * sum(r[1] for r in sizes) or 1, F.col(period_column), F.col(_FILE)).drop(_FILE, _FILES)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(period_column).parquet(path))
    for label in sorted(emptied):
        df.limit(0).drop(period_column).write.mode("overwrite").parquet(f"{path}/{period_column}={label}")


def _stored_periods(like: DataFrame, path: str, within: Column, period_column: str) -> set[str]:
    """Periods of the run that the table at ``path`` has rows of."""
    try:
        stored = like.sparkSession.read.schema(like.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return {r[0] for r in stored.where(within & F.col(period_column).isNotNull()).select(period_column).distinct().collect()}


def load_file_range(spark: SparkSession, source: str, months: Sequence[str], path: str, schema: StructType) -> DataFrame:
    """Load the monthly CSV files of ``months`` into a table partitioned by the period in their names.

    ``source`` is a path with ``{month}`` in it. Only the files of the range are
    read; a month without a file adds nothing. Each row keeps the period of its file,
    whatever its own dates are. A month that is loaded again is replaced, and is empty
    if its file has no rows now; other months in the table stay. Text that is empty and text that is NULL stay apart if the files
    were written by :func:`lakeshore.sources.writers.write_csv`.
    """
    stored = StructType([*schema.fields, StructField("period", StringType())])
    rows, emptied = spark.createDataFrame([], stored), []
    for month in months:
        # One read for each month: Spark takes the header of one file for all files of a read.
        try:
            raw = (spark.read.option("header", True).option("nullValue", NULL_MARK).option("emptyValue", "")
                   .csv(source.replace("{month}", month)))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            rows = rows.unionByName(bind_by_name(restore_marks(raw), schema).withColumn("period", F.lit(month)))
            if raw.isEmpty():
                emptied.append(month)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(path)
    for month in emptied:
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/period={month}")
    return spark.read.schema(stored).parquet(path)


def period_from_file_name(pattern: str = r"(\d{4}-\d{2})") -> Column:
    """The period named in the source file's name (first group of ``pattern``).

    Lets one multi-path read load many monthly or hourly files at once while
    each row keeps the period of its file.
    """
    return F.regexp_extract(F.col("_metadata.file_name"), pattern, 1)


def unreadable(df: DataFrame, fields: Sequence[str] = ("id", "type", "created_at")) -> Column:
    """True for a line that parsed to nothing: all of ``fields`` are NULL."""
    cond = None
    for name in fields:
        cond = F.col(name).isNull() if cond is None else cond & F.col(name).isNull()
    return cond


def file_load_report(df: DataFrame, file_column: str = "source_file",
                     max_bad_records: int = 1000) -> DataFrame:
    """Per file: loaded and unreadable line counts and the load decision.

    A file with more than ``max_bad_records`` unreadable lines is refused:
    status 'failed' and nothing loaded; otherwise its readable lines load.
    """
    bad_flag = unreadable(df)
    counts = df.groupBy(file_column).agg(
        F.count(F.when(~bad_flag, F.lit(1))).alias("readable"),
        F.count(F.when(bad_flag, F.lit(1))).alias("bad"))
    failed = F.col("bad") > F.lit(max_bad_records)
    return counts.select(
        file_column,
        F.when(failed, F.lit(0).cast("bigint")).otherwise(F.col("readable")).alias("loaded"),
        "bad",
        F.when(failed, F.lit("failed")).otherwise(F.lit("loaded")).alias("status"))


def accepted_rows(df: DataFrame, report: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Readable rows of the files the report accepted."""
    ok_files = report.where(F.col("status") == "loaded").select(file_column)
    return df.where(~unreadable(df)).join(ok_files, file_column, "left_semi")
