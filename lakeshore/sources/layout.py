"""Physical table layouts: time partitions, range partitions and clustering.

Clustering means rows are range-partitioned and sorted on the clustering
columns before they are written, so each file (and each Parquet row group)
covers a narrow range of those columns and min/max statistics let filters skip
the rest. A row hash is added to the range key so that one very common value
is still spread over several tasks instead of landing in a single one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.columns import range_bucket
from lakeshore.sources.writers import register_table, stored_schema

_SPREAD = "__spread"


def time_partition(ts: Column | str, grain: str = "day") -> Column:
    """Partition value of a timestamp: its date for days, 'yyyy-MM-dd-HH' for hours."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    if grain == "day":
        return F.to_date(ts)
    if grain == "hour":
        return F.date_format(ts, "yyyy-MM-dd-HH")
    if grain == "month":
        return F.date_format(ts, "yyyy-MM")
    raise ValueError(f"unknown grain {grain!r}")


def clustered(df: DataFrame, cols: Sequence[str], leading: Sequence[str] = (),
              partitions: int | None = None) -> DataFrame:
    """Range-partition and sort on ``leading + cols``; rows are unchanged."""
    keys = [*leading, *cols]
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    ranged = df.withColumn(_SPREAD, spread)
    order = [F.col(k).asc_nulls_first() for k in keys]
    if partitions:
        ranged = ranged.repartitionByRange(partitions, *order, F.col(_SPREAD))
    else:
        ranged = ranged.repartitionByRange(*order, F.col(_SPREAD))
    return ranged.sortWithinPartitions(*order).drop(_SPREAD)


def write_layout(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                 cluster_by: Sequence[str] = (), mode: str = "overwrite",
                 dynamic: bool = False) -> None:
    """Write Parquet partitioned by ``partition_by`` and clustered by ``cluster_by``."""
    out = clustered(df, cluster_by, leading=partition_by) if cluster_by else df
    writer = (out.write.mode(mode)
              .option("partitionOverwriteMode", "dynamic" if dynamic else "static"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store_layout(df: DataFrame, name: str, path: str, partition_by: Sequence[str] = (),
                 cluster_by: Sequence[str] = ()) -> DataFrame:
    """Rebuild table ``name`` in full with the given layout; returns the stored table."""
    write_layout(df, path, partition_by, cluster_by)
    return register_table(df.sparkSession, name, path, partitioned=bool(partition_by),
                          schema=stored_schema(df, partition_by))


def with_time_partition(df: DataFrame, ts: str, name: str, grain: str = "day") -> DataFrame:
    """Add the partition column ``name`` derived from timestamp ``ts``."""
    return df.withColumn(name, time_partition(ts, grain))


def with_range_bucket(df: DataFrame, col: str, name: str, start: int, end: int,
                      step: int) -> DataFrame:
    """Add the integer range bucket of ``col`` as column ``name``."""
    return df.withColumn(name, range_bucket(col, start, end, step))


def read_partitions(spark: SparkSession, path: str, column: str, low=None, high=None) -> DataFrame:
    """Read a partitioned table, keeping partitions whose value lies in [low, high].

    The predicate is on the partition column itself, so only matching folders
    are listed and read.
    """
    df = spark.read.parquet(path)
    if low is not None:
        df = df.where(F.col(column) >= F.lit(low))
    if high is not None:
        df = df.where(F.col(column) <= F.lit(high))
    return df
