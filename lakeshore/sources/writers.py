"""Writers, loads and catalog registration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def _sized(df: DataFrame, files: int | None) -> DataFrame:
    return df if files is None else df.repartition(files)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  files: int | None = None, partition_by: Sequence[str] | None = None) -> None:
    """Write Parquet; ``mode`` is error, overwrite or append; ``files`` fixes the file count."""
    writer = _sized(df, files).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# Stands for NULL in CSV exports; an empty text stays an empty text. A text that looks like it gets one more backslash.
NULL_MARK = "\\N"


def mark_texts(df: DataFrame) -> DataFrame:
    """Put a backslash before texts that are the NULL mark, or that are so after any number of backslashes."""
    return df.select(*[F.when(F.col(c).rlike(r"^\\+N$"), F.concat(F.lit("\\"), F.col(c))).otherwise(F.col(c)).alias(f.name)
                       if isinstance(f.dataType, StringType) else F.col(c)
                       for f in df.schema.fields for c in [f"`{f.name.replace('`', '``')}`"]])


def restore_marks(df: DataFrame) -> DataFrame:
    """Undo :func:`mark_texts`."""
    return df.select(*[F.when(F.col(c).rlike(r"^\\\\+N$"), F.substr(F.col(c), F.lit(2))).otherwise(F.col(c)).alias(f.name)
                       if isinstance(f.dataType, StringType) else F.col(c)
                       for f in df.schema.fields for c in [f"`{f.name.replace('`', '``')}`"]])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", files: int | None = None) -> None:
    """Export as CSV with a header; text is written exactly, edge spaces included."""
    (_sized(mark_texts(df), files).write.mode(mode).option("header", True).option("nullValue", NULL_MARK)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a CSV export written by :func:`write_csv`."""
    return restore_marks(spark.read.option("header", True).option("multiLine", True).option("nullValue", NULL_MARK).option("emptyValue", "")
                         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                         .schema(schema).csv(path))


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               batch_size: int = 100_000, properties: Mapping[str, str] | None = None) -> None:
    """Recreate (or append to) a database table from the DataFrame's schema, in batches.

    Each partition inserts over its own connection; no index column is written.
    """
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def stored_schema(df: DataFrame, partition_by: Sequence[str] = ()) -> StructType:
    """Schema of ``df`` as read back after a write partitioned by ``partition_by``
    (partition columns move to the end)."""
    keys = {c.lower() for c in partition_by}
    fields = [f for f in df.schema.fields if f.name.lower() not in keys]
    tail = [next(f for f in df.schema.fields if f.name.lower() == c.lower()) for c in partition_by]
    return StructType(fields + tail)


def register_table(spark: SparkSession, name: str, path: str, partitioned: bool = False,
                   schema: StructType | None = None) -> DataFrame:
    """Register Parquet files as a named table without copying them.

    Returns the rows read from ``path`` itself, so the result stays tied to
    these files even after the name is pointed at a newer version. A known
    ``schema`` spares reading it back from the file footers. A table of that name
    which owns its files is never replaced, since dropping it would delete them.

    A table of the same columns is pointed at the new files in one change of the
    catalog, so readers always find the old rows or the new ones. Partitioned tables
    and those whose columns change are dropped and registered anew; their name is
    missing for a moment.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"table {name} owns its files; drop or rename it first")
        schema = schema or spark.read.parquet(path).schema
        old = spark.catalog.listColumns(name)
        if (not partitioned and not any(c.isPartition for c in old)
                and [(c.name, c.dataType) for c in old] == [(f.name, f.dataType.simpleString()) for f in schema]):
            spark.sql(f"ALTER TABLE `{name}` SET LOCATION :path", args={"path": path})
            spark.catalog.refreshTable(name)
            return spark.read.schema(schema).parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def replace_table(df: DataFrame, name: str, path: str, partition_by: Sequence[str] | None = None,
                  files: int | None = None) -> DataFrame:
    """Store ``df`` as table ``name``, replacing all earlier rows; returns the stored table."""
    writer = _sized(df, files).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return register_table(df.sparkSession, name, path, partitioned=bool(partition_by),
                          schema=stored_schema(df, partition_by or ()))


def append_table(df: DataFrame, name: str | None, path: str,
                 partition_by: Sequence[str] | None = None) -> DataFrame:
    """Append ``df``'s rows to the table at ``path`` (created when missing); returns the table.

    With ``name`` the table is registered under it.
    """
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if name is None:
        return df.sparkSession.read.parquet(path)
    return register_table(df.sparkSession, name, path, partitioned=bool(partition_by))


def materialize(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` once as Parquet at ``location`` and return the stored rows.

    Used to cut lineage when one result feeds several later passes, so the
    work behind it runs once. ``location`` should lie in a folder every
    executor can reach (see :func:`lakeshore.session.checkpoint_location`).
    """
    df.write.mode("errorifexists").parquet(location)
    return df.sparkSession.read.parquet(location)
