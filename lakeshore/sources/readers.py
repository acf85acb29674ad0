"""Readers for the raw inputs: Parquet tables, CSV, JSON lines and JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, IntegerType, LongType, ShortType,
                               StructType)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) below ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named Parquet table below ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Read many Parquet files or folders (globs allowed) as one table."""
    return spark.read.parquet(*paths)


def read_csv_untyped(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """CSV with every column read as text, for exploration."""
    return spark.read.option("header", header).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """CSV whose column types Spark infers from a sample of the rows."""
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("samplingRatio", sampling_ratio).csv(path))


def _lenient_cast(col, data_type):
    # Integers written as '1.0' do not cast directly under ANSI rules: go through double.
    if isinstance(data_type, (ByteType, ShortType, IntegerType, LongType)):
        return F.coalesce(col.try_cast(data_type), col.try_cast("double").try_cast(data_type))
    return col.try_cast(data_type)


def bind_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns by name (case-insensitive) and cast them.

    Values land in their own column whatever the file's column order; a column
    the file lacks becomes NULL.
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            col = F.lit(None).cast(field.dataType)
        elif src.dataType == field.dataType:
            col = F.col(f"`{src.name}`")
        else:
            col = _lenient_cast(F.col(f"`{src.name}`"), field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Plain or gzip CSV (globs allowed) with a header, bound to ``schema`` by name."""
    raw = spark.read.option("header", True).csv(path)
    return bind_by_name(raw, schema)


def read_seed(spark: SparkSession, path: str,
              column_types: Mapping[str, str] | None = None) -> DataFrame:
    """A small lookup CSV with per-column type overrides; other columns stay text.

    Placeholder texts such as NA or N/A are kept as text: only an empty field is NULL.
    """
    return apply_types(spark.read.option("header", True).csv(path), column_types or {})


def apply_types(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast the listed columns (names case-insensitive); other columns pass unchanged."""
    overrides = {k.lower(): v for k, v in column_types.items()}
    return df.select(*[
        (_lenient_cast(F.col(f"`{c}`"), overrides[c.lower()]) if c.lower() in overrides
         else F.col(f"`{c}`")).alias(c)
        for c in df.columns])


def read_json_lines(spark: SparkSession, path: str, schema: StructType,
                    corrupt_column: str | None = None) -> DataFrame:
    """JSON lines (plain or gzip, globs allowed) with a declared schema.

    Unknown fields are ignored; an unreadable line becomes a row of NULLs, with
    its text kept in ``corrupt_column`` when one is named.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if corrupt_column:
        schema = StructType(schema.fields).add(corrupt_column, "string")
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).json(path)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None) -> DataFrame:
    """A database table or ``(query) alias``, read in parallel ranges of a numeric column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def with_file_name(df: DataFrame, name: str = "source_file") -> DataFrame:
    """Add the name of the file each row was read from (for period-per-file loads)."""
    return df.withColumn(name, F.col("_metadata.file_name"))
