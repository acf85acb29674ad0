"""File conversions: CSV and JSON-lines landings to Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeshore.functions.flatten import flatten
from lakeshore.sources.loads import unreadable
from lakeshore.sources.readers import read_csv_typed, read_json_lines, with_file_name
from lakeshore.sources.writers import write_parquet


def csv_to_parquet(spark: SparkSession, source: str, target: str, schema: StructType,
                   files: int | None = None, mode: str = "overwrite") -> DataFrame:
    """Convert header CSV files (plain or gzip, globs allowed) to Parquet in ``files`` files.

    Columns are bound to ``schema`` by header name, so a file whose columns come
    in another order still lands every value in its column. Returns the Parquet table.
    """
    write_parquet(read_csv_typed(spark, source, schema), target, mode=mode, files=files)
    return spark.read.parquet(target)


def json_to_parquet(spark: SparkSession, source: str, target: str, schema: StructType,
                    columns: Sequence[str] | None = None, files: int | None = None,
                    mode: str = "overwrite", file_column: str | None = None,
                    required: Sequence[str] = ()) -> DataFrame:
    """Read JSON lines with ``schema``, flatten nested objects, keep ``columns``, write Parquet.

    Unreadable lines parse to rows of NULLs; with ``required`` a line whose
    required fields are all NULL is skipped. With ``file_column`` each row also
    carries the name of its source file.
    """
    raw = read_json_lines(spark, source, schema)
    if required:
        raw = raw.where(~unreadable(raw, required))
    if file_column:
        raw = with_file_name(raw, file_column)
    flat = flatten(raw)
    if columns:
        flat = flat.select(*columns)
    write_parquet(flat, target, mode=mode, files=files)
    return spark.read.parquet(target)
