"""Check which type each column of a text file calls for, over all its rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Types from narrow to wide, with the texts that may be read as each.
TYPES = [
    ("int", r"^[+-]?[0-9]+$"),
    ("bigint", r"^[+-]?[0-9]+$"),
    ("double", r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(NaN|Infinity|Inf)$"),
    ("timestamp_ntz", r"^[0-9]{4,}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"),
]
STRING = 1 << len(TYPES)


def fitting_types(value: Column) -> Column:
    """The types that a text can be read as, one bit for each of TYPES and one for string; NULL for NULL.

    Sets of types merge by a bitwise AND, in any order.
    """
    fits = [F.when(value.rlike(pattern) & value.try_cast(name).isNotNull(), F.lit(1 << place)).otherwise(F.lit(0))
            for place, (name, pattern) in enumerate(TYPES)]
    return F.when(value.isNotNull(), reduce(Column.bitwiseOR, fits, F.lit(STRING)))


def narrowest(types: Column) -> Column:
    """Name of the narrowest type in a set of :func:`fitting_types`."""
    found = F.when(types.isNotNull(), F.lit("string"))
    for place in reversed(range(len(TYPES))):
        name = TYPES[place][0].removesuffix("_ntz")
        found = F.when(types.bitwiseAND(F.lit(1 << place)) != 0, F.lit(name)).otherwise(found)
    return found


def audit_schema(text: DataFrame, declared: Sequence[tuple[str, str]]) -> DataFrame:
    """Compare the type that each column's values call for with the one declared at its position.

    ``text`` has all columns as text; ``declared`` has pairs of a name and a type. Every row is read, once, and only one set of
    types per column leaves a task. Returns position (from 1), file_column,
    declared_column and declared_type (NULL beyond the declared columns),
    inferred_type (the first of int, bigint, double, timestamp and string that fits
    every value; NULL if the column has none) and differs, which says that there is
    an inferred type and it is not the declared one.
    """
    rows = text.toDF(*[f"c{i}" for i in range(len(text.columns))])
    merged = rows.agg(*[F.bit_and(fitting_types(F.col(c))).alias(c) for c in rows.columns])
    columns = []
    for i, name in enumerate(text.columns):
        declared_name, declared_type = declared[i] if i < len(declared) else (None, None)
        columns.append(F.struct(
            F.lit(i + 1).alias("position"), F.lit(name).alias("file_column"),
            F.lit(declared_name).cast("string").alias("declared_column"), F.lit(declared_type).cast("string").alias("declared_type"),
            narrowest(F.col(f"c{i}")).alias("inferred_type")))
    return (merged.select(F.inline(F.array(*columns)))
            .withColumn("differs", F.col("inferred_type").isNotNull() & ~F.col("inferred_type").eqNullSafe(F.col("declared_type"))))
