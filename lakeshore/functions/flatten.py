"""Flatten nested records into parent_child columns.

Objects are walked recursively; flattening stops at arrays, which become JSON
text with every field written (NULL fields included). An empty object yields
no column. Two paths that map to one name raise instead of overwriting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

JSON_OPTIONS = {"ignoreNullFields": "false"}


def _leaves(schema: StructType, prefix: list[str]):
    for field in schema.fields:
        path = prefix + [field.name]
        if isinstance(field.dataType, StructType):
            yield from _leaves(field.dataType, path)
        else:
            yield path, field.dataType


def flatten_columns(schema: StructType, sep: str = "_") -> list[Column]:
    """Column expressions that flatten ``schema`` in field order."""
    columns, seen = [], {}
    for path, data_type in _leaves(schema, []):
        name = sep.join(path)
        if name.lower() in seen:
            raise ValueError(f"flattened name {name!r} collides with {seen[name.lower()]!r}")
        seen[name.lower()] = ".".join(path)
        ref = F.col(path[0])
        for part in path[1:]:
            ref = ref.getField(part)
        if isinstance(data_type, (ArrayType, MapType)):
            ref = F.to_json(ref, JSON_OPTIONS)
        columns.append(ref.alias(name))
    return columns


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Flatten every nested object of ``df`` into ``parent_child`` columns."""
    return df.select(*flatten_columns(df.schema, sep))
