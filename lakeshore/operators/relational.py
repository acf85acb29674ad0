"""Relational building blocks shared by the trip and event models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one row per key: the first when ordered by ``order_by`` ascending, NULLs last.

    Planned as a window with a group limit of one, which Spark also applies
    before the shuffle, so a hot key sends at most one row per map task. Rows
    are sorted by ``keys`` then ``order_by``; listing the most selective key
    first makes that sort cheaper.
    """
    rank_col = "__row_in_key"
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return (df.withColumn(rank_col, F.row_number().over(window))
              .where(F.col(rank_col) == 1)
              .drop(rank_col))


def union_tagged(frames: Mapping[str, DataFrame], tag_column: str = "service_type") -> DataFrame:
    """UNION ALL of same-shaped frames, each row tagged with its frame's name."""
    tagged = [df.withColumn(tag_column, F.lit(tag)) for tag, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def union_common(frames: Mapping[str, DataFrame], tag_column: str = "service_type") -> DataFrame:
    """UNION ALL on the columns every frame has, in the first frame's order, tagged."""
    frames = dict(frames)
    first = next(iter(frames.values()))
    others = [{c.lower() for c in df.columns} for df in frames.values()]
    common = [c for c in first.columns if all(c.lower() in names for names in others)]
    return union_tagged({t: df.select(*common) for t, df in frames.items()}, tag_column)


def join_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                   columns: Mapping[str, str], how: str = "inner") -> DataFrame:
    """Join a dimension on one key, adding ``columns`` (dimension name -> new name).

    The join strategy is left to Spark: a dimension whose estimated size is under
    the broadcast threshold is broadcast, a larger one is shuffled.
    """
    picked = dim.select(F.col(dim_key).alias("__dim_key"),
                        *[F.col(src).alias(dst) for src, dst in columns.items()])
    joined = fact.join(picked, fact[fact_key] == picked["__dim_key"], how)
    return joined.drop("__dim_key")


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows under a total order (Spark plans a bounded top-k)."""
    return df.orderBy(*order).limit(k)


def rows_at_max(df: DataFrame, measure: str) -> DataFrame:
    """Rows whose ``measure`` equals its largest non-NULL value (all ties kept).

    The maximum is a one-row aggregate joined back on equality, so the rows
    themselves are never gathered in one place.
    """
    top = df.agg(F.max(measure).alias("__max"))
    return df.join(top, df[measure] == top["__max"], "left_semi")


def count_by(df: DataFrame, keys: Sequence[Column | str], name: str = "count") -> DataFrame:
    """Rows per key (NULL keys form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
