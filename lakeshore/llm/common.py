"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import storage_root

# A table may be broadcast up to this many rows of a few numbers each (tens of MB).
BROADCAST_ROWS = 1_000_000
# Links of a graph, whose nodes can be binary keys, take more room each.
BROADCAST_LINKS = 200_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes in its column ``text`` each, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = [*(np.flatnonzero(np.diff(np.cumsum(sizes) // size)) + 1), batch.num_rows]
    start = 0
    for end in ends:
        yield batch.slice(start, end - start)
        start = end


def cut(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and read it from there.

    The files outlive any executor, and Spark removes them with the DataFrame
    when ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{storage_root(df.sparkSession)}/lakeshore/checkpoints")
    return df.checkpoint()


def packed(stored: DataFrame, rows: int) -> DataFrame:
    """A stored table of ``rows`` rows in as many partitions as it needs: it keeps those of its source, however few rows are left."""
    return stored.coalesce(stored.sparkSession.sparkContext.defaultParallelism + rows // 10_000)


def sized(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Store ``df`` and mark it for a broadcast join if it has at most ``max_rows`` rows.

    A larger table stays unmarked, and Spark joins it by a shuffle.
    """
    stored = cut(df)
    rows = stored.count()
    return F.broadcast(packed(stored, rows)) if rows <= max_rows else stored


def unused(name: str, df: DataFrame) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_key(text: Column) -> Column:
    """16-byte key of a text; equal texts have equal keys."""
    return F.unhex(F.md5(text))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph, as rows (node, root).

    ``edges`` has two columns of one orderable type. The root is the smallest
    node of the component; roots themselves have no row. Each pass links the
    neighbours of every node to the smallest one, first all larger neighbours,
    then all smaller ones, until every node is either a root or has one root.
    Minima are combined before the shuffle and joined back, so a node with very
    many neighbours is never gathered in one task.
    """
    left, right = edges.columns
    down = cut(edges.where(F.col(left) != F.col(right))
               .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root")).distinct())
    while True:
        roles = F.array(F.struct(F.col("node").alias("end"), F.lit(1).alias("up")), F.struct(F.col("root").alias("end"), F.lit(0).alias("up")))
        links, unsettled = (down.select(F.inline(roles)).groupBy("end").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
                            .agg(F.sum("up"), F.count_if(F.col("up") > F.col("least"))).first())
        if not unsettled:
            return down
        down = packed(down, links)
        small = F.broadcast if links <= BROADCAST_LINKS else lambda df: df
        both = F.array(F.struct(F.col("root").alias("hub"), F.col("node").alias("end")), F.struct(F.col("node").alias("hub"), F.col("root").alias("end")))
        least = down.select(F.inline(both)).groupBy("hub").agg(F.min("end").alias("low"))
        larger = down.join(small(least.withColumnRenamed("hub", "root")), "root").select("node", F.least("low", "root").alias("root"))
        least = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(small(least), "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        down = cut(smaller.unionByName(least.select("node", F.col("low").alias("root"))).distinct())
