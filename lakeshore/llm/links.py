"""Links between rows that meet in blocks of a bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_blocks(members: DataFrame, group: Column, size: Column, node: str, block: int) -> DataFrame:
    """Deal the members of each group so that any two of them meet in exactly one cell.

    A group of ``size`` members is split by a hash of ``node`` into blocks of
    about ``block`` rows. Every pair of blocks is a cell, so a group of any size
    spreads over many cells of at most about two blocks. Adds ``cell`` and
    ``side``: 0 and 1 for the two blocks of a cell, 2 in a cell of one block.
    """
    n = F.ceil(size / F.lit(float(block))).cast("int")
    out = members.withColumn("own", F.pmod(F.xxhash64(node, F.lit(1)), n).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), n - 1)))
    side = F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int"))
    return (out.withColumn("cell", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
            .withColumn("side", side).drop("own", "other"))


def forest(left: np.ndarray, right: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as the given links, at most one for each of ``n`` nodes."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            joined = np.flatnonzero(root != np.arange(n))
            return joined, root[joined]
        root = new
