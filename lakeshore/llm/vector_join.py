"""Link near-identical vectors by an exact metric range join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import components, cut, read_table, sized
from lakeshore.llm.links import forest


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, rows_per_cell: int, most: int = 256, in_all: int = 16_384) -> dict[tuple[int, int], np.ndarray]:
    """Unit vectors that divide each (label, width): one for ``rows_per_cell`` vectors, from 2 up to ``most``.

    They are drawn by a hash. With so many labels that more than ``in_all`` would be
    needed, some get fewer or none; a label without pivots is one cell.
    """
    kinds = vectors.groupBy("label", "width").agg(F.count("*").alias("size")).withColumn(
        "wanted", F.least(F.lit(most), F.greatest(F.lit(2), F.floor(F.col("size") / rows_per_cell))))
    draw = F.pmod(F.xxhash64("node"), F.lit(2**30)) / F.lit(float(2**30))
    order = Window.partitionBy("label", "width").orderBy(F.xxhash64("node"), "node")
    drawn = (vectors.join(sized(kinds), ["label", "width"]).where(draw < (4 * F.col("wanted") + 32) / F.col("size"))
             .withColumn("place", F.row_number().over(order)).where("place <= wanted")
             .select("label", "width", "place", "embedding").orderBy("place", "label", "width").limit(in_all))
    found: dict[tuple[int, int], list] = {}
    for r in drawn.collect():
        found.setdefault((r["label"], r["width"]), []).append(np.array(r["embedding"]))
    return {k: _unit(pd.Series(own)) for k, own in found.items()}


def deal(nodes: DataFrame, least: float, rows_per_cell: int, block: int) -> DataFrame:
    """Deal vectors into cells in which any two that can be linked meet exactly once, and others at most once.

    Each vector lives in the cell of its nearest pivot and visits those with a
    lower number that the triangle inequality does not exclude. Residents meet each
    other and the visitors; visitors do not meet there. Large cells are split in
    blocks, of residents and of visitors, and each pair of blocks that has to meet
    becomes a cell. Adds ``cell`` and ``side``: 0 and 1 for the two blocks of a cell, 2 in a
    cell of one block.
    """
    pivots, reach = choose_pivots(nodes, rows_per_cell), 2 * np.sqrt(max(0.0, 2 - 2 * least)) + 1e-9

    @F.pandas_udf("array<struct<pivot int, home boolean>>")
    def cells_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for embeddings, labels in batches:
            out: list = [[(0, True)]] * len(embeddings)
            kinds = pd.Series(range(len(labels))).groupby([labels.to_numpy(), embeddings.map(len).to_numpy()])
            for kind, places in kinds:
                if kind in pivots:
                    cosine = _unit(embeddings.iloc[places]) @ pivots[kind].T
                    distance = np.sqrt(np.maximum(0, 2 - 2 * cosine))
                    nearest = distance.argmin(axis=1)
                    near = distance <= distance.min(axis=1)[:, None] + reach
                    for place, own, visited in zip(places, nearest, near):
                        out[place] = [(int(p), bool(p == own)) for p in np.flatnonzero(visited[:own + 1])]
            yield pd.Series(out)

    key = ["label", "width", "pivot"]
    dealt = cut(nodes.withColumn("in", F.explode(cells_of("embedding", "label"))).select("*", "in.pivot", "in.home").drop("in"))
    blocks = lambda home: F.ceil(F.count(F.when(F.col("home") == home, 1)) / F.lit(float(block))).cast("int")
    sizes = sized(dealt.groupBy(*key).agg(blocks(True).alias("residents"), blocks(False).alias("visitors")))
    # Residents have the lower block numbers.
    own = F.when(F.col("home"), F.pmod(F.xxhash64("node", F.lit(1)), F.col("residents"))).otherwise(
        F.col("residents") + F.pmod(F.xxhash64("node", F.lit(1)), F.col("visitors"))).cast("int")
    others = F.col("residents") + F.when(F.col("home"), F.col("visitors")).otherwise(0)
    met = (dealt.join(sizes, key).where("residents > 0").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), others - 1))))
    return (met.withColumn("cell", F.xxhash64(*key, F.least("own", "other"), F.greatest("own", "other")))
            .withColumn("side", F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int")))
            .drop("own", "other", "pivot", "home", "residents", "visitors"))


def _links_in_cell(frame: pd.DataFrame, least: float) -> pd.DataFrame:
    """Rows (node, n_links, link): how many vectors of the cell are linked with each node, and links that span the cell."""
    side, copies, nodes = (frame[c].to_numpy() for c in ("side", "copies", "node"))
    unit, alone = _unit(frame["embedding"]), side[0] == 2
    counts, left, right = np.zeros(len(frame), np.int64), [], []
    one, two = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    for start in range(0, len(one), 512):
        rows, others = one[start:start + 512], two[start:] if alone else two
        linked = unit[rows] @ unit[others].T >= least
        if alone:
            linked = np.triu(linked, 1)
        counts[rows] += linked @ copies[others]
        counts[others] += linked.T @ copies[rows]
        i, j = np.nonzero(linked)
        a, b = forest(rows[i], others[j], len(frame))
        left.append(a)
        right.append(b)
    links = np.full(len(frame), None, object)
    if left:
        a, b = forest(np.concatenate(left), np.concatenate(right), len(frame))
        links[a] = nodes[b]
    out = pd.DataFrame({"node": nodes, "n_links": counts, "link": links})
    return out[(out["n_links"] > 0) | out["link"].notna()]


def near_vectors(vectors: DataFrame, least: float = 0.93, rows_per_cell: int = 1024, block: int = 2048) -> DataFrame:
    """Direct links and connected component of every vector.

    Takes vec_id, embedding and label. Two vectors are linked if their labels
    are equal and their cosine is at least ``least``. On unit vectors that is a
    distance of at most r = sqrt(2 - 2 least). Each vector is at home in the cell
    of its nearest pivot. By the triangle inequality, whatever is within r of a
    vector of another cell is at most 2 r farther from that cell's pivot than
    from its own, so it visits that cell, if that has the lower number. Cells are
    joined one by one, large ones in blocks, and no pair is compared twice.

    Returns vec_id, n_links (other rows linked), component_id (smallest vec_id
    of the component) and kept (vec_id = component_id). Equal vectors are
    compared once and count as linked rows. A vector that is NULL, zero, or has a
    NULL or non-finite component, and one with a NULL label, has no links and
    is its own component; so are vectors of another length.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(F.col("label").isNotNull() & finite, F.lit(False))
    # Zero has one bit pattern here, so that equal vectors have equal keys.
    values = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))
    key = F.concat(F.hex(F.xxhash64("label", values)), F.lit("-"), F.hex(F.xxhash64(F.lit(1), "label", values)))
    rows = cut(vectors.select("vec_id", "label", "embedding", F.when(usable, key).alias("node")))
    nodes = cut(rows.where("node is not null").groupBy("node").agg(
        F.any_value("label").alias("label"), F.any_value("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("width", F.size("embedding")))
    links = cut(deal(nodes, least, rows_per_cell, block).select("cell", "side", "node", "copies", "embedding").groupBy("cell")
                .applyInPandas(lambda frame: _links_in_cell(frame, least), "node string, n_links long, link string"))
    joined = components(links.where("link is not null").select("node", F.col("link").alias("other")))
    found = (nodes.select("node", "first_id", "copies").join(links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left")
             .join(joined, "node", "left").withColumn("root", F.coalesce("root", "node")))
    smallest = found.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = sized(found.join(sized(smallest), "root").select("node", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.select("vec_id", "node").join(found, "node", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every row of the embeddings."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
