"""Find texts with similar sets of word shingles by a chosen-path join."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import components, cut, packed, read_table, sized, text_key
from lakeshore.llm.grams import distinct_shingles, mix, portions, shingle_hashes
from lakeshore.llm.links import forest, in_blocks

COORDINATES = 128
SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
BLOCK = 512


def _sketches(texts: list[bytes], words: int) -> tuple[list[bytes | None], np.ndarray, np.ndarray]:
    """Of each text: the key of its shingle set, 128 one-bit minima, and 64 minima of 32 bits."""
    hashes, offsets = shingle_hashes(texts, words)
    full = np.flatnonzero(np.diff(offsets))
    keys: list[bytes | None] = [None] * len(texts)
    bits, minima = np.zeros((len(texts), 2), np.int64), np.zeros((len(texts), COORDINATES // 2), np.uint32)
    if not len(full):
        return keys, bits, minima
    for place in full:
        own = np.unique(hashes[offsets[place]:offsets[place + 1]])
        keys[place] = own.sum().tobytes() + mix(own).sum().tobytes()
    lowest = np.empty((len(full), COORDINATES), np.uint64)
    for k, seed in enumerate(SEEDS):
        lowest[:, k] = np.minimum.reduceat((hashes ^ (seed >> np.uint64(7))) * seed, offsets[full])
    lowest = mix(lowest)
    bits[full] = np.packbits((lowest & np.uint64(1)).astype(bool), axis=1).view(np.int64)
    minima[full] = lowest[:, ::2] >> np.uint64(32)
    return keys, bits, minima


def shingle_sketches(docs: DataFrame, words: int) -> DataFrame:
    """One row per document: doc_id, text_key, node (key of its shingle set, NULL without words), bits and minima.

    Only texts go to Python, so ids stay exact.
    """
    @F.pandas_udf("node binary, bits0 long, bits1 long, minima binary")
    def sketch(column: pd.Series) -> pd.DataFrame:
        parts = [pd.DataFrame({"node": [], "bits0": [], "bits1": [], "minima": []})]
        for _, texts in portions(column.tolist()):
            keys, bits, minima = _sketches(texts, words)
            parts.append(pd.DataFrame({"node": keys, "bits0": bits[:, 0], "bits1": bits[:, 1], "minima": [m.tobytes() for m in minima]}))
        return pd.concat(parts[1:] or parts, ignore_index=True)

    return docs.select("doc_id", text_key(F.col("text")).alias("text_key"), sketch("text").alias("sketch")).select("doc_id", "text_key", "sketch.*")


def _near(a: str, b: str, reach: int) -> Column:
    return F.bit_count(F.col(f"{a}.bits0").bitwiseXOR(F.col(f"{b}.bits0"))) + F.bit_count(F.col(f"{a}.bits1").bitwiseXOR(F.col(f"{b}.bits1"))) <= reach


def candidate_links(nodes: DataFrame, runs: int, small: int, reach: int) -> DataFrame:
    """Pairs (a, b) of nodes that share a path and whose sketches differ in at most ``reach`` bits.

    A path starts at its run. Each step samples a coordinate by a hash of the path
    so far and appends the set's minimum there, which is a random shingle of the
    set. So two sets stay together with a probability equal to their similarity.
    Buckets of up to ``small`` nodes are compared in full. In a larger bucket the
    smallest node is compared with all others. What is near it leaves with it,
    and the rest goes one step on, until no large bucket is left.
    """
    coordinate = (F.pmod("path", F.lit(COORDINATES // 2)) * 4 + 1).cast("int")
    step = F.xxhash64("path", F.substring("minima", coordinate, F.lit(4)))
    frontier = nodes.select(F.struct("node", "bits0", "bits1").alias("item"), "minima", F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("run")).select(
        "item", "minima", F.xxhash64("run").alias("path"))
    found, compared = [], []
    while True:
        here = frontier.withColumn("path", step)
        buckets = here.groupBy("path").agg(F.count("*").alias("n"), F.min("item").alias("hub")).where(F.col("n") > small)
        large = sized(buckets.select("path", "hub"), 200_000)
        compared.append(here.select(F.lit(len(compared)).alias("depth"), "path", "item").join(large, "path", "left_anti"))
        if large.isEmpty():
            break
        rest = cut(here.join(large, "path").withColumn("near", _near("item", "hub", reach)))
        rest = packed(rest, rest.count())
        found.append(rest.where("near and item.node != hub.node").select(F.col("hub.node").alias("a"), F.col("item.node").alias("b")))
        frontier = rest.where("not near").select("item", "minima", "path")
    # The small buckets of all steps are compared at once, as a step leaves only a few.
    pairs = (reduce(DataFrame.unionByName, compared).groupBy("depth", "path").agg(F.array_sort(F.collect_list("item")).alias("items"))
             .where("size(items) > 1").select("items", F.posexplode("items").alias("place", "one"))
             .select("one", F.explode(F.slice("items", F.col("place") + 2, small)).alias("two"))
             .where(_near("one", "two", reach)).select(F.col("one.node").alias("a"), F.col("two.node").alias("b")))
    return reduce(DataFrame.unionByName, found, pairs)


def _similar(left: list[np.ndarray], right: list[np.ndarray], least: float) -> np.ndarray:
    """Which sets of ``left`` and ``right`` have a Jaccard similarity of at least ``least``."""
    sets = left if left is right else left + right
    tokens, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(tokens, kind="stable")
    fresh = np.concatenate([[True], np.diff(tokens[order]) != 0])
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1
    column, owners = (np.cumsum(fresh & shared) - 1)[shared], owners[order][shared]
    common, skip = np.zeros((len(left), len(right)), np.float32), 0 if left is right else len(left)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [start, start + 2048])
        held = np.zeros((len(sets), 2048), np.float32)
        held[owners[a:b], column[a:b] - start] = 1
        common += held[:len(left)] @ held[skip:].T
    sizes = np.array([len(s) for s in left], float)[:, None] + np.array([len(s) for s in right], float)
    return common >= (sizes - common) * least - 1e-9


def _links_in_cell(frame: pd.DataFrame, least: float) -> pd.DataFrame:
    """Rows (node, n_links, link): the documents each node is linked with, and links that span its group."""
    out = []
    for _, group in frame.groupby("root", sort=False):
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        nodes, copies, side = group["node"].to_numpy(), group["copies"].to_numpy(), group["side"].to_numpy()
        one = np.flatnonzero(side != 1)
        two = one if side[0] == 2 else np.flatnonzero(side == 1)
        if not len(one) or not len(two):
            continue
        left = [sets[k] for k in one]
        linked = _similar(left, left if two is one else [sets[k] for k in two], least)
        if two is one:
            np.fill_diagonal(linked, False)
        counts = np.zeros(len(nodes), np.int64)
        counts[one] = linked @ copies[two]
        if two is not one:
            counts[two] = linked.T @ copies[one]
        i, j = np.nonzero(linked)
        a, b = forest(one[i], two[j], len(nodes))
        links = np.full(len(nodes), None, object)
        links[a] = nodes[b]
        out.append(pd.DataFrame({"node": nodes, "n_links": counts, "link": links}))
    return pd.concat(out) if out else pd.DataFrame({"node": [], "n_links": [], "link": []})


def similar_documents(docs: DataFrame, least: float = 0.8, words: int = 5, runs: int = 10, small: int = 32,
                      block: int = BLOCK) -> DataFrame:
    """Class and number of links of every document.

    Two documents are linked if the sets of their ``words``-word shingles have a
    Jaccard similarity of at least ``least``. Words are lower-cased runs of
    letters and digits. Documents with equal sets are treated as one until the
    end. A pair of similarity s stays together for k steps of a run with
    probability s^k, and ten runs miss a pair at 0.8 in small buckets with
    a probability of 1e-7 after one step and 0.06 after six. Candidates
    are then compared by their whole sets.

    Returns doc_id, text_key (key of the text), class_key (key of the class, NULL
    for a text without words), class_id (smallest doc_id of the class) and n_links
    (other documents linked directly, copies included).
    Texts that are NULL or have no word are linked with nothing and are classes
    of their own. Rows that repeat count as documents. A NULL id stays NULL.
    """
    sketches = cut(shingle_sketches(docs, words))
    nodes = sketches.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.min("text_key").alias("text_key"),
        F.any_value("bits0").alias("bits0"), F.any_value("bits1").alias("bits1"), F.any_value("minima").alias("minima"))
    nodes = cut(nodes)
    # 128 one-bit minima of two sets at 0.8 differ in 13 bits on average, with a deviation of 3.4.
    reach = int(COORDINATES * (1 - least) / 2 + 3 * (COORDINATES * (1 - least) / 2) ** 0.5)
    roots = components(candidate_links(nodes, runs, small, reach))
    roots = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    chosen = roots.join(roots.groupBy("root").agg(F.count("*").alias("size")), "root").join(nodes.select("node", "copies", "text_key"), "node")

    def shingles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start, texts in portions(frame["text"].tolist()):
                part = frame.iloc[start:start + len(texts)].drop(columns="text")
                yield part.assign(shingles=[s.tobytes() for s in distinct_shingles(texts, words)])

    texts = (docs.select(text_key(F.col("text")).alias("text_key"), "text").join(sized(chosen), "text_key")
             .dropDuplicates(["node"]).select("node", "root", "size", "copies", "text"))
    sets = cut(texts.mapInPandas(shingles, "node binary, root binary, size long, copies long, shingles binary"))
    # Small groups share cells, so that no cell is a task of a few rows.
    shared = F.pmod(F.xxhash64("root"), F.lit(sets.count() // (4 * block) + 1))
    cells = (in_blocks(sets, F.col("root"), F.col("size"), "node", block)
             .withColumn("cell", F.when(F.col("size") <= block, shared).otherwise(F.col("cell"))))
    links = cut(cells.groupBy("cell").applyInPandas(lambda frame: _links_in_cell(frame, least), "node binary, n_links long, link binary"))
    classes = components(links.where("link is not null").select("node", F.col("link").alias("other")))
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    found = (nodes.select("node", "first_id", "copies").join(counts, "node", "left").join(classes, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    smallest = found.groupBy("root").agg(F.min("first_id").alias("class_id"))
    found = found.join(smallest, "root").select("node", F.col("root").alias("class_key"), "class_id", (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"))
    return (sketches.select("doc_id", "text_key", "node").join(found, "node", "left")
            .select("doc_id", "text_key", "class_key", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return similar_documents(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")


def keep_one_of_each_class(docs: DataFrame, **settings) -> DataFrame:
    """Keep the document with the smallest id of each class of :func:`similar_documents`.

    Columns stay as they are. Of rows that repeat an id and a text, one stays,
    and so it is for rows without an id.
    """
    found = (similar_documents(docs.select("doc_id", "text"), **settings).where("class_key is not null")
             .groupBy("class_key", "doc_id", "text_key").agg(F.count("*").alias("times"))
             .withColumn("place", F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")))
    found = cut(found)
    first = found.groupBy("class_key").agg(F.min("place").alias("first"))
    places = found.join(first, "class_key").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "times", (F.col("place") == F.col("first")).alias("stays"))

    def same(few: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(few["id"]) & (text_key(docs["text"]) == few["key"])

    others, repeated = sized(places.where("not stays")), sized(places.where("stays and times > 1"))
    kept = docs.join(others, same(others), "left_anti")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, same(repeated), "left_anti").unionByName(docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))
