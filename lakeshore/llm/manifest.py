"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

The rows of each group (by default, each language) are the leaves of a binary hash
tree, and the roots of the groups are the leaves of one more. Trees are stored as
records from a digest to the nodes below it, six levels at a time, so that a tree of
ten billion leaves is six records deep.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import cut, read_table, sized

# Binary levels in one record, and bits in one digit of a leaf's rank.
DIGIT = 6
# Partition number and row number in monotonically_increasing_id().
PARTITION_BITS = 33

# All levels of nodes above `nodes`, from the leaves up: two neighbours give one node, a lone last one a node of its own.
# In a record that holds the root (`nodes` are all there are, `n` of them), this ends at the first single node.
FOLD = f"""
aggregate(sequence(1, {DIGIT}), array(nodes), (levels, i) ->
  if(n = size(nodes) AND size(element_at(levels, -1)) = 1, levels,
     concat(levels, array(transform(
       sequence(0, cast((size(element_at(levels, -1)) - 1) div 2 as int)),
       p -> sha2(concat(element_at(levels, -1)[2 * p], coalesce(get(element_at(levels, -1), 2 * p + 1), '')), 256))))))"""

# The nodes beside the way from a record's digest down to its child number `digit`; '' where a node has no neighbour.
BESIDE = """
transform(sequence(size(levels) - 2, 0, -1), level -> named_struct(
  'digest', coalesce(get(levels[level], shiftright(digit, level) ^ 1), ''),
  'left', (shiftright(digit, level) & 1) = 1))"""

NO_PATH = "cast(array() as array<struct<digest: string, left: boolean>>)"


@dataclass
class HashTrees:
    """``records[h]`` has the nodes of height h + 1 with all ``levels`` below them; ``roots`` has each tree's root and height."""

    records: list[DataFrame]
    roots: DataFrame


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, as lower-case hex: each with its length in bytes before it, NULL as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def ranked(df: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Number the rows of each tree from 0 in ``order``, as ``rank``, and add the tree's size ``n``.

    Rows are sorted over all partitions and numbered there. Only the counts of
    each partition are summed up, so a tree may hold any share of the rows.
    """
    spot = F.shiftright("at", PARTITION_BITS)
    rows = cut(df.orderBy(tree, *order).withColumn("at", F.monotonically_increasing_id())).withColumn("part", spot)
    parts = rows.groupBy(tree, "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy(tree).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sized(parts.select(tree, "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                               F.sum("rows").over(Window.partitionBy(tree)).alias("n")))
    return rows.join(parts, [tree, "part"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def grow(leaves: DataFrame) -> HashTrees:
    """Hash trees over ``leaves`` (tree, rank, n, digest)."""
    nodes = leaves.select("tree", "rank", "n", "digest")
    records, roots = [], [nodes.where("n = 1").select("tree", "digest", F.lit(0).alias("height"))]
    while True:
        blocks = (nodes.where("n > 1").withColumn("digit", F.col("rank") % (1 << DIGIT))
                  .groupBy("tree", F.shiftright("rank", DIGIT).alias("rank"), "n")
                  .agg(F.sort_array(F.collect_list(F.struct("digit", "digest")))["digest"].alias("nodes")))
        stored = cut(blocks.withColumn("levels", F.expr(FOLD)).select(
            "tree", "rank", F.expr(f"(n + {(1 << DIGIT) - 1}) div {1 << DIGIT}").alias("n"), F.expr("element_at(levels, -1)[0]").alias("digest"), "levels"))
        if stored.isEmpty():
            break
        records.append(stored)
        nodes = stored.drop("levels")
        roots.append(nodes.where("n = 1").select("tree", "digest", F.lit(len(records)).alias("height")))
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return HashTrees(records, cut(found))


def paths(trees: HashTrees, starts: DataFrame, requests: DataFrame) -> DataFrame:
    """Add to each requested leaf the ``path`` of nodes beside its way down from the root.

    ``starts`` has a path that leads to each root (tree, path, and columns to hand
    down); ``requests`` has (tree, rank, and any columns). Each step looks up the
    records of the digests it has reached and turns to the children that the next
    digit of a requested rank names. Requests with equal first digits go down
    together, so no record is looked up more than once for each node.
    """
    roots = trees.roots.join(starts, "tree").withColumn("node", F.lit(0).cast("long"))
    reached = roots.where(F.col("height") == len(trees.records)).drop("height")
    for height in range(len(trees.records), 0, -1):
        records = trees.records[height - 1].select("digest", "levels").dropDuplicates(["digest"])
        wanted = requests if height == 1 else requests.select("tree", F.shiftright("rank", DIGIT * (height - 1)).alias("rank")).distinct()
        wanted = wanted.withColumn("node", F.shiftright("rank", DIGIT)).withColumn("digit", (F.col("rank") % (1 << DIGIT)).cast("int"))
        reached = (reached.join(records, "digest").drop("digest").join(wanted, ["tree", "node"])
                   .withColumn("path", F.concat("path", F.expr(BESIDE)))
                   .withColumn("digest", F.expr("levels[0][digit]")).drop("levels", "digit", "node"))
        if height > 1:
            reached = reached.withColumnRenamed("rank", "node").unionByName(roots.where(F.col("height") == height - 1).drop("height"))
    lone = roots.where("height = 0").drop("height", "node").join(requests, "tree")
    return reached.unionByName(lone) if trees.records else lone


def manifest(rows: DataFrame) -> DataFrame:
    """Prove each row: add ``subroot``, ``root`` and ``path``, the nodes beside its way from leaf to root.

    ``rows`` has ``tree`` (not NULL), ``rank``, ``n`` and ``digest`` as from :func:`ranked`,
    and any other columns but those added. An empty table has no root and no rows.
    """
    groups = grow(rows)
    tops = ranked(groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), "tree", ["group"])
    whole = grow(tops)
    start = whole.roots.select("tree", F.col("digest").alias("root"), F.expr(NO_PATH).alias("path"))
    tops = paths(whole, start, tops.select("tree", "rank", "group"))
    starts = cut(tops.select(F.col("group").alias("tree"), "root", F.col("digest").alias("subroot"), "path"))
    return paths(groups, starts, rows.drop("n", "digest")).withColumn("path", F.reverse("path"))


def folded(leaf: str, path: str = "path") -> Column:
    """The root that a leaf's digest and the nodes beside its way lead to."""
    return F.expr(f"aggregate({path}, {leaf}, (node, beside) -> "
                  "sha2(if(beside.left, concat(beside.digest, node), concat(node, beside.digest)), 256))")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents by language, with a trial of its proofs on altered rows.

    Leaves are in order of id; equal rows count each time, and documents without a
    language form the first group. One document in seven is altered by one in its
    stored length before its proof is checked, which the proof must show.
    """
    doc_id, source, lang, n_chars, text = map(F.col, ["doc_id", "source", "lang", "n_chars", "text"])
    altered = F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 0, F.lit(False)) & n_chars.isNotNull()
    leaves = cut(read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.concat(F.lit("="), lang), F.lit("")).alias("tree"),
        row_digest(doc_id, source, lang, n_chars, text).alias("digest"),
        F.when(altered, row_digest(doc_id, source, lang, n_chars.cast("decimal(20,0)") + 1, text)).alias("altered")))
    proofs = manifest(ranked(leaves, "tree", ["doc_id", "digest"])).withColumn("shown", F.coalesce("altered", "digest"))
    return proofs.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(F.array_join("path.digest", ""), 256).alias("proof_sha256"),
        folded("shown").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
