"""Find benchmark items inside documents by SimHash fingerprints of item-sized windows."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import cut, read_table, sized, text_key

# Bits of a fingerprint at which each block starts.
BLOCKS = (0, 11, 22, 33, 44, 54, 64)
# Six blocks with at most two different bits each guarantee every fingerprint within 17 bits.
RADIUS, BLOCK_RADIUS = 17, 2


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased runs of letters and digits of a text, in order."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]++", " ")), " ")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def shingles(words: Column, size: int) -> Column:
    """Hash of every run of ``size`` words; none for fewer words."""
    last = F.size(words) - size
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                                         lambda k: F.xxhash64(*[F.get(words, k + n) for n in range(size)]))).otherwise(F.array().cast("array<long>"))


def weighted(words: Column, size: int) -> Column:
    """The distinct shingles as structs (hash, weight). A shingle weighs as much as it has different words."""
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0))), lambda k: F.struct(
        F.xxhash64(*[F.get(words, k + n) for n in range(size)]).alias("hash"),
        F.size(F.array_distinct(F.slice(words, k + 1, size))).alias("weight"))))


def simhash(items: Column) -> Column:
    """64-bit fingerprint: each bit is the sign of the weighted vote of all hashes."""
    vote = lambda bit: F.aggregate(items, F.lit(0), lambda total, x: total + x["weight"] * (F.getbit(x["hash"], bit).cast("int") * 2 - 1))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda bits, bit: bits.bitwiseOR(
        F.when(vote(bit) > 0, F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))))


def _block(bits: Column, k: int) -> Column:
    return F.shiftrightunsigned(bits, BLOCKS[k]).bitwiseAND(F.lit((1 << (BLOCKS[k + 1] - BLOCKS[k])) - 1))


def item_blocks(items: DataFrame) -> DataFrame:
    """Rows (block, value, item_key, item_bits): block values that a fingerprint within the radius may have."""
    def variants(k: int) -> Column:
        width = BLOCKS[k + 1] - BLOCKS[k]
        masks = [sum(1 << b for b in bits) for n in range(BLOCK_RADIUS + 1) for bits in combinations(range(width), n)]
        return F.transform(F.array(*[F.lit(m).cast("long") for m in masks]), lambda m: F.struct(F.lit(k).alias("block"), _block(F.col("item_bits"), k).bitwiseXOR(m).alias("value")))

    blocks = F.flatten(F.array(*[variants(k) for k in range(len(BLOCKS) - 1)]))
    return items.select("item_key", "item_bits", F.explode(blocks).alias("at")).select("at.block", "at.value", "item_key", "item_bits")


def _share(a: Column, b: Column) -> Column:
    weight = lambda items: F.aggregate(items, F.lit(0), lambda total, x: total + x["weight"])
    return weight(F.array_intersect(a, b)) / weight(F.array_union(a, b))


def _with_previous(hashes: Column) -> Column:
    """Each shingle with the one before it, 0 for the first."""
    return F.get(F.transform(F.array(hashes), lambda h: F.slice(F.arrays_zip(
        h.alias("shingle"), F.concat(F.array(F.lit(0).cast("long")), h).alias("previous")), 1, F.size(h))), F.lit(0))


def _whole_texts(docs: DataFrame, items: DataFrame, words: int) -> DataFrame:
    """Texts that have the same words as an item of fewer than ``words`` words."""
    few = rf"^[^\p{{L}}\p{{N}}]*+(?:[\p{{L}}\p{{N}}]++[^\p{{L}}\p{{N}}]*+){{1,{words - 1}}}$"
    short = items.where(F.size("words").between(1, words - 1)).distinct()
    return (docs.where(F.col("text").rlike(few)).select(text_key(F.col("text")).alias("text_key"), word_hashes(F.col("text")).alias("words"))
            .join(sized(short), "words").select("text_key", "item_id", F.lit(1.0).alias("similarity")).distinct())


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, words: int = 5) -> DataFrame:
    """Texts that contain a benchmark item, as rows (text_key, item_id, similarity).

    A window has as many words as an item. Windows are taken around every run of
    shingles that text and item share: one where the item would begin if the run has its
    place in it, and one from the run's start, which finds items whose parts stand in another
    order. Windows whose SimHash fingerprint is within 17
    of 64 bits of an item's are then compared exactly: the weights of common
    shingles, divided by those of all, must reach ``least``. Two sets at 0.8
    differ in 10 bits on average, and 1 pair in 200 at that similarity is missed;
    equal ones differ in none.

    An item of fewer than ``words`` words is found where it is the whole text, as
    so few words also stand in texts that have nothing to do with it. Items without words match nothing, and neither
    do NULL texts. Items with equal texts match together.
    """
    all_items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words"))
    items = all_items.where(F.size("words") >= words)
    items = items.withColumn("item_key", F.xxhash64("words")).withColumn("parts", weighted(F.col("words"), words))
    items = cut(items.withColumn("item_bits", simhash(F.col("parts"))))
    places = (items.select(F.size("words").alias("n_words"), F.posexplode(_with_previous(shingles(F.col("words"), words))).alias("offset", "at"))
              .select("n_words", "offset", "at.shingle", F.col("at.previous").alias("item_previous")).distinct())
    run_start = F.when(F.col("previous") != F.col("item_previous"), F.col("place"))
    starts = F.array_compact(F.array(F.greatest(F.col("place") - F.col("offset"), F.lit(0)), run_start))
    found = (docs.select(text_key(F.col("text")).alias("text_key"), word_hashes(F.col("text")).alias("words"))
             .select("text_key", F.posexplode(_with_previous(shingles(F.col("words"), words))).alias("place", "at")).select("text_key", "place", "at.*")
             .join(sized(places), "shingle").select("text_key", F.explode(starts).alias("start"), "n_words").distinct())
    windows = sized(found.groupBy("text_key").agg(F.collect_list(F.struct("start", "n_words")).alias("windows")))
    near = (docs.select(text_key(F.col("text")).alias("text_key"), "text").join(windows, "text_key").dropDuplicates(["text_key"])
            .select("text_key", word_hashes(F.col("text")).alias("words"), "windows")
            .select("text_key", F.explode(F.transform("windows", lambda w: F.slice("words", w["start"] + 1, w["n_words"]))).alias("words"))
            .where(F.size("words") >= words).select("text_key", weighted(F.col("words"), words).alias("window")))
    near = cut(near.withColumn("bits", simhash(F.col("window"))))
    at = F.explode(F.array(*[F.struct(F.lit(k).alias("block"), _block(F.col("bits"), k).alias("value")) for k in range(len(BLOCKS) - 1)]))
    pairs = (near.select("text_key", "window", "bits", at.alias("at")).select("text_key", "window", "bits", "at.block", "at.value")
             .join(sized(item_blocks(items.select("item_key", "item_bits").distinct())), ["block", "value"])
             .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS))
    return (pairs.join(sized(items.select("item_key", "item_id", "parts")), "item_key")
            .select("text_key", "item_id", _share(F.col("window"), F.col("parts")).alias("similarity")).where(F.col("similarity") >= least)
            .groupBy("text_key", "item_id").agg(F.max("similarity").alias("similarity"))
            .unionByName(_whole_texts(docs, all_items, words)))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """One row (doc_id, item_id, similarity) for each benchmark item that a document contains."""
    matches = sized(benchmark_matches(docs, benchmark, **settings).withColumnRenamed("text_key", "key"))
    return docs.join(matches, text_key(docs["text"]) == matches["key"]).select(docs["doc_id"], matches["item_id"], matches["similarity"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Keep the documents that contain no benchmark item, with their columns as they are."""
    keys = sized(benchmark_matches(docs, benchmark, **settings).select(F.col("text_key").alias("key")).distinct())
    return docs.join(keys, text_key(docs["text"]) == keys["key"], "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
