"""Mix sources to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import read_table, sized, unused

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Column, share: float, max_repeats: float) -> DataFrame:
    """Target size of each source.

    ``sizes`` has one row per source (``source``, ``source_size``); ``weights``
    may use ``place``, the 1-based rank of the source by code point, NULL last.
    All targets together are ``share`` times all sizes. A target stops at
    ``max_repeats`` times its source's size, and what is over goes to the other
    sources by weight. With sources in order of size per weight, those that
    stop come first, so running sums find the common level.
    """
    ranked = (sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
              .withColumn("weight", weights.cast("double"))
              .withColumn("top", F.col("source_size") * F.lit(float(max_repeats))))
    order = Window.orderBy(F.col("top") / F.col("weight"), "place")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("top").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    stops = ranked.withColumn("level", level).withColumn("stops", F.col("top") <= F.col("level") * F.col("weight"))
    common = F.coalesce(F.min(F.when(~F.col("stops"), F.struct(F.col("top") / F.col("weight"), "place", "level"))).over(everything)["level"], F.lit(0.0))
    return stops.select("source", "source_size", F.when(F.col("stops"), F.col("top")).otherwise(common * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: Column, share: float = 1.0, max_repeats: float = 2.0, seed: int = 0) -> DataFrame:
    """Say how often each document goes into the mix.

    Adds ``size`` (words), ``source_size``, ``target`` and ``copies``. A source
    is repeated ``target / source_size`` times: each document gets the whole
    part of that rate, and one more copy with the fraction as probability,
    decided by a hash of its id, text and ``seed``. Reruns agree, and repeated
    rows are decided alike. A NULL source is a source of its own; a NULL or
    empty text has size 0. A source without words has target 0 and no copies.
    Columns of ``docs`` with the added names are replaced.
    """
    sized_docs = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count(F.col("text")))
    totals = sized_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    of_source = unused("mix_source", docs)
    targets = sized(source_targets(totals, weights, share, max_repeats).withColumnRenamed("source", of_source))
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(2**52)) / F.lit(float(2**52))
    return (sized_docs.join(targets, F.col("source").eqNullSafe(F.col(of_source)), "left").drop(of_source)
            .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """One row per copy of each document that :func:`mix` takes, numbered by ``copy``."""
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))


def cycled_weights() -> Column:
    """Weights 3, 1, 2 in turn, by the rank of the source."""
    return F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.pmod(F.col("place") - 1, F.lit(3)) + 1).cast("int"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document when the sources share 150% of all words."""
    mixed = mix(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"), cycled_weights(), share=1.5)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
