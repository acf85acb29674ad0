"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
with the columns of the table; the last one returns a row for each copy in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.llm.common import read_table
from lakeshore.llm.decontamination import drop_contaminated
from lakeshore.llm.language import drop_unknown_languages
from lakeshore.llm.line_dedup import drop_repeated_lines
from lakeshore.llm.mixing import cycled_weights, emit_copies, mix
from lakeshore.llm.ngram_join import keep_one_of_each_class
from lakeshore.session import run_location


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return drop_unknown_languages(docs, docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that a source repeats on many pages out of the texts."""
    return drop_repeated_lines(docs).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_class(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that the sources reach their shares of 150% of all words."""
    return emit_copies(mix(docs, cycled_weights(), share=1.5))


STAGES = [
    ("language", with_language),
    ("line_dedup", without_boilerplate),
    ("near_copies", without_near_copies),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored and read again by the next."""
    folder, docs = run_location(spark, "corpus"), read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
