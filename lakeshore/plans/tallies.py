"""Pre-counted word tallies and gridded population totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore import schemas, session
from lakeshore.functions.columns import finite_or_null, load_time, split_field
from lakeshore.sources.readers import bind_by_name, read_table
from lakeshore.sources.writers import materialize, read_csv_export, replace_table, write_csv


def word_totals(tallies: DataFrame) -> DataFrame:
    """(word, word_count): total count per exact word text over all corpora."""
    return tallies.groupBy("word").agg(F.sum("word_count").alias("word_count"))


def positive_words_without_apostrophe(tallies: DataFrame) -> DataFrame:
    """(word, sum_word_count) over positive counts of words without an apostrophe,
    largest first."""
    kept = tallies.where((F.col("word_count") > 0) & F.col("word").isNotNull()
                         & ~F.col("word").contains("'"))
    return (kept.groupBy("word").agg(F.sum("word_count").alias("sum_word_count"))
                .orderBy(F.col("sum_word_count").desc(), F.col("word").asc()))


def grid_population(lines: DataFrame) -> DataFrame:
    """Population value of each raw 'lat<TAB>lon<TAB>population' line, as a 32-bit float.

    A missing field, text that is not a number, NaN or infinity gives NULL.
    """
    value = finite_or_null(split_field("_c0", "\t", 2, "float"))
    return lines.select("country", value.alias("population"))


def population_by_country(lines: DataFrame, at=None) -> DataFrame:
    """(country, population, etl_time): summed population per country, one load time."""
    values = grid_population(lines)
    return (values.groupBy("country")
                  .agg(F.sum(F.col("population").cast("double")).alias("population"))
                  .withColumn("etl_time", load_time(at)))


def exact_median(values: DataFrame, column: str, name: str = "median") -> DataFrame:
    """Exact median of ``column`` (mean of the two middle values for an even count).

    Distinct values are counted and stored in sorted ranges, one per task. The
    counts of the ranges, one row each, tell which range holds a middle rank, and
    only there are values ranked one by one.
    """
    counts = (values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
              .groupBy("v").agg(F.count(F.lit(1)).alias("c")))
    spark = values.sparkSession
    stored = materialize(counts.repartitionByRange("v").withColumn("part", F.spark_partition_id()),
                         session.checkpoint_location(spark, "median"))
    parts = stored.groupBy("part").agg(F.sum("c").alias("held"))
    upto = F.sum("held").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0))
    n = F.sum("held").over(Window.partitionBy())
    # 1-based ranks of the middle value(s)
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = (parts.select("part", (upto - F.col("held")).alias("before"), upto.alias("upto"), n.alias("n"))
              .where(((F.col("before") < low) & (F.col("upto") >= low)) | ((F.col("before") < high) & (F.col("upto") >= high))))
    inside = F.sum("c").over(Window.partitionBy("part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    ranked = stored.join(F.broadcast(middle.drop("upto")), "part").withColumn("upto", F.col("before") + inside)
    holds = lambda rank: (F.col("upto") - F.col("c") < rank) & (F.col("upto") >= rank)
    return ranked.agg(((F.max(F.when(holds(low), F.col("v"))) + F.max(F.when(holds(high), F.col("v")))) / 2).alias(name))


def approx_median(values: DataFrame, column: str, name: str = "approx_median",
                  accuracy: int = 10_000) -> DataFrame:
    """A value of ``column`` whose rank is within n/accuracy of the middle (a sketch,
    bounded memory whatever the input size)."""
    return values.agg(F.percentile_approx(F.col(column).cast("double"), 0.5, accuracy).alias(name))


# ---------------------------------------------------------------- jobs

def _tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return bind_by_name(read_table(spark, data_dir, "word_tallies"), schemas.WORD_TALLIES)


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "population_grid")


def word_tally_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total count per exact word text over all pre-counted corpora."""
    return word_totals(_tallies(spark, data_dir))


def word_tally_no_apostrophe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the positive, apostrophe-free word sums as CSV and return the export."""
    result = positive_words_without_apostrophe(_tallies(spark, data_dir))
    path = session.table_location(spark, "word_tally_no_apostrophe_csv")
    write_csv(result, path)
    return (read_csv_export(spark, path, "word string, sum_word_count bigint")
            .orderBy(F.col("sum_word_count").desc(), F.col("word").asc()))


def population_by_country_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-country population as catalog table ``population_by_country``; return it."""
    totals = population_by_country(_grid(spark, data_dir))
    return replace_table(totals, "population_by_country",
                         session.table_location(spark, "population_by_country"))


def median_country_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of the per-country population totals."""
    return exact_median(population_by_country(_grid(spark, data_dir)), "population")


def approx_median_country_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of the per-country totals (rank error 1/10,000 of n)."""
    return approx_median(population_by_country(_grid(spark, data_dir)), "population")


# ---------------------------------------------------------------- DuckDB statements

WORD_TALLY_TOTALS_SQL = """
SELECT word, CAST(sum(word_count) AS BIGINT) AS word_count FROM word_tallies GROUP BY word"""

WORD_TALLY_NO_APOSTROPHE_SQL = """
SELECT word, CAST(sum(word_count) AS BIGINT) AS sum_word_count FROM word_tallies
WHERE word_count > 0 AND word IS NOT NULL AND NOT contains(word, '''')
GROUP BY word ORDER BY sum_word_count DESC"""

_COUNTRY_TOTALS_SQL = """
SELECT country, sum(CAST(CASE WHEN isnan(v) OR isinf(v) THEN NULL ELSE v END AS DOUBLE)) AS population
FROM (SELECT country, TRY_CAST(split_part(_c0, chr(9), 3) AS FLOAT) AS v FROM population_grid) t
GROUP BY country"""

MEDIAN_COUNTRY_POPULATION_SQL = f"""
SELECT CAST(median(population) AS DOUBLE) AS median FROM ({_COUNTRY_TOTALS_SQL}) t"""
