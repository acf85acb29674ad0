"""Predict the tip of a yellow trip from its other fields.

The prediction is a constant, a weight times each number, and a weight for each
value of a category. Spark's linear regression finds the weights with the least
squared error: one pass over the trips adds up products of the few fields that are
not zero in a row, and the weights follow from their sums.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.functions.columns import wall_clock
from lakeshore.sources.readers import read_table

NUMBERS = ["passenger_count", "trip_distance", "fare_amount", "tolls_amount"]
CATEGORIES = ["PULocationID", "DOLocationID", "payment_type"]
TARGET = "tip_amount"
# Trips picked up from then on are not learned from.
TRAINING_END = "2021-07-01"


def usable_trips(trips: DataFrame, longest: float = 100.0) -> DataFrame:
    """Trips of 0 to ``longest`` miles whose tip and fields are all known and finite."""
    def finite(name: str) -> Column:
        value = F.col(name).cast("double")
        return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))

    usable = F.col("trip_distance").between(0, longest)
    for name in [*NUMBERS, *CATEGORIES, TARGET]:
        usable &= finite(name)
    return trips.where(usable)


def train(trips: DataFrame) -> PipelineModel:
    """Learn the weights from ``trips``, repeated rows counting each time.

    All values of a category have a weight, the one for values not seen here
    included, so the weights are only fixed up to a constant; a penalty too small to
    change the error picks the smallest ones. The sums grow with the square of the
    number of category values (some 550 here), not with the trips; Spark solves up
    to 4,096 this way.
    """
    indexes, flags = [f"{c}_index" for c in CATEGORIES], [f"{c}_flags" for c in CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORIES, outputCols=indexes, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexes, outputCols=flags, dropLast=False),
        VectorAssembler(inputCols=[*NUMBERS, *flags], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol=TARGET, predictionCol="predicted_tip", solver="normal", regParam=1e-9),
    ]).fit(trips)


def prediction_errors(predicted: DataFrame) -> DataFrame:
    """Trips, root of the mean squared error, and the same for the mean tip as a plain guess, in and after the training time."""
    error = F.sqrt(F.avg(F.pow(F.col("predicted_tip") - F.col(TARGET), 2)))
    return predicted.groupBy("in_training").agg(F.count(F.lit(1)).alias("trips"), error.alias("error"), F.stddev_pop(TARGET).alias("plain_error"))


def tip_predictions(spark: SparkSession, data_dir: str, root: str | None = None, training_end: str = TRAINING_END) -> DataFrame:
    """Every usable yellow trip with its predicted tip.

    The model learns from trips picked up before ``training_end``, is stored in a
    new folder below ``root`` and loaded again for all trips; the errors in and
    after the training time are stored beside it. No trips to learn from is an
    error, unless there are no usable trips at all.
    """
    session.prepare(spark)
    folder = session.run_location(spark, "tip_model") if root is None else root
    trips = usable_trips(read_table(spark, data_dir, "yellow_trips")).select(
        "tpep_pickup_datetime", *NUMBERS, *CATEGORIES, TARGET,
        F.coalesce(F.col("tpep_pickup_datetime") < wall_clock(training_end), F.lit(False)).alias("in_training"))
    if trips.isEmpty():
        return trips.withColumn("predicted_tip", F.lit(None).cast("double"))
    train(trips.where("in_training")).write().save(f"{folder}/model")
    predicted = PipelineModel.load(f"{folder}/model").transform(trips).select(*trips.columns, "predicted_tip")
    prediction_errors(predicted).write.parquet(f"{folder}/errors")
    return predicted
