import random
from datetime import datetime

import numpy as np
import pytest

from lakeshore.plans.tip_model import CATEGORIES, NUMBERS, tip_predictions

SCHEMA = ("tpep_pickup_datetime timestamp_ntz, passenger_count int, trip_distance double, fare_amount double, tolls_amount double, "
          "PULocationID int, DOLocationID int, payment_type int, tip_amount double, extra int")


def trip(draw, month, zones):
    distance = draw.choice([0.0, 100.0, draw.expovariate(0.3) % 100])
    fare, zone, payment = 2.5 + 3 * distance + draw.random(), draw.randrange(zones), draw.choice([1, 1, 2, 3])
    tip = (0.2 * fare + zone % 5) * (payment == 1) + draw.gauss(0, 1)
    return (datetime(2021, month, draw.randrange(1, 28)), draw.randrange(7), distance, fare, draw.choice([0.0, 6.5]), zone, draw.randrange(zones), payment, tip, 1)


def least_error(rows):
    """The least mean squared error that any weights reach, from an exact solution."""
    numbers = np.array([[1.0, *r[1:5]] for r in rows])
    flags = [np.array([[float(r[k] == v) for v in sorted({r[k] for r in rows})] for r in rows]) for k in (5, 6, 7)]
    matrix, tips = np.hstack([numbers, *flags]), np.array([r[8] for r in rows])
    return np.mean((matrix @ np.linalg.lstsq(matrix, tips, rcond=None)[0] - tips) ** 2)


def test_error_is_the_least_possible_and_later_trips_use_the_same_weights(spark, scratch):
    draw = random.Random(3)
    early, late = [trip(draw, 6, 12) for _ in range(1500)], [trip(draw, 7, 15) for _ in range(300)]
    early += early[:200]
    base = (datetime(2021, 6, 1), 1, 1.0, 5.0, 0.0, 1, 1, 1, 1.0, 1)
    odd = [tuple(value if i == k else v for i, v in enumerate(base)) for k, value in [
        (1, None), (2, -0.1), (2, 100.1), (2, float("nan")), (3, float("inf")), (4, None), (5, None), (7, None), (8, None), (8, float("-inf")), (0, None)]]
    spark.createDataFrame(early + late + odd[:-1], SCHEMA).write.parquet(f"{scratch}/yellow_trips.parquet")
    result = tip_predictions(spark, scratch, f"{scratch}/out")
    assert result.columns == ["tpep_pickup_datetime", *NUMBERS, *CATEGORIES, "tip_amount", "in_training", "predicted_tip"]
    rows = result.collect()
    assert len(rows) == len(early) + len(late)
    trained = [r for r in rows if r.in_training]
    assert len(trained) == len(early)
    error = np.mean([(r.predicted_tip - r.tip_amount) ** 2 for r in trained])
    assert error <= 1.001 * least_error(early)
    assert np.isfinite([r.predicted_tip for r in rows]).all()
    errors = {r.in_training: r for r in spark.read.parquet(f"{scratch}/out/errors").collect()}
    assert errors[True].error == pytest.approx(error ** 0.5) and errors[False].trips == len(late)
    assert errors[False].error < errors[False].plain_error


def test_no_trips(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/yellow_trips.parquet")
    assert tip_predictions(spark, scratch).collect() == []
