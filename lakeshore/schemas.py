"""Declared schemas of the raw inputs and of the flat and clean event tables.

Trip feeds list their columns in feed order; readers bind columns by name,
so a file whose header order differs still lands every value in its column.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DataType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType,
                               TimestampType)

_TYPES = {"int": IntegerType(), "bigint": LongType(), "double": DoubleType(),
          "string": StringType(), "boolean": BooleanType(), "timestamp": TimestampType(),
          "timestamp_ntz": TimestampNTZType()}


def _struct(*fields: tuple[str, str | DataType]) -> StructType:
    """A schema from (name, type) pairs; every field is nullable."""
    return StructType([StructField(name, _TYPES[t] if isinstance(t, str) else t, True)
                       for name, t in fields])


def _columns(spec: str) -> StructType:
    """A flat schema from 'name type, name type, ...'."""
    return _struct(*[tuple(part.split()) for part in spec.split(",")])

# Street-hail trips, in feed order.
YELLOW_TRIPS = _columns(
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count int, trip_distance double, RatecodeID int, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type int, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double")

# Outer-borough trips, in feed order (differs from yellow).
GREEN_TRIPS = _columns(
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID int, PULocationID int, DOLocationID int, "
    "passenger_count int, trip_distance double, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
    "improvement_surcharge double, total_amount double, payment_type int, trip_type int, "
    "congestion_surcharge double")

FHV_TRIPS = _columns(
    "dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "PULocationID int, DOLocationID int, SR_Flag int, Affiliated_base_number string")

HVFHV_TRIPS = _columns(
    "hvfhs_license_num string, dispatching_base_num string, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, SR_Flag int")

TAXI_ZONES = _columns(
    "locationid int, borough string, zone string, service_zone string")

# One line of an hourly activity archive.
RAW_EVENT = _struct(
    ("id", "string"), ("type", "string"),
    ("actor", _columns("id bigint, login string, display_login string, gravatar_id string, "
                       "url string, avatar_url string")),
    ("repo", _columns("id bigint, name string, url string")),
    ("payload", _struct(
        ("push_id", "bigint"), ("size", "int"), ("distinct_size", "int"), ("ref", "string"),
        ("head", "string"), ("before", "string"),
        ("commits", ArrayType(_struct(
            ("sha", "string"), ("author", _columns("email string, name string")),
            ("message", "string"), ("distinct", "boolean"), ("url", "string")))))),
    ("public", "boolean"), ("created_at", "string"))

# The loaded flat event table: nine columns, commits kept as JSON text.
FLAT_EVENT = _columns(
    "id string, created_at string, type string, actor_id bigint, actor_login string, "
    "public boolean, repo_id bigint, repo_name string, payload_commits string")

CLEAN_EVENT = _columns(
    "id string, created_at_timestamp timestamp, type string, actor_id_string string, "
    "actor_login string, public boolean, repo_id_string string, repo_name string, "
    "payload_commits string")

WORD_TALLIES = _columns(
    "word string, word_count bigint, corpus string, corpus_date bigint")

FLAT_EVENT_COLUMNS = [f.name for f in FLAT_EVENT.fields]
CLEAN_EVENT_COLUMNS = [f.name for f in CLEAN_EVENT.fields]
