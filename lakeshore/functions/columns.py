"""Scalar column expressions, all native Spark functions (no Python per row)."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment codes of the trip feeds and their descriptions.
PAYMENT_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# ISO-8601 UTC text: date, 'T', time, optional 1-9 fraction digits, 'Z'.
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$"
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]X"

MONEY = "decimal(38,9)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 hex of the values as text joined by '-', a NULL value as empty text."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def payment_description(code: Column | str) -> Column:
    """Description of a payment code; unknown codes and NULL give NULL."""
    code = _col(code)
    expr = None
    for value, text in PAYMENT_DESCRIPTIONS.items():
        expr = (F.when(code == value, F.lit(text)) if expr is None
                else expr.when(code == value, F.lit(text)))
    return expr


def route_label(a: Column | str, b: Column | str, null_as_empty: bool = False) -> Column:
    """'a-b'. With ``null_as_empty`` a NULL side is empty text, else the label is NULL."""
    a, b = _col(a).cast("string"), _col(b).cast("string")
    if null_as_empty:
        a, b = F.coalesce(a, F.lit("")), F.coalesce(b, F.lit(""))
    return F.concat(a, F.lit("-"), b)


def parse_utc_timestamp(text: Column | str) -> Column:
    """Instant of ISO-8601 UTC text ending in 'Z'; any other text or NULL gives NULL."""
    text = _col(text)
    return F.when(text.rlike(ISO_UTC_PATTERN),
                  F.try_to_timestamp(text, F.lit(ISO_UTC_FORMAT)))


_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def wall_clock(value) -> Column:
    """A wall-clock (no zone) timestamp literal from a datetime, date or text.

    Built from text, so neither the session's nor the Python process's time
    zone can shift it.
    """
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def utc_instant(value: datetime) -> Column:
    """An instant literal; a datetime without a zone is read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit((value - _EPOCH) // timedelta(microseconds=1)))


def parse_wall_clock(text: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Wall-clock (no zone) timestamp of text in ``fmt``; other text gives NULL."""
    return F.try_to_timestamp(_col(text), F.lit(fmt)).cast("timestamp_ntz")


def to_wall_clock(ts: Column) -> Column:
    """A session-zone timestamp as a wall-clock (no zone) timestamp."""
    return ts.cast("timestamp_ntz")


def truncate_wall_clock(unit: str, ts: Column | str) -> Column:
    """Truncate a wall-clock timestamp, keeping it a wall-clock timestamp."""
    return to_wall_clock(F.date_trunc(unit, _col(ts)))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """(end - start) in whole seconds, divided by 60, as a double.

    Wall-clock values are read as UTC, so no daylight-saving shift applies.
    """
    seconds = (F.unix_seconds(_col(end).cast("timestamp"))
               - F.unix_seconds(_col(start).cast("timestamp")))
    return seconds.cast("double") / F.lit(60.0)


def month_label(ts: Column | str) -> Column:
    """English month abbreviation and four-digit year, as in 'Jan 2019'."""
    return F.date_format(_col(ts), "MMM yyyy")


def period_label(ts: Column | str, grain: str = "month") -> Column:
    """Load-period label: 'yyyy-MM' for months, 'yyyy-MM-dd-H' for hours."""
    formats = {"month": "yyyy-MM", "day": "yyyy-MM-dd", "hour": "yyyy-MM-dd-H"}
    return F.date_format(_col(ts), formats[grain])


def range_bucket(value: Column | str, start: int, end: int, step: int) -> Column:
    """Number of bounds start, start+step, ... (up to end) that are <= value.

    Below the first bound gives 0; NULL stays NULL. Pure arithmetic, so it
    stays inside generated code.
    """
    value = _col(value)
    n_bounds = (end - start) // step + 1
    index = F.floor((value - F.lit(start)) / F.lit(step)).cast("int") + F.lit(1)
    return (F.when(value.isNull(), F.lit(None).cast("int"))
            .when(value < F.lit(start), F.lit(0))
            .otherwise(F.least(index, F.lit(n_bounds))))


def divisibility_label(n: Column | str) -> Column:
    """'s/n' if n is divisible by 7, else 'a/n' if by 3, else 'e/n'; NULL gives NULL."""
    n = _col(n)
    text = n.cast("string")
    return (F.when(n % 7 == 0, F.concat(F.lit("s/"), text))
            .when(n % 3 == 0, F.concat(F.lit("a/"), text))
            .otherwise(F.concat(F.lit("e/"), text)))


NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def split_field(text: Column | str, sep: str, index: int, data_type: str) -> Column:
    """Field ``index`` (0-based) of delimited text, cast leniently (bad text gives NULL).

    For ``float`` and ``double``, only decimal numbers count, not other forms that a
    cast accepts, like ``3.5d`` or ``0x1p3``.
    """
    field = F.get(F.split(_col(text), re.escape(sep)), index)
    if data_type in ("float", "double"):
        field = F.when(field.rlike(NUMBER), field)
    return field.try_cast(data_type)


def finite_or_null(x: Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None)).otherwise(x)


def add_interval(ts: Column | str, amount: int, unit: str) -> Column:
    """Add a fixed number of units (e.g. MINUTE, HOUR, DAY) to a timestamp."""
    return F.timestamp_add(unit.upper(), F.lit(amount), _col(ts))


def load_time(at=None) -> Column:
    """One load timestamp for every row of a run (the query start by default)."""
    return F.current_timestamp() if at is None else utc_instant(at)


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values as a double, from an exact decimal sum.

    Unlike a running double sum, the result does not depend on the order in
    which partitions are combined. NULL when there are no values.
    """
    c = _col(c)
    return F.try_divide(F.sum(c.cast(MONEY)).cast("double"), F.count(c).cast("double"))
