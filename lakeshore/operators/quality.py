"""Declarative data-quality checks.

Each check returns the offending rows or values, so an empty result is a pass.
NULL handling follows the usual conventions of declared data tests: NULL values
are never duplicates, never orphans and never outside an accepted list.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.columns import utc_instant


class DataTestFailure(RuntimeError):
    """Raised when an error-severity data test fails."""


def duplicate_values(df: DataFrame, column: str, name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias(name))
              .where(F.col(name) > 1))


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no matching ``field`` in ``parent``."""
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    present = child.where(F.col(column).isNotNull())
    return present.join(keys, present[column] == keys["__parent_key"], "left_anti")


def unaccepted_values(df: DataFrame, column: str, values: Sequence,
                      name: str = "occurrences") -> DataFrame:
    """Non-NULL values of ``column`` outside ``values``, with their counts."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(list(values))).groupBy(column)
              .agg(F.count(F.lit(1)).alias(name)))


@dataclass
class DataTest:
    """One declared test: which model and column, its kind, severity and offenders."""

    model: str
    test: str
    column_name: str
    severity: str
    offenders: DataFrame

    def summary(self) -> DataFrame:
        failures = self.offenders.agg(F.count(F.lit(1)).alias("failures"))
        return failures.select(
            F.lit(self.model).alias("model"), F.lit(self.test).alias("test"),
            F.lit(self.column_name).alias("column_name"), F.lit(self.severity).alias("severity"),
            F.col("failures"),
            F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit(self.severity))
             .alias("status"))


def unique_test(model, df, column, severity="warn") -> DataTest:
    """Declared test: non-NULL values of ``column`` occurring more than once."""
    return DataTest(model, "unique", column, severity, duplicate_values(df, column))


def not_null_test(model, df, column, severity="warn") -> DataTest:
    """Declared test: rows whose ``column`` is NULL."""
    return DataTest(model, "not_null", column, severity, null_rows(df, column))


def relationships_test(model, df, column, parent, field, severity="warn") -> DataTest:
    """Declared test: rows whose non-NULL ``column`` has no parent ``field``."""
    return DataTest(model, "relationships", column, severity, orphan_rows(df, column, parent, field))


def accepted_values_test(model, df, column, values, severity="warn") -> DataTest:
    """Declared test: distinct non-NULL values outside ``values``."""
    return DataTest(model, "accepted_values", column, severity, unaccepted_values(df, column, values))


def test_report(tests: Sequence[DataTest]) -> DataFrame:
    """One row per test: model, test, column_name, severity, failures, status."""
    out = None
    for t in tests:
        out = t.summary() if out is None else out.unionByName(t.summary())
    return out


def run_outcome(report: DataFrame) -> DataFrame:
    """One row: 'failed' when an error-severity test failed, else 'passed', with counts."""
    errors = F.count(F.when(F.col("status") == "error", F.lit(1)))
    warnings = F.count(F.when(F.col("status") == "warn", F.lit(1)))
    return report.agg(
        F.when(errors > 0, F.lit("failed")).otherwise(F.lit("passed")).alias("run_status"),
        errors.alias("failed_errors"), warnings.alias("warnings"),
        F.current_timestamp().alias("checked_at"))


@dataclass
class RowCheck:
    """A test decided row by row: ``failing`` marks offending rows; with
    ``distinct_of`` the failures are the distinct values of that column among them."""

    test: str
    column_name: str
    severity: str
    failing: Column
    distinct_of: Column | None = None


def with_parent_flag(df: DataFrame, column: str, parent: DataFrame, field: str,
                     flag: str) -> DataFrame:
    """Add ``flag``: the parent key matching ``column``, NULL when there is none.

    Parent keys are deduplicated first, so the join never multiplies rows.
    """
    keys = parent.select(F.col(field).alias(flag)).where(F.col(flag).isNotNull()).dropDuplicates()
    return df.join(keys, df[column] == keys[flag], "left")


def not_null_check(column: str, severity: str = "warn") -> RowCheck:
    """Row check: ``column`` is NULL."""
    return RowCheck("not_null", column, severity, F.col(column).isNull())


def relationships_check(column: str, flag: str, severity: str = "warn") -> RowCheck:
    """Row check: non-NULL ``column`` whose parent flag ``flag`` is NULL."""
    return RowCheck("relationships", column, severity,
                    F.col(column).isNotNull() & F.col(flag).isNull())


def accepted_values_check(column: str, values: Sequence, severity: str = "warn") -> RowCheck:
    """Row check: distinct non-NULL values of ``column`` outside ``values``."""
    c = F.col(column)
    return RowCheck("accepted_values", column, severity, c.isNotNull() & ~c.isin(list(values)), c)


def row_checks_report(model: str, df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """All row-level checks of one model in a single aggregation, one output row per check."""
    aggs = []
    for i, check in enumerate(checks):
        if check.distinct_of is None:
            aggs.append(F.count(F.when(check.failing, F.lit(1))).alias(f"__f{i}"))
        else:
            aggs.append(F.count_distinct(F.when(check.failing, check.distinct_of)).alias(f"__f{i}"))
    rows = F.array(*[
        F.struct(F.lit(model).alias("model"), F.lit(c.test).alias("test"),
                 F.lit(c.column_name).alias("column_name"), F.lit(c.severity).alias("severity"),
                 F.col(f"__f{i}").cast("bigint").alias("failures"))
        for i, c in enumerate(checks)])
    report = df.agg(*aggs).select(F.inline(rows))
    return report.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))


def assert_passed(report: DataFrame) -> None:
    """Fail the run when an error-severity test has failures (warnings pass)."""
    failed = report.where(F.col("status") == "error").select("model", "test", "column_name").collect()
    if failed:
        names = ", ".join(f"{r.model}.{r.column_name} {r.test}" for r in failed)
        raise DataTestFailure(f"error-severity data tests failed: {names}")


def freshness(df: DataFrame, loaded_at: str, as_of, max_age_hours: float) -> DataFrame:
    """One row: newest load time, its age in hours at ``as_of``, and pass/error."""
    as_of_col = utc_instant(as_of)
    newest = df.agg(F.max(loaded_at).alias("newest"))
    age = ((F.unix_micros(as_of_col) - F.unix_micros(F.col("newest"))).cast("double")
           / F.lit(3_600_000_000.0))
    return newest.select(
        "newest", age.alias("age_hours"),
        F.when(age <= F.lit(float(max_age_hours)), F.lit("pass")).otherwise(F.lit("error"))
         .alias("status"))
