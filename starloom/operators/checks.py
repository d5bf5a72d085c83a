"""Declarative data-quality checks, with failure counts collected in a single report.

Nulls fail only :func:`not_null`. All row-level checks on a table share one scan. Key checks
aggregate by value before joining or comparing, so a hot key is reduced to a single row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, length, lit, struct


@dataclass(frozen=True)
class RowCheck:
    """A row-level check. A row fails when the ``fails`` predicate is true."""

    name: str
    column: str
    fails: Column


@dataclass(frozen=True)
class KeyCheck:
    """A key-level check. ``offenders`` filters (value, count) rows to values whose rows fail."""

    name: str
    column: str
    offenders: Callable[[DataFrame], DataFrame]


Check = RowCheck | KeyCheck


def not_null(column: str) -> Check:
    return RowCheck("not_null", column, col(column).isNull())


def in_range(column: str, min_value: float, max_value: float) -> Check:
    """Check that values are within the inclusive range. NaN fails."""
    return RowCheck("range", column, ~col(column).between(min_value, max_value))


def max_length(column: str, max_code_points: int) -> Check:
    return RowCheck("length", column, length(column) > max_code_points)


def convertible(column: str, converted: Column) -> Check:
    """Check that values cast to the declared type. ``converted`` is null where the cast fails."""
    return RowCheck("type", column, col(column).isNotNull() & converted.isNull())


def unique(column: str, existing: DataFrame | None = None) -> Check:
    """Check that values are unique and absent from the single-column DataFrame ``existing``."""

    def find_violations(counts: DataFrame) -> DataFrame:
        duplicates = counts.filter("count > 1")
        if existing is None:
            return duplicates
        uniques = counts.filter("count = 1")
        return duplicates.unionByName(
            uniques.join(existing.toDF("value"), "value", "left_semi")
        )

    return KeyCheck("unique", column, find_violations)


def foreign_key(column: str, parents: DataFrame) -> Check:
    """Check that values exist in the single-column DataFrame ``parents``."""
    keys = parents.toDF("value").distinct()
    return KeyCheck(
        "foreign_key", column, lambda counts: counts.join(keys, "value", "left_anti")
    )


def run_checks(tables: Mapping[str, tuple[DataFrame, Sequence[Check]]]) -> DataFrame:
    """Return one row per table and check, with ``failed_rows`` and the table's ``total_rows``."""
    reports = [_check_table(name, df, checks) for name, (df, checks) in tables.items()]
    return reduce(DataFrame.unionByName, reports)


def _check_table(table_name: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    checks_by_alias = {f"failed_{index}": check for index, check in enumerate(checks)}
    flags = [lit(1).cast("long").alias("total_rows")]
    violation_counts = []
    for alias, check in checks_by_alias.items():
        if isinstance(check, RowCheck):
            flags.append(check.fails.cast("long").alias(alias))
        else:
            values = df.select(col(check.column).alias("value")).filter(
                "value IS NOT NULL"
            )
            violations = check.offenders(values.groupBy("value").count())
            violation_counts.append(violations.select(col("count").alias(alias)))

    combined = df.select(*flags)
    for counts in violation_counts:
        combined = combined.unionByName(counts, allowMissingColumns=True)
    totals = combined.selectExpr(
        *[f"coalesce(sum({c}), 0) AS {c}" for c in combined.columns]
    )
    result_structs = [
        struct(
            lit(check.name).alias("check_name"),
            lit(check.column).alias("column_name"),
            col(alias).alias("failed_rows"),
        )
        for alias, check in checks_by_alias.items()
    ]
    table_name_col = lit(table_name).alias("table_name")
    return totals.select(table_name_col, inline(array(*result_structs)), "total_rows")
