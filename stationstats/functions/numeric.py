"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(c: Column | str) -> Column:
    """True when a double is null or NaN; the feed and the log use both for 'no value'."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)


def valid_or_null(c: Column | str) -> Column:
    """The value, or null when it is null or NaN, so aggregates skip it."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def exact_decimal(c: Column | str) -> Column:
    """A double as a decimal with nine places, for exact sums and means."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(28,9)")


def rounded_mean(c: Column | str, scale: int = 2) -> Column:
    """Mean of a double column, rounded half away from zero on its exact decimal value.

    The mean is taken in decimal arithmetic, so it does not depend on the order in
    which partitions are summed, and rounding sees true ties (2.005 becomes 2.01).
    """
    return F.round(F.avg(exact_decimal(c)), scale).cast("double")


def duckdb_rounded_mean(expr: str, scale: int = 2) -> str:
    """The same rounding as :func:`rounded_mean`, written for DuckDB SQL.

    DuckDB divides decimals into doubles, so the quotient is rounded with exact
    integer arithmetic on nanounits instead.
    """
    unit = 10 ** (9 - scale)
    s = f"CAST(sum(CAST({expr} AS DECIMAL(38,9))) * 1000000000 AS HUGEINT)"
    n = f"CAST(count({expr}) AS HUGEINT)"
    return (
        f"CASE WHEN count({expr}) = 0 THEN NULL ELSE "
        f"CAST(sign({s}) * ((abs({s}) * 2 + {n} * {unit}) // (2 * {n} * {unit})) AS DOUBLE) / {10 ** scale} END"
    )
