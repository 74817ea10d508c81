"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Adds ``columns``, each evaluated exactly once per row.

    The expressions run inside a one-row generator, so later steps see them as plain
    columns.  The optimizer can neither copy them into filters pushed below nor into
    the bodies of array lambdas, which are evaluated per element; without this
    boundary a per-file expression referenced inside a per-line lambda would be
    recomputed for every line.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
