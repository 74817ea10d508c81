"""Carrying a table's other columns past an operator without name clashes.

Operators work on columns of their own, so an input may have columns of any name.
``packed`` sets the input's other columns aside in one struct; ``unpacked`` puts them
back beside the operator's results.  A column that has a result's name is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """The column with exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row``, a struct of all columns but ``text``, and ``text`` a string or binary
    column, with null made empty."""
    rest = [column(c) for c in docs.columns if c != text] or [F.lit(True).alias("row")]
    return docs.select(F.struct(*rest).alias("row"), F.coalesce(
        column(text), F.lit("").cast(docs.schema[text].dataType)).alias("text"))


def unpacked(out: DataFrame, docs: DataFrame, text: str = "text", replaces_text: bool = False) -> DataFrame:
    """The columns of ``docs``, in order, followed by the results in ``out``.  With
    ``replaces_text`` the ``text`` of ``out`` takes the place of the input's."""
    results = [c for c in out.columns if c not in ("row", "text")]
    kept = [F.col("row").getField(c).alias(c) if c != text else F.col("text").alias(text)
            for c in docs.columns if c not in results and (c != text or replaces_text)]
    return out.select(*kept, *results)
