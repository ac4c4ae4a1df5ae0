"""Keeping, splitting and counting records by their outcome after the rules ran."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The main result set: records left with a positive premium (NaN counts, as in
# Spark SQL, where NaN is greater than every number).
RESULT_CONDITION = "premium > 0"


def keep(df: DataFrame, condition: str = RESULT_CONDITION) -> DataFrame:
    """Rows whose post-rule values satisfy a Spark SQL condition."""
    return df.filter(F.expr(condition))


def complement(df: DataFrame, condition: str = "premium <= 0") -> DataFrame:
    """The rows left without a positive premium; a null premium is in neither set."""
    return df.filter(F.expr(condition))


def classify(df: DataFrame, routes: list[tuple[str, str]], default: str, column: str = "route") -> DataFrame:
    """Add ``column`` naming the first route whose condition holds, else ``default``.

    Routes are evaluated once per row in one projection, so they are disjoint and
    together cover every row; write the result with ``partitionBy(column)`` to
    give each route its own folder.
    """
    label: Column | None = None
    for name, condition in routes:
        test = F.coalesce(F.expr(condition), F.lit(False))
        label = F.when(test, F.lit(name)) if label is None else label.when(test, F.lit(name))
    label = F.lit(default) if label is None else label.otherwise(F.lit(default))
    return df.withColumn(column, label)


def count_results(df: DataFrame) -> DataFrame:
    """One row with the number of rows (a partial count per partition, then a sum)."""
    return df.agg(F.count(F.lit(1)).alias("results"))
