"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier so that downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions once per reference, and the
    generated code can exceed JVM compilation limits. Filters on a generator's output are not pushed down.
    """
    return df.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )
