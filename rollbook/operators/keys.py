"""Validation of primary key and not-null constraints, which Parquet does not enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, count, count_if, isnull

from rollbook.errors import KeyConstraintError

MAX_ERROR_EXAMPLES = 3


def find_key_violations(
    df: DataFrame, key: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``key`` value that is duplicated or has a null in a key or ``required`` column.

    ``copies`` is the row count for that value, and ``incomplete`` is the number of those rows with such a null.
    """
    has_null = array_contains(
        array(*(isnull(name) for name in (*key, *required))), True
    )
    return (
        df.groupBy(*key)
        .agg(count("*").alias("copies"), count_if(has_null).alias("incomplete"))
        .filter("copies > 1 OR incomplete > 0")
    )


def validate_unique_key(
    df: DataFrame, key: Sequence[str], description: str, required: Sequence[str] = ()
) -> None:
    """Raise ``KeyConstraintError`` unless ``key`` is unique and the key and ``required`` columns have no nulls."""
    violations = find_key_violations(df, key, required).take(MAX_ERROR_EXAMPLES)
    if violations:
        details = "; ".join(
            ", ".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in violations
        )
        raise KeyConstraintError(
            f"{description} must have one complete row per ({', '.join(key)}), but include: {details}"
        )
