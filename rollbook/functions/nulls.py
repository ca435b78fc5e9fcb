"""Column expressions for null handling."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, isnull, lit, xxhash64

from rollbook.functions import ColumnLike, as_column


def fill_null(value: ColumnLike, default: object) -> Column:
    return coalesce(as_column(value), lit(default))


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return fill_null(condition, False)


def count_entries(
    entries: ColumnLike, predicate: Callable[[Column], Column] | None = None
) -> Column:
    """Count array elements, optionally only those matching ``predicate``. A null array counts as empty."""
    return fill_null(
        array_size(F.filter(entries, predicate) if predicate else entries), 0
    )


def row_hash(*columns: str) -> Column:
    """Hash non-nested columns together with their null flags, because Spark's built-in hashes skip nulls."""
    return xxhash64(*columns, *map(isnull, columns))
