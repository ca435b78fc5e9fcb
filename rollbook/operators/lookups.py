"""Helpers for small lookup tables. Every collect and broadcast is guarded by a size check."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col

from rollbook import files
from rollbook.errors import LookupTooLargeError
from rollbook.functions import ColumnLike, as_column

MAX_BROADCAST_BYTES = 8 * 1024 * 1024


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df``, or raise ``LookupTooLargeError`` without a full collect if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise LookupTooLargeError(f"expected at most {max_rows:,} {description}")
    return rows


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a selection from a stored table if the table's files are small.

    Any other DataFrame is returned unchanged, leaving Spark to choose the join strategy from its size statistics.
    """
    return (
        broadcast(lookup)
        if files.is_input_within_size(lookup, MAX_BROADCAST_BYTES)
        else lookup
    )


def decode(
    df: DataFrame,
    lookup: DataFrame,
    domain: str,
    code: ColumnLike,
    outputs: str | Mapping[str, str],
) -> DataFrame:
    """Add the lookup table's values for ``code`` within ``domain``. Unknown codes produce nulls.

    ``outputs`` is either the output column name for the code's label or a mapping of output to lookup columns.
    """
    outputs = {outputs: "vc_name"} if isinstance(outputs, str) else outputs
    entries = lookup.filter(col("vc_domain") == domain).select(
        col("vc_code").alias("_code"),
        *(col(column).alias(name) for name, column in outputs.items()),
    )
    return df.join(
        broadcast_if_small(entries), as_column(code) == col("_code"), "left"
    ).drop("_code")
