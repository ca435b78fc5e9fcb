"""Helpers for applying each delivery to a table exactly once.

A delivery is identified by its content fingerprint. The same data resent under another name is therefore detected
as a duplicate, while new data that reuses an earlier file name is not.
"""

from collections.abc import Collection
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count

from rollbook import files
from rollbook.functions.nulls import row_hash
from rollbook.operators.lookups import collect_bounded
from rollbook.sources.stored import MAX_PARTITIONS, StoredTable


def fingerprint(*columns: str) -> Column:
    """Build an order-independent fingerprint aggregate from the row count and the sum of row hashes."""
    return concat_ws(":", count("*"), F.sum(row_hash(*columns).cast("decimal(38,0)")))


def compute_partition_fingerprints(
    df: DataFrame, partition_col: Column
) -> dict[str | None, str]:
    """Map each value of ``partition_col``, cast to a string, to the fingerprint of its rows."""
    fingerprints = df.groupBy(partition_col.alias("partition")).agg(
        fingerprint(*df.columns).alias("name")
    )
    return dict(
        collect_bounded(
            fingerprints.selectExpr("string(partition)", "name"),
            MAX_PARTITIONS,
            "partitions",
        )
    )


def compute_fingerprint(
    df: DataFrame, partition_fingerprints: Collection[str] = ()
) -> str:
    """Compute the fingerprint of ``df``. If given the fingerprints of all its partitions, sum them to avoid a scan."""
    if not partition_fingerprints:
        return df.agg(fingerprint(*df.columns)).first()[0]
    counts, hashes = zip(
        *(map(int, value.split(":")) for value in partition_fingerprints)
    )
    return f"{sum(counts)}:{sum(hashes)}"


def is_applied(table: StoredTable, delivery_id: str) -> bool:
    return delivery_id == table.notes.get("delivery") or files.exists(
        table.spark, _marker_path(table, delivery_id)
    )


def prepare_delivery_metadata(table: StoredTable, delivery_id: str) -> dict:
    """Return metadata marking ``delivery_id`` as applied. Committing it with the data keeps the two consistent.

    The previous delivery id is first saved as a marker file, so commit metadata does not grow with table history.
    """
    if (previous_id := table.notes.get("delivery")) and not files.exists(
        table.spark, _marker_path(table, previous_id)
    ):
        files.create_file_atomically(table.spark, _marker_path(table, previous_id), b"")
    return {"delivery": delivery_id}


def _marker_path(table: StoredTable, delivery_id: str) -> str:
    return f"{table.folder}/_deliveries/{quote(delivery_id, safe='')}"
