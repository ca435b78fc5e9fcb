"""Inserts, updates and deletes, expressed as DataFrame transformations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when
from pyspark.sql.types import StructType

from rollbook.operators.keys import validate_unique_key
from rollbook.operators.skew import salted_join

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
KEEP = "keep"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    columns = {name: col(name) for name in df.columns}
    return df.select(
        *(
            columns.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on ``key`` using null-safe equality. Supports inner, full and all left join types."""
    right_aliases = {name: f"_right_{name}" for name in key}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {name: coalesce(name, alias) for name, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def update_from(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    assignments: Mapping[str, str],
) -> DataFrame:
    """Update target columns with the matching source row's values, including nulls. Unmatched rows are unchanged.

    ``assignments`` maps target columns to source columns. Adds a ``matched`` flag. Duplicate source keys raise
    ``KeyConstraintError``, since the result would depend on row order.
    """
    source = source.dropna(subset=list(key))
    validate_unique_key(source, key, "the rows to update from")
    source_values = source.select(
        *key, struct(*set(assignments.values())).alias("_source")
    )
    is_matched = col("_source").isNotNull()
    updated_cols = {
        target_col: when(is_matched, col("_source")[source_col]).otherwise(
            col(target_col)
        )
        for target_col, source_col in assignments.items()
    }
    return (
        salted_join(target, source_values, key, "left")
        .withColumns({**updated_cols, "matched": is_matched})
        .drop("_source")
    )


def diff_snapshots(
    old: DataFrame, new: DataFrame, key: Sequence[str], compared: Sequence[str] = ()
) -> DataFrame:
    """Compare two snapshots of a table, each unique on ``key``. Key matching is null-safe.

    Returns one row per key, with the non-key columns in the structs ``old`` and ``new`` (null where the key is
    absent) and the ``change`` type: insert, delete, update or keep. A row is an update if any ``compared`` column
    differs. All non-key columns are compared by default.
    """
    value_cols = [name for name in new.columns if name not in key]
    old, new = old.select(*key, struct(*value_cols).alias("old")), new.select(
        *key, struct(*value_cols).alias("new")
    )
    before, after = (
        struct(*(col(side)[name] for name in compared or value_cols))
        for side in ("old", "new")
    )
    change_type = (
        when(isnull("old"), INSERT)
        .when(isnull("new"), DELETE)
        .when(before != after, UPDATE)
        .otherwise(KEEP)
    )
    return null_safe_join(old, new, key, "full").withColumn("change", change_type)


def apply_changes(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply the ``changes`` produced by :func:`diff_snapshots` to ``target``."""
    upserts = changes.filter(col("new").isNotNull()).select(*key, "new.*")
    return null_safe_join(target, changes.select(*key), key, "left_anti").unionByName(
        upserts
    )


def upsert_by_key(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing all target rows that have a matching key."""
    return null_safe_join(
        target, source.select(*key).distinct(), key, "left_anti"
    ).unionByName(source)
