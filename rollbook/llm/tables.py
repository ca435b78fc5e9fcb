"""Corpus table reader, plus column expressions and joins shared by several operators."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    split,
    substring,
    unhex,
)

from rollbook.operators.skew import hot_keys, salted_join

# Words are delimited by spaces and U+0009 to U+000D, which is exactly what \s matches on the JVM.
WORD_PATTERN = r"\S+"

MAX_BROADCAST_ROWS = 250_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def normalised_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def text_digest(text: Column) -> Column:
    """Return a 16-byte hash of a text, for use as a join or grouping key."""
    return unhex(substring(sha2(text, 256), 1, 32)).alias("digest")


def long_array(values: Iterable[int]) -> Column:
    """Build a constant array from non-empty ``values``. One string literal keeps planning fast for large arrays."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
    row_keys: DataFrame | None = None,
) -> DataFrame:
    """Join a narrow, staged lookup table: broadcast it if it is small, otherwise shuffle and salt the hot keys.

    For a lookup table of arrays, pass the total element count as ``size``. If a narrow table has the join key of every
    row in ``df``, pass it as ``row_keys`` to detect hot keys without rescanning the texts.
    """
    if (lookup_df.count() if size is None else size) <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(
        df,
        lookup_df,
        join_keys,
        how,
        hot_keys(df if row_keys is None else row_keys, *join_keys),
    )


def unpack_rows(packed_df: DataFrame, *added_cols: str) -> DataFrame:
    """Select the fields of the ``row`` struct followed by ``added_cols``, which replace any fields of the same name.

    Operators pack their input into this struct to avoid name collisions with their intermediate columns.
    """
    field_names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return packed_df.select(
        *(col("row")[name].alias(name) for name in field_names), *added_cols
    )
