"""Skew handling for streams, where adaptive query execution is disabled and hot keys must be split by salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from rollbook.operators.skew import HotKeys

# A stream's stateful operators must not change between runs, so use an arbitrary hash when there are no hot keys.
_PLACEHOLDER_HOT_KEYS = HotKeys({0: 1})


def pre_deduplicate_hot_keys(
    df: DataFrame, key: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Deduplicate each hot key to one row per salt, ahead of a final ``dropDuplicates`` that removes the rest.

    Streaming deduplication runs only after the shuffle, so a single task would otherwise receive every duplicate of
    a key. The final deduplication guarantees correctness, so ``hot_keys`` may differ between runs.
    """
    hot_keys = hot_keys or _PLACEHOLDER_HOT_KEYS
    salted_df = df.filter(hot_keys.include(*key)).withColumn(
        "_salt", pmod(F.hash("*"), hot_keys.salts_for(*key))
    )
    return df.filter(~hot_keys.include(*key)).unionByName(
        salted_df.dropDuplicates([*key, "_salt"]).drop("_salt")
    )
