"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) handles a skewed join between two plain shuffles automatically. It cannot when one
side was just aggregated on the join key, cannot split the right side of a left join or a window partition, and is
disabled in stateful streams. It also considers only a join's input size, not its fan-out. This module handles those
cases, as well as keys already known to be hot.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from rollbook import files

HOT_KEY_SETTING = "spark.rollbook.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000

# Expected number of sampled rows for a key at the threshold, enough to estimate its size to within about 10%.
HOT_KEY_SAMPLE_HITS = 100

# Salts are hash-partitioned, so each task's share of the rows needs several salts to balance the load.
SALTS_PER_SHARE = 8

# Up to this many input bytes per core, using more tasks than cores would only produce small files.
SMALL_INPUT_PER_CORE = 8 * 1024 * 1024

_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class HotKeys:
    """Salt counts for hot keys, indexed by key hash. A hash collision only salts a small group unnecessarily."""

    salts: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.salts)

    def include(self, *key: str) -> Column:
        return xxhash64(*key).isin(*self.salts)

    def salts_for(self, *key: str) -> Column:
        cases = (
            when(
                xxhash64(*key).isin(
                    [
                        key_hash
                        for key_hash in self.salts
                        if self.salts[key_hash] == count
                    ]
                ),
                count,
            )
            for count in sorted(set(self.salts.values()))
        )
        return coalesce(*cases, lit(1))


def task_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(df: DataFrame, *key: str) -> DataFrame:
    """Repartition ahead of a large fan-out, since Spark would size partitions from the unexpanded input."""
    num_partitions = task_count(df.sparkSession)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if num_cores < num_partitions and files.is_input_within_size(
        df, num_cores * SMALL_INPUT_PER_CORE
    ):
        num_partitions = num_cores
    return df.repartition(num_partitions, *key)


def get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def hot_keys(df: DataFrame, *key: str) -> HotKeys:
    """Detect hot keys from a small sample. The estimate affects only partitioning, never query results.

    A hot key has at least ``spark.rollbook.hotKeyRows`` rows and at least half the average row count per shuffle
    partition, so there are at most twice as many hot keys as partitions.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, HOT_KEY_SAMPLE_HITS / threshold)
    sample = df.select(xxhash64(*key).alias("hash"), lit(1).alias("load")).sample(
        fraction, seed=0
    )
    return _select_hot_keys(sample, threshold * fraction)


def find_self_join_hot_keys(df: DataFrame, *key: str) -> HotKeys:
    """Find the keys that would be hot in the output of a self-join. A few hundred input rows can be enough."""
    pair_counts = df.groupBy(xxhash64(*key).alias("hash")).agg(
        F.pow(F.count("*"), 2).alias("load")
    )
    threshold = get_hot_key_threshold(df.sparkSession)
    return _select_hot_keys(pair_counts.filter(col("load") >= threshold), threshold)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join on ``key``, salting each hot key of ``left`` according to its size. Supports inner and all left joins.

    Only the ``right`` rows with a hot key are replicated. Pass ``hot`` when key sizes can be estimated more
    cheaply than by evaluating ``left``.
    """
    hot = hot_keys(left, *key) if hot is None else hot
    if not hot:
        return left.join(right, list(key), how)
    num_salts = hot.salts_for(*key)
    return (
        _salted(left, num_salts)
        .join(_replicate_per_salt(right, num_salts), [*key, "_salt"], how)
        .drop("_salt")
    )


def salted_fanout_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    hot: HotKeys,
    sized_by: Sequence[str] = (),
) -> DataFrame:
    """Run a salted inner join in which the ``hot`` keys produce far more output rows than input rows.

    Spark would size partitions from the small input, so ``left`` is explicitly repartitioned. ``sized_by`` names
    the columns that ``hot`` was computed on, if they are a subset of ``key``.
    """
    if not hot:
        return left.join(right, list(key))
    num_salts = hot.salts_for(*sized_by or key)
    salted_key = [*key, "_salt"]
    salted_left = _salted(left, num_salts).repartition(
        task_count(left.sparkSession), *salted_key
    )
    return salted_left.join(
        _replicate_per_salt(right, num_salts).hint("merge"), salted_key
    ).drop("_salt")


def left_join_skewed_right(
    left: DataFrame, right: DataFrame, key: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Run a left join in which the ``hot`` keys are on the ``right`` side.

    Hot keys are matched with a salted inner join, and only the remaining rows go through the left join.
    """
    if not hot:
        return left.join(right, list(key), "left")
    is_hot = hot.include(*key)
    hot_matches = salted_fanout_join(
        right.filter(is_hot), left.filter(is_hot), key, hot
    )
    remaining_left = left.join(
        right.filter(is_hot).select(*key).distinct(), list(key), "left_anti"
    )
    return remaining_left.join(right.filter(~is_hot), list(key), "left").unionByName(
        hot_matches
    )


def with_group_aggregates(
    df: DataFrame, key: Sequence[str], hot: HotKeys | None = None, **aggregates: Column
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows. ``key`` must not be null.

    Non-hot groups use a window, which needs one shuffle. Hot groups are aggregated and joined back with salting.
    """
    hot = hot_keys(df, *key) if hot is None else hot
    window_cols = {
        name: agg.over(Window.partitionBy(*key)) for name, agg in aggregates.items()
    }
    if not hot:
        return df.withColumns(window_cols)
    hot_df = df.filter(hot.include(*key))
    aggregated = hot_df.groupBy(*key).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    non_hot_df = df.filter(~hot.include(*key)).withColumns(window_cols)
    return non_hot_df.unionByName(salted_join(hot_df, aggregated, key, hot=hot))


def _select_hot_keys(loads: DataFrame, threshold: float) -> HotKeys:
    num_partitions = task_count(loads.sparkSession)
    totals = (
        loads.rollup("hash")
        .agg(F.sum("load").alias("total"))
        .filter(col("total") >= threshold)
    )
    load_by_hash = dict(totals.orderBy(desc("total")).take(1 + 2 * num_partitions))
    # Enforce a minimum load so that a high partition count cannot over-salt a key: each salt replicates the other side.
    target_load = max(
        load_by_hash.pop(None, 0) / num_partitions, threshold / SALTS_PER_SHARE
    )
    load_ratios = {
        key_hash: load / target_load
        for key_hash, load in load_by_hash.items()
        if load >= target_load / 2
    }
    return HotKeys(
        {
            key_hash: 2 ** math.ceil(math.log2(ratio * SALTS_PER_SHARE))
            for key_hash, ratio in load_ratios.items()
        }
    )


def _salted(df: DataFrame, num_salts: Column) -> DataFrame:
    """Assign salts round-robin, so that even duplicate rows are spread across salts.

    To keep task retries deterministic, hot rows are first sorted by content hash within each partition. Streams
    cannot be sorted, so their salt is derived from the content hash alone.
    """
    if df.isStreaming:
        return df.withColumn("_salt", pmod(F.hash("*"), num_salts))
    content_hash = when(
        num_salts > 1, xxhash64(to_json(struct("*"), _LOSSLESS_TIMESTAMP_OPTIONS))
    )
    row_index = monotonically_increasing_id() + spark_partition_id()
    sorted_df = df.withColumn("_salt", content_hash).sortWithinPartitions("_salt")
    return sorted_df.withColumn("_salt", pmod(row_index, num_salts).cast("int"))


def _replicate_per_salt(df: DataFrame, num_salts: Column) -> DataFrame:
    return df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
