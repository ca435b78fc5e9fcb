"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Every shard has many virtual nodes on a hash ring. A key is assigned to the first node clockwise from its hash whose
shard has spare capacity. Keys are assigned in ring order, so the keys between two nodes are contiguous, and the key
count per arc is enough to map key ranges to shards. Rows are ranked with one range-partitioned sort and matched to
their key range by binary search. No shard has to be processed by a single task.
"""

import math
from collections.abc import Mapping, Sequence
from hashlib import blake2b
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from rollbook.llm.tables import long_array, unpack_rows
from rollbook.operators.columns import compute_once
from rollbook.operators.skew import task_count
from rollbook.scratch import stage

# monotonically_increasing_id() stores the row index in this many low bits, and the partition id in the bits above.
PLACE_BITS = 33


class RingNode(NamedTuple):
    position: int
    shard: int


class KeyRange(NamedTuple):
    """Contiguous keys on the ring, starting at ``first_rank``, that map to consecutive slots of one shard."""

    first_rank: int
    shard: int
    first_slot: int


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's ``shard``, ``slot`` within it (contiguous from 0), and ``home_shard`` (its shard before overflow).

    Without ``slack``, shard sizes differ by at most one row. With it, a shard may exceed the mean size by that
    fraction, and fewer keys are reassigned when rows or shards are added.

    Null keys are treated like any other key. Rows with duplicate keys get one slot each, ordered deterministically by
    content, and overflow like any other rows. Input columns with the same names as the three outputs are replaced.
    Empty input produces empty output.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    ring = build_ring(num_shards, virtual_nodes)
    ranked_df = _rank_by_ring_position(df, key)
    ranked_df = compute_once(
        ranked_df, arc=_bisect_right([node.position for node in ring], col("position"))
    )

    keys_per_arc = dict(ranked_df.groupBy("arc").count().collect())
    key_ranges = assign_key_ranges(
        ring,
        keys_per_arc,
        shard_capacities(sum(keys_per_arc.values()), num_shards, slack),
    )
    first_ranks, range_shards, first_slots = zip(*key_ranges or [KeyRange(0, 0, 0)])

    range_index = col("run")
    assigned_df = compute_once(
        ranked_df, run=_bisect_right(first_ranks, col("rank")) - 1
    ).select(
        "row",
        long_array(range_shards)[range_index].cast("int").alias("shard"),
        (
            long_array(first_slots)[range_index]
            + col("rank")
            - long_array(first_ranks)[range_index]
        ).alias("slot"),
        long_array(node.shard for node in ring)[col("arc") % len(ring)]
        .cast("int")
        .alias("home_shard"),
    )
    return unpack_rows(assigned_df, "shard", "slot", "home_shard")


def write_shards(assigned_df: DataFrame, folder: str) -> None:
    """Write the output of :func:`assign_shards` to new ``shard=N`` partitions, whose files sort in slot order."""
    partitioned_df = assigned_df.repartitionByRange(
        task_count(assigned_df.sparkSession), "shard", "slot"
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)


def build_ring(num_shards: int, virtual_nodes: int) -> list[RingNode]:
    """Return the ring's nodes in clockwise order. A shard's node positions do not depend on the number of shards."""
    return sorted(
        RingNode(
            int.from_bytes(
                blake2b(f"{shard}/{replica}".encode(), digest_size=8).digest(),
                signed=True,
            ),
            shard,
        )
        for shard in range(num_shards)
        for replica in range(virtual_nodes)
    )


def shard_capacities(num_keys: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil(num_keys * (1 + slack) / num_shards)] * num_shards
    return [
        num_keys // num_shards + (shard < num_keys % num_shards)
        for shard in range(num_shards)
    ]


def assign_key_ranges(
    ring: Sequence[RingNode], keys_per_arc: Mapping[int, int], capacities: Sequence[int]
) -> list[KeyRange]:
    """Assign key ranges to shards from the key count per arc. Arc ``i`` ends at node ``i``; the last at node 0."""
    key_ranges = []
    loads = [0] * len(capacities)
    rank = 0
    for node_index, remaining in sorted(keys_per_arc.items()):
        while remaining:
            shard = ring[node_index % len(ring)].shard
            if num_assigned := min(remaining, capacities[shard] - loads[shard]):
                key_ranges.append(KeyRange(rank, shard, loads[shard]))
                loads[shard] += num_assigned
                rank += num_assigned
                remaining -= num_assigned
            node_index += 1
    return key_ranges


def _rank_by_ring_position(df: DataFrame, key: str) -> DataFrame:
    """Return each ``row`` with its key's ring ``position`` and its zero-based ``rank`` in ring order."""
    # Only a serial number can break ties between identical rows. Stage it so that it is stable across task retries.
    numbered_df = stage(
        df.select(
            struct("*").alias("row"),
            xxhash64(key).alias("position"),
            xxhash64(to_json(struct("*"))).alias("content"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    sort_cols = ["position", "content", "serial"]
    num_partitions = task_count(df.sparkSession)
    sorted_df = numbered_df.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    indexed_df = stage(
        sorted_df.select(
            "row", "position", monotonically_increasing_id().alias("place")
        )
    )

    partition_id = shiftright("place", PLACE_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    rank_offsets = []
    preceding_rows = 0
    for partition in range(max(partition_sizes, default=0) + 1):
        rank_offsets.append(preceding_rows - (partition << PLACE_BITS))
        preceding_rows += partition_sizes.get(partition, 0)
    return indexed_df.select(
        "row",
        "position",
        (col("place") + long_array(rank_offsets)[partition_id]).alias("rank"),
    )


def _bisect_right(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of ``sorted_values`` that are at most ``value``, using binary search."""
    sorted_array = long_array(sorted_values)
    strides = lit(
        [2**power for power in reversed(range(len(sorted_values).bit_length()))]
    )
    return aggregate(
        strides,
        lit(0),
        lambda count, stride: when(
            get(sorted_array, count + stride - 1) <= value, count + stride
        ).otherwise(count),
    )
