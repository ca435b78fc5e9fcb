"""Exact similarity join within the final Voronoi regions. Links are counted and merged locally, never emitted as rows.

A region that fits in one task is a single tile. A larger one, such as a big near-duplicate cluster, is split into
blocks, and each pair of blocks that may contain undiscovered links is a tile. Core members are known to match each
other, remote members are known not to, and guest pairs are compared in another region. Only the remaining (rim) members
therefore need to be compared with members of the same kind.
"""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rollbook.llm import ragged
from rollbook.llm.tables import join_lookup
from rollbook.llm.tasks import Columns, map_groups
from rollbook.scratch import stage

KINDS = RIM, CORE, REMOTE, GUESTS = range(4)

# Shingles in more than FEW_HOLDERS sets of a tile are counted by matrix multiplication, MATRIX_COLUMNS at a time.
FEW_HOLDERS, MATRIX_COLUMNS = 12, 2048


def join_regions(
    sets: DataFrame, members: DataFrame, percent: int, capacity: int
) -> DataFrame:
    """Return rows with a set's ``label``, the label of a ``connected`` set, and a partial ``n_links`` count.

    ``sets`` has ``node``, ``label``, ``copies``, ``size`` and ``shingles``. Each link is weighted by the ``copies`` of
    the matching set. ``members`` is the output of :func:`rollbook.llm.voronoi.voronoi_regions`.
    """
    kind = (
        when(col("region_weight") <= capacity, RIM)
        .when(col("core"), CORE)
        .when(col("remote"), REMOTE)
        .when(col("guest") % 2 == 1, GUESTS)
        .otherwise(RIM)
    )
    members = join_lookup(sets, members.withColumn("kind", kind), ["node"])
    oversized_regions = stage(
        _summarise_regions(members.filter(col("region_weight") > capacity), capacity)
    )
    members = join_lookup(members, oversized_regions, ["region"], "left")

    label_type = sets.schema["label"].dataType.simpleString()
    tile_results = map_groups(
        _into_tiles(members),
        ["region", "low", "high"],
        partial(_join_tile, percent=percent),
        f"label {label_type}, connected {label_type}, n_links long",
    )
    core_members = members.filter(col("kind") == CORE)
    return tile_results.union(
        core_members.select("label", "core_label", col("core_copies") - col("copies"))
    )


def _summarise_regions(members: DataFrame, capacity: int) -> DataFrame:
    """Compute each region's core label, core copy count, and the ``bounds`` of each member kind's block range."""

    def when_kind(kind: int, column: str) -> Column:
        return when(col("kind") == kind, col(column))

    block_counts = (
        least(
            count(when_kind(kind, "node")),
            ceil(F.sum(when_kind(kind, "weight")) / capacity),
        )
        for kind in KINDS
    )
    return members.groupBy("region").agg(
        array(*accumulate(block_counts, initial=lit(0))).alias("bounds"),
        F.min(when_kind(CORE, "label")).alias("core_label"),
        F.sum(when_kind(CORE, "copies")).alias("core_copies"),
    )


def _into_tiles(members: DataFrame) -> DataFrame:
    bounds = coalesce("bounds", lit([0, 1]))
    kind = col("kind")
    block = bounds[kind] + pmod(xxhash64("node"), bounds[kind + 1] - bounds[kind])
    blocks = sequence(lit(0), array_max(bounds) - 1)
    paired_blocks = F.filter(
        blocks,
        lambda other: (kind == RIM)
        | (other < bounds[kind])
        | (other >= bounds[kind + 1]),
    )
    return members.select(
        "*", block.alias("block"), explode(paired_blocks).alias("partner")
    ).select(
        "region",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
        *["block", "label", "copies", "guest", "earlier", "size", "shingles"],
    )


def _join_tile(tile: pa.RecordBatch, percent: int) -> Columns:
    block, copies, guest, size = (
        tile[name].to_numpy() for name in ("block", "copies", "guest", "size")
    )
    overlaps = _count_overlaps(tile["shingles"])
    left, right = np.nonzero(np.triu(overlaps >= (size * percent / 100)[:, None], 1))
    n_shared = overlaps[left, right].astype(np.int64)
    is_match = (100 * n_shared >= percent * (size[left] + size[right] - n_shared)) & (
        guest[left] & guest[right] == 0
    )
    if len(tile["earlier"].flatten()):
        is_match &= _count_overlaps(tile["earlier"])[left, right] == 0
    if tile["low"][0] != tile["high"][0]:
        is_match &= block[left] != block[right]
    left, right = left[is_match], right[is_match]

    n_links = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    matched_rows = np.flatnonzero(n_links)
    return {
        "label": tile["label"].take(matched_rows),
        "connected": tile["label"].take(
            _find_component_roots(tile["label"], left, right)[matched_rows]
        ),
        "n_links": n_links[matched_rows].astype(np.int64),
    }


def _count_overlaps(sets: pa.ListArray) -> np.ndarray:
    """Return a matrix whose upper triangle holds the intersection size of each pair of sets."""
    shingles = sets.flatten().to_numpy()
    sizes = sets.value_lengths().to_numpy()
    n_sets = len(sizes)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(n_sets), sizes)[order]
    run_starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    freqs = np.diff(run_starts, append=len(shingles))

    overlaps = np.zeros((n_sets, n_sets), np.int32)
    for freq in np.unique(freqs[(freqs > 1) & (freqs <= FEW_HOLDERS)]):
        left, right = (
            set_ids[run_starts[freqs == freq, None] + offsets]
            for offsets in np.triu_indices(freq, 1)
        )
        np.add.at(overlaps.ravel(), (left * n_sets + right).ravel(), np.int32(1))
    frequent_shingles = np.flatnonzero(freqs > FEW_HOLDERS)
    for start in range(0, len(frequent_shingles), MATRIX_COLUMNS):
        batch = frequent_shingles[start : start + MATRIX_COLUMNS]
        incidence = np.zeros((n_sets, len(batch)), np.float32)
        incidence[
            set_ids[ragged.concat_ranges(run_starts[batch], freqs[batch])],
            np.repeat(np.arange(len(batch)), freqs[batch]),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def _find_component_roots(
    labels: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each set, return the index of the set with the smallest label in its connected component."""
    label_order = (
        pc.sort_indices(labels, [(field.name, "ascending") for field in labels.type])
        .to_numpy()
        .astype(np.int64)
    )
    rank = np.argsort(label_order).astype(np.int32)
    left = rank[left]
    right = rank[right]
    root = np.arange(len(labels), dtype=np.int32)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return label_order[root[rank]]
