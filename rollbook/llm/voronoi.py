"""Partition sets into Voronoi regions so that each pair within Jaccard distance e is compared in exactly one region.

**Pivots.** Unrelated texts are all at distance 1 from each other, so sampling a few texts as pivots would put every
set on every boundary. Instead, the pivots cover the data: the sets are ordered randomly, and each defines a pivot P
from its shingles that appear in no earlier set. A set x is at Jaccard distance ``1 - |x & P| / |x|`` from the nearest
subset of P. By the triangle inequality, this distance differs by at most d(x, y) between x and y. A single group-by on
shingle yields all distances below 1.

**Regions.** A set's home region is that of its nearest pivot if the distance is below ``1 - e - MARGIN``. All other
sets are assigned to a single outer region.

**Boundary windows.** If y's home pivot is P and d(x, y) <= e, then P is at most 2e further from x than x's nearest
pivot, and closer than ``1 - MARGIN``. Such an x is replicated to P's region. Pivots are disjoint, so a set falls in
fewer than ``1 / MARGIN`` windows. Sets are only replicated to pivots that precede their home pivot, which avoids
duplicate pairs.

**Recursion.** A region that is too large for one task is split again with new pivots, as long as it keeps shrinking.

**Prefix filtering.** Sets made up of common passages are not close to any pivot, so their region stops shrinking.
However, two sets within e must share a shingle that is in the rarest fraction e of both. As a final split, each such
set is replicated to the pivots of its rarest shingles, and a pair is assigned to the first pivot they have in common.
"""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rollbook.llm.tables import join_lookup
from rollbook.operators.skew import with_group_aggregates
from rollbook.scratch import stage

MARGIN_PERCENT = 15
OUTER = 2**63 - 1

# Fixed weight added to each set's shingle count. Bounds the number of sets, and therefore pairs, per task.
SET_WEIGHT = 200

# Recursion stops when a region retains more than this fraction of its parent's weight.
SHRINKAGE = 0.7

MEMBER_COLUMNS = ("region", "guest", "region_weight", "node", "size")


def voronoi_regions(sets: DataFrame, percent: int, max_region_weight: int) -> DataFrame:
    """Assign ``sets`` (``node``, ``size``, ``shingles``) to their final regions, for e = 1 - percent / 100.

    Each row has a ``region``, a ``node``, its ``weight``, and four columns used to prune comparisons:

    - ``guest`` is a bitmask of the splits at which the set was replicated through a boundary window, with the latest
      split in the lowest bit. A region only handles pairs whose masks do not overlap.
    - ``earlier`` lists the preceding pivots that prefix filtering replicated the set to. Pairs that share one are
      also skipped.
    - ``core`` members are not replicas and are within e / 2 of the pivot's source set, so they all match each other.
    - ``remote`` members have so many unique shingles that no two of them can match.

    A region's weight is at most ``max_region_weight``, unless no pivots can separate its members.
    """
    members = sets.selectExpr(
        "0L AS region",
        "0L AS guest",
        f"{OUTER}L AS region_weight",
        "node",
        "size",
        "shingles",
    )
    columns = [
        "region",
        "node",
        "weight",
        "guest",
        "earlier",
        "core",
        "remote",
        "region_weight",
    ]
    final_regions = []
    needs_split = (col("region_weight") > max_region_weight) & (
        100 * col("mean_share") < percent
    )
    has_shrunk = col("region_weight") <= SHRINKAGE * col("parent_weight")

    def join_sets(assignments: DataFrame) -> DataFrame:
        return join_lookup(
            sets,
            assignments.select("region", "guest", "region_weight", "node"),
            ["node"],
        )

    for depth in itertools.count():
        assignments = _with_region_totals(
            stage(
                _assign_regions(
                    _find_near_pivots(_assign_shingle_pivots(members, depth), percent),
                    percent,
                )
            )
        )
        final_regions.append(assignments.filter(~needs_split))
        split_counts = dict(
            assignments.filter(needs_split).groupBy(has_shrunk).count().collect()
        )
        if False in split_counts:
            stalled_shingles = _assign_shingle_pivots(
                join_sets(assignments.filter(needs_split & ~has_shrunk)), depth
            )
            final_regions.append(
                _with_region_totals(
                    stage(_assign_by_rarest_shingles(stalled_shingles, percent))
                )
            )
        if True not in split_counts:
            return reduce(
                DataFrame.union, (regions.select(*columns) for regions in final_regions)
            )
        members = join_sets(assignments.filter(needs_split & has_shrunk))


def _assign_shingle_pivots(members: DataFrame, depth: int) -> DataFrame:
    """Explode shingles and add their frequency in the region (``holders``), ``pivot`` and its source set's size."""
    exploded = members.select(*MEMBER_COLUMNS, explode("shingles").alias("shingle"))
    random_order = xxhash64(lit(depth), "node")
    return with_group_aggregates(
        exploded,
        ["region", "shingle"],
        pivot=F.min(random_order),
        pivot_size=min_by("size", random_order),
        holders=count("*"),
    )


def _find_near_pivots(shingle_pivots: DataFrame, percent: int) -> DataFrame:
    """Collect each member's pivots at a distance below ``1 - MARGIN``, nearest first.

    Members whose fraction of unique shingles exceeds e are dropped, since they cannot be within e of any other.
    """
    overlaps = shingle_pivots.groupBy(*MEMBER_COLUMNS, "pivot", "pivot_size").agg(
        count("*").alias("overlap"), count_if(col("holders") == 1).alias("private")
    )
    near_pivot = when(
        100 * col("overlap") > MARGIN_PERCENT * col("size"),
        struct("overlap", "pivot", "pivot_size"),
    )
    return (
        overlaps.groupBy(*MEMBER_COLUMNS)
        .agg(
            sort_array(collect_list(near_pivot), asc=False).alias("near"),
            F.sum("private").alias("private"),
        )
        .filter(100 * col("private") <= (100 - percent) * col("size"))
    )


def _assign_regions(members: DataFrame, percent: int) -> DataFrame:
    """Return one row for each member's home region and one for each boundary window it falls in."""
    max_distance_pct = 100 - percent
    size = col("size")
    nearest = get("near", 0)
    outer_site = struct(
        lit(0).cast("long").alias("overlap"),
        lit(OUTER).alias("pivot"),
        size.alias("pivot_size"),
    )
    home_site = when(
        100 * nearest["overlap"] > (max_distance_pct + MARGIN_PERCENT) * size, nearest
    ).otherwise(outer_site)

    def is_in_window(site: Column) -> Column:
        return (site["pivot"] < home_site["pivot"]) & (
            100 * (nearest["overlap"] - site["overlap"]) <= 2 * max_distance_pct * size
        )

    overlap = col("site.overlap")
    replica_mask = 2 * col("guest") + (col("choice") > 0).cast("long")
    within_core_radius = 200 * overlap >= (200 - max_distance_pct) * (
        size + col("site.pivot_size") - overlap
    )
    sites = concat(array(home_site), F.filter("near", is_in_window))
    return members.select("*", posexplode(sites).alias("choice", "site")).select(
        xxhash64("region", "site.pivot").alias("region"),
        "node",
        (size + SET_WEIGHT).alias("weight"),
        replica_mask.alias("guest"),
        array().cast("array<long>").alias("earlier"),
        ((replica_mask == 0) & within_core_radius).alias("core"),
        ((100 + percent) * col("private") > max_distance_pct * size).alias("remote"),
        (overlap / size).alias("share"),
        col("region_weight").alias("parent_weight"),
    )


def _assign_by_rarest_shingles(shingle_pivots: DataFrame, percent: int) -> DataFrame:
    """Apply prefix filtering, returning one row per member and pivot of its rarest shingles.

    The prefix length is one more than the number of shingles that a matching set can be missing.
    """
    frequency_rank = (
        row_number().over(
            Window.partitionBy("region", "node").orderBy("holders", "shingle")
        )
        - 1
    )
    return (
        shingle_pivots.withColumn("rarer", frequency_rank.cast("long"))
        .filter(
            (100 * col("rarer") <= (100 - percent) * col("size")) & (col("holders") > 1)
        )
        .groupBy(*MEMBER_COLUMNS)
        .agg(sort_array(collect_set("pivot")).alias("pivots"))
        .select("*", posexplode("pivots").alias("choice", "pivot"))
        .select(
            xxhash64("region", "pivot").alias("region"),
            "node",
            (col("size") + col("choice") + SET_WEIGHT).alias("weight"),
            "guest",
            F.slice("pivots", 1, col("choice")).alias("earlier"),
            lit(False).alias("core"),
            lit(False).alias("remote"),
            lit(0.0).alias("share"),
        )
    )


def _with_region_totals(assignments: DataFrame) -> DataFrame:
    """Add each region's total weight and mean pivot overlap ratio, and drop single-member regions."""
    totals = assignments.groupBy("region").agg(
        count("*").alias("members"),
        F.sum("weight").alias("region_weight"),
        avg("share").alias("mean_share"),
    )
    return join_lookup(
        assignments, stage(totals.filter("members > 1").drop("members")), ["region"]
    )
