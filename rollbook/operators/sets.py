"""Distinct counts, deduplication and set similarity for groups with overlapping members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    max_by,
    struct,
    xxhash64,
)

from rollbook.functions.nulls import fill_null
from rollbook.operators.ordered import with_window_columns, row_number
from rollbook.operators.skew import (
    hot_keys,
    find_self_join_hot_keys,
    salted_fanout_join,
    salted_join,
    with_group_aggregates,
)
from rollbook.scratch import stage

# Loosens the pruning bounds so that floating-point error cannot discard a valid pair.
FLOAT_TOLERANCE_FACTOR = 1 - 1e-9


def count_distinct_members(
    owner_groups: DataFrame,
    memberships: DataFrame,
    owner_col: str,
    group_col: str,
    member_col: str,
) -> DataFrame:
    """Compute the exact distinct member count across each owner's groups, such as a teacher's students.

    ``owner_groups`` must have distinct (owner, group) rows and ``memberships`` distinct (group, member) rows.
    Returns one row per owner: ``groups``, ``places`` (total group size), ``largest`` (maximum size) and ``members``.

    An owner's largest group is counted by its size and never expanded, so even a group containing nearly every
    member costs one row per owner. Only the smaller groups are expanded, then anti-joined against the largest.
    """
    group_sizes = stage(memberships.groupBy(group_col).agg(count("*").alias("_size")))
    with_sizes = owner_groups.join(group_sizes, group_col, "left").withColumn(
        "_size", fill_null("_size", 0)
    )
    totals = stage(
        with_sizes.groupBy(owner_col).agg(
            count("*").alias("groups"),
            F.sum("_size").alias("places"),
            F.max("_size").alias("largest"),
            max_by(group_col, "_size").alias("_largest_group"),
        )
    )
    smaller_groups = owner_groups.join(
        totals.filter("places > largest"), owner_col
    ).filter(col(group_col) != col("_largest_group"))
    additional_counts = (
        smaller_groups.join(memberships, group_col)
        .select(owner_col, col("_largest_group").alias(group_col), member_col)
        .join(memberships, [group_col, member_col], "left_anti")
        .groupBy(owner_col)
        .agg(count_distinct(member_col).alias("_others"))
    )
    member_count = col("largest") + fill_null("_others", 0)
    return totals.join(additional_counts, owner_col, "left").select(
        owner_col, "groups", "places", "largest", member_count.alias("members")
    )


def find_canonical_groups(
    memberships: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Map each group to the lowest id (``first``) and the count (``equals``) of the groups with identical members.

    ``memberships`` must have distinct (group, member) rows. Member sets are compared by size and a 128-bit hash,
    so they are never collected.
    """
    hashes = (bit_xor(xxhash64(lit(seed), member_col)) for seed in range(2))
    fingerprints = stage(
        memberships.groupBy(group_col).agg(
            struct(count("*"), *hashes).alias("_members")
        )
    )
    return with_group_aggregates(
        fingerprints, ["_members"], first=F.min(group_col), equals=count("*")
    ).drop("_members")


def deduplicate_groups(
    memberships: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Return the staged memberships of one group per distinct member set. ``equals`` counts the identical groups."""
    memberships = stage(memberships)
    canonical_groups = (
        find_canonical_groups(memberships, group_col, member_col)
        .filter(col(group_col) == col("first"))
        .drop("first")
    )
    return stage(salted_join(memberships, canonical_groups, [group_col]))


def find_similar_groups(
    memberships: DataFrame,
    group_col: str,
    member_col: str,
    threshold: float,
    min_size: int = 1,
) -> DataFrame:
    """Find all group pairs ``a`` < ``b`` with a Jaccard ``similarity`` of at least ``threshold``.

    ``memberships`` must have distinct (group, member) rows. The result is exact and includes each pair's
    ``shared`` member count.

    With members sorted by ascending frequency, two similar groups must share a member in their prefixes (prefix
    and positional filtering: Xiao, Wang, Lin and Yu, 2008). This prunes candidates generated by members common
    to all groups, and a group containing every member is compared only with groups of similar size. Identical
    groups are deduplicated before comparison, and their pairs are expanded at the end with salted joins.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold is above 0 and at most 1, not {threshold}"
        )
    memberships = stage(
        memberships.select(col(group_col).alias("id"), col(member_col).alias("member"))
    )
    groups = stage(find_canonical_groups(memberships, "id", "member"))
    members = stage(
        salted_join(memberships, groups.filter("id = first").drop("first"), ["id"])
    )
    self_pairs = (
        members.filter("equals > 1")
        .groupBy("id")
        .agg(count("*").alias("shared"))
        .filter(col("shared") >= min_size)
        .selectExpr("id AS a", "id AS b", "shared", "1D AS similarity")
    )
    return _expand_canonical_pairs(
        _similar_sets(members.drop("equals"), threshold, min_size).union(self_pairs),
        groups,
    )


def _expand_canonical_pairs(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Expand each canonical pair (``a``, ``b``) to all pairs of distinct ``groups`` that map to it through ``first``."""
    left_groups = groups.selectExpr("first AS a", "id AS one")
    right_groups = groups.selectExpr("first AS b", "id AS other")
    left_expanded = stage(
        salted_fanout_join(
            left_groups, pairs, ["a"], find_self_join_hot_keys(left_groups, "a")
        )
    )
    return (
        salted_fanout_join(
            left_expanded,
            right_groups,
            ["b"],
            find_self_join_hot_keys(left_expanded, "b"),
        )
        .filter("a != b OR one < other")
        .selectExpr(
            "least(one, other) AS a",
            "greatest(one, other) AS b",
            "shared",
            "similarity",
        )
    )


def _similar_sets(members: DataFrame, threshold: float, min_size: int) -> DataFrame:
    pruning_bound = threshold * FLOAT_TOLERANCE_FACTOR
    prefixes = stage(
        _rank_members_by_rarity(members, min_size).filter(
            col("remaining") >= pruning_bound * col("size")
        )
    )

    small, large = col("small"), col("large")
    min_overlap = pruning_bound / (1 + pruning_bound) * (small.size + large.size)
    join_sides = (
        prefixes.select("member", struct("size", "id", "remaining").alias(side))
        for side in ("small", "large")
    )
    candidates = (
        salted_fanout_join(
            *join_sides, ["member"], find_self_join_hot_keys(prefixes, "member")
        )
        .filter(
            (small < large) & (least(small.remaining, large.remaining) >= min_overlap)
        )
        .select(
            small.id.alias("small"),
            large.id.alias("large"),
            (small.size + large.size).alias("sizes"),
        )
        .distinct()
    )
    return (
        candidates.join(members.withColumnRenamed("id", "small"), "small")
        .join(
            members.withColumnRenamed("id", "large"), ["large", "member"], "left_semi"
        )
        .groupBy(
            least(small, large).alias("a"), greatest(small, large).alias("b"), "sizes"
        )
        .agg(count("*").alias("shared"))
        .selectExpr("a", "b", "shared", "shared / (sizes - shared) AS similarity")
        .filter(col("similarity") >= threshold)
    )


def _rank_members_by_rarity(members: DataFrame, min_size: int) -> DataFrame:
    """Add the group ``size`` and the count of members ``remaining`` (including this one) in rarest-first order."""
    hot_groups = hot_keys(members, "id")
    with_frequencies = with_group_aggregates(members, ["member"], frequency=count("*"))
    with_sizes = with_group_aggregates(
        with_frequencies, ["id"], hot_groups, size=count("*")
    ).filter(col("size") >= min_size)
    ranked = with_window_columns(
        with_sizes, ["id"], ["frequency", "member"], hot_groups, position=row_number()
    )
    return ranked.selectExpr("id", "member", "size", "size - position + 1 AS remaining")
