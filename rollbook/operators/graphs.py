"""Graph algorithms implemented as iterative joins and aggregations.

Each iteration is staged in the shared checkpoint folder. This truncates lineage, so losing an executor only requires
recomputing its share of one iteration. Adjacency lists are never collected into a single row, and no algorithm has an
iteration limit.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    when,
    xxhash64,
)

from rollbook.operators.skew import salted_join, with_group_aggregates
from rollbook.scratch import stage

ROOTED, ORPHAN, LOOP = "rooted", "orphan", "loop"


def group_by_shared_values(
    df: DataFrame, node_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Group nodes that are transitively connected by shared values in ``value_columns``.

    Nodes that share a value are linked to the smallest of them instead of pairwise, which gives the same components
    with one edge per row. See :func:`connected_components` for the output.
    """
    edges = with_group_aggregates(
        stage(df), value_columns, a=F.min(node_column)
    ).withColumnRenamed(node_column, "b")
    return connected_components(edges).withColumnRenamed("node", node_column)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in edges (``a``, ``b``) with its ``component`` (minimum node) and its ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the lowest hash
    among itself and its neighbours. The graph shrinks by a constant factor per iteration, even for long chains. The
    first iteration uses the lowest ID instead, which contracts a star centred on its minimum node in one step.
    """
    label_mappings = []
    edges = stage(_to_undirected(edges))
    while not label_mappings or not edges.isEmpty():
        label_mappings.append(
            stage(_min_neighbour_labels(edges, attempt=len(label_mappings)))
        )
        edges = stage(
            _to_undirected(
                _relabel(
                    _relabel(edges, "a", label_mappings[-1]), "b", label_mappings[-1]
                )
            )
        )

    labels = stage(
        reduce(
            lambda acc, mapping: _relabel(mapping, "label", acc),
            reversed(label_mappings),
        )
    )
    return with_group_aggregates(
        labels, ["label"], component=F.min("node"), size=count("*")
    ).drop("label")


def resolve_roots(parent_links: DataFrame) -> DataFrame:
    """Resolve each ``node``'s root by following ``parent`` pointers.

    ``outcome`` is 'rooted' (with ``root`` and ``depth``), 'orphan' if an ancestor is missing, or 'loop'. Pointer
    jumping doubles the path length in each iteration, so a chain of n steps takes log2(n) iterations. While acyclic
    paths remain, each iteration resolves at least one. Once none is resolved, all remaining paths lead to cycles.
    """
    walks = stage(_init_walks(parent_links))
    resolved_parts, prev_active_count = [], None
    while (active_count := walks.filter("outcome IS NULL").count()) not in (
        0,
        prev_active_count,
    ):
        resolved_parts.append(walks.filter("outcome IS NOT NULL"))
        walks = stage(_extend_walks(walks))
        prev_active_count = active_count

    is_rooted = col("outcome") == ROOTED
    return (
        _union_all([*resolved_parts, walks])
        .filter("NOT carried")
        .select(
            "node",
            coalesce("outcome", lit(LOOP)).alias("outcome"),
            when(is_rooted, col("reached")).alias("root"),
            when(is_rooted, col("depth")).alias("depth"),
        )
    )


def _min_neighbour_labels(edges: DataFrame, attempt: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        return xxhash64(column, lit(attempt)) if attempt else col(column)

    min_neighbours = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(min_by("other", sort_key("other")).alias("other"))
    )
    label = when(sort_key("other") < sort_key("node"), col("other")).otherwise(
        col("node")
    )
    return min_neighbours.select("node", label.alias("label"))


def _init_walks(parent_links: DataFrame) -> DataFrame:
    """Initialise one walk per node, with its current node (``reached``), ``depth`` and, if resolved, ``outcome``."""
    parents = parent_links.select(
        col("node").alias("parent"), isnull("parent").alias("parent_is_root")
    )
    outcome = when(isnull("parent_is_root"), ORPHAN).when(col("parent_is_root"), ROOTED)
    children = salted_join(
        parent_links.filter("parent IS NOT NULL"), parents, ["parent"], "left"
    )
    root_walks = parent_links.filter("parent IS NULL").selectExpr(
        "node", "node AS reached", "0L AS depth", f"'{ROOTED}' AS outcome"
    )
    child_walks = children.withColumn("outcome", outcome).selectExpr(
        "node", "parent AS reached", "1L AS depth", "outcome"
    )
    return child_walks.unionByName(root_walks).withColumn("carried", lit(False))


def _extend_walks(walks: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, extending each active walk by the walk of the node it has reached.

    The frontier of reached nodes only shrinks, so a resolved walk is retained (``carried``) only while its node is in
    the frontier. Later iterations therefore process a small part of the table.
    """
    active_walks = walks.filter("outcome IS NULL").drop("outcome")
    next_hops = walks.selectExpr(
        "node AS reached", "reached AS beyond", "depth AS steps", "outcome"
    )
    extended_walks = active_walks.join(next_hops, "reached").selectExpr(
        "node", "beyond AS reached", "depth + steps AS depth", "outcome", "carried"
    )
    frontier = active_walks.selectExpr("reached AS node").distinct()
    retained_walks = walks.filter("outcome IS NOT NULL").join(
        frontier, "node", "left_semi"
    )
    return extended_walks.unionByName(retained_walks.withColumn("carried", lit(True)))


def _to_undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each value in ``column`` with its label, leaving unmatched values unchanged."""
    labels = labels.select(col("node").alias(column), col("label").alias("_label"))
    return (
        df.join(labels, column, "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
