"""Algorithms on graphs stored as distinct (``clique``, ``node``) rows, where all nodes in a clique are adjacent.

Examples of cliques are a student's courses or a teacher's simultaneous bookings. A clique of k nodes takes k rows, and
its O(k^2) edges are never materialised. When a node needs the full set of values in its cliques, the set is shuffled
as a bitmap with ``BITS_PER_WORD`` bits per row. Each iteration is staged, so losing an executor only requires
recomputing its share of one iteration.
"""

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook.operators.sets import find_canonical_groups
from rollbook.operators.skew import (
    HotKeys,
    hot_keys,
    find_self_join_hot_keys,
    salted_fanout_join,
    salted_join,
    with_group_aggregates,
)
from rollbook.scratch import stage

# Small enough that bitmap words and their masks never overflow into the sign bit.
BITS_PER_WORD = 62


def compute_degrees(cliques: DataFrame) -> DataFrame:
    """Count each ``node``'s distinct neighbours as ``degree``. Nodes with identical cliques share one computation."""
    # The generated IDs are consecutive within each partition, which is enough to pack the bitmap words densely.
    row_id = monotonically_increasing_id()
    nodes = stage(
        find_canonical_groups(cliques, "node", "clique").withColumn("number", row_id)
    )
    numbered = salted_join(cliques, nodes, ["node"])
    representatives = numbered.filter("node = first").select("clique", "node")
    bitmaps = _build_neighbour_bitmaps(
        representatives, numbered, find_self_join_hot_keys(cliques, "clique")
    )
    degrees = bitmaps.groupBy(col("node").alias("first")).agg(
        (F.sum(bit_count("bits")) - 1).alias("degree")
    )
    return salted_join(nodes, degrees, ["first"]).select("node", "degree")


def greedy_colouring(cliques: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``degree`` and the lowest zero-based ``colour`` not used by a neighbour.

    In each iteration, every node that could use a lower colour proposes a random available one. The proposal is
    accepted unless a higher-ranked neighbour proposes the same colour. Colours only decrease, which guarantees
    termination. Randomisation reduces conflicts, so even a large clique converges in a few dozen iterations.
    """
    hot_nodes = hot_keys(cliques, "node")
    hot_cliques = find_self_join_hot_keys(cliques, "clique")

    def join_cliques(nodes: DataFrame) -> DataFrame:
        return salted_join(cliques, nodes, ["node"], hot=hot_nodes)

    colours = stage(
        compute_degrees(cliques).withColumn("colour", lit(None).cast("long"))
    )
    for attempt in itertools.count():
        coloured = join_cliques(colours.selectExpr("node", "colour AS number").dropna())
        proposals = stage(
            _propose_colours(
                colours,
                _build_neighbour_bitmaps(cliques, coloured, hot_cliques),
                attempt,
            )
        )
        if proposals.isEmpty():
            return colours
        winners = (
            join_cliques(proposals)
            .groupBy("clique", "bid")
            .agg(F.max("rank").node.alias("node"))
        )
        win_deltas = winners.selectExpr("node", "bid", "1 AS won").union(
            cliques.selectExpr("node", "NULL", "-1")
        )
        updates = win_deltas.groupBy("node").agg(
            when(F.sum("won") == 0, F.max("bid")).alias("bid")
        )
        colours = stage(
            colours.join(updates, "node")
            .withColumn("colour", coalesce("bid", "colour"))
            .drop("bid")
        )


def vertex_cover(cliques: DataFrame) -> DataFrame:
    """Return a minimal vertex cover: a set of nodes whose removal leaves at most one node per clique.

    Finding a minimum cover is NP-hard, so this uses a greedy heuristic. Each iteration keeps the nodes that have the
    fewest conflicts in all of their cliques and moves their neighbours into the cover.
    """
    hot_nodes = hot_keys(cliques, "node")
    hot_cliques = hot_keys(cliques, "clique")
    cover_parts = []
    while True:
        conflicts = with_group_aggregates(
            cliques, ["clique"], hot_cliques, size=count("*")
        ).filter("size > 1")
        conflict_counts = with_group_aggregates(
            conflicts, ["node"], hot_nodes, rivals=F.sum(col("size") - 1)
        )
        ranked = stage(
            conflict_counts.select(
                "clique",
                "node",
                struct("rivals", xxhash64("node"), "node").alias("rank"),
            )
        )
        if ranked.isEmpty():
            return reduce(DataFrame.union, cover_parts, ranked.select("node"))
        with_min_rank = with_group_aggregates(
            ranked, ["clique"], hot_cliques, best=F.min("rank")
        )
        with_keep_flag = with_group_aggregates(
            with_min_rank,
            ["node"],
            hot_nodes,
            stays=bool_and(col("rank") == col("best")),
        )
        with_clique_flag = with_group_aggregates(
            with_keep_flag, ["clique"], hot_cliques, occupied=bool_or("stays")
        )
        with_cover_flag = stage(
            with_group_aggregates(
                with_clique_flag.filter("NOT stays"),
                ["node"],
                hot_nodes,
                goes=bool_or("occupied"),
            )
        )
        cover_parts.append(with_cover_flag.filter("goes").select("node").distinct())
        cliques = with_cover_flag.filter("NOT goes").select("clique", "node")


def _build_neighbour_bitmaps(
    query_nodes: DataFrame, numbered: DataFrame, hot_cliques: HotKeys
) -> DataFrame:
    """For each query ``node``, build a bitmap (``word``, ``bits``) of every ``number`` in its cliques."""
    clique_bitmaps = numbered.groupBy(
        "clique", expr(f"number DIV {BITS_PER_WORD} AS word")
    ).agg(expr(f"bit_or(shiftleft(1L, int(number % {BITS_PER_WORD}))) AS bits"))
    return (
        salted_fanout_join(query_nodes, clique_bitmaps, ["clique"], hot_cliques)
        .groupBy("node", "word")
        .agg(bit_or("bits").alias("bits"))
    )


def _propose_colours(colours: DataFrame, taken: DataFrame, attempt: int) -> DataFrame:
    """Return each ``node``'s proposed colour (``bid``) and priority (``rank``).

    The proposal is the first available colour from a random offset, wrapping around below the node's current colour.
    Uncoloured nodes rank highest, then those with the highest upper bound on their colour.
    """
    node_hash = xxhash64("node", lit(attempt))
    upper_bound = coalesce("colour", col("degree") + 1)

    def mask_below(limit: Column) -> Column:
        num_bits = greatest(
            least(limit - col("word") * BITS_PER_WORD, lit(BITS_PER_WORD)), lit(0)
        )
        return call_function("shiftleft", lit(1).cast("long"), num_bits.cast("int")) - 1

    def find_first_set_bit(bits: Column) -> Column:
        return F.min(
            when(
                bits != 0,
                col("word") * BITS_PER_WORD + bit_count(bits.bitwiseAND(-bits) - 1),
            )
        )

    available = mask_below(upper_bound).bitwiseAND(bitwise_not(zeroifnull("bits")))
    available_from_offset = available.bitwiseAND(
        bitwise_not(mask_below(pmod(node_hash, upper_bound)))
    )
    return (
        colours.filter(upper_bound > 0)
        .withColumn(
            "word", explode(sequence(lit(0), floor((upper_bound - 1) / BITS_PER_WORD)))
        )
        .join(taken, ["node", "word"], "left")
        .filter(available != 0)
        .groupBy(
            "node",
            struct(isnull("colour"), upper_bound, node_hash, "node").alias("rank"),
        )
        .agg(
            coalesce(
                find_first_set_bit(available_from_offset), find_first_set_bit(available)
            ).alias("bid")
        )
    )
