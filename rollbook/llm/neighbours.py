"""Approximate nearest neighbour search by maximum inner product, for query sets of any size.

Rows and queries are each hash-partitioned into blocks by id, so identical vectors do not cause skew. Every query is
run against every block's :class:`CollisionIndex`, and the per-block top-k results are merged. Nothing is broadcast.

Pairs of blocks are grouped into square tiles. A vector is replicated to each tile in its row or column of the grid, so
tiles are as wide as task memory allows while leaving at least one per task. A task builds one index at a time and
emits only its tile's top-k results.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from rollbook.llm.collision_index import CollisionIndex, LshConfig, top_k_per_query
from rollbook.llm.tasks import Columns, entries, map_groups
from rollbook.operators.ordered import top_n_per_group
from rollbook.operators.skew import task_count

# Approximate limit on the vector components in a multi-block tile, applied separately to its rows and its queries.
TILE_COMPONENTS = 2**22


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    hashing: LshConfig = LshConfig(),
    block_rows: int = 4096,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for the ``k`` nearest rows found per query.

    Both inputs need ``vec_id`` and ``embedding``. Scores are exact inner products in double precision, with ties broken
    by the smaller id. A query's candidates are the rows with the same dimension and a different id; all are returned if
    there are fewer than ``k``. Each true neighbour is missed with probability at most ``hashing.miss_probability``.

    Rows are ignored if the id is null or the vector is null, empty, zero, or contains a null or non-finite value. Rows
    that share an id are deduplicated deterministically, using the hash of the vector to choose one.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be positive")
    row_blocks, row_tiles, query_tiles = _plan_tiles(rows, queries, block_rows)

    def explode_tile_ids(n_tiles: int) -> Column:
        return explode(sequence(lit(0), lit(n_tiles - 1)))

    def hash_bucket(n_buckets: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")

    tiled_rows = _filter_valid_vectors(rows).withColumns(
        {
            "block": hash_bucket(row_blocks),
            "row_tile": hash_bucket(row_blocks) % row_tiles,
        }
    )
    tiled_queries = (
        _filter_valid_vectors(queries)
        .withColumn("row_tile", explode_tile_ids(row_tiles))
        .withColumn("query_tile", hash_bucket(query_tiles))
    )
    tile_results = map_groups(
        tiled_rows.withColumn("query_tile", explode_tile_ids(query_tiles)).unionByName(
            tiled_queries, allowMissingColumns=True
        ),
        ["dimension", "row_tile", "query_tile"],
        partial(_search_tile, k=k, hashing=hashing),
        "query_id long, vec_id long, score double",
        number=col("row_tile").cast("long") * query_tiles + col("query_tile"),
    )
    ranked = top_n_per_group(
        tile_results, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _plan_tiles(
    rows: DataFrame, queries: DataFrame, block_rows: int
) -> tuple[int, int, int]:
    """Return the numbers of row blocks, row tiles and query tiles."""
    input_stats = [
        df.agg(F.count("*"), avg(array_size("embedding"))).first()
        for df in (rows, queries)
    ]
    row_blocks, query_blocks = (
        max(1, math.ceil(count / block_rows)) for count, _ in input_stats
    )
    max_width = int(
        TILE_COMPONENTS
        / block_rows
        / max(dimension or 1 for _, dimension in input_stats)
    )
    width = max(
        1,
        min(
            max_width,
            math.isqrt(row_blocks * query_blocks // task_count(rows.sparkSession)),
        ),
    )
    return row_blocks, math.ceil(row_blocks / width), math.ceil(query_blocks / width)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return df.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    ).select(
        col("vec_id").cast("long").alias("vec_id"),
        "embedding",
        size("embedding").alias("dimension"),
        xxhash64("embedding").alias("content"),
    )


def _search_tile(tile: pa.RecordBatch, k: int, hashing: LshConfig) -> Columns:
    """Return each query's top ``k`` rows across the tile's blocks. Queries are the vectors with a null ``block``."""
    rows = tile.filter(pc.is_valid(tile["block"]))
    queries = tile.filter(pc.is_null(tile["block"]))
    top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    if len(queries):
        unique_queries = _deduplicate_vectors(queries)
        for block in pc.unique(rows["block"]):
            block_results = CollisionIndex(
                *_deduplicate_vectors(rows.filter(pc.equal(rows["block"], block))),
                hashing
            ).search(*unique_queries, k)
            top_k = top_k_per_query(*map(np.append, top_k, block_results), k)
    return dict(zip(("query_id", "vec_id", "score"), top_k))


def _deduplicate_vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and the matrix of their vectors."""
    order = np.argsort(batch["content"].to_numpy())
    ids, first_indices = np.unique(batch["vec_id"].to_numpy()[order], return_index=True)
    return ids, entries(batch, "embedding").reshape(len(batch), -1)[
        order[first_indices]
    ].astype(np.float64)
