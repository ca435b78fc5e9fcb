import zlib
from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from rollbook.llm.queries import document_shards
from rollbook.llm.sharding import (
    assign_shards,
    build_ring,
    shard_capacities,
    write_shards,
)
from rollbook.llm.tables import read_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_edge_case_rows


def assert_balanced_and_contiguous(rows, n_shards: int) -> None:
    assignments = sorted((row.shard, row.slot) for row in rows)
    counts = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    ]
    assert (
        max(counts[shard] for shard in range(n_shards))
        - min(counts[shard] for shard in range(n_shards))
        <= 1
    )


@pytest.mark.parametrize(
    ("shards", "virtual_nodes", "slack"), [(7, 3, 0), (24, 64, 0.1), (1, 1, 0)]
)
def test_assignment_matches_sequential_consistent_hashing(
    spark, shards, virtual_nodes, slack
):
    keys_df = spark.range(1000).toDF("doc_id")
    ring = build_ring(shards, virtual_nodes)
    capacities = shard_capacities(1000, shards, slack)
    loads = Counter()
    expected = []
    for position, doc_id in sorted(
        keys_df.select(xxhash64("doc_id"), "doc_id").collect()
    ):
        start = bisect_right(ring, position, key=lambda node: node.position)
        probe_order = [node.shard for node in ring[start:] + ring[:start]]
        shard = next(shard for shard in probe_order if loads[shard] < capacities[shard])
        expected.append((doc_id, shard, loads[shard], probe_order[0]))
        loads[shard] += 1
    assert_rows_equal(
        assign_shards(keys_df, shards, virtual_nodes=virtual_nodes, slack=slack),
        expected,
    )


def test_adding_a_shard_reassigns_few_keys(spark):
    keys_df = spark.range(30_000).toDF("doc_id")
    before_df, after_df = (
        assign_shards(keys_df, n_shards).select("doc_id", "shard")
        for n_shards in (24, 25)
    )
    assert before_df.subtract(after_df).count() < 0.12 * 30_000


def test_hot_key_overflows_to_other_shards_and_columns_are_preserved(documents):
    docs = documents(make_edge_case_rows() + [(5, "the same row")] * 200)
    assigned_df = assign_shards(docs, 6)
    assert_balanced_and_contiguous(assigned_df.collect(), 6)
    assert assigned_df.columns == [
        *(name for name in docs.columns if name != "shard"),
        "shard",
        "slot",
        "home_shard",
    ]
    columns = ["doc_id", "text", "shard", "slot"]
    assert_rows_equal(
        assign_shards(docs.repartition(3), 6).select(*columns),
        assigned_df.select(*columns),
    )


def test_empty_input(documents):
    assert assign_shards(documents([]), 3).collect() == []


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), 2), str(tmp_path / "out")
    )
    part_files = sorted((tmp_path / "out/shard=1").glob("*.parquet"))
    assert [
        row.slot
        for path in part_files
        for row in spark.read.parquet(str(path)).collect()
    ] == list(range(50))


def test_manifest_describes_every_document(spark, sample):
    manifest = document_shards(spark, sample).collect()
    assert_balanced_and_contiguous(manifest, 24)
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, sample, "documents").collect()
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:4] for row in manifest], expected)
