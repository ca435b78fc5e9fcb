import numpy as np
import pytest

from rollbook.llm import neighbours
from rollbook.llm.collision_index import BitCounter, CollisionIndex, LshConfig
from rollbook.llm.neighbours import nearest_neighbours
from rollbook.llm.queries import embedding_neighbours
from rollbook.llm.tables import read_table
from tests.comparing import assert_rows_equal

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact_pairs(vectors: np.ndarray, query_ids: np.ndarray, k: int) -> set:
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    return set(
        zip(
            np.repeat(query_ids, k),
            np.argsort(-scores, axis=1, kind="stable")[:, :k].ravel(),
        )
    )


def shaped_vectors(distribution: str) -> np.ndarray:
    rng = np.random.default_rng(3)
    noise = rng.standard_normal((3000, 32))
    return {
        "sphere": noise / np.linalg.norm(noise, axis=1, keepdims=True),
        "uneven lengths": noise * rng.lognormal(size=(3000, 1)),
        "clusters": noise + 5 * rng.standard_normal((20, 32))[np.arange(3000) % 20],
    }[distribution]


@pytest.mark.parametrize("added", [1, 2, 3, 4, 7, 8, 50])
def test_bit_counter_matches_unpacked_bit_sums(added):
    bitmaps = np.random.default_rng(added).integers(0, 256, (added, 40), np.uint8)
    counter = BitCounter()
    for bitmap in bitmaps:
        counter.add(bitmap)
    for count in range(added + 1):
        assert (
            np.unpackbits(counter.at_least(count))
            == (np.unpackbits(bitmaps, axis=1).sum(axis=0) >= count)
        ).all()


@pytest.mark.parametrize(
    ("shape", "most_verified"),
    [("sphere", 0.25), ("clusters", 0.25), ("uneven lengths", 1)],
)
def test_index_meets_recall_target_within_candidate_limit(
    monkeypatch, shape, most_verified
):
    vectors = shaped_vectors(shape)
    query_ids = np.arange(0, 3000, 31)
    index = CollisionIndex(np.arange(3000), vectors, LshConfig())
    pair_counts = []
    score_pairs = index._inner_products
    monkeypatch.setattr(
        index,
        "_inner_products",
        lambda *args: pair_counts.append(len(args[1])) or score_pairs(*args),
    )
    result_query_ids, neighbour_ids, _ = index.search(query_ids, vectors[query_ids], 10)
    assert len(
        set(zip(result_query_ids, neighbour_ids)) & exact_pairs(vectors, query_ids, 10)
    ) >= 0.93 * 10 * len(query_ids)
    assert sum(pair_counts) <= most_verified * 3000 * len(query_ids)


def test_recall_and_exact_scores_on_sample_data(spark, sample):
    rows = read_table(spark, sample, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    query_ids = np.arange(0, len(rows), 20)
    actual = sorted(embedding_neighbours(spark, sample).collect())
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 21)
    ]
    exact_scores = [vectors[row.query_id] @ vectors[row.vec_id] for row in actual]
    assert [row.score for row in actual] == pytest.approx(exact_scores, rel=1e-12)
    assert len(
        {(row.query_id, row.vec_id) for row in actual}
        & exact_pairs(vectors, query_ids, 20)
    ) >= 0.9 * len(actual)


def test_merges_results_across_blocks(frame):
    vectors = shaped_vectors("clusters")[:600].astype(np.float32)
    vectors_df = frame(
        SCHEMA,
        [(vec_id, vector.tolist(), "extra") for vec_id, vector in enumerate(vectors)],
    )
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 3 = 0"), 5, block_rows=150
    ).collect()
    expected_pairs = exact_pairs(vectors.astype(float), np.arange(0, 600, 3), 5)
    assert (
        len(actual) == 1000
        and len({(row.query_id, row.vec_id) for row in actual} & expected_pairs) >= 950
    )


def test_wide_tiles_reduce_replication_without_changing_results(frame, monkeypatch):
    vectors = shaped_vectors("sphere")[:480]
    vectors_df = frame(
        SCHEMA,
        [(vec_id, vector.tolist(), "extra") for vec_id, vector in enumerate(vectors)],
    )
    queries_df = vectors_df.filter("vec_id % 2 = 0")
    assert neighbours._plan_tiles(vectors_df, queries_df, 40) == (12, 3, 2)
    wide_tile_results = nearest_neighbours(
        vectors_df, queries_df, 5, block_rows=40
    ).collect()
    monkeypatch.setattr(neighbours, "TILE_COMPONENTS", 40 * 32)
    assert neighbours._plan_tiles(vectors_df, queries_df, 40) == (12, 12, 6)
    assert_rows_equal(
        nearest_neighbours(vectors_df, queries_df, 5, block_rows=40), wide_tile_results
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(frame):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [1, float("-inf")],
    ]
    base_rows = [
        (0, [1, 0]),
        (9, [2, 1]),
        (8, [2, 5]),
        (8, [2, 5]),
        (7, [-3, 0]),
        (None, [9, 9]),
        (6, [1, 1, 1]),
    ]
    vectors_df = frame(SCHEMA, [*base_rows, *enumerate(invalid_vectors, 10)])
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (7, 8, 9)"), 20
    )
    assert_rows_equal(neighbours_df, [(0, 1, 8, 2.0), (0, 2, 9, 2.0), (0, 3, 7, -3.0)])


def test_empty_input_returns_no_rows(frame):
    assert (
        nearest_neighbours(frame(SCHEMA, []), frame(SCHEMA, [(1, [1.0])]), 3).collect()
        == []
    )
