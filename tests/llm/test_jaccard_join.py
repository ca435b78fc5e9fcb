import random

import pytest
from pyspark.sql import functions as F

from rollbook.llm import region_join
from rollbook.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from rollbook.llm.queries import near_duplicate_groups
from rollbook.llm.voronoi import voronoi_regions
from rollbook.statements import load_statement
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    apply_random_edits,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
)


def brute_force_jaccard_join(rows, percent=75, width=5) -> list[tuple]:
    ids = [row[0] for row in rows]
    texts = [split_lowercase_words(row[1]) for row in rows]
    sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in texts
    ]
    valid = [i for i in range(len(rows)) if sets[i] and ids[i] is not None]
    edges = {i: [] for i in range(len(rows))}
    for i in valid:
        edges[i] = [
            j
            for j in valid
            if j != i
            and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
        ]
    component_ids, previous_ids = list(ids), None
    while component_ids != previous_ids:
        previous_ids, component_ids = component_ids, [
            min(component_ids[j] for j in [i, *edges[i]]) for i in edges
        ]
    return [(ids[i], len(sets[i]), component_ids[i], len(edges[i])) for i in edges]


def make_near_duplicate_rows(seed: int) -> list[tuple]:
    """Build exact and edited duplicates, overlapping sliding windows, nested prefixes, and mixes of shared passages."""
    rng = random.Random(seed)
    template = generate_text(1, 200)
    words = generate_text(2, 400).split()
    passages = [generate_text(100 + i, 25) for i in range(40)]
    composite_texts = [" ".join(rng.sample(passages, 5)) for _ in range(150)]
    texts = [
        *[template] * 5,
        *(f"{template} ending{i}" for i in range(40)),
        *(apply_random_edits(template, i, rng.randint(1, 8)) for i in range(30)),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 7)),
        *(" ".join(words[:length]) for length in range(1, 40)),
        *passages,
        *composite_texts,
        *(apply_random_edits(text, 0, rng.randint(1, 5)) for text in composite_texts),
        *(
            f"{passages[0]} {generate_text(300 + i, rng.randint(1, 30))}"
            for i in range(30)
        ),
    ]
    return list(zip(rng.sample(range(100, 10_000), len(texts)), texts))


def test_near_duplicate_groups_match_sql_on_sample_data(spark, sample):
    assert_matches_sql(
        near_duplicate_groups(spark, sample),
        sample,
        load_statement("near_duplicate_groups"),
    )


@pytest.mark.parametrize(
    ("percent", "width", "capacity"), [(75, 5, 3_000), (45, 2, 20_000)]
)
def test_split_and_tiled_regions_match_brute_force(documents, percent, width, capacity):
    rows = make_near_duplicate_rows(percent) + make_edge_case_rows()
    assert_rows_equal(
        jaccard_join(documents(rows), SimilarityConfig(percent, width, capacity)),
        brute_force_jaccard_join(rows, percent, width),
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_threshold_is_inclusive_and_grouping_is_transitive(documents):
    words = generate_text(5, 30).split()
    rows = [
        (doc_id, " ".join(words[: 4 + n_shingles]))
        for doc_id, n_shingles in [(4, 9), (3, 12), (2, 16), (1, 22)]
    ]
    duplicates = [(10 + i, "The same few words") for i in range(20)]
    expected = [
        (4, 9, 2, 1),
        (3, 12, 2, 2),
        (2, 16, 2, 1),
        (1, 22, 1, 0),
        *((row[0], 1, 10, 19) for row in duplicates),
    ]
    assert_rows_equal(jaccard_join(documents(rows + duplicates)), expected)


def test_recursive_partitioning_covers_each_similar_pair_exactly_once(frame):
    rng = random.Random(0)
    base_sets = [
        {10 * block + i for block in rng.sample(range(60), 6) for i in range(10)}
        for _ in range(150)
    ]
    sets = base_sets + [
        set(rng.sample(sorted(base), rng.randint(44, 60))) for base in base_sets
    ]
    nodes_df = frame(
        "node long, size long, shingles array<long>",
        [(n, len(s), list(s)) for n, s in enumerate(sets)],
    )
    members_df = voronoi_regions(nodes_df, 75, 8_000)

    regions = {node: {} for node in range(len(sets))}
    for member in members_df.collect():
        regions[member.node][member.region] = member

    def is_compared(left, right) -> bool:
        return not left.guest & right.guest and set(left.earlier).isdisjoint(
            right.earlier
        )

    matches = [
        (a, b)
        for a in regions
        for b in range(a)
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    counts = {
        sum(
            is_compared(regions[a][r], regions[b][r])
            for r in regions[a].keys() & regions[b]
        )
        for a, b in matches
    }
    assert len(matches) > 100 and counts == {1}
    assert (
        members_df.groupBy("region").count().agg(F.max("count")).first()[0]
        < len(sets) / 3
    )


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(
    documents, monkeypatch
):
    template = generate_text(1, 200)
    tile_dfs = []
    into_tiles = region_join._into_tiles
    monkeypatch.setattr(
        region_join,
        "_into_tiles",
        lambda df: tile_dfs.append(into_tiles(df)) or tile_dfs[-1],
    )
    joined_df = jaccard_join(
        documents([(i, f"{template} ending{i}") for i in range(3000)])
    )
    assert joined_df.select("component_id", "n_links").distinct().collect() == [
        (0, 2999)
    ]
    assert tile_dfs[0].isEmpty()


def test_keeps_one_row_per_group_and_preserves_schema(documents):
    docs_df = documents(
        [
            *make_edge_case_rows(),
            (31, apply_random_edits(generate_text(20, 60), 1, 1), "web"),
            (30, generate_text(21, 60), "web"),
        ]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "source"),
        {row for row in make_edge_case_rows() if row[0] != 5},
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_deduplicates_many_identical_rows_with_salted_shuffle(documents):
    rows = [(2, "one row again and again")] * 60 + [
        (3, "one row again and again"),
        (1, "something else"),
    ]
    assert_rows_equal(
        drop_near_duplicates(documents(rows)).select("doc_id"), [(1,), (2,)]
    )


def test_empty_input_returns_no_rows(documents):
    assert jaccard_join(documents([])).collect() == []
