from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from rollbook.llm.mixing import MixConfig, mix_report, mix_sources, with_source_targets
from tests.comparing import assert_rows_equal, get_query_plan
from tests.llm.corpus import make_edge_case_rows, generate_text, split_words


def reference_token_targets(sizes: dict, budget: float) -> dict:
    """Allocate the budget by weight, capping each source at three epochs and redistributing the excess."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while weights:
        remaining_budget = budget - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        targets |= {
            source: 3.0 * sizes[source]
            for source in shares
            if shares[source] > 3 * sizes[source]
        } or shares
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def make_skewed_rows() -> list[tuple]:
    sources = (
        ["web"] * 150 + ["code"] * 60 + ["ärzte"] * 40 + ["Zine"] * 3 + [None] * 30
    )
    return [
        (100 + i, generate_text(i, 5 + i % 23), source)
        for i, source in enumerate(sources)
    ]


@pytest.mark.parametrize("budget", [0.1, 1, 2.5, 4])
def test_redistributes_excess_budget_from_capped_sources(frame, budget):
    sizes = {"a": 10, "b": 0, "c": 900, "d": 130, "\U0001f600": 40, "～": 400, None: 75}
    targets_df = with_source_targets(
        frame("source string, source_size long", sizes.items()),
        MixConfig(budget=budget),
    )
    assert_rows_equal(
        targets_df.select("source", "target"),
        reference_token_targets(sizes, budget * sum(sizes.values())).items(),
    )


def test_computes_targets_for_many_sources_without_single_partition_shuffle(frame):
    sizes = {f"host-{i}": i**3 % 1009 for i in range(3000)} | {None: 12}
    targets_df = with_source_targets(
        frame("source string, source_size long", sizes.items()), MixConfig(budget=2.9)
    )
    assert_rows_equal(
        targets_df.select("source", "target"),
        reference_token_targets(sizes, 2.9 * sum(sizes.values())).items(),
    )
    assert "SinglePartition" not in get_query_plan(targets_df)


@pytest.mark.usefixtures("hot_keys_everywhere")
def test_spreads_many_identical_rows_across_partitions(documents):
    mixed_df = mix_sources(documents([(7, "one row again and again")] * 600))
    partition_sizes = [
        size for _, size in mixed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 600 and max(partition_sizes) < 300


@pytest.mark.usefixtures("nothing_is_small")
def test_mix_matches_sequential_weighted_fair_queuing(documents):
    docs_df = documents(make_skewed_rows())
    shuffled_rows = docs_df.orderBy(xxhash64(lit(0), "doc_id")).collect()
    queues = {row.source: [] for row in shuffled_rows}
    for row in shuffled_rows:
        queues[row.source].append((row.doc_id, len(split_words(row.text))))
    sizes = {source: sum(size for _, size in queue) for source, queue in queues.items()}
    targets = reference_token_targets(sizes, sum(sizes.values()))
    schedule = sorted(
        (cumulative_size / targets[source], doc_id, size)
        for source, queue in queues.items()
        for cumulative_size, (doc_id, size) in zip(
            accumulate(size for _, size in queue * 3), queue * 3
        )
    )
    tokens_by_doc = Counter()
    for running_total, (_, doc_id, size) in zip(
        accumulate(size for _, _, size in schedule), schedule
    ):
        tokens_by_doc[doc_id] += size * (running_total <= sum(sizes.values()))

    expected = [
        (n, size, sizes[s], targets[s], tokens_by_doc[n])
        for s, queue in queues.items()
        for n, size in queue
    ]
    assert_rows_equal(
        mix_report(docs_df).select("doc_id", "size", "source_size", "target", "taken"),
        expected,
    )


def test_every_stream_prefix_matches_target_proportions(documents):
    config = MixConfig({"web": 3, "code": 1}, budget=0.5)
    mixed_rows = (
        mix_sources(documents(make_skewed_rows()), config, position="size")
        .orderBy("size")
        .collect()
    )
    tokens_by_source = Counter()
    for row in mixed_rows:
        assert row.size == tokens_by_source.total()
        tokens_by_source[row.source] += len(split_words(row.text))
        assert abs(tokens_by_source["code"] - tokens_by_source.total() / 4) <= 28
    assert tokens_by_source.keys() == {"web", "code"}


def test_mixing_edge_case_rows_is_independent_of_partitioning(documents):
    docs_df = documents(make_edge_case_rows())
    report = mix_report(docs_df).collect()
    mixed_df = mix_sources(docs_df.repartition(3))
    assert len(report) == len(make_edge_case_rows()) and all(
        row.taken <= 3 * row.size for row in report
    )
    assert mixed_df.dtypes == docs_df.dtypes
    expected = [(row.doc_id, row.size) for row in report for _ in range(row.epochs)]
    assert_rows_equal(
        [(row.doc_id, len(split_words(row.text))) for row in mixed_df.collect()],
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]], ids=["empty", "wordless"])
def test_empty_or_blank_input_selects_no_tokens(documents, rows):
    assert_rows_equal(
        mix_report(documents(rows)).select("target", "taken"), [(0.0, 0)] * len(rows)
    )
