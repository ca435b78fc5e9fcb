import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from rollbook.llm.bm25 import FREQUENCY_SLOTS, Bm25Index, CorpusStatistics, TermCounts
from rollbook.llm.packing import (
    PackingConfig,
    _retrieval_order,
    number_sequences,
    pack_related,
    build_padded_sequences,
)
from rollbook.llm.queries import packed_sequences
from rollbook.llm.tables import read_table
from rollbook.llm.tokenizer import Tokenizer
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_edge_case_rows


def sequence_lengths(segments, window: int) -> list[int]:
    """Assert that sequence IDs and segment offsets are contiguous, and return the length of each sequence."""
    lengths = Counter()
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (
            segment.offset == lengths[segment.sequence_id]
            and 0 < segment.length <= window - segment.offset
        )
        lengths[segment.sequence_id] += segment.length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def make_topic_rows() -> list[tuple]:
    """Generate 20 documents for each of six synthetic topics, where the topic is ``doc_id % 6``."""
    rng = random.Random(0)
    return [
        (n, " ".join(f"the t{n % 6}w{rng.randrange(15)}" for _ in range(8)))
        for n in range(120)
    ]


def build_bm25_index(texts: list[str]) -> Bm25Index:
    terms = TermCounts.of(pa.array(texts))
    frequencies = np.bincount(terms.slots(), minlength=FREQUENCY_SLOTS)
    return Bm25Index(
        terms,
        CorpusStatistics.of(
            frequencies, len(texts), terms.counts.sum(), stop_share=0.5
        ),
    )


def make_overlapping_texts(count: int) -> list[str]:
    """Generate texts with up to 30 random words each, plus one word common to all of them."""
    rng = random.Random(0)
    return [
        " ".join(["the", *(f"w{rng.randrange(60)}" for _ in range(n % 31))])
        for n in range(count)
    ]


def test_index_scores_match_bm25_formula():
    texts = ["Red fox, red hen", "a red barn", "", "fox fox fox in a barn", "a hen"]
    bags = [Counter(text.lower().replace(",", "").split()) for text in texts]
    doc_freq = Counter(term for bag in bags for term in bag)
    mean_length = sum(map(Counter.total, bags)) / 5

    def term_score(term: str, bag: Counter) -> float:
        idf = math.log(1 + (5 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)) * (
            term != "a"
        )
        return (
            idf
            * bag[term]
            * 2.2
            / (bag[term] + 1.2 * (0.25 + 0.75 * bag.total() / mean_length))
        )

    terms = TermCounts.of(pa.array(texts))
    corpus_stats = CorpusStatistics.of(
        np.bincount(terms.slots(), minlength=FREQUENCY_SLOTS), 5, 15, stop_share=0.1
    )
    for query, query_terms in enumerate(bags):
        expected = [sum(term_score(term, bag) for term in query_terms) for bag in bags]
        assert Bm25Index(terms, corpus_stats).scores(query) == pytest.approx(expected)


def test_dropped_documents_score_zero_and_other_scores_are_unchanged():
    texts = ["", *make_overlapping_texts(299)]
    full_index = build_bm25_index(texts)
    index = build_bm25_index(texts)
    for drop_mask in (np.arange(300) % step == 0 for step in (6, 2, 1)):
        index.drop(drop_mask)
        for query in range(300):
            assert (
                index.scores(query).tolist()
                == np.where(drop_mask, 0, full_index.scores(query)).tolist()
            )


def test_retrieval_prunes_packed_documents_from_index(monkeypatch):
    index = build_bm25_index(make_overlapping_texts(400))
    scored_counts = []

    def scores_spy(query: int) -> np.ndarray:
        scores = Bm25Index.scores(index, query)
        scored_counts.append(np.count_nonzero(scores))
        return scores

    monkeypatch.setattr(index, "scores", scores_spy)
    _retrieval_order(index, [8] * 400, np.arange(400), window=8)
    assert len(scored_counts) == 399
    assert all(
        count <= 1.5 * (399 - iteration)
        for iteration, count in enumerate(scored_counts)
    )


def test_retrieval_order_matches_brute_force_search():
    texts = make_overlapping_texts(200) + make_overlapping_texts(50) * 2 + [""] * 3
    full_index = build_bm25_index(texts)
    lengths = [len(text.split()) + 1 for text in texts]
    expected = [(0, 0.0)]
    remaining = list(range(1, len(texts)))
    used_tokens = lengths[0]
    while remaining:
        scores, window_texts, used_tokens = (
            full_index.scores(expected[-1][0]),
            {texts[expected[-1][0]]},
            used_tokens % 64,
        )
        while remaining and used_tokens < 64:
            best = max(
                remaining, key=lambda n: -1 if texts[n] in window_texts else scores[n]
            )
            expected.append(
                (best, 0.0 if texts[best] in window_texts else scores[best])
            )
            remaining.remove(best)
            window_texts.add(texts[best])
            used_tokens += lengths[best]
    content_ids = np.array([texts.index(text) for text in texts])
    assert (
        list(
            zip(
                *_retrieval_order(
                    build_bm25_index(texts), lengths, content_ids, window=64
                )
            )
        )
        == expected
    )


def test_packs_each_token_once_for_edge_case_and_duplicate_rows(
    documents, vocabulary, plain_ids
):
    rows = (
        make_edge_case_rows() + make_topic_rows() + [(999, "the same row " * 30)] * 90
    )
    config = PackingConfig(64, shard_bytes=8_000)
    segments = number_sequences(
        pack_related(documents(rows), Tokenizer(vocabulary, 1), config)
    ).collect()
    sequence_lengths(segments, 64)
    ids_by_doc = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert segment.start == len(
            ids_by_doc[segment.doc_id, segment.text_hash, segment.copy]
        )
        ids_by_doc[segment.doc_id, segment.text_hash, segment.copy] += np.frombuffer(
            segment.ids, "<u4"
        ).tolist()
    assert all(
        segment.doc_tokens
        == len(ids_by_doc[segment.doc_id, segment.text_hash, segment.copy])
        for segment in segments
    )
    assert_rows_equal(
        [(key[0], *ids) for key, ids in ids_by_doc.items()],
        [(row[0], *plain_ids(row[1]), 1) for row in rows],
    )


def test_related_documents_share_a_window_but_duplicates_do_not(documents, vocabulary):
    docs = documents(make_topic_rows() * 2)
    tokenizer = Tokenizer(vocabulary, 1)
    config = PackingConfig(160, stop_share=0.3)
    segments = pack_related(docs, tokenizer, config).drop("copy").collect()
    windows = defaultdict(list)
    for segment in segments:
        windows[segment.shard, segment.sequence].append(segment.doc_id)
    assert (
        np.mean([len({doc_id % 6 for doc_id in ids}) == 1 for ids in windows.values()])
        > 0.8
    )
    assert np.mean([len(set(ids)) == len(ids) for ids in windows.values()]) > 0.95
    assert_rows_equal(
        pack_related(docs.repartition(3), tokenizer, config).drop("copy"), segments
    )


def test_nearest_neighbours_share_a_shard_regardless_of_most_frequent_term(
    documents, vocabulary
):
    rng = random.Random(0)
    topic_texts = [
        " ".join(f"t{n % 8}w{rng.randrange(10, 50)}" for _ in range(12))
        for n in range(480)
    ]
    texts = [f"signed{n:03} " * 2 + words for n, words in enumerate(topic_texts)]
    terms = TermCounts.of(pa.array(texts))
    frequencies = np.bincount(terms.slots(), minlength=FREQUENCY_SLOTS)
    index = Bm25Index(
        terms, CorpusStatistics.of(frequencies, 480, terms.counts.sum(), stop_share=0.3)
    )
    nearest = [
        np.where(np.arange(480) == seed, 0, index.scores(seed)).argmax()
        for seed in range(480)
    ]

    config = PackingConfig(shard_bytes=36_200, stop_share=0.3)
    segments_df = pack_related(
        documents(list(enumerate(texts))), Tokenizer(vocabulary, 1), config
    )
    shard_by_doc = dict(segments_df.select("doc_id", "shard").collect())
    assert len(set(shard_by_doc.values())) == 8
    assert (
        np.mean(
            [
                shard_by_doc[seed] == shard_by_doc[neighbour]
                for seed, neighbour in enumerate(nearest)
            ]
        )
        > 0.7
    )


def test_retrieval_finds_neighbours_across_encoding_chunks_and_arrow_batches(
    documents, vocabulary
):
    docs = documents([(n, f"signed{n} p{n % 6000}") for n in range(12_000)])
    segments_df = pack_related(docs, Tokenizer(vocabulary, 1), PackingConfig(window=2))
    assert segments_df.filter("start = 0 and relevance > 0").count() == 6000


def test_duplicate_texts_are_balanced_across_shards(documents, vocabulary):
    docs = documents(
        [(doc_id, "identical sentences everywhere") for doc_id in range(2000)]
    )
    segments_df = pack_related(
        docs, Tokenizer(vocabulary, 1), PackingConfig(shard_bytes=109_000)
    ).filter("start = 0")
    shard_sizes = [size for _, size in segments_df.groupBy("shard").count().collect()]
    assert len(shard_sizes) == 10 and max(shard_sizes) < 260


@pytest.mark.parametrize("doc_id", [999, None])
def test_duplicate_rows_are_numbered_and_balanced_across_shards(
    documents, vocabulary, hot_keys_everywhere, doc_id
):
    rows = (
        [(doc_id, "identical sentences everywhere")] * 2000
        + [(doc_id, "another text")] * 2
        + [(1, "a third")] * 2
    )
    segments_df = pack_related(
        documents(rows), Tokenizer(vocabulary, 1), PackingConfig(shard_bytes=109_000)
    )
    first_segments = segments_df.filter("start = 0").collect()
    copy_numbers = defaultdict(list)
    for segment in first_segments:
        copy_numbers[segment.doc_id, segment.text_hash].append(segment.copy)
    assert sorted(map(sorted, copy_numbers.values())) == [
        [0, 1],
        [0, 1],
        list(range(2000)),
    ]
    assert max(Counter(segment.shard for segment in first_segments).values()) < 260


def test_sequences_contain_ordered_segments_followed_by_padding(frame):
    def to_bytes(*token_ids: int) -> bytes:
        return np.array(token_ids, "<u4").tobytes()

    segments_df = frame(
        "sequence_id long, offset long, doc_id long, length long, ids binary",
        [
            (0, 3, None, 1, to_bytes(70_000)),
            (0, 0, 8, 3, to_bytes(255, 0, 1)),
            (1, 0, None, 1, to_bytes(1)),
        ],
    )
    expected = [
        (0, 4, to_bytes(255, 0, 1, 70_000), [8, None], [3, 1]),
        (1, 1, to_bytes(1, 200, 200, 200), [None], [1]),
    ]
    assert (
        build_padded_sequences(segments_df, pad_id=200, window=4)
        .orderBy("sequence_id")
        .collect()
        == expected
    )
    assert build_padded_sequences(segments_df.limit(0), pad_id=200).collect() == []
    with pytest.raises(SparkRuntimeException, match="more than 3 tokens"):
        build_padded_sequences(segments_df, pad_id=200, window=3).collect()


def test_sample_packs_with_minimal_padding(spark, sample, plain_ids):
    docs = read_table(spark, sample, "documents").collect()
    ids_by_doc = {
        row.doc_id: np.array([*plain_ids(row.text), 1], "<u4") for row in docs
    }
    segments = packed_sequences(spark, sample).collect()
    lengths = sequence_lengths(segments, 2048)
    assert (
        sum(lengths) == sum(map(len, ids_by_doc.values())) > 0.995 * 2048 * len(lengths)
    )
    assert all(
        segment.ids_crc32
        == zlib.crc32(ids_by_doc[segment.doc_id][segment.start :][: segment.length])
        for segment in segments
    )


def test_empty_input(documents, vocabulary):
    assert (
        number_sequences(
            pack_related(documents([]), Tokenizer(vocabulary, 1))
        ).collect()
        == []
    )
