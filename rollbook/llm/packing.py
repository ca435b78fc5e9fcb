"""Pack related documents into the same training sequence using lexical retrieval (Staniszewski et al., 2023).

The corpus is partitioned by topic into equal-sized shards, each with its own BM25 index. A sequence starts with a seed
document and is filled with the seed's unused neighbours, in descending score order, until the window is full. The
document that overflows is split, and its remainder seeds the next sequence, so only the last sequence of a shard needs
padding.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    raise_error,
    row_number,
    rpad,
    sequence,
    sort_array,
    sqrt,
    struct,
    substring,
    when,
    xxhash64,
)

from rollbook.llm import ragged
from rollbook.llm.bm25 import FREQUENCY_SLOTS, Bm25Index, CorpusStatistics, TermCounts
from rollbook.llm.tables import document_id, join_lookup, normalised_text
from rollbook.llm.tasks import (
    Columns,
    map_batches,
    map_texts,
    stream_groups,
    text_chunks,
)
from rollbook.llm.tokenizer import ENCODING_CHUNK_BYTES, Tokenizer, serialise_ids
from rollbook.llm.topics import TOPICS, TopicTree
from rollbook.operators.ordered import with_chunked_window_columns, sum_before
from rollbook.operators.skew import hot_keys, task_count
from rollbook.scratch import stage

# Fixed overhead added to each document's text size, which bounds the number of documents in a shard.
DOCUMENT_BYTES = 512

# Memory budget per task, and working memory needed per shard byte (text, index and token ids).
TASK_BYTES, WORKING_BYTES = 384 * 1024 * 1024, 12

# The topic tree is trained on prefixes of this many distinct texts. Topic assignment then uses the full text.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 2048, 4096

# Prune packed documents from a shard's index once they reach this fraction of the indexed documents.
_STALE_SHARE = 0.2

_USED, _COPY_IN_WINDOW = -2.0, -1.0


@dataclass(frozen=True)
class PackingConfig:
    window: int = 2048
    shard_bytes: int = TASK_BYTES // WORKING_BYTES
    """Target shard size. Neighbours are retrieved within a shard, so set this as high as task memory allows."""
    stop_share: float = 0.05
    """Terms in more than roughly this fraction of documents are treated as stop words and not indexed."""

    def __post_init__(self) -> None:
        if self.window < 1 or self.shard_bytes < 1:
            raise ValueError("window and shard_bytes must be positive")


def pack_related(
    docs: DataFrame, tokenizer: Tokenizer, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack ``docs`` into sequences and return one row per document piece. Every token is in exactly one piece.

    A piece covers ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``, serialised in ``ids``
    as little-endian 32-bit integers. Its position is given by ``shard``, ``sequence`` within the shard, and ``offset``
    within the sequence. ``relevance`` is the document's BM25 score against the seed that retrieved it.

    A null or empty text yields only the end token, and null ids are preserved. Rows with duplicate ids are all packed
    and are distinguished by ``text_hash`` and ``copy``. Duplicate texts share a sequence only when their shard has no
    other documents left. Ties are broken by the smaller id.
    """
    texts = docs.select(document_id(), normalised_text()).withColumn(
        "text_hash", xxhash64("text")
    )
    tree = _learn_topics(texts, packing.stop_share)
    corpus, topic_bytes = _compute_corpus_statistics(texts, tree, packing.stop_share)
    routed = map_texts(
        _salt_hot_ids(texts).withColumn(
            "lot", xxhash64("doc_id", "text_hash", "copy") / 2.0**64 + 0.5
        ),
        partial(
            _route_to_shards,
            tree=tree,
            topic_bytes=topic_bytes,
            shard_bytes=packing.shard_bytes,
        ),
        "shard int, doc_id long, text_hash long, copy long, text string",
    )
    duplicate_window = Window.partitionBy("shard", "doc_id", "text_hash").orderBy(
        "copy"
    )
    copy_index = coalesce("copy", row_number().over(duplicate_window) - 1)
    return stream_groups(
        routed.repartitionById(task_count(docs.sparkSession), "shard").withColumn(
            "copy", copy_index
        ),
        ["shard"],
        partial(_pack_shard, tokenizer=tokenizer, corpus=corpus, packing=packing),
        "doc_id long, text_hash long, copy long, start long, length long, doc_tokens long, "
        "shard int, sequence long, offset long, relevance double, ids binary",
    )


def number_sequences(pieces: DataFrame) -> DataFrame:
    """Replace ``shard`` and ``sequence`` with a global, contiguous, zero-based ``sequence_id``."""
    pieces = stage(pieces)
    shard_counts = pieces.groupBy("shard").agg(
        (F.max("sequence") + 1).alias("sequences")
    )
    shard_offsets = stage(
        with_chunked_window_columns(
            shard_counts, [], ["shard"], sequence_id=sum_before("sequences")
        ).drop("sequences")
    )
    joined = join_lookup(pieces, shard_offsets, ["shard"])
    return joined.withColumn("sequence_id", col("sequence_id") + col("sequence")).drop(
        "shard", "sequence"
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, window: int = PackingConfig.window
) -> DataFrame:
    """Assemble the output of :func:`number_sequences` into one padded training row per ``sequence_id``.

    ``ids`` holds ``window`` little-endian 32-bit integers: ``n_tokens`` token ids, right-padded with ``pad_id``.
    ``doc_ids`` and ``lengths`` list the pieces in order, so attention can be masked at document boundaries. Empty input
    returns no rows.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(concatenated_ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    overflow_error = raise_error(
        f"the pieces were packed for a window of more than {window} tokens"
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        when(col("n_tokens") <= window, padded_ids)
        .otherwise(overflow_error)
        .alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def _salt_hot_ids(texts: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` salt to rows with hot ids so they can spread across tasks. Other rows get null.

    Duplicate rows are counted and then regenerated in about sqrt(n) runs of sqrt(n) rows, so no task holds them all.
    """
    hot_ids = hot_keys(texts, "doc_id")
    unsalted = texts.withColumn("copy", lit(None).cast("long"))
    if not hot_ids:
        return unsalted
    n_copies = col("count")
    run_start = col("first")
    run_length = ceil(sqrt(n_copies))
    salted = (
        texts.filter(hot_ids.include("doc_id"))
        .groupBy(*texts.columns)
        .count()
        .withColumn("first", explode(sequence(lit(0), n_copies - 1, run_length)))
        .repartition(task_count(texts.sparkSession), "text_hash", "first")
        .select(
            *texts.columns,
            explode(
                sequence(run_start, least(run_start + run_length, n_copies) - 1)
            ).alias("copy"),
        )
    )
    return unsalted.filter(~hot_ids.include("doc_id")).unionByName(salted)


def _learn_topics(texts: DataFrame, stop_share: float) -> TopicTree:
    """Fit the topic tree on the texts with the smallest hashes, a sample unaffected by duplicates or partitioning."""
    smallest_hashes = (
        texts.select("text_hash").distinct().orderBy("text_hash").limit(SAMPLE_TEXTS)
    )
    sampled_texts = texts.filter(
        col("text_hash") <= lit(smallest_hashes.agg(F.max("text_hash")).first()[0])
    )
    sample = (
        sampled_texts.select(
            "text_hash", substring("text", 1, SAMPLE_CHARACTERS).alias("text")
        )
        .distinct()
        .toArrow()
    )
    return TopicTree.of(
        TermCounts.of_chunks(text_chunks(sample.sort_by("text_hash").to_batches())),
        stop_share,
    )


def _compute_corpus_statistics(
    texts: DataFrame, tree: TopicTree, stop_share: float
) -> tuple[CorpusStatistics, np.ndarray]:
    """Compute corpus-wide BM25 statistics and bytes per topic, aggregated in a single fixed-size vector."""
    bounds = np.cumsum([FREQUENCY_SLOTS, TOPICS, 2])

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        frequencies, topic_bytes, totals = np.split(
            sums := np.zeros(bounds[-1], np.int64), bounds[:-1]
        )
        for chunk in text_chunks(batches):
            terms = TermCounts.of(chunk["text"])
            np.add.at(frequencies, terms.slots(), 1)
            np.add.at(
                topic_bytes,
                tree.topics(terms),
                pc.binary_length(chunk["text"]).to_numpy() + DOCUMENT_BYTES,
            )
            totals += len(chunk), terms.counts.sum()
        yield {"place": np.flatnonzero(sums), "amount": sums[sums > 0]}

    sparse_sums = (
        map_batches(
            texts.select("text"), aggregate_partition, "place long, amount long"
        )
        .groupBy("place")
        .sum("amount")
        .toArrow()
    )
    sums = np.zeros(bounds[-1], np.int64)
    sums[sparse_sums[0].to_numpy()] = sparse_sums[1].to_numpy()
    frequencies, topic_bytes, (n_docs, n_terms) = np.split(sums, bounds[:-1])
    return CorpusStatistics.of(frequencies, n_docs, n_terms, stop_share), topic_bytes


def _route_to_shards(
    chunk: pa.RecordBatch, tree: TopicTree, topic_bytes: np.ndarray, shard_bytes: int
) -> Columns:
    """Range-partition documents into shards by topic. The ``lot`` hash spreads a large topic across several shards."""
    topics = tree.topics(TermCounts.of(chunk["text"]))
    byte_offset = (
        ragged.lengths_to_offsets(topic_bytes)[topics]
        + chunk["lot"].to_numpy() * topic_bytes[topics]
    )
    passthrough = {
        name: chunk[name] for name in ("doc_id", "text_hash", "copy", "text")
    }
    return {"shard": (byte_offset // shard_bytes).astype(np.int32), **passthrough}


def _pack_shard(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    corpus: CorpusStatistics,
    packing: PackingConfig,
) -> Iterator[Columns]:
    """Pack one shard, in several parts if duplicate rows below the hot-key threshold have made it oversized."""
    first_sequence = 0
    for part in _rebatch_by_size(batches, 2 * packing.shard_bytes):
        index, ids = (
            Bm25Index(TermCounts.of_chunks(text_chunks(part.to_batches())), corpus),
            [],
        )
        for chunk in part.to_batches():
            encoded, offsets = tokenizer.encode(chunk["text"])
            ids += np.split(encoded, offsets[1:-1])
        lengths = np.fromiter(map(len, ids), np.int64)
        order, relevance = _retrieval_order(
            index, lengths.tolist(), part["text_hash"].to_numpy(), packing.window
        )

        doc_offsets = ragged.lengths_to_offsets(lengths[order])
        all_splits = np.union1d(
            doc_offsets, np.arange(0, doc_offsets[-1], packing.window)
        )
        passthrough = {
            name: part[name].combine_chunks()
            for name in ("doc_id", "text_hash", "copy", "shard")
        }
        batch_size = max(ENCODING_CHUNK_BYTES // packing.window, 1)
        for batch_start in range(0, len(all_splits) - 1, batch_size):
            splits = all_splits[batch_start : batch_start + batch_size + 1]
            ranks = np.searchsorted(doc_offsets, splits[:-1], "right") - 1
            doc_indices, starts, ends = (
                order[ranks],
                splits[:-1] - doc_offsets[ranks],
                splits[1:] - doc_offsets[ranks],
            )
            tokens = np.concatenate(
                [
                    ids[doc][start:end]
                    for doc, start, end in zip(doc_indices, starts, ends)
                ]
            )
            yield {
                **{
                    name: column.take(doc_indices)
                    for name, column in passthrough.items()
                },
                "start": starts,
                "length": ends - starts,
                "doc_tokens": lengths[doc_indices],
                "sequence": first_sequence + splits[:-1] // packing.window,
                "offset": splits[:-1] % packing.window,
                "relevance": relevance[ranks],
                "ids": serialise_ids(tokens, splits - splits[0]),
            }
        first_sequence += -(-doc_offsets[-1] // packing.window)


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Yield tables of about ``target_bytes``, chunked for encoding, regardless of Spark's batch boundaries."""
    buffer, buffered_bytes = [], 0
    for chunk in text_chunks(batches, min(target_bytes, ENCODING_CHUNK_BYTES)):
        buffer.append(chunk)
        buffered_bytes += pc.sum(
            pc.binary_length(chunk["text"])
        ).as_py() + DOCUMENT_BYTES * len(chunk)
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _retrieval_order(
    index: Bm25Index, lengths: list[int], text_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document indices in packing order, and the retrieval score of each."""
    order = [0]
    relevance = [0.0]
    used = np.arange(len(lengths)) == 0
    n_tokens = lengths[0]
    _, text_indices, copy_counts = np.unique(
        text_hashes, return_inverse=True, return_counts=True
    )
    has_duplicates = copy_counts[text_indices] > 1
    n_dropped = 0
    while len(order) < len(lengths):
        if len(order) - n_dropped >= _STALE_SHARE * (len(lengths) - n_dropped):
            index.drop(used)
            n_dropped = len(order)
        scores = index.scores(order[-1])
        n_tokens = n_tokens % window
        np.putmask(scores, used, _USED)
        while n_tokens < window and len(order) < len(lengths):
            if has_duplicates[order[-1]]:
                scores[(text_hashes == text_hashes[order[-1]]) & ~used] = (
                    _COPY_IN_WINDOW
                )
            neighbour = scores.argmax()
            order.append(neighbour)
            relevance.append(max(scores[neighbour], 0.0))
            used[neighbour], scores[neighbour] = True, _USED
            n_tokens += lengths[neighbour]
    return np.array(order), np.array(relevance)
