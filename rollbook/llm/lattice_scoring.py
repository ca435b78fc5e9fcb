"""Score documents by their marginal probability under a unigram model of subword pieces.

Pieces never cross word boundaries, so a document's lattice is the concatenation of its words' lattices, and its log
probability is the sum over its words and the end-of-text token. The forward algorithm (:mod:`rollbook.llm.lattice`)
therefore runs once per distinct word in the corpus. A bounded number of the most frequent words are looked up in a
broadcast table and the rest are joined, so the word table can be any size and hot keys do not skew the join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from rollbook.llm import ragged
from rollbook.llm.lattice import END, Lattice, Vocabulary
from rollbook.llm.tables import document_id, normalised_text
from rollbook.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    list_array,
    map_batches,
    map_texts,
    text_chunks,
)
from rollbook.llm.words import Words
from rollbook.operators.skew import salted_join, task_count
from rollbook.scratch import stage

LATTICE_CHUNK_BYTES = 128 * 1024
WORD_CHUNK_BYTES = 4 * CHUNK_BYTES
MAX_BROADCAST_WORD_BYTES = 32

# Per-token metrics that are summed for each document.
METRICS = ("n_known", "base_score", "score", "vocabulary_score")


@dataclass(frozen=True)
class _Model:
    vocabulary: Vocabulary
    log_probs: np.ndarray
    documents: int
    tokens: int
    distinct_tokens: int

    def measures(
        self,
        counts: np.ndarray,
        fitted_log_probs: np.ndarray,
        prior_log_probs: np.ndarray,
    ) -> dict[str, np.ndarray]:
        """Compute per-token :data:`METRICS` from training counts and natural-log probabilities."""
        base_scores = np.log10(
            (counts + 0.5) / (self.tokens + 0.5 * (self.distinct_tokens + 1))
        )
        return dict(
            zip(
                METRICS,
                (
                    np.sign(counts) * 1.0,
                    base_scores,
                    fitted_log_probs / math.log(10),
                    prior_log_probs / math.log(10),
                ),
            )
        )


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    em_iterations: int = 1,
    broadcast_words: int = 250_000,
) -> DataFrame:
    """Score every row of ``docs``, including duplicates, after training on the rows where ``held_out`` is not true.

    A text's tokens are its words, with A-Z lower-cased, plus an end-of-text token; a null or empty text has only that
    token. In addition to ``doc_id`` (nulls are preserved), ``held_out`` and ``n_tokens``, the output columns are:

    - ``vocabulary_score``: the text's log10 probability under the vocabulary's scores, summed over all segmentations.
    - ``score``: the same after fitting those scores to all training words with ``em_iterations`` steps of expectation
      maximisation. The pieces are fixed and their scores remain the prior, so without training rows the two are equal.
    - ``base_score``: a whole-token unigram baseline with add-0.5 smoothing.
    - ``n_known``: the number of the text's tokens that were seen in training.
    - ``train_tokens``: the total number of training tokens.
    """
    texts = docs.select(
        document_id(),
        coalesce(held_out, lit(False)).alias("held_out"),
        normalised_text(),
    )
    partial_counts = map_texts(
        texts, _count_words, "word string, uses long, trained long", WORD_CHUNK_BYTES
    )
    words = stage(
        partial_counts.groupBy("word").agg(
            F.sum("uses").alias("uses"), F.sum("trained").alias("trained")
        )
    )
    model = _fit_model(
        words, texts.filter("NOT held_out").count(), vocabulary, em_iterations
    )

    metrics_schema = ", ".join(f"{name} double" for name in METRICS)
    score_words = partial(_score_words, model=model)
    word_scores = stage(
        map_batches(
            _repartition_words(words),
            score_words,
            f"word string, uses long, {metrics_schema}",
        )
    )
    is_common = _is_frequent_word(words, broadcast_words)
    common = docs.sparkSession.sparkContext.broadcast(
        word_scores.filter(is_common).drop("uses").toArrow().combine_chunks()
    )
    partial_sums = map_texts(
        texts,
        partial(_sum_common_words, common=common),
        f"doc_id long, held_out boolean, n_tokens long, rare array<string>, {metrics_schema}",
        WORD_CHUNK_BYTES,
    )
    partial_sums = stage(
        partial_sums.withColumn("serial", monotonically_increasing_id())
    )

    rare_scores = salted_join(
        partial_sums.selectExpr("serial", "explode(rare) AS word"),
        word_scores.filter(~is_common),
        ["word"],
    )
    rare_sums = rare_scores.groupBy("serial").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in METRICS)
    )
    end_metrics = model.measures(
        np.int64(model.documents), model.log_probs[END], vocabulary.log_probs[END]
    )
    return (
        partial_sums.join(rare_sums, "serial", "left")
        .withColumns(
            {
                name: col(name) + zeroifnull(f"rare_{name}") + float(end_metrics[name])
                for name in METRICS
            }
        )
        .withColumns(
            {
                "n_known": col("n_known").cast("long"),
                "train_tokens": lit(model.tokens).cast("long"),
            }
        )
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "vocabulary_score",
        )
    )


def _fit_model(
    words: DataFrame, n_docs: int, vocabulary: Vocabulary, em_iterations: int
) -> _Model:
    """Fit piece probabilities by EM, using the vocabulary's scores as a prior averaging one pseudo-count per piece."""
    train_words = words.filter("trained > 0")
    log_probs = vocabulary.log_probs
    for _ in range(em_iterations):
        e_step = partial(
            _compute_expected_piece_counts, vocabulary=vocabulary, log_probs=log_probs
        )
        expected_counts = (
            map_batches(
                _repartition_words(train_words), e_step, "piece long, uses double"
            )
            .groupBy("piece")
            .sum("uses")
            .toArrow()
        )
        counts = len(log_probs) * np.exp(vocabulary.log_probs)
        counts[expected_counts[0].to_numpy()] += expected_counts[1].to_numpy()
        counts[END] += n_docs
        log_probs = np.log(counts / counts.sum())
    n_words, n_distinct = train_words.agg(
        zeroifnull(F.sum("trained")), F.count("*")
    ).first()
    return _Model(
        vocabulary, log_probs, n_docs, n_words + n_docs, n_distinct + (n_docs > 0)
    )


def _repartition_words(words: DataFrame) -> DataFrame:
    """Repartition by word, because Spark sizes tasks by bytes, which greatly underestimates the cost of a lattice."""
    return words.repartition(task_count(words.sparkSession), "word")


def _is_frequent_word(words: DataFrame, limit: int) -> Column:
    """Build a predicate matching at most ``limit`` words: the short ones in the highest frequency bins."""
    is_short = octet_length("word") <= MAX_BROADCAST_WORD_BYTES
    frequency_bin = floor(4 * log2("uses"))
    for bin_id, count in sorted(
        words.filter(is_short).groupBy(frequency_bin).count().collect(), reverse=True
    ):
        limit -= count
        if limit < 0:
            return is_short & (frequency_bin > bin_id)
    return is_short


def _dictionary_encode_words(
    chunk: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the chunk's distinct words, each occurrence's dictionary index, and each text's word offsets."""
    words = Words.of(chunk["text"])
    encoded = words.strings().dictionary_encode()
    return (
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy().astype(np.intp),
        words.offsets,
    )


def _count_words(chunk: pa.RecordBatch) -> Columns:
    dictionary, word_ids, offsets = _dictionary_encode_words(chunk)
    held_out = np.repeat(
        chunk["held_out"].to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    counts, held_out_counts = (
        np.bincount(ids, minlength=len(dictionary))
        for ids in (word_ids, word_ids[held_out])
    )
    return {"word": dictionary, "uses": counts, "trained": counts - held_out_counts}


def _compute_expected_piece_counts(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, log_probs: np.ndarray
) -> Iterator[Columns]:
    counts = np.zeros(len(log_probs))
    for chunk in text_chunks(batches, LATTICE_CHUNK_BYTES, column="word"):
        counts += Lattice(vocabulary, chunk["word"]).expected_counts(
            log_probs, chunk["trained"].to_numpy()
        )
    yield {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}


def _score_words(batches: Iterator[pa.RecordBatch], model: _Model) -> Iterator[Columns]:
    for chunk in text_chunks(batches, LATTICE_CHUNK_BYTES, column="word"):
        lattice = Lattice(model.vocabulary, chunk["word"])
        fitted_log_probs, prior_log_probs = map(
            lattice.log_likelihoods, (model.log_probs, model.vocabulary.log_probs)
        )
        metrics = model.measures(
            chunk["trained"].to_numpy(), fitted_log_probs, prior_log_probs
        )
        yield {"word": chunk["word"], "uses": chunk["uses"], **metrics}


def _sum_common_words(chunk: pa.RecordBatch, common: Broadcast) -> Columns:
    """Sum each text's metrics over the words in the broadcast table, and list its remaining words in ``rare``."""
    dictionary, word_ids, offsets = _dictionary_encode_words(chunk)
    lookup_indices = (
        pc.index_in(dictionary, common.value["word"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.intp)[word_ids]
    )
    rare_positions = np.flatnonzero(lookup_indices < 0)
    return {
        "doc_id": chunk["doc_id"],
        "held_out": chunk["held_out"],
        "n_tokens": np.diff(offsets) + 1,
        "rare": list_array(
            dictionary.take(word_ids[rare_positions]),
            np.searchsorted(rare_positions, offsets),
        ),
        **{
            name: ragged.segment_sums(
                np.append(common.value[name].to_numpy(), 0.0)[lookup_indices], offsets
            )
            for name in METRICS
        },
    }
