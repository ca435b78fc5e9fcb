"""An inverted index over one shard of documents, with BM25 scoring based on corpus-wide statistics."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rollbook.llm import ragged
from rollbook.llm.words import TERM_TRANSLATION_TABLE, Words

K1, B = 1.2, 0.75

# Number of hash buckets for counting document frequencies. Postings are matched on the full 64-bit hash.
FREQUENCY_SLOTS = 2**18

KEY_TERMS = 2**10
MIN_TOPIC_TERM_BYTES = 7

# Postings are stored in blocks of this size, as copying a block is far cheaper than indexing each of its postings.
BLOCK_POSTINGS = 8


@dataclass(frozen=True)
class TermCounts:
    """Each text's distinct term ``hashes`` and their ``counts``. The lowest bit of a hash flags a long term."""

    hashes: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TermCounts":
        terms = Words.of(texts, TERM_TRANSLATION_TABLE)
        hashes = terms.hashes().view(np.int64) << 1 | (
            terms.lengths >= MIN_TOPIC_TERM_BYTES
        )
        return cls(*ragged.distinct(hashes, terms.offsets))

    def slots(self) -> np.ndarray:
        return self.hashes >> 1 & FREQUENCY_SLOTS - 1

    @classmethod
    def of_chunks(cls, batches: Iterable[pa.RecordBatch]) -> "TermCounts":
        """Count the terms in all batches, holding intermediate arrays for only one batch at a time."""
        parts = [cls.of(batch["text"]) for batch in batches] or [
            cls.of(pa.array([], pa.string()))
        ]
        hashes, sizes, counts = zip(
            *((part.hashes, np.diff(part.offsets), part.counts) for part in parts)
        )
        return cls(
            np.concatenate(hashes),
            ragged.lengths_to_offsets(np.concatenate(sizes)),
            np.concatenate(counts),
        )

    def key_terms(self) -> np.ndarray:
        """Hash each text's most frequent long term into one of ``KEY_TERMS`` buckets. Texts with no terms get 0."""
        sort_keys = (
            self.counts * (self.hashes & 1) << 32 | self.hashes >> 1 & 0xFFFFFFFF
        )
        buckets = np.zeros(len(self.offsets) - 1, np.int64)
        has_terms = np.diff(self.offsets) > 0
        buckets[has_terms] = (
            np.maximum.reduceat(sort_keys, self.offsets[:-1][has_terms]) % KEY_TERMS
        )
        return buckets


@dataclass(frozen=True)
class CorpusStatistics:
    idf: np.ndarray
    """Inverse document frequency per hash bucket. It is 0 for stop words, which are not indexed."""
    mean_length: float

    @classmethod
    def of(
        cls, doc_freqs: np.ndarray, num_docs: int, terms: int, stop_share: float
    ) -> "CorpusStatistics":
        """Compute the IDF and the mean document length.

        A term is a stop word if its document frequency, excluding the two documents needed for a match, exceeds
        ``stop_share`` of the corpus.
        """
        idf = np.log1p(np.maximum(num_docs - doc_freqs + 0.5, 0) / (doc_freqs + 0.5))
        idf[doc_freqs - 2 > stop_share * num_docs] = 0
        return cls(idf.astype(np.float32), max(terms, 1) / max(num_docs, 1))


class Bm25Index:
    def __init__(self, terms: TermCounts, corpus: CorpusStatistics):
        self.size = len(terms.offsets) - 1
        idf = corpus.idf[terms.slots()]
        doc_lengths = ragged.segment_sums(terms.counts, terms.offsets)
        term_indices = np.flatnonzero(idf)
        term_indices = term_indices[np.argsort(terms.hashes[term_indices])]
        hashes = terms.hashes[term_indices]
        counts = terms.counts[term_indices]

        doc_indices = ragged.offsets_to_segment_ids(terms.offsets).astype(
            np.min_scalar_type(self.size)
        )[term_indices]
        saturation = K1 * (1 - B + B * doc_lengths / corpus.mean_length)
        weights = (
            idf[term_indices] * counts * (K1 + 1) / (counts + saturation[doc_indices])
        )
        posting_offsets = np.concatenate(
            [[0], np.flatnonzero(hashes[1:] != hashes[:-1]) + 1, [len(hashes)]]
        )

        # Map each indexed term of each document to its posting list id.
        list_ids = np.zeros(len(idf), np.min_scalar_type(len(posting_offsets)))
        list_ids[term_indices] = ragged.offsets_to_segment_ids(posting_offsets)
        self._lists = list_ids[idf > 0]
        self._offsets = ragged.lengths_to_offsets(
            ragged.segment_sums(idf > 0, terms.offsets)
        )
        del idf, term_indices, hashes, counts, list_ids
        self._store(doc_indices, weights, np.diff(posting_offsets))

    def scores(self, query_index: int) -> np.ndarray:
        """Return every document's BM25 score, using the terms of the document at ``query_index`` as the query."""
        list_ids = self._lists[slice(*self._offsets[query_index : query_index + 2])]
        start_blocks = self._bounds.take(list_ids)
        blocks = ragged.concat_ranges(
            start_blocks, self._bounds[1:].take(list_ids) - start_blocks
        )
        doc_indices = self._documents.take(blocks, axis=0)
        weights = self._weights.take(blocks, axis=0)
        return np.bincount(doc_indices.ravel(), weights.ravel(), self.size).astype(
            float, copy=False
        )

    def drop(self, drop_mask: np.ndarray) -> None:
        """Remove the masked documents' postings. They can still be used as queries, and other scores are unchanged."""
        doc_indices = self._documents.ravel()
        weights = self._weights.ravel()
        retained = np.flatnonzero(~drop_mask[doc_indices] & (weights > 0))
        self._store(
            doc_indices[retained],
            weights[retained],
            np.diff(np.searchsorted(retained, BLOCK_POSTINGS * self._bounds)),
        )

    def _store(
        self, doc_indices: np.ndarray, weights: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Pack posting lists of the given ``sizes`` into blocks, padding each list's last block with zero weights."""
        self._bounds = ragged.lengths_to_offsets(-(-sizes // BLOCK_POSTINGS))
        shape = (self._bounds[-1], BLOCK_POSTINGS)
        positions = ragged.concat_ranges(BLOCK_POSTINGS * self._bounds[:-1], sizes)
        self._documents, self._weights = np.zeros(shape, doc_indices.dtype), np.zeros(
            shape, weights.dtype
        )
        self._documents.ravel()[positions], self._weights.ravel()[positions] = (
            doc_indices,
            weights,
        )
