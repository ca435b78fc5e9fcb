"""Assign topic ids based on all of a text's IDF-weighted terms, so that related texts get nearby ids.

Latent semantic analysis of a sample gives each term a vector, and a text is embedded as the normalised sum of its term
vectors. A binary tree recursively splits the texts along their first principal component. Within a leaf, texts are
ordered by their key term.
"""

from dataclasses import dataclass

import numpy as np

from rollbook.llm import ragged
from rollbook.llm.bm25 import (
    FREQUENCY_SLOTS,
    K1,
    KEY_TERMS,
    CorpusStatistics,
    TermCounts,
)

DIMENSIONS, ITERATIONS, DEPTH = 8, 8, 6
TOPICS = 2**DEPTH * KEY_TERMS


@dataclass(frozen=True)
class TopicTree:
    directions: np.ndarray
    """IDF-weighted term vectors, indexed by slot."""
    normals: np.ndarray
    thresholds: np.ndarray
    """The splitting hyperplane of each node. The root is node 1, and node n has children 2n and 2n + 1."""

    @classmethod
    def of(cls, sample: TermCounts, stop_share: float) -> "TopicTree":
        tree = cls(
            _compute_singular_vectors(sample, stop_share),
            np.zeros((2**DEPTH, DIMENSIONS)),
            np.zeros(2**DEPTH),
        )
        embeddings = tree._points(sample)
        nodes = np.ones(len(embeddings), np.int64)
        for _ in range(DEPTH):
            for node in np.unique(nodes):
                centroid = embeddings[nodes == node].mean(0)
                centred = embeddings[nodes == node] - centroid
                tree.normals[node] = np.linalg.eigh(centred.T @ centred).eigenvectors[
                    :, -1
                ]
                tree.thresholds[node] = centroid @ tree.normals[node]
            nodes = tree._children(nodes, embeddings)
        return tree

    def topics(self, terms: TermCounts) -> np.ndarray:
        """Return a topic id in ``[0, TOPICS)`` for each text."""
        embeddings = self._points(terms)
        nodes = np.ones(len(embeddings), np.int64)
        for _ in range(DEPTH):
            nodes = self._children(nodes, embeddings)
        return (nodes - 2**DEPTH) * KEY_TERMS + terms.key_terms()

    def _points(self, terms: TermCounts) -> np.ndarray:
        term_vectors = (
            self.directions.take(terms.slots(), axis=0)
            * _saturate_counts(terms.counts)[:, None]
        )
        embeddings = np.column_stack(
            [
                ragged.segment_sums(component, terms.offsets)
                for component in term_vectors.T
            ]
        )
        return embeddings / np.maximum(
            np.linalg.norm(embeddings, axis=1, keepdims=True), 1e-9
        )

    def _children(self, nodes: np.ndarray, embeddings: np.ndarray) -> np.ndarray:
        return 2 * nodes + (
            (embeddings * self.normals[nodes]).sum(1) > self.thresholds[nodes]
        )


def _compute_singular_vectors(sample: TermCounts, stop_share: float) -> np.ndarray:
    """Compute the leading singular vectors of the weighted document-term matrix by subspace iteration."""
    num_docs = len(sample.offsets) - 1
    slots = sample.slots()
    doc_indices = ragged.offsets_to_segment_ids(sample.offsets)
    frequencies = np.bincount(slots, minlength=FREQUENCY_SLOTS)
    idf = CorpusStatistics.of(
        frequencies, num_docs, sample.counts.sum(), stop_share
    ).idf * (frequencies > 1)
    weights = idf[slots] * _saturate_counts(sample.counts)
    weights /= np.maximum(
        np.sqrt(ragged.segment_sums(weights**2, sample.offsets)), 1e-9
    )[doc_indices]

    basis = np.random.default_rng(0).standard_normal(
        (max(num_docs, DIMENSIONS), DIMENSIONS)
    )
    for _ in range(ITERATIONS):
        components = [
            np.bincount(slots, weights * column[doc_indices], FREQUENCY_SLOTS)
            for column in basis.T
        ]
        projections = [
            np.bincount(doc_indices, weights * component[slots], len(basis))
            for component in components
        ]
        basis = np.linalg.qr(np.column_stack(projections)).Q
    return np.column_stack(components).astype(np.float32) * idf[:, None]


def _saturate_counts(counts: np.ndarray) -> np.ndarray:
    return (counts / (counts + K1)).astype(np.float32)
