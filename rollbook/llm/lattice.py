"""Compute word probabilities under a unigram model of subword pieces, summed over all segmentations (Kudo, 2018).

Each word is prefixed with a space. Its lattice has a node at every byte and an edge for every matching piece. All
single bytes are pieces, so every word has a path. Computation is vectorised over the lattices of a batch of words.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import sentencepiece

from rollbook.llm import ragged

END = 0
"""The id of the end-of-text piece."""

# The rank offset in the Zipf-Mandelbrot law, which keeps the first few ranks from taking most of the probability mass.
RANK_SHIFT = 10


class Vocabulary:
    """Subword pieces, their natural-log probabilities (``log_probs``) and a trie for matching them.

    Texts are lower-cased and split into words, so pieces containing A-Z or a non-leading space are dropped. The
    end-of-text piece and any missing single-byte pieces get the minimum score. The scores are then normalised.
    """

    def __init__(self, scores: Mapping[bytes, float]):
        min_score = min(scores.values(), default=0.0)
        valid_scores = {
            piece: score
            for piece, score in scores.items()
            if piece == piece.lower() and b" " not in piece[1:]
        }
        all_scores = {
            b"": min_score,
            **{bytes([byte]): min_score for byte in range(256)},
            **valid_scores,
        }
        self.pieces = list(all_scores)
        raw_scores = np.array(list(all_scores.values()))
        self.log_probs = raw_scores - np.logaddexp.reduce(raw_scores)

        nodes = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        for prefix in (
            piece[:length] for piece in self.pieces for length in range(len(piece))
        ):
            nodes.setdefault(prefix, len(nodes))
        transitions = sorted(
            (256 * nodes[prefix[:-1]] + prefix[-1], node)
            for prefix, node in nodes.items()
            if prefix
        )
        self._step_keys, self._step_nodes = np.array(
            [*transitions, (2**31 - 1, 0)], np.int32
        ).T.copy()

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load a SentencePiece model. A unigram model's scores are log probabilities and are used directly.

        A BPE model's scores are integers that only rank its pieces; Zipf's law converts them to probabilities.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(model.vocab_size())
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            scores = -np.log(
                np.argsort(np.argsort(-scores, kind="stable")) + RANK_SHIFT
            )
        pieces = (
            piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
            for piece in model.id_to_piece(ids)
        )
        return cls(dict(zip(pieces, scores)))

    def occurrences(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and ids of the pieces found in ``data``, for each piece length from 1 upwards."""
        data = np.append(data, np.uint8(ord(" ")))
        starts = np.arange(len(data) - 1)
        nodes = np.zeros(len(data) - 1, np.int32)
        depth = 0
        while len(starts):
            keys = 256 * nodes + data[starts + depth]
            transition_indices = self._step_keys.searchsorted(keys)
            matched = self._step_keys[transition_indices] == keys
            starts = starts[matched]
            nodes = self._step_nodes[transition_indices[matched]]
            depth = depth + 1
            is_piece = nodes < len(self.pieces)
            yield starts[is_piece], nodes[is_piece]


class Lattice:
    """The segmentation lattices of a batch of words.

    If no piece spans a node, all paths pass through it. The lattice is split into segments at these nodes, which keeps
    the forward pass short even for a very long word.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        prefixed_words = [
            b" " + word for word in words.cast(pa.large_binary()).to_pylist()
        ]
        data = np.frombuffer(b"".join(prefixed_words), np.uint8)
        edges = list(enumerate(vocabulary.occurrences(data), 1))

        max_ends = np.zeros(len(data), np.int64)
        for length, (starts, _) in edges:
            max_ends[starts] = starts + length
        bounds = np.append(
            0,
            np.flatnonzero(np.maximum.accumulate(max_ends) == np.arange(len(data)) + 1)
            + 1,
        )
        self._word_stretches = np.searchsorted(
            bounds,
            ragged.lengths_to_offsets(np.fromiter(map(len, prefixed_words), np.int64)),
        )

        # Each segment has its own start node, so a node id is the byte position plus the segment index.
        node_ids = np.arange(len(data)) + ragged.offsets_to_segment_ids(bounds)
        self._arriving = np.full((len(data) + len(bounds), len(edges)), -1, np.int32)
        for length, (starts, pieces) in edges:
            self._arriving[node_ids[starts] + length, length - 1] = pieces
        lengths = np.diff(bounds)
        self._last_nodes = node_ids[bounds[:-1]] + lengths
        self._longest_first = node_ids[bounds[:-1]][np.argsort(-lengths, kind="stable")]
        self._at_least = np.cumsum(np.bincount(lengths)[::-1])[::-1]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural logarithm of each word's marginal probability."""
        return ragged.segment_sums(
            self._forward(np.append(log_probs, -np.inf))[self._last_nodes],
            self._word_stretches,
        )

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, distributing each word's count over its paths by their probability."""
        weights = np.append(log_probs, -np.inf)
        forward = self._forward(weights)
        counts = np.zeros(len(weights))
        node_flow = np.zeros(len(self._arriving))
        node_flow[self._last_nodes] = np.repeat(
            word_counts, np.diff(self._word_stretches)
        )
        for offset in reversed(range(1, len(self._at_least))):
            nodes, sources, pieces = self._edges_into(offset)
            edge_flow = node_flow[nodes] * np.exp(
                forward[sources] + weights[pieces] - forward[nodes]
            )
            node_flow[sources] += edge_flow
            np.add.at(counts, pieces.ravel(), edge_flow.ravel())
        return counts[:-1]

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        """Run the forward algorithm in log space, summing over all paths from a segment's start to each node."""
        forward = np.zeros(len(self._arriving))
        for offset in range(1, len(self._at_least)):
            nodes, sources, pieces = self._edges_into(offset)
            path_scores = forward[sources] + weights[pieces]
            max_scores = path_scores.max(axis=0)
            forward[nodes] = max_scores + np.log(
                np.exp(path_scores - max_scores).sum(axis=0)
            )
        return forward

    def _edges_into(self, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nodes at ``offset`` in their segments, and the source nodes and piece ids of their incoming edges.

        Edges are arranged by length, with piece id -1 where there is no edge.
        """
        nodes = self._longest_first[: self._at_least[offset]] + offset
        pieces = self._arriving[nodes, :offset].T.astype(np.intp, order="C")
        return nodes, nodes - np.arange(1, len(pieces) + 1)[:, None], pieces
