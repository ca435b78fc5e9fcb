import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from rollbook.llm.lattice import END, Lattice, Vocabulary
from rollbook.llm.lattice_scoring import score_documents
from rollbook.llm.queries import document_likelihoods
from rollbook.llm.tables import read_table
from tests.llm.corpus import split_lowercase_words, make_edge_case_rows, generate_text

SCORES = {
    " ": -2,
    "a": -2,
    "b": -3,
    "ab": -2.5,
    " ab": -3,
    "aba": -4,
    "bab": -1,
    "é": -3,
    "AB": -1,
    "a b": -9,
}
VOCABULARY = Vocabulary({piece.encode(): score for piece, score in SCORES.items()})
WORDS = ["a", "abab", "bababa", "xé語", "ababxabab"]


def segmentations(encoded: bytes) -> list[list[int]]:
    if not encoded:
        return [[]]
    prefixes = [
        (index, piece)
        for index, piece in enumerate(VOCABULARY.pieces)
        if piece and encoded.startswith(piece)
    ]
    return [
        [index, *rest]
        for index, piece in prefixes
        for rest in segmentations(encoded[len(piece) :])
    ]


def test_forward_backward_matches_brute_force_enumeration():
    log_probs = VOCABULARY.log_probs
    word_counts = np.arange(1, len(WORDS) + 1)
    log_likelihoods = []
    expected_counts = np.zeros(len(log_probs))
    for word, count in zip(WORDS, word_counts):
        paths = segmentations(f" {word}".encode())
        path_probs = np.exp([log_probs[path].sum() for path in paths])
        log_likelihoods.append(math.log(path_probs.sum()))
        for path, prob in zip(paths, path_probs):
            np.add.at(expected_counts, path, count * prob / path_probs.sum())
    lattice = Lattice(VOCABULARY, pa.array(WORDS))
    assert (
        np.exp(log_probs).sum() == pytest.approx(1) and b"AB" not in VOCABULARY.pieces
    )
    assert lattice.log_likelihoods(log_probs) == pytest.approx(log_likelihoods)
    assert lattice.expected_counts(log_probs, word_counts) == pytest.approx(
        expected_counts
    )


def test_very_long_word_does_not_underflow():
    short, long = Lattice(
        VOCABULARY, pa.array(["ab" * 1000, "ab" * 5000])
    ).log_likelihoods(VOCABULARY.log_probs)
    assert long == pytest.approx(5 * short, rel=0.01)


def test_document_score_sums_over_all_segmentations_of_full_text(documents):
    docs_df = documents([(1, "ABab\n\tbab  é"), (2, None)])
    scored_rows = (
        score_documents(docs_df, VOCABULARY, held_out=lit(True))
        .orderBy("doc_id")
        .collect()
    )
    for row, encoded in zip(scored_rows, [" abab bab é".encode(), b""]):
        likelihood = sum(
            math.exp(VOCABULARY.log_probs[[*path, END]].sum())
            for path in segmentations(encoded)
        )
        assert (row.score, row.vocabulary_score) == pytest.approx(
            (math.log10(likelihood),) * 2
        )
        assert (row.n_known, row.train_tokens) == (0, 0)


@pytest.mark.parametrize("broadcast_words", [0, 200])
def test_edge_case_scores_match_reference_with_and_without_broadcast(
    documents, broadcast_words
):
    rows = make_edge_case_rows() + [(100 + i, generate_text(i, 30)) for i in range(20)]
    docs = [
        (
            row[0],
            row[0] is not None and row[0] % 2 == 1,
            [*split_lowercase_words(row[1]), ""],
        )
        for row in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    words = sorted({token for _, _, tokens in docs for token in tokens} - {""})
    lattice = Lattice(VOCABULARY, pa.array(words))
    log_prior = VOCABULARY.log_probs
    piece_counts = len(log_prior) * np.exp(log_prior) + lattice.expected_counts(
        log_prior, np.array([counts[word] for word in words])
    )
    piece_counts[END] += counts[""]
    fitted_log_probs = np.log(piece_counts / piece_counts.sum())
    log_probs = {
        "": fitted_log_probs[END],
        **dict(zip(words, lattice.log_likelihoods(fitted_log_probs))),
    }
    train_tokens = counts.total()
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def score_doc(doc_id, held_out, tokens):
        baseline = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        score = sum(log_probs[token] for token in tokens) / math.log(10)
        return (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            train_tokens,
            baseline,
            score,
        )

    def sort_rows(scored_rows):
        return sorted(scored_rows, key=lambda row: (str(row[0]), row[5]))

    scored_df = score_documents(
        documents(rows),
        VOCABULARY,
        col("doc_id") % 2 == 1,
        broadcast_words=broadcast_words,
    )
    for row, expected in zip(
        sort_rows(scored_df.collect()),
        sort_rows(score_doc(*doc) for doc in docs),
        strict=True,
    ):
        assert row[:5] == expected[:5] and row[5:7] == pytest.approx(
            expected[5:], rel=1e-9
        )


def test_training_improves_held_out_scores_and_low_quality_text_scores_lower(
    spark, sample
):
    scored_rows = (
        document_likelihoods(spark, sample)
        .join(read_table(spark, sample, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1)
        for row in scored_rows
    )

    def mean_per_token(column: str, quality: int) -> float:
        return np.mean(
            [
                row[column] / row.n_tokens
                for row in scored_rows
                if row.held_out and row.quality == quality
            ]
        )

    assert (
        0
        > mean_per_token("score", 1)
        > max(mean_per_token("vocabulary_score", 1), mean_per_token("score", 0))
    )


def test_empty_input_returns_no_rows(documents):
    assert score_documents(documents([]), VOCABULARY, lit(False)).collect() == []
