import random
from collections import Counter

import numpy as np
import pytest

from rollbook.llm.decision_list import Condition, DecisionList, learn_decision_list
from rollbook.llm.quality_rules import (
    judge_quality,
    keep_good_documents,
    learn_quality_rules,
)
from rollbook.llm.queries import quality_verdicts
from rollbook.llm.tables import read_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_edge_case_rows, generate_text, split_words

STATISTICS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_statistics(doc_id, text) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_reference_implementation(documents):
    rng = random.Random(1)
    fragments = ["a ", "a ", "A ", "b\n", "\n", " \n", "<|> ", "\r"]
    noisy_rows = [
        (100 + n, "".join(rng.choices(fragments, k=rng.randint(0, 60))))
        for n in range(150)
    ]
    boundary_rows = [
        (300 + n, f"v w x y z {generate_text(n, 40 - n)} v w x y z") for n in range(2)
    ]
    rows = make_edge_case_rows() + noisy_rows + boundary_rows
    verdicts_df = judge_quality(documents(rows), DecisionList())
    assert_rows_equal(
        verdicts_df.select(*STATISTICS),
        [reference_statistics(*row[:2]) for row in rows],
    )
    assert_rows_equal(
        verdicts_df.filter("doc_id BETWEEN 300 AND 301").select("doc_id", "kept"),
        [(300, True), (301, False)],
    )


def test_sequential_covering_recovers_two_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "wxyz"}
    true_labels = (features["x"] > 0.7) & (features["y"] <= 0.4) | (features["z"] > 0.9)
    noisy_labels = true_labels ^ (rng.random(6000) < 0.02)
    model = learn_decision_list(
        {name: values[:4000] for name, values in features.items()}, noisy_labels[:4000]
    )

    predicted = np.any(
        [
            np.all([cond.holds(features) for cond in rule], axis=0)
            for rule in model.rules
        ],
        axis=0,
    )
    assert (predicted == true_labels)[4000:].mean() > 0.99
    assert sorted(sorted({cond.feature for cond in rule}) for rule in model.rules) == [
        ["x", "y"],
        ["z"],
    ]
    assert DecisionList.from_json(model.to_json()) == model


@pytest.mark.parametrize("share", [0, 0.3, 1])
def test_uninformative_labels_produce_no_rules(share):
    rng = np.random.default_rng(1)
    assert (
        learn_decision_list(
            {"x": rng.random(300).round(1)}, rng.random(300) < share
        ).rules
        == ()
    )


def test_rules_generalise_to_held_out_documents(spark, sample):
    docs = read_table(spark, sample, "documents")
    labels_df = read_table(spark, sample, "labels")
    rules = learn_quality_rules(docs, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = (
        judge_quality(docs, rules)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
    )
    kept_counts = dict(
        held_out_df.groupBy("quality").agg({"kept": "count_if"}).collect()
    )
    total_counts = dict(held_out_df.groupBy("quality").count().collect())
    assert (
        kept_counts[1] >= 0.98 * total_counts[1]
        and kept_counts[0] <= 0.1 * total_counts[0]
    )


def test_learned_rules_reject_no_high_quality_sample_documents(spark, sample):
    verdicts_df = quality_verdicts(spark, sample).join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    assert (
        verdicts_df.filter("quality = 1 AND NOT base_failed AND NOT kept").collect()
        == []
    )


def test_reports_first_matching_rule_and_leaves_retained_rows_unchanged(documents):
    many_symbols = Condition("symbols_per_word", True, 0.5)
    many_capitals = Condition("capital_share", True, 0.3)
    rules = DecisionList(((many_symbols, many_capitals), (many_symbols,)))
    noisy_text = generate_text(2, 30).replace(" ", "## ")
    docs = documents(
        [
            (1, generate_text(1, 30)),
            (1, generate_text(1, 30)),
            (2, noisy_text),
            (3, noisy_text.upper()),
            (4, None),
        ]
    )
    combined_rule = "symbols_per_word > 0.5 AND capital_share > 0.3"
    assert_rows_equal(
        judge_quality(docs, rules).select("doc_id", "rule", "kept"),
        [
            (1, None, True),
            (1, None, True),
            (2, "symbols_per_word > 0.5", False),
            (3, combined_rule, False),
            (4, None, False),
        ],
    )
    assert (
        keep_good_documents(docs, rules).collect()
        == docs.filter("doc_id = 1").collect()
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_edge_case_labels_produce_no_rules(documents, frame, rows):
    labels_df = frame(
        "doc_id long, quality int",
        [(None, 0), (7, None), (20, 0), (20, 1), (999, 0), (1, 0)],
    )
    assert learn_quality_rules(documents(rows), labels_df) == DecisionList()
    assert judge_quality(documents(rows), DecisionList()).count() == len(rows)
