"""Quality filtering with interpretable rules learned from labelled documents.

Two fixed rules first reject very short or repetitive documents. The learned rules are then applied as one ``CASE``
expression over the same statistics, so evaluating a corpus is a single scan that runs entirely in the JVM.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull, struct, xxhash64

from rollbook.llm.decision_list import DecisionList, learn_decision_list
from rollbook.llm.tables import unpack_rows, normalised_text
from rollbook.llm.text_statistics import FEATURES, with_text_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rejection rules from ``labels`` (``doc_id`` and ``quality``, where 0 is bad and 1 is good).

    The rules are fitted on the statistics of at most ``max_examples`` labelled documents, sampled by id hash. Documents
    that fail the fixed rules are excluded, since learned rules that merely imitate those would also reject good texts.

    Labels with a null value or no matching document are ignored, and a document with conflicting labels counts as good.
    Unless both classes are present, the decision list is empty and rejects nothing.
    """
    sample_key = xxhash64("doc_id")
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("quality") == 0).alias("bad"))
    )
    sampled_labels = broadcast(doc_labels.orderBy(sample_key).limit(max_examples))
    doc_stats = _judged(
        docs.select("doc_id", normalised_text()).join(sampled_labels, "doc_id"),
        DecisionList(),
    )
    examples = doc_stats.filter("NOT base_failed").select(
        sample_key.alias("lot"),
        "bad",
        *(column.alias(name) for name, column in _features().items()),
    )
    rows = (
        examples.distinct()
        .orderBy(*examples.columns)
        .limit(max_examples)
        .drop("lot")
        .collect()
    )
    is_bad, *features = np.array(rows, dtype=float).reshape(-1, 1 + len(FEATURES)).T
    return learn_decision_list(dict(zip(FEATURES, features)), is_bad.astype(bool))


def judge_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, text statistics and the filter result for each row of ``docs``, including duplicates.

    ``base_failed`` is true if a fixed rule rejects the row, ``rule`` is the first learned rule that does, and ``kept``
    is true if neither applies. A null or empty text has no words and so fails. Null ids are preserved.
    """
    return _judged(docs.select("doc_id", normalised_text()), rules)


def keep_good_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`judge_quality`, unchanged."""
    return unpack_rows(
        _judged(docs.select(struct("*").alias("row"), normalised_text()), rules).filter(
            "kept"
        )
    )


def _judged(texts: DataFrame, rules: DecisionList) -> DataFrame:
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return (
        with_text_statistics(texts)
        .withColumns(
            {"base_failed": base_failed, "rule": rules.first_match(_features())}
        )
        .withColumn("kept", ~col("base_failed") & isnull("rule"))
    )


def _features() -> dict[str, Column]:
    return {name: expr(definition) for name, definition in FEATURES.items()}
