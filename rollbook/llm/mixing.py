"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its documents in shuffled order, repeated up to the maximum number of epochs. A document's
virtual finish time is the cumulative size of its queue, including itself, divided by the source's target. Merging all
queues by finish time gives a stream in which every prefix, not just the whole, has the target proportions. The stream
is truncated at the budget.

All running sums are computed over range partitions, so sources can be arbitrarily skewed, and there can be as many
sources as documents.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    to_json,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from rollbook.llm.tables import (
    text_digest,
    join_lookup,
    unpack_rows,
    normalised_text,
    word_count,
)
from rollbook.operators.ordered import (
    with_chunked_window_columns,
    row_number,
    sum_before,
)
from rollbook.operators.skew import hot_keys, salted_fanout_join
from rollbook.scratch import stage

Weights = Mapping[str, float] | Sequence[float]


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources. Sizes are measured in words."""

    weights: Weights = (5, 2, 1)
    """Weights by source (0 if unlisted), or a sequence assigned round-robin to sources by code point, nulls last."""
    budget: float = 1.0
    """The size of the mix, as a multiple of the total corpus size."""
    max_epochs: int = 3
    """Maximum number of times a document is used. A source's shortfall is redistributed to the others by weight."""
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a recipe needs weights and a budget that are not negative, and at least one epoch"
            )


def mix_report(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Report how much each row of ``docs`` contributes to the mix.

    The columns are ``doc_id``, ``size``, its source's ``source_size`` and ``target``, the words ``taken``, its
    ``source`` and the number of ``epochs`` in which it is used. Documents are never split, so a source can deviate
    from its share of the mix by about one document.

    Null counts as a separate source and as a valid id. Documents without words are never selected. Duplicate rows are
    queued separately. The result depends only on the rows and the config, not on how the rows are partitioned.
    """
    doc_sizes, targets, selected = _allocate_budget(docs, config, lit(0))
    epochs = zeroifnull("count")
    return (
        join_lookup(doc_sizes, targets, ["queue"])
        .join(selected.groupBy("serial").count(), "serial", "left")
        .withColumns({"taken": epochs * col("size"), "epochs": epochs})
        .select("doc_id", "size", "source_size", "target", "taken", "source", "epochs")
    )


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), position: str | None = None
) -> DataFrame:
    """Build the mix described by :func:`mix_report`, emitting each row of ``docs`` with all its columns once per use.

    If ``position`` is set, add a column of that name with the number of words preceding each row in the mixed stream.
    """
    row_digest = text_digest(to_json(struct("*")))
    doc_sizes, _, selected = _allocate_budget(docs, config, row_digest)
    distinct_rows = docs.select(
        struct("*").alias("row"), row_digest.alias("content")
    ).dropDuplicates(["content"])
    mixed = salted_fanout_join(
        selected.select("content", "position"),
        distinct_rows,
        ["content"],
        hot_keys(doc_sizes, "content"),
    )
    if position is None:
        return unpack_rows(mixed)
    return unpack_rows(mixed.select("row", col("position").alias(position)), position)


def with_source_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` column to a DataFrame that has one row per ``source`` with its ``source_size``.

    Each target is the source's weight times a global words-per-weight factor, capped at the source's capacity.
    """
    weighted_sources = stage(_with_weights(source_sizes, config.weights))
    target = least(
        _source_capacity(config),
        col("weight") * _solve_words_per_weight(weighted_sources, config),
    )
    return weighted_sources.withColumn("target", target).drop("weight")


def _allocate_budget(
    docs: DataFrame, config: MixConfig, content_key: Column
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document sizes with row ids, per-queue targets, and the document occurrences that fit the budget."""
    doc_sizes = stage(
        docs.select(
            "doc_id",
            col("source").cast("string").alias("source"),
            text_digest(to_json(array(col("source").cast("string")))).alias("queue"),
            word_count(normalised_text()).alias("size"),
            xxhash64(lit(config.seed), "doc_id").alias("lot"),
            content_key.alias("content"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    source_sizes = doc_sizes.groupBy("queue", "source").agg(
        F.sum("size").alias("source_size")
    )
    targets = with_source_targets(source_sizes, config).drop("source")
    word_budget = config.budget * (targets.agg(F.sum("source_size")).first()[0] or 0)

    non_empty_docs = doc_sizes.filter("size > 0").drop("doc_id", "source")
    queued = with_chunked_window_columns(
        non_empty_docs,
        ["queue"],
        ["lot", "size", "content", "serial"],
        ahead=sum_before("size"),
    )
    finish_times = stage(
        join_lookup(queued, targets, ["queue"])
        .filter("target > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(config.max_epochs - 1))))
        .selectExpr(
            "(epoch * source_size + ahead + size) / target AS finish",
            "queue",
            "size",
            "content",
            "serial",
        )
    )
    stream = with_chunked_window_columns(
        finish_times, [], ["finish", "queue"], position=sum_before("size")
    )
    return (
        doc_sizes,
        targets,
        stream.filter(col("position") + col("size") <= word_budget),
    )


def _with_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = chain.from_iterable(
            (lit(source), lit(float(weight))) for source, weight in weights.items()
        )
        return source_sizes.withColumn(
            "weight", zeroifnull(try_element_at(create_map(*entries), col("source")))
        )
    ranked = with_chunked_window_columns(
        source_sizes.withColumn("last", isnull("source")),
        [],
        ["last", "source"],
        turn=row_number(),
    )
    weight = lit([float(weight) for weight in weights])[
        (col("turn") - 1) % len(weights)
    ]
    return ranked.select(*source_sizes.columns, weight.alias("weight"))


def _solve_words_per_weight(weighted_sources: DataFrame, config: MixConfig) -> float:
    """Solve for the words per unit of weight by water-filling, redistributing the shortfall of exhausted sources.

    Each iteration collects at most two rows per distinct weight to the driver, regardless of the number of sources.
    """
    words_per_weight = 0.0
    while True:
        grouped = weighted_sources.groupBy(
            "weight",
            (_source_capacity(config) < col("weight") * words_per_weight).alias("dry"),
        )
        groups = grouped.agg(
            count("*").alias("sources"), F.sum("source_size").alias("words")
        ).collect()
        exhausted_capacity = config.max_epochs * sum(
            group.words for group in groups if group.dry
        )
        remaining_budget = (
            config.budget * sum(group.words for group in groups) - exhausted_capacity
        )
        active_weight = math.fsum(
            group.weight * group.sources for group in groups if not group.dry
        )
        if not active_weight or remaining_budget / active_weight <= words_per_weight:
            return words_per_weight
        words_per_weight = remaining_budget / active_weight


def _source_capacity(config: MixConfig) -> Column:
    return (col("source_size") * config.max_epochs).cast("double")
