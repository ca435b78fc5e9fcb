"""Interval joins and interval merging that avoid a cross join."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
)

from rollbook.functions.periods import Span, overlaps
from rollbook.functions.weeks import TICKS_PER_DAY, integer_divide
from rollbook.operators.lookups import broadcast_if_small

OverlapRule = Callable[[Span, Span], Column]


def join_on_overlap(
    events: DataFrame,
    event_span: Span,
    slots: DataFrame,
    slot_span: Span,
    predicate: OverlapRule = overlaps,
) -> DataFrame:
    """Join events to slots on ``predicate(event_span, slot_span)``, which must imply that they overlap or touch.

    Spark would plan this range join as a nested loop join. Instead, both sides are exploded by day and equi-joined
    on the day. Each pair is kept only on its first shared day, so input duplicates are preserved and none are added.
    Spans are in ticks, and events may end before they start.
    """
    earliest = least(*event_span)
    latest = greatest(*event_span)
    first_shared_day = integer_divide(
        greatest(earliest, slot_span.start), TICKS_PER_DAY
    )
    return (
        _explode_by_day(events, earliest, latest)
        .join(broadcast_if_small(_explode_by_day(slots, *slot_span)), "_day")
        .filter(predicate(event_span, slot_span) & (col("_day") == first_shared_day))
        .drop("_day")
    )


def join_all_slots(
    events: DataFrame,
    event_span: Span,
    slots: DataFrame,
    slot_span: Span,
    predicate: OverlapRule = overlaps,
) -> DataFrame:
    """Run :func:`join_on_overlap` and add one row with null event columns for each unmatched slot."""
    matched = join_on_overlap(events, event_span, slots, slot_span, predicate)
    matched_spans = matched.select(
        slot_span.start.alias("_start"), slot_span.end.alias("_end")
    ).distinct()
    unmatched = slots.join(
        matched_spans,
        (slot_span.start == col("_start")) & (slot_span.end == col("_end")),
        "left_anti",
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def coverage_changes(
    intervals: DataFrame, key: Sequence[str], span: Span, weight: Column | None = None
) -> DataFrame:
    """Return the points at which each key's coverage by its half-open intervals starts or ends.

    A key is covered while the weights of its active intervals (1 each by default) sum to more than 0, so
    overlapping and adjacent intervals are merged. Returns one row per key and ``point``, with ``covered`` (the
    state from that point on) and ``until`` (the next change point, null for the last).

    Weights are aggregated per point before sorting. With days or minutes as points, the row count per key is
    therefore bounded by the date range, regardless of the number of intervals.
    """
    weight = lit(1) if weight is None else weight
    endpoints = array(
        struct(span.start.alias("point"), weight.alias("step")),
        struct(span.end.alias("point"), (-weight).alias("step")),
    )
    deltas = (
        intervals.select(*key, inline(endpoints))
        .groupBy(*key, "point")
        .agg(F.sum("step").alias("step"))
    )
    window = Window.partitionBy(*key).orderBy("point")
    return (
        deltas.withColumn("depth", F.sum("step").over(window))
        .filter("(depth > 0) != (depth - step > 0)")
        .select(
            *key,
            "point",
            (col("depth") > 0).alias("covered"),
            lead("point").over(window).alias("until")
        )
    )


def _explode_by_day(df: DataFrame, start: Column, end: Column) -> DataFrame:
    return df.withColumn(
        "_day",
        explode(
            sequence(
                integer_divide(start, TICKS_PER_DAY), integer_divide(end, TICKS_PER_DAY)
            )
        ),
    )
