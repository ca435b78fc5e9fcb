"""Tests for relational operators against brute-force results, on data with nulls, duplicates and a hot key."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lead, row_number, spark_partition_id
from pyspark.sql.types import StructType

from rollbook.errors import KeyConstraintError, LookupTooLargeError
from rollbook.functions.periods import Span, fills_slot, overlaps
from rollbook.functions.weeks import TICKS_PER_DAY
from rollbook.operators import lookups, merges, ordered, sets, skew
from rollbook.operators.intervals import coverage_changes, join_all_slots
from rollbook.operators.keys import find_key_violations, validate_unique_key
from rollbook.scratch import stage
from tests.comparing import assert_rows_equal

pytestmark = pytest.mark.usefixtures("hot_keys_everywhere")


@pytest.fixture
def skewed(frame):
    """Return a skewed DataFrame in which about a third of the rows have key 1 and a sixth have a null key."""
    rng = random.Random(1)
    keys = [rng.choice([1, 1, None, *rng.sample(range(2, 90), 3)]) for _ in range(300)]
    rows = [(key, n, rng.choice([None, *range(50)])) for n, key in enumerate(keys)]
    return frame("key int, id int, value int", rows)


def test_hot_keys_flags_only_large_groups(skewed):
    hot_keys = skew.hot_keys(skewed, "key")
    assert_rows_equal(
        skewed.filter(hot_keys.include("key")).select("key").distinct(), [(1,), (None,)]
    )


def test_hot_key_is_detected_in_large_table(spark):
    spark.conf.set(skew.HOT_KEY_SETTING, "50000")
    df = spark.range(600_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert_rows_equal(
        df.filter(skew.hot_keys(df, "key").include("key")).distinct(), [(-1,)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(frame, skewed, how):
    right_df = frame(
        "key int, label string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    assert_rows_equal(
        skew.salted_join(skewed, right_df, ["key"], how),
        skewed.join(right_df, "key", how),
    )


def test_left_join_skewed_right_keeps_unmatched_rows_once(frame, skewed):
    left_df = frame(
        "key int, label string", [(1, "a"), (1, "a"), (2, "b"), (500, "c"), (None, "d")]
    )
    hot_keys = skew.hot_keys(skewed, "key")
    for right_df in (skewed, skewed.filter("key != 1")):
        assert_rows_equal(
            skew.left_join_skewed_right(left_df, right_df, ["key"], hot_keys),
            left_df.join(right_df, "key", "left"),
        )


def test_repartition_for_fanout_caps_small_tables_at_core_count(spark, monkeypatch):
    df = stage(spark.range(100))
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(skew, "task_count", lambda _: 3 * cores)
    assert skew.repartition_for_fanout(df).rdd.getNumPartitions() == cores
    monkeypatch.setattr(skew, "SMALL_INPUT_PER_CORE", 0)
    assert skew.repartition_for_fanout(df).rdd.getNumPartitions() == 3 * cores


def test_group_aggregates_match_window_aggregates(skewed):
    df = skewed.filter("key IS NOT NULL")
    window = Window.partitionBy("key")
    assert_rows_equal(
        skew.with_group_aggregates(df, ["key"], n=F.count("*"), least=F.min("value")),
        df.select("*", F.count("*").over(window), F.min("value").over(window)),
    )


def test_chunked_windows_match_native_windows(skewed):
    window = Window.partitionBy("key").orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    outputs = {
        "n": ordered.row_number(),
        "next": ordered.next_value("value"),
        "max": ordered.max_before("value"),
    }
    assert_rows_equal(
        ordered.with_window_columns(skewed, ["key"], ["id"], **outputs),
        skewed.select(
            "*",
            row_number().over(window),
            lead("value").over(window),
            F.max("value").over(preceding),
        ),
    )


def test_row_numbering_for_hot_key_is_spread_across_partitions(spark):
    df = spark.range(400_000).selectExpr(
        "sign(id + 1) AS key", "id", "sha2(string(id), 256) AS padding"
    )
    numbered_df = ordered.with_window_columns(
        df, ["key"], ["id"], n=ordered.row_number()
    )
    stats_df = numbered_df.groupBy(spark_partition_id()).agg(
        F.count("padding"), every(col("n") == col("id") + 1)
    )
    assert all(
        count < 400_000 and in_order for _, count, in_order in stats_df.collect()
    )


@pytest.fixture
def groups():
    """Return overlapping groups in which group 0 contains every member and member 0 is in every group."""
    rng = random.Random(2)
    sampled = {
        n: {0, *rng.sample(range(n % 4 * 8, n % 4 * 8 + 12), rng.randrange(12))}
        for n in range(1, 40)
    }
    return {0: set(range(40)), **sampled, 40: max(sampled.values(), key=len)}


def test_count_distinct_members_deduplicates_across_groups(frame, groups):
    rng = random.Random(3)
    owner_groups = {
        owner: rng.sample([*groups, 99], rng.choice([1, 2, 5, 30]))
        for owner in range(25)
    } | {25: [99]}
    counts_df = sets.count_distinct_members(
        frame(
            "holder int, grp int",
            [(owner, group) for owner in owner_groups for group in owner_groups[owner]],
        ),
        frame(
            "grp int, member int",
            [(group, member) for group in groups for member in groups[group]],
        ),
        *("holder", "grp", "member"),
    )
    members = {
        owner: [groups.get(group, set()) for group in owner_groups[owner]]
        for owner in owner_groups
    }
    assert_rows_equal(
        counts_df,
        [
            (owner, len(m), sum(map(len, m)), max(map(len, m)), len(set().union(*m)))
            for owner, m in members.items()
        ],
    )


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.7, 1.0])
def test_find_similar_groups_matches_brute_force_jaccard(frame, groups, threshold):
    df = frame(
        "grp int, member int",
        [(group, member) for group in groups for member in groups[group]],
    )
    expected = []
    for a, b in itertools.combinations(
        [group for group in groups if len(groups[group]) >= 2], 2
    ):
        intersection_size = len(groups[a] & groups[b])
        union_size = len(groups[a] | groups[b])
        if intersection_size / union_size >= threshold:
            expected.append((a, b, intersection_size, intersection_size / union_size))
    assert expected
    assert_rows_equal(
        sets.find_similar_groups(df, "grp", "member", threshold, min_size=2), expected
    )


@pytest.mark.parametrize("rule", [overlaps, fills_slot])
def test_day_bucketed_slot_join_matches_nested_loop_join(frame, rule):
    rng = random.Random(4)
    quarter_day = TICKS_PER_DAY // 4
    starts = [rng.randrange(-12, 12) * quarter_day for _ in range(60)]
    spans = [
        (start, start + rng.choice([-5, -1, 0, 1, 2, 9]) * quarter_day)
        for start in starts
    ]
    events_df = frame(
        "starts long, ends long",
        [*spans, *spans[:9], (None, quarter_day), (quarter_day, None), (None, None)],
    )
    slots_df = frame(
        "opens long, closes long",
        [(n * quarter_day, (n + 2) * quarter_day) for n in range(-30, 30, 3)],
    )
    event = Span.of("starts", "ends")
    slot = Span.of("opens", "closes")
    expected_df = slots_df.join(events_df, rule(event, slot), "left")
    assert_rows_equal(
        join_all_slots(events_df, event, slots_df, slot, rule).select(
            *expected_df.columns
        ),
        expected_df,
    )


def test_coverage_changes_merges_adjacent_and_overlapping_intervals(frame):
    df = frame(
        "key int, start int, end int",
        [(1, 0, 5), (1, 0, 5), (1, 5, 7), (1, 2, 3), (1, 8, 9), (2, 1, 2)],
    )
    assert_rows_equal(
        coverage_changes(df, ["key"], Span.of("start", "end"))
        .filter("covered")
        .drop("covered"),
        [(1, 0, 7), (1, 8, 9), (2, 1, 2)],
    )


def test_key_checks_report_duplicates_and_nulls(frame):
    df = frame(
        "a int, b int, c int",
        [(1, 1, 0), (1, 1, 0), (1, 2, None), (None, 1, 0), (2, 2, 0)],
    )
    assert_rows_equal(
        find_key_violations(df, ["a", "b"], required=["c"]),
        [(1, 1, 2, 0), (1, 2, 1, 1), (None, 1, 1, 1)],
    )
    validate_unique_key(df.filter("a = 2"), ["a"], "rows")
    with pytest.raises(KeyConstraintError, match="a=1, b=1, copies=2"):
        validate_unique_key(df.filter("a = b"), ["a", "b"], "rows")


def test_conform_to_schema_casts_reorders_and_adds_missing_columns(frame):
    df = merges.conform_to_schema(
        frame("b double, x int", [(2.9, 0)]), StructType.fromDDL("a string, b int")
    )
    assert (df.dtypes, df.collect()) == ([("a", "string"), ("b", "int")], [(None, 2)])


def test_update_from_sets_nulls_and_preserves_unmatched_rows(frame):
    target_df = frame(
        "key int, level string", [(1, "old"), (2, "old"), (3, "old"), (None, "old")]
    )
    source_df = frame(
        "key int, new string", [(1, "new"), (2, None), (None, "x"), (None, "y")]
    )
    assert_rows_equal(
        merges.update_from(target_df, source_df, ["key"], {"level": "new"}),
        [(1, "new", True), (2, None, True), (3, "old", False), (None, "old", False)],
    )
    with pytest.raises(KeyConstraintError):
        merges.update_from(
            target_df, source_df.union(source_df), ["key"], {"level": "new"}
        )


def test_applying_diff_reproduces_new_snapshot(frame):
    old_df = frame(
        "key int, value int", [(1, 1), (2, None), (3, 3), (None, 4), (6, None)]
    )
    new_df = frame(
        "key int, value int", [(1, 1), (2, 2), (None, None), (5, 5), (6, None)]
    )
    diff_df = merges.diff_snapshots(old_df, new_df, ["key"])
    assert_rows_equal(
        diff_df.select("key", "change"),
        [
            (1, "keep"),
            (2, "update"),
            (3, "delete"),
            (None, "update"),
            (5, "insert"),
            (6, "keep"),
        ],
    )
    assert_rows_equal(
        merges.apply_changes(old_df, diff_df.filter("change != 'keep'"), ["key"]),
        new_df,
    )


def test_lookup_size_is_checked_before_collect_or_broadcast(spark, monkeypatch):
    lookup_df = stage(spark.range(100))
    assert len(lookups.collect_bounded(lookup_df, 100, "rows")) == 100
    with pytest.raises(LookupTooLargeError):
        lookups.collect_bounded(lookup_df, 99, "rows")
    assert lookups.broadcast_if_small(lookup_df) is not lookup_df
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 10)
    assert lookups.broadcast_if_small(lookup_df) is lookup_df
