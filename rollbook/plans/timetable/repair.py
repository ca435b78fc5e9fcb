"""Resolve double bookings by rescheduling recurring activities within the week."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_union,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    floor,
    get,
    inline,
    isnull,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rollbook.functions.dates import (
    MINUTES_PER_DAY,
    days_between,
    minute_of_week,
    minutes_between,
)
from rollbook.functions.nulls import count_entries
from rollbook.functions.weeks import (
    MAX_WEEKS,
    MINUTES_PER_WEEK,
    intersect_week_masks,
    week_to_mask,
)
from rollbook.operators.cliques import vertex_cover
from rollbook.operators.lookups import collect_bounded
from rollbook.operators.recurrence import (
    SERIES_COLUMNS,
    explode_time_bins,
    find_clash_groups,
)
from rollbook.operators.sets import deduplicate_groups
from rollbook.operators.skew import HotKeys, hot_keys, salted_join
from rollbook.plans import links
from rollbook.plans.timetable.lessons import lesson_series
from rollbook.scratch import stage
from rollbook.sources.records import Records, Source, open_records

PERSON_KEY = ["person"]
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
WEEKEND_START_MINUTE = WEEKDAYS.index("Sat") * MINUTES_PER_DAY


def timetable_clash_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Return a small set of moves that resolves this year's teacher and student double bookings.

    Keeps as many activities in place as the search can find, then moves each remaining activity to the start of a
    slot where all its attendees are free, preserving its duration and weeks. Slots near the original time are
    preferred, and weekends are used only when no weekday slot is available.

    Returns one row per displaced activity. ``outcome`` is 'moved', or 'unplaced' (with a null new time) if no
    slot is available. The timetable is clash-free once the unplaced activities are split or dropped.
    """
    records = open_records(spark, source)
    series = stage(lesson_series(records))
    attendees = _attendees(records, series)
    skewed_keys = hot_keys(attendees, *PERSON_KEY)
    ids_to_move = stage(
        _select_activities_to_move(
            salted_join(attendees, series, ["activity_id"]), skewed_keys
        )
    )

    to_move = series.join(ids_to_move, "activity_id", "left_semi")
    fixed = series.join(ids_to_move, "activity_id", "left_anti")
    placed = _reschedule_activities(
        to_move.withColumn("options", _candidate_starts(records)),
        fixed,
        attendees,
        skewed_keys,
    )
    moves = to_move.join(
        placed.selectExpr("activity_id", "start_minute AS new_minute"),
        "activity_id",
        "left",
    )
    return moves.filter("new_minute IS DISTINCT FROM start_minute").select(
        "activity_id",
        when(isnull("new_minute"), "unplaced").otherwise("moved").alias("outcome"),
        *_day_and_time("start_minute", "old"),
        *_day_and_time("new_minute", "new"),
        "minutes",
        bit_count("weeks").alias("lessons"),
    )


def _attendees(records: Records, series: DataFrame) -> DataFrame:
    """Map each ``person`` to their activities. Students on the same modules share constraints and are deduplicated."""
    staff = links.staff_links(records).join(series, "activity_id", "left_semi")
    rosters = deduplicate_groups(links.rosters(records), "student_id", "module_id")
    students = salted_join(
        rosters,
        links.module_links(records).join(series, "activity_id", "left_semi"),
        ["module_id"],
    )
    return stage(
        staff.selectExpr("activity_id", "'staff ' || staff_id AS person").unionByName(
            students.selectExpr(
                "activity_id", "string(student_id) AS person"
            ).distinct()
        )
    )


def _select_activities_to_move(bookings: DataFrame, skewed_keys: HotKeys) -> DataFrame:
    """Return a small vertex cover of the clash graph, leaving each person at most one activity at a time."""
    clash_groups = find_clash_groups(bookings, PERSON_KEY, "activity_id", skewed_keys)
    cliques = clash_groups.select(
        concat_ws(" ", *PERSON_KEY, "minute", "week"), "activity_id"
    ).toDF("clique", "node")
    return vertex_cover(
        deduplicate_groups(cliques, "clique", "node").drop("equals")
    ).toDF("activity_id")


def _candidate_starts(records: Records) -> Column:
    """Return a series' candidate start minutes in preference order: its current start, then weekdays, nearest first.

    A new start time must match a slot in every week of the series that the grid covers, and the lesson must finish
    by the end of that day's last slot.
    """
    weekly_slots = (
        records["timeslots"]
        .withColumn(
            "week",
            floor(days_between(lit(records.year.first_monday), "start_time") / 7),
        )
        .filter(col("week").between(0, MAX_WEEKS - 1))
        .groupBy(minute_of_week("start_time").alias("start"))
        .agg(
            F.min(minutes_between("start_time", "end_time")).alias("minutes"),
            bit_or(week_to_mask("week")).alias("weeks"),
        )
    )
    slots = sorted(
        collect_bounded(weekly_slots, MINUTES_PER_WEEK, "slot starts in a week")
    )
    grid_week_mask = reduce(int.__or__, (slot.weeks for slot in slots), 0)
    day_ends = {
        slot.start // MINUTES_PER_DAY: min(slot.start + slot.minutes, MINUTES_PER_WEEK)
        for slot in slots
    }
    slot_literals = (
        f"({slot.start}, {day_ends[slot.start // MINUTES_PER_DAY] - slot.start}, {grid_week_mask & ~slot.weeks}L)"
        for slot in slots
    )
    starts = expr(f"array({', '.join(slot_literals)})").cast(
        "array<struct<start: int, room: int, closed: bigint>>"
    )
    valid_slots = F.filter(
        starts,
        lambda slot: (col("minutes") <= slot.room)
        & (intersect_week_masks("weeks", slot.closed) == 0),
    )

    def sort_key(start: Column) -> Column:
        return struct(
            start >= WEEKEND_START_MINUTE,
            F.abs(start - col("start_minute")),
            start.alias("start"),
        )

    return array_union(
        array("start_minute"), sort_array(transform(valid_slots.start, sort_key)).start
    )


def _reschedule_activities(
    to_move: DataFrame, fixed: DataFrame, attendees: DataFrame, skewed_keys: HotKeys
) -> DataFrame:
    """Return the activities that can be rescheduled, as weekly series at their new times.

    In each iteration, every pending activity bids for one of its available ``options``. Bids that are not outranked
    are booked, and the rest drop the options that now conflict. The top-ranked bid always wins, so the loop terminates.
    """
    placed, booked, pending = [], fixed, to_move
    affected_attendees = stage(attendees.join(to_move, "activity_id", "left_semi"))
    while True:
        busy_intervals = _get_busy_intervals(
            (affected_attendees if placed else attendees).join(booked, "activity_id")
        )
        pending = stage(
            _remove_conflicting_options(
                pending, affected_attendees, busy_intervals, skewed_keys
            ).filter(size("options") > 0)
        )
        if placed and pending.isEmpty():
            return reduce(DataFrame.unionByName, placed)
        booked = stage(
            _select_winning_bids(
                _build_bids(pending, attempt=len(placed)), affected_attendees
            )
        )
        placed.append(booked)
        pending = pending.join(booked, "activity_id", "left_anti")


def _build_bids(pending: DataFrame, attempt: int) -> DataFrame:
    """Assign each pending activity a proposed ``start_minute`` and a bid ``rank``.

    An activity whose original time is now free bids for it and ranks first, followed by those with the fewest options.
    Each attempt samples from an exponentially wider range of options to reduce collisions.
    """
    weekday_count = count_entries("options", lambda start: start < WEEKEND_START_MINUTE)
    eligible_count = when(weekday_count > 0, weekday_count).otherwise(size("options"))
    bid_hash = F.hash("activity_id", lit(attempt))
    must_move = ~array_contains("options", col("start_minute"))
    option_index = when(
        must_move,
        pmod(bid_hash, least(eligible_count, lit(min(4**attempt, MINUTES_PER_WEEK)))),
    ).otherwise(0)
    rank = struct(must_move, size("options"), bid_hash, "activity_id")
    return pending.withColumns(
        {"start_minute": get("options", option_index), "rank": rank}
    )


def _get_busy_intervals(bookings: DataFrame) -> DataFrame:
    """Return each person's distinct busy intervals within the week.

    Lessons can run from Sunday into Monday, so those near the week boundary are included in both weeks.
    """
    week_shifts_sql = f"""array(
        struct(start_minute, weeks),
        struct(start_minute - {MINUTES_PER_WEEK} AS start_minute, shiftleft(weeks, 1) AS weeks),
        struct(start_minute + {MINUTES_PER_WEEK} AS start_minute, shiftright(weeks, 1) AS weeks))"""
    return (
        bookings.select(*PERSON_KEY, "minutes", inline(expr(week_shifts_sql)))
        .selectExpr(
            *PERSON_KEY,
            "start_minute AS busy_from",
            "start_minute + minutes AS busy_to",
            "weeks",
        )
        .filter(
            (col("busy_to") > 0)
            & (col("busy_from") < MINUTES_PER_WEEK + MINUTES_PER_DAY)
        )
        .groupBy(*PERSON_KEY, "busy_from", "busy_to")
        .agg(bit_or("weeks").alias("weeks"))
    )


def _remove_conflicting_options(
    pending: DataFrame,
    attendees: DataFrame,
    busy_intervals: DataFrame,
    skewed_keys: HotKeys,
) -> DataFrame:
    """Remove the options at which any attendee of a pending activity is busy."""
    overlapping = expr(
        "filter(options, start -> start < busy_to AND start + minutes > busy_from)"
    )
    pending_attendees = attendees.join(pending, "activity_id", "left_semi")
    blocked = (
        salted_join(pending_attendees, busy_intervals, PERSON_KEY, hot=skewed_keys)
        .groupBy("activity_id", "busy_from", "busy_to")
        .agg(bit_or("weeks").alias("busy_weeks"))
        .join(pending, "activity_id")
        .filter(intersect_week_masks("weeks", "busy_weeks") != 0)
        .select("activity_id", explode(overlapping).alias("start"))
        .groupBy("activity_id")
        .agg(collect_set("start").alias("blocked"))
    )
    remaining = coalesce(array_except("options", "blocked"), "options")
    return (
        pending.join(blocked, "activity_id", "left")
        .withColumn("options", remaining)
        .drop("blocked")
    )


def _select_winning_bids(bids: DataFrame, attendees: DataFrame) -> DataFrame:
    """Return the bids that rank first for every attendee in every half-hour bin they cover."""
    claims = (
        explode_time_bins(bids)
        .select("activity_id", "cell", "rank")
        .join(attendees, "activity_id")
    )
    granted = claims.groupBy(*PERSON_KEY, "cell").agg(
        F.min("rank").activity_id.alias("activity_id")
    )
    claim_deltas = claims.select("activity_id", lit(1).alias("open")).unionByName(
        granted.select("activity_id", lit(-1).alias("open"))
    )
    winners = (
        claim_deltas.groupBy("activity_id")
        .agg(F.sum("open").alias("open"))
        .filter("open = 0")
    )
    return bids.join(winners, "activity_id", "left_semi").select(
        "activity_id", *SERIES_COLUMNS
    )


def _day_and_time(minute_col: str, prefix: str) -> list[Column]:
    day = get(lit(WEEKDAYS), expr(f"int({minute_col} div {MINUTES_PER_DAY})"))
    time_of_day = expr(
        f"lpad({minute_col} div 60 % 24, 2, '0') || ':' || lpad({minute_col} % 60, 2, '0')"
    )
    return [day.alias(f"{prefix}_day"), time_of_day.alias(f"{prefix}_start")]
