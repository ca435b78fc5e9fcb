"""Tests for column expressions against hand-calculated values."""

from datetime import date

import pytest
from pyspark.sql.functions import array, lit

from rollbook.functions import dates, periods, text, weeks
from rollbook.functions.nulls import count_entries
from tests.college import TICK, at


@pytest.fixture
def value_of(spark):
    return lambda column: spark.range(1).select(column).first()[0]


def when(timestamp_str: str):
    return dates.moment(at(timestamp_str))


@pytest.mark.parametrize(
    ("day", "age"),
    [("2023-02-28", 18), ("2023-03-01", 19), ("2024-02-29", 20), ("2004-02-28", -1)],
)
def test_leap_day_birthday_falls_on_1_march_in_non_leap_years(value_of, day, age):
    assert value_of(dates.age_at(lit(date(2004, 2, 29)), when(day))) == age


def test_timestamps_in_dst_gap_are_preserved(value_of):
    dst_gap_ts = when("2025-03-30 01:30:45.678900")
    assert value_of(dates.time_of_day(dst_gap_ts)) == "01:30:45.678"
    assert value_of(dates.hour_start(dst_gap_ts)) == at("2025-03-30 01:00")
    assert value_of(dates.truncate_to_minute(dst_gap_ts)) == at("2025-03-30 01:30")
    assert (
        value_of(
            dates.minutes_between(when("2025-03-30 00:00"), when("2025-03-30 03:00"))
        )
        == 180
    )


def test_day_counts_use_calendar_day_boundaries(value_of):
    assert (
        value_of(dates.days_between(when("2025-01-01 23:59"), when("2025-01-02 00:00")))
        == 1
    )
    assert value_of(dates.day_serial(lit(date(2024, 1, 15)))) == 45304


@pytest.mark.parametrize(
    "text_form",
    ["0001-01-01 00:00:00.000001", "2024-07-28 23:59", "9999-12-31 23:59:59.999999"],
)
def test_tick_round_trip_is_lossless(value_of, text_form):
    monday = date(2024, 7, 29)
    assert value_of(
        weeks.from_ticks(weeks.to_ticks(when(text_form), monday), monday)
    ) == at(text_form)


def test_week_masks(value_of):
    assert value_of(weeks.parse_week_mask(lit("1 x😀1"), lit(2))) == 0b1000100
    assert value_of(weeks.parse_week_mask(lit(""), lit(400))) == 0
    assert value_of(weeks.earliest_week(lit(0b101000))) == 3
    third_start = 2 * weeks.TICKS_PER_WEEK + 10 * weeks.TICKS_PER_MINUTE
    assert value_of(weeks.week_mask_until(lit(10), lit(third_start))) == 0b111
    assert value_of(weeks.week_mask_until(lit(10), lit(third_start - 1))) == 0b11
    assert value_of(weeks.week_mask_from(lit(10), lit(third_start))) == ~0b11


@pytest.mark.parametrize(
    ("start", "end", "fills", "overlaps"),
    [
        ("10:00", "11:00", True, True),
        ("10:15", "10:45", True, True),
        ("09:30", "10:30", True, True),
        ("10:30", "11:30", True, True),
        ("09:00", "12:00", True, True),
        ("09:00", "11:00", False, True),
        ("09:00", "10:00", False, False),
        ("11:00", "12:00", False, False),
        ("10:00", "10:00", True, False),
    ],
)
def test_fills_slot_and_overlaps_boundary_cases(value_of, start, end, fills, overlaps):
    event = periods.Span(when(f"2025-01-15 {start}"), when(f"2025-01-15 {end}"))
    slot = periods.Span(when("2025-01-15 10:00"), when("2025-01-15 11:00"))
    assert value_of(
        array(periods.fills_slot(event, slot), periods.overlaps(event, slot))
    ) == [fills, overlaps]


def test_not_ended_and_in_progress_differ_on_open_and_future_periods(frame):
    now = at("2025-01-15 12:00")
    df = frame(
        "start timestamp_ntz, end timestamp_ntz",
        [
            (now - TICK, None),
            (now, now + TICK),
            (now - TICK, now),
            (now - TICK, now - TICK),
        ],
    )
    results = df.select(
        periods.not_ended("end", now), periods.in_progress("start", "end", now)
    ).collect()
    assert results == [(True, None), (True, False), (True, True), (False, False)]


@pytest.mark.parametrize(
    ("pattern", "matching", "other"),
    [
        ("24/%", ["24/", "24/1", "24/a\nb"], [" 24/1", "2024/1", "24-1", None]),
        ("2_/[0-9]", ["24/7", "2😀/0"], ["24/x", "24/77", "24/7\n"]),
        ("[^0-9]%", ["x1"], ["1x", ""]),
        ("a.b\\(*[", ["a.b\\(*["], ["axb\\(*["]),
        ("[%][_][&&]", ["%_&"], ["a_&", "%a&"]),
    ],
)
def test_matches_pattern_requires_full_match(frame, pattern, matching, other):
    df = frame("text string", [(value,) for value in matching + other])
    assert [
        row.text for row in df.filter(text.matches_pattern("text", pattern)).collect()
    ] == matching


def test_text_helpers(frame):
    df = frame(
        "text string", [("31 - Example  ",), ("abc",), (" \t",), ("  ",), (None,)]
    )
    result_df = df.select(
        text.strip_prefix("text", 5),
        text.normalise_upper("text"),
        text.is_blank("text"),
        text.concat_ws_strict(",", lit(1), "text"),
    )
    assert result_df.collect() == [
        ("Example", "31 - EXAMPLE", False, "1,31 - Example  "),
        ("", "ABC", False, "1,abc"),
        ("", "\t", False, "1, \t"),
        ("", None, True, "1,  "),
        (None, None, True, None),
    ]


def test_count_entries_returns_zero_for_null_array(frame):
    df = frame("entries array<int>", [([1, None, 3],), ([],), (None,)])
    counts_df = df.select(
        count_entries("entries"), count_entries("entries", lambda entry: entry > 1)
    )
    assert counts_df.collect() == [(3, 1), (0, 0), (0, 0)]
