"""Time period predicates. Reports handle open-ended periods differently, so each rule has its own function."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column

from rollbook.functions import ColumnLike, as_column
from rollbook.functions.dates import moment


class Span(NamedTuple):
    """The start and end columns of a period."""

    start: Column
    end: Column

    @classmethod
    def of(cls, start: ColumnLike, end: ColumnLike) -> "Span":
        return cls(as_column(start), as_column(end))


@dataclass(frozen=True)
class AcademicYear:
    start_year: int
    session_id: int
    start: datetime
    end: datetime
    offset: int

    @property
    def first_monday(self) -> date:
        """The Monday of the week in which the year starts. Week patterns are relative to this date."""
        return self.start.date() - timedelta(days=self.start.weekday())

    @property
    def application_pattern(self) -> str:
        """The ``LIKE`` pattern for the year's application references: a two-digit year, a slash and a number."""
        return f"{self.start_year % 100:02}/%"

    def contains(self, timestamp: ColumnLike) -> Column:
        """Check whether ``timestamp`` falls within the year. Both bounds are inclusive."""
        return as_column(timestamp).between(moment(self.start), moment(self.end))

    def contains_either(self, start: ColumnLike, end: ColumnLike) -> Column:
        """Check whether a period starts or ends in the year. A period enclosing the whole year does not match."""
        return self.contains(start) | self.contains(end)


def not_ended(end: ColumnLike, as_of: datetime) -> Column:
    """Check whether a period is open-ended or ends at or after ``as_of``. Future periods also match."""
    return as_column(end).isNull() | (as_column(end) >= moment(as_of))


def in_progress(start: ColumnLike, end: ColumnLike, as_of: datetime) -> Column:
    """Check whether ``start < as_of <= end``. Unlike :func:`not_ended`, a null ``end`` does not match."""
    return (as_column(start) < moment(as_of)) & (as_column(end) >= moment(as_of))


def overlaps(first: Span, second: Span) -> Column:
    """Check whether each period starts strictly before the other ends. Back-to-back periods do not overlap."""
    return (first.start < second.end) & (first.end > second.start)


def fills_slot(event: Span, slot: Span) -> Column:
    """Check whether the event starts in the slot, ends inside it, or encloses it (the published timetable's rule).

    An event that starts before the slot and ends exactly at the slot's end does not match.
    """
    starts_inside = (event.start >= slot.start) & (event.start < slot.end)
    ends_inside = (event.end > slot.start) & (event.end < slot.end)
    encloses = (event.start < slot.start) & (event.end > slot.end)
    return starts_inside | ends_inside | encloses
