"""The academic calendar and the planning window.

Both are small regardless of college size. They are collected once and embedded in plans as literals, so
date filters are pushed down to the Parquet scan and mapping a date to its academic year needs no join.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from rollbook.errors import CalendarError
from rollbook.functions import ColumnLike, as_column
from rollbook.functions.dates import moment
from rollbook.functions.periods import AcademicYear
from rollbook.operators.lookups import collect_bounded

MAX_YEARS = 500
MAX_GRID_WEEKS = 5_000

# Filtering on this half-term gives one row per academic year.
FIRST_HALF_TERM = "AU1"


@dataclass(frozen=True)
class Calendar:
    years: tuple[AcademicYear, ...]

    @classmethod
    def read(cls, academic_years: DataFrame) -> "Calendar":
        years = academic_years.filter(col("ht_half_term") == FIRST_HALF_TERM).select(
            "ay_startyear", "yr_session_id", "ay_start", "ay_end", "cy_offset"
        )
        return cls(
            tuple(
                AcademicYear(*row)
                for row in sorted(collect_bounded(years, MAX_YEARS, "years"))
            )
        )

    @property
    def current(self) -> AcademicYear:
        """The year with offset 0 in the calendar table, regardless of when the job runs."""
        matches = [year for year in self.years if year.offset == 0]
        if len(matches) != 1:
            raise CalendarError(
                f"the calendar has {len(matches)} current years instead of one"
            )
        return matches[0]

    def year_at(self, as_of: datetime) -> AcademicYear:
        matches = [year for year in self.years if year.start <= as_of <= year.end]
        if len(matches) != 1:
            raise CalendarError(
                f"{as_of} is in {len(matches)} academic years instead of one"
            )
        return matches[0]

    def year_of(self, timestamp: ColumnLike) -> Column:
        """Return the start year of the academic year containing ``timestamp``, or null if there is none."""
        return self._look_up(
            lambda year: year.contains(timestamp), lambda year: year.start_year
        ).cast("int")

    def start_of_year(self, timestamp: ColumnLike) -> Column:
        """Return the first day of the academic year containing ``timestamp``, or null if there is none."""
        return self._look_up(
            lambda year: year.contains(timestamp), lambda year: year.start.date()
        ).cast("date")

    def year_of_session(self, session_id: ColumnLike) -> Column:
        """Return the start year of a session, or null if the session is unknown."""
        session = as_column(session_id)
        return self._look_up(
            lambda year: session == year.session_id, lambda year: year.start_year
        ).cast("int")

    def _look_up(
        self,
        predicate: Callable[[AcademicYear], Column],
        get_value: Callable[[AcademicYear], object],
    ) -> Column:
        return coalesce(
            *(when(predicate(year), get_value(year)) for year in self.years), lit(None)
        )


@dataclass(frozen=True)
class PlanningWindow:
    """The week of a run and its planning horizon, bounded by 00:00 on the first and last grid days after that week.

    All three fields are ``None`` if the run date is not on the grid. The horizon is also ``None`` in the last grid week.
    """

    week_start: date | None
    horizon_start: datetime | None
    horizon_end: datetime | None

    @classmethod
    def read(
        cls, timeslots: DataFrame, as_of: datetime, *, required: bool = True
    ) -> "PlanningWindow":
        summary = timeslots.groupBy("start_of_week").agg(
            F.min("calendar_date").alias("first_day"),
            F.max("calendar_date").alias("last_day"),
            bool_or(col("calendar_date") == as_of.date()).alias("is_current"),
        )
        weeks = collect_bounded(summary, MAX_GRID_WEEKS, "weeks on the lesson grid")
        current_weeks = [week.start_of_week for week in weeks if week.is_current]
        if not current_weeks and not required:
            return cls(None, None, None)
        if len(current_weeks) != 1:
            raise CalendarError(
                f"{as_of:%Y-%m-%d} is in {len(current_weeks)} weeks of the lesson grid instead of one"
            )
        future_weeks = [week for week in weeks if week.start_of_week > current_weeks[0]]
        if not future_weeks:
            return cls(current_weeks[0], None, None)
        first_day = min(week.first_day for week in future_weeks)
        last_day = max(week.last_day for week in future_weeks)
        return cls(
            current_weeks[0],
            datetime.combine(first_day, time.min),
            datetime.combine(last_day, time.min),
        )

    def is_reached_by(
        self, start: ColumnLike, end: ColumnLike, year: AcademicYear
    ) -> Column:
        """Return whether a series begins after the start of ``year`` and overlaps the horizon."""
        return (
            (as_column(start) > moment(year.start))
            & (as_column(end) > moment(self.horizon_start))
            & (as_column(start) <= moment(self.horizon_end))
        )
