"""Enrolment codes and predicates. Codes are matched exactly: 'pr' and 'PR ' are not programmes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, transform

from rollbook.functions import ColumnLike, as_column
from rollbook.functions.periods import AcademicYear

# Enrolment types and statuses, the T-Level level code, and the aim type of a programme's main aim.
PROGRAMME, COURSE, CLASS = "PR", "CS", "CL"
CURRENT = "1"
COMPLETED = "2"
WITHDRAWN = "3"
TRANSFERRED = "4"
T_LEVEL = "TL"
MAIN_AIM = "5"

TYPES = (PROGRAMME, COURSE, CLASS)
STATUSES = (CURRENT, COMPLETED, WITHDRAWN, TRANSFERRED)


def has_type(*types: str) -> Column:
    return col("e_type").isin(*types)


def has_status(*statuses: str) -> Column:
    return col("e_status").isin(*statuses)


def is_live(year: AcademicYear) -> Column:
    """Check whether an enrolment is current, or is completed and started within ``year``."""
    return has_status(CURRENT) | (has_status(COMPLETED) & year.contains("e_start"))


def is_funded_under(programme_level: ColumnLike, course_aim_type: ColumnLike) -> Column:
    """Check whether a course is funded: main aim only for T-Levels, always for other levels, never for a null level."""
    level = as_column(programme_level)
    return level.isNotNull() & (
        (level != T_LEVEL) | (as_column(course_aim_type) == MAIN_AIM)
    )


def planned_hours_entries(year: AcademicYear) -> Column:
    """Return an array of the hours in the enrolment's planned-hours ('PH') entries for ``year``. Nulls become 0."""
    entries = F.filter(
        "periodics",
        lambda entry: (entry.epi_type == "PH") & year.contains(entry.epi_start),
    )
    return transform(
        entries, lambda entry: coalesce(entry.epi_offthejobtraininghrs, lit(0))
    )
