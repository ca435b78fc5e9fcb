"""Job parameters that match the reference SQL statements. The clock is frozen at ``AS_OF`` during tests."""

from datetime import date, datetime, timedelta
from functools import partial

from rollbook.catalog import catalog
from rollbook.plans.timetable.lessons import week_pattern_dates

AS_OF = datetime(2025, 1, 15, 12)
AUTUMN_CENSUS = datetime(2024, 10, 16, 12)
RETENTION_CUTOFF = datetime(2023, 8, 1)
OPENING_DAY = date(2024, 9, 4)

# Run times: today, a backdated run, next week and its rerun, and a date past the end of the timetable grid.
AS_OF_SEQUENCE = (
    AS_OF,
    AUTUMN_CENSUS,
    AS_OF + timedelta(weeks=1),
    AS_OF + timedelta(weeks=1),
    datetime(2025, 8, 6, 12),
)

PARAMETERS = {
    "applications_for_year": {"pattern": "24/%"},
    "module_roll_upsert": {"opening_day": OPENING_DAY},
    "nightly_reporting_run": {"reports_per_attempt": 2},
    "purge_expired_learners": {"cutoff": RETENTION_CUTOFF},
    "timetable_key_violations": {"as_of": AUTUMN_CENSUS},
    "timetable_refresh_sequence": {"moments": AS_OF_SEQUENCE},
}


def job(name: str):
    """Return the named job as a callable taking ``(spark, source)``."""
    if name == "refresh_timetable_from_map":
        return lambda spark, source: catalog()[name](
            spark, source, week_pattern_dates(spark, source)
        )
    return partial(catalog()[name], **PARAMETERS.get(name, {}))
