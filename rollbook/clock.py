"""Run timestamp helpers. A job uses a single ``as_of`` throughout, so reruns with that value are reproducible."""

import inspect
from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import wraps

from pyspark.sql import DataFrame


def now() -> datetime:
    """Return the current local time. It is timezone-naive, like all timestamps in the records."""
    return datetime.now()


def get_week_start(as_of: datetime) -> date:
    """Return the Monday of the week containing ``as_of``."""
    return as_of.date() - timedelta(days=as_of.weekday())


def dated(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job so that ``as_of`` defaults to the current time, read once per call."""
    signature = inspect.signature(job)

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        bound = signature.bind(*args, **kwargs)
        bound.arguments["as_of"] = bound.arguments.get("as_of") or now()
        return job(*bound.args, **bound.kwargs)

    return wrapper
