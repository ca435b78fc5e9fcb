"""Job validation errors. A job that fails validation leaves its stored tables unchanged."""


class JobValidationError(Exception):
    """The inputs violate a precondition of the job."""


class SchemaMismatchError(JobValidationError):
    """A declared column is missing from a source table or has a different data type."""


class NotStreamableError(JobValidationError):
    """A table that a job must read as a stream was given as a batch DataFrame."""


class CalendarError(JobValidationError):
    """The calendar does not uniquely identify the year or week that the job needs."""


class KeyConstraintError(JobValidationError):
    """Rows violate a uniqueness or completeness constraint."""


class LookupTooLargeError(JobValidationError):
    """A table that is expected to be small, such as the calendar, exceeds its size limit."""


class WriteConflictError(JobValidationError):
    """Another run has already written to the same output."""
