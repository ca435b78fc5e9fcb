"""Student-records and timetable analytics on Apache Spark.

Every report and job is a function of ``(spark, source)`` that returns a DataFrame. ``source`` is a directory
of Parquet tables, a mapping from table name to DataFrame, or a :class:`Records` instance.
"""

from rollbook.session import build_session
from rollbook.sources.records import Records, open_records
from rollbook.sources.stored import StoredTable, TableSet

__all__ = ["Records", "StoredTable", "TableSet", "build_session", "open_records"]
