"""Nightly batch job for the four scheduled reports."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from rollbook import files
from rollbook.clock import dated
from rollbook.plans.learners.form import learner_enrolment_form
from rollbook.plans.staffing.teachers import (
    teacher_activities,
    teacher_class_activities,
)
from rollbook.plans.timetable.grid import published_timetable
from rollbook.scratch import scratch_folder, scratch_scope
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.stored import StoredTable


@dataclass(frozen=True)
class Report:
    name: str
    person_column: str
    build: Callable[[Records, datetime, str], DataFrame]


REPORTS = (
    Report(
        "teacher_activities",
        "staff_id",
        lambda records, as_of, _: teacher_activities(records.spark, records, as_of),
    ),
    Report(
        "teacher_class_activities",
        "staff_id",
        lambda records, as_of, _: teacher_class_activities(
            records.spark, records, as_of
        ),
    ),
    Report(
        "learner_enrolment_form",
        "StudentID",
        lambda records, as_of, pattern: learner_enrolment_form(
            records.spark, records, as_of, pattern
        ),
    ),
    Report(
        "refresh_teacher_timetable",
        "staff_id",
        lambda records, as_of, _: published_timetable(records, as_of),
    ),
)


class NightlyRun:
    """A resumable run of the reports for one as-of timestamp, stored in ``folder`` with one table per report.

    The first attempt persists ``as_of`` and ``pattern``. Later attempts use the persisted values regardless of their
    arguments, so a run resumed the next morning still reports on a single point in time.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: datetime, pattern: str):
        self.spark = spark
        self.folder = folder
        path = f"{folder}/_run/parameters.json"
        if not files.exists(spark, path):
            files.create_json(
                spark, path, {"as_of": as_of.isoformat(), "pattern": pattern}
            )
        saved_params = files.read_json(spark, path)
        self.as_of = datetime.fromisoformat(saved_params["as_of"])
        self.pattern = saved_params["pattern"]

    def table(self, report: Report) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{report.name}")

    def unfinished(self) -> list[Report]:
        """Return the reports with no committed table. Files left by an interrupted write are ignored."""
        return [report for report in REPORTS if not self.table(report).exists]

    def attempt(self, records: Records, max_reports: int | None = None) -> None:
        """Build and write up to ``max_reports`` unfinished reports, in order."""
        pending_reports = self.unfinished()[:max_reports]
        attempt_no = 1 + sum(
            name.startswith("attempt-")
            for name in files.list_folder(self.spark, f"{self.folder}/_run")
        )
        manifest = {"reports": [report.name for report in pending_reports]}
        files.create_json(
            self.spark, f"{self.folder}/_run/attempt-{attempt_no}.json", manifest
        )
        for report in pending_reports:
            with scratch_scope(self.spark):
                report_df = report.build(records, self.as_of, self.pattern)
                self.table(report).replace(
                    report_df, attempt=attempt_no, as_of=self.as_of.isoformat()
                )

    def summary(self) -> DataFrame:
        """Return one row per report with the attempt that wrote it, its row count and its distinct person count."""
        summaries = []
        for report in REPORTS:
            table = self.table(report)
            summaries.append(
                table.read().agg(
                    lit(report.name).alias("job"),
                    lit(table.notes["attempt"]).alias("attempt"),
                    count("*").alias("row_count"),
                    count_distinct(report.person_column).alias("people"),
                )
            )
        return reduce(DataFrame.unionByName, summaries)


@dated
def nightly_reporting_run(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    pattern: str | None = None,
    target: str | None = None,
    reports_per_attempt: int = len(REPORTS),
) -> DataFrame:
    """Write the two teacher reports, the enrolment form and the timetable for ``as_of``, and return a summary.

    Each attempt writes up to ``reports_per_attempt`` reports. Progress is read only from ``target``, so calling this
    again after a failure or interruption resumes the run. Use a new ``target`` for each night.
    """
    if reports_per_attempt < 1:
        raise ValueError("an attempt must store at least one report")
    records = open_records(spark, source)
    records.check_schemas()
    target = target or scratch_folder(spark, "nightly")
    pattern = pattern or records.year.application_pattern
    while (run := NightlyRun(spark, target, as_of, pattern)).unfinished():
        run.attempt(records, reports_per_attempt)
    return run.summary()
