"""Streaming jobs that consume new enrolments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit

from rollbook.functions.enrolments import (
    COURSE,
    CURRENT,
    PROGRAMME,
    has_status,
    has_type,
    is_funded_under,
    is_live,
)
from rollbook.operators.skew import salted_join
from rollbook.plans.links import module_links, filter_known_modules
from rollbook.scratch import scratch_folder, stage
from rollbook.sources.records import Source, open_records
from rollbook.sources.stored import StoredTable
from rollbook.streaming.sinks import is_batch_pending, for_each_batch, upsert_stream
from rollbook.streaming.skew import pre_deduplicate_hot_keys

COURSE_COLUMNS = (
    "e_id AS course_enrolment",
    "e_parent AS programme_enrolment",
    "e_student AS student_id",
    "e_module AS course_id",
    "ei_ilraimtype",
)
PROGRAMME_COLUMNS = (
    "e_id AS programme_enrolment",
    "e_module AS programme_id",
    "e_level AS prog_level",
)
MATCH_COLUMNS = (
    "course_enrolment",
    "programme_enrolment",
    "student_id",
    "course_id",
    "programme_id",
    "prog_level",
)


def stream_activity_headcount(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the exact distinct count of current students and their latest enrolment start for each activity.

    The state holds one entry per activity and student rather than one set per activity, so a hot activity, such as
    a tutorial that all students attend, is distributed across all tasks.
    """
    records = open_records(spark, source)
    target = target or scratch_folder(spark, "headcounts")
    enrolments_df = (
        records.stream("enrolments", files_per_batch)
        .filter(has_status(CURRENT) & isnotnull("e_student"))
        .selectExpr("e_id", "e_module AS module_id", "e_student", "e_start")
    )
    hot_modules = records.hot_keys("enrolments", "e_module")
    hot_pairs = records.hot_keys("enrolments", "e_module", "e_student")
    class_links_df = filter_known_modules(module_links(records), records)

    def join_activities(df: DataFrame, column: str) -> DataFrame:
        return salted_join(df, class_links_df, ["module_id"], hot=hot_modules).select(
            "activity_id", column
        )

    # A duplicate student does not increase the count, but may have a later start date.
    headcounts_df = (
        join_activities(
            pre_deduplicate_hot_keys(
                enrolments_df, ["module_id", "e_student"], hot_pairs
            ),
            "e_student",
        )
        .dropDuplicates()
        .unionByName(
            join_activities(enrolments_df, "e_start"), allowMissingColumns=True
        )
        .groupBy("activity_id")
        .agg(
            count("e_student").cast("int").alias("no_of_students"),
            F.max("e_start").alias("latest_start"),
        )
    )
    return upsert_stream(headcounts_df, StoredTable(spark, target), ["activity_id"])


def stream_course_programme_match(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join each funded live course to its live programme exactly once, regardless of arrival order.

    All programmes seen so far are stored in ``<target>/programmes``. Only courses that arrive before their
    programme are buffered, in ``<target>/early_courses``.
    """
    records = open_records(spark, source)
    matches = StoredTable(spark, target or scratch_folder(spark, "course-matches"))
    course_state, programme_state = (
        StoredTable(spark, f"{matches.folder}/{name}")
        for name in ("early_courses", "programmes")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = stage(batch_df)
        join_key = ["programme_enrolment"]
        courses_df = (
            staged_df.filter(has_type(COURSE))
            .selectExpr(*COURSE_COLUMNS)
            .dropna(subset=join_key)
        )
        programmes_df = staged_df.filter(has_type(PROGRAMME)).selectExpr(
            *PROGRAMME_COLUMNS
        )
        all_programmes_df = (
            programme_state.read_or_empty(programmes_df.schema)
            .union(programmes_df)
            .withColumn("found", lit(True))
        )
        joined_df = stage(salted_join(courses_df, all_programmes_df, join_key, "left"))
        late_matches_df = salted_join(
            course_state.read_or_empty(courses_df.schema), programmes_df, join_key
        )
        matched_df = (
            joined_df.filter("found").drop("found").unionByName(late_matches_df)
        )
        # Write each table before the tables it is derived from, so a replayed batch produces the same rows.
        for table, df in (
            (
                matches,
                matched_df.filter(
                    is_funded_under("prog_level", "ei_ilraimtype")
                ).select(*MATCH_COLUMNS),
            ),
            (
                course_state,
                joined_df.filter("found IS NULL").select(*courses_df.columns),
            ),
            (programme_state, programmes_df),
        ):
            if is_batch_pending(table, batch_id):
                table.append(df, last_batch=batch_id)

    live_df = records.stream("enrolments", files_per_batch).filter(
        is_live(records.year) & has_type(COURSE, PROGRAMME)
    )
    required_columns = [
        "e_id",
        "e_parent",
        "e_student",
        "e_module",
        "e_type",
        "e_level",
        "ei_ilraimtype",
    ]
    for_each_batch(live_df.select(*required_columns), matches, process_batch)
    return matches.read()
