"""Live courses under live programmes, with their learning aims and planned hours."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    explode_outer,
    grouping_id,
    isnull,
    when,
)

from rollbook.functions.dates import days_between
from rollbook.functions.enrolments import (
    COURSE,
    PROGRAMME,
    T_LEVEL,
    has_type,
    is_funded_under,
    is_live,
    planned_hours_entries,
)
from rollbook.functions.nulls import fill_null
from rollbook.functions.periods import AcademicYear
from rollbook.operators.lookups import decode
from rollbook.operators.skew import left_join_skewed_right
from rollbook.plans.learners.history import first_year_started
from rollbook.sources.records import Records, Source, open_records

MODULE_COLUMNS = (
    "ProgrammeId",
    "ProgrammeModuleName",
    "ProgrammeModuleReference",
    "ProgrammeStart",
    "ProgrammeEnd",
    "ProgActualEnd",
    "CourseId",
    "CourseModuleName",
    "CourseModuleReference",
    "CourseStart",
    "CourseEnd",
)
AIM_COLUMNS = (
    "LearningAimAwardingOrganisationCode",
    "LearningAimTitle",
    "A09Q02M02LearningAimReference",
    "ModuleName",
)
HOURS_COLUMNS = (
    "ILRPlannedLearningHours",
    "PLHYear1",
    "PLHYear2",
    "ILRPlannedEmployabilityEnrichmentAndPastoralHours",
    "EEPHoursYear1",
    "EEPHoursYear2",
)


def programme_courses(spark: SparkSession, source: Source) -> DataFrame:
    """Return live course enrolments under live programme enrolments, with module details for both.

    For T-Levels, only the main aim is included. ``prog_offset`` is the programme's start year minus the year of
    the course's session.
    """
    courses = live_courses(open_records(spark, source))
    return courses.select(
        "enrolment_id",
        "StudentID",
        "prog_level",
        *MODULE_COLUMNS,
        "prog_start_year",
        "prog_offset",
    )


def course_learning_aims(spark: SparkSession, source: Source) -> DataFrame:
    """Return each live course's learning aim, title and awarding body, resolved from programme and course values."""
    records = open_records(spark, source)
    return with_learning_aims(live_courses(records), records).select(
        "enrolment_id", "StudentID", *AIM_COLUMNS
    )


def course_planned_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return six planned-hours measures per live course; T-Level courses get one row per hours entry."""
    records = open_records(spark, source)
    return with_planned_hours(live_courses(records), records.year).select(
        "enrolment_id", "StudentID", *HOURS_COLUMNS
    )


def course_fee_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return each live course's session, duration, programme planned end and fee change reason for the fees office."""
    return live_courses(open_records(spark, source)).select(
        "enrolment_id",
        "StudentID",
        "CourseId",
        "session_year",
        "enrolment_days",
        "planned_end",
        "reason_for_fee_change",
    )


def hours_by_study_year(spark: SparkSession, source: Source) -> DataFrame:
    """Map each course's hours from programme years to the student's first, second and third years of study."""
    records = open_records(spark, source)
    courses = with_planned_hours(live_courses(records), records.year)
    student_courses = left_join_courses(
        first_year_started(spark, records), courses, records
    )
    return student_courses.select(
        "StudentID",
        "enrolment_id",
        "student_offset",
        "prog_offset",
        *study_year_hours(),
    )


def planned_hours_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up planned learning hours by programme start year, level and programme, with subtotals.

    Each course is counted once, using its maximum hours entry. ``depth`` is the number of grouping columns.
    """
    records = open_records(spark, source)
    rollup_cols = ("prog_start_year", "prog_level", "ProgrammeId")
    return (
        with_planned_hours(keep_max_hours_entry(live_courses(records)), records.year)
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("courses"),
            count_distinct("StudentID").alias("students"),
            F.sum("ILRPlannedLearningHours").alias("learning_hours"),
        )
        .select("depth", *rollup_cols, "courses", "students", "learning_hours")
    )


def live_courses(records: Records) -> DataFrame:
    """Return one wide row per funded live course of a live programme. Spark prunes columns a report does not use."""
    live_enrolments = records["enrolments"].filter(is_live(records.year))
    programmes = live_enrolments.filter(has_type(PROGRAMME)).select(
        col("e_id").alias("programme_enrolment"),
        col("e_module").alias("ProgrammeId"),
        col("e_level").alias("prog_level"),
        col("ei_q02m02").alias("prog_aim"),
        col("ei_q17").alias("planned_end"),
        col("ei_q18m06").alias("ProgActualEnd"),
        records.calendar.year_of("e_start").alias("prog_start_year"),
        when(col("e_level") == T_LEVEL, planned_hours_entries(records.year)).alias(
            "hours_entries"
        ),
    )
    courses = live_enrolments.filter(has_type(COURSE)).select(
        col("e_id").alias("enrolment_id"),
        col("e_parent").alias("programme_enrolment"),
        col("e_student").alias("StudentID"),
        col("e_module").alias("CourseId"),
        col("ei_q02m02").alias("course_aim"),
        col("ei_ilraimtype").alias("course_aim_type"),
        col("e_reason").alias("reason_for_fee_change"),
        days_between("e_start", "e_end").alias("enrolment_days"),
    )
    programmes = programmes.filter("prog_start_year IS NOT NULL").join(
        _prefix_module_columns(records, "Programme"), "ProgrammeId"
    )
    return (
        courses.join(programmes, "programme_enrolment")
        .filter(is_funded_under("prog_level", "course_aim_type"))
        .join(_prefix_module_columns(records, "Course"), "CourseId")
        .withColumn("session_year", records.calendar.year_of_session("CourseSession"))
        .withColumn("prog_offset", col("prog_start_year") - col("session_year"))
    )


def left_join_courses(
    students: DataFrame, courses: DataFrame, records: Records
) -> DataFrame:
    """Left join students to courses; a student without courses gets one row with null course columns."""
    return left_join_skewed_right(
        students, courses, ["StudentID"], records.hot_keys("enrolments", "e_student")
    )


def with_learning_aims(courses: DataFrame, records: Records) -> DataFrame:
    """Add ``AIM_COLUMNS``. Aims missing from the ``valid_codes`` lookup table are treated as null."""
    programme_aim_cols = {
        "known_prog_aim": "vc_code",
        "LearningAimAwardingOrganisationCode": "lld_awardorgcode",
    }
    course_aim_cols = {"known_course_aim": "vc_code", "course_aim_title": "vc_name"}
    courses = decode(
        courses, records["valid_codes"], "learningaim", "prog_aim", programme_aim_cols
    )
    courses = decode(
        courses, records["valid_codes"], "learningaim", "course_aim", course_aim_cols
    )
    course_aim_title = when(isnull("known_prog_aim"), col("course_aim_title"))
    return courses.withColumns(
        {
            "LearningAimTitle": coalesce(course_aim_title, "CourseModuleName"),
            "A09Q02M02LearningAimReference": coalesce(
                "known_prog_aim", "known_course_aim"
            ),
            "ModuleName": coalesce("ProgrammeModuleName", "CourseModuleName"),
        }
    )


def with_planned_hours(courses: DataFrame, year: AcademicYear) -> DataFrame:
    """Add ``HOURS_COLUMNS``, in whole hours.

    T-Level learning hours come from the enrolment and are assigned to year 1 or 2 by programme start year.
    All other hours come from the modules, where the programme's value takes precedence if it is positive.
    """

    def resolve_module_hours(measure: str) -> Column:
        programme_hours = col(f"Programme{measure}")
        return when(programme_hours > 0, programme_hours).otherwise(
            col(f"Course{measure}")
        )

    def choose_by_level(t_level_hours: Column, default_hours: Column) -> Column:
        return when(col("prog_level") == T_LEVEL, t_level_hours).otherwise(
            default_hours
        )

    entry = col("hours_entry")
    prog_start_year = col("prog_start_year")
    hours = {
        "ILRPlannedLearningHours": choose_by_level(entry, col("CourseLearning")),
        "PLHYear1": choose_by_level(
            when(prog_start_year == year.start_year, entry),
            resolve_module_hours("Learning1"),
        ),
        "PLHYear2": choose_by_level(
            when(prog_start_year < year.start_year, entry),
            resolve_module_hours("Learning2"),
        ),
        "ILRPlannedEmployabilityEnrichmentAndPastoralHours": col("ProgrammeEnrichment"),
        "EEPHoursYear1": resolve_module_hours("Other1"),
        "EEPHoursYear2": resolve_module_hours("Other2"),
    }
    return courses.withColumn(
        "hours_entry", explode_outer("hours_entries")
    ).withColumns(
        {name: fill_null(value, 0).cast("int") for name, value in hours.items()}
    )


def keep_max_hours_entry(courses: DataFrame) -> DataFrame:
    """Keep only the maximum hours entry, so a T-Level with several entries does not duplicate its course row."""
    return courses.withColumn("hours_entries", array(array_max("hours_entries")))


def study_year_hours() -> list[Column]:
    """Build ``adj_PLH1`` to ``adj_EEP3``: learning and other hours by the student's year of study."""
    student_offset = col("student_offset")
    prog_offset = col("prog_offset")
    columns = []
    for hours_type, col_prefix in (("PLH", "PLHYear"), ("EEP", "EEPHoursYear")):
        year1_hours = col(f"{col_prefix}1")
        year2_hours = col(f"{col_prefix}2")
        current_year_hours = when(prog_offset == 0, year1_hours).otherwise(year2_hours)
        columns += [
            when(prog_offset == student_offset, year1_hours)
            .otherwise(0)
            .alias(f"adj_{hours_type}1"),
            when(student_offset < 0, current_year_hours)
            .otherwise(0)
            .alias(f"adj_{hours_type}2"),
            when(student_offset < -1, current_year_hours)
            .otherwise(0)
            .alias(f"adj_{hours_type}3"),
        ]
    return columns


def _prefix_module_columns(records: Records, prefix: str) -> DataFrame:
    """Alias the module columns with ``prefix`` so the table can be joined twice without name collisions."""
    aliases = {
        "m_id": "Id",
        "m_name": "ModuleName",
        "m_reference": "ModuleReference",
        "m_start": "Start",
        "m_end": "End",
        "m_modulesession": "Session",
        "mi_ilrplanlearnhours": "Learning",
        "mi_planlearnhoursyear1": "Learning1",
        "mi_planlearnhoursyear2": "Learning2",
        "mi_ilrplaneephours": "Enrichment",
        "mi_planothhoursyear1": "Other1",
        "mi_planothhoursyear2": "Other2",
    }
    return records["modules"].selectExpr(
        *(f"{column} AS {prefix}{alias}" for column, alias in aliases.items())
    )
