"""The current year's student cohort and the student-level columns of the enrolment form.

Periodic records, custom forms and applications are array columns on the student row, so reading them takes a
single scan of the students table and no shuffle.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    nullif,
    when,
)

from rollbook.clock import dated
from rollbook.functions.dates import age_at, moment
from rollbook.functions.nulls import count_entries, fill_null
from rollbook.functions.periods import AcademicYear
from rollbook.functions.text import (
    flag_label,
    concat_ws_strict,
    matches_pattern,
    strip_prefix,
)
from rollbook.operators.lookups import decode
from rollbook.sources.records import Records, Source, open_records

# Applicants and current students belong to the cohort, unless they are in one of these categories.
COHORT_STATUSES = ("0", "1")
EXCLUDED_CATEGORIES = ("IAP", "TEST", "APR", "BDU", "PRO")

# The supplementary application form's type code, its coded field numbers, and the stored value of a checked box.
APPLICATION_FORM = "AddApp"
CUSTOM_CODE_NUMBERS = (1, 5, 6, 7, 8)
CHECKBOX_CHECKED = -1

ETHNICITY_CODE_LENGTH = 5

PROFILE_COLUMNS = (
    "StudentID",
    "AcademicYear",
    "SessionId",
    "StudentReference",
    "StudentCategory",
    "Title",
    "StudentSurname",
    "StudentForenames",
    "StudentPreferredName",
    "StudentNationality",
    "ULN",
    "EthnicOrigin",
    "StudentGender",
    "StudentPreferredGender",
    "PreviousSchoolName",
    "DateOfBirth",
    "Age",
)
FLAG_COLUMNS = (
    "UKResidency",
    "OutsideUK",
    "VisaRestrict",
    "EHCP",
    *(f"Custom Code {n}" for n in CUSTOM_CODE_NUMBERS),
)


@dated
def student_cohort(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return this year's current students and applicants, with decoded gender, ethnic origin and age.

    One row per periodic record of the current year, so a student who has two appears twice.
    """
    records = open_records(spark, source)
    profiles = with_profile(cohort_students(records), records, as_of)
    return explode_periodic_records(profiles, records.year).select(*PROFILE_COLUMNS)


def application_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return residency, visa and support-plan flags, and five decoded codes, from the cohort's application forms.

    One row per ``student_cohort`` row and form. An unanswered question defaults to 'No'.
    """
    records = open_records(spark, source)
    students = explode_periodic_records(cohort_students(records), records.year)
    forms = with_application_flags(
        students.withColumn("form", explode(application_forms())), records
    )
    return forms.select(
        col("student_id").alias("StudentID"),
        col("form.sc_id").alias("custom_id"),
        *FLAG_COLUMNS,
    )


def applications_for_year(
    spark: SparkSession, source: Source, pattern: str
) -> DataFrame:
    """Return applications, across all students, whose reference fully matches a year pattern such as '24/%'."""
    students = open_records(spark, source)["students"]
    applications = students.select("student_id", inline(applications_matching(pattern)))
    return applications.selectExpr(
        "student_id AS StudentID",
        "sa_id AS ApplicationId",
        "sa_reference AS ApplicationReference",
    )


def student_contact_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten each student's label, conviction details, contact details and two next of kin into one row."""
    students = open_records(spark, source)["students"]
    return students.select(col("student_id").alias("StudentID"), *contact_columns())


@dated
def cohort_demographics(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Aggregate the cohort over a cube of gender, ethnic origin and age band for equality monitoring.

    Missing values become 'Unknown', so a null always marks a subtotal. ``share`` is the fraction of the whole cohort.
    """
    records = open_records(spark, source)
    cohort = cohort_students(records)
    age = col("Age")
    dimensions = {
        "gender": nullif("StudentGender", lit("")),
        "ethnic_origin": nullif("EthnicOrigin", lit("")),
        "age_band": when(age < 19, "under 19")
        .when(age < 25, "19-24")
        .when(age >= 25, "25+"),
    }
    return (
        with_profile(cohort, records, as_of)
        .select(
            *(
                fill_null(value, "Unknown").alias(name)
                for name, value in dimensions.items()
            ),
            has_support_plan().alias("supported"),
        )
        .cube(*dimensions)
        .agg(
            count("*").alias("students"),
            count_if("supported").alias("with_support_plan"),
        )
        .withColumn("share", col("students") / cohort.agg(count("*")).scalar())
    )


def cohort_students(records: Records) -> DataFrame:
    """Filter the students table to this year's cohort, with one row per student."""
    return records["students"].filter(
        col("student_status").isin(*COHORT_STATUSES)
        & ~col("category").isin(*EXCLUDED_CATEGORIES)
        & (count_entries(periodic_records(records.year)) > 0)
    )


def periodic_records(year: AcademicYear) -> Column:
    """Return the student's periodic records that match the start year and session of ``year``."""
    return F.filter(
        "periodics",
        lambda entry: (entry.spi_academicyear == year.start_year)
        & (entry.spi_session == year.session_id),
    )


def explode_periodic_records(students: DataFrame, year: AcademicYear) -> DataFrame:
    return students.withColumn("_periodic", explode(periodic_records(year))).drop(
        "_periodic"
    )


def application_forms() -> Column:
    return F.filter("customs", lambda form: form.sc_type == APPLICATION_FORM)


def applications_matching(pattern: str) -> Column:
    return F.filter(
        "applications",
        lambda application: matches_pattern(application.sa_reference, pattern),
    )


def has_support_plan() -> Column:
    return (
        count_entries(
            application_forms(), lambda form: form.sc_number1 == CHECKBOX_CHECKED
        )
        > 0
    )


def with_profile(students: DataFrame, records: Records, as_of: datetime) -> DataFrame:
    """Add ``PROFILE_COLUMNS`` to rows of the students table."""
    profiles = students.withColumns(
        {
            "StudentID": col("student_id"),
            "AcademicYear": lit(records.year.start_year),
            "SessionId": lit(records.year.session_id).cast("long"),
            "StudentReference": col("student_reference"),
            "StudentCategory": col("category"),
            "StudentSurname": col("surname"),
            "StudentForenames": col("first_name"),
            "StudentPreferredName": col("preferred_name"),
            "StudentNationality": col("nationality_description"),
            "ULN": col("pd_uniquelearnerno"),
            "EthnicOrigin": strip_prefix(
                "ethnicity_description", ETHNICITY_CODE_LENGTH
            ),
            "PreviousSchoolName": col("previous_school"),
            "DateOfBirth": col("dob"),
            "Age": age_at("dob", moment(as_of)),
        }
    ).withColumnRenamed("title", "Title")
    codes = records["valid_codes"]
    profiles = decode(profiles, codes, "gender", "gender", "StudentGender")
    return decode(
        profiles,
        codes,
        "genderexpression",
        "gender_expression",
        "StudentPreferredGender",
    )


def with_application_flags(df: DataFrame, records: Records) -> DataFrame:
    """Add ``FLAG_COLUMNS`` from the application form in the ``form`` column; they are null if ``form`` is null."""
    form = col("form")
    flags = {
        "UKResidency": flag_label(form.sc_reference1 == "Y", "Yes", "No"),
        "OutsideUK": flag_label(form.sc_reference2 == "Y", "Yes", "No"),
        "VisaRestrict": flag_label(form.sc_reference3 == "Y", "Yes", "No"),
        "EHCP": flag_label(form.sc_number1 == CHECKBOX_CHECKED, "Y", "N"),
    }
    df = df.withColumns(
        {name: when(form.isNotNull(), flag) for name, flag in flags.items()}
    )
    for n in CUSTOM_CODE_NUMBERS:
        df = decode(
            df,
            records["valid_codes"],
            f"studentcode{n}",
            form[f"sc_code{n}"],
            f"Custom Code {n}",
        )
    return df


def student_label() -> Column:
    """Build a display label such as 'Sam Lee (0012345)', or null if any component is null."""
    return concat(
        "preferred_name", lit(" "), "surname", lit(" ("), "student_reference", lit(")")
    )


def contact_columns() -> list[Column]:
    return [
        student_label().alias("StudentLabel"),
        fill_null("s_criminalconvflag", 0).alias("ConvictionFlag"),
        fill_null("s_criminalconv", "").alias("ConvictionDate"),
        col("contact.student_address").alias("StudentAddress"),
        col("contact.student_postcode").alias("StudentPostcode"),
        col("contact.email_address").alias("StudentCollegeEmail"),
        col("contact.home_email_address").alias("StudentEmailAddress"),
        col("contact.mobile_number").alias("StudentMobileNumber"),
        col("contact.student_home_phone").alias("StudentHomeNumber"),
        *_next_of_kin_columns("nok.nok", "NOK1"),
        *_next_of_kin_columns("nok.nok2", "NOK2"),
    ]


def _next_of_kin_columns(field_prefix: str, alias_prefix: str) -> list[Column]:
    return [
        col(f"{field_prefix}_relationship").alias(f"{alias_prefix}_Relation"),
        concat_ws_strict(
            " ", f"{field_prefix}_first_name", f"{field_prefix}_surname"
        ).alias(f"{alias_prefix}_Name"),
        col(f"{field_prefix}_email").alias(f"{alias_prefix}_EmailAddress"),
        col(f"{field_prefix}_phone").alias(f"{alias_prefix}_Number"),
        col(f"{field_prefix}_address").alias(f"{alias_prefix}_PostalAddress"),
        col(f"{field_prefix}_postcode").alias(f"{alias_prefix}_Postcode"),
    ]
