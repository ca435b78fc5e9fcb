"""Source table schemas. Record IDs have 16 digits and must never be cast to double, which can lose precision."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
FLAG = BooleanType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
HOURS = DecimalType(10, 2)


def struct_of(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def array_of_structs(**fields: DataType) -> ArrayType:
    return ArrayType(struct_of(**fields))


SCHEMAS: dict[str, StructType] = {
    # One row per year and half-term. cy_offset is the offset in years from the current year.
    "academic_years": struct_of(
        ay_startyear=INT,
        yr_session_id=ID,
        ay_start=TIME,
        ay_end=TIME,
        cy_offset=INT,
        ht_half_term=TEXT,
    ),
    # The current year's timetable slots, one row per day and lesson.
    "timeslots": struct_of(
        calendar_date=DATE,
        start_of_week=DATE,
        week_number=INT,
        lesson_num=INT,
        day_of_week=TEXT,
        start_time=TIME,
        end_time=TIME,
    ),
    # Code lookup table. lld_awardorgcode is the awarding body of a learning aim.
    "valid_codes": struct_of(
        vc_domain=TEXT, vc_code=TEXT, vc_name=TEXT, lld_awardorgcode=TEXT
    ),
    "staff": struct_of(
        staff_id=ID,
        preferred_name=TEXT,
        surname=TEXT,
        staff_reference=TEXT,
        appointments=array_of_structs(a_grade=TEXT, a_end=TIME),
    ),
    # One row per yearly offering of a programme, course or class; m_reference is stable across years. The mi_ columns
    # are planned learning hours and enrichment ("eep", "oth") hours, in total and for years 1 and 2.
    "modules": struct_of(
        m_id=ID,
        m_reference=TEXT,
        m_name=TEXT,
        m_level=TEXT,
        m_start=TIME,
        m_end=TIME,
        m_modulesession=ID,
        mi_ilrplanlearnhours=HOURS,
        mi_planlearnhoursyear1=HOURS,
        mi_planlearnhoursyear2=HOURS,
        mi_ilrplaneephours=HOURS,
        mi_planothhoursyear1=HOURS,
        mi_planothhoursyear2=HOURS,
        year_of_program=ArrayType(INT),
    ),
    # One row per weekly lesson series, spanning the start of the first lesson to the end of the last.
    "activities": struct_of(
        a_id=ID,
        a_reference=TEXT,
        a_name=TEXT,
        a_start=TIME,
        a_end=TIME,
        a_weekpattern=TEXT,
    ),
    "staff_activities": struct_of(sa_id=ID, sa_activity=ID, sa_activitystaff=ID),
    "module_activities": struct_of(ma_activity=ID, ma_activitymodule=ID),
    "class_teachers": struct_of(
        class_id=ID, staff_id=ID, class_year=INT, from_date=TIME, to_date=TIME
    ),
    # nok is next of kin, periodics are the years the student was registered, and customs are additional forms.
    "students": struct_of(
        student_id=ID,
        student_reference=TEXT,
        category=TEXT,
        student_status=TEXT,
        title=TEXT,
        surname=TEXT,
        first_name=TEXT,
        preferred_name=TEXT,
        nationality_description=TEXT,
        pd_uniquelearnerno=TEXT,
        ethnicity_description=TEXT,
        gender=TEXT,
        gender_expression=TEXT,
        previous_school=TEXT,
        dob=DATE,
        s_criminalconvflag=INT,
        s_criminalconv=TEXT,
        p_personaddress=ID,
        address=struct_of(a_name=TEXT, a_reference=TEXT, a_start=TIME, a_end=TIME),
        contact=struct_of(
            student_address=TEXT,
            student_postcode=TEXT,
            email_address=TEXT,
            home_email_address=TEXT,
            mobile_number=TEXT,
            student_home_phone=TEXT,
        ),
        nok=struct_of(
            nok_relationship=TEXT,
            nok_first_name=TEXT,
            nok_surname=TEXT,
            nok_email=TEXT,
            nok_phone=TEXT,
            nok_address=TEXT,
            nok_postcode=TEXT,
            nok2_relationship=TEXT,
            nok2_first_name=TEXT,
            nok2_surname=TEXT,
            nok2_email=TEXT,
            nok2_phone=TEXT,
            nok2_address=TEXT,
            nok2_postcode=TEXT,
        ),
        periodics=array_of_structs(spi_academicyear=INT, spi_session=ID),
        customs=array_of_structs(
            sc_id=ID,
            sc_type=TEXT,
            sc_reference1=TEXT,
            sc_reference2=TEXT,
            sc_reference3=TEXT,
            sc_number1=INT,
            sc_code1=TEXT,
            sc_code5=TEXT,
            sc_code6=TEXT,
            sc_code7=TEXT,
            sc_code8=TEXT,
        ),
        applications=array_of_structs(sa_id=ID, sa_reference=TEXT),
    ),
    # A student's enrolment on a module, under a parent enrolment. ei_q02m02 is the learning aim, ei_q17 the planned
    # end date and ei_q18m06 the actual end date.
    "enrolments": struct_of(
        e_id=ID,
        e_parent=ID,
        e_student=ID,
        e_module=ID,
        e_type=TEXT,
        e_status=TEXT,
        e_level=TEXT,
        e_reason=TEXT,
        e_start=TIME,
        e_end=TIME,
        ei_q02m02=TEXT,
        ei_q17=TIME,
        ei_q18m06=TIME,
        ei_ilraimtype=TEXT,
        periodics=array_of_structs(
            epi_type=TEXT, epi_start=TIME, epi_offthejobtraininghrs=HOURS
        ),
    ),
    # Change events. sat_id is the changed record, sat_start the event time and sat_received the arrival time.
    "audit_trail": struct_of(
        sat_id=ID, sat_action=TEXT, sat_start=TIME, sat_received=TIME
    ),
}

# Reports assume these keys are non-null and unique. The link tables and the audit trail have no primary key.
PRIMARY_KEYS = {
    "academic_years": ("ay_startyear", "ht_half_term"),
    "timeslots": ("calendar_date", "lesson_num"),
    "valid_codes": ("vc_domain", "vc_code"),
    "staff": ("staff_id",),
    "modules": ("m_id",),
    "activities": ("a_id",),
    "staff_activities": ("sa_id",),
    "students": ("student_id",),
    "enrolments": ("e_id",),
}


def project_schema(table: str, *names: str) -> StructType:
    """Return the table's declared schema, restricted to the named columns."""
    return StructType([SCHEMAS[table][name] for name in names])


def find_schema_mismatches(
    table: str, actual: StructType, expected: StructType | None = None
) -> list[str]:
    """List missing fields and type mismatches in ``actual``, ignoring extra columns, column order and name case."""
    return _find_type_mismatches(table, expected or SCHEMAS[table], actual)


def _find_type_mismatches(
    path: str, expected: DataType, actual: DataType | None
) -> list[str]:
    if actual is None:
        return [f"{path} is missing"]
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        actual_types = {field.name.lower(): field.dataType for field in actual}
        return [
            mismatch
            for field in expected
            for mismatch in _find_type_mismatches(
                f"{path}.{field.name}", field.dataType, actual_types.get(field.name)
            )
        ]
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        return _find_type_mismatches(path, expected.elementType, actual.elementType)
    return (
        []
        if expected == actual
        else [f"{path} is {actual.simpleString()}, not {expected.simpleString()}"]
    )
