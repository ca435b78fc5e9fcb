"""Small college datasets for the tests. All names, numbers and addresses are synthetic."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rollbook.sources.schemas import SCHEMAS
from tests.sample_run import AS_OF

YEAR_START = datetime(2024, 8, 1)
YEAR_END = datetime(2025, 7, 31, 23, 59, 59)
EVERY_WEEK = "1" * 53
TICK = timedelta(microseconds=1)

# Odd IDs above 2**53 lose precision when cast to double.
FIRST_ID = 9_100_000_000_000_001


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def academic_years() -> list[dict]:
    return [
        {
            "ay_startyear": year,
            "yr_session_id": year * 10 + 1,
            "ay_start": YEAR_START.replace(year=year),
            "ay_end": YEAR_END.replace(year=year + 1),
            "cy_offset": year - 2024,
            "ht_half_term": half_term,
        }
        for year in range(2021, 2026)
        for half_term in ("AU1", "SP1")
    ]


def timeslots(
    first=date(2025, 1, 6), last=date(2025, 2, 2), hours=((9, 10), (10, 11), (11, 12))
) -> list[dict]:
    days = [first + timedelta(days=n) for n in range((last - first).days + 1)]
    return [
        {
            "calendar_date": day,
            "start_of_week": day - timedelta(days=day.weekday()),
            "week_number": (day - date(2024, 7, 29)).days // 7 + 1,
            "lesson_num": lesson_num,
            "day_of_week": f"{day:%a}",
            "start_time": datetime.combine(day, time.min) + timedelta(hours=start),
            "end_time": datetime.combine(day, time.min) + timedelta(hours=end),
        }
        for day in days
        for lesson_num, (start, end) in enumerate(hours, start=1)
    ]


def student(student_id: int, **columns) -> dict:
    """Build a student row in the current academic year's cohort."""
    periodics = [{"spi_academicyear": 2024, "spi_session": 20241}]
    return {
        "student_id": student_id,
        "student_status": "1",
        "category": "FTY",
        "periodics": periodics,
        **columns,
    }


def enrolment(
    e_id: int, e_type: str, e_student: int | None, e_module: int | None, **columns
) -> dict:
    """Build an active enrolment row that starts in the autumn of the current academic year."""
    keys = {
        "e_id": e_id,
        "e_type": e_type,
        "e_student": e_student,
        "e_module": e_module,
    }
    return {
        **keys,
        "e_status": "1",
        "e_level": "L3",
        "e_start": at("2024-09-02"),
        **columns,
    }


def activity(a_id: int, start: str, end: str, pattern: str = EVERY_WEEK) -> dict:
    return {
        "a_id": a_id,
        "a_reference": f"A{a_id}",
        "a_start": at(start),
        "a_end": at(end),
        "a_weekpattern": pattern,
    }


def write_rows(path: Path, table: str, rows: list) -> None:
    """Write rows to a Parquet file. Each row is a dict (missing columns become null) or a tuple of all columns."""
    schema = to_arrow_schema(SCHEMAS[table])
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list) -> str:
    """Write each source table as a Parquet directory. Omitted tables are empty, except academic years and timeslots."""
    tables = {"academic_years": academic_years(), "timeslots": timeslots(), **tables}
    for name in SCHEMAS:
        append_file(folder, name, tables.get(name, []))
    return str(folder)


def append_file(folder, table: str, rows: list) -> None:
    """Append rows to a table as a new part file."""
    table_folder = Path(folder) / f"{table}.parquet"
    write_rows(
        table_folder / f"part-{len(list(table_folder.glob('*'))):03d}.parquet",
        table,
        rows,
    )


def generate_messy_tables(
    seed: int = 1, keep_timetable_keys: bool = False
) -> dict[str, list]:
    """Generate tables with frequent nulls, duplicates, extra whitespace, boundary timestamps and dangling foreign keys.

    Foreign keys are skewed: one value accounts for about a third of the rows. With ``keep_timetable_keys``,
    staff-activity links are deduplicated and each activity has at most one class, so the timetable reload
    passes validation.
    """
    return _MessyTableGenerator(seed).tables(keep_timetable_keys)


class _MessyTableGenerator:
    NAMES = [
        "Lee",
        " lee ",
        "LEE",
        "Zoë",
        "Zoë",
        "Ng",
        "O'Hara",
        "Ångström",
        "李",
        "😀",
        "ｚ",
        "a|b",
        "",
        " ",
        None,
    ]
    PHONES = ["0000 111", "0000222", "n/a", "٣", "", "  ", None]
    BOUNDARIES = [
        YEAR_START,
        YEAR_START - TICK,
        YEAR_END,
        YEAR_END + TICK,
        AS_OF,
        AS_OF - TICK,
        AS_OF + TICK,
    ]

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        sizes = {
            "staff": 9,
            "modules": 36,
            "activities": 110,
            "students": 70,
            "enrolments": 700,
            "addresses": 25,
        }
        self.ids = {
            name: [FIRST_ID + 10_000 * n + i for i in range(sizes[name])]
            for n, name in enumerate(sizes)
        }

    def tables(self, keep_timetable_keys: bool) -> dict[str, list]:
        staff_links = [
            (self.link("activities"), self.link("staff")) for _ in range(260)
        ]
        module_links = [
            (self.link("activities"), self.link("modules")) for _ in range(230)
        ]
        if keep_timetable_keys:
            staff_links = list(dict.fromkeys(staff_links))
            class_by_activity = dict(module_links)
            module_links = [(a_id, class_by_activity[a_id]) for a_id, _ in module_links]
        audit_rows = [self.audit_row() for _ in range(900)]
        slot_hours = ((0.5, 2), (9, 10), (10, 11), (11.25, 12), (18.5, 21), (23, 24.25))
        return {
            "timeslots": timeslots(date(2024, 10, 7), date(2025, 4, 6), slot_hours),
            "valid_codes": self.valid_codes(),
            "staff": [self.staff_member(key) for key in self.ids["staff"]],
            "modules": [self.module(key) for key in self.ids["modules"]],
            "activities": [self.activity(key) for key in self.ids["activities"]],
            "staff_activities": [
                (FIRST_ID + 90_000 + n, *link) for n, link in enumerate(staff_links)
            ],
            "module_activities": module_links,
            "class_teachers": [self.assignment() for _ in range(110)],
            "students": [self.student(key) for key in self.ids["students"]],
            "enrolments": [self.enrolment(key) for key in self.ids["enrolments"]]
            + self.twin_classes(),
            "audit_trail": audit_rows + audit_rows[::9],
        }

    def pick(self, *options):
        return self.random.choice(options)

    def usually(self, value, *alternatives):
        return value if self.random.random() < 0.8 else self.pick(*alternatives, None)

    def link(self, table: str) -> int | None:
        ids = self.ids[table]
        return self.random.choices(
            [ids[0], self.pick(*ids), ids[-1] + self.pick(1, 2), None], [33, 59, 4, 4]
        )[0]

    def entries(self, factory) -> list | None:
        items = [self.usually(factory()) for _ in range(self.pick(0, 1, 1, 2, 3))]
        return self.usually(items, items * 2)

    def moment(self, first: str, last: str) -> datetime | None:
        day = at(first) + timedelta(
            days=self.random.randrange((at(last) - at(first)).days + 1)
        )
        time_of_day = timedelta(
            minutes=self.pick(0, 0, 90, 725, 1439),
            microseconds=self.pick(0, 0, 59_999_999),
        )
        return self.usually(day + time_of_day, *self.BOUNDARIES)

    def hours(self) -> Decimal | None:
        typical_hours = Decimal(self.random.randrange(1, 90_000)) / 100
        return self.usually(typical_hours, Decimal(0), Decimal("-7.75"), Decimal("0.5"))

    def valid_codes(self) -> list[tuple]:
        domains = [
            "gender",
            "genderexpression",
            *(f"studentcode{n}" for n in (1, 5, 6, 7, 8)),
        ]
        return [
            *(
                (domain, code, name, None)
                for domain in domains
                for code, name in zip("FMX", [domain, "", None])
            ),
            *(
                ("level", code, name, None)
                for code, name in [("L2", None), ("L3", "Advanced"), ("TL", "Advanced")]
            ),
            ("learningaim", "A1", "First aim", "BOARD"),
            ("learningaim", "A2", None, None),
        ]

    def staff_member(self, key: int) -> tuple:
        def make_appointment():
            return {
                "a_grade": self.usually("TE", "te", "TE ", "SU"),
                "a_end": self.moment("2024-12-01", "2025-06-01"),
            }

        appointments = self.pick(
            [make_appointment(), make_appointment()], self.entries(make_appointment)
        )
        return (
            key,
            self.pick(*self.NAMES),
            self.pick(*self.NAMES),
            self.usually(f"T{key % 100}"),
            appointments,
        )

    def module(self, key: int) -> tuple:
        return (
            key,
            self.usually(self.pick("R1", "R1", "R2", "R3", "R4"), "r1"),
            self.pick(*self.NAMES),
            self.usually(self.pick("L2", "L3", "TL"), "l3", "L9"),
            self.moment("2024-08-01", "2024-12-01"),
            self.moment("2024-11-01", "2025-07-01"),
            self.usually(self.pick(20241, 20241, 20231, 20221), 7),
            *(self.hours() for _ in range(6)),
            self.entries(lambda: self.pick(1, 2)),
        )

    def activity(self, key: int) -> tuple:
        # Many activities start near the Sunday/Monday boundary, and 01:30 falls in the spring daylight saving gap.
        monday = at("2024-07-15") + timedelta(weeks=self.random.randrange(30))
        minute = self.pick(0, 20, 90, 540, 540, 570, 600, 615, 1110, 1380, 1439)
        day = monday + timedelta(days=self.pick(0, 0, 2, 3, 6, 6))
        start = day + timedelta(minutes=minute, microseconds=self.pick(0, 30_500_700))
        duration = timedelta(
            minutes=self.pick(0, 1, 45, 60, 60, 120, 200, 1439),
            seconds=self.pick(0, 0, -20, 45),
        )
        end = start + timedelta(weeks=self.pick(-1, 0, 12, 25, 40, 40, 70)) + duration
        pattern = "".join(
            self.random.choices("10", [4, 1], k=self.pick(30, 53, 53, 80))
        )
        return (
            key,
            self.usually(f"A{key % 50}"),
            self.pick(*self.NAMES),
            self.usually(start, start, start, YEAR_START, AS_OF),
            self.usually(end, end, end, AS_OF, at("2025-01-20"), YEAR_END + TICK),
            self.usually(pattern, "", "0" * 53, "1😀 x\n" + pattern),
        )

    def assignment(self) -> tuple:
        dates = self.moment("2024-08-01", "2025-02-01"), self.moment(
            "2024-11-01", "2025-06-01"
        )
        return (
            self.link("modules"),
            self.link("staff"),
            self.usually(2024, 2023),
            *dates,
        )

    def student(self, key: int) -> dict:
        def pick_code():
            return self.pick("F", "F", "M", "X", "f", "F ", None)

        def make_form():
            answers = {
                f"sc_reference{n}": self.pick("Y", "N", "y", None) for n in (1, 2, 3)
            }
            codes = {f"sc_code{n}": pick_code() for n in (1, 5, 6, 7, 8)}
            base_fields = {
                "sc_type": self.usually("AddApp", "addapp"),
                "sc_number1": self.pick(-1, 0, 1, None),
            }
            return {
                "sc_id": self.random.randrange(99),
                **base_fields,
                **answers,
                **codes,
            }

        def make_application():
            reference = self.usually(
                self.pick("24/1", "24/", "23/7", "24/a\nb"), " 24/1", "2024/1", "24-1"
            )
            return {"sa_id": self.random.randrange(99), "sa_reference": reference}

        def make_periodic():
            return {
                "spi_academicyear": self.usually(2024, 2023),
                "spi_session": self.usually(20241),
            }

        def make_string_fields(struct_col: str) -> dict:
            return {
                name: self.pick(*self.PHONES)
                for name in SCHEMAS["students"][struct_col].dataType.names
            }

        address = {
            "a_name": self.pick(*self.NAMES),
            "a_start": self.pick(None, self.moment("2020-01-01", "2025-03-01")),
            "a_end": self.pick(None, None, self.moment("2024-12-01", "2025-03-01")),
        }
        email = self.usually(
            f"{self.pick('p', 'P', ' p')}{self.random.randrange(90)}@post.example",
            "",
            " ",
        )
        return {
            **{
                name: self.pick(*self.NAMES)
                for name in ("title", "surname", "first_name", "preferred_name")
            },
            "student_id": key,
            "student_reference": self.usually(f"{key % 1000:07d}"),
            "category": self.usually("FTY", "TEST", "test", "PRO"),
            "student_status": self.usually(self.pick("0", "1"), "1", "2", "1 "),
            "pd_uniquelearnerno": self.usually(
                f"{self.random.randrange(150):010d}", "9999999999", " 9999999999", ""
            ),
            "ethnicity_description": self.pick(
                "31 - First  ", "32 - Ökonomi", "😀😀😀😀😀x", "abc", "33 -     ", None
            ),
            "gender": pick_code(),
            "gender_expression": pick_code(),
            "previous_school": self.pick(
                "Hill School", " hill school ", "Vale", "", None
            ),
            "dob": self.pick(
                date(2004, 2, 29),
                date(2006, 1, 15),
                date(2006, 1, 16),
                date(2000, 1, 15),
                None,
            ),
            "s_criminalconvflag": self.pick(-1, 0, None),
            "s_criminalconv": self.pick("2020-01-01", None),
            "p_personaddress": self.link("addresses"),
            "address": self.usually(address, {}),
            "contact": self.usually(
                {**make_string_fields("contact"), "home_email_address": email}, {}
            ),
            "nok": self.usually(make_string_fields("nok"), {}),
            "periodics": self.usually(
                [{"spi_academicyear": 2024, "spi_session": 20241}] * self.pick(1, 1, 2),
                self.entries(make_periodic),
            ),
            "customs": self.entries(make_form),
            "applications": self.entries(make_application),
        }

    def enrolment(self, key: int) -> tuple:
        def make_hours_entry():
            start = self.moment("2024-06-01", "2025-03-01")
            return {
                "epi_type": self.usually("PH", "ph"),
                "epi_start": start,
                "epi_offthejobtraininghrs": self.hours(),
            }

        programme_ids = self.ids["enrolments"][:170]
        e_type = "PR" if key in programme_ids else self.pick("CS", "CL")
        parent_id = {
            "PR": None,
            "CS": self.pick(*programme_ids),
            "CL": self.link("enrolments"),
        }[e_type]
        return (
            key,
            self.usually(parent_id, parent_id, parent_id, key, key + 1, key - 1),
            self.link("students"),
            self.link("modules"),
            self.usually(e_type, e_type, e_type, e_type.lower(), f" {e_type}", ""),
            self.usually(self.pick("1", "1", "1", "2", "3"), "1", "4", "1 ", "9"),
            self.usually(self.pick("L2", "L3", "TL"), "tl", " L3", "", "L9"),
            self.pick(None, None, "", " padded ", 'said "no",\r\nthen\\'),
            self.pick(
                at("2024-09-02"),
                self.moment("2024-08-01", "2025-02-01"),
                self.moment("2021-01-01", "2026-12-01"),
            ),
            self.pick(
                self.moment("2024-08-01", "2025-08-01"),
                self.moment("2021-01-01", "2027-12-01"),
            ),
            self.pick("A1", "A2", "a1", "A9", None),
            self.moment("2025-01-01", "2026-01-01"),
            self.moment("2024-01-01", "2025-01-01"),
            self.usually("5", "3", "5 "),
            self.entries(make_hours_entry),
        )

    def twin_classes(self) -> list[dict]:
        """Build enrolments for classes whose rosters overlap by just under half, exactly half, and over half."""
        rosters = [
            range(0, 6),
            range(0, 6),
            range(2, 8),
            range(3, 9),
            range(0, 12),
            range(0, 4),
        ]
        id_pairs = [
            (FIRST_ID - 1 - n, self.ids["students"][i])
            for n, roster in enumerate(rosters)
            for i in roster
        ]
        return [
            enrolment(FIRST_ID + 80_000 + n, "CL", pair[1], pair[0])
            for n, pair in enumerate(id_pairs)
        ]

    def audit_row(self) -> tuple:
        day = at(
            self.pick(
                "2023-12-31", "2024-03-31", "2024-08-31", "2024-10-27", "2025-01-10"
            )
        )
        event_time = day + timedelta(
            minutes=self.pick(0, 30, 60, 90, 91, 150, 1439),
            microseconds=self.pick(0, 0, 1),
        )
        delay = timedelta(hours=self.pick(0, 0, 24, 25, 5_000))
        record_id = self.link(
            self.pick("addresses", "addresses", "activities", "enrolments")
        )
        action = self.usually(
            self.pick("insert", "update", "update", "delete"),
            "INSERT",
            " update ",
            "merge",
            "",
        )
        return (
            record_id,
            action,
            self.usually(event_time, event_time, event_time),
            event_time + delay,
        )
