"""Declarations of the enrollment warehouse: sources, dimensions and the fact.

Each dimension is declared once (natural key, change-tracked columns, carried
columns) and the merge operators, checks and reports take their column lists
from these declarations.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Dimension:
    """A slowly changing dimension fed by one snapshot source table."""

    table: str  # warehouse table name
    source: str  # snapshot source table name
    kind: int  # 1 or 2
    surrogate: str
    natural: str
    tracked: tuple[str, ...]
    carried: tuple[str, ...] = ()
    types: dict[str, T.DataType] = field(default_factory=dict)

    @property
    def attributes(self) -> tuple[str, ...]:
        """Source columns stored on each version, in declaration order."""
        return (self.natural,) + tuple(c for c in self.types if c != self.natural)


DEPARTMENTS = Dimension(
    table="dim_departments",
    source="departments",
    kind=1,
    surrogate="department_sk",
    natural="department_id",
    tracked=("department_name",),
    types={"department_id": T.StringType(), "department_name": T.StringType()},
)

COURSES = Dimension(
    table="dim_courses",
    source="courses",
    kind=2,
    surrogate="course_sk",
    natural="course_id",
    tracked=("course_name", "credits", "department_id"),
    types={
        "course_id": T.StringType(),
        "course_name": T.StringType(),
        "credits": T.IntegerType(),
        "department_id": T.StringType(),
    },
)

INSTRUCTORS = Dimension(
    table="dim_instructors",
    source="instructors",
    kind=2,
    surrogate="instructor_sk",
    natural="instructor_id",
    tracked=("instructor_name", "department_id"),
    types={
        "instructor_id": T.StringType(),
        "instructor_name": T.StringType(),
        "department_id": T.StringType(),
    },
)

STUDENTS = Dimension(
    table="dim_students",
    source="students",
    kind=2,
    surrogate="student_sk",
    natural="student_id",
    tracked=("first_name", "last_name", "gender", "email", "department_id"),
    carried=("dob",),
    types={
        "student_id": T.StringType(),
        "first_name": T.StringType(),
        "last_name": T.StringType(),
        "gender": T.StringType(),
        "dob": T.DateType(),
        "email": T.StringType(),
        "department_id": T.StringType(),
    },
)

TYPE2 = (COURSES, INSTRUCTORS, STUDENTS)
DIMENSIONS = (DEPARTMENTS,) + TYPE2

FEED = "enrollments"
FEED_COLUMNS = (
    "enrollment_id",
    "student_id",
    "course_id",
    "instructor_id",
    "enrollment_date",
    "semester",
    "grade",
    "received_at",
    "load_seq",
)

FACT_TABLE = "fact_enrollments"
FACT_COLUMNS = (
    "enrollment_sk",
    "enrollment_id",
    "student_sk",
    "course_sk",
    "instructor_sk",
    "date_sk",
    "enrollment_date",
    "semester",
    "grade",
    "credits",
    "created_at",
)

CALENDAR_TABLE = "dim_date"
CALENDAR_COLUMNS = (
    "date_sk",
    "date",
    "day",
    "month",
    "year",
    "quarter",
    "day_of_week",
    "day_name",
    "month_name",
    "is_weekend",
    "fiscal_year",
    "fiscal_quarter",
)

# Calendar span of the warehouse; facts dated outside it do not load.
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)

WAREHOUSE_TABLES = (
    DEPARTMENTS.table,
    COURSES.table,
    INSTRUCTORS.table,
    STUDENTS.table,
    CALENDAR_TABLE,
    FACT_TABLE,
)

# Required (NOT NULL) warehouse columns, checked before each publish.
REQUIRED_COLUMNS = {
    DEPARTMENTS.table: ("department_sk", "department_id", "department_name"),
    COURSES.table: ("course_sk", "course_id", "course_name", "effective_date"),
    INSTRUCTORS.table: ("instructor_sk", "instructor_id", "instructor_name", "effective_date"),
    STUDENTS.table: ("student_sk", "student_id", "effective_date"),
    CALENDAR_TABLE: CALENDAR_COLUMNS,
    FACT_TABLE: ("enrollment_sk", "enrollment_id", "student_sk", "course_sk", "instructor_sk", "date_sk"),
}

# Columns that must hold each value once (primary keys and unique indexes).
UNIQUE_COLUMNS = (
    (DEPARTMENTS.table, "department_sk"),
    (DEPARTMENTS.table, "department_id"),
    (COURSES.table, "course_sk"),
    (INSTRUCTORS.table, "instructor_sk"),
    (STUDENTS.table, "student_sk"),
    (CALENDAR_TABLE, "date_sk"),
    (FACT_TABLE, "enrollment_sk"),
)

# Fact references: fact column -> (dimension table, key column).
FACT_REFERENCES = (
    ("student_sk", STUDENTS.table, "student_sk"),
    ("course_sk", COURSES.table, "course_sk"),
    ("instructor_sk", INSTRUCTORS.table, "instructor_sk"),
    ("date_sk", CALENDAR_TABLE, "date_sk"),
)
