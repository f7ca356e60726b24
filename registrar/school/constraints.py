"""The declared constraints of the nine student-records tables.

These are the schema's NOT NULL, width, key, reference, CHECK and mask rules,
kept as data so one engine evaluates them for validation, loading and the
per-rule reports.
"""

from __future__ import annotations

import datetime as dt

from registrar.functions.dates import AS_OF, years_before
from registrar.functions.text import POSTAL_CODE_MASK, PROVINCE_MASK, SEMESTER_MASK
from registrar.operators.quality import ForeignKey, TableRules

# Code columns: stored trimmed and upper-cased once a row is loaded.
CODE_COLUMNS = ("course_id", "semester", "club_id", "province", "postal_code", "gender", "withdraw_yn")

MINIMUM_AGE_YEARS = 16

CROSS_COLUMN_RULES = ("released_after_hired",)
TEMPORAL_RULES = ("min_age",)

SCHOOL_RULES: dict[str, TableRules] = {
    "staff_position": TableRules(
        name="staff_position", key=("position_id",), required=("position_description",),
        lengths={"position_description": 50},
    ),
    "payment_type": TableRules(
        name="payment_type", key=("payment_type_id",), lengths={"payment_type_description": 40},
    ),
    "club": TableRules(
        name="club", key=("club_id",), codes=("club_id",), required=("club_name",),
        lengths={"club_id": 10, "club_name": 50},
    ),
    "course": TableRules(
        name="course", key=("course_id",), codes=("course_id",),
        required=("course_name", "course_hours", "course_cost"),
        lengths={"course_id": 7, "course_name": 40},
        domains={"course_hours": "@ <= 0", "max_students": "@ < 0", "course_cost": "@ < 0"},
    ),
    "student": TableRules(
        name="student", key=("student_id",), codes=("province", "postal_code", "gender"),
        required=("first_name", "last_name", "gender", "birthdate"),
        lengths={
            "first_name": 25, "last_name": 35, "gender": 1, "street_address": 35, "city": 30,
            "province": 2, "postal_code": 6,
        },
        domains={"gender": "upper(trim(@)) NOT IN ('M', 'F')", "balance_owing": "@ < 0"},
        patterns={"province": "province_mask", "postal_code": "postal_code_mask"},
        row_rules={"min_age": "birthdate > CAST(:youngest_birthdate AS TIMESTAMP_NTZ)"},
    ),
    "staff": TableRules(
        name="staff", key=("staff_id",), required=("first_name", "last_name", "date_hired", "position_id"),
        lengths={"first_name": 25, "last_name": 35, "login_id": 30},
        foreign_keys=(ForeignKey("position_id", "staff_position", "position_id"),),
        row_rules={"released_after_hired": "date_released <= date_hired"},
    ),
    "registration": TableRules(
        name="registration", key=("student_id", "course_id", "semester"),
        codes=("course_id", "semester", "withdraw_yn"),
        required=("student_id", "course_id", "semester"),
        lengths={"semester": 5, "withdraw_yn": 1},
        foreign_keys=(
            ForeignKey("student_id", "student", "student_id"),
            ForeignKey("course_id", "course", "course_id"),
            ForeignKey("staff_id", "staff", "staff_id"),
        ),
        domains={"mark": "@ < 0 OR @ > 100", "withdraw_yn": "upper(trim(@)) NOT IN ('N', 'Y')"},
        patterns={"semester": "semester_mask"},
    ),
    "payment": TableRules(
        name="payment", key=("payment_id",),
        required=("payment_date", "amount", "payment_type_id", "student_id"),
        foreign_keys=(
            ForeignKey("payment_type_id", "payment_type", "payment_type_id"),
            ForeignKey("student_id", "student", "student_id"),
        ),
        domains={"amount": "@ < 0"},
    ),
    "club_membership": TableRules(
        name="club_membership", key=("student_id", "club_id"), codes=("club_id",),
        required=("student_id", "club_id"),
        foreign_keys=(
            ForeignKey("student_id", "student", "student_id"),
            ForeignKey("club_id", "club", "club_id"),
        ),
    ),
}


def rule_args(as_of: dt.datetime = AS_OF) -> dict[str, str]:
    """SQL parameters the rules refer to: masks and the youngest allowed birthdate."""
    return {
        "province_mask": PROVINCE_MASK,
        "postal_code_mask": POSTAL_CODE_MASK,
        "semester_mask": SEMESTER_MASK,
        "youngest_birthdate": years_before(as_of, MINIMUM_AGE_YEARS).strftime("%Y-%m-%d %H:%M:%S"),
    }
