"""Declared schemas of every table the jobs read or write.

Nothing is inferred: readers always pass these schemas, so a file with a
missing or retyped column fails at read time instead of producing wrong rows.
Money is decimal, timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
SHORT = T.ShortType()
STR = T.StringType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STAFF_POSITION = struct(("position_id", LONG), ("position_description", STR))
PAYMENT_TYPE = struct(("payment_type_id", LONG), ("payment_type_description", STR))
CLUB = struct(("club_id", STR), ("club_name", STR))
STAFF = struct(
    ("staff_id", LONG), ("first_name", STR), ("last_name", STR), ("date_hired", TS),
    ("date_released", TS), ("position_id", LONG), ("login_id", STR),
)
COURSE = struct(
    ("course_id", STR), ("course_name", STR), ("course_hours", SHORT), ("max_students", INT),
    ("course_cost", dec(6, 2)),
)
STUDENT = struct(
    ("student_id", LONG), ("first_name", STR), ("last_name", STR), ("gender", STR),
    ("street_address", STR), ("city", STR), ("province", STR), ("postal_code", STR),
    ("birthdate", TS), ("balance_owing", dec(7, 2)),
)
REGISTRATION = struct(
    ("student_id", LONG), ("course_id", STR), ("semester", STR), ("mark", dec(5, 2)),
    ("withdraw_yn", STR), ("staff_id", LONG),
)
PAYMENT = struct(
    ("payment_id", LONG), ("payment_date", TS), ("amount", dec(6, 2)), ("payment_type_id", LONG),
    ("student_id", LONG),
)
CLUB_MEMBERSHIP = struct(("student_id", LONG), ("club_id", STR))
STUDENT_REQUESTS = struct(
    ("seq", LONG), ("action", STR), ("requested_at", TS), ("student_id", LONG), ("course_id", STR),
    ("semester", STR), ("to_course_id", STR), ("amount", dec(6, 2)), ("payment_type_id", LONG),
    ("payment_id", LONG), ("first_name", STR), ("last_name", STR), ("street_address", STR),
    ("city", STR), ("province", STR), ("postal_code", STR),
)
BALANCE_CHANGES = struct(
    ("change_id", LONG), ("student_id", LONG), ("changed_at", TS), ("old_balance", dec(7, 2)),
    ("new_balance", dec(7, 2)),
)
ORDER_ITEM = struct(
    ("item_number", STR), ("item_description", STR), ("quantity", INT),
    ("current_price", dec(19, 4)), ("selling_price", dec(19, 4)),
)
ORDER_FORMS = struct(
    ("order_number", LONG), ("customer_number", LONG), ("first_name", STR), ("last_name", STR),
    ("address", STR), ("city", STR), ("province", STR), ("postal_code", STR), ("phone_number", STR),
    ("email", STR), ("order_date", STR), ("subtotal", dec(19, 4)), ("gst", dec(19, 4)),
    ("items", T.ArrayType(ORDER_ITEM, True)),
)
NEW_COURSES = struct(
    ("entry_id", LONG), ("course_id", STR), ("course_name", STR), ("course_hours", SHORT), ("course_cost", dec(6, 2)),
)
ENROLMENT_FORMS = struct(
    ("form_id", LONG), ("student_id", LONG), ("first_name", STR), ("last_name", STR), ("gender", STR),
    ("street_address", STR), ("birthdate", TS), ("course_name", STR), ("semester", STR),
)
ROOM_LISTS = struct(("file_id", LONG), ("content", STR))

# Registrations since grades have letters; files written before lack the last column.
GRADED_REGISTRATION = struct(*[(f.name, f.dataType) for f in REGISTRATION], ("grade_letter", STR))

# Values of columns that new rows leave out.  A column without one stays null.
DEFAULTS: dict[str, dict[str, object]] = {
    "course": {"max_students": 0},
    "student": {"province": "AB", "balance_owing": "0.00"},
    "registration": {"withdraw_yn": "N"},
}

# History, archive and queue tables written by the bulk jobs.
PAYMENT_HISTORY = struct(
    ("audit_id", LONG), ("payment_id", LONG), ("payment_date", TS), ("prior_amount", dec(6, 2)),
    ("payment_type_id", LONG), ("student_id", LONG), ("dml_action", STR),
)
PAYMENT_ARCHIVE = struct(
    ("archive_id", LONG), ("student_id", LONG), ("first_name", STR), ("last_name", STR),
    ("payment_method", STR), ("amount", dec(6, 2)), ("payment_date", TS), ("payment_id", LONG),
)
BALANCE_AUDIT = struct(
    ("change_id", LONG), ("student_id", LONG), ("changed_at", TS), ("old_balance", dec(7, 2)),
    ("new_balance", dec(7, 2)),
)
CURRENT_BALANCES = struct(("student_id", LONG), ("change_id", LONG), ("changed_at", TS), ("balance", dec(7, 2)))
WAIT_LIST = struct(
    ("log_id", LONG), ("seq", LONG), ("student_id", LONG), ("course_id", STR), ("semester", STR),
    ("added_on", TS),
)

# The nine student-records tables, parents before children.
SCHOOL_TABLES: dict[str, T.StructType] = {
    "staff_position": STAFF_POSITION,
    "payment_type": PAYMENT_TYPE,
    "club": CLUB,
    "course": COURSE,
    "student": STUDENT,
    "staff": STAFF,
    "registration": REGISTRATION,
    "payment": PAYMENT,
    "club_membership": CLUB_MEMBERSHIP,
}

ALL_TABLES: dict[str, T.StructType] = {
    **SCHOOL_TABLES,
    "student_requests": STUDENT_REQUESTS,
    "balance_changes": BALANCE_CHANGES,
    "order_forms": ORDER_FORMS,
    "new_courses": NEW_COURSES,
    "enrolment_forms": ENROLMENT_FORMS,
    "room_lists": ROOM_LISTS,
}
