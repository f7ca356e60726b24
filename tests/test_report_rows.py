"""The rows of each report over a few made-up students, staff, courses and payments."""

import datetime as dt

import pytest

from tests.conftest import D, TS
from tests.test_reports import base

from registrar.school import reports as R

ANNA, BOB, JAY, OTTO = (1, "Anna", "Lee"), (2, "Bob", "Orr"), (3, "Jay ", "Ng"), (4, "Otto", "Kay")
SAM, LU, RELEASED = (1, "Sam", "Hill"), (2, "Lu", "Park"), (3, "Lu", "Park")
PAID = [(*ANNA, "Cash"), (*ANNA, "Coin"), (*BOB, "Coin"), (*JAY, "Cash")]

# Report, arguments and expected rows in any order.
ROWS = [
    (R.course_mark_summary, (), [("DATA101", 3, 2, 90.0, D("90.00"), D("90.00")), ("HIST200", 1, 1, 50.0, D("50.00"), D("50.00")),
                                 ("MATH300", 1, 1, 70.0, D("70.00"), D("70.00"))]),
    (R.payment_summary, (), [(4, D("65.00"), D("5.00"), D("30.00"), 16.25)]),
    (R.payment_totals_by_type, (), [(1, "Cash", 2, D("15.00")), (2, "Coin", 2, D("50.00"))]),
    (R.largest_class_per_semester, (), [("2024S", "DATA101", 3), ("2023J", "MATH300", 1)]),
    (R.most_affordable_courses, (), [("HIST200", "History", D("100.00")), ("MATH300", "Math", D("100.00"))]),
    (R.students_never_paid, (), [OTTO]),
    (R.birthdays_this_month, (TS(2023, 10, 3),), [(*ANNA, TS(1990, 10, 1), 33), (*BOB, TS(1991, 10, 5), 31)]),
    (R.staff_days_employed, (TS(2020, 1, 11, 23),), [(1, (dt.date(2020, 1, 11) - dt.date(2010, 10, 1)).days), (2, 1836), (3, 1461)]),
    (R.students_by_birth_month, (), [("October", 10, 2), ("March", 3, 1), ("April", 4, 1)]),
    (R.course_offerings, (), [("DATA101", "Data", 1, 3, 1), ("HIST200", "History", 2, 1, 1), ("MATH300", "Math", 3, 1, 1), ("ARTS400", "Arts", 4, 0, 0)]),
    (R.approx_students_per_course, (), [("DATA101", "2024S", 3), ("HIST200", "2024S", 1), ("MATH300", "2023J", 1)]),
    (R.approx_mark_quartiles, (), [("DATA101", 2, *[D("90.00")] * 3), ("HIST200", 1, *[D("50.00")] * 3), ("MATH300", 1, *[D("70.00")] * 3)]),
    (R.second_year_teaching_by_position, (), [("Provost", *SAM, None), ("Lecturer ", *LU, "HIST200"), ("Lecturer ", *RELEASED, None),
                                              ("Vacant Post", None, None, None, None)]),
    (R.report_honor_courses, (80,), [("DATA101", "Data", 90.0)]),
    (R.report_honor_courses, (90,), []),
    (R.report_course_calendar, (), [("DATA101", "Data", D("450.00")), ("HIST200", "History", D("100.00")), ("MATH300", "Math", D("100.00")),
                                    ("ARTS400", "Arts", D("300.00"))]),
    (R.report_not_in_course, (" data101 ",), [OTTO]),
    (R.report_provinces, (), [("AB",), (None,)]),
    (R.report_payment_types_used, (), PAID),
    (R.report_payment_types_used, (True,), [*PAID, (*OTTO, None)]),
    (R.report_staff_positions, (), [(*SAM, "Provost"), (*LU, "Lecturer "), (*RELEASED, "Lecturer ")]),
    (R.report_student_marks, (1,), [("DATA101", "Data", "2024S", D("90.00")), ("HIST200", "History", "2024S", D("50.00"))]),
    (R.report_class_list, ("data101 ", "2024s"), [("Data", *ANNA, D("90.00")), ("Data", *BOB, D("90.00")), ("Data", *JAY, None)]),
    (R.report_debtors, (), [(*ANNA, D("10.00")), (*JAY, D("600.00"))]),
    (R.report_marks_in_range, (50, 70), [(*ANNA, "HIST200", "2024S", D("50.00")), (*BOB, "MATH300", "2023J", D("70.00"))]),
    (R.report_course_instructors, (), [(*SAM, "DATA101"), (*LU, "DATA101"), (*LU, "HIST200")]),
    (R.report_students_by_surname, ("l",), [ANNA]),
    (R.report_find_course, ("IST",), [("HIST200", "History")]),
    (R.report_top_payment_types, (), [(1, "Cash", 2), (2, "Coin", 2)]),
    (R.report_staff_by_course, ("data",), [SAM, LU]),
    (R.report_club_members, ("chess",), [ANNA, BOB]),
    (R.report_students_without_clubs, (), [JAY, OTTO]),
    (R.report_lookup_student, ("O",), [BOB]),
    (R.report_reconcile_counts, ({"student": 4, "club": 5, "staff": 2},), [("student", 4, 4, "right"), ("club", 4, 5, "too_high"), ("staff", 3, 2, "too_low")]),
    (R.view_staff_list, (), [(1, "Sam Hill"), (2, "Lu Park"), (3, "Lu Park")]),
    (R.view_staff_confidential, (), [(*SAM, 10, "Provost", TS(2010, 10, 1)), (*LU, 11, "Lecturer ", TS(2015, 1, 1)), (*RELEASED, 11, "Lecturer ", TS(2016, 1, 1))]),
    (R.view_staff_experience, (), [(*SAM, "DATA101", "Data"), (*LU, "DATA101", "Data"), (*LU, "HIST200", "History")]),
    (R.view_student_grades, (), [(*ANNA, "DATA101", "Data", "2024S", D("90.00")), (*BOB, "DATA101", "Data", "2024S", D("90.00")),
                                 (*JAY, "DATA101", "Data", "2024S", None), (*ANNA, "HIST200", "History", "2024S", D("50.00")),
                                 (*BOB, "MATH300", "Math", "2023J", D("70.00"))]),
    (R.actual_vs_planned_enrolment, (), [("DATA101", "Actual-2024S", 3), ("HIST200", "Actual-2024S", 1), ("MATH300", "Actual-2023J", 1), ("ARTS400", "Actual", 0),
                                         ("DATA101", "Planned", None), ("HIST200", "Planned", 2), ("MATH300", "Planned", 5), ("ARTS400", "Planned", 5)]),
]


@pytest.fixture(scope="module")
def tables(spark):
    return base(spark)


@pytest.mark.parametrize("report, arguments, expected", ROWS, ids=[f"{r[0].__name__}-{i}" for i, r in enumerate(ROWS)])
def test_report_rows(tables, report, arguments, expected):
    assert sorted(map(tuple, report(tables, *arguments).collect()), key=repr) == sorted(expected, key=repr)


def test_instructors_are_presented_by_name(tables):
    assert [tuple(r)[1:] for r in R.report_course_instructors(tables).collect()] == [("Sam", "Hill", "DATA101"), ("Lu", "Park", "DATA101"), ("Lu", "Park", "HIST200")]
