"""Report semantics on small rows: nulls, ties, empty groups, case and blanks."""

import pytest

from tests.conftest import D, TS, school

from registrar.school import reports as R


def base(spark, **extra):
    t = dict(
        staff_position=[(10, "Provost"), (11, "Lecturer "), (12, "Vacant Post")],
        payment_type=[(1, "Cash"), (2, "Coin"), (3, None)],
        club=[("CHESS", "Chess"), ("NA%X", "Odd"), ("NASA", "Space"), ("EMPTY", "Nobody")],
        course=[("DATA101", "Data", 45, None, D("450.00")), ("HIST200", "History", 30, 2, D("100.00")),
                ("MATH300", "Math", 30, 5, D("100.00")), ("ARTS400", "Arts", 30, 5, D("300.00"))],
        student=[
            (1, "Anna", "Lee", "F", None, "Calgary ", "AB", None, TS(1990, 10, 1), D("10.00")),
            (2, "Bob", "Orr", "M", None, "calgary", "AB", None, TS(1991, 10, 5), None),
            (3, "Jay ", "Ng", "M", None, None, None, None, TS(1992, 3, 1), D("600.00")),
            (4, "Otto", "Kay", "M", None, None, "AB", None, TS(1993, 4, 1), D("0.00")),
        ],
        staff=[(1, "Sam", "Hill", TS(2010, 10, 1), None, 10, None), (2, "Lu", "Park", TS(2015, 1, 1), None, 11, None),
               (3, "Lu", "Park", TS(2016, 1, 1), TS(2020, 1, 1), 11, None)],
        registration=[
            (1, "DATA101", "2024S", D("90"), "N", 1), (2, "DATA101", "2024S", D("90"), "N", 2),
            (3, "DATA101", "2024S", None, "N", 1), (1, "HIST200", "2024S", D("50"), None, 2),
            (2, "MATH300", "2023J", D("70"), "Y", None),
        ],
        payment=[(1, TS(2023, 1, 1), D("10.00"), 1, 1), (2, TS(2023, 1, 8), D("20.00"), 2, 1),
                 (3, TS(2023, 1, 9), D("30.00"), 2, 2), (4, TS(2023, 1, 9), D("5.00"), 1, 3)],
        club_membership=[(1, "CHESS"), (2, "CHESS"), (1, "NASA")],
    )
    t.update(extra)
    return school(spark, **t)


def ids(df, col=0):
    return sorted(r[col] for r in df.collect())


def test_null_aware_not_in_empties_on_null_instructor(spark):
    t = base(spark)
    assert ids(R.staff_never_taught(t)) == [3]
    assert R.staff_not_in_teaching_list(t).count() == 0


def test_top_average_keeps_ties_and_ignores_ungraded(spark):
    t = base(spark)
    assert ids(R.top_average_students(t)) == [2]
    top = {r.student_id: r.average_mark for r in R.top_average_students(t).collect()}
    assert top == {2: 80.0}


def test_empty_groups_count_zero(spark):
    t = base(spark)
    assert {r.club_id: r.members for r in R.club_sizes(t).collect()} == {"CHESS": 2, "NA%X": 0, "NASA": 1, "EMPTY": 0}
    assert {r.position_id: r.staff_count for r in R.position_staff_counts(t).collect()} == {10: 1, 11: 2, 12: 0}
    assert ids(R.report_low_enrolment(t)) == ["ARTS400"]


def test_text_parameters_ignore_case_and_blanks(spark):
    t = base(spark)
    assert ids(R.payments_by_type_name(t, "COIN  ")) == [2, 3]
    assert ids(R.report_staff_by_position(t, "lecturer")) == [2]
    assert ids(R.marks_of_city_students(t, " CALGARY")) == [1, 1, 2, 2]
    assert ids(R.report_find_clubs(t, "na%")) == ["NA%X"]
    with pytest.raises(ValueError):
        R.report_find_clubs(t, "N")


def test_guards_raise(spark):
    t = base(spark)
    for lower, upper in [(80, 70), (None, 5), (-5, 10), (10, 101)]:
        with pytest.raises(ValueError):
            R.report_marks_in_range(t, lower, upper)
    for bad in [None, "N7", "zz"]:
        with pytest.raises(ValueError):
            R.report_lookup_student(t, bad)
    with pytest.raises(ValueError):
        R.report_club_members(t, "NOPE")
    assert R.report_club_members(t, "empty").count() == 0
    with pytest.raises(ValueError):
        R.report_active_members(t, -1)
    assert R.report_active_members(t, 0).count() == 4


def test_reports_over_dates_and_names(spark):
    t = base(spark)
    events = [(r.id, r.kind) for r in R.births_and_hires_in_month(t, 10).collect()]
    assert [e[0] for e in events] == [2, 1, 1]
    assert set(events) == {(2, "Birth"), (1, "Birth"), (1, "Hire")}
    assert {(r.student_id, r.pattern) for r in R.name_patterns(t).collect()} == {
        (1, "palindrome"), (1, "three_letter_last"), (2, "palindrome"), (2, "short_first"),
        (2, "three_letter_last"), (3, "short_first"), (4, "palindrome"), (4, "three_letter_last")}
    weeks = {(r.year, r.week): r.payments for r in R.payments_by_week(t).collect()}
    assert weeks == {(2023, 1): 1, (2023, 2): 3}
    assert {r.student_id: r.age for r in R.birthdays_this_month(t).collect()} == {}
    assert R.report_honor_courses_term(t, "2024s", 60).collect()[0].course_id == "DATA101"


def test_roll_call_keeps_roles_and_merges_namesakes(spark):
    t = base(spark)
    calls = {tuple(r) for r in R.view_roll_call(t).collect()}
    assert ("Lu", "Park", "Staff") in calls and len(calls) == 6


def test_average_marks_initials_and_paged_listing(spark):
    t = school(spark,
               staff=[(1, "Sam", "Hill", TS(2010, 1, 1), None, 10, None), (2, "ann", "Ash", TS(2011, 1, 1), None, 10, None)],
               course=[("DATA101", "Data", 45, None, D("450.00")), ("ARTS400", "Arts", 30, 5, D("300.00"))],
               registration=[(1, "DATA101", "2024S", D("80.00"), "N", 1), (1, "ARTS400", "2024S", D("91.00"), "N", 2),
                             (2, "DATA101", "2024S", D("85.50"), "N", 1), (3, "DATA101", "2024S", None, "N", 1),
                             (2, "ARTS400", "2024S", None, "N", None)])
    marks = [(r.student_id, r.average_mark) for r in R.student_average_marks(t).collect()]
    assert marks == [(1, D("85.500000")), (2, D("85.500000")), (3, None)]
    assert [(r.staff_id, r.initials) for r in R.staff_initials(t).collect()] == [(2, "a.A."), (1, "S.H.")]
    full = [(r.staff_name, r.course_name) for r in R.staff_course_listing(t).collect()]
    assert full == [("ann Ash", "Arts"), ("Sam Hill", "Data"), ("Sam Hill", "Data"), ("Sam Hill", "Data")]
    assert [(r.staff_name, r.course_name) for r in R.staff_course_listing(t, skip=2).collect()] == full[2:]


def test_rename_through_grades_view_changes_only_courses_the_view_shows(spark):
    from registrar.school import changes as C

    t = school(spark,
               student=[(1, "Ann", "Lee", "F", None, None, "AB", None, TS(1990, 1, 1), None)],
               course=[("WORK101", "Workshop in Design", 30, 5, D("100.00")),
                       ("WORK102", "WORKSHOP in Art", 30, 5, D("100.00")),
                       ("WORK103", "Workshop in Clay", 30, 5, D("100.00")),
                       ("DATA101", "Data", 45, None, D("450.00"))],
               registration=[(1, "WORK101", "2024S", None, "N", None), (1, "WORK101", "2023S", None, "N", None),
                             (9, "WORK103", "2024S", None, "N", None), (1, "DATA101", "2024S", None, "N", None),
                             (1, "WORK102", "2024S", None, "N", None)])
    change = C.rename_courses_through_grades(t, "%workshop%", "Workshop Series")
    assert sorted((r.course_id, r.old_name) for r in change.report.collect()) == [
        ("WORK101", "Workshop in Design"), ("WORK102", "WORKSHOP in Art")]
    names = {r.course_id: r.course_name for r in change.tables["course"].collect()}
    assert names == {"WORK101": "Workshop Series", "WORK102": "Workshop Series", "WORK103": "Workshop in Clay",
                     "DATA101": "Data"}
