"""Rules on payment dates and completion, name forms and daily payments, on rows worked out by hand."""

from tests.conftest import D, TS, school

from registrar.school import reports, validation


def test_payment_dates(spark):
    t = school(spark, registration=[(1, "A", " 2020s", None, "Y", None), (1, "A", "19M", None, "N", None)],
               payment=[(1, TS(2019, 12, 31), D(5), 1, 1), (2, TS(2020, 1, 1), D(5), 1, 1), (3, TS(2026, 9, 1), D(5), 1, 2),
                        (4, TS(2026, 9, 1, 0, 1), D(5), 1, 2)])
    assert {(r.rule, r.row_key) for r in validation.payment_not_backdated(t).collect()} == {
        ("before_registration", "1"), ("after_as_of", "4")}


def test_marks_and_completion(spark):
    rows = [(1, "A", "2020S", D(50), " y", None), (2, "A", "2026M", None, None, None), (2, "A", "2026M", None, "N", None),
            (3, "A", "2026S", None, "N", None), (4, "A", "19M", None, "N", None), (5, "A", "2020S", None, "Y", None)]
    found = validation.mark_without_completion(school(spark, registration=rows)).collect()
    assert sorted(r.rule for r in found) == ["graded_while_withdrawn", "ungraded_in_past_semester"]


def test_name_forms(spark):
    student = (1, " Ann", "Le Roy ", "F", None, None, None, None, TS(2000, 1, 1), None)
    row = reports.student_name_forms(school(spark, student=[student])).first()
    assert tuple(row)[1:] == ("A.L.", "nnA", "yoR eL", "Le Roy, Ann", "Roy", "Ann_Le_Roy", 3, 6)


def test_daily_payments(spark):
    t = school(spark, payment=[(1, TS(2024, 2, 28, 9), D(5), 1, 1), (2, TS(2024, 3, 1), D(7), 1, 1), (3, TS(2024, 3, 1, 8), D(1), 1, 1)])
    rows = sorted(reports.daily_payments(t).collect())
    assert [(r.payment_day.day, r.payments, r.total_amount) for r in rows] == [(28, 1, D("5.00")), (29, 0, D("0.00")), (1, 2, D("8.00"))]
    assert (rows[1].weekday_name, rows[1].month_name, rows[1].day_of_year, rows[1].week, rows[1].quarter) == ("Thursday", "February", 60, 9, 1)
    assert reports.daily_payments(school(spark)).count() == 0
