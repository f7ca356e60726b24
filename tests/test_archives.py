"""Archives that grow over several runs, guarded deletions and loading with rules off.  All rows are made up for the tests."""

import pytest
from tests.conftest import D, TS, frame
from tests.test_workflows import tables

from registrar.school import changes, load

PAYMENTS = [(7, TS(2024, 1, 1), D("10.00"), 1, 1), (5, TS(2024, 5, 1), D("20.00"), 1, 2), (6, TS(2023, 1, 1), D("30.00"), 1, 1), (8, TS(2026, 1, 1), D("1.00"), 1, 1)]


def rows(df):
    return sorted(map(str, df.collect()))


def test_two_years_archived_in_turn_and_one_twice_give_each_row_once(spark):
    t = tables(spark, [])
    first = changes.archive_grades(t, "2023").appends["grade_archive"]
    again = changes.archive_grades(t, "2023", first).appends["grade_archive"]
    second = changes.archive_grades(t, "2024", first).appends["grade_archive"]
    assert again.isEmpty()
    assert rows(first.union(second).drop("year")) == rows(t["registration"])


def test_archived_payments_keep_their_ids(spark):
    t = tables(spark, [], payment=PAYMENTS)
    half = {**t, "payment": t["payment"].where("payment_id < 7")}
    archive = changes.archive_payments(half).appends["payment_archive"]
    more = changes.archive_payments(t, archive)
    assert [(r.archive_id, r.payment_id, r.first_name, r.payment_method) for r in archive.union(more.appends["payment_archive"]).orderBy("archive_id").collect()] == [
        (1, 5, "N2", "Cash"), (2, 6, "N1", "Cash"), (3, 7, "N1", "Cash"), (4, 8, "N1", "Cash")]
    assert more.tables["payment"].isEmpty() and "payment_id" not in more.report.columns


def test_years_are_closed_once(spark):
    t = tables(spark, [], payment=PAYMENTS)
    change = changes.close_school_years(t, [2024, 2023, 2024, 2001])
    assert [tuple(r) for r in change.report.orderBy("position").collect()] == [
        (1, 2024, 4, 2, 4, 2, 1, 2), (2, 2023, 1, 1, 5, 3, 0, 1), (3, 2024, 0, 0, 5, 3, 0, 1), (4, 2001, 0, 0, 5, 3, 0, 1)]
    archive = change.appends["payment_archive"]
    assert [r.payment_id for r in archive.orderBy("archive_id").collect()] == [5, 7, 6]
    assert [r.payment_id for r in change.tables["payment"].collect()] == [8] and change.tables["registration"].isEmpty()
    repeated = changes.close_school_years(t, [2023], change.appends["grade_archive"], archive)
    assert [tuple(r) for r in repeated.report.collect()] == [(1, 2023, 0, 0, 5, 3, 4, 3)]
    assert repeated.appends["grade_archive"].isEmpty() and repeated.appends["payment_archive"].isEmpty()
    with pytest.raises(ValueError):
        changes.close_school_years(t, [None])


def test_records_with_children_are_not_deleted(spark):
    t = tables(spark, [], registration=[(1, "MATH300", "2024S", None, "N", 1), (2, "MATH300", "2024S", None, "N", None)])
    change = changes.delete_records(t, [("course", "math300 "), ("course", "ARTS400"), ("course", "ARTS400"), ("student", "999"), ("staff", "1"), ("staff_position", "10"), ("club", "chess")])
    assert {(r.table_name, r.row_key): (r.outcome, r.children) for r in change.report.collect()} == {
        ("course", "MATH300"): ("refused", 2), ("course", "ARTS400"): ("deleted", 0), ("student", "999"): ("unknown", 0),
        ("staff", "1"): ("refused", 1), ("staff_position", "10"): ("refused", 1), ("club", "CHESS"): ("refused", 2)}
    assert change.tables["course"].count() == 3 and change.tables["staff"].count() == 1
    everything = changes.delete_records(t)
    assert everything.report.count() == sum(t[n].count() for n in changes.PARENT_TABLES)
    assert rows(everything.tables["student"].select("student_id")) == ["Row(student_id=1)", "Row(student_id=2)"]


def test_rules_switched_off_are_judged_over_the_stored_rows(spark):
    given = [(1, "math300 ", "2024S", None, "N", 1), (99, "MATH300", "2024S", None, "N", 1), (1, "NOPE100", "2024S", None, "n", 7), (2, "HIST200", "2024S", None, None, None),
             (2, "ARTS400", "24S", None, "N", 1), (4, "ARTS400", "2024S", D("101.00"), "N", 1), (4, "ARTS400", "2023S", D("1.00"), "N", 1), (4, "ARTS400", "2023S", D("2.00"), "N", 1)]
    raw = tables(spark, [], registration=given)
    full = load.load_school_records(raw)
    change = load.load_registrations_unchecked(raw, full.tables)
    reported = {(r.rule, r.row_key) for r in change.report.collect()}
    assert reported == {("foreign_key:student_id", "99|MATH300|2024S"), ("foreign_key:course_id", "1|NOPE100|2024S"), ("foreign_key:staff_id", "1|NOPE100|2024S")}
    kept = [r for r in change.tables["registration"].collect() if f"{r.student_id}|{r.course_id}|{r.semester}" not in {k for _, k in reported}]
    assert sorted(map(str, kept)) == rows(full.tables["registration"]) and len(kept) == 2
    assert change.appends["quarantine_registration"].count() == 4
    marks = load.load_registrations_unchecked(raw, full.tables, ["domain:mark", "primary_key"])
    assert {(r.rule, r.row_key) for r in marks.report.collect()} == {("domain:mark", "4|ARTS400|2024S"), ("primary_key", "4|ARTS400|2023S")}
    with pytest.raises(ValueError):
        load.load_registrations_unchecked(raw, full.tables, ["no_such_rule"])
