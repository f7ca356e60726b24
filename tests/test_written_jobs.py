"""Jobs that write several tables, room lists and account reports.  All people, orders and rooms are made up for the tests."""

import datetime as dt

import pytest
from tests.conftest import D, TS, frame
from tests.test_workflows import tables

from registrar.orders import normalize
from registrar.school import load, reports
from registrar.sources.tables import read_published


def form(number, customer=1, date="Mar 5, 2019", items=(("A1", "Pen", 2, D("3.0000"), D("2.5000")),), gst=D("0.2500"), email="a@example.com", subtotal=None):
    subtotal = sum((i[2] * i[4] for i in items), D("0.0000")) if subtotal is None else subtotal
    return (number, customer, "Ann", "Roe", "1 High St", "Leduc", "AB", "T1T1T1", "(780)555-0100", email, date, subtotal, gst, list(items))


def order_forms(spark):
    rows = [form(1), form(1), form(2, date="March 30, 2019", gst=None, email=None), form(3, date="soon"), form(4, 2, "2019-04-01", [("B2", "Ink", 1, D("9.0000"), D("9.0000"))]), form(5, 2, "2019-04-01", [])]
    return {"order_forms": frame(spark, "order_forms", rows)}


def test_normalized_tables_are_written_together(spark, tmp_path):
    order_forms(spark)["order_forms"].write.parquet(str(tmp_path / "in" / "order_forms.parquet"))
    counts = normalize.run_normalize_order_forms(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert {r.table_name: r.row_count for r in counts.collect()} == {"customers": 2, "inventory_items": 2, "orders": 5, "order_details": 4}
    written = read_published(spark, str(tmp_path / "out"))
    assert {n: df.count() for n, df in written.items()} == {"customers": 2, "inventory_items": 2, "orders": 5, "order_details": 4}
    with pytest.raises(ValueError):
        normalize.run_normalize_order_forms(spark, str(tmp_path / "in"), str(tmp_path / "in"))


def test_an_item_is_added_where_it_is_missing(spark):
    change = normalize.add_item_to_every_order(order_forms(spark), "A1", 3, D("2.00"))
    assert {tuple(r) for r in change.report.collect()} == {(4, 2, "A1", 3, D("2.0000"), D("6.0000")), (5, 1, "A1", 3, D("2.0000"), D("6.0000"))}
    assert change.tables["order_details"].count() == 4 + 2


def test_statements_sum_each_month(spark):
    change = normalize.customer_statements(order_forms(spark))
    assert {tuple(r) for r in change.report.collect()} == {
        (1, dt.date(2019, 3, 31), "Ann", "Roe", "a@example.com", 2, D("10.2500")), (2, dt.date(2019, 4, 30), "Ann", "Roe", "a@example.com", 2, D("9.5000"))}
    assert [r.order_number for r in change.appends["undated_orders"].collect()] == [3]


def test_loaded_and_quarantined_rows_are_written_with_their_rules(spark, tmp_path):
    raw = tables(spark, [], club=[("CHESS", "Chess"), ("nasa ", "Space"), ("FAR", None)], club_membership=[(1, "far"), (1, "chess"), (1, "chess"), (77, "NASA")])
    for name in load.SCHOOL_RULES:
        raw[name].write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    counts = {r.table_name: tuple(r)[1:] for r in load.run_load_school_records(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    assert counts["club"] == (3, 2, 1) and counts["club_membership"] == (4, 1, 2)
    written = read_published(spark, str(tmp_path / "out"))
    assert sorted(r.club_id for r in written["club"].collect()) == ["CHESS", "NASA"]
    assert {(r.student_id, *r.rules) for r in written["quarantine_club_membership"].collect()} == {(1, "parent_not_loaded"), (77, "foreign_key:student_id")}


def test_month_end_balances_fill_quiet_months(spark):
    rows = [(1, 10, TS(2026, 1, 31, 23), None, D("5.00")), (2, 10, TS(2026, 1, 31, 23), None, D("6.00")), (3, 10, TS(2026, 3, 2), None, None), (3, 10, TS(2026, 3, 2), None, None),
            (4, 11, TS(2026, 4, 1), None, D("1.00"))]
    got = {(r.student_id, r.month_end.month): r.balance for r in reports.month_end_balances(frame(spark, "balance_changes", rows)).collect()}
    assert got == {(10, 1): D("6.00"), (10, 2): D("6.00"), (10, 3): None, (10, 4): None, (11, 4): D("1.00")}


def test_accounts_are_rebuilt_from_courses_and_payments(spark):
    taken = [(1, "MATH300", "2023S", None, "Y", 1), (1, "DATA101", "2024S", None, None, 1), (2, "DATA101", "2024S", None, "N", 1)]
    got = {r.student_id: tuple(r)[1:] for r in reports.reconcile_student_accounts(tables(spark, [], registration=taken)).collect()}
    assert got[1] == (D("1614.51"), D("582.25"), D("10.00"), D("1022.26"), D("100.00"), D("-922.26"))
    assert got[2] == (D("450.00"), D("0.00"), D("20.00"), D("430.00"), None, None) and got[4][3:] == (D("0.00"), D("0.00"), D("0.00"))


def test_cohorts_are_followed_through_all_later_semesters(spark):
    taken = [(1, "MATH300", "2023S", None, "N", 1), (2, "MATH300", "2023S", None, None, 1), (1, "ARTS400", "2024S", None, "N", 1), (1, "DATA101", "2024S", None, "N", 1),
             (3, "MATH300", "2024J", None, "N", 1), (4, "MATH300", "2022S", None, "Y", 1)]
    got = {(r.cohort, r.semester): tuple(r)[2:] for r in reports.cohort_retention(tables(spark, [], registration=taken)).collect()}
    assert got == {("2023S", "2023S"): (2, 2, 1.0), ("2023S", "2024J"): (2, 0, 0.0), ("2023S", "2024S"): (2, 1, 0.5), ("2024J", "2024J"): (1, 1, 1.0), ("2024J", "2024S"): (1, 0, 0.0)}
