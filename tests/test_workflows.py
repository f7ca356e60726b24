"""Bulk request jobs: ordering rules, seats, folds, chains and the change they write."""

from tests.conftest import D, TS, request, school

from registrar.school import changes as C
from registrar.school import workflows as W


def tables(spark, requests, **extra):
    t = dict(
        staff_position=[(10, "Provost")],
        payment_type=[(1, "Cash")],
        club=[("CHESS", "Chess"), ("NASA", "Space")],
        course=[("DATA101", "Data", 45, None, D("450.00")), ("HIST200", "History", 30, 5, D("450.00")),
                ("MATH300", "Math", 30, 5, D("1164.51")), ("ARTS400", "Arts", 30, 5, D("300.00"))],
        student=[(i, f"N{i}", "Lee", "F", None, None, "AB", None, TS(1990, 1, 1), D(b) if b is not None else None)
                 for i, b in [(1, "100.00"), (2, None), (3, "600.00"), (4, "0.00"), (5, "0.00"), (6, "0.00"),
                              (7, "0.00")]],
        staff=[(1, "Sam", "Hill", TS(2010, 1, 1), None, 10, None)],
        registration=[(9, "HIST200", "2024S", None, "N", 1), (9, "HIST200", "2023S", None, "Y", 1),
                      (1, "MATH300", "2024S", D("85.00"), "N", 1), (2, "MATH300", "2024S", D("85.00"), None, 1),
                      (3, "MATH300", "2024S", None, "N", 1)],
        payment=[(100, TS(2024, 1, 1), D("10.00"), 1, 1), (101, TS(2024, 1, 1), D("20.00"), 1, 2)],
        club_membership=[(1, "CHESS"), (1, "NASA"), (2, "CHESS")],
        student_requests=requests,
    )
    t.update(extra)
    return school(spark, **t)


def by_seq(df):
    return {r.seq: r for r in df.collect()}


def test_payments_fold_in_order(spark):
    reqs = [request(1, "PAY", student_id=1, amount=D("80.00"), payment_type_id=1),
            request(2, "pay ", student_id=1, amount=D("50.00"), payment_type_id=1),
            request(3, "PAY", student_id=1, amount=D("20.00"), payment_type_id=1),
            request(4, "PAY", student_id=2, amount=D("999.00"), payment_type_id=1),
            request(5, "PAY", student_id=1, amount=D("-1.00"), payment_type_id=1),
            request(6, "PAY", student_id=8, amount=D("1.00"), payment_type_id=1),
            request(7, "PAY", student_id=1, amount=D("1.00"), payment_type_id=5),
            request(8, "PAY", student_id=1, amount=None, payment_type_id=1)]
    change = W.post_payments(tables(spark, reqs))
    got = by_seq(change.report)
    assert [got[s].accepted for s in range(1, 9)] == [True, False, True, True, False, False, False, False]
    assert [got[s].reason for s in (2, 5, 6, 7, 8)] == ["overpayment", "bad_amount", "unknown_student",
                                                        "unknown_payment_type", "missing_parameter"]
    assert (got[1].balance_after, got[3].balance_after, got[4].balance_after) == (D("20.00"), D("0.00"), None)
    assert (got[1].payment_id, got[3].payment_id, got[4].payment_id) == (102, 103, 104)
    balances = {r.student_id: r.balance_owing for r in change.tables["student"].collect()}
    assert balances[1] == D("0.00") and balances[2] is None
    assert change.tables["payment"].count() == 5


def test_register_admits_while_seats_last(spark):
    # HIST200 has 5 seats in 2024S and one active student (9); five new students ask.
    reqs = [request(i, "REGISTER", student_id=s, course_id="hist200 ", semester="2024s")
            for i, s in enumerate((4, 5, 6, 7, 1), start=1)]
    reqs += [request(10, "REGISTER", student_id=3, course_id="DATA101", semester="2024S"),
             request(11, "REGISTER", student_id=4, course_id="HIST200", semester="2024S"),
             request(12, "REGISTER", student_id=4, course_id="NOPE100", semester="2024S"),
             request(13, "REGISTER", student_id=1, course_id="MATH300", semester="2024S"),
             request(14, "REGISTER", student_id=2, course_id="DATA101", semester="2024S")]
    change = W.register_students(tables(spark, reqs))
    got = by_seq(change.report)
    assert [got[s].accepted for s in (1, 2, 3, 4)] == [True, True, True, True]
    assert got[5].reason == "class_full" and got[5].student_id == 1
    assert got[10].reason == "credit_hold" and got[11].reason == "already_registered"
    assert got[12].reason == "unknown_course" and got[13].reason == "already_registered"
    assert got[14].accepted
    balances = {r.student_id: r.balance_owing for r in change.tables["student"].collect()}
    assert balances[4] == D("450.00") and balances[2] is None
    assert change.tables["registration"].count() == 5 + 5


def test_transfers_apply_in_chains(spark):
    reqs = [request(1, "TRANSFER", student_id=1, course_id="MATH300", semester="2024S", to_course_id="DATA101"),
            request(2, "TRANSFER", student_id=1, course_id="DATA101", semester="2024S", to_course_id="ARTS400"),
            request(3, "TRANSFER", student_id=1, course_id="MATH300", semester="2024S", to_course_id="HIST200"),
            request(4, "TRANSFER", student_id=2, course_id="MATH300", semester="2024S", to_course_id="NOPE999"),
            request(5, "TRANSFER", student_id=3, course_id="MATH300", semester="2024S", to_course_id="MATH300"),
            request(6, "TRANSFER", student_id=3, course_id="MATH300", semester="2024S")]
    change = W.transfer_registrations(tables(spark, reqs))
    got = by_seq(change.report)
    assert [got[s].accepted for s in (1, 2)] == [True, True]
    assert [got[s].reason for s in (3, 4, 5, 6)] == ["not_active", "unknown_target", "already_in_target",
                                                     "missing_parameter"]
    rows = {(r.student_id, r.course_id, r.semester): r.withdraw_yn for r in change.tables["registration"].collect()}
    assert rows[(1, "MATH300", "2024S")] == "Y" and rows[(1, "DATA101", "2024S")] == "Y"
    assert rows[(1, "ARTS400", "2024S")] == "N"


def test_withdraw_refunds_half_rounded_down(spark):
    reqs = [request(1, "WITHDRAW", student_id=1, course_id="MATH300", semester="2024S"),
            request(2, "WITHDRAW", student_id=1, course_id="MATH300", semester="2024S"),
            request(3, "WITHDRAW", student_id=9, course_id="HIST200", semester="2023S"),
            request(4, "WITHDRAW", student_id=2, course_id="MATH300", semester="2024S"),
            request(5, "WITHDRAW", student_id=2, course_id="DATA101", semester="2024S")]
    change = W.withdraw_registrations(tables(spark, reqs))
    got = by_seq(change.report)
    assert got[1].refund == D("582.25") and got[2].reason == "already_withdrawn"
    assert got[3].reason == "already_withdrawn" and got[5].reason == "not_registered"
    balances = {r.student_id: r.balance_owing for r in change.tables["student"].collect()}
    assert balances[1] == D("0.00") and balances[2] == D("0.00") and balances[3] == D("600.00")


def test_payment_edits_and_deletes(spark):
    reqs = [request(1, "UPDATE_PAYMENT", payment_id=100, student_id=1, amount=D("15.00"), payment_type_id=1),
            request(2, "UPDATE_PAYMENT", payment_id=100, student_id=1, amount=D("15.00"), payment_type_id=1),
            request(3, "UPDATE_PAYMENT", payment_id=100, student_id=1, amount=D("10.00"), payment_type_id=1),
            request(4, "UPDATE_PAYMENT", payment_id=101, student_id=2, amount=D("20.00"), payment_type_id=1),
            request(5, "UPDATE_PAYMENT", payment_id=555, student_id=2, amount=D("20.00"), payment_type_id=1)]
    change = W.update_payments(tables(spark, reqs))
    got = by_seq(change.report)
    assert [got[s].reason for s in range(1, 6)] == [None, "no_change", None, "no_change", "unknown_payment"]
    assert (got[1].audit_id, got[3].audit_id) == (10000, 10001)
    history = {r.audit_id: r.prior_amount for r in change.appends["payment_history"].collect()}
    assert history == {10000: D("10.00"), 10001: D("15.00")}
    dels = [request(1, "DELETE_PAYMENT", payment_id=100, student_id=2),
            request(2, "DELETE_PAYMENT", payment_id=100, student_id=1),
            request(3, "DELETE_PAYMENT", payment_id=100, student_id=1),
            request(4, "DELETE_PAYMENT", payment_id=None, student_id=1)]
    change = W.delete_payments(tables(spark, dels))
    got = by_seq(change.report)
    assert [got[s].reason for s in range(1, 5)] == ["wrong_student", None, "unknown_payment", "missing_parameter"]
    assert [r.payment_id for r in change.tables["payment"].collect()] == [101]


def test_student_detail_requests(spark):
    reqs = [request(1, "CHANGE_ADDRESS", student_id=1, street_address="1 A St", city="X", province="ab",
                    postal_code="t5k2j1"),
            request(2, "CHANGE_ADDRESS", student_id=1, street_address="2 B St", city="Y", province=" bc ",
                    postal_code="T5K2J2"),
            request(3, "CHANGE_ADDRESS", student_id=1, street_address="3 C St", city="Z", province="Alberta",
                    postal_code="T5K2J2"),
            request(4, "CHANGE_ADDRESS", student_id=99, street_address="4", city="W", province="AB",
                    postal_code="T5K2J2"),
            request(5, "CORRECT_NAME", student_id=99, first_name="A", last_name="B"),
            request(6, "LEAVE_CLUBS", student_id=1), request(7, "LEAVE_CLUBS", student_id=1)]
    t = tables(spark, reqs)
    got = by_seq(W.change_addresses(t).report)
    assert [got[s].outcome for s in range(1, 5)] == ["superseded", "applied", "bad_province", "no_op"]
    student = {r.student_id: r for r in W.change_addresses(t).tables["student"].collect()}
    assert (student[1].city, student[1].province, student[1].postal_code) == ("Y", "BC", "T5K2J2")
    assert by_seq(W.correct_names(t).report)[5].outcome == "unknown_student"
    leave = by_seq(W.leave_clubs(t).report)
    assert (leave[6].memberships_removed, leave[7].memberships_removed) == (2, 0)
    decided = by_seq(W.process_student_requests(t))
    assert decided[1].accepted and decided[1].reason is None and decided[3].reason == "bad_province"


def test_mark_raise_rounds_each_time_and_caps(spark):
    t = tables(spark, [])
    once = {r.student_id: r.new_mark for r in C.adjust_course_marks(t, ["math300 "]).report.collect()}
    assert once == {1: D("93.50"), 2: D("93.50")}
    twice = {r.student_id: r.new_mark for r in C.adjust_course_marks(t, ["MATH300", "MATH300"]).report.collect()}
    assert twice == {1: D("100.00"), 2: D("100.00")}
    table = {(r.student_id, r.course_id): r.mark for r in
             C.adjust_course_marks(t, ["MATH300"]).tables["registration"].collect()}
    assert table[(3, "MATH300")] is None


def test_whole_queue_applies_every_kind_once(spark):
    reqs = [request(1, "REGISTER", student_id=4, course_id="ARTS400", semester="2024S"),
            request(2, "PAY", student_id=1, amount=D("40.00"), payment_type_id=1),
            request(3, "WITHDRAW", student_id=1, course_id="MATH300", semester="2024S"),
            request(4, "TRANSFER", student_id=2, course_id="MATH300", semester="2024S", to_course_id="DATA101"),
            request(5, "CHANGE_ADDRESS", student_id=3, street_address="5 E St", city="Q", province="ab",
                    postal_code="T5K2J1"),
            request(6, "CORRECT_NAME", student_id=3, first_name="Ann", last_name="Bee"),
            request(7, "LEAVE_CLUBS", student_id=1),
            request(8, "UPDATE_PAYMENT", payment_id=101, student_id=2, amount=D("25.00"), payment_type_id=1),
            request(9, "DELETE_PAYMENT", payment_id=100, student_id=1),
            request(10, "UPDATE_PAYMENT", payment_id=100, student_id=1, amount=D("5.00"), payment_type_id=1),
            request(11, "PAY", student_id=2, amount=D("30.00"), payment_type_id=1),
            request(12, "ENROL", student_id=2)]
    change = W.student_request_changes(tables(spark, reqs))
    got = by_seq(change.report)
    assert all(got[s].accepted for s in range(1, 12))
    assert (got[12].accepted, got[12].reason) == (False, "unknown_action")
    student = {r.student_id: r for r in change.tables["student"].collect()}
    assert student[1].balance_owing == D("0.00") and student[2].balance_owing is None
    assert student[4].balance_owing == D("300.00") and student[3].balance_owing == D("600.00")
    assert (student[3].first_name, student[3].last_name, student[3].city, student[3].province) == ("Ann", "Bee", "Q", "AB")
    rows = {(r.student_id, r.course_id, r.semester): r.withdraw_yn for r in change.tables["registration"].collect()}
    assert len(rows) == 7 and change.tables["registration"].count() == 7
    assert rows[(1, "MATH300", "2024S")] == "Y" and rows[(2, "MATH300", "2024S")] == "Y"
    assert rows[(2, "DATA101", "2024S")] == "N" and rows[(4, "ARTS400", "2024S")] == "N"
    payments = {r.payment_id: (r.student_id, r.amount) for r in change.tables["payment"].collect()}
    assert payments == {101: (2, D("25.00")), 102: (1, D("40.00")), 103: (2, D("30.00"))}
    assert [(r.student_id, r.club_id) for r in change.tables["club_membership"].collect()] == [(2, "CHESS")]
    history = sorted((r.audit_id, r.payment_id, r.dml_action, r.prior_amount)
                     for r in change.appends["payment_history"].collect())
    assert history == [(10000, 101, "UPDATE", D("20.00")), (10001, 100, "DELETE", D("10.00")),
                       (10002, 100, "UPDATE", D("10.00"))]
    assert [r.seq for r in change.appends["rejected_requests"].collect()] == [12]


def balance_written(spark, requests, balance):
    """Student 1's balance after the whole queue, with that balance before it."""
    student = [(1, "Ann", "Lee", "F", None, None, "AB", None, TS(1990, 1, 1), balance)]
    courses = [("DATA101", "Data", 45, None, D("300.00")), ("MATH300", "Math", 30, None, D("1164.51"))]
    taken = [(1, "MATH300", s, None, "N", 1) for s in ("2023S", "2024S")]
    t = tables(spark, requests, student=student, course=courses, registration=taken)
    return W.student_request_changes(t).tables["student"].first().balance_owing


def register(seq, semester="2025S"):
    return request(seq, "REGISTER", student_id=1, course_id="DATA101", semester=semester)


def withdraw(seq, semester="2024S"):
    return request(seq, "WITHDRAW", student_id=1, course_id="MATH300", semester=semester)


def test_balances_follow_the_order_of_the_requests(spark):
    pay = request(4, "PAY", student_id=1, amount=D("50.00"), payment_type_id=1)
    assert balance_written(spark, [withdraw(1), register(2)], D("100.00")) == D("300.00")
    assert balance_written(spark, [register(1), withdraw(2)], D("100.00")) == D("0.00")
    assert balance_written(spark, [withdraw(1), register(2)], None) == D("300.00")
    assert balance_written(spark, [register(1), register(2, "2025J"), withdraw(3)], None) == D("0.00")
    assert balance_written(spark, [register(1), pay], None) is None
    assert balance_written(spark, [withdraw(1), register(2), withdraw(3, "2023S"), pay, register(5, "2025J")], D("100.00")) == D("250.00") + D("50.00")


def test_payments_without_a_student_are_rejected_together(spark):
    reqs = [request(i, "PAY", amount=D("5.00"), payment_type_id=1) for i in range(1, 40)]
    report = W.post_payments(tables(spark, reqs)).report
    assert {(r.accepted, r.reason) for r in report.collect()} == {(False, "missing_parameter")} and report.count() == 39
