"""What table changes, rules and order jobs report and write.  All records, requests and orders are made up for the tests."""

from tests.conftest import D, TS, frame, request
from tests.test_reports import base
from tests.test_workflows import tables
from tests.test_written_jobs import form, order_forms

from registrar.orders import normalize
from registrar.school import changes, reports, rules


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def same(df, expected):
    assert rows(df) == sorted(expected, key=repr)


def ids(df):
    return sorted(r[0] for r in df.collect())


def test_costs_rise_for_one_prefix(spark):
    change = changes.reprice_courses(base(spark), "hist", D("12.345"))
    same(change.report, [("HIST200", D("100.00"), D("112.35"))])
    same(change.tables["course"].select("course_id", "course_cost"),
         [("DATA101", D("450.00")), ("HIST200", D("112.35")), ("MATH300", D("100.00")), ("ARTS400", D("300.00"))])


def test_city_names_are_unified(spark):
    change = changes.rename_city(base(spark), "CALGARY  ", "Calgary")
    same(change.report, [(1, "Calgary ", "Calgary"), (2, "calgary", "Calgary")])
    same(change.tables["student"].select("student_id", "city"), [(1, "Calgary"), (2, "Calgary"), (3, None), (4, None)])


def test_clubs_without_members_go(spark):
    change = changes.remove_inactive_clubs(base(spark))
    same(change.report, [("NA%X", "Odd"), ("EMPTY", "Nobody")])
    assert ids(change.tables["club"]) == ["CHESS", "NASA"]


def test_missing_balances_become_zero(spark):
    change = changes.backfill_balance_owing(base(spark))
    same(change.report, [(2, None, D("0.00"))])
    same(change.tables["student"].select("student_id", "balance_owing"), [(1, D("10.00")), (2, D("0.00")), (3, D("600.00")), (4, D("0.00"))])


def test_a_student_is_erased_only_when_all_values_match(spark):
    change = changes.erase_student(base(spark), 1, "Anna", "Lee", "F", TS(1990, 10, 1))
    same(change.report, [(1, True, 2, 2, 2)])
    assert ids(change.tables["student"]) == [2, 3, 4] and ids(change.tables["payment"]) == [3, 4]
    assert ids(change.tables["registration"]) == [2, 2, 3] and ids(change.tables["club_membership"]) == [2]
    kept = changes.erase_student(base(spark), 1, "Anna", "Lee", "F", TS(1990, 10, 2))
    same(kept.report, [(1, False, 0, 0, 0)])
    assert {n: df.count() for n, df in kept.tables.items()} == {"registration": 5, "payment": 4, "club_membership": 3, "student": 4}


def test_the_last_stored_registration_wins(spark, tmp_path):
    raw = [(1, "data101 ", "2024s", D("99.00"), "n", 1), (1, "DATA101", "2024S", D("60.00"), "N", 1), (2, "DATA101", "2024S", None, None, None), (2, "DATA101", "2024S", None, None, None)]
    frame(spark, "registration", raw).coalesce(1).write.parquet(str(tmp_path / "r"))
    same(changes.registration_dedupe(spark.read.parquet(str(tmp_path / "r"))), [raw[1], raw[2]])


def test_change_images_count_repeated_rows(spark):
    a, b, c = [(i, "DATA101", "2024S", None, "N", None) for i in (1, 2, 3)]
    images = changes.registration_change_images(frame(spark, "registration", [a, a, b]), frame(spark, "registration", [a, c, c]))
    same(images, [(*a, "deleted"), (*b, "deleted"), (*c, "inserted"), (*c, "inserted")])


def test_payment_ids_follow_the_requests(spark):
    t = tables(spark, [request(5, "pay "), request(2, "PAY"), request(3, "REGISTER")])
    same(changes.assign_payment_ids(t["student_requests"], t["payment"]), [(2, 102), (5, 103)])


def test_new_clubs_are_checked_in_order(spark):
    change = changes.add_clubs(base(spark), [("chess", "Chess Club"), ("robot", "Robotics"), (None, "Nameless"), ("ROBOT ", "Again"), ("WAYTOOLONGCLUBID", "Long")])
    same(change.report, [(1, "CHESS", "exists"), (2, "ROBOT", "applied"), (3, None, "missing_parameter"), (4, "ROBOT", "repeated"), (5, "WAYTOOLONGCLUBID", "too_long")])
    assert ids(change.tables["club"]) == ["CHESS", "EMPTY", "NA%X", "NASA", "ROBOT"]


def test_new_positions_get_the_next_ids(spark):
    change = changes.add_positions(base(spark), ["Registrar", "provost ", None, "Dean", "registrar", "Campus Guard"])
    same(change.report, [(1, "Registrar", "applied", 13), (2, "provost ", "exists", None), (3, None, "missing_parameter", None), (4, "Dean", "bad_length", None),
                         (5, "registrar", "repeated", None), (6, "Campus Guard", "applied", 14)])
    assert ids(change.tables["staff_position"]) == [10, 11, 12, 13, 14]


def test_clubs_are_cleared_and_dissolved_once(spark):
    listed = ["chess", "CHESS ", None, "NOSUCH", "EMPTY"]
    cleared = changes.clear_club(base(spark), listed)
    same(cleared.report, [(1, "CHESS", "applied", 2), (2, "CHESS", "empty_club", 0), (3, None, "missing_parameter", 0), (4, "NOSUCH", "unknown_club", 0), (5, "EMPTY", "empty_club", 0)])
    same(cleared.tables["club_membership"], [(1, "NASA")])
    dissolved = changes.dissolve_club(base(spark), listed)
    assert [r.outcome for r in dissolved.report.orderBy("position").collect()] == ["applied", "unknown_club", "missing_parameter", "unknown_club", "applied"]
    assert ids(dissolved.tables["club"]) == ["NA%X", "NASA"]
    same(dissolved.tables["club_membership"], [(1, "NASA")])


def register(seq, student, course="HIST200"):
    return request(seq, "REGISTER", student_id=student, course_id=course, semester="2024S")


def test_rules_over_members_and_teachers(spark):
    joined = [(1, c) for c in ("A", "B", "C", "D", "D")] + [(2, c) for c in ("A", "B", "C", "C")]
    taught = [(1, c, s, None, "N", 1) for c, s in (("A", "2024S"), ("B", "2024S"), ("C", "2024S"), ("D", "2024S"), ("D", "2023S"))] + [(2, c, "2024S", None, "N", None) for c in "ABCD"]
    t = base(spark, club_membership=joined, registration=taught)
    same(rules.max_memberships(t), [(1, 4)])
    same(rules.teaching_load(t), [(1, "2024S", 4)])


def test_rules_over_requests(spark):
    asked = [register(i, s) for i, s in enumerate((1, 2, 3, 4, 5), start=1)] + [register(6, 99, "DATA101"), register(7, 6, "NOPE101"), register(8, 6, "MATH300"),
             request(9, "TRANSFER", student_id=1, course_id="MATH300", to_course_id="GONE999", semester="2024S")]
    t = tables(spark, asked)
    same(rules.credit_hold(t), [(3, 3, D("600.00"))])
    same(rules.changed_keys_valid(t), [(6, "student_id", "99"), (7, "course_id", "NOPE101"), (9, "course_id", "GONE999")])
    same(rules.class_capacity(t), [("HIST200", "2024S", 6, 5)])


def test_refused_for_a_full_class_means_waiting(spark):
    t = tables(spark, [register(i, s) for i, s in enumerate((4, 5, 6, 7, 2, 1), start=1)])
    same(rules.waitlist_overflow(t), [(1, 5, 2, "HIST200", "2024S", TS(2026, 1, 1, 0, 5)), (2, 6, 1, "HIST200", "2024S", TS(2026, 1, 1, 0, 6))])


def test_rules_over_updates(spark):
    def priced(*costs):
        return frame(spark, "course", [(f"C{i}", "x", 1, None, D(c)) for i, c in enumerate(costs)])

    same(rules.price_increase(priced("100.00", "100.00", "0.00", "9.00"), priced("120.00", "120.01", "0.01", "5.00")),
         [("C1", D("100.00"), D("120.01")), ("C2", D("0.00"), D("0.01"))])
    t = base(spark)
    assert rules.immutable_key(["mark"], t["registration"]).count() == 0 and rules.immutable_key(["mark", "semester"], t["registration"]).count() == 5
    assert rules.insert_lockdown(t["club"]).count() == 4


def test_order_dates_and_totals(spark):
    t = order_forms(spark)
    april = TS(2019, 4, 1)
    same(normalize.standardize_order_dates(t), [(1, "Mar 5, 2019", TS(2019, 3, 5), 1), (2, "March 30, 2019", TS(2019, 3, 30), 1), (3, "soon", None, 0),
                                                (4, "2019-04-01", april, 1), (5, "2019-04-01", april, 1)])
    five, tax = D("5.0000"), D("0.2500")
    same(normalize.orders_3nf(t), [(1, 1, TS(2019, 3, 5), five, tax, five + tax, 1), (2, 1, TS(2019, 3, 30), five, None, None, 1), (3, 1, None, five, tax, five + tax, 1),
                                   (4, 2, april, D("9.0000"), tax, D("9.2500"), 1), (5, 2, april, D("0.0000"), tax, tax, 0)])


def test_customers_and_items_have_one_row_each(spark):
    t = order_forms(spark)
    customer = ("Ann", "Roe", "1 High St", "Leduc", "AB", "T1T1T1", "(780)555-0100", "a@example.com")
    same(normalize.customers_3nf(t), [(1, *customer, 2), (2, *customer, 1)])
    same(normalize.normalization_conflicts(t), [("customer", "1", "email", 2)])
    pens = [("Pen", "3.0000"), ("Pen", "4.0000"), ("Biro", "4.0000"), ("Biro", "3.0000"), (None, "1.0000")]
    forms = [form(i, items=[("A1", name, 1, D(price), D("1.0000"))]) for i, (name, price) in enumerate(pens)]
    same(normalize.inventory_items_2nf({"order_forms": frame(spark, "order_forms", forms)}), [("A1", "Biro", D("4.0000"), 2, 3)])


def test_a_lost_line_is_noticed(spark):
    t = order_forms(spark)
    assert normalize.order_forms_lossless(t).count() == 0
    same(normalize.order_forms_lossless(t, details=normalize.order_details_1nf(t).where("order_number != 4")), [(4, "form_only"), (4, "rebuilt_only")])


def test_faulty_forms_name_their_rules(spark):
    faulty = list(form(7, items=[("A1", "Pen", 0, D("3.0000"), D("-1.0000"))], gst=D("-0.0100")))
    faulty[2], faulty[6], faulty[7], faulty[8] = "7up", "ZZ", "12345", "555"
    found = normalize.check_order_forms({"order_forms": frame(spark, "order_forms", [form(6), tuple(faulty)])})
    same(found, [(7, rule) for rule in ("first_name", "gst", "phone_number", "postal_code", "province", "quantity", "selling_price", "subtotal")])


def test_data_dictionary(spark):
    found = {(r.table_name, r.column_name): tuple(r) for r in reports.catalog_columns(base(spark)).collect()}
    assert len(found) == 41
    assert found["student", "balance_owing"] == ("student", 10, "balance_owing", "decimal(7,2)", False)
    assert found["registration", "semester"] == ("registration", 3, "semester", "string", True)
    assert found["course", "course_hours"] == ("course", 3, "course_hours", "smallint", True)
