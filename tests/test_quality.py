"""Validation finds planted faults, passes clean rows, and loading quarantines with cascade."""

from tests.conftest import D, TS, frame, school

from registrar.operators import quality
from registrar.operators.sql import query, run_sql
from registrar.school import validation as V
from registrar.school.changes import registration_dedupe
from registrar.school.constraints import SCHOOL_RULES
from registrar.school.load import LoadedTables, load_school_records
from registrar.school.reports import approx_students_per_course
from registrar.session import materialize_table


def raw_tables(spark):
    t = dict(
        staff_position=[(10, "Provost"), (11, "Dean"), (12, "Vacant Post")],
        payment_type=[(1, "Cash"), (2, None)],
        club=[("CHESS", "Chess Club"), ("ROBOT", "Robotics"), ("WAYTOOLONGID", "Long")],
        course=[("DATA101", "Data", 45, None, D("450.00")), ("HIST200", "History", 0, 10, D("100.00")),
                ("MATH300", "Math", 30, 5, D("99.99"))],
        student=[
            (1, "Ann", "Lee", "f", None, "Calgary", "ab", "T5K2J1", TS(1990, 1, 1), D("10.00")),
            (2, "Bo", "Orr", "M", None, None, "Alberta", "T5K2J1", TS(1990, 1, 1), D("0.00")),
            (3, "Cy", "Ng", "M", None, None, "AB", "T5K 2J1", TS(2012, 1, 1), D("-5.00")),
            (4, "Di", "Kay", None, None, None, None, None, TS(1990, 1, 1), None),
        ],
        staff=[(1, "Sam", "Hill", TS(2010, 1, 1), None, 10, None),
               (2, "Lu", "Park", TS(2015, 1, 1), TS(2014, 1, 1), 11, None),
               (3, "Mo", "Chan", TS(2016, 1, 1), None, 99, None)],
        registration=[
            (1, "data101 ", "2024s", D("90"), "n", 1),
            (1, "DATA101", "2024S", D("80"), "N", 1),
            (1, "MATH300", "2024S", D("120"), "N", 1),
            (2, "MATH300", "2024S", D("70"), "N", 1),
            (1, "HIST200", "2024S", D("60"), "N", 1),
            (1, "MATH300", "24S", D("60"), "N", 1),
            (1, "MATH300", "2023S", None, None, 3),
            (1, "MATH300", "2022J", D("75"), None, None),
        ],
        payment=[(1, TS(2020, 1, 1), D("10.00"), 1, 1), (2, TS(2020, 1, 1), D("-1.00"), 1, 1),
                 (3, TS(2020, 1, 1), D("5.00"), 9, 1)],
        club_membership=[(1, "chess"), (1, "CHESS"), (1, "ROBOT"), (1, "ROBOT"), (5, "ROBOT")],
    )
    return school(spark, **t)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_checks_find_planted_faults(spark):
    raw = raw_tables(spark)
    v = rows(V.validate_school_records(raw))
    expected = {
        ("club", "length:club_id", "WAYTOOLONGID"),
        ("course", "domain:course_hours", "HIST200"),
        ("student", "length:province", "2"), ("student", "pattern:province", "2"),
        ("student", "length:postal_code", "3"), ("student", "pattern:postal_code", "3"),
        ("student", "min_age", "3"), ("student", "domain:balance_owing", "3"),
        ("student", "not_null:gender", "4"),
        ("staff", "released_after_hired", "2"), ("staff", "foreign_key:position_id", "3"),
        ("registration", "primary_key", "1|DATA101|2024S"),
        ("registration", "domain:mark", "1|MATH300|2024S"),
        ("registration", "pattern:semester", "1|MATH300|24S"),
        ("payment", "domain:amount", "2"), ("payment", "foreign_key:payment_type_id", "3"),
        ("club_membership", "primary_key", "1|CHESS"),
        ("club_membership", "foreign_key:student_id", "5|ROBOT"),
    }
    assert expected <= v
    # Clean rows and nulls in nullable columns raise nothing.
    assert not any(k == ("student", "1") for (tname, _, key) in v for k in [(tname, key)])
    assert ("registration", "foreign_key:staff_id", "1|MATH300|2022J") not in v
    assert rows(V.check_cross_column(raw)) == {("staff", "released_after_hired", "2")}
    assert rows(V.check_temporal(raw)) == {("student", "min_age", "3")}


def test_load_quarantines_children_of_quarantined_parents(spark):
    raw = raw_tables(spark)
    result = load_school_records(raw)
    loaded = {n: rows(df) for n, df in result.tables.items()}
    assert loaded["student"] == {(1, "Ann", "Lee", "F", None, "Calgary", "AB", "T5K2J1", TS(1990, 1, 1), D("10.00"))}
    assert {r[0] for r in loaded["staff"]} == {1}
    assert loaded["registration"] == {(1, "MATH300", "2022J", D("75.00"), None, None)}
    assert loaded["club_membership"] == {(1, "ROBOT")}
    summary = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_quarantined) for r in result.summary.collect()}
    assert summary["club_membership"] == (5, 1, 3)
    assert summary["registration"] == (8, 1, 7)
    for name, (read, ok, held) in summary.items():
        assert ok + held == raw[name].distinct().count()
    held = {tuple(r.rules) for r in result.quarantine["registration"].collect()}
    assert ("parent_not_loaded",) in held and ("primary_key",) in held


def test_rows_of_one_key_differ_by_where_their_nulls_are(spark):
    raw = school(spark, registration=[(1, "DATA101", "2024S", None, "N", 1), (1, "DATA101", "2024S", D("1"), "N", None),
                                      (1, "MATH300", "2024S", None, None, 1), (1, "MATH300", "2024S", None, None, 1)])
    keys = [r.row_key for r in V.check_primary_keys(raw).where("table_name = 'registration'").collect()]
    assert keys == ["1|DATA101|2024S"]


def test_keys_are_judged_without_sorting_whole_rows(spark):
    plan = V.validate_school_records(raw_tables(spark))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_students_per_course_are_counted_in_ranges_of_classes(spark):
    plan = approx_students_per_course(raw_tables(spark))._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(course_id" in plan


def test_references_are_judged_in_partitions_that_stay_small(spark):
    raw = raw_tables(spark)
    found = V.check_foreign_keys(raw)
    assert rows(found) == {("staff", "foreign_key:position_id", "3"), ("payment", "foreign_key:payment_type_id", "3"),
                           ("club_membership", "foreign_key:student_id", "5|ROBOT")}
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_only_tables_in_use_are_loaded(spark):
    tables = LoadedTables(school(spark))
    query(tables, "SELECT * FROM {student}")
    assert set(tables.loaded) == {"student"}
    query(tables, "SELECT * FROM {registration}")
    assert set(tables.loaded) == {"student", "course", "staff", "staff_position", "registration"}


def test_larger_tables_have_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(quality, "PARTITION_ROWS", 10)
    rows = frame(spark, "registration", [(i, "DATA101", "2024S", None, "N", None) for i in range(95)])
    assert quality.by_first_parent(rows, SCHOOL_RULES["registration"]).rdd.getNumPartitions() == 10
    assert registration_dedupe(materialize_table(rows, "registrations")).rdd.getNumPartitions() == 10


def test_tables_load_in_one_pass_as_after_validation(spark):
    raw = raw_tables(spark)
    expected, tables = load_school_records(raw).tables, LoadedTables(raw)
    for name in SCHOOL_RULES:
        assert sorted(map(repr, tables[name].collect())) == sorted(map(repr, expected[name].collect())), name


def test_keyed_rows_are_judged_without_a_second_shuffle(spark, monkeypatch):
    monkeypatch.setattr(quality, "PARTITION_ROWS", 10)
    spec = SCHOOL_RULES["registration"].only(lambda rule: rule.startswith("not_null:"))
    rows = materialize_table(frame(spark, "registration", [(i, "DATA101", "2024S", None, "N", None) for i in range(95)]), "registrations")
    kept = run_sql(spark, quality.faultless_sql(spec, rows.columns), {"raw": quality.by_key(rows, spec)})
    assert kept.count() == 95
    assert kept.rdd.getNumPartitions() == 10
