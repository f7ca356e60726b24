"""New courses, new students and enrolments by course name.  All people, courses and forms are made up for the tests."""

from tests.conftest import D, TS, frame
from tests.test_workflows import tables

from registrar.operators.changes import write_change
from registrar.school import changes, enrolment, reports
from registrar.sources import schemas
from registrar.sources.tables import read_table

COURSES = [(1, "hist200", "History", 30, D("10.00")), (2, "NEWS100 ", "Newsroom", 30, D("10.00")), (3, "news100", "Newsroom 2", 30, D("10.00")),
           (4, "ZERO100", "Zero", 0, D("1.00")), (5, "OWES100", "Owes", 1, D("-1.00")), (6, "TOOLONG1", "Long", 1, D("1.00")),
           (7, None, "No id", 1, D("1.00")), (8, "ZERO100", "Zero again", 3, D("1.00")), (9, "ARTS900", " arts", 3, D("1.00")),
           (10, "LONG100", "x" * 41, 3, D("1.00"))]


def form(form_id, student_id=None, course="Newsroom", semester="2026s ", **person):
    values = {"first_name": "Ann", "last_name": "Roe", "gender": "f ", "birthdate": TS(2000, 1, 1), **person} if student_id is None else person
    given = {"form_id": form_id, "student_id": student_id, "course_name": course, "semester": semester, **values}
    return tuple(given.get(name) for name in schemas.ENROLMENT_FORMS.fieldNames())


def forms(spark, rows):
    t = tables(spark, [])
    return {**t, "new_courses": frame(spark, "new_courses", COURSES), "enrolment_forms": frame(spark, "enrolment_forms", rows)}


def test_new_courses_are_checked_and_take_the_declared_default(spark):
    change = enrolment.add_courses(forms(spark, []))
    got = {r.entry_id: (r.course_id, r.reason, r.max_students) for r in change.report.collect()}
    assert got == {1: ("HIST200", "exists", None), 2: ("NEWS100", None, 0), 3: ("NEWS100", "repeated", None), 4: ("ZERO100", "bad_value", None),
                   5: ("OWES100", "bad_value", None), 6: ("TOOLONG1", "too_long", None), 7: (None, "missing_parameter", None),
                   8: ("ZERO100", "repeated", None), 9: ("ARTS900", None, 0), 10: ("LONG100", "too_long", None)}
    added = {r.course_id: r for r in change.tables["course"].collect()}
    assert len(added) == 6 and (added["NEWS100"].course_name, added["NEWS100"].course_cost) == ("Newsroom", D("10.00"))


def test_new_students_get_the_next_ids_and_defaults(spark):
    rows = [form(5), form(3), form(4, gender=None), form(6, first_name="x" * 26), form(7, gender="X"), form(8, birthdate=TS(2010, 9, 1, 0, 1)),
            form(9, birthdate=TS(2010, 9, 1), street_address="1 High St"), form(10, student_id=1)]
    change = enrolment.admit_new_students(forms(spark, rows))
    got = {r.form_id: (r.reason, r.student_id, r.province, r.balance_owing) for r in change.report.collect()}
    assert got == {3: (None, 8, "AB", D("0.00")), 5: (None, 9, "AB", D("0.00")), 9: (None, 10, "AB", D("0.00")),
                   **{i: (reason, None, None, None) for i, reason in ((4, "missing_parameter"), (6, "too_long"), (7, "bad_gender"), (8, "too_young"))}}
    added = change.tables["student"].where("student_id = 10").first()
    assert (added.gender, added.street_address, added.city, added.postal_code) == ("F", "1 High St", None, None)


def test_forms_enrol_by_course_name(spark, tmp_path):
    rows = [form(1, 1, "newsroom "), form(2, 1), form(3, 99), form(4, 1, "No such course"), form(5, 1, "ARTS"), form(6, 1, None),
            form(7, 1, semester=None), form(8), form(9, gender="X"), form(10, 1, "MATH", "2024S"), form(11, 2, "Newsroom", "2026M")]
    t = forms(spark, rows)
    change = enrolment.enrol_by_course_name(t, t["student"])
    got = {r.form_id: (r.student_id, r.course_id, r.reason) for r in change.report.collect()}
    assert got == {1: (1, "NEWS100", None), 2: (1, "NEWS100", "already_registered"), 3: (99, "NEWS100", "unknown_student"),
                   4: (1, None, "unknown_course_name"), 5: (1, None, "ambiguous_course_name"), 6: (1, None, "missing_parameter"),
                   7: (1, "NEWS100", "missing_parameter"), 8: (8, "NEWS100", None), 9: (None, "NEWS100", "unknown_student"),
                   10: (1, "MATH300", "already_registered"), 11: (2, "NEWS100", None)}
    written = write_change(change, str(tmp_path / "out"))
    added = spark.read.parquet(written["registration"]).where("course_id = 'NEWS100'").collect()
    assert {(r.student_id, r.semester, r.mark, r.withdraw_yn, r.staff_id) for r in added} == {
        (1, "2026S", None, "N", None), (8, "2026S", None, "N", None), (2, "2026M", None, "N", None)}
    assert spark.read.parquet(written["rejected_forms"]).count() == 8
    assert spark.read.parquet(written["student"]).where("student_id = 8").count() == 1


def test_old_and_new_registration_files_read_as_one_table(spark, tmp_path):
    t, folder = tables(spark, []), str(tmp_path / "out")
    path = write_change(changes.add_grade_letter(t), folder)["registration"]
    frame(spark, "registration", [(70, "HIST200", "2026S", None, "N", 1)]).write.mode("append").parquet(path)
    spark.createDataFrame([(71, "HIST200", "2026S", D("81.00"), "N", 1, "A")], schemas.GRADED_REGISTRATION).write.mode("append").parquet(path)
    rows = read_table(spark, folder, "registration", schemas.GRADED_REGISTRATION)
    assert rows.drop("grade_letter").where("student_id < 70").exceptAll(t["registration"]).isEmpty()
    assert {(r.student_id, r.grade_letter) for r in rows.collect() if r.student_id >= 70 or r.grade_letter} == {(70, None), (71, "A")}
    assert rows.count() == t["registration"].count() + 2


def test_transcripts_total_up_to_each_semester(spark):
    taken = [(1, "HIST200", "2023S", D("60.00"), "N", 1), (1, "MATH300", "2023S", D("90.00"), "Y", 1), (1, "ARTS400", "2023S", D("71.00"), None, 1),
             (1, "HIST200", "2024J", D("80.00"), "N", 1), (1, "MATH300", "2024M", None, "N", 1), (2, "MATH300", "2024M", None, "N", 1)]
    got = {(r.student_id, r.semester, r.course_id): tuple(r)[4:] for r in reports.student_transcripts(tables(spark, [], registration=taken)).collect()}
    assert got == {
        (1, "2023S", "HIST200"): ("C", D("60.00"), 60, 65.5), (1, "2023S", "MATH300"): ("W", None, 60, 65.5), (1, "2023S", "ARTS400"): ("C", D("71.00"), 60, 65.5),
        (1, "2024J", "HIST200"): ("C", D("80.00"), 90, 211 / 3), (1, "2024M", "MATH300"): ("E", None, 90, 211 / 3), (2, "2024M", "MATH300"): ("E", None, 0, None)}
