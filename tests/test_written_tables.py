"""What changes write: whole tables when they apply, nothing when they are refused."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tests.conftest import D, TS, frame, request, school
from tests.test_workflows import tables

from registrar.operators.changes import TableChange, write_change
from registrar.school import changes, load, reports, rules, workflows
from registrar.sources.tables import publish_tables, read_published


def written(spark, change, target, name):
    return spark.read.parquet(write_change(change, str(target))[name])


def test_rejected_batch_writes_no_registrations(spark, tmp_path):
    t = tables(spark, [request(1, "REGISTER", student_id=3, course_id="HIST200", semester="2024S")])
    paths = write_change(rules.reject_batch(t), str(tmp_path / "out"))
    assert set(paths) == {"report"} and spark.read.parquet(paths["report"]).first().accepted is False


def test_accepted_batch_keeps_existing_registrations(spark, tmp_path):
    t = tables(spark, [request(1, "REGISTER", student_id=4, course_id="HIST200", semester="2024S")])
    assert written(spark, rules.reject_batch(t), tmp_path / "out", "registration").count() == t["registration"].count() + 1


def test_hire_writes_the_whole_staff_table(spark, tmp_path):
    t = tables(spark, [], staff_position=[(10, "Provost"), (11, "Dean")])
    assert sorted(r.staff_id for r in written(
        spark, changes.hire_into_open_position(t), tmp_path / "out", "staff").collect()) == [1, 2]


def test_promotion_writes_all_registrations(spark, tmp_path):
    t = tables(spark, [])
    wait = spark.createDataFrame([(1, 5, 4, "HIST200", "2024S", TS(2024, 1, 1))],
                                 "log_id long, seq long, student_id long, course_id string, semester string, added_on timestamp_ntz")
    out = written(spark, rules.waitlist_promote(t["registration"], t["course"], wait), tmp_path / "out", "registration")
    assert out.count() == t["registration"].count() + 1 and out.where("student_id = 4").first().staff_id == 1


def test_equal_means_tie_whatever_the_number_of_marks(spark):
    rows = [(1, "HIST200", "2023S", D("50.05"), "N", 1)] + [(2, c, "2023S", D("50.05"), "N", 1) for c in ("HIST200", "MATH300", "ARTS400")]
    assert {r.student_id for r in reports.top_average_students(tables(spark, [], registration=rows)).collect()} == {1, 2}


def test_no_courses_listed_changes_no_mark(spark):
    t = tables(spark, [])
    change = changes.adjust_course_marks(t, [])
    assert change.report.count() == 0 and change.tables["registration"].exceptAll(t["registration"]).count() == 0


def test_marks_are_raised_once_for_each_listing(spark):
    change = changes.adjust_course_marks(tables(spark, []), ["math300 "])
    assert {r.new_mark for r in change.report.collect()} == {D("93.50")}


def test_erasing_with_a_missing_value_matches_nobody(spark):
    row = changes.erase_student(tables(spark, []), student_id=1, gender=None).report.first()
    assert row.matched is False and row.registrations_removed == 0


def test_transfers_are_chained_to_the_end(spark):
    courses = ["MATH300", "HIST200", "ARTS400", "DATA101"]
    steps = [request(i + 1, "TRANSFER", student_id=1, course_id=a, semester="2024S", to_course_id=b)
             for i, (a, b) in enumerate(zip(courses, courses[1:]))]
    assert all(r.accepted for r in workflows.transfer_registrations(tables(spark, steps)).report.collect())


def test_published_tables_are_read_back_whole(spark, tmp_path):
    t = tables(spark, [request(1, "REGISTER", student_id=4, course_id="HIST200", semester="2024S")])
    change = rules.reject_batch(t)
    write_change(change, str(tmp_path / "out"))
    found = read_published(spark, str(tmp_path / "out"))
    assert set(found) == {*change.tables, *change.appends, "report"}
    assert found["registration"].exceptAll(change.tables["registration"]).isEmpty()


def test_a_write_that_breaks_halfway_publishes_nothing(spark, tmp_path):
    good, bad = spark.range(3), spark.range(3).select(F.raise_error(F.lit("broken for the test")).alias("id"))
    with pytest.raises(PySparkException):
        write_change(TableChange(good, {"first": good, "second": bad}), str(tmp_path / "out"))
    assert (tmp_path / "out" / "first.parquet").exists()
    with pytest.raises(PySparkException):
        read_published(spark, str(tmp_path / "out"))


def test_history_is_partitioned_as_the_change_says(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, kind string")
    publish_tables({"history": rows}, str(tmp_path / "out"), {"history": ("kind",)})
    assert (tmp_path / "out" / "history.parquet" / "kind=a").exists()
    assert read_published(spark, str(tmp_path / "out"))["history"].where("kind = 'b'").first().id == 2


def test_changed_input_is_loaded_again(spark, tmp_path):
    raw, folder = school(spark), str(tmp_path)
    for name, rows in raw.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    assert load.loaded_tables(spark, folder)["staff_position"].count() == 0
    assert load.loaded_tables(spark, folder) is load.loaded_tables(spark, folder)
    frame(spark, "staff_position", [(1, "Dean")]).write.mode("append").parquet(f"{folder}/staff_position.parquet")
    assert load.loaded_tables(spark, folder)["staff_position"].count() == 1
