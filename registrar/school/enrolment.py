"""New courses, new students and enrolments from paper forms.

Forms name a course by its title and may come from people who are not students
yet.  Each job judges all its rows at once and reports the first failing check
of each.  New rows take the declared defaults of the columns that the forms
lack (:data:`registrar.sources.schemas.DEFAULTS`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.dates import AS_OF, years_before
from registrar.operators.changes import TableChange
from registrar.operators.relational import dense_rank_ids, with_missing_columns
from registrar.operators.sql import query
from registrar.school.constraints import MINIMUM_AGE_YEARS
from registrar.sources import schemas

Tables = Mapping[str, DataFrame]


def new_rows(table: str, rows: DataFrame) -> DataFrame:
    """Rows for ``table`` in its column order, with defaults for the columns they lack."""
    return with_missing_columns(rows, schemas.SCHOOL_TABLES[table], schemas.DEFAULTS.get(table))


def add_courses(t: Tables) -> TableChange:
    """Add the courses of ``new_courses`` that are sound and new.

    Reasons in order: missing_parameter, too_long, bad_value, exists, repeated
    (a smaller ``entry_id`` has the same id, whatever became of it).  Ids compare
    trimmed and upper-cased.
    """
    judged = query(t, """
        WITH n AS (SELECT entry_id, upper(trim(course_id)) AS course_id, course_name, course_hours, course_cost FROM {new_courses}),
             f AS (SELECT course_id, min(entry_id) AS first_entry FROM n GROUP BY course_id)
        SELECT n.*, CASE WHEN n.course_id IS NULL OR n.course_name IS NULL OR n.course_hours IS NULL OR n.course_cost IS NULL
                              THEN 'missing_parameter'
                         WHEN char_length(n.course_id) > 7 OR char_length(n.course_name) > 40 THEN 'too_long'
                         WHEN n.course_hours <= 0 OR n.course_cost < 0 THEN 'bad_value'
                         WHEN c.course_id IS NOT NULL THEN 'exists'
                         WHEN n.entry_id > f.first_entry THEN 'repeated' END AS reason
        FROM n LEFT JOIN f ON f.course_id = n.course_id
        LEFT JOIN (SELECT DISTINCT course_id FROM {course}) c ON c.course_id = n.course_id""")
    added = new_rows("course", judged.where("reason IS NULL"))
    report = query({"j": judged, "a": added}, """
        SELECT j.entry_id, j.course_id, j.reason IS NULL AS accepted, j.reason, a.max_students
        FROM {j} j LEFT JOIN {a} a ON a.course_id = j.course_id AND j.reason IS NULL""")
    return TableChange(report, {"course": t["course"].unionByName(added)}, {"rejected_courses": report.where("NOT accepted")})


def admit_new_students(t: Tables, as_of: dt.datetime = AS_OF) -> TableChange:
    """Admit the people on enrolment forms without a student id.

    Reasons in order: missing_parameter, too_long, bad_gender, too_young (under
    the minimum age at ``as_of``).  Every accepted form is one new student, with
    the ids after the largest existing one in ``form_id`` order.
    """
    judged = query(t, """
        SELECT form_id, first_name, last_name, upper(trim(gender)) AS gender, street_address, birthdate,
               CASE WHEN first_name IS NULL OR last_name IS NULL OR gender IS NULL OR birthdate IS NULL THEN 'missing_parameter'
                    WHEN char_length(first_name) > 25 OR char_length(last_name) > 35 OR char_length(street_address) > 35 THEN 'too_long'
                    WHEN upper(trim(gender)) NOT IN ('M', 'F') THEN 'bad_gender'
                    WHEN birthdate > CAST(:youngest AS TIMESTAMP_NTZ) THEN 'too_young' END AS reason
        FROM {enrolment_forms} WHERE student_id IS NULL""", {"youngest": years_before(as_of, MINIMUM_AGE_YEARS)})
    start = query(t, "SELECT coalesce(max(student_id), 0) + 1 AS s FROM {student}").scalar()
    numbered = dense_rank_ids(judged.where("reason IS NULL").drop("reason"), "form_id", start=start, name="student_id")
    admitted = new_rows("student", numbered)
    report = query({"j": judged, "n": numbered.select("form_id", "student_id"), "a": admitted}, """
        SELECT j.form_id, j.reason IS NULL AS accepted, j.reason, n.student_id, a.province, a.balance_owing
        FROM {j} j LEFT JOIN {n} n ON n.form_id = j.form_id LEFT JOIN {a} a ON a.student_id = n.student_id""")
    return TableChange(report, {"student": t["student"].unionByName(admitted)}, {"rejected_forms": report.where("NOT accepted")})


def enrol_by_course_name(t: Tables, raw_student: DataFrame, as_of: dt.datetime = AS_OF) -> TableChange:
    """Enrol people in courses that their forms give by name.

    New courses and new students are added first.  ``t`` holds the loaded tables
    with ``new_courses`` and ``enrolment_forms``; new student ids follow those of
    ``raw_student``, since ids of quarantined rows are taken too.  Names compare
    trimmed and without regard to case.  Reasons in order: missing_parameter,
    unknown_student, unknown_course_name, ambiguous_course_name (several courses
    have the name), already_registered (before, or by an earlier form, whatever
    became of it).
    """
    courses = add_courses(t)
    admitted = admit_new_students({**t, "student": raw_student}, as_of)
    newcomers = admitted.report.where("accepted").select("form_id", F.col("student_id").alias("new_id"))
    student = t["student"].unionByName(admitted.tables["student"].join(newcomers, F.col("student_id") == F.col("new_id"), "left_semi"))
    named = query({**t, "course": courses.tables["course"], "newcomers": newcomers}, """
        WITH c AS (SELECT lower(trim(course_name)) AS name, min(course_id) AS course_id, count(*) AS courses
                   FROM {course} GROUP BY lower(trim(course_name)))
        SELECT f.form_id, coalesce(f.student_id, n.new_id) AS student_id, f.course_name, upper(trim(f.semester)) AS semester,
               CASE WHEN c.courses = 1 THEN c.course_id END AS course_id, coalesce(c.courses, 0) AS courses
        FROM {enrolment_forms} f LEFT JOIN {newcomers} n ON n.form_id = f.form_id
        LEFT JOIN c ON c.name = lower(trim(f.course_name))""")
    report = query({**t, "student": student, "named": named}, """
        WITH f AS (SELECT student_id, course_id, semester, min(form_id) AS first_form FROM {named}
                   WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND semester IS NOT NULL
                   GROUP BY student_id, course_id, semester),
             j AS (SELECT n.form_id, n.student_id, n.course_id, n.semester,
                          CASE WHEN n.course_name IS NULL OR n.semester IS NULL THEN 'missing_parameter'
                               WHEN s.student_id IS NULL THEN 'unknown_student'
                               WHEN n.courses = 0 THEN 'unknown_course_name'
                               WHEN n.courses > 1 THEN 'ambiguous_course_name'
                               WHEN g.student_id IS NOT NULL OR n.form_id > f.first_form THEN 'already_registered' END AS reason
                   FROM {named} n
                   LEFT JOIN (SELECT DISTINCT student_id FROM {student}) s ON s.student_id = n.student_id
                   LEFT JOIN (SELECT DISTINCT student_id, course_id, semester FROM {registration}) g
                     ON g.student_id = n.student_id AND g.course_id = n.course_id AND g.semester = n.semester
                   LEFT JOIN f ON f.student_id = n.student_id AND f.course_id = n.course_id AND f.semester = n.semester)
        SELECT form_id, student_id, course_id, semester, reason IS NULL AS accepted, reason FROM j""")
    enrolled = new_rows("registration", report.where("accepted").select("student_id", "course_id", "semester"))
    return TableChange(
        report,
        {"course": courses.tables["course"], "student": student, "registration": t["registration"].unionByName(enrolled)},
        {"rejected_forms": report.where("NOT accepted")})
