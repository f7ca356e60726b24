"""Set-based inserts, updates and deletes on the loaded student-records tables.

Each job returns a :class:`~registrar.operators.changes.TableChange`.  An
update is one projection in which every assigned column is computed from the
old row (``CASE WHEN matched THEN new ELSE old END``), so all expressions see
the values before the change.  A delete keeps the rows whose predicate is not
true, so a null predicate keeps the row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.functions.dates import AS_OF
from registrar.operators.changes import TableChange
from registrar.operators.quality import by_first_parent
from registrar.operators.relational import dense_rank_ids, with_missing_columns
from registrar.operators.sql import decimal_arg, query, require
from registrar.school import reports
from registrar.school.constraints import SCHOOL_RULES
from registrar.sources import schemas

Tables = Mapping[str, DataFrame]

REGISTRATION_KEY = SCHOOL_RULES["registration"].key


def reprice_courses(t: Tables, prefix: str = "", percent: Decimal | float = 10) -> TableChange:
    """Raise the cost of courses whose id starts with ``prefix`` by ``percent``, rounded half up to cents.

    A cost that no longer fits its column is an error (the cast fails).
    """
    require(prefix is not None and percent is not None, "prefix and percent must not be null")
    args = {"prefix": prefix, "pct": decimal_arg(percent)}
    new_cost = "CAST(round(course_cost * (1 + :pct / 100), 2) AS DECIMAL(6,2))"
    match = "startswith(lower(course_id), lower(:prefix))"
    report = query(t, f"""
        SELECT course_id, course_cost AS old_cost, {new_cost} AS new_cost FROM {{course}} WHERE {match}""", args)
    course = query(t, f"""
        SELECT course_id, course_name, course_hours, max_students,
               CASE WHEN {match} THEN {new_cost} ELSE course_cost END AS course_cost
        FROM {{course}}""", args)
    return TableChange(report, {"course": course})


def rename_city(t: Tables, from_city: str = "Ashford glen", to_city: str = "Ashford Glen") -> TableChange:
    """Set ``city`` to ``to_city`` wherever it equals ``from_city`` ignoring case and trailing blanks."""
    require(from_city is not None and to_city is not None, "from_city and to_city must not be null")
    args = {"from_city": from_city, "to_city": to_city}
    match = "lower(rtrim(city)) = lower(rtrim(:from_city))"
    report = query(t, f"""
        SELECT student_id, city AS old_city, CAST(:to_city AS STRING) AS new_city FROM {{student}} WHERE {match}""",
                   args)
    cols = [c if c != "city" else f"CASE WHEN {match} THEN CAST(:to_city AS STRING) ELSE city END AS city"
            for c in schemas.STUDENT.fieldNames()]
    student = query(t, f"SELECT {', '.join(cols)} FROM {{student}}", args)
    return TableChange(report, {"student": student})


def rename_courses_through_grades(t: Tables, name_pattern: str = "%Workshop%",
                                  new_name: str = "Workshop Series") -> TableChange:
    """Rename courses picked through the student grades view, the way an update through a join view works.

    The courses are those the view shows (a registration of a known student)
    whose name matches ``name_pattern`` (a LIKE pattern, ignoring case); only
    the course table changes.  The view's rows are never gathered: the join
    only supplies the distinct course ids.
    """
    require(name_pattern is not None and new_name is not None, "name_pattern and new_name must not be null")
    require(len(new_name) <= 40, "new_name is longer than 40 characters")
    picked = query({"g": reports.view_student_grades(t)}, """
        SELECT DISTINCT course_id FROM {g} WHERE course_name ILIKE :pattern""", {"pattern": name_pattern})
    report = query(t, """
        SELECT c.course_id, c.course_name AS old_name, CAST(:new_name AS STRING) AS new_name
        FROM {course} c LEFT SEMI JOIN {p} p ON p.course_id = c.course_id""", {"new_name": new_name},
                   extra={"p": picked})
    course = query(t, """
        SELECT c.course_id, CASE WHEN p.course_id IS NOT NULL THEN CAST(:new_name AS STRING) ELSE c.course_name END
                 AS course_name, c.course_hours, c.max_students, c.course_cost
        FROM {course} c LEFT JOIN {p} p ON p.course_id = c.course_id""", {"new_name": new_name}, extra={"p": picked})
    return TableChange(report, {"course": course})


def remove_inactive_clubs(t: Tables) -> TableChange:
    """Delete clubs that no membership row refers to."""
    report = query(t, """
        SELECT c.club_id, c.club_name FROM {club} c LEFT ANTI JOIN {club_membership} m ON c.club_id = m.club_id""")
    club = query(t, """
        SELECT c.club_id, c.club_name FROM {club} c LEFT SEMI JOIN {club_membership} m ON c.club_id = m.club_id""")
    return TableChange(report, {"club": club})


def hire_into_open_position(t: Tables, first_name: str = "Ada", last_name: str = "Byron",
                            hired: dt.datetime = AS_OF) -> TableChange:
    """Add a staff member to the only vacant position with the next staff id.

    No vacant position, or several, is an error and nothing is written.
    """
    require(first_name is not None and last_name is not None, "names must not be null")
    vacant = query(t, """
        SELECT position_id FROM {staff_position} p LEFT ANTI JOIN {staff} s ON p.position_id = s.position_id""")
    n = vacant.count()
    require(n == 1, f"expected exactly one vacant position, found {n}")
    row = query(t, """
        SELECT CAST((SELECT coalesce(max(staff_id), 0) FROM {staff}) + 1 AS BIGINT) AS staff_id,
               CAST(:first AS STRING) AS first_name, CAST(:last AS STRING) AS last_name,
               CAST(:hired AS TIMESTAMP_NTZ) AS date_hired, CAST(NULL AS TIMESTAMP_NTZ) AS date_released,
               v.position_id, CAST(NULL AS STRING) AS login_id
        FROM {vacant} v""", {"first": first_name, "last": last_name, "hired": hired}, extra={"vacant": vacant})
    return TableChange(row, {"staff": t["staff"].unionByName(row)})


def backfill_balance_owing(t: Tables) -> TableChange:
    """Set missing balances to 0.00; afterwards the column is required."""
    report = query(t, """
        SELECT student_id, balance_owing AS old_balance, CAST(0 AS DECIMAL(7,2)) AS new_balance
        FROM {student} WHERE balance_owing IS NULL""")
    cols = [c if c != "balance_owing" else "coalesce(balance_owing, CAST(0 AS DECIMAL(7,2))) AS balance_owing"
            for c in schemas.STUDENT.fieldNames()]
    student = query(t, f"SELECT {', '.join(cols)} FROM {{student}}")
    require(null_balances(student).isEmpty(), "students without a balance remain")
    return TableChange(report, {"student": student})


def null_balances(student: DataFrame) -> DataFrame:
    """Validation after the backfill: students that still lack a balance (expected empty)."""
    return query({"student": student}, "SELECT student_id FROM {student} WHERE balance_owing IS NULL")


def add_grade_letter(t: Tables) -> TableChange:
    """Registrations under the schema with a grade letter, which no existing row has.

    The new table also takes files with the letter filled and files written
    under the old schema: read with the new one, a column that a file lacks is null.
    """
    migrated = with_missing_columns(t["registration"], schemas.GRADED_REGISTRATION)
    return TableChange(migrated, {"registration": migrated})


def registration_dedupe(raw_registration: DataFrame) -> DataFrame:
    """One registration per student, course and semester from the raw rows.

    Codes are trimmed and upper-cased, exact repeats collapse, and where a key
    has several distinct rows the one stored last wins (corrections are
    appended after the rows they correct).  Storage order is the time the file
    was written, its path and the row's index in it, so the choice is repeatable.  Rows
    are dealt by student, in more partitions for a larger table, so a task holds few of them.
    """
    positioned = raw_registration.select("*", F.col("_metadata.file_path").alias("_file"),
                                         F.col("_metadata.row_index").alias("_row"),
                                         F.col("_metadata.file_modification_time").alias("_written"))
    return query({"r": by_first_parent(positioned, SCHOOL_RULES["registration"])}, """
        SELECT student_id, course_id, semester, latest.mark, latest.withdraw_yn, latest.staff_id FROM (
          SELECT student_id, upper(trim(course_id)) AS course_id, upper(trim(semester)) AS semester,
                 max_by(struct(mark, upper(trim(withdraw_yn)) AS withdraw_yn, staff_id), struct(_written, _file, _row)) AS latest
          FROM {r} GROUP BY 1, 2, 3)""")


def registration_change_images(before: DataFrame, after: DataFrame) -> DataFrame:
    """Row images that differ between two registration snapshots, with multiplicity.

    ``inserted`` rows are in ``after`` more often than in ``before``; ``deleted``
    the other way round.  Rows compare on all columns with nulls equal.
    """
    return query({"before": before, "after": after}, """
        SELECT *, 'inserted' AS image FROM (SELECT * FROM {after} EXCEPT ALL SELECT * FROM {before})
        UNION ALL
        SELECT *, 'deleted' AS image FROM (SELECT * FROM {before} EXCEPT ALL SELECT * FROM {after})""")


def _not_archived(rows: DataFrame, archive: DataFrame | None, key: Sequence[str]) -> DataFrame:
    """Rows whose key the archive doesn't hold yet, so that a batch archived again adds nothing."""
    return rows if archive is None else rows.join(archive.select(*key).distinct(), list(key), "left_anti").select(*rows.columns)


def archive_grades(t: Tables, year: str = "2019", archive: DataFrame | None = None) -> TableChange:
    """Move one year's registrations to the grade archive (partitioned by year).

    ``archive`` holds what earlier runs archived; rows that it has already leave
    the live table without being archived twice.
    """
    require(year is not None and len(str(year)) == 4 and str(year).isdigit(), "year must be four digits")
    args = {"year": str(year)}
    moved = query(t, "SELECT * FROM {registration} WHERE startswith(semester, :year)", args)
    kept = query(t, "SELECT * FROM {registration} WHERE NOT coalesce(startswith(semester, :year), false)", args)
    added = _not_archived(moved, archive, REGISTRATION_KEY).withColumn("year", F.lit(str(year)))
    return TableChange(moved, {"registration": kept}, {"grade_archive": added}, {"grade_archive": ("year",)})


def _payment_archive_rows(t: Tables, payments: DataFrame, archive: DataFrame | None, order_by: str = "payment_id") -> DataFrame:
    """Archive rows of the payments not archived yet, with the student's names and the payment method.

    ``archive_id`` continues after the largest one in the archive, in ``order_by`` order, with a distributed dense rank.
    """
    joined = query(t, """
        SELECT p.*, s.first_name, s.last_name, pt.payment_type_description AS payment_method
        FROM {moved} p JOIN {student} s ON s.student_id = p.student_id
        JOIN {payment_type} pt ON pt.payment_type_id = p.payment_type_id""", extra={"moved": _not_archived(payments, archive, ["payment_id"])})
    last = 0 if archive is None else query({"a": archive}, "SELECT coalesce(max(archive_id), 0) AS last FROM {a}").first().last
    return dense_rank_ids(joined, order_by, start=last + 1, name="archive_id")


def archive_payments(t: Tables, archive: DataFrame | None = None) -> TableChange:
    """Move every payment to the archive with the student's names and the payment method.

    The payment table becomes empty.  ``archive`` holds what earlier runs
    archived; a payment that it has already is not archived twice.
    """
    added = _payment_archive_rows(t, t["payment"], archive).select(schemas.PAYMENT_ARCHIVE.fieldNames())
    empty = query(t, "SELECT * FROM {payment} WHERE false")
    return TableChange(added.drop("payment_id"), {"payment": empty}, {"payment_archive": added})


SCHOOL_YEARS = (*range(2015, 2026), 2020)


def close_school_years(t: Tables, years: Sequence[int] = SCHOOL_YEARS, grade_archive: DataFrame | None = None,
                       payment_archive: DataFrame | None = None) -> TableChange:
    """Close years one after another: move their registrations and payments to archives that may hold earlier years.

    All years are closed in one pass: a row leaves at the first place of its
    year in the list, so closing a year again moves nothing.  Rows that an
    archive has already, as after a close that stopped before the live tables
    were replaced, are not archived twice.  The report has one row per place in
    the list with the rows archived there, and the rows then archived and left.
    """
    require(all(y is not None for y in years), "years must not be null")
    spark = t["registration"].sparkSession
    places = spark.createDataFrame([(i, int(y)) for i, y in enumerate(years, start=1)], "position int, year int")
    closing = places.groupBy("year").agg(F.min("position").alias("position"))
    frames = {**t, "closing": closing}
    grades = query(frames, """
        SELECT g.*, CAST(c.year AS STRING) AS year, c.position FROM {registration} g JOIN {closing} c ON left(g.semester, 4) = CAST(c.year AS STRING)""")
    paid = query(frames, """
        SELECT p.*, struct(c.position, p.payment_id) AS place FROM {payment} p JOIN {closing} c ON year(p.payment_date) = c.year""")
    new_grades = _not_archived(grades, grade_archive, REGISTRATION_KEY)
    new_paid = _payment_archive_rows(t, paid, payment_archive, "place")

    def count(rows: DataFrame | None) -> int:
        return 0 if rows is None else rows.count()

    before = {"grades": count(t["registration"]), "payments": count(t["payment"]),
              "old_grades": count(grade_archive), "old_payments": count(payment_archive)}
    report = query({"places": places, "g": grades, "ng": new_grades, "p": paid, "np": new_paid}, """
        WITH c AS (SELECT position, count(*) AS gone, 0 AS added, 0 AS paid, 0 AS kept FROM {g} GROUP BY position
                   UNION ALL SELECT position, 0, count(*), 0, 0 FROM {ng} GROUP BY position
                   UNION ALL SELECT place.position, 0, 0, count(*), 0 FROM {p} GROUP BY place.position
                   UNION ALL SELECT place.position, 0, 0, 0, count(*) FROM {np} GROUP BY place.position),
             s AS (SELECT l.position, l.year, coalesce(sum(gone), 0) AS gone, coalesce(sum(added), 0) AS added,
                          coalesce(sum(paid), 0) AS paid, coalesce(sum(kept), 0) AS kept
                   FROM {places} l LEFT JOIN c ON c.position = l.position GROUP BY l.position, l.year)
        SELECT position, year, added AS grades_moved, kept AS payments_moved,
               :old_grades + sum(added) OVER w AS grades_archived, :old_payments + sum(kept) OVER w AS payments_archived,
               :grades - sum(gone) OVER w AS grades_left, :payments - sum(paid) OVER w AS payments_left
        FROM s WINDOW w AS (ORDER BY position)""", before)
    live = {
        "registration": query(frames, "SELECT g.* FROM {registration} g LEFT ANTI JOIN {closing} c ON left(g.semester, 4) = CAST(c.year AS STRING)"),
        "payment": query(frames, "SELECT p.* FROM {payment} p LEFT ANTI JOIN {closing} c ON year(p.payment_date) = c.year")}
    return TableChange(report, live, {"grade_archive": new_grades.drop("position"),
                                      "payment_archive": new_paid.select(schemas.PAYMENT_ARCHIVE.fieldNames())}, {"grade_archive": ("year",)})


PARENT_TABLES = ("staff_position", "payment_type", "club", "staff", "course", "student")


def delete_records(t: Tables, records: Sequence[tuple[str, str]] | None = None) -> TableChange:
    """Delete records, given as (table, key text), but refuse those that other rows refer to.

    Without ``records`` every row of the six parent tables is offered.  All are
    judged on the tables before the batch, so a record stays even if all rows
    that refer to it are deleted with it.  The report counts those rows
    (``children``) and says 'deleted', 'refused' or 'unknown'.
    """
    spark = t["student"].sparkSession
    known = " UNION ALL ".join(f"SELECT '{n}' AS table_name, {SCHOOL_RULES[n].row_key()} AS row_key FROM {{{n}}}" for n in PARENT_TABLES)
    references = [(fk.parent, child, fk.column) for child, spec in SCHOOL_RULES.items() for fk in spec.foreign_keys]
    children = " UNION ALL ".join(
        f"SELECT '{parent}' AS table_name, CAST({column} AS STRING) AS row_key, count(*) AS n FROM {{{child}}} "
        f"WHERE {column} IS NOT NULL GROUP BY {column}" for parent, child, column in references)
    known = query(t, known)
    offered = known
    if records is not None:
        require(all(n in PARENT_TABLES and k is not None for n, k in records), f"records name a table of {PARENT_TABLES} and a key")
        keys = [(n, k.strip(" ").upper() if SCHOOL_RULES[n].key[0] in SCHOOL_RULES[n].codes else k) for n, k in records]
        offered = spark.createDataFrame(keys, "table_name string, row_key string")
    report = query({"offered": offered, "known": known, "children": query(t, children)}, """
        WITH c AS (SELECT table_name, row_key, sum(n) AS children FROM {children} GROUP BY table_name, row_key),
             o AS (SELECT DISTINCT table_name, row_key FROM {offered})
        SELECT o.table_name, o.row_key,
               CASE WHEN k.row_key IS NULL THEN 'unknown' WHEN c.children > 0 THEN 'refused' ELSE 'deleted' END AS outcome,
               coalesce(c.children, 0) AS children
        FROM o LEFT JOIN (SELECT DISTINCT table_name, row_key FROM {known}) k ON k.table_name = o.table_name AND k.row_key = o.row_key
        LEFT JOIN c ON c.table_name = o.table_name AND c.row_key = o.row_key""")
    left = {n: query({n: t[n], "r": report}, f"""
        SELECT d.* FROM {{{n}}} d LEFT ANTI JOIN (SELECT row_key FROM {{r}} WHERE table_name = '{n}' AND outcome = 'deleted') r
        ON r.row_key = {SCHOOL_RULES[n].row_key('d')}""") for n in PARENT_TABLES}
    return TableChange(report, left, {"refused_records": report.where("outcome = 'refused'")})


def assign_payment_ids(requests: DataFrame, payment: DataFrame) -> DataFrame:
    """Dense payment ids for the PAY requests, continuing after the largest existing id, in seq order."""
    pay = query({"student_requests": requests}, """
        SELECT seq FROM {student_requests} WHERE upper(trim(action)) = 'PAY'""")
    start = query({"payment": payment}, "SELECT coalesce(max(payment_id), 0) + 1 AS s FROM {payment}").scalar()
    return dense_rank_ids(pay, "seq", start=start, name="payment_id").select("seq", "payment_id")


def _apply_raise(x: str, times: int) -> str:
    for _ in range(times):
        x = f"least(round({x} * 1.1, 2), 100.00)"
    return f"CAST({x} AS DECIMAL(5,2))"


def adjust_course_marks(t: Tables, course_ids: Sequence[str] = ("DATA475", "data475 ", "HIST318")) -> TableChange:
    """Raise the non-null marks of the listed courses by 10%, rounded half up, capped at 100.

    A course listed twice is raised twice, each raise rounded.  Ungraded stays ungraded.
    """
    require(course_ids is not None and all(c is not None for c in course_ids), "course ids must not be null")
    times: dict[str, int] = {}
    for c in course_ids:
        key = c.strip(" ").upper()
        times[key] = times.get(key, 0) + 1
    args = {f"course{i}": k for i, k in enumerate(times)}
    cases = " ".join(f"WHEN course_id = :course{i} THEN {_apply_raise('mark', n)}" for i, n in enumerate(times.values()))
    new_mark = f"CASE WHEN mark IS NULL THEN NULL {cases} ELSE mark END"
    listed = " OR ".join(f"course_id = :{name}" for name in args) or "false"
    report = query(t, f"""
        SELECT student_id, course_id, semester, mark AS old_mark, {new_mark} AS new_mark
        FROM {{registration}} WHERE ({listed}) AND mark IS NOT NULL""", args)
    cols = [c if c != "mark" else f"{new_mark} AS mark"
            for c in schemas.REGISTRATION.fieldNames()]
    registration = query(t, f"SELECT {', '.join(cols)} FROM {{registration}}", args)
    return TableChange(report, {"registration": registration})


def erase_student(t: Tables, student_id: int = 200900000085, first_name: str = "Kio", last_name: str = "Vefenley",
                  gender: str = "F", birthdate: dt.datetime = dt.datetime(1987, 5, 25, 14, 47)) -> TableChange:
    """Remove a student's registrations, payments, memberships and row when all five values match.

    A null among them matches nobody.  History tables are untouched.  One report row with the distinct rows removed.
    """
    args = {"id": student_id, "first": first_name, "last": last_name, "gender": gender, "birth": birthdate}
    matched = """(SELECT count(*) > 0 FROM {student} WHERE student_id = :id AND first_name = :first
                  AND last_name = :last AND gender = :gender AND birthdate = CAST(:birth AS TIMESTAMP_NTZ))"""
    report = query(t, f"""
        SELECT CAST(:id AS BIGINT) AS student_id, m AS matched,
               CASE WHEN m THEN (SELECT count(*) FROM (SELECT DISTINCT * FROM {{registration}} WHERE student_id = :id))
                    ELSE 0 END AS registrations_removed,
               CASE WHEN m THEN (SELECT count(*) FROM (SELECT DISTINCT * FROM {{payment}} WHERE student_id = :id))
                    ELSE 0 END AS payments_removed,
               CASE WHEN m THEN (SELECT count(*) FROM (SELECT DISTINCT * FROM {{club_membership}} WHERE student_id = :id))
                    ELSE 0 END AS memberships_removed
        FROM (SELECT {matched} AS m)""", args)
    tables = {
        name: query(t, f"SELECT * FROM {{{name}}} WHERE NOT ({matched} AND student_id <=> :id)", args)
        for name in ("registration", "payment", "club_membership", "student")
    }
    return TableChange(report, tables)


def _positions(t: Tables, rows: Sequence[tuple], schema: T.StructType) -> DataFrame:
    spark = next(iter(t.values())).sparkSession
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], schema)


DEFAULT_NEW_CLUBS = (("chess", "Chess Club"), ("ROBOT", "Robotics"), (None, "Nameless"), ("CHESS", "Chess Again"),
                     ("WAYTOOLONGCLUBID", "Long"), ("origami", "Paper Folding"))


def add_clubs(t: Tables, new_clubs: Sequence[tuple[str | None, str | None]] = DEFAULT_NEW_CLUBS) -> TableChange:
    """Add clubs from (id, name) pairs in list order; existing or repeated ids are rejected."""
    schema = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("raw_id", T.StringType()),
                           T.StructField("club_name", T.StringType())])
    req = _positions(t, new_clubs, schema)
    outcome = query(t, """
        WITH r AS (SELECT position, upper(trim(raw_id)) AS club_id, raw_id, club_name FROM {req}),
             k AS (SELECT r.*, row_number() OVER (PARTITION BY club_id ORDER BY position) AS nth FROM r)
        SELECT position, club_id, club_name,
               CASE WHEN raw_id IS NULL OR club_name IS NULL THEN 'missing_parameter'
                    WHEN char_length(club_id) > 10 OR char_length(club_name) > 50 THEN 'too_long'
                    WHEN club_id IN (SELECT club_id FROM {club}) THEN 'exists'
                    WHEN nth > 1 THEN 'repeated'
                    ELSE 'applied' END AS outcome
        FROM k""", extra={"req": req})
    report = outcome.select("position", "club_id", "outcome")
    club = query(t, "SELECT club_id, club_name FROM {club} UNION ALL "
                    "SELECT club_id, club_name FROM {o} WHERE outcome = 'applied'", extra={"o": outcome})
    return TableChange(report, {"club": club})


DEFAULT_NEW_POSITIONS = ("Registrar", "lecturer ", None, "Dean", "Registrar", "Campus Safety Officer")


def add_positions(t: Tables, descriptions: Sequence[str | None] = DEFAULT_NEW_POSITIONS) -> TableChange:
    """Add unseen position descriptions (5 to 50 characters) with consecutive new ids."""
    schema = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("description", T.StringType())])
    req = _positions(t, [(d,) for d in descriptions], schema)
    outcome = query(t, """
        WITH k AS (SELECT position, description,
                          row_number() OVER (PARTITION BY lower(rtrim(description)) ORDER BY position) AS nth
                   FROM {req}),
             o AS (SELECT position, description,
                          CASE WHEN description IS NULL THEN 'missing_parameter'
                               WHEN char_length(description) < 5 OR char_length(description) > 50 THEN 'bad_length'
                               WHEN lower(rtrim(description)) IN
                                    (SELECT lower(rtrim(position_description)) FROM {staff_position}) THEN 'exists'
                               WHEN nth > 1 THEN 'repeated'
                               ELSE 'applied' END AS outcome
                   FROM k)
        SELECT position, description, outcome,
               CASE WHEN outcome = 'applied' THEN
                 (SELECT coalesce(max(position_id), 0) FROM {staff_position})
                 + sum(CASE WHEN outcome = 'applied' THEN 1 ELSE 0 END) OVER (ORDER BY position) END AS position_id
        FROM o""", extra={"req": req})
    staff_position = query(t, """
        SELECT position_id, position_description FROM {staff_position} UNION ALL
        SELECT position_id, description FROM {o} WHERE outcome = 'applied'""", extra={"o": outcome})
    return TableChange(outcome, {"staff_position": staff_position})


def _club_list(t: Tables, club_ids: Sequence[str | None]) -> DataFrame:
    schema = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("raw_id", T.StringType())])
    return _positions(t, [(c,) for c in club_ids], schema)


DEFAULT_CLUB_LIST = ("ROBOT", "robot ", None, "NOSUCHCLUB", "INACTIVE", "CHOIR")


def clear_club(t: Tables, club_ids: Sequence[str | None] = DEFAULT_CLUB_LIST) -> TableChange:
    """Remove all members of the listed clubs in order; unknown or (by then) empty clubs are rejected."""
    req = _club_list(t, club_ids)
    outcome = query(t, """
        WITH r AS (SELECT position, raw_id, upper(trim(raw_id)) AS club_id FROM {req}),
             m AS (SELECT club_id, count(DISTINCT student_id) AS members FROM {club_membership} GROUP BY club_id),
             k AS (SELECT r.*, row_number() OVER (PARTITION BY r.club_id ORDER BY position) AS nth,
                          c.club_id IS NOT NULL AS known, coalesce(m.members, 0) AS members
                   FROM r LEFT JOIN {club} c ON c.club_id = r.club_id LEFT JOIN m ON m.club_id = r.club_id)
        SELECT position, club_id,
               CASE WHEN raw_id IS NULL THEN 'missing_parameter' WHEN NOT known THEN 'unknown_club'
                    WHEN members = 0 OR nth > 1 THEN 'empty_club' ELSE 'applied' END AS outcome,
               CASE WHEN raw_id IS NOT NULL AND known AND members > 0 AND nth = 1 THEN members ELSE 0 END
                 AS members_removed
        FROM k""", extra={"req": req})
    membership = query(t, """
        SELECT * FROM {club_membership} m LEFT ANTI JOIN (SELECT club_id FROM {o} WHERE outcome = 'applied') a
        ON m.club_id = a.club_id""", extra={"o": outcome})
    return TableChange(outcome, {"club_membership": membership})


def dissolve_club(t: Tables, club_ids: Sequence[str | None] = DEFAULT_CLUB_LIST) -> TableChange:
    """Remove the listed clubs and their memberships in order; an unknown (or already dissolved) club is rejected."""
    req = _club_list(t, club_ids)
    outcome = query(t, """
        WITH r AS (SELECT position, raw_id, upper(trim(raw_id)) AS club_id FROM {req}),
             m AS (SELECT club_id, count(DISTINCT student_id) AS members FROM {club_membership} GROUP BY club_id),
             k AS (SELECT r.*, row_number() OVER (PARTITION BY r.club_id ORDER BY position) AS nth,
                          c.club_id IS NOT NULL AS known, coalesce(m.members, 0) AS members
                   FROM r LEFT JOIN {club} c ON c.club_id = r.club_id LEFT JOIN m ON m.club_id = r.club_id)
        SELECT position, club_id,
               CASE WHEN raw_id IS NULL THEN 'missing_parameter' WHEN NOT known OR nth > 1 THEN 'unknown_club'
                    ELSE 'applied' END AS outcome,
               CASE WHEN raw_id IS NOT NULL AND known AND nth = 1 THEN members ELSE 0 END AS members_removed
        FROM k""", extra={"req": req})
    gone = "(SELECT club_id FROM {o} WHERE outcome = 'applied')"
    membership = query(t, f"SELECT * FROM {{club_membership}} m LEFT ANTI JOIN {gone} a ON m.club_id = a.club_id",
                       extra={"o": outcome})
    club = query(t, f"SELECT * FROM {{club}} c LEFT ANTI JOIN {gone} a ON c.club_id = a.club_id",
                 extra={"o": outcome})
    return TableChange(outcome, {"club_membership": membership, "club": club})
