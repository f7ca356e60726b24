"""Rules and audits over a change of the student-records tables.

A database trigger sees the changed table and the inserted and deleted row
images of one statement.  Here each rule is a job over the tables after a
change, or over a change set (a batch of requests, or before and after
images), and returns its violations or the rows to append to an audit or
queue table.  The caller decides what a violation does (see
:func:`reject_batch`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.operators.changes import TableChange
from registrar.operators.relational import dense_rank_ids, rank_within
from registrar.operators.sql import query
from registrar.school import workflows
from registrar.session import materialize
from registrar.school.workflows import CREDIT_LIMIT, requests_of

Tables = Mapping[str, DataFrame]

MAX_CLUBS = 3
MAX_COURSES_PER_TERM = 3
MAX_PRICE_RISE = "1.20"

# DuckDB SQL stating the audit rows of the raw balance feed, for the tests.
BALANCE_AUDIT_ROWS_SQL = """
SELECT DISTINCT change_id, student_id, changed_at, old_balance, new_balance FROM balance_changes
WHERE old_balance IS NOT NULL AND new_balance IS NOT NULL AND old_balance <> new_balance
"""


def max_memberships(t: Tables) -> DataFrame:
    """Students in more than three distinct clubs, over the whole membership table."""
    return query(t, f"""
        SELECT student_id, count(DISTINCT club_id) AS club_count FROM {{club_membership}}
        GROUP BY student_id HAVING count(DISTINCT club_id) > {MAX_CLUBS}""")


def credit_hold(t: Tables) -> DataFrame:
    """Registration requests from students who owe more than 500.00."""
    return query(t, """
        SELECT r.seq, r.student_id, s.balance_owing
        FROM {req} r JOIN (SELECT student_id, balance_owing FROM {student}) s ON s.student_id = r.student_id
        WHERE s.balance_owing > :limit""", {"limit": CREDIT_LIMIT}, extra={"req": requests_of(t, "REGISTER")})


def changed_keys_valid(t: Tables, actions: Sequence[str] = ("REGISTER", "TRANSFER")) -> DataFrame:
    """Registration rows to be inserted or changed whose student or course does not exist.

    REGISTER requests assign ``course_id``, TRANSFER requests ``to_course_id``;
    one row per request and bad column.  Staff is not assigned, so never checked.
    """
    parts = []
    if "REGISTER" in actions:
        parts.append("SELECT seq, student_id, course_id AS course FROM {reg}")
    if "TRANSFER" in actions:
        parts.append("SELECT seq, student_id, to_course_id AS course FROM {tra}")
    return query(t, f"""
        WITH c AS ({' UNION ALL '.join(parts)})
        SELECT c.seq, 'student_id' AS column_name, CAST(c.student_id AS STRING) AS value
        FROM c LEFT ANTI JOIN (SELECT student_id FROM {{student}}) s ON s.student_id = c.student_id
        UNION ALL
        SELECT c.seq, 'course_id' AS column_name, c.course AS value
        FROM c LEFT ANTI JOIN (SELECT course_id FROM {{course}}) k ON k.course_id = c.course""",
                 extra={"reg": requests_of(t, "REGISTER"), "tra": requests_of(t, "TRANSFER")})


def class_capacity(t: Tables) -> DataFrame:
    """Classes touched by a batch of registrations whose active enrolment would exceed the limit.

    Every complete REGISTER request counts as inserted; active rows are those
    not withdrawn.  Only touched classes are counted.
    """
    return query(t, """
        WITH ins AS (SELECT course_id, semester, count(*) AS n FROM {req}
                     WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND semester IS NOT NULL
                     GROUP BY course_id, semester),
             act AS (SELECT g.course_id, g.semester, count(*) AS n FROM {registration} g
                     LEFT SEMI JOIN ins ON ins.course_id = g.course_id AND ins.semester = g.semester
                     WHERE g.withdraw_yn = 'N' OR g.withdraw_yn IS NULL GROUP BY g.course_id, g.semester)
        SELECT ins.course_id, ins.semester, ins.n + coalesce(act.n, 0) AS active_students, c.max_students
        FROM ins JOIN {course} c ON c.course_id = ins.course_id
        LEFT JOIN act ON act.course_id = ins.course_id AND act.semester = ins.semester
        WHERE c.max_students IS NOT NULL AND ins.n + coalesce(act.n, 0) > c.max_students""",
                 extra={"req": requests_of(t, "REGISTER")})


def waitlist_overflow(t: Tables, registered: DataFrame | None = None) -> DataFrame:
    """The wait list: registration requests refused as class_full, numbered first come first served."""
    registered = registered if registered is not None else workflows.register_students(t).report
    full = query(t, """
        SELECT d.seq, d.student_id, d.course_id, d.semester, r.requested_at AS added_on
        FROM {d} d JOIN (SELECT seq, requested_at FROM {student_requests}) r ON r.seq = d.seq
        WHERE d.reason = 'class_full'""", extra={"d": registered})
    ranked = dense_rank_ids(full, "seq", start=1, name="log_id")
    return ranked.select("log_id", "seq", "student_id", "course_id", "semester", "added_on")


def waitlist_promote(registration: DataFrame, course: DataFrame, wait_list: DataFrame) -> TableChange:
    """Fill free seats from the wait list, earliest first, with the class's instructor.

    Free seats are the limit minus active rows (an unlimited class takes every
    queued request).  Students already registered in the class are skipped and
    use no seat; a student queued twice for a class is promoted at most once.
    """
    frames = {"registration": registration, "course": course, "w": wait_list}
    waiting = query(frames, """
        WITH q AS (SELECT w.* FROM {w} w LEFT ANTI JOIN {registration} g
                   ON g.student_id = w.student_id AND g.course_id = w.course_id AND g.semester = w.semester),
             q1 AS (SELECT student_id, course_id, semester, min(struct(added_on, log_id)) AS first
                    FROM q GROUP BY student_id, course_id, semester),
             cand AS (SELECT q1.student_id, q1.course_id, q1.semester, first.added_on, first.log_id FROM q1),
             act AS (SELECT g.course_id, g.semester, count_if(g.withdraw_yn = 'N' OR g.withdraw_yn IS NULL) AS active,
                            min(g.staff_id) AS staff_id
                     FROM {registration} g LEFT SEMI JOIN cand ON cand.course_id = g.course_id AND cand.semester = g.semester
                     GROUP BY g.course_id, g.semester)
        SELECT cand.*, c.max_students - coalesce(act.active, 0) AS free, act.staff_id
        FROM cand JOIN {course} c ON c.course_id = cand.course_id
        LEFT JOIN act ON act.course_id = cand.course_id AND act.semester = cand.semester""")
    placed = rank_within(waiting, ("course_id", "semester"), ("added_on", "log_id"))
    promoted = placed.where("free IS NULL OR place <= free").select("log_id", "student_id", "course_id", "semester", "staff_id")
    new_rows = query({"p": promoted}, """
        SELECT student_id, course_id, semester, CAST(NULL AS DECIMAL(5,2)) AS mark, 'N' AS withdraw_yn, staff_id
        FROM {p}""")
    remaining = query({"w": wait_list, "p": promoted}, "SELECT * FROM {w} w LEFT ANTI JOIN {p} p ON p.log_id = w.log_id")
    return TableChange(promoted, {"wait_list": remaining, "registration": registration.unionByName(new_rows)})


def teaching_load(t: Tables) -> DataFrame:
    """Instructors teaching more than three distinct courses in one semester."""
    return query(t, f"""
        SELECT staff_id, semester, count(DISTINCT course_id) AS courses FROM {{registration}}
        WHERE staff_id IS NOT NULL GROUP BY staff_id, semester
        HAVING count(DISTINCT course_id) > {MAX_COURSES_PER_TERM}""")


def audit_balance(balance_changes: DataFrame) -> DataFrame:
    """Audit rows for real balance changes: both values known and different, each change once."""
    return query({"b": balance_changes}, """
        SELECT DISTINCT change_id, student_id, changed_at, old_balance, new_balance FROM {b}
        WHERE old_balance IS NOT NULL AND new_balance IS NOT NULL AND old_balance <> new_balance""")


def price_increase(before: DataFrame, after: DataFrame) -> DataFrame:
    """Course cost changes that raise a non-negative cost by more than 20% at once, in exact decimal."""
    return query({"b": before, "a": after}, f"""
        SELECT b.course_id, b.course_cost AS old_cost, a.course_cost AS new_cost
        FROM {{b}} b JOIN {{a}} a ON a.course_id = b.course_id
        WHERE b.course_cost >= 0 AND a.course_cost > b.course_cost * {MAX_PRICE_RISE}""")


def insert_lockdown(offered: DataFrame) -> DataFrame:
    """Every row offered for insert into the club table is a violation; updates and deletes are allowed."""
    return offered.select("club_id", "club_name")


KEY_COLUMNS = ("student_id", "course_id", "semester")


def immutable_key(assigned: Sequence[str], before: DataFrame) -> DataFrame:
    """If an update assigns a registration key column, every updated row is a violation."""
    if any(c in KEY_COLUMNS for c in assigned):
        return before.select(*KEY_COLUMNS)
    return before.select(*KEY_COLUMNS).where(F.lit(False))


def reject_batch(t: Tables) -> TableChange:
    """Accept or reject a whole registration batch: one violation of any rule rejects every row.

    Violations are the credit hold, key validity (REGISTER rows) and class
    capacity rules.  The new registration table is produced only when accepted.
    """
    violations = query(t, """
        SELECT (SELECT count(*) FROM {a}) + (SELECT count(*) FROM {b}) + (SELECT count(*) FROM {c}) AS violations""",
                       extra={"a": credit_hold(t), "b": changed_keys_valid(t, ("REGISTER",)), "c": class_capacity(t)})
    req = requests_of(t, "REGISTER")
    report = query(t, """
        SELECT v.violations, v.violations = 0 AS accepted,
               CASE WHEN v.violations = 0 THEN (SELECT count(*) FROM {req}) ELSE 0 END AS inserted
        FROM {v} v""", extra={"v": violations, "req": req})
    report = materialize(report)
    if not report.first().accepted:
        return TableChange(report)
    registration = query(t, """
        SELECT * FROM {registration}
        UNION ALL
        SELECT student_id, course_id, semester, CAST(NULL AS DECIMAL(5,2)), 'N', CAST(NULL AS BIGINT)
        FROM {req}""", extra={"req": req})
    return TableChange(report, {"registration": registration})
