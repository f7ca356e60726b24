"""Bulk request jobs over a table of student requests.

The records' procedures serve one request per call.  Here a job takes the
whole queue (``student_requests``), filters its action, decides every
request at once and returns a report (one row per request with its outcome),
the next versions of the changed tables and the rows to append to history.
Reasons are checked in a fixed order and the first failing one is reported.

How requests that depend on each other are decided:

* seats in a class: rank requests by ``seq`` within the class and compare
  with the free seats (only classes with a limit are ranked, and a class with
  very many requests is ranked by many tasks);
* repeats of one request: a grouped ``min(seq)`` per key, joined back;
* the latest valid request per student wins: a grouped ``max(seq)``;
* edits of one payment see earlier edits: the state before a request is the
  previous valid request of the same payment (``lag``), so no fold is needed;
* payments against a balance are a true sequential fold (a rejected payment
  uses no balance): requests are hash-partitioned by student, sorted by
  ``seq`` and folded in one streaming pass with constant memory per task;
* chained transfers (A to B, then B to C) run in rounds: each round accepts,
  per student and semester, the earliest transfer that is valid against the
  current state and rejects the ones before it, then checkpoints.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.functions.text import POSTAL_CODE_MASK, PROVINCE_MASK
from registrar.operators.changes import TableChange, write_change
from registrar.operators.relational import dense_rank_ids, rank_within, total_not_below_zero
from registrar.operators.sql import query, require
from registrar.school.load import loaded_tables
from registrar.session import materialize, materialize_table
from registrar.sources import schemas
from registrar.sources import tables as io

Tables = Mapping[str, DataFrame]

CREDIT_LIMIT = Decimal("500.00")
FIRST_AUDIT_ID = 10000


def requests_of(t: Tables, action: str) -> DataFrame:
    """Requests of one action (trimmed and upper-cased), with code parameters normalized."""
    return query(t, """
        SELECT seq, upper(trim(action)) AS action, requested_at, student_id,
               upper(trim(course_id)) AS course_id, upper(trim(semester)) AS semester,
               upper(trim(to_course_id)) AS to_course_id, amount, payment_type_id, payment_id,
               first_name, last_name, street_address, city, province, postal_code
        FROM {student_requests} WHERE upper(trim(action)) = :action""", {"action": action})


def _student_columns(overrides: Mapping[str, str]) -> str:
    return ", ".join(f"{overrides[c]} AS {c}" if c in overrides else f"s.{c}" for c in schemas.STUDENT.fieldNames())


# -- registrations -------------------------------------------------------------------------------------------------


def register_students(t: Tables) -> TableChange:
    """Admit registration requests while classes have room and charge the course cost.

    Reasons in order: missing_parameter, unknown_student, unknown_course,
    already_registered (existing registration, or an earlier request of the
    batch for the same class and student), credit_hold (balance above 500.00
    at batch start), class_full.  Active seats are rows not withdrawn.
    """
    req = requests_of(t, "REGISTER")
    decided = query(t, """
        WITH r AS (SELECT seq, student_id, course_id, semester FROM {req}),
             f AS (SELECT student_id, course_id, semester, min(seq) AS first_seq FROM r
                   WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND semester IS NOT NULL
                   GROUP BY student_id, course_id, semester),
             j AS (SELECT r.*, s.student_id IS NOT NULL AS known_student, s.balance_owing,
                          c.course_id IS NOT NULL AS known_course, c.max_students,
                          e.student_id IS NOT NULL AS registered, f.first_seq
                   FROM r
                   LEFT JOIN (SELECT student_id, balance_owing FROM {student}) s ON s.student_id = r.student_id
                   LEFT JOIN (SELECT course_id, max_students FROM {course}) c ON c.course_id = r.course_id
                   LEFT JOIN (SELECT student_id, course_id, semester FROM {registration}) e
                     ON e.student_id = r.student_id AND e.course_id = r.course_id AND e.semester = r.semester
                   LEFT JOIN f ON f.student_id = r.student_id AND f.course_id = r.course_id AND f.semester = r.semester),
             p AS (SELECT *, CASE WHEN student_id IS NULL OR course_id IS NULL OR semester IS NULL THEN 'missing_parameter'
                                  WHEN NOT known_student THEN 'unknown_student'
                                  WHEN NOT known_course THEN 'unknown_course'
                                  WHEN registered OR seq > first_seq THEN 'already_registered'
                                  WHEN balance_owing > :limit THEN 'credit_hold' END AS pre_reason
                   FROM j)
        SELECT seq, student_id, course_id, semester, max_students, pre_reason FROM p""", {"limit": CREDIT_LIMIT}, extra={"req": req})
    decided = materialize_table(decided, "admission-requests")
    waiting = decided.where("pre_reason IS NULL AND max_students IS NOT NULL").select("seq", "course_id", "semester", "max_students")
    placed = rank_within(waiting, ("course_id", "semester"), "seq")
    decided = query(t, """
        WITH active AS (SELECT course_id, semester, count(*) AS active FROM {registration}
                        WHERE withdraw_yn = 'N' OR withdraw_yn IS NULL GROUP BY course_id, semester),
             full AS (SELECT w.seq FROM {w} w LEFT JOIN active a ON a.course_id = w.course_id AND a.semester = w.semester
                      WHERE w.place > w.max_students - coalesce(a.active, 0))
        SELECT p.seq, p.student_id, p.course_id, p.semester,
               coalesce(p.pre_reason, CASE WHEN f.seq IS NOT NULL THEN 'class_full' END) AS reason
        FROM {p} p LEFT JOIN full f ON f.seq = p.seq""", extra={"p": decided, "w": placed})
    decided = decided.select("seq", "student_id", "course_id", "semester", F.col("reason").isNull().alias("accepted"), "reason")
    registration = query(t, """
        SELECT * FROM {registration} UNION ALL
        SELECT student_id, course_id, semester, CAST(NULL AS DECIMAL(5,2)), 'N', CAST(NULL AS BIGINT)
        FROM {d} WHERE accepted""", extra={"d": decided})
    student = query(t, f"""
        SELECT {_student_columns({'balance_owing': 'CAST(s.balance_owing + coalesce(x.charged, 0) AS DECIMAL(7,2))'})}
        FROM {{student}} s LEFT JOIN
             (SELECT d.student_id, sum(c.course_cost) AS charged FROM {{d}} d JOIN {{course}} c ON c.course_id = d.course_id
              WHERE d.accepted GROUP BY d.student_id) x ON x.student_id = s.student_id""", extra={"d": decided})
    rejected = decided.where(~F.col("accepted"))
    return TableChange(decided, {"registration": registration, "student": student}, {"rejected_requests": rejected})


def withdraw_registrations(t: Tables) -> TableChange:
    """Withdraw registrations and refund half the course cost (rounded down to the cent), floored at 0.

    Reasons: missing_parameter, not_registered, already_withdrawn (flag is Y or an
    earlier request of the batch withdrew it).  A null balance counts as 0.
    """
    req = requests_of(t, "WITHDRAW")
    decided = query(t, """
        WITH r AS (SELECT seq, student_id, course_id, semester FROM {req}),
             j AS (SELECT r.*, g.student_id IS NOT NULL AS registered, g.withdraw_yn = 'Y' AS withdrawn
                   FROM r LEFT JOIN (SELECT student_id, course_id, semester, withdraw_yn FROM {registration}) g
                   ON g.student_id = r.student_id AND g.course_id = r.course_id AND g.semester = r.semester),
             f AS (SELECT student_id, course_id, semester, min(seq) AS first_seq FROM j
                   WHERE registered AND NOT coalesce(withdrawn, false) GROUP BY student_id, course_id, semester),
             d AS (SELECT j.seq, j.student_id, j.course_id, j.semester,
                          CASE WHEN j.student_id IS NULL OR j.course_id IS NULL OR j.semester IS NULL THEN 'missing_parameter'
                               WHEN NOT j.registered THEN 'not_registered'
                               WHEN coalesce(j.withdrawn, false) OR j.seq > f.first_seq THEN 'already_withdrawn' END AS reason
                   FROM j LEFT JOIN f ON f.student_id = j.student_id AND f.course_id = j.course_id AND f.semester = j.semester)
        SELECT d.seq, d.student_id, d.course_id, d.semester, d.reason IS NULL AS accepted, d.reason,
               CASE WHEN d.reason IS NULL THEN CAST(floor(c.course_cost / 2, 2) AS DECIMAL(6,2)) END AS refund
        FROM d LEFT JOIN (SELECT course_id, course_cost FROM {course}) c ON c.course_id = d.course_id""",
                    extra={"req": req})
    registration = query(t, """
        SELECT g.student_id, g.course_id, g.semester, g.mark,
               CASE WHEN a.student_id IS NOT NULL THEN 'Y' ELSE g.withdraw_yn END AS withdraw_yn, g.staff_id
        FROM {registration} g LEFT JOIN (SELECT DISTINCT student_id, course_id, semester FROM {d} WHERE accepted) a
        ON a.student_id = g.student_id AND a.course_id = g.course_id AND a.semester = g.semester""",
                         extra={"d": decided})
    new_balance = ("CASE WHEN x.refunded IS NULL THEN s.balance_owing "
                   "ELSE CAST(greatest(coalesce(s.balance_owing, 0) - x.refunded, 0) AS DECIMAL(7,2)) END")
    student = query(t, f"""
        SELECT {_student_columns({'balance_owing': new_balance})}
        FROM {{student}} s LEFT JOIN (SELECT student_id, sum(refund) AS refunded FROM {{d}} WHERE accepted
                                    GROUP BY student_id) x ON x.student_id = s.student_id""", extra={"d": decided})
    report = decided.select("seq", "student_id", "accepted", "reason", "refund")
    return TableChange(report, {"registration": registration, "student": student},
                       {"rejected_requests": decided.where(~F.col("accepted"))})


def transfer_registrations(t: Tables) -> TableChange:
    """Move students between courses within a semester, applying chained transfers in seq order.

    Reasons: missing_parameter, not_active (no active registration in the source
    course that semester), unknown_target, already_in_target (any registration in
    the target that semester).  Accepted: the source row is withdrawn and an
    active row in the target is added.  Only the registrations of students and
    semesters with transfer requests take part in the rounds.
    """
    req = requests_of(t, "TRANSFER")
    base = query(t, """
        SELECT seq, student_id, course_id, semester, to_course_id,
               CASE WHEN student_id IS NULL OR course_id IS NULL OR semester IS NULL OR to_course_id IS NULL
                    THEN 'missing_parameter' END AS reason
        FROM {req}""", extra={"req": req})
    base = materialize(base)
    undecided = base.where(F.col("reason").isNull()).drop("reason")
    involved = materialize(query(t, """
        SELECT g.* FROM {registration} g LEFT SEMI JOIN (SELECT DISTINCT student_id, semester FROM {u}) u
        ON u.student_id = g.student_id AND u.semester = g.semester""", extra={"u": undecided}))
    decisions = [base.where(F.col("reason").isNotNull()).select("seq", F.lit(False).alias("accepted"), "reason")]
    state = involved
    while not undecided.isEmpty():
        judged = materialize(query(t, """
            WITH e AS (SELECT u.*,
                              a.student_id IS NOT NULL AS active,
                              c.course_id IS NOT NULL AS known_target,
                              x.student_id IS NOT NULL AS in_target
                       FROM {u} u
                       LEFT JOIN (SELECT DISTINCT student_id, course_id, semester FROM {s}
                                  WHERE withdraw_yn = 'N' OR withdraw_yn IS NULL) a
                         ON a.student_id = u.student_id AND a.course_id = u.course_id AND a.semester = u.semester
                       LEFT JOIN (SELECT course_id FROM {course}) c ON c.course_id = u.to_course_id
                       LEFT JOIN (SELECT DISTINCT student_id, course_id, semester FROM {s}) x
                         ON x.student_id = u.student_id AND x.course_id = u.to_course_id AND x.semester = u.semester),
                 ok AS (SELECT student_id, semester, min(seq) AS first_ok FROM e
                        WHERE active AND known_target AND NOT in_target GROUP BY student_id, semester)
            SELECT e.*, ok.first_ok,
                   CASE WHEN NOT e.active THEN 'not_active' WHEN NOT e.known_target THEN 'unknown_target'
                        WHEN e.in_target THEN 'already_in_target' END AS reason
            FROM e LEFT JOIN ok ON ok.student_id = e.student_id AND ok.semester = e.semester""",
                                   extra={"u": undecided, "s": state}))
        now = judged.where(F.col("first_ok").isNull() | (F.col("seq") <= F.col("first_ok")))
        decisions.append(now.select("seq", F.col("reason").isNull().alias("accepted"), "reason"))
        moved = now.where(F.col("reason").isNull())
        state = materialize(query(t, """
            SELECT g.student_id, g.course_id, g.semester, g.mark,
                   CASE WHEN m.seq IS NOT NULL THEN 'Y' ELSE g.withdraw_yn END AS withdraw_yn, g.staff_id
            FROM {s} g LEFT JOIN {m} m
              ON m.student_id = g.student_id AND m.course_id = g.course_id AND m.semester = g.semester
            UNION ALL
            SELECT student_id, to_course_id, semester, CAST(NULL AS DECIMAL(5,2)), 'N', CAST(NULL AS BIGINT) FROM {m}""",
                                  extra={"s": state, "m": moved}))
        undecided = materialize(judged.where(F.col("first_ok").isNotNull() & (F.col("seq") > F.col("first_ok")))
                                .select("seq", "student_id", "course_id", "semester", "to_course_id"))
    decision = decisions[0]
    for d in decisions[1:]:
        decision = decision.unionByName(d)
    report = query(t, """
        SELECT b.seq, b.student_id, d.accepted, d.reason FROM {b} b JOIN {d} d ON d.seq = b.seq""",
                   extra={"b": base, "d": decision})
    registration = query(t, """
        SELECT g.* FROM {registration} g LEFT ANTI JOIN {i} i
        ON i.student_id = g.student_id AND i.course_id = g.course_id AND i.semester = g.semester
        UNION ALL SELECT * FROM {s}""", extra={"i": involved, "s": state})
    return TableChange(report, {"registration": registration},
                       {"rejected_requests": report.where(~F.col("accepted"))})


# -- payments ------------------------------------------------------------------------------------------------------

_FOLD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()), T.StructField("balance_after", T.DecimalType(7, 2)),
])


def _fold_payments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sequential acceptance of one partition's payments, sorted by student and seq.

    State is the current student and the balance left; a rejected payment uses
    none of it.  Memory stays constant however many requests a student has.
    """
    current, left = None, None
    for batch in batches:
        accepted, reasons, after = [], [], []
        for student, balance, amount in zip(batch["student_id"], batch["balance_owing"], batch["amount"]):
            if student != current:
                current, left = student, balance
            if left is None or (isinstance(left, float) and pd.isna(left)):
                accepted.append(True), reasons.append(None), after.append(None)
            elif amount > left:
                accepted.append(False), reasons.append("overpayment"), after.append(None)
            else:
                left = left - amount
                accepted.append(True), reasons.append(None), after.append(left)
        yield pd.DataFrame({"seq": batch["seq"], "accepted": accepted, "reason": reasons, "balance_after": after})


def post_payments(t: Tables) -> TableChange:
    """Record payments in seq order, lowering balances; reject invalid requests and overpayments.

    Reasons: missing_parameter, unknown_student, unknown_payment_type, bad_amount,
    overpayment (more than the balance left after the student's earlier accepted
    payments).  A null balance accepts any amount and stays null.  Accepted
    payments get consecutive ids after the largest existing one, in seq order.
    """
    req = requests_of(t, "PAY")
    pre = query(t, """
        SELECT r.seq, r.student_id, r.amount, r.payment_type_id, r.requested_at, s.balance_owing,
               CASE WHEN r.student_id IS NULL OR r.amount IS NULL OR r.payment_type_id IS NULL THEN 'missing_parameter'
                    WHEN s.student_id IS NULL THEN 'unknown_student'
                    WHEN pt.payment_type_id IS NULL THEN 'unknown_payment_type'
                    WHEN r.amount < 0 THEN 'bad_amount' END AS pre_reason
        FROM {req} r
        LEFT JOIN (SELECT student_id, balance_owing FROM {student}) s ON s.student_id = r.student_id
        LEFT JOIN (SELECT payment_type_id FROM {payment_type}) pt ON pt.payment_type_id = r.payment_type_id""",
                extra={"req": req})
    ordered = (pre.where("pre_reason IS NULL").select("seq", "student_id", "balance_owing", "amount")
               .repartition("student_id").sortWithinPartitions("student_id", "seq"))
    folded = ordered.mapInPandas(_fold_payments, _FOLD_SCHEMA)
    decided = pre.join(folded, "seq", "left").select(
        "seq", "student_id", "amount", "payment_type_id", "requested_at", F.coalesce("accepted", F.lit(False)).alias("accepted"),
        F.coalesce("pre_reason", "reason").alias("reason"), "balance_after")
    decided = materialize(decided)
    start = query(t, "SELECT coalesce(max(payment_id), 0) + 1 AS s FROM {payment}").scalar()
    ids = dense_rank_ids(decided.where("accepted").select("seq"), "seq", start=start, name="payment_id")
    decided = decided.join(ids, "seq", "left")
    report = decided.select("seq", "student_id", "accepted", "reason", "payment_id", "balance_after")
    new_payments = query(t, """
        SELECT payment_id, requested_at AS payment_date, amount, payment_type_id, student_id FROM {d}
        WHERE accepted""", extra={"d": decided})
    student = query(t, f"""
        SELECT {_student_columns({'balance_owing': 'CAST(s.balance_owing - coalesce(x.paid, 0) AS DECIMAL(7,2))'})}
        FROM {{student}} s LEFT JOIN (SELECT student_id, sum(amount) AS paid FROM {{d}} WHERE accepted
                                    GROUP BY student_id) x ON x.student_id = s.student_id""", extra={"d": decided})
    payment = query(t, "SELECT * FROM {payment} UNION ALL SELECT * FROM {n}", extra={"n": new_payments})
    return TableChange(report, {"payment": payment, "student": student},
                       {"rejected_requests": report.where(~F.col("accepted"))})


def update_payments(t: Tables) -> TableChange:
    """Change payments' amount, type and student, logging each prior row as an UPDATE.

    Requests apply in seq order.  For requests that pass the static checks, the
    state before a request is the previous such request of the same payment
    (or the stored payment), so ``no_change`` is a comparison with ``lag``.
    """
    req = requests_of(t, "UPDATE_PAYMENT")
    decided = query(t, """
        WITH r AS (SELECT r.seq, r.payment_id, r.student_id, r.amount, r.payment_type_id,
                          CASE WHEN r.payment_id IS NULL OR r.student_id IS NULL OR r.amount IS NULL
                                    OR r.payment_type_id IS NULL THEN 'missing_parameter'
                               WHEN pt.payment_type_id IS NULL THEN 'unknown_payment_type'
                               WHEN s.student_id IS NULL THEN 'unknown_student'
                               WHEN p.payment_id IS NULL THEN 'unknown_payment'
                               WHEN r.amount < 0 THEN 'bad_amount' END AS pre_reason,
                          p.amount AS stored_amount, p.payment_type_id AS stored_type, p.student_id AS stored_student,
                          p.payment_date
                   FROM {req} r
                   LEFT JOIN (SELECT payment_type_id FROM {payment_type}) pt ON pt.payment_type_id = r.payment_type_id
                   LEFT JOIN (SELECT student_id FROM {student}) s ON s.student_id = r.student_id
                   LEFT JOIN {payment} p ON p.payment_id = r.payment_id),
             v AS (SELECT *,
                          coalesce(lag(amount) OVER w, stored_amount) AS prior_amount,
                          coalesce(lag(payment_type_id) OVER w, stored_type) AS prior_type,
                          coalesce(lag(student_id) OVER w, stored_student) AS prior_student
                   FROM r WHERE pre_reason IS NULL
                   WINDOW w AS (PARTITION BY payment_id ORDER BY seq))
        SELECT r.seq, r.payment_id, r.student_id, r.amount, r.payment_type_id, r.payment_date,
               v.prior_amount, v.prior_type, v.prior_student,
               coalesce(r.pre_reason,
                        CASE WHEN v.prior_amount = r.amount AND v.prior_type = r.payment_type_id
                                  AND v.prior_student = r.student_id THEN 'no_change' END) AS reason
        FROM r LEFT JOIN v ON v.seq = r.seq""", extra={"req": req})
    decided = materialize(decided.withColumn("accepted", F.col("reason").isNull()))
    ids = dense_rank_ids(decided.where("accepted").select("seq"), "seq", start=FIRST_AUDIT_ID, name="audit_id")
    decided = decided.join(ids, "seq", "left")
    report = decided.select("seq", "accepted", "reason", "audit_id")
    history = query(t, """
        SELECT audit_id, payment_id, payment_date, prior_amount, prior_type AS payment_type_id,
               prior_student AS student_id, 'UPDATE' AS dml_action
        FROM {d} WHERE accepted""", extra={"d": decided})
    payment = query(t, """
        SELECT p.payment_id, p.payment_date, coalesce(l.amount, p.amount) AS amount,
               coalesce(l.payment_type_id, p.payment_type_id) AS payment_type_id,
               coalesce(l.student_id, p.student_id) AS student_id
        FROM {payment} p
        LEFT JOIN (SELECT payment_id, last.amount, last.payment_type_id, last.student_id FROM
                   (SELECT payment_id, max_by(struct(amount, payment_type_id, student_id), seq) AS last
                    FROM {d} WHERE accepted GROUP BY payment_id)) l ON l.payment_id = p.payment_id""",
                    extra={"d": decided})
    return TableChange(report, {"payment": payment}, {"payment_history": history,
                                                      "rejected_requests": report.where(~F.col("accepted"))})


def delete_payments(t: Tables) -> TableChange:
    """Delete payments, logging each removed row as a DELETE.

    Reasons: missing_parameter, unknown_payment (not stored, or deleted by an
    earlier request), wrong_student.  The first request naming the right student
    deletes the payment.
    """
    req = requests_of(t, "DELETE_PAYMENT")
    decided = query(t, """
        WITH r AS (SELECT r.seq, r.payment_id, r.student_id, p.payment_id IS NOT NULL AS known,
                          p.student_id = r.student_id AS right_student
                   FROM {req} r LEFT JOIN (SELECT payment_id, student_id FROM {payment}) p
                   ON p.payment_id = r.payment_id),
             f AS (SELECT payment_id, min(seq) AS deleting_seq FROM r
                   WHERE known AND right_student AND student_id IS NOT NULL GROUP BY payment_id)
        SELECT r.seq, r.payment_id,
               CASE WHEN r.payment_id IS NULL OR r.student_id IS NULL THEN 'missing_parameter'
                    WHEN NOT r.known OR r.seq > f.deleting_seq THEN 'unknown_payment'
                    WHEN NOT r.right_student THEN 'wrong_student' END AS reason
        FROM r LEFT JOIN f ON f.payment_id = r.payment_id""", extra={"req": req})
    decided = materialize(decided.withColumn("accepted", F.col("reason").isNull()))
    ids = dense_rank_ids(decided.where("accepted").select("seq"), "seq", start=FIRST_AUDIT_ID, name="audit_id")
    decided = decided.join(ids, "seq", "left")
    report = decided.select("seq", "accepted", "reason", "audit_id")
    history = query(t, """
        SELECT d.audit_id, p.payment_id, p.payment_date, p.amount AS prior_amount, p.payment_type_id, p.student_id,
               'DELETE' AS dml_action
        FROM {d} d JOIN {payment} p ON p.payment_id = d.payment_id WHERE d.accepted""", extra={"d": decided})
    payment = query(t, """
        SELECT * FROM {payment} p LEFT ANTI JOIN (SELECT payment_id FROM {d} WHERE accepted) d
        ON d.payment_id = p.payment_id""", extra={"d": decided})
    return TableChange(report, {"payment": payment}, {"payment_history": history,
                                                      "rejected_requests": report.where(~F.col("accepted"))})


# -- student details -----------------------------------------------------------------------------------------------


def change_addresses(t: Tables) -> TableChange:
    """Apply address changes; per student the latest valid request wins, unknown students are a no-op."""
    req = requests_of(t, "CHANGE_ADDRESS")
    decided = query(t, """
        WITH r AS (SELECT r.*, s.student_id IS NOT NULL AS known,
                          CASE WHEN r.student_id IS NULL OR r.street_address IS NULL OR r.city IS NULL
                                    OR r.province IS NULL OR r.postal_code IS NULL THEN 'missing_parameter'
                               WHEN NOT upper(trim(r.province)) RLIKE :province_mask THEN 'bad_province'
                               WHEN NOT r.postal_code RLIKE :postal_mask THEN 'bad_postal_code' END AS bad
                   FROM {req} r LEFT JOIN (SELECT student_id FROM {student}) s ON s.student_id = r.student_id),
             l AS (SELECT student_id, max(seq) AS last_seq FROM r WHERE bad IS NULL AND known GROUP BY student_id)
        SELECT r.seq, r.student_id, r.street_address, r.city, upper(trim(r.province)) AS province,
               upper(trim(r.postal_code)) AS postal_code,
               coalesce(r.bad, CASE WHEN NOT r.known THEN 'no_op' WHEN r.seq < l.last_seq THEN 'superseded'
                                    ELSE 'applied' END) AS outcome
        FROM r LEFT JOIN l ON l.student_id = r.student_id""",
                    {"province_mask": PROVINCE_MASK, "postal_mask": POSTAL_CODE_MASK}, extra={"req": req})
    student = query(t, f"""
        SELECT {_student_columns({c: f'CASE WHEN a.seq IS NOT NULL THEN a.{c} ELSE s.{c} END'
                                  for c in ('street_address', 'city', 'province', 'postal_code')})}
        FROM {{student}} s LEFT JOIN (SELECT * FROM {{d}} WHERE outcome = 'applied') a ON a.student_id = s.student_id""",
                    extra={"d": decided})
    report = decided.select("seq", "student_id", "outcome")
    return TableChange(report, {"student": student},
                       {"rejected_requests": report.where(~F.col("outcome").isin("applied", "superseded", "no_op"))})


def correct_names(t: Tables) -> TableChange:
    """Correct names; per student the latest valid request wins, unknown students are rejected."""
    req = requests_of(t, "CORRECT_NAME")
    decided = query(t, """
        WITH r AS (SELECT r.seq, r.student_id, r.first_name, r.last_name,
                          CASE WHEN r.student_id IS NULL OR r.first_name IS NULL OR r.last_name IS NULL
                                    THEN 'missing_parameter'
                               WHEN char_length(r.first_name) > 25 OR char_length(r.last_name) > 35 THEN 'too_long'
                               WHEN s.student_id IS NULL THEN 'unknown_student' END AS bad
                   FROM {req} r LEFT JOIN (SELECT student_id FROM {student}) s ON s.student_id = r.student_id),
             l AS (SELECT student_id, max(seq) AS last_seq FROM r WHERE bad IS NULL GROUP BY student_id)
        SELECT r.seq, r.student_id, r.first_name, r.last_name,
               coalesce(r.bad, CASE WHEN r.seq < l.last_seq THEN 'superseded' ELSE 'applied' END) AS outcome
        FROM r LEFT JOIN l ON l.student_id = r.student_id""", extra={"req": req})
    student = query(t, f"""
        SELECT {_student_columns({c: f'CASE WHEN a.seq IS NOT NULL THEN a.{c} ELSE s.{c} END'
                                  for c in ('first_name', 'last_name')})}
        FROM {{student}} s LEFT JOIN (SELECT * FROM {{d}} WHERE outcome = 'applied') a ON a.student_id = s.student_id""",
                    extra={"d": decided})
    report = decided.select("seq", "student_id", "outcome")
    return TableChange(report, {"student": student},
                       {"rejected_requests": report.where(~F.col("outcome").isin("applied", "superseded", "no_op"))})


def leave_clubs(t: Tables) -> TableChange:
    """Remove students from all their clubs; the earliest applied request of a student counts the clubs left."""
    req = requests_of(t, "LEAVE_CLUBS")
    decided = query(t, """
        WITH r AS (SELECT r.seq, r.student_id, s.student_id IS NOT NULL AS known
                   FROM {req} r LEFT JOIN (SELECT student_id FROM {student}) s ON s.student_id = r.student_id),
             f AS (SELECT student_id, min(seq) AS first_seq FROM r WHERE known GROUP BY student_id),
             m AS (SELECT student_id, count(DISTINCT club_id) AS clubs FROM {club_membership}
                   WHERE student_id IN (SELECT student_id FROM r) GROUP BY student_id)
        SELECT r.seq, r.student_id,
               CASE WHEN r.student_id IS NULL THEN 'missing_parameter' WHEN NOT r.known THEN 'no_op'
                    ELSE 'applied' END AS outcome,
               CASE WHEN r.known AND r.seq = f.first_seq THEN coalesce(m.clubs, 0) ELSE 0 END AS memberships_removed
        FROM r LEFT JOIN f ON f.student_id = r.student_id LEFT JOIN m ON m.student_id = r.student_id""",
                    extra={"req": req})
    membership = query(t, """
        SELECT * FROM {club_membership} c LEFT ANTI JOIN (SELECT student_id FROM {d} WHERE outcome = 'applied') a
        ON a.student_id = c.student_id""", extra={"d": decided})
    return TableChange(decided, {"club_membership": membership},
                       {"rejected_requests": decided.where(F.col("outcome") == "missing_parameter")})


# -- the whole queue -----------------------------------------------------------------------------------------------

JOBS = {
    "REGISTER": register_students,
    "PAY": post_payments,
    "WITHDRAW": withdraw_registrations,
    "TRANSFER": transfer_registrations,
    "CHANGE_ADDRESS": change_addresses,
    "CORRECT_NAME": correct_names,
    "LEAVE_CLUBS": leave_clubs,
    "UPDATE_PAYMENT": update_payments,
    "DELETE_PAYMENT": delete_payments,
}


def _outcome_as_reason(report: DataFrame) -> DataFrame:
    if "outcome" in report.columns:
        ok = F.col("outcome").isin("applied", "superseded", "no_op")
        return report.select("seq", ok.alias("accepted"), F.when(~ok, F.col("outcome")).alias("reason"))
    return report.select("seq", "accepted", "reason")


def _queue_report(t: Tables, changes: Mapping[str, TableChange]) -> DataFrame:
    parts = [_outcome_as_reason(c.report) for c in changes.values()]
    decided = parts[0]
    for p in parts[1:]:
        decided = decided.unionByName(p)
    return query(t, """
        SELECT r.seq, upper(trim(r.action)) AS action, coalesce(d.accepted, false) AS accepted,
               CASE WHEN d.seq IS NULL THEN 'unknown_action' ELSE d.reason END AS reason
        FROM {student_requests} r LEFT JOIN {d} d ON d.seq = r.seq""", extra={"d": decided})


def process_student_requests(t: Tables) -> DataFrame:
    """Outcome of every queued request, each job run on the tables at the start of the batch."""
    return _queue_report(t, {action: job(t) for action, job in JOBS.items()})


def balances_after(t: Tables, decided: Mapping[str, DataFrame]) -> DataFrame:
    """New balance of every student whom an accepted admission, payment or withdrawal touches.

    Starting from ``balance_owing``, the student's requests apply in ``seq``
    order: an admission adds the course cost, a payment subtracts its amount, a
    withdrawal its refund, and a result below 0 becomes 0.  An unknown balance
    stays unknown (no row) until a withdrawal, which makes it 0.  ``decided``
    holds the reports ``register``, ``pay`` and ``withdraw``, and the requests ``req``.
    """
    steps = query(t, """
        WITH e AS (SELECT d.student_id, d.seq, CAST(c.course_cost AS DECIMAL(10,2)) AS change, false AS settles
                   FROM {register} d JOIN {course} c ON c.course_id = d.course_id WHERE d.accepted
                   UNION ALL SELECT r.student_id, r.seq, -r.amount, false FROM {pay} p JOIN {req} r ON r.seq = p.seq WHERE p.accepted
                   UNION ALL SELECT student_id, seq, -refund, true FROM {withdraw} WHERE accepted),
             f AS (SELECT student_id, min(seq) AS settled FROM e WHERE settles GROUP BY student_id)
        SELECT e.student_id, e.seq, coalesce(s.balance_owing, 0) AS start,
               CASE WHEN s.balance_owing IS NULL AND e.seq = f.settled THEN 0 ELSE e.change END AS change
        FROM e JOIN (SELECT student_id, balance_owing FROM {student}) s ON s.student_id = e.student_id
        LEFT JOIN f ON f.student_id = e.student_id
        WHERE s.balance_owing IS NOT NULL OR e.seq >= f.settled""", extra={k: decided[k] for k in ("register", "pay", "withdraw", "req")})
    return total_not_below_zero(steps, "student_id", "seq", "start", "change", "balance")


def student_request_changes(t: Tables) -> TableChange:
    """The whole queue as one change: every changed table once, built from the accepted requests.

    Each job decides its requests on the tables at the start of the batch; the
    accepted requests are then applied together as small change sets joined to
    the start tables by key, so no table is copied once per job.  Each decision
    is computed once for all outputs.  Balances follow the order of the
    requests, see :func:`balances_after`.  A registration withdrawn by a
    withdrawal or a transfer becomes 'Y'; registrations added by admissions and
    transfers are appended once per key.  A payment deleted in the batch is
    removed even if the batch also edits it.  The payment history of edits and
    deletions is numbered afresh in ``seq`` order.
    """
    changes = {action: job(t) for action, job in JOBS.items()}
    for change in changes.values():
        change.report = materialize(change.report)
    report = _queue_report(t, changes)
    frames = {a.lower(): c.report for a, c in changes.items()}
    req = query(t, """
        SELECT seq, student_id, upper(trim(course_id)) AS course_id, upper(trim(semester)) AS semester,
               upper(trim(to_course_id)) AS to_course_id, amount, payment_type_id, payment_id, requested_at,
               first_name, last_name, street_address, city, upper(trim(province)) AS province,
               upper(trim(postal_code)) AS postal_code
        FROM {student_requests}""")
    frames["req"] = req
    student = query(t, f"""
        WITH moved AS (SELECT r.student_id, r.street_address, r.city, r.province, r.postal_code
                       FROM {{change_address}} a JOIN {{req}} r ON r.seq = a.seq WHERE a.outcome = 'applied'),
             renamed AS (SELECT r.student_id, r.first_name, r.last_name
                         FROM {{correct_name}} n JOIN {{req}} r ON r.seq = n.seq WHERE n.outcome = 'applied')
        SELECT {_student_columns({
            'first_name': 'coalesce(n.first_name, s.first_name)',
            'last_name': 'coalesce(n.last_name, s.last_name)',
            'street_address': 'CASE WHEN m.student_id IS NULL THEN s.street_address ELSE m.street_address END',
            'city': 'CASE WHEN m.student_id IS NULL THEN s.city ELSE m.city END',
            'province': 'CASE WHEN m.student_id IS NULL THEN s.province ELSE m.province END',
            'postal_code': 'CASE WHEN m.student_id IS NULL THEN s.postal_code ELSE m.postal_code END',
            'balance_owing': 'CAST(coalesce(x.balance, s.balance_owing) AS DECIMAL(7,2))',
        })}
        FROM {{student}} s LEFT JOIN {{balances}} x ON x.student_id = s.student_id
        LEFT JOIN moved m ON m.student_id = s.student_id LEFT JOIN renamed n ON n.student_id = s.student_id""",
                    extra={**frames, "balances": balances_after(t, frames)})
    registration = query(t, """
        WITH gone AS (SELECT r.student_id, r.course_id, r.semester FROM {withdraw} w JOIN {req} r ON r.seq = w.seq
                      WHERE w.accepted
                      UNION SELECT r.student_id, r.course_id, r.semester FROM {transfer} x JOIN {req} r ON r.seq = x.seq
                      WHERE x.accepted),
             added AS (SELECT student_id, course_id, semester FROM {register} WHERE accepted
                       UNION SELECT r.student_id, r.to_course_id, r.semester FROM {transfer} x
                       JOIN {req} r ON r.seq = x.seq WHERE x.accepted)
        SELECT g.student_id, g.course_id, g.semester, g.mark,
               CASE WHEN o.student_id IS NOT NULL THEN 'Y' ELSE g.withdraw_yn END AS withdraw_yn, g.staff_id
        FROM {registration} g LEFT JOIN gone o
          ON o.student_id = g.student_id AND o.course_id = g.course_id AND o.semester = g.semester
        UNION ALL
        SELECT a.student_id, a.course_id, a.semester, CAST(NULL AS DECIMAL(5,2)),
               CASE WHEN o.student_id IS NOT NULL THEN 'Y' ELSE 'N' END, CAST(NULL AS BIGINT)
        FROM added a LEFT JOIN gone o
          ON o.student_id = a.student_id AND o.course_id = a.course_id AND o.semester = a.semester""", extra=frames)
    payment = query(t, """
        WITH deleted AS (SELECT r.payment_id FROM {delete_payment} d JOIN {req} r ON r.seq = d.seq WHERE d.accepted),
             edited AS (SELECT payment_id, max_by(struct(amount, payment_type_id, student_id), seq) AS last
                        FROM (SELECT r.* FROM {update_payment} u JOIN {req} r ON r.seq = u.seq WHERE u.accepted)
                        GROUP BY payment_id)
        SELECT p.payment_id, p.payment_date, coalesce(e.last.amount, p.amount) AS amount,
               coalesce(e.last.payment_type_id, p.payment_type_id) AS payment_type_id,
               coalesce(e.last.student_id, p.student_id) AS student_id
        FROM {payment} p LEFT ANTI JOIN deleted d ON d.payment_id = p.payment_id
        LEFT JOIN edited e ON e.payment_id = p.payment_id
        UNION ALL
        SELECT y.payment_id, r.requested_at, r.amount, r.payment_type_id, r.student_id
        FROM {pay} y JOIN {req} r ON r.seq = y.seq WHERE y.accepted""", extra=frames)
    membership = query(t, """
        SELECT * FROM {club_membership} c LEFT ANTI JOIN
          (SELECT student_id FROM {leave_clubs} WHERE outcome = 'applied') a ON a.student_id = c.student_id""",
                       extra=frames)
    logged = changes["UPDATE_PAYMENT"].appends["payment_history"].unionByName(
        changes["DELETE_PAYMENT"].appends["payment_history"])
    logged = query(t, """
        SELECT h.*, a.seq FROM {h} h JOIN
          (SELECT seq, audit_id, 'UPDATE' AS dml_action FROM {update_payment} WHERE accepted
           UNION ALL SELECT seq, audit_id, 'DELETE' FROM {delete_payment} WHERE accepted) a
          ON a.audit_id = h.audit_id AND a.dml_action = h.dml_action""", extra={**frames, "h": logged})
    history = dense_rank_ids(logged.drop("audit_id"), "seq", start=FIRST_AUDIT_ID, name="audit_id")
    history = history.select("audit_id", *[c for c in logged.columns if c not in ("audit_id", "seq")])
    return TableChange(
        report,
        {"student": student, "registration": registration, "payment": payment, "club_membership": membership},
        {"payment_history": history, "rejected_requests": report.where(~F.col("accepted"))},
    )


def run_student_requests(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Decide and apply the whole queue in ``source``; write every changed table once into ``target``.

    ``target`` must be a new folder.  The outputs are deterministic, so a rerun
    on the same input writes the same tables.
    """
    require(os.path.abspath(source) != os.path.abspath(target), "target must differ from source")
    t = {**loaded_tables(spark, source), "student_requests": io.read_table(spark, source, "student_requests")}
    written = write_change(student_request_changes(t), target)
    return spark.read.parquet(written["report"])
