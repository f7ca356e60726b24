"""Streams that stop between batches, repeat one and go on give what one pass over all rows gives.

All balance changes and requests are made up for the tests.
"""

import os
import random

import pytest
from tests.conftest import D, TS, frame, request
from tests.test_workflows import tables

from registrar.school import rules
from registrar.streaming import jobs

CHANGES = [(1, 10, TS(2026, 1, 1), D("5.00"), D("6.00")), (2, 10, TS(2026, 1, 3), D("6.00"), None), (3, 10, TS(2026, 1, 2), D("6.00"), D("7.00")),
           (4, 11, TS(2026, 1, 1), None, D("1.00")), (5, 12, TS(2026, 1, 5), D("1.00"), D("2.00")), (6, 12, TS(2026, 1, 5), D("2.00"), D("3.00")),
           (7, 13, TS(2026, 1, 5), D("4.00"), D("4.00"))]


def forget_last_batch(checkpoint):
    """As after a crash before the commit: the next start runs the last batch again."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.path.exists(os.path.join(commits, name)) and os.remove(os.path.join(commits, name))


def run_in_parts(spark, folder, table, rows, start):
    """Add the rows in three parts; after each, run the stream to its end, with one file a batch, and repeat its last batch."""
    for part in range(3):
        frame(spark, table, rows[part::3]).repartition(2).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))
        start(max_files_per_trigger=1).awaitTermination()
        forget_last_batch(os.path.join(folder, "checkpoint"))
    start(max_files_per_trigger=1).awaitTermination()


@pytest.mark.parametrize("seed", [1, 2])
def test_current_balances_do_not_depend_on_arrival(spark, tmp_path, seed):
    rows, folder = CHANGES * 2, str(tmp_path)
    random.Random(seed).shuffle(rows)
    sink, checkpoint = os.path.join(folder, "balances"), os.path.join(folder, "checkpoint")
    run_in_parts(spark, folder, "balance_changes", rows, lambda **how: jobs.start_current_balances(spark, folder, sink, checkpoint, **how))
    got = {r.student_id: (r.change_id, r.changed_at, r.balance) for r in jobs.read_current_balances(spark, sink).collect()}
    assert got == {10: (2, TS(2026, 1, 3), None), 11: (4, TS(2026, 1, 1), D("1.00")), 12: (6, TS(2026, 1, 5), D("3.00")), 13: (7, TS(2026, 1, 5), D("4.00"))}


def test_unfinished_versions_are_not_read(spark, tmp_path):
    table = str(tmp_path / "balances")
    rows = spark.createDataFrame([(1, 1, TS(2026, 1, 1), D("1.00"))], jobs.schemas.CURRENT_BALANCES)
    for version in (0, 1):
        rows.write.parquet(f"{table}/version={version}")
    os.remove(f"{table}/version=1/_SUCCESS")
    assert jobs._versions(spark, table) == [0] and jobs.read_current_balances(spark, table).count() == 1


def test_balance_audit_goes_on_after_a_stop(spark, tmp_path):
    folder, sink = str(tmp_path), str(tmp_path / "audit")
    run_in_parts(spark, folder, "balance_changes", CHANGES * 2,
                 lambda **how: jobs.start_balance_audit(spark, folder, sink, os.path.join(folder, "checkpoint"), **how))
    expected = rules.audit_balance(frame(spark, "balance_changes", CHANGES))
    assert sorted(map(tuple, spark.read.parquet(sink).collect())) == sorted(map(tuple, expected.collect()))


def test_registration_gate_goes_on_after_a_stop(spark, tmp_path):
    t, folder, sink = tables(spark, []), str(tmp_path), str(tmp_path / "out")
    asked = [(4, "hist200 "), (3, "HIST200"), (99, "HIST200"), (4, "NOPE100"), (None, "HIST200"), (2, "DATA101")]
    reqs = [request(i, "register", student_id=s, course_id=c, semester="2024S") for i, (s, c) in enumerate(asked)] + [request(9, "PAY")]
    run_in_parts(spark, folder, "student_requests", reqs, lambda **how: jobs.start_registration_gate(
        spark, folder, t["student"], t["course"], sink, os.path.join(folder, "checkpoint"), **how))
    rows = [r for name in ("accepted", "rejected") for r in spark.read.parquet(f"{sink}/{name}").collect()]
    assert sorted((r.seq, r.reason) for r in rows) == [
        (0, None), (1, "credit_hold"), (2, "unknown_student"), (3, "unknown_course"), (4, "missing_parameter"), (5, None)]
