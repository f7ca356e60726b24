"""Rules applied to records as they arrive, with Structured Streaming.

All jobs read Parquet files as a stream with a declared schema and keep
their progress in a checkpoint folder, so a restart neither loses nor repeats
rows.

* :func:`start_balance_audit` appends an audit row for every real balance
  change.  Replays of a change are dropped with a state-store deduplication
  on ``change_id`` (no watermark, since a replay may arrive at any time), and
  the file sink commits each micro-batch exactly once.
* :func:`start_registration_gate` routes each registration request to an
  accepted or a rejected folder under the credit hold and key rules, judged
  against static student and course tables.  Each micro-batch overwrites its
  own ``batch_id`` folder, so a replayed batch after a failure is harmless.
* :func:`start_current_balances` keeps a table with every student's current
  balance.  Each micro-batch merges its changes with the table's last version
  and writes the next one.  A change replaces only an older one, so late
  changes, replays and restarts do no harm, and no state is kept elsewhere.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from registrar.school.workflows import CREDIT_LIMIT
from registrar.session import ensure_checkpoint_dir
from registrar.sources import schemas
from registrar.sources import tables as io


def real_changes(changes: DataFrame) -> DataFrame:
    """Changes whose before and after balances are both known and differ."""
    return changes.where(
        F.col("old_balance").isNotNull() & F.col("new_balance").isNotNull()
        & (F.col("old_balance") != F.col("new_balance"))
    ).select("change_id", "student_id", "changed_at", "old_balance", "new_balance")


def start_balance_audit(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the audit stream from ``source``'s balance_changes into the ``sink`` folder."""
    stream = io.read_stream(spark, source, "balance_changes", max_files_per_trigger)
    audit = real_changes(stream).dropDuplicates(["change_id"])
    writer = audit.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)


def gate(requests: DataFrame, student: DataFrame, course: DataFrame) -> DataFrame:
    """Decision for each REGISTER request: missing_parameter, unknown_student, unknown_course, credit_hold."""
    reg = requests.where(F.upper(F.trim("action")) == "REGISTER").select(
        "seq", "student_id", F.upper(F.trim("course_id")).alias("course_id"),
        F.upper(F.trim("semester")).alias("semester"))
    s = student.select(F.col("student_id").alias("_sid"), "balance_owing")
    c = course.select(F.col("course_id").alias("_cid"))
    j = reg.join(s, reg.student_id == s._sid, "left").join(c, reg.course_id == c._cid, "left")
    reason = (F.when(F.col("student_id").isNull() | F.col("course_id").isNull() | F.col("semester").isNull(),
                     "missing_parameter")
              .when(F.col("_sid").isNull(), "unknown_student")
              .when(F.col("_cid").isNull(), "unknown_course")
              .when(F.col("balance_owing") > F.lit(CREDIT_LIMIT), "credit_hold"))
    return j.select("seq", "student_id", reason.isNull().alias("accepted"), reason.alias("reason"))


def start_registration_gate(spark: SparkSession, source: str, student: DataFrame, course: DataFrame,
                            sink: str, checkpoint: str, available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the gate stream; accepted and rejected requests go to ``sink``/accepted and ``sink``/rejected."""
    stream = io.read_stream(spark, source, "student_requests", max_files_per_trigger)
    decided = gate(stream, student, course)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for name, cond in (("accepted", F.col("accepted")), ("rejected", ~F.col("accepted"))):
            batch.where(cond).write.mode("overwrite").parquet(os.path.join(sink, name, f"batch_id={batch_id}"))
        batch.unpersist()

    writer = decided.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_balances(changes: DataFrame) -> DataFrame:
    """Per student the change with the latest ``changed_at``, ties to the largest ``change_id``."""
    newest = F.max(F.struct("changed_at", "change_id", "balance")).alias("newest")
    return changes.groupBy("student_id").agg(newest).select("student_id", "newest.change_id", "newest.changed_at", "newest.balance")


def _versions(spark: SparkSession, table: str) -> list[int]:
    """Completely written versions of a table, in order."""
    files, done = io.file_system(spark, os.path.join(table, "version=*", "_SUCCESS"))
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in files.globStatus(done) or [])


def read_current_balances(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The last complete version of the table of :func:`start_current_balances` (or the last one ``before`` a version)."""
    versions = [v for v in _versions(spark, table) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schemas.CURRENT_BALANCES)
    return spark.read.schema(schemas.CURRENT_BALANCES).parquet(os.path.join(table, f"version={versions[-1]}"))


def start_current_balances(spark: SparkSession, source: str, table: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that keeps ``table`` at one row per student of ``source``'s balance_changes.

    Read it with :func:`read_current_balances`.  The last two versions stay, so
    that a reader can finish; older ones that this run wrote are deleted.
    """
    stream = io.read_stream(spark, source, "balance_changes", max_files_per_trigger)
    changes = stream.select("student_id", "change_id", "changed_at", F.col("new_balance").alias("balance"))
    written: list[str] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        known = read_current_balances(batch.sparkSession, table, before=batch_id)
        version = os.path.join(table, f"version={batch_id}")
        latest_balances(known.unionByName(batch)).write.mode("overwrite").parquet(version)
        written.append(version)
        if len(written) > 2:
            files, oldest = io.file_system(spark, written.pop(0))
            files.delete(oldest, True)

    writer = changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's sink and checkpoint, under the session's checkpoint folder."""
    return os.path.join(ensure_checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")
