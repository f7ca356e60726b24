"""Entry points for the streaming jobs: run to the end of the available input, return the sink."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from registrar.school.load import loaded_tables
from registrar.sources import schemas
from registrar.streaming import jobs


def stream_balance_audit(spark: SparkSession, path: str) -> DataFrame:
    run = jobs.run_folder(spark, "balance-audit")
    q = jobs.start_balance_audit(spark, path, os.path.join(run, "audit"), os.path.join(run, "checkpoint"))
    q.awaitTermination()
    return spark.read.schema(schemas.BALANCE_AUDIT).parquet(os.path.join(run, "audit"))


def stream_registration_gate(spark: SparkSession, path: str) -> DataFrame:
    t = loaded_tables(spark, path)
    run = jobs.run_folder(spark, "registration-gate")
    sink = os.path.join(run, "out")
    q = jobs.start_registration_gate(spark, path, t["student"], t["course"], sink, os.path.join(run, "checkpoint"))
    q.awaitTermination()
    accepted = spark.read.parquet(os.path.join(sink, "accepted"))
    rejected = spark.read.parquet(os.path.join(sink, "rejected"))
    return accepted.unionByName(rejected).select("seq", "student_id", "accepted", "reason")


def stream_current_balances(spark: SparkSession, path: str) -> DataFrame:
    run = jobs.run_folder(spark, "current-balances")
    table = os.path.join(run, "balances")
    jobs.start_current_balances(spark, path, table, os.path.join(run, "checkpoint")).awaitTermination()
    return jobs.read_current_balances(spark, table)
