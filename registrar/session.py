"""Spark session helpers.

Jobs never create machine-local scratch folders on a cluster: lineage is cut
with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "registrar") -> SparkSession:
    """A session with the settings the jobs are written for.

    AQE stays on so joins against small dimension tables become broadcast joins
    only when their measured size allows it, and skewed partitions of hot keys
    (such as one very popular course) are split at run time.  The number of
    shuffle partitions is set for a local master only; a cluster names its own.
    """
    builder = SparkSession.builder
    if master.startswith("local"):
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting it only where it is unset.

    The cluster's ``spark.checkpoint.dir`` wins.  A local session without one
    gets a fresh temporary folder; a cluster session without one is an error,
    since a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="registrar-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running registrar jobs")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with an eager reliable checkpoint.

    Used where one result feeds several outputs (so all of them see exactly the
    same rows) and between rounds of iterative jobs.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_table(df: DataFrame, label: str) -> DataFrame:
    """Cut lineage by writing ``df`` as Parquet under the checkpoint folder and reading it back.

    Unlike an RDD checkpoint, the result is a file scan, so later filters and
    column selections are pushed into the Parquet reader.  Each call writes a
    fresh folder.
    """
    spark = df.sparkSession
    path = os.path.join(ensure_checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
