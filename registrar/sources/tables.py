"""Readers and writers for the Parquet tables.

Every table is one Parquet dataset ``<folder>/<name>.parquet``.  Outputs of a
job go to a fresh folder chosen by the caller, never over an input.  The list
of tables in it is written last, and :func:`read_published` reads only what is
listed, so a reader sees all tables of a job or none.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from registrar.sources import schemas

#: The table that lists the others of a finished job.
PUBLISHED = "published_tables"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, local or not, and the path as it takes it."""
    sc = spark.sparkContext
    place = sc._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(sc._jsc.hadoopConfiguration()), place


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table with its declared schema."""
    schema = schema or schemas.ALL_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def read_school(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The nine raw student-records tables, as read."""
    return read_tables(spark, folder, schemas.SCHOOL_TABLES)


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream of Parquet files with its declared schema.

    A table stored as a folder streams that folder's files as they arrive; a
    table stored as a single file streams it from its parent folder.
    """
    reader = spark.readStream.schema(schemas.ALL_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    files, place = file_system(spark, path)
    if files.getFileStatus(place).isFile():
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write each table to ``folder`` in the mapping's order; returns the paths.

    The default mode refuses to overwrite, so a job cannot clobber its input.
    """
    written = {}
    for name, df in tables.items():
        path = table_path(folder, name)
        df.write.mode(mode).parquet(path)
        written[name] = path
    return written


def publish_tables(tables: Mapping[str, DataFrame], folder: str,
                   partition_by: Mapping[str, Iterable[str]] | None = None) -> dict[str, str]:
    """Write the tables of one job to a new ``folder``, then the list that makes them readable together.

    A job that fails on the way leaves no list; run it again with another folder.
    """
    for name, df in tables.items():
        df.write.partitionBy(*(partition_by or {}).get(name, ())).parquet(table_path(folder, name))
    spark = next(iter(tables.values())).sparkSession
    write_tables({PUBLISHED: spark.createDataFrame([(n,) for n in tables], "table_name string").coalesce(1)}, folder)
    return {name: table_path(folder, name) for name in tables}


def read_published(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All tables that a job published in ``folder``; an error if it did not finish."""
    listed = spark.read.parquet(table_path(folder, PUBLISHED)).collect()
    return {r.table_name: spark.read.parquet(table_path(folder, r.table_name)) for r in listed}
