"""Shared fixtures: one local Spark session and helpers to build small tables.

Every person, address, payment and request in these tests is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import sys
from decimal import Decimal

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from registrar.session import build_session
from registrar.sources import schemas


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1; it must be named by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def D(x) -> Decimal:
    return Decimal(str(x))


def TS(y, m, d, hh=0, mm=0) -> dt.datetime:
    return dt.datetime(y, m, d, hh, mm)


def frame(spark, name, rows):
    """A DataFrame of one table from tuples in schema order."""
    return spark.createDataFrame(rows, schemas.ALL_TABLES[name])


def school(spark, **rows):
    """A full set of (possibly empty) student-records tables, plus requests if given."""
    names = list(schemas.SCHOOL_TABLES) + ["student_requests", "balance_changes"]
    return {n: frame(spark, n, rows.get(n, [])) for n in names}


def request(seq, action, **params):
    """A student_requests tuple; parameters not given are null."""
    fields = schemas.STUDENT_REQUESTS.fieldNames()
    values = {"seq": seq, "action": action, "requested_at": TS(2026, 1, 1) + dt.timedelta(minutes=seq)}
    values.update(params)
    return tuple(values.get(f) for f in fields)
