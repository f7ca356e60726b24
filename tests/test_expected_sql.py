"""The raw-table jobs against independent DuckDB statements of their results."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest

from registrar.orders import expected_sql as order_sql
from registrar.plans import changes, orders, school
from registrar.school import expected_sql as school_sql
from registrar.school.rules import BALANCE_AUDIT_ROWS_SQL

TABLES = ("staff_position", "payment_type", "club", "staff", "course", "student", "registration", "payment",
          "club_membership", "balance_changes", "order_forms")

CASES = {
    "check_cross_column": (school.check_cross_column, school_sql.STAFF_RELEASED_BEFORE_HIRE_SQL),
    "check_temporal": (school.check_temporal, school_sql.STUDENTS_UNDER_SIXTEEN_SQL),
    "check_required_fields": (school.check_required_fields, school_sql.MISSING_REQUIRED_VALUES_SQL),
    "check_text_lengths": (school.check_text_lengths, school_sql.OVERLONG_TEXT_SQL),
    "check_domains": (school.check_domains, school_sql.OUT_OF_DOMAIN_VALUES_SQL),
    "check_primary_keys": (school.check_primary_keys, school_sql.BAD_PRIMARY_KEYS_SQL),
    "check_foreign_keys": (school.check_foreign_keys, school_sql.ORPHAN_REFERENCES_SQL),
    "order_details_1nf": (orders.order_details_1nf, order_sql.ORDER_DETAIL_LINES_SQL),
    "order_subtotal_mismatch": (orders.order_subtotal_mismatch, order_sql.SUBTOTAL_MISMATCH_SQL),
    "rule_audit_balance": (changes.rule_audit_balance, BALANCE_AUDIT_ROWS_SQL),
}


def _norm(v):
    return v.normalize() if isinstance(v, Decimal) else v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, folder, duck, name):
    job, sql = CASES[name]
    got = job(spark, folder)
    want = duck.execute(sql)
    assert got.columns == [d[0] for d in want.description]
    assert _rows(got.collect()) == _rows(want.fetchall())
