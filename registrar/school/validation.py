"""Constraint reports over the raw student-records tables.

Each ``check_*`` function takes the raw tables (as read, see
:func:`registrar.sources.tables.read_school`) and returns violations
``(table_name, rule, row_key)``.  :func:`validate_school_records` is their
distinct union and is what loading trusts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from registrar.functions.dates import AS_OF
from registrar.operators.quality import (
    ROW_KINDS,
    TableRules,
    by_first_parent,
    judgement_sql,
    primary_key_sql,
    row_rules_sql,
    union_distinct,
)
from registrar.operators.sql import query, run_sql
from registrar.school.constraints import CROSS_COLUMN_RULES, SCHOOL_RULES, TEMPORAL_RULES, rule_args

Tables = Mapping[str, DataFrame]


def _run(raw: Tables, parts: Sequence[str | None], as_of: dt.datetime = AS_OF, deal: bool = False) -> DataFrame:
    text = union_distinct(parts)
    used = {n: raw[n] for n in raw if "{" + n + "}" in text}
    if deal:
        used = {n: by_first_parent(df, SCHOOL_RULES[n]) for n, df in used.items()}
    args = {k: v for k, v in rule_args(as_of).items() if ":" + k in text}
    spark = next(iter(used.values()) if used else iter(raw.values())).sparkSession
    return run_sql(spark, text, used, args)


def _row_kind(raw: Tables, kinds: tuple[str, ...], only: Sequence[str] = (), as_of: dt.datetime = AS_OF) -> DataFrame:
    return _run(raw, [row_rules_sql(spec, kinds, only) for spec in SCHOOL_RULES.values()], as_of)


def check_required_fields(raw: Tables) -> DataFrame:
    """Nulls in required columns (an empty or blank string is not null)."""
    return _row_kind(raw, ("required",))


def check_text_lengths(raw: Tables) -> DataFrame:
    """Text longer than its declared width, counted in characters as read."""
    return _row_kind(raw, ("length",))


def check_domains(raw: Tables) -> DataFrame:
    """Values outside their allowed list or range; null passes."""
    return _row_kind(raw, ("domain",))


def check_patterns(raw: Tables) -> DataFrame:
    """Province, postal code and semester values that break their masks."""
    return _row_kind(raw, ("pattern",))


def check_cross_column(raw: Tables) -> DataFrame:
    """Staff released on or before their hire date."""
    return _row_kind(raw, ("row",), CROSS_COLUMN_RULES)


def check_temporal(raw: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Students younger than the minimum age at ``as_of``, including those born after it."""
    return _row_kind(raw, ("row",), TEMPORAL_RULES, as_of)


def check_primary_keys(raw: Tables) -> DataFrame:
    """Keys that hold a null or are shared by two or more distinct rows."""
    return _run(raw, [primary_key_sql(spec, raw[name].columns) for name, spec in SCHOOL_RULES.items()], deal=True)


def check_foreign_keys(raw: Tables) -> DataFrame:
    """Non-null references without a parent row; codes match trimmed and upper-cased."""
    return _run(raw, [judgement_sql(spec.only(lambda rule: rule.startswith("foreign_key:")), SCHOOL_RULES, ()) for spec in SCHOOL_RULES.values()], deal=True)


def validate_school_records(raw: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Every violation of every rule, one row per table, rule and offending key.

    Row-level rules, references and the key of a table are judged in one scan
    and one aggregation; one distinct union removes repeats.
    """
    return _run(raw, [judgement_sql(spec, SCHOOL_RULES, ROW_KINDS, raw[name].columns) for name, spec in SCHOOL_RULES.items()], as_of, deal=True)


def judge_table(tables: Tables, spec: TableRules, with_key: bool, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Violations of the rules in ``spec`` by its table's rows, references judged against the given parents."""
    found = judgement_sql(spec, SCHOOL_RULES, ROW_KINDS, tables[spec.name].columns if with_key else None)
    distinct = f"SELECT DISTINCT * FROM ({found})" if found else "SELECT '' AS table_name, '' AS rule, '' AS row_key WHERE false"
    return _run(tables, [distinct], as_of, deal=True)


_SEMESTER = "^[1-9][0-9][0-9][0-9][A-Z]$"


def payment_not_backdated(raw: Mapping[str, DataFrame], as_of: dt.datetime = AS_OF) -> DataFrame:
    """Payments later than ``as_of``, or from a year before the student's first year of registration.

    A semester that is no year and letter says nothing about that year.
    """
    return query(raw, f"""
        WITH first AS (SELECT student_id, min(CAST(left(trim(semester), 4) AS INT)) AS year FROM {{registration}}
                       WHERE upper(trim(semester)) RLIKE '{_SEMESTER}' GROUP BY student_id),
             broken AS (SELECT p.payment_id, explode(array_compact(array(
                          CASE WHEN p.payment_date > CAST(:as_of AS TIMESTAMP_NTZ) THEN 'after_as_of' END,
                          CASE WHEN year(p.payment_date) < f.year THEN 'before_registration' END))) AS rule
                        FROM {{payment}} p LEFT JOIN first f ON f.student_id = p.student_id)
        SELECT 'payment' AS table_name, rule, CAST(payment_id AS STRING) AS row_key FROM broken""", {"as_of": as_of})


def mark_without_completion(raw: Mapping[str, DataFrame], current_semester: str = "2026S") -> DataFrame:
    """Registrations with a mark although withdrawn, or without one although their semester is past."""
    key = SCHOOL_RULES["registration"].row_key("r")
    return query(raw, f"""
        SELECT DISTINCT 'registration' AS table_name, rule, row_key FROM (
          SELECT {key} AS row_key,
                 CASE WHEN upper(trim(withdraw_yn)) <=> 'Y' THEN CASE WHEN mark IS NOT NULL THEN 'graded_while_withdrawn' END
                      WHEN mark IS NULL AND upper(trim(semester)) RLIKE '{_SEMESTER}' AND upper(trim(semester)) < :current
                      THEN 'ungraded_in_past_semester' END AS rule
          FROM {{registration}} r) WHERE rule IS NOT NULL""", {"current": current_semester})
