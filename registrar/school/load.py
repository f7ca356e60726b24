"""Loading the raw student-records tables into validated tables.

A distinct raw row is loaded when validation reports nothing for its table
and key and each of its non-null references matches a loaded parent, so a
quarantined parent also quarantines its children.  Loaded rows keep their
values except that code values are stored trimmed and upper-cased.  Every
other distinct row is quarantined together with the rules it broke.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from registrar.functions.dates import AS_OF
from registrar.operators.changes import TableChange
from registrar.operators.quality import TableRules, by_first_parent, by_key, faultless_sql
from registrar.operators.sql import require, run_sql
from registrar.school.constraints import CODE_COLUMNS, SCHOOL_RULES, rule_args
from registrar.school.validation import judge_table, validate_school_records
from registrar.session import materialize, materialize_table
from registrar.sources import tables as io

PARENT_NOT_LOADED = "parent_not_loaded"


@dataclass
class LoadResult:
    """Loaded tables, quarantined rows (with a ``rules`` array), violations and per-table counts."""

    tables: dict[str, DataFrame]
    quarantine: dict[str, DataFrame]
    violations: DataFrame
    summary: DataFrame


def _stored_columns(columns: list[str]) -> str:
    return ", ".join(f"upper(trim(d.{c})) AS {c}" if c in CODE_COLUMNS else f"d.{c}" for c in columns)


def _parents_loaded_sql(spec: TableRules) -> str:
    """Joins and condition that keep the rows ``d`` whose parents are loaded."""
    joins, conds = [], []
    for i, fk in enumerate(spec.foreign_keys):
        parent = SCHOOL_RULES[fk.parent]
        joins.append(
            f"LEFT JOIN (SELECT {parent.normalized(fk.parent_column)} AS pk FROM {{loaded_{fk.parent}}}) p{i} "
            f"ON {spec.normalized(fk.column, 'd')} = p{i}.pk"
        )
        conds.append(f"(d.{fk.column} IS NULL OR p{i}.pk IS NOT NULL)")
    return f"{' '.join(joins)} WHERE {' AND '.join(conds)}" if conds else ""


def _loaded_sql(name: str, columns: list[str], spec: TableRules | None = None) -> str:
    """Distinct raw rows without a violation whose parents are loaded.

    Repeats collapse after the joins, when fewer rows are left.
    """
    spec = spec or SCHOOL_RULES[name]
    return (
        f"SELECT {_stored_columns(columns)} FROM (SELECT DISTINCT d.* FROM {{raw}} d "
        f"LEFT ANTI JOIN (SELECT row_key FROM {{violations}} WHERE table_name = '{name}') v "
        f"ON {spec.row_key('d')} = v.row_key "
        f"{_parents_loaded_sql(spec)}) d"
    )


def _quarantine_sql(name: str) -> str:
    spec = SCHOOL_RULES[name]
    return (
        f"SELECT d.*, coalesce(r.rules, array('{PARENT_NOT_LOADED}')) AS rules "
        f"FROM (SELECT DISTINCT * FROM {{raw}}) d "
        f"LEFT ANTI JOIN {{loaded}} l ON {spec.row_key('d')} = {spec.row_key('l')} "
        f"LEFT JOIN (SELECT row_key, sort_array(collect_set(rule)) AS rules FROM {{violations}} "
        f"WHERE table_name = '{name}' GROUP BY row_key) r ON {spec.row_key('d')} = r.row_key"
    )


def load_summary(raw: Mapping[str, DataFrame], loaded: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows read (repeats included), rows loaded and distinct rows quarantined."""
    spark = next(iter(raw.values())).sparkSession
    counts = "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {{raw_{n}}}) AS rows_read, "
        f"(SELECT count(*) FROM {{loaded_{n}}}) AS rows_loaded, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {{raw_{n}}})) - (SELECT count(*) FROM {{loaded_{n}}}) "
        f"AS rows_quarantined"
        for n in SCHOOL_RULES
    )
    frames = {f"raw_{n}": raw[n] for n in SCHOOL_RULES} | {f"loaded_{n}": loaded[n] for n in SCHOOL_RULES}
    return run_sql(spark, counts, frames)


def load_school_records(raw: Mapping[str, DataFrame], as_of: dt.datetime = AS_OF,
                        violations: DataFrame | None = None, checkpoint: bool = False) -> LoadResult:
    """Validate and split the raw tables into loaded and quarantined rows.

    The result is lazy unless ``checkpoint`` is set, in which case each loaded
    table is written as Parquet under the checkpoint folder (and read back, so
    later reports prune columns and push filters into the scan) before its
    children are judged against it.
    """
    spark = next(iter(raw.values())).sparkSession
    if violations is None:
        violations = validate_school_records(raw, as_of)
    loaded: dict[str, DataFrame] = {}
    quarantine: dict[str, DataFrame] = {}
    for name, spec in SCHOOL_RULES.items():
        frames = {"raw": by_first_parent(raw[name], spec), "violations": violations}
        frames.update({f"loaded_{fk.parent}": loaded[fk.parent] for fk in spec.foreign_keys})
        df = run_sql(spark, _loaded_sql(name, raw[name].columns), frames)
        loaded[name] = materialize_table(df, f"loaded-{name}") if checkpoint else df
        quarantine[name] = run_sql(spark, _quarantine_sql(name),
                                   {"raw": raw[name], "loaded": loaded[name], "violations": violations})
    summary = load_summary(raw, loaded)
    return LoadResult(loaded, quarantine, violations, summary)


def run_load_school_records(spark: SparkSession, source: str, target: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Read, validate and write: violations, loaded tables parents first, quarantine, counts.

    All rules are evaluated (and materialized) before anything is written, so
    every output is judged by the same rule run.  ``target`` must be a new
    folder; inputs are never overwritten.
    """
    if os.path.abspath(source) == os.path.abspath(target):
        raise ValueError("the target folder must differ from the source folder")
    raw = io.read_school(spark, source)
    violations = materialize(validate_school_records(raw, as_of))
    result = load_school_records(raw, as_of, violations, checkpoint=True)
    quarantine = {f"quarantine_{n}": q for n, q in result.quarantine.items()}
    written = io.publish_tables(
        {"violations": violations, **result.tables, **quarantine, "load_summary": result.summary}, target)
    return spark.read.parquet(written["load_summary"])


REFERENCE_RULES = ("foreign_key:student_id", "foreign_key:course_id", "foreign_key:staff_id")


def load_registrations_unchecked(raw: Mapping[str, DataFrame], loaded: Mapping[str, DataFrame],
                                 rules_off: Sequence[str] = REFERENCE_RULES, as_of: dt.datetime = AS_OF) -> TableChange:
    """Load registrations without judging the rules in ``rules_off``, then report which stored rows break them.

    A raw registration is stored when it breaks no other rule and its other
    references have a loaded parent; the rest is quarantined with the rules it
    broke.  Only then are the rules that were off judged, over the stored rows
    and the ``loaded`` parents.  Without the reported rows the stored table is
    the one that a full load gives.
    """
    name, off = "registration", set(rules_off)
    unknown = off - SCHOOL_RULES[name].rule_names()
    require(not unknown, f"no such rules on registration: {sorted(unknown)}")
    on = SCHOOL_RULES[name].only(lambda rule: rule not in off)
    violations = materialize(judge_table(raw, on, "primary_key" not in off, as_of))
    parents = {f"loaded_{fk.parent}": loaded[fk.parent] for fk in on.foreign_keys}
    spark = raw[name].sparkSession
    stored = materialize_table(run_sql(spark, _loaded_sql(name, raw[name].columns, on),
                                       {"raw": raw[name], "violations": violations, **parents}), "unchecked-registration")
    quarantine = run_sql(spark, _quarantine_sql(name), {"raw": raw[name], "loaded": stored, "violations": violations})
    let_through = judge_table({**loaded, name: stored}, SCHOOL_RULES[name].only(lambda rule: rule in off), "primary_key" in off, as_of)
    return TableChange(let_through, {name: stored}, {"quarantine_registration": quarantine})


class LoadedTables(Mapping[str, DataFrame]):
    """The loaded tables by name; each is judged, loaded and written when it is first asked for, after its parents.

    Judging and loading are one pass: a row without a loaded parent stays out
    whether the parent is missing or faulty, so only the table's own rules are judged.
    """

    def __init__(self, raw: Mapping[str, DataFrame], as_of: dt.datetime = AS_OF):
        self.raw, self.as_of, self.loaded = raw, as_of, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.loaded:
            spec = SCHOOL_RULES[name]
            parents = {f"loaded_{fk.parent}": self[fk.parent] for fk in spec.foreign_keys}
            raw, columns = by_key(self.raw[name], spec), self.raw[name].columns
            text = f"SELECT {_stored_columns(columns)} FROM ({faultless_sql(spec, columns)}) d {_parents_loaded_sql(spec)}"
            args = {k: v for k, v in rule_args(self.as_of).items() if ":" + k in text}
            rows = run_sql(raw.sparkSession, text, {"raw": raw, **parents}, args)
            self.loaded[name] = materialize_table(rows, f"loaded-{name}")
        return self.loaded[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHOOL_RULES)

    def __len__(self) -> int:
        return len(SCHOOL_RULES)


_LOADED: dict[tuple, LoadedTables] = {}


def table_versions(spark: SparkSession, path: str) -> tuple:
    """Time of change, bytes and files of every raw table, asked of the file system that holds it."""
    versions = []
    for name in SCHOOL_RULES:
        files, table = io.file_system(spark, io.table_path(path, name))
        held = files.getContentSummary(table)
        versions.append((files.getFileStatus(table).getModificationTime(), held.getLength(), held.getFileCount()))
    return tuple(versions)


def loaded_tables(spark: SparkSession, path: str, as_of: dt.datetime = AS_OF) -> Mapping[str, DataFrame]:
    """The tables as loaded from the raw tables in ``path``, checkpointed once per session.

    Reports and workflows read these.  A table is loaded when a job first reads
    it and materialized with a reliable checkpoint, so validation runs once, not
    once per report, and only for tables in use and their parents; the
    cache is keyed by session, folder, the tables' versions and ``as_of``.
    """
    key = (spark.sparkContext.applicationId, path, table_versions(spark, path), as_of)
    if key not in _LOADED:
        _LOADED[key] = LoadedTables(io.read_school(spark, path), as_of)
    return _LOADED[key]
