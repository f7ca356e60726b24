"""Constraint checks as distributed jobs.

A table's constraints are data (:class:`TableRules`) rendered into Spark SQL.
Each check returns violations ``(table_name, rule, row_key)``, one row per
table, rule and key holding at least one offending row.  All row-level rules
of a table are evaluated in a single scan (an ``explode`` of the rules a row
breaks); key rules are one aggregation per table; each reference is one anti
join against the parent's distinct keys.  A rule on a nullable column passes
on null, as a CHECK constraint does.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

ROW_KINDS = ("required", "length", "domain", "pattern", "row")
#: Rows of a dealt table for which there is one partition, so that a task's memory does not grow with the table.
PARTITION_ROWS = 250_000


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableRules:
    """Declared constraints of one table.

    ``codes`` are code columns: trimmed and upper-cased in row keys, in key
    comparisons and when a row is loaded.  ``domains`` map a column to a SQL
    predicate (``@`` stands for the column) that is true for an offending
    value.  ``patterns`` map a column to the name of a SQL parameter holding its
    mask.  ``row_rules`` are further named SQL predicates over the row that are
    true for an offending row.
    """

    name: str
    key: tuple[str, ...]
    codes: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    lengths: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    domains: Mapping[str, str] = field(default_factory=dict)
    patterns: Mapping[str, str] = field(default_factory=dict)
    row_rules: Mapping[str, str] = field(default_factory=dict)

    def normalized(self, column: str, alias: str = "") -> str:
        ref = f"{alias}.{column}" if alias else column
        return f"upper(trim({ref}))" if column in self.codes else ref

    def row_key(self, alias: str = "") -> str:
        """Key values as text joined by ``|``, codes normalized, a null as empty text."""
        parts = [f"coalesce(CAST({self.normalized(k, alias)} AS STRING), '')" for k in self.key]
        return parts[0] if len(parts) == 1 else f"concat_ws('|', {', '.join(parts)})"

    def key_has_null(self) -> str:
        return " OR ".join(f"{k} IS NULL" for k in self.key)

    def only(self, kept: Callable[[str], bool]) -> TableRules:
        """The same table with just the rules whose names ``kept`` accepts (the primary key stays declared)."""
        return replace(
            self, required=tuple(c for c in self.required if kept(f"not_null:{c}")),
            lengths={c: n for c, n in self.lengths.items() if kept(f"length:{c}")},
            domains={c: p for c, p in self.domains.items() if kept(f"domain:{c}")},
            patterns={c: m for c, m in self.patterns.items() if kept(f"pattern:{c}")},
            row_rules={n: p for n, p in self.row_rules.items() if kept(n)},
            foreign_keys=tuple(fk for fk in self.foreign_keys if kept(f"foreign_key:{fk.column}")))

    def rule_names(self) -> set[str]:
        """Names of all rules, as reported with their violations."""
        return {n for n, _ in self.row_checks(ROW_KINDS)} | {f"foreign_key:{fk.column}" for fk in self.foreign_keys} | {"primary_key"}

    def row_checks(self, kinds: Sequence[str]) -> list[tuple[str, str]]:
        """(rule name, SQL predicate true for an offending row) for the given kinds."""
        checks: list[tuple[str, str]] = []
        if "required" in kinds:
            checks += [(f"not_null:{c}", f"{c} IS NULL") for c in self.required]
        if "length" in kinds:
            checks += [(f"length:{c}", f"char_length({c}) > {n}") for c, n in self.lengths.items()]
        if "domain" in kinds:
            checks += [(f"domain:{c}", f"{c} IS NOT NULL AND ({pred.replace('@', c)})") for c, pred in self.domains.items()]
        if "pattern" in kinds:
            checks += [(f"pattern:{c}", f"{c} IS NOT NULL AND NOT rtrim({c}) RLIKE :{mask}") for c, mask in self.patterns.items()]
        if "row" in kinds:
            checks += [(name, pred) for name, pred in self.row_rules.items()]
        return checks


def row_rules_sql(spec: TableRules, kinds: Sequence[str], only: Sequence[str] = ()) -> str | None:
    """SELECT of the violations of row-level rules in one scan of ``{<table>}``."""
    checks = [(n, p) for n, p in spec.row_checks(kinds) if not only or n in only]
    if not checks:
        return None
    cases = ", ".join(f"CASE WHEN coalesce({pred}, false) THEN '{name}' END" for name, pred in checks)
    return (
        f"SELECT '{spec.name}' AS table_name, rule, row_key FROM ("
        f"SELECT {spec.row_key()} AS row_key, explode(array_compact(array({cases}))) AS rule "
        f"FROM {{{spec.name}}})"
    )


def by_key(df: DataFrame, spec: TableRules) -> DataFrame:
    """The rows of a table dealt by the first column of its key, into more partitions for a larger table."""
    lead = spec.key[0]
    if lead in spec.codes:
        return df
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-df.count() // PARTITION_ROWS)), lead)


def by_first_parent(df: DataFrame, spec: TableRules) -> DataFrame:
    """The rows of a table whose key begins with a reference, dealt by it; other tables as they are.

    The join with that parent, the judgement of keys and the removal of
    repeats then share one shuffle.  Its partitions are never merged, and there
    are more of them for a larger table, so what a task holds in memory stays small.
    """
    lead = spec.key[0]
    return by_key(df, spec) if lead in {fk.column for fk in spec.foreign_keys} else df


def fingerprints_sql(columns: Sequence[str], alias: str) -> list[str]:
    """Two 64-bit hashes of a row, nulls told apart by column; together they tell distinct rows of one key apart."""
    parts = ", ".join(f"{alias}.{c}, {alias}.{c} IS NULL" for c in columns)
    return [f"xxhash64({parts})", f"xxhash64('other', {parts})"]


def primary_key_sql(spec: TableRules, columns: Sequence[str]) -> str:
    """Keys that hold a null, or that two or more distinct rows share."""
    return judgement_sql(spec, {}, (), columns) or ""


def faultless_sql(spec: TableRules, columns: Sequence[str]) -> str:
    """The distinct rows of ``{raw}`` whose key breaks no row-level rule, holds no null and has no second, differing row.

    One aggregation by key, so rows dealt by :func:`by_key` are not shuffled again.
    """
    checks = [*spec.row_checks(ROW_KINDS), ("primary_key", spec.key_has_null())]
    broken = " OR ".join(f"coalesce({pred}, false)" for _, pred in checks)
    one, other = fingerprints_sql(columns, "c")
    # The key's first column comes from the grouping, so that a join on it needs no shuffle either.
    shown = ", ".join(f"lead AS {c}" if c == spec.key[0] and c not in spec.codes else f"kept.{c}" for c in columns)
    grouped = "row_key" if spec.key[0] in spec.codes else "lead, row_key"
    return (
        f"SELECT {shown} FROM (SELECT {grouped}, any_value(kept) AS kept FROM ("
        f"SELECT c.{spec.key[0]} AS lead, {spec.row_key('c')} AS row_key, struct({', '.join(f'c.{c}' for c in columns)}) AS kept, "
        f"{broken} AS broken, {one} AS one, {other} AS other FROM {{raw}} c) "
        f"GROUP BY {grouped} "
        f"HAVING NOT bool_or(broken) AND min(one) = max(one) AND min(other) = max(other))"
    )


def parent_keys_sql(fk: ForeignKey, specs: Mapping[str, TableRules]) -> str:
    parent = specs[fk.parent]
    return (
        f"SELECT DISTINCT {parent.normalized(fk.parent_column)} AS pk FROM {{{fk.parent}}} "
        f"WHERE {fk.parent_column} IS NOT NULL"
    )


def judgement_sql(spec: TableRules, specs: Mapping[str, TableRules], kinds: Sequence[str],
                  columns: Sequence[str] | None = None) -> str | None:
    """Violations of one table in a single scan of ``{<table>}``: row-level rules, references to ``specs`` and the key.

    Each reference becomes a left join against the parent's distinct keys.
    The key is judged if the table's ``columns`` are given.  Then the rules
    that rows break are gathered per key as bits of one number, beside the
    least and greatest fingerprints of its rows: numbers only, so the rows are
    neither sorted nor carried whole.
    """
    checks = list(spec.row_checks(kinds))
    joins = []
    for i, fk in enumerate(spec.foreign_keys if specs else ()):
        joins.append(f"LEFT JOIN ({parent_keys_sql(fk, specs)}) p{i} ON {spec.normalized(fk.column, 'c')} = p{i}.pk")
        checks.append((f"foreign_key:{fk.column}", f"c.{fk.column} IS NOT NULL AND p{i}.pk IS NULL"))
    if columns:
        checks.append(("primary_key", spec.key_has_null()))
    if not checks:
        return None
    bits = " | ".join(f"CASE WHEN coalesce({pred}, false) THEN {1 << i}L ELSE 0L END" for i, (_, pred) in enumerate(checks))
    rows = f"SELECT {spec.row_key('c')} AS row_key, {bits} AS broken FROM {{{spec.name}}} c {' '.join(joins)}"
    if columns:
        one, other = fingerprints_sql(columns, "c")
        rows = (
            f"SELECT row_key, bit_or(broken) | CASE WHEN min(one) <> max(one) OR min(other) <> max(other) "
            f"THEN {1 << len(checks) - 1}L ELSE 0L END AS broken FROM ("
            f"SELECT c.{spec.key[0]} AS lead, {spec.row_key('c')} AS row_key, {bits} AS broken, {one} AS one, {other} AS other "
            f"FROM {{{spec.name}}} c {' '.join(joins)}) GROUP BY {'row_key' if spec.key[0] in spec.codes else 'lead, row_key'}"
        )
    names = ", ".join(f"'{name}'" for name, _ in checks)
    return (
        f"SELECT '{spec.name}' AS table_name, rule, row_key FROM ("
        f"SELECT row_key, explode(filter(array({names}), (name, i) -> getbit(broken, i) = 1)) AS rule "
        f"FROM ({rows}) WHERE broken <> 0)"
    )


def union_distinct(parts: Sequence[str | None]) -> str:
    """The distinct union of violation SELECTs (one final shuffle)."""
    return "\nUNION\n".join(p for p in parts if p)
