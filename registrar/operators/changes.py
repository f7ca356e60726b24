"""Table changes as data.

Parquet tables cannot be updated in place, so every change job returns a
:class:`TableChange`: the report a caller sees, the full next version of each
changed table and the rows to append to history, archive or queue tables.
:func:`write_change` writes them into a fresh folder, where readers find all
of them or, after a failed job, none.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from registrar.sources import tables as io


@dataclass
class TableChange:
    report: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    appends: dict[str, DataFrame] = field(default_factory=dict)
    partition_by: Mapping[str, tuple[str, ...]] = field(default_factory=dict)


def write_change(change: TableChange, target: str) -> dict[str, str]:
    """Write replacements, appends and the report to the new folder ``target``, and publish them together."""
    return io.publish_tables({**change.tables, **change.appends, "report": change.report}, target, change.partition_by)
