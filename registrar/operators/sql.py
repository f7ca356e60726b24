"""Running Spark SQL text over DataFrames.

Queries are written as Spark SQL and bound to DataFrames with PySpark's
``spark.sql(text, args, **frames)``: ``{name}`` in the text names a DataFrame
and ``:name`` a parameter, so values never become part of the SQL text.
A whole query is handed to Catalyst in one call.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _arg(value: Any) -> Any:
    # Timestamps travel as text and are cast in SQL, so no time zone is applied.
    if isinstance(value, dt.datetime):
        return value.isoformat(" ")
    return value


def run_sql(spark: SparkSession, text: str, frames: Mapping[str, DataFrame] | None = None,
            args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run ``text`` with ``{name}`` bound to ``frames[name]`` and ``:name`` to ``args[name]``."""
    bound = {k: _arg(v) for k, v in (args or {}).items()}
    return spark.sql(text, args=bound or None, **dict(frames or {}))


def decimal_arg(value: Any) -> Decimal:
    return value if isinstance(value, Decimal) else Decimal(str(value))


def query(tables: Mapping[str, DataFrame], text: str, args: Mapping[str, Any] | None = None,
          extra: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run ``text`` over the tables it names as ``{table}``."""
    frames = {n: tables[n] for n in tables if "{" + n + "}" in text}
    frames.update(extra or {})
    spark = next(iter(frames.values()) if frames else iter(tables.values())).sparkSession
    return run_sql(spark, text, frames, args)


def require(condition: bool, message: str) -> None:
    """Reject a bad argument before any work is planned."""
    if not condition:
        raise ValueError(message)
