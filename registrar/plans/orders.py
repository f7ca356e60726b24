"""Entry points for the order-form jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrar.orders import normalize as N
from registrar.sources.tables import read_table


def _t(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    return {"order_forms": read_table(spark, path, "order_forms")}


def standardize_order_dates(spark: SparkSession, path: str) -> DataFrame:
    return N.standardize_order_dates(_t(spark, path))


def order_details_1nf(spark: SparkSession, path: str) -> DataFrame:
    return N.order_details_1nf(_t(spark, path))


def inventory_items_2nf(spark: SparkSession, path: str) -> DataFrame:
    return N.inventory_items_2nf(_t(spark, path))


def customers_3nf(spark: SparkSession, path: str) -> DataFrame:
    return N.customers_3nf(_t(spark, path))


def orders_3nf(spark: SparkSession, path: str) -> DataFrame:
    return N.orders_3nf(_t(spark, path))


def order_forms_lossless(spark: SparkSession, path: str) -> DataFrame:
    return N.order_forms_lossless(_t(spark, path))


def normalization_conflicts(spark: SparkSession, path: str) -> DataFrame:
    return N.normalization_conflicts(_t(spark, path))


def order_subtotal_mismatch(spark: SparkSession, path: str) -> DataFrame:
    return N.order_subtotal_mismatch(_t(spark, path))


def check_order_forms(spark: SparkSession, path: str) -> DataFrame:
    return N.check_order_forms(_t(spark, path))


def add_item_to_every_order(spark: SparkSession, path: str) -> DataFrame:
    return N.add_item_to_every_order(_t(spark, path)).report


def normalize_order_forms(spark: SparkSession, path: str) -> DataFrame:
    """Row counts of the four normalized tables, after proving the split lossless."""
    t = _t(spark, path)
    tables = N.normalize_order_forms(t)
    if not N.order_forms_lossless(t, orders=tables["orders"], details=tables["order_details"]).isEmpty():
        raise RuntimeError("normalization would lose or change order forms")
    return N.normalized_counts(t, tables)


def customer_statements(spark: SparkSession, path: str) -> DataFrame:
    return N.customer_statements(_t(spark, path)).report
