"""Order forms to customers, orders, order details and inventory items.

An order form is one row with the order and customer fields and a repeating
group of item lines.  Normalization splits it in three steps:

* first normal form: one detail row per item line (:func:`order_details_1nf`),
* second normal form: item attributes move to one row per item
  (:func:`inventory_items_2nf`),
* third normal form: customer attributes move to one row per customer
  (:func:`customers_3nf`), leaving one row per order (:func:`orders_3nf`).

:func:`order_forms_lossless` proves the split loses nothing and
:func:`normalization_conflicts` lists the attribute values normalization had
to choose between.  Exact repeated forms count once everywhere.  Every step is
a scan, an ``explode`` or a grouped aggregate; a form's own item list is the
only array handled inside one row, and it is bounded by the form.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.functions.dates import parse_mixed_datetime
from registrar.functions.text import NAME_START_MASK, ORDER_PROVINCES, PHONE_MASK, POSTAL_CODE_MASK
from registrar.operators.changes import TableChange
from registrar.operators.sql import decimal_arg, query, require
from registrar.session import materialize
from registrar.sources import tables as io

Tables = Mapping[str, DataFrame]

FORMS = "(SELECT DISTINCT * FROM {order_forms})"


def standardize_order_dates(t: Tables) -> DataFrame:
    """Each form's date text parsed into a timestamp, with a 1/0 flag for text that holds a date."""
    dates = t["order_forms"].select("order_number", F.col("order_date").alias("order_date_text")).distinct()
    return dates.withColumn("order_ts", parse_mixed_datetime("order_date_text")).withColumn(
        "is_date", F.isnotnull("order_ts").cast("int"))


def order_details_1nf(t: Tables) -> DataFrame:
    """One detail row per item line of each distinct form, with its 1-based line number."""
    return query(t, f"""
        SELECT order_number, CAST(pos + 1 AS INT) AS line_number, item.item_number, item.item_description,
               item.quantity, item.current_price, item.selling_price,
               CAST(item.quantity AS DECIMAL(10,0)) * item.selling_price AS amount
        FROM (SELECT order_number, posexplode(items) AS (pos, item) FROM {FORMS})""")


def orders_3nf(t: Tables) -> DataFrame:
    """One row per order: customer key, parsed date, subtotal, tax, total and line count."""
    return t["order_forms"].distinct().select(
        "order_number", "customer_number", parse_mixed_datetime("order_date").alias("order_ts"), "subtotal", "gst",
        (F.col("subtotal") + F.col("gst")).alias("total"), F.coalesce(F.size("items"), F.lit(0)).alias("line_count"))


CUSTOMER_ATTRIBUTES = ("first_name", "last_name", "address", "city", "province", "postal_code",
                       "phone_number", "email")


def customers_3nf(t: Tables) -> DataFrame:
    """One row per customer with the attributes of their latest form and the number of versions."""
    attrs = ", ".join(CUSTOMER_ATTRIBUTES)
    picked = ", ".join(f"latest.{a} AS {a}" for a in CUSTOMER_ATTRIBUTES)
    return query(t, f"""
        SELECT customer_number, {picked}, versions FROM (
          SELECT customer_number, max_by(struct({attrs}), order_number) AS latest,
                 count(DISTINCT struct({attrs})) AS versions
          FROM {FORMS} GROUP BY customer_number)""")


def inventory_items_2nf(t: Tables) -> DataFrame:
    """One row per item number with its most common description and price.

    Ties go to the smallest description and to the larger price.  Counting
    happens per (item, value) first, so a very common item is combined
    map-side rather than gathered.
    """
    lines = f"(SELECT item.* FROM (SELECT explode(items) AS item FROM {FORMS}))"
    return query(t, f"""
        WITH d AS (SELECT item_number, item_description, count(*) AS n FROM {lines}
                   WHERE item_description IS NOT NULL GROUP BY item_number, item_description),
             p AS (SELECT item_number, current_price, count(*) AS n FROM {lines}
                   WHERE current_price IS NOT NULL GROUP BY item_number, current_price),
             i AS (SELECT DISTINCT item_number FROM {lines}),
             dd AS (SELECT item_number, min_by(item_description, struct(-n, item_description)) AS item_description,
                           count(*) AS description_versions FROM d GROUP BY item_number),
             pp AS (SELECT item_number, max_by(current_price, struct(n, current_price)) AS current_price,
                           count(*) AS price_versions FROM p GROUP BY item_number)
        SELECT i.item_number, dd.item_description, pp.current_price,
               coalesce(dd.description_versions, 0) AS description_versions,
               coalesce(pp.price_versions, 0) AS price_versions
        FROM i LEFT JOIN dd ON i.item_number <=> dd.item_number LEFT JOIN pp ON i.item_number <=> pp.item_number""")


def order_subtotal_mismatch(t: Tables) -> DataFrame:
    """Forms whose subtotal differs from the sum of quantity times selling price over their lines."""
    return query(t, f"""
        SELECT order_number, subtotal, line_sum, subtotal - line_sum AS difference FROM (
          SELECT order_number, subtotal,
                 aggregate(coalesce(items, array()), CAST(0 AS DECIMAL(38,4)),
                           (acc, x) -> acc + coalesce(CAST(x.quantity AS DECIMAL(10,0)) * x.selling_price, 0)
                 ) AS line_sum
          FROM {FORMS})
        WHERE subtotal <> line_sum""")


def normalization_conflicts(t: Tables) -> DataFrame:
    """Customer and item attributes that take two or more values (null counts as a value)."""
    stacked = ", ".join(f"'{a}', {a}" for a in CUSTOMER_ATTRIBUTES)
    return query(t, f"""
        WITH v AS (
          SELECT 'customer' AS entity, CAST(customer_number AS STRING) AS entity_key, attribute, value
          FROM (SELECT customer_number, stack({len(CUSTOMER_ATTRIBUTES)}, {stacked}) AS (attribute, value) FROM {FORMS})
          UNION ALL
          SELECT 'item' AS entity, item_number AS entity_key, attribute, value
          FROM (SELECT item.item_number,
                       stack(2, 'item_description', item.item_description,
                                'current_price', CAST(item.current_price AS STRING)) AS (attribute, value)
                FROM (SELECT explode(items) AS item FROM {FORMS})))
        SELECT entity, entity_key, attribute, value_count FROM (
          SELECT entity, entity_key, attribute,
                 count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS value_count
          FROM v GROUP BY entity, entity_key, attribute)
        WHERE value_count >= 2""")


def order_forms_lossless(t: Tables, orders: DataFrame | None = None, details: DataFrame | None = None) -> DataFrame:
    """Forms whose facts the rejoined orders and details do not rebuild exactly.

    Facts are the order and customer numbers, subtotal, tax and the ordered list
    of (item number, quantity, selling price).  ``side`` is ``form_only`` or
    ``rebuilt_only``; a correct split gives no rows.
    """
    orders = orders if orders is not None else orders_3nf(t)
    details = details if details is not None else order_details_1nf(t)
    return query(t, f"""
        WITH f AS (SELECT order_number, customer_number, subtotal, gst,
                          transform(coalesce(items, array()), x -> struct(x.item_number AS item_number,
                                    x.quantity AS quantity, x.selling_price AS selling_price)) AS lines
                   FROM {FORMS}),
             l AS (SELECT order_number,
                          transform(array_sort(collect_list(struct(line_number, item_number, quantity, selling_price))),
                                    x -> struct(x.item_number AS item_number, x.quantity AS quantity,
                                                x.selling_price AS selling_price)) AS lines
                   FROM {{details}} GROUP BY order_number),
             r AS (SELECT o.order_number, o.customer_number, o.subtotal, o.gst,
                          coalesce(l.lines, CAST(array() AS ARRAY<STRUCT<item_number: STRING, quantity: INT,
                                   selling_price: DECIMAL(19,4)>>)) AS lines
                   FROM {{orders}} o LEFT JOIN l ON o.order_number = l.order_number)
        SELECT order_number, 'form_only' AS side FROM (SELECT * FROM f EXCEPT SELECT * FROM r)
        UNION
        SELECT order_number, 'rebuilt_only' AS side FROM (SELECT * FROM r EXCEPT SELECT * FROM f)""",
                 extra={"orders": orders, "details": details})


def check_order_forms(t: Tables) -> DataFrame:
    """Order-entry rules a distinct form breaks, one row per order number and rule; null passes."""
    provinces = ", ".join(f"'{p}'" for p in ORDER_PROVINCES)
    checks = {
        "province": f"province NOT IN ({provinces})",
        "postal_code": "NOT postal_code RLIKE :postal_mask",
        "phone_number": "NOT phone_number RLIKE :phone_mask",
        "first_name": "NOT first_name RLIKE :name_mask",
        "last_name": "NOT last_name RLIKE :name_mask",
        "subtotal": "subtotal <= 0",
        "gst": "gst < 0",
        "quantity": "exists(items, x -> x.quantity <= 0)",
        "selling_price": "exists(items, x -> x.selling_price < 0)",
        "current_price": "exists(items, x -> x.current_price <= 0)",
    }
    cases = ", ".join(f"CASE WHEN coalesce({p}, false) THEN '{r}' END" for r, p in checks.items())
    return query(t, f"""
        SELECT DISTINCT order_number, rule FROM (
          SELECT order_number, explode(array_compact(array({cases}))) AS rule FROM {FORMS})""",
                 {"postal_mask": POSTAL_CODE_MASK, "phone_mask": PHONE_MASK, "name_mask": NAME_START_MASK})


def add_item_to_every_order(t: Tables, item_number: str = "A1000", quantity: int = 1,
                            selling_price: Decimal | float = Decimal("19.99"),
                            details: DataFrame | None = None, orders: DataFrame | None = None) -> TableChange:
    """Append a detail line with the item to every order whose details lack it.

    The new lines leave the item's description and current price to the inventory.

    The line number continues after the order's largest one (1 for an order
    without lines).  Orders and details default to the normalized forms.
    """
    require(item_number is not None and quantity is not None and selling_price is not None,
            "item_number, quantity and selling_price must not be null")
    orders = orders if orders is not None else orders_3nf(t)
    details = details if details is not None else order_details_1nf(t)
    lines = query(t, """
        SELECT o.order_number, CAST(coalesce(d.last_line, 0) + 1 AS INT) AS line_number,
               CAST(:item AS STRING) AS item_number, CAST(:quantity AS INT) AS quantity,
               CAST(:price AS DECIMAL(19,4)) AS selling_price,
               CAST(CAST(:quantity AS DECIMAL(10,0)) * CAST(:price AS DECIMAL(19,4)) AS DECIMAL(30,4)) AS amount
        FROM (SELECT DISTINCT order_number FROM {orders}) o
        LEFT JOIN (SELECT order_number, max(line_number) AS last_line,
                          max(CASE WHEN item_number = :item THEN 1 ELSE 0 END) AS has_item
                   FROM {details} GROUP BY order_number) d
        ON o.order_number = d.order_number
        WHERE coalesce(d.has_item, 0) = 0""",
                  {"item": item_number, "quantity": int(quantity), "price": decimal_arg(selling_price)},
                  extra={"orders": orders, "details": details})
    return TableChange(lines, {"order_details": details.unionByName(lines, allowMissingColumns=True)})


def customer_statements(t: Tables) -> TableChange:
    """What each customer's orders of a month come to, with the address to send the statement to.

    One row per customer and month with an order.  Missing tax adds nothing.
    Orders whose date is missing or unreadable are on no statement and are
    written to ``undated_orders``.
    """
    frames = {"orders": orders_3nf(t), "customers": customers_3nf(t)}
    statements = query(frames, """
        WITH m AS (SELECT customer_number, last_day(CAST(order_ts AS DATE)) AS statement_date, count(*) AS orders,
                          CAST(sum(subtotal + coalesce(gst, 0)) AS DECIMAL(30,4)) AS amount_due
                   FROM {orders} WHERE order_ts IS NOT NULL GROUP BY 1, 2)
        SELECT m.customer_number, m.statement_date, c.first_name, c.last_name, c.email, m.orders, m.amount_due
        FROM m JOIN {customers} c ON c.customer_number = m.customer_number""")
    return TableChange(statements, {"customer_statements": statements}, {"undated_orders": frames["orders"].where("order_ts IS NULL")})


def normalize_order_forms(t: Tables) -> dict[str, DataFrame]:
    """The four normalized tables, in write order (parents first)."""
    return {
        "customers": customers_3nf(t),
        "inventory_items": inventory_items_2nf(t),
        "orders": orders_3nf(t),
        "order_details": order_details_1nf(t),
    }


def normalized_counts(t: Tables, tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Row count of each normalized table."""
    tables = tables or normalize_order_forms(t)
    parts = " UNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {{{n}}}" for n in tables)
    return query(dict(tables), parts)


def run_normalize_order_forms(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write customers, inventory items, orders and order details, or nothing.

    The split is materialized once and proven lossless before any table is
    written; a lost or changed form fails the job with nothing written.
    """
    require(os.path.abspath(source) != os.path.abspath(target), "target must differ from source")
    t = {"order_forms": io.read_table(spark, source, "order_forms")}
    tables = {n: materialize(df) for n, df in normalize_order_forms(t).items()}
    lost = order_forms_lossless(t, orders=tables["orders"], details=tables["order_details"])
    if not lost.isEmpty():
        raise RuntimeError("normalization would lose or change order forms; nothing written")
    io.publish_tables(tables, target)
    return materialize(normalized_counts(t, tables))
