"""DuckDB SQL that states what some order-form jobs return over the raw table.

Written from the jobs' definitions, for the tests to hold the Spark jobs
against; ``order_forms`` is a DuckDB view of the raw table.
"""

# One row per item line of each distinct form, numbered from 1.
ORDER_DETAIL_LINES_SQL = """
SELECT order_number, CAST(line_number AS INTEGER) AS line_number, item.item_number, item.item_description,
       item.quantity, item.current_price, item.selling_price, item.quantity * item.selling_price AS amount
FROM (SELECT order_number, generate_subscripts(items, 1) AS line_number, unnest(items) AS item
      FROM (SELECT DISTINCT * FROM order_forms))
"""

# Distinct forms whose subtotal is not the sum of quantity times selling price over their lines.
SUBTOTAL_MISMATCH_SQL = """
WITH f AS (SELECT DISTINCT * FROM order_forms),
     s AS (SELECT order_number, sum(item.quantity * item.selling_price) AS line_sum
           FROM (SELECT order_number, unnest(items) AS item FROM f) GROUP BY order_number)
SELECT f.order_number, f.subtotal, coalesce(s.line_sum, 0) AS line_sum, f.subtotal - coalesce(s.line_sum, 0) AS difference
FROM f LEFT JOIN s ON s.order_number = f.order_number
WHERE f.subtotal <> coalesce(s.line_sum, 0)
"""
