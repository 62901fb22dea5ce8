"""Reference DuckDB statements for co-purchase pairs and bundles (a plain self-join
and a recursive reachability closure, fine for checking small graphs)."""

from __future__ import annotations

from storeline.plans.copurchase import DEFAULT_MIN_ORDERS
from storeline.plans.duckdb_rules import with_current

PAIRS_CTE = f"""
baskets AS (SELECT DISTINCT order_id, product_id FROM current_lines
            WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
item_orders AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pair_orders AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
    FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_id < y.product_id
    GROUP BY 1, 2 HAVING count(*) >= {DEFAULT_MIN_ORDERS}),
pairs AS (
    SELECT product_a, product_b, orders, orders / (SELECT count(DISTINCT order_id) FROM baskets) AS support,
           orders / n AS confidence
    FROM pair_orders JOIN item_orders ON product_a = product_id)"""

FREQUENTLY_BOUGHT_PAIRS = with_current("SELECT * FROM pairs", PAIRS_CTE)

PRODUCT_BUNDLE_COMPONENTS = with_current("""
SELECT product_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM (SELECT s AS product_id, least(s, min(d)) AS component_id FROM reach GROUP BY s)""", PAIRS_CTE, """
links AS (SELECT product_a AS s, product_b AS d FROM pairs UNION SELECT product_b, product_a FROM pairs),
reach(s, d) AS (SELECT s, d FROM links UNION SELECT r.s, l.d FROM reach r JOIN links l ON r.d = l.s)""",
    recursive=True)
