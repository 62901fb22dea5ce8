"""Reference DuckDB statements for the order line chain (see ``duckdb_rules``)."""

from __future__ import annotations

from storeline.plans.duckdb_rules import CURRENT_LINE_COLUMNS, ORDER_FIELDS, priced, select_fields, with_current
from storeline.plans.orders import PARSED_FIELDS, RAW_ORDER_COLUMNS

_BRONZE_COLUMNS = RAW_ORDER_COLUMNS + ["source_file"]
_SILVER_COLUMNS = ["dt", "order_ts", "customer_id", "order_id", "item_seq", "product_id", "quantity",
                   "unit_price_currency", "unit_price", "discount_pct", "tax_amount", "channel", "coupon_code",
                   "source_file"]

# Silver order lines without audit columns: first row per raw key by the other columns.
SILVER_LINES_CTE = f"""
bronze_lines AS (SELECT {', '.join(RAW_ORDER_COLUMNS)}, landing_file AS source_file FROM order_line_feed),
deduped_lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, item_seq
            ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in _BRONZE_COLUMNS if c not in ('order_id', 'item_seq'))}
        ) AS _rn
        FROM bronze_lines)
    WHERE _rn = 1
),
silver_lines AS ({select_fields(ORDER_FIELDS, 'deduped_lines', _SILVER_COLUMNS)})"""

SILVER_ORDER_ITEMS_WITHOUT_AUDIT = f"WITH {SILVER_LINES_CTE}\nSELECT * FROM silver_lines"

GOLD_FACT_ORDER_ITEMS = f"""
WITH {SILVER_LINES_CTE},
priced_silver AS ({priced('silver_lines')})
SELECT CAST(year(dt) * 10000 + month(dt) * 100 + day(dt) AS INTEGER) AS date_id,
       dt AS transaction_date, order_ts AS transaction_ts, order_id AS transaction_id, customer_id,
       item_seq AS seq_no, product_id, channel, coupon_code,
       CAST(coupon_code IS NOT NULL AS INTEGER) AS coupon_flag, unit_price_currency, quantity, unit_price,
       gross_amount, discount_pct AS discount_percent, discount_amount, tax_amount, net_amount, net_amount_inr
FROM priced_silver"""

_PRICE_FIELDS = {k: v for k, v in ORDER_FIELDS.items() if k != "item_seq"}

PRICE_ORDER_LINES = f"""
WITH parsed AS ({select_fields(_PRICE_FIELDS, 'order_line_feed',
                               ['order_id', 'item_seq', 'landing_file', 'unit_price_currency', 'quantity',
                                'unit_price', 'discount_pct', 'tax_amount'])})
SELECT order_id, item_seq, landing_file AS source_file, unit_price_currency, quantity, unit_price, discount_pct,
       tax_amount, gross_amount, discount_amount, net_amount, net_amount_inr
FROM ({priced('parsed')})"""

# Landing times are shown as UTC wall-clock timestamps.
UPSERT_ORDER_LINES_LATEST = with_current(
    f"SELECT {', '.join(CURRENT_LINE_COLUMNS[:-1])}, timezone('UTC', landed_at) AS landed_at FROM current_lines")

GOLD_FACT_ORDERS_CTE = """
orders_fact AS (
    SELECT order_id, min(customer_id) AS customer_id, min(dt) AS order_date, min(channel) AS channel,
           count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS quantity, sum(gross_amount) AS gross_amount,
           CAST(sum(discount_amount) AS BIGINT) AS discount_amount, sum(net_amount) AS net_amount,
           CAST(sum(net_amount_inr) AS BIGINT) AS net_amount_inr,
           CAST(max(CAST(coupon_code IS NOT NULL AS INTEGER)) AS INTEGER) AS coupon_flag
    FROM priced_current GROUP BY order_id
)"""

GOLD_FACT_ORDERS = with_current("SELECT * FROM orders_fact", GOLD_FACT_ORDERS_CTE)

_FLAGS = ", ".join(f"CASE WHEN {f} IS NOT NULL AND {ORDER_FIELDS[f]} IS NULL THEN '{f}' END"
                   for f in PARSED_FIELDS)

QUARANTINE_BAD_ORDER_LINES = f"""
SELECT {', '.join(RAW_ORDER_COLUMNS)}, landing_file AS source_file, failed_fields
FROM (SELECT *, list_filter([{_FLAGS}], lambda x: x IS NOT NULL) AS failed_fields FROM order_line_feed)
WHERE len(failed_fields) > 0"""
