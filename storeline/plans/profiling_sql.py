"""Reference DuckDB statements for profiling and data quality reports."""

from __future__ import annotations

from storeline.plans.dimensions_sql import (
    GOLD_DIM_PRODUCTS_CTE, SILVER_BRANDS_WITHOUT_AUDIT, SILVER_CALENDAR_CTE, SILVER_CATEGORIES_CTE,
    SILVER_CUSTOMERS_WITHOUT_AUDIT, SILVER_PRODUCTS_WITHOUT_AUDIT,
)
from storeline.plans.duckdb_rules import CALENDAR_DATE, ORDER_FIELDS, PRODUCT_FIELDS, parse_timestamp, with_current
from storeline.plans.orders import PARSED_FIELDS
from storeline.plans.orders_sql import SILVER_LINES_CTE
from storeline.sources.feeds import DIMENSION_FEEDS, FEEDS

NULL_KEY_COUNTS = """
SELECT count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_ids,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND phone IS NULL) AS null_phones
FROM customer_feed"""

DISTINCT_CATEGORY_CODES = f"""
SELECT DISTINCT 'before' AS stage, category_code FROM brand_feed
UNION ALL
SELECT DISTINCT 'after' AS stage, category_code FROM ({SILVER_BRANDS_WITHOUT_AUDIT})"""

_KEYS = {
    "category_feed": "category_code",
    "brand_feed": "brand_code",
    "calendar_feed": f"strftime({CALENDAR_DATE}, '%Y-%m-%d')",
    "customer_feed": "customer_id",
    "product_feed": "product_id",
}

_KEY_COUNTS = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_name, {_KEYS[spec.name]} AS key_value, count(*) AS row_count "
    f"FROM {spec.name} GROUP BY 2" for spec in DIMENSION_FEEDS)

DUPLICATE_KEYS = f"SELECT * FROM ({_KEY_COUNTS}) WHERE row_count > 1"

DUPLICATE_KEY_COUNT = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_name, count(*) FILTER (WHERE row_count > 1) AS repeated_keys, "
    f"CAST(COALESCE(sum(row_count - 1) FILTER (WHERE row_count > 1), 0) AS BIGINT) AS surplus_rows "
    f"FROM (SELECT {_KEYS[spec.name]} AS k, count(*) AS row_count FROM {spec.name} GROUP BY 1)"
    for spec in DIMENSION_FEEDS)

NEGATIVE_RATING_PRODUCTS = "SELECT product_id, rating_count, source_file FROM product_feed WHERE rating_count < 0"

CUSTOMERS_MISSING_ID_OR_PHONE = """
SELECT *, CASE WHEN customer_id IS NULL AND phone IS NULL THEN 'both'
               WHEN customer_id IS NULL THEN 'customer_id' ELSE 'phone' END AS missing
FROM customer_feed WHERE customer_id IS NULL OR phone IS NULL"""


def _failure_rows(table: str, fields: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count({c}) AS non_null_inputs, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {expr} IS NULL) AS failures FROM {table}"
        for c, expr in fields.items())


PARSE_FAILURE_REPORT = f"""
SELECT *, CASE WHEN non_null_inputs > 0 THEN failures / non_null_inputs END AS failure_rate FROM (
{_failure_rows('order_line_feed', {f: ORDER_FIELDS[f] for f in PARSED_FIELDS})}
UNION ALL
{_failure_rows('product_feed', {f: PRODUCT_FIELDS[f] for f in ('weight_grams', 'length_cm')})}
UNION ALL
{_failure_rows('calendar_feed', {'date': CALENDAR_DATE})})"""

TABLE_SHAPE = f"""
WITH {SILVER_LINES_CTE}, {SILVER_CATEGORIES_CTE}, {SILVER_CALENDAR_CTE}
SELECT * FROM (VALUES
  ('category_feed', (SELECT count(*) FROM category_feed), {len(FEEDS['category_feed'].schema)},
   (SELECT count(*) FROM silver_categories)),
  ('brand_feed', (SELECT count(*) FROM brand_feed), {len(FEEDS['brand_feed'].schema)},
   (SELECT count(*) FROM ({SILVER_BRANDS_WITHOUT_AUDIT}))),
  ('calendar_feed', (SELECT count(*) FROM calendar_feed), {len(FEEDS['calendar_feed'].schema)},
   (SELECT count(*) FROM silver_calendar)),
  ('customer_feed', (SELECT count(*) FROM customer_feed), {len(FEEDS['customer_feed'].schema)},
   (SELECT count(*) FROM ({SILVER_CUSTOMERS_WITHOUT_AUDIT}))),
  ('product_feed', (SELECT count(*) FROM product_feed), {len(FEEDS['product_feed'].schema)},
   (SELECT count(*) FROM ({SILVER_PRODUCTS_WITHOUT_AUDIT}))),
  ('order_line_feed', (SELECT count(*) FROM order_line_feed), {len(FEEDS['order_line_feed'].schema)},
   (SELECT count(*) FROM silver_lines))
) AS t(table_name, row_count, column_count, silver_row_count)"""

ORPHAN_KEYS_REPORT = with_current(f"""
SELECT 'customer' AS key_type, customer_id AS key_value, count(*) AS line_count FROM current_lines
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_feed
                                                      WHERE customer_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'product', product_id, count(*) FROM current_lines
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_feed WHERE product_id IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'date', strftime(dt, '%Y-%m-%d'), count(*) FROM current_lines
WHERE dt IS NOT NULL AND dt NOT IN (SELECT {CALENDAR_DATE} FROM calendar_feed WHERE {CALENDAR_DATE} IS NOT NULL)
GROUP BY 2""")

_TS = (f"COALESCE({parse_timestamp('order_ts', 'yyyy-MM-dd HH:mm:ss')}, "
       f"{parse_timestamp('order_ts', 'dd-MM-yyyy HH:mm')})")

LATE_ARRIVAL_REPORT = f"""
SELECT landing_day, count(*) AS lines, count(*) FILTER (WHERE delay >= 24) AS late_lines,
       count(*) FILTER (WHERE delay >= 168) AS very_late_lines, CAST(max(delay) AS BIGINT) AS max_delay_hours
FROM (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_day,
             floor((epoch_us(landed_at) - epoch_us(ts)) / 3600000000) AS delay
      FROM (SELECT landed_at, {_TS} AS ts FROM order_line_feed) WHERE ts IS NOT NULL)
GROUP BY landing_day"""

_VERSION = ["dt", "order_ts", "customer_id", "product_id", "quantity", "unit_price_currency", "unit_price",
            "discount_pct", "tax_amount", "channel", "coupon_code"]

ORDER_LINE_CORRECTIONS = with_current(f"""
SELECT order_id, item_seq, versions, deliveries, first_file, last_file,
       list_filter([{', '.join(f"CASE WHEN n_{c} > 1 THEN '{c}' END" for c in _VERSION)}],
                   lambda x: x IS NOT NULL) AS changed_fields
FROM (SELECT order_id, item_seq,
             count(DISTINCT ({', '.join(_VERSION)})) AS versions, count(*) AS deliveries,
             arg_min(source_file, (landed_at, source_file)) AS first_file,
             arg_max(source_file, (landed_at, source_file)) AS last_file,
             {', '.join(f"count(DISTINCT ROW({c})) AS n_{c}" for c in _VERSION)}
      FROM cleaned_lines GROUP BY order_id, item_seq)
WHERE versions > 1""")

_SPARK_TYPE_NAMES = "CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'FLOAT' THEN 'float' " \
                    "WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END"

_DECLARED = ", ".join(f"('{spec.name}', '{f.name}', '{f.dataType.simpleString()}')"
                      for spec in FEEDS.values() for f in spec.schema.fields)

FEED_SCHEMA_CHECK = f"""
WITH declared(feed, column_name, expected_type) AS (VALUES {_DECLARED}),
present AS (
    SELECT table_name AS feed, column_name, {_SPARK_TYPE_NAMES} AS actual_type
    FROM information_schema.columns
    WHERE table_name IN ({', '.join(f"'{n}'" for n in FEEDS)}))
SELECT COALESCE(d.feed, p.feed) AS feed, COALESCE(d.column_name, p.column_name) AS column_name,
       d.expected_type, p.actual_type,
       COALESCE(d.expected_type IS NOT NULL AND p.actual_type IS NOT NULL AND d.expected_type = p.actual_type,
                false) AS ok
FROM declared d FULL OUTER JOIN present p ON d.feed = p.feed AND d.column_name = p.column_name"""

_BRONZE_COUNTS = [("bronze_brands", "brand_feed"), ("bronze_categories", "category_feed"),
                  ("bronze_products", "product_feed"), ("bronze_calendar", "calendar_feed"),
                  ("bronze_customers", "customer_feed"), ("bronze_order_items", "order_line_feed")]

_SILVER_GOLD_COUNTS = [
    ("silver", "silver_brands", "silver_brands"), ("silver", "silver_categories", "silver_categories"),
    ("silver", "silver_products", "silver_products"),
    ("silver", "silver_customers", f"({SILVER_CUSTOMERS_WITHOUT_AUDIT})"),
    ("silver", "silver_calendar", "silver_calendar"), ("silver", "silver_order_items", "silver_lines"),
    ("gold", "gold_dim_products", "gold_products"),
    ("gold", "gold_dim_customers", f"({SILVER_CUSTOMERS_WITHOUT_AUDIT})"),
    ("gold", "gold_dim_date", "silver_calendar"), ("gold", "gold_fact_order_items", "silver_lines"),
]

FULL_REFRESH = f"""
WITH {SILVER_LINES_CTE}, {SILVER_CALENDAR_CTE}, {GOLD_DIM_PRODUCTS_CTE}
""" + "\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS layer, '{name}' AS table_name, count(*) AS row_count FROM {feed}"
     for name, feed in _BRONZE_COUNTS]
    + [f"SELECT '{layer}', '{name}', count(*) FROM {source}" for layer, name, source in _SILVER_GOLD_COUNTS])
