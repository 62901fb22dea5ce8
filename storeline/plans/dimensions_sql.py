"""Reference DuckDB statements for the dimension chain, current customers and history.

Silver and gold dimension tables carry a load time; the statements named
``*_WITHOUT_AUDIT`` give everything else and are compared without it.
"""

from __future__ import annotations

from storeline.plans.duckdb_rules import (
    BRAND_FIELDS, CALENDAR_DATE, LATEST_CUSTOMERS_CTE, PRODUCT_FIELDS, region, select_fields, title_case,
)

_PRODUCT_COLUMNS = ["product_id", "sku", "category_code", "brand_code", "color", "size", "material",
                    "weight_grams", "length_cm", "width_cm", "height_cm", "rating_count", "source_file"]

SILVER_BRANDS_WITHOUT_AUDIT = select_fields(
    BRAND_FIELDS, "brand_feed", ["brand_code", "brand_name", "category_code", "source_file"])

SILVER_CATEGORIES_CTE = """
silver_categories AS (
    SELECT upper(category_code) AS category_code, category_name, source_file FROM (
        SELECT *, row_number() OVER (PARTITION BY category_code
                                     ORDER BY category_name ASC NULLS FIRST, source_file ASC NULLS FIRST) AS _rn
        FROM category_feed)
    WHERE _rn = 1
)"""

SILVER_CATEGORIES_WITHOUT_AUDIT = f"WITH {SILVER_CATEGORIES_CTE}\nSELECT * FROM silver_categories"

SILVER_PRODUCTS_WITHOUT_AUDIT = select_fields(PRODUCT_FIELDS, "product_feed", _PRODUCT_COLUMNS)

SILVER_CUSTOMERS_WITHOUT_AUDIT = """
SELECT customer_id, COALESCE(phone, 'Not Available') AS phone, country_code, country, state, source_file
FROM customer_feed WHERE customer_id IS NOT NULL"""

SILVER_CALENDAR_CTE = f"""
silver_calendar AS (
    SELECT date, year, {title_case('day_name')} AS day_name,
           COALESCE('Q' || quarter || '-' || year, '') AS quarter,
           COALESCE('Week' || abs(week_of_year) || '-' || year, '') AS week, source_file
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY date
            ORDER BY year ASC NULLS FIRST, day_name ASC NULLS FIRST, quarter ASC NULLS FIRST,
                     week_of_year ASC NULLS FIRST, source_file ASC NULLS FIRST) AS _rn
        FROM (SELECT {CALENDAR_DATE} AS date, year, day_name, quarter, week_of_year, source_file
              FROM calendar_feed))
    WHERE _rn = 1
)"""

SILVER_CALENDAR_WITHOUT_AUDIT = f"WITH {SILVER_CALENDAR_CTE}\nSELECT * FROM silver_calendar"

GOLD_DIM_DATE_WITHOUT_AUDIT = f"""
WITH {SILVER_CALENDAR_CTE}
SELECT CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_id, date, year,
       strftime(date, '%B') AS month_name, day_name,
       CASE WHEN day_name IN ('Saturday', 'Sunday') THEN 1 ELSE 0 END AS is_weekend, quarter, week, source_file
FROM silver_calendar"""

GOLD_DIM_CUSTOMERS_WITHOUT_AUDIT = f"""
SELECT country, state, customer_id, COALESCE(phone, 'Not Available') AS phone, country_code, source_file,
       {region('country', 'state')} AS region
FROM customer_feed WHERE customer_id IS NOT NULL"""

GOLD_DIM_PRODUCTS_CTE = f"""
{SILVER_CATEGORIES_CTE},
silver_brands AS ({SILVER_BRANDS_WITHOUT_AUDIT}),
silver_products AS ({SILVER_PRODUCTS_WITHOUT_AUDIT}),
pairs AS (SELECT b.brand_code, b.brand_name, c.category_name
          FROM silver_brands b JOIN silver_categories c ON b.category_code = c.category_code),
gold_products AS (
    SELECT p.product_id, p.sku, p.category_code, COALESCE(x.category_name, 'Not Available') AS category_name,
           p.brand_code, COALESCE(x.brand_name, 'Not Available') AS brand_name, p.color, p.size, p.material,
           p.weight_grams, p.length_cm, p.width_cm, p.height_cm, p.rating_count, p.source_file
    FROM silver_products p LEFT JOIN pairs x ON p.brand_code = x.brand_code
)"""

GOLD_DIM_PRODUCTS_WITHOUT_AUDIT = f"WITH {GOLD_DIM_PRODUCTS_CTE}\nSELECT * FROM gold_products"

PRODUCT_DIM_FANOUT = f"""
WITH {GOLD_DIM_PRODUCTS_CTE},
dim AS (SELECT product_id, count(*) AS dim_rows FROM gold_products GROUP BY product_id HAVING count(*) > 1),
feed AS (SELECT product_id, count(*) AS feed_rows FROM silver_products GROUP BY product_id)
SELECT dim.product_id, dim_rows, COALESCE(feed_rows, 0) AS feed_rows,
       CASE WHEN feed_rows > 0 THEN dim_rows / feed_rows END AS brand_matches
FROM dim LEFT JOIN feed ON dim.product_id IS NOT DISTINCT FROM feed.product_id"""

CUSTOMER_UPSERT_LATEST = f"WITH {LATEST_CUSTOMERS_CTE}\nSELECT * FROM latest_customers"

_ATTRS = ["phone", "country_code", "country", "state"]
_ORDER = ", ".join(c + " ASC NULLS FIRST" for c in ["source_file", *_ATTRS])

CUSTOMER_HISTORY_SCD2 = f"""
WITH rows AS (
    SELECT DISTINCT customer_id, phone, country_code, country, state, source_file
    FROM customer_feed WHERE customer_id IS NOT NULL),
flagged AS (
    SELECT *, row_number() OVER w AS _rn,
           {' OR '.join(f'lag({c}) OVER w IS DISTINCT FROM {c}' for c in _ATTRS)} AS _changed
    FROM rows WINDOW w AS (PARTITION BY customer_id ORDER BY {_ORDER}))
SELECT customer_id, CAST(row_number() OVER v AS INTEGER) AS version, phone, country_code, country, state,
       source_file AS valid_from_file, lead(source_file) OVER v AS valid_to_file,
       lead(1) OVER v IS NULL AS is_current
FROM flagged WHERE _rn = 1 OR _changed
WINDOW v AS (PARTITION BY customer_id ORDER BY {_ORDER})"""
