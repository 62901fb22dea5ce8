"""Reference DuckDB statements for sales and customer reports over current lines."""

from __future__ import annotations

from storeline.functions.lookups import HOME_CURRENCY, INR_PER_UNIT
from storeline.plans.duckdb_rules import inr_rate, month_start, with_current, with_sales_wide
from storeline.plans.orders_sql import GOLD_FACT_ORDERS_CTE

SALES_WIDE = with_sales_wide("""
SELECT order_id, item_seq, dt, customer_id, region, product_id, brand_code, category_code, channel, quantity,
       net_amount, net_amount_inr
FROM sales_wide_full""")

DAILY_CTE = """
daily AS (
    SELECT dt, channel, count(*) AS lines, count(DISTINCT order_id) AS orders,
           CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(net_amount_inr) AS BIGINT) AS revenue_inr
    FROM priced_current WHERE dt IS NOT NULL GROUP BY dt, channel
)"""

DAILY_SALES_BY_CHANNEL = with_current("SELECT * FROM daily", DAILY_CTE)

RUNNING_REVENUE_BY_CHANNEL = with_current("""
SELECT dt, channel, revenue_inr AS day_inr,
       CAST(sum(revenue_inr) OVER (PARTITION BY channel ORDER BY dt
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_inr
FROM daily""", DAILY_CTE)

MONTHLY_SALES_BY_REGION = with_sales_wide(f"""
SELECT {month_start('dt')} AS month, region, CAST(sum(net_amount_inr) AS BIGINT) AS revenue_inr,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM sales_wide_full WHERE dt IS NOT NULL GROUP BY 1, 2""")

SALES_BY_BRAND_CATEGORY = with_sales_wide("""
SELECT brand_code, category_code, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(net_amount_inr) AS BIGINT) AS revenue_inr
FROM sales_wide_full GROUP BY brand_code, category_code""")

SALES_CUBE_REGION_CHANNEL_MONTH = with_sales_wide(f"""
SELECT month, region, channel,
       CAST(grouping(month) + grouping(region) + grouping(channel) AS INTEGER) AS level,
       count(*) AS lines, CAST(sum(net_amount_inr) AS BIGINT) AS revenue_inr
FROM (SELECT {month_start('dt')} AS month, region, channel, net_amount_inr FROM sales_wide_full
      WHERE dt IS NOT NULL)
GROUP BY ROLLUP (month, region, channel)""")

CHANNEL_MONTH_PIVOT = with_current(f"""
SELECT {month_start('dt')} AS month,
       CAST(COALESCE(sum(CASE WHEN channel = 'Website' THEN net_amount_inr END), 0) AS BIGINT) AS website,
       CAST(COALESCE(sum(CASE WHEN channel = 'Mobile' THEN net_amount_inr END), 0) AS BIGINT) AS mobile,
       CAST(COALESCE(sum(CASE WHEN channel = 'store' THEN net_amount_inr END), 0) AS BIGINT) AS store,
       CAST(COALESCE(sum(CASE WHEN channel IS NULL OR channel NOT IN ('Website', 'Mobile', 'store')
                              THEN net_amount_inr END), 0) AS BIGINT) AS other
FROM priced_current WHERE dt IS NOT NULL GROUP BY 1""")

_RATED = ", ".join(f"'{k}'" for k in INR_PER_UNIT)

CURRENCY_EXPOSURE = with_current(f"""
SELECT upper(trim(unit_price_currency)) AS currency, count(*) AS lines, sum(net_amount) AS net_amount,
       CAST(sum(net_amount_inr) AS BIGINT) AS revenue_inr,
       COALESCE(upper(trim(unit_price_currency)) IN ({_RATED}), false) AS has_rate
FROM priced_current GROUP BY 1""")

WEEKEND_VS_WEEKDAY_SALES = with_current(f"""
SELECT {month_start('dt')} AS month, dayofweek(dt) IN (0, 6) AS is_weekend, count(DISTINCT order_id) AS orders,
       CAST(sum(net_amount_inr) AS BIGINT) AS revenue_inr, count(DISTINCT dt) AS days
FROM priced_current WHERE dt IS NOT NULL GROUP BY 1, 2""")

QUARTERLY_GROWTH = with_current("""
SELECT q.year, q.quarter, q.revenue_inr, p.revenue_inr AS previous_inr,
       CASE WHEN p.revenue_inr <> 0 THEN (q.revenue_inr - p.revenue_inr) / p.revenue_inr END AS growth
FROM q LEFT JOIN q AS p ON p.idx + 1 = q.idx""", """
q AS (
    SELECT CAST(year(dt) AS INTEGER) AS year, CAST(quarter(dt) AS INTEGER) AS quarter,
           CAST(sum(net_amount_inr) AS BIGINT) AS revenue_inr, year(dt) * 4 + quarter(dt) - 1 AS idx
    FROM priced_current WHERE dt IS NOT NULL GROUP BY year(dt), quarter(dt)
)""")

DISCOUNT_DEPTH_BY_BRAND = with_sales_wide(f"""
SELECT brand_code, count(*) AS lines, count(*) FILTER (WHERE discount_pct > 0) AS discounted_lines,
       avg(discount_pct) AS avg_discount_pct,
       sum(discount_amount * {inr_rate('unit_price_currency')}) AS discount_inr
FROM sales_wide_full GROUP BY brand_code""")

_HOME = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in HOME_CURRENCY.items())

COUNTRY_CURRENCY_MISMATCH = with_sales_wide(f"""
SELECT c.country, c.home_currency, upper(trim(l.unit_price_currency)) AS currency, count(*) AS lines,
       count(DISTINCT l.customer_id) AS customers
FROM current_lines l
JOIN (SELECT customer_id, country, CASE country {_HOME} END AS home_currency FROM latest_customers) c
  ON l.customer_id = c.customer_id
WHERE c.home_currency IS NOT NULL AND l.unit_price_currency IS NOT NULL
  AND upper(trim(l.unit_price_currency)) <> c.home_currency
GROUP BY 1, 2, 3""")

TOP_PRODUCTS_BY_REVENUE = with_current("""
SELECT product_id, revenue_inr, rnk AS rank FROM (
    SELECT product_id, revenue_inr, CAST(rank() OVER (ORDER BY revenue_inr DESC) AS INTEGER) AS rnk
    FROM (SELECT product_id, CAST(sum(net_amount_inr) AS BIGINT) AS revenue_inr FROM priced_current
          WHERE product_id IS NOT NULL GROUP BY product_id)
    WHERE revenue_inr IS NOT NULL)
WHERE rnk <= 20""")

TOP_CUSTOMERS_BY_REVENUE = with_current("""
SELECT customer_id, revenue_inr, orders, rnk AS rank FROM (
    SELECT customer_id, revenue_inr, orders, CAST(rank() OVER (ORDER BY revenue_inr DESC) AS INTEGER) AS rnk
    FROM (SELECT customer_id, CAST(sum(net_amount_inr) AS BIGINT) AS revenue_inr,
                 count(DISTINCT order_id) AS orders
          FROM priced_current WHERE customer_id IS NOT NULL GROUP BY customer_id)
    WHERE revenue_inr IS NOT NULL)
WHERE rnk <= 20""")

COUPON_CODES_USED = with_current("""
SELECT coupon_code, count(*) AS lines, count(DISTINCT order_id) AS orders
FROM current_lines WHERE coupon_code IS NOT NULL GROUP BY coupon_code""")

COUPON_EFFECTIVENESS = with_current("""
SELECT coupon_flag, count(*) AS orders, avg(net_amount_inr) AS avg_order_inr, avg(discount_amount) AS avg_discount,
       avg(line_count) AS avg_lines
FROM orders_fact GROUP BY coupon_flag""", GOLD_FACT_ORDERS_CTE)

BASKET_SIZE_DISTRIBUTION = with_current("""
SELECT line_count, count(*) AS orders, count(*) / (SELECT count(*) FROM orders_fact) AS share,
       avg(net_amount_inr) AS avg_order_inr
FROM orders_fact GROUP BY line_count""", GOLD_FACT_ORDERS_CTE)

PRICE_CHANGE_EVENTS = with_current("""
SELECT product_id, currency, dt, price, previous_dt, previous_price, price - previous_price AS change FROM (
    SELECT *, lag(dt) OVER w AS previous_dt, lag(price) OVER w AS previous_price FROM (
        SELECT product_id, upper(trim(unit_price_currency)) AS currency, dt, min(unit_price) AS price
        FROM current_lines
        WHERE product_id IS NOT NULL AND dt IS NOT NULL AND unit_price IS NOT NULL
        GROUP BY 1, 2, 3)
    WINDOW w AS (PARTITION BY product_id, currency ORDER BY dt))
WHERE previous_dt IS NOT NULL AND price <> previous_price""")

_BUYING = "SELECT * FROM priced_current WHERE customer_id IS NOT NULL AND dt IS NOT NULL"

CUSTOMER_RFM = with_current(f"""
SELECT customer_id, first_order, last_order,
       CAST(date_diff('day', last_order, (SELECT max(dt) FROM buying) + INTERVAL 1 DAY) AS INTEGER) AS recency_days,
       frequency, monetary_inr, monetary_inr / NULLIF(frequency, 0) AS avg_order_inr
FROM (SELECT customer_id, min(dt) AS first_order, max(dt) AS last_order, count(DISTINCT order_id) AS frequency,
             CAST(COALESCE(sum(net_amount_inr), 0) AS BIGINT) AS monetary_inr
      FROM buying GROUP BY customer_id)""", f"buying AS ({_BUYING})")

CUSTOMER_COHORT_RETENTION = with_current(f"""
SELECT c.cohort,
       CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort) * 12 + month(c.cohort)) AS INTEGER)
           AS months_since,
       s.cohort_size, count(*) AS active_customers, count(*) / s.cohort_size AS retention
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort)
GROUP BY 1, 2, 3""", f"""
active AS (SELECT DISTINCT customer_id, {month_start('dt')} AS month FROM current_lines
           WHERE customer_id IS NOT NULL AND dt IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)""")

NEW_VS_RETURNING_CUSTOMERS = with_current("""
SELECT month, count(*) FILTER (WHERE is_new) AS new_customers,
       count(*) FILTER (WHERE NOT is_new) AS returning_customers,
       CAST(COALESCE(sum(inr) FILTER (WHERE is_new), 0) AS BIGINT) AS new_revenue_inr,
       CAST(COALESCE(sum(inr) FILTER (WHERE NOT is_new), 0) AS BIGINT) AS returning_revenue_inr
FROM (SELECT *, month = min(month) OVER (PARTITION BY customer_id) AS is_new FROM per)
GROUP BY month""", f"""
per AS (SELECT customer_id, {month_start('dt')} AS month, sum(net_amount_inr) AS inr
        FROM priced_current WHERE customer_id IS NOT NULL AND dt IS NOT NULL GROUP BY 1, 2)""")
