"""Reference DuckDB statements for repurchases, price response, unusual days and brand codes."""

from __future__ import annotations

from storeline.plans.duckdb_rules import (
    BRAND_FIELDS, CALENDAR_DATE, LATEST_PRODUCTS_CTE, PRODUCT_FIELDS, month_start, with_current,
)
from storeline.plans.sales_sql import DAILY_CTE

REPURCHASE_CURVES = with_current("""
SELECT purchase_no, days, at_risk, bought,
       1 - product(1 - bought / at_risk) OVER (PARTITION BY purchase_no ORDER BY days) AS chance
FROM ends""", """
days AS (
    SELECT DISTINCT customer_id, dt FROM current_lines WHERE customer_id IS NOT NULL AND dt IS NOT NULL AND quantity > 0
), waits AS (
    SELECT CAST(row_number() OVER own AS INTEGER) AS purchase_no, lead(dt) OVER own IS NOT NULL AS ended,
           CAST(date_diff('day', dt, COALESCE(lead(dt) OVER own, (SELECT max(dt) FROM days))) AS INTEGER) AS days
    FROM days WINDOW own AS (PARTITION BY customer_id ORDER BY dt)
), ends AS (
    SELECT e.purchase_no, e.days, count(*) AS at_risk, count(*) FILTER (w.ended AND w.days = e.days) AS bought
    FROM (SELECT DISTINCT purchase_no, days FROM waits WHERE ended) e
    JOIN waits w ON w.purchase_no = e.purchase_no AND w.days >= e.days GROUP BY e.purchase_no, e.days
)""")

PRICE_RESPONSE = with_current("""
SELECT product_id, category_code, observations, (sxy + category_slope) / (sxx + 1) AS slope, category_slope
FROM (SELECT *, CASE WHEN sum(sxx) OVER own < 1e-9 THEN 0 ELSE sum(sxy) OVER own / sum(sxx) OVER own END AS category_slope
      FROM products LEFT JOIN (SELECT product_id, category_code FROM latest_products) USING (product_id)
      WINDOW own AS (PARTITION BY category_code))""", LATEST_PRODUCTS_CTE, """
selling_days AS (
    SELECT product_id, upper(trim(unit_price_currency)) AS currency, ln(avg(unit_price)) AS x, ln(sum(quantity)) AS y
    FROM current_lines
    WHERE product_id IS NOT NULL AND dt IS NOT NULL AND quantity > 0 AND unit_price > 0 AND isfinite(unit_price)
    GROUP BY product_id, currency, dt
), centred AS (
    SELECT product_id, x - avg(x) OVER own AS x, y - avg(y) OVER own AS y
    FROM selling_days WINDOW own AS (PARTITION BY product_id, currency)
), products AS (
    SELECT product_id, count(*) AS observations, sum(x * x) AS sxx, sum(x * y) AS sxy FROM centred GROUP BY product_id
)""")

# Everything but the test itself: the normal distribution isn't at hand in SQL.
SALES_ANOMALY_SCORES = with_current("""
SELECT channel, dt, revenue_inr, baseline * baseline AS expected_inr, (v - baseline) / spread AS score
FROM (SELECT *, 1.4826 * median(abs(v - baseline)) OVER (PARTITION BY channel) AS spread FROM judged)
WHERE spread > 0""", DAILY_CTE, f"""
grid AS (
    SELECT channel, dt, COALESCE(revenue_inr, 0) AS revenue_inr, sqrt(greatest(COALESCE(revenue_inr, 0), 0)) AS v
    FROM (SELECT DISTINCT channel FROM daily) c
    CROSS JOIN (SELECT DISTINCT {CALENDAR_DATE} AS dt FROM calendar_feed) d
    LEFT JOIN (SELECT channel AS sold_in, dt AS sold_on, revenue_inr FROM daily) s
           ON channel IS NOT DISTINCT FROM sold_in AND dt = sold_on
    WHERE dt BETWEEN (SELECT min(dt) FROM daily) AND (SELECT max(dt) FROM daily)
), judged AS (
    SELECT g.channel, g.dt, g.revenue_inr, g.v, median(o.v) AS baseline
    FROM grid g JOIN grid o ON g.channel IS NOT DISTINCT FROM o.channel
        AND abs(date_diff('day', g.dt, o.dt)) IN (7, 14, 21, 28)
    GROUP BY g.channel, g.dt, g.revenue_inr, g.v HAVING count(*) >= 4
)""")

BRAND_CODE_REPAIR = f"""
WITH brands AS (
    SELECT DISTINCT {BRAND_FIELDS['brand_code']} AS named FROM brand_feed WHERE brand_code IS NOT NULL
), asked AS (
    SELECT {PRODUCT_FIELDS['brand_code']} AS brand_code, count(*) AS product_rows FROM product_feed
    WHERE brand_code IS NOT NULL GROUP BY 1
), pairs AS (
    SELECT brand_code, upper(regexp_replace(named, '[^A-Za-z0-9]', '', 'g')) AS meant, min(named) AS named,
           levenshtein(upper(regexp_replace(brand_code, '[^A-Za-z0-9]', '', 'g')), meant) AS distance
    FROM asked CROSS JOIN brands GROUP BY brand_code, meant
), nearest AS (
    SELECT brand_code, distance, count(*) AS candidates, min(named) AS named FROM pairs WHERE distance <= 2
    GROUP BY brand_code, distance QUALIFY distance = min(distance) OVER (PARTITION BY brand_code)
)
SELECT brand_code, product_rows, CAST(distance AS INTEGER) AS distance, COALESCE(candidates, 0) AS candidates,
       CASE WHEN candidates = 1 THEN named END AS suggested_code
FROM asked LEFT JOIN nearest USING (brand_code) WHERE brand_code NOT IN (SELECT named FROM brands)"""

REVENUE_BRIDGE = with_current("""
SELECT m.month, CAST(COALESCE((SELECT sum(inr) FROM lines WHERE month = m.month - INTERVAL 1 MONTH), 0) AS BIGINT) AS previous_inr,
       CAST(COALESCE(sum(r1) FILTER (q0 IS NULL), 0) AS BIGINT) AS gained_inr,
       CAST(-COALESCE(sum(r0) FILTER (q1 IS NULL), 0) AS BIGINT) AS lost_inr,
       CAST(COALESCE(sum((q1 - q0) * r0 / q0), 0) AS DOUBLE) AS volume_inr,
       CAST(COALESCE(sum(r1 - q1 * r0 / q0), 0) AS DOUBLE) AS price_inr,
       CAST(COALESCE((SELECT sum(inr) FROM lines WHERE month = m.month AND NOT sold), 0)
            - COALESCE((SELECT sum(inr) FROM lines WHERE month = m.month - INTERVAL 1 MONTH AND NOT sold), 0) AS BIGINT)
           AS returns_inr,
       CAST((SELECT sum(inr) FROM lines WHERE month = m.month) AS BIGINT) AS current_inr
FROM (SELECT DISTINCT month FROM lines) m LEFT JOIN (
    SELECT COALESCE(a.month, CAST(b.month + INTERVAL 1 MONTH AS DATE)) AS month, a.q AS q1, a.r AS r1, b.q AS q0, b.r AS r0
    FROM sales a FULL JOIN sales b ON a.product_id = b.product_id AND a.month = b.month + INTERVAL 1 MONTH) p
    ON p.month = m.month
GROUP BY m.month""", f"""
lines AS (
    SELECT {month_start('dt')} AS month, product_id, quantity, quantity > 0 AS sold, net_amount_inr AS inr
    FROM priced_current WHERE dt IS NOT NULL AND product_id IS NOT NULL AND net_amount_inr IS NOT NULL
), sales AS (
    SELECT month, product_id, sum(quantity) AS q, sum(inr) AS r FROM lines WHERE sold GROUP BY month, product_id
)""")
