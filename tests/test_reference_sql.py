"""Each job against its reference DuckDB statement, on sf0.01 and on the odd tables
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from storeline import jobs
from storeline.plans import behaviour_sql, copurchase_sql, dimensions_sql, orders_sql, profiling_sql, sales_sql
from tests.conftest import assert_same_rows, data_dir

AUDIT = ("ingested_at", "processed_at")

CASES = {
    "gold_fact_order_items": (jobs.gold_fact_order_items, orders_sql.GOLD_FACT_ORDER_ITEMS),
    "order_fact_refresh": (jobs.order_fact_refresh, orders_sql.GOLD_FACT_ORDER_ITEMS),
    "price_order_lines": (jobs.price_order_lines, orders_sql.PRICE_ORDER_LINES),
    "silver_order_items": (jobs.silver_order_items, orders_sql.SILVER_ORDER_ITEMS_WITHOUT_AUDIT),
    "upsert_order_lines_latest": (jobs.upsert_order_lines_latest, orders_sql.UPSERT_ORDER_LINES_LATEST),
    "gold_fact_orders": (jobs.gold_fact_orders, orders_sql.GOLD_FACT_ORDERS),
    "quarantine_bad_order_lines": (jobs.quarantine_bad_order_lines, orders_sql.QUARANTINE_BAD_ORDER_LINES),
    "silver_brands": (jobs.silver_brands, dimensions_sql.SILVER_BRANDS_WITHOUT_AUDIT),
    "silver_categories": (jobs.silver_categories, dimensions_sql.SILVER_CATEGORIES_WITHOUT_AUDIT),
    "silver_products": (jobs.silver_products, dimensions_sql.SILVER_PRODUCTS_WITHOUT_AUDIT),
    "silver_customers": (jobs.silver_customers, dimensions_sql.SILVER_CUSTOMERS_WITHOUT_AUDIT),
    "silver_calendar": (jobs.silver_calendar, dimensions_sql.SILVER_CALENDAR_WITHOUT_AUDIT),
    "gold_dim_products": (jobs.gold_dim_products, dimensions_sql.GOLD_DIM_PRODUCTS_WITHOUT_AUDIT),
    "gold_dim_customers": (jobs.gold_dim_customers, dimensions_sql.GOLD_DIM_CUSTOMERS_WITHOUT_AUDIT),
    "gold_dim_date": (jobs.gold_dim_date, dimensions_sql.GOLD_DIM_DATE_WITHOUT_AUDIT),
    "customer_upsert_latest": (jobs.customer_upsert_latest, dimensions_sql.CUSTOMER_UPSERT_LATEST),
    "customer_history_scd2": (jobs.customer_history_scd2, dimensions_sql.CUSTOMER_HISTORY_SCD2),
    "product_dim_fanout": (jobs.product_dim_fanout, dimensions_sql.PRODUCT_DIM_FANOUT),
    "sales_wide": (jobs.sales_wide, sales_sql.SALES_WIDE),
    "daily_sales_by_channel": (jobs.daily_sales_by_channel, sales_sql.DAILY_SALES_BY_CHANNEL),
    "running_revenue_by_channel": (jobs.running_revenue_by_channel, sales_sql.RUNNING_REVENUE_BY_CHANNEL),
    "monthly_sales_by_region": (jobs.monthly_sales_by_region, sales_sql.MONTHLY_SALES_BY_REGION),
    "sales_by_brand_category": (jobs.sales_by_brand_category, sales_sql.SALES_BY_BRAND_CATEGORY),
    "sales_cube_region_channel_month": (jobs.sales_cube_region_channel_month,
                                        sales_sql.SALES_CUBE_REGION_CHANNEL_MONTH),
    "channel_month_pivot": (jobs.channel_month_pivot, sales_sql.CHANNEL_MONTH_PIVOT),
    "currency_exposure": (jobs.currency_exposure, sales_sql.CURRENCY_EXPOSURE),
    "weekend_vs_weekday_sales": (jobs.weekend_vs_weekday_sales, sales_sql.WEEKEND_VS_WEEKDAY_SALES),
    "quarterly_growth": (jobs.quarterly_growth, sales_sql.QUARTERLY_GROWTH),
    "discount_depth_by_brand": (jobs.discount_depth_by_brand, sales_sql.DISCOUNT_DEPTH_BY_BRAND),
    "country_currency_mismatch": (jobs.country_currency_mismatch, sales_sql.COUNTRY_CURRENCY_MISMATCH),
    "top_products_by_revenue": (jobs.top_products_by_revenue, sales_sql.TOP_PRODUCTS_BY_REVENUE),
    "top_customers_by_revenue": (jobs.top_customers_by_revenue, sales_sql.TOP_CUSTOMERS_BY_REVENUE),
    "coupon_codes_used": (jobs.coupon_codes_used, sales_sql.COUPON_CODES_USED),
    "coupon_effectiveness": (jobs.coupon_effectiveness, sales_sql.COUPON_EFFECTIVENESS),
    "basket_size_distribution": (jobs.basket_size_distribution, sales_sql.BASKET_SIZE_DISTRIBUTION),
    "price_change_events": (jobs.price_change_events, sales_sql.PRICE_CHANGE_EVENTS),
    "customer_rfm": (jobs.customer_rfm, sales_sql.CUSTOMER_RFM),
    "customer_cohort_retention": (jobs.customer_cohort_retention, sales_sql.CUSTOMER_COHORT_RETENTION),
    "new_vs_returning_customers": (jobs.new_vs_returning_customers, sales_sql.NEW_VS_RETURNING_CUSTOMERS),
    "table_shape": (jobs.table_shape, profiling_sql.TABLE_SHAPE),
    "null_key_counts": (jobs.null_key_counts, profiling_sql.NULL_KEY_COUNTS),
    "distinct_category_codes": (jobs.distinct_category_codes, profiling_sql.DISTINCT_CATEGORY_CODES),
    "duplicate_keys": (jobs.duplicate_keys, profiling_sql.DUPLICATE_KEYS),
    "duplicate_key_count": (jobs.duplicate_key_count, profiling_sql.DUPLICATE_KEY_COUNT),
    "negative_rating_products": (jobs.negative_rating_products, profiling_sql.NEGATIVE_RATING_PRODUCTS),
    "customers_missing_id_or_phone": (jobs.customers_missing_id_or_phone,
                                      profiling_sql.CUSTOMERS_MISSING_ID_OR_PHONE),
    "parse_failure_report": (jobs.parse_failure_report, profiling_sql.PARSE_FAILURE_REPORT),
    "orphan_keys_report": (jobs.orphan_keys_report, profiling_sql.ORPHAN_KEYS_REPORT),
    "late_arrival_report": (jobs.late_arrival_report, profiling_sql.LATE_ARRIVAL_REPORT),
    "frequently_bought_pairs": (jobs.frequently_bought_pairs, copurchase_sql.FREQUENTLY_BOUGHT_PAIRS),
    "product_bundle_components": (jobs.product_bundle_components, copurchase_sql.PRODUCT_BUNDLE_COMPONENTS),
    "order_line_corrections": (jobs.order_line_corrections, profiling_sql.ORDER_LINE_CORRECTIONS),
    "full_refresh": (jobs.full_refresh, profiling_sql.FULL_REFRESH),
    "repurchase_curves": (jobs.repurchase_curves, behaviour_sql.REPURCHASE_CURVES),
    "price_response": (jobs.price_response, behaviour_sql.PRICE_RESPONSE),
    "revenue_bridge": (jobs.revenue_bridge, behaviour_sql.REVENUE_BRIDGE),
    "brand_code_repair": (jobs.brand_code_repair, behaviour_sql.BRAND_CODE_REPAIR),
    "sales_anomalies": (lambda *where: jobs.sales_anomalies(*where).drop("is_anomaly"),
                        behaviour_sql.SALES_ANOMALY_SCORES),
    "feed_schema_check": (jobs.feed_schema_check, profiling_sql.FEED_SCHEMA_CHECK),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, name, folder):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir(folder)), duck[folder], sql, drop=AUDIT)
