"""Runnable jobs: each takes a session and the folder holding the six feeds.

A job reads the feeds it needs with their declared schemas, builds its plan
from ``storeline.plans`` and returns a DataFrame. Jobs that publish a table
write it to the warehouse (``storeline.sources.tables``) and return the written
table, so downstream work reads stored files rather than recomputing lineage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline import session
from storeline.plans import bronze as bronze_plan
from storeline.plans import behaviour, changes, codes, copurchase, customers, erasure, modelling, orders, profiling, quality, refreshes, sales, star
from storeline.plans import dimensions as dims
from storeline.sources import feeds
from storeline.sources.merged import MergedTable, Source
from storeline.sources.tables import TableStore

# Table names of the layered refresh, in build order.
BRONZE_TABLES = {
    "bronze_brands": ("bronze.brands", feeds.BRAND),
    "bronze_categories": ("bronze.categories", feeds.CATEGORY),
    "bronze_products": ("bronze.products", feeds.PRODUCT),
    "bronze_calendar": ("bronze.calendar", feeds.CALENDAR),
    "bronze_customers": ("bronze.customers", feeds.CUSTOMER),
    "bronze_order_items": ("bronze.order_items", feeds.ORDER_LINE),
}


def _run_time() -> datetime:
    return datetime.now(timezone.utc)


def _feed(spark: SparkSession, feed_dir: str, spec: feeds.FeedSpec) -> DataFrame:
    session.prepare(spark)
    return feeds.read_feed(spark, feed_dir, spec)


def _bronze(spark, feed_dir, spec, loaded_at=None) -> DataFrame:
    return bronze_plan.bronze_table(_feed(spark, feed_dir, spec), spec, loaded_at)


# ---------------------------------------------------------------- bronze

def _bronze_job(query: str):
    table, spec = BRONZE_TABLES[query]

    def job(spark: SparkSession, feed_dir: str) -> DataFrame:
        return TableStore(spark).write(_bronze(spark, feed_dir, spec), table)

    job.__name__ = query
    job.__doc__ = f"Load {spec.name} unchanged into {table} with lineage and load time."
    return job


bronze_brands = _bronze_job("bronze_brands")
bronze_categories = _bronze_job("bronze_categories")
bronze_products = _bronze_job("bronze_products")
bronze_calendar = _bronze_job("bronze_calendar")
bronze_customers = _bronze_job("bronze_customers")
bronze_order_items = _bronze_job("bronze_order_items")


# ---------------------------------------------------------------- silver

def silver_brands(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Clean brand codes and recode long category names; writes silver.brands."""
    return TableStore(spark).write(dims.silver_brands(_bronze(spark, feed_dir, feeds.BRAND)), "silver.brands")


def silver_categories(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Deduplicate categories by raw code, then upper-case; writes silver.categories."""
    return TableStore(spark).write(dims.silver_categories(_bronze(spark, feed_dir, feeds.CATEGORY)),
                                   "silver.categories")


def silver_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Parse weights and lengths, normalise codes, materials, ratings; writes silver.products."""
    return TableStore(spark).write(dims.silver_products(_bronze(spark, feed_dir, feeds.PRODUCT)),
                                   "silver.products")


def silver_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Drop id-less customers and default phones; writes silver.customers."""
    return TableStore(spark).write(dims.silver_customers(_bronze(spark, feed_dir, feeds.CUSTOMER)),
                                   "silver.customers")


def silver_calendar(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Parse dates, one row per date, build labels; writes silver.calendar refusing new columns."""
    return TableStore(spark).write(dims.silver_calendar(_bronze(spark, feed_dir, feeds.CALENDAR)),
                                   "silver.calendar", rule="strict")


def silver_order_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Deduplicate raw order lines by key, then parse every field; writes silver.order_items."""
    return TableStore(spark).write(orders.silver_order_items(_bronze(spark, feed_dir, feeds.ORDER_LINE)),
                                   "silver.order_items")


# ---------------------------------------------------------------- gold

def gold_dim_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Products with brand and category names joined through the brand; replaces gold.dim_products."""
    products = dims.silver_products(_bronze(spark, feed_dir, feeds.PRODUCT))
    brands = dims.silver_brands(_bronze(spark, feed_dir, feeds.BRAND))
    categories = dims.silver_categories(_bronze(spark, feed_dir, feeds.CATEGORY))
    return TableStore(spark).write(dims.gold_dim_products(products, brands, categories), "gold.dim_products",
                                   rule="replace")


def gold_dim_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customers with a sales region; writes gold.dim_customers."""
    customers = dims.silver_customers(_bronze(spark, feed_dir, feeds.CUSTOMER))
    return TableStore(spark).write(dims.gold_dim_customers(customers), "gold.dim_customers")


def gold_dim_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Date dimension with key, month name and weekend flag; writes gold.dim_date."""
    calendar = dims.silver_calendar(_bronze(spark, feed_dir, feeds.CALENDAR))
    return TableStore(spark).write(dims.gold_dim_date(calendar), "gold.dim_date")


def gold_fact_order_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each deduplicated order line priced and converted to rupees; writes gold.fact_order_items."""
    silver = orders.silver_order_items(_bronze(spark, feed_dir, feeds.ORDER_LINE))
    return TableStore(spark).write(orders.gold_fact_order_items(silver), "gold.fact_order_items")


def price_order_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every delivered order line priced, without deduplication."""
    return orders.price_order_lines(_feed(spark, feed_dir, feeds.ORDER_LINE))


# ---------------------------------------------------------------- refreshes

def order_fact_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Daily run of the order chain: bronze, silver and gold order tables in order,
    each read back from the table before it, all stamped with one run time."""
    run_ts = _run_time()
    store = TableStore(spark)
    store.create_namespaces()
    store.write(_bronze(spark, feed_dir, feeds.ORDER_LINE, run_ts), "bronze.order_items")
    store.write(orders.silver_order_items(store.read("bronze.order_items"), run_ts), "silver.order_items")
    return store.write(orders.gold_fact_order_items(store.read("silver.order_items")), "gold.fact_order_items")


def full_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rebuild all 16 bronze, silver and gold tables in layer order and report the
    rows written to each. Each layer reads the tables of the layer before it; the
    tables of one layer are independent and are written concurrently, so small
    dimension builds share the cluster with the order line build."""
    run_ts = _run_time()
    store = TableStore(spark)
    store.create_namespaces()

    def publish(layer: str, builds: list[tuple[str, str, Callable[[], DataFrame], str]]) -> list[tuple[str, str, int]]:
        def build(item):
            query, table, plan, rule = item
            store.write(plan(), table, rule=rule)
            return layer, query, store.row_count(table)

        with ThreadPoolExecutor(max_workers=len(builds)) as pool:
            return list(pool.map(build, builds))

    counts = publish("bronze", [
        (query, table, (lambda spec=spec: _bronze(spark, feed_dir, spec, run_ts)), "merge")
        for query, (table, spec) in BRONZE_TABLES.items()])
    counts += publish("silver", [
        ("silver_brands", "silver.brands", lambda: dims.silver_brands(store.read("bronze.brands")), "merge"),
        ("silver_categories", "silver.categories",
         lambda: dims.silver_categories(store.read("bronze.categories")), "merge"),
        ("silver_products", "silver.products", lambda: dims.silver_products(store.read("bronze.products")), "merge"),
        ("silver_customers", "silver.customers",
         lambda: dims.silver_customers(store.read("bronze.customers")), "merge"),
        ("silver_calendar", "silver.calendar", lambda: dims.silver_calendar(store.read("bronze.calendar")),
         "strict"),
        ("silver_order_items", "silver.order_items",
         lambda: orders.silver_order_items(store.read("bronze.order_items"), run_ts), "merge"),
    ])
    counts += publish("gold", [
        ("gold_dim_products", "gold.dim_products",
         lambda: dims.gold_dim_products(store.read("silver.products"), store.read("silver.brands"),
                                        store.read("silver.categories")), "replace"),
        ("gold_dim_customers", "gold.dim_customers",
         lambda: dims.gold_dim_customers(store.read("silver.customers")), "merge"),
        ("gold_dim_date", "gold.dim_date", lambda: dims.gold_dim_date(store.read("silver.calendar")), "merge"),
        ("gold_fact_order_items", "gold.fact_order_items",
         lambda: orders.gold_fact_order_items(store.read("silver.order_items")), "merge"),
    ])
    return spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")


# ---------------------------------------------------------------- current state

def _source(spark: SparkSession, feed_dir: str, spec: feeds.FeedSpec) -> Source:
    """A feed whose landing files are applied one after another."""
    order = ("landed_at", "landing_file") if spec is feeds.ORDER_LINE else ("source_file",)
    return Source(_feed(spark, feed_dir, spec), order, feeds.delivered_path(spark, feed_dir, spec))


def order_lines_current(spark: SparkSession, feed_dir: str, store: TableStore | None = None, **batches) -> MergedTable:
    """silver.order_lines_current, brought up to date with the feed's newly landed files. Reports read
    it instead of the feed. ``batches`` are the limits of ``MergedTable.catch_up``."""
    table = MergedTable(store or TableStore(spark), "silver.order_lines_current", orders.LINE_KEY,
                        _source(spark, feed_dir, feeds.ORDER_LINE))
    return table.catch_up(orders.current_order_lines, orders.merge_order_lines, **batches)


def _current(spark: SparkSession, feed_dir: str, *fields: str) -> DataFrame:
    """Current order lines with their keys and the named fields."""
    named = [f for f in orders.LINE_VALUES if f in fields]
    return order_lines_current(spark, feed_dir).read().select(*orders.LINE_KEY, *named, "source_file", "landed_at")


def _priced_current(spark: SparkSession, feed_dir: str, *fields: str) -> DataFrame:
    """Current order lines with their keys, the named fields and all amounts."""
    return orders.priced_lines(_current(spark, feed_dir, *fields, *orders.PRICING_FIELDS))


def _latest_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return dims.latest_customers(_feed(spark, feed_dir, feeds.CUSTOMER))


def _latest_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    return dims.latest_products(_feed(spark, feed_dir, feeds.PRODUCT))


def _sales_wide_full(spark: SparkSession, feed_dir: str) -> DataFrame:
    return sales.sales_wide_full(_priced_current(spark, feed_dir, "dt", "customer_id", "product_id", "channel"), _latest_customers(spark, feed_dir),
                                 _latest_products(spark, feed_dir))


def _orders_fact(spark: SparkSession, feed_dir: str) -> DataFrame:
    return orders.gold_fact_orders(_priced_current(spark, feed_dir, "dt", "customer_id", "channel", "coupon_code"))


def upsert_order_lines_latest(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Current state of every order line, the latest delivery winning; merges new files into silver.order_lines_current."""
    return order_lines_current(spark, feed_dir).read()


def customers_current(spark: SparkSession, feed_dir: str, store: TableStore | None = None, **batches) -> MergedTable:
    """silver.customers_current, brought up to date with the feed's new files."""
    table = MergedTable(store or TableStore(spark), "silver.customers_current", ["customer_id"],
                        _source(spark, feed_dir, feeds.CUSTOMER))
    return table.catch_up(dims.latest_customers, dims.merge_customers, **batches)


def customer_upsert_latest(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One current row per customer, the latest file winning; merges new files into silver.customers_current."""
    return customers_current(spark, feed_dir).read()


def customer_versions(spark: SparkSession, feed_dir: str, store: TableStore | None = None, **batches) -> MergedTable:
    """silver.customer_history, brought up to date with the feed's new files."""
    table = MergedTable(store or TableStore(spark), "silver.customer_history", ["customer_id"],
                        _source(spark, feed_dir, feeds.CUSTOMER))
    return table.catch_up(dims.customer_rows, dims.merge_customer_history, **batches)


def customer_history_scd2(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Dated attribute versions per customer; merges new files into silver.customer_history."""
    return customer_versions(spark, feed_dir).read()


def gold_fact_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per order summed from its current lines; writes gold.fact_orders."""
    return TableStore(spark).write(_orders_fact(spark, feed_dir), "gold.fact_orders")


def sales_wide(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Current lines with customer region and product brand and category codes."""
    return sales.sales_wide(_sales_wide_full(spark, feed_dir))


# ---------------------------------------------------------------- sales reports

def daily_sales_by_channel(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Daily lines, orders, units and rupee revenue per published sales channel."""
    return sales.daily_sales_by_channel(_priced_current(spark, feed_dir, "dt", "channel"))


def running_revenue_by_channel(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Daily rupee revenue per channel with its running total since the channel's first day."""
    return sales.running_revenue_by_channel(sales.daily_sales_by_channel(_priced_current(spark, feed_dir, "dt", "channel")))


def monthly_sales_by_region(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly rupee revenue, orders and buying customers per customer sales region."""
    return sales.monthly_sales_by_region(_priced_current(spark, feed_dir, "dt", "customer_id"), _latest_customers(spark, feed_dir))


def sales_by_brand_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Lines, units and rupee revenue per current product brand and category code."""
    return sales.sales_by_brand_category(_priced_current(spark, feed_dir, "product_id"), _latest_products(spark, feed_dir))


def sales_cube_region_channel_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rupee revenue rolled up by month, region and channel with subtotals and a total."""
    return sales.sales_cube_region_channel_month(_priced_current(spark, feed_dir, "dt", "customer_id", "channel"),
                                                 _latest_customers(spark, feed_dir))


def channel_month_pivot(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per month with rupee revenue in website, mobile, store and other columns."""
    return sales.channel_month_pivot(_priced_current(spark, feed_dir, "dt", "channel"))


def currency_exposure(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales per billing currency in that currency and in rupees, flagging currencies without a rate."""
    return sales.currency_exposure(_priced_current(spark, feed_dir))


def weekend_vs_weekday_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders, rupee revenue and selling days per month, weekend against weekday."""
    return sales.weekend_vs_weekday_sales(_priced_current(spark, feed_dir, "dt"))


def quarterly_growth(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rupee revenue per calendar quarter with growth over the preceding quarter."""
    return sales.quarterly_growth(_priced_current(spark, feed_dir, "dt"))


def discount_depth_by_brand(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How often and how deeply each brand is discounted, with the discount in rupees."""
    return sales.discount_depth_by_brand(_priced_current(spark, feed_dir, "product_id"), _latest_products(spark, feed_dir))


def country_currency_mismatch(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Lines billed in a currency other than the home currency of the customer's country."""
    return sales.country_currency_mismatch(_current(spark, feed_dir, "customer_id", "unit_price_currency"), _latest_customers(spark, feed_dir))


def top_products_by_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The twenty products earning the most rupees, ties at the cut kept."""
    return sales.top_products_by_revenue(_priced_current(spark, feed_dir, "product_id"))


def top_customers_by_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The twenty customers spending the most rupees with their orders, ties kept."""
    return sales.top_customers_by_revenue(_priced_current(spark, feed_dir, "customer_id"))


def coupon_codes_used(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Coupon codes in use (trimmed, lower-cased) with the lines and orders carrying them."""
    return sales.coupon_codes_used(_current(spark, feed_dir, "coupon_code"))


def coupon_effectiveness(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order value, discount and size of orders with a coupon against orders without."""
    return sales.coupon_effectiveness(_orders_fact(spark, feed_dir))


def basket_size_distribution(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Orders per number of lines, their share and average rupee value."""
    return sales.basket_size_distribution(_orders_fact(spark, feed_dir))


def approx_daily_active_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct buying customers per day from a HyperLogLog++ sketch, with exact line counts."""
    return sales.approx_daily_active_customers(_current(spark, feed_dir, "dt", "customer_id"))


def approx_net_amount_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of rupee line value per channel from a quantile sketch."""
    return sales.approx_net_amount_quantiles(_priced_current(spark, feed_dir, "channel"))


def price_change_events(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Days on which a product's lowest selling price in a currency changed from its previous selling day."""
    return sales.price_change_events(_current(spark, feed_dir, "dt", "product_id", "unit_price_currency", "unit_price"))


def customer_rfm(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer, with first and last order days."""
    return customers.customer_rfm(_priced_current(spark, feed_dir, "dt", "customer_id"))


def customer_cohort_retention(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly retention of customers grouped by the month of their first order."""
    return customers.customer_cohort_retention(_current(spark, feed_dir, "dt", "customer_id"))


def new_vs_returning_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per month, new and returning buying customers with their rupee revenue."""
    return customers.new_vs_returning_customers(_priced_current(spark, feed_dir, "dt", "customer_id"))


# ---------------------------------------------------------------- profiling and quality

def _dimension_feeds(spark: SparkSession, feed_dir: str) -> dict[str, DataFrame]:
    return {spec.name: _feed(spark, feed_dir, spec) for spec in feeds.DIMENSION_FEEDS}


def table_shape(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows and columns of every raw feed and the rows left after its silver cleaning."""
    return profiling.table_shape(
        {spec.name: _feed(spark, feed_dir, spec) for spec in feeds.ALL_FEEDS},
        {spec.name: len(feeds.read_feed_as_delivered(spark, feed_dir, spec).columns) for spec in feeds.ALL_FEEDS})


def null_key_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customers without an id, then customers with an id but without a phone."""
    return profiling.null_key_counts(_feed(spark, feed_dir, feeds.CUSTOMER))


def distinct_category_codes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Brands' distinct category codes before and after recoding long names."""
    return profiling.distinct_category_codes(_feed(spark, feed_dir, feeds.BRAND))


def duplicate_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Keys occurring more than once in each dimension feed, with their row counts."""
    return profiling.duplicate_keys(_dimension_feeds(spark, feed_dir))


def duplicate_key_count(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per dimension feed, the number of repeated keys and the surplus rows."""
    return profiling.duplicate_key_count(_dimension_feeds(spark, feed_dir))


def negative_rating_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Product rows whose rating count is negative."""
    return profiling.negative_rating_products(_feed(spark, feed_dir, feeds.PRODUCT))


def customers_missing_id_or_phone(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer rows lacking an id, a phone or both."""
    return profiling.customers_missing_id_or_phone(_feed(spark, feed_dir, feeds.CUSTOMER))


def preview_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Ten raw order lines for a quick look."""
    return profiling.preview_rows(_feed(spark, feed_dir, feeds.ORDER_LINE))


def parse_failure_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per parsed column, present values and those the cleaning rules cannot parse."""
    return profiling.parse_failure_report(_feed(spark, feed_dir, feeds.ORDER_LINE),
                                          _feed(spark, feed_dir, feeds.PRODUCT),
                                          _feed(spark, feed_dir, feeds.CALENDAR))


def feed_schema_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each feed's delivered columns and types against its declared schema."""
    session.prepare(spark)
    delivered = {spec.name: feeds.delivered_schemas(spark, feed_dir, spec) for spec in feeds.ALL_FEEDS}
    return profiling.feed_schema_check(spark, delivered)


def product_dim_fanout(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Products on several product-dimension rows, with the feed rows and brand matches behind them."""
    products = dims.silver_products(_bronze(spark, feed_dir, feeds.PRODUCT))
    brands = dims.silver_brands(_bronze(spark, feed_dir, feeds.BRAND))
    categories = dims.silver_categories(_bronze(spark, feed_dir, feeds.CATEGORY))
    return profiling.product_dim_fanout(dims.gold_dim_products(products, brands, categories), products)


def quarantine_bad_order_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Split the delivered order lines: those with fields that fail to parse go to
    quality.order_line_quarantine (returned), and the silver build of the others to
    silver.order_items_checked."""
    store = TableStore(spark)
    feed = _feed(spark, feed_dir, feeds.ORDER_LINE)
    passed = feed.where(~reduce(or_, orders.parse_failures().values()))
    silver = orders.silver_order_items(bronze_plan.bronze_table(passed, feeds.ORDER_LINE))
    with ThreadPoolExecutor(2) as pool:
        checked = pool.submit(store.write, silver, "silver.order_items_checked")
        failing = pool.submit(store.write, orders.quarantined_lines(feed), "quality.order_line_quarantine")
        checked.result()
        return failing.result()


def orphan_keys_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer, product and date keys of current lines with no dimension row."""
    return quality.orphan_keys_report(_current(spark, feed_dir, "dt", "customer_id", "product_id"), _feed(spark, feed_dir, feeds.CUSTOMER),
                                      _feed(spark, feed_dir, feeds.PRODUCT), _feed(spark, feed_dir, feeds.CALENDAR))


def late_arrival_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per landing day, lines landing a day or a week after their order time and the longest delay."""
    return quality.late_arrival_report(_feed(spark, feed_dir, feeds.ORDER_LINE))


# ---------------------------------------------------------------- co-purchase graph

def frequently_bought_pairs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Product pairs bought together in at least twenty orders, with support and confidence."""
    return copurchase.frequently_bought_pairs(_current(spark, feed_dir, "product_id"))


def _pairs_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Frequent pairs, stored once per run so the iterative graph jobs read a small table."""
    return session.materialize(copurchase.frequently_bought_pairs(_current(spark, feed_dir, "product_id")))


def product_bundle_components(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bundles: products connected through frequent pairs, named by their smallest product id."""
    return copurchase.product_bundle_components(_pairs_table(spark, feed_dir))


def product_copurchase_rank(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Weighted PageRank of products in the co-purchase graph, with ranks."""
    return copurchase.product_copurchase_rank(_pairs_table(spark, feed_dir))


# ---------------------------------------------------------------- modelling

def customer_segments_kmeans(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customers clustered into value segments by recency, frequency and monetary value."""
    return modelling.customer_segments(_priced_current(spark, feed_dir, "dt", "customer_id"))


def product_recommendations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Ten unbought products per customer, by co-purchase similarity to what they bought."""
    return modelling.product_recommendations(_current(spark, feed_dir, "customer_id", "product_id"))


def demand_forecast(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Daily units per product for the four weeks after the last order day."""
    return modelling.demand_forecast(_current(spark, feed_dir, "dt", "product_id", "quantity"))


def order_line_corrections(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order lines re-delivered with different values, with the fields that changed."""
    return quality.order_line_corrections(orders.clean_order_lines(_feed(spark, feed_dir, feeds.ORDER_LINE)))


# ---------------------------------------------------------------- changes over time

def order_line_changes(spark: SparkSession, feed_dir: str, store: TableStore | None = None, **batches) -> MergedTable:
    """silver.order_line_changes: the last change of every order line, and in its log all changes."""
    table = MergedTable(store or TableStore(spark), "silver.order_line_changes", orders.LINE_KEY,
                        _source(spark, feed_dir, feeds.ORDER_LINE))
    return table.catch_up(lambda batch: changes.deliveries(batch, orders.LINE_VALUES), changes.merge_changes, **batches)


def order_line_change_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every insert and update of the current order lines; new files append theirs to silver.order_line_changes."""
    return order_line_changes(spark, feed_dir).read_log()


def late_line_revenue_impact(spark: SparkSession, feed_dir: str, close_hours: int = 24) -> DataFrame:
    """Revenue per order day as first reported and as it is now, with what arrived late."""
    return changes.late_line_revenue_impact(_feed(spark, feed_dir, feeds.ORDER_LINE), close_hours)


def return_attribution(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Returned order lines, each with the purchase it most likely undoes."""
    return changes.return_attribution(_priced_current(spark, feed_dir, "dt", "customer_id", "product_id"))


def _all_customer_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _feed(spark, feed_dir, feeds.CUSTOMER).unionByName(_feed(spark, feed_dir, feeds.CUSTOMER_UPDATE))


def customer_region_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customers who moved to another sales region, with the file that says so."""
    return changes.customer_region_changes(_all_customer_files(spark, feed_dir))


def region_sales_at_order_time(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Monthly revenue by the customers' region when they ordered, beside their region now."""
    return changes.region_sales_at_order_time(_priced_current(spark, feed_dir, "dt", "customer_id"),
                                              _all_customer_files(spark, feed_dir))


# ---------------------------------------------------------------- patterns in sales and codes

def basket_itemsets(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sets of three or more products bought together in at least three orders, each as large as it can be."""
    return copurchase.basket_itemsets(_current(spark, feed_dir, "product_id"))


def repurchase_curves(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Chance that a customer buys again within n days of each purchase, counting those still waiting fairly."""
    return behaviour.repurchase_curves(_current(spark, feed_dir, "dt", "customer_id", "quantity"))


def price_response(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How the units sold of each product react to its price, drawn towards its category."""
    return behaviour.price_response(
        _current(spark, feed_dir, "dt", "product_id", "quantity", "unit_price", "unit_price_currency"),
        _latest_products(spark, feed_dir))


def sales_anomalies(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Days whose revenue stands out from the same weekday around them, per channel, with few false alarms."""
    return behaviour.sales_anomalies(daily_sales_by_channel(spark, feed_dir),
                                     dims.silver_calendar(_bronze(spark, feed_dir, feeds.CALENDAR)))


def brand_code_repair(spark: SparkSession, feed_dir: str, max_distance: int = 2) -> DataFrame:
    """The brand most likely meant by each product brand code that matches no brand."""
    return codes.brand_code_repair(dims.silver_products(_bronze(spark, feed_dir, feeds.PRODUCT)),
                                   dims.silver_brands(_bronze(spark, feed_dir, feeds.BRAND)), max_distance)


def column_dependencies(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Which columns of each feed determine others, and how many rows break each rule."""
    return reduce(DataFrame.unionByName, [
        codes.column_dependencies(_feed(spark, feed_dir, spec), spec.name, spec.data_columns) for spec in feeds.ALL_FEEDS])


def revenue_bridge(spark: SparkSession, feed_dir: str) -> DataFrame:
    """What changed each month's revenue: products gained and lost, units sold, prices and returns."""
    return behaviour.revenue_bridge(_priced_current(spark, feed_dir, "dt", "product_id"))


def raw_format_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The text formats of every raw column, the files they came in, and the values that cleaning loses."""
    return reduce(DataFrame.unionByName, [
        profiling.raw_format_profile(_feed(spark, feed_dir, spec), spec) for spec in feeds.ALL_FEEDS])


# ---------------------------------------------------------------- refreshing and taking back deliveries

def _own_store(spark: SparkSession, purpose: str) -> TableStore:
    """A new warehouse folder below the session's, for jobs whose changes other jobs shouldn't see."""
    return TableStore(spark, f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{purpose}-{uuid.uuid4().hex}")


def refreshed_order_lines(spark: SparkSession, feed_dir: str, store: TableStore | None = None,
                          batches: int | None = None) -> MergedTable:
    """gold.order_lines_refreshed: priced current lines, and in its log what every quarter's run changed,
    from which ``refreshes.daily_sales`` adds up daily sales."""
    source = _source(spark, feed_dir, feeds.ORDER_LINE)
    runs = Source(refreshes.by_quarter(source.rows), ("run_start", "delivery"), source.path)
    table = MergedTable(store or TableStore(spark), "gold.order_lines_refreshed", ["order_id"], runs)
    return table.catch_up(refreshes.run_lines, refreshes.merge_run, batches=batches, batch_by="run_start")


def incremental_gold_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bring current lines and daily sales up to date, one quarter of landed files after another, and
    report what every run changed."""
    return refreshes.run_report(refreshed_order_lines(spark, feed_dir).read_log())


def delivered_order_lines(spark: SparkSession, feed_dir: str, store: TableStore | None = None) -> MergedTable:
    """bronze.order_line_deliveries: all raw order lines, stored by landing file so that one can be taken back."""
    table = MergedTable(store or TableStore(spark), "bronze.order_line_deliveries", ["landing_file"],
                        _source(spark, feed_dir, feeds.ORDER_LINE))
    return table.catch_up(lambda batch: batch, lambda old, batch: (old.unionByName(batch) if old else batch, None))


def withdraw_landing_files(spark: SparkSession, feed_dir: str, files: list[str] | None = None,
                           store: TableStore | None = None) -> DataFrame:
    """Take back order lines that landed in error and restore the lines they had replaced.

    ``files`` names the landing files; by default all with rows that landed on a Sunday. Without ``store``
    this is a trial in a warehouse of its own, so that no other job loses lines."""
    store = store or _own_store(spark, "withdrawal")
    delivered = delivered_order_lines(spark, feed_dir, store)
    current = order_lines_current(spark, feed_dir, store)
    if files is None:
        names = delivered.read().where(F.dayofweek("landed_at") == 1)
    else:
        names = spark.createDataFrame([(f,) for f in files], "landing_file string")
    return refreshes.withdraw_files(delivered, current, names)


def gold_star_schema(spark: SparkSession, feed_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish sales as a star: gold.star_customers (one member per version), gold.star_products,
    gold.star_days and gold.star_sales, which is returned. Members keep their keys from run to run."""
    store = store or TableStore(spark)

    def members(table: str, found: DataFrame, natural: list[str], key: str) -> DataFrame:
        published = store.read(table) if store.versions(table) else None
        return store.write(star.with_unknown(star.keyed_members(found, natural, key, published), key), table)

    customers = members("gold.star_customers", changes.customer_regions(_all_customer_files(spark, feed_dir)),
                        ["customer_id", "version"], "customer_key")
    products = members("gold.star_products", _latest_products(spark, feed_dir), ["product_id"], "product_key")
    days = store.write(star.star_days(dims.silver_calendar(_bronze(spark, feed_dir, feeds.CALENDAR))), "gold.star_days")
    lines = orders.priced_lines(order_lines_current(spark, feed_dir, store).read())
    return store.write(star.star_sales(lines, customers, products, days), "gold.star_sales")


# ---------------------------------------------------------------- erasing customers

def customer_erasure(spark: SparkSession, feed_dir: str, ids: DataFrame | None = None,
                     store: TableStore | None = None) -> DataFrame:
    """Erase customers from the eleven stored tables that name them, keeping their sales without a name.

    ``ids`` lists them in ``customer_id``; without it, a trial run takes all whose id ends in 7. Without
    ``store`` the tables are first built in a warehouse of their own, so that no other job loses customers."""
    feed = _feed(spark, feed_dir, feeds.CUSTOMER)
    listed = ids if ids is not None else feed.where(F.col("customer_id").endswith("7"))
    listed = session.materialize(listed.select("customer_id").where("customer_id IS NOT NULL").distinct())
    if store is None:
        store = _own_store(spark, "erasure")
        build_customer_tables(spark, feed_dir, store)
    return erasure.erase_customers([
        *[erasure.plain_table(store, name, table, about) for name, table, about in (
            ("bronze_customers", "bronze.customers", True), ("silver_customers", "silver.customers", True),
            ("gold_dim_customers", "gold.dim_customers", True), ("bronze_order_items", "bronze.order_items", False),
            ("silver_order_items", "silver.order_items", False), ("gold_fact_order_items", "gold.fact_order_items", False),
            ("gold_fact_orders", "gold.fact_orders", False),
            ("quarantine_bad_order_lines", "quality.order_line_quarantine", False))],
        *[erasure.merged_table(name, table(spark, feed_dir, store), listed, about) for name, table, about in (
            ("customer_upsert_latest", customers_current, True), ("customer_history_scd2", customer_versions, True),
            ("upsert_order_lines_latest", order_lines_current, False))]], listed)


def build_customer_tables(spark: SparkSession, feed_dir: str, store: TableStore) -> None:
    """Write the tables that name customers to a warehouse."""
    customer, lines = _feed(spark, feed_dir, feeds.CUSTOMER), _feed(spark, feed_dir, feeds.ORDER_LINE)
    store.write(bronze_plan.bronze_table(customer, feeds.CUSTOMER), "bronze.customers")
    store.write(bronze_plan.bronze_table(lines, feeds.ORDER_LINE), "bronze.order_items")
    store.write(dims.silver_customers(store.read("bronze.customers")), "silver.customers")
    store.write(dims.gold_dim_customers(store.read("silver.customers")), "gold.dim_customers")
    store.write(orders.silver_order_items(store.read("bronze.order_items")), "silver.order_items")
    store.write(orders.gold_fact_order_items(store.read("silver.order_items")), "gold.fact_order_items")
    store.write(orders.quarantined_lines(lines), "quality.order_line_quarantine")
    customers_current(spark, feed_dir, store)
    customer_versions(spark, feed_dir, store)
    current = order_lines_current(spark, feed_dir, store).read()
    store.write(orders.gold_fact_orders(orders.priced_lines(current)), "gold.fact_orders")


# ---------------------------------------------------------------- publishing

def build_table_from_sql(spark: SparkSession, feed_dir: str, table: str = "gold.brand_catalogue",
                         query: str = dims.BRAND_CATALOGUE) -> DataFrame:
    """Replace a stored table, schema included, with the result of a SQL text over the
    silver tables (silver_brands and so on). Their names exist only in a session of
    their own; a failing text leaves the table as it was."""
    own = session.prepare(spark.newSession())
    silver = {
        "silver_brands": (dims.silver_brands, feeds.BRAND), "silver_categories": (dims.silver_categories, feeds.CATEGORY),
        "silver_products": (dims.silver_products, feeds.PRODUCT), "silver_customers": (dims.silver_customers, feeds.CUSTOMER),
        "silver_calendar": (dims.silver_calendar, feeds.CALENDAR),
        "silver_order_items": (orders.silver_order_items, feeds.ORDER_LINE),
    }
    for name, (build, spec) in silver.items():
        build(_bronze(own, feed_dir, spec)).createOrReplaceTempView(name)
    TableStore(own).write(own.sql(query), table, rule="replace")
    return TableStore(spark).read(table)


def publish_quality_gate(spark: SparkSession, feed_dir: str, max_rate: float = 0.1) -> DataFrame:
    """Check the priced current lines against five rules and replace gold.order_lines_published
    with them only if each rule fails for at most ``max_rate`` of the lines."""
    lines = session.store(_priced_current(spark, feed_dir, *orders.LINE_VALUES))
    results = quality.gate_results(lines, _feed(spark, feed_dir, feeds.CUSTOMER), _feed(spark, feed_dir, feeds.PRODUCT),
                                   _feed(spark, feed_dir, feeds.CALENDAR), max_rate).collect()
    if all(r["passed"] for r in results):
        TableStore(spark).write(lines, "gold.order_lines_published", rule="replace")
    return spark.createDataFrame(results, "rule string, checked bigint, failures bigint, failure_rate double, "
                                          "passed boolean")


def csv_feed_load(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load a delivery of CSV files, one folder per feed, into the bronze tables and
    report rows, NULLs and totals per column to compare with the sender's. Dimension rows
    keep the full path of their file, order lines its name."""
    run_ts, store = _run_time(), TableStore(spark)
    session.prepare(spark)
    loaded = {spec: store.write(bronze_plan.bronze_table(
        feeds.read_csv_feed(spark, f"{csv_dir}/{spec.name}", spec, lineage_path=spec is not feeds.ORDER_LINE),
        spec, run_ts), table)
        for table, spec in BRONZE_TABLES.values()}
    return profiling.control_totals(loaded)
