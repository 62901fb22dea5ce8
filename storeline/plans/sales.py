"""Sales reporting over current order lines.

Every report starts from the priced current lines (one row per order line, its
latest delivery) and aggregates them. Aggregations run partial-then-final, so a
hot key (one reseller account, one popular product, one channel) is collapsed
inside each map task before the shuffle. Reports by region or brand aggregate
lines first and join the dimensions to those aggregates, never to every line;
windows run only over small pre-aggregated tables (days per channel, selling
days per product).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions import dates, lookups, text
from storeline.session import materialize

SALES_WIDE_COLUMNS = ["order_id", "item_seq", "dt", "customer_id", "region", "product_id", "brand_code",
                      "category_code", "channel", "quantity", "net_amount", "net_amount_inr"]


def sales_wide_full(priced_current: DataFrame, latest_customers: DataFrame, latest_products: DataFrame) -> DataFrame:
    """Current lines with the customer's region and the product's codes, plus the
    pricing columns other reports need. Both dimensions hold one row per key, so
    lines never multiply."""
    return _with_codes(_with_region(priced_current, latest_customers), latest_products)


def sales_wide(full: DataFrame) -> DataFrame:
    return full.select(*SALES_WIDE_COLUMNS)


def daily_sales_by_channel(priced_current: DataFrame) -> DataFrame:
    return priced_current.where(F.col("dt").isNotNull()).groupBy("dt", "channel").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("quantity"),
        F.sum("net_amount_inr").alias("revenue_inr"))


def running_revenue_by_channel(daily: DataFrame) -> DataFrame:
    """Daily revenue per channel with the running total since the channel's first day.
    The window sees one row per selling day of a channel."""
    w = Window.partitionBy("channel").orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("dt", "channel", F.col("revenue_inr").alias("day_inr"),
                        F.sum("revenue_inr").over(w).alias("running_inr"))


def _with_region(df: DataFrame, latest_customers: DataFrame) -> DataFrame:
    regions = latest_customers.select("customer_id", lookups.region_of("country", "state").alias("_region"))
    return df.join(regions, "customer_id", "left") \
        .withColumn("region", F.coalesce(F.col("_region"), F.lit(lookups.OTHER_REGION))).drop("_region")


def _with_codes(df: DataFrame, latest_products: DataFrame) -> DataFrame:
    return df.join(latest_products.select("product_id", "brand_code", "category_code"), "product_id", "left")


def monthly_sales_by_region(priced_current: DataFrame, latest_customers: DataFrame) -> DataFrame:
    """Revenue, orders and buying customers per month and customer region.
    Lines are first summed per (month, customer, order), so only those groups,
    not every line, meet the customer join."""
    per = priced_current.where(F.col("dt").isNotNull()).groupBy(
        dates.month_start("dt").alias("month"), "customer_id", "order_id").agg(
        F.sum("net_amount_inr").alias("_inr"))
    return _with_region(per, latest_customers).groupBy("month", "region").agg(
        F.sum("_inr").alias("revenue_inr"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"))


def sales_by_brand_category(priced_current: DataFrame, latest_products: DataFrame) -> DataFrame:
    """Lines, units and revenue per product brand and category code. Lines are
    first summed per product, so the product join sees one row per product."""
    per = priced_current.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_qty"), F.sum("net_amount_inr").alias("_inr"))
    return _with_codes(per, latest_products).groupBy("brand_code", "category_code").agg(
        F.sum("_lines").alias("lines"),
        F.sum("_qty").alias("quantity"),
        F.sum("_inr").alias("revenue_inr"))


def sales_cube_region_channel_month(priced_current: DataFrame, latest_customers: DataFrame) -> DataFrame:
    """Revenue rolled up (month, region, channel) -> (month, region) -> (month) -> total.
    ``level`` counts the rolled-up columns. Lines are first summed per (month,
    customer, channel) before the customer join and the roll-up."""
    per = priced_current.where(F.col("dt").isNotNull()).groupBy(
        dates.month_start("dt").alias("month"), "customer_id", "channel").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("net_amount_inr").alias("_inr"))
    rolled = _with_region(per, latest_customers).rollup("month", "region", "channel").agg(
        (F.grouping("month") + F.grouping("region") + F.grouping("channel")).cast("int").alias("level"),
        F.sum("_lines").alias("lines"),
        F.sum("_inr").alias("revenue_inr"))
    return rolled.select("month", "region", "channel", "level", "lines", "revenue_inr")


def channel_month_pivot(priced_current: DataFrame) -> DataFrame:
    """One row per month, rupee revenue per published channel; 'other' takes every
    remaining channel (NULL included). Conditional sums avoid a pivot's extra pass."""
    ch = F.col("channel")
    inr = F.col("net_amount_inr")
    named = {"website": "Website", "mobile": "Mobile", "store": "store"}
    is_named = ch.isin(*named.values())
    cols = [F.coalesce(F.sum(F.when(ch == F.lit(v), inr)), F.lit(0)).alias(k) for k, v in named.items()]
    cols.append(F.coalesce(F.sum(F.when(is_named.isNull() | ~is_named, inr)), F.lit(0)).alias("other"))
    return priced_current.where(F.col("dt").isNotNull()) \
        .groupBy(dates.month_start("dt").alias("month")).agg(*cols)


def currency_exposure(priced_current: DataFrame) -> DataFrame:
    return priced_current.groupBy(text.normalize_currency("unit_price_currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_amount").alias("net_amount"),
        F.sum("net_amount_inr").alias("revenue_inr")) \
        .withColumn("has_rate", lookups.has_rate("currency"))


def weekend_vs_weekday_sales(priced_current: DataFrame) -> DataFrame:
    return priced_current.where(F.col("dt").isNotNull()).groupBy(
        dates.month_start("dt").alias("month"), dates.is_weekend_date("dt").alias("is_weekend")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("net_amount_inr").alias("revenue_inr"),
        F.count_distinct("dt").alias("days"))


def quarterly_growth(priced_current: DataFrame) -> DataFrame:
    """Revenue per calendar quarter with growth over the immediately preceding
    quarter (NULL when that quarter had no lines or zero revenue)."""
    q = priced_current.where(F.col("dt").isNotNull()).groupBy(
        F.year("dt").alias("year"), F.quarter("dt").alias("quarter")).agg(
        F.sum("net_amount_inr").alias("revenue_inr")) \
        .withColumn("_idx", F.col("year") * 4 + F.col("quarter") - 1)
    prev = q.select((F.col("_idx") + 1).alias("_idx"), F.col("revenue_inr").alias("previous_inr"))
    out = q.join(prev, "_idx", "left")
    growth = F.when(F.col("previous_inr") != 0,
                    (F.col("revenue_inr") - F.col("previous_inr")) / F.col("previous_inr"))
    return out.select("year", "quarter", "revenue_inr", "previous_inr", growth.alias("growth"))


def discount_depth_by_brand(priced_current: DataFrame, latest_products: DataFrame) -> DataFrame:
    """How often and how deeply each brand is discounted, with the discount in
    rupees. Lines are first summed per product, then joined to product codes."""
    rate = lookups.inr_rate("unit_price_currency")
    per = priced_current.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col("discount_pct") > 0).alias("_discounted"),
        F.sum("discount_pct").alias("_pct_sum"),
        F.count("discount_pct").alias("_pct_n"),
        F.sum(F.col("discount_amount") * rate).alias("_inr"))
    return _with_codes(per, latest_products).groupBy("brand_code").agg(
        F.sum("_lines").alias("lines"),
        F.sum("_discounted").alias("discounted_lines"),
        F.try_divide(F.sum("_pct_sum"), F.sum("_pct_n")).alias("avg_discount_pct"),
        F.sum("_inr").alias("discount_inr"))


def country_currency_mismatch(current: DataFrame, latest_customers: DataFrame) -> DataFrame:
    """Lines billed in a currency other than the customer's home currency. Lines
    are first counted per (customer, currency), so the customer join sees at most
    one row per customer and currency."""
    cust = latest_customers.select("customer_id", "country",
                                   lookups.home_currency("country").alias("home_currency")) \
        .where(F.col("home_currency").isNotNull())
    per = current.select("customer_id", text.normalize_currency("unit_price_currency").alias("currency")) \
        .where(F.col("currency").isNotNull()).groupBy("customer_id", "currency").agg(F.count(F.lit(1)).alias("_n"))
    joined = per.join(cust, "customer_id", "inner").where(F.col("currency") != F.col("home_currency"))
    return joined.groupBy("country", "home_currency", "currency").agg(
        F.sum("_n").alias("lines"),
        F.count_distinct("customer_id").alias("customers"))


def top_with_ties(totals: DataFrame, value: str, n: int) -> DataFrame:
    """Rows whose rank (1 + rows with a strictly greater ``value``) is at most ``n``.

    The totals are materialized once; the cut value is found from them with a
    bounded top-n (each task keeps its n best), so only the qualifying rows, ties
    included, reach the final ranking window.
    """
    present = materialize(totals.where(F.col(value).isNotNull()))
    cut = present.orderBy(F.col(value).desc()).limit(n).agg(F.min(value)).scalar()
    top = present.where(F.col(value) >= cut)
    return top.withColumn("rank", F.rank().over(Window.orderBy(F.col(value).desc())).cast("int"))


def top_products_by_revenue(priced_current: DataFrame, n: int = 20) -> DataFrame:
    totals = priced_current.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("net_amount_inr").alias("revenue_inr"))
    return top_with_ties(totals, "revenue_inr", n).select("product_id", "revenue_inr", "rank")


def top_customers_by_revenue(priced_current: DataFrame, n: int = 20) -> DataFrame:
    totals = priced_current.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("net_amount_inr").alias("revenue_inr"),
        F.count_distinct("order_id").alias("orders"))
    return top_with_ties(totals, "revenue_inr", n).select("customer_id", "revenue_inr", "orders", "rank")


def coupon_codes_used(current: DataFrame) -> DataFrame:
    return current.where(F.col("coupon_code").isNotNull()).groupBy("coupon_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"))


def coupon_effectiveness(orders_fact: DataFrame) -> DataFrame:
    return orders_fact.groupBy("coupon_flag").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("net_amount_inr").alias("avg_order_inr"),
        F.avg("discount_amount").alias("avg_discount"),
        F.avg("line_count").alias("avg_lines"))


def basket_size_distribution(orders_fact: DataFrame) -> DataFrame:
    sizes = orders_fact.groupBy("line_count").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("net_amount_inr").alias("avg_order_inr"))
    # One row per distinct line count, so the total is taken over a tiny table.
    total = F.sum("orders").over(Window.partitionBy())
    return sizes.select("line_count", "orders", (F.col("orders") / total).alias("share"), "avg_order_inr")


def approx_daily_active_customers(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct buying customers per day from a HyperLogLog++ sketch (relative
    standard deviation ``rsd``; small days are counted almost exactly), plus the
    exact line count."""
    return current.where(F.col("dt").isNotNull()).groupBy("dt").agg(
        F.approx_count_distinct("customer_id", rsd).alias("active_customers"),
        F.count(F.lit(1)).alias("lines"))


def approx_net_amount_quantiles(priced_current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of rupee line value per channel from a
    mergeable quantile sketch (rank error at most n / ``accuracy``)."""
    q = F.percentile_approx("net_amount_inr", [0.5, 0.9, 0.99], accuracy)
    return priced_current.where(F.col("net_amount_inr").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("lines"), q.alias("_q")) \
        .select("channel", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))


def price_change_events(current: DataFrame) -> DataFrame:
    """Days on which a product's lowest price in a currency differs from its
    previous selling day's. The window runs over one row per selling day."""
    daily = current.where(F.col("product_id").isNotNull() & F.col("dt").isNotNull()
                          & F.col("unit_price").isNotNull()) \
        .groupBy("product_id", text.normalize_currency("unit_price_currency").alias("currency"), "dt") \
        .agg(F.min("unit_price").alias("price"))
    w = Window.partitionBy("product_id", "currency").orderBy("dt")
    with_prev = daily.select("product_id", "currency", "dt", "price",
                             F.lag("dt").over(w).alias("previous_dt"),
                             F.lag("price").over(w).alias("previous_price"))
    return with_prev.where(F.col("previous_dt").isNotNull() & (F.col("price") != F.col("previous_price"))) \
        .withColumn("change", F.col("price") - F.col("previous_price"))
