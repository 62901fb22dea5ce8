"""Data quality reports: orphan keys in current order lines and late arrivals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions import dates


def _orphans(line_counts: DataFrame, known: DataFrame, key_type: str) -> DataFrame:
    return line_counts.join(known, "key_value", "left_anti") \
        .select(F.lit(key_type).alias("key_type"), "key_value", "line_count")


def orphan_keys_report(current: DataFrame, customers: DataFrame, products: DataFrame,
                       calendar: DataFrame) -> DataFrame:
    """Customer, product and date keys of current lines with no dimension row.

    Lines are first counted per key (partial aggregation), so only distinct keys
    meet the anti-join against the distinct dimension keys.
    """
    def counts(key: F.Column) -> DataFrame:
        return current.where(key.isNotNull()).groupBy(key.alias("key_value")) \
            .agg(F.count(F.lit(1)).alias("line_count"))

    cust = customers.select(F.col("customer_id").alias("key_value")).where("key_value IS NOT NULL").distinct()
    prod = products.select(F.col("product_id").alias("key_value")).where("key_value IS NOT NULL").distinct()
    days = calendar.select(F.date_format(dates.parse_date("date", dates.CALENDAR_DATE_FORMAT), "yyyy-MM-dd")
                           .alias("key_value")).where("key_value IS NOT NULL").distinct()
    return (_orphans(counts(F.col("customer_id")), cust, "customer")
            .unionByName(_orphans(counts(F.col("product_id")), prod, "product"))
            .unionByName(_orphans(counts(F.date_format("dt", "yyyy-MM-dd")), days, "date")))


def late_arrival_report(order_lines: DataFrame) -> DataFrame:
    """Per landing day (UTC): lines, lines landing a day or more and a week or more
    after their order time, and the largest delay in whole hours."""
    ts = dates.parse_timestamp_multi("order_ts")
    delay = dates.hours_between("landed_at", ts)
    return order_lines.where(ts.isNotNull()).select(
        dates.utc_date("landed_at").alias("landing_day"), delay.alias("delay")).groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("delay") >= 24).alias("late_lines"),
        F.count_if(F.col("delay") >= 168).alias("very_late_lines"),
        F.max("delay").cast("long").alias("max_delay_hours"))


# Fields of a cleaned order line that make up its delivered version.
VERSION_FIELDS = ("dt", "order_ts", "customer_id", "product_id", "quantity", "unit_price_currency", "unit_price",
                  "discount_pct", "tax_amount", "channel", "coupon_code")


def order_line_corrections(cleaned: DataFrame) -> DataFrame:
    """Order lines delivered more than once with different cleaned values: per
    (order_id, item_seq) the number of distinct versions, the deliveries, the first
    and last landing file, and the fields whose values differ between deliveries.

    Deliveries are first collapsed to distinct versions (one partial aggregation),
    then each key compares its versions with plain min/max aggregates; a field
    changed when its smallest and largest value differ (NULL counts as a value).
    """
    key = ["order_id", "item_seq"]
    arrival = F.struct("landed_at", "source_file")
    versions = cleaned.groupBy(*key, *VERSION_FIELDS).agg(
        F.count(F.lit(1)).alias("n"), F.min(arrival).alias("first"), F.max(arrival).alias("last"))
    spread = [(F.min(F.struct(c)) != F.max(F.struct(c))).alias(c) for c in VERSION_FIELDS]
    per_key = versions.groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("n").alias("deliveries"),
        F.min("first").getField("source_file").alias("first_file"),
        F.max("last").getField("source_file").alias("last_file"),
        *spread)
    changed = F.filter(F.array(*[F.when(F.col(c), F.lit(c)) for c in VERSION_FIELDS]), lambda x: x.isNotNull())
    return per_key.where(F.col("versions") > 1).select(
        "order_id", "item_seq", "versions", "deliveries", "first_file", "last_file",
        changed.alias("changed_fields"))


def gate_results(lines: DataFrame, customers: DataFrame, products: DataFrame, calendar: DataFrame,
                 max_rate: float) -> DataFrame:
    """One row per publishing rule: lines checked, lines failing it, and whether their
    share is at most ``max_rate``. Keys are counted before they meet the dimensions."""
    def unknown(rule: str, key: str, known: DataFrame) -> DataFrame:
        counts = lines.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        return counts.join(known.toDF("key"), "key", "left_anti").agg(
            F.lit(rule).alias("rule"), F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))

    def missing(rule: str, field: str) -> DataFrame:
        return lines.agg(F.lit(rule).alias("rule"), F.count_if(F.col(field).isNull()).alias("failures"))

    rules = [unknown("known_customer", "customer_id", customers.select("customer_id")),
             unknown("known_product", "product_id", products.select("product_id")),
             unknown("known_day", "dt", calendar.select(dates.parse_date("date", dates.CALENDAR_DATE_FORMAT))),
             missing("order_time", "order_ts"), missing("priced", "net_amount_inr")]
    rate = F.try_divide(F.col("failures").cast("double"), F.col("checked"))
    return reduce(DataFrame.unionByName, rules).withColumn("checked", F.lit(lines.count()).cast("long")) \
        .select("rule", "checked", "failures", rate.alias("failure_rate"),
                F.coalesce(rate <= max_rate, F.lit(True)).alias("passed"))
