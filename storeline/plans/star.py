"""Star schema of sales: dimensions with lasting number keys, and a fact that always finds its members.

Every dimension has one unknown member under the key -1, for facts without a value or with
one that no feed describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.functions import dates
from storeline.plans.changes import customer_periods
from storeline.session import materialize

UNKNOWN = -1


def with_unknown(members: DataFrame, key: str) -> DataFrame:
    """The members and one unknown member, of which only the key is set."""
    unknown = members.sparkSession.range(1).select(
        *[F.lit(UNKNOWN if f.name == key else None).cast(f.dataType).alias(f.name) for f in members.schema.fields])
    return members.unionByName(unknown)


def keyed_members(members: DataFrame, natural: list[str], key: str, published: DataFrame | None) -> DataFrame:
    """``members`` with a positive number ``key``. Members that ``published`` has under the same
    ``natural`` columns keep their key; new ones get numbers above all of those."""
    if published is None:
        highest, known = 0, members.withColumn(key, F.lit(None).cast("long"))
    else:
        highest = max(0, published.agg(F.max(key)).first()[0] or 0)
        known = members.join(published.where(F.col(key) != UNKNOWN).select(*natural, key), natural, "left")
    # Stored at once, as Spark would number the rows anew whenever it reads them.
    fresh = materialize(known.where(F.col(key).isNull())
                        .withColumn(key, F.monotonically_increasing_id() + F.lit(highest + 1)))
    return known.where(F.col(key).isNotNull()).unionByName(fresh).select(key, *members.columns)


def star_days(calendar: DataFrame) -> DataFrame:
    """One member per calendar date, under its number yyyyMMdd."""
    return with_unknown(calendar.where("date IS NOT NULL").select(
        dates.date_key("date").alias("date_key"), "date", "year", "quarter", "week", "day_name"), "date_key")


def star_sales(priced_current: DataFrame, customers: DataFrame, products: DataFrame, days: DataFrame) -> DataFrame:
    """One fact row per current order line. The customer is the version in force on the order's
    day, or the last one for a line without a day."""
    periods = customer_periods(customers.where(F.col("customer_key") != UNKNOWN)).select(
        "customer_id", "start", "until", F.col("then.version").alias("version")) \
        .join(customers.select("customer_id", "version", "customer_key"), ["customer_id", "version"]) \
        .withColumnRenamed("customer_id", "_customer")
    within = (F.col("dt") >= F.col("start")) & (F.col("until").isNull() | (F.col("dt") < F.col("until")))
    in_force = within | (F.col("dt").isNull() & F.col("until").isNull())
    lines = priced_current.withColumn("date_key", dates.date_key("dt")) \
        .join(days.select("date_key", F.lit(True).alias("_day")), "date_key", "left") \
        .join(products.select("product_id", "product_key"), "product_id", "left") \
        .join(periods, (F.col("customer_id") == F.col("_customer")) & in_force, "left")
    unknown = F.lit(UNKNOWN)
    return lines.select(
        "order_id", "item_seq", F.when(F.col("_day"), F.col("date_key")).otherwise(unknown).alias("date_key"),
        F.coalesce("customer_key", unknown.cast("long")).alias("customer_key"), F.col("version").alias("customer_version"),
        F.coalesce("product_key", unknown.cast("long")).alias("product_key"), "customer_id", "product_id", "quantity",
        "net_amount_inr")
