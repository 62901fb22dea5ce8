"""Order line chain: cleaning, deduplication, pricing, current state and facts.

Two views of the order lines exist:

* the **silver** table keeps one row per raw ``(order_id, item_seq)`` text pair,
  as the layered refresh publishes it;
* the **current lines** keep, per ``order_id`` and parsed line number, the
  latest delivery (latest ``landed_at``, then greatest landing file). Corrected
  and re-sent lines therefore replace earlier versions, and merging landing files
  in any split gives the same table. Sales reporting builds on current lines and
  names the fields it needs; only these are shuffled.

Everything here is built from native expressions; the only shuffles are the
one-row-per-key aggregations and the per-order aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.functions import dates, numbers, text
from storeline.functions.pricing import price_columns
from storeline.operators.dedup import first_by_key, latest_by_key
from storeline.plans.bronze import audit_time

RAW_ORDER_COLUMNS = ["dt", "order_ts", "customer_id", "order_id", "item_seq", "product_id", "quantity",
                     "unit_price_currency", "unit_price", "discount_pct", "tax_amount", "channel",
                     "coupon_code"]

SILVER_ORDER_COLUMNS = ["dt", "order_ts", "customer_id", "order_id", "item_seq", "product_id", "quantity",
                        "unit_price_currency", "unit_price", "discount_pct", "tax_amount", "channel",
                        "coupon_code", "source_file", "ingested_at", "processed_at"]

CURRENT_LINE_COLUMNS = ["order_id", "item_seq", "dt", "order_ts", "customer_id", "product_id", "quantity",
                        "unit_price_currency", "unit_price", "discount_pct", "tax_amount", "channel",
                        "coupon_code", "source_file", "landed_at"]

LINE_KEY = ["order_id", "item_seq"]

# What a delivery says about a line, and the part of it that pricing needs.
LINE_VALUES = CURRENT_LINE_COLUMNS[2:-2]
PRICING_FIELDS = ("quantity", "unit_price_currency", "unit_price", "discount_pct", "tax_amount")

# Fields whose text is parsed, in the order a quarantine report lists them.
PARSED_FIELDS = ("dt", "order_ts", "item_seq", "quantity", "unit_price", "discount_pct", "tax_amount")

FACT_COLUMNS = ["date_id", "transaction_date", "transaction_ts", "transaction_id", "customer_id", "seq_no",
                "product_id", "channel", "coupon_code", "coupon_flag", "unit_price_currency", "quantity",
                "unit_price", "gross_amount", "discount_percent", "discount_amount", "tax_amount",
                "net_amount", "net_amount_inr"]


def parsed_order_fields() -> dict[str, Column]:
    """Parsed value of every order line field that the cleaning rules change."""
    return {
        "dt": dates.parse_date("dt", dates.ORDER_DATE_FORMAT),
        "order_ts": dates.parse_timestamp_multi("order_ts"),
        "item_seq": numbers.parse_int("item_seq"),
        "quantity": numbers.parse_quantity("quantity"),
        "unit_price": numbers.parse_price("unit_price"),
        "discount_pct": numbers.parse_percent("discount_pct"),
        "tax_amount": numbers.parse_noisy_amount("tax_amount"),
        "coupon_code": text.normalize_coupon("coupon_code"),
        "channel": text.recode_channel("channel"),
    }


def silver_order_items(bronze: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """One row per raw (order_id, item_seq) pair, compared as text, then every
    field parsed and normalised. Lines '1' and '01' of an order both survive,
    each as line 1."""
    deduped = first_by_key(bronze, LINE_KEY)
    return (deduped.withColumns(parsed_order_fields())
            .withColumn("processed_at", audit_time(processed_at))
            .select(*SILVER_ORDER_COLUMNS))


def gold_fact_order_items(silver: DataFrame) -> DataFrame:
    """Price each silver line, convert to rupees and publish under fact names.
    Unknown currencies keep their row with a NULL rupee amount."""
    priced = silver.withColumns(price_columns())
    return priced.select(
        dates.date_key("dt").alias("date_id"),
        F.col("dt").alias("transaction_date"),
        F.col("order_ts").alias("transaction_ts"),
        F.col("order_id").alias("transaction_id"),
        "customer_id",
        F.col("item_seq").alias("seq_no"),
        "product_id", "channel", "coupon_code",
        text.coupon_flag("coupon_code").alias("coupon_flag"),
        "unit_price_currency", "quantity", "unit_price", "gross_amount",
        F.col("discount_pct").alias("discount_percent"),
        "discount_amount", "tax_amount", "net_amount", "net_amount_inr")


def price_order_lines(feed: DataFrame) -> DataFrame:
    """Every delivered line, without deduplication, parsed and priced; the line
    number stays as delivered text."""
    parsed = parsed_order_fields()
    parsed.pop("item_seq")
    priced = feed.withColumns(parsed).withColumns(price_columns())
    return priced.select("order_id", "item_seq", F.col("landing_file").alias("source_file"),
                         "unit_price_currency", "quantity", "unit_price", "discount_pct", "tax_amount",
                         "gross_amount", "discount_amount", "net_amount", "net_amount_inr")


def parse_failures() -> dict[str, Column]:
    """For each parsed field, whether its text is present but does not parse."""
    parsed = parsed_order_fields()
    return {f: F.col(f).isNotNull() & parsed[f].isNull() for f in PARSED_FIELDS}


def quarantined_lines(feed: DataFrame) -> DataFrame:
    """The lines with a field that fails to parse, raw, with the failing fields."""
    failures = parse_failures()
    names = F.filter(F.array(*[F.when(failed, F.lit(f)) for f, failed in failures.items()]), lambda x: x.isNotNull())
    return feed.where(reduce(or_, failures.values())).select(
        *RAW_ORDER_COLUMNS, F.col("landing_file").alias("source_file"), names.alias("failed_fields"))


def clean_order_lines(feed: DataFrame) -> DataFrame:
    """Every delivered line parsed and normalised, with its landing file and time."""
    return (feed.withColumns(parsed_order_fields())
            .withColumnRenamed("landing_file", "source_file")
            .select(*CURRENT_LINE_COLUMNS))


def latest_lines(cleaned: DataFrame) -> DataFrame:
    """Per (order_id, parsed item_seq), the latest delivery: latest ``landed_at``,
    then greatest ``source_file``, then the greatest cleaned values."""
    return latest_by_key(cleaned, LINE_KEY, order=["landed_at", "source_file"])


def keyed_lines(feed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Delivered lines by key and arrival with some raw ``fields``, and a digest of the
    whole raw row that settles exact ties alike whichever fields are asked for."""
    row = F.concat_ws("\x1f", *[F.coalesce(F.col(c), F.lit("\x1e")) for c in RAW_ORDER_COLUMNS])
    return feed.select("order_id", numbers.parse_int("item_seq").alias("item_seq"), "landed_at", "landing_file",
                       F.unhex(F.md5(row)).alias("row_digest"), *fields)


def cleaned_fields(fields: Sequence[str]) -> list[Column]:
    """The cleaned values of raw ``fields`` under the same names."""
    parsed = parsed_order_fields()
    return [parsed.get(f, F.col(f)).alias(f) for f in fields]


def current_order_lines(feed: DataFrame, fields: Sequence[str] = LINE_VALUES,
                        totals: Mapping[str, Column] | None = None,
                        within: Mapping[str, Column] | None = None) -> DataFrame:
    """Current state of every order line: its key, the chosen ``fields``, the file and time
    it arrived in, and named ``totals`` over all its deliveries. Fields are parsed after
    the latest delivery is found. ``within`` names periods of ``landed_at``; then there is a row
    per line and period that delivered it."""
    fields, within = [f for f in LINE_VALUES if f in fields], within or {}
    latest = keyed_lines(feed, fields).groupBy(*LINE_KEY, *[c.alias(name) for name, c in within.items()]).agg(
        F.max(F.struct("landed_at", "landing_file", "row_digest", *fields)).alias("latest"),
        *[total.alias(name) for name, total in (totals or {}).items()])
    return latest.select(*LINE_KEY, "latest.*", *(totals or {}), *within).select(
        *LINE_KEY, *cleaned_fields(fields), F.col("landing_file").alias("source_file"), "landed_at", *(totals or {}), *within)


def merge_order_lines(current: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, None]:
    """Current lines after a batch's. The result does not depend on how the landing files are
    split into batches, and a batch that comes again changes nothing."""
    return (latest_lines(current.unionByName(batch)) if current else batch), None


def priced_lines(lines: DataFrame) -> DataFrame:
    """Adds gross, discount, net and rupee amounts to cleaned lines."""
    return lines.withColumns(price_columns())


def gold_fact_orders(priced_current: DataFrame) -> DataFrame:
    """One row per order from its priced current lines."""
    return priced_current.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("dt").alias("order_date"),
        F.min("channel").alias("channel"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.sum("gross_amount").alias("gross_amount"),
        F.sum("discount_amount").alias("discount_amount"),
        F.sum("net_amount").alias("net_amount"),
        F.sum("net_amount_inr").alias("net_amount_inr"),
        F.max(text.coupon_flag("coupon_code")).alias("coupon_flag"))
