"""Profiling reports over the raw feeds: shapes, NULL keys, duplicates, bad values.

Each report is an aggregation that returns a DataFrame, so it runs where the
data lives and only the (small) report reaches the caller.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeline.functions import dates, numbers
from storeline.plans import dimensions as dims
from storeline.plans import orders
from storeline.plans.bronze import bronze_table
from storeline.sources.feeds import CALENDAR, FEEDS, ORDER_LINE, PRODUCT, FeedSpec


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def silver_of(spec: FeedSpec, feed: DataFrame) -> DataFrame:
    """The silver table a raw feed turns into."""
    b = bronze_table(feed, spec)
    builders = {
        "category_feed": dims.silver_categories,
        "brand_feed": dims.silver_brands,
        "calendar_feed": dims.silver_calendar,
        "customer_feed": dims.silver_customers,
        "product_feed": dims.silver_products,
        "order_line_feed": orders.silver_order_items,
    }
    return builders[spec.name](b)


def table_shape(feeds: dict[str, DataFrame], columns: dict[str, int]) -> DataFrame:
    """Rows of each feed, its ``columns`` as delivered, and rows of its silver table."""
    rows = []
    for name, df in feeds.items():
        silver_rows = silver_of(FEEDS[name], df).select(F.count(F.lit(1))).scalar()
        rows.append(df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                              F.lit(columns[name]).cast("int").alias("column_count"))
                    .withColumn("silver_row_count", silver_rows))
    return _union(rows)


def null_key_counts(customers: DataFrame) -> DataFrame:
    cid, phone = F.col("customer_id"), F.col("phone")
    return customers.agg(F.count_if(cid.isNull()).alias("null_customer_ids"),
                         F.count_if(cid.isNotNull() & phone.isNull()).alias("null_phones"))


def distinct_category_codes(brands: DataFrame) -> DataFrame:
    """Brands' distinct category codes before and after recoding long names."""
    before = brands.select(F.lit("before").alias("stage"), "category_code").distinct()
    after = dims.silver_brands(bronze_table(brands, FEEDS["brand_feed"])) \
        .select(F.lit("after").alias("stage"), "category_code").distinct()
    return before.unionByName(after)


def _feed_key(spec: FeedSpec) -> F.Column:
    if spec.name == CALENDAR.name:
        return F.date_format(dates.parse_date("date", dates.CALENDAR_DATE_FORMAT), "yyyy-MM-dd")
    return F.col(spec.key[0])


def _key_counts(spec: FeedSpec, feed: DataFrame) -> DataFrame:
    return feed.groupBy(_feed_key(spec).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))


def duplicate_keys(feeds: dict[str, DataFrame]) -> DataFrame:
    """Keys occurring on two or more rows of each dimension feed (NULL is one key)."""
    return _union([
        _key_counts(FEEDS[name], df).where(F.col("row_count") > 1)
        .select(F.lit(name).alias("table_name"), "key_value", "row_count")
        for name, df in feeds.items()])


def duplicate_key_count(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per dimension feed: repeated keys and the rows beyond the first of each."""
    return _union([
        _key_counts(FEEDS[name], df).where(F.col("row_count") > 1).agg(
            F.count(F.lit(1)).alias("repeated_keys"),
            F.coalesce(F.sum(F.col("row_count") - 1), F.lit(0)).alias("surplus_rows"))
        .select(F.lit(name).alias("table_name"), "repeated_keys", "surplus_rows")
        for name, df in feeds.items()])


def negative_rating_products(products: DataFrame) -> DataFrame:
    return products.where(F.col("rating_count") < 0).select("product_id", "rating_count", "source_file")


def customers_missing_id_or_phone(customers: DataFrame) -> DataFrame:
    no_id, no_phone = F.col("customer_id").isNull(), F.col("phone").isNull()
    missing = F.when(no_id & no_phone, "both").when(no_id, "customer_id").otherwise("phone")
    return customers.where(no_id | no_phone).withColumn("missing", missing)


def preview_rows(order_lines: DataFrame, n: int = 10) -> DataFrame:
    """A handful of raw order lines for a quick look; which rows is unspecified."""
    return order_lines.limit(n)


def parsed_fields(feed: str) -> dict[str, Column]:
    """The parsed value of every column of a feed that the cleaning rules parse."""
    parsed = orders.parsed_order_fields()
    return {
        ORDER_LINE.name: {f: parsed[f] for f in orders.PARSED_FIELDS},
        PRODUCT.name: {"weight_grams": numbers.parse_weight("weight_grams"),
                       "length_cm": numbers.parse_decimal_comma("length_cm")},
        CALENDAR.name: {"date": dates.parse_date("date", dates.CALENDAR_DATE_FORMAT)},
    }.get(feed, {})


def parse_failure_report(order_lines: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per parsed column: present values and those the cleaning rules cannot parse."""
    frames = []
    for table, df in ((ORDER_LINE.name, order_lines), (PRODUCT.name, products), (CALENDAR.name, calendar)):
        aggs, fields = [], parsed_fields(table)
        for col, parsed in fields.items():
            raw = F.col(col)
            aggs += [F.count(raw).alias(f"{col}__n"), F.count_if(raw.isNotNull() & parsed.isNull()).alias(f"{col}__f")]
        wide = df.agg(*aggs)
        stacked = ", ".join(f"'{c}', `{c}__n`, `{c}__f`" for c in fields)
        frames.append(wide.selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(fields)}, {stacked}) AS (column_name, non_null_inputs, failures)"))
    out = _union(frames)
    return out.withColumn("failure_rate", F.try_divide(F.col("failures").cast("double"), F.col("non_null_inputs")))


def plain_letters(value: str) -> Column:
    """A text with all ASCII digits, capitals and small letters written as '9', 'A' and 'a'. It has the
    same format, and far fewer texts remain."""
    return F.translate(value, digits + ascii_uppercase + ascii_lowercase, "9" * 10 + "A" * 26 + "a" * 26)


def text_format(value: str) -> Column:
    """The shape of a text: '9' for each digit, 'A' for a run of upper-case letters, 'a' for one of others."""
    shape = F.col(value)
    for pattern, sign in ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}]+", "a"), ("[0-9]", "9")):
        shape = F.regexp_replace(shape, pattern, sign)
    return shape


def raw_format_profile(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows and first and last file of every format in a feed's text columns, and how many of
    these values the cleaning rules can't parse (NULL for columns they don't parse)."""
    parsed, file = parsed_fields(spec.name), F.col(spec.lineage[0]).alias("file")
    lost = {c: (F.col(c).isNotNull() & parsed[c].isNull()).cast("long") if c in parsed else F.lit(None).cast("long")
            for c in spec.data_columns}
    values = F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), plain_letters(f.name).alias("plain"), lost[f.name].alias("lost"))
        for f in spec.data.fields if isinstance(f.dataType, T.StringType)]))
    plain = df.select(file, values).groupBy("column_name", "plain").agg(
        F.count(F.lit(1)).alias("n"), F.min("file").alias("first"), F.max("file").alias("last"), F.sum("lost").alias("lost"))
    return plain.groupBy(F.lit(spec.name).alias("feed"), "column_name", text_format("plain").alias("format")).agg(
        F.sum("n").alias("row_count"), F.min("first").alias("first_file"), F.max("last").alias("last_file"),
        F.sum("lost").alias("lost_rows"))


def feed_schema_check(spark: SparkSession, delivered: dict[str, list[T.StructType]]) -> DataFrame:
    """Declared against delivered columns of each feed (names match exactly), given the
    schemas of its files. Where files differ, a type other than the declared one is
    reported, NULL for a file without the column. No rows are read."""
    rows = []
    for name, schemas in delivered.items():
        expected = {f.name: f.dataType.simpleString() for f in FEEDS[name].schema.fields}
        found = [{f.name: f.dataType.simpleString() for f in s.fields} for s in schemas]
        for col in dict.fromkeys([*expected, *[c for types in found for c in types]]):
            declared = expected.get(col)
            types = [t.get(col) for t in found]
            other = [t for t in types if t != declared]
            actual = other[0] if other else declared
            rows.append((name, col, declared, actual, declared is not None and not other))
    return spark.createDataFrame(
        rows, "feed string, column_name string, expected_type string, actual_type string, ok boolean")


def product_dim_fanout(gold_products: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Products on two or more dimension rows, with the feed rows behind them and
    the rows each feed row multiplied into."""
    dim = gold_products.groupBy("product_id").agg(F.count(F.lit(1)).alias("dim_rows")) \
        .where(F.col("dim_rows") > 1)
    feed = silver_products.groupBy("product_id").agg(F.count(F.lit(1)).alias("feed_rows"))
    joined = dim.join(feed, dim["product_id"].eqNullSafe(feed["product_id"]), "left") \
        .select(dim["product_id"], "dim_rows", F.coalesce("feed_rows", F.lit(0)).alias("feed_rows"))
    return joined.withColumn("brand_matches", F.when(F.col("feed_rows") > 0,
                                                     F.col("dim_rows") / F.col("feed_rows")))


def control_totals(loaded: dict[FeedSpec, DataFrame]) -> DataFrame:
    """Per feed and data column: rows, NULLs, and the sum of the numbers or of the
    text lengths in code points."""
    frames = []
    for spec, df in loaded.items():
        totals = [F.struct(F.lit(f.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
                           F.count_if(F.col(f.name).isNull()).alias("null_count"),
                           F.sum(F.length(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name))
                           .cast("double").alias("total")) for f in spec.data.fields]
        frames.append(df.agg(F.array(*totals).alias("t")).select(F.lit(spec.name).alias("feed"), F.inline("t")))
    return _union(frames)
