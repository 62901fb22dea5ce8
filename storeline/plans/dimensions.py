"""Dimension chain: silver cleaning of brands, categories, products, customers and
the calendar, and the gold product, customer and date dimensions.

Business values are kept as the feeds define them, even odd ones: brand codes
lose symbols but keep case while product codes are upper-cased, so some
products miss their brand; categories are deduplicated by raw code before
upper-casing, so case variants of one code both survive and multiply products.
Reports in ``plans.profiling`` expose both effects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.functions import dates, lookups, numbers, text
from storeline.operators.dedup import first_by_key, latest_by_key

PRODUCT_COLUMNS = ["product_id", "sku", "category_code", "brand_code", "color", "size", "material",
                   "weight_grams", "length_cm", "width_cm", "height_cm", "rating_count", "source_file",
                   "ingested_at"]

GOLD_PRODUCT_COLUMNS = ["product_id", "sku", "category_code", "category_name", "brand_code", "brand_name",
                        "color", "size", "material", "weight_grams", "length_cm", "width_cm", "height_cm",
                        "rating_count", "source_file", "ingested_at"]

CUSTOMER_ATTRIBUTES = ["phone", "country_code", "country", "state"]


def silver_brands(bronze: DataFrame) -> DataFrame:
    """Brand codes keep only letters, digits and spaces; long category names are
    recoded to short codes. No deduplication."""
    return bronze.withColumns({
        "brand_code": text.strip_symbols("brand_code"),
        "category_code": text.recode_category("category_code"),
    }).select("brand_code", "brand_name", "category_code", "source_file", "ingested_at")


def silver_categories(bronze: DataFrame) -> DataFrame:
    """One row per raw category code (exact text), then the code upper-cased."""
    deduped = first_by_key(bronze, ["category_code"])
    return deduped.withColumn("category_code", text.upper_code("category_code")) \
        .select("category_code", "category_name", "source_file", "ingested_at")


def silver_products(bronze: DataFrame) -> DataFrame:
    """Weights and lengths parsed, codes upper-cased, materials respelled and
    rating counts made non-negative. Every row is kept."""
    return bronze.withColumns({
        "weight_grams": numbers.parse_weight("weight_grams"),
        "length_cm": numbers.parse_decimal_comma("length_cm"),
        "category_code": text.upper_code("category_code"),
        "brand_code": text.upper_code("brand_code"),
        "material": text.fix_spelling("material"),
        "rating_count": numbers.abs_or_zero("rating_count"),
    }).select(*PRODUCT_COLUMNS)


def silver_customers(bronze: DataFrame) -> DataFrame:
    """Customers without an id are dropped and a missing phone becomes
    'Not Available'. Repeats are kept."""
    return (bronze.where(F.col("customer_id").isNotNull())
            .withColumn("phone", text.default_label("phone"))
            .select("customer_id", "phone", "country_code", "country", "state", "ingested_at",
                    "source_file"))


def silver_calendar(bronze: DataFrame) -> DataFrame:
    """Dates parsed strictly as dd-MM-yyyy, one row per parsed date (all
    unparseable dates form one NULL row), then day, quarter and week labels.
    Year, quarter, week and day name are trusted from the feed."""
    parsed = bronze.withColumn("date", dates.parse_date("date", dates.CALENDAR_DATE_FORMAT))
    deduped = first_by_key(parsed, ["date"])
    return deduped.select(
        "date", "year",
        text.title_case("day_name").alias("day_name"),
        dates.quarter_label("quarter", "year").alias("quarter"),
        dates.week_label("week_of_year", "year").alias("week"),
        "source_file", "ingested_at")


def brand_categories(brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Brands inner-joined to categories on the exact category code; a brand with
    an unknown category drops out."""
    return brands.select("brand_code", "brand_name", "category_code").join(
        categories.select("category_code", "category_name"), "category_code", "inner") \
        .select("brand_code", "brand_name", "category_name")


def gold_dim_products(products: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Products left-joined to (brand, category) pairs on the brand code alone.
    The category code is the product's own; the category name comes through the
    brand. Missing names become 'Not Available'."""
    pairs = brand_categories(brands, categories)
    joined = products.join(pairs, "brand_code", "left")
    return joined.withColumns({
        "category_name": text.default_label("category_name"),
        "brand_name": text.default_label("brand_name"),
    }).select(*GOLD_PRODUCT_COLUMNS)


def gold_dim_customers(customers: DataFrame, regions=lookups.REGIONS) -> DataFrame:
    """Customers with a sales region from exact (country, state); 'Other' otherwise."""
    return customers.select("country", "state", "customer_id", "phone", "country_code", "ingested_at",
                            "source_file",
                            lookups.region_of("country", "state", regions).alias("region"))


def gold_dim_date(calendar: DataFrame) -> DataFrame:
    """Calendar rows with a yyyyMMdd key, month name and weekend flag (from the day name)."""
    return calendar.select(
        dates.date_key("date").alias("date_id"), "date", "year",
        dates.month_name("date").alias("month_name"), "day_name",
        dates.weekend_flag("day_name").alias("is_weekend"),
        "quarter", "week", "ingested_at", "source_file")


def latest_customers(feed: DataFrame) -> DataFrame:
    """One current row per customer id: the row from the greatest (latest) file,
    ties to the greatest phone, country code, country, state (NULL lowest)."""
    rows = feed.where(F.col("customer_id").isNotNull()) \
        .select("customer_id", *CUSTOMER_ATTRIBUTES, "source_file")
    latest = latest_by_key(rows, ["customer_id"], order=["source_file", *CUSTOMER_ATTRIBUTES])
    return latest.withColumn("phone", text.default_label("phone")) \
        .select("customer_id", *CUSTOMER_ATTRIBUTES, "source_file")


def merge_customers(current: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, None]:
    """Current customers after the latest customers of further files."""
    if current is None:
        return batch, None
    both = current.unionByName(batch)
    return latest_by_key(both, ["customer_id"], order=["source_file", *CUSTOMER_ATTRIBUTES]), None


def merge_customer_history(history: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, None]:
    """Customer versions after the rows of further files, which come after all files before."""
    if history is not None:
        started = history.select("customer_id", *CUSTOMER_ATTRIBUTES, F.col("valid_from_file").alias("source_file"))
        batch = started.unionByName(batch)
    return customer_history(batch), None


def latest_products(feed: DataFrame) -> DataFrame:
    """One current row per product id with upper-cased codes: the row from the
    greatest file, ties to the greatest rating count."""
    rows = feed.where(F.col("product_id").isNotNull()).select(
        "product_id", "source_file", "rating_count",
        text.upper_code("brand_code").alias("brand_code"),
        text.upper_code("category_code").alias("category_code"))
    return latest_by_key(rows, ["product_id"], order=["source_file", "rating_count"])


def customer_rows(feed: DataFrame) -> DataFrame:
    """The different rows of a customer file that name a customer."""
    return feed.where(F.col("customer_id").isNotNull()) \
        .select("customer_id", *CUSTOMER_ATTRIBUTES, "source_file").distinct()


def customer_history(feed: DataFrame) -> DataFrame:
    """Dated attribute versions per customer (type 2 history).

    Rows are ordered per customer by file, then attributes (NULL first); a
    version starts at the first row and wherever the attributes differ from the
    previous row. Identical rows are collapsed first, so the per-customer window
    only sees distinct (file, attributes) rows.
    """
    rows = customer_rows(feed)
    order = [F.col("source_file").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in CUSTOMER_ATTRIBUTES]
    w = Window.partitionBy("customer_id").orderBy(*order)
    same_as_previous = F.lit(True)
    for c in CUSTOMER_ATTRIBUTES:
        same_as_previous = same_as_previous & F.lag(c).over(w).eqNullSafe(F.col(c))
    is_first = F.row_number().over(w) == 1
    flagged = rows.withColumn("_starts", (is_first | ~same_as_previous).cast("int"))
    starts = flagged.where(F.col("_starts") == 1)
    w2 = Window.partitionBy("customer_id").orderBy(*order)
    versions = starts.select(
        "customer_id",
        F.row_number().over(w2).alias("version"),
        *CUSTOMER_ATTRIBUTES,
        F.col("source_file").alias("valid_from_file"),
        F.lead("source_file").over(w2).alias("valid_to_file"),
        F.lead(F.lit(True)).over(w2).isNull().alias("is_current"))
    return versions \
        .select("customer_id", "version", *CUSTOMER_ATTRIBUTES, "valid_from_file", "valid_to_file",
                "is_current")


# One row per brand code: its smallest name, listings, categories and products.
BRAND_CATALOGUE = """
WITH listed AS (
    SELECT brand_code, min(brand_name) AS brand_name, count(*) AS listings, count(DISTINCT category_code) AS categories
    FROM silver_brands GROUP BY brand_code
), made AS (
    SELECT brand_code, count(DISTINCT product_id) AS products FROM silver_products GROUP BY brand_code
)
SELECT listed.*, coalesce(products, 0) AS products
FROM listed LEFT JOIN made ON listed.brand_code = made.brand_code"""
