"""The six raw retail feeds: declared schemas and readers.

A feed is read with a fixed, declared schema and never with inference, so a
drifting file cannot silently change column types. Feeds arrive either as
Parquet tables that already carry their lineage column (``source_file`` or
``landing_file``), or as folders of comma-separated files with a header, in
which case lineage comes from the file name Spark reports for each row.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeline.sources.files import path_exists

S, I, FL, TS = T.StringType(), T.IntegerType(), T.FloatType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True, eq=False)
class FeedSpec:
    """A raw feed: its table name, data columns and lineage columns."""

    name: str
    data: T.StructType
    lineage: tuple[str, ...] = ("source_file",)
    lineage_types: tuple[T.DataType, ...] = (S,)
    key: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        """Declared schema of the delivered table, lineage columns included."""
        return T.StructType(list(self.data.fields) + [
            T.StructField(n, t, True) for n, t in zip(self.lineage, self.lineage_types)])

    @property
    def data_columns(self) -> list[str]:
        return [f.name for f in self.data.fields]


CATEGORY = FeedSpec("category_feed", _schema(("category_code", S), ("category_name", S)),
                    key=("category_code",))
BRAND = FeedSpec("brand_feed", _schema(("brand_code", S), ("brand_name", S), ("category_code", S)),
                 key=("brand_code",))
CALENDAR = FeedSpec("calendar_feed", _schema(("date", S), ("year", I), ("day_name", S), ("quarter", I),
                                             ("week_of_year", I)), key=("date",))
CUSTOMER = FeedSpec("customer_feed", _schema(("customer_id", S), ("phone", S), ("country_code", S),
                                             ("country", S), ("state", S)), key=("customer_id",))
PRODUCT = FeedSpec("product_feed", _schema(
    ("product_id", S), ("sku", S), ("category_code", S), ("brand_code", S), ("color", S), ("size", S),
    ("material", S), ("weight_grams", S), ("length_cm", S), ("width_cm", FL), ("height_cm", FL),
    ("rating_count", I)), key=("product_id",))
ORDER_LINE = FeedSpec("order_line_feed", _schema(
    ("dt", S), ("order_ts", S), ("customer_id", S), ("order_id", S), ("item_seq", S), ("product_id", S),
    ("quantity", S), ("unit_price_currency", S), ("unit_price", S), ("discount_pct", S),
    ("tax_amount", S), ("channel", S), ("coupon_code", S)),
    lineage=("landing_file", "landed_at"), lineage_types=(S, TS), key=("order_id", "item_seq"))

# Later customer files; they aren't part of a refresh.
CUSTOMER_UPDATE = FeedSpec("customer_update_feed", CUSTOMER.data, key=CUSTOMER.key)

DIMENSION_FEEDS = (CATEGORY, BRAND, CALENDAR, CUSTOMER, PRODUCT)
ALL_FEEDS = DIMENSION_FEEDS + (ORDER_LINE,)
FEEDS = {spec.name: spec for spec in ALL_FEEDS}


def feed_path(feed_dir: str, spec: FeedSpec) -> str:
    """Location of a feed's Parquet table inside a feed folder."""
    return f"{feed_dir.rstrip('/')}/{spec.name}.parquet"


def delivered_path(spark: SparkSession, feed_dir: str, spec: FeedSpec) -> str:
    """Where a feed lies: its Parquet table, or the folder of CSV files named like it if only that exists."""
    csv = f"{feed_dir.rstrip('/')}/{spec.name}"
    parquet = feed_path(feed_dir, spec)
    return csv if not path_exists(spark, parquet) and path_exists(spark, csv) else parquet


def read_feed(spark: SparkSession, feed_dir: str, spec: FeedSpec) -> DataFrame:
    """Read a delivered feed with its declared schema."""
    path = delivered_path(spark, feed_dir, spec)
    if path != feed_path(feed_dir, spec):
        return read_csv_feed(spark, path, spec)
    return spark.read.schema(spec.schema).parquet(path)


def read_feed_as_delivered(spark: SparkSession, feed_dir: str, spec: FeedSpec) -> DataFrame:
    """Read a feed with whatever schema its files carry (for checks). CSV files carry only names."""
    path = delivered_path(spark, feed_dir, spec)
    if path == feed_path(feed_dir, spec):
        return spark.read.parquet(path)
    named = spark.read.csv(path, multiLine=True, **CSV_FORMAT).columns
    lineage = dict(zip(spec.lineage, spec.lineage_types))
    types = {f.name: f.dataType for f in spec.data.fields}
    return read_csv_feed(spark, path, FeedSpec(spec.name, _schema(*[(n, types.get(n, S)) for n in named]),
                                               tuple(lineage), tuple(lineage.values())))


def delivered_schemas(spark: SparkSession, feed_dir: str, spec: FeedSpec) -> list[T.StructType]:
    """The different schemas among a delivered feed's files; only headers or footers are read."""
    if delivered_path(spark, feed_dir, spec) != feed_path(feed_dir, spec):
        return [read_feed_as_delivered(spark, feed_dir, spec).schema]
    files = [unquote(f) for f in read_feed_as_delivered(spark, feed_dir, spec).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        schemas = pool.map(lambda f: spark.read.parquet(f).schema, files)
        return list({s.json(): s for s in schemas}.values())


# How delivered CSV files are written: a header row, quotes doubled inside a value, outer spaces kept.
CSV_FORMAT = {"header": True, "mode": "PERMISSIVE", "escape": '"', "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False}


def read_csv_feed(spark: SparkSession, glob: str, spec: FeedSpec, lineage_path: bool = False,
                  line_breaks: bool = True) -> DataFrame:
    """Read a folder of CSV files with a header and the feed's declared data schema.

    Columns bind by position; malformed fields become NULL (permissive mode). An empty
    field is NULL and a quoted empty field is empty text; quotes inside a value are
    doubled. Values may hold line breaks; then each file is read by one task, so have
    files of at most about 1 GB delivered, or set ``line_breaks`` to False for a feed
    without them, whose files are then split.
    The lineage column is the base name of each row's file (its full path with
    ``lineage_path``) and, for order lines, ``landed_at`` is the file's
    modification time.
    """
    df = spark.read.csv(glob, schema=spec.data, multiLine=line_breaks, **CSV_FORMAT)
    source = "_metadata.file_path" if lineage_path else "_metadata.file_name"
    lineage = {spec.lineage[0]: F.col(source)}
    if "landed_at" in spec.lineage:
        lineage["landed_at"] = F.col("_metadata.file_modification_time")
    return df.withColumns(lineage).select(*spec.schema.fieldNames())
