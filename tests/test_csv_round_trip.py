"""The same feeds delivered as CSV files give the same gold tables, and CSV landing
files stream into bronze with their file names as lineage."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from storeline import jobs
from storeline.plans import dimensions as dims
from storeline.plans import orders
from storeline.plans.bronze import bronze_table
from storeline.sources import feeds
from storeline.streaming import orders as stream
from tests.conftest import data_dir

CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df, path):
    df.coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def gold(feed_of):
    fact = orders.gold_fact_order_items(orders.silver_order_items(
        bronze_table(feed_of(feeds.ORDER_LINE), feeds.ORDER_LINE)))
    products = dims.gold_dim_products(
        dims.silver_products(bronze_table(feed_of(feeds.PRODUCT), feeds.PRODUCT)),
        dims.silver_brands(bronze_table(feed_of(feeds.BRAND), feeds.BRAND)),
        dims.silver_categories(bronze_table(feed_of(feeds.CATEGORY), feeds.CATEGORY))).drop("ingested_at")
    return fact, products


def test_csv_feeds_build_the_same_gold_tables(spark):
    folder = tempfile.mkdtemp(prefix="storeline-csv-feeds-")
    source = data_dir("odd")
    for spec in (feeds.ORDER_LINE, feeds.PRODUCT, feeds.BRAND, feeds.CATEGORY):
        df = feeds.read_feed(spark, source, spec)
        # One CSV folder per delivered file name; the file name is the lineage.
        write_csv(df.drop(*spec.lineage), os.path.join(folder, spec.name))

    def from_parquet(spec):
        df = feeds.read_feed(spark, source, spec)
        return df.withColumn(spec.lineage[0], F.lit("x"))

    def from_csv(spec):
        df = feeds.read_csv_feed(spark, os.path.join(folder, spec.name, "*.csv"), spec)
        return df.withColumn(spec.lineage[0], F.lit("x"))

    for want, got in zip(gold(from_parquet), gold(from_csv)):
        assert want.count() == got.count()
        assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def test_csv_landing_files_stream_into_bronze(spark):
    base = tempfile.mkdtemp(prefix="storeline-csv-landing-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    header = ",".join(feeds.ORDER_LINE.data_columns)
    for name, line in (("order_items_20250101_10_p00.csv", "OD1,1,2"), ("order_items_20250101_11_p00.csv", "OD2,1,Two")):
        order_id, seq, qty = line.split(",")
        values = ["2025-01-01", "2025-01-01 10:00:00", "CU1", order_id, seq, "PRD1", qty, " usd ", "$5.00",
                  "10%", "T 1.25", "web", " SAVE10 "]
        with open(os.path.join(landing, name), "w") as out:
            out.write(header + "\n" + ",".join(values) + "\n")
    stream.ingest(stream.landing_stream(spark, landing, fmt="csv"), os.path.join(base, "bronze"),
                  os.path.join(base, "checkpoint"))
    rows = stream.read_table(spark, os.path.join(base, "bronze")).orderBy("order_id").collect()
    assert [r.source_file for r in rows] == ["order_items_20250101_10_p00.csv", "order_items_20250101_11_p00.csv"]
    assert rows[0].unit_price_currency == " usd " and rows[1].quantity == "Two"


def test_checks_read_csv_folders_and_loads_keep_the_path(spark, tmp_path):
    for spec in feeds.ALL_FEEDS:
        df = feeds.read_feed(spark, data_dir("odd"), spec).drop(*spec.lineage)
        write_csv(df.withColumnRenamed("phone", "telephone"), str(tmp_path / spec.name))
    shapes = {r.table_name: tuple(r)[1:] for r in jobs.table_shape(spark, str(tmp_path)).collect()}
    assert {n: s[0] for n, s in shapes.items()} == \
        {s.name: feeds.read_feed(spark, data_dir("odd"), s).count() for s in feeds.ALL_FEEDS}
    wrong = {r.column_name for r in jobs.feed_schema_check(spark, str(tmp_path)).collect() if not r.ok}
    assert wrong == {"phone", "telephone"}
    jobs.csv_feed_load(spark, str(tmp_path))
    paths = spark.table("bronze.brands").select("source_file").distinct().collect()
    assert len(paths) == 1 and paths[0][0].startswith("file:") and "/brand_feed/" in paths[0][0]
