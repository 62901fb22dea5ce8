"""Layer builds on small made-up rows: the edge cases of deduplication, joins and
the table write rules, plus the laws each layer keeps on the real feeds."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from storeline import jobs
from storeline.operators.dedup import first_by_key, latest_by_key
from storeline.plans import dimensions as dims
from storeline.plans import orders, profiling
from storeline.sources import feeds
from storeline.sources.tables import SchemaConflict, TableStore
from tests.conftest import data_dir

RUN = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def store(spark, scratch):
    return TableStore(spark, root=os.path.join(scratch, f"tables-{uuid.uuid4().hex[:8]}"))


def test_first_by_key_is_repeatable_and_keeps_null_key(spark):
    df = spark.createDataFrame([("a", "2", "x"), ("a", "1", "y"), (None, "5", None), (None, "3", "z")],
                               "k string, v string, w string")
    got = sorted((tuple(r) for r in first_by_key(df, ["k"]).collect()), key=repr)
    assert got == sorted([("a", "1", "y"), (None, "3", "z")], key=repr)


def test_latest_by_key_orders_by_given_columns(spark):
    df = spark.createDataFrame([("a", 1, "f2", "old"), ("a", 2, "f1", "new"), ("a", 2, "f0", "tie")],
                               "k string, t int, f string, v string")
    assert tuple(latest_by_key(df, ["k"], ["t", "f"]).first()) == ("a", 2, "f1", "new")


def test_brand_code_mismatch_gives_not_available(spark):
    products = spark.createDataFrame([("P1", "acme")], "product_id string, brand_code string")
    products = products.select("product_id", F.upper("brand_code").alias("brand_code"))
    brands = spark.createDataFrame([("acme", "Acme Co", "TOY")], "brand_code string, brand_name string, "
                                                                 "category_code string")
    cats = spark.createDataFrame([("TOY", "Toys")], "category_code string, category_name string")
    joined = products.join(dims.brand_categories(brands, cats), "brand_code", "left")
    assert joined.first()["brand_name"] is None


def test_case_variant_categories_multiply_products(spark):
    cat = spark.createDataFrame([("toy", "Toys a", "f"), ("TOY", "Toys b", "f"), ("TOY", "Toys c", "g")],
                                "category_code string, category_name string, source_file string") \
        .withColumn("ingested_at", F.current_timestamp())
    silver = dims.silver_categories(cat)
    assert sorted(r.category_code for r in silver.collect()) == ["TOY", "TOY"]
    brands = spark.createDataFrame([("BR1", "B", "TOYS", "f")], "brand_code string, brand_name string, "
                                                                 "category_code string, source_file string") \
        .withColumn("ingested_at", F.current_timestamp())
    pairs = dims.brand_categories(dims.silver_brands(brands), silver)
    assert pairs.count() == 2


def test_order_lines_one_and_zero_padded_both_survive(spark):
    schema = ", ".join(f"{c} string" for c in orders.RAW_ORDER_COLUMNS)
    base = {c: None for c in orders.RAW_ORDER_COLUMNS}
    rows = []
    for seq in ["1", "1", "01"]:
        r = dict(base, order_id="OD1", item_seq=seq, quantity="1")
        rows.append(tuple(r[c] for c in orders.RAW_ORDER_COLUMNS))
    bronze = spark.createDataFrame(rows, schema).withColumns(
        {"source_file": F.lit("f"), "ingested_at": F.current_timestamp()})
    silver = orders.silver_order_items(bronze)
    assert sorted(r.item_seq for r in silver.collect()) == [1, 1]


def test_table_rules(spark, scratch):
    s = store(spark, scratch)
    s.write(spark.createDataFrame([("x", "y")], "a string, b string"), "t.one", rule="replace")
    merged = s.write(spark.createDataFrame([("x", "z")], "a string, c string"), "t.one", rule="merge")
    assert merged.columns == ["a", "c"]
    assert s.read("t.one").columns == ["a", "b", "c"]
    assert tuple(s.read("t.one").first()) == ("x", None, "z")
    with pytest.raises(SchemaConflict):
        s.write(spark.createDataFrame([("x", "q")], "a string, d string"), "t.one", rule="strict")
    with pytest.raises(SchemaConflict):
        s.write(spark.createDataFrame([(1,)], "a int"), "t.one", rule="merge")
    assert tuple(s.read("t.one").first()) == ("x", None, "z")
    replaced = s.write(spark.createDataFrame([(1,)], "a int"), "t.one", rule="replace")
    assert replaced.columns == ["a"] and s.read("t.one").columns == ["a"]


def test_bronze_keeps_every_row(spark):
    folder = data_dir("odd")
    feed = feeds.read_feed(spark, folder, feeds.ORDER_LINE)
    bronze = jobs.bronze_order_items(spark, folder)
    want = feed.select(*orders.RAW_ORDER_COLUMNS, F.col("landing_file").alias("source_file"))
    got = bronze.drop("ingested_at")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert bronze.select("ingested_at").distinct().count() == 1


def test_silver_laws(spark):
    folder = data_dir("odd")
    raw = feeds.read_feed(spark, folder, feeds.CUSTOMER)
    silver = jobs.silver_customers(spark, folder)
    assert silver.count() == raw.where("customer_id IS NOT NULL").count()
    assert silver.where("phone IS NULL OR customer_id IS NULL").count() == 0
    products = jobs.silver_products(spark, folder)
    assert products.where("rating_count < 0 OR rating_count IS NULL").count() == 0
    brands = jobs.distinct_category_codes(spark, folder)
    assert brands.where("stage = 'after' AND category_code IN ('BOOKS', 'GROCERY', 'TOYS')").count() == 0
    calendar = dims.silver_calendar(jobs._bronze(spark, folder, feeds.CALENDAR))
    assert calendar.groupBy("date").count().where("count > 1").count() == 0


def test_order_fact_refresh_is_repeatable(spark):
    folder = data_dir("sf0.001")
    first = jobs.order_fact_refresh(spark, folder).collect()
    second = jobs.order_fact_refresh(spark, folder).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, second), key=repr)


def test_full_refresh_reports_every_table(spark):
    got = jobs.full_refresh(spark, data_dir("sf0.001")).collect()
    assert len(got) == 16
    assert [r.layer for r in got] == ["bronze"] * 6 + ["silver"] * 6 + ["gold"] * 4
    counts = {r.table_name: r.row_count for r in got}
    assert counts["gold_fact_order_items"] == counts["silver_order_items"]
    assert set(spark.catalog.listDatabases()[i].name for i in range(len(spark.catalog.listDatabases()))) >= {
        "bronze", "silver", "gold"}


def test_merging_batches_in_any_split_gives_the_same_lines(spark):
    feed = feeds.read_feed(spark, data_dir("odd"), feeds.ORDER_LINE)
    whole = orders.current_order_lines(feed)
    cut = feed.select(F.expr("percentile_approx(landed_at, 0.5)")).first()[0]
    early, late = feed.where(F.col("landed_at") < F.lit(cut)), feed.where(F.col("landed_at") >= F.lit(cut))
    late = orders.current_order_lines(late)
    merged, _ = orders.merge_order_lines(orders.current_order_lines(early), late)
    again, _ = orders.merge_order_lines(merged, late)
    assert whole.exceptAll(merged).count() == 0 and merged.exceptAll(whole).count() == 0
    assert again.exceptAll(merged).count() == 0 and merged.count() == again.count()


def test_bad_lines_are_quarantined_and_absent_from_silver(spark, tmp_path):
    values = {c: None for c in orders.RAW_ORDER_COLUMNS}
    rows = [tuple({**values, "order_id": o, "item_seq": "1", "quantity": q}.values()) + ("f.csv", RUN)
            for o, q in (("OD1", "Two"), ("OD2", "many"))]
    spark.createDataFrame(rows, feeds.ORDER_LINE.schema).write.parquet(str(tmp_path / "order_line_feed.parquet"))
    bad = jobs.quarantine_bad_order_lines(spark, str(tmp_path)).collect()
    assert [(r.order_id, r.failed_fields) for r in bad] == [("OD2", ["quantity"])]
    silver = TableStore(spark).read("silver.order_items_checked").collect()
    assert [(r.order_id, r.quantity) for r in silver] == [("OD1", 2)]


def test_schema_check_reads_every_file(spark):
    good = feeds.BRAND.schema
    drifted = spark.createDataFrame([], "brand_code int, brand_name string, source_file string, extra string").schema
    got = {r.column_name: (r.actual_type, r.ok)
           for r in profiling.feed_schema_check(spark, {"brand_feed": [good, drifted]}).collect()}
    assert got == {"brand_code": ("int", False), "brand_name": ("string", True), "category_code": (None, False),
                   "source_file": ("string", True), "extra": ("string", False)}


def test_preview_and_schema_check(spark):
    folder = data_dir("sf0.01")
    preview = jobs.preview_rows(spark, folder)
    assert preview.count() == 10 and len(preview.columns) == 15
    check = jobs.feed_schema_check(spark, folder)
    assert check.where("NOT ok").count() == 0
    assert check.count() == sum(len(s.schema) for s in feeds.ALL_FEEDS)
