"""Order lines and customers over time, on made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from storeline import jobs, session
from storeline.plans import orders
from storeline.sources import feeds
from tests.conftest import data_dir

DAY = dt.date


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)


def line_feed(spark, *lines: dict):
    usual = {c: None for c in orders.RAW_ORDER_COLUMNS} | {
        "dt": "2025-03-01", "order_id": "OD1", "item_seq": "1", "quantity": "1", "unit_price": "100",
        "unit_price_currency": "INR", "discount_pct": "0", "tax_amount": "0", "customer_id": "CU1", "product_id": "P1",
        "landing_file": "a.csv", "landed_at": at(1, 12)}
    return spark.createDataFrame([tuple({**usual, **line}.values()) for line in lines], feeds.ORDER_LINE.schema)


def customer_feed(spark, *rows):
    return spark.createDataFrame([(i, None, None, country, state, file) for i, country, state, file in rows],
                                 feeds.CUSTOMER.schema)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_current_lines_keep_the_latest_delivery_for_any_choice_of_fields(spark):
    feed = line_feed(spark, {}, {"quantity": "Two", "landed_at": at(2), "channel": "web"},
                     {"item_seq": "01", "quantity": "3", "landed_at": at(2), "channel": "app"})
    whole = orders.current_order_lines(feed).first()
    assert (whole.quantity, whole.channel) in ((2, "Website"), (3, "Mobile"))
    for field in ("quantity", "channel"):
        assert orders.current_order_lines(feed, [field]).first()[field] == whole[field]


@pytest.fixture()
def shop(spark, tmp_path):
    """A folder with one order line, its customer and product, and the day it was sold."""
    def write(df, spec):
        df.write.mode("overwrite").parquet(feeds.feed_path(str(tmp_path), spec))

    write(line_feed(spark, {"order_ts": "2025-03-01 10:00:00"}), feeds.ORDER_LINE)
    write(customer_feed(spark, ("CU1", "India", "MH", "f")), feeds.CUSTOMER)
    write(spark.createDataFrame([("01-03-2025", 2025, "Saturday", 1, 9, "f")], feeds.CALENDAR.schema), feeds.CALENDAR)
    product = {f.name: None for f in feeds.PRODUCT.schema} | {"product_id": "P1", "brand_code": "BR1"}
    write(spark.createDataFrame([tuple(product.values())] * 2, feeds.PRODUCT.schema), feeds.PRODUCT)
    write(spark.createDataFrame([("BR1", "Zed", "TOY", "f"), ("BR1", "Abe", None, "f"), (None, None, None, "f")],
                                feeds.BRAND.schema), feeds.BRAND)
    write(spark.createDataFrame([("TOY", "Toys", "f")], feeds.CATEGORY.schema), feeds.CATEGORY)
    return str(tmp_path), write


def test_lines_are_published_only_when_every_rule_passes(spark, shop):
    folder, write = shop
    assert all(r.passed for r in jobs.publish_quality_gate(spark, folder).collect())
    published = jobs.TableStore(spark)
    assert [r.order_id for r in published.read("gold.order_lines_published").collect()] == ["OD1"]
    write(line_feed(spark, {"order_id": "OD9", "customer_id": "CU9"}), feeds.ORDER_LINE)
    failed = {r.rule for r in jobs.publish_quality_gate(spark, folder).collect() if not r.passed}
    assert failed == {"known_customer", "order_time"}
    assert [r.order_id for r in published.read("gold.order_lines_published").collect()] == ["OD1"]


def test_checked_lines_take_no_more_room_than_published_ones(spark, tmp_path):
    def size(folder):
        return sum(f.stat().st_size for f in Path(folder.removeprefix("file:")).rglob("*") if f.is_file())

    jobs.order_lines_current(spark, data_dir("sf0.01"))
    before = size(session.checkpoint_dir(spark))
    lines = jobs.publish_quality_gate(spark, data_dir("sf0.01"), max_rate=1.0)
    assert all(r.passed for r in lines.collect())
    assert size(session.checkpoint_dir(spark)) - before < 1.5 * size(jobs.TableStore(spark).versions("gold.order_lines_published")[-1])


def test_sql_builds_a_table_and_leaves_no_names(spark, shop):
    folder, _ = shop
    want = [("BR1", "Abe", 2, 1, 1), (None, None, 1, 0, 0)]
    assert rows_of(jobs.build_table_from_sql(spark, folder), "*") == want
    with pytest.raises(Exception, match="no_such_column"):
        jobs.build_table_from_sql(spark, folder, query="SELECT no_such_column FROM silver_brands")
    assert rows_of(jobs.TableStore(spark).read("gold.brand_catalogue"), "*") == want
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("silver_")]


def test_refresh_runs_on_csv_files(spark, shop, tmp_path_factory):
    folder, _ = shop
    delivered = str(tmp_path_factory.mktemp("csv"))
    for spec in feeds.ALL_FEEDS:
        feeds.read_feed(spark, folder, spec).select(*spec.data_columns).write.csv(
            f"{delivered}/{spec.name}", header=True, escape='"')
    assert rows_of(jobs.full_refresh(spark, delivered), "*") == rows_of(jobs.full_refresh(spark, folder), "*")
