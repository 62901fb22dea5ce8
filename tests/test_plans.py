"""Physical plan checks: no Python evaluation, one shuffle for the fact, pruned and
filtered scans."""

from __future__ import annotations

import contextlib
import io
import re

from storeline import jobs
from storeline.plans import orders, profiling, quality, sales
from storeline.plans.bronze import bronze_table
from storeline.sources import feeds
from storeline.streaming.orders import undelivered_lines
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_gold_fact_needs_one_shuffle_and_no_python(spark):
    feed = feeds.read_feed(spark, data_dir("sf0.01"), feeds.ORDER_LINE)
    fact = orders.gold_fact_order_items(orders.silver_order_items(bronze_table(feed, feeds.ORDER_LINE)))
    text = plan(fact)
    assert len(re.findall(r"^\(\d+\) Exchange$", text, re.M)) == 1
    assert "Join" not in text
    assert not any(node in text for node in PYTHON_NODES)


def test_reports_have_no_python_and_prune_columns(spark):
    folder = data_dir("sf0.01")
    feed = feeds.read_feed(spark, folder, feeds.ORDER_LINE)
    late = plan(quality.late_arrival_report(feed))
    assert "ReadSchema: struct<order_ts:string,landed_at:timestamp>" in late
    current = orders.priced_lines(orders.current_order_lines(feed))
    for df in (sales.daily_sales_by_channel(current), sales.channel_month_pivot(current),
               sales.top_products_by_revenue(current), jobs.sales_wide(spark, folder)):
        assert not any(node in plan(df) for node in PYTHON_NODES)


def test_current_lines_shuffle_only_the_fields_asked_for(spark):
    feed = feeds.read_feed(spark, data_dir("sf0.01"), feeds.ORDER_LINE)
    text = plan(orders.priced_lines(orders.current_order_lines(feed, ["channel", *orders.PRICING_FIELDS])))
    aggregate = re.search(r"partial_max\(struct\(.*", text)[0]
    assert "channel" in aggregate
    assert not any(c in aggregate for c in ("customer_id", "product_id", "order_ts", "coupon_code"))


def test_reports_read_their_own_columns_of_the_stored_lines(spark):
    jobs.channel_month_pivot(spark, data_dir("sf0.01"))
    text = plan(jobs.channel_month_pivot(spark, data_dir("sf0.01")))
    assert re.findall(r"ReadSchema: struct<(.*)>", text) == [
        "dt:date,quantity:int,unit_price_currency:string,unit_price:double,discount_pct:double,tax_amount:double,"
        "channel:string"]
    assert "Sort" not in text and "landing_file" not in text


def test_filters_reach_the_scan(spark):
    products = feeds.read_feed(spark, data_dir("sf0.01"), feeds.PRODUCT)
    text = plan(profiling.negative_rating_products(products))
    assert "PushedFilters: [IsNotNull(rating_count), LessThan(rating_count,0)]" in text
    assert "ReadSchema: struct<product_id:string,rating_count:int,source_file:string>" in text


def test_first_deliveries_of_a_batch_are_read_once(spark):
    feed = feeds.read_feed(spark, data_dir("sf0.01"), feeds.ORDER_LINE)
    memory = feed.selectExpr("order_id", "item_seq", "landed_at AS first_landed", "date(landed_at) AS until_day")
    assert plan(undelivered_lines(feed, memory, 7)).count("[partial_min(struct(") == 1
