"""Refreshes by quarter, withdrawn landing files and the star of sales."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from storeline import jobs
from storeline.plans import orders, orders_sql, sales
from storeline.plans.star import keyed_members, with_unknown
from storeline.sources import feeds
from storeline.sources.tables import TableStore
from tests.conftest import assert_same_rows, data_dir, duck_for
from tests.test_changes import line_feed, rows_of
from tests.test_merged_tables import rows


def at(month: int, day: int = 1) -> dt.datetime:
    return dt.datetime(2025, month, day, 12, tzinfo=dt.timezone.utc)


@pytest.fixture
def folder(spark, tmp_path):
    """Lines made up for the test: an order with two lines, one of them corrected twice in later quarters."""
    line_feed(spark,
              {"landed_at": at(1)}, {"landed_at": at(1)}, {"item_seq": "2", "landed_at": at(1)},
              {"quantity": "3", "dt": "2025-03-02", "landed_at": at(4), "landing_file": "b.csv"},
              {"item_seq": "2", "landed_at": at(4), "landing_file": "b.csv"},
              {"order_id": None, "unit_price": None, "landed_at": at(8, 3), "landing_file": "c.csv"},
              {"quantity": "2", "dt": None, "landed_at": at(8, 3), "landing_file": "c.csv"},
              ).coalesce(1).write.parquet(f"{tmp_path}/feed/order_line_feed.parquet")
    return f"{tmp_path}/feed"


def test_withdrawn_files_leave_no_trace(spark, folder, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    report = jobs.withdraw_landing_files(spark, folder, store=store)  # c.csv landed on a Sunday
    columns = ["order_id", "item_seq", "action", "restored_file", "before_inr", "after_inr"]
    assert rows_of(report, *columns) == [("OD1", 1, "restored", "b.csv", 200, 300), (None, 1, "removed", None, None, None)]
    assert jobs.withdraw_landing_files(spark, folder, ["c.csv", "unknown"], store).count() == 0
    assert rows_of(jobs.withdraw_landing_files(spark, folder, ["b.csv"], store), *columns) == [
        ("OD1", 1, "restored", "a.csv", 300, 100), ("OD1", 2, "restored", "a.csv", 100, 100)]
    assert {r[0] for r in jobs.delivered_order_lines(spark, folder, store).read().select("landing_file").collect()} == {"a.csv"}


def test_lines_after_a_withdrawal_equal_those_without_the_files(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    jobs.withdraw_landing_files(spark, data_dir("odd"), store=store)
    con = duck_for(data_dir("odd"))
    con.execute(f"""CREATE OR REPLACE VIEW order_line_feed AS SELECT * FROM '{data_dir("odd")}/order_line_feed.parquet'
        WHERE landing_file NOT IN (SELECT landing_file FROM '{data_dir("odd")}/order_line_feed.parquet'
                                   WHERE dayofweek(landed_at) = 0)""")
    assert_same_rows(jobs.order_lines_current(spark, data_dir("odd"), store).read(), con, orders_sql.UPSERT_ORDER_LINES_LATEST)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_every_sale_finds_one_member_and_keys_last(spark, tmp_path, name):
    store, where = TableStore(spark, str(tmp_path)), data_dir(name)
    fact = jobs.gold_star_schema(spark, where, store)
    lines = orders.priced_lines(jobs.order_lines_current(spark, where, store).read())
    kept = ["order_id", "item_seq", "customer_id", "product_id", "quantity", "net_amount_inr"]
    assert rows(fact.select(*kept)) == rows(lines.select(*kept))
    for table, key in (("customers", "customer_key"), ("products", "product_key"), ("days", "date_key")):
        found = store.read(f"gold.star_{table}").select(key)
        assert found.distinct().count() == found.count()
        assert fact.join(found, key, "left_anti").isEmpty()
    known = feeds.read_feed(spark, where, feeds.PRODUCT).select("product_id").distinct()
    assert fact.where("product_key > 0").count() == fact.join(known, "product_id", "left_semi").count()
    assert fact.where("(customer_key = -1) != (customer_version IS NULL)").isEmpty()
    members = rows(store.read("gold.star_customers"))
    assert rows(jobs.gold_star_schema(spark, where, store)) == rows(fact)
    assert rows(store.read("gold.star_customers")) == members


def test_new_members_get_new_keys(spark):
    first = with_unknown(keyed_members(spark.createDataFrame([("a",), ("b",)], "id string"), ["id"], "key", None), "key")
    later = keyed_members(spark.createDataFrame([("c",), ("a",), ("0",), ("b",)], "id string"), ["id"], "key", first)
    before, after = dict(map(reversed, first.collect())), dict(map(reversed, later.collect()))
    assert before.pop(None) == -1 and before.items() <= after.items()
    assert len(set(after.values())) == 4 and min(after.values()) > 0
