"""Tables merged file by file: any split gives the same table, and stops do no harm."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from storeline import jobs
from storeline.sources import feeds
from storeline.sources.tables import TableStore
from tests.conftest import data_dir

TABLES = [jobs.order_lines_current, jobs.customers_current, jobs.customer_versions, jobs.order_line_changes]


def rows(df):
    return Counter(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A feed folder with the order lines of eight landing files that correct each other, and all customers."""
    path = str(tmp_path_factory.mktemp("feeds"))
    lines = feeds.read_feed(spark, data_dir("odd"), feeds.ORDER_LINE)
    day = F.to_date("landed_at")
    repeated = lines.where("order_id < 'OD000000000400'").withColumns({
        "landing_file": F.concat(F.lit("file_"), F.dayofmonth(day) % 8),
        "landed_at": F.timestamp_seconds(F.dayofmonth(day) % 8 * 1000)})
    repeated.coalesce(1).write.parquet(f"{path}/order_line_feed.parquet")
    feeds.read_feed(spark, data_dir("odd"), feeds.CUSTOMER).write.parquet(f"{path}/customer_feed.parquet")
    return path


@pytest.mark.parametrize("table", TABLES)
def test_any_split_gives_the_same_table(spark, folder, tmp_path, table):
    whole = table(spark, folder, TableStore(spark, str(tmp_path / "whole")))
    store = TableStore(spark, str(tmp_path / "split"))
    sizes = []
    while not sizes or sizes[-1] != sizes[-2:-1]:
        split = table(spark, folder, store, batch_files=3, batches=1)  # each call stops after one batch
        sizes.append([split.read().count()])
        if split.state()["stamp"]:
            break
    assert len(sizes) > 2 and rows(split.read()) == rows(whole.read())
    if split.state()["log"]:
        assert len(split.state()["log"]) == len(sizes) and rows(split.read_log()) == rows(whole.read_log())
    before = split.state()
    assert table(spark, folder, store).state() == before  # nothing new, nothing done


def test_only_touched_buckets_are_rewritten(spark, folder, tmp_path):
    path, store = str(tmp_path / "feed"), TableStore(spark, str(tmp_path / "store"))
    lines = feeds.read_feed(spark, folder, feeds.ORDER_LINE)
    lines.write.parquet(f"{path}/order_line_feed.parquet")
    before = jobs.order_lines_current(spark, path, store).state()["buckets"]
    late = lines.where("order_id IS NOT NULL AND item_seq = '1'").limit(1).withColumns(
        {"landing_file": F.lit("later"), "landed_at": F.lit("2030-01-01").cast("timestamp"), "quantity": F.lit("7")})
    late.write.mode("append").parquet(f"{path}/order_line_feed.parquet")
    table = jobs.order_lines_current(spark, path, store)
    after = table.state()["buckets"]
    assert sum(before[b] != after[b] for b in before) == 1
    assert [r.quantity for r in table.read().where("source_file = 'later'").collect()] == [7]


def test_replaced_feed_is_read_anew(spark, folder, tmp_path):
    path, store = str(tmp_path / "feed"), TableStore(spark, str(tmp_path / "store"))
    lines = feeds.read_feed(spark, folder, feeds.ORDER_LINE)
    lines.write.parquet(f"{path}/order_line_feed.parquet")
    assert jobs.order_line_changes(spark, path, store).read_log().count() > 1
    lines.where("order_id IS NOT NULL").limit(1).write.mode("overwrite").parquet(f"{path}/order_line_feed.parquet")
    assert jobs.order_line_changes(spark, path, store).read_log().count() == 1
