"""Erasing customers from every stored table."""

from __future__ import annotations

from collections import Counter

import pytest

from storeline import jobs
from storeline.sources.tables import TableStore
from tests.conftest import data_dir

WHOLE = ["bronze.customers", "silver.customers", "gold.dim_customers", "bronze.order_items", "silver.order_items",
         "gold.fact_order_items", "gold.fact_orders", "quality.order_line_quarantine"]
MERGED = [jobs.customers_current, jobs.customer_versions, jobs.order_lines_current]


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def tables(spark, folder, store):
    return [store.read(t) for t in WHOLE] + [t(spark, folder, store).read() for t in MERGED]


def rows(df, ids=(), about_customers=False):
    """All rows as the erasure of ``ids`` should leave them."""
    out = Counter()
    for r in df.collect():
        r = r.asDict()
        if r["customer_id"] in ids:
            if about_customers:
                continue
            r["customer_id"] = None
        out[str(sorted(r.items()))] += 1
    return out


def test_listed_customers_are_gone_and_nothing_else_changes(spark, folder, tmp_path):
    store = TableStore(spark, str(tmp_path))
    jobs.build_customer_tables(spark, folder, store)
    ids = {r[0] for r in store.read("bronze.customers").select("customer_id").distinct().collect() if r[0] and r[0][-1] in "27"}
    about = [True] * 3 + [False] * 5 + [True, True, False]
    want = [rows(df, ids, a) for df, a in zip(tables(spark, folder, store), about)]
    listed = spark.createDataFrame([(i,) for i in ids] * 2, "customer_id string")
    first = jobs.customer_erasure(spark, folder, listed, store).collect()
    assert [rows(df) for df in tables(spark, folder, store)] == want
    assert all(r.rows_before - r.removed == r.rows_after for r in first)
    assert {r.table_name for r in first if r.removed} == {
        "bronze_customers", "silver_customers", "gold_dim_customers", "customer_upsert_latest", "customer_history_scd2"}
    assert sum(r.anonymised > 0 for r in first) >= 5
    again = jobs.customer_erasure(spark, folder, listed, store).collect()
    assert all(r.removed == r.anonymised == 0 and r.rows_before == r.rows_after for r in again)


def test_trial_run_leaves_other_jobs_alone(spark, folder):
    before = rows(jobs.customer_upsert_latest(spark, folder))
    assert jobs.customer_erasure(spark, folder).count() == 11
    assert rows(jobs.customer_upsert_latest(spark, folder)) == before
