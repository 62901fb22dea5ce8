"""Table writes: a table is never lost, whatever happens to a write."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from storeline import jobs
from storeline.sources.tables import SchemaConflict, TableStore
from tests.conftest import data_dir


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, root=str(tmp_path))


def values(df):
    return sorted(r[0] for r in df.collect())


def test_failed_write_leaves_rows_and_schema(spark, store):
    store.write(spark.range(3), "silver.t")
    broken = spark.range(5).select(F.when(F.col("id") > 3, F.raise_error(F.lit("stop")).cast("long"))
                                   .otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        store.write(broken, "silver.t")
    assert values(store.read("silver.t")) == [0, 1, 2]
    with pytest.raises(SchemaConflict):
        store.write(spark.range(1).withColumn("more", F.lit(1)), "silver.t", rule="strict")
    assert store.existing_schema("silver.t").fieldNames() == ["id"]


def test_table_is_rewritten_from_itself(spark, store):
    first = store.write(spark.range(3), "silver.t")
    second = store.write(store.read("silver.t").select((F.col("id") + 10).alias("id")), "silver.t")
    assert values(second) == values(store.read("silver.t")) == [10, 11, 12]
    assert values(first) == [0, 1, 2]
    assert values(spark.sql("SELECT id FROM silver.t")) == [10, 11, 12]


def test_unknown_table_is_an_error(store):
    assert store.existing_schema("silver.none") is None
    with pytest.raises(LookupError):
        store.read("silver.none")


def test_overlapping_jobs_both_finish(spark):
    folder = data_dir("sf0.001")
    with ThreadPoolExecutor(3) as pool:
        runs = [pool.submit(job, spark, folder)
                for job in (jobs.gold_dim_products, jobs.gold_dim_products, jobs.product_bundle_components)]
        results = [r.result() for r in runs]
    assert results[0].count() == results[1].count() > 0
    results[2].collect()


def test_restore_undoes_the_last_write(spark, store):
    store.write(spark.range(3), "silver.t")
    with pytest.raises(LookupError):
        store.restore("silver.t")
    store.write(spark.range(9).selectExpr("CAST(id AS string) AS other"), "silver.t", rule="replace")
    assert values(store.restore("silver.t")) == [0, 1, 2]
    assert store.read("silver.t").columns == ["id"]


def test_partitioned_tables_and_arrays_are_written_twice(spark, store):
    rows = spark.range(4).select("id", (F.col("id") % 2 == 0).alias("even"), F.array(F.lit("a")).alias("tags"))
    for _ in range(2):
        store.write(rows, "silver.t", partition_by=["even"])
    assert dict(store.read("silver.t").dtypes)["even"] == "boolean"
    with_nulls = rows.withColumn("tags", F.array(F.lit(None).cast("string")))
    assert sorted(map(tuple, store.write(with_nulls, "silver.t").collect())) == \
        [(i, i % 2 == 0, [None]) for i in range(4)]
    assert dict(spark.table("silver.t").dtypes) == dict(rows.dtypes)


def test_quarantine_runs_twice(spark):
    first, second = (jobs.quarantine_bad_order_lines(spark, data_dir("sf0.001")) for _ in range(2))
    assert first.count() == second.count() > 0
