"""CSV feeds round trip (dirt kept, lineage from the file) and SQL over named frames."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from storeline.operators.sql import sql_over_views
from storeline.plans import dimensions as dims
from storeline.plans.bronze import bronze_table
from storeline.sources import feeds


def test_csv_feed_keeps_spaces_and_file_lineage(spark):
    folder = tempfile.mkdtemp(prefix="storeline-csv-")
    path = os.path.join(folder, "brands_part1.csv")
    with open(path, "w") as out:
        out.write("brand_code,brand_name,category_code\n")
        out.write(" BR-042!,Acme,BOOKS\n")
        out.write("br_007@,,toy\n")
        out.write("BR9,Extra,GROCERY,unexpected\n")
    df = feeds.read_csv_feed(spark, os.path.join(folder, "*.csv"), feeds.BRAND)
    rows = sorted(df.collect(), key=lambda r: r.brand_code)
    assert [r.brand_code for r in rows] == [" BR-042!", "BR9", "br_007@"]
    assert rows[2].brand_name is None and {r.source_file for r in rows} == {"brands_part1.csv"}
    full = feeds.read_csv_feed(spark, os.path.join(folder, "*.csv"), feeds.BRAND, lineage_path=True)
    assert full.first().source_file.endswith("/brands_part1.csv")
    silver = dims.silver_brands(bronze_table(df, feeds.BRAND)).collect()
    assert sorted(r.brand_code for r in silver) == [" BR042", "BR9", "br007"]
    assert sorted(r.category_code for r in silver) == ["BKS", "GRCY", "toy"]


def test_sql_over_views(spark):
    a = spark.createDataFrame([("x", 1), ("y", 2)], "k string, v int")
    b = spark.createDataFrame([("x", "X")], "k string, name string")
    out = sql_over_views(spark, "WITH j AS (SELECT a.k, v, name FROM a LEFT JOIN b USING (k)) "
                                "SELECT k, v, coalesce(name, 'Not Available') AS name FROM j", a=a, b=b)
    assert sorted(tuple(r) for r in out.collect()) == [("x", 1, "X"), ("y", 2, "Not Available")]
    assert out.select(F.sum("v")).first()[0] == 3
