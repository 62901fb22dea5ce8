"""Itemsets, dependencies, repaired codes, repurchases, price response and unusual days
against brute force or results worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
import unicodedata
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest

from storeline import jobs
from storeline.plans import behaviour, codes, copurchase, profiling
from storeline.sources import feeds
from tests.conftest import data_dir


def day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(n)


def test_itemsets_equal_brute_force(spark):
    rng = random.Random(3)
    baskets = [set(rng.choices("abcdefgh", weights=range(8, 0, -1), k=rng.randrange(1, 9))) for _ in range(60)]
    lines = [(str(i), p) for i, b in enumerate(baskets) for p in b for _ in range(2)] + [(None, "a"), ("x", None)]
    found = {s: n for k in range(3, 9) for s in combinations("abcdefgh", k)
             if (n := sum(set(s) <= b for b in baskets)) >= 3}
    want = {s: n for s, n in found.items() if not any(set(s) < set(t) and m == n for t, m in found.items())}
    got = copurchase.basket_itemsets(spark.createDataFrame(lines, "order_id string, product_id string")).collect()
    assert {tuple(r.products): r.orders for r in got} == want and len(got) == len(want)
    for r in got:
        expected = math.prod(sum(p in b for b in baskets) / 60 for p in r.products)
        assert (r.set_size, r.support) == (len(r.products), r.orders / 60)
        assert r.lift == pytest.approx(r.support / expected)
    assert copurchase.basket_itemsets(spark.createDataFrame([], "order_id string, product_id string")).collect() == []


def test_itemset_trees_are_shared_out_by_feed_length(spark, monkeypatch):
    shares, mine = [], copurchase.FPGrowth
    monkeypatch.setattr(copurchase, "FPGrowth", lambda **named: shares.append(named["numPartitions"]) or mine(**named))
    lines = spark.createDataFrame([(str(i), p) for i in range(30) for p in "abcd"], "order_id string, product_id string")
    few, many = (copurchase.basket_itemsets(lines, tree_items=n).collect() for n in (1000, 10))
    assert shares == [8, 12] and few == many and len(few) == 1


def test_dependencies_equal_brute_force(spark):
    folder = data_dir("odd")
    got = {(r.feed, r.determinant, r.dependent): r for r in jobs.column_dependencies(spark, folder).collect()}
    assert len(got) == 336
    for spec in (feeds.CATEGORY, feeds.BRAND, feeds.PRODUCT, feeds.CALENDAR):
        rows = [[repr(v) for v in r] for r in feeds.read_feed(spark, folder, spec).select(*spec.data_columns).collect()]
        for (i, a), (j, b) in permutations(enumerate(spec.data_columns), 2):
            most = {}
            for (value, _), n in Counter((r[i], r[j]) for r in rows).items():
                most[value] = max(most.get(value, 0), n)
            r = got[spec.name, a, b]
            breaking = len(rows) - sum(most.values())
            assert (r.determinant_values, r.breaking_rows, r.error_rate) == (len(most), breaking, breaking / len(rows))
    empty = codes.column_dependencies(spark.createDataFrame([], "a int, b int"), "none", ["a", "b"]).collect()
    assert [tuple(r) for r in empty] == [("none", "a", "b", 0, 0, None), ("none", "b", "a", 0, 0, None)]


@pytest.mark.parametrize("few, block_rows", [(0, 100), (20, 1000), (5000, 1000)])
def test_dependencies_dealt_by_value_equal_brute_force(spark, few, block_rows):
    rng = random.Random(few)
    rows = [(i // 2, rng.choice([None, 1, rng.randrange(400)]), rng.randrange(150), rng.randrange(3)) for i in range(3000)]
    feed = spark.createDataFrame(rows, "a int, b int, c int, d int")
    got = codes.column_dependencies(feed, "made up", [*"abcd"], few, block_rows).collect()
    for r, (i, j) in zip(got, permutations(range(4), 2), strict=True):
        most = {}
        for (value, _), n in Counter((x[i], x[j]) for x in rows).items():
            most[value] = max(most.get(value, 0), n)
        assert (r.determinant, r.dependent) == ("abcd"[i], "abcd"[j])
        assert (r.determinant_values, r.breaking_rows) == (len(most), len(rows) - sum(most.values()))


def test_values_that_stand_together_once_are_not_passed_on():
    values = np.arange(1000, dtype="int64")
    out = pa.Table.from_batches(codes.kept_rows(0, [1])(iter([pa.RecordBatch.from_arrays([pa.array(values)] * 2, ["a", "b"])])))
    assert out.num_rows <= 2


def test_formats_are_worked_out_on_few_texts(spark):
    texts = ["2024-03-05", "1999-12-31", "SAVE10", "BOOK25", "ÉTÉ20", "Étés20", "éTé 1", "", None]
    plain = spark.createDataFrame([(t,) for t in texts], "t string").select("t", profiling.plain_letters("t").alias("p"))
    assert plain.select("p").distinct().count() == 7
    assert plain.where(~profiling.text_format("t").eqNullSafe(profiling.text_format("p"))).count() == 0


def edits(a, b):
    """Edit distance by the usual table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_repaired_codes_equal_brute_force(spark, most):
    rng = random.Random(most)
    names = ["", "A", "AB"] + ["".join(rng.choices("ABC1", k=k)) for k in (3, 4, 5, 5, 6, 22, 23, 24, 25, 26, 40, 300)]

    def bent(s):
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(s) + 1)
            s = s[:i] + rng.choice(["", "X", "B"]) + s[i + rng.randrange(2):]
        return s

    asked = {bent(n) for n in names for _ in range(8)} - set(names)
    brands = spark.createDataFrame([(n,) for n in names * 2] + [(None,)], "brand_code string")
    products = spark.createDataFrame([(a,) for a in asked] + [(None,), ("AB",)], "brand_code string")
    got = {r.brand_code: r for r in codes.brand_code_repair(products, brands, most).collect()}
    assert set(got) == asked
    for a in asked:
        far = {n: edits(a, n) for n in set(names)}
        least = min(far.values())
        near = [n for n in far if far[n] == least <= most]
        assert tuple(got[a])[1:] == (1, least if near else None, len(near), near[0] if len(near) == 1 else None), a


def test_customers_still_waiting_count_for_as_long_as_they_were_seen(spark):
    # One buys again after 10 days, one after 20, one waits since 15 days, one since day 30, the last.
    days = {"a": (0, 10), "b": (0, 20), "c": (15,), "d": (30,)}
    lines = [(c, day(n), 1) for c, ns in days.items() for n in ns] + [("a", day(0), 2), (None, day(1), 1), ("c", day(29), -1)]
    got = behaviour.repurchase_curves(spark.createDataFrame(lines, "customer_id string, dt date, quantity int"))
    # After 10 days one of three buys; after 20 days the one who is left does.
    assert [tuple(r) for r in got.orderBy("days").collect()] == [
        (1, 10, 3, 1, pytest.approx(1 / 3)), (1, 20, 1, 1, pytest.approx(1.0))]


def test_known_price_slopes_are_recovered(spark):
    rng, lines = random.Random(1), []
    for product, slope in (("steep", -2.0), ("flat", 0.0), ("new", None)):
        for n in range(300 if slope is not None else 1):
            price = rng.uniform(50, 200)
            units = round(1e6 * price ** slope) if slope is not None else 5
            lines.append((product, day(n), units, price, " inr"))
    products = spark.createDataFrame([("steep", "A"), ("new", "A"), ("flat", None)], "product_id string, category_code string")
    df = spark.createDataFrame(lines, "product_id string, dt date, quantity int, unit_price double, unit_price_currency string")
    got = {r.product_id: r for r in behaviour.price_response(df, products).collect()}
    assert got["steep"].slope == pytest.approx(-2, abs=0.01) and abs(got["flat"].slope) < 0.01
    assert got["new"].slope == got["new"].category_slope == pytest.approx(-2, abs=0.01)


def test_planted_days_stand_out_and_few_others(spark):
    rng = random.Random(5)
    planted = {("web", 60): 40_000, ("web", 200): 0, (None, 100): 90_000}
    sales = [(c, day(n), planted.get((c, n), round(10_000 + 2000 * (n % 7) + rng.gauss(0, 500))))
             for c in ("web", None) for n in range(365)]
    sales = [s for s in sales if s[2]] + [("dead", day(3), 5)]
    calendar = spark.createDataFrame([(day(n),) for n in range(-5, 400)] + [(None,), (day(3),)], "date date")
    rows = behaviour.sales_anomalies(spark.createDataFrame(sales, "channel string, dt date, revenue_inr long"), calendar).collect()
    assert len(rows) == 730 and {r.channel for r in rows} == {"web", None}
    found = {(r.channel, (r.dt - day(0)).days) for r in rows if r.is_anomaly}
    assert set(planted) <= found and len(found) <= 8


def shape(text):
    """A text's format, character by character."""
    out = ""
    for c in text or "":
        sign = "9" if c in "0123456789" else "A" if unicodedata.category(c) == "Lu" else "a" if c.isalpha() else c
        if sign not in "Aa" or not out.endswith(sign):
            out += sign
    return None if text is None else out


def test_formats_equal_a_plain_count(spark):
    folder = data_dir("odd")
    got = {(r.feed, r.column_name, r.format): tuple(r)[3:] for r in jobs.raw_format_profile(spark, folder).collect()}
    failures = {(r.table_name, r.column_name): r.failures for r in jobs.parse_failure_report(spark, folder).collect()}
    want = {}
    for spec in feeds.ALL_FEEDS:
        names = [f.name for f in spec.data.fields if f.dataType.simpleString() == "string"]
        for *values, file in feeds.read_feed(spark, folder, spec).select(*names, spec.lineage[0]).collect():
            for name, value in zip(names, values):
                want.setdefault((spec.name, name, shape(value)), []).append(file)
    assert {k: v[:3] for k, v in got.items()} == {k: (len(f), min(f), max(f)) for k, f in want.items()}
    lost = Counter()
    for (feed, column, _), v in got.items():
        if v[3] is not None:
            lost[feed, column] += v[3]
    assert dict(lost) == failures
