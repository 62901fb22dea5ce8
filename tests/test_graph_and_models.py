"""Graph operators against brute force, approximate reports against exact counts,
and the modelling jobs against held-out data."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from storeline import jobs
from storeline.plans import orders
from storeline.sources import feeds
from tests.conftest import data_dir


def brute_pairs(baskets, min_count):
    by_basket = {}
    for b, item in baskets:
        if b is not None and item is not None:
            by_basket.setdefault(b, set()).add(item)
    counts = Counter()
    for items in by_basket.values():
        for a, c in itertools.combinations(sorted(items), 2):
            counts[(a, c)] += 1
    return {k: v for k, v in counts.items() if v >= min_count}


def components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


def test_top_ties_and_approximate_reports(spark):
    folder = data_dir("sf0.01")
    current = orders.current_order_lines(feeds.read_feed(spark, folder, feeds.ORDER_LINE))
    exact = {r.dt: r.n for r in current.where("dt IS NOT NULL").groupBy("dt")
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx = jobs.approx_daily_active_customers(spark, folder).collect()
    assert {r.dt for r in approx} == set(exact)
    for r in approx:
        n = exact[r.dt]
        assert abs(r.active_customers - n) <= max(0.05 * n, 0 if n >= 100 else 3)
    priced = orders.priced_lines(current).where("net_amount_inr IS NOT NULL")
    values = {}
    for r in priced.select("channel", "net_amount_inr").collect():
        values.setdefault(r.channel, []).append(r.net_amount_inr)
    for r in jobs.approx_net_amount_quantiles(spark, folder).collect():
        vals = sorted(values[r.channel])
        n = len(vals)
        assert r.lines == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
