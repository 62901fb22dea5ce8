"""Bucketed comparison and grouping shared by the near-duplicate operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.session import materialize


def comparison_cells(rows: DataFrame, keys: Column, id_col: str, max_rows: int = 4096) -> DataFrame:
    """``rows`` copied to every cell in which they must be compared, as columns
    ``cell`` (a hash that names the cell), ``side`` and ``table`` (which key put them there).

    ``keys`` is an array of 64-bit bucket keys; two rows are to be compared if they
    share a key. Buckets of one row have no cell. A bucket of more than ``max_rows``
    rows is cut into parts by a hash of the id, with one cell for each part (side 0
    only) and for each pair of parts (sides 0 and 1), so no cell holds much more than
    twice ``max_rows`` rows and no pair is missed or compared twice in a bucket.
    """
    keyed = rows.select("*", F.posexplode(keys).alias("_table", "_key"))
    parts = F.ceil(F.col("_size") / F.lit(max_rows)).cast("int")
    # Stored first, so that the join reads two plain shuffles and Spark can split a large bucket.
    sizes = materialize(keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
                        .select("_key", parts.alias("_parts")))
    part = F.pmod(F.xxhash64(F.lit("part"), id_col), F.col("_parts")).cast("int")
    placed = keyed.join(sizes, "_key").withColumn("_part", part)
    other = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    cell = F.xxhash64("_key", F.least("_part", "_other"), F.greatest("_part", "_other"))
    return placed.withColumn("_other", other).select(
        *rows.columns, cell.alias("cell"), (F.col("_part") > F.col("_other")).cast("int").alias("side"),
        F.col("_table").alias("table"))


def whole_cells(batches: Iterator[pa.RecordBatch], min_rows: int = 1 << 15) -> Iterator[pa.Table]:
    """Batches sorted by ``cell``, regrouped so that each table holds whole cells and
    about ``min_rows`` rows or a single larger cell."""
    held: list[pa.RecordBatch] = []
    for b in batches:
        cells = b.column("cell").to_numpy()
        if held and sum(map(len, held)) >= min_rows:
            last = held[-1].column("cell")[-1].as_py()
            cut = int(np.argmax(cells != last)) if (cells != last).any() else len(b)
            if cut < len(b):
                yield pa.Table.from_batches([*held, b.slice(0, cut)])
                held, b = [], b.slice(cut)
        if len(b):
            held.append(b)
    if held:
        yield pa.Table.from_batches(held)


class Forest:
    """Union-find over positions 0..n-1, joining to the smallest position."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self) -> np.ndarray:
        """The root of every position."""
        p = self.parent
        while (p[p] != p).any():
            p = p[p]
        self.parent = p
        return p

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join every ``a[i]`` with ``b[i]``."""
        while True:
            p = self.roots()
            x, y = p[a], p[b]
            apart = x != y
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            lo, hi = np.minimum(x[apart], y[apart]), np.maximum(x[apart], y[apart])
            np.minimum.at(self.parent, hi, lo)


def component_labels(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable over ``links`` (``a``,
    ``b``), for every node on a link.

    Alternates two steps until no link changes: every node's larger neighbours are
    linked to its smallest neighbour, then its smaller ones. Links only shrink
    towards stars around the smallest nodes, in a number of rounds that grows with
    the logarithm of the table. Each step sends a node its smallest neighbour by a
    join, so a node with very many links is never gathered in one task.
    """
    def hop(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        side = both.where("b > a") if larger else both.where("b <= a")
        moved = side.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not larger:
            moved = moved.unionByName(least.select("a", F.col("m").alias("b")))
        return moved.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    check = F.struct(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"))
    before = edges.agg(check).first()[0]
    while True:
        edges = materialize(hop(materialize(hop(edges, True)), False))
        after = edges.agg(check).first()[0]
        if after == before:
            break
        before = after
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
