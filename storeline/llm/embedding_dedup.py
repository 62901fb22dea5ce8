"""Near-duplicate embeddings by binary codes with confidence bounds.

A random rotation spreads a unit vector evenly over its components, so their signs
keep most of its direction. Each vector stores its sign code with one correction
factor, the code's inner product with the rotated vector. Dividing by that factor
makes code-based inner products unbiased estimates, with a known error bound: pairs
whose upper bound lies below the threshold are dropped, and the rest are computed
exactly. Signs of further rotations give the buckets in which vectors meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.components import Forest, comparison_cells, component_labels, whole_cells
from storeline.session import materialize

ERROR_WIDTH = 3.0  # standard errors in the confidence bound
BLOCK = 256


@lru_cache(maxsize=64)
def rotation(size: int, number: int) -> np.ndarray:
    """A random orthogonal matrix, the same on every machine for the same arguments."""
    q, r = np.linalg.qr(np.random.default_rng([size, number]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def bucket_keys(unit: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """One bucket number per vector and table: ``bits`` signs of rotated components."""
    size = unit.shape[1]
    signs = np.hstack([unit @ rotation(size, 1 + k).T > 0 for k in range(-(-bits * tables // size))])
    grouped = signs[:, :bits * tables].reshape(len(unit), tables, bits)
    return grouped @ (1 << np.arange(bits, dtype=np.int64))


def plan_buckets(vectors: int, threshold: float, per_bucket: int, recall: float) -> tuple[int, int]:
    """Signs per bucket and tables, so that an even table has ``per_bucket`` vectors to
    a bucket and a pair exactly at the threshold meets with probability ``recall``."""
    bits = min(40, max(4, math.ceil(math.log2(max(2.0, vectors / per_bucket)))))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(1 - recall) / math.log(1 - same)))


def unit_vectors(values: pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length as unit vectors in double precision."""
    flat = values.combine_chunks()
    m = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    m = m / np.abs(m).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def linked_pairs(unit: np.ndarray, sides: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of all pairs of one cell with a cosine of at least ``threshold``, in blocks."""
    n, size = unit.shape
    rotated = unit @ rotation(size, 0).T
    codes = np.where(rotated > 0, 1.0, -1.0) / math.sqrt(size)
    factor = np.einsum("ij,ij->i", codes, rotated)
    error = ERROR_WIDTH * np.sqrt(np.maximum(0, 1 - factor ** 2)) / factor / math.sqrt(max(1, size - 1))
    codes32, rotated32 = codes.astype(np.float32), rotated.astype(np.float32)
    mixed = sides.any()
    for at in range(0, n, BLOCK):
        end = min(n, at + BLOCK)
        near = rotated32[at:end] @ codes32[at:].T / factor[at:] + error[at:] >= threshold - 1e-5
        near &= np.arange(at, end)[:, None] < np.arange(at, n)
        if mixed:
            near &= sides[at:end, None] != sides[at:]
        columns = np.flatnonzero(near.any(axis=0))
        if len(columns):
            i, j = np.nonzero(near[:, columns] & (unit[at:end] @ unit[at + columns].T >= threshold))
            yield at + i, at + columns[j]


def near_duplicate_vectors(table: DataFrame, threshold: float = 0.9, id_col: str = "vec_id",
                           vector_col: str = "embedding", per_bucket: int = 256, recall: float = 0.99) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors at a cosine of at
    least ``threshold``), ``component_id`` (the smallest id reachable over links) and
    ``kept`` (whether that is its own).

    No pair below the threshold is linked. A pair at it is found with probability
    ``recall``, a closer one more surely. NULL and zero vectors, and those with NULL or
    non-finite components, link with nothing, nor do vectors of different lengths.
    Equal vectors are compared once, and a repeated row links with its copies. An
    empty table gives no rows.
    """
    # Adding zero turns -0.0 into 0.0, so that equal vectors have equal keys.
    vectors = table.select(F.col(id_col).alias("vec_id"),
                           F.transform(vector_col, lambda x: x.cast("double") + F.lit(0.0)).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False))
    distinct = materialize(vectors.where(usable).groupBy("v").agg(F.min("vec_id").alias("node"),
                                                                  F.count(F.lit(1)).alias("copies")))
    bits, tables = plan_buckets(distinct.count(), threshold, per_bucket, recall)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes = np.diff(b.column("v").offsets.to_numpy())
            for size in np.unique(sizes):
                part = b.filter(pa.array(sizes == size))
                found = bucket_keys(unit_vectors(pa.chunked_array([part.column("v")])), bits, tables)
                names = found + (np.arange(tables) << 40) + (int(size) << 50)
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), part.column("copies"), part.column("v"),
                     pa.array(list(names), pa.list_(pa.int64()))], ["node", "copies", "v", "keys"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_cells(batches, min_rows=1 << 12):
            cells = t["cell"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
            for start, end in zip(starts, [*starts[1:], len(cells)]):
                part = t.slice(start, end - start)
                unit, copies = unit_vectors(part["v"]), part["copies"].to_numpy()
                own, met = part["table"][0].as_py(), bucket_keys(unit, bits, tables)
                forest, links = Forest(len(unit)), np.zeros(len(unit), np.int64)
                for i, j in linked_pairs(unit, part["side"].to_numpy(), threshold):
                    first = ~(met[i, :own] == met[j, :own]).any(axis=1)  # not met in an earlier table
                    i, j = i[first], j[first]
                    np.add.at(links, i, copies[j])
                    np.add.at(links, j, copies[i])
                    forest.join(i, j)
                hit = np.flatnonzero(links)
                nodes = part["node"].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(nodes[hit]), pa.array(nodes[forest.roots()[hit]]),
                                                  pa.array(links[hit])], ["a", "b", "links"])

    keyed = distinct.mapInArrow(keys, "node long, copies long, v array<double>, keys array<long>")
    cells = comparison_cells(keyed, F.col("keys"), "node").drop("keys")
    found = materialize(cells.repartition("cell").sortWithinPartitions("cell")
                        .mapInArrow(compare, "a long, b long, links long"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = component_labels(found.select("a", "b"))
    named = distinct.join(counts, "node", "left").join(groups, "node", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    own_key = F.when(usable, F.col("v"))
    out = vectors.withColumn("v", own_key).join(named, "v", "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
