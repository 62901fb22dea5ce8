"""Near-duplicate texts by SimHash fingerprints, compared in bit slices.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
Fingerprints that differ in few bits are linked. Candidates share all bits of some
blocks of the fingerprint: with ``radius`` differing bits at most, of
``radius + 2`` blocks at least two are equal, whatever they are. Within a bucket the bits are
stored in planes, one per bit position, so that one machine word compares 64 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.components import Forest, comparison_cells, component_labels, whole_cells
from storeline.llm.tables import id_and_text
from storeline.session import materialize

BITS = 64


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """The majority bits over the XXH64 hashes of all shingles of the text, with A-Z
    lower-cased and words parted by ASCII white space. A text with fewer words has
    one shingle; one without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    columns = [words[k:] for k in range(min(shingle_words, len(words)))]
    hashes = np.array([digest(b" ".join(s), seed) for s in zip(*columns)], "<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` of every text, as a signed long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.fromiter((fingerprint(t.as_buffer().to_pybytes(), shingle_words) for t in b.column("text")),
                                 np.uint64, len(b))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(compute, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def block_keys(column: str, radius: int) -> Column:
    """One key for each choice of blocks of which at least one choice is equal in any
    two fingerprints within the radius: all pairs of ``radius + 2`` blocks."""
    n = radius + 2
    bounds = [round(i * BITS / n) for i in range(n + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(bounds, bounds[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return F.array(*[F.xxhash64(F.lit(k), F.col(column).bitwiseAND(F.lit(signed(a | b))))
                     for k, (a, b) in enumerate(combinations(masks, 2))])


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row k holds bit k of every value, 64 values to a word."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    words = np.zeros((BITS, -(-packed.shape[1] // 8) * 8), np.uint8)
    words[:, :packed.shape[1]] = packed
    return words.view("<u8")


def shifted(planes: np.ndarray, by: int) -> np.ndarray:
    """Planes in which position i holds what position i + ``by`` held."""
    word, bit = divmod(by, 64)
    out = np.zeros_like(planes)
    keep = planes.shape[-1] - word
    out[..., :keep] = planes[..., word:] >> np.uint64(bit)
    if bit and keep > 1:
        out[..., :keep - 1] |= planes[..., word + 1:] << np.uint64(64 - bit)
    return out


def close_positions(planes: np.ndarray, by: int, active: np.ndarray, radius: int) -> np.ndarray:
    """Positions i, of those set in ``active``, whose value differs from that at i + ``by``
    in at most ``radius`` bits. Distances are counted for all at once in carry-save
    form: word k of the counter holds bit k of 64 distances. A distance over the
    radius leaves the active set, and counting ends when the set is empty."""
    other = shifted(planes, by)
    width = (radius + 1).bit_length()
    counter = [np.zeros_like(active) for _ in range(width)]
    for k in range(BITS):
        carry = (planes[k] ^ other[k]) & active
        for i in range(width):
            counter[i], carry = counter[i] ^ carry, counter[i] & carry
        # The counter never wraps: a distance is dropped as soon as it is radius + 1.
        over = active.copy()
        for i in range(width):
            over &= counter[i] if (radius + 1) >> i & 1 else ~counter[i]
        active = active & ~over
        if k % 8 == 7 and not active.any():
            return np.zeros(0, np.int64)
    return np.flatnonzero(np.unpackbits(active.view(np.uint8), bitorder="little"))


def links_in_cells(cells: np.ndarray, sides: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning set of links between the values of each cell, as positions. Rows are
    sorted by cell; two rows of one cell are compared by how far apart they stand."""
    n = len(cells)
    starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
    size = np.diff(np.concatenate([starts, [n]]))
    left = np.repeat(starts + size, size) - np.arange(n)  # rows from this one to its cell's end
    mixed = np.repeat(np.maximum.reduceat(sides, starts) > 0, size)
    rows, forest = np.arange(n), Forest(n)
    by = 1
    planes = bit_planes(values)
    while True:
        ahead = left[rows] > by
        if not ahead.any():
            break
        if by & (by - 1) == 0:  # now and then only keep rows of cells that still have pairs this far apart
            rows = rows[np.repeat(size, size)[rows] > by]
            planes = bit_planes(values[rows])
            ahead = left[rows] > by
        partner = np.minimum(np.arange(len(rows)) + by, len(rows) - 1)
        wanted = ahead & (~mixed[rows] | (sides[rows] != sides[rows[partner]]))
        active = np.zeros(planes.shape[1] * 8, np.uint8)
        packed = np.packbits(wanted, bitorder="little")
        active[:len(packed)] = packed
        hit = close_positions(planes, by, active.view("<u8"), radius)
        if len(hit):
            forest.join(rows[hit], rows[hit + by])
        by += 1
    roots = forest.roots()
    linked = np.flatnonzero(roots != np.arange(n))
    return linked, roots[linked]


def near_duplicates(docs: DataFrame, radius: int = 3, shingle_words: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (a signed long) and
    ``component_id``, the smallest id reachable over links between fingerprints that
    differ in at most ``radius`` bits.

    Equal fingerprints are compared once. NULL, empty and blank texts have
    fingerprint 0 and are linked like any other; a repeated row gives repeated rows
    in one component; an empty table gives none.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_cells(batches):
            values = t["fingerprint"].to_numpy()
            a, b = links_in_cells(t["cell"].to_numpy(), t["side"].to_numpy(), values.view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(values[a]), pa.array(values[b])], ["a", "b"])

    cells = comparison_cells(distinct.select("fingerprint"), block_keys("fingerprint", radius), "fingerprint")
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")
    groups = component_labels(links)
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"]) \
        .select("fingerprint", "first_id", "component")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    grouped = named.join(smallest, "component").select("fingerprint", "component_id")
    alone = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left_anti") \
        .select("fingerprint", F.col("first_id").alias("component_id"))
    return prints.join(grouped.unionByName(alone), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, radius: int = 3, shingle_words: int = 3, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that have the smallest id of their
    group of near duplicates; rows without an id come after all others. Of several rows
    with that id, the text with the smallest hash stays, once."""
    text = F.col(text_col)
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"),
                   F.xxhash64(text.isNull(), text).alias("content"))
    keyed = docs.select(F.struct("*").alias("doc"), key.alias("key"), text.alias("text"))
    groups = near_duplicates(keyed, radius, shingle_words, "key", "text")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return keyed.select("key", "doc").join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")
