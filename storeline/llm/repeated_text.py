"""Removal of byte strings that stand in a corpus more than once.

The method is that of suffix sorting by prefix doubling: strings get names, the name
of a longer string is built from those of its two parts, positions whose name is
unique drop out, and the others are named again over a greater length until that
reaches the threshold. Two things keep the rows few:

* Only sampled positions take part. Of all short strings (grams) inside a window of
  threshold length, the one with the least name is the window's anchor; equal windows
  have equal anchors. Windows in a row with one anchor form a run, one row.
* A run whose whole text stands elsewhere is settled at once. Windows are named one by
  one only in runs that share their gram, but not all of their text.

Where very many different runs share a gram, such as texts below one common header, Spark
names ever longer strings around it and counts them again, so the work stays in proportion
to the runs.

Names are 64-bit hashes, so among very many strings a few might be taken as equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.components import whole_cells
from storeline.llm.tables import id_and_text
from storeline.session import materialize

POSITION_BITS = 24
BLOCK_BYTES = 1 << 19


def _pair_names(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit name for each pair of names."""
    r = a * np.uint64(0xFF51AFD7ED558CCD)
    r ^= r >> np.uint64(32)
    r += b
    r *= np.uint64(0xC4CEB9FE1A85EC53)
    r ^= r >> np.uint64(29)
    return r


LETTER_NAMES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)


def string_names(data: np.ndarray, length: int) -> np.ndarray:
    """The name of the ``length`` bytes from every position on, by prefix doubling: the
    name of a string is that of the pair of its first and last parts."""
    names, known = LETTER_NAMES[data], 1
    while known < length:
        step = min(known, length - known)
        names, known = _pair_names(names[:len(names) - step], names[step:]), known + step
    return names


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from every position on."""
    known = 1
    while known < width:
        step = min(known, width - known)
        values, known = np.minimum(values[:len(values) - step], values[step:]), known + step
    return values


def anchored_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int,
                  gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start of every run in texts laid end to end, and the place and
    name of its gram. ``starts`` and ``ends`` bound the texts; no window crosses them."""
    names = string_names(data, gram)
    low = np.uint64(POSITION_BITS)
    keys = (names >> low << low) | np.arange(len(names), dtype=np.uint64)
    anchor = (sliding_minimum(keys, length - gram + 1) & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
    edges = np.zeros(len(anchor) + 1, np.int64)
    fits = ends - starts >= length
    np.add.at(edges, starts[fits], 1)
    np.add.at(edges, ends[fits] - length + 1, -1)
    inside = np.cumsum(edges[:-1]) > 0
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    new[starts[fits]] = True
    first = np.flatnonzero(new & inside)
    last = np.flatnonzero(np.append(new[1:] | ~inside[1:], True) & inside)
    return first, last, anchor[first], names[anchor[first]]


def text_blocks(texts: pa.StringArray) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts laid end to end in blocks: the bytes, and each text's bounds and index. A text
    longer than a block has one of its own."""
    held, index, size = [], [], 0

    def packed():
        ends = np.cumsum([len(t) for t in held])
        return b"".join(held), ends - [len(t) for t in held], ends, np.array(index)

    for i, text in enumerate(texts):
        raw = text.as_buffer().to_pybytes()
        if len(raw) > BLOCK_BYTES:
            yield raw, np.array([0]), np.array([len(raw)]), np.array([i])
            continue
        held.append(raw)
        index.append(i)
        size += len(raw)
        if size >= BLOCK_BYTES:
            yield packed()
            held, index, size = [], [], 0
    if held:
        yield packed()


def text_runs(texts: pa.StringArray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per block of texts: each run's gram name, the name of its whole text, the index of its text,
    the first window start in it, how far the gram lies behind that, and the number of windows."""
    for raw, starts, ends, index in text_blocks(texts):
        for at in range(0, max(1, len(raw) - length + 1), BLOCK_BYTES * 4):
            part = raw[at:at + BLOCK_BYTES * 4 + length - 1]
            if len(part) < length:
                continue
            first, last, anchors, grams = anchored_runs(np.frombuffer(part, np.uint8), np.maximum(starts - at, 0),
                                               np.minimum(ends - at, len(part)), length, gram)
            wholes = np.fromiter((xxhash.xxh3_64_intdigest(part[a:b + length])
                                  for a, b in zip(first.tolist(), last.tolist())), np.uint64, len(first))
            text = np.searchsorted(ends, first + at, "right")
            yield grams, wholes, index[text], first + at - starts[text], anchors - first, last - first + 1


def merge_intervals(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by the intervals; touching intervals are one run."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def shared_runs(runs: DataFrame, extra: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Runs (``gram``, ``whole``, ``row``, ``place``) that share their gram with others: those whose whole
    text stands elsewhere, and one run of each text where a gram has several texts. Of the latter
    ``copies`` says how many there are. ``extra`` columns are kept."""
    kept = ["row", "place", *extra]
    # Stored first, so that the join reads two plain shuffles and Spark can split a frequent gram.
    grams = materialize(runs.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("lo"),
                                                 F.max("whole").alias("hi")).where("n > 1").select("gram", "lo", "hi"))
    shared = materialize(runs.join(grams, "gram").select(
        *kept, "whole", F.when(F.col("lo") != F.col("hi"), F.col("gram")).alias("gram")))
    alike, mixed = shared.where("gram IS NULL"), shared.where("gram IS NOT NULL")
    kinds = materialize(mixed.groupBy("whole").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(*kept, "gram")).alias("first")))
    copied = mixed.join(kinds.where("copies > 1").select("whole"), "whole", "left_semi")
    return alike.select(*kept).unionByName(copied.select(*kept)), kinds.select("first.*", "copies")


def repeated_intervals(texts: DataFrame, length: int, gram: int, crowd: int = 50_000) -> DataFrame:
    """``row``, ``start`` and ``n``: of the text of that row, the ``n`` windows from
    ``start`` on also stand elsewhere. ``texts`` has columns ``row`` and ``text``.

    Runs of different texts under one gram are compared in one task, up to ``crowd`` of them. Where
    there are more, each run is cut into shorter ones, named by the longer string that all their
    windows share, and Spark counts those names in turn."""
    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = b.column("row").to_numpy()
            for grams, wholes, index, start, back, n in text_runs(b.column("text"), length, gram):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams.view(np.int64)), pa.array(wholes.view(np.int64)), pa.array(rows[index]),
                     pa.array(start << 24 | back << 12 | n)], ["gram", "whole", "row", "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for b in batches:
            for row, text, runs in zip(b.column("row").to_pylist(), b.column("text"), b.column("runs").to_pylist()):
                if row == before:  # a repeated row brings nothing new
                    continue
                before, raw = row, text.as_buffer().to_pybytes()
                places = [r["place"] for r in runs]
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array([row] * len(runs), pa.int64()), "place": pa.array(places, pa.int64()),
                    "cell": pa.array([r["gram"] for r in runs], pa.int64()),
                    "open": pa.array([r["open"] for r in runs], pa.bool_()),
                    "part": pa.array([raw[p >> 24:(p >> 24) + (p & 4095) + length - 1] for p in places], pa.binary())})

    def shorten(width: int):
        """Cuts runs so that their windows start at most ``width`` places apart, seen from the gram."""
        def cut_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                out = []
                for row, place, is_open, part in zip(*[b.column(c).to_pylist() for c in ("row", "place", "open", "part")]):
                    start, back, n = place >> 24, place >> 12 & 4095, place & 4095
                    for k in range((back - n + 1) // width, back // width + 1):
                        most, least = min(back, k * width + width - 1), max(back - n + 1, k * width)
                        first, count, common = back - most, most - least + 1, back - k * width
                        text = part[first:first + count + length - 1]
                        name = xxhash.xxh3_64_intdigest(part[common:common + length - width + 1], seed=k)
                        out.append((name, xxhash.xxh3_64_intdigest(text), row,
                                    start + first << 24 | most << 12 | count, is_open, text))
                if out:
                    names, wholes, *rest = zip(*out)
                    yield pa.RecordBatch.from_arrays(
                        [*[pa.array(np.array(x, np.uint64).view(np.int64)) for x in (names, wholes)],
                         *map(pa.array, rest)], ["gram", "whole", "row", "place", "open", "part"])
        return cut_again

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_cells(batches, min_rows=1 << 12):
            parts, place = t["part"].to_pylist(), t["place"].to_numpy()
            n = place & 4095
            begin = np.cumsum([0, *map(len, parts)])[:-1]
            names = string_names(np.frombuffer(b"".join(parts), np.uint8), length)
            run = np.repeat(np.arange(len(parts)), n)
            offset = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
            names = names[begin[run] + offset]
            order = np.argsort(names, kind="stable")
            same = names[order][1:] == names[order][:-1]
            hit = np.zeros(len(run), bool)
            hit[order] = np.append(same, False) | np.insert(same, 0, False)
            hit &= t["open"].to_numpy()[run]
            at = np.flatnonzero(hit)
            if len(at):
                new = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(run[at]) > 0)])
                firsts = at[new]
                counts = np.diff(np.append(np.flatnonzero(new), len(at)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(t["row"].to_numpy()[run[firsts]]),
                     pa.array(((place[run[firsts]] >> 24) + offset[firsts]) << 24 | counts)], ["row", "place"])

    def crowded(kinds: DataFrame) -> DataFrame:
        return materialize(kinds.groupBy(F.col("gram").alias("cell")).count().where(F.col("count") > crowd).select("cell"))

    def compared(parts: DataFrame) -> DataFrame:
        return parts.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "row long, place long")

    repeated, kinds = shared_runs(texts.mapInArrow(find_runs, "gram long, whole long, row long, place long"))
    wanted = kinds.groupBy("row").agg(F.collect_list(F.struct("place", "gram", (F.col("copies") == 1).alias("open"))).alias("runs"))
    parts = texts.join(wanted, "row").mapInArrow(cut, "row long, place long, cell long, open boolean, part binary")
    width, busy = length - gram + 1, crowded(kinds)
    while not busy.isEmpty():
        parts = materialize(parts)
        repeated = repeated.unionByName(compared(parts.join(busy, "cell", "left_anti")))
        width = -(-width // 4)
        again, kinds = shared_runs(parts.join(busy, "cell", "left_semi").mapInArrow(
            shorten(width), "gram long, whole long, row long, place long, open boolean, part binary"), ("open", "part"))
        repeated = repeated.unionByName(again.where("open").select("row", "place"))
        parts = kinds.select("row", "place", F.col("gram").alias("cell"), (F.col("open") & (F.col("copies") == 1)).alias("open"), "part")
        busy = crowded(kinds)
    repeated = repeated.unionByName(compared(parts))
    return repeated.select("row", F.shiftright("place", 24).alias("start"), F.col("place").bitwiseAND(F.lit(4095)).alias("n"))


def remove_repeated_text(docs: DataFrame, length: int = 200, gram: int = 64, id_col: str = "doc_id",
                         text_col: str = "text", with_text: bool = True,
                         crowd: int = 50_000) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts
    anywhere else in the corpus, the same text included.

    One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept_sha256`` of the remaining bytes and, unless ``with_text`` is
    off, these as ``kept`` (binary, since a cut can split a character). NULL texts count
    as empty. Texts shorter than ``length`` stay whole. A repeated row is a copy, so it
    loses all its text like other copies. An empty table gives no rows. ``crowd`` is how many
    different runs of windows one task compares; it doesn't change the result.
    """
    rows = id_and_text(docs, id_col, text_col).withColumn("row", F.xxhash64("doc_id", "text"))
    spans = repeated_intervals(rows.select("row", "text"), length, gram, crowd) \
        .groupBy("row").agg(F.collect_set(F.shiftleft("start", 12).bitwiseOR(F.col("n"))).alias("places"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for text, places in zip(b.column("text"), b.column("places")):
                raw = text.as_buffer().to_pybytes()
                if places.is_valid:
                    p = places.values.to_numpy()
                    first, last = merge_intervals(p >> 12, (p >> 12) + (p & 4095) + length - 1)
                    edges = [0, *np.stack([first, last], axis=1).ravel().tolist(), len(raw)]
                    kept = b"".join(raw[x:y] for x, y in zip(edges[::2], edges[1::2]))
                else:
                    first, kept = (), raw
                out.append((len(raw), len(raw) - len(kept), len(first), hashlib.sha256(kept).hexdigest(), kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), TYPES)] if out else [pa.array([], t) for t in TYPES]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), *columns[:len(names) - 1]], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * with_text
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, " \
             "kept_sha256 string" + ", kept binary" * with_text
    return rows.join(spans, "row", "left").select("doc_id", "text", "places").mapInArrow(remove, schema)


TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
