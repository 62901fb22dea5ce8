"""Checks of raw codes and columns: which brand a mistyped code means, and which columns
of a feed determine others."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.session import materialize

# Codes up to this length are compared by shortened copies, longer ones by their pieces.
SHORT_CODE = 24


def compared_form(code: str) -> Column:
    """A code without anything but ASCII letters and digits, upper-cased."""
    return F.upper(F.regexp_replace(code, "[^A-Za-z0-9]", ""))


def shortened(form: Column, most: int) -> Column:
    """The form and all that remains of it after deleting up to ``most`` characters. Two forms
    at most that far apart have one of these in common."""
    def without_one(s: Column) -> Column:
        places = F.when(F.length(s) > 0, F.sequence(F.lit(1), F.length(s))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))))

    found = F.array(form)
    for _ in range(most):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, without_one))))
    return found


def piece(form: Column, length: Column, i: int, parts: int, shift: int = 0) -> Column:
    """Part ``i`` of ``parts`` of a text of ``length``, read ``shift`` characters further on, marked by
    both numbers. With more parts than edits, one part stays whole and moves by no more than the edits."""
    start, end = F.floor(length * i / parts), F.floor(length * (i + 1) / parts)
    text = F.substring(form, (start + shift + 1).cast("int"), (end - start).cast("int"))
    return F.when(start + shift >= 0, F.concat_ws(":", length, F.lit(i), text))


def brand_code_repair(products: DataFrame, brands: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each product brand code that no brand has, the nearest brand within ``max_distance``
    edits. Only codes that share a shortened copy or a piece are compared."""
    known = brands.where("brand_code IS NOT NULL").select("brand_code").distinct()
    unmatched = materialize(products.where("brand_code IS NOT NULL").groupBy("brand_code")
                            .agg(F.count(F.lit(1)).alias("product_rows")).join(known, "brand_code", "left_anti"))
    forms = materialize(known.groupBy(compared_form("brand_code").alias("meant")).agg(F.min("brand_code").alias("named")))
    asked = materialize(unmatched.select(compared_form("brand_code").alias("form")).distinct())
    parts, near = max_distance + 1, range(-max_distance, max_distance + 1)
    form, meant, size = F.col("form"), F.col("meant"), F.length("form")
    short = [df.where(F.length(c) <= SHORT_CODE).select(c, F.explode(shortened(F.col(c), max_distance)).alias("key"))
             for df, c in ((asked, "form"), (forms, "meant"))]
    long_asked = asked.where(size > SHORT_CODE - max_distance).select("form", F.explode(F.array_distinct(F.array(*[
        piece(form, size + d, i, parts, shift) for d in near for i in range(parts) for shift in near]))).alias("key"))
    long_meant = forms.where(F.length("meant") > SHORT_CODE - max_distance).select("meant", F.explode(F.array(*[
        piece(meant, F.length("meant"), i, parts) for i in range(parts)])).alias("key"))
    pairs = short[0].join(short[1], "key").union(long_asked.join(long_meant, "key")).select("form", "meant").distinct()
    nearest = pairs.withColumn("distance", F.levenshtein("form", "meant")).where(F.col("distance") <= max_distance) \
        .join(forms, "meant").groupBy("form", "distance").agg(
            F.count(F.lit(1)).alias("candidates"), F.min("named").alias("named")) \
        .groupBy("form").agg(F.min(F.struct("distance", "candidates", "named")).alias("best"))
    return unmatched.withColumn("form", compared_form("brand_code")).join(nearest, "form", "left").select(
        "brand_code", "product_rows", F.col("best.distance").alias("distance"),
        F.coalesce("best.candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("best.candidates") == 1, F.col("best.named")).alias("suggested_code"))


# Columns with at most this many different values are counted without moving their rows.
FEW_VALUES = 5000


def kept_rows(key: int, others: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function of all rows with some values of column ``key``, which come first, and the values of the
    ``others``. It gives how many rows beyond one per value a rule keeps: their sum if the key
    determines another column, and for each value of the other if that determines the key."""
    def last_of_each(values: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((n, values))
        values, n = values[order], n[order]
        last = np.append(values[1:] != values[:-1], True)[:len(values)]
        return values[last], n[last]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[c.to_numpy() for c in b.columns] for b in batches if b.num_rows]
        if not held:
            return
        keys, *rest = (np.concatenate(c) for c in zip(*held))
        found = [(key, key, [None], [len(np.unique(keys))])]
        for j, values in zip(others, rest):
            _, first, n = np.unique(keys * np.int64(0x9E3779B97F4A7C1) + values, return_index=True, return_counts=True)
            first, n = first[n > 1], n[n > 1] - 1
            found.append((key, j, [None], [last_of_each(keys[first], n)[1].sum()]))
            found.append((j, key, *last_of_each(values[first], n)))
        for i, j, values, n in found:
            yield pa.RecordBatch.from_pydict({
                "i": pa.array([i] * len(n), pa.int32()), "j": pa.array([j] * len(n), pa.int32()),
                "value": pa.array(values, pa.int64()), "n": pa.array(n, pa.int64())})

    return count


def column_dependencies(feed: DataFrame, name: str, columns: list[str], few: int = FEW_VALUES,
                        block_rows: int = 250_000) -> DataFrame:
    """For every ordered pair of a feed's columns, the fewest rows to remove so that the first
    determines the second. Values are compared by 64-bit hashes.

    Each pair of columns is counted once, by the values of the one that has more of them. Rows are
    dealt into blocks by these values; only values in over a hundredth of the rows and columns with at most
    ``few`` values are counted where the rows lie. A rule keeps one row per value and further rows only
    where two values stand together again, so little else is passed on."""
    numbers = range(len(columns))
    hashed = feed.select(*[F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.xxhash64(c)).alias(f"h{i}")
                           for i, c in enumerate(columns)])
    total, *known = hashed.agg(F.count(F.lit(1)), *[F.approx_count_distinct(f"h{i}") for i in numbers],
                               *[F.expr(f"approx_top_k(h{i}, 200)") for i in numbers]).first()
    sizes, tops = known[:len(columns)], known[len(columns):]
    ranked = sorted(numbers, key=lambda i: -sizes[i])
    here, parts = [], []
    for at, i in enumerate(ranked):
        own, others = F.col(f"h{i}"), ranked[at + 1:]
        pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), own.alias("a"),
                                   (F.lit(0).cast("long") if i == j else F.col(f"h{j}")).alias("b")) for j in (i, *others)])
        if sizes[i] <= few:
            here.append(pairs)
            continue
        common = own.isin([r["item"] for r in tops[i] if r["count"] * 100 > total])
        here.append(F.when(common, pairs).otherwise(F.slice(pairs, 1, 0)))
        parts.append(hashed.where(~common).select(own, *[f"h{j}" for j in others])
                     .repartition(-(-total // block_rows), own)
                     .mapInArrow(kept_rows(i, others), "i int, j int, value long, n long"))
    same = F.col("i") == F.col("j")
    counted = hashed.select(F.inline(F.concat(*here))).groupBy("i", "j", "a", "b").agg(F.count(F.lit(1)).alias("n")) \
        .where(same | (F.col("n") > 1))
    more = F.when(same, 1).otherwise(F.col("n") - 1).alias("n")
    sides = F.array(F.struct("i", "j", F.col("a").alias("value"), more),
                    F.struct(F.col("j").alias("i"), F.col("i").alias("j"), F.col("b").alias("value"), more))
    parts.append(counted.select(F.inline(F.when(same, F.slice(sides, 1, 1)).otherwise(sides))))
    kept = {(r["i"], r["j"]): r["n"] for r in reduce(DataFrame.unionByName, parts).groupBy("i", "j", "value")
            .agg(F.when(F.col("value").isNull(), F.sum("n")).otherwise(F.max("n")).alias("n"))
            .groupBy("i", "j").agg(F.sum("n").alias("n")).collect()}
    rows = []
    for i, j in permutations(numbers, 2):
        values = kept.get((i, i), 0)
        broken = total - values - kept.get((i, j), 0)
        rows.append((name, columns[i], columns[j], values, broken, broken / total if total else None))
    return feed.sparkSession.createDataFrame(rows, "feed string, determinant string, dependent string, "
                                                   "determinant_values long, breaking_rows long, error_rate double")
