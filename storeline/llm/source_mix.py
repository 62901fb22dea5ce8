"""Mix a corpus to target source weights by Poisson replication.

A source's repetition rate is its target share of the corpus over its present
share. Every document draws how often it appears from a Poisson distribution with
that mean, by inverting it at a uniform number hashed from its id and a seed. So
draws are independent of partitioning and repeat exactly after a lost executor.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.session import materialize


def uniform(seed: int, *columns: str) -> Column:
    """A number in [0, 1) from a hash of the columns and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def poisson_cdf(rate: float) -> tuple[int, list[float]]:
    """The first count k that a uniform number of 53 bits can reach, and P(count <= k) from there
    until the next term no longer changes it: some ten standard deviations on each side of the rate.

    Terms are taken from their logarithm, so large rates don't underflow."""
    out, total, first = [], 0.0, max(0, int(rate - 10 * math.sqrt(rate)) - 10)
    k = first
    while k <= rate or total < 1.0:
        term = math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate > 0 else float(k == 0)
        if k > rate and total + term == total:
            break
        total += term
        out.append(min(total, 1.0))
        k += 1
    return first, out


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5,
                 source_col: str = "source", size_col: str = "n_chars") -> DataFrame:
    """``source`` with its total ``size``, target ``share`` and repetition ``rate``.

    With ``weights`` the shares follow them and unnamed sources get nothing;
    otherwise a share is proportional to the source's size to the power of
    ``smoothing``, which lifts small sources. The mixed corpus has the size of the
    given one. A NULL source is a source of its own; a NULL or negative size counts
    as zero, and a source of size zero has rate 1.
    """
    size = F.greatest(F.coalesce(F.col(size_col), F.lit(0)), F.lit(0)).cast("double")
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(smoothing))
    else:
        weight = F.lit(0.0)
        for name, w in weights.items():
            weight = F.when(F.col("source") == name, F.lit(float(w))).otherwise(weight)
    weighted = materialize(sizes.withColumn("weight", F.when(F.col("size") > 0, weight).otherwise(0.0)))
    total = weighted.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    all_size, all_weight = total["size"] or 1.0, total["weight"] or 1.0
    share = F.col("weight") / F.lit(all_weight)
    return weighted.select("source", "size", share.alias("share"),
                           F.when(F.col("size") > 0, share * F.lit(all_size) / F.col("size"))
                           .otherwise(1.0).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5, seed: int = 17,
                id_col: str = "doc_id", source_col: str = "source", size_col: str = "n_chars",
                copy_col: str | None = "copy", max_broadcast_sources: int = 100_000, salts: int = 64) -> DataFrame:
    """All columns of ``docs``, each row as often as drawn, in a global random order;
    ``copy_col`` numbers a row's copies from 0 (None leaves it out)
    and replaces a column of that name.

    Rows with the same id and source draw the same count; rows without an id do so only
    if all their columns are equal. Rates are joined by
    broadcast while there are at most ``max_broadcast_sources`` sources; beyond that
    the rates are repeated ``salts`` times, so that no source meets in one task. An
    empty table gives no rows.
    """
    cdf = F.udf(poisson_cdf, "first int, cdf array<double>", useArrow=False)
    rates = materialize(source_rates(docs, weights, smoothing, source_col, size_col).select("source", cdf("rate").alias("drawn")))
    # The document travels as one value, so its columns can't clash with those added here.
    keyed = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("of"), F.col(id_col).alias("id"),
                        F.when(F.col(id_col).isNull(), F.xxhash64(F.to_json(F.struct("*")))).alias("content")) \
        .withColumn("u", uniform(seed, "id", "of", "content"))  # a NULL leaves a hash as it is
    same = F.col("of").eqNullSafe(F.col("source"))
    if rates.count() <= max_broadcast_sources:
        drawn = keyed.join(F.broadcast(rates), same)
    else:
        salted = rates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        own_salt = F.pmod(F.xxhash64(F.lit("salt"), "id", "content"), F.lit(salts)).cast("int")
        drawn = keyed.withColumn("own_salt", own_salt).join(salted, same & (F.col("own_salt") == F.col("salt")))
    # The count is how many values of the distribution function lie at or below u.
    count = F.col("drawn.first") + F.size(F.filter("drawn.cdf", lambda p: p <= F.col("u")))
    copies = drawn.withColumn("n", count).where("n > 0") \
        .select("doc", "id", "content", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("copy")) \
        .select("doc", "copy", F.xxhash64(F.lit(seed + 1), "id", "content", "copy").alias("place"))
    shuffled = copies.repartition("place").sortWithinPartitions("place")
    columns = [F.col("doc")[c].alias(c) for c in docs.columns if c != copy_col]
    return shuffled.select(*columns, *([F.col("copy").alias(copy_col)] if copy_col else []))
