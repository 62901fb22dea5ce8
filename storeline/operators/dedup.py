"""Repeatable one-row-per-key selection.

Both operators are a single grouped aggregation whose buffer is the best row
seen so far (``min``/``max`` over a struct of the row's columns). Spark runs it
as a partial aggregation before the shuffle, so a key holding a large share of
all rows is collapsed inside each map task and never lands whole on one reducer,
unlike a window with ``row_number``. The surviving row is fully determined by
the data: struct comparison is left to right with NULL lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BEST = "_best_row"


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None, agg) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = [c for c in (order or []) if c in rest]
    ranked = order + [c for c in rest if c not in order]
    if not rest:
        return df.select(*keys).distinct()
    best = df.groupBy(*keys).agg(agg(F.struct(*ranked)).alias(_BEST))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"{_BEST}.{c}").alias(c) for c in rest]) \
        .select(*df.columns)


def first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per key (NULL is a key like any other): the row that is smallest
    by ``order`` and then by its remaining columns in schema order."""
    return _pick(df, keys, order, F.min)


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` (for example the
    arrival time, then the file name), remaining ties broken by the other columns."""
    return _pick(df, keys, order, F.max)
