"""Shared column handling of the corpus operators.

Every operator reads only the columns it names and returns the id with its own
results, so other columns of a table, whatever their names, never clash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the text of every row as ``doc_id`` and ``text``; NULL texts become empty."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


def span_count(spans: Column, kind: str) -> Column:
    """How many spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span in the order given, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def base_spans(spans: Column, kinds: tuple[str, ...]) -> Column:
    """The spans whose kind is one of ``kinds``."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def map_rows(df: DataFrame, fn: Callable[[Iterator[dict]], Iterator[dict]], schema: str, size: int = 200) -> DataFrame:
    """``fn`` over the rows of every partition, one after another, as dictionaries. What it
    yields has the columns of ``schema``, in which ``{column}`` stands for that column's type in ``df``."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out = T.StructType.fromDDL(schema.format(**types))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, held = to_arrow_schema(out), []
        for row in fn(row for batch in batches for row in batch.to_pylist()):
            held.append(row)
            if len(held) == size:
                yield pa.RecordBatch.from_pylist(held, arrow)
                held = []
        if held:
            yield pa.RecordBatch.from_pylist(held, arrow)

    return df.mapInArrow(run, out)
