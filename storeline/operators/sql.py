"""SQL over DataFrames: name each frame as a temporary view and run a statement.

Catalyst plans the statement exactly as the equivalent DataFrame calls (CTEs
are inlined, unused columns pruned), so SQL and DataFrame code mix freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run ``query`` with each keyword frame visible under its keyword name."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)
