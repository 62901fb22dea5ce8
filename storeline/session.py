"""Session settings for running storeline jobs.

Jobs compute calendar days and hour differences in UTC, so ``prepare`` pins the
session time zone. Iterative jobs (graph algorithms) cut lineage with
``DataFrame.checkpoint``; they use the cluster's ``spark.checkpoint.dir`` and
only fall back to a folder under the warehouse when none is configured.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings recommended for the jobs at scale. Adaptive execution re-plans joins and
# aggregations from runtime sizes, splits skewed join partitions and coalesces
# small shuffle partitions; Arrow speeds up the few pandas-based steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpointed intermediate tables are deleted once no DataFrame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "storeline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which the feeds' timestamps use."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, setting one under the
    warehouse folder only when the cluster names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    target = configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the reliable checkpoint folder and read it from there.

    Used for intermediate tables that a plan reads several times (for example a
    per-customer aggregate that also feeds a scalar, or the distinct basket
    items of pair counting), so the order lines behind them are read and
    deduplicated once; a lost executor re-reads the checkpoint instead of
    recomputing the lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Like ``materialize``, for wide tables as long as a feed: writes compressed Parquet, which takes
    a fraction of the space and is read by column. Its files stay in the checkpoint folder until the
    folder's owner removes them."""
    path = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
