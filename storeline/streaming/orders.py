"""Structured Streaming over landing files of order lines.

Landing files arrive in a folder (Parquet files carrying ``landing_file`` and
``landed_at``, or CSV files whose name and modification time give them). Each
job below keeps its progress and state in a checkpoint folder, so it can be
stopped and restarted at any point: a restart resumes with the next unprocessed
files and never counts a line twice.

* ``ingest`` appends every line once to a bronze table (file sink, exactly once).
* ``hourly_sales`` counts lines and rupee revenue per order-time hour and
  channel with a 2-day watermark on the order time.
* ``customer_totals`` keeps running totals per customer.
* ``write_first_deliveries`` drops re-delivered lines, remembering each key for
  a retention period of arrival time.
* ``write_line_changes`` keeps every cleaned delivery; ``current_lines`` merges
  them into the current state of each order line (latest delivery wins). The
  merge is a max per key, so it gives the same table for any split into batches
  and a replayed batch changes nothing.

Aggregations are written with ``update`` output mode to a change log: each
micro-batch overwrites its own ``batch_id=<n>`` folder, so a replayed batch
rewrites the same rows, and the current result is the latest row per key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.functions.pricing import price_columns
from storeline.operators.dedup import first_by_key, latest_by_key
from storeline.plans.orders import LINE_KEY, RAW_ORDER_COLUMNS, current_order_lines, latest_lines, parsed_order_fields
from storeline.sources.feeds import CSV_FORMAT, ORDER_LINE

DEDUP_COLUMNS = RAW_ORDER_COLUMNS + ["source_file", "landed_at"]


def landing_stream(spark: SparkSession, landing_dir: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines from the landing folder (searched recursively) as a stream with
    the feed's declared schema."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        raw = reader.schema(ORDER_LINE.data).options(multiLine=True, **CSV_FORMAT).csv(landing_dir)
        return raw.withColumns({"landing_file": F.col("_metadata.file_name"),
                                "landed_at": F.col("_metadata.file_modification_time")})
    return reader.schema(ORDER_LINE.schema).format(fmt).load(landing_dir)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# ---------------------------------------------------------------- ingestion

def ingest(lines: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Append every new line to the bronze order table at ``table_dir``: the 13 raw
    columns, its landing file and the processing time of its micro-batch."""
    out = lines.select(*RAW_ORDER_COLUMNS, F.col("landing_file").alias("source_file"),
                       F.current_timestamp().alias("ingested_at"))
    _run(out.writeStream.format("parquet").option("path", table_dir).outputMode("append"), checkpoint)


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows committed by a streaming file sink (its log hides partial writes)."""
    return spark.read.parquet(table_dir)


# ---------------------------------------------------------------- aggregations

def hourly_sales(lines: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Lines and rupee revenue per one-hour order-time window and cleaned channel.
    Lines without a parseable order time are dropped; windows that closed more than
    ``lateness`` before the newest order time seen stop accepting lines."""
    priced = lines.withColumns(parsed_order_fields()).withColumns(price_columns())
    windows = priced.where(F.col("order_ts").isNotNull()).withWatermark("order_ts", lateness) \
        .groupBy(F.window("order_ts", "1 hour"), "channel").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("net_amount_inr").alias("revenue_inr"))
    return windows.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                          "channel", "lines", "revenue_inr")


def customer_totals(lines: DataFrame) -> DataFrame:
    """Running lines, rupee spend and latest landing time per customer id."""
    priced = lines.withColumns(parsed_order_fields()).withColumns(price_columns())
    return priced.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_amount_inr").alias("revenue_inr"),
        F.max("landed_at").alias("last_landed_at"))


def write_changelog(aggregate: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Write each micro-batch's updated rows to ``table_dir/batch_id=<n>``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    _run(aggregate.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def latest_from_changelog(spark: SparkSession, table_dir: str, keys: list[str]) -> DataFrame:
    """Current result of a change log: per key, the row of the latest batch."""
    log = spark.read.parquet(table_dir)
    columns = [c for c in log.columns if c != "batch_id"]
    return latest_by_key(log, keys, order=["batch_id"]).select(*columns)


# ---------------------------------------------------------------- current state

def write_line_changes(lines: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Append each micro-batch's cleaned lines to ``table_dir/batch_id=<n>``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        current_order_lines(batch).write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    _run(lines.writeStream.foreachBatch(sink), checkpoint)


def current_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current order lines merged from all batches written by ``write_line_changes``."""
    return latest_lines(spark.read.parquet(table_dir).drop("batch_id"))


# ---------------------------------------------------------------- deduplication

def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def undelivered_lines(batch: DataFrame, memory: DataFrame | None, keep_for_days: int) -> DataFrame:
    """Each key's earliest line in a batch, without keys that ``memory`` has as delivered within
    ``keep_for_days`` before that line."""
    earliest = first_by_key(batch.withColumnRenamed("landing_file", "source_file").select(*DEDUP_COLUMNS),
                            LINE_KEY, order=["landed_at"])
    if memory is None:
        return earliest
    keep = F.expr(f"INTERVAL {int(keep_for_days)} DAYS")
    # A memory folder is labelled with the last landing day of its batch, so folders labelled before the
    # retention window hold no key still remembered. The batch itself has the first time; asking the
    # earliest lines for it would read all of them twice.
    oldest = batch.select(F.min("landed_at")).scalar()
    e, m = earliest.alias("e"), memory.where(F.col("until_day") >= F.date_sub(F.to_date(oldest - keep), 1)).alias("m")
    seen = (F.col("e.order_id").eqNullSafe(F.col("m.order_id"))
            & F.col("e.item_seq").eqNullSafe(F.col("m.item_seq"))
            & (F.col("m.first_landed") <= F.col("e.landed_at"))
            & (F.col("m.first_landed") >= F.col("e.landed_at") - keep))
    return e.join(m, seen, "left_anti")


def write_first_deliveries(lines: DataFrame, table_dir: str, memory_dir: str, checkpoint: str,
                           keep_for_days: int = 7) -> None:
    """Append to ``table_dir`` each (order_id, item_seq) key's first delivery,
    keys compared as raw text with NULL a key.

    Every micro-batch keeps its earliest line per key (a partial aggregation, so
    a key repeated many times costs one row per task), then drops keys remembered
    as delivered within ``keep_for_days`` before that line. Remembered keys live
    in ``memory_dir`` as one folder per batch labelled with its last landing day,
    so a batch reads only the folders of the last days. Output and memory folders are named by
    batch id and overwritten on replay, so a restarted batch writes the same rows.
    """
    spark = lines.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        memory = _read_or_none(spark, memory_dir)
        earlier = None if memory is None else memory.where(F.col("batch_id") < batch_id)
        out = f"{table_dir}/batch_id={batch_id}"
        undelivered_lines(batch, earlier, keep_for_days).write.mode("overwrite").parquet(out)
        emitted = spark.read.parquet(out)
        until = emitted.select(F.max(F.to_date("landed_at"))).first()[0]
        if until is not None:
            emitted.select("order_id", "item_seq", F.col("landed_at").alias("first_landed")) \
                .write.mode("overwrite").parquet(f"{memory_dir}/until_day={until.isoformat()}/batch_id={batch_id}")

    _run(lines.writeStream.foreachBatch(sink), checkpoint)


def write_append(stream: DataFrame, table_dir: str, checkpoint: str) -> None:
    """Append a stream to a Parquet table with exactly-once file commits."""
    _run(stream.writeStream.format("parquet").option("path", table_dir).outputMode("append"), checkpoint)
