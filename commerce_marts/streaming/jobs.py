"""Structured Streaming versions of the payment, order, spend and freshness jobs.

Every job reads a raw table as a file stream, keeps its state in a
checkpoint folder and writes through a sink that tolerates replays:

* append-only outputs use Spark's file sink, whose commit log makes each
  micro-batch visible exactly once;
* keyed results (per order, per hour, per campaign, per order id) are
  emitted in update mode and upserted into a versioned table, replacing the
  stored row of each key; replaying a micro-batch writes the same values.

De-duplication of redelivered events keeps every seen id in the state
store, because a repeat must be dropped however late it arrives. At scale
that state belongs in the RocksDB state store, which keeps it on local disk
with changelog checkpoints in the shared folder; ``start_query`` selects it
when the session has no state store configured.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commerce_marts.functions.expressions import MONEY_SUM, cents_to_dollars
from commerce_marts.operators import history as history_ops
from commerce_marts.operators import quality as quality_ops
from commerce_marts.operators.orders import payment_totals
from commerce_marts.operators.staging import PAYMENT_METHODS, clean_payments
from commerce_marts.sources.raw import RAW_SCHEMAS, table_path
from commerce_marts.sources.sinks import TableStore

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a file stream under its declared schema (new files become new micro-batches)."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A file stream takes a single file only by a pattern; this one fits nothing but the table's own path.
    return reader.parquet(re.sub("t$", "[t]", table_path(data_dir, name)))


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def start_query(df: DataFrame, checkpoint: str, output_mode: str, sink=None, path: str | None = None,
                available_now: bool = True):
    """Start a streaming query with a checkpoint; ``sink`` is a foreachBatch function, else files at ``path``."""
    _use_rocksdb(df.sparkSession)
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").option("path", path).start()


def upsert_sink(store: TableStore, name: str, keys: list[str]):
    """foreachBatch function replacing the stored row of every key present in the micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            merged = batch
            if store.exists(name):
                current = store.read(name)
                merged = current.join(batch.select(*keys), keys, "left_anti").unionByName(batch.select(*current.columns))
            store.write(name, merged)
        finally:
            batch.unpersist()

    return write


def run_to_end(query) -> None:
    query.awaitTermination()


# ------------------------------------------------------------ payments

def payment_dedup(spark: SparkSession, data_dir: str, out: str, checkpoint: str) -> DataFrame:
    """Drop redelivered payment events; write each distinct payment once to ``out``."""
    stream = read_stream(spark, data_dir, "raw_payments")
    run_to_end(start_query(stream.dropDuplicates(["id"]), checkpoint, "append", path=out))
    return spark.read.schema(RAW_SCHEMAS["raw_payments"]).parquet(out)


def quarantine_reason_column() -> F.Column:
    amount = F.col("amount")
    method = F.col("payment_method")
    return (
        F.when(F.col("order_id").isNull(), "missing_order_id")
        .when(F.col("created_at").isNull(), "missing_created_at")
        .when(amount.isNull(), "missing_amount")
        .when((amount < 0) | (amount > 1_000_000), "amount_out_of_range")
        .when(method.isNotNull() & ~method.isin(*PAYMENT_METHODS), "unknown_method")
    )


def payment_quarantine(spark: SparkSession, data_dir: str, accepted_dir: str, quarantine_dir: str,
                       checkpoint: str) -> DataFrame:
    """Validate payments as they stream in: good rows to one folder, bad rows with a reason to another."""
    stream = read_stream(spark, data_dir, "raw_payments").withColumn("reason", quarantine_reason_column())

    def route(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(batch_id)).persist()
        tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
            f"{accepted_dir}/batch_id={batch_id}"
        )
        tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            f"{quarantine_dir}/batch_id={batch_id}"
        )
        tagged.unpersist()

    run_to_end(start_query(stream, checkpoint, "append", sink=route))
    cols = ["id", "order_id", "payment_method", "amount", "created_at"]
    accepted = spark.read.parquet(accepted_dir).select(*cols, F.lit(True).alias("accepted"),
                                                       F.lit(None).cast("string").alias("reason"))
    rejected = spark.read.parquet(quarantine_dir).select(*cols, F.lit(False).alias("accepted"), "reason")
    return accepted.unionByName(rejected)


def order_payment_totals_stream(spark: SparkSession, data_dir: str, store: TableStore, name: str,
                                checkpoint: str) -> DataFrame:
    """Per-order payment totals kept current as payments stream in (repeats counted once)."""
    payments = clean_payments(read_stream(spark, data_dir, "raw_payments"))
    totals = payment_totals(payments)
    run_to_end(start_query(totals, checkpoint, "update", sink=upsert_sink(store, name, ["order_id"])))
    return store.read(name)


def hourly_payment_volume(spark: SparkSession, data_dir: str, store: TableStore, name: str,
                          checkpoint: str) -> DataFrame:
    """Payments and dollars per clock hour; late rows still count in their hour."""
    payments = (
        read_stream(spark, data_dir, "raw_payments")
        .where(F.col("created_at").isNotNull())
        .dropDuplicates(["id"])
    )
    hourly = payments.groupBy(F.window("created_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum(cents_to_dollars("amount")).cast(MONEY_SUM).alias("total_amount_usd"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "payment_count", "total_amount_usd"
    )
    run_to_end(start_query(hourly, checkpoint, "update", sink=upsert_sink(store, name, ["window_start"])))
    return store.read(name)


# ------------------------------------------------------------ orders and spend

def order_status_upsert(spark: SparkSession, data_dir: str, store: TableStore, name: str,
                        checkpoint: str) -> DataFrame:
    """Current version of every order, merged micro-batch by micro-batch (older versions never win)."""
    orders = read_stream(spark, data_dir, "raw_orders")

    def merge(batch: DataFrame, batch_id: int) -> None:
        state = store.read(name) if store.exists(name) else None
        store.write(name, history_ops.merge_latest(state, batch))

    run_to_end(start_query(orders, checkpoint, "append", sink=merge))
    return store.read(name)


def campaign_spend_totals(spark: SparkSession, data_dir: str, store: TableStore, name: str,
                          checkpoint: str) -> DataFrame:
    """Running per-campaign spend totals over every delivered row (repeats and restatements count)."""
    spend = read_stream(spark, data_dir, "raw_ad_spend")
    totals = spend.groupBy("campaign_id").agg(
        F.sum("spend").cast(MONEY_SUM).alias("total_spend"),
        F.sum("impressions").cast(T.LongType()).alias("total_impressions"),
        F.sum("clicks").cast(T.LongType()).alias("total_clicks"),
        F.sum("conversions").cast(T.LongType()).alias("total_conversions"),
        F.count(F.lit(1)).alias("row_count"),
        F.max("date").alias("last_date"),
    )
    run_to_end(start_query(totals, checkpoint, "update", sink=upsert_sink(store, name, ["campaign_id"])))
    return store.read(name)


def source_freshness_stream(spark: SparkSession, data_dir: str, rules, now: dt.datetime, store: TableStore,
                            checkpoint_root: str) -> DataFrame:
    """Freshness of every source, with each source's newest value kept current by its own stream."""
    newest = None
    for rule in rules:
        stream = read_stream(spark, data_dir, rule.source)
        latest = stream.agg(F.max(F.col(rule.column).cast(T.TimestampNTZType())).alias("max_loaded_at"))
        name = f"newest_{rule.source}"

        def keep(batch: DataFrame, batch_id: int, name: str = name) -> None:
            store.write(name, batch)

        run_to_end(start_query(latest, f"{checkpoint_root}/{rule.source}", "complete", sink=keep))
        part = (
            store.read(name)
            if store.exists(name)
            else spark.createDataFrame([(None,)], "max_loaded_at timestamp_ntz")
        ).select(
            F.lit(rule.source).alias("source_name"),
            F.lit(rule.column).alias("loaded_at_column"),
            "max_loaded_at",
            F.lit(rule.warn_after_hours).cast("int").alias("warn_after_hours"),
            F.lit(rule.error_after_hours).cast("int").alias("error_after_hours"),
        )
        newest = part if newest is None else newest.unionByName(part)
    return quality_ops.freshness_status(newest, now)
