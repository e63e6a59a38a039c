"""Split raw rows into kept and quarantined rows, each with a reason.

Repeated rows are first collapsed into (distinct row, count) by an
aggregation with map-side combining, so a row delivered millions of times
costs one row in the shuffle. Output rows are expanded back from the counts
in two steps (count -> chunks of at most ``CHUNK`` -> rows) with the chunks
spread over tasks, so a hot group is never emitted by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_marts.config import RunConfig
from commerce_marts.functions.expressions import int_div

CHUNK = 100_000


def expand_counts(df: DataFrame, count_col: str, chunk: int = CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times (rows with a count of 0 vanish); drops ``count_col``."""
    n = F.col(count_col)
    chunks = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), int_div(n - 1, F.lit(chunk))))
    )
    spread = chunks.repartition("_chunk", *[c for c in df.columns if c != count_col][:1])
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk)
    return spread.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop("_chunk", "_i", count_col)


def current_version_flags(raw_orders: DataFrame) -> DataFrame:
    """Distinct order rows with their repeat count and whether they are the id's current version."""
    versions = raw_orders.groupBy(*raw_orders.columns).agg(F.count(F.lit(1)).alias("_copies"))
    latest = F.row_number().over(
        Window.partitionBy("id").orderBy(F.col("updated_at").desc_nulls_last(), *[F.col(c) for c in raw_orders.columns])
    )
    return versions.withColumn("_is_current", latest == 1)


def quarantine_reason(cfg: RunConfig) -> Column:
    return (
        F.when(F.col("customer_id").isNull(), "missing_customer_id")
        .when(F.col("order_date").isNull(), "missing_order_date")
        .when(F.col("order_date") < F.lit(cfg.start_date), "before_start")
        .when(F.col("order_date") > F.lit(cfg.as_of), "after_as_of")
    )


def quarantined_orders(raw_orders: DataFrame, cfg: RunConfig) -> DataFrame:
    """Every raw order row the cleaning sets aside: superseded versions and copies, and
    current versions failing a check, with the first reason that applies."""
    flagged = current_version_flags(raw_orders)
    cols = ["id", "customer_id", "order_date", "status", "updated_at"]
    superseded = flagged.select(
        *cols,
        F.lit("superseded").alias("reason"),
        F.when(F.col("_is_current"), F.col("_copies") - 1).otherwise(F.col("_copies")).alias("_n"),
    )
    rejected = flagged.where(F.col("_is_current")).select(*cols, quarantine_reason(cfg).alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return expand_counts(superseded, "_n").unionByName(rejected)
