"""What orders were billed: revenue per product category, and billing against payments.

Order lines and payment events can arrive more than once. Repeats are exact
copies, so a row-level ``distinct`` (combined on the map side) counts each once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commerce_marts.functions.expressions import MONEY_SUM, cents_to_dollars, labels


def category_revenue(delivered: DataFrame, lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Orders, units and billed dollars per month and category, with the category's share of the month.

    ``delivered`` has order_id and order_date. Lines are first summed per
    order and category, which needs no shuffle after the join on the order.
    Lines without a category, or with one that is not listed, keep their group.
    """
    month = F.trunc("order_date", "month").alias("order_month")
    per_order = (
        lines.distinct()
        .join(delivered.select("order_id", month), "order_id")
        .groupBy("order_id", "order_month", "category_id")
        .agg(F.sum("quantity").alias("units"), F.sum(cents_to_dollars("amount")).alias("revenue"))
    )
    zero = F.lit(0)
    per_category = per_order.groupBy("order_month", "category_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("units"), zero).alias("units"),
        F.coalesce(F.sum("revenue"), zero).cast(MONEY_SUM).alias("revenue"),
    )
    of_month = F.sum("revenue").over(Window.partitionBy("order_month")).cast(T.DoubleType())
    shares = per_category.withColumn("revenue_share", F.try_divide(F.col("revenue").cast(T.DoubleType()), of_month))
    return shares.join(categories.select(F.col("category_id").cast("long"), "category_name"), "category_id", "left")


def payment_reconciliation(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Billed and paid dollars per order, their difference and its name; refunds lessen what was paid."""
    dollars = F.sum(cents_to_dollars("amount"))
    billed = lines.distinct().groupBy("order_id").agg(dollars.alias("billed"))
    paid = payments.distinct().groupBy("order_id").agg(dollars.alias("paid"), F.count(F.lit(1)).alias("payments"))
    sums = orders.join(billed, "order_id", "left").join(paid, "order_id", "left").select(
        "order_id",
        "order_status",
        F.coalesce("billed", F.lit(0)).cast(MONEY_SUM).alias("billed_amount"),
        F.coalesce("paid", F.lit(0)).cast(MONEY_SUM).alias("paid_amount"),
        "payments",
    )
    balance = F.col("balance")
    state = labels([(balance == 0, "Settled"), (balance < 0, "Overpaid"), (F.col("payments").isNull(), "Unpaid")], "Underpaid")
    return sums.withColumn("balance", F.col("billed_amount") - F.col("paid_amount")).withColumn("payment_state", state)
