"""Exact distinct customers for any span of months, from a summary of a few rows per month.

Distinct counts of single months cannot be added up, as a customer may be
active in several of them. But of all its months in a span exactly one, the
first, follows a month of activity before the span, or none at all. So it is
enough to count each month's customers by the month they were last active in
before: a span's customers are those of its months whose previous month lies
before the span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_activity(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Known customers with a completed order per month, by their previous such month: month, previous_month, customers.

    Orders are reduced to one row per customer and month before anything else,
    so a customer with very many orders weighs no more than another.
    """
    completed = orders.where(F.col("is_completed_order") & F.col("order_date").isNotNull())
    months = completed.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    known = months.join(customers.select("customer_id"), "customer_id", "left_semi")
    previous = F.lag("month").over(Window.partitionBy("customer_id").orderBy("month"))
    return (
        known.withColumn("previous_month", previous)
        .groupBy("month", "previous_month")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def active_by_span(activity: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct active customers of every span of whole months between ``start`` and ``end``, 0 where there are none."""
    spark, month = activity.sparkSession, F.expr("interval 1 month")
    first, last = F.trunc(F.lit(start), "month"), F.trunc(F.lit(end), "month")
    # A customer counts in every span that starts after its previous month and reaches this one.
    starts = F.sequence(F.greatest(F.add_months("previous_month", 1), first), "month", month)
    counted = activity.where(F.col("month").between(first, last)).select(
        F.explode(starts).alias("first_month"), F.col("month").alias("last_month"), "customers"
    )
    spans = (
        spark.range(1)
        .select(F.explode(F.sequence(first, last, month)).alias("first_month"))
        .select("first_month", F.explode(F.sequence("first_month", last, month)).alias("last_month"), F.lit(0).alias("customers"))
    )
    per_month = counted.unionByName(spans).groupBy("first_month", "last_month").agg(F.sum("customers").alias("customers"))
    so_far = F.sum("customers").over(Window.partitionBy("first_month").orderBy("last_month"))
    return per_month.select("first_month", "last_month", so_far.alias("active_customers"))
