"""How customers move between lifecycle stages from month to month.

A customer's stage changes in two ways. An order moves it in the month of the
order; these moves are counted from one row per customer and month with an
order. Otherwise time alone moves it, in the same way for all customers whose
last order was on the same day. Such customers are counted first, and only
those counts are spread over the months without orders, so the work grows with
the orders and not with customers times months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_marts.config import RunConfig
from commerce_marts.functions.expressions import days_between
from commerce_marts.operators.customers import lifecycle_stage


def _stage_at_end_of(month: Column, last_order: Column, total_orders: Column, cfg: RunConfig) -> Column:
    """The stage on the last day of ``month``, or on the run date if that is earlier; NULL without an order by then."""
    day = F.least(F.last_day(month), F.lit(cfg.as_of))
    return F.when(last_order.isNotNull(), lifecycle_stage(days_between(last_order, day), total_orders))


def stage_migrations(orders: DataFrame, customers: DataFrame, cfg: RunConfig) -> DataFrame:
    """Customers per month, from_stage (end of the month before) and to_stage (end of the month).

    ``orders`` has customer_id and order_date, none later than the run date;
    orders of customers that ``customers`` lacks are ignored. ``from_stage`` is
    NULL in the month of a customer's first order. ``share_of_from_stage`` is
    the share of all customers who began the month in that stage.
    """
    month = F.trunc("order_date", "month").alias("month")
    active = orders.groupBy("customer_id", month).agg(F.count(F.lit(1)).alias("orders"), F.max("order_date").alias("last_order"))
    active = active.join(customers.select("customer_id"), "customer_id", "left_semi")
    by_month = Window.partitionBy("customer_id").orderBy("month")
    end = F.add_months(F.trunc(F.lit(cfg.as_of), "month"), 1)
    spans = active.select(
        "month",
        "last_order",
        "orders",
        F.sum("orders").over(by_month).alias("total"),
        F.lag("last_order").over(by_month).alias("previous_order"),
        F.coalesce(F.lead("month").over(by_month), end).alias("next_month"),
    )
    before, stage = F.add_months("month", -1), lambda at, last, total: _stage_at_end_of(at, F.col(last), total, cfg)
    moved = spans.select(
        "month",
        stage(before, "previous_order", F.col("total") - F.col("orders")).alias("from_stage"),
        stage(F.col("month"), "last_order", F.col("total")).alias("to_stage"),
    )
    moved = moved.groupBy("month", "from_stage", "to_stage").agg(F.count(F.lit(1)).alias("customers"))

    # Stages tell one order from several, but not how many; so few groups remain that differ in time.
    waiting = spans.where(F.add_months("month", 1) < F.col("next_month")).groupBy(
        "month", "next_month", "last_order", F.least("total", F.lit(2)).alias("total")
    ).agg(F.count(F.lit(1)).alias("customers"))
    months = F.sequence(F.add_months("month", 1), F.add_months("next_month", -1), F.expr("interval 1 month"))
    waiting = waiting.select(F.explode(months).alias("month"), "last_order", "total", "customers").select(
        "month",
        stage(before, "last_order", F.col("total")).alias("from_stage"),
        stage(F.col("month"), "last_order", F.col("total")).alias("to_stage"),
        "customers",
    )
    counted = moved.unionByName(waiting).groupBy("month", "from_stage", "to_stage").agg(F.sum("customers").alias("customers"))
    began = F.sum("customers").over(Window.partitionBy("month", "from_stage"))
    return counted.withColumn("share_of_from_stage", F.col("customers") / began)
