"""Month by month: why revenue changed, and the company's key figures.

Orders are first reduced to one row per customer and month, combined on the
map side, so no month or customer is gathered as single orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commerce_marts.functions.expressions import MONEY_SUM


def _next_month(month: str) -> Column:
    return F.add_months(month, 1)


def _ratio(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast(T.DoubleType()), denominator.cast(T.DoubleType()))


def revenue_movements(outcomes: DataFrame, last_month: dt.date) -> DataFrame:
    """Each month's revenue by new, returning, growing, shrinking and lost customers.

    ``outcomes`` has customer_id, order_date and recognized_revenue. There is a
    row for every month from the first one with revenue to ``last_month``.
    """
    monthly = (
        outcomes.groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("recognized_revenue").alias("r"))
        .where(F.col("r") > 0)
    )
    of_customer = Window.partitionBy("customer_id").orderBy("month")
    before, after = F.lag(F.struct("month", "r")).over(of_customer), F.lead("month").over(of_customer)
    r, p = F.col("r"), F.col("before.r")
    followed = _next_month("before.month") == F.col("month")
    lost = F.col("after").isNull() | (F.col("after") > _next_month("month"))
    nothing = F.lit(0).cast(MONEY_SUM)

    def entry(month: Column, **amounts: Column) -> Column:
        names = ("total", "new", "reactivated", "expansion", "contraction", "churned")
        values = [F.coalesce(amounts.get(name, nothing), nothing).cast(MONEY_SUM).alias(name) for name in names]
        counts = [amounts.get(name, F.lit(0)).cast("long").alias(name) for name in ("churned_customers", "earlier_customers")]
        return F.struct(month.alias("month"), *values, *counts)

    this_month = entry(
        F.col("month"),
        total=r,
        new=F.when(F.col("before").isNull(), r),
        reactivated=F.when(~followed, r),
        expansion=F.when(followed & (r > p), r - p),
        contraction=F.when(followed & (r < p), p - r),
    )
    next_month = entry(_next_month("month"), churned=F.when(lost, r), churned_customers=lost, earlier_customers=F.lit(1))
    moves = monthly.withColumn("before", before).withColumn("after", after).select(F.explode(F.array(this_month, next_month)).alias("m"))
    sums = moves.select("m.*").groupBy("month").sum()
    months = monthly.agg(F.min("month").alias("first")).select(
        F.explode(F.sequence("first", F.greatest("first", F.lit(last_month)), F.expr("interval 1 month"))).alias("month")
    )
    amount = lambda name: F.coalesce(f"sum({name})", F.lit(0)).cast(MONEY_SUM)
    churned = F.coalesce("sum(churned_customers)", F.lit(0))
    return months.join(sums, "month", "left").select(
        "month",
        amount("total").alias("total_revenue"),
        *(amount(name).alias(f"{name}_revenue") for name in ("new", "reactivated", "expansion", "contraction", "churned")),
        churned.alias("churned_customers"),
        _ratio(churned, F.col("sum(earlier_customers)")).alias("churn_rate"),
    )


def monthly_scorecard(
    outcomes: DataFrame, customers: DataFrame, spend: DataFrame, campaigns: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """One row of key figures per month from ``first`` to ``last``, quiet months included.

    ``outcomes`` has customer_id, order_date, is_completed_order,
    is_successful_order and recognized_revenue. Spend counts if its campaign
    is listed.
    """
    per_customer = outcomes.groupBy(F.trunc("order_date", "month").alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("is_completed_order").alias("completed"),
        F.count_if("is_successful_order").alias("successful"),
        F.sum("recognized_revenue").alias("revenue"),
    )
    orders = per_customer.groupBy("month").agg(
        F.count_if(F.col("completed") > 0).alias("active"),
        *(F.sum(c).alias(c) for c in ("orders", "completed", "successful", "revenue")),
    )
    joined = customers.groupBy(F.trunc("customer_created_at", "month").alias("month")).agg(F.count(F.lit(1)).alias("joined"))
    spent = (
        spend.groupBy("campaign_id", F.trunc("spend_date", "month").alias("month")).agg(F.sum("daily_spend").alias("spend"))
        .join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
        .groupBy("month").agg(F.sum("spend").alias("spend"))
    )
    months = outcomes.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first.replace(day=1)), F.lit(last), F.expr("interval 1 month"))).alias("month")
    )
    for part in (orders, joined, spent):
        months = months.join(part, "month", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    money = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY_SUM)
    figures = months.select(
        "month",
        count("joined").alias("new_customers"),
        count("active").alias("active_customers"),
        count("orders").alias("orders"),
        count("completed").alias("completed_orders"),
        count("successful").alias("successful"),
        money("revenue").alias("recognized_revenue"),
        money("spend").alias("ad_spend"),
    )
    revenue, completed = F.col("recognized_revenue"), F.col("completed_orders")
    previous = F.lag(revenue).over(Window.orderBy("month"))
    return figures.select(
        "*",
        _ratio(completed, F.col("orders")).alias("order_completion_rate"),
        _ratio(F.col("successful"), completed).alias("payment_success_rate"),
        _ratio(revenue, completed).alias("average_order_value"),
        (_ratio(revenue - previous, previous) * 100).alias("revenue_growth_rate"),
        _ratio(revenue, F.col("ad_spend")).alias("return_on_ad_spend"),
        _ratio(F.col("ad_spend"), F.col("new_customers")).alias("cost_per_new_customer"),
    )
