"""Revenue reports over the order fact: monthly revenue, cohorts, calendar.

Every report first reduces orders to a small grain (month, customer-month,
day) with map-side partial aggregation; windows then run over the reduced
rows only (one row per month or per cohort cell), never over raw orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commerce_marts.functions.expressions import MONEY_SUM, exact_mean


def monthly_revenue(outcomes: DataFrame) -> DataFrame:
    """Completed-order revenue per month with active customers and growth over the previous month.

    ``outcomes`` has customer_id, order_date, is_completed_order and
    final_order_amount. Months without completed orders are absent, so the
    previous row may be more than one month back.
    """
    completed = outcomes.where(F.col("is_completed_order"))
    per_customer = completed.groupBy(F.trunc("order_date", "month").alias("order_month"), "customer_id").agg(
        F.sum("final_order_amount").alias("_revenue")
    )
    per_month = per_customer.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("_revenue").cast(MONEY_SUM).alias("total_monthly_revenue"),
    )
    w = Window.orderBy("order_month")
    prev = F.lag("total_monthly_revenue").over(w)
    growth = (F.col("total_monthly_revenue") - F.col("prev_month_revenue")).cast(MONEY_SUM)
    return (
        per_month.select(
            "order_month",
            "active_customers",
            "total_monthly_revenue",
            exact_mean(F.col("total_monthly_revenue"), F.col("active_customers")).alias("avg_revenue_per_customer"),
            prev.cast(MONEY_SUM).alias("prev_month_revenue"),
        )
        .withColumn("revenue_growth", growth)
        .withColumn(
            "revenue_growth_rate",
            F.when(
                F.col("prev_month_revenue") != 0,
                F.col("revenue_growth").cast(T.DoubleType())
                / F.col("prev_month_revenue").cast(T.DoubleType())
                * F.lit(100.0),
            ),
        )
        .orderBy("order_month")
    )


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d)


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort ordering in each later month.

    ``orders`` has customer_id and order_date. Orders are first reduced to
    distinct (customer, month) pairs, so a customer with millions of orders
    contributes at most one row per month.
    """
    months = orders.select("customer_id", F.trunc("order_date", "month").alias("order_month")).distinct()
    first = months.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_id")))
    cells = first.groupBy(
        "cohort_month",
        (_month_index(F.col("order_month")) - _month_index(F.col("cohort_month"))).cast("int").alias("months_since_first"),
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return cells.select(
        "cohort_month",
        "months_since_first",
        size.alias("cohort_size"),
        "active_customers",
    ).withColumn("retention_rate", exact_mean(F.col("active_customers"), F.col("cohort_size")))


def new_vs_returning(outcomes: DataFrame) -> DataFrame:
    """Monthly orders and recognised revenue by first, second and repeat orders."""
    return outcomes.groupBy(
        F.trunc("order_date", "month").alias("order_month"), "order_type_category"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("recognized_revenue").cast(MONEY_SUM).alias("recognized_revenue"),
    )


def daily_revenue_calendar(outcomes: DataFrame, calendar: DataFrame, start, end) -> DataFrame:
    """Gap-free daily orders and recognised revenue on the calendar between ``start`` and ``end``.

    Orders are reduced to one row per day before the join, so both sides of
    the join are bounded by the number of calendar days.
    """
    daily = outcomes.groupBy(F.col("order_date").alias("calendar_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == "delivered").alias("completed_orders"),
        F.sum("recognized_revenue").alias("_revenue"),
    )
    days = calendar.where(F.col("calendar_date").between(F.lit(start), F.lit(end))).select(
        "calendar_date", "day_of_week", "is_weekend", "is_holiday"
    )
    j = days.join(daily, "calendar_date", "left")
    return j.select(
        "calendar_date",
        "day_of_week",
        "is_weekend",
        "is_holiday",
        F.coalesce(F.col("orders"), F.lit(0)).cast(T.LongType()).alias("orders"),
        F.coalesce(F.col("completed_orders"), F.lit(0)).cast(T.LongType()).alias("completed_orders"),
        F.coalesce(F.col("_revenue"), F.lit(0)).cast(MONEY_SUM).alias("recognized_revenue"),
    )


def approx_monthly_active_customers(orders: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per month."""
    return orders.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.approx_count_distinct("customer_id", rsd=relative_sd).cast(T.DoubleType()).alias("approx_customers")
    )


def approx_amount_quantiles(outcomes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amount per month (mergeable sketches)."""
    q = F.percentile_approx(
        F.col("final_order_amount").cast(T.DoubleType()), [0.5, 0.9, 0.99], accuracy
    )
    agg = outcomes.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")
    )
    return agg.select(
        "order_month",
        "orders",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def order_status_monthly(orders: DataFrame) -> DataFrame:
    """Orders per month and status as received (NULL is its own group)."""
    return orders.groupBy("order_month_date", "order_status").agg(F.count(F.lit(1)).alias("orders"))


def payment_method_mix_monthly(payments: DataFrame) -> DataFrame:
    """Monthly payment counts and dollars per method category, with the category's share of the month."""
    per = payments.groupBy(
        F.trunc(F.to_date("payment_created_at"), "month").alias("payment_month"), "payment_method_category"
    ).agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("amount_usd").cast(MONEY_SUM).alias("total_amount_usd"),
    )
    month_total = F.sum("total_amount_usd").over(Window.partitionBy("payment_month"))
    return per.withColumn(
        "share_of_month",
        F.when(
            month_total != 0,
            F.col("total_amount_usd").cast(T.DoubleType()) / month_total.cast(T.DoubleType()),
        ),
    )


def payment_delay_monthly(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """How long after placement orders are paid, per order month.

    ``orders`` has order_id, order_date and order_created_at; ``payments`` has
    order_id and payment_created_at. Payments are reduced to each order's
    first payment time before the join. Delays are whole elapsed seconds.
    """
    first_paid = payments.groupBy("order_id").agg(F.min("payment_created_at").alias("_first_paid"))
    j = orders.where(F.col("order_created_at").isNotNull()).join(first_paid, "order_id")
    seconds = F.timestamp_diff("SECOND", F.col("order_created_at"), F.col("_first_paid"))
    per_order = j.select(F.trunc("order_date", "month").alias("order_month"), seconds.alias("_s"))
    return per_order.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("paid_orders"),
        (F.sum("_s").cast(T.DoubleType()) / F.count(F.lit(1)) / F.lit(3600.0)).alias("avg_hours_to_first_payment"),
        (F.count_if(F.col("_s").between(0, 24 * 3600)) / F.count(F.lit(1))).cast(T.DoubleType()).alias(
            "share_paid_within_day"
        ),
        F.count_if(F.col("_s") < 0).alias("paid_before_placement"),
    )


def fulfilment_times(orders: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Days from placement to the first version marked delivered, per order month.

    ``orders`` are the clean current orders (order_id, order_date,
    order_created_at); ``raw_orders`` holds every version. Each order's first
    delivered time is one aggregate over its versions (map-side combined)
    before the join; orders never delivered are left out.
    """
    delivered = raw_orders.where((F.col("status") == "delivered") & F.col("updated_at").isNotNull()).groupBy(
        F.col("id").alias("order_id")
    ).agg(F.min("updated_at").alias("_delivered_at"))
    j = orders.where(F.col("order_created_at").isNotNull()).join(delivered, "order_id")
    seconds = F.timestamp_diff("SECOND", F.col("order_created_at"), F.col("_delivered_at"))
    per_order = j.select(F.trunc("order_date", "month").alias("order_month"), seconds.alias("_s"))
    day = 86400
    return per_order.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        (F.sum("_s") / (F.count(F.lit(1)) * day)).alias("avg_days_to_delivery"),
        (F.count_if(F.col("_s") <= 7 * day) / F.count(F.lit(1))).cast(T.DoubleType()).alias("share_within_week"),
        (F.max("_s") / day).alias("max_days_to_delivery"),
    )
