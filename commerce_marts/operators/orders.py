"""Order-level jobs: payment totals, order history, payment profile, order fact.

Plan shape: payments are aggregated to one row per order before any join
(map-side partial aggregation), orders are de-duplicated by an aggregation
on the order id, and the two meet in a join whose sides are already
hash-partitioned on the order id. Sequencing within a customer happens
before the customer join: whether a customer is known is all-or-nothing for
its orders, so the positions do not depend on it, and the sequencing
operator splits hot customers across tasks.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commerce_marts.functions.expressions import (
    MONEY_SUM,
    dec,
    exact_mean,
    labels,
    minute_boundaries,
    days_between,
    false_if_null,
)
from commerce_marts.operators import sequencing
from commerce_marts.operators.staging import order_details
from commerce_marts.session import cut_lineage

CARD_METHODS = ("credit_card", "debit_card")

# Fixed shares of an order's total attributed to each payment family.
CARD_SHARE = Decimal("0.8")
GIFT_CARD_SHARE = Decimal("0.1")
COUPON_SHARE = Decimal("0.1")


def _sum_if(cond, value="amount_usd"):
    return F.sum(F.when(cond, F.col(value)).otherwise(F.lit(0))).cast(MONEY_SUM)


def payment_totals(payments: DataFrame, more: dict[str, F.Column] | None = None) -> DataFrame:
    """One row per order with a clean payment: dollars, count, methods and category sums, and ``more`` aggregates."""
    method = F.col("payment_method")
    methods = F.array_sort(F.collect_set(method))
    return payments.groupBy("order_id").agg(
        F.sum("amount_usd").cast(MONEY_SUM).alias("total_order_amount"),
        F.count(F.lit(1)).alias("payment_count"),
        F.size(methods).alias("distinct_payment_methods"),
        F.array_join(methods, ", ").alias("payment_methods_used"),
        _sum_if(method.isin(*CARD_METHODS)).alias("card_payment_amount"),
        _sum_if(method == "gift_card").alias("gift_card_amount"),
        _sum_if(method == "bank_transfer").alias("bank_transfer_amount"),
        _sum_if(method == "coupon").alias("coupon_amount"),
        F.min("payment_created_at").alias("first_payment_at"),
        F.max("payment_created_at").alias("last_payment_at"),
        *(column.alias(name) for name, column in (more or {}).items()),
    )


def orders_with_payments(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Clean orders with their payment totals (NULL columns when unpaid) and ``order_amount``."""
    return orders.join(totals, "order_id", "left").withColumn(
        "order_amount", F.coalesce(F.col("total_order_amount"), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM)
    )


def order_type_category(seq) -> F.Column:
    return labels([(seq == 1, "First Order"), (seq == 2, "Second Order")], "Repeat Order")


def _sequence_columns(seq: DataFrame) -> DataFrame:
    return seq.select(
        *[c for c in seq.columns if not c.startswith("_")],
        F.col(sequencing.SEQ).alias("customer_order_sequence"),
        F.datediff("order_date", sequencing.PREV_DATE).alias("days_since_previous_order"),
        F.col(sequencing.RUNNING_TOTAL).alias("customer_running_total"),
        F.col(sequencing.SEQ).cast(T.LongType()).alias("customer_running_order_count"),
        F.col(sequencing.TRAILING3_MEAN).alias("customer_3_order_avg_amount"),
        order_type_category(F.col(sequencing.SEQ)).alias("order_type_category"),
    )


def sequence_orders_split(paid_orders: DataFrame, hot_customers: DataFrame | None = None,
                          **tuning) -> tuple[DataFrame, DataFrame | None]:
    """Each order's position within its customer (by date, then order id), for ordinary and hot customers."""
    cold, hot = sequencing.running_positions_split(
        paid_orders, "customer_id", "order_date", "order_id", "order_amount", hot_keys=hot_customers, **tuning
    )
    return _sequence_columns(cold), (None if hot is None else _sequence_columns(hot))


def sequence_orders(paid_orders: DataFrame, hot_customers: DataFrame | None = None, **tuning) -> DataFrame:
    """Add each order's position within its customer, ordered by date then order id."""
    cold, hot = sequence_orders_split(paid_orders, hot_customers, **tuning)
    return cold if hot is None else cold.unionByName(hot)


def order_history(customers: DataFrame, orders: DataFrame, payments: DataFrame,
                  hot_customers: DataFrame | None = None, **tuning) -> DataFrame:
    """Every order of a known customer with payment totals, category amounts and running metrics.

    Ordinary customers' orders are windowed per customer and joined to the
    customers by a shuffle on the customer id that the window already made;
    hot customers' orders are windowed in buckets and joined to a broadcast
    of just their customer rows, so no join task receives a hot customer whole.

    Only what can't be derived later goes through these shuffles. The payment
    statistics of the order fact come along, so the fact needs no further join.
    """
    statistics = payment_statistics()
    narrow = orders.select("order_id", "customer_id", "order_date", "order_status", "order_created_at")
    paid = orders_with_payments(narrow, payment_totals(payments, statistics))
    if hot_customers is None:
        threshold = tuning.get("hot_threshold", sequencing.DEFAULT_HOT_THRESHOLD)
        # Payments add no rows, and the short list is read several times.
        hot_customers = cut_lineage(sequencing.hot_keys_of(orders, "customer_id", threshold))
    seq, seq_hot = sequence_orders_split(paid, hot_customers, **tuning)
    known = customers.select(
        "customer_id",
        F.col("full_name").alias("customer_name"),
        F.col("email").alias("customer_email"),
        "customer_created_at",
        "is_missing_name_flag",
        "is_invalid_email_flag",
        "email_provider",
    )
    joined = seq.join(known, "customer_id")
    if seq_hot is not None:
        # hot customers' orders meet their own customer rows, which are broadcast unless there are very many
        hot = hot_customers.select("customer_id").distinct()
        hot_known = known.join(sequencing.broadcast_if_few(hot, hot), "customer_id", "left_semi")
        joined = joined.unionByName(seq_hot.join(sequencing.broadcast_if_few(hot_known, hot), "customer_id"))
    return joined.select("*", *order_details("order_status", "order_date", "order_created_at")).select(
        "customer_id",
        "customer_name",
        "customer_email",
        "customer_created_at",
        "is_missing_name_flag",
        "is_invalid_email_flag",
        "email_provider",
        "order_id",
        "order_date",
        "order_status",
        "is_completed_order",
        "is_cancelled_order",
        "is_pending_order",
        "order_year",
        "order_month",
        "order_quarter",
        "order_day_type",
        "order_time_of_day",
        "total_order_amount",
        "payment_count",
        "distinct_payment_methods",
        "payment_methods_used",
        "card_payment_amount",
        "gift_card_amount",
        "bank_transfer_amount",
        "coupon_amount",
        "first_payment_at",
        "last_payment_at",
        F.col("customer_order_sequence").cast(T.IntegerType()).alias("customer_order_sequence"),
        "days_since_previous_order",
        days_between(F.to_date("customer_created_at"), F.col("order_date")).alias("days_as_customer_at_order"),
        "order_type_category",
        "customer_running_total",
        "customer_running_order_count",
        "customer_3_order_avg_amount",
        F.coalesce(minute_boundaries("first_payment_at", "last_payment_at"), F.lit(0))
        .cast(T.LongType())
        .alias("payment_processing_time_minutes"),
        # kept for the marts built on top; not part of the published history view
        F.col("order_amount").alias("_order_amount"),
        F.col("order_month_date").alias("_order_month_date"),
        F.col("order_quarter_date").alias("_order_quarter_date"),
        F.col("order_day_of_week").alias("_order_day_of_week"),
        *(F.col(name).alias(f"_{name}") for name in statistics),
    )


def publishable_history(history: DataFrame) -> DataFrame:
    """The order history without the helper columns kept for the marts."""
    return history.select([c for c in history.columns if not c.startswith("_")])


# The six payment method categories, one bit each, so distinct categories are a bit count.
PAYMENT_CATEGORIES = ("Card Payment", "Gift Card", "Bank Transfer", "Coupon/Discount", "Cash", "Other")


def _category_bit(category):
    bit = F.lit(0)
    for i, name in enumerate(PAYMENT_CATEGORIES):
        bit = F.when(category == name, F.lit(1 << i)).otherwise(bit)
    return bit


def _used(cond):
    return F.max(F.when(cond, 1).otherwise(0))


def _share_if_used(used, share: Decimal):
    return F.when(used, (F.col("total_payment_amount") * dec(share)).cast(MONEY_SUM)).otherwise(
        F.lit(0).cast(MONEY_SUM)
    )


def payment_statistics() -> dict[str, F.Column]:
    """Aggregates over an order's payments that the profile and the order fact have beyond the totals."""
    method, amount = F.col("payment_method"), F.col("amount_usd")
    return {
        "amount_count": F.count(amount),
        "min_payment_amount": F.min(amount),
        "max_payment_amount": F.max(amount),
        "distinct_payment_categories": F.bit_count(F.bit_or(_category_bit(F.col("payment_method_category")))).cast("int"),
        "invalid_payment_count": F.count_if(F.col("is_invalid_amount_flag")),
        "used_card_payment": _used(method.isin(*CARD_METHODS)),
        "used_gift_card": _used(method == "gift_card"),
        "used_coupon": _used(method == "coupon"),
    }


def _payment_measures() -> dict[str, F.Column]:
    """What follows from an order's payment statistics; NULL for an order without payments."""
    count = F.col("payment_count")
    return {
        "avg_payment_amount": exact_mean(F.col("total_payment_amount"), F.col("amount_count")),
        "payment_window_minutes": minute_boundaries("first_payment_timestamp", "last_payment_timestamp").cast(T.LongType()),
        "is_split_payment_order": count > 1,
        "is_fully_paid_order": F.when(count.isNotNull(), F.col("is_completed_order") & (count > 0)),
    }


def payment_profile(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per paid order (customer validity not required): payment statistics, usage flags and shares.

    Payments are reduced to one row per order before the join with orders,
    with hash aggregation only: distinct categories are a bitmask over the six
    categories and distinct methods a single distinct count.
    """
    per_order = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("amount_usd").cast(MONEY_SUM).alias("total_payment_amount"),
        F.count_distinct("payment_method").cast("int").alias("distinct_payment_methods"),
        F.min("payment_created_at").alias("first_payment_timestamp"),
        F.max("payment_created_at").alias("last_payment_timestamp"),
        F.count_if(F.col("is_missing_method_flag")).alias("missing_method_count"),
        *(column.alias(name) for name, column in payment_statistics().items()),
    )
    stats = per_order.join(
        orders.select("order_id", "customer_id", "order_date", "order_status", "is_completed_order"), "order_id"
    )
    return stats.withColumns(_payment_measures()).select(
        F.lit("order").alias("aggregation_level"),
        "order_id",
        "customer_id",
        F.col("order_date").alias("aggregation_date"),
        "order_status",
        "is_completed_order",
        "payment_count",
        "total_payment_amount",
        "avg_payment_amount",
        "min_payment_amount",
        "max_payment_amount",
        "distinct_payment_methods",
        "distinct_payment_categories",
        _share_if_used(F.col("used_card_payment") == 1, CARD_SHARE).alias("card_payment_amount"),
        _share_if_used(F.col("used_gift_card") == 1, GIFT_CARD_SHARE).alias("gift_card_payment_amount"),
        F.lit(0).cast(MONEY_SUM).alias("bank_transfer_payment_amount"),
        _share_if_used(F.col("used_coupon") == 1, COUPON_SHARE).alias("coupon_payment_amount"),
        "first_payment_timestamp",
        "last_payment_timestamp",
        "payment_window_minutes",
        "invalid_payment_count",
        "missing_method_count",
        "is_split_payment_order",
        "is_fully_paid_order",
        "used_card_payment",
        "used_gift_card",
        "used_coupon",
    )


def order_value_tier(amount) -> F.Column:
    return labels(
        [(amount >= 500, "High Value Order"), (amount >= 100, "Medium Value Order"), (amount >= 25, "Low Value Order")],
        "Minimal Value Order",
    )


def customer_maturity(seq) -> F.Column:
    return labels(
        [(seq == 1, "First Purchase"), (seq <= 3, "Early Customer"), (seq <= 10, "Established Customer")],
        "Loyal Customer",
    )


def order_outcomes(history: DataFrame) -> DataFrame:
    """Final amount, value tier, maturity, success and recognised revenue per order of the history."""
    amount = F.col("_order_amount")
    return history.select(
        "order_id",
        "customer_id",
        "order_date",
        amount.alias("final_order_amount"),
        order_value_tier(amount).alias("order_value_tier"),
        customer_maturity(F.col("customer_order_sequence")).alias("customer_maturity_at_order"),
        (F.col("is_completed_order") & false_if_null(F.col("payment_count") > 0)).alias("is_successful_order"),
        F.when(F.col("is_completed_order"), amount).otherwise(F.lit(0).cast(MONEY_SUM)).alias("recognized_revenue"),
    )


def order_fact(history: DataFrame) -> DataFrame:
    """The order fact: history with each order's payment profile, final amount and tiers.

    The history already holds the payment statistics, so no row is shuffled again.
    """
    j = history.withColumns(
        {
            "total_payment_amount": F.col("total_order_amount"),
            "first_payment_timestamp": F.col("first_payment_at"),
            "last_payment_timestamp": F.col("last_payment_at"),
            **{name: F.col(f"_{name}") for name in payment_statistics()},
        }
    ).withColumns(_payment_measures())
    final = F.coalesce(F.col("total_payment_amount"), F.col("total_order_amount"), F.lit(0).cast(MONEY_SUM)).cast(
        MONEY_SUM
    )
    successful = false_if_null(
        F.col("is_completed_order") & F.col("is_fully_paid_order") & (F.col("invalid_payment_count") == 0)
    )
    return j.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        "is_completed_order",
        "is_cancelled_order",
        "is_pending_order",
        "order_type_category",
        "customer_order_sequence",
        "days_since_previous_order",
        "days_as_customer_at_order",
        "customer_name",
        "customer_email",
        "customer_created_at",
        "email_provider",
        "order_year",
        "order_month",
        "order_quarter",
        "order_day_type",
        "order_time_of_day",
        F.col("total_order_amount").alias("order_amount_from_history"),
        F.col("payment_count").alias("payment_count_from_history"),
        "distinct_payment_methods",
        "payment_methods_used",
        "card_payment_amount",
        "gift_card_amount",
        "bank_transfer_amount",
        "coupon_amount",
        "first_payment_at",
        "last_payment_at",
        "payment_processing_time_minutes",
        "total_payment_amount",
        "avg_payment_amount",
        "min_payment_amount",
        "max_payment_amount",
        "distinct_payment_categories",
        "used_card_payment",
        "used_gift_card",
        "used_coupon",
        "first_payment_timestamp",
        "last_payment_timestamp",
        "payment_window_minutes",
        "invalid_payment_count",
        "is_split_payment_order",
        "is_fully_paid_order",
        "customer_running_total",
        "customer_running_order_count",
        "customer_3_order_avg_amount",
        final.alias("final_order_amount"),
        order_value_tier(final).alias("order_value_tier"),
        customer_maturity(F.col("customer_order_sequence")).alias("customer_maturity_at_order"),
        successful.alias("is_successful_order"),
        F.col("_order_month_date").alias("order_month_date"),
        F.col("_order_quarter_date").alias("order_quarter_date"),
        F.col("_order_day_of_week").alias("order_day_of_week_number"),
        F.when(F.col("is_completed_order"), final).otherwise(F.lit(0).cast(MONEY_SUM)).alias("recognized_revenue"),
    )
