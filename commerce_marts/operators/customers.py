"""Customer-level jobs: the customer mart, RFM scores, lifetime value reports.

All per-customer figures come from one ``groupBy("customer_id")`` over the
order history; Spark combines partial aggregates on the map side, so the
guest-checkout account's millions of orders never meet in one task. Scores
that rank customers globally use the distributed ranking in ``ranking``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commerce_marts.config import RunConfig
from commerce_marts.functions.expressions import MONEY_SUM, days_between, dec, exact_mean, labels
from commerce_marts.operators.ranking import SortKey, ntiles
from commerce_marts.session import cut_lineage


def lifecycle_stage(days_since_last, total_orders) -> F.Column:
    return labels(
        [
            ((total_orders == 1) & (days_since_last <= 30), "New Customer"),
            (days_since_last <= 30, "Active Customer"),
            (days_since_last <= 90, "At Risk"),
            (days_since_last <= 365, "Dormant"),
        ],
        "Lost Customer",
    )


def value_tier(lifetime_value, cfg: RunConfig) -> F.Column:
    return labels(
        [
            (lifetime_value >= dec(cfg.high_value_threshold), "High Value"),
            (lifetime_value >= dec(cfg.medium_value_threshold), "Medium Value"),
            (lifetime_value >= dec(cfg.low_value_threshold), "Low Value"),
        ],
        "Minimal Value",
    )


def frequency_tier(total_orders) -> F.Column:
    return labels(
        [(total_orders >= 10, "Frequent Buyer"), (total_orders >= 5, "Regular Buyer"), (total_orders >= 2, "Repeat Buyer")],
        "One-time Buyer",
    )


CUSTOMER_ATTRIBUTES = (
    "customer_name", "customer_email", "customer_created_at", "email_provider", "has_missing_name", "has_invalid_email",
)


def _attributes(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id",
        F.col("full_name").alias("customer_name"),
        F.col("email").alias("customer_email"),
        "customer_created_at",
        "email_provider",
        F.col("is_missing_name_flag").alias("has_missing_name"),
        F.col("is_invalid_email_flag").alias("has_invalid_email"),
    )


def customer_summary(history: DataFrame, cfg: RunConfig, customers: DataFrame | None = None) -> DataFrame:
    """Lifetime counts, money and behaviour per customer with an order (no scores).

    Order measures are aggregated with fixed-width buffers only (counts, sums,
    extremes, a bitmask of quarters, one distinct count of years), so Spark
    uses hash aggregation with map-side combining. The customer's text
    attributes are joined afterwards from ``customers`` (one row per customer)
    rather than carried through the aggregation; without ``customers`` they are
    taken from the history.
    """
    amount = F.col("_order_amount")
    completed = F.col("is_completed_order")
    carried = [] if customers is not None else [
        F.max("customer_name").alias("customer_name"),
        F.max("customer_email").alias("customer_email"),
        F.max("customer_created_at").alias("customer_created_at"),
        F.max("email_provider").alias("email_provider"),
        F.bool_or("is_missing_name_flag").alias("has_missing_name"),
        F.bool_or("is_invalid_email_flag").alias("has_invalid_email"),
    ]
    agg = history.groupBy("customer_id").agg(
        *carried,
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(completed).alias("completed_orders"),
        F.count_if(F.col("is_cancelled_order")).alias("cancelled_orders"),
        F.count_if(F.col("is_pending_order")).alias("pending_orders"),
        F.sum(amount).cast(MONEY_SUM).alias("lifetime_value"),
        F.sum(F.when(completed, amount).otherwise(F.lit(0))).cast(MONEY_SUM).alias("completed_order_value"),
        F.min(amount).alias("min_order_value"),
        F.max(amount).alias("max_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("days_since_previous_order").alias("_gap_sum"),
        F.count("days_since_previous_order").alias("_gap_count"),
        F.sum(F.coalesce(F.col("payment_count"), F.lit(1))).alias("_payments"),
        F.count_if(F.col("payment_count") > 1).alias("split_payment_orders"),
        F.bit_count(F.bit_or(F.pow(F.lit(2), F.col("order_quarter") - 1).cast("int"))).cast("int").alias("quarters_active"),
        F.count_distinct("order_year").cast("int").alias("years_active"),
    )
    if customers is not None:
        agg = agg.join(_attributes(customers), "customer_id")
    as_of = F.lit(cfg.as_of)
    recency = days_between(F.col("last_order_date"), as_of)
    return agg.select(
        "customer_id",
        "customer_name",
        "customer_email",
        "customer_created_at",
        "email_provider",
        "has_missing_name",
        "has_invalid_email",
        "total_orders",
        "completed_orders",
        "cancelled_orders",
        "pending_orders",
        "lifetime_value",
        "completed_order_value",
        exact_mean(F.col("lifetime_value"), F.col("total_orders")).alias("average_order_value"),
        "min_order_value",
        "max_order_value",
        "first_order_date",
        "last_order_date",
        exact_mean(F.col("_gap_sum"), F.col("_gap_count")).alias("avg_days_between_orders"),
        exact_mean(F.col("_payments"), F.col("total_orders")).alias("avg_payments_per_order"),
        "split_payment_orders",
        "quarters_active",
        "years_active",
        recency.alias("days_since_last_order"),
        F.col("total_orders").alias("order_frequency"),
        F.col("lifetime_value").alias("monetary_value"),
        days_between(F.to_date("customer_created_at"), as_of).alias("customer_tenure_days"),
        exact_mean(F.col("completed_orders"), F.col("total_orders")).alias("order_completion_rate"),
        lifecycle_stage(recency, F.col("total_orders")).alias("customer_lifecycle_stage"),
        value_tier(F.col("lifetime_value"), cfg).alias("customer_value_tier"),
        frequency_tier(F.col("total_orders")).alias("order_frequency_tier"),
    )


# Orders of the three quintile scores; the customer id breaks ties, so 5 is best.
RFM_ORDERS = (
    ("recency_score", (SortKey("days_since_last_order", ascending=False), SortKey("customer_id"))),
    ("frequency_score", (SortKey("total_orders"), SortKey("customer_id"))),
    ("monetary_score", (SortKey("lifetime_value"), SortKey("customer_id"))),
)
CLV_DECILE_ORDER = (("clv_decile", (SortKey("lifetime_value"), SortKey("customer_id"))),)


def rfm_scores(summary: DataFrame, approximate: bool = False) -> DataFrame:
    """customer_id and the three global quintile scores."""
    base = summary.select("customer_id", "days_since_last_order", "total_orders", "lifetime_value")
    scored = ntiles(base, RFM_ORDERS, 5, tolerance=0.005 if approximate else 0)
    return scored.select("customer_id", "recency_score", "frequency_score", "monetary_score")


def rfm_segment() -> F.Column:
    """The name of a customer's segment by its quintile scores; the first that fits."""
    recent, frequent = F.col("recency_score") >= 3, F.col("frequency_score") >= 3
    best = F.least("recency_score", "frequency_score", "monetary_score") >= 4
    return labels([(best, "Champions"), (recent & frequent, "Loyal"), (recent, "Promising"), (frequent, "At Risk")], "Hibernating")


def dim_customers(summary: DataFrame) -> DataFrame:
    """The customer mart: the summary plus RFM scores, in mart column order.

    The summary is stored once; the ranking and the join both read it from there.
    """
    summary = cut_lineage(summary)
    scores = rfm_scores(summary)
    j = summary.join(scores, "customer_id")
    return j.select(
        "customer_id", "customer_name", "customer_email", "customer_created_at", "email_provider",
        "has_missing_name", "has_invalid_email", "total_orders", "completed_orders", "cancelled_orders",
        "pending_orders", "lifetime_value", "completed_order_value", "average_order_value", "min_order_value",
        "max_order_value", "first_order_date", "last_order_date", "avg_days_between_orders",
        "avg_payments_per_order", "split_payment_orders", "quarters_active", "years_active",
        "days_since_last_order", "order_frequency", "monetary_value", "customer_tenure_days",
        "order_completion_rate", "recency_score", "frequency_score", "monetary_score",
        "customer_lifecycle_stage", "customer_value_tier", "order_frequency_tier",
    )


def clv_deciles(summary: DataFrame) -> DataFrame:
    base = summary.select("customer_id", "lifetime_value")
    return ntiles(base, CLV_DECILE_ORDER, 10)


def predicted_clv_columns() -> list[F.Column]:
    """Lifespan, cadence, mean order value and the cadence-based projection."""
    lifespan = days_between(F.col("first_order_date"), F.col("last_order_date"))
    gap = F.when(F.col("total_orders") > 1, lifespan.cast(T.DoubleType()) / (F.col("total_orders") - 1)).otherwise(
        F.lit(0.0)
    )
    ltv = F.col("lifetime_value").cast(T.DoubleType())
    projected = F.when(
        (gap > 0) & F.col("customer_lifecycle_stage").isin("Active Customer", "New Customer"),
        ltv * (F.lit(365.0) / gap) * F.lit(2.0),
    ).otherwise(ltv)
    return [
        lifespan.alias("customer_lifespan_days"),
        gap.alias("avg_days_between_orders"),
        exact_mean(F.col("lifetime_value"), F.col("total_orders")).alias("average_order_value"),
        F.col("lifetime_value").alias("historical_clv"),
        projected.alias("predicted_clv"),
    ]


def predicted_clv(summary: DataFrame) -> DataFrame:
    return summary.select("customer_id", *predicted_clv_columns()).orderBy(
        F.col("predicted_clv").desc(), F.col("customer_id")
    )


def lifetime_value_report(summary: DataFrame) -> DataFrame:
    """Historical and projected value with stage, tier and value decile, highest projection first.

    The summary is stored once; the ranking and the join both read it from there.
    """
    summary = cut_lineage(summary)
    deciles = clv_deciles(summary).select("customer_id", "clv_decile")
    j = summary.join(deciles, "customer_id")
    return j.select(
        "customer_id",
        "customer_name",
        "total_orders",
        "lifetime_value",
        "first_order_date",
        "last_order_date",
        "customer_lifecycle_stage",
        "customer_value_tier",
        *predicted_clv_columns(),
        "clv_decile",
    ).orderBy(F.col("predicted_clv").desc(), F.col("customer_id"))


def calculate_ltv(history: DataFrame) -> DataFrame:
    """The value function applied to each customer's list of order amounts.

    The function (``ltv_of_list``) sums a list of amounts, NULL elements
    counting 0, as a double, 0.0 for an empty list; order dates do not affect
    it. Because it is a sum, it distributes over any split of the list, so the
    job evaluates it as an aggregate whose partial sums combine on the map
    side instead of building one list per customer: the guest account's list
    alone would not fit in one task. Summation stays in decimals; the cast to
    double comes last.
    """
    zero = F.lit(0).cast(MONEY_SUM)
    totals = history.groupBy("customer_id").agg(
        F.sum(F.coalesce(F.col("total_order_amount"), zero)).cast(MONEY_SUM).alias("_total")
    )
    return totals.select("customer_id", F.coalesce(F.col("_total").cast(T.DoubleType()), F.lit(0.0)).alias("ltv"))


def ltv_of_list(values: F.Column) -> F.Column:
    """Sum of a list of amounts, NULL elements as 0, as a double; 0.0 for NULL or empty lists."""
    zero = F.lit(0).cast(MONEY_SUM)
    total = F.aggregate(values, zero, lambda acc, x: (acc + F.coalesce(x, zero)).cast(MONEY_SUM))
    return F.coalesce(total.cast(T.DoubleType()), F.lit(0.0))


def top_customers(summary: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` customers with the highest lifetime value (ties by id)."""
    top = summary.select("customer_id", "lifetime_value", "total_orders").orderBy(
        F.col("lifetime_value").desc(), F.col("customer_id")
    ).limit(limit)
    rank = F.row_number().over(Window.orderBy(F.col("lifetime_value").desc(), "customer_id"))
    return top.select(rank.alias("value_rank"), "customer_id", "lifetime_value", "total_orders")


def lifecycle_stage_summary(summary: DataFrame) -> DataFrame:
    return summary.groupBy("customer_lifecycle_stage", "customer_value_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("lifetime_value").cast(MONEY_SUM).alias("total_lifetime_value"),
        exact_mean(F.sum("lifetime_value"), F.count(F.lit(1))).alias("avg_lifetime_value"),
    )
