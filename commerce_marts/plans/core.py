"""Core marts and their reports as queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.operators import customers as customer_ops
from commerce_marts.operators import revenue as revenue_ops
from commerce_marts.plans.context import Models, warehouse
from commerce_marts.plans.shape import shaped

ORDER_PAYMENT_TOTALS = (
    "order_id bigint, total_order_amount decimal(38,2), payment_count bigint, distinct_payment_methods int, "
    "payment_methods_used string, card_payment_amount decimal(38,2), gift_card_amount decimal(38,2), "
    "bank_transfer_amount decimal(38,2), coupon_amount decimal(38,2), first_payment_at timestamp_ntz, "
    "last_payment_at timestamp_ntz"
)
CUSTOMER_ORDER_SEQUENCE = (
    "order_id bigint, customer_id bigint, order_date date, customer_order_sequence int, "
    "days_since_previous_order int, days_as_customer_at_order int, order_type_category string, "
    "customer_running_total decimal(38,2), customer_3_order_avg_amount double"
)
CUSTOMER_SEGMENTS = (
    "customer_id bigint, total_orders bigint, completed_orders bigint, lifetime_value decimal(38,2), "
    "last_order_date date, days_since_last_order int, customer_lifecycle_stage string, "
    "customer_value_tier string, order_frequency_tier string"
)
RFM_SCORES = "customer_id bigint, recency_score int, frequency_score int, monetary_score int"
CLV_DECILES = "customer_id bigint, lifetime_value decimal(38,2), clv_decile int"
PREDICTED_CLV = (
    "customer_id bigint, customer_lifespan_days int, avg_days_between_orders double, average_order_value double, "
    "historical_clv decimal(38,2), predicted_clv double"
)
CALCULATE_LTV = "customer_id bigint, ltv double"
ORDER_VALUE_TIERS = (
    "order_id bigint, customer_id bigint, order_date date, final_order_amount decimal(38,2), "
    "order_value_tier string, customer_maturity_at_order string, is_successful_order boolean, "
    "recognized_revenue decimal(38,2)"
)
ORDER_PAYMENT_STATS = (
    "order_id bigint, payment_count bigint, total_payment_amount decimal(38,2), avg_payment_amount double, "
    "min_payment_amount decimal(18,2), max_payment_amount decimal(18,2), distinct_payment_categories int, "
    "payment_window_minutes bigint, is_split_payment_order boolean, is_fully_paid_order boolean, "
    "card_payment_amount decimal(38,2), gift_card_payment_amount decimal(38,2), "
    "coupon_payment_amount decimal(38,2), bank_transfer_payment_amount decimal(38,2)"
)
MONTHLY_RECURRING_REVENUE = (
    "order_month date, active_customers bigint, total_monthly_revenue decimal(38,2), "
    "avg_revenue_per_customer double, prev_month_revenue decimal(38,2), revenue_growth decimal(38,2), "
    "revenue_growth_rate double"
)
TOP_CUSTOMERS = "value_rank int, customer_id bigint, lifetime_value decimal(38,2), total_orders bigint"
LIFECYCLE_SUMMARY = (
    "customer_lifecycle_stage string, customer_value_tier string, customers bigint, "
    "total_lifetime_value decimal(38,2), avg_lifetime_value double"
)
ASSERT_POSITIVE = "order_id bigint, final_order_amount decimal(38,2)"


def order_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order payment dollars, count, methods used and amount per payment category."""
    return shaped(Models(spark, data_dir).payment_totals, ORDER_PAYMENT_TOTALS)


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's position in its customer's history: sequence, gap, tenure, running total."""
    return shaped(Models(spark, data_dir).history, CUSTOMER_ORDER_SEQUENCE)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer counts, lifetime value, recency, lifecycle stage and tiers."""
    return shaped(Models(spark, data_dir).customer_summary, CUSTOMER_SEGMENTS)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact global recency, frequency and monetary quintiles (5 is best)."""
    return shaped(customer_ops.rfm_scores(Models(spark, data_dir).customer_summary), RFM_SCORES)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile scores whose groups start within half a percent of all customers of their exact place."""
    return shaped(customer_ops.rfm_scores(Models(spark, data_dir).customer_summary, approximate=True), RFM_SCORES)


def clv_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact global decile of historical lifetime value (10 = most valuable)."""
    return shaped(customer_ops.clv_deciles(Models(spark, data_dir).customer_summary), CLV_DECILES)


def predicted_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical and cadence-projected lifetime value, highest projection first."""
    return shaped(customer_ops.predicted_clv(Models(spark, data_dir).customer_summary), PREDICTED_CLV)


def calculate_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lifetime-value function over each customer's order amounts."""
    return shaped(customer_ops.calculate_ltv(Models(spark, data_dir).history), CALCULATE_LTV)


def order_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order final amount, value tier, customer maturity, success flag and recognised revenue."""
    return shaped(Models(spark, data_dir).outcomes, ORDER_VALUE_TIERS)


def order_payment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment statistics and fixed-share allocations per paid order."""
    return shaped(Models(spark, data_dir).profile, ORDER_PAYMENT_STATS)


def completed_revenue_input(models: Models) -> DataFrame:
    return models.history.select(
        "customer_id", "order_date", "is_completed_order", F.col("_order_amount").alias("final_order_amount")
    )


def monthly_recurring_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed-order revenue per month, active customers and growth over the previous month."""
    m = Models(spark, data_dir)
    return shaped(revenue_ops.monthly_revenue(completed_revenue_input(m)), MONTHLY_RECURRING_REVENUE).orderBy(
        "order_month"
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV report: value, stage, tier, projection and value decile, highest projection first."""
    return customer_ops.lifetime_value_report(Models(spark, data_dir).customer_summary)


def top_customers_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred customers with the highest lifetime value."""
    return shaped(customer_ops.top_customers(Models(spark, data_dir).customer_summary, 100), TOP_CUSTOMERS)


def lifecycle_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and value per lifecycle stage and value tier."""
    return shaped(customer_ops.lifecycle_stage_summary(Models(spark, data_dir).customer_summary), LIFECYCLE_SUMMARY)


def assert_positive_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed orders whose final amount is missing or not positive."""
    o = Models(spark, data_dir).history
    bad = o.where(F.col("is_completed_order") & ~(F.col("_order_amount") > 0))
    return shaped(bad.withColumnRenamed("_order_amount", "final_order_amount"), ASSERT_POSITIVE)


def build_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer mart as a table (replacing the previous version) and return it."""
    store = warehouse(spark, data_dir)
    store.write("dim_customers", Models(spark, data_dir).dim_customers)
    return store.read("dim_customers")


def build_fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order fact as a table (replacing the previous version) and return it."""
    store = warehouse(spark, data_dir)
    store.write("fct_orders", Models(spark, data_dir).fact_orders)
    return store.read("fct_orders")
