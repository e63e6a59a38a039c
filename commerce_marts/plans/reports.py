"""Business reports over the marts as queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.operators import activity as activity_ops
from commerce_marts.operators import revenue as revenue_ops
from commerce_marts.operators.sampling import bernoulli_sample
from commerce_marts.plans.context import Models, dataset_store
from commerce_marts.plans.shape import shaped
from commerce_marts.sources.seeds import read_calendar

COHORT_RETENTION = (
    "cohort_month date, months_since_first int, cohort_size bigint, active_customers bigint, retention_rate double"
)
PAYMENT_METHOD_MIX = (
    "payment_month date, payment_method_category string, payment_count bigint, total_amount_usd decimal(38,2), "
    "share_of_month double"
)
ORDER_STATUS_MONTHLY = "order_month_date date, order_status string, orders bigint"
NEW_VS_RETURNING = "order_month date, order_type_category string, orders bigint, recognized_revenue decimal(38,2)"
DAILY_REVENUE_CALENDAR = (
    "calendar_date date, day_of_week int, is_weekend boolean, is_holiday boolean, orders bigint, "
    "completed_orders bigint, recognized_revenue decimal(38,2)"
)
APPROX_MONTHLY_ACTIVE = "order_month date, approx_customers double"
APPROX_QUANTILES = "order_month date, orders bigint, p50 double, p90 double, p99 double"
ACTIVE_BY_SPAN = "first_month date, last_month date, active_customers bigint"
SAMPLE_ORDERS = "order_id bigint, order_status string"

# Share of each status stratum kept for manual audit, and the seed that fixes the draw.
AUDIT_SAMPLE_RATE = 0.01
AUDIT_SAMPLE_SEED = 20250131


def _outcomes(m: Models) -> DataFrame:
    """Orders of known customers with status, sequence category and recognised revenue."""
    return m.history.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        "order_type_category",
        F.when(F.col("is_completed_order"), F.col("_order_amount")).otherwise(F.lit(0)).alias("recognized_revenue"),
        F.col("_order_amount").alias("final_order_amount"),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-order-month cohort ordering in each later month."""
    return shaped(revenue_ops.cohort_retention(Models(spark, data_dir).history), COHORT_RETENTION)


def payment_method_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payment counts and dollars per method category with each category's share."""
    return shaped(revenue_ops.payment_method_mix_monthly(Models(spark, data_dir).payments), PAYMENT_METHOD_MIX)


def order_status_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly order counts per status as received."""
    return shaped(revenue_ops.order_status_monthly(Models(spark, data_dir).orders), ORDER_STATUS_MONTHLY)


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders and recognised revenue by first, second and repeat orders."""
    return shaped(revenue_ops.new_vs_returning(_outcomes(Models(spark, data_dir))), NEW_VS_RETURNING)


def daily_revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily orders and recognised revenue on the calendar with weekend and holiday flags."""
    m = Models(spark, data_dir)
    calendar = read_calendar(spark, data_dir)
    return shaped(
        revenue_ops.daily_revenue_calendar(_outcomes(m), calendar, m.cfg.start_date, m.cfg.as_of),
        DAILY_REVENUE_CALENDAR,
    )


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per month (HyperLogLog++, 1% standard error)."""
    return shaped(revenue_ops.approx_monthly_active_customers(Models(spark, data_dir).history), APPROX_MONTHLY_ACTIVE)


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amount per month."""
    return shaped(revenue_ops.approx_amount_quantiles(_outcomes(Models(spark, data_dir))), APPROX_QUANTILES)


def sample_orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified one-percent sample of orders per status for manual audit (same seed, same sample)."""
    orders = Models(spark, data_dir).orders
    return shaped(bernoulli_sample(orders, "order_id", AUDIT_SAMPLE_RATE, AUDIT_SAMPLE_SEED), SAMPLE_ORDERS)


ORDER_STATUS_TRANSITIONS = "from_status string, to_status string, transitions bigint"
PAYMENT_DELAY = (
    "order_month date, paid_orders bigint, avg_hours_to_first_payment double, share_paid_within_day double, "
    "paid_before_placement bigint"
)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How orders move between statuses: changes between consecutive versions, per (from, to) pair."""
    from commerce_marts.operators.staging import status_transitions

    return shaped(status_transitions(Models(spark, data_dir).raw.orders), ORDER_STATUS_TRANSITIONS)


def payment_delay_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month: paid orders, mean hours to first payment, share paid within a day, payments before placement."""
    m = Models(spark, data_dir)
    return shaped(revenue_ops.payment_delay_monthly(m.orders, m.payments), PAYMENT_DELAY)


FULFILMENT_TIMES = (
    "order_month date, delivered_orders bigint, avg_days_to_delivery double, share_within_week double, "
    "max_days_to_delivery double"
)


def order_fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month: delivered orders, mean and longest days from placement to delivery, share within a week."""
    m = Models(spark, data_dir)
    return shaped(revenue_ops.fulfilment_times(m.orders, m.raw.orders), FULFILMENT_TIMES)


def active_customers_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct buying customers of every span of months, from the stored monthly activity."""
    m, store = Models(spark, data_dir), dataset_store(spark, data_dir)
    store.write("monthly_activity", activity_ops.monthly_activity(m.orders, m.customers))
    spans = activity_ops.active_by_span(store.read("monthly_activity"), m.cfg.start_date, m.cfg.as_of)
    return shaped(spans, ACTIVE_BY_SPAN)
