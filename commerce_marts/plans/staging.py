"""Staging and intermediate models as queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commerce_marts.operators import orders as order_ops
from commerce_marts.plans.context import Models
from commerce_marts.plans.shape import shaped

STG_CUSTOMERS = (
    "customer_id bigint, first_name string, last_name string, full_name string, email string, "
    "customer_created_at timestamp_ntz, customer_updated_at timestamp_ntz, is_missing_name_flag boolean, "
    "is_invalid_email_flag boolean, email_provider string"
)
STG_ORDERS = (
    "order_id bigint, customer_id bigint, order_date date, order_status string, order_created_at timestamp_ntz, "
    "order_updated_at timestamp_ntz, is_completed_order boolean, is_cancelled_order boolean, "
    "is_pending_order boolean, order_year int, order_month int, order_quarter int, order_day int, "
    "order_day_of_week int, order_month_date date, order_quarter_date date, order_week_date date, "
    "order_day_type string, order_time_of_day string"
)
STG_PAYMENTS = (
    "payment_id string, order_id bigint, payment_method string, amount_cents bigint, amount_usd decimal(18,2), "
    "payment_created_at timestamp_ntz, payment_method_category string, is_invalid_amount_flag boolean, "
    "is_missing_method_flag boolean, payment_amount_tier string, payment_year int, payment_month int, "
    "payment_quarter int, payment_day int, payment_hour int"
)
STG_CAMPAIGNS = (
    "campaign_id bigint, campaign_name string, marketing_channel string, campaign_start_date date, "
    "campaign_end_date date, campaign_budget decimal(18,2), campaign_created_at timestamp_ntz, "
    "campaign_updated_at timestamp_ntz, campaign_status string, campaign_duration_days int, "
    "channel_category string, budget_tier string, campaign_start_year int, campaign_start_month int, "
    "campaign_start_quarter int"
)
AD_SPEND_DAILY_RATIOS = (
    "campaign_id bigint, spend_date date, daily_spend decimal(18,2), daily_impressions bigint, "
    "daily_clicks bigint, daily_conversions bigint, click_through_rate decimal(10,4), "
    "conversion_rate decimal(10,4), cost_per_click decimal(18,2), cost_per_conversion decimal(18,2), "
    "cost_per_thousand_impressions decimal(18,2), is_high_ctr_day boolean, is_high_conversion_day boolean, "
    "is_high_spend_day boolean"
)


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customers: full name, normalised email, missing-name / invalid-email flags, provider."""
    return shaped(Models(spark, data_dir).customers, STG_CUSTOMERS)


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each order inside the date window, with flags and calendar parts."""
    return shaped(Models(spark, data_dir).orders, STG_ORDERS)


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct complete payments with dollars, category, flags, tier and time parts."""
    return shaped(Models(spark, data_dir).payments, STG_PAYMENTS)


def stg_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid campaigns with status on the run date, duration, channel category and budget tier."""
    return shaped(Models(spark, data_dir).campaigns, STG_CAMPAIGNS)


def stg_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consistent daily ad spend with funnel ratios, flags and the spend day's calendar parts."""
    return Models(spark, data_dir).ad_spend


def ad_spend_daily_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel ratios (exact half-up rounding) and high-performance flags per consistent spend row."""
    return shaped(Models(spark, data_dir).daily_ratios, AD_SPEND_DAILY_RATIOS)


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order of a known customer with payment totals, category amounts and running metrics."""
    return order_ops.publishable_history(Models(spark, data_dir).history)


def order_payment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paid order: payment statistics, usage flags and fixed-share allocations."""
    return Models(spark, data_dir).profile
