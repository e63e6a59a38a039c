"""Reports that join several models: billing, attribution, revenue movements and key figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.operators import attribution, billing, budgets, journeys, lifecycle, scorecard
from commerce_marts.operators import customers as customer_ops
from commerce_marts.plans.context import Models
from commerce_marts.plans.shape import shaped
from commerce_marts.session import cut_lineage
from commerce_marts.sources.seeds import read_categories

CATEGORY_REVENUE = (
    "order_month date, category_id bigint, category_name string, orders bigint, units bigint, "
    "revenue decimal(38,2), revenue_share double"
)
RECONCILIATION = (
    "order_id bigint, order_status string, billed_amount decimal(38,2), paid_amount decimal(38,2), "
    "balance decimal(38,2), payment_state string"
)
ATTRIBUTION = (
    "campaign_id bigint, activity_date date, marketing_channel string, attributed_orders bigint, "
    "attributed_revenue decimal(38,2), ad_spend decimal(38,2), return_on_ad_spend double"
)
MOVEMENTS = (
    "month date, total_revenue decimal(38,2), new_revenue decimal(38,2), reactivated_revenue decimal(38,2), "
    "expansion_revenue decimal(38,2), contraction_revenue decimal(38,2), churned_revenue decimal(38,2), "
    "churned_customers bigint, churn_rate double"
)
SCORECARD = (
    "month date, new_customers bigint, active_customers bigint, orders bigint, completed_orders bigint, "
    "order_completion_rate double, payment_success_rate double, recognized_revenue decimal(38,2), "
    "average_order_value double, revenue_growth_rate double, ad_spend decimal(38,2), return_on_ad_spend double, "
    "cost_per_new_customer double"
)
NAMED_SEGMENTS = "customer_id bigint, recency_score int, frequency_score int, monetary_score int, rfm_segment string"
MIGRATIONS = "month date, from_stage string, to_stage string, customers bigint, share_of_from_stage double"


def category_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed revenue, orders and units of delivered orders per month and product category."""
    m = Models(spark, data_dir)
    delivered = m.orders.where("is_completed_order").join(m.customers.select("customer_id"), "customer_id", "left_semi")
    return shaped(billing.category_revenue(delivered, m.raw.order_items, read_categories(spark, data_dir)), CATEGORY_REVENUE)


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payments settle, exceed or fall short of what was billed."""
    m = Models(spark, data_dir)
    return shaped(billing.payment_reconciliation(m.orders, m.raw.order_items, m.raw.payments), RECONCILIATION)


def _campaign_returns(m: Models) -> DataFrame:
    touches = m.raw.campaign_touches.where("customer_id is not null and touched_at is not null")
    touches = touches.join(m.campaigns.select("campaign_id"), "campaign_id", "left_semi")
    placed = m.orders.select("order_id", F.col("order_created_at").alias("created_at"))
    orders = m.outcomes.select("order_id", "customer_id", "order_date", "recognized_revenue").join(placed, "order_id")
    attributed = attribution.last_touches(orders, touches)
    return attribution.campaign_returns(attributed, m.daily_ratios, m.campaigns)


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of the orders that followed a campaign touch, against the campaign's spend, per day."""
    return shaped(_campaign_returns(Models(spark, data_dir)), ATTRIBUTION)


def channel_budget_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's advertising budget split among channels by how their revenue responds to spend."""
    m = Models(spark, data_dir)
    next_month = (m.cfg.as_of + dt.timedelta(days=1)).replace(day=1)
    return budgets.budget_plan(budgets.response_curves(_campaign_returns(m), next_month))


def revenue_movements_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in revenue, explained by new, returning, growing, shrinking and lost customers."""
    m = Models(spark, data_dir)
    return shaped(scorecard.revenue_movements(m.outcomes, m.cfg.as_of.replace(day=1)), MOVEMENTS)


def executive_kpis_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company's key figures per month: customers, orders, revenue, growth and advertising."""
    m = Models(spark, data_dir)
    outcomes = m.history.select("order_id", "is_completed_order", "customer_id", "order_date", "payment_count", "_order_amount")
    completed = F.col("is_completed_order")
    outcomes = outcomes.select(
        "customer_id",
        "order_date",
        "is_completed_order",
        (completed & (F.coalesce("payment_count", F.lit(0)) > 0)).alias("is_successful_order"),
        F.when(completed, F.col("_order_amount")).otherwise(0).alias("recognized_revenue"),
    )
    figures = scorecard.monthly_scorecard(outcomes, m.customers, m.daily_ratios, m.campaigns, m.cfg.start_date, m.cfg.as_of)
    return shaped(figures, SCORECARD)


def customer_rfm_segments_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with their quintile scores and the segment that these stand for."""
    scores = customer_ops.rfm_scores(Models(spark, data_dir).customer_summary)
    return shaped(scores.withColumn("rfm_segment", customer_ops.rfm_segment()), NAMED_SEGMENTS)


def channel_journey_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders credited to each channel by what would be lost without it over whole customer journeys."""
    m = Models(spark, data_dir)
    touches = m.raw.campaign_touches.where("customer_id is not null and touched_at is not null")
    touches = touches.join(m.campaigns.select("campaign_id", "channel_category"), "campaign_id")
    orders = m.orders.join(m.customers.select("customer_id"), "customer_id", "left_semi")
    orders = orders.select("customer_id", F.col("order_created_at").alias("created_at"))
    touches = touches.select("customer_id", "touch_id", "touched_at", "channel_category")
    return journeys.channel_credits(cut_lineage(journeys.journey_touches(touches, orders)))


def lifecycle_stage_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers went from each lifecycle stage to each other in every month."""
    m = Models(spark, data_dir)
    return shaped(lifecycle.stage_migrations(m.orders, m.customers, m.cfg), MIGRATIONS)
