"""Marketing marts and campaign reports as queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commerce_marts.operators import campaigns as campaign_ops
from commerce_marts.plans.context import Models, warehouse
from commerce_marts.plans.shape import shaped

CAMPAIGN_TOTALS = (
    "campaign_id bigint, total_actual_spend decimal(38,2), total_impressions bigint, total_clicks bigint, "
    "total_conversions bigint, active_spend_days bigint, avg_daily_spend double, avg_click_through_rate double, "
    "avg_conversion_rate double, budget_utilization_rate double, ctr_performance_tier string, "
    "conversion_performance_tier string"
)
CAMPAIGN_RUNNING_METRICS = (
    "performance_id string, campaign_id bigint, spend_date date, daily_spend decimal(18,2), "
    "cumulative_spend decimal(38,2), cumulative_conversions bigint, spend_7day_moving_avg double, "
    "ctr_7day_moving_avg double"
)
CHANNEL_PERFORMANCE_MONTHLY = (
    "channel_category string, spend_month date, campaigns bigint, total_spend decimal(38,2), "
    "total_impressions bigint, total_clicks bigint, total_conversions bigint, click_through_rate double, "
    "conversion_rate double, cost_per_conversion double"
)
CAMPAIGN_BUDGET_OVERRUNS = (
    "campaign_id bigint, campaign_name string, campaign_budget decimal(18,2), total_actual_spend decimal(38,2), "
    "budget_utilization_rate double, overspend decimal(38,2)"
)
CAMPAIGN_SPEND_GAPS = "campaign_id bigint, missing_date date"
CAMPAIGN_HIGH_DAYS = (
    "campaign_id bigint, days bigint, high_ctr_days bigint, high_conversion_days bigint, high_spend_days bigint"
)


def campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: spend totals, mean daily rates, budget use and performance tiers."""
    return shaped(Models(spark, data_dir).campaign_totals, CAMPAIGN_TOTALS)


def campaign_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running spend and conversions, seven-row moving means and a surrogate id per campaign-day row."""
    m = Models(spark, data_dir)
    return shaped(campaign_ops.running_metrics(m.daily_ratios, m.campaigns, m.hot_campaigns), CAMPAIGN_RUNNING_METRICS)


def channel_performance_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend, reach and funnel rates per channel category."""
    m = Models(spark, data_dir)
    return shaped(campaign_ops.channel_performance_monthly(m.daily_ratios, m.campaigns), CHANNEL_PERFORMANCE_MONTHLY)


def campaign_budget_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns whose spend exceeds their budget, with the overspend, largest first."""
    return shaped(campaign_ops.budget_overruns(Models(spark, data_dir).campaign_totals), CAMPAIGN_BUDGET_OVERRUNS)


def campaign_spend_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days inside each closed campaign's flight with no delivered spend row."""
    m = Models(spark, data_dir)
    return shaped(campaign_ops.spend_gaps(m.campaigns, m.raw.ad_spend, m.cfg.as_of), CAMPAIGN_SPEND_GAPS)


def campaign_high_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: days with rows and counts of high-CTR, high-conversion and high-spend days."""
    return shaped(campaign_ops.high_days(Models(spark, data_dir).daily_ratios), CAMPAIGN_HIGH_DAYS)


def build_dim_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the campaign mart as a table (replacing the previous version) and return it."""
    store = warehouse(spark, data_dir)
    store.write("dim_campaigns", Models(spark, data_dir).dim_campaigns)
    return store.read("dim_campaigns")


def build_fct_campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the campaign-day fact as a table (replacing the previous version) and return it."""
    store = warehouse(spark, data_dir)
    store.write("fct_campaign_performance", Models(spark, data_dir).campaign_performance)
    return store.read("fct_campaign_performance")
