"""Campaign-level jobs: campaign mart, campaign-day fact and spend reports.

Daily spend rows are reduced to one row per campaign (or per campaign and
month) with partial aggregation before they meet the campaign table. The
campaign table grows with the business, so it is joined by shuffle, never
broadcast. Running metrics use one window ordered by spend day per
campaign, except for campaigns with very many rows, which are windowed per
spend day and stitched together.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commerce_marts.functions.expressions import MONEY_SUM, dec, exact_mean, labels, surrogate_key
from commerce_marts.operators import sequencing

CTR_TIERS = ((Decimal("0.05"), "High CTR"), (Decimal("0.02"), "Medium CTR"))
CONVERSION_TIERS = ((Decimal("0.10"), "High Conversion"), (Decimal("0.05"), "Medium Conversion"))


def _mean_tier(total: F.Column, count: F.Column, tiers, low: str, none: str) -> F.Column:
    """Tier of the exact mean total/count, compared as total >= t * count in decimals."""
    branches = [((count > 0) & (total >= count.cast(T.DecimalType(20, 0)) * dec(t)), name) for t, name in tiers]
    branches.append(((count > 0) & (total > 0), low))
    return labels(branches, none)


def spend_totals(daily: DataFrame) -> DataFrame:
    """One row per campaign with daily rows: sums, distinct days, rate sums and row count."""
    return daily.groupBy("campaign_id").agg(
        F.sum("daily_spend").alias("_spend"),
        F.sum("daily_impressions").alias("_impressions"),
        F.sum("daily_clicks").alias("_clicks"),
        F.sum("daily_conversions").alias("_conversions"),
        F.size(F.collect_set("spend_date")).cast(T.LongType()).alias("_days"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("click_through_rate").alias("_ctr_sum"),
        F.sum("conversion_rate").alias("_cvr_sum"),
        F.sum("cost_per_click").alias("_cpc_sum"),
        F.sum("cost_per_conversion").alias("_cpa_sum"),
    )


def campaign_totals(campaigns: DataFrame, daily: DataFrame) -> DataFrame:
    """Per campaign (with or without rows): totals, mean daily rates, budget use and tiers."""
    j = campaigns.join(spend_totals(daily), "campaign_id", "left")
    rows = F.coalesce(F.col("_rows"), F.lit(0))
    spend = F.coalesce(F.col("_spend"), F.lit(0)).cast(MONEY_SUM)
    budget = F.col("campaign_budget")

    def mean0(total):
        return F.coalesce(exact_mean(F.col(total), rows), F.lit(0.0))

    utilisation = F.when(
        budget > 0,
        F.when(rows > 0, spend.cast(T.DoubleType()) / budget.cast(T.DoubleType())),
    ).otherwise(F.lit(0.0))
    ctr_sum = F.coalesce(F.col("_ctr_sum"), F.lit(0))
    cvr_sum = F.coalesce(F.col("_cvr_sum"), F.lit(0))
    return j.select(
        "*",
        spend.alias("total_actual_spend"),
        F.coalesce(F.col("_impressions"), F.lit(0)).cast(T.LongType()).alias("total_impressions"),
        F.coalesce(F.col("_clicks"), F.lit(0)).cast(T.LongType()).alias("total_clicks"),
        F.coalesce(F.col("_conversions"), F.lit(0)).cast(T.LongType()).alias("total_conversions"),
        F.coalesce(F.col("_days"), F.lit(0)).cast(T.LongType()).alias("active_spend_days"),
        mean0("_spend").alias("avg_daily_spend"),
        mean0("_ctr_sum").alias("avg_click_through_rate"),
        mean0("_cvr_sum").alias("avg_conversion_rate"),
        mean0("_cpc_sum").alias("avg_cost_per_click"),
        mean0("_cpa_sum").alias("avg_cost_per_conversion"),
        utilisation.alias("budget_utilization_rate"),
        _mean_tier(ctr_sum, rows, CTR_TIERS, "Low CTR", "No CTR Data").alias("ctr_performance_tier"),
        _mean_tier(cvr_sum, rows, CONVERSION_TIERS, "Low Conversion", "No Conversion Data").alias(
            "conversion_performance_tier"
        ),
    ).drop("_spend", "_impressions", "_clicks", "_conversions", "_days", "_rows", "_ctr_sum", "_cvr_sum",
           "_cpc_sum", "_cpa_sum")


DIM_CAMPAIGN_COLUMNS = (
    "campaign_id", "campaign_name", "marketing_channel", "channel_category", "campaign_start_date",
    "campaign_end_date", "campaign_duration_days", "campaign_status", "campaign_budget", "budget_tier",
    "total_actual_spend", "total_impressions", "total_clicks", "total_conversions", "active_spend_days",
    "avg_daily_spend", "avg_click_through_rate", "avg_conversion_rate", "avg_cost_per_click",
    "avg_cost_per_conversion", "budget_utilization_rate", "ctr_performance_tier", "conversion_performance_tier",
)


def dim_campaigns(campaigns: DataFrame, daily: DataFrame) -> DataFrame:
    return campaign_totals(campaigns, daily).select(*DIM_CAMPAIGN_COLUMNS)


# Rows of one campaign sharing a day (restated deliveries) are ordered by their
# values, so repeated runs give the same running figures.
RUNNING_ORDER = ("spend_date", "daily_spend", "daily_impressions", "daily_clicks", "daily_conversions")
MOVING_ROWS = 7


def with_running_metrics(rows: DataFrame, hot_campaigns: DataFrame | None = None) -> DataFrame:
    """Add cumulative spend and conversions and seven-row moving means of spend and CTR per campaign.

    Campaigns with very many rows are windowed per spend day and stitched
    together (see ``sequencing.trailing_metrics``), so no campaign is sorted
    whole in one task.
    """
    out = sequencing.trailing_metrics(
        rows, "campaign_id", list(RUNNING_ORDER), ["spend_date"],
        sums=["daily_spend", "daily_conversions"], means=["daily_spend", "click_through_rate"], k=MOVING_ROWS,
        hot_keys=hot_campaigns,
    )
    return out.select(
        *rows.columns,
        F.col(sequencing.cum_col("daily_spend")).cast(MONEY_SUM).alias("cumulative_spend"),
        F.col(sequencing.cum_col("daily_conversions")).cast(T.LongType()).alias("cumulative_conversions"),
        F.col(sequencing.mean_col("daily_spend")).alias("spend_7day_moving_avg"),
        F.col(sequencing.mean_col("click_through_rate")).alias("ctr_7day_moving_avg"),
    )


RUNNING_COLUMNS = ("cumulative_spend", "cumulative_conversions", "spend_7day_moving_avg", "ctr_7day_moving_avg")


def running_metrics(daily: DataFrame, campaigns: DataFrame, hot_campaigns: DataFrame | None = None) -> DataFrame:
    """Running spend and conversions, seven-row means and a surrogate id per campaign-day row."""
    rows = daily.join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
    return with_running_metrics(rows, hot_campaigns).select(
        surrogate_key("campaign_id", "spend_date").alias("performance_id"),
        "campaign_id",
        "spend_date",
        "daily_spend",
        *RUNNING_COLUMNS,
    )


def campaign_performance(daily: DataFrame, campaigns: DataFrame, hot_campaigns: DataFrame | None = None) -> DataFrame:
    """The campaign-day fact: daily ratios and flags, campaign attributes and running metrics."""
    attrs = campaigns.select("campaign_id", "campaign_name", "marketing_channel", "channel_category", "campaign_status")
    j = with_running_metrics(daily.join(attrs, "campaign_id"), hot_campaigns)
    return j.select(
        surrogate_key("campaign_id", "spend_date").alias("performance_id"),
        "campaign_id", "spend_date", "campaign_name", "marketing_channel", "channel_category", "campaign_status",
        "daily_spend", "daily_impressions", "daily_clicks", "daily_conversions", "click_through_rate",
        "conversion_rate", "cost_per_click", "cost_per_conversion", "cost_per_thousand_impressions",
        "is_high_ctr_day", "is_high_conversion_day", "is_high_spend_day", "spend_year", "spend_month",
        "spend_quarter", "spend_month_date", "spend_day_of_week",
        *RUNNING_COLUMNS,
    )


def channel_performance_monthly(daily: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Monthly spend, reach and funnel rates per channel category.

    Rows are reduced to one per campaign and month first; distinct campaigns
    are then a plain count, with no per-group set held in memory.
    """
    month = F.trunc("spend_date", "month").alias("spend_month")
    per_campaign = daily.groupBy("campaign_id", month).agg(
        F.sum("daily_spend").alias("_s"),
        F.sum("daily_impressions").alias("_i"),
        F.sum("daily_clicks").alias("_c"),
        F.sum("daily_conversions").alias("_v"),
    )
    j = per_campaign.join(campaigns.select("campaign_id", "channel_category"), "campaign_id")
    agg = j.groupBy("channel_category", "spend_month").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("_s").cast(MONEY_SUM).alias("total_spend"),
        F.sum("_i").cast(T.LongType()).alias("total_impressions"),
        F.sum("_c").cast(T.LongType()).alias("total_clicks"),
        F.sum("_v").cast(T.LongType()).alias("total_conversions"),
    )

    def ratio(a, b):
        return F.when(F.col(b) != 0, F.col(a).cast(T.DoubleType()) / F.col(b).cast(T.DoubleType()))

    return agg.select(
        "*",
        ratio("total_clicks", "total_impressions").alias("click_through_rate"),
        ratio("total_conversions", "total_clicks").alias("conversion_rate"),
        ratio("total_spend", "total_conversions").alias("cost_per_conversion"),
    )


def budget_overruns(totals: DataFrame) -> DataFrame:
    """Campaigns that spent more than their budget, largest overrun first."""
    return (
        totals.where(F.col("budget_utilization_rate") > 1)
        .select(
            "campaign_id",
            "campaign_name",
            "campaign_budget",
            "total_actual_spend",
            "budget_utilization_rate",
            (F.col("total_actual_spend") - F.col("campaign_budget")).cast(MONEY_SUM).alias("overspend"),
        )
        .orderBy(F.col("budget_utilization_rate").desc(), "campaign_id")
    )


def spend_gaps(campaigns: DataFrame, raw_spend: DataFrame, as_of) -> DataFrame:
    """Days inside each closed campaign's flight (up to ``as_of``) without any delivered spend row.

    Flight days are generated per campaign with ``sequence``, a map-side
    expansion bounded by the flight length; delivered days are de-duplicated
    before the anti join.
    """
    flights = campaigns.where(
        F.col("campaign_end_date").isNotNull() & (F.col("campaign_end_date") >= F.col("campaign_start_date"))
    ).select(
        "campaign_id",
        F.col("campaign_start_date").alias("_from"),
        F.least(F.col("campaign_end_date"), F.lit(as_of)).alias("_to"),
    ).where(F.col("_from") <= F.col("_to"))
    days = flights.select("campaign_id", F.explode(F.sequence("_from", "_to")).alias("missing_date"))
    delivered = raw_spend.where(F.col("campaign_id").isNotNull() & F.col("date").isNotNull()).select(
        "campaign_id", F.col("date").alias("missing_date")
    ).distinct()
    return days.join(delivered, ["campaign_id", "missing_date"], "left_anti")


def high_days(daily: DataFrame) -> DataFrame:
    return daily.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if("is_high_ctr_day").alias("high_ctr_days"),
        F.count_if("is_high_conversion_day").alias("high_conversion_days"),
        F.count_if("is_high_spend_day").alias("high_spend_days"),
    )
