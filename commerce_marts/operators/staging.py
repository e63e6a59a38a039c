"""Cleaning of the five raw sources.

Each function is one projection plus one filter over a raw table, so
Catalyst pushes the filters into the Parquet scan and prunes unused columns.
The two de-duplications (order versions, repeated payment events) start
with aggregations that Spark pre-aggregates on the map side, so a row that
is repeated millions of times collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_marts.config import RunConfig
from commerce_marts.operators.history import latest_by_key
from commerce_marts.functions.expressions import (
    RATE,
    MONEY,
    calendar_parts,
    cents_to_dollars,
    days_between,
    dec,
    false_if_null,
    half_up_ratio,
    labels,
    ratio_above,
    time_of_day,
)

# Accepted values of the source columns, as declared for the raw tables.
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "returned", "cancelled")
PAYMENT_METHODS = ("credit_card", "debit_card", "gift_card", "bank_transfer", "coupon", "cash")
CAMPAIGN_CHANNELS = ("email", "social", "search", "display", "direct", "referral")


# ---------------------------------------------------------------- customers

def email_provider(raw_email: Column) -> Column:
    """Provider from the raw address; case and blanks are kept, so 'A@GMAIL.COM' is 'Other'."""
    return labels(
        [
            (raw_email.endswith("gmail.com"), "Gmail"),
            (raw_email.endswith("yahoo.com"), "Yahoo"),
            (raw_email.endswith("outlook.com") | raw_email.endswith("hotmail.com"), "Microsoft"),
        ],
        "Other",
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """One row per customer with an id and a sign-up time; flagged rows are kept."""
    email = F.col("email")
    return raw.where(F.col("id").isNotNull() & F.col("created_at").isNotNull()).select(
        F.col("id").alias("customer_id"),
        "first_name",
        "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        F.lower(F.trim(email)).alias("email"),
        F.col("created_at").alias("customer_created_at"),
        F.col("updated_at").alias("customer_updated_at"),
        (F.col("first_name").isNull() | F.col("last_name").isNull()).alias("is_missing_name_flag"),
        (email.isNull() | (email == "") | ~email.contains("@")).alias("is_invalid_email_flag"),
        email_provider(email).alias("email_provider"),
    )


# ------------------------------------------------------------------- orders

def latest_versions(raw_orders: DataFrame) -> DataFrame:
    """The current version of every order: its row with the latest ``updated_at`` (NULL oldest)."""
    return latest_by_key(raw_orders, "id", "updated_at")


def status_transitions(raw_orders: DataFrame) -> DataFrame:
    """Status changes between consecutive versions of each order, counted per (from, to) pair.

    Versions are the distinct rows of an order ordered by ``updated_at``
    (NULL first); exact repeats are collapsed by a map-side ``distinct``
    first, so the window per order only sees its distinct versions.
    """
    versions = raw_orders.where(F.col("id").isNotNull()).select("id", "status", "updated_at").distinct()
    w = Window.partitionBy("id").orderBy(F.col("updated_at").asc_nulls_first(), F.col("status").asc_nulls_first())
    steps = versions.select(F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"),
                            F.row_number().over(w).alias("_step"))
    changed = steps.where((F.col("_step") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def order_flags(status: Column) -> list[Column]:
    return [
        false_if_null(status == "delivered").alias("is_completed_order"),
        false_if_null(status.isin("cancelled", "returned")).alias("is_cancelled_order"),
        false_if_null(status.isin("pending", "processing")).alias("is_pending_order"),
    ]


def order_details(status: str, order_date: str, created_at: str) -> list[Column]:
    """Status flags, calendar parts and time of day of an order, which follow from these three columns."""
    return [
        *order_flags(F.col(status)),
        *calendar_parts(order_date, "order"),
        time_of_day(created_at).alias("order_time_of_day"),
    ]


def clean_orders(raw_orders: DataFrame, cfg: RunConfig) -> DataFrame:
    """Current order versions inside the date window, with status flags and calendar parts."""
    current = latest_versions(raw_orders)
    kept = current.where(
        F.col("customer_id").isNotNull()
        & F.col("order_date").isNotNull()
        & F.col("order_date").between(F.lit(cfg.start_date), F.lit(cfg.as_of))
    )
    return kept.select(
        F.col("id").alias("order_id"),
        "customer_id",
        "order_date",
        F.col("status").alias("order_status"),
        F.col("created_at").alias("order_created_at"),
        F.col("updated_at").alias("order_updated_at"),
        *order_details("status", "order_date", "created_at"),
    )


# ----------------------------------------------------------------- payments

def payment_method_category(method: Column) -> Column:
    return labels(
        [
            (method.isin("credit_card", "debit_card"), "Card Payment"),
            (method == "gift_card", "Gift Card"),
            (method == "bank_transfer", "Bank Transfer"),
            (method == "coupon", "Coupon/Discount"),
            (method == "cash", "Cash"),
        ],
        "Other",
    )


def payment_amount_tier(cents: Column) -> Column:
    return labels([(cents < 2500, "Small"), (cents < 10000, "Medium"), (cents < 50000, "Large")], "Extra Large")


def distinct_payments(raw_payments: DataFrame) -> DataFrame:
    """One row per payment id.

    Repeated deliveries of a payment event are exact copies (rows equal in id
    are equal in every column), so a row-level ``distinct`` gives one row per
    id. A table's rows meet by order for it, so sums per order need no shuffle
    of their own; a stream keeps its state by whole rows and shuffles by them.
    """
    rows = raw_payments if raw_payments.isStreaming else raw_payments.repartition("order_id")
    return rows.distinct()


def clean_payments(raw_payments: DataFrame) -> DataFrame:
    """Distinct, complete payments with a positive or unknown amount."""
    amount = F.col("amount")
    method = F.col("payment_method")
    kept = raw_payments.where(
        F.col("id").isNotNull()
        & F.col("order_id").isNotNull()
        & F.col("created_at").isNotNull()
        & (amount.isNull() | (amount > 0))
    )
    return distinct_payments(kept).select(
        F.col("id").alias("payment_id"),
        "order_id",
        "payment_method",
        amount.alias("amount_cents"),
        cents_to_dollars(amount).alias("amount_usd"),
        F.col("created_at").alias("payment_created_at"),
        payment_method_category(method).alias("payment_method_category"),
        false_if_null(amount <= 0).alias("is_invalid_amount_flag"),
        (method.isNull() | (method == "")).alias("is_missing_method_flag"),
        payment_amount_tier(amount).alias("payment_amount_tier"),
        F.year("created_at").alias("payment_year"),
        F.month("created_at").alias("payment_month"),
        F.quarter("created_at").alias("payment_quarter"),
        F.dayofmonth("created_at").alias("payment_day"),
        F.hour("created_at").alias("payment_hour"),
    )


# ---------------------------------------------------------------- campaigns

def channel_category(channel: Column) -> Column:
    return labels(
        [
            (channel.isin("search", "display"), "Paid Advertising"),
            (channel == "social", "Social Media"),
            (channel == "email", "Email Marketing"),
            (channel == "direct", "Direct Traffic"),
            (channel == "referral", "Referral Traffic"),
        ],
        "Other",
    )


def budget_tier(budget: Column) -> Column:
    return labels(
        [(budget < 1000, "Small Budget"), (budget < 10000, "Medium Budget"), (budget < 100000, "Large Budget")],
        "Enterprise Budget",
    )


def clean_campaigns(raw: DataFrame, cfg: RunConfig) -> DataFrame:
    """Valid campaigns with status on the run date, duration, tiers and start parts."""
    start, end = F.col("start_date"), F.col("end_date")
    as_of = F.lit(cfg.as_of)
    kept = raw.where(
        F.col("campaign_id").isNotNull()
        & F.col("campaign_name").isNotNull()
        & F.col("channel").isNotNull()
        & start.isNotNull()
        & (start >= F.lit(cfg.start_date))
    )
    status = (
        F.when(end.isNull(), "Active")
        .when(end < as_of, "Ended")
        .when(start > as_of, "Scheduled")
        .otherwise("Active")
    )
    return kept.select(
        "campaign_id",
        "campaign_name",
        F.col("channel").alias("marketing_channel"),
        start.alias("campaign_start_date"),
        end.alias("campaign_end_date"),
        F.col("budget").alias("campaign_budget"),
        F.col("created_at").alias("campaign_created_at"),
        F.col("updated_at").alias("campaign_updated_at"),
        status.alias("campaign_status"),
        days_between(start, F.coalesce(end, as_of)).alias("campaign_duration_days"),
        channel_category(F.col("channel")).alias("channel_category"),
        budget_tier(F.col("budget")).alias("budget_tier"),
        F.year(start).alias("campaign_start_year"),
        F.month(start).alias("campaign_start_month"),
        F.quarter(start).alias("campaign_start_quarter"),
    )


# ----------------------------------------------------------------- ad spend

def consistent_spend(raw: DataFrame, cfg: RunConfig) -> DataFrame:
    """Spend rows with keys, inside the window, non-negative and funnel-consistent."""
    metrics = ["spend", "impressions", "clicks", "conversions"]
    cond = (
        F.col("campaign_id").isNotNull()
        & F.col("date").isNotNull()
        & F.col("date").between(F.lit(cfg.start_date), F.lit(cfg.as_of))
        & (F.col("conversions") <= F.col("clicks"))
        & (F.col("clicks") <= F.col("impressions"))
    )
    for m in metrics:
        cond = cond & F.col(m).isNotNull() & (F.col(m) >= 0)
    return raw.where(cond)


def daily_ratio_columns(cfg: RunConfig) -> list[Column]:
    spend, imp, clicks, conv = (F.col(c) for c in ("spend", "impressions", "clicks", "conversions"))
    return [
        half_up_ratio(clicks, imp, 4, RATE).alias("click_through_rate"),
        half_up_ratio(conv, clicks, 4, RATE).alias("conversion_rate"),
        half_up_ratio(spend, clicks, 2, MONEY).alias("cost_per_click"),
        half_up_ratio(spend, conv, 2, MONEY).alias("cost_per_conversion"),
        half_up_ratio(spend * 1000, imp, 2, MONEY).alias("cost_per_thousand_impressions"),
        ratio_above(clicks, imp, cfg.high_ctr_threshold).alias("is_high_ctr_day"),
        ratio_above(conv, clicks, cfg.high_conversion_threshold).alias("is_high_conversion_day"),
        false_if_null(spend > dec(cfg.high_spend_threshold)).alias("is_high_spend_day"),
    ]


def daily_ratios(raw: DataFrame, cfg: RunConfig) -> DataFrame:
    """Funnel ratios and high-performance flags of consistent spend rows (repeats kept)."""
    return consistent_spend(raw, cfg).select(
        "campaign_id",
        F.col("date").alias("spend_date"),
        F.col("spend").alias("daily_spend"),
        F.col("impressions").alias("daily_impressions"),
        F.col("clicks").alias("daily_clicks"),
        F.col("conversions").alias("daily_conversions"),
        *daily_ratio_columns(cfg),
    )


def clean_ad_spend(raw: DataFrame, cfg: RunConfig) -> DataFrame:
    """Daily ratios plus the spend day's calendar parts."""
    return consistent_spend(raw, cfg).select(
        "campaign_id",
        F.col("date").alias("spend_date"),
        F.col("spend").alias("daily_spend"),
        F.col("impressions").alias("daily_impressions"),
        F.col("clicks").alias("daily_clicks"),
        F.col("conversions").alias("daily_conversions"),
        *daily_ratio_columns(cfg),
        *calendar_parts("date", "spend"),
    )
