"""Declared assertions on the raw sources and the marts, and freshness limits."""

from __future__ import annotations

from commerce_marts.operators.quality import FreshnessRule, Rule
from commerce_marts.operators.staging import CAMPAIGN_CHANNELS, ORDER_STATUSES, PAYMENT_METHODS


def _nn(table, column):
    return Rule(table, column, "not_null")


def _uq(table, column):
    return Rule(table, column, "unique")


def _between(table, column, low, high):
    return Rule(table, column, "between", low=low, high=high)


SOURCE_RULES: dict[str, list[Rule]] = {
    "raw_customers": [
        _uq("raw_customers", "id"),
        _nn("raw_customers", "id"),
        _nn("raw_customers", "first_name"),
        _nn("raw_customers", "last_name"),
        _uq("raw_customers", "email"),
        _nn("raw_customers", "email"),
        _nn("raw_customers", "created_at"),
    ],
    "raw_orders": [
        _uq("raw_orders", "id"),
        _nn("raw_orders", "id"),
        _nn("raw_orders", "customer_id"),
        Rule("raw_orders", "customer_id", "relationships", parent="raw_customers", parent_column="id"),
        _nn("raw_orders", "order_date"),
        Rule("raw_orders", "status", "accepted_values", values=ORDER_STATUSES),
        _nn("raw_orders", "created_at"),
    ],
    "raw_payments": [
        _uq("raw_payments", "id"),
        _nn("raw_payments", "id"),
        _nn("raw_payments", "order_id"),
        Rule("raw_payments", "order_id", "relationships", parent="raw_orders", parent_column="id"),
        Rule("raw_payments", "payment_method", "accepted_values", values=PAYMENT_METHODS),
        _nn("raw_payments", "amount"),
        _between("raw_payments", "amount", 0, 1_000_000),
        _nn("raw_payments", "created_at"),
    ],
    "raw_campaigns": [
        _uq("raw_campaigns", "campaign_id"),
        _nn("raw_campaigns", "campaign_id"),
        _nn("raw_campaigns", "campaign_name"),
        _nn("raw_campaigns", "channel"),
        Rule("raw_campaigns", "channel", "accepted_values", values=CAMPAIGN_CHANNELS),
        _nn("raw_campaigns", "start_date"),
        _between("raw_campaigns", "budget", 0, 1_000_000),
    ],
    "raw_ad_spend": [
        _nn("raw_ad_spend", "campaign_id"),
        Rule("raw_ad_spend", "campaign_id", "relationships", parent="raw_campaigns", parent_column="campaign_id"),
        _nn("raw_ad_spend", "date"),
        _nn("raw_ad_spend", "spend"),
        _between("raw_ad_spend", "spend", 0, 100_000),
        _nn("raw_ad_spend", "impressions"),
        _between("raw_ad_spend", "impressions", 0, 10_000_000),
        _nn("raw_ad_spend", "clicks"),
        _between("raw_ad_spend", "clicks", 0, 1_000_000),
        _nn("raw_ad_spend", "conversions"),
        _between("raw_ad_spend", "conversions", 0, 100_000),
    ],
}

LIFECYCLE_STAGES = ("New Customer", "Active Customer", "At Risk", "Dormant", "Lost Customer", "Unclassified")
VALUE_TIERS = ("High Value", "Medium Value", "Low Value", "Minimal Value")
FREQUENCY_TIERS = ("Frequent Buyer", "Regular Buyer", "Repeat Buyer", "One-time Buyer")

CORE_MART_RULES: list[Rule] = [
    _uq("dim_customers", "customer_id"),
    _nn("dim_customers", "customer_id"),
    _uq("dim_customers", "customer_email"),
    _nn("dim_customers", "lifetime_value"),
    _between("dim_customers", "lifetime_value", 0, 100_000),
    _nn("dim_customers", "total_orders"),
    _between("dim_customers", "total_orders", 0, 1_000),
    _nn("dim_customers", "customer_lifecycle_stage"),
    Rule("dim_customers", "customer_lifecycle_stage", "accepted_values", values=LIFECYCLE_STAGES),
    _nn("dim_customers", "customer_value_tier"),
    Rule("dim_customers", "customer_value_tier", "accepted_values", values=VALUE_TIERS),
    _nn("dim_customers", "order_frequency_tier"),
    Rule("dim_customers", "order_frequency_tier", "accepted_values", values=FREQUENCY_TIERS),
    _uq("fct_orders", "order_id"),
    _nn("fct_orders", "order_id"),
    _nn("fct_orders", "customer_id"),
    Rule("fct_orders", "customer_id", "relationships", parent="dim_customers", parent_column="customer_id"),
    _nn("fct_orders", "order_date"),
    _nn("fct_orders", "final_order_amount"),
    _between("fct_orders", "final_order_amount", 0, 10_000),
    _nn("fct_orders", "order_status"),
    Rule("fct_orders", "order_status", "accepted_values", values=ORDER_STATUSES),
    _nn("fct_orders", "is_successful_order"),
    _nn("fct_orders", "recognized_revenue"),
    _between("fct_orders", "recognized_revenue", 0, 10_000),
    Rule("fct_orders", "final_order_amount", "assert_positive_order_amounts", positive_where="is_completed_order"),
]

MARKETING_MART_RULES: list[Rule] = [
    _uq("dim_campaigns", "campaign_id"),
    _nn("dim_campaigns", "campaign_id"),
    Rule("dim_campaigns", "marketing_channel", "accepted_values", values=CAMPAIGN_CHANNELS),
    _between("dim_campaigns", "total_actual_spend", 0, 1_000_000),
    _between("dim_campaigns", "budget_utilization_rate", 0, 2),
    _uq("fct_campaign_performance", "performance_id"),
    _nn("fct_campaign_performance", "performance_id"),
    _nn("fct_campaign_performance", "campaign_id"),
    Rule("fct_campaign_performance", "campaign_id", "relationships", parent="dim_campaigns",
         parent_column="campaign_id"),
    _nn("fct_campaign_performance", "spend_date"),
    _between("fct_campaign_performance", "daily_spend", 0, 10_000),
    _between("fct_campaign_performance", "click_through_rate", 0, 1),
]

# How old the newest row of each source may be before a warning or an error.
FRESHNESS_RULES: list[FreshnessRule] = [
    FreshnessRule("raw_customers", "updated_at", 6, 12),
    FreshnessRule("raw_orders", "updated_at", 3, 6),
    FreshnessRule("raw_payments", "created_at", 1, 3),
    FreshnessRule("raw_campaigns", "updated_at", 24, 48),
    FreshnessRule("raw_ad_spend", "date", 24, 48),
]
