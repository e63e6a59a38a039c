"""The marts of a made-up shop against values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from conftest import write_tables
from handmade import AS_OF, TABLES

from commerce_marts.config import RunConfig
from commerce_marts.operators import customers as customer_ops
from commerce_marts.operators import revenue as revenue_ops
from commerce_marts.plans.context import Models


@pytest.fixture(scope="module")
def models(spark):
    return Models(spark, write_tables(spark, TABLES), cfg=RunConfig(as_of=AS_OF))


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_customers_cleaning(models):
    c = by_key(models.customers, "customer_id")
    assert set(c) == {1, 2, 3}
    assert c[1].email == "ada@gmail.com" and c[1].email_provider == "Other"
    assert c[2].full_name is None and c[2].is_missing_name_flag and c[2].email_provider == "Yahoo"
    assert c[3].is_invalid_email_flag


def test_order_history(models):
    h = by_key(models.history, "order_id")
    assert set(h) == {10, 11, 12, 13}
    assert h[10].total_order_amount == Decimal("100.00")
    assert h[10].order_day_type == "Weekend" and h[10].order_time_of_day == "Morning"
    assert h[10].payment_methods_used == "coupon, credit_card"
    assert h[10].payment_processing_time_minutes == 1
    assert h[10].days_as_customer_at_order == 6
    assert h[11].order_time_of_day == "Night" and h[11].days_since_previous_order == 10
    assert h[11].customer_running_total == Decimal("150.00")
    assert h[11].customer_3_order_avg_amount == pytest.approx(75.0)
    assert h[12].order_status == "delivered" and h[12].total_order_amount == Decimal("450.00")
    assert h[12].payment_count == 1 and h[12].days_since_previous_order == 50
    assert h[12].customer_running_total == Decimal("600.00")
    assert h[12].customer_3_order_avg_amount == pytest.approx(200.0)
    assert h[13].total_order_amount is None and h[13].payment_count is None


def test_order_outcomes(models):
    o = by_key(models.outcomes, "order_id")
    assert o[13].final_order_amount == Decimal("0.00") and not o[13].is_successful_order
    assert o[11].recognized_revenue == Decimal("0.00")
    assert o[10].is_successful_order and o[10].customer_maturity_at_order == "First Purchase"


def test_customer_summary(models):
    s = by_key(models.customer_summary, "customer_id")
    assert set(s) == {1, 2}
    one, two = s[1], s[2]
    assert one.lifetime_value == Decimal("600.00") and one.completed_order_value == Decimal("550.00")
    assert one.days_since_last_order == 25 and one.customer_lifecycle_stage == "Active Customer"
    assert one.customer_value_tier == "Medium Value" and one.order_frequency_tier == "Repeat Buyer"
    assert one.avg_days_between_orders == pytest.approx(30.0)
    assert two.lifetime_value == Decimal("0.00") and two.days_since_last_order == 30
    assert two.customer_lifecycle_stage == "New Customer" and two.customer_value_tier == "Minimal Value"
    assert two.avg_payments_per_order == pytest.approx(1.0) and two.avg_days_between_orders is None


def test_lifetime_value_report(models):
    r = by_key(customer_ops.lifetime_value_report(models.customer_summary), "customer_id")
    assert r[1].predicted_clv == pytest.approx(14600.0)
    assert r[2].avg_days_between_orders == 0.0 and r[2].predicted_clv == 0.0


def test_monthly_revenue(models):
    source = models.history.selectExpr(
        "customer_id", "order_date", "is_completed_order", "_order_amount as final_order_amount"
    )
    rows = revenue_ops.monthly_revenue(source).collect()
    assert [r.order_month for r in rows] == [dt.date(2024, 1, 1), dt.date(2024, 3, 1)]
    jan, mar = rows
    assert jan.total_monthly_revenue == Decimal("100.00") and jan.prev_month_revenue is None
    assert mar.total_monthly_revenue == Decimal("450.00") and mar.active_customers == 2
    assert mar.avg_revenue_per_customer == pytest.approx(225.0)
    assert mar.revenue_growth == Decimal("350.00") and mar.revenue_growth_rate == pytest.approx(350.0)


def test_campaigns(models):
    c = by_key(models.campaign_totals, "campaign_id")
    one, two, three = c[1], c[2], c[3]
    assert one.campaign_status == "Active" and one.campaign_duration_days == 30 and one.budget_tier == "Medium Budget"
    assert one.budget_utilization_rate == pytest.approx(0.10201)
    assert one.avg_click_through_rate == pytest.approx(0.125) and one.ctr_performance_tier == "High CTR"
    assert one.avg_conversion_rate == pytest.approx(0.05) and one.conversion_performance_tier == "Medium Conversion"
    assert two.campaign_status == "Active" and two.campaign_duration_days == -10
    assert two.budget_tier == "Enterprise Budget" and two.budget_utilization_rate == 0.0
    assert three.campaign_status == "Ended" and three.budget_tier == "Small Budget"
    assert three.budget_utilization_rate is None and three.ctr_performance_tier == "No CTR Data"


def test_daily_spend(models):
    d = {r.spend_date: r for r in models.daily_ratios.collect()}
    assert set(d) == {dt.date(2024, 3, 1), dt.date(2024, 3, 20)}
    first, second = d[dt.date(2024, 3, 1)], d[dt.date(2024, 3, 20)]
    assert first.click_through_rate == Decimal("0.0500") and first.conversion_rate == Decimal("0.1000")
    assert not (first.is_high_ctr_day or first.is_high_conversion_day or first.is_high_spend_day)
    assert second.cost_per_click == Decimal("0.01") and second.cost_per_conversion == Decimal("0.00")
    assert second.click_through_rate == Decimal("0.2000") and second.is_high_ctr_day
    perf = {r.spend_date: r for r in models.campaign_performance.collect()}
    assert perf[dt.date(2024, 3, 20)].spend_7day_moving_avg == pytest.approx(51.005)


def test_value_function_on_lists(spark):
    from commerce_marts.operators.customers import ltv_of_list

    df = spark.createDataFrame(
        [([Decimal("10.50"), None, Decimal("2.25")],), ([],), (None,), ([None],)], "v array<decimal(38,2)>"
    )
    assert [r[0] for r in df.select(ltv_of_list(df.v)).collect()] == [12.75, 0.0, 0.0, 0.0]


def test_calculate_ltv_equals_the_value_function_on_each_list(models):
    from pyspark.sql import functions as F

    from commerce_marts.operators.customers import calculate_ltv, ltv_of_list

    lists = models.history.groupBy("customer_id").agg(F.collect_list("total_order_amount").alias("v"))
    by_list = {r.customer_id: r.ltv for r in lists.select("customer_id", ltv_of_list(F.col("v")).alias("ltv")).collect()}
    assert by_list == {r.customer_id: r.ltv for r in calculate_ltv(models.history).collect()}
