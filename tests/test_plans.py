"""Plan shape: no Python in the hot path, no single-partition customer windows, pushed-down scans."""

from __future__ import annotations

import pytest

from commerce_marts.operators import customers as customer_ops
from commerce_marts.plans.context import Models


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def models(spark, sf001):
    return Models(spark, sf001)


@pytest.mark.parametrize("name", ["history", "fact_orders", "customer_summary", "campaign_performance", "campaign_totals"])
def test_no_python_evaluation(models, name):
    text = plan_text(getattr(models, name))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_customer_scores_avoid_single_partition_windows(models):
    """The scores need neither a single partition nor a range sort."""
    plan = plan_text(customer_ops.dim_customers(models.customer_summary))
    assert "Exchange SinglePartition" not in plan
    assert "rangepartitioning" not in plan


def test_filters_reach_the_order_scan(models):
    text = models.orders._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id)]" in text


def test_scans_read_only_needed_columns(spark, sf001):
    from commerce_marts.plans.quality import duplicate_customer_emails, orphan_orders

    assert "ReadSchema: struct<email:string>" in plan_text(duplicate_customer_emails(spark, sf001))
    text = plan_text(orphan_orders(spark, sf001))
    assert "ReadSchema: struct<id:bigint,customer_id:bigint>" in text
    assert "ReadSchema: struct<id:bigint>" in text


def test_hot_campaigns_are_windowed_per_spend_day(spark, sf001):
    from commerce_marts.operators import campaigns as campaign_ops

    forced = Models(spark, sf001, hot_threshold=20)
    text = plan_text(campaign_ops.running_metrics(forced.daily_ratios, forced.campaigns, forced.hot_campaigns))
    assert "hashpartitioning(campaign_id" in text
    assert any("Exchange hashpartitioning(campaign_id" in line and "spend_date" in line for line in text.splitlines())


def test_hot_customers_are_bucketed_and_broadcast_joined(spark, sf001):
    forced = Models(spark, sf001, hot_threshold=100)
    text = plan_text(forced.history)
    lines = text.splitlines()
    assert any("Exchange hashpartitioning(customer_id" in line and "_b_day" in line and "_b_chunk" in line
               for line in lines)
    assert "BroadcastHashJoin" in text
