"""Assertion reports agree with the violation listings; builds publish what they computed."""

from __future__ import annotations

from pyspark.sql import functions as F

from commerce_marts.plans import build, core, quality
from commerce_marts.plans.context import Models, warehouse


def _failures(report):
    return {(r.column_name, r.test_name): r.failures for r in report.collect()}


def test_payment_report_matches_listings(spark, sf001):
    rep = _failures(quality.test_source_payments(spark, sf001))
    assert rep[("id", "unique")] == quality.duplicate_payment_ids(spark, sf001).count()
    assert rep[("order_id", "relationships")] == quality.orphan_payments(spark, sf001).count()
    assert rep[("payment_method", "accepted_values")] == quality.invalid_payment_methods(spark, sf001).count()
    assert rep[("amount", "between")] == quality.out_of_range_payment_amounts(spark, sf001).count()
    stored = quality.store_test_failures(spark, sf001)
    per_rule = {r.rule_name: r["count"] for r in stored.groupBy("rule_name").count().collect()}
    assert per_rule.get("amount_between", 0) == rep[("amount", "between")]
    assert per_rule.get("amount_not_null", 0) == rep[("amount", "not_null")]
    assert per_rule.get("order_id_relationships", 0) == rep[("order_id", "relationships")]


def test_order_report_matches_listings(spark, sf001):
    rep = _failures(quality.test_source_orders(spark, sf001))
    assert rep[("customer_id", "relationships")] == quality.orphan_orders(spark, sf001).count()
    assert rep[("status", "accepted_values")] == quality.invalid_order_statuses(spark, sf001).count()
    missing = quality.orders_missing_required(spark, sf001)
    counts = {r.column_name: r["count"] for r in missing.groupBy("column_name").count().collect()}
    assert counts.get("customer_id", 0) == rep[("customer_id", "not_null")]
    assert counts.get("order_date", 0) == rep[("order_date", "not_null")]


def test_business_assertion_in_the_core_report(spark, sf001):
    rep = _failures(quality.test_core_marts(spark, sf001))
    assert rep[("final_order_amount", "assert_positive_order_amounts")] == core.assert_positive_order_amounts(
        spark, sf001
    ).count()
    assert rep[("customer_id", "unique")] == 0 and rep[("order_id", "unique")] == 0


def test_full_build_publishes_views_and_tables(spark, sf001):
    summary = {r.model_name: r for r in build.run_all_models(spark, sf001).collect()}
    assert len(summary) == 11
    assert spark.table("stg_orders").count() == summary["stg_orders"].row_count
    stored = warehouse(spark, sf001).read("dim_campaigns")
    assert stored.count() == summary["dim_campaigns"].row_count == Models(spark, sf001).campaigns.count()
    versions_before = len(warehouse(spark, sf001).versions("dim_campaigns"))
    build.run_all_models(spark, sf001)
    assert len(warehouse(spark, sf001).versions("dim_campaigns")) == versions_before + 1
    again = warehouse(spark, sf001).read("dim_campaigns")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in stored.collect())
    assert stored.where(F.col("campaign_id").isNull()).count() == 0
