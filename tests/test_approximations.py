"""Approximate and sampled queries against exact brute-force answers on the shipped tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from commerce_marts.plans import reports
from commerce_marts.plans.context import Models


def test_monthly_active_customers_within_five_percent(spark, sf001):
    approx = {r.order_month: r.approx_customers for r in reports.approx_monthly_active_customers(spark, sf001).collect()}
    history = Models(spark, sf001).history
    exact = history.groupBy(F.trunc("order_date", "month").alias("m")).agg(F.count_distinct("customer_id").alias("n"))
    exact = {r.m: r.n for r in exact.collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_amount_quantiles_are_values_with_the_right_rank(spark, sf001):
    q = reports.approx_order_amount_quantiles(spark, sf001)
    amounts = Models(spark, sf001).history.select(
        F.trunc("order_date", "month").alias("order_month"), F.col("_order_amount").cast("double").alias("a")
    )
    checks = amounts.join(q, "order_month").groupBy("order_month").agg(
        F.count(F.lit(1)).alias("n"),
        *[(F.count_if(F.col("a") <= F.col(p)) / F.count(F.lit(1))).alias(f"f_{p}") for p in ("p50", "p90", "p99")],
        *[(F.count_if(F.col("a") < F.col(p)) / F.count(F.lit(1))).alias(f"below_{p}") for p in ("p50", "p90", "p99")],
        *[F.max((F.col("a") == F.col(p)).cast("int")).alias(f"hit_{p}") for p in ("p50", "p90", "p99")],
        F.first("orders").alias("orders"),
    ).collect()
    for r in checks:
        assert r.n == r.orders
        for p, target in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert r[f"hit_{p}"] == 1
            # rank fraction of the returned value, allowing for ties at the value itself
            assert r[f"f_{p}"] >= target - 0.01
            assert r[f"below_{p}"] <= target + 0.01


def test_audit_sample_is_reproducible_and_within_bounds(spark, sf001):
    a = reports.sample_orders_by_status(spark, sf001)
    b = reports.sample_orders_by_status(spark, sf001)
    assert sorted(r.order_id for r in a.collect()) == sorted(r.order_id for r in b.collect())
    orders = Models(spark, sf001).orders
    strata = {r.order_status: r["count"] for r in orders.groupBy("order_status").count().collect()}
    kept = {r.order_status: r["count"] for r in a.groupBy("order_status").count().collect()}
    for status, m in strata.items():
        assert abs(kept.get(status, 0) - 0.01 * m) <= 4 * math.sqrt(0.0099 * m) + 1
    assert a.join(orders, "order_id", "left_anti").count() == 0
    assert a.count() == a.select("order_id").distinct().count()
