"""Relations that must hold between the marts on the shipped tables."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from commerce_marts.operators import revenue as revenue_ops
from commerce_marts.plans.context import Models


@pytest.fixture(scope="module")
def models(spark, sf001):
    return Models(spark, sf001)


def test_lifetime_values_sum_to_final_amounts(models):
    ltv = models.customer_summary.agg(F.sum("lifetime_value")).first()[0]
    final = models.fact_orders.agg(F.sum("final_order_amount")).first()[0]
    assert ltv == final


def test_monthly_revenue_sums_to_recognised_revenue(models):
    source = models.history.selectExpr(
        "customer_id", "order_date", "is_completed_order", "_order_amount as final_order_amount"
    )
    mrr = revenue_ops.monthly_revenue(source).agg(F.sum("total_monthly_revenue")).first()[0]
    recognised = models.fact_orders.agg(F.sum("recognized_revenue")).first()[0]
    assert mrr == recognised


def test_last_running_total_is_lifetime_value(models):
    w = Window.partitionBy("customer_id").orderBy(F.col("customer_order_sequence").desc())
    last = models.history.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "customer_id", "customer_running_total"
    )
    joined = last.join(models.customer_summary.select("customer_id", "lifetime_value"), "customer_id")
    assert joined.where(F.col("customer_running_total") != F.col("lifetime_value")).count() == 0
    assert joined.count() == models.customer_summary.count()


def test_last_cumulative_spend_is_campaign_total(models):
    perf = models.campaign_performance
    last = perf.groupBy("campaign_id").agg(F.max("cumulative_spend").alias("last"))
    totals = models.campaign_totals.select("campaign_id", "total_actual_spend")
    joined = last.join(totals, "campaign_id")
    assert joined.where(F.col("last") != F.col("total_actual_spend")).count() == 0


def test_sequence_is_dense_per_customer(models):
    per = models.history.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("customer_order_sequence").alias("m")
    )
    assert per.where(F.col("n") != F.col("m")).count() == 0


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in Models(spark, sf001).dim_customers.collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(tuple(r) for r in Models(spark, sf001).dim_customers.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_hot_customer_path_gives_the_same_history(spark, sf001):
    cols = ["order_id", "customer_order_sequence", "days_since_previous_order", "customer_running_total",
            "customer_3_order_avg_amount", "customer_name"]
    plain = sorted(tuple(r) for r in Models(spark, sf001).history.select(*cols).collect())
    forced = Models(spark, sf001, hot_threshold=100)
    assert forced.hot_customers.count() >= 2
    split = sorted(tuple(r) for r in forced.history.select(*cols).collect())
    assert len(split) == len(plain)
    for a, b in zip(split, plain):
        assert a[:5] == b[:5] or (a[:4] == b[:4] and abs(a[4] - b[4]) < 1e-9), (a, b)
        assert a[5] == b[5]


def test_hot_campaign_path_gives_the_same_running_metrics(spark, sf001):
    from commerce_marts.operators import campaigns as campaign_ops

    cols = ["campaign_id", "spend_date", "daily_spend", "cumulative_spend", "cumulative_conversions",
            "spend_7day_moving_avg", "ctr_7day_moving_avg"]

    def rows(df):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())

    m = Models(spark, sf001)
    plain = rows(campaign_ops.running_metrics(m.daily_ratios, m.campaigns))
    forced = Models(spark, sf001, hot_threshold=20)
    assert forced.hot_campaigns.count() >= 2
    split = rows(campaign_ops.running_metrics(forced.daily_ratios, forced.campaigns, forced.hot_campaigns))
    assert split == plain


def test_order_fact_reads_the_payments_once(models):
    plan = models.fact_orders._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "payment_method" in line for line in plan.splitlines()) == 1


def test_order_fact_holds_the_payment_profile(models):
    shared = [c for c in models.profile.columns if c in models.fact_orders.columns and "card" not in c and c not in ("customer_id", "order_status")]
    shared += ["used_card_payment", "used_gift_card"]
    expected = models.profile.join(models.fact_orders.select("order_id"), "order_id", "left_semi").select(shared)
    found = models.fact_orders.where(F.col("payment_count_from_history").isNotNull()).select(shared)
    assert expected.count() == found.count() > 0
    assert expected.exceptAll(found).isEmpty()


def test_sums_per_order_shuffle_the_payments_once(models, capsys):
    models.payment_totals.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
