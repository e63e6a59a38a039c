"""Distributed global ranking against Spark's single-partition ntile."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from commerce_marts.operators.ranking import SortKey, ntiles


def _customers(spark, n, seed=5):
    rng = random.Random(seed)
    # few distinct order counts, so ties are broken by the id
    rows = [(i, rng.choice([1, 1, 1, 2, 3, 10]), rng.randint(0, 400)) for i in range(1, n + 1)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "customer_id long, orders long, recency int")


@pytest.mark.parametrize("n,k,parts", [(1, 5, 3), (4, 5, 3), (97, 5, 4), (1000, 10, 7)])
def test_exact_ntiles_match_builtin(spark, n, k, parts):
    df = _customers(spark, n)
    specs = [
        ("f", (SortKey("orders"), SortKey("customer_id"))),
        ("r", (SortKey("recency", ascending=False), SortKey("customer_id"))),
    ]
    mine = {r.customer_id: (r.f, r.r) for r in ntiles(df.repartition(parts), specs, k).collect()}
    ref = df.select(
        "customer_id",
        F.ntile(k).over(Window.orderBy("orders", "customer_id")).alias("f"),
        F.ntile(k).over(Window.orderBy(F.col("recency").desc(), "customer_id")).alias("r"),
    )
    assert mine == {r.customer_id: (r.f, r.r) for r in ref.collect()}


def test_ties_nulls_negative_amounts_and_wide_ranges_match_builtin(spark):
    rng = random.Random(8)
    amounts = [None, None, Decimal("-3.50"), Decimal("0.00"), Decimal("12.25"), Decimal("90000000000000.01")]
    rows = [(i * 10**12 - 7, rng.choice(amounts), rng.choice([None, 1, 2])) for i in range(700)]
    df = spark.createDataFrame(rows, "customer_id long, value decimal(38,2), recency int")
    specs = [("v", (SortKey("value"), SortKey("customer_id"))), ("r", (SortKey("recency", ascending=False), SortKey("customer_id")))]
    expected = df.select(
        "customer_id",
        F.ntile(7).over(Window.orderBy("value", "customer_id")).alias("v"),
        F.ntile(7).over(Window.orderBy(F.col("recency").desc(), "customer_id")).alias("r"),
    )
    assert sorted(ntiles(df, specs, 7).select("customer_id", "v", "r").collect()) == sorted(expected.collect())
    assert ntiles(df.limit(0), specs, 7).count() == 0


def test_no_shuffle_or_sort_of_the_ranked_rows(spark):
    df = _customers(spark, 200)
    plan = ntiles(df, [("f", (SortKey("orders"), SortKey("customer_id")))], 5)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan


def test_groups_start_within_the_tolerance(spark):
    n, k = 200_000, 5
    df = spark.range(1, n + 1).select(
        F.col("id").alias("customer_id"), (F.col("id") % 7).alias("orders")  # heavy ties, broken by id
    )
    specs = [("f", (SortKey("orders"), SortKey("customer_id")))]
    approx = ntiles(df, specs, k, tolerance=0.01).withColumnRenamed("f", "a")
    exact = ntiles(df, specs, k).select("customer_id", F.col("f").alias("e"))
    pos = df.select(
        "customer_id", F.row_number().over(Window.orderBy("orders", "customer_id")).alias("p")
    )
    joined = approx.join(exact, "customer_id").join(pos, "customer_id")
    wrong = joined.where(F.col("a") != F.col("e"))
    assert wrong.where(F.abs(F.col("a") - F.col("e")) > 1).count() == 0
    # a changed group is only allowed within 0.01 n of a group boundary
    boundaries = [g * (n // k) for g in range(1, k)]
    near = None
    for b in boundaries:
        cond = F.abs(F.col("p") - F.lit(b)) <= int(0.01 * n)
        near = cond if near is None else (near | cond)
    assert wrong.where(~near).count() == 0
