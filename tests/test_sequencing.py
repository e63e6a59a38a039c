"""The bucketed path for hot keys gives exactly what a plain per-key window gives."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from commerce_marts.operators import sequencing as S
from commerce_marts.plans.context import Models


def _orders(spark, seed=3):
    rng = random.Random(seed)
    rows = []
    oid = 0
    # key 1 is hot (many orders, several per day); the others are ordinary
    for key, n in [(1, 400), (2, 7), (3, 1), (4, 30)]:
        for _ in range(n):
            oid += rng.randint(1, 5)
            day = dt.date(2021, 1, 1) + dt.timedelta(days=rng.randint(0, 40))
            amount = Decimal(rng.randint(0, 50000)) / 100
            rows.append((key, oid, day, amount))
    return spark.createDataFrame(rows, "k long, oid long, d date, v decimal(38,2)")


def _collect(df):
    return {
        r.oid: (r[S.SEQ], r[S.PREV_DATE], r[S.RUNNING_TOTAL], round(r[S.TRAILING3_MEAN], 9))
        for r in df.collect()
    }


def test_sparse_months_equal_plain(spark):
    rng = random.Random(5)
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=rng.choice([0, 20, 31, 45, 60, 200, 201, 400])) for _ in range(60)]
    rows = [(i % 9, i, day, Decimal(rng.randint(0, 900)) / 100) for i, day in enumerate(days)]
    df = spark.createDataFrame(rows, "k long, oid long, d date, v decimal(38,2)")
    every_key = df.select("k").distinct()
    split = _collect(S.running_positions(df, "k", "d", "oid", "v", hot_keys=every_key, chunk_width=1))
    assert split == _collect(S._plain(df, "k", "d", "oid", "v"))


@pytest.mark.parametrize("chunk", [1, 4, 64])
def test_bucketed_equals_plain(spark, chunk):
    df = _orders(spark)
    plain = _collect(S._plain(df, "k", "d", "oid", "v"))
    every_key_hot = spark.createDataFrame([(1,), (2,), (3,), (4,)], "k long")
    split = _collect(S.running_positions(df, "k", "d", "oid", "v", hot_keys=every_key_hot, chunk_width=chunk))
    assert split == plain


def test_threshold_selects_hot_keys(spark):
    df = _orders(spark)
    hot = S.hot_keys_of(df, "k", 100)
    assert [r.k for r in hot.collect()] == [1]
    mixed = _collect(S.running_positions(df, "k", "d", "oid", "v", hot_threshold=100, chunk_width=8))
    assert mixed == _collect(S._plain(df, "k", "d", "oid", "v"))


def test_hot_customer_is_split_across_window_partitions(spark):
    df = _orders(spark)
    out = S.running_positions(df, "k", "d", "oid", "v", hot_keys=spark.createDataFrame([(1,)], "k long"),
                              chunk_width=16)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "_b_day" in plan and "_b_chunk" in plan
    # Only months, not buckets, are put in order over a whole customer.
    whole = [line for line in plan.splitlines() if re.search(r"Window .*\], \[k#\d+L\], ", line)]
    assert all(re.search(r"\[_b_month#\d+ ASC", line) for line in whole if "_cnt" in line or "_last_v" in line) and whole
    assert out.where(F.col("k") == 1).count() == 400


def _spend(spark, seed=9):
    rng = random.Random(seed)
    rows = []
    for campaign, days in [(1, 60), (2, 5), (3, 1)]:
        for d in range(days):
            for _ in range(rng.choice([1, 1, 1, 2, 3])):  # restated days repeat a date
                spend = Decimal(rng.randint(0, 90000)) / 100
                ctr = Decimal(rng.randint(0, 9999)) / 10000
                rows.append((campaign, dt.date(2022, 1, 1) + dt.timedelta(days=d), spend, ctr, rng.randint(0, 50)))
    return spark.createDataFrame(rows, "c long, day date, spend decimal(18,2), ctr decimal(10,4), conv long")


@pytest.mark.parametrize("k", [1, 3, 7])
def test_trailing_bucketed_equals_plain(spark, k):
    df = _spend(spark)
    order = ["day", "spend", "ctr", "conv"]
    cols = ["c", "day", "spend", "ctr", "conv", S.cum_col("spend"), S.cum_col("conv"), S.mean_col("spend"),
            S.mean_col("ctr")]

    def rows(out):
        return sorted(
            tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in out.select(*cols).collect()
        )

    plain = rows(S._trailing_plain(df, "c", order, ["spend", "conv"], ["spend", "ctr"], k))
    every_key_hot = spark.createDataFrame([(1,), (2,), (3,)], "c long")
    split = rows(S.trailing_metrics(df, "c", order, ["day"], ["spend", "conv"], ["spend", "ctr"], k,
                                    hot_keys=every_key_hot))
    assert split == plain


def test_hot_and_ordinary_customers_share_one_shuffle_of_the_orders(spark, sf0001):
    outcomes = Models(spark, sf0001, hot_threshold=20).outcomes
    assert outcomes.count() > 0
    plan = outcomes._jdf.queryExecution().executedPlan().toString()
    below = [re.sub(r"#\d+L?", "", part) for part in re.findall(r"Exchange hashpartitioning\(id#.*?FileScan[^\n]*", plan, re.S)]
    scans = {re.sub(r"[\s:|]+|plan_id=\d+|\*\(\d+\)", " ", part) for part in below}
    assert len(below) > 1 and len(scans) == 1
