"""Expansion of repeat counts, order quarantine accounting and reproducible sampling."""

from __future__ import annotations

import datetime as dt
import math

from commerce_marts.config import RunConfig
from commerce_marts.operators.quarantine import expand_counts, quarantined_orders
from commerce_marts.operators.sampling import bernoulli_sample
from commerce_marts.operators.staging import clean_orders


def test_expand_counts_splits_large_counts(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 25)], "k string, n long")
    got = expand_counts(df, "n", chunk=4).groupBy("k").count().collect()
    assert {r.k: r["count"] for r in got} == {"b": 1, "c": 25}


def test_kept_plus_quarantined_is_input(spark):
    D, T = dt.date, dt.datetime
    rows = [
        (1, 7, D(2021, 1, 1), "delivered", T(2021, 1, 1), T(2021, 1, 2)),
        (1, 7, D(2021, 1, 1), "pending", T(2021, 1, 1), T(2021, 1, 1)),
        (1, 7, D(2021, 1, 1), "delivered", T(2021, 1, 1), T(2021, 1, 2)),  # exact repeat of the current row
        (2, None, D(2021, 1, 1), "shipped", T(2021, 1, 1), None),
        (3, 8, None, "shipped", T(2021, 1, 1), None),
        (4, 8, D(2019, 5, 1), "shipped", T(2019, 5, 1), None),
        (5, 8, D(2026, 5, 1), "shipped", T(2026, 5, 1), None),
        (6, 9, D(2022, 5, 1), None, None, None),
        (6, 9, D(2022, 5, 1), None, None, None),
    ]
    ddl = "id long, customer_id long, order_date date, status string, created_at timestamp_ntz, updated_at timestamp_ntz"
    raw = spark.createDataFrame(rows, ddl)
    cfg = RunConfig(as_of=D(2025, 1, 31))
    q = quarantined_orders(raw, cfg).collect()
    kept = clean_orders(raw, cfg).count()
    assert kept + len(q) == len(rows)
    reasons = sorted((r.id, r.reason) for r in q)
    assert reasons == [(1, "superseded"), (1, "superseded"), (2, "missing_customer_id"),
                       (3, "missing_order_date"), (4, "before_start"), (5, "after_as_of"), (6, "superseded")]


def test_sample_is_reproducible_and_near_rate(spark):
    df = spark.range(200_000).withColumnRenamed("id", "order_id")
    a = {r.order_id for r in bernoulli_sample(df, "order_id", 0.01, 42).collect()}
    b = {r.order_id for r in bernoulli_sample(df.repartition(13), "order_id", 0.01, 42).collect()}
    assert a == b
    m = 200_000
    assert abs(len(a) - 0.01 * m) <= 4 * math.sqrt(0.0099 * m) + 1
    c = {r.order_id for r in bernoulli_sample(df, "order_id", 0.01, 43).collect()}
    assert c != a
