"""Active customers of every span of months against the union of each month's customers."""

from __future__ import annotations

import datetime as dt
import random

from commerce_marts.operators.activity import active_by_span, monthly_activity


def test_spans_match_the_union_of_their_months(spark):
    rng = random.Random(2)
    months = [dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(15)]
    rows = [(rng.randint(1, 40), rng.choice(months[1:4] + months[6:]), rng.random() < 0.6) for _ in range(150)] + [(1, None, True), (99, months[0], True), (None, months[0], True)]
    orders = spark.createDataFrame([(c, d and d.replace(day=rng.randint(1, 28)), done) for c, d, done in rows], "customer_id long, order_date date, is_completed_order boolean")
    customers = spark.range(1, 41).withColumnRenamed("id", "customer_id")
    activity = monthly_activity(orders, customers)
    got = {(r.first_month, r.last_month): r.active_customers for r in active_by_span(activity, dt.date(2023, 3, 1), dt.date(2024, 3, 31)).collect()}
    active = {m: {c for c, d, done in rows if d == m and done and c and c <= 40} for m in months}
    spans = [(a, b) for a in months[2:] for b in months[2:] if a <= b]
    assert got == {(a, b): len(set().union(*(active[m] for m in months if a <= m <= b))) for a, b in spans}
