"""Next-category offers and the channel budget on made-up rows with a known answer."""

from __future__ import annotations

import datetime as dt

import pytest

from commerce_marts.operators import budgets, offers

D = dt.date


def test_customers_are_offered_what_follows_their_last_purchase(spark):
    categories, day = [3, 5, 9], D(2024, 12, 31)
    # Made up for the test: every customer buys 3, 5 and 9 in turn, a purchase every hundred days.
    bought = [(c, day - dt.timedelta(days=100 * (5 - i)), 10 * c + i, categories[(c + i) % 3]) for c in range(60) for i in range(5)]
    purchases = spark.createDataFrame(bought, "customer_id long, order_date date, order_id long, category_id long")
    customers = spark.createDataFrame([(c,) for c in range(61)], "customer_id long")
    model = offers.learn_next_category(customers, purchases, categories, day)
    found = offers.next_categories(model, offers.category_features(customers, purchases, categories, day), categories).collect()
    got = {r.customer_id: r.category_id for r in found}
    assert len(got) == len(found) == 61 and got.pop(60) in categories
    assert got == {c: categories[(c + 5) % 3] for c in range(60)}


def test_the_last_dollar_earns_the_same_in_each_channel(spark):
    # Made up for the test: revenue is 100 or 130 times the square root of the spend.
    rows = [
        (channel, D(2024, month, 1), scale * (90.0 + 10 * (month % 3)) ** 0.5, 90.0 + 10 * (month % 3))
        for channel, scale in (("email", 100), ("search", 130)) for month in range(1, 13)
    ]
    rows += [(None, D(2024, 5, 1), 5.0, 5.0), ("idle", D(2024, 5, 1), 5.0, 5.0), ("email", D(2025, 1, 1), 1e6, 1.0)]
    returns = spark.createDataFrame(rows, "marketing_channel string, activity_date date, attributed_revenue double, ad_spend double")
    plan = {r.marketing_channel: r for r in budgets.budget_plan(budgets.response_curves(returns, D(2025, 1, 1))).collect()}
    assert set(plan) == {"email", "search"}
    assert all(r.elasticity == pytest.approx(0.5) and r.recent_spend == pytest.approx(100) for r in plan.values())
    assert sum(r.proposed_spend for r in plan.values()) == pytest.approx(200)
    assert plan["search"].proposed_spend / plan["email"].proposed_spend == pytest.approx(1.69)
    assert budgets.budget_plan(budgets.response_curves(returns.limit(0), D(2025, 1, 1))).count() == 0
