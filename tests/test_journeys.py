"""Customer journeys and lifecycle stages against a walk through each customer's events. All events are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from commerce_marts.config import RunConfig
from commerce_marts.operators.journeys import channel_credits, journey_touches, removal_effects
from commerce_marts.operators.lifecycle import stage_migrations

TOUCHES = "customer_id long, touch_id long, touched_at timestamp_ntz, channel_category string"
ORDERS = "customer_id long, created_at timestamp_ntz"
START, PAUSE = dt.datetime(2024, 1, 1), dt.timedelta(hours=720)


def _credits(spark, touches, orders):
    found = channel_credits(journey_touches(spark.createDataFrame(touches, TOUCHES), spark.createDataFrame(orders, ORDERS)))
    return {r.channel_category: tuple(r)[1:] for r in found.collect()}


def _journeys(touches, orders):
    """Lists of channels with whether an order followed, straight from the definition."""
    found = []
    for customer in {t[0] for t in touches}:
        placed = [at for c, at in orders if c == customer and at is not None]
        own = sorted((at, i, channel) for c, i, at, channel in set(touches) if c == customer)
        journey = []
        for n, (at, _, channel) in enumerate(own):
            journey.append(channel)
            after = own[n + 1][0] if n + 1 < len(own) else None
            if after is None or after - at > PAUSE or any(at <= p < after for p in placed):
                found.append((journey, any(at <= p <= at + PAUSE for p in placed)))
                journey = []
    return found


def _chance(journeys, without=None):
    """The probability that a walk from the start reaches an order, by following it for many steps."""
    steps = Counter()
    for channels, won in journeys:
        states = ["start", *channels, "order" if won else "nothing"]
        steps.update(zip(states, states[1:]))
    leaving = Counter()
    for (source, _), n in steps.items():
        leaving[source] += n
    standing, reached = {"start": 1.0}, 0.0
    for _ in range(2000):
        following = Counter()
        for (source, target), n in steps.items():
            if target != without:
                following[target] += standing.get(source, 0.0) * n / leaving[source]
        reached += following.pop("order", 0.0)
        standing = following
    return reached


def test_credits_equal_a_walk_through_all_journeys(spark):
    rng = random.Random(3)
    at = lambda: START + dt.timedelta(hours=rng.choice([1, 12, 24]) * rng.randrange(400))
    touches = [(rng.randrange(40), i, at(), rng.choice(["Email", "Social", "Search", "Other"])) for i in range(600)]
    touches += touches[:30]
    orders = [(rng.randrange(50), at()) for _ in range(120)] + [(1, None)]
    # a customer whose touches and orders fall on the same times
    touches += [(99, 1000 + i, START + dt.timedelta(hours=i // 3), "Email") for i in range(90)]
    orders += [(99, START + dt.timedelta(hours=i)) for i in range(0, 40, 5)]
    journeys = _journeys(touches, orders)
    won, base = sum(w for _, w in journeys), _chance(journeys)
    effects = {c: 1 - _chance(journeys, c) / base for c in ("Email", "Social", "Search", "Other")}
    found = _credits(spark, touches, orders)
    assert found.keys() == effects.keys()
    for channel, (count, effect, credited) in found.items():
        assert count == sum(channel in channels for channels, _ in journeys)
        assert effect == pytest.approx(effects[channel], abs=1e-9)
        assert credited == pytest.approx(won * effects[channel] / sum(effects.values()), abs=1e-6)


def test_pauses_and_orders_cut_journeys(spark):
    touches = [(1, 1, START, "Email"), (1, 2, START + PAUSE, "Social"), (1, 3, START + 2 * PAUSE + dt.timedelta(seconds=1), "Search")]
    orders = [(1, START + PAUSE)]  # after Email and Social; Search comes too late to belong to them
    assert _credits(spark, touches, orders) == {"Email": (1, 1.0, 0.5), "Social": (1, 1.0, 0.5), "Search": (1, 0.0, 0.0)}
    assert _credits(spark, touches, [(2, START)])["Email"] == (1, None, None)
    assert _credits(spark, [], orders) == {}


def test_a_channel_beside_the_won_journeys_earns_nothing():
    steps = {(None, "A", False): 2, (None, "B", False): 2, ("A", None, True): 2, ("B", None, False): 2}
    assert removal_effects(steps) == {"A": 1.0, "B": 0.0}


def test_stages_move_with_orders_and_with_time(spark):
    D = dt.date
    orders = [(1, D(2024, 1, 10)), (1, D(2024, 1, 31)), (2, D(2024, 1, 2)), (2, D(2024, 4, 30)), (3, D(2024, 4, 1)), (9, D(2024, 1, 1))]
    cfg = RunConfig(start_date=D(2024, 1, 1), as_of=D(2024, 4, 30))
    found = stage_migrations(
        spark.createDataFrame(orders, "customer_id long, order_date date"), spark.createDataFrame([(1,), (2,), (3,)], "customer_id long"), cfg
    )
    new, active, risk, dormant = "New Customer", "Active Customer", "At Risk", "Dormant"
    assert {(r.month.month, r.from_stage, r.to_stage): (r.customers, r.share_of_from_stage) for r in found.collect()} == {
        (1, None, active): (1, 0.5),
        (1, None, new): (1, 0.5),
        (2, active, active): (1, 1.0),  # 29 days after the second order
        (2, new, risk): (1, 1.0),
        (3, active, risk): (1, 1.0),
        (3, risk, risk): (1, 1.0),
        (4, risk, risk): (1, 0.5),  # 90 days
        (4, risk, active): (1, 0.5),
        (4, None, new): (1, 1.0),
    }
