"""Connected components of the link graph against a brute-force union-find."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from commerce_marts.config import RunConfig
from commerce_marts.operators.components import connected_components
from commerce_marts.operators.identity import identity_clusters, merged_customers, person_of_record


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_long_chains_and_stars(spark):
    rng = random.Random(11)
    edges = [(i, i + 1) for i in range(100, 160)]  # a chain of 61 vertices
    edges += [(500, j) for j in range(501, 540)]  # a star
    edges += [(rng.randint(1000, 1100), rng.randint(1000, 1100)) for _ in range(80)]
    edges = [(a, b) for a, b in edges if a != b]
    got = {r.v: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == _union_find(edges)


def test_chains_of_any_order_and_length(spark):
    rng = random.Random(5)
    shuffled = list(range(3, 1503))
    rng.shuffle(shuffled)
    ends_lowest = [1, *range(20_000, 20_400), 2]  # the two smallest ids at opposite ends
    edges = [*zip(shuffled, shuffled[1:]), *zip(ends_lowest, ends_lowest[1:]), (7, 7)]
    got = {r.v: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == _union_find(edges)


def test_no_edges_no_components(spark):
    edges = spark.createDataFrame([(1, None), (None, 2), (3, 3)], "src long, dst long")
    assert connected_components(edges).count() == 0


def test_identity_clusters_link_email_and_name_day(spark):
    t = dt.datetime(2021, 5, 1, 9)
    # made-up customer records for the test
    rows = [
        (1, "Ann", "Bo", " ann@x.test", t),
        (2, "Ann", "Bo", "ANN@x.test", t),  # same email after normalising
        (3, "ann", "bo ", "other@x.test", t + dt.timedelta(hours=3)),  # same name and day as 1
        (4, "Zed", "Q", "other@x.test", None),  # shares 3's email
        (5, "Solo", "One", "", t),  # empty email links nothing
        (6, "Solo", "One", "", t + dt.timedelta(days=1)),  # same name, other day
        (7, None, "Bo", "no-at-sign", t),
    ]
    df = spark.createDataFrame(rows, "id long, first_name string, last_name string, email string, created_at timestamp_ntz")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in identity_clusters(df).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4)}


def test_merged_customers_take_the_latest_values_and_all_orders(spark):
    T = dt.datetime
    # made-up customer records for the test
    rows = [
        (5, "Ann", "Old", "ann@x.test", T(2021, 1, 2), None),
        (6, "  ", "New", "ANN@x.test", T(2021, 1, 1), T(2022, 1, 1)),
        (7, "Anna", None, "ann@x.test ", None, T(2022, 1, 1)),  # as late as 6, which wins where it has a value
        (8, "", None, " ", None, None),
    ]
    records = spark.createDataFrame(rows, "id long, first_name string, last_name string, email string, created_at timestamp_ntz, updated_at timestamp_ntz")
    orders = [(5, 2, 1, Decimal("600.50"), dt.date(2023, 1, 1)), (6, 1, 1, Decimal("399.50"), dt.date(2022, 1, 1))]
    summary = spark.createDataFrame(orders, "customer_id long, total_orders long, completed_orders long, lifetime_value decimal(38,2), last_order_date date")
    found = merged_customers(records, person_of_record(records), summary, RunConfig()).orderBy("person_id").collect()
    assert [tuple(r) for r in found] == [
        (5, 3, "Anna", "New", "ANN@x.test", T(2021, 1, 1), 3, 2, Decimal("1000.00"), dt.date(2023, 1, 1), "High Value"),
        (8, 1, None, None, None, None, 0, 0, Decimal("0.00"), None, "Minimal Value"),
    ]
