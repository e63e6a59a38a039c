"""Customer versions at the time of an order, and the audit of the history. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt

from conftest import write_tables
from handmade import CUSTOMERS, ORDERS
from oracle import compare

from commerce_marts.plans import history
from commerce_marts.plans import sql as reference_sql
from commerce_marts.plans.context import dataset_store
from commerce_marts.sources.raw import RawTables

T = dt.datetime
EXTRACTS = [
    (1, "Ada", "Lee", "a@x.org", T(2024, 1, 1), T(2024, 1, 1), T(2024, 1, 31)),
    (1, "Ada", "Poe", None, T(2024, 1, 1), T(2024, 2, 10, 12), T(2024, 2, 28)),
    (2, "Ray", "Oh", "r@x.org", T(2024, 1, 1), T(2024, 3, 1), T(2024, 3, 31)),
]


def test_orders_get_the_version_of_their_time(spark):
    placed = {
        10: (1, T(2024, 1, 1), "Lee"),  # at the moment the version starts
        11: (1, T(2024, 2, 10, 11, 59, 59), "Lee"),
        12: (1, T(2024, 2, 10, 12), "Poe"),
        13: (1, T(2023, 12, 31), None),  # before the first version
        14: (1, None, None),
        15: (2, T(2024, 2, 1), None),
        16: (3, T(2024, 2, 1), None),  # no history
    }
    orders = [(i, c, dt.date(2024, 2, 1), "delivered", at, None) for i, (c, at, _) in placed.items()]
    folder = write_tables(spark, {"raw_orders": (orders, ORDERS), "customer_extracts": (EXTRACTS, CUSTOMERS + ", extracted_at timestamp_ntz")})
    found = history.order_customer_versions(spark, folder).collect()
    assert sorted((r.order_id, r.last_name) for r in found) == [(i, name) for i, (_, _, name) in placed.items()]
    assert {r.order_id: r.valid_from for r in found}[12] == T(2024, 2, 10, 12)


def test_order_versions_on_the_shop(spark, sf001):
    query = history.order_customer_versions(spark, sf001)
    assert not compare(query, reference_sql.load("order_customer_versions"), sf001)


def test_audit_lists_what_the_history_missed(spark):
    source = [
        (1, "Ada", "Poe", "new@x.org", T(2024, 1, 1), T(2024, 2, 10, 12)),  # a change without a new updated_at
        (2, "ray", "Oh", "r@x.org", None, T(2024, 3, 1)),
        (4, "No", "Time", None, None, None),
    ]
    versions = [(*row[:6], row[5], end, "") for row, end in zip(EXTRACTS, (T(2024, 2, 10, 12), None, None))]
    versions.append((5, "Only", "Here", None, None, T(2024, 1, 1), T(2024, 1, 1), None, ""))
    folder = write_tables(spark, {"raw_customers": (source, CUSTOMERS)})
    store = dataset_store(spark, folder)
    recorded = spark.createDataFrame(versions, history.SNAPSHOT)
    for known, expected in ((recorded, [(1, 1, 1, 1), (2, 0, 1, 1), (1, 1, 1, 1), (1, 1, 1, 1), (2, 0, 1, 1)]), (recorded.limit(0), [(0, 0, 3, 0)] * 5)):
        report = history.audit_history(known, RawTables(spark, folder).customers, store, "differences").collect()
        assert [tuple(r)[1:] for r in report] == expected
        differences = {tuple(r) for r in store.read("differences").collect()}
        assert differences == ({
            (1, "email", None, "new@x.org"), (2, "first_name", "Ray", "ray"), (2, "created_at", "2024-01-01 00:00:00", None),
        } if known is recorded else set())
