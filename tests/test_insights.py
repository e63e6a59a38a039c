"""Attribution, stored failures, tested marts and the source history on small rows with worked-out results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from conftest import write_tables
from handmade import CUSTOMERS, TABLES

from commerce_marts.operators.attribution import last_touches
from commerce_marts.plans import history, quality
from commerce_marts.plans.context import warehouse
from commerce_marts.sources.seeds import read_categories

T = dt.datetime
JUNE = T(2024, 6, 30, 12)


MARTS = ("dim_customers", "fct_orders", "dim_campaigns", "fct_campaign_performance")


def test_last_touch_wins_within_thirty_days(spark):
    orders = [(1, 7, JUNE), (2, 7, JUNE - dt.timedelta(days=40)), (3, 8, JUNE), (4, 9, JUNE), (5, 9, None), (6, 7, T(2024, 6, 30, 11, 59))]
    touches = [
        (7, 5, JUNE),  # at the very time of order 1; the smaller of two campaigns
        (7, 6, JUNE),
        (7, 6, JUNE),
        (7, 9, JUNE - dt.timedelta(days=3)),
        (8, 1, JUNE - dt.timedelta(days=30)),  # just recent enough
        (9, 1, JUNE - dt.timedelta(days=30, seconds=1)),
        (9, 2, JUNE + dt.timedelta(seconds=1)),
    ]
    found = last_touches(
        spark.createDataFrame(orders, "order_id long, customer_id long, created_at timestamp_ntz"),
        spark.createDataFrame(touches, "customer_id long, campaign_id long, touched_at timestamp_ntz"),
    )
    assert {(r.order_id, r.campaign_id) for r in found.collect()} == {(1, 5), (3, 1), (6, 9)}


def test_stored_failures_name_each_row_and_rule(spark):
    folder = write_tables(spark, TABLES)
    for _ in range(2):  # a second run replaces the first one's rows
        found = sorted(tuple(r) for r in quality.store_source_test_failures(spark, folder).collect())
    assert found == sorted([
        ("raw_customers", "first_name", "not_null", "2", None),
        ("raw_customers", "created_at", "not_null", "4", None),
        ("raw_orders", "id", "unique", "12", "12"),
        ("raw_orders", "id", "unique", "12", "12"),
        ("raw_payments", "id", "unique", "p2", "p2"),
        ("raw_payments", "id", "unique", "p2", "p2"),
    ])
    store = warehouse(spark, folder)
    assert store.read("raw_orders_test_failures").columns[:6] == [c.split()[0] for c in TABLES["raw_orders"][1].split(", ")]
    counts = store.read("source_test_failure_counts")
    assert counts.count() == 40 and counts.where("failing_rows = 0").count() == 36


def test_failures_agree_with_the_reports(spark, odd_dir):
    found = {tuple(r)[:3] for r in quality.store_source_test_failures(spark, odd_dir).select("table_name", "column_name", "test_name").distinct().collect()}
    reported = set()
    for report in (quality.test_source_customers, quality.test_source_orders, quality.test_source_payments,
                   quality.test_source_campaigns, quality.test_source_ad_spend):
        reported |= {tuple(r)[:3] for r in report(spark, odd_dir).where("failures > 0").collect()}
    assert found == reported


def test_only_marts_that_pass_are_published(spark):
    payments, ddl = TABLES["raw_payments"]
    payments = [*payments, ("p8", 13, "cash", 5000, T(2024, 3, 1))]  # every delivered order is paid
    folder = write_tables(spark, TABLES | {"raw_payments": (payments, ddl)})
    assert all(r.published for r in quality.publish_tested_marts(spark, folder).collect())
    store = warehouse(spark, folder)
    before = {name: store.current_path(name) for name in MARTS}
    # made up for the test: payments of 11,000 dollars put an order beyond its limit
    payments += [("p9", 13, "cash", 1_000_000, T(2024, 3, 1)), ("p10", 13, "cash", 100_000, T(2024, 3, 1))]
    spark.createDataFrame(payments, ddl).write.mode("overwrite").parquet(f"{folder}/raw_payments.parquet")

    failures = {tuple(r)[:3]: r.failures for r in quality.test_all(spark, folder).collect()}
    assert failures["fct_orders", "final_order_amount", "between"] == 1
    assert {name: store.current_path(name) for name in MARTS} == before

    report = {r.model_name: r for r in quality.publish_tested_marts(spark, folder).collect()}
    assert not report["fct_orders"].published and report["fct_orders"].failed_assertions == 2
    assert report["dim_customers"].published and report["dim_customers"].row_count == 2
    assert store.current_path("fct_orders") == before["fct_orders"]
    assert store.current_path("dim_customers") != before["dim_customers"]


def test_source_history_opens_closes_and_repeats(spark):
    extracts = [
        (1, "Ada", "Lee", "a@x.org", T(2024, 1, 1), T(2024, 1, 2), T(2024, 1, 31)),
        (2, "Ray", "Poe", "r@x.org", T(2024, 1, 1), T(2024, 1, 2), T(2024, 1, 31)),
        (3, "Kim", "Oh", "k@x.org", T(2024, 1, 1), T(2024, 1, 5), T(2024, 1, 31)),
    ]
    source = [
        (1, "Ada", "Lee", "new@x.org", T(2024, 1, 1), T(2024, 2, 2)),
        (3, "Kim", "Changed", "k@x.org", T(2024, 1, 1), T(2024, 1, 5)),  # not later, so it changes nothing
        (4, "Sam", "May", None, None, T(2024, 2, 3)),
        (5, "No", "Time", None, None, None),
    ]
    tables = {"customer_extracts": (extracts, CUSTOMERS + ", extracted_at timestamp_ntz"), "raw_customers": (source, CUSTOMERS)}
    folder = write_tables(spark, tables)
    rows = lambda df: sorted(((r.id, r.last_name, r.valid_from, r.valid_to) for r in df.collect()), key=str)
    first = rows(history.snapshot_source_customers(spark, folder))
    assert [(i, a, b) for i, _, a, b in sorted(first, key=lambda r: (r[0], r[2]))] == [
        (1, T(2024, 1, 2), T(2024, 2, 2)), (1, T(2024, 2, 2), None), (2, T(2024, 1, 2), None), (3, T(2024, 1, 5), None), (4, T(2024, 2, 3), None),
    ]
    assert all(name != "Changed" for _, name, _, _ in first)
    assert sorted(map(str, rows(history.snapshot_source_customers(spark, folder)))) == sorted(map(str, first))
    alone = write_tables(spark, tables | {"customer_extracts": ([], tables["customer_extracts"][1])})
    assert [r.id for r in history.snapshot_source_customers(spark, alone).orderBy("id").collect()] == [1, 3, 4]


def test_seed_from_csv(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "product_categories.csv"), "w") as file:
        file.write("category_id,category_name,category_description\n1,Books,\n2,\"Food, drink\",Groceries\n")
    assert [tuple(r) for r in read_categories(spark, folder).collect()] == [(1, "Books", None), (2, "Food, drink", "Groceries")]
