"""Upsert jobs take in rows that arrive after a run, and a stopped run resumes under another scan layout. Rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from commerce_marts.plans import history
from commerce_marts.sources.sinks import TableStore
from conftest import write_tables

ORDERS = "id long, customer_id long, order_date date, status string, created_at timestamp_ntz, updated_at timestamp_ntz"
DAY = dt.datetime(2024, 3, 1, 12)


def _order(i, version=0, status="delivered"):
    return (i, i % 7 + 1, DAY.date(), status, DAY, DAY + dt.timedelta(hours=version))


@pytest.fixture
def shop(spark):
    customers = [(i, f"First{i}", "Last", f"c{i}@x.test", dt.datetime(2023, 1, 1), DAY) for i in range(1, 8)]
    return write_tables(spark, {
        "raw_customers": (customers, "id long, first_name string, last_name string, email string, created_at timestamp_ntz, updated_at timestamp_ntz"),
        "raw_orders": ([_order(i) for i in range(40)], ORDERS),
        "raw_payments": ([(f"pay_{i}", i, "credit_card", 1000 + i, DAY) for i in range(40)], "id string, order_id long, payment_method string, amount long, created_at timestamp_ntz"),
    })


def _add_orders(spark, folder, rows):
    spark.createDataFrame(rows, ORDERS).write.mode("append").parquet(f"{folder}/raw_orders.parquet")


def test_new_rows_reach_the_order_state_after_a_stop(spark, shop, monkeypatch):
    marked, write_marker = [], TableStore.write_marker

    def stop_at_third(self, name, key, text):
        if len(marked) == 2:
            raise KeyboardInterrupt
        marked.append(key)
        return write_marker(self, name, key, text)

    monkeypatch.setattr(TableStore, "write_marker", stop_at_third)
    with pytest.raises(KeyboardInterrupt):
        history.latest_order_versions(spark, shop, rows_per_batch=2)
    monkeypatch.setattr(TableStore, "write_marker", write_marker)
    _add_orders(spark, shop, [_order(3, 5, "returned"), _order(90)])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        state = {r.id: r.status for r in history.latest_order_versions(spark, shop, rows_per_batch=2).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert state == {**{i: "delivered" for i in range(40)}, 3: "returned", 90: "delivered"}


def test_new_rows_reach_the_order_revenue(spark, shop):
    first = {r.order_id: r for r in history.order_revenue_upsert(spark, shop).collect()}
    assert set(first) == set(range(40)) and first[5].is_successful_order
    _add_orders(spark, shop, [_order(5, 9, "cancelled"), _order(90)])
    second = {r.order_id: r for r in history.order_revenue_upsert(spark, shop).collect()}
    assert set(second) == {*range(40), 90} and not second[5].is_successful_order
    assert all(second[i] == first[i] for i in range(40) if i % 7 != 5)


def test_many_small_files_need_few_table_writes(spark, shop, monkeypatch):
    for day in range(1, 4):
        rows = [_order(i, day) for i in range(100)]
        spark.createDataFrame(rows, ORDERS).repartition(70).write.mode("append").parquet(f"{shop}/raw_orders.parquet")
    written, write = [], TableStore.write

    def count(self, name, *rest, **named):
        written.append(name)
        return write(self, name, *rest, **named)

    monkeypatch.setattr(TableStore, "write", count)
    for _ in range(2):  # the second run has nothing to do
        state = history.latest_order_versions(spark, shop, rows_per_batch=150).collect()
        assert len(state) == 100 and {r.updated_at for r in state} == {DAY + dt.timedelta(hours=3)}
    assert 3 <= len(written) <= 4
    written.clear()
    assert len(history.order_revenue_upsert(spark, shop).collect()) == 100
    assert written.count("order_revenue") == 1


def test_a_first_revenue_run_looks_for_no_affected_customers(spark, shop, monkeypatch):
    written, write = [], TableStore.write

    def note(self, name, *rest, **named):
        written.append(name.split("/")[0])
        return write(self, name, *rest, **named)

    monkeypatch.setattr(TableStore, "write", note)
    assert history.order_revenue_upsert(spark, shop).count() == 40
    assert "affected_customers" not in written
    _add_orders(spark, shop, [_order(90)])
    assert history.order_revenue_upsert(spark, shop).count() == 41
    assert "affected_customers" in written
