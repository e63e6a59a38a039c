"""Marts refreshed with newly loaded rows equal those built from all rows, and untouched files stay."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import write_tables
from handmade import TABLES
from pyspark.sql import functions as F

from commerce_marts.config import DATASET_CONFIG
from commerce_marts.plans import core, marketing, refresh
from commerce_marts.plans.context import dataset_store
from commerce_marts.sources.raw import RawTables

REBUILT = {
    "dim_customers": core.customer_segments,
    "fct_orders": core.order_value_tiers,
    "dim_campaigns": marketing.campaign_totals,
    "fct_campaign_performance": marketing.campaign_running_metrics,
}


def _rows(df):
    columns = [F.round(c, 9).alias(c) if kind == "double" else F.col(c) for c, kind in df.dtypes]
    return sorted(map(str, df.select(columns).collect()))


def _files(spark, store):
    """All stored files of the marts with their time of change."""
    path = spark._jvm.org.apache.hadoop.fs.Path(store.location(refresh.LOADS))
    found, files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True), {}
    while found.hasNext():
        status = found.next()
        files[status.getPath().toString()] = status.getModificationTime()
    return files


def _expected_report(spark, store):
    """Compares the whole marts of both states in Python."""
    expected = {}
    for mart in refresh.MARTS:
        states = []
        for before in ("1", None):
            df = refresh.read_mart(store, mart, before=before)
            exact = [c for c, kind in df.dtypes if kind != "double"]
            states.append([tuple(r) for r in df.select(mart.key or "performance_id", *exact).collect()])
        earlier, later = states
        if mart.key is None:
            expected[mart.name] = (len(later), len(later) - len(earlier), 0, 0)
            continue
        old, new = ({r[0]: r for r in rows} for rows in states)
        updated = sum(old[k] != new[k] for k in old.keys() & new.keys())
        expected[mart.name] = (len(later), len(new.keys() - old.keys()), updated, len(old.keys() - new.keys()))
    return expected


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_refreshed_marts_equal_a_rebuild(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    report = {r[0]: tuple(r)[1:] for r in refresh.refresh_marts(spark, data_dir).collect()}
    store = dataset_store(spark, data_dir)
    for mart in refresh.MARTS:
        assert _rows(refresh.read_mart(store, mart)) == _rows(REBUILT[mart.name](spark, data_dir)), mart.name
    assert report == _expected_report(spark, store)
    files = _files(spark, store)
    assert {r[0]: tuple(r)[1:] for r in refresh.refresh_marts(spark, data_dir).collect()} == report
    assert _files(spark, store) == files


def test_an_order_that_changes_hands_and_a_stopped_run(spark):
    orders, ddl = TABLES["raw_orders"]
    since = dt.datetime(2024, 4, 1)
    # made up for the test: order 10 moves to customer 3, order 13 loses its date and so leaves the marts
    later = [
        (10, 3, dt.date(2024, 1, 6), "delivered", dt.datetime(2024, 1, 6, 6), dt.datetime(2024, 4, 2)),
        (13, 2, None, "delivered", dt.datetime(2024, 3, 1, 18), dt.datetime(2024, 4, 3)),
    ]
    data_dir = write_tables(spark, TABLES | {"raw_orders": ([*orders, *later], ddl)})
    inputs, store = refresh.Inputs.of(RawTables(spark, data_dir)), dataset_store(spark, data_dir)
    refresh.store_first_load(store, data_dir, inputs.loaded(since, new=False), DATASET_CONFIG)
    first = _files(spark, store)

    # A run that stops before its marker leaves the marts as they were.
    fact = refresh.MARTS[1]
    before = _rows(refresh.read_mart(store, fact))
    store.append_part(f"{refresh.LOADS}/customer_id", "20240401T000000", spark.createDataFrame([(1,)], "customer_id long"))
    assert _rows(refresh.read_mart(store, fact)) == before

    load = refresh.apply_load(store, data_dir, inputs, since, DATASET_CONFIG)
    for mart in refresh.MARTS:
        assert _rows(refresh.read_mart(store, mart)) == _rows(REBUILT[mart.name](spark, data_dir)), mart.name
    assert first.items() <= _files(spark, store).items()
    report = {r[0]: tuple(r)[1:] for r in refresh.load_report(store, load).collect()}
    # Customer 3 is new, customer 1 has an order less, customer 2 has none left.
    assert report["dim_customers"] == (2, 1, 1, 1)
    # Order 10 has another customer, order 11 is now customer 1's first, order 12 stays an early one, order 13 is gone.
    assert report["fct_orders"] == (3, 0, 2, 1)


def test_history_is_stored_without_columns_that_no_stored_mart_needs(spark, sf0001, monkeypatch):
    from commerce_marts.plans import refresh

    stored = []
    monkeypatch.setattr(refresh, "cut_lineage", lambda df: stored.append(df.columns) or df)
    refresh._marts(spark, sf0001, refresh.Inputs.of(refresh.RawTables(spark, sf0001)), refresh.DATASET_CONFIG)
    assert stored and not {"payment_methods_used", "customer_name", "card_payment_amount"} & set(stored[0])
