"""Marts that follow newly loaded raw rows without being rebuilt.

The stored marts are a row of loads. The first load holds them whole. Every
later load holds only the rows of customers and campaigns that its new raw
rows affect, and the list of these keys; a key's rows are those of the newest
load that lists it. No stored file is ever changed, so a load costs work in
proportion to what it affects. A load counts from the moment its marker is
written, for all four marts at once: a stopped run leaves them as they were,
and the next run repeats it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.config import DATASET_CONFIG, RunConfig
from commerce_marts.operators import campaigns as campaign_ops
from commerce_marts.plans.context import Models, dataset_store
from commerce_marts.plans.core import CUSTOMER_SEGMENTS, ORDER_VALUE_TIERS
from commerce_marts.plans.marketing import CAMPAIGN_RUNNING_METRICS, CAMPAIGN_TOTALS
from commerce_marts.plans.shape import shaped
from commerce_marts.session import cut_lineage
from commerce_marts.sources.raw import RawTables
from commerce_marts.sources.sinks import TableStore

REFRESH_REPORT = "model_name string, row_count bigint, inserted_rows bigint, updated_rows bigint, deleted_rows bigint"
#: Where the shipped data set is divided into rows of the first load and newly loaded ones.
LOADED_UNTIL = dt.datetime(2025, 1, 1)
LOADS = "refreshed_marts"
FIRST_LOAD = "0"


#: Columns of the order history from which the stored marts follow; the others need not be computed.
HISTORY_READ = (
    "customer_id", "order_id", "order_date", "order_year", "order_quarter", "is_completed_order", "is_cancelled_order",
    "is_pending_order", "payment_count", "customer_order_sequence", "days_since_previous_order", "_order_amount",
)


@dataclass(frozen=True)
class Mart:
    """A stored mart: its key, and the key whose rows a load replaces together (None: loads only add rows)."""

    name: str
    key: str | None
    replaced_by: str | None


MARTS = (
    Mart("dim_customers", "customer_id", "customer_id"),
    Mart("fct_orders", "order_id", "customer_id"),
    Mart("dim_campaigns", "campaign_id", "campaign_id"),
    Mart("fct_campaign_performance", None, None),
)


@dataclass(frozen=True)
class Inputs:
    """The five raw tables, or those of their rows that a load needs."""

    customers: DataFrame
    orders: DataFrame
    payments: DataFrame
    campaigns: DataFrame
    ad_spend: DataFrame

    @staticmethod
    def of(raw: RawTables) -> Inputs:
        return Inputs(raw.customers, raw.orders, raw.payments, raw.campaigns, raw.ad_spend)

    def loaded(self, since: dt.datetime, new: bool) -> Inputs:
        """Orders, payments and spend loaded from ``since`` on, or before it; rows without a time came before."""
        part = lambda rows, column: rows.where(F.coalesce(F.col(column) >= F.lit(since), F.lit(False)) == F.lit(new))
        return replace(
            self,
            orders=part(self.orders, "updated_at"),
            payments=part(self.payments, "created_at"),
            ad_spend=part(self.ad_spend, "date"),
        )


def _marts(spark: SparkSession, data_dir: str, inputs: Inputs, cfg: RunConfig) -> dict[str, DataFrame]:
    models = Models(spark, data_dir, cfg)
    # Found in the whole tables, whatever part of them is read here.
    hot_campaigns, models.hot_customers = models.hot_campaigns, models.hot_customers
    models.raw = inputs
    models.history = cut_lineage(models.history.select(*HISTORY_READ))
    running = campaign_ops.running_metrics(models.daily_ratios, models.campaigns, hot_campaigns)
    return {
        "dim_customers": shaped(models.customer_summary, CUSTOMER_SEGMENTS),
        "fct_orders": shaped(models.outcomes, ORDER_VALUE_TIERS),
        "dim_campaigns": shaped(models.campaign_totals, CAMPAIGN_TOTALS),
        "fct_campaign_performance": shaped(running, CAMPAIGN_RUNNING_METRICS),
    }


def _affected_customers(inputs: Inputs, new: Inputs) -> DataFrame:
    """Customers of all versions of the orders that are new, changed or newly paid."""
    touched = new.orders.select("id").unionAll(new.payments.select(F.col("order_id").alias("id"))).distinct()
    return inputs.orders.join(touched, "id", "left_semi").select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def _inputs_of(inputs: Inputs, customers: DataFrame, campaigns: DataFrame) -> Inputs:
    """The rows from which the marts of these customers and campaigns follow.

    An order comes with all its versions, since the current one may name another customer.
    """
    orders = inputs.orders.join(inputs.orders.join(customers, "customer_id", "left_semi").select("id").distinct(), "id", "left_semi")
    return Inputs(
        customers=inputs.customers.join(customers.toDF("id"), "id", "left_semi"),
        orders=orders,
        payments=inputs.payments.join(orders.select(F.col("id").alias("order_id")).distinct(), "order_id", "left_semi"),
        campaigns=inputs.campaigns.join(campaigns, "campaign_id", "left_semi"),
        ad_spend=inputs.ad_spend.join(campaigns, "campaign_id", "left_semi"),
    )


def _table(name: str) -> str:
    return f"{LOADS}/{name}"


def store_first_load(store: TableStore, data_dir: str, inputs: Inputs, cfg: RunConfig) -> None:
    """Store the four marts whole, unless they are."""
    if FIRST_LOAD not in store.markers(LOADS):
        for name, mart in _marts(store.spark, data_dir, inputs, cfg).items():
            store.append_part(_table(name), FIRST_LOAD, mart)
        store.write_marker(LOADS, FIRST_LOAD, "stored")


def apply_load(store: TableStore, data_dir: str, inputs: Inputs, since: dt.datetime, cfg: RunConfig) -> str:
    """Bring the stored marts up to date with the rows loaded from ``since`` on; returns the load's name.

    ``inputs`` are all raw rows, the new ones included. A load that is stored already changes nothing.
    """
    load = since.strftime("%Y%m%dT%H%M%S")
    if load in store.markers(LOADS):
        return load
    new = inputs.loaded(since, new=True)
    affected = {
        "customer_id": _affected_customers(inputs, new),
        "campaign_id": new.ad_spend.select("campaign_id").where(F.col("campaign_id").isNotNull()).distinct(),
    }
    for key, keys in affected.items():
        store.append_part(_table(key), load, keys)
    customers, campaigns = (store.read_parts(_table(key), keys=[load]) for key in affected)
    marts = _marts(store.spark, data_dir, _inputs_of(inputs, customers, campaigns), cfg)
    # Running figures of a day depend on earlier days only, so the stored days stay right.
    marts["fct_campaign_performance"] = marts["fct_campaign_performance"].where(F.col("spend_date") >= F.lit(since.date()))
    for name, mart in marts.items():
        store.append_part(_table(name), load, mart)
    store.write_marker(LOADS, load, "stored")
    return load


def read_mart(store: TableStore, mart: Mart, before: str | None = None) -> DataFrame:
    """The current rows of a stored mart, or those it had before the load ``before``."""
    loads = sorted(load for load in store.markers(LOADS) if before is None or load < before)
    labelled = lambda table, load: store.read_parts(_table(table), keys=[load]).withColumn("_load", F.lit(load))
    rows = reduce(DataFrame.unionByName, [labelled(mart.name, load) for load in loads])
    if mart.replaced_by is None or len(loads) == 1:
        return rows.drop("_load")
    listed = reduce(DataFrame.unionByName, [labelled(mart.replaced_by, load) for load in loads[1:]])
    newest = listed.groupBy(mart.replaced_by).agg(F.max("_load").alias("_newest"))
    current = rows.join(newest, mart.replaced_by, "left").where(F.col("_newest").isNull() | (F.col("_load") == F.col("_newest")))
    return current.select(rows.drop("_load").columns)


def load_report(store: TableStore, load: str) -> DataFrame:
    """Per mart the rows after ``load``, and how many of them it inserted, updated (doubles aside) and deleted.

    Only the rows of affected keys are compared; the others cannot differ.
    """
    return reduce(DataFrame.unionByName, [_mart_report(store, mart, load) for mart in MARTS])


def _mart_report(store: TableStore, mart: Mart, load: str) -> DataFrame:
    before, after = read_mart(store, mart, before=load), store.read_parts(_table(mart.name), keys=[load])
    stored = before.agg(F.count(F.lit(1)).alias("stored"))
    if mart.key is None:
        changed = after.agg(F.count(F.lit(1)).alias("inserted_rows"), F.lit(0).alias("updated_rows"), F.lit(0).alias("deleted_rows"))
    else:
        replaced = before.join(store.read_parts(_table(mart.replaced_by), keys=[load]), mart.replaced_by, "left_semi")
        exact = F.struct(*(name for name, kind in after.dtypes if kind != "double"))
        pairs = replaced.select(mart.key, exact.alias("old")).join(after.select(mart.key, exact.alias("new")), mart.key, "full")
        old, new = F.col("old"), F.col("new")
        changed = pairs.agg(
            F.count_if(old.isNull()).alias("inserted_rows"),
            F.count_if(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)).alias("updated_rows"),
            F.count_if(new.isNull()).alias("deleted_rows"),
        )
    total = F.col("stored") + F.col("inserted_rows") - F.col("deleted_rows")
    # Both sides are single rows.
    both = stored.join(changed, F.lit(True)).select("*", F.lit(mart.name).alias("model_name"), total.alias("row_count"))
    return shaped(both, REFRESH_REPORT)


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the marts as of the first load, refresh them with the rows loaded since and report what changed."""
    inputs, store = Inputs.of(RawTables(spark, data_dir)), dataset_store(spark, data_dir)
    store_first_load(store, data_dir, inputs.loaded(LOADED_UNTIL, new=False), DATASET_CONFIG)
    return load_report(store, apply_load(store, data_dir, inputs, LOADED_UNTIL, DATASET_CONFIG))
