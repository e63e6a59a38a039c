"""The model graph of one data folder, built lazily.

``Models`` wires the operators in dependency order:

    customers -> stg_customers      stg_customers + stg_orders + stg_payments -> order history
    orders    -> stg_orders         stg_orders + stg_payments -> payment profile
    payments  -> stg_payments       order history -> customer summary -> customer mart, CLV report
    campaigns -> stg_campaigns      order history -> order fact, monthly revenue
    ad_spend  -> stg_ad_spend       stg_campaigns + stg_ad_spend -> campaign mart, campaign-day fact

Each property is a lazy DataFrame; nothing runs until a caller acts on one.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from commerce_marts.config import DATASET_CONFIG, RunConfig
from commerce_marts.operators import campaigns as campaign_ops
from commerce_marts.operators import customers as customer_ops
from commerce_marts.operators import orders as order_ops
from commerce_marts.operators import sequencing, staging
from commerce_marts.sources.raw import RawTables
from commerce_marts.sources.sinks import TableStore
from commerce_marts.session import checkpoint_dir


# Hot-customer lists up to this length are remembered on the driver (8 bytes per id).
_REMEMBERED_HOT_KEYS = 100_000
_HOT_KEYS: dict[tuple, list[int] | None] = {}


class Models:
    """Staging, intermediate and mart models over the raw tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, cfg: RunConfig = DATASET_CONFIG,
                 hot_threshold: int = sequencing.DEFAULT_HOT_THRESHOLD):
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg
        self.raw = RawTables(spark, data_dir)
        self.hot_threshold = hot_threshold

    # ------------------------------------------------------------ staging
    @cached_property
    def customers(self) -> DataFrame:
        return staging.clean_customers(self.raw.customers)

    @cached_property
    def orders(self) -> DataFrame:
        return staging.clean_orders(self.raw.orders, self.cfg)

    @cached_property
    def payments(self) -> DataFrame:
        return staging.clean_payments(self.raw.payments)

    @cached_property
    def campaigns(self) -> DataFrame:
        return staging.clean_campaigns(self.raw.campaigns, self.cfg)

    @cached_property
    def ad_spend(self) -> DataFrame:
        return staging.clean_ad_spend(self.raw.ad_spend, self.cfg)

    @cached_property
    def daily_ratios(self) -> DataFrame:
        return staging.daily_ratios(self.raw.ad_spend, self.cfg)

    # ------------------------------------------------------------ orders
    def _hot_keys(self, table: str, raw: DataFrame, column: str) -> DataFrame:
        """Keys of ``column`` with more raw rows than the threshold.

        The list only decides which keys take the bucketed path; results are
        exact for any list, so it is computed once per session, data folder,
        table and threshold and reused by later jobs (a stale list costs speed
        only). Lists longer than ``_REMEMBERED_HOT_KEYS`` stay distributed.
        """
        memo = (self.spark.sparkContext.applicationId, self.data_dir.rstrip("/"), table, self.hot_threshold)
        hot = sequencing.hot_keys_of(raw.select(column), column, self.hot_threshold)
        if memo not in _HOT_KEYS:
            ids = hot.limit(_REMEMBERED_HOT_KEYS + 1).collect()
            _HOT_KEYS[memo] = [r[0] for r in ids] if len(ids) <= _REMEMBERED_HOT_KEYS else None
        ids = _HOT_KEYS[memo]
        if ids is None:
            return hot
        return self.spark.createDataFrame([(i,) for i in ids], f"{column} bigint")

    @cached_property
    def hot_customers(self) -> DataFrame:
        """Customers whose raw order rows exceed the sequencing threshold."""
        return self._hot_keys("raw_orders", self.raw.orders, "customer_id")

    @cached_property
    def hot_campaigns(self) -> DataFrame:
        """Campaigns whose raw spend rows exceed the sequencing threshold."""
        return self._hot_keys("raw_ad_spend", self.raw.ad_spend, "campaign_id")

    @cached_property
    def payment_totals(self) -> DataFrame:
        return order_ops.payment_totals(self.payments)

    @cached_property
    def history(self) -> DataFrame:
        """Order history with helper columns (see ``order_ops.publishable_history``)."""
        return order_ops.order_history(
            self.customers, self.orders, self.payments, hot_customers=self.hot_customers
        )

    @cached_property
    def profile(self) -> DataFrame:
        return order_ops.payment_profile(self.payments, self.orders)

    @cached_property
    def outcomes(self) -> DataFrame:
        return order_ops.order_outcomes(self.history)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return order_ops.order_fact(self.history)

    # ------------------------------------------------------------ customers
    @cached_property
    def customer_summary(self) -> DataFrame:
        return customer_ops.customer_summary(self.history, self.cfg, self.customers)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return customer_ops.dim_customers(self.customer_summary)

    # ------------------------------------------------------------ campaigns
    @cached_property
    def campaign_totals(self) -> DataFrame:
        return campaign_ops.campaign_totals(self.campaigns, self.daily_ratios)

    @cached_property
    def dim_campaigns(self) -> DataFrame:
        return campaign_ops.dim_campaigns(self.campaigns, self.daily_ratios)

    @cached_property
    def campaign_performance(self) -> DataFrame:
        return campaign_ops.campaign_performance(self.ad_spend, self.campaigns, self.hot_campaigns)


def warehouse(spark: SparkSession, data_dir: str) -> TableStore:
    """The table store to which jobs over ``data_dir`` publish; each data folder has its own."""
    return dataset_store(spark, data_dir, f"{checkpoint_dir(spark)}/commerce_marts/warehouse")


def dataset_store(spark: SparkSession, data_dir: str, root: str | None = None) -> TableStore:
    """A table store for state derived from one data folder, so two data sets never share state."""
    tag = hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    base = root or f"{checkpoint_dir(spark)}/commerce_marts/state"
    return TableStore(spark, f"{base}/{tag}")
