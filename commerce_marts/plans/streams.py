"""Streaming jobs as queries over a data folder.

Each query runs its stream until every available file is processed and
returns the sink's contents. Checkpoints and sinks live in a stable folder
per data set, so running a query again resumes from its checkpoint instead
of reprocessing or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commerce_marts.config import DATASET_FRESHNESS_NOW
from commerce_marts.plans.assertions import FRESHNESS_RULES
from commerce_marts.plans.context import dataset_store
from commerce_marts.plans.core import ORDER_PAYMENT_TOTALS
from commerce_marts.plans.quality import FRESHNESS
from commerce_marts.plans.history import ORDER_STATE
from commerce_marts.plans.shape import shaped
from commerce_marts.streaming import jobs

PAYMENT_ROWS = "id string, order_id bigint, payment_method string, amount bigint, created_at timestamp_ntz"
PAYMENT_QUARANTINE = PAYMENT_ROWS + ", accepted boolean, reason string"
HOURLY_VOLUME = "window_start timestamp_ntz, window_end timestamp_ntz, payment_count bigint, total_amount_usd decimal(38,2)"
CAMPAIGN_SPEND_TOTALS = (
    "campaign_id bigint, total_spend decimal(38,2), total_impressions bigint, total_clicks bigint, "
    "total_conversions bigint, row_count bigint, last_date date"
)


def _home(spark: SparkSession, data_dir: str, job: str) -> tuple:
    store = dataset_store(spark, data_dir)
    return store, f"{store.root}/streams/{job}"


def stream_payment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payment events from the payment feed, written once each."""
    _, home = _home(spark, data_dir, "payment_dedup")
    return shaped(jobs.payment_dedup(spark, data_dir, f"{home}/out", f"{home}/checkpoint"), PAYMENT_ROWS)


def stream_payment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment event, accepted or quarantined with the first rule it breaks."""
    _, home = _home(spark, data_dir, "payment_quarantine")
    df = jobs.payment_quarantine(spark, data_dir, f"{home}/accepted", f"{home}/quarantined", f"{home}/checkpoint")
    return shaped(df, PAYMENT_QUARANTINE)


def stream_order_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order payment totals kept current from the payment feed."""
    store, home = _home(spark, data_dir, "order_payment_totals")
    df = jobs.order_payment_totals_stream(spark, data_dir, store, "stream_order_payment_totals", f"{home}/checkpoint")
    return shaped(df, ORDER_PAYMENT_TOTALS)


def stream_hourly_payment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly payment counts and dollars from the payment feed."""
    store, home = _home(spark, data_dir, "hourly_payment_volume")
    df = jobs.hourly_payment_volume(spark, data_dir, store, "stream_hourly_payment_volume", f"{home}/checkpoint")
    return shaped(df, HOURLY_VOLUME)


def stream_order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every order, upserted from the order feed."""
    store, home = _home(spark, data_dir, "order_status_upsert")
    df = jobs.order_status_upsert(spark, data_dir, store, "stream_order_state", f"{home}/checkpoint")
    return shaped(df, ORDER_STATE)


def stream_campaign_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-campaign spend totals from the daily spend feed."""
    store, home = _home(spark, data_dir, "campaign_spend_totals")
    df = jobs.campaign_spend_totals(spark, data_dir, store, "stream_campaign_spend_totals", f"{home}/checkpoint")
    return shaped(df, CAMPAIGN_SPEND_TOTALS)


def stream_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness of the five sources with each newest value kept current by a stream."""
    store, home = _home(spark, data_dir, "source_freshness")
    df = jobs.source_freshness_stream(spark, data_dir, FRESHNESS_RULES, DATASET_FRESHNESS_NOW, store, home)
    return shaped(df, FRESHNESS)
