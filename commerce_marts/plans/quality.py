"""Data-quality queries: violation listings, assertion reports, stored failures, freshness, quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.config import DATASET_CONFIG, DATASET_FRESHNESS_NOW
from commerce_marts.operators import quality as q
from commerce_marts.operators.quarantine import quarantined_orders
from commerce_marts.operators.staging import CAMPAIGN_CHANNELS, ORDER_STATUSES, PAYMENT_METHODS
from commerce_marts.plans.assertions import (
    CORE_MART_RULES,
    FRESHNESS_RULES,
    MARKETING_MART_RULES,
    SOURCE_RULES,
)
from commerce_marts.plans.context import Models, warehouse
from commerce_marts.plans.shape import shaped
from commerce_marts.session import cut_lineage
from commerce_marts.sources.raw import SOURCE_NAMES, RawTables
from commerce_marts.sources.sinks import store_failures

REPORT = "table_name string, column_name string, test_name string, failures bigint, status string"
FRESHNESS = (
    "source_name string, loaded_at_column string, max_loaded_at timestamp_ntz, age_hours double, "
    "warn_after_hours int, error_after_hours int, status string"
)
STORED_FAILURES = (
    "rule_name string, id string, order_id bigint, payment_method string, amount bigint, created_at timestamp_ntz"
)
PUBLISHED = "model_name string, row_count bigint, failed_assertions int, published boolean"
SOURCE_FAILURES = "table_name string, column_name string, test_name string, row_key string, failing_value string"
QUARANTINE = "id bigint, customer_id bigint, order_date date, status string, updated_at timestamp_ntz, reason string"


def raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    raw = RawTables(spark, data_dir)
    return {
        "raw_customers": raw.customers,
        "raw_orders": raw.orders,
        "raw_payments": raw.payments,
        "raw_campaigns": raw.campaigns,
        "raw_ad_spend": raw.ad_spend,
    }


# ------------------------------------------------------------ listings

def duplicate_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email values (exact text) found on more than one customer row."""
    return shaped(q.duplicate_values(RawTables(spark, data_dir).customers, "email"), "email string, n_rows bigint")


def duplicate_payment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment ids found on more than one raw payment row."""
    return shaped(q.duplicate_values(RawTables(spark, data_dir).payments, "id"), "id string, n_rows bigint")


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows whose customer id matches no customer."""
    raw = RawTables(spark, data_dir)
    return shaped(q.orphans(raw.orders, "customer_id", raw.customers, "id"), "id bigint, customer_id bigint")


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows whose order id matches no order."""
    raw = RawTables(spark, data_dir)
    return shaped(q.orphans(raw.payments, "order_id", raw.orders, "id"), "id string, order_id bigint")


def orphan_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad spend rows whose campaign id matches no campaign."""
    raw = RawTables(spark, data_dir)
    return shaped(
        q.orphans(raw.ad_spend, "campaign_id", raw.campaigns, "campaign_id"),
        "campaign_id bigint, date date, spend decimal(18,2)",
    )


def invalid_order_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order status values outside the accepted set, with row counts."""
    return shaped(
        q.unaccepted_values(RawTables(spark, data_dir).orders, "status", ORDER_STATUSES), "status string, n_rows bigint"
    )


def invalid_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment method values outside the accepted set, with row counts."""
    return shaped(
        q.unaccepted_values(RawTables(spark, data_dir).payments, "payment_method", PAYMENT_METHODS),
        "payment_method string, n_rows bigint",
    )


def invalid_campaign_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign channel values outside the accepted set, with row counts."""
    return shaped(
        q.unaccepted_values(RawTables(spark, data_dir).campaigns, "channel", CAMPAIGN_CHANNELS),
        "channel string, n_rows bigint",
    )


AD_SPEND_RANGES = {
    "spend": (0, 100_000),
    "impressions": (0, 10_000_000),
    "clicks": (0, 1_000_000),
    "conversions": (0, 100_000),
}


def out_of_range_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ad spend row and metric outside its declared range."""
    return shaped(
        q.metric_range_violations(RawTables(spark, data_dir).ad_spend, ["campaign_id", "date"], AD_SPEND_RANGES),
        "campaign_id bigint, date date, metric string, value decimal(38,2)",
    )


def out_of_range_payment_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows whose amount lies outside 0 to 1,000,000 cents."""
    return shaped(
        q.out_of_range(RawTables(spark, data_dir).payments, "amount", 0, 1_000_000),
        "id string, order_id bigint, amount bigint",
    )


def non_positive_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows with a zero or negative amount."""
    return shaped(
        q.positive_values_violations(RawTables(spark, data_dir).payments, "amount"), "id string, amount bigint"
    )


def orders_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order row and required column that is NULL there."""
    return shaped(
        q.missing_required(RawTables(spark, data_dir).orders, "id", ["customer_id", "order_date", "created_at"]),
        "id bigint, column_name string",
    )


# ------------------------------------------------------------ assertion reports

def _source_report(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return shaped(q.evaluate(raw_tables(spark, data_dir), SOURCE_RULES[table]), REPORT)


def test_source_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven declared assertions on raw customers, with failure counts."""
    return _source_report(spark, data_dir, "raw_customers")


def test_source_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven declared assertions on raw orders, with failure counts."""
    return _source_report(spark, data_dir, "raw_orders")


def test_source_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight declared assertions on raw payments, with failure counts."""
    return _source_report(spark, data_dir, "raw_payments")


def test_source_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven declared assertions on raw campaigns, with failure counts."""
    return _source_report(spark, data_dir, "raw_campaigns")


def test_source_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven declared assertions on raw ad spend, with failure counts."""
    return _source_report(spark, data_dir, "raw_ad_spend")


def _stored(spark: SparkSession, data_dir: str, marts: dict[str, DataFrame], suffix: str = "") -> dict[str, DataFrame]:
    """Write the marts as tables named with ``suffix`` and return the stored tables by mart."""
    store = warehouse(spark, data_dir)
    for name, mart in marts.items():
        store.write(name + suffix, mart)
    return {name: store.read(name + suffix) for name in marts}


def _core_marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The customer mart and the order fact; both read an order history that is stored once."""
    m = Models(spark, data_dir)
    m.history = cut_lineage(m.history)
    return {"dim_customers": m.dim_customers, "fct_orders": m.fact_orders}


def _marketing_marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    m = Models(spark, data_dir)
    return {"dim_campaigns": m.dim_campaigns, "fct_campaign_performance": m.campaign_performance}


def _candidates(
    spark: SparkSession, data_dir: str, marts: dict[str, DataFrame], rules: list[q.Rule]
) -> tuple[dict[str, DataFrame], dict[q.Rule, int], dict[str, int]]:
    """Write the marts beside the published ones; return the stored marts, the failures counted on the way and the rows."""
    store = warehouse(spark, data_dir)
    stored, known, rows = {}, {}, {}
    for name, mart in marts.items():
        own = [r for r in rules if r.table == name]
        mart, seen = q.watched(mart, own)
        stored[name] = spark.read.parquet(store.write(f"{name}_candidate", mart))
        known |= q.known_failures(seen, own)
        rows[name] = seen.get["rows"]
    return stored, known, rows


def test_core_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared assertions on a newly built customer mart and order fact; the published marts stay as they are."""
    marts, known, _ = _candidates(spark, data_dir, _core_marts(spark, data_dir), CORE_MART_RULES)
    return shaped(q.evaluate(marts, CORE_MART_RULES, known), REPORT)


def test_marketing_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared assertions on a newly built campaign mart and campaign-day fact; the published marts stay as they are."""
    marts, known, _ = _candidates(spark, data_dir, _marketing_marts(spark, data_dir), MARKETING_MART_RULES)
    return shaped(q.evaluate(marts, MARKETING_MART_RULES, known), REPORT)


def test_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared assertion on the five sources and four newly built marts, one row each."""
    mart_rules = CORE_MART_RULES + MARKETING_MART_RULES
    marts = _core_marts(spark, data_dir) | _marketing_marts(spark, data_dir)
    stored, known, _ = _candidates(spark, data_dir, marts, mart_rules)
    rules = [r for name in SOURCE_NAMES for r in SOURCE_RULES[name]] + mart_rules
    return shaped(q.evaluate(raw_tables(spark, data_dir) | stored, rules, known), REPORT)


def publish_tested_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four marts, test the stored rows and publish the marts that pass; the others keep their old table."""
    rules = CORE_MART_RULES + MARKETING_MART_RULES
    marts = _core_marts(spark, data_dir) | _marketing_marts(spark, data_dir)
    built, known, rows = _candidates(spark, data_dir, marts, rules)
    report = q.evaluate(built, rules, known)
    failed = {r.table_name: r.n for r in report.groupBy("table_name").agg(F.count_if(F.col("failures") > 0).alias("n")).collect()}
    _stored(spark, data_dir, {name: mart for name, mart in built.items() if not failed[name]})
    return spark.createDataFrame([(name, rows[name], failed[name], not failed[name]) for name in built], PUBLISHED)


def store_source_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each source's rows that break a declared assertion, replacing the last run's, and list them.

    Every source gets a table with its own columns and the assertion; one more
    table holds the number of failing rows per assertion, 0 included.
    """
    tables = raw_tables(spark, data_dir)
    found = {name: q.failing_rows(tables, name, SOURCE_RULES[name]) for name in SOURCE_NAMES}
    listed = [
        rows.select(F.lit(name).alias("table_name"), "column_name", "test_name", F.col(rows.columns[0]).alias("row_key"), "failing_value")
        for name, rows in _stored(spark, data_dir, found, suffix="_test_failures").items()
    ]
    failures = shaped(reduce(DataFrame.unionByName, [rows.withColumn("row_key", F.col("row_key").cast("string")) for rows in listed]), SOURCE_FAILURES)
    declared = spark.createDataFrame([(r.table, r.column, r.test) for name in SOURCE_NAMES for r in SOURCE_RULES[name]], "table_name string, column_name string, test_name string")
    key = declared.columns
    counts = declared.join(failures.groupBy(*key).agg(F.count(F.lit(1)).alias("failing_rows")), key, "left").fillna(0, ["failing_rows"])
    warehouse(spark, data_dir).write("source_test_failure_counts", counts)
    return failures


def assertion_failures(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per payment row and row-level rule it fails, with the row's values."""
    dup = q.duplicate_values(payments.select("id"), "id").select("id", F.lit(True).alias("_dup"))
    parents = orders.select(F.col("id").alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    # Payments without order id have no parent to find; a key from their own id spreads them over the tasks.
    parent_key = F.coalesce(F.col("order_id"), F.xxhash64("id"))
    flagged = payments.join(dup, "id", "left").join(parents, parent_key == F.col("_parent"), "left")
    amount = F.col("amount")
    rules = [
        ("id_not_null", F.col("id").isNull()),
        ("id_unique", F.col("_dup").isNotNull()),
        ("order_id_not_null", F.col("order_id").isNull()),
        ("order_id_relationships", F.col("order_id").isNotNull() & F.col("_parent").isNull()),
        (
            "payment_method_accepted_values",
            F.col("payment_method").isNotNull() & ~F.col("payment_method").isin(*PAYMENT_METHODS),
        ),
        ("amount_not_null", amount.isNull()),
        ("amount_between", amount.isNotNull() & ((amount < 0) | (amount > 1_000_000))),
        ("created_at_not_null", F.col("created_at").isNull()),
    ]
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return flagged.select(
        F.explode(names).alias("rule_name"), "id", "order_id", "payment_method", "amount", "created_at"
    )


def store_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every failing payment row with the rule it breaks (replacing the last run) and return them."""
    raw = RawTables(spark, data_dir)
    store = warehouse(spark, data_dir)
    failures = shaped(assertion_failures(raw.payments, raw.orders), STORED_FAILURES)
    stored = store_failures(store, "payment_test_failures", failures)
    store.write("payment_test_failure_counts", stored.groupBy("rule_name").agg(F.count(F.lit(1)).alias("failures")))
    return stored


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of each source's newest row and pass / warn / error against its limits."""
    return shaped(q.freshness(raw_tables(spark, data_dir), FRESHNESS_RULES, DATASET_FRESHNESS_NOW), FRESHNESS)


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write kept orders to the clean table and set-aside rows with reasons to the quarantine table.

    Checks that kept plus quarantined rows equal the input rows before it replaces either table.
    """
    raw = RawTables(spark, data_dir)
    cfg = DATASET_CONFIG
    quarantined = cut_lineage(shaped(quarantined_orders(raw.orders, cfg), QUARANTINE))
    kept = cut_lineage(Models(spark, data_dir).orders)
    kept_n, quarantined_n = kept.count(), quarantined.count()
    input_n = raw.orders.count()
    if kept_n + quarantined_n != input_n:
        raise RuntimeError(f"quarantine split lost rows: {kept_n} kept + {quarantined_n} quarantined != {input_n}")
    return _stored(spark, data_dir, {"orders_clean": kept, "orders_quarantine": quarantined})["orders_quarantine"]
