"""Building everything: seeds and the full model graph in dependency order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from commerce_marts.operators import orders as order_ops
from commerce_marts.plans.context import Models, warehouse
from commerce_marts.sources.seeds import read_calendar, read_categories, validate_calendar, validate_categories
from commerce_marts.sources.sinks import TableStore, publish_view

SEED_DIM_DATE = (
    "date_id int, calendar_date date, year int, quarter int, month int, day int, day_of_week int, "
    "month_name string, is_weekend boolean, is_holiday boolean"
)
SEED_PRODUCT_CATEGORIES = "category_id int, category_name string, category_description string"

RUN_SUMMARY_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("materialization", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def seed_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the calendar lookup, publish it as the ``dim_date`` table and return it."""
    cal = validate_calendar(read_calendar(spark, data_dir))
    store = warehouse(spark, data_dir)
    store.write("dim_date", cal)
    return store.read("dim_date")


def seed_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the category lookup, publish it as the ``product_categories`` table and return it."""
    cat = validate_categories(read_categories(spark, data_dir))
    store = warehouse(spark, data_dir)
    store.write("product_categories", cat)
    return store.read("product_categories")


def build_all(models: Models, store: TableStore) -> list[tuple[str, str, int]]:
    """Publish the seven staging and intermediate models as views and write the four marts.

    The order history, which feeds both core marts, is written once and read
    back, so its joins and windows run once per build. Marts are written in
    dependency order and read back from storage; a failed run leaves every
    mart wholly old or wholly new.
    """
    store.write("order_history_work", models.history)
    models.history = store.read("order_history_work")
    views = [
        ("stg_customers", models.customers),
        ("stg_orders", models.orders),
        ("stg_payments", models.payments),
        ("stg_campaigns", models.campaigns),
        ("stg_ad_spend", models.ad_spend),
        ("customer_order_history", order_ops.publishable_history(models.history)),
        ("order_payment_profile", models.profile),
    ]
    summary = []
    for name, df in views:
        publish_view(df, name)
        summary.append((name, "view", df.count()))
    tables = [
        ("dim_customers", models.dim_customers),
        ("fct_orders", models.fact_orders),
        ("dim_campaigns", models.dim_campaigns),
        ("fct_campaign_performance", models.campaign_performance),
    ]
    for name, df in tables:
        store.write(name, df)
        stored = store.read(name)
        publish_view(stored, name)
        summary.append((name, "table", stored.count()))
    return summary


def run_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every model from the five raw tables; one row per model with its row count."""
    summary = build_all(Models(spark, data_dir), warehouse(spark, data_dir))
    return spark.createDataFrame(summary, RUN_SUMMARY_SCHEMA)
