"""The two lookups: the calendar and the product categories.

Loading checks the declared constraints first and publishes only when they
hold; a violation raises before anything is written. Checks are single
aggregations, so only a handful of counts reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commerce_marts.sources.raw import conform, table_path

CALENDAR_SCHEMA = T.StructType([
    T.StructField("date_id", T.IntegerType()),
    T.StructField("calendar_date", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("is_holiday", T.BooleanType()),
])

CATEGORY_SCHEMA = T.StructType([
    T.StructField("category_id", T.IntegerType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("category_description", T.StringType()),
])


class SeedValidationError(ValueError):
    """A lookup violates a declared constraint; nothing was published."""


def read_seed(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A lookup kept in ``data_dir`` as NAME.csv with a header or as NAME.parquet; CSV, which people edit, goes first."""
    csv = f"{data_dir.rstrip('/')}/{name}.csv"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(csv)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.read.csv(csv, header=True, schema=schema, enforceSchema=False)
    return conform(spark.read.parquet(table_path(data_dir, name)), schema)


def read_calendar(spark: SparkSession, data_dir: str, name: str = "dim_date") -> DataFrame:
    return read_seed(spark, data_dir, name, CALENDAR_SCHEMA)


def read_categories(spark: SparkSession, data_dir: str, name: str = "product_categories") -> DataFrame:
    return read_seed(spark, data_dir, name, CATEGORY_SCHEMA)


def _raise_if_any(checks: DataFrame, what: str) -> None:
    row = checks.collect()[0].asDict()
    bad = {k: v for k, v in row.items() if v}
    if bad:
        raise SeedValidationError(f"{what} violates its declared constraints: {bad}")


def validate_calendar(cal: DataFrame) -> DataFrame:
    """Raise unless every column is filled, date_id is unique and is the yyyymmdd form of
    calendar_date, and day_of_week lies in 1..7. Returns ``cal`` unchanged."""
    checks = [F.count_if(F.col(f.name).isNull()).alias(f"null_{f.name}") for f in CALENDAR_SCHEMA.fields]
    checks += [
        (F.count(F.lit(1)) - F.count_distinct("date_id")).alias("repeated_date_id"),
        F.count_if(F.col("date_id") != F.date_format("calendar_date", "yyyyMMdd").cast("int")).alias(
            "date_id_not_yyyymmdd"
        ),
        F.count_if(~F.col("day_of_week").between(1, 7)).alias("day_of_week_out_of_range"),
    ]
    _raise_if_any(cal.agg(*checks), "calendar")
    return cal


def validate_categories(cat: DataFrame) -> DataFrame:
    """Raise unless category_id and category_name are filled and category_id is unique."""
    checks = [
        F.count_if(F.col("category_id").isNull()).alias("null_category_id"),
        F.count_if(F.col("category_name").isNull()).alias("null_category_name"),
        (F.count("category_id") - F.count_distinct("category_id")).alias("repeated_category_id"),
    ]
    _raise_if_any(cat.agg(*checks), "product categories")
    return cat


def generate_calendar(spark: SparkSession, start: dt.date, end: dt.date, holidays: list[dt.date] | None = None) -> DataFrame:
    """Calendar rows for every day from ``start`` to ``end``: yyyymmdd key, date parts, ISO weekday
    (Monday 1), English month name, weekend flag and the caller's holidays."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("calendar_date"))
    holiday_set = F.array(*[F.lit(h) for h in (holidays or [])]) if holidays else F.array().cast("array<date>")
    iso_dow = ((F.dayofweek("calendar_date") + 5) % 7) + 1
    return days.select(
        F.date_format("calendar_date", "yyyyMMdd").cast("int").alias("date_id"),
        "calendar_date",
        F.year("calendar_date").alias("year"),
        F.quarter("calendar_date").alias("quarter"),
        F.month("calendar_date").alias("month"),
        F.dayofmonth("calendar_date").alias("day"),
        iso_dow.alias("day_of_week"),
        F.date_format("calendar_date", "MMMM").alias("month_name"),
        (iso_dow >= 6).alias("is_weekend"),
        F.array_contains(holiday_set, F.col("calendar_date")).alias("is_holiday"),
    )
