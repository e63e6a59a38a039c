"""Raw source tables: declared schemas and the scan that enforces them.

Every field is nullable: constraints on the sources are checked after
loading by the data-quality jobs, never assumed by the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_at", _NTZ),
        T.StructField("updated_at", _NTZ),
    ]),
    "raw_orders": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", _NTZ),
        T.StructField("updated_at", _NTZ),
    ]),
    "raw_payments": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("created_at", _NTZ),
    ]),
    "raw_campaigns": T.StructType([
        T.StructField("campaign_id", T.LongType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("budget", _MONEY),
        T.StructField("created_at", _NTZ),
        T.StructField("updated_at", _NTZ),
    ]),
    "raw_ad_spend": T.StructType([
        T.StructField("campaign_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("spend", _MONEY),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("conversions", T.LongType()),
    ]),
    "raw_order_items": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("amount", T.LongType()),
    ]),
    "raw_campaign_touches": T.StructType([
        T.StructField("touch_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("touched_at", _NTZ),
    ]),
    "customer_extracts": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_at", _NTZ),
        T.StructField("updated_at", _NTZ),
        T.StructField("extracted_at", _NTZ),
    ]),
}

SOURCE_NAMES = ("raw_customers", "raw_orders", "raw_payments", "raw_campaigns", "raw_ad_spend")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet dataset each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to the declared types.

    Columns that have their type already are left as they are: a renaming that
    changes nothing can make equal scans look different, so that a plan with
    several branches over one table shuffles it once per branch.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    return df.select([
        F.col(f.name) if stored.get(f.name) == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def read_source(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Scan one raw table and conform it to its declared schema."""
    return conform(spark.read.parquet(table_path(data_dir, name)), RAW_SCHEMAS[name])


class RawTables:
    """Lazy handles on the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @property
    def customers(self) -> DataFrame:
        return read_source(self.spark, "raw_customers", self.data_dir)

    @property
    def orders(self) -> DataFrame:
        return read_source(self.spark, "raw_orders", self.data_dir)

    @property
    def payments(self) -> DataFrame:
        return read_source(self.spark, "raw_payments", self.data_dir)

    @property
    def campaigns(self) -> DataFrame:
        return read_source(self.spark, "raw_campaigns", self.data_dir)

    @property
    def ad_spend(self) -> DataFrame:
        return read_source(self.spark, "raw_ad_spend", self.data_dir)

    @property
    def order_items(self) -> DataFrame:
        return read_source(self.spark, "raw_order_items", self.data_dir)

    @property
    def campaign_touches(self) -> DataFrame:
        return read_source(self.spark, "raw_campaign_touches", self.data_dir)

    @property
    def customer_extracts(self) -> DataFrame:
        return read_source(self.spark, "customer_extracts", self.data_dir)
