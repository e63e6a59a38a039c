"""Orders attributed to the campaign their customer touched last.

The latest touch at or before an order is found within one hour of one
customer at a time. What a customer touched last before that hour comes from a
running maximum over one row per customer and hour, so even a customer with a
large share of all orders or touches is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commerce_marts.functions.expressions import MONEY_SUM


def last_touches(orders: DataFrame, touches: DataFrame, days: int = 30) -> DataFrame:
    """``orders`` (customer_id, created_at, ...) with the ``campaign_id`` of the customer's last touch.

    ``touches`` has customer_id, campaign_id and touched_at. Only touches at or
    before the order and at most ``days`` days old count; of touches at one
    time the smallest campaign wins. Orders without such a touch are left out.
    """
    hour = lambda at: F.date_trunc("hour", at).cast(T.TimestampNTZType()).alias("hour")
    key = ["customer_id", "hour"]
    # Structs compare by their fields in order: the latest time, then the smallest campaign.
    touch = F.struct(F.col("touched_at").alias("at"), (-F.col("campaign_id")).alias("minus_campaign"))
    touched = touches.select("customer_id", hour("touched_at"), touch.alias("touch")).distinct()
    placed = orders.where(F.col("created_at").isNotNull()).select("customer_id", hour("created_at"), F.struct(*orders.columns).alias("order"))

    no_touch = F.lit(None).cast(touched.schema["touch"].dataType).alias("touch")
    hours = touched.groupBy(*key).agg(F.max("touch").alias("touch")).withColumn("ordered", F.lit(False))
    hours = hours.unionByName(placed.select(*key, no_touch, F.lit(True).alias("ordered")).distinct())
    per_hour = hours.groupBy(*key).agg(F.max("touch").alias("touch"), F.bool_or("ordered").alias("ordered"))
    earlier = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_hour.withColumn("touch", F.max("touch").over(earlier)).where("ordered").select(*key, "touch")

    no_order = F.lit(None).cast(placed.schema["order"].dataType).alias("order")
    events = touched.unionByName(carried).where(F.col("touch").isNotNull()).select(*key, F.col("touch.at").alias("at"), "touch", no_order)
    events = events.unionByName(placed.select(*key, F.col("order.created_at").alias("at"), no_touch, "order"))
    so_far = Window.partitionBy(*key).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = events.withColumn("touch", F.max("touch").over(so_far)).where(F.col("order").isNotNull())
    recent = F.col("touch.at") >= F.col("at") - F.make_dt_interval(F.lit(days))
    return latest.where(recent).select("order.*", (-F.col("touch.minus_campaign")).alias("campaign_id"))


def campaign_returns(attributed: DataFrame, spend: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Attributed orders, their revenue and the ad spend per campaign and day.

    ``attributed`` has campaign_id, order_date and recognized_revenue; ``spend``
    has campaign_id, spend_date and daily_spend. Only listed campaigns appear.
    """
    earned = attributed.groupBy("campaign_id", F.col("order_date").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("recognized_revenue").alias("revenue")
    )
    spent = spend.groupBy("campaign_id", F.col("spend_date").alias("activity_date")).agg(F.sum("daily_spend").alias("spend"))
    days = earned.join(spent, ["campaign_id", "activity_date"], "full").join(campaigns.select("campaign_id", "marketing_channel"), "campaign_id")
    money = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY_SUM)
    return days.select(
        "campaign_id",
        "activity_date",
        "marketing_channel",
        F.coalesce("orders", F.lit(0)).alias("attributed_orders"),
        money("revenue").alias("attributed_revenue"),
        money("spend").alias("ad_spend"),
    ).withColumn("return_on_ad_spend", F.try_divide(F.col("attributed_revenue").cast("double"), F.col("ad_spend").cast("double")))
