"""How next month's advertising budget is best split among channels.

Each channel's monthly attributed revenue is taken to follow a power of its
spend: revenue = scale * spend ** elasticity, fitted on past months. The split
gives every channel so much that its last dollar earns the same everywhere,
but keeps each within ``change`` of its recent spend, where the curve is known.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECENT_MONTHS = 3
#: Months needed for a curve of one's own; other channels get ``USUAL_ELASTICITY``.
LEAST_MONTHS = 6
USUAL_ELASTICITY = 0.5
PLAN = "marketing_channel string, months bigint, elasticity double, recent_spend double, proposed_spend double, expected_revenue double"


def response_curves(returns: DataFrame, month: dt.date) -> DataFrame:
    """One row per channel: months, elasticity, log_scale and recent_spend (mean per month) before ``month``.

    ``returns`` has marketing_channel, activity_date, attributed_revenue and ad_spend.
    Months without spend or revenue tell nothing about the curve.
    """
    start = F.trunc("activity_date", "month").alias("month")
    monthly = returns.where((F.col("activity_date") < F.lit(month)) & F.col("marketing_channel").isNotNull()).groupBy("marketing_channel", start)
    monthly = monthly.agg(F.sum("attributed_revenue").cast("double").alias("revenue"), F.sum("ad_spend").cast("double").alias("spend"))
    telling = (F.col("revenue") > 0) & (F.col("spend") > 0)
    revenue, spend = F.when(telling, F.log("revenue")), F.when(telling, F.log("spend"))
    recent = F.col("month") >= F.add_months(F.lit(month), -RECENT_MONTHS)
    fitted = monthly.groupBy("marketing_channel").agg(
        F.count_if(telling).alias("months"),
        F.regr_slope(revenue, spend).alias("slope"),
        F.avg(revenue).alias("log_revenue"),
        F.avg(spend).alias("log_spend"),
        (F.coalesce(F.sum(F.when(recent, F.col("spend"))), F.lit(0.0)) / RECENT_MONTHS).alias("recent_spend"),
    )
    own = F.when(F.col("months") >= LEAST_MONTHS, F.least(F.greatest("slope", F.lit(0.05)), F.lit(0.95)))
    curves = fitted.where("months > 0 and recent_spend > 0").withColumn("elasticity", F.coalesce(own, F.lit(USUAL_ELASTICITY)))
    log_scale = F.col("log_revenue") - F.col("elasticity") * F.col("log_spend")
    return curves.select("marketing_channel", "months", "elasticity", log_scale.alias("log_scale"), "recent_spend")


def budget_plan(curves: DataFrame, change: float = 0.5) -> DataFrame:
    """Proposed spend and expected revenue per channel; the total equals the recent monthly total.

    Only the curves, one row per channel, are read by the driver.
    """
    channels = curves.collect()

    def split(log_worth: float) -> list[float]:
        """Spend per channel at which one more dollar earns exp(log_worth)."""
        wanted = [(c.log_scale + math.log(c.elasticity) - log_worth) / (1 - c.elasticity) for c in channels]
        return [
            math.exp(min(max(w, math.log((1 - change) * c.recent_spend)), math.log((1 + change) * c.recent_spend)))
            for w, c in zip(wanted, channels)
        ]

    total, low, high = sum(c.recent_spend for c in channels), -100.0, 100.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(split(middle)) > total else (low, middle)
    rows = [
        (c.marketing_channel, c.months, c.elasticity, c.recent_spend, spend, math.exp(c.log_scale) * spend**c.elasticity)
        for c, spend in zip(channels, split(high))
    ]
    return curves.sparkSession.createDataFrame(rows, PLAN)
