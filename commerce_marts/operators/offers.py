"""Which product category each customer will probably buy next.

What a customer bought before a day becomes features: the share and the number
of orders per category and the category of the last order. A multinomial
logistic regression learns from the first order after an earlier day and then
judges all customers as of today. Customers without purchases get the
categories that first-time buyers choose.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.session import cut_lineage


def category_purchases(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(customer_id, order_date, order_id, category_id) per order and category; lines can be delivered twice."""
    bought = lines.where(F.col("category_id").isNotNull()).select("order_id", "category_id").distinct()
    return bought.join(orders.select("customer_id", "order_date", "order_id"), "order_id")


def category_features(customers: DataFrame, purchases: DataFrame, categories: Sequence[int], cutoff: dt.date) -> DataFrame:
    """(customer_id, purchases, features) for every customer, from purchases up to ``cutoff``."""
    past = purchases.where(F.col("order_date") <= F.lit(cutoff))
    bought = past.groupBy("customer_id").agg(
        F.array(*(F.count_if(F.col("category_id") == c) for c in categories)).alias("counts"),
        F.max(F.struct("order_date", "order_id", "category_id")).category_id.alias("last"),
    )
    counts = F.coalesce("counts", F.array_repeat(F.lit(0).cast("long"), len(categories)))
    known = customers.select("customer_id").join(bought, "customer_id", "left").withColumn("counts", counts)
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)
    features = F.concat(
        F.transform("counts", lambda n: F.coalesce(F.try_divide(n.cast("double"), F.col("purchases").cast("double")), F.lit(0.0))),
        F.transform("counts", lambda n: F.log1p(n.cast("double"))),
        F.array(*(F.coalesce(F.col("last") == c, F.lit(False)).cast("double") for c in categories)),
    )
    return known.withColumn("purchases", total).select("customer_id", "purchases", array_to_vector(features).alias("features"))


def learn_next_category(
    customers: DataFrame, purchases: DataFrame, categories: Sequence[int], as_of: dt.date, horizon_days: int = 180
) -> LogisticRegressionModel:
    """Learn from each customer's first purchase within ``horizon_days`` before ``as_of``; there must be some."""
    cutoff = as_of - dt.timedelta(days=horizon_days)
    later = purchases.where((F.col("order_date") > F.lit(cutoff)) & (F.col("order_date") <= F.lit(as_of)) & F.col("category_id").isin(*categories))
    first = later.groupBy("customer_id").agg(F.min(F.struct("order_date", "order_id", "category_id")).category_id.alias("next"))
    place = F.array_position(F.array(*map(F.lit, categories)), F.col("next").cast("int")) - 1
    known = category_features(customers, purchases, categories, cutoff)
    training = cut_lineage(known.join(first, "customer_id").select("features", place.cast("double").alias("label")))
    return LogisticRegression(family="multinomial", regParam=0.01, maxIter=50).fit(training)


def next_categories(model: LogisticRegressionModel, features: DataFrame, categories: Sequence[int]) -> DataFrame:
    """(customer_id, category_id, probability, purchases): each customer's likeliest next category."""
    scored = model.transform(features)
    category = F.array(*map(F.lit, categories))[F.col("prediction").cast("int")]
    return scored.select("customer_id", category.alias("category_id"), F.array_max(vector_to_array("probability")).alias("probability"), "purchases")
