"""Customer records that likely belong to one person, grouped transitively.

Two records are linked when they share a normalised email, or a normalised
full name together with a sign-up day. Links are built per group as a star
(each member points at the group's smallest id), never as all pairs, so a
shared address on millions of records yields as many edges as records.

Clusters are the connected components of the link graph, however long its
chains are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_marts.config import RunConfig
from commerce_marts.functions.expressions import MONEY_SUM
from commerce_marts.operators.components import connected_components
from commerce_marts.operators.customers import value_tier
from commerce_marts.session import cut_lineage


def email_key(email: Column) -> Column:
    """Lower-cased, trimmed email; NULL unless non-empty and containing '@'."""
    e = F.lower(F.trim(email))
    return F.when((e != "") & e.contains("@"), e)


def name_day_key(first: Column, last: Column, created_at: Column) -> Column:
    """Lower-cased, trimmed full name with the sign-up day; NULL when any part is missing."""
    name = F.lower(F.trim(F.concat(first, F.lit(" "), last)))
    day = F.to_date(created_at)
    return F.when(name.isNotNull() & day.isNotNull(), F.concat_ws("|", name, day.cast("string")))


def star_edges(records: DataFrame, id_col: str, key: Column) -> DataFrame:
    """Edges (src, dst) from every member of a key group to the group's smallest id.

    The groups are stored before the join, so that adaptive execution can split a key with very many members.
    """
    keyed = records.select(F.col(id_col).alias("src"), key.alias("_k")).where(F.col("_k").isNotNull())
    roots = keyed.groupBy("_k").agg(F.min("src").alias("dst"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return keyed.join(cut_lineage(roots.select("_k", "dst")), "_k").where(F.col("src") != F.col("dst")).select("src", "dst")


def identity_clusters(customers: DataFrame) -> DataFrame:
    """customer_id, cluster_id (smallest id in the cluster) and cluster_size for clustered records."""
    edges = star_edges(customers, "id", email_key(F.col("email"))).unionByName(
        star_edges(customers, "id", name_day_key(F.col("first_name"), F.col("last_name"), F.col("created_at")))
    )
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("v").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def person_of_record(customers: DataFrame) -> DataFrame:
    """customer_id and person_id of every record; a record outside all clusters is a person of its own."""
    clusters = identity_clusters(customers).select("customer_id", "cluster_id")
    records = customers.select(F.col("id").alias("customer_id"))
    return records.join(clusters, "customer_id", "left").select(
        "customer_id", F.coalesce("cluster_id", "customer_id").alias("person_id")
    )


def merged_customers(customers: DataFrame, persons: DataFrame, summary: DataFrame, cfg: RunConfig) -> DataFrame:
    """One record per person, with the orders and the value of all its accounts.

    ``persons`` maps every customer id to its person, ``summary`` holds the
    figures of customers with orders. Names and email each come from the
    record changed last among those that have a value other than blanks; of
    records changed at the same time the smallest id wins, and an unknown time
    counts as the earliest.
    """
    figures = summary.select("customer_id", "total_orders", "completed_orders", "lifetime_value", "last_order_date")
    records = customers.withColumnRenamed("id", "customer_id").join(persons, "customer_id").join(figures, "customer_id", "left")

    def latest(name: str) -> Column:
        # Structs compare by their fields in order, NULL first.
        value = F.struct("updated_at", -F.col("customer_id"), F.col(name).alias("value"))
        return F.max(F.when(F.trim(name) != "", value))["value"].alias(name)

    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    merged = records.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("record_count"),
        *(latest(name) for name in ("first_name", "last_name", "email")),
        F.min("created_at").alias("created_at"),
        total("total_orders"),
        total("completed_orders"),
        F.coalesce(F.sum("lifetime_value"), F.lit(0)).cast(MONEY_SUM).alias("lifetime_value"),
        F.max("last_order_date").alias("last_order_date"),
    )
    return merged.withColumn("customer_value_tier", value_tier(F.col("lifetime_value"), cfg))
