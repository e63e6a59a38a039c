"""Operators accept empty inputs and return empty results with their columns."""

from __future__ import annotations

from commerce_marts.operators import sequencing as S
from commerce_marts.operators.identity import connected_components
from commerce_marts.operators.ranking import SortKey, ntiles


def test_empty_ranking(spark):
    df = spark.createDataFrame([], "customer_id long, v long")
    out = ntiles(df, [("tile", (SortKey("v"), SortKey("customer_id")))], 5)
    assert out.count() == 0 and "tile" in out.columns


def test_empty_sequences(spark):
    df = spark.createDataFrame([], "k long, oid long, d date, v decimal(38,2)")
    out = S.running_positions(df, "k", "d", "oid", "v")
    assert out.count() == 0 and S.SEQ in out.columns
    spend = spark.createDataFrame([], "c long, day date, spend decimal(18,2)")
    hot = spark.createDataFrame([(1,)], "c long")
    out = S.trailing_metrics(spend, "c", ["day", "spend"], ["day"], ["spend"], ["spend"], 7, hot_keys=hot)
    assert out.count() == 0 and S.mean_col("spend") in out.columns


def test_empty_graph(spark):
    edges = spark.createDataFrame([], "src long, dst long")
    assert connected_components(edges).count() == 0
