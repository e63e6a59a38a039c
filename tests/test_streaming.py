"""Streaming jobs: a second run resumes from its checkpoint and changes nothing."""

from __future__ import annotations

from commerce_marts.plans import core, streams


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_payment_totals_stream_restart_does_not_double_count(spark, sf0001):
    first = rows(streams.stream_order_payment_totals(spark, sf0001))
    second = rows(streams.stream_order_payment_totals(spark, sf0001))
    assert first == second == rows(core.order_payment_totals(spark, sf0001))


def test_dedup_stream_writes_each_payment_once(spark, sf0001):
    first = streams.stream_payment_dedup(spark, sf0001)
    n = first.count()
    again = streams.stream_payment_dedup(spark, sf0001)
    assert again.count() == n == again.select("id").distinct().count()


def test_quarantine_stream_keeps_every_row(spark, sf0001):
    from commerce_marts.sources.raw import RawTables

    out = streams.stream_payment_quarantine(spark, sf0001)
    assert out.count() == RawTables(spark, sf0001).payments.count()
    assert out.where("accepted and reason is not null").count() == 0


def test_stream_resumes_on_new_files_and_counts_repeats_once(spark, sf0001):
    import os
    import tempfile

    from pyspark.sql import functions as F

    from commerce_marts.operators.orders import payment_totals
    from commerce_marts.operators.staging import clean_payments
    from commerce_marts.sources.raw import RawTables
    from commerce_marts.sources.sinks import TableStore
    from commerce_marts.streaming import jobs

    raw = RawTables(spark, sf0001).payments
    feed = tempfile.mkdtemp(prefix="feed-")
    folder = os.path.join(feed, "raw_payments.parquet")
    first, second = raw.randomSplit([0.6, 0.4], seed=3)
    first.write.parquet(folder)
    home = tempfile.mkdtemp(prefix="stream-home-")
    store = TableStore(spark, home)
    jobs.order_payment_totals_stream(spark, feed, store, "totals", os.path.join(home, "checkpoint"))
    # the second round re-delivers some first-round payments, which must count once
    second.unionByName(first.limit(50)).write.mode("append").parquet(folder)
    resumed = jobs.order_payment_totals_stream(spark, feed, store, "totals", os.path.join(home, "checkpoint"))
    expected = payment_totals(clean_payments(raw))
    cols = ["order_id", "total_order_amount", "payment_count", "payment_methods_used", "first_payment_at"]
    assert sorted(tuple(r) for r in resumed.select(*cols).collect()) == sorted(
        tuple(r) for r in expected.select(*cols).collect()
    )
    assert resumed.where(F.col("payment_count") < 1).count() == 0
