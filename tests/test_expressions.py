"""Column expressions on hand-computed values, thresholds and NULLs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from commerce_marts.functions import expressions as X
from commerce_marts.operators.staging import email_provider


def test_half_up_ratio_rounds_exactly(spark):
    rows = [(201, 200), (1, 3), (2, 3), (5, 0), (1005, 1000), (0, 7)]
    df = spark.createDataFrame(rows, "n long, d long")
    out = df.select(
        X.half_up_ratio(F.col("n"), F.col("d"), 2, X.MONEY).alias("r2"),
        X.half_up_ratio(F.col("n"), F.col("d"), 4, X.RATE).alias("r4"),
    ).collect()
    assert [r.r2 for r in out] == [Decimal("1.01"), Decimal("0.33"), Decimal("0.67"), Decimal("0.00"),
                                  Decimal("1.01"), Decimal("0.00")]
    assert [r.r4 for r in out] == [Decimal("1.0050"), Decimal("0.3333"), Decimal("0.6667"), Decimal("0.0000"),
                                  Decimal("1.0050"), Decimal("0.0000")]


def test_cost_per_click_half_up_on_money(spark):
    # 2.01 dollars over 2 clicks is 1.005, which rounds half-up to 1.01
    df = spark.createDataFrame([(Decimal("2.01"), 2)], "s decimal(18,2), c long")
    assert df.select(X.half_up_ratio(F.col("s"), F.col("c"), 2, X.MONEY)).first()[0] == Decimal("1.01")


def test_ratio_above_is_strict_and_unrounded(spark):
    df = spark.createDataFrame([(50, 1000), (51, 1000), (0, 0), (None, 10)], "n long, d long")
    got = [r[0] for r in df.select(X.ratio_above(F.col("n"), F.col("d"), Decimal("0.05"))).collect()]
    assert got == [False, True, False, False]


def test_cents_to_dollars(spark):
    df = spark.createDataFrame([(5225,), (-100,), (None,), (1,)], "c long")
    got = [r[0] for r in df.select(X.cents_to_dollars("c")).collect()]
    assert got == [Decimal("52.25"), Decimal("-1.00"), None, Decimal("0.01")]


def test_minute_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 6, 10, 0, 59), dt.datetime(2024, 1, 6, 10, 1, 1)),
         (dt.datetime(2024, 1, 6, 10, 0, 1), dt.datetime(2024, 1, 6, 10, 0, 59))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(X.minute_boundaries("a", "b")).collect()] == [1, 0]


def test_calendar_parts_weekend_and_week_start(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 6),), (dt.date(2024, 1, 8),)], "d date")
    rows = df.select(*X.calendar_parts("d", "x")).collect()
    assert rows[0].x_day_type == "Weekend" and rows[0].x_day_of_week == 7
    assert rows[0].x_week_date == dt.date(2024, 1, 1)
    assert rows[1].x_day_type == "Weekday" and rows[1].x_day_of_week == 2
    assert rows[0].x_quarter_date == dt.date(2024, 1, 1)


def test_time_of_day_boundaries(spark):
    hours = [5, 6, 11, 12, 17, 18, 22, 23]
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, h),) for h in hours] + [(None,)], "t timestamp_ntz")
    got = [r[0] for r in df.select(X.time_of_day("t")).collect()]
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night", "Night"]


def test_email_provider_uses_raw_text(spark):
    emails = ["a@gmail.com", "A@GMAIL.COM", "a@notgmail.com", "x@hotmail.com", "y@outlook.com", "z@yahoo.com",
              None, "gmail.com "]
    df = spark.createDataFrame([(e,) for e in emails], "e string")
    got = [r[0] for r in df.select(email_provider(F.col("e"))).collect()]
    assert got == ["Gmail", "Other", "Gmail", "Microsoft", "Microsoft", "Yahoo", "Other", "Other"]


@pytest.mark.parametrize("k", [5, 10])
def test_ntile_formula_matches_builtin(spark, k):
    for n in [1, 2, 4, 5, 9, 10, 11, 37, 100]:
        df = spark.range(1, n + 1).withColumnRenamed("id", "r")
        got = df.select(
            "r",
            X.ntile_of_rank(F.col("r"), F.lit(n).cast("long"), k).alias("mine"),
            F.ntile(k).over(Window.orderBy("r")).alias("builtin"),
        ).collect()
        assert all(row.mine == row.builtin for row in got), (n, k)


def test_surrogate_key_is_md5_of_text(spark):
    import hashlib

    df = spark.createDataFrame([(100007, dt.date(2020, 2, 3))], "c long, d date")
    got = df.select(X.surrogate_key("c", "d")).first()[0]
    assert got == hashlib.md5(b"100007-2020-02-03").hexdigest()
