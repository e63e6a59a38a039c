"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)
RATE = T.DecimalType(10, 4)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(value: str | int | Decimal) -> Column:
    """An exact decimal literal."""
    return F.lit(Decimal(str(value)))


def labels(branches: Sequence[tuple[Column, str]], default: str | None) -> Column:
    """First-match label chain: the first true condition wins, NULL falls through."""
    expr = None
    for cond, label in branches:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def false_if_null(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def cents_to_dollars(cents: str | Column) -> Column:
    """Integer cents to dollars with two decimals, exactly."""
    return (col(cents).cast(T.DecimalType(18, 0)) / F.lit(100)).cast(MONEY)


def half_up_ratio(numerator: Column, denominator: Column, scale: int, out_type: T.DecimalType) -> Column:
    """numerator / denominator rounded half-up to ``scale`` places, 0 when the divisor is not positive.

    Both sides are cast to decimals wide enough that Spark's decimal division
    keeps at least 17 fractional digits, so rounding the quotient once more is
    exact for any realistic divisor.
    """
    num = numerator.cast(T.DecimalType(23, 2))
    den = denominator.cast(T.DecimalType(19, 0))
    quotient = F.round(num / den, scale)
    return F.when(denominator > 0, quotient.cast(out_type)).otherwise(F.lit(0).cast(out_type))


def ratio_above(numerator: Column, denominator: Column, threshold: Decimal) -> Column:
    """Unrounded numerator / denominator strictly above ``threshold``; false when the divisor is 0."""
    exact = numerator.cast(T.DecimalType(38, 4)) > denominator.cast(T.DecimalType(24, 0)) * dec(threshold)
    return false_if_null(F.when(denominator > 0, exact).otherwise(F.lit(False)))


def exact_mean(total: Column, count: Column) -> Column:
    """An exact sum divided by a count, as a double; NULL for an empty group."""
    return F.when(count > 0, total.cast(T.DoubleType()) / count.cast(T.DoubleType()))


def calendar_parts(date_col: str | Column, prefix: str) -> list[Column]:
    """Year, month, quarter, day, weekday (Sunday 1), period starts and day type of a date."""
    d = col(date_col)
    dow = F.dayofweek(d)
    return [
        F.year(d).alias(f"{prefix}_year"),
        F.month(d).alias(f"{prefix}_month"),
        F.quarter(d).alias(f"{prefix}_quarter"),
        F.dayofmonth(d).alias(f"{prefix}_day"),
        dow.alias(f"{prefix}_day_of_week"),
        F.trunc(d, "month").alias(f"{prefix}_month_date"),
        F.trunc(d, "quarter").alias(f"{prefix}_quarter_date"),
        F.trunc(d, "week").alias(f"{prefix}_week_date"),
        labels([(dow.isin(1, 7), "Weekend")], "Weekday").alias(f"{prefix}_day_type"),
    ]


def time_of_day(ts: str | Column) -> Column:
    h = F.hour(col(ts))
    return labels(
        [(h.between(6, 11), "Morning"), (h.between(12, 17), "Afternoon"), (h.between(18, 22), "Evening")],
        "Night",
    )


def minute_boundaries(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (10:00:59 to 10:01:01 is 1)."""
    return F.timestamp_diff(
        "MINUTE", F.date_trunc("minute", col(start)), F.date_trunc("minute", col(end))
    )


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from ``start`` to ``end``, negative when ``end`` is earlier."""
    return F.datediff(col(end), col(start))


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the values' text joined by '-'."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("-"))
        parts.append(F.coalesce(col(c).cast("string"), F.lit("_null_")))
    return F.md5(F.concat(*parts))


def sum_money(c: str | Column) -> Column:
    return F.sum(col(c)).cast(MONEY_SUM)


def int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative integers, exact in long arithmetic."""
    return ((a - F.pmod(a, b)) / b).cast(T.LongType())


def ntile_of_rank(rank: Column, n: Column, k: int) -> Column:
    """Tile (1..k) of 1-based position ``rank`` among ``n`` rows, as SQL ``ntile``.

    The first ``n mod k`` tiles hold one row more than the others.
    """
    q = int_div(n, F.lit(k))
    m = F.pmod(n, F.lit(k))
    big = m * (q + 1)
    first = int_div(rank - 1, q + 1) + 1
    rest = m + int_div(rank - 1 - big, q) + 1
    return F.when(rank <= big, first).otherwise(rest).cast(T.IntegerType())
