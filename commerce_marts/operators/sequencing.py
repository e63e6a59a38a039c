"""Per-key running metrics over an ordered sequence, safe under heavy key skew.

A plain ``Window.partitionBy(key)`` sends all rows of one key to one task.
The shop's guest-checkout account alone holds about a tenth of all orders,
so a plain window would put a tenth of the table through a single sort.

Keys with more than ``hot_threshold`` rows are therefore split into buckets
that are contiguous in the sort order: (date, chunk of ``chunk_width``
consecutive tie-break values). Each bucket holds at most ``chunk_width``
rows and is windowed on its own. A per-bucket summary (count, sum, last
date, last two values) is small. What lies before each bucket is added up in
two levels, over the buckets of one month and over the months of one key, and
joined back, so no task sorts all summaries of a key either.
The result is exact for any choice of hot keys, so hot keys may be estimated
from the raw table before cleaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Keys above this many rows take the bucketed path.
DEFAULT_HOT_THRESHOLD = 500_000
# Tie-break values per bucket; bounds the rows any bucket window sorts.
DEFAULT_CHUNK_WIDTH = 1 << 16
# Hot-key lists up to this size are broadcast; larger lists are shuffle-joined.
BROADCAST_KEY_LIMIT = 2_000_000

SEQ = "_seq"
PREV_DATE = "_prev_date"
RUNNING_TOTAL = "_running_total"
TRAILING3_MEAN = "_trailing3_mean"

_TOTAL_TYPE = T.DecimalType(38, 2)


def hot_keys_of(df: DataFrame, key: str, hot_threshold: int) -> DataFrame:
    """Keys with more than ``hot_threshold`` rows (partial aggregation, one small shuffle)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > hot_threshold).select(key)


def broadcast_if_few(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows``, which holds at most one row per key, with a broadcast hint if the keys are few enough."""
    return F.broadcast(rows) if keys.limit(BROADCAST_KEY_LIMIT + 1).count() <= BROADCAST_KEY_LIMIT else rows


def _trailing_mean(v0: Column, v1: Column, v2: Column) -> Column:
    total = v0.cast(T.DoubleType()) + F.coalesce(v1.cast(T.DoubleType()), F.lit(0.0)) + F.coalesce(
        v2.cast(T.DoubleType()), F.lit(0.0)
    )
    n = F.lit(1) + v1.isNotNull().cast("int") + v2.isNotNull().cast("int")
    return total / n


def _plain(df: DataFrame, key: str, date: str, tiebreak: str, value: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(date, tiebreak)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(value)
    return df.select(
        *df.columns,
        F.row_number().over(w).alias(SEQ),
        F.lag(date).over(w).alias(PREV_DATE),
        F.sum(v).over(running).cast(_TOTAL_TYPE).alias(RUNNING_TOTAL),
        _trailing_mean(v, F.lag(v, 1).over(w), F.lag(v, 2).over(w)).alias(TRAILING3_MEAN),
    )


def _preceding(within: list[str], order: list[str]) -> dict[str, Column]:
    """Count, total, last date and last two values of all summaries before each one."""
    w = Window.partitionBy(*within).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    second = F.when(F.lag("_cnt").over(w) >= 2, F.lag("_second_v").over(w)).otherwise(F.lag("_last_v", 2).over(w))
    return {
        "_pcnt": F.coalesce(F.sum("_cnt").over(before), F.lit(0)),
        "_ptot": F.coalesce(F.sum("_tot").over(before), F.lit(0)),
        "_pdate": F.lag("_last_date").over(w),
        "_p1": F.lag("_last_v").over(w),
        "_p2": second,
    }


def _before_buckets(summary: DataFrame, key: str, day: str, chunk: str) -> DataFrame:
    """What precedes each bucket: first within its month, then with the months before."""
    month, place = "_b_month", F.struct(day, chunk)
    buckets = summary.withColumn(month, F.trunc(day, "month")).withColumns(_preceding([key, month], [day, chunk]))
    months = (
        buckets.groupBy(key, month)
        .agg(
            F.sum("_cnt").alias("_cnt"),
            F.sum("_tot").alias("_tot"),
            F.max("_last_date").alias("_last_date"),
            F.max_by("_last_v", place).alias("_last_v"),
            F.max_by(F.when(F.col("_cnt") >= 2, F.col("_second_v")).otherwise(F.col("_p1")), place).alias("_second_v"),
        )
        .select(key, month, *(c.alias(f"_m{name}") for name, c in _preceding([key], [month]).items()))
    )
    in_month = F.col("_pcnt")
    return buckets.join(months, [key, month]).select(
        key,
        day,
        chunk,
        (in_month + F.col("_m_pcnt")).alias("_pcnt"),
        (F.col("_ptot") + F.col("_m_ptot")).alias("_ptot"),
        F.coalesce("_pdate", "_m_pdate").alias("_pdate"),
        F.coalesce("_p1", "_m_p1").alias("_p1"),
        F.when(in_month >= 2, F.col("_p2")).when(in_month == 1, F.col("_m_p1")).otherwise(F.col("_m_p2")).alias("_p2"),
    )


def _bucketed(df: DataFrame, key: str, date: str, tiebreak: str, value: str, chunk_width: int) -> DataFrame:
    b_day, b_chunk = "_b_day", "_b_chunk"
    bucket = [key, b_day, b_chunk]
    # A chunk that can't be null gives the joins below no condition to push into the scans of ``df``,
    # so all branches of the plan stay alike there and share one shuffle.
    chunk = F.coalesce(F.col(tiebreak) - F.pmod(F.col(tiebreak), F.lit(chunk_width)), F.lit(0))
    rows = df.withColumn(b_day, F.col(date)).withColumn(b_chunk, chunk)
    wb = Window.partitionBy(*bucket).orderBy(date, tiebreak)
    v = F.col(value)
    local = rows.select(
        *rows.columns,
        F.row_number().over(wb).alias("_lseq"),
        F.count(F.lit(1)).over(Window.partitionBy(*bucket)).alias("_lcnt"),
        F.lag(date).over(wb).alias("_lprev"),
        F.sum(v).over(wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_lsum"),
        F.lag(v, 1).over(wb).alias("_l1"),
        F.lag(v, 2).over(wb).alias("_l2"),
    )
    summary = local.groupBy(*bucket).agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.sum(v).alias("_tot"),
        F.max(date).alias("_last_date"),
        F.max_by(v, F.col("_lseq")).alias("_last_v"),
        F.max(F.when(F.col("_lseq") == F.col("_lcnt") - 1, v)).alias("_second_v"),
    )
    joined = local.join(_before_buckets(summary, key, b_day, b_chunk), bucket, "inner")
    lseq = F.col("_lseq")
    v1 = F.when(lseq >= 2, F.col("_l1")).otherwise(F.col("_p1"))
    v2 = F.when(lseq >= 3, F.col("_l2")).when(lseq == 2, F.col("_p1")).otherwise(F.col("_p2"))
    return joined.select(
        *df.columns,
        (F.col("_pcnt") + lseq).cast("int").alias(SEQ),
        F.when(lseq == 1, F.col("_pdate")).otherwise(F.col("_lprev")).alias(PREV_DATE),
        (F.col("_ptot") + F.col("_lsum")).cast(_TOTAL_TYPE).alias(RUNNING_TOTAL),
        _trailing_mean(v, v1, v2).alias(TRAILING3_MEAN),
    )


def running_positions_split(
    df: DataFrame,
    key: str,
    date: str,
    tiebreak: str,
    value: str,
    hot_keys: DataFrame | None = None,
    hot_threshold: int = DEFAULT_HOT_THRESHOLD,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
) -> tuple[DataFrame, DataFrame | None]:
    """``running_positions`` as two parts: ordinary keys, and hot keys (None when there are none).

    Keeping the parts apart lets a caller treat hot keys differently downstream,
    for example by joining them to a broadcast of their few dimension rows.
    """
    if hot_keys is None:
        hot_keys = hot_keys_of(df, key, hot_threshold)
    n_hot = hot_keys.count()
    if n_hot == 0:
        return _plain(df, key, date, tiebreak, value), None
    marker = hot_keys.select(key, F.lit(True).alias("_hot")).distinct()
    if n_hot <= BROADCAST_KEY_LIMIT:
        marker = F.broadcast(marker)
    marked = df.join(marker, key, "left")
    is_hot = F.coalesce(F.col("_hot"), F.lit(False))
    cold = marked.where(~is_hot).drop("_hot")
    hot = marked.where(is_hot).drop("_hot")
    return _plain(cold, key, date, tiebreak, value), _bucketed(hot, key, date, tiebreak, value, chunk_width)


def running_positions(
    df: DataFrame,
    key: str,
    date: str,
    tiebreak: str,
    value: str,
    hot_keys: DataFrame | None = None,
    hot_threshold: int = DEFAULT_HOT_THRESHOLD,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """Add position metrics of each row within its key, ordered by (date, tiebreak).

    ``value`` must be non-null and (key, date, tiebreak) unique. Adds:
    ``_seq`` (1-based position), ``_prev_date`` (date of the previous row),
    ``_running_total`` (sum of values up to this row) and ``_trailing3_mean``
    (mean of this and up to two previous values).

    ``hot_keys`` (one column named ``key``) lists keys to bucket; when omitted
    it is computed from ``df`` with ``hot_threshold``.
    """
    cold, hot = running_positions_split(df, key, date, tiebreak, value, hot_keys, hot_threshold, chunk_width)
    return cold if hot is None else cold.unionByName(hot)


def cum_col(c: str) -> str:
    return f"_cum_{c}"


def mean_col(c: str) -> str:
    return f"_mean_{c}"


def _trailing_plain(df: DataFrame, key: str, order: list, sums: list[str], means: list[str], k: int) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_k = w.rowsBetween(-(k - 1), Window.currentRow)
    cols = [F.sum(c).over(running).alias(cum_col(c)) for c in sums]
    cols += [
        (F.sum(c).over(last_k).cast(T.DoubleType()) / F.count(c).over(last_k).cast(T.DoubleType())).alias(mean_col(c))
        for c in means
    ]
    return df.select(*df.columns, *cols)


def _trailing_bucketed(df: DataFrame, key: str, order: list, bucket: list[str], sums: list[str], means: list[str],
                       k: int) -> DataFrame:
    part = [key, *bucket]
    wb = Window.partitionBy(*part).orderBy(*order)
    last_k = wb.rowsBetween(-(k - 1), Window.currentRow)
    local = df.select(
        *df.columns,
        F.row_number().over(wb).alias("_lseq"),
        F.count(F.lit(1)).over(Window.partitionBy(*part)).alias("_lcnt"),
        *[F.sum(c).over(wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(f"_lcum_{c}") for c in sums],
        *[F.sum(c).over(last_k).alias(f"_lsum_{c}") for c in means],
        *[F.count(c).over(last_k).alias(f"_lnum_{c}") for c in means],
    )
    tail_item = F.struct(F.col("_lseq").alias("seq"), *[F.col(c).alias(c) for c in means])
    summary = local.groupBy(*part).agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in sums],
        F.array_sort(F.collect_list(F.when(F.col("_lseq") > F.col("_lcnt") - (k - 1), tail_item))).alias("_tail"),
    )
    wk = Window.partitionBy(key).orderBy(*bucket)
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    previous_tails = F.flatten(F.collect_list("_tail").over(wk.rowsBetween(-(k - 1), -1)))
    offsets = summary.select(
        *part,
        *[F.sum(f"_tot_{c}").over(before).alias(f"_pcum_{c}") for c in sums],
        previous_tails.alias("_ptail_all"),
    ).withColumn(
        "_ptail", F.slice("_ptail_all", F.greatest(F.size("_ptail_all") - (k - 2), F.lit(1)), k - 1)
    )
    joined = local.join(offsets, part)
    needed = F.greatest(F.lit(k) - F.col("_lseq"), F.lit(0))
    take = F.least(needed, F.size("_ptail"))
    prefix = F.when(take > 0, F.slice("_ptail", F.size("_ptail") - take + 1, take)).otherwise(
        F.slice("_ptail", 1, 0)
    )
    out = [F.coalesce(F.col(f"_pcum_{c}") + F.col(f"_lcum_{c}"), F.col(f"_lcum_{c}")).alias(cum_col(c)) for c in sums]
    for c in means:
        prefix_sum = F.aggregate(prefix, F.lit(0).cast(T.DecimalType(38, 6)), _adder(c))
        prefix_num = F.size(F.filter(prefix, _present(c)))
        total = F.coalesce(F.col(f"_lsum_{c}").cast(T.DecimalType(38, 6)), F.lit(0)) + prefix_sum
        count = F.col(f"_lnum_{c}") + prefix_num
        out.append(F.when(count > 0, total.cast(T.DoubleType()) / count.cast(T.DoubleType())).alias(mean_col(c)))
    return joined.select(*df.columns, *out)


def _adder(field: str):
    def add(acc: Column, x: Column) -> Column:
        return (acc + F.coalesce(x[field], F.lit(0))).cast(T.DecimalType(38, 6))

    return add


def _present(field: str):
    def present(x: Column) -> Column:
        return x[field].isNotNull()

    return present


def trailing_metrics(df: DataFrame, key: str, order: list, bucket: list[str], sums: list[str], means: list[str],
                     k: int, hot_keys: DataFrame | None = None,
                     hot_threshold: int = DEFAULT_HOT_THRESHOLD) -> DataFrame:
    """Running sums and means over the last ``k`` rows per key, ordered by ``order``.

    Adds ``_cum_<c>`` for each column in ``sums`` and ``_mean_<c>`` (a double;
    NULLs skipped) for each column in ``means``. Keys listed in ``hot_keys``
    (or with more than ``hot_threshold`` rows) are windowed per ``bucket``,
    whose values must not decrease along ``order`` (for example the day of a
    daily series); each bucket passes on its last ``k - 1`` values and its
    totals, so every bucket is computed in its own task and the results
    equal those of one window per key.
    """
    if hot_keys is None:
        hot_keys = hot_keys_of(df, key, hot_threshold)
    n_hot = hot_keys.count()
    if n_hot == 0:
        return _trailing_plain(df, key, order, sums, means, k)
    marker = hot_keys.select(key, F.lit(True).alias("_hot")).distinct()
    if n_hot <= BROADCAST_KEY_LIMIT:
        marker = F.broadcast(marker)
    marked = df.join(marker, key, "left")
    is_hot = F.coalesce(F.col("_hot"), F.lit(False))
    cold = marked.where(~is_hot).drop("_hot")
    hot = marked.where(is_hot).drop("_hot")
    return _trailing_plain(cold, key, order, sums, means, k).unionByName(
        _trailing_bucketed(hot, key, order, bucket, sums, means, k)
    )
