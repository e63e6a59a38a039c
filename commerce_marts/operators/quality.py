"""Data assertions: violation listings and per-rule failure reports.

A rule set over one table is evaluated with as few passes as the rules
allow: all rules that a row breaks by itself share one aggregation of
``count_if`` terms. When the table is written in the same job, these counts
are taken while its rows pass by (``watched``), and the stored table isn't
read again for them. Each ``unique`` and ``accepted_values``
rule is one ``groupBy`` on its column (partial aggregation keeps a heavily
repeated value from reaching one task whole); each ``relationships`` rule
is one left-anti join against the de-duplicated parent keys. Violations
stay on the executors; only the counts come back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Rule:
    """One declared assertion on a column of a table.

    With ``positive_where``, the value must be above zero in all rows where that column is true.
    """

    table: str
    column: str
    test: str  # not_null | unique | accepted_values | relationships | between, or the name of a positive_where rule
    values: tuple = ()
    low: float | int | None = None
    high: float | int | None = None
    parent: str | None = None
    parent_column: str | None = None
    positive_where: str | None = None


REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("test_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])


# ------------------------------------------------------------ listings

def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values found on more than one row, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def unaccepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``accepted`` (exact comparison), with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key (repeats kept)."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def out_of_range(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows whose non-NULL value lies outside the inclusive range."""
    c = F.col(column)
    return df.where(c.isNotNull() & ((c < F.lit(low)) | (c > F.lit(high))))


def positive_values_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows with a value of zero or less; NULL passes."""
    return df.where(F.col(column) <= 0)


def missing_required(df: DataFrame, id_column: str, required: Sequence[str]) -> DataFrame:
    """One row per input row and required column that is NULL there."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return df.select(id_column, F.explode(F.array_compact(flags)).alias("column_name"))


def metric_range_violations(df: DataFrame, key_columns: Sequence[str], ranges: dict[str, tuple]) -> DataFrame:
    """One row per input row and metric outside its inclusive range (value as decimal)."""
    entries = []
    for metric, (low, high) in ranges.items():
        c = F.col(metric)
        bad = c.isNotNull() & ((c < F.lit(low)) | (c > F.lit(high)))
        entries.append(
            F.when(bad, F.struct(F.lit(metric).alias("metric"), c.cast(T.DecimalType(38, 2)).alias("value")))
        )
    return df.select(*key_columns, F.explode(F.array_compact(F.array(*entries))).alias("_v")).select(
        *key_columns, "_v.metric", "_v.value"
    )


def breaks_by_itself(r: Rule) -> Column | None:
    """Whether a row breaks the rule (null: no), or None if that depends on other rows."""
    c = F.col(r.column)
    if r.test == "not_null":
        return c.isNull()
    if r.test == "between":
        return (c < F.lit(r.low)) | (c > F.lit(r.high))
    if r.test == "accepted_values":
        return ~c.isin(*r.values)
    if r.positive_where is not None:
        return F.col(r.positive_where) & (c.isNull() | (c <= 0))
    return None


def failing_rows(tables: dict[str, DataFrame], table: str, rules: Sequence[Rule]) -> DataFrame:
    """Rows of ``table`` with all their columns, once per rule they break: column_name, test_name, failing_value."""
    df = tables[table]

    def broken(r: Rule) -> F.Column:
        value = F.lit(None) if r.test == "not_null" else F.col(r.column)
        return F.struct(
            F.lit(r.column).alias("column_name"), F.lit(r.test).alias("test_name"), value.cast("string").alias("failing_value")
        )

    on_own_row = []
    parts = []
    for r in rules:
        breaks = breaks_by_itself(r)
        if breaks is not None:
            on_own_row.append(F.when(breaks, broken(r)))
        elif r.test == "unique":
            repeated = duplicate_values(df.select(r.column), r.column).select(r.column)
            parts.append(df.join(repeated, r.column, "left_semi").select(*df.columns, broken(r).alias("_broken")))
        else:
            parts.append(orphans(df, r.column, tables[r.parent], r.parent_column).select("*", broken(r).alias("_broken")))
    parts.append(df.select("*", F.explode(F.array_compact(F.array(*on_own_row))).alias("_broken")))
    return reduce(DataFrame.unionByName, parts).select(*df.columns, "_broken.*")


# ------------------------------------------------------------ failure counts

def _row_counts(rules: Sequence[Rule]) -> list[tuple[Rule, Column]]:
    """The number of failing rows for each rule that a row breaks by itself."""
    return [(r, F.count_if(breaks)) for r in rules if (breaks := breaks_by_itself(r)) is not None]


def watched(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, Observation]:
    """``df`` whose rows and failing rows are counted while it is written, and the counts to come.

    Write the returned frame as it is: Spark adds up the counts of tasks that
    committed, so a task that is run again counts once.
    """
    seen = Observation()
    counts = [count.alias(f"c{i}") for i, (_, count) in enumerate(_row_counts(rules))]
    return df.observe(seen, F.count(F.lit(1)).alias("rows"), *counts), seen


def known_failures(seen: Observation, rules: Sequence[Rule]) -> dict[Rule, int]:
    """Failures of the watched rules, after the write.

    An ``accepted_values`` rule counts values, not rows, so it is known only where no row failed.
    """
    found = {r: seen.get[f"c{i}"] for i, (r, _) in enumerate(_row_counts(rules))}
    return {r: n for r, n in found.items() if r.test != "accepted_values" or n == 0}


def evaluate(tables: dict[str, DataFrame], rules: Sequence[Rule], known: Mapping[Rule, int] | None = None) -> DataFrame:
    """One report row per rule: table, column, test, failures and pass/fail status.

    Rules in ``known`` are reported with the failures given there; their tables aren't read for them.
    """
    known = known or {}
    parts: list[DataFrame] = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r not in known:
            by_table.setdefault(r.table, []).append(r)
    spark = next(iter(tables.values())).sparkSession
    if counted := [(r.table, r.column, r.test, known[r]) for r in rules if r in known]:
        parts.append(spark.createDataFrame(counted, T.StructType(REPORT_SCHEMA.fields[:4])))
    for table, trs in by_table.items():
        df = tables[table]
        scan = [(r, count) for r, count in _row_counts(trs) if r.test != "accepted_values"]
        if scan:
            counts = df.agg(*[term.alias(f"c{i}") for i, (_, term) in enumerate(scan)])
            stacked = counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(r.table).alias("table_name"),
                                F.lit(r.column).alias("column_name"),
                                F.lit(r.test).alias("test_name"),
                                F.col(f"c{i}").cast(T.LongType()).alias("failures"),
                            )
                            for i, (r, _) in enumerate(scan)
                        ]
                    )
                ).alias("_r")
            ).select("_r.*")
            parts.append(stacked)
        for r in trs:
            if r.test == "unique":
                failures = duplicate_values(df.select(r.column), r.column).agg(F.count(F.lit(1)).alias("failures"))
            elif r.test == "accepted_values":
                failures = unaccepted_values(df.select(r.column), r.column, r.values).agg(
                    F.count(F.lit(1)).alias("failures")
                )
            elif r.test == "relationships":
                failures = orphans(df.select(r.column), r.column, tables[r.parent], r.parent_column).agg(
                    F.count(F.lit(1)).alias("failures")
                )
            else:
                continue
            parts.append(
                failures.select(
                    F.lit(r.table).alias("table_name"),
                    F.lit(r.column).alias("column_name"),
                    F.lit(r.test).alias("test_name"),
                    F.col("failures").cast(T.LongType()).alias("failures"),
                )
            )
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


# ------------------------------------------------------------ freshness

@dataclass(frozen=True)
class FreshnessRule:
    source: str
    column: str
    warn_after_hours: int
    error_after_hours: int


def newest_value(df: DataFrame, rule: FreshnessRule) -> DataFrame:
    """One row: the rule's labels and the newest non-NULL loaded-at value (a date read as midnight)."""
    return df.agg(F.max(F.col(rule.column).cast(T.TimestampNTZType())).alias("max_loaded_at")).select(
        F.lit(rule.source).alias("source_name"),
        F.lit(rule.column).alias("loaded_at_column"),
        "max_loaded_at",
        F.lit(rule.warn_after_hours).cast("int").alias("warn_after_hours"),
        F.lit(rule.error_after_hours).cast("int").alias("error_after_hours"),
    )


def freshness_status(newest: DataFrame, now: dt.datetime) -> DataFrame:
    """Age in hours of each source's newest row and pass / warn / error (strictly above a limit)."""
    age = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), F.lit(now).cast(T.TimestampNTZType())).cast(
        T.DoubleType()
    ) / F.lit(3_600_000_000.0)
    return newest.withColumn("age_hours", age).select(
        "source_name",
        "loaded_at_column",
        "max_loaded_at",
        "age_hours",
        "warn_after_hours",
        "error_after_hours",
        F.when(F.col("age_hours").isNull(), "error")
        .when(F.col("age_hours") > F.col("error_after_hours"), "error")
        .when(F.col("age_hours") > F.col("warn_after_hours"), "warn")
        .otherwise("pass")
        .alias("status"),
    )


def freshness(tables: dict[str, DataFrame], rules: Sequence[FreshnessRule], now: dt.datetime) -> DataFrame:
    newest = None
    for r in rules:
        part = newest_value(tables[r.source].select(r.column), r)
        newest = part if newest is None else newest.unionByName(part)
    return freshness_status(newest, now)
