"""Type-2 history of records that arrive in change batches, and current-state merges.

History rules (timestamp strategy), per key:
  * a key without history opens a version at its first non-NULL ``updated_at``;
  * a batch row with a strictly later ``updated_at`` than the open version
    closes it at that time and opens a new version;
  * an equal, earlier or NULL ``updated_at`` changes nothing, even when other
    columns differ; keys missing from a batch stay open.

Applying batches one by one has a closed form: a row opens a version exactly
when its ``updated_at`` exceeds every earlier row's of the same key (the open
version always carries the running maximum). So any run of batches, applied
to an existing history, is one window per key ordered by batch time, and a
full rebuild and an incremental run give the same table. Rows per key are
bounded by the number of batches; repeated rows are collapsed first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scd_id(key: str, valid_from: str) -> F.Column:
    """Text unique per (key, valid_from): MD5 of the key and the time to the microsecond, joined by '|'."""
    return F.md5(
        F.concat_ws("|", F.col(key).cast("string"), F.date_format(F.col(valid_from), "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    )


def changes_by_batch(history: DataFrame | None, batches: DataFrame, key: str = "id", updated_at: str = "updated_at",
                     batch: str = "extracted_at", payload: Sequence[str] | None = None) -> DataFrame:
    """The versions that are open in ``history`` or that ``batches`` open, with the batch that opened and closed each.

    ``opened_in`` is NULL for a version of ``history``, ``closed_in`` for one that stays open.
    """
    cols = list(payload) if payload is not None else [c for c in batches.columns if c != batch]
    # Rows meet by key once; dropping repeated rows and ordering a key's rows need no other shuffle.
    candidates = (
        batches.select(*cols, batch)
        .where(F.col(updated_at).isNotNull() & F.col(key).isNotNull())
        .repartition(key)
        .dropDuplicates()
        .select(*cols, F.col(batch).alias("_order"), F.lit(False).alias("_existing"))
    )
    if history is not None:
        open_rows = history.where(F.col("valid_to").isNull()).select(
            *cols, F.lit(None).cast(T.TimestampNTZType()).alias("_order"), F.lit(True).alias("_existing")
        )
        candidates = open_rows.unionByName(candidates)
    w = Window.partitionBy(key).orderBy(F.col("_order").asc_nulls_first())
    prior_max = F.max(updated_at).over(w.rowsBetween(Window.unboundedPreceding, -1))
    accepted = candidates.withColumn("_prior_max", prior_max).where(
        F.col("_existing") | F.col("_prior_max").isNull() | (F.col(updated_at) > F.col("_prior_max"))
    )
    return accepted.select(
        *cols,
        F.col(updated_at).alias("valid_from"),
        F.lead(updated_at).over(w).alias("valid_to"),
        F.col("_order").alias("opened_in"),
        F.lead("_order").over(w).alias("closed_in"),
    ).withColumn("scd_id", scd_id(key, "valid_from"))


def apply_batches(history: DataFrame | None, batches: DataFrame, key: str = "id", updated_at: str = "updated_at",
                  batch: str = "extracted_at", payload: Sequence[str] | None = None) -> DataFrame:
    """Apply change batches (rows tagged with their ``batch`` time) to ``history`` (or to nothing)."""
    versions = changes_by_batch(history, batches, key, updated_at, batch, payload).drop("opened_in", "closed_in")
    if history is None:
        return versions
    return history.where(F.col("valid_to").isNotNull()).select(versions.columns).unionByName(versions)


def version_as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The version of each key valid at ``at``: valid_from <= at < valid_to (or still open)."""
    t = F.lit(at).cast(T.TimestampNTZType())
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def with_valid_version(rows: DataFrame, key: str, at: str, history: DataFrame, carried: Sequence[str],
                       history_key: str = "id") -> DataFrame:
    """``rows`` with the ``carried`` columns of the version of ``key`` that was valid at the time in column ``at``.

    These columns are NULL where no version was valid then or the time is NULL.
    Versions of a key do not overlap, so every row stays one row. Both sides
    meet on the key and the period is checked in the join; a key with very
    many rows is split by adaptive execution, as it has few versions.
    """
    versions = history.select(
        F.col(history_key).alias("_key"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
        F.struct(*carried).alias("_version"),
    )
    valid = (F.col("_from") <= F.col(at)) & (F.col("_to").isNull() | (F.col("_to") > F.col(at)))
    joined = rows.join(versions, (F.col(key) == F.col("_key")) & valid, "left")
    return joined.select(*rows.columns, *(F.col("_version")[c].alias(c) for c in carried))


def compared_with_source(history: DataFrame, source: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """One row per key of the open versions or the source: ``recorded`` and ``current`` values, NULL where a side lacks it."""
    recorded = history.where(F.col("valid_to").isNull()).select(key, F.struct(*columns).alias("recorded"))
    return recorded.join(source.select(key, F.struct(*columns).alias("current")), key, "full")


def latest_by_key(rows: DataFrame, key: str = "id", updated_at: str = "updated_at") -> DataFrame:
    """One row per key: the row with the latest ``updated_at`` (NULL oldest).

    A ``row_number() == 1`` window, which Spark plans with a map-side group
    limit: every task keeps only its best row per key before the shuffle, so
    a key repeated millions of times sends one row per task. Remaining
    columns break ties, so the winner does not depend on row order, and
    columns a caller never reads are pruned from the scan.
    """
    payload = [c for c in rows.columns if c not in (key, updated_at)]
    w = Window.partitionBy(key).orderBy(
        F.col(updated_at).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in payload]
    )
    return (
        rows.where(F.col(key).isNotNull())
        .withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def merge_latest(state: DataFrame | None, batch: DataFrame, key: str = "id", updated_at: str = "updated_at") -> DataFrame:
    """Upsert ``batch`` into ``state`` keeping, per key, the newest version; idempotent."""
    rows = batch if state is None else state.unionByName(batch.select(*state.columns))
    return latest_by_key(rows, key, updated_at)


def email_changes(history: DataFrame, key: str = "id") -> DataFrame:
    """Keys whose email changed between consecutive versions: versions, changes, first and current email.

    One window per key over its versions (bounded by the number of change
    batches), then one aggregation per key.
    """
    w = Window.partitionBy(key).orderBy("valid_from")
    steps = history.select(
        key,
        "valid_from",
        "email",
        F.row_number().over(w).alias("_v"),
        F.lag("email").over(w).alias("_previous"),
    ).withColumn("_changed", (F.col("_v") > 1) & ~F.col("email").eqNullSafe(F.col("_previous")))
    per_key = steps.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if("_changed").alias("email_changes"),
        F.min_by("email", "valid_from").alias("first_email"),
        F.max_by("email", "valid_from").alias("current_email"),
    )
    return per_key.where(F.col("email_changes") > 0)
