"""History, current-state and incremental jobs as queries over a data folder.

These jobs keep state between runs in a table store and record which input
batches they have applied, so a stopped run resumes after the last recorded
batch and re-applying a batch never changes the result.
"""

from __future__ import annotations

import datetime as dt
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commerce_marts.config import DATASET_CONFIG, RunConfig
from commerce_marts.operators import history as history_ops
from commerce_marts.operators import orders as order_ops
from commerce_marts.operators import staging
from commerce_marts.operators.batching import ROWS_PER_BATCH, pending_steps, step_text, stored_batches
from commerce_marts.operators.identity import identity_clusters, merged_customers, person_of_record
from commerce_marts.operators.sequencing import DEFAULT_HOT_THRESHOLD, hot_keys_of
from commerce_marts.plans.context import Models, dataset_store, warehouse
from commerce_marts.plans.shape import shaped
from commerce_marts.session import cut_lineage, release
from commerce_marts.sources.raw import RAW_SCHEMAS, RawTables
from commerce_marts.sources.sinks import TableStore

SNAPSHOT = (
    "id bigint, first_name string, last_name string, email string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz, scd_id string"
)
AS_OF = (
    "id bigint, first_name string, last_name string, email string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz, valid_from timestamp_ntz"
)
ORDER_STATE = (
    "id bigint, customer_id bigint, order_date date, status string, created_at timestamp_ntz, updated_at timestamp_ntz"
)
ORDER_REVENUE = (
    "order_id bigint, customer_id bigint, order_date date, final_order_amount decimal(38,2), "
    "order_value_tier string, customer_maturity_at_order string, is_successful_order boolean, "
    "recognized_revenue decimal(38,2)"
)
IDENTITY_CLUSTERS = "customer_id bigint, cluster_id bigint, cluster_size bigint"

SNAPSHOT_PAYLOAD = ("id", "first_name", "last_name", "email", "created_at", "updated_at")
# The point in time of the shipped point-in-time customer report.
CUSTOMERS_AS_OF = dt.datetime(2023, 6, 30, 23, 59, 59)


def _part_key(t: dt.datetime) -> str:
    return t.strftime("%Y%m%dT%H%M%S%f")


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], T.StructType.fromDDL(ddl))


# ------------------------------------------------------------ customer history

# A stored history is a row of parts, one per commit. A part holds the versions that its batches opened and those that
# they closed, so no version is written again for a batch that leaves it as it is. An opened version is current until
# a part holds it closed.
#: Key partitions within a part; a run reads those that its batches touch.
KEY_PARTITIONS = 8
STORED_CHANGES = f"{SNAPSHOT}, _open int, _partition int"


def _key_partition() -> Column:
    return F.pmod(F.hash("id"), F.lit(KEY_PARTITIONS))


def _stored_history(store: TableStore, name: str, touched_by: DataFrame | None = None) -> DataFrame:
    """All stored versions, or only those in the key partitions that the rows ``touched_by`` touch."""
    stored = store.read_parts(name, STORED_CHANGES, partitioned=True)
    if stored is None:
        return _empty(store.spark, SNAPSHOT)
    if touched_by is not None:
        touched = touched_by.where(F.col("updated_at").isNotNull()).select(_key_partition()).distinct().collect()
        stored = stored.where(F.col("_partition").isin([r[0] for r in touched]))
    closed = stored.where(F.col("_open") == 0)
    still_open = stored.where(F.col("_open") == 1).join(closed.select("id", "valid_from"), ["id", "valid_from"], "left_anti")
    return shaped(closed.unionByName(still_open), SNAPSHOT)


def _changes(history: DataFrame, rows: DataFrame, batch: str) -> DataFrame:
    """What ``rows`` do to the history: every version they open and every version they close, with its ``_batch``."""
    versions = history_ops.changes_by_batch(history, rows, batch=batch, payload=SNAPSHOT_PAYLOAD)
    opened = F.struct(F.col("opened_in").alias("_batch"), F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit(1).alias("_open"))
    closed = F.struct(F.col("closed_in").alias("_batch"), "valid_to", F.lit(0).alias("_open"))
    changes = versions.withColumn("_change", F.explode(F.array(opened, closed))).drop("valid_to").select("*", "_change.*")
    return shaped(
        changes.where(F.col("_batch").isNotNull()).withColumn("_partition", _key_partition()), f"{STORED_CHANGES}, _batch timestamp_ntz"
    )


def _commit(changes: DataFrame, store: TableStore, name: str, part: str) -> None:
    store.append_part(name, part, changes.drop("_batch"), partition_by=["_open", "_partition"])


def run_snapshot(extracts: DataFrame, store: TableStore, name: str = "customers_snapshot",
                 batches_per_commit: int = 1) -> DataFrame:
    """Apply every not-yet-applied extract batch, in batch order, to the stored history.

    What each pending batch changes is found in one pass over all of them.
    Then the batches are committed one after the other, each with its own
    changes only. A part is committed as a whole and no earlier file changes,
    so a stopped run resumes after the newest committed part, and re-applying
    a batch changes nothing.
    """
    batch_times = [r[0] for r in extracts.select("extracted_at").distinct().orderBy("extracted_at").collect()]
    done = store.part_keys(name)
    pending = [b for b in batch_times if not done or _part_key(b) > done[-1]]
    if pending:
        rows = extracts.where(F.col("extracted_at") >= pending[0])
        groups = [pending[i : i + batches_per_commit] for i in range(0, len(pending), batches_per_commit)]
        parts = [(b, _part_key(group[-1])) for group in groups for b in group]
        commits = F.broadcast(store.spark.createDataFrame(parts, "_batch timestamp_ntz, _part string"))
        changes = _changes(_stored_history(store, name, touched_by=rows), rows, "extracted_at").join(commits, "_batch")
        changes = cut_lineage(changes.hint("rebalance", "_part"), partition_by="_part")
        for group in groups:
            part = _part_key(group[-1])
            _commit(changes.where(F.col("_part") == part).drop("_part"), store, name, part)
        release(changes)
    return _stored_history(store, name)


def snapshot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of customer records from the monthly change batches, applied in order."""
    extracts = RawTables(spark, data_dir).customer_extracts
    return run_snapshot(extracts, dataset_store(spark, data_dir), "customer_changes")


def apply_source(source: DataFrame, store: TableStore, name: str) -> DataFrame:
    """Bring a stored history up to date from the source table, which has no batch time; returns the history.

    Only rows newer than the open version of their key change it, so an
    unchanged source stores nothing. The commit's key extends that of the part
    it builds on, so it sorts after it and before every later batch.
    """
    parts = store.part_keys(name)
    rows = source.select(*SNAPSHOT_PAYLOAD, F.col("updated_at").alias("_changed_at"))
    changes = cut_lineage(_changes(_stored_history(store, name), rows, "_changed_at"))
    if not changes.isEmpty():
        batch, _, runs = (parts[-1] if parts else "0").partition("-")
        _commit(changes, store, name, f"{batch}-{int(runs or 0) + 1:09d}")
    release(changes)
    return _stored_history(store, name)


def snapshot_source_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of customer records from all change batches and then the customer table itself."""
    raw, store = RawTables(spark, data_dir), dataset_store(spark, data_dir)
    run_snapshot(raw.customer_extracts, store, "customer_source_changes", batches_per_commit=100)
    return apply_source(raw.customers, store, "customer_source_changes")


def customers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's record as it was at the report time, from the full history."""
    extracts = RawTables(spark, data_dir).customer_extracts
    history = history_ops.apply_batches(None, extracts, payload=SNAPSHOT_PAYLOAD)
    return shaped(history_ops.version_as_of(history, CUSTOMERS_AS_OF), AS_OF)


ORDER_CUSTOMER_VERSIONS = (
    "order_id bigint, customer_id bigint, order_date date, order_created_at timestamp_ntz, valid_from timestamp_ntz, "
    "first_name string, last_name string, email string"
)


def order_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the customer record that was valid when the order was placed."""
    raw = RawTables(spark, data_dir)
    orders = staging.clean_orders(raw.orders, DATASET_CONFIG).select("order_id", "customer_id", "order_date", "order_created_at")
    history = history_ops.apply_batches(None, raw.customer_extracts, payload=SNAPSHOT_PAYLOAD)
    carried = ("valid_from", "first_name", "last_name", "email")
    return shaped(history_ops.with_valid_version(orders, "customer_id", "order_created_at", history, carried), ORDER_CUSTOMER_VERSIONS)


HISTORY_AUDIT = "column_name string, equal_rows bigint, different_rows bigint, missing_in_history bigint, missing_in_source bigint"
AUDITED_COLUMNS = ("first_name", "last_name", "email", "created_at", "updated_at")


def audit_history(history: DataFrame, source: DataFrame, store: TableStore, name: str) -> DataFrame:
    """Compare the open versions with their source and store every difference as table ``name``.

    Returns one row per column with the number of equal and different values
    and of ids that one side lacks. They are counted while the differences are
    written, so both tables are read and joined once.
    """
    pairs = history_ops.compared_with_source(history, source, AUDITED_COLUMNS)
    recorded, current = F.col("recorded"), F.col("current")
    both = recorded.isNotNull() & current.isNotNull()
    differs = {c: both & ~recorded[c].eqNullSafe(current[c]) for c in AUDITED_COLUMNS}
    seen = Observation()
    watched = pairs.observe(
        seen,
        F.count_if(both).alias("both"),
        F.count_if(recorded.isNull()).alias("missing_in_history"),
        F.count_if(current.isNull()).alias("missing_in_source"),
        *(F.count_if(differs[c]).alias(c) for c in AUDITED_COLUMNS),
    )
    found = [
        F.when(differs[c], F.struct(F.lit(c).alias("column_name"), recorded[c].cast("string").alias("recorded_value"), current[c].cast("string").alias("source_value")))
        for c in AUDITED_COLUMNS
    ]
    store.write(name, watched.select("id", F.explode(F.array_compact(F.array(*found))).alias("found")).select("id", "found.*"))
    n = seen.get
    rows = [(c, n["both"] - n[c], n[c], n["missing_in_history"], n["missing_in_source"]) for c in AUDITED_COLUMNS]
    return history.sparkSession.createDataFrame(rows, HISTORY_AUDIT)


def audit_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of customer records that the type-2 history missed, counted per column and stored one by one."""
    store = dataset_store(spark, data_dir)
    return audit_history(snapshot_source_customers(spark, data_dir), RawTables(spark, data_dir).customers, store, "customer_history_differences")


# ------------------------------------------------------------ current order state

def run_latest_upsert(batches: DataFrame, store: TableStore, name: str, rows_per_step: int = ROWS_PER_BATCH) -> DataFrame:
    """Merge every batch (column ``_batch``) not applied yet into the stored current state, newest version per id.

    The state is rewritten once per step, however many files the step takes in.
    """
    state = store.read(name) if store.exists(name) else None
    for step, keys in pending_steps(batches, store.markers(name), rows_per_step).items():
        rows = batches.where(F.col("_batch").isin(keys)).drop("_batch")
        store.write(name, history_ops.merge_latest(state, rows))
        state = store.read(name)
        store.write_marker(name, step, step_text(keys))
    return _empty(batches.sparkSession, ORDER_STATE) if state is None else state


def latest_order_versions(spark: SparkSession, data_dir: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Current state of every order, upserted batch by batch from the append-only order extract."""
    batches = stored_batches(RawTables(spark, data_dir).orders, rows_per_batch)
    return shaped(run_latest_upsert(batches, dataset_store(spark, data_dir), "order_state", rows_per_batch), ORDER_STATE)


# ------------------------------------------------------------ incremental order revenue

def order_revenue_rows(customers: DataFrame, raw_orders: DataFrame, payments: DataFrame,
                       hot_customers: DataFrame, cfg: RunConfig) -> DataFrame:
    """Final amount, tiers, maturity, success and recognised revenue per order, from raw inputs."""
    orders = staging.clean_orders(raw_orders, cfg)
    history = order_ops.order_history(
        staging.clean_customers(customers), orders, staging.clean_payments(payments), hot_customers
    )
    return shaped(order_ops.order_outcomes(history), ORDER_REVENUE)


def incremental_order_revenue(store: TableStore, batch_customers: DataFrame, batch_orders: DataFrame,
                              batch_payments: DataFrame, keys: dict[str, str | None], cfg: RunConfig) -> None:
    """Merge new or changed raw rows into the stored order revenue table.

    Raw rows are appended to per-source logs (one committed part per key in
    ``keys``, so a rerun under the same key replaces only its own part; a
    source without a key has no new rows). Only customers
    whose inputs changed are recomputed: customers in the batch, the old and
    new customers of orders in the batch, and the customers of orders that
    received payments. Their rows are replaced; every other stored row is
    kept as is. While no revenue is stored, every customer is to be computed,
    so the logs are taken whole.
    """
    for name, batch in (("log_customers", batch_customers), ("log_orders", batch_orders),
                        ("log_payments", batch_payments)):
        if keys[name] is not None or not store.part_keys(name):
            store.append_part(name, keys[name] or "none", batch)
    logs = {
        name: store.read_parts(name, RAW_SCHEMAS[raw])
        for name, raw in (("log_customers", "raw_customers"), ("log_orders", "raw_orders"),
                          ("log_payments", "raw_payments"))
    }
    # The short list is read several times; counting all versions of an order only makes it longer.
    hot_customers = cut_lineage(hot_keys_of(logs["log_orders"], "customer_id", DEFAULT_HOT_THRESHOLD))
    # A file that was written anew brings its rows again.
    current_customers = history_ops.latest_by_key(logs["log_customers"])
    if not store.exists("order_revenue"):
        store.write("order_revenue", order_revenue_rows(current_customers, logs["log_orders"], logs["log_payments"], hot_customers, cfg))
        return
    current_orders = history_ops.latest_by_key(logs["log_orders"])
    stored = store.read("order_revenue")

    touched_orders = batch_orders.select(F.col("id").alias("order_id")).unionByName(
        batch_payments.select("order_id")
    ).where(F.col("order_id").isNotNull()).distinct()
    affected = (
        batch_customers.select(F.col("id").alias("customer_id"))
        .unionByName(current_orders.join(touched_orders.withColumnRenamed("order_id", "id"), "id").select("customer_id"))
        .unionByName(stored.join(touched_orders, "order_id").select("customer_id"))
        .where(F.col("customer_id").isNotNull())
        .distinct()
    )
    affected = store_and_read(store, f"affected_customers/batch={next(filter(None, keys.values()))}", affected)

    orders_a = current_orders.join(affected, "customer_id", "left_semi")
    payments_a = logs["log_payments"].join(orders_a.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    customers_a = current_customers.join(affected.withColumnRenamed("customer_id", "id"), "id", "left_semi")
    recomputed = order_revenue_rows(customers_a, orders_a, payments_a, hot_customers, cfg)
    kept = stored.join(affected, "customer_id", "left_anti").join(touched_orders, "order_id", "left_anti")
    store.write("order_revenue", kept.unionByName(recomputed))


def store_and_read(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    store.write(name, df)
    return store.read(name)


def order_revenue_upsert(spark: SparkSession, data_dir: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Order revenue kept current by incremental runs over the batches of the raw tables not applied yet."""
    raw = RawTables(spark, data_dir)
    store = dataset_store(spark, data_dir)
    tables = {"log_customers": raw.customers, "log_orders": raw.orders, "log_payments": raw.payments}
    batches = {name: stored_batches(table, rows_per_batch) for name, table in tables.items()}
    pending = {name: pending_steps(table, store.markers(f"order_revenue/{name}"), rows_per_batch) for name, table in batches.items()}
    for steps in zip_longest(*pending.values()):
        keys = dict(zip(batches, steps))
        taken = {name: pending[name].get(step, []) for name, step in keys.items()}
        parts = [table.where(F.col("_batch").isin(taken[name])).drop("_batch") for name, table in batches.items()]
        incremental_order_revenue(store, *parts, keys, DATASET_CONFIG)
        for name, step in keys.items():
            if step is not None:
                store.write_marker(f"order_revenue/{name}", step, step_text(taken[name]))
    if not store.exists("order_revenue"):
        return _empty(spark, ORDER_REVENUE)
    return shaped(store.read("order_revenue"), ORDER_REVENUE)


# ------------------------------------------------------------ identity

def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records linked by shared email or by name and sign-up day, grouped transitively."""
    return shaped(identity_clusters(RawTables(spark, data_dir).customers), IDENTITY_CLUSTERS)


MERGED_CUSTOMERS = (
    "person_id bigint, record_count bigint, first_name string, last_name string, email string, created_at timestamp_ntz, "
    "total_orders bigint, completed_orders bigint, lifetime_value decimal(38,2), last_order_date date, customer_value_tier string"
)


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per person with the value of all its accounts.

    Publishes the records as table ``merged_customers`` and the person of
    every customer id as table ``customer_persons``.
    """
    m, store = Models(spark, data_dir), warehouse(spark, data_dir)
    persons = store_and_read(store, "customer_persons", person_of_record(m.raw.customers))
    merged = merged_customers(m.raw.customers, persons, m.customer_summary, m.cfg)
    return store_and_read(store, "merged_customers", shaped(merged, MERGED_CUSTOMERS))


EMAIL_CHANGES = "id bigint, versions bigint, email_changes bigint, first_email string, current_email string"


def customer_email_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose email address changed across their recorded history, with the number of changes."""
    extracts = RawTables(spark, data_dir).customer_extracts
    history = history_ops.apply_batches(None, extracts, payload=SNAPSHOT_PAYLOAD)
    return shaped(history_ops.email_changes(history), EMAIL_CHANGES)
